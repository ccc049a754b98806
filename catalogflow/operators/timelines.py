"""Analytics over the days of an app: records in force, overlapping sales, lasting shifts, audiences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions.ids import id_by_value, is_stub
from catalogflow.functions.literals import is_object, python_literal, variant_int, variant_string
from catalogflow.functions.text import strip_space
from catalogflow.workspace import written


def daily_players(records: DataFrame) -> DataFrame:
    """One row per (appid, snapshot_date) with the highest ``ccu`` among its records; null ids dropped."""
    return records.where(F.col("appid").isNotNull()).groupBy("appid", "snapshot_date").agg(F.max("ccu").alias("ccu"))


def catalog_as_of(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Every app's listing day beside the store record in force: its latest real one up to that day.

    Of a week's records the one with the highest batch counts, then the smallest type, free flag and
    price. Store records and listing days of an app are put in one order of time, and each day takes the
    last record before it, so no record is ever paired with days it has no part in.
    """
    real = landed.where(~is_stub(F.col("type"))).select(
        id_by_value(F.col("store_appid")).alias("appid"), "snapshot_date",
        F.struct((-F.col("batch")).alias("later"), "type", "is_free", "price_overview").alias("record"),
    )
    weeks = real.where(F.col("appid").isNotNull()).groupBy("appid", "snapshot_date").agg(F.min("record").alias("record"))
    store = weeks.select("appid", "snapshot_date", F.lit(None).cast("bigint").alias("ccu"), F.struct(F.col("snapshot_date").alias("week"), "record.*").alias("record"))
    days = daily_players(records).select("*", F.lit(None).cast(store.schema["record"].dataType).alias("record"))
    so_far = Window.partitionBy("appid").orderBy("snapshot_date", F.col("record").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    events = store.withColumn("is_day", F.lit(False)).unionByName(days.withColumn("is_day", F.lit(True)))
    found = events.withColumn("record", F.last("record", ignorenulls=True).over(so_far)).where("is_day")
    price = F.when(is_object(F.col("price")), F.col("price"))
    return found.select("appid", "snapshot_date", "ccu", "record.*", python_literal(F.col("record.price_overview")).alias("price")).select(
        "appid", "snapshot_date", "ccu", F.col("week").alias("catalog_date"), "type", "is_free",
        variant_string(price, "$.currency").alias("currency"), variant_int(price, "$.final").alias("final_price"),
    )


def overlapping_sales(sales: DataFrame) -> DataFrame:
    """Per sale (appid, first_date, last_date, publisher), how many other sales of its publisher overlap it.

    Sales are never paired. Of a publisher's sales, all but those that begin after a sale's last day and
    those that end before its first day overlap it, and both numbers are running sums over days. ``peak``
    is the most sales on one day of the sale, which is its first day or one on which another begins.
    """
    named = sales.withColumn("publisher", strip_space(F.col("publisher"))).where("publisher != ''")
    named = written(named.select("appid", "first_date", "last_date", "publisher"), "publisher-sales")
    begins = named.groupBy("publisher", F.col("first_date").alias("day")).agg(F.count(F.lit(1)).alias("begun"), F.lit(0).alias("ended"))
    # A sale has ended on the day after its last one.
    ends = named.groupBy("publisher", F.date_add("last_date", 1).alias("day")).agg(F.lit(0).alias("begun"), F.count(F.lit(1)).alias("ended"))
    last_days = named.select("publisher", F.col("last_date").alias("day"), F.lit(0).alias("begun"), F.lit(0).alias("ended")).distinct()
    days = begins.unionByName(ends).unionByName(last_days).groupBy("publisher", "day").agg(F.sum("begun").alias("begins"), F.sum("ended").alias("ends"))
    so_far = Window.partitionBy("publisher").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = written(days.select("publisher", "day", "begins", F.sum("begins").over(so_far).alias("begun"), F.sum("ends").over(so_far).alias("ended")), "sale-days")
    first = days.select("publisher", F.col("day").alias("first_date"), F.col("ended").alias("ended_before"))
    last = days.select("publisher", F.col("day").alias("last_date"), F.col("begun").alias("begun_by_end"))
    running = days.where("begins > 0").select("publisher", "day", (F.col("begun") - F.col("ended")).alias("running"))
    during = named.select("*", F.explode(F.sequence("first_date", "last_date")).alias("day")).join(running, ["publisher", "day"])
    peaks = during.groupBy("publisher", "appid", "first_date", "last_date").agg(F.max("running").alias("peak"))
    return peaks.join(first, ["publisher", "first_date"]).join(last, ["publisher", "last_date"]).select(
        "appid", "first_date", "last_date", "publisher",
        (F.col("begun_by_end") - F.col("ended_before") - 1).alias("overlapping"), "peak",
    )


def shifts(values: list[int], least_run: int = 7, penalty: float = 3.0) -> list[int]:
    """Where to cut a series into runs of ``least_run`` values or more, at the lowest cost.

    The cost is the sum of squared distances from the run's mean, plus for each cut ``penalty`` times
    the log of the series' length times half the mean squared step. Of equal costs the fewest cuts win,
    then the earliest.
    """
    n = len(values)
    if n < 2 * least_run:
        return []
    large = max(map(abs, values)) * n >= 2**31
    x = np.array(values, object if large else np.int64)  # whole numbers, so that even runs cost exactly nothing
    sums, squares = (np.concatenate([[0], np.cumsum(s)]) for s in (x, x * x))
    per_cut = penalty * np.log(n) * float(np.mean(np.diff(x) ** 2)) / 2
    # For each place, working backwards: the cost from there on, the number of cuts and the next cut.
    best: dict[int, tuple[float, int, int]] = {n: (-per_cut, -1, n)}
    for start in range(n - least_run, -1, -1):
        stops = [s for s in range(start + least_run, n + 1) if s in best]
        at = np.array(stops)
        size, total = at - start, sums[at] - sums[start]
        runs = ((squares[at] - squares[start]) * size - total * total) / size
        options = [(float(c) + per_cut + best[s][0], best[s][1] + 1, s) for c, s in zip(runs, stops, strict=True)]
        lowest = min(o[0] for o in options)
        tied = [o for o in options if o[0] <= lowest + 1e-9 * max(1.0, abs(lowest))]
        best[start] = min(tied, key=lambda o: o[1:])
    cuts, at = [], best[0][2]
    while at < n:
        cuts.append(at)
        at = best[at][2]
    return cuts


def player_shifts(records: DataFrame) -> DataFrame:
    """The days on which an app's players moved to a lasting new level, with the means on both sides.

    An app's series has one value for each of its listing days, so one row holds it.
    """
    days = daily_players(records).where(F.col("ccu").isNotNull())
    series = days.groupBy("appid").agg(F.sort_array(F.collect_list(F.struct("snapshot_date", "ccu"))).alias("days"))
    series = series.select("appid", F.col("days.snapshot_date").alias("dates"), F.col("days.ccu").alias("values"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for app, dates, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                edges = [0, *shifts(values), len(values)]
                means = [sum(values[a:b]) / (b - a) for a, b in zip(edges, edges[1:], strict=False)]
                found += [(app, dates[cut], means[i], means[i + 1]) for i, cut in enumerate(edges[1:-1])]
            types = [pa.int64(), pa.date32(), pa.float64(), pa.float64()]
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["appid", "snapshot_date", "before", "after"])

    series = series.select(F.col("appid").cast("bigint"), "dates", "values")
    return series.mapInArrow(search, "appid bigint, snapshot_date date, before double, after double")


def audience_summaries(records: DataFrame, dates: DataFrame, size: int = 14) -> DataFrame:
    """One theta sketch per date of the apps with players, of at most 2^``size`` hashes.

    ``dates`` names the dates to summarise, also those without any record.
    """
    active = records.where("ccu > 0").select("snapshot_date", F.col("appid").cast("bigint").alias("appid"))
    rows = active.unionByName(dates.select("snapshot_date", F.lit(None).cast("bigint").alias("appid")))
    return rows.groupBy("snapshot_date").agg(F.theta_sketch_agg("appid", size).alias("summary"))


def audience_spans(summaries: DataFrame, size: int = 14) -> DataFrame:
    """For every two dates, an estimate of the ``apps`` active between them and of those active on ``both``.

    Sketches of 1, 2, 4, ... neighbouring dates are joined first. Any span is the union of two of them, as an
    app counts once even where they overlap.
    """
    by_date = Window.orderBy("snapshot_date")  # one row per date
    days = written(summaries.select((F.row_number().over(by_date) - 1).alias("day"), "snapshot_date", "summary"), "audience-days")
    n, width = days.count(), 1
    level = days.select("day", F.lit(1).alias("width"), "summary")
    levels = level
    while 2 * width <= n:
        later = level.select((F.col("day") - width).alias("day"), F.col("summary").alias("later"))
        level = written(level.join(later, "day").select("day", F.lit(2 * width).alias("width"), F.theta_union("summary", "later", size).alias("summary")), "audience-spans")
        levels, width = levels.unionByName(level), 2 * width
    spans = days.select(F.col("day").alias("first"), F.explode(F.sequence("day", F.lit(n - 1))).alias("last"))
    spans = spans.withColumn("width", F.expr("int(shiftleft(1, int(floor(log2(last - first + 1)))))"))
    left = levels.select(F.col("day").alias("first"), "width", F.col("summary").alias("left"))
    right = levels.select((F.col("day") + F.col("width") - 1).alias("last"), "width", F.col("summary").alias("right"))
    one = days.select(F.col("day").alias("first"), F.col("snapshot_date").alias("first_date"), F.col("summary").alias("one"))
    other = days.select(F.col("day").alias("last"), F.col("snapshot_date").alias("last_date"), F.col("summary").alias("other"))
    found = spans.join(left, ["first", "width"]).join(right, ["last", "width"]).join(one, "first").join(other, "last")
    estimate = lambda sketch, name: F.round(F.theta_sketch_estimate(sketch)).cast("bigint").alias(name)
    return found.select(
        "first_date", "last_date", estimate(F.theta_union("left", "right", size), "apps"), estimate(F.theta_intersection("one", "other"), "shared")
    )
