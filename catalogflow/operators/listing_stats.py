"""Analytics over the daily stats listing.

Most of these start from :func:`catalogflow.sources.listing.app_day_records`: one record per app
and day, the copy on the lowest kept page. Day-over-day comparisons use windows partitioned by app
(a few rows per app); per-day rankings use a top-k that limits rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions.owners import owners_high, owners_low
from catalogflow.functions.text import strip_space
from catalogflow.operators.ordering import top_k


def _by_app():
    return Window.partitionBy("appid").orderBy("snapshot_date")


def _delta(now: str, before: str):
    return F.when(F.col(now).isNotNull() & F.col(before).isNotNull(), F.col(now) - F.col(before))


def stats_daily_changes(records: DataFrame) -> DataFrame:
    """Per app and day: review and player counts, and their change since the app's previous day."""
    w = _by_app()
    r = records.select(
        "appid", "snapshot_date", "positive", "negative", "ccu",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("positive").over(w).alias("_pp"),
        F.lag("negative").over(w).alias("_pn"),
        F.lag("ccu").over(w).alias("_pc"),
    )
    return r.select(
        "appid", "snapshot_date", "prev_date", "positive", "ccu",
        _delta("positive", "_pp").alias("positive_delta"),
        _delta("negative", "_pn").alias("negative_delta"),
        _delta("ccu", "_pc").alias("ccu_delta"),
    )


def listing_changes(presence: DataFrame, dates: DataFrame) -> DataFrame:
    """Apps that arrive in or depart from the listing between consecutive listing dates.

    ``presence`` holds distinct (snapshot_date, appid); ``dates`` every listing date. Each date is
    compared with the latest earlier date; the first date has nothing to compare with. One pass over
    each app's dates finds both: an app arrives where its own earlier date is not the listing's, and
    departs on the next listing date where its own next date is another.
    """
    by_date, by_app = Window.orderBy("snapshot_date"), _by_app()
    # One row per listing date.
    days = dates.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.lag("snapshot_date").over(by_date).alias("_before"),
        F.lead("snapshot_date").over(by_date).alias("_after"),
    )
    seen = presence.join(days, "snapshot_date").select(
        "*", F.lag("snapshot_date").over(by_app).alias("_seen"), F.lead("snapshot_date").over(by_app).alias("_next")
    )
    change = lambda day, listed, own, what: F.when(
        F.col(listed).isNotNull() & ~F.col(own).eqNullSafe(F.col(listed)),
        F.struct(F.col(day).alias("snapshot_date"), F.lit(what).alias("change")),
    )
    changes = F.array_compact(
        F.array(change("snapshot_date", "_before", "_seen", "arrived"), change("_after", "_after", "_next", "departed"))
    )
    return seen.select("appid", F.explode(changes).alias("_c")).select("_c.snapshot_date", "appid", "_c.change")


def _int_text(c: str):
    return strip_space(F.col(c)).try_cast("bigint")


def price_change_events(records: DataFrame) -> DataFrame:
    """Per app and day, a row when price or discount differs from the app's previous listed day."""
    w = _by_app()
    r = records.select(
        "appid", "snapshot_date",
        _int_text("price").alias("new_price"), _int_text("discount").alias("new_discount"),
    ).select(
        "*",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("new_price").over(w).alias("old_price"),
        F.lag("new_discount").over(w).alias("old_discount"),
    )
    changed = ~F.col("new_price").eqNullSafe(F.col("old_price")) | ~F.col("new_discount").eqNullSafe(F.col("old_discount"))
    return r.where(F.col("prev_date").isNotNull() & changed).select(
        "appid", "snapshot_date", "prev_date", "old_price", "new_price", "old_discount", "new_discount"
    )


def sales(records: DataFrame, days_before: int = 7) -> DataFrame:
    """Each app's discount periods, their publisher and the concurrent players before and during them.

    ``records`` are those of kept pages. An app's record of a day is its copy on the lowest page,
    of several there the one with the smallest discount, then ccu, then publisher. A sale is a run of the app's
    successive records with a discount above 0; days without a record do not end it. ``ccu_before``
    is the mean over the ``days_before`` days before the sale, and ``lift`` the ratio of both means.
    """
    first = F.min(F.struct("page", _int_text("discount").alias("discount"), "ccu", "publisher")).alias("_r")
    daily = records.where(F.col("appid").isNotNull()).groupBy("appid", "snapshot_date").agg(first)
    by_day = Window.partitionBy("appid").orderBy(F.unix_date("snapshot_date"))
    discount, on_sale = F.col("_r.discount"), F.coalesce(F.col("_r.discount") > 0, F.lit(False))
    runs = daily.select(
        "appid", "snapshot_date", discount.alias("discount"), F.col("_r.ccu").alias("ccu"), on_sale.alias("_on_sale"), "_r.publisher",
        # Constant during a sale.
        F.count_if(~on_sale).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
        F.avg("_r.ccu").over(by_day.rangeBetween(-days_before, -1)).alias("_before"),
    )
    found = runs.where("_on_sale").groupBy("appid", "_run").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.max("discount").alias("max_discount"),
        F.min_by("_before", "snapshot_date").alias("ccu_before"),
        F.avg("ccu").alias("ccu_during"),
        F.min_by("publisher", "snapshot_date").alias("publisher"),
    )
    lift = F.when(F.col("ccu_before") != 0, F.col("ccu_during") / F.col("ccu_before"))
    return found.drop("_run").withColumn("lift", lift)


def sale_effect(records: DataFrame) -> DataFrame:
    """The :func:`sales` of all apps, without their publisher."""
    return sales(records).drop("publisher")


def latest_app_records(records: DataFrame) -> DataFrame:
    """Each app's record on its latest date, from the lowest page there; ties by value."""
    fields = ["name", "positive", "negative", "ccu", "owners"]
    latest = F.min(F.struct((-F.unix_date("snapshot_date")).alias("age"), "page", *fields, "snapshot_date")).alias("_r")
    return records.where(F.col("appid").isNotNull()).groupBy("appid").agg(latest).select("appid", "_r.*").drop("age", "page")


def owners_bounds(records: DataFrame) -> DataFrame:
    o = F.col("owners")
    return records.select(
        "snapshot_date", "appid", "owners", owners_low(o).alias("owners_low"), owners_high(o).alias("owners_high")
    )


def top_apps_by_ccu(records: DataFrame, k: int = 100) -> DataFrame:
    order = [F.col("ccu").desc_nulls_last(), F.col("appid").asc()]
    return top_k(records.select("snapshot_date", "appid", "ccu"), ["snapshot_date"], order, k).select(
        "snapshot_date", "rank", "appid", "ccu"
    )


def top_apps_by_owners(records: DataFrame, k: int = 100) -> DataFrame:
    r = records.select("snapshot_date", "appid", "positive", owners_low(F.col("owners")).alias("owners_low"))
    order = [F.col("owners_low").desc_nulls_last(), F.col("positive").desc_nulls_last(), F.col("appid").asc_nulls_last()]
    return top_k(r, ["snapshot_date"], order, k).select("snapshot_date", "rank", "appid", "owners_low", "positive")


def publisher_app_counts(records: DataFrame) -> DataFrame:
    """Per day and publisher text: distinct listed apps and the sum of their concurrent players.

    One publisher may hold a large share of all apps; the count and sum are combined map-side
    before the shuffle, so that group costs one row per task, not one per app.
    """
    pub = strip_space(F.col("publisher"))
    r = records.select("snapshot_date", "appid", "ccu", pub.alias("publisher")).where(
        F.col("publisher").isNotNull() & (F.col("publisher") != "")
    )
    # ``records`` holds one row per (day, app), so counting rows counts distinct apps.
    return r.groupBy("snapshot_date", "publisher").agg(
        F.count(F.lit(1)).alias("apps"), F.sum("ccu").alias("ccu")
    )


def app_dimension_history(records: DataFrame) -> DataFrame:
    """A slowly changing history of each app's name, developer and publisher, one row per version."""
    w = _by_app()
    dims = ["name", "developer", "publisher"]
    r = records.select("appid", "snapshot_date", *dims)
    same = None
    for d in dims:
        eq = F.col(d).eqNullSafe(F.lag(d).over(w))
        same = eq if same is None else same & eq
    first = F.lag("snapshot_date").over(w).isNull()
    r = r.withColumn("_new", F.when(first | ~same, 1).otherwise(0))
    r = r.withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = r.groupBy("appid", "_version").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        *[F.min_by(F.col(d), F.col("snapshot_date")).alias(d) for d in dims],
    )
    last = Window.partitionBy("appid")
    return versions.select(
        "appid", "valid_from", "valid_to", *dims,
        (F.col("_version") == F.max("_version").over(last)).alias("is_current"),
    )


def approx_distinct_publishers(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, an HyperLogLog++ estimate of distinct trimmed, non-empty publisher texts."""
    pub = strip_space(F.col("publisher"))
    pub = F.when(pub != "", pub)
    return kept.groupBy("snapshot_date").agg(F.approx_count_distinct(pub, rsd).alias("approx_publishers"))
