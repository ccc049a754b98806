"""Decoding the paged stats listing.

A listing day is fetched page by page; every fetch attempt is one row ``(snapshot_date, page,
status, fetched_at, body)``. Decoding runs in three steps, each a plain Spark plan:

1. :func:`select_pages` reduces the attempts of a page to one page: it failed when every attempt
   failed (status NULL or >= 400), else its body is that of the latest good attempt;
2. :func:`apply_cutoff` keeps the good pages that fewer than ``max_failures`` failed pages precede
   in page order, the failure count never resetting within the day;
3. :func:`decode_records` turns each kept body, a JSON object keyed by app id, into one row per
   record typed by the declared 17-field schema.

Bodies are shuffled once, by page, in step 1; steps 2 and 3 need no shuffle of bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogflow.schemas import STATS_COLUMNS, STATS_SCHEMA

RECORDS_TYPE = T.MapType(T.StringType(), STATS_SCHEMA)


def attempt_failed(status: Column) -> Column:
    """An attempt failed when the connection failed (NULL status) or the status is an error."""
    return status.isNull() | (status >= 400)


def select_pages(attempts: DataFrame) -> DataFrame:
    """One row per (snapshot_date, page): attempts, whether it failed, and its chosen body.

    The chosen body is the latest good attempt's by ``fetched_at``; among equally late attempts
    the body sorting first wins. The aggregate runs map-side first, so repeated attempts of a page
    are reduced before the shuffle.
    """
    good = ~attempt_failed(F.col("status"))
    order = F.when(good, F.struct((-F.unix_micros("fetched_at")).alias("t"), F.col("body").alias("b")))
    return attempts.groupBy("snapshot_date", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        (F.count_if(good) == 0).alias("failed"),
        F.min_by(F.col("fetched_at"), order).alias("fetched_at"),
        F.min_by(F.col("body"), order).alias("body"),
    )


def apply_cutoff(pages: DataFrame, max_failures: int = 5) -> DataFrame:
    """Mark pages ``kept``: not failed and fewer than ``max_failures`` failed pages before them.

    The window runs over a narrow (date, page, failed) table, one day per partition, and its flags
    are joined back. The pages with their bodies therefore stay partitioned by (date, page): were
    the window applied to them directly, every later per-record step would inherit a partitioning
    by day alone and run one day per task.
    """
    before = Window.partitionBy("snapshot_date").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    failed_before = F.coalesce(F.sum(F.col("failed").cast("int")).over(before), F.lit(0))
    flags = pages.select("snapshot_date", "page", "failed").select(
        "snapshot_date", "page", (~F.col("failed") & (failed_before < max_failures)).alias("kept")
    )
    return pages.join(flags, ["snapshot_date", "page"])


def body_records(body: Column) -> Column:
    """The records of a JSON-object body, or NULL.

    One entry that is no object voids the typed parse of its whole page. Such a page is read entry
    by entry: the others keep their values, and that entry is a record of NULLs.
    """
    no_record = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in STATS_SCHEMA.fields])
    entries = F.map_values(F.from_json(body, "map<string,string>"))
    one_by_one = F.transform(entries, lambda e: F.coalesce(F.from_json(e, STATS_SCHEMA), no_record))
    return F.coalesce(F.map_values(F.from_json(body, RECORDS_TYPE)), one_by_one)


def decode_records(df: DataFrame, keep: list[str], body: str = "body") -> DataFrame:
    """One row per entry of each JSON-object body, outer key dropped, typed by the stats schema.

    Counters take JSON integers only; text fields take strings, a number giving its text. Missing
    fields are NULL and extra ones ignored. NULL, empty, HTML and ``null`` bodies give no rows.
    """
    entries = df.select(*keep, F.explode(body_records(F.col(body))).alias("_rec"))
    return entries.select(*keep, *[F.col("_rec")[c].alias(c) for c in STATS_COLUMNS])


def page_landing_rows(pages: DataFrame, keep: list[str] | None = None, body: str = "body") -> DataFrame:
    """Rows to land for chosen pages: one page row plus one row per record, in a single pass.

    The page row (``has_record`` false) keeps the chosen attempt's ``fetched_at`` and raw body, so
    a landing can be replayed or compared with a later attempt; record rows carry the decoded
    fields. Every landed page therefore has at least one row, and re-landing a page that now has
    no records still replaces its earlier landing under dynamic partition overwrite.
    """
    keep = keep or ["snapshot_date", "page"]
    recs = F.coalesce(body_records(F.col(body)), F.array().cast(T.ArrayType(STATS_SCHEMA)))
    page_row = F.struct(
        F.lit(False).alias("has_record"), F.col("fetched_at").alias("fetched_at"), F.col(body).alias("body"),
        F.lit(None).cast(STATS_SCHEMA).alias("rec"),
    )
    record_rows = F.transform(recs, lambda r: F.struct(
        F.lit(True).alias("has_record"), F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("string").alias("body"), r.alias("rec"),
    ))
    rows = pages.select(*keep, F.inline(F.concat(F.array(page_row), record_rows)))
    return rows.select(
        *keep, *[F.col("rec")[c].alias(c) for c in STATS_COLUMNS], "has_record", "fetched_at", "body"
    )


def kept_pages(attempts: DataFrame, max_failures: int = 5) -> DataFrame:
    return apply_cutoff(select_pages(attempts), max_failures).where("kept")


def kept_records(attempts: DataFrame, max_failures: int = 5, keep: list[str] | None = None) -> DataFrame:
    """Records of each day's kept pages: the rows a day's stats snapshot is made of."""
    keep = keep or ["snapshot_date", "page"]
    return decode_records(kept_pages(attempts, max_failures), keep)


def app_day_records(attempts: DataFrame, max_failures: int = 5) -> DataFrame:
    """One record per (appid, snapshot_date): the copy on the lowest kept page; NULL ids dropped.

    An app listed on two adjacent pages of a day is counted once, from the earlier page.
    """
    recs = kept_records(attempts, max_failures).where(F.col("appid").isNotNull())
    fields = [c for c in STATS_COLUMNS if c != "appid"]
    picked = recs.groupBy("snapshot_date", "appid").agg(
        F.min_by(F.struct(*fields), F.col("page")).alias("_r"), F.min("page").alias("page")
    )
    return picked.select("snapshot_date", "appid", "page", *[F.col("_r")[c].alias(c) for c in fields])


def mixed_as_text(field: Column) -> Column:
    """A field that is text on some pages and a number on others, read as text on all of them.

    Declaring the field as text in the parse schema does this: a JSON string stays as it is
    (``""`` stays empty), a number gives its decimal text, null or missing gives NULL.
    """
    return field.cast("string")
