"""The weekly catalogue flow: resume the store lookup, then publish the catalogue and its children.

:func:`resume_ingest` continues an interrupted week from its latest checkpoint:

1. the resume list is the saved list named by the week's latest ledger entry; a week that has no
   entry yet starts from a key list passed in, usually the day's;
2. keys already landed by an earlier run of this flow are dropped, so a rerun after a stop
   never lands a key twice;
3. each key takes its decisive response (latest ok / unavailable / malformed) and lands the
   payload, or a stub; keys without one stay pending;
4. decided keys are cut into batches of at most 100 in key order, numbered upward from the
   entry's batch and after every batch the week already has, and landed per (week, batch). In a week
   that starts, a key's batch follows from its place in the whole list, pending keys included;
5. only then is a new ledger entry appended, naming a saved list of the keys still pending.

:func:`run_weekly` then reads every landed row of every week as one bag by the declared schema and
publishes five tables suffixed with the week.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogflow.operators import incremental, payloads, unnest
from catalogflow.operators.ordering import number_rows
from catalogflow.plans.ledger import Ledger
from catalogflow.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA
from catalogflow.sources import landing, scans, sinks
from catalogflow.sources.landing import read_or_empty
from catalogflow.sources.responses import PENDING, classify_responses
from catalogflow.workspace import written

LANDED_EXTRA = [
    T.StructField("requested_appid", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("resolved_appid", T.LongType()),
    T.StructField("resolved_name", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("batch", T.IntegerType()),
]
LANDED_SCHEMA = T.StructType(CATALOG_SCHEMA.fields + LANDED_EXTRA)


class KeysPending(RuntimeError):
    """Raised instead of publishing while keys stay pending, unless publishing is allowed."""


class NoKeyList(ValueError):
    """Raised for a week that has neither a ledger entry nor a key list to start from."""


@dataclass
class WeeklyStore:
    """Where the weekly flow lands batches, keeps its ledger, and which landed tables it builds on."""

    catalog_path: str
    ledger: Ledger
    earlier_landings: tuple[str, ...] = ()


def own_landed(spark: SparkSession, store: WeeklyStore) -> DataFrame:
    return read_or_empty(spark, store.catalog_path, LANDED_SCHEMA)


def all_landed(spark: SparkSession, store: WeeklyStore) -> DataFrame:
    """Every landed row of every week, declared columns plus week and batch, as one bag."""
    frames = [scans.scan_landed(spark, p) for p in store.earlier_landings]
    frames.append(own_landed(spark, store).select(*CATALOG_COLUMNS, "snapshot_date", "batch"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def resume_ingest(
    spark: SparkSession,
    week: dt.date,
    responses: DataFrame,
    store: WeeklyStore,
    batch_size: int = 100,
    key_list: DataFrame | None = None,
) -> DataFrame:
    """Land the week's decided pending keys and log what stays pending; returns the landed rows.

    A week without ledger entry starts from ``key_list`` (appid, name), usually the day's saved list;
    without one it raises :class:`NoKeyList`. Its first entry is written after its rows are landed.
    """
    of_week = F.col("snapshot_date") == F.lit(week)
    latest = incremental.latest_checkpoint(store.ledger.entries()).where(of_week).collect()
    entry = latest[0] if latest else None
    if entry is None and key_list is None:
        raise NoKeyList(f"week {week.isoformat()} has no ledger entry; pass the key list to start it from")
    keys = key_list if entry is None else store.ledger.saved_keys().where(F.col("list_path") == entry["pending_path"])
    keys = _not_landed(spark, week, store, keys.select(F.lit(week).alias("snapshot_date"), "appid", "name"))

    used = all_landed(spark, store).where(of_week).agg(F.max("batch")).collect()[0][0]
    start = max(int(entry["batch"]) if entry else 1, (used or 0) + 1)
    if not keys.isEmpty():
        classified = classify_responses(responses.where(of_week))
        decisions = written(incremental.decide_responses(classified), "decisions")
        decided = decisions.where(F.col("outcome") != PENDING).select("appid")
        # Only ids and names are sorted; payloads join the numbered keys.
        placed = keys if entry is None else keys.join(decided, "appid", "left_semi")
        numbered = number_rows(placed, ["snapshot_date"], incremental.key_order())
        batch = F.lit(start) + ((F.col("position") - 1) / F.lit(batch_size)).cast("int")
        numbered = numbered.select("snapshot_date", "appid", "name", batch.cast("int").alias("batch"))
        text = payloads.landed_text_columns(payloads.lookup_with_fallback(numbered, decisions))
        landing.land_batches(text.select(*LANDED_SCHEMA.fieldNames()), store.catalog_path)

    pending = _not_landed(spark, week, store, keys).select("appid", "name")
    # Fewer than were listed also after a run that landed keys and stopped before it logged them.
    if entry is None or pending.count() != entry_size(store, entry["pending_path"]):
        last = own_landed(spark, store).where(of_week).agg(F.max("batch")).collect()[0][0]
        store.ledger.append(week, pending, max(start, (last or 0) + 1))
    return own_landed(spark, store).where(of_week & (F.col("batch") >= start)).select(
        "snapshot_date", "requested_appid", "outcome",
        F.col("resolved_appid").alias("store_appid"), F.col("resolved_name").alias("name"), "batch",
    )


def _not_landed(spark: SparkSession, week: dt.date, store: WeeklyStore, keys: DataFrame) -> DataFrame:
    """The key rows that this flow has landed nothing for in the week; those without id always."""
    landed = own_landed(spark, store).where(F.col("snapshot_date") == F.lit(week))
    done = landed.select(F.col("requested_appid").alias("appid")).distinct()
    return keys.join(done, "appid", "left_anti")


def entry_size(store: WeeklyStore, pending_path: str) -> int:
    return store.ledger.saved_keys().where(F.col("list_path") == pending_path).count()


def pending_after(spark: SparkSession, week: dt.date, store: WeeklyStore) -> int:
    latest = incremental.latest_checkpoint_with_size(store.ledger.entries(), store.ledger.saved_keys())
    row = latest.where(F.col("snapshot_date") == F.lit(week)).select("pending_keys").collect()
    return int(row[0][0]) if row else 0


def run_weekly(
    spark: SparkSession,
    week: dt.date,
    responses: DataFrame,
    store: WeeklyStore,
    sink,
    publish_with_pending: bool = False,
    only_this_week: bool = False,
    key_list: DataFrame | None = None,
) -> DataFrame:
    """Resume and land the week, then publish ``catalog_{raw,price,metacritic,categories,genres}``.

    The tables hold every landed week, as one bag, unless ``only_this_week`` asks for the week
    alone (its partition is then the only one read). Returns one row per published table with the
    rows written, counted while writing.
    """
    resume_ingest(spark, week, responses, store, key_list=key_list)
    if not publish_with_pending and pending_after(spark, week, store) > 0:
        raise KeysPending(f"keys still pending for week {week.isoformat()}; pass publish_with_pending to publish anyway")
    landed = all_landed(spark, store)
    if only_this_week:
        landed = landed.where(F.col("snapshot_date") == F.lit(week))
    frames = unnest.normalize_catalog(landed)
    counts = sinks.publish_tables(frames, week.strftime("%Y_%m_%d"), sink, prefix="catalog_")
    return sinks.counts_frame(spark, counts)
