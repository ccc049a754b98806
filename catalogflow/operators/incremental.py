"""The resumable weekly lookup as Spark operators.

The weekly store lookup runs over a key list in numbered batches and may stop midway. Progress
lives in three tables: the landed catalogue batches, an append-only checkpoint ledger, and the key
lists the ledger entries name. These operators answer the questions a resumed run asks: what was
the last checkpoint, which keys are pending, how to cut them into batches, and which response
decides each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.functions.ids import id_by_value
from catalogflow.operators.ordering import number_rows
from catalogflow.sources.responses import DECISIVE, PENDING, decision_rank

def key_order():
    """Key-list order: appid ascending with missing ids last, then name with missing names first."""
    return [F.col("appid").asc_nulls_last(), F.col("name").asc_nulls_first()]


def latest_checkpoint(ledger: DataFrame) -> DataFrame:
    """Per week, the ledger entry with the highest ``seq`` (``written_at`` is ignored)."""
    latest = ledger.groupBy("snapshot_date").agg(
        F.max_by(F.struct("seq", "pending_path", "batch"), F.col("seq")).alias("_e")
    )
    return latest.select("snapshot_date", "_e.seq", "_e.pending_path", "_e.batch")


def list_sizes(saved_keys: DataFrame) -> DataFrame:
    return saved_keys.groupBy("list_path").agg(F.count(F.lit(1)).alias("pending_keys"))


def latest_checkpoint_with_size(ledger: DataFrame, saved_keys: DataFrame) -> DataFrame:
    """Latest entry per week with ``pending_keys``, the rows of the list it names (0 if empty)."""
    latest = latest_checkpoint(ledger)
    # Sizes are counted map-side per list before the shuffle, so a large list costs one row per task.
    sizes = list_sizes(saved_keys)
    out = latest.join(sizes, latest["pending_path"] == sizes["list_path"], "left")
    return out.select(
        "snapshot_date", "seq", "pending_path", "batch",
        F.coalesce(F.col("pending_keys"), F.lit(0)).cast("bigint").alias("pending_keys"),
    )


def resume_lists(ledger: DataFrame, saved_keys: DataFrame) -> DataFrame:
    """Key rows of each week's latest list, repeats kept: ``snapshot_date, appid, name, start_batch``."""
    latest = latest_checkpoint(ledger).select("snapshot_date", "pending_path", F.col("batch").alias("start_batch"))
    # One row per week; adaptive execution sends it to every task, or splits a list of most keys.
    keys = saved_keys.join(latest, saved_keys["list_path"] == latest["pending_path"])
    return keys.select("snapshot_date", "appid", "name", "start_batch")


def batch_count(ledger: DataFrame, saved_keys: DataFrame, batch_size: int = 100) -> DataFrame:
    """Per week: pending keys of the latest list, batches needed (rounded up) and the start batch."""
    latest = latest_checkpoint_with_size(ledger, saved_keys)
    return latest.select(
        "snapshot_date",
        "pending_keys",
        ((F.col("pending_keys") + (batch_size - 1)) / F.lit(batch_size)).cast("bigint").alias("batches"),
        F.col("batch").alias("start_batch"),
    )


def assign_batches(keys: DataFrame, batch_size: int = 100, start_col: str = "start_batch") -> DataFrame:
    """Number each week's keys in key order and cut them into batches of ``batch_size``.

    ``batch = start + (position - 1) div batch_size``; positions come from a distributed sort.
    """
    numbered = number_rows(keys, ["snapshot_date"], key_order())
    batch = F.col(start_col) + ((F.col("position") - 1) / F.lit(batch_size)).cast("int")
    return numbered.withColumn("batch", batch.cast("int"))


def finished_ids(landed: DataFrame) -> DataFrame:
    """Per landed row its week, batch and app id read by value; stubs count as finished."""
    return landed.select("snapshot_date", "batch", id_by_value(F.col("store_appid")).alias("appid"))


def pending_keys(keys: DataFrame, finished: DataFrame) -> DataFrame:
    """Key rows whose appid is not finished; repeats on the left survive.

    The match is null-safe: a NULL key counts as finished when some finished id is NULL. Spark
    plans ``<=>`` as an equi-join, so this is a hash or sort-merge anti-join, not a nested loop.
    """
    done = finished.select(F.col("appid").alias("_done")).distinct()
    return keys.join(done, keys["appid"].eqNullSafe(done["_done"]), "left_anti")


def decide_responses(classified: DataFrame, bodies: bool = True) -> DataFrame:
    """One row per (snapshot_date, appid): counts and the decisive response, if any.

    The decision is the latest decisive response by ``requested_at``, ties going to ok, then
    unavailable. It carries the winning body so its payload can be read afterwards, unless
    ``bodies`` is off, which keeps them out of the shuffle.
    """
    body = F.col("body") if bodies else F.lit(None).cast("string").alias("body")
    rank = decision_rank(F.col("outcome"))
    order = F.when(F.col("outcome").isin(*DECISIVE), F.struct(F.col("requested_at"), rank))
    agg = classified.groupBy("snapshot_date", "appid").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("outcome") == "throttled").alias("throttled"),
        F.max_by(F.struct("outcome", "requested_at", body), order).alias("_d"),
    )
    return agg.select(
        "snapshot_date", "appid", "responses", "throttled",
        F.coalesce(F.col("_d.outcome"), F.lit(PENDING)).alias("outcome"),
        F.col("_d.requested_at").alias("decided_at"),
        F.col("_d.body").alias("body"),
    )
