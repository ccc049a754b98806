"""The append-only checkpoint ledger of the weekly lookup.

An entry ``(seq, snapshot_date, written_at, pending_path, batch)`` says: for this week, the keys
still to fetch are the saved list named ``pending_path``, and the next batch is ``batch``. Entries
and saved lists are only ever appended; the latest entry of a week is the one with the highest
``seq``. A store may start from an existing ledger and saved lists (``seed_folder``), which it
reads but never rewrites.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow import tables
from catalogflow.schemas import LEDGER_SCHEMA, SAVED_KEYS_SCHEMA
from catalogflow.sources.landing import read_or_empty


class Ledger:
    def __init__(self, spark: SparkSession, root: str, seed_folder: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_folder = seed_folder

    @property
    def entries_path(self) -> str:
        return f"{self.root}/entries"

    @property
    def lists_path(self) -> str:
        return f"{self.root}/saved_keys"

    def entries(self) -> DataFrame:
        own = read_or_empty(self.spark, self.entries_path, LEDGER_SCHEMA).select(*LEDGER_SCHEMA.fieldNames())
        if self.seed_folder:
            own = tables.ingest_ledger(self.spark, self.seed_folder).unionByName(own)
        return own

    def saved_keys(self) -> DataFrame:
        # The ``list_seq`` partition column is dropped by the select.
        own = read_or_empty(self.spark, self.lists_path, SAVED_KEYS_SCHEMA).select(*SAVED_KEYS_SCHEMA.fieldNames())
        if self.seed_folder:
            own = tables.saved_keys(self.spark, self.seed_folder).unionByName(own)
        return own

    def append(self, week: dt.date, pending: DataFrame, next_batch: int) -> dict:
        """Save ``pending`` (appid, name) as a new list, then append the entry naming it.

        The list is written first: an entry never names a list that is not there.
        """
        top = self.entries().agg(F.max("seq")).collect()[0][0]
        seq = (top or 0) + 1
        path = f"checkpoints/{week.isoformat()}/remaining_{seq:07d}.parquet"
        # Lists are stored per entry number, each in a folder that its write replaces: if a run stopped
        # after saving its list but before logging the entry, the rerun (which takes the same number)
        # replaces that list instead of adding to it.
        keys = pending.select(F.lit(path).alias("list_path"), "appid", "name")
        keys.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.lists_path}/list_seq={seq}")
        entry = self.spark.createDataFrame(
            [(seq, week, path, int(next_batch))], "seq bigint, snapshot_date date, pending_path string, batch int"
        ).select("seq", "snapshot_date", F.current_timestamp().alias("written_at"), "pending_path", "batch")
        entry.coalesce(1).write.mode("append").parquet(self.entries_path)
        return {"seq": seq, "pending_path": path, "batch": int(next_batch)}
