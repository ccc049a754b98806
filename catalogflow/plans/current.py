"""A current catalogue table keyed by app id, kept up to date by idempotent upserts.

Each upsert merges new landed rows into the latest version and writes the result as the next
version folder (``version=N``); readers take the highest version. Merging picks, per app, the
non-stub row of the latest week and highest batch (else the latest stub), so upserting a week
twice, or weeks out of order, leaves the same one row per app.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.operators.catalog_stats import current_state_candidates, merge_current_state

CURRENT_SCHEMA = "appid bigint, snapshot_date date, batch int, name string, type string, is_stub boolean"


class CurrentTable:
    def __init__(self, spark: SparkSession, root: str, partitions: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.version = self._stored_version()

    def _stored_version(self) -> int:
        """The newest version already written under the root, 0 when there is none."""
        try:
            newest = self.spark.read.parquet(self.root).agg(F.max("version")).collect()[0][0]
        except AnalysisException:
            return 0
        return int(newest or 0)

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"

    def read(self) -> DataFrame:
        if self.version == 0:
            return self.spark.createDataFrame([], CURRENT_SCHEMA)
        try:
            return self.spark.read.schema(CURRENT_SCHEMA).parquet(self._path(self.version))
        except AnalysisException:
            return self.spark.createDataFrame([], CURRENT_SCHEMA)

    def upsert(self, landed: DataFrame) -> None:
        """Merge landed catalogue rows (declared columns, week and batch) into the table."""
        merged = merge_current_state(self.read().unionByName(current_state_candidates(landed)))
        nxt = self.version + 1
        merged.repartition(self.partitions, "appid").write.mode("overwrite").parquet(self._path(nxt))
        self.version = nxt
