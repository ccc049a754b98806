"""Scans of the landed catalogue.

The catalogue is landed as Parquet batches whose columns drift: a column no record of a batch had
is missing from that batch's file. Reading by the declared schema keeps every batch readable and
makes absent columns NULL; reading with the inferred, merged schema reports what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogflow.schemas import CATALOG_COLUMNS, CATALOG_PARTITIONS, CATALOG_SCHEMA


def _declared_with(extra: list[str]) -> T.StructType:
    parts = dict(CATALOG_PARTITIONS)
    return T.StructType(CATALOG_SCHEMA.fields + [T.StructField(c, parts[c], True) for c in extra])


def scan_declared(spark: SparkSession, *paths: str) -> DataFrame:
    """Every landed row, the 33 declared text columns only, values unchanged."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(*paths).select(*CATALOG_COLUMNS)


def scan_history(spark: SparkSession, *paths: str) -> DataFrame:
    """Every landed week as one bag; each row keeps the week (``snapshot_date``) it was landed in."""
    return (
        spark.read.schema(_declared_with(["snapshot_date"])).parquet(*paths)
        .select(*CATALOG_COLUMNS, "snapshot_date")
    )


def scan_snapshot(spark: SparkSession, week, *paths: str) -> DataFrame:
    """One landed week with its batch numbers; the week filter reaches the scan and prunes the rest."""
    return (
        spark.read.schema(_declared_with(["snapshot_date", "batch"])).parquet(*paths)
        .where(F.col("snapshot_date") == F.lit(week).cast("date"))
        .select(*CATALOG_COLUMNS, "batch")
    )


def scan_landed(spark: SparkSession, *paths: str) -> DataFrame:
    """Declared columns plus ``snapshot_date`` and ``batch``, for operators that need both."""
    return (
        spark.read.schema(_declared_with(["snapshot_date", "batch"])).parquet(*paths)
        .select(*CATALOG_COLUMNS, "snapshot_date", "batch")
    )


_WEEK_FOLDER_FILE = r"/(\d{4}-\d{2}-\d{2})/[^/]*_batch-(\d+)\.parquet$"


def scan_week_folders(spark: SparkSession, archive: str) -> DataFrame:
    """Declared columns, week and batch of an archive that names neither as a partition.

    Its week folders are plain dates (``2026-11-16``), and the batch number ends the file name
    (``..._batch-7.parquet``). Other files, such as saved key lists in subfolders, are left out.
    """
    files = spark.read.schema(CATALOG_SCHEMA).option("recursiveFileLookup", "true")
    path = F.col("_metadata.file_path")
    return (
        files.option("pathGlobFilter", "*_batch-*.parquet").parquet(archive).where(path.rlike(_WEEK_FOLDER_FILE))
        .select(
            *CATALOG_COLUMNS,
            F.regexp_extract(path, _WEEK_FOLDER_FILE, 1).cast("date").alias("snapshot_date"),
            F.regexp_extract(path, _WEEK_FOLDER_FILE, 2).cast("int").alias("batch"),
        )
    )


def scan_inferred(spark: SparkSession, *paths: str) -> DataFrame:
    """Every stored column of every row, with the schema merged from all files."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of a frame's schema: position from 1, name and Spark simple type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
