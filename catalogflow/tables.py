"""Reading the raw and landed tables of one data folder by their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogflow.schemas import (
    DETAIL_RESPONSES_SCHEMA,
    LEDGER_SCHEMA,
    LISTING_PAGES_SCHEMA,
    SAVED_KEYS_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The table as the source of a file stream, be it one file or a folder of files.

    A stream takes a single file only by a pattern, so the name is written as a pattern of itself.
    """
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LISTING_PAGES_SCHEMA).parquet(table_path(folder, "listing_pages"))


def detail_responses(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DETAIL_RESPONSES_SCHEMA).parquet(table_path(folder, "detail_responses"))


def ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(table_path(folder, "ingest_ledger"))


def saved_keys(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SAVED_KEYS_SCHEMA).parquet(table_path(folder, "saved_keys"))


def catalog_batches_path(folder: str) -> str:
    return table_path(folder, "catalog_batches")
