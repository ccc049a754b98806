"""Reading the corpus tables, shared by the operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogflow.tables import table_path

# Words are runs of anything but these: the space and the five ASCII control spaces.
WORD_GAP = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON file as text; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def text_digest(text_col: str) -> Column:
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def pick_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (id, digest), with all their columns.

    Repeated rows with one id and text can't be told apart by name: as many of them are returned as
    ``kept`` has rows for, which is one.
    """
    kept = kept.select(F.col("id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(id_col).alias("id"),
        text_digest(text_col).alias("digest"),
    )
    found = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")))
    again = Window.partitionBy("id", "digest").orderBy(F.lit(1))
    return found.withColumn("place", F.row_number().over(again)).where("place = 1").select("doc.*")


def join_skewed(rows: DataFrame, table: DataFrame, key: str, copies: str, most_hot: int = 1000) -> DataFrame:
    """``rows`` left-joined with ``table`` on ``key``, which is unique there and stands ``copies`` times in ``rows``.

    Keys of more than one in ``most_hot`` rows are fewer than ``most_hot``, so they are broadcast. All other
    keys are too rare to burden a task. Rows without key have nothing to join.
    """
    total = table.agg(F.sum(copies)).first()[0] or 0
    hot = F.col(copies) * most_hot > total
    first = rows.join(F.broadcast(table.where(hot).withColumn("_hot", F.lit(True))), key, "left")
    done = F.col("_hot").isNotNull() | F.col(key).isNull()
    rest = first.where(~done).select(*rows.columns).join(table.where(~hot), key, "left")
    return first.where(done).drop("_hot").unionByName(rest)
