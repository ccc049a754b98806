"""Exact duplicates by merging sorted runs of text digests up a tree.

Every row's text becomes a digest, and the rows are dealt into runs. A run holds each of its
digests once, sorted, with the row that stays and the number of rows behind it. Rounds then merge
``fan_in`` runs into one until each digest has a single entry. Merging is spread over the digests,
so no task ever holds a whole run, and a text that makes up a third of the corpus is one entry per
run before anything is joined to it. The winner goes back down the same way: to the runs, then to
the rows of each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.inputs import documents, pick_rows
from catalogflow.workspace import written

# Two texts count as equal only if all three agree.
_TEXT_KEY = ["digest", "check", "n_bytes"]


def _text_key(text: Column) -> list[Column]:
    text = F.coalesce(text, F.lit(""))
    return [
        F.sha2(text, 256).alias("digest"),
        F.xxhash64(text).alias("check"),
        F.octet_length(text).alias("n_bytes"),
    ]


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "largest",
    fan_in: int = 8,
    rounds: int = 2,
) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` says which id of equal texts stays, ``largest`` or ``smallest``. A null text equals an
    empty one. A row without id stays only if all rows of its group lack one. Of repeated rows with
    the same id and text exactly one is kept. An empty table gives an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be largest or smallest, not {keep!r}")
    rows = docs.select(F.col(id_col).alias("id"), *_text_key(F.col(text_col)))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    rows = written(rows.withColumn("run", F.pmod(F.xxhash64("id", "row"), F.lit(fan_in**rounds))), "digests")

    if keep == "largest":
        best = F.max
        candidate = F.struct(F.col("id").isNotNull().alias("known"), "id", "row")
    else:
        best = F.min
        candidate = F.struct(F.col("id").isNull().alias("unknown"), "id", "row")
    runs = rows.groupBy("run", *_TEXT_KEY).agg(best(candidate).alias("best"), F.count(F.lit(1)).alias("n"))
    runs = runs.sortWithinPartitions("run", "digest")

    merged = runs
    for _ in range(rounds):
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", *_TEXT_KEY)
            .agg(best("best").alias("best"), F.sum("n").alias("n"))
            .sortWithinPartitions("run", "digest")
        )
    winners = merged.select(*_TEXT_KEY, F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"), "n")
    per_run = runs.select("run", *_TEXT_KEY).join(winners, _TEXT_KEY)
    return rows.join(per_run, ["run", *_TEXT_KEY]).select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with all their columns."""
    kept = mark_copies(docs, id_col, text_col, keep).where("kept")
    return pick_rows(docs, kept.select(F.col(id_col).alias("id"), F.col("text_sha256").alias("digest")), id_col, text_col)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text; the largest id stays."""
    return mark_copies(documents(spark, folder), keep="largest")


# The result of exact_duplicates in DuckDB SQL.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
