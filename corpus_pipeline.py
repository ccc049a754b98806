"""From crawled documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept, and the folder of tables.
All but the last return documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm import exact_duplicates, language, near_duplicates, packing, repeated_passages
from catalogflow.llm.inputs import documents, tokenizer_json
from catalogflow.workspace import written


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.keep_identified(docs, language.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out that stand in an earlier document, and documents that were nothing else."""
    found = repeated_passages.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[columns[c].alias(c) if c in columns else F.col(f"doc.`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what remains into sequences of 2048 tokens, one row per piece of a document."""
    return packing.pack(docs, tokenizer_json("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``. Each stage's result is stored before the next."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
