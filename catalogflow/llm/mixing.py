"""Mixing sources to target weights by pivotal rounding.

Each source gets a target, a share of the words to take. A document of that source should then be taken
``target / source size`` times, which is rarely a whole number. The whole part is taken anyway. Of the
fractions, two documents at a time duel: words move from one to the other, in a random direction that
keeps both expectations, until one of the two is taken in full or not at all. The other goes on to the
next duel. No words are lost, so a source's sum stays at its target.

Duels run in small groups of documents at once. The one document that each group leaves open meets those of
other groups a level higher, in a tree, until a source has one left. Of that one the beginning is taken,
as many words as are missing. Groups follow from the documents alone, so a rerun on other machines
gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.inputs import documents
from catalogflow.operators.ordering import number_rows
from catalogflow.workspace import written

_WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_copies: float) -> DataFrame:
    """The ``target`` of each source of ``sizes`` (source, source_size).

    Sources in order of their name, null last, have the weights in turn. They share ``total_share`` of
    all words by weight, but none gets more than ``most_copies`` times its size. What is over is shared
    again by weight among the others, until none is above.
    """
    numbered = number_rows(sizes, [], [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    rows = written(numbered.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_copies).alias("most")), "source-weights")
    wanted = (rows.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level, below = 0.0, -1
    while True:
        # ``level`` words for each unit of weight; it rises as more sources reach their limit.
        full = F.col("most") <= F.col("weight") * level
        sums = rows.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("given"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weights"),
            F.count_if(full).alias("full"),
        ).first()
        if sums["full"] == below or not sums["weights"]:
            break
        level, below = (wanted - sums["given"]) / sums["weights"], sums["full"]
    return rows.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _uniform(a: int, b: int, level: int) -> float:
    """A number from 0 to 1 that depends on the duel alone."""
    x = (a * 0x9E3779B97F4A7C15 + b * 0xC2B2AE3D27D4EB4F + level * 0x165667B19E3779F9) & 0xFFFFFFFFFFFFFFFF
    x = (x ^ x >> 33) * 0xFF51AFD7ED558CCD & 0xFFFFFFFFFFFFFFFF
    x = (x ^ x >> 33) * 0xC4CEB9FE1A85EC53 & 0xFFFFFFFFFFFFFFFF
    return (x ^ x >> 33) / 2**64


def duel(size_a: int, part_a: float, size_b: int, part_b: float, chance: float) -> tuple[float, float]:
    """Move words between two documents, of which ``part`` words each are to be taken, until one is settled."""
    to_b, to_a = min(part_a, size_b - part_b), min(part_b, size_a - part_a)
    if chance * (to_a + to_b) >= to_a:
        part_b, part_a = duel(size_b, part_b, size_a, part_a, 0.0)
        return part_a, part_b
    return (0.0 if to_b == part_a else part_a - to_b), (float(size_b) if to_b == size_b - part_b else part_b + to_b)


def _duels(rows: DataFrame, level: int) -> DataFrame:
    """Settle all but one of the open documents of each group. ``part`` becomes the words taken of it."""
    spread = rows.repartition("source", "group").sortWithinPartitions("source", "group", "order", "size")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, schema = None, None
        for batch in batches:
            schema, done = batch.schema, []
            for row in batch.to_pylist():
                if waiting is not None and (waiting["source"], waiting["group"]) != (row["source"], row["group"]):
                    done.append(waiting | {"open": True})
                    waiting = None
                if waiting is not None and 0 < row["part"] < row["size"]:
                    chance = _uniform(waiting["order"], row["order"], level)
                    waiting["part"], row["part"] = duel(waiting["size"], waiting["part"], row["size"], row["part"], chance)
                    if not 0 < waiting["part"] < waiting["size"]:
                        done.append(waiting)
                        waiting = None
                if waiting is None and 0 < row["part"] < row["size"]:
                    waiting = row
                else:
                    done.append(row)
            yield pa.RecordBatch.from_pylist(done, schema)
        if waiting is not None:
            yield pa.RecordBatch.from_pylist([waiting | {"open": True}], schema)

    return spread.mapInArrow(settle, spread.schema)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    most_copies: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    group_size: int = 4096,
) -> DataFrame:
    """One row per row: id, ``size`` in words, ``source_size``, ``target`` and ``taken`` words.

    A document is taken ``taken / size`` times: a whole number of times, but for one document of each
    source, of which a part is taken. None is taken more than ``most_copies`` times. A null text has no
    words. Rows without source are a source of their own, and repeated rows are documents like others.
    """
    order = F.xxhash64(id_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"), order.alias("order"))
    rows = written(rows, "document-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sizes.drop("n"), weights, total_share, most_copies)
    targets = targets.join(sizes.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s")))
    targets = targets.select("s", "source_size", "target", F.ceil(F.col("n") / group_size).alias("groups"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    found = rows.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("whole", F.floor(rate).cast("long"))
    found = found.select(
        "id", "source", "size", "source_size", "target", F.col("size") * F.col("whole"), (rate - F.col("whole")) * F.col("size"),
        "order", F.pmod("order", "groups").cast("long"), F.lit(False),
    ).toDF("id", "source", "size", "source_size", "target", "base", "part", "order", "group", "open")

    level, settled = 0, []
    while True:
        found = written(_duels(found, level), "duels")
        settled.append(found.where(~F.col("open")))
        left = found.where("open")
        if (left.agg(F.max("group")).first()[0] or 0) == 0:
            settled.append(left)
            break
        level += 1
        found = left.withColumn("group", F.floor(F.col("group") / group_size)).withColumn("open", F.lit(False))
    taken = settled[0]
    for more in settled[1:]:
        taken = taken.unionAll(more)
    return taken.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("base") + F.round("part")).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's target."""
    return mix_sources(documents(spark, folder))
