"""Removing passages that stand earlier in the corpus, found with a count-min prefilter.

A window of ``window`` words is removed wherever its words also start earlier. Most windows are
unique, and a sketch keeps those out of the exact search:

1. Documents are dealt into blocks by a hash. Each block sketches its windows: every window has an
   anchor, the run of ``anchor`` words in it with the lowest hash, so equal windows have equal
   anchors. The block counts the places of its anchors in the cells of a count-min row.
2. The sketches of all blocks are added up. A cell may count several anchors, so counts can be too
   high but never too low. Each block gets back its cells with a count of two or more.
3. The windows anchored in such cells are grouped exactly, by 128 bits of hash, and the earliest
   place of each is sent back to its block. All other windows of those cells are removed.

Nothing is broadcast and no group is gathered: a passage in a third of all documents reaches the
exact search once from each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.hashing import Words, runs
from catalogflow.llm.inputs import WORD_GAP, documents

_OTHER_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _leftmost_lowest(values: np.ndarray, n: int) -> np.ndarray:
    """For each run of ``n`` values, the place of its lowest one; of equal ones the first."""
    place, width = np.arange(len(values)), 1
    while width < n:
        step = min(width, n - width)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        width += step
    return place


class _Block:
    """The distinct documents of a block in ascending order, with their windows."""

    def __init__(self, table: pa.Table, window: int, anchor: int, width: int):
        order = pc.sort_indices(table, [("id", "ascending"), ("key", "ascending")], null_placement="at_start")
        keys = table["key"].combine_chunks().to_numpy()[order.to_numpy()]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        self.rows = order.to_numpy()[new]  # a row of the table for each distinct document
        self.document_of_row = np.empty(len(keys), np.int64)
        self.document_of_row[order.to_numpy()] = np.cumsum(new) - 1
        self.keys = keys[new]
        self.texts = [t or b"" for t in table["text"].cast(pa.binary()).take(pa.array(self.rows)).to_pylist()]
        self.words = w = Words(self.texts)
        self.document = np.repeat(np.arange(len(self.texts)), w.counts)
        # Places where a window begins and stays inside its document.
        last = len(w.hashes) - window + 1
        self.places = np.flatnonzero(self.document[:last] == self.document[window - 1 :]) if last > 0 else np.zeros(0, np.int64)
        grams = runs(w.hashes, anchor)
        lowest = _leftmost_lowest(grams, window - anchor + 1) if last > 0 else np.zeros(0, np.int64)
        self.anchors = lowest[self.places]
        self.cells = (grams >> np.uint64(64 - width)).astype(np.int64)

    def candidates(self, repeated_cells: np.ndarray) -> np.ndarray:
        return self.places[np.isin(self.cells[self.anchors], repeated_cells)]


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 20,
    anchor: int = 8,
    width: int = 36,
    blocks_per_partition: int = 8,
) -> DataFrame:
    """One row per row: ``doc`` (its other columns), ``text`` without repeats, ``n_words``, ``n_removed``.

    Words are runs of anything but ASCII white space. Earlier means in a row with a smaller id, null
    ids first, or further up in the same text; of rows with one id the order is fixed but arbitrary.
    Windows are judged on the whole input. Rows that repeat both id and text are one document and
    get the same result. What remains keeps its white space; a null text becomes an empty one.
    The sketch has 2 ** ``width`` cells, of which only those in use are stored.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*others).alias("doc"), F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("key"), text.alias("text"))
    block_of = lambda key: F.pmod(F.hash(key), F.lit(partitions * blocks_per_partition))
    # One shuffle of the texts; the three steps below read the same exchange.
    rows = rows.withColumn("block", block_of("key")).repartition(partitions, "block")
    id_type, doc_type = dict(rows.dtypes)["id"], rows.schema["doc"].dataType.simpleString()

    def sketch(table: pa.Table) -> pa.Table:
        found = _Block(table, window, anchor, width)
        cells, counts = np.unique(found.cells[np.unique(found.anchors)], return_counts=True)
        return pa.table({"block": pa.repeat(table["block"][0], len(cells)), "cell": cells, "n": counts})

    sketches = rows.groupBy("block").applyInArrow(sketch, "block int, cell long, n long")
    merged = sketches.groupBy("cell").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks"))
    repeated = merged.where("n > 1").select(F.explode("blocks").alias("block"), "cell")

    def find(table: pa.Table, cells: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"high": pa.array([], pa.int64()), "low": pa.array([], pa.int64()), "id": pa.array([], table.schema.field("id").type), "key": pa.array([], pa.int64()), "place": pa.array([], pa.int64())})
        found = _Block(table, window, anchor, width)
        places = found.candidates(cells["cell"].to_numpy())
        high, low = runs(found.words.hashes, window), runs(found.words.hashes, window, _OTHER_FACTOR)
        if len(places):
            high, low = high[places], low[places]
            order = np.lexsort((low, high))  # keeps equal windows in order
            new = np.concatenate([[True], (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])])
            first = np.sort(order[new])  # by document, so that its id and key compress well
            places, high, low = places[first], high[first], low[first]
        document = found.document[places]
        return pa.table(
            {
                "high": high[: len(places)].view(np.int64),
                "low": low[: len(places)].view(np.int64),
                "id": table["id"].take(pa.array(found.rows[document])),
                "key": found.keys[document],
                "place": places - found.words.firsts[document],
            }
        )

    windows = rows.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(find, f"high long, low long, id {id_type}, key long, place long")
    # Each block has a window once already, so it is dealt out without another aggregation before.
    earliest = windows.repartition("high").groupBy("high", "low").agg(F.min(F.struct("id", "key", "place")).alias("first")).select("first.key", "first.place")
    no_long = F.lit(None).cast("long")
    marks = earliest.select(block_of("key").alias("block"), no_long.alias("cell"), "key", "place")
    marks = marks.unionAll(repeated.select("block", "cell", no_long.alias("key"), no_long.alias("place")))

    def remove(table: pa.Table, marks: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"doc": table["doc"], "text": pa.array([], pa.string()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
        found = _Block(table, window, anchor, width)
        words = found.words
        is_cell = pc.is_valid(marks["cell"])
        copies = np.zeros(len(words.hashes) + 1, bool)
        copies[found.candidates(marks["cell"].filter(is_cell).to_numpy())] = True
        firsts = marks.filter(pc.invert(is_cell))
        by_key = np.argsort(found.keys)
        document = by_key[np.searchsorted(found.keys[by_key], firsts["key"].to_numpy())]
        copies[words.firsts[document] + firsts["place"].to_numpy()] = False
        # A word goes if a removed window began at it or at most window - 1 words before.
        begun = np.cumsum(copies[:-1])
        gone = begun - np.concatenate([np.zeros(min(window, len(begun)), np.int64), begun[:-window]]) > 0
        removed = np.bincount(found.document[gone], minlength=len(found.texts))
        texts = list(found.texts)
        for d in np.flatnonzero(removed):
            first, n, begin = words.firsts[d], words.counts[d], words.text_begins[d]
            edges = np.flatnonzero(np.diff(gone[first : first + n].astype(np.int8), prepend=0))
            # The text goes on where the first word after a removed run begins.
            cuts = [0, *(words.begins[first + edges] - begin).tolist()]
            if len(cuts) % 2:
                cuts.append(len(texts[d]))
            texts[d] = b"".join(texts[d][a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
        of_row = found.document_of_row
        return pa.table(
            {
                "doc": table["doc"],
                "text": pa.array(texts, pa.binary()).cast(pa.string()).take(pa.array(of_row)),
                "n_words": words.counts[of_row].astype(np.int64),
                "n_removed": removed[of_row].astype(np.int64),
            }
        )

    return rows.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(remove, f"doc {doc_type}, text string, n_words long, n_removed long")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts and a digest of the words that remain, joined by one space."""
    words = F.trim(F.regexp_replace("text", WORD_GAP, " "))
    return remove_repeats(documents(spark, folder)).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )
