"""Near duplicates by Order MinHash, verified by banded alignment.

A text's sketch takes its lowest-hashed runs of five words, each labelled with its occurrence, and
keeps them in the order of the text. Two texts share a sketch only where they agree in words and
order. Short texts have more sketches, of fewer runs, so that texts with different numbers of runs can
meet. Texts that share one of their sketches are candidates:

1. Copies of one text are handled once, by a representative.
2. In each group of texts with one sketch, all are compared with the most central one: the text whose
   sketches are shared most, which in a family of edited copies is the one with the fewest edits.
3. Where a small group still holds several components, all pairs of texts from different components
   are compared.
4. For the texts of large groups that still hold several components, an exact filter finds the pairs:
   two similar texts share one of their rarest runs. Texts with a rare run in common are compared with
   their most central one first, then with all texts of other components. Pages that share no more
   than a template have no rare run in common, so the work grows with the texts, not with their pairs.

A pair is similar if its runs of five words have a Jaccard similarity of at least 0.8, and the words
align in order to the same degree.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.hashing import Words, gap_bytes, mix, runs
from catalogflow.llm.inputs import documents, pick_rows, text_digest
from catalogflow.operators.components import connected_components
from catalogflow.workspace import written

_GAPS = gap_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))
_SEED = np.uint64(0xA0761D6478BD642F)
# Runs are counted by the first bits of their hash.
_SLOT_BITS = 20
# The smallest number of runs of each size level. Within a level, numbers differ by at most 5%.
_LEVELS = np.unique((1.05 ** np.arange(570)).astype(np.int64))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; the whole text if it is shorter."""
    return runs(words, min(size, len(words))) if len(words) else np.zeros(0, np.uint64)


def label_occurrences(values: np.ndarray) -> np.ndarray:
    """Hashes that differ between the first, second, ... occurrence of a value."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    place = np.arange(len(values))
    first = np.maximum.accumulate(np.where(np.concatenate([[True], ordered[1:] != ordered[:-1]]), place, 0))
    labelled = np.empty_like(values)
    labelled[order] = mix(ordered + (place - first).astype(np.uint64) * _SEED)
    return labelled


def order_sketches(runs_of_words: np.ndarray, sketches: int, runs_each: int) -> np.ndarray:
    """Order MinHash: for each hash function, the lowest labelled runs in the order of the text."""
    if not len(runs_of_words):
        return np.zeros(0, np.int64)
    labelled = label_occurrences(runs_of_words)
    seeds = mix(np.arange(1, sketches + 1, dtype=np.uint64) * _SEED)[:, None]
    n = min(runs_each, len(labelled))
    lowest = np.empty((sketches, n), np.int64)
    step = max(1, 200_000 // len(labelled))  # so many hash functions fit into little memory
    for i in range(0, sketches, step):
        part = seeds[i : i + step]
        hashed = (labelled[None, :] ^ part) * (part | np.uint64(1))
        lowest[i : i + step] = np.sort(np.argpartition(hashed, n - 1, axis=1)[:, :n], axis=1)
    chosen = runs_of_words[lowest]
    sketch = seeds[:, 0].copy()
    for i in range(n):
        sketch = mix(sketch ^ chosen[:, i])
    return sketch.view(np.int64)


def text_sketches(runs_of_words: np.ndarray, sketches: int, runs_each: int) -> np.ndarray:
    """The sketches of a text: for one of up to 40 runs also twelve of two runs each."""
    found = order_sketches(runs_of_words, sketches, runs_each)
    if len(runs_of_words) > 40:
        return found
    return np.concatenate([found, order_sketches(runs_of_words, 12, 2)])


def aligned(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the longest common subsequence makes up that share of both texts.

    The band of diagonals around the main one grows by one for each inserted or deleted word, and
    stops at the number of those that the similarity allows.
    """
    most = int((1 - similarity) * (len(a) + len(b)) + 1e-9)
    goal = len(a) - len(b)
    differences: dict[int, list[int]] = {}

    def slide(diagonal: int, x: int) -> int:
        """The next place on the diagonal (x in a, x - diagonal in b) where words differ."""
        if diagonal not in differences:
            start, stop = max(0, diagonal), min(len(a), len(b) + diagonal)
            unequal = a[start:stop] != b[start - diagonal : stop - diagonal]
            differences[diagonal] = [*(np.flatnonzero(unequal) + start).tolist(), max(start, stop)]
        ends = differences[diagonal]
        return ends[min(bisect_left(ends, x), len(ends) - 1)]

    reach = {1: 0}
    for edits in range(most + 1):
        for d in range(-edits, edits + 1, 2):
            if not -len(b) <= d <= len(a):
                continue
            left, up = reach.get(d - 1, -1), reach.get(d + 1, -1)
            x = left + 1 if d == edits or (d != -edits and left >= up) else up
            x = min(max(x, d, 0), len(a))
            reach[d] = slide(d, x)
        if reach.get(goal, -1) >= len(a):
            return True
    return False


def similar(a: np.ndarray, b: np.ndarray, size: int, similarity: float) -> bool:
    first, second = np.unique(shingles(a, size)), np.unique(shingles(b, size))
    shared = len(np.intersect1d(first, second, assume_unique=True))
    return shared >= similarity * (len(first) + len(second) - shared) and aligned(a, b, similarity)


def run_slots(runs_of_words: np.ndarray) -> np.ndarray:
    return (runs_of_words >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def rare_runs(distinct: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs by which a text meets all similar ones: runs, the text's level, the other text's level.

    Similar texts of n and m runs share at least s = similarity / (1 + similarity) * (n + m) of them. With
    all runs in one order, the first n - s + 1 of one text and m - s + 1 of the other then have one in
    common. The order begins with the runs that the fewest texts hold.
    """
    n = len(distinct)
    ordered = distinct[np.lexsort((distinct, counts[run_slots(distinct)]))]
    least, most = int(np.ceil(similarity * n - 1e-9)), int(n / similarity + 1e-9)
    own, first, last = np.searchsorted(_LEVELS, [n, max(least, 1), most], "right") - 1
    levels = np.arange(first, last + 1)
    shared = np.ceil(similarity / (1 + similarity) * (n + np.maximum(_LEVELS[levels], least)) - 1e-9).astype(np.int64)
    taken = np.clip(n - shared + 1, 1, n)
    places = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
    return ordered[places], np.full(len(places), own), np.repeat(levels, taken)


def _slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Neighbours of about ``most`` bytes together; a longer text is alone."""
    block = np.cumsum(sizes) // most
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    yield from map(slice, starts.tolist(), [*starts[1:].tolist(), len(sizes)])


def _profiles(docs: DataFrame, id_col: str, text_col: str, size: int, sketches: int, runs_each: int) -> DataFrame:
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        text_digest(text_col).alias("digest"),
        F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"),
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            for part in _slices(sizes, 500_000):
                part = batch.slice(part.start, part.stop - part.start)
                found = Words(part.column("text").cast(pa.binary()).to_pylist(), _GAPS)
                words = np.split(found.hashes, found.firsts[1:])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("row"),
                        part.column("digest"),
                        pa.array([int(runs(w, len(w)).view(np.int64)[0]) if len(w) else None for w in words], pa.int64()),
                        pa.array([len(w) for w in words], pa.int64()),
                        pa.array([text_sketches(shingles(w, size), sketches, runs_each) for w in words], pa.list_(pa.int64())),
                        pa.array([(w >> np.uint64(32)).astype("<u4").tobytes() for w in words], pa.binary()),
                    ],
                    ["id", "row", "digest", "whole", "n_words", "sketches", "words"],
                )

    schema = f"id {dict(rows.dtypes)['id']}, row long, digest string, whole long, n_words long, sketches array<long>, words binary"
    return rows.mapInArrow(read, schema)


def _similar_pairs(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs (a, b) of rows whose words are similar."""
    a = texts.select(F.col("row").alias("a"), F.col("words").alias("words_a"))
    b = texts.select(F.col("row").alias("b"), F.col("words").alias("words_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [similar(_read_words(x), _read_words(y), size, similarity) for x, y in zip(batch.column("words_a"), batch.column("words_b"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(found, pa.bool_()))

    return pairs.join(a, "a").join(b, "b").select("a", "b", "words_a", "words_b").mapInArrow(verify, "a long, b long")


def _read_words(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_py(), "<u4").astype(np.uint64)


def _open_groups(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """The groups that hold several components, with each text's ``component`` and the largest, ``main``."""
    members = groups.join(joined.withColumnRenamed("node", "text"), "text", "left")
    members = members.withColumn("component", F.coalesce("component", "text"))
    sizes = members.groupBy("place", "sketch", "component").agg(F.count(F.lit(1)).alias("size"))
    found = sizes.groupBy("place", "sketch").agg(F.max(F.struct("size", "component")).alias("most"), F.count(F.lit(1)).alias("components"))
    found = found.where("components > 1").select("place", "sketch", F.col("most.component").alias("main"))
    return members.join(found, ["place", "sketch"])


def _rare_run_entries(texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """For each text (text, central, outside, words) the keys of its rare runs that others may hold.

    Two similar texts have an entry each where ``key`` of one is ``other_key`` of the other. ``pieces``
    grows with the number of texts that hold the run.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            for value in batch.column("words"):
                np.add.at(total, run_slots(np.unique(shingles(_read_words(value), size))), 1)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["slot", "n"])

    held = texts.select("words").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _SLOT_BITS, np.int64)
    counts[held.column("slot").to_numpy()] = held.column("n").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found, own, other = rare_runs(np.unique(shingles(_read_words(batch.column("words")[i]), size)), shared.value, similarity)
                n = shared.value[run_slots(found)]
                found, own, other, n = (x[n > 1] for x in (found, own.astype(np.uint64), other.astype(np.uint64), n))
                key, other_key = (mix(found ^ mix(a << np.uint64(32) | b)).view(np.int64) for a, b in ((own, other), (other, own)))
                same = batch.slice(i, 1).select(["text", "central", "outside"]).take(pa.array(np.zeros(len(n), np.int64)))
                columns = [*same.columns, pa.array(key), pa.array(other_key), pa.array(1 + n // 1000)]
                yield pa.RecordBatch.from_arrays(columns, ["text", "central", "outside", "key", "other_key", "pieces"])

    return texts.mapInArrow(read, "text long, central long, outside boolean, key long, other_key long, pieces long")


def mark_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    similarity: float = 0.8,
    sketches: int = 26,
    runs_each: int = 5,
    small_group: int = 32,
) -> DataFrame:
    """One row per row: id, ``class_id``, ``class_size``, ``kept`` and the text's ``digest``.

    ``class_id`` is the lowest id of all documents that similar ones connect, and that document is
    kept; of repeated rows with one id and text exactly one. Words are compared without case and
    ASCII punctuation. A text without words is alone in its class. Rows without id are kept only if
    their whole class has none. A pair at the limit shares no sketch, and is missed, less than
    eight times in 100,000, and about three times if it is long. In groups of up to ``small_group`` texts, all pairs that are not yet connected
    are compared; in larger ones, those that share a rare run, as all similar ones do.
    """
    rows = written(_profiles(docs, id_col, text_col, size, sketches, runs_each), "text-profiles")
    best = F.struct(F.col("id").isNull().alias("unknown"), "id", "row")
    with_words = rows.where("n_words > 0")
    texts = with_words.groupBy("whole", "n_words").agg(F.min(best).alias("best"))
    texts = written(texts.select("whole", "n_words", F.col("best.row").alias("text")), "distinct-texts")

    # The texts of each sketch that several share.
    entries = rows.join(texts.select(F.col("text").alias("row")), "row")
    entries = entries.select(F.col("row").alias("text"), F.posexplode("sketches").alias("place", "sketch"))
    shared = entries.groupBy("place", "sketch").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = written(entries.join(shared, ["place", "sketch"]), "sketch-groups")
    central = groups.groupBy("text").agg(F.sum("n").alias("central"))
    groups = groups.join(central, "text")
    by_centre = F.max(F.struct("central", F.xxhash64("text").alias("order"), "text"))
    leaders = groups.groupBy("place", "sketch").agg(by_centre.alias("leader"))
    with_leader = groups.join(leaders, ["place", "sketch"]).withColumn("leader", F.col("leader.text"))
    involved = groups.select(F.col("text").alias("row")).distinct()
    words = written(rows.select("row", "words").join(involved, "row"), "compared-texts")

    pairs = with_leader.where("text != leader").select(F.least("text", "leader").alias("a"), F.greatest("text", "leader").alias("b")).distinct()
    links = written(_similar_pairs(pairs, words, size, similarity), "similar-texts")
    joined = connected_components(links)

    # What the centres did not join.
    members = written(_open_groups(groups, joined), "open-groups")
    small = members.where(F.col("n") <= small_group)
    one = small.where("component != main").select("place", "sketch", F.col("text").alias("a"), F.col("component").alias("component_a"))
    other = small.select("place", "sketch", F.col("text").alias("b"), F.col("component").alias("component_b"), "main")
    differ = (F.col("component_a") != F.col("component_b")) & ((F.col("component_b") == F.col("main")) | (F.col("a") < F.col("b")))
    rest = one.join(other, ["place", "sketch"]).where(differ).select("a", "b")

    large = members.where(F.col("n") > small_group).groupBy("text").agg(F.first("central").alias("central"), F.max(F.col("component") != F.col("main")).alias("outside"))
    large = large.join(words.withColumnRenamed("row", "text"), "text")
    entries = written(_rare_run_entries(large, size, similarity), "rare-runs")
    alike = entries.where("key = other_key")
    centres = alike.groupBy("key").agg(by_centre.alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", F.col("leader.text").alias("b"))
    rest = rest.unionAll(alike.join(centres, "key").where("text != b").select(F.col("text").alias("a"), "b"))
    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    rest = written(rest.select(ordered).distinct().join(pairs, ["a", "b"], "left_anti"), "more-pairs")
    # Pairs that were compared before were not similar, or are connected.
    more = written(_similar_pairs(rest, words, size, similarity), "similar-texts")
    if not more.isEmpty():
        links = links.unionAll(more)
        joined = connected_components(links)

    # Entries of a run that many texts hold are spread over pieces, and each outside text visits all.
    entries = entries.join(joined.withColumnRenamed("node", "text"), "text", "left").withColumn("component", F.coalesce("component", "text"))
    one = entries.where("outside").select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"), F.col("text").alias("a"), F.col("component").alias("component_a"))
    other = entries.select(F.col("other_key").alias("key"), F.pmod(F.xxhash64("text"), "pieces").alias("piece"), F.col("text").alias("b"), F.col("component").alias("component_b"))
    last = one.join(other, ["key", "piece"]).where("component_a != component_b").select(ordered).distinct()
    last = last.join(pairs.unionAll(rest), ["a", "b"], "left_anti")
    more = written(_similar_pairs(last, words, size, similarity), "similar-texts")
    if not more.isEmpty():
        joined = connected_components(links.unionAll(more))

    classes = texts.join(joined.withColumnRenamed("node", "text"), "text", "left")
    classes = classes.select("whole", "n_words", F.coalesce("component", "text").alias("class"))
    narrow = rows.select("id", "row", "digest", "whole", "n_words")
    found = narrow.join(classes, ["whole", "n_words"], "left").withColumn("class", F.coalesce("class", "row"))
    found = found.select("id", "row", "digest", "class")
    leaders = found.groupBy("class").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("class_size"))
    return found.join(leaders, "class").select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "digest",
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_near_copies` keeps, with all their columns."""
    kept = mark_near_copies(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("id"), "digest")
    return pick_rows(docs, kept, id_col, text_col)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of its near copies and whether it is the one that stays."""
    return mark_near_copies(documents(spark, folder)).drop("digest")
