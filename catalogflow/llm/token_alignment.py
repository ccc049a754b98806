"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so two tokens are linked where their byte ranges overlap, and places
where tokens of both end cut a text into groups. How often two ids are linked in the whole corpus tells
which tokens of the one vocabulary stand for a token of the other.

Copies cost nothing: documents are shuffled by their full text, each distinct text is tokenized and aligned
once, and its links count as often as it occurs. Texts are handled in blocks. A block sends each of its
distinct pairs of ids once, gets the corpus-wide counts back, and works out the measures of its texts,
which are then joined to the documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.inputs import documents, join_skewed, text_digest, tokenizer_json
from catalogflow.llm.token_units import UnitEncoder, batches_by_size, byte_characters, cut_before_spaces, library_encoder
from catalogflow.workspace import written

_MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def piece_encoder(processor) -> UnitEncoder:
    """A unit encoder on a sentencepiece model that puts a space before the text and keeps white space.

    No piece of such a model has a space after another character, so none spans two units.
    """
    space = processor.piece_to_id("▁")

    def cut(text: str) -> list[Hashable]:
        return cut_before_spaces(" " + text)[1:]

    def encode_new(units: list[Hashable]) -> list[Sequence[int]]:
        return [ids or [space] for ids in processor.encode(units, num_threads=1)]

    return UnitEncoder(cut, encode_new)


def byte_level_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if all(c in byte_of for c in token):
            found[i] = bytes(byte_of[c] for c in token)
    return found


def piece_bytes(processor) -> list[bytes]:
    """The bytes of each id of a sentencepiece model."""
    return [
        bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(processor.id_to_piece(list(range(processor.get_piece_size()))))
    ]


class Alignment:
    """The alignment of a batch of texts: measures by text, and ``links``, all linked pairs in order.

    A pair is one number, the first id times 2^32 plus the second. ``link_texts`` names each link's text.
    A text whose joined tokens are not a space and the text has no tokens.
    """

    def __init__(self, texts: Sequence[str], a: Side, b: Side):
        spaced = [" " + t for t in texts]
        raw = [t.encode("utf-8", "surrogatepass") for t in spaced]
        sides = [(a, *a.encoder.encode(spaced)), (b, *b.encoder.encode(texts))]
        ends = [side.sizes[ids] for side, ids, _ in sides]
        good = np.ones(len(texts), bool)
        for (side, ids, counts), size in zip(sides, ends, strict=True):
            joined, last = b"".join(map(side.token_bytes.__getitem__, ids.tolist())), 0
            stops = np.concatenate([[0], np.cumsum(size)])[np.cumsum(counts)]
            for i, stop in enumerate(stops.tolist()):
                good[i] &= bool(texts[i]) and joined[last:stop] == raw[i]
                last = stop
        sides = [(side, ids[np.repeat(good, counts)], np.where(good, counts, 0)) for side, ids, counts in sides]
        (_, ids_a, self.n_a), (_, ids_b, self.n_b) = sides
        ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
        text_ends = np.cumsum([len(r) if g else 0 for r, g in zip(raw, good, strict=True)])

        # Between two neighbouring ends of any tokens lies exactly one link.
        cuts = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        self.links = ids_a[at_a].astype(np.int64) << 32 | ids_b[at_b]
        self.link_texts = np.searchsorted(text_ends, cuts)
        self.n_links = np.bincount(self.link_texts, minlength=len(texts))
        common = cuts[(ends_a[at_a] == cuts) & (ends_b[at_b] == cuts)] if len(cuts) else cuts
        self.n_groups = np.bincount(np.searchsorted(text_ends, common), minlength=len(texts))

        # The groups as text: each token with the sign that follows it, a group's first side before its second.
        parts, places = [], []
        for place, (side, ids, tokens_end) in enumerate([(a, ids_a, ends_a), (b, ids_b, ends_b)]):
            group = np.searchsorted(common, tokens_end)
            last = common[group] == tokens_end if len(common) else np.zeros(0, bool)
            parts.append(side.with_sign[2 * ids.astype(np.int64) + last])
            places.append(2 * group + place)
        written_out = np.concatenate(parts)[np.argsort(np.concatenate(places), kind="stable")].tolist()
        self.groups, start = [], 0
        for n in (self.n_a + self.n_b).tolist():
            text = "".join(written_out[start : start + n])
            self.groups.append(hashlib.sha256(text[:-1].encode()).hexdigest() if n else "")
            start += n


class Side:
    """One tokenizer: its encoder, each id's bytes, and each id as text with a comma or a closing sign."""

    def __init__(self, encoder: UnitEncoder, token_bytes: list[bytes], closing: str):
        self.encoder, self.token_bytes = encoder, token_bytes
        self.sizes = np.array([len(b) for b in token_bytes], np.int64)
        self.with_sign = np.array([f"{i}{sign}" for i in range(len(token_bytes)) for sign in (",", closing)], object)


def load_sides(tokenizer: str, model: bytes) -> tuple[Side, Side]:
    import sentencepiece
    from tokenizers import Tokenizer

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    vocabulary = Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=False)
    first = library_encoder(tokenizer, keeps_spaces=True, plain_specials=True)
    return Side(first, byte_level_bytes(vocabulary), "|"), Side(piece_encoder(processor), piece_bytes(processor), ";")


_BLOCK = (
    "block long, digests array<string>, copies array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
    "n_links array<long>, groups array<string>, pairs array<long>, weights array<long>, links binary"
)


def _align_blocks(texts: DataFrame, load: Callable[[], tuple[Side, Side]], block_chars: int) -> DataFrame:
    """One row for each block of distinct texts (text, digest, copies), with its distinct ``pairs``.

    ``links`` holds the place of each link's pair in ``pairs``, text by text.
    """
    numbered = texts.withColumn("row", F.monotonically_increasing_id())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = load()
        for batch in batches:
            found = batch.column("text").to_pylist()
            for part in batches_by_size(found, block_chars):
                aligned = Alignment(found[part], *sides)
                pairs, links = np.unique(aligned.links, return_inverse=True)
                copies = batch.column("copies")[part]
                weights = np.bincount(links, copies.to_numpy()[aligned.link_texts], len(pairs)).astype(np.int64)
                lists = [copies, *[pa.array(x, pa.int64()) for x in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links)]]
                lists = [batch.column("digest")[part], *lists, pa.array(aligned.groups, pa.string()), pa.array(pairs), pa.array(weights)]
                columns = [batch.column("row")[part.start : part.start + 1]]
                columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
                columns.append(pa.array([links.astype("<u4").tobytes()], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _BLOCK.split(", ")])

    return numbered.mapInArrow(read, _BLOCK)


def _measure(key: tuple, blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """The measures of a block's texts, from the corpus-wide counts of its pairs."""
    block = {c: blocks.column(c)[0] for c in blocks.column_names}
    place = counts.column("place").to_numpy()
    totals, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    totals[place], best[place] = counts.column("total").to_numpy(), counts.column("best").to_numpy()
    links, n_links = np.frombuffer(block["links"].as_py(), "<u4"), block["n_links"].values.to_numpy()
    stops = np.concatenate([[0], np.cumsum(n_links)])
    of_text = lambda x: np.diff(np.concatenate([[0], np.cumsum(x[links])])[stops])
    lists = [block[c].values for c in ("digests", "copies", "n_a", "n_b", "n_groups", "n_links")]
    lists += [pa.array(of_text(best)), pa.array(of_text(totals)), block["groups"].values]
    return pa.table(lists, ["digest", "copies", *_MEASURES, "groups_sha256"])


def align_tokenizers(
    docs: DataFrame,
    tokenizer: str,
    model: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_chars: int = 2_000_000,
) -> DataFrame:
    """One row per row: id, the numbers of tokens, groups and links, and how typical its links are.

    ``tokenizer`` is the JSON of a byte-level tokenizer and ``model`` a sentencepiece model that puts a
    space before each text; the first reads the texts with that space. ``n_best`` counts the links to the
    id that is most often linked to the second id in the whole corpus, ties included, and ``count_sum``
    adds up the links' corpus-wide counts. ``groups_sha256`` hashes the groups, written ``a1,a2|b1;a3|b2``.
    Null and empty texts, and those that one of the tokenizers changes, have no tokens: all numbers are
    zero and the hash is empty.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((tokenizer, model))
    filled = docs.where(F.length(text_col) > 0).select(F.col(text_col).alias("text"))
    texts = filled.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).withColumn("digest", text_digest("text"))
    blocks = written(_align_blocks(texts, lambda: load_sides(*shared.value), block_chars), "aligned-texts")

    entries = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "weights")).alias("place", "e"))
    entries = entries.select("block", "place", F.col("e.pairs").alias("pair"), F.col("e.weights").alias("n"))
    counts = written(entries.groupBy("pair").agg(F.sum("n").alias("total")), "pair-counts")
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(second.alias("b")).agg(F.max("total").alias("most"))
    counts = counts.withColumn("b", second).join(highest, "b").select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    wanted = entries.join(counts, "pair").select(F.col("block").alias("of_block"), "place", "total", "best")
    schema = f"digest string, copies long, {', '.join(f'{m} long' for m in _MEASURES)}, groups_sha256 string"
    inputs = blocks.drop("pairs", "weights").groupBy("block").cogroup(wanted.groupBy("of_block"))
    measures = written(inputs.applyInArrow(_measure, schema), "text-measures")

    keys = docs.select(F.col(id_col).alias("id"), F.when(F.length(text_col) > 0, text_digest(text_col)).alias("digest"))
    found = join_skewed(keys, measures, "digest", "copies")
    zero = [F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in _MEASURES]
    return found.select(F.col("id").alias(id_col), *zero, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def model_bytes(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's binary model; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's alignment between a byte-level and a piece vocabulary."""
    return align_tokenizers(documents(spark, folder), tokenizer_json("byte_bpe_50k.json"), model_bytes("piece_bpe_32k.model"))
