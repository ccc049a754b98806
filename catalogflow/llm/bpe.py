"""Byte-pair encoding and decoding with segment trees.

A word starts as single bytes. The leaves of its segment tree hold the ranks of the merges that
neighbouring symbols allow, each inner node the lowest rank below it. The root's path to the left
leads to the leftmost lowest-ranked merge; merging changes three leaves, whose paths are updated.
That repeats until the root finds no merge. The trees of many words are rows of one array, so each
step runs on all unfinished words at once.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.inputs import documents, tokenizer_json
from catalogflow.llm.token_units import UnitEncoder, batches_by_size, byte_characters, cut_at_spaces

_NO_MERGE = np.int32(2**31 - 1)
# White space as the tokenizer file's patterns mean it.
_PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


class WordBpe:
    """A byte-level tokenizer with word ends that lower-cases and drops white space."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = added
        self.special_pattern = regex.compile("|".join(f"({regex.escape(s)})" for s in added)) if added else None
        names = {i: s for s, i in vocab.items()} | {i: s for s, i in added.items()}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int32)
        self.last = np.array([vocab[c + end] for c in characters], np.int32)

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        order = np.argsort(left << 32 | right, kind="stable")
        self.pairs, self.ranks, self.merged = (left << 32 | right)[order], order.astype(np.int32), merged
        # Most pairs allow no merge: a table of one flag for each hashed pair settles those.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(left, right)] = True

    @staticmethod
    def _slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(np.int64) * 40503 + b.astype(np.int64) * 9973) & ((1 << 20) - 1)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ranks of the merges of neighbours ``a`` and ``b``; a negative id is no neighbour."""
        out = np.full(a.shape, _NO_MERGE, np.int32)
        at = np.flatnonzero((a >= 0) & (b >= 0) & self.maybe[self._slot(a, b)])
        pair = a.ravel()[at].astype(np.int64) << 32 | b.ravel()[at].astype(np.int64)
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        out.ravel()[at] = np.where(self.pairs[place] == pair, self.ranks[place], _NO_MERGE)
        return out

    def _merge_words(self, words: list[bytes], leaves: int) -> list[list[int]]:
        """Token ids of words of at most ``leaves`` bytes."""
        n = len(words)
        sizes = np.fromiter(map(len, words), np.int64, n)
        symbols = np.full((n, leaves + 1), -1, np.int32)
        flat = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(sizes) - sizes
        symbols[np.repeat(np.arange(n), sizes), np.arange(len(flat)) - np.repeat(starts, sizes)] = self.inner[flat]
        symbols[np.arange(n), sizes - 1] = self.last[flat[starts + sizes - 1]]
        following = np.broadcast_to(np.arange(1, leaves + 2), symbols.shape).copy()
        before = following - 2

        tree = np.full((n, 2 * leaves), _NO_MERGE, np.int32)
        tree[:, leaves:] = self.rank(symbols[:, :-1], symbols[:, 1:])
        level = leaves // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2

        def put(rows: np.ndarray, leaf: np.ndarray, rank: np.ndarray | np.int32) -> None:
            node = leaf + leaves
            tree[rows, node] = rank
            for _ in range(leaves.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] < _NO_MERGE)
        while len(rows):
            lowest = tree[rows, 1]
            node = np.ones(len(rows), np.int64)
            for _ in range(leaves.bit_length() - 1):
                node *= 2
                node += tree[rows, node] != lowest
            at = node - leaves
            gone = following[rows, at]
            after = following[rows, gone]
            symbols[rows, at] = self.merged[lowest]
            symbols[rows, gone] = -1
            following[rows, at] = after
            inside = after <= leaves
            before[rows[inside], after[inside]] = at[inside]
            put(rows, gone % leaves, _NO_MERGE) if leaves > 1 else None
            right = np.where(inside, symbols[rows, np.minimum(after, leaves)], -1)
            put(rows, at, self.rank(symbols[rows, at], right))
            previous = before[rows, at]
            has = previous >= 0
            some, p = rows[has], previous[has]
            put(some, p, self.rank(symbols[some, p], symbols[some, at[has]]))
            rows = rows[tree[rows, 1] < _NO_MERGE]
        left = symbols >= 0
        ids, ends = symbols[left].tolist(), np.cumsum(left.sum(axis=1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode_words(self, words: Sequence[bytes], most_leaves: int = 1 << 19) -> list[list[int]]:
        """Token ids of pre-tokens. Words of like length share an array of bounded size."""
        by_leaves: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_leaves.setdefault(max(2, 1 << (len(w) - 1).bit_length()), []).append(i)
        out: list[list[int]] = [[] for _ in words]
        for leaves, places in by_leaves.items():
            step = max(1, most_leaves // leaves)
            for i in range(0, len(places), step):
                some = places[i : i + step]
                for place, ids in zip(some, self._merge_words([words[p] for p in some], leaves), strict=True):
                    out[place] = ids
        return out

    def encode_units(self, units: Sequence[Hashable]) -> list[list[int]]:
        """Token ids of pieces of text that white space separates."""
        parts: list[list[int | bytes]] = []  # the ids of special tokens and the words between them
        for unit in units:
            found: list[int | bytes] = []
            for piece in self.special_pattern.split(unit) if self.special_pattern and "<" in unit else (unit,):
                if piece in self.special:
                    found.append(self.special[piece])
                elif piece:
                    normal = piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")
                    found.extend(w.encode() for w in _PRE_TOKENS.findall(normal.lower()))
            parts.append(found)
        words = list(dict.fromkeys(p for found in parts for p in found if isinstance(p, bytes)))
        ids = dict(zip(words, self.encode_words(words), strict=True))
        return [[i for p in found for i in (ids[p] if isinstance(p, bytes) else (p,))] for found in parts]

    def decode(self, ids: Sequence[int]) -> bytes:
        """Token texts joined by spaces, in UTF-8, as the tokenizer file names no decoder."""
        return b" ".join(map(self.names.__getitem__, ids))


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded`` (UTF-8). A null or empty text has no tokens and decodes to an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, n_tokens long, ids binary, decoded binary"

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(shared.value)
        encoder = UnitEncoder(cut_at_spaces, bpe.encode_units)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in batches_by_size(texts):
                ids, counts = encoder.encode(texts[part])
                docs_ids = np.split(ids, np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[part],
                        pa.array(counts, pa.int64()),
                        pa.array([x.astype("<u4").tobytes() for x in docs_ids], pa.binary()),
                        pa.array([bpe.decode(x.tolist()) for x in docs_ids], pa.binary()),
                    ],
                    ["id", "n_tokens", "ids", "decoded"],
                )

    return rows.mapInArrow(convert, schema).withColumnRenamed("id", id_col)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and digests of its ids and of the text decoded from them."""
    found = encode_and_decode(documents(spark, folder), tokenizer_json("word_bpe_49k.json"))
    return found.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
