"""Packing token sequences by harmonic classes.

A sequence has room for ``capacity`` tokens. Documents are put into classes by their length: class k holds
those of which k, but not k + 1, fit into one sequence. Each of its sequences takes exactly k whole documents. The gap that
is left is shorter than any document of the class, and the beginning of the next one fills it. The rest of
that one goes on as a document of its own length. So sequences have no padding, and most documents stay
whole or are cut once.

Each task packs its own documents. What waits in its classes at the end is joined into full sequences, and
the last tokens into sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.inputs import documents, tokenizer_json
from catalogflow.llm.token_units import batches_by_size, library_encoder


class Piece(NamedTuple):
    key: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


class HarmonicPacker:
    """Gives each piece its sequence and its offset there, for the documents of one task."""

    def __init__(self, capacity: int, task: int):
        if capacity < 1 or capacity & (capacity - 1):
            raise ValueError(f"capacity must be a power of two, not {capacity}")
        self.capacity = capacity
        self.next_sequence = task << 40  # tasks number their sequences independently
        self.waiting: defaultdict[int, list[Piece]] = defaultdict(list)
        self.filled: defaultdict[int, int] = defaultdict(int)

    def _close(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for key, start, ids, doc_tokens in pieces:
            yield key, start, len(ids), ids.tobytes(), doc_tokens, self.next_sequence, offset
            offset += len(ids)
        self.next_sequence += 1

    def add(self, piece: Piece) -> Iterator[tuple]:
        while len(piece.ids) > self.capacity:
            whole, piece = piece.cut(self.capacity)
            yield from self._close([whole])
        while len(piece.ids):
            most = self.capacity // len(piece.ids)
            pieces, gap = self.waiting[most], self.capacity - self.filled[most]
            if len(pieces) < most:
                head, piece = piece, piece.cut(len(piece.ids))[1]
            else:
                head, piece = piece.cut(gap)
            pieces.append(head)
            self.filled[most] += len(head.ids)
            if self.filled[most] == self.capacity:
                yield from self._close(pieces)
                del self.waiting[most], self.filled[most]

    def finish(self) -> Iterator[tuple]:
        left = [p for most in sorted(self.waiting) for p in reversed(self.waiting[most])][::-1]
        whole, rest = divmod(sum(self.filled.values()), self.capacity)
        for room in [self.capacity] * whole + [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]:
            pieces = []
            while room:
                piece = left.pop()
                if len(piece.ids) > room:
                    piece, after = piece.cut(room)
                    left.append(after)
                pieces.append(piece)
                room -= len(piece.ids)
            yield from self._close(pieces)


PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
) -> DataFrame:
    """Cut, tokenize and pack documents: one row per piece.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers, ``start`` their place
    in the document, ``sequence_id`` and ``offset`` the place in the packed output. Each document
    ends with ``end_id``; a null or empty text is that token alone. Rows with equal or null ids are
    packed like any others. ``tokenizer`` is the JSON of a tokenizer that drops white space.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, {PIECES}"

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value, keeps_spaces=False)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId())
        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def table(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*pieces, strict=True) if pieces else [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            keys, texts = batch.column("id").to_pylist(), batch.column("text").to_pylist()
            for part in batches_by_size(texts):
                ids, counts = encoder.encode(texts[part])
                packed, at = [], 0
                for key, n in zip(keys[part], counts.tolist(), strict=True):
                    doc = np.append(ids[at : at + n], np.uint32(end_id)).astype("<u4")
                    packed.extend(packer.add(Piece(key, 0, doc, n + 1)))
                    at += n
                yield table(packed, id_type)
        if id_type is not None:
            yield table(list(packer.finish()), id_type)

    return rows.mapInArrow(pack_task, schema).withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 2048 tokens."""
    pieces = pack(documents(spark, folder), tokenizer_json("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
