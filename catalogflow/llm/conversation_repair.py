"""Repairing the structure of conversations by weighted interval parsing.

A sound conversation has the roles ``(system? (user assistant)+)?``. Damaged ones are parsed with a
repair grammar: each turn is kept, given another role or deleted, and turns can be inserted anywhere.
The grammar is in Chomsky normal form. Its symbols are pairs of places in the role pattern: a span of
turns derives ``(p, q)`` if its repaired roles lead from place p to place q, and
``(p, q) -> (p, r) (r, q)`` joins two neighbouring spans. A cell holds, for each symbol, the cheapest
repair of its span: its cost and its audit, one letter for each edit. Cells are closed under insertion
and combined bottom-up, from single turns to spans of two, four and more.

As places compose, every split of a span gives the same cell, so one split is enough, and the cells of a
very long conversation can be made by many tasks and combined in a tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.inputs import WORD_GAP
from catalogflow.operators.ordering import number_rows
from catalogflow.workspace import written

# Places in the role pattern: at the start, after the system turn, after a user, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STEPS = {
    (_START, "s"): _SYSTEM,
    (_START, "u"): _USER,
    (_SYSTEM, "u"): _USER,
    (_ASSISTANT, "u"): _USER,
    (_USER, "a"): _ASSISTANT,
}
_ENDS = (_START, _ASSISTANT)
RE_ROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# For each symbol (p, q) the cheapest repair: its cost and its audit.
Cell = dict[tuple[int, int], tuple[int, str]]


def _cheapest(found: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, repair in found:
        if symbol not in cell or repair < cell[symbol]:
            cell[symbol] = repair
    return cell


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    Repairs of equal cost never have one audit that begins with the other, as the longer one would have
    more insertions. So the least audits of the parts make up the least audit of the whole.
    """
    return _cheapest(
        ((p, q), (cost + more, audit + rest))
        for (p, r), (cost, audit) in left.items()
        for (s, q), (more, rest) in right.items()
        if r == s
    )


def _insertions() -> Cell:
    once: Cell = {(p, q): (INSERT, "I") for (p, role), q in _STEPS.items() if role != "s"}
    none: Cell = {(p, p): (0, "") for p in range(4)}
    step = _cheapest(iter([*none.items(), *once.items()]))
    return join_cells(join_cells(step, step), step)


_INSERTED = _insertions()


@lru_cache
def turn_cell(initial: str, must_go: bool, truncated: bool) -> Cell:
    """The cell of one turn, with insertions on both sides."""
    found = [((p, p), (DELETE, "D")) for p in range(4)]
    if not must_go:
        extra = TRUNCATED if truncated else 0
        for (p, role), q in _STEPS.items():
            if role == initial:
                found.append(((p, q), (extra, "K")))
            elif role != "s":
                found.append(((p, q), (extra + RE_ROLE, "R")))
    return join_cells(join_cells(_INSERTED, _cheapest(iter(found))), _INSERTED)


def parse(cells: list[Cell]) -> Cell:
    """Combine the cells of neighbouring spans, doubling the spans' length each time."""
    while len(cells) > 1:
        pairs = [join_cells(a, b) for a, b in zip(cells[::2], cells[1::2], strict=False)]
        cells = pairs + cells[2 * len(pairs) :]
    return cells[0]


_COUNTS = ("blank", "duplicate", "truncated", "illegal")
_LEGAL = {"su", "ua", "au"}
_CELL = "array<struct<p:int,q:int,cost:long,audit:string>>"
_SPAN = f"turns long, first_turn long, last_turn long, {', '.join(f'{c} long' for c in _COUNTS)}, first_role string, last_role string, cell {_CELL}"
_SPAN_NAMES = ("turns", "first_turn", "last_turn", *_COUNTS, "first_role", "last_role", "cell")


def _join_spans(a: dict, b: dict) -> dict:
    """Counts of two neighbouring spans. ``turns`` counts distinct turn numbers, which are sorted."""
    same = a["last_turn"] is not None and a["last_turn"] == b["first_turn"]
    joined = {c: a[c] + b[c] for c in _COUNTS}
    joined["illegal"] += a["last_role"] + b["first_role"] not in _LEGAL or not (a["last_role"] and b["first_role"])
    return joined | {
        "turns": a["turns"] + b["turns"] - same,
        "first_turn": b["first_turn"] if a["first_turn"] is None else a["first_turn"],
        "last_turn": a["last_turn"] if b["last_turn"] is None else b["last_turn"],
        "first_role": a["first_role"],
        "last_role": b["last_role"],
    }


def _read_turn(row: dict) -> dict:
    turn, fault = row["turn"], row["fault"]
    cell = turn_cell(row["initial"], fault in ("blank", "duplicate"), fault == "truncated")
    span = {c: int(c == fault) for c in _COUNTS}
    ends = {"first_turn": turn, "last_turn": turn, "first_role": row["initial"], "last_role": row["initial"]}
    return span | ends | {"turns": int(turn is not None), "cell": cell}


def _read_span(row: dict) -> dict:
    return row | {"cell": {(e["p"], e["q"]): (e["cost"], e["audit"]) for e in row["cell"]}}


def _combine(rows: DataFrame, order: str, read, block_size: int) -> DataFrame:
    """One row for each conversation and ``block_size`` neighbouring rows of it."""
    rows = rows.withColumn("block", F.floor(F.col(order) / block_size))
    spread = rows.repartition("key", "block").sortWithinPartitions("key", "block", order)
    key_type = dict(spread.dtypes)["key"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, spans, done, schema = None, [], [], None

        def close() -> None:
            joined = reduce(_join_spans, spans)
            cell = [{"p": p, "q": q, "cost": c, "audit": a} for (p, q), (c, a) in parse([s["cell"] for s in spans]).items()]
            done.append({"key": group[0], "block": group[1], **{n: joined[n] for n in _SPAN_NAMES[:-1]}, "cell": cell})

        def table() -> pa.RecordBatch:
            cells = pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
            types = [schema.field("key").type, pa.int64(), *[pa.int64()] * 7, pa.string(), pa.string(), cells]
            names = ["key", "block", *_SPAN_NAMES]
            return pa.RecordBatch.from_pylist(done, pa.schema(list(zip(names, types, strict=True))))

        for batch in batches:
            schema = batch.schema
            for row in batch.to_pylist():
                at = (row["key"], row["block"])
                if at != group:
                    if spans:
                        close()
                    group, spans = at, []
                spans.append(read(row))
            yield table()
            done.clear()
        if spans:
            close()
            yield table()

    return spread.mapInArrow(fold, f"key {key_type}, block long, {_SPAN}")


def _edits(audits: DataFrame) -> DataFrame:
    """The turns that a repaired conversation has: ``place``, the ``position`` of the turn it is made of,
    null for an inserted one, and its new ``role``, null for a kept one."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                audit = batch.column("audit")[i].as_py()
                # With an odd number of turns the first is the system's.
                place, position, user = 0, 0, (len(audit) - audit.count("D")) % 2
                for start in range(0, len(audit), 10_000):
                    found: list[tuple] = []
                    for letter in audit[start : start + 10_000]:
                        position += letter != "I"
                        if letter != "D":
                            role = None if letter == "K" else "user" if place % 2 == user else "assistant"
                            found.append((place, None if letter == "I" else position, role))
                            place += 1
                    places, positions, roles = zip(*found, strict=True) if found else ((), (), ())
                    key = batch.column("key").take(pa.array([i] * len(found), pa.int64()))
                    columns = [key, pa.array(places, pa.int64()), pa.array(positions, pa.int64()), pa.array(roles, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "place", "position", "new_role"])

    schema = f"key {dict(audits.dtypes)['key']}, place long, position long, new_role string"
    return audits.select("key", "audit").mapInArrow(read, schema)


def _text_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read turn by turn in order."""
    spread = repaired.repartition("key").sortWithinPartitions("key", "place")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            keys, hashes = [], []
            for at, role, text in zip(batch.column("key"), batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if digest is None or at != key:
                    if digest is not None:
                        keys.append(key.as_py())
                        hashes.append(digest.hexdigest())
                    key, digest = at, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field("key").type), pa.array(hashes, pa.string())], ["key", "hash"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key.as_py()], key.type), pa.array([digest.hexdigest()])], ["key", "hash"])

    return spread.mapInArrow(read, f"key {dict(spread.dtypes)['key']}, hash string")


class Repair:
    """The repair of all conversations: ``turns``, the repaired rows, and ``summary``, one row for each.

    Turns are read by number, those without one first, equal numbers by role and text. A null role or
    text is empty. A turn's first fault counts: blank, duplicate (role and text stand earlier in the
    conversation) or truncated (no closing ``.``, ``!`` or ``?``). Keeping a turn is free, another role
    costs 1, deleting 2, inserting an empty turn 5, and a truncated turn that stays 5. Blank turns and
    duplicates must go. Of equally cheap repairs the one with the least audit is taken. Rows without
    conversation id are one conversation. Intermediate results are stored below the checkpoint folder.
    """

    def __init__(
        self,
        turns: DataFrame,
        id_col: str = "conv_id",
        turn_col: str = "turn",
        role_col: str = "role",
        text_col: str = "text",
        block_size: int = 1024,
    ):
        self.id_col, self.id_type = id_col, dict(turns.dtypes)[id_col]
        text, nothing = F.col(text_col), F.lit("")
        rows = turns.select(
            # A struct around a null is not null, so that joins find it.
            F.struct(F.col(id_col).alias("id")).alias("key"),
            F.col(turn_col).cast("long").alias("turn"),
            F.coalesce(F.col(role_col), nothing).alias("role"),
            F.coalesce(text, nothing).alias("text"),
        )
        rows = number_rows(rows, ["key"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")])
        rows = written(rows, "ordered-turns")
        ending = F.regexp_replace("text", f"{WORD_GAP}$", "")
        own = rows.select(
            "key", "position", "turn", F.substring("role", 1, 1).alias("initial"),
            F.sha2(F.concat_ws("\0", "role", "text"), 256).alias("content"),
            (ending == "").alias("blank"), (~ending.rlike(r"[.!?]\z")).alias("open"),
        )
        first = own.groupBy("key", "content").agg(F.min("position").alias("position")).select("key", "position", F.lit(True).alias("new"))
        fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("open"), "truncated")
        marked = own.join(first, ["key", "position"], "left").select("key", F.col("position") - 1, "turn", "initial", fault.alias("fault"))
        marked = marked.toDF("key", "position", "turn", "initial", "fault")

        spans = written(_combine(marked, "position", _read_turn, block_size), "repair-spans")
        while (spans.agg(F.max("block")).first()[0] or 0) > 0:
            spans = written(_combine(spans.withColumnRenamed("block", "part"), "part", _read_span, block_size), "repair-spans")
        whole = F.filter("cell", lambda e: (e["p"] == _START) & e["q"].isin(*_ENDS))
        best = F.array_min(F.transform(whole, lambda e: F.struct(e["cost"].alias("cost"), e["audit"].alias("audit"))))
        gaps = F.when(F.col("turns") > 0, F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns")).otherwise(0)
        parsed = spans.select("key", gaps.cast("long").alias("gaps"), *_COUNTS, best.alias("best")).select("*", "best.*").drop("best")

        old = rows.select("key", "position", "role", F.col("text").alias("old_text"))
        repaired = _edits(parsed).join(old, ["key", "position"], "left").select(
            "key", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("old_text", nothing).alias("text")
        )
        self.turns = repaired.select(F.col("key.id").alias(id_col), "place", "role", "text")
        self._parsed, self._repaired = parsed, repaired

    def summary(self, ids: DataFrame | None = None) -> DataFrame:
        """Counts of each conversation's faults, the repair's cost and audit, and a hash of its result.

        ``ids`` can name further conversations, of which no turn is left. They need no repair.
        """
        found = self._parsed.join(_text_hashes(self._repaired), "key", "left")
        if ids is not None:
            named = ids.select(F.struct(F.col(self.id_col).cast(self.id_type).alias("id")).alias("key")).distinct()
            found = named.join(found, "key", "full")
        nothing = hashlib.sha256(b"").hexdigest()
        return found.select(
            F.col("key.id").alias(self.id_col),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *_COUNTS, "cost")],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("hash", F.lit(nothing)).alias("repaired_sha256"),
        )
