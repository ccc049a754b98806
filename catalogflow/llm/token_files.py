"""Token ids of a corpus as grammar-compressed files with random access.

Documents are sorted by id over many shards, tokenized and cut into blocks of whole documents. Each
block is compressed by Re-Pair: frequent pairs of neighbouring ids become new symbols, again and
again, until no pair is frequent enough. A block stores

* ``symbols``: the ids and new symbols that remain,
* ``rules``: the two symbols each new symbol stands for; the first rule makes symbol ``base``,
* ``rule_lengths``: how many ids each rule expands to,
* ``before``: the number of ids that stand before it in its shard,

so a reader finds any stretch of ids from the expansion lengths and expands only the symbols that
cover it. Blocks are rows of Parquet files: Spark commits and recovers them like any other table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogflow.llm.inputs import documents, tokenizer_json
from catalogflow.llm.token_units import batches_by_size, library_encoder
from catalogflow.workspace import new_run_dir


class Grammar(NamedTuple):
    base: int
    symbols: np.ndarray
    rules: np.ndarray  # one row (left, right) for each new symbol
    rule_lengths: np.ndarray


_SLOTS = 1 << 18


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int32)


def compress(ids: np.ndarray, base: int, least: int = 16, most_pairs: int = 4096, rounds: int | None = None) -> Grammar:
    """Re-Pair with many pairs replaced in each round. Ids must be below ``base``.

    All pairs that occur ``least`` times are found by sorting; rarer ones stay. Each hash slot then stands
    for one of the frequent pairs, and others of that slot wait for a later round. Where replaceable
    pairs overlap, the leftmost is taken. A pair that is rare once stays rare, so later rounds look only at
    frequent pairs and at those beside a new symbol. ``rounds`` can end the work earlier.
    """
    symbols = ids.astype(np.uint32)
    rules, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32)
    watched = np.ones(len(symbols), bool)  # whether the pair that begins here can be frequent
    for _ in count() if rounds is None else range(rounds):
        places = np.flatnonzero(watched[:-1])
        if len(places) < least:
            break
        pairs = symbols[places].astype(np.uint64) << np.uint64(32) | symbols[places + 1]
        ordered = np.sort(pairs)
        frequent = ordered[least - 1 :][ordered[least - 1 :] == ordered[: len(ordered) - least + 1]]
        if not len(frequent):
            break
        frequent = frequent[np.concatenate([[True], frequent[1:] != frequent[:-1]])]
        pair_of, taken = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, bool)
        pair_of[_slots(frequent)], taken[_slots(frequent)] = frequent, True
        slots = _slots(pairs)
        # A rare pair in the slot of a frequent one is looked at once more.
        watched[places] = taken[slots]
        own = pair_of[slots] == pairs
        places, slots = places[own], slots[own]
        counts = np.bincount(slots, minlength=_SLOTS)
        chosen = np.flatnonzero(counts >= least)
        chosen = chosen[np.argsort(-counts[chosen], kind="stable")[:most_pairs]]
        rule_of = np.full(_SLOTS, -1, np.int32)
        rule_of[chosen] = np.arange(len(chosen))
        ruled = rule_of[slots]
        at, ruled = places[ruled >= 0], ruled[ruled >= 0]
        # In a run of overlapping pairs, every other one is replaced.
        place = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
        first = (place - run) % 2 == 0
        at, ruled = at[first], ruled[first]
        symbols[at] = base + len(rules) + ruled
        watched[at] = True
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, watched = symbols[kept], watched[kept]
        watched[np.maximum(np.flatnonzero(symbols >= base + len(rules)) - 1, 0)] = True
        left, right = (pair_of[chosen] >> np.uint64(32)).astype(np.uint32), pair_of[chosen].astype(np.uint32)
        size = lambda s: np.where(s < base, 1, lengths[np.maximum(s, base) - base] if len(lengths) else 1)
        lengths = np.concatenate([lengths, size(left) + size(right)]).astype(np.uint32)
        rules = np.concatenate([rules, np.stack([left, right], axis=1)])
    return Grammar(base, symbols, rules, lengths)


def expand(grammar: Grammar, start: int = 0, length: int | None = None) -> np.ndarray:
    """The ids from ``start`` on. Only the symbols that cover the stretch are expanded."""
    sizes = np.ones(len(grammar.symbols), np.int64)
    made = grammar.symbols >= grammar.base
    sizes[made] = grammar.rule_lengths[grammar.symbols[made] - grammar.base]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    stop = total if length is None else min(total, start + length)
    if start >= stop:
        return np.zeros(0, np.uint32)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    symbols = grammar.symbols[first : last + 1]
    skipped = start - int(ends[first] - sizes[first])
    # Each distinct new symbol is expanded once, and its ids are copied to all its places.
    used = np.zeros(len(grammar.rules), bool)
    used[symbols[symbols >= grammar.base] - grammar.base] = True
    rules = np.flatnonzero(used)
    table = np.concatenate([_expand_all(grammar, (rules + grammar.base).astype(np.uint32)), symbols])
    widths = grammar.rule_lengths[rules].astype(np.int64)
    starts = np.zeros(len(used), np.int64)
    starts[rules] = np.cumsum(widths) - widths
    made, lengths = symbols >= grammar.base, sizes[first : last + 1]
    begins = np.arange(len(symbols)) + (len(table) - len(symbols))  # an id stands for itself
    begins[made] = starts[symbols[made] - grammar.base]
    before = np.cumsum(lengths) - lengths
    ids = table[np.arange(int(lengths.sum())) + np.repeat(begins - before, lengths)]
    return ids[skipped : skipped + stop - start]


def _expand_all(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The ids of ``symbols``, by replacing all new symbols with their pairs until none is left."""
    while (made := symbols >= grammar.base).any():
        width = 1 + made.astype(np.int64)
        wide = np.repeat(symbols, width)
        left = (np.cumsum(width) - width)[made]
        pair = grammar.rules[symbols[made] - grammar.base]
        wide[left], wide[left + 1] = pair[:, 0], pair[:, 1]
        symbols = wide
    return symbols


_BLOCK = "shard int, before long, ids array<{id}>, lengths array<long>, n_tokens long, base long, symbols binary, rules binary, rule_lengths binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    base: int = 1 << 16,
) -> None:
    """Tokenize ``docs`` in ascending id order and write them below ``path``.

    ``end_id`` follows each document; a null or empty text is that token alone. Rows without id come
    first, rows with one id stand beside each other. ``tokenizer`` is the JSON of a tokenizer that
    keeps white space, ``base`` a number above all its ids.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The hash spreads rows with one id, or without, over several shards.
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    rows = rows.repartitionByRange(shards, *order).sortWithinPartitions(*order)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value, keeps_spaces=True)
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in batches_by_size(texts):
                ids, counts = encoder.encode(texts[part])
                all_ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id))
                g = compress(all_ids, base)
                keys = batch.column("id")[part]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([shard], pa.int32()),
                        "before": pa.array([before], pa.int64()),
                        "ids": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                        "lengths": pa.array([counts + 1], pa.list_(pa.int64())),
                        "n_tokens": pa.array([len(all_ids)], pa.int64()),
                        "base": pa.array([base], pa.int64()),
                        "symbols": pa.array([g.symbols.astype("<u4").tobytes()], pa.binary()),
                        "rules": pa.array([g.rules.astype("<u4").tobytes()], pa.binary()),
                        "rule_lengths": pa.array([g.rule_lengths.astype("<u4").tobytes()], pa.binary()),
                    }
                )
                before += len(all_ids)

    rows.mapInArrow(encode_shard, _BLOCK.format(id=dict(rows.dtypes)["id"])).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: id, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``tokens``, its ids as little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(path)
    # One row for each shard, so at most as many as the writing job had tasks.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    id_type = dict(blocks.dtypes)["ids"].removeprefix("array<").removesuffix(">")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                at = {name: batch.column(name)[i] for name in batch.schema.names}
                numbers = {k: np.frombuffer(at[k].as_py(), "<u4") for k in ("symbols", "rules", "rule_lengths")}
                grammar = Grammar(at["base"].as_py(), numbers["symbols"], numbers["rules"].reshape(-1, 2), numbers["rule_lengths"])
                lengths = at["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = expand(grammar).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        at["ids"].values,
                        pa.array([at["shard"].as_py()] * len(lengths), pa.int32()),
                        pa.array(at["before"].as_py() + ends - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([ids[e - n : e].tobytes() for n, e in zip(lengths, ends, strict=True)], pa.binary()),
                    ],
                    ["id", "shard", "offset", "n_tokens", "tokens"],
                )

    found = blocks.mapInArrow(decode, f"id {id_type}, shard int, offset long, n_tokens long, tokens binary")
    return found.join(F.broadcast(shards), "shard").select(
        F.col("id").alias(id_col), (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "tokens"
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return where each one stands."""
    path = new_run_dir(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_json("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
