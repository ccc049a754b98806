"""Mixing: targets against sharing round by round, sums, limits and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catalogflow.llm.mixing import duel, mix_sources


def shared_targets(sizes: dict, weights=(3, 1, 2)) -> dict:
    """Share all words by weight and what is above a limit again, round by round."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values())
    while rest > 1e-9:
        free = [s for s in names if target[s] < 2 * sizes[s] - 1e-9]
        if not free:
            break
        unit, rest = rest / sum(weight[s] for s in free), 0.0
        for s in free:
            target[s] += unit * weight[s]
            rest += max(0.0, target[s] - 2 * sizes[s])
            target[s] = min(target[s], 2.0 * sizes[s])
    return target


@pytest.mark.parametrize("group_size", [3, 4096])
def test_sources_meet_their_targets(spark, group_size):
    rows = [(i % 700, "w " * (1 + i * i % 97), "abcde"[i % 5] if i % 11 else None) for i in range(1500)]
    rows += [(None, None, None), (None, "", "z"), (None, "one two", "a"), (1, "hot words here", "a"), (1, "hot words here", "a")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, size long, `order` long")
    found = mix_sources(docs, group_size=group_size).withColumn("part", F.col("taken") % F.greatest("size", F.lit(1)) != 0)
    found = found.collect()
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = shared_targets(sizes)
    assert len(found) == len(rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    assert sum(r["part"] for r in found) <= len(sizes)
    by_target: dict = {}
    for r in found:
        by_target[round(r["target"], 3)] = by_target.get(round(r["target"], 3), 0) + r["taken"]
    wanted: dict = {}
    for t in want.values():
        wanted[round(t, 3)] = wanted.get(round(t, 3), 0) + t
    assert by_target == pytest.approx(wanted, abs=1)
    again = mix_sources(docs.repartition(7), group_size=group_size)
    assert sorted(map(str, again.collect())) == sorted(str(r)[: str(r).rindex(", part=")] + ")" for r in found)


def test_a_duel_keeps_words_and_expectations():
    outcomes = [duel(10, 4.0, 30, 12.0, (i + 0.5) / 1000) for i in range(1000)]
    assert all(a + b == 16 and (a in (0, 10) or b in (0, 30)) for a, b in outcomes)
    assert sum(a for a, _ in outcomes) / 1000 == pytest.approx(4, abs=0.02)


def test_no_documents(spark, no_docs):
    assert mix_sources(no_docs).count() == 0
