"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from catalogflow.llm import exact_duplicates, near_duplicates, repeated_passages
from catalogflow.llm.hashing import Words
from catalogflow.llm.inputs import WORD_GAP
from catalogflow.operators.components import connected_components
from tests.compare import assert_same_bag
from tests.conftest import data_folder
from tests.llm.conftest import SCHEMA, prose


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_one_row_of_each_text_stays(odd_docs, odd_rows, keep):
    got = exact_duplicates.mark_copies(odd_docs, keep=keep, fan_in=2, rounds=3).collect()
    groups = defaultdict(list)
    for r in odd_rows:
        groups[hashlib.sha256((r[1] or "").encode()).hexdigest()].append(r[0])
    assert len(got) == len(odd_rows)
    pick = max if keep == "largest" else min
    for r in got:
        ids = groups[r.text_sha256]
        known = [i for i in ids if i is not None]
        assert (r.keep_id, r.group_size) == (pick(known) if known else None, len(ids))
    assert Counter(r.text_sha256 for r in got if r.kept) == {k: 1 for k in groups}


def test_exact_duplicates_match_their_sql(spark):
    path = data_folder("sf0.001")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/documents.parquet')")
    want = con.sql(exact_duplicates.EXACT_DUPLICATES_SQL).fetchall()
    assert_same_bag(exact_duplicates.exact_duplicates(spark, path).collect(), want)


def test_dropping_copies_keeps_columns_and_whole_rows(odd_docs, odd_rows, no_docs):
    kept = exact_duplicates.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.text or "" for r in kept.collect()) == {t: 1 for t in {r[1] or "" for r in odd_rows}}
    assert exact_duplicates.drop_copies(no_docs).count() == 0


def test_near_copies_share_a_class(odd_docs, odd_rows, no_docs):
    got = near_duplicates.mark_near_copies(odd_docs).collect()
    assert len(got) == len(odd_rows)
    classes = {r.doc_id: r.class_id for r in got if r.doc_id not in (None, 11)}
    assert classes[1] == classes[2] == classes[3] == 1
    assert all(classes[i] == i for i in (4, 5, 6, 7, 8, 9, 10, 12))
    assert near_duplicates.drop_near_copies(odd_docs).columns == odd_docs.columns
    assert near_duplicates.mark_near_copies(no_docs).count() == 0


def test_a_family_of_edited_copies_is_one_class(spark):
    random.seed(5)
    base, rows = prose(9, 150).split(), []
    for i in range(120):
        words = list(base)
        if i:
            words[random.randrange(150)] = f"edit{i}"
        rows.append((i, " ".join(words), "en", "a", 0, ""))
    rows += [(1000 + i, prose(100 + i, 120), "en", "a", 0, "") for i in range(40)]
    got = near_duplicates.mark_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.class_id for r in got if r.doc_id < 1000} == {0}
    assert all(r.class_id == r.doc_id for r in got if r.doc_id >= 1000)
    assert sum(r.kept for r in got) == 41


def test_all_families_of_one_template_are_found(spark):
    """Pages of one template share their only sketch, but only pages with the same passage are similar."""
    template, rows = prose(28, 120), []
    for family in range(5):
        passage = prose(300 + family, 30)
        rows += [(100 * family + i, f"{template} {passage} page{i}", "en", "a", 0, "") for i in range(9)]
    sketches = {near_duplicates.order_sketches(near_duplicates.shingles(Words([r[1].encode()]).hashes, 5), 1, 1)[0] for r in rows}
    assert len(sketches) == 1
    got = near_duplicates.mark_near_copies(spark.createDataFrame(rows, SCHEMA), sketches=1, runs_each=1).collect()
    assert {r.doc_id: r.class_id for r in got} == {r[0]: r[0] // 100 * 100 for r in rows}


def test_short_texts_with_one_word_more_are_found(spark):
    rows = []
    for i in range(40):
        words = prose(500 + i, 10).split()
        rows += [(10 * i + k, " ".join(words[:n]), "en", "a", 0, "") for k, n in enumerate((8, 9))]
    got = near_duplicates.mark_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in got} == {r[0]: r[0] // 10 * 10 for r in rows}


def test_similar_texts_meet_by_a_rare_run():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 50, 1 << 20)
    similar = 0
    for _ in range(600):
        n = int(rng.integers(1, 120))
        runs = rng.integers(0, 2**64, n + 30, np.uint64)
        a, b = np.unique(runs[int(rng.integers(0, 1 + n // 6)) : n]), np.unique(runs[: n + int(rng.integers(0, 1 + n // 6))])
        shared = len(np.intersect1d(a, b))
        if shared >= 0.8 * (len(a) + len(b) - shared):
            similar += 1
            one, other = (near_duplicates.rare_runs(x, counts, 0.8) for x in (a, b))
            assert set(zip(*map(np.ndarray.tolist, one), strict=True)) & set(zip(*map(np.ndarray.tolist, (other[0], other[2], other[1])), strict=True))
    assert similar > 200


def test_alignment_agrees_with_the_longest_common_subsequence():
    def common(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            before = 0
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
        return row[-1]

    random.seed(1)
    for _ in range(400):
        a = [random.randrange(5) for _ in range(random.randrange(14))]
        b = [x for x in a if random.random() < 0.9] + [random.randrange(5)] * random.randrange(2)
        want = len(a) + len(b) - 2 * common(a, b) <= int(0.2 * (len(a) + len(b)) + 1e-9)
        assert near_duplicates.aligned(np.array(a, np.uint64), np.array(b, np.uint64), 0.8) == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_repeated_windows_are_removed_as_brute_force_does(odd_docs, odd_rows, no_docs):
    rows = odd_docs.where("doc_id IS NULL OR doc_id != 11")  # the order of rows with one id is arbitrary
    got = repeated_passages.remove_repeats(rows, window=20).collect()
    seen, want = set(), Counter()
    for r in sorted((r for r in odd_rows if r[0] != 11), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None)):
        words = [w for w in re.split(WORD_GAP, r[1] or "") if w]
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        want[r[0], len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)] += 1
    assert Counter((r.doc.doc_id, r.n_words, r.n_removed, " ".join(w for w in re.split(WORD_GAP, r.text) if w)) for r in got) == want
    assert repeated_passages.remove_repeats(no_docs).count() == 0
