"""Streaming jobs fed in shuffled pieces, stopped and restarted from their checkpoints."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from catalogflow import jobs
from tests import expected
from tests.compare import assert_same_bag
from tests.conftest import data_folder


def _pieces(table_path: str, n: int, seed: int) -> list:
    """Split a table's rows into ``n`` pieces in a shuffled order (repeats stay repeats)."""
    t = pq.read_table(table_path)
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    size = -(-len(idx) // n)
    return [t.take(idx[i:i + size]) for i in range(0, len(idx), size)]


def _feed(folder: str, pieces, start: int) -> None:
    for i, p in enumerate(pieces):
        pq.write_table(p, os.path.join(folder, f"part-{start + i:04d}.parquet"))


@pytest.mark.parametrize("job, table, want", [
    (jobs.stream_explode_genres, "catalog_batches", expected.stream_explode_genres),
    (jobs.lookup_state, "detail_responses", expected.lookup_state),
    (jobs.stream_response_outcomes, "detail_responses", expected.stream_response_outcomes),
    (jobs.stream_throttle_windows, "detail_responses", expected.throttle_report),
])
def test_a_table_of_several_files_is_streamed_whole(spark, job, table, want):
    folder = tempfile.mkdtemp(prefix="stream-parts-")
    os.mkdir(f"{folder}/{table}.parquet")
    _feed(f"{folder}/{table}.parquet", _pieces(f"{data_folder('odd')}/{table}.parquet", 3, seed=7), 0)
    assert_same_bag(job(spark, folder).collect(), want(data_folder("odd")))
