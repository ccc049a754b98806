"""The jobs against the SQL in catalogflow.duckdb_sql, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from catalogflow import jobs
from catalogflow.duckdb_sql import BY_QUERY
from tests.compare import assert_same_bag
from tests.conftest import data_folder

JOB_FOR = {name: getattr(jobs, name, None) for name in BY_QUERY}
JOB_FOR["classify_responses"] = jobs.classify_responses_job
JOB_FOR["week_start"] = jobs.week_start_labels


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("listing_pages", "detail_responses", "catalog_batches", "ingest_ledger", "saved_keys"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _plain(row):
    return tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_its_sql(spark, name, folder):
    path = data_folder(folder)
    want = [_plain(r) for r in _duck(path).sql(BY_QUERY[name]).fetchall()]
    assert_same_bag(JOB_FOR[name](spark, path).collect(), want)
