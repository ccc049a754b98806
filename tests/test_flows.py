"""The flows that land and publish: resuming, rerunning, ledger history, publishing and JDBC."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalogflow import jobs, tables
from catalogflow.plans.weekly import resume_ingest
from catalogflow.schemas import CATALOG_COLUMNS
from catalogflow.workspace import new_run_dir
from tests import expected
from tests.compare import assert_same_bag, bag
from tests.conftest import data_folder

WEEK = dt.date(2026, 12, 7)
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_resume_lands_decided_keys_in_key_ordered_batches(spark, folder):
    path = data_folder(folder)
    got = jobs.resume_ingest(spark, path).collect()
    want = expected.resume_rows(path)
    assert_same_bag([tuple(r)[:5] for r in got], [w[:5] for w in want])
    sizes = Counter(r["batch"] for r in got)
    assert all(n <= 100 for n in sizes.values())
    landed_before = {r["batch"] for r in jobs.scan_snapshot(spark, path, WEEK).collect()}
    assert not (set(sizes) & landed_before)
    assert bag([(r["requested_appid"], r["batch"]) for r in got]) == bag([(w[1], w[5]) for w in want])


@pytest.mark.parametrize("folder", FOLDERS)
def test_land_batches_render_the_landed_text_form(spark, folder):
    path = data_folder(folder)
    got = jobs.land_batches(spark, path).select("snapshot_date", "requested_appid", *CATALOG_COLUMNS).collect()
    assert_same_bag(got, expected.land_batch_rows(path))


def _store(spark, folder):
    return jobs._weekly_store(spark, new_run_dir(spark, "test-weekly"), folder)


def test_rerun_after_resume_lands_nothing_and_keeps_history(spark):
    path = data_folder("sf0.001")
    store = _store(spark, path)
    responses = tables.detail_responses(spark, path)
    first = resume_ingest(spark, WEEK, responses, store).count()
    second = resume_ingest(spark, WEEK, responses, store).count()
    assert first == len(expected.resume_rows(path))
    assert second == 0
    entries = store.ledger.entries().orderBy("seq").collect()
    seed = tables.ingest_ledger(spark, path).count()
    # The rerun landed nothing and freed no key, so it logged nothing either.
    assert len(entries) == seed + 1
    pending = expected.pending_after_resume(path)
    for e in entries[-1:]:
        keys = store.ledger.saved_keys().where(F.col("list_path") == e["pending_path"]).select("appid", "name").collect()
        assert bag(keys) == bag(pending)


def test_append_checkpoint_keeps_earlier_entries(spark):
    path = data_folder("sf0.001")
    got = jobs.append_checkpoint(spark, path).collect()
    before = {(r["seq"], r["snapshot_date"], r["batch"], r["pending_keys"]) for r in jobs.latest_checkpoint(spark, path).collect()}
    seeded = tables.ingest_ledger(spark, path).collect()
    assert len(got) == len(seeded) + 1
    new = max(got, key=lambda r: r["seq"])
    assert new["seq"] > max(r["seq"] for r in seeded)
    assert new["snapshot_date"] == WEEK
    assert new["pending_keys"] == len(expected.pending_after_resume(path))
    assert {(r["seq"], r["snapshot_date"], r["batch"], r["pending_keys"]) for r in got} >= before


def test_a_stop_between_landing_and_logging_lands_no_key_twice(spark):
    path = data_folder("sf0.001")
    store = _store(spark, path)
    responses = tables.detail_responses(spark, path)
    first = resume_ingest(spark, WEEK, responses, store).count()
    # Simulate the stop: forget the ledger entry the first run appended.
    store.ledger.root = store.ledger.root + "-lost"
    again = resume_ingest(spark, WEEK, responses, store).count()
    assert first > 0 and again == 0


def test_weekly_catalog_publishes_five_tables_over_all_weeks(spark):
    path = data_folder("sf0.001")
    got = {r["table_name"]: r["rows"] for r in jobs.weekly_catalog(spark, path).collect()}
    landed = len(expected.scan_declared(path)) + len(expected.resume_rows(path))
    assert set(got) == {f"catalog_{n}_2026_12_07" for n in ("raw", "price", "metacritic", "categories", "genres")}
    assert got["catalog_raw_2026_12_07"] == landed
    assert got["catalog_price_2026_12_07"] == landed
    assert got["catalog_metacritic_2026_12_07"] == landed
    assert got["catalog_genres_2026_12_07"] >= len(expected.explode_genres(path))


def test_run_both_flows_publishes_daily_then_weekly(spark):
    path = data_folder("sf0.001")
    got = {r["table_name"]: r["rows"] for r in jobs.run_both_flows(spark, path).collect()}
    daily = sum(1 for r in expected.daily_stats(path) if r[0] == WEEK)
    assert got["stats_all_2026_12_07"] == daily
    assert len(got) == 6


def test_run_both_flows_on_other_days_runs_only_the_daily_flow(spark):
    path = data_folder("sf0.001")
    got = {r["table_name"] for r in jobs.run_both_flows(spark, path, dt.date(2026, 12, 8)).collect()}
    assert got == {"stats_all_2026_12_08"}


def test_jdbc_overwrite_twice_leaves_one_copy(spark):
    path = data_folder("sf0.001")
    first = jobs.jdbc_overwrite(spark, path).collect()
    second = jobs.jdbc_overwrite(spark, path).collect()
    want = [r[1:] for r in expected.daily_stats(path) if r[0] == dt.date(2026, 12, 13)]
    assert_same_bag(first, want)
    assert_same_bag(second, want)


def test_normalize_catalog_counts(spark):
    path = data_folder("odd")
    got = {r["table_name"]: r["rows"] for r in jobs.normalize_catalog(spark, path).collect()}
    n = len(expected.scan_declared(path))
    assert got == {"raw": n, "price": n, "metacritic": n, "categories": len(expected.explode_categories(path)),
                   "genres": len(expected.explode_genres(path))}


def test_scan_inferred_reports_every_stored_column(spark):
    got = jobs.scan_inferred(spark, data_folder("odd")).orderBy("position").collect()
    assert len(got) == 39
    assert [r["column_name"] for r in got[:33]] == CATALOG_COLUMNS
    assert [(r["column_name"], r["data_type"]) for r in got[-2:]] == [("snapshot_date", "date"), ("batch", "int")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_stay_within_bounds(spark, folder):
    path = data_folder(folder)
    exact = {(d, g): a for d, g, a, _ in expected.genre_app_counts(path)}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_apps_by_genre(spark, path).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= max(2, 0.05 * exact[k]) for k in exact)
    recs = expected.kept_records(expected.load(path, "listing_pages"))
    exact_pubs = {}
    for r in recs:
        s = (r["publisher"] or "").strip()
        exact_pubs.setdefault(r["snapshot_date"], set())
        if s:
            exact_pubs[r["snapshot_date"]].add(s)
    got = {r[0]: r[1] for r in jobs.approx_distinct_publishers(spark, path).collect()}
    assert set(got) == set(exact_pubs)
    assert all(abs(got[d] - len(s)) <= max(2, 0.05 * len(s)) for d, s in exact_pubs.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_are_ranks_near_the_exact_rank(spark, folder):
    import math

    path = data_folder(folder)
    groups = {}
    for r in expected.load(path, "catalog_batches"):
        vals = expected.plain_struct(r["price_overview"], expected.PRICE_FIELDS)
        if vals[0] is not None and vals[2] is not None:
            groups.setdefault((r["snapshot_date"], vals[0]), []).append(vals[2])
    got = {(r[0], r[1]): r for r in jobs.approx_price_quantiles(spark, path).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= (0.01 * n if n >= 100 else 0)


def test_current_table_upserts_are_idempotent_and_order_free(spark):
    from catalogflow.plans.current import CurrentTable

    path = data_folder("odd")
    landed = jobs._landed(spark, path)
    weeks = sorted(r[0] for r in landed.select("snapshot_date").distinct().collect())
    one_by_one = CurrentTable(spark, new_run_dir(spark, "test-current"))
    for week in reversed(weeks):
        one_by_one.upsert(landed.where(F.col("snapshot_date") == week))
    one_by_one.upsert(landed.where(F.col("snapshot_date") == weeks[0]))
    assert_same_bag(one_by_one.read().collect(), expected.latest_catalog_state(path))


def test_a_stop_between_saving_the_list_and_logging_the_entry_keeps_one_list(spark):
    from catalogflow.plans.ledger import Ledger

    path = data_folder("sf0.001")
    root = new_run_dir(spark, "test-ledger")
    pending = spark.createDataFrame([(1, "a"), (2, "b")], "appid bigint, name string")
    first = Ledger(spark, root, seed_folder=path).append(WEEK, pending, 3)
    # Simulate the stop: a ledger holding that saved list but not the entry naming it.
    retry = Ledger(spark, root + "-retry", seed_folder=path)
    spark.read.parquet(f"{root}/saved_keys").write.partitionBy("list_seq").parquet(retry.lists_path)
    second = retry.append(WEEK, pending, 3)
    assert second["seq"] == first["seq"]
    assert retry.saved_keys().where(F.col("list_path") == second["pending_path"]).count() == 2


def test_current_table_continues_from_its_stored_version(spark):
    from catalogflow.plans.current import CurrentTable

    path = data_folder("sf0.001")
    root = new_run_dir(spark, "test-current-reopen")
    landed = jobs._landed(spark, path)
    CurrentTable(spark, root).upsert(landed.where(F.col("snapshot_date") == dt.date(2026, 11, 16)))
    reopened = CurrentTable(spark, root)
    assert reopened.version == 1
    reopened.upsert(landed.where(F.col("snapshot_date") != dt.date(2026, 11, 16)))
    assert_same_bag(CurrentTable(spark, root).read().collect(), expected.latest_catalog_state(path))


def test_stringified_payloads_can_keep_real_nulls(spark):
    from catalogflow.operators.payloads import stringify_columns

    # A made-up payload: one field null, one boolean, most absent.
    df = spark.createDataFrame([('{"type": null, "is_free": true}',)], "b string").selectExpr(
        "try_variant_get(parse_json(b), '$', 'map<string,variant>') AS payload")
    legacy = stringify_columns(df, ["type", "is_free", "name"]).collect()[0]
    plain = stringify_columns(df, ["type", "is_free", "name"], text_nulls=False).collect()[0]
    assert tuple(legacy) == ("None", "True", "nan")
    assert tuple(plain) == (None, "True", None)
