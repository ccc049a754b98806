"""State across runs, and cells and bodies that are not one clean value. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from catalogflow.functions.literals import reads_as_json
from catalogflow.operators import unnest
from catalogflow.operators.payloads import record_to_pairs
from catalogflow.plans.ledger import Ledger
from catalogflow.plans.weekly import NoKeyList, WeeklyStore, own_landed, pending_after, resume_ingest
from catalogflow.schemas import DETAIL_RESPONSES_SCHEMA, LISTING_PAGES_SCHEMA
from catalogflow.sources.listing import decode_records
from catalogflow.sources.responses import classify_responses
from catalogflow.sources.scans import scan_landed

DAY = dt.date(2027, 1, 4)
NOW = dt.datetime(2027, 1, 4, 9)


def listing(spark, body: str):
    return spark.createDataFrame([(DAY, 1, 200, NOW, body)], LISTING_PAGES_SCHEMA)


def test_a_bad_entry_costs_only_itself(spark):
    body = '{"5": {"appid": 5, "name": "five", "ccu": 3}, "6": 7}'
    rows = decode_records(listing(spark, body), ["page"]).select("appid", "name", "ccu").collect()
    assert {tuple(r) for r in rows} == {(5, "five", 3), (None, None, None)}


def test_a_week_starts_from_its_key_list_and_logs_after_a_stop(spark, tmp_path):
    body = json.dumps({"5": {"success": True, "data": {"steam_appid": 5, "name": "five"}}})
    responses = spark.createDataFrame([(DAY, 5, NOW, 200, body)], "snapshot_date date, appid long, requested_at timestamp, status int, body string")
    responses = responses.select(*DETAIL_RESPONSES_SCHEMA.fieldNames())
    store = WeeklyStore(f"{tmp_path}/catalog", Ledger(spark, f"{tmp_path}/ledger"))
    with pytest.raises(NoKeyList):
        resume_ingest(spark, DAY, responses, store)
    keys = spark.createDataFrame([(5, "five")], "appid long, name string")
    log = store.ledger.append

    def stopped(*entry):
        raise OSError("stopped")

    store.ledger.append = stopped
    with pytest.raises(OSError):
        resume_ingest(spark, DAY, responses, store, key_list=keys)
    store.ledger.append = log
    assert store.ledger.entries().count() == 0
    assert resume_ingest(spark, DAY, responses, store, key_list=keys).count() == 0
    assert pending_after(spark, DAY, store) == 0
    assert own_landed(spark, store).count() == store.ledger.entries().count() == 1
    resume_ingest(spark, DAY, responses, store)
    assert store.ledger.entries().count() == 1


def test_repeated_fields_and_number_text_of_a_payload(spark):
    bodies = ['{"5": {"success": true, "data": {"a": 18.0, "b": "x", "b": "y"}}}', '{"5": {"success": true, "data": {"a": "1"}}, "6": 7}']
    rows = spark.createDataFrame([(DAY, 5, NOW, b) for b in bodies], "snapshot_date date, appid long, requested_at timestamp, body string")
    assert {r.outcome for r in classify_responses(rows).collect()} == {"ok"}
    assert sorted(tuple(r)[3:] for r in record_to_pairs(rows).collect()) == [("a", "1"), ("a", "18.0"), ("b", "y")]


def test_text_after_a_value_voids_the_cell(spark):
    cells = spark.createDataFrame(
        [(1, "{'currency': 'EUR'}", "[{'id': 1, 'description': 'a'}]", "[7, 8]"), (2, "{'currency': 'EUR'} tail", "[{'id': 1, 'description': 'a'}] tail", "[7] 8")],
        "store_appid long, price_overview string, categories string, dlc string",
    ).selectExpr("*", "'n' name", "'False' is_free", "date'2027-01-04' snapshot_date")
    for prices in (unnest.unnest_price(cells), unnest.unnest_price_repaired(cells)):
        assert {r.store_appid: r.currency for r in prices.collect()} == {1: "EUR", 2: None}
    for rows in (unnest.explode_categories(cells), unnest.explode_categories_repaired(cells), unnest.dlc_links(cells)):
        assert {r.store_appid for r in rows.collect()} == {1}


def test_bare_scalars_are_json_values_and_tails_are_not(spark):
    texts = {"5": True, "18.0": True, "'x'": True, "null": True, "{'a': 1}": True, "{'a': 1} b": False, "nan x": False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", reads_as_json(F.col("t"))).collect()
    assert {r[0]: r[1] for r in rows} == texts


def test_bodies_with_a_tail_are_malformed(spark):
    bodies = ["null x", '{"5": {"success": false}} <html>', "null", '{"5": {"success": false}}']
    rows = spark.createDataFrame([(5, b) for b in bodies], "appid long, body string")
    assert [r.outcome for r in classify_responses(rows).collect()] == ["malformed", "malformed", "throttled", "unavailable"]
