"""Small hand-made inputs for the rules the operators promise. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from catalogflow.functions.literals import python_literal_to_json
from catalogflow.functions.owners import owners_high, owners_low
from catalogflow.operators import incremental, unnest
from catalogflow.operators.ordering import number_rows
from catalogflow.sources import listing
from catalogflow.sources.responses import classify_responses


def _catalog(spark, column, cells):
    rows = [(f"app{i}", str(i), "False", c) for i, c in enumerate(cells)]
    return spark.createDataFrame(rows, f"name string, store_appid string, is_free string, {column} string")


def test_price_fields_follow_json_types(spark):
    cells = [
        "{'currency': 'PHP', 'initial': 2000, 'final': 1500, 'discount_percent': 25}",
        "{'currency': 'IDR', 'initial': 3000000000, 'final': 5}",
        "{'currency': 'NOK', 'final_formatted': '9\\xa0kr'}",
        "nan", "None", None, "[]",
    ]
    got = [tuple(r)[3:] for r in unnest.unnest_price(_catalog(spark, "price_overview", cells)).orderBy(F.col("store_appid").cast("int")).collect()]
    assert got[0] == ("PHP", 2000, 1500, 25.0, None, None)
    assert got[1] == ("IDR", None, 5, None, None, None)
    assert all(r == (None,) * 6 for r in got[2:])


def test_repaired_price_reads_python_escapes(spark):
    cells = ["{'currency': 'NOK', 'final_formatted': '9\\xa0kr', 'initial': True, 'discount_percent': 12.5}"]
    got = tuple(unnest.unnest_price_repaired(_catalog(spark, "price_overview", cells)).collect()[0])[3:]
    assert got == ("NOK", None, None, 12.5, None, "9 kr")


def test_metacritic_none_url_voids_plain_reading_but_not_repaired(spark):
    df = _catalog(spark, "metacritic", ["{'score': 88, 'url': None}", "{'score': 3000000000, 'url': 'u'}"])
    assert [tuple(r)[2:] for r in unnest.unnest_metacritic(df).orderBy("store_appid").collect()] == [(None, None), (None, "u")]
    assert [tuple(r)[2:] for r in unnest.unnest_metacritic_repaired(df).orderBy("store_appid").collect()] == [(88, None), (None, "u")]


def test_categories_keep_repeats_and_drop_empty_cells(spark):
    cells = ["[{'id': 2, 'description': \"Kid's mode\"}, {'id': 2, 'description': \"Kid's mode\"}]", "[]", "nan", None,
             "{'id': 7, 'description': 'lone'}"]
    got = sorted(tuple(r) for r in unnest.explode_categories(_catalog(spark, "categories", cells)).collect())
    assert got == [("0", 2, "Kid's mode"), ("0", 2, "Kid's mode"), ("4", 7, "lone")]


def test_repaired_categories_keep_elements_with_python_words(spark):
    cells = ["[{'id': 1, 'description': 'A', 'featured': True}, {'id': None, 'description': 'B'}, 5]"]
    got = sorted((tuple(r) for r in unnest.explode_categories_repaired(_catalog(spark, "categories", cells)).collect()), key=str)
    assert got == sorted([("0", 1, "A"), ("0", None, "B")], key=str)


def test_genre_ids_convert_only_whole_numbers(spark):
    cells = ["[{'id': '1', 'description': 'Action'}, {'id': 'x', 'description': 'Odd'}, {'id': '1.5', 'description': 'Half'},"
             " {'id': ' 7 ', 'description': 'Spaced'}, {'id': 9, 'description': 'Number'}, {'id': '99999999999', 'description': 'Big'}]"]
    got = [(r[1], r[2]) for r in unnest.explode_genres(_catalog(spark, "genres", cells)).collect()]
    assert sorted(got, key=str) == sorted([(1, "Action"), (None, "Odd"), (None, "Half"), (7, "Spaced"), (9, "Number"), (None, "Big")], key=str)


def test_listing_bodies_decode_mixed_score_rank(spark):
    bodies = ['{"5": {"appid": 5, "score_rank": ""}, "6": {"appid": 6, "score_rank": 99}}', "{}", "null", "<html>", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "page int, body string")
    got = sorted((r["appid"], r["score_rank"]) for r in listing.decode_records(df, ["page"]).collect())
    assert got == [(5, ""), (6, "99")]


def test_response_outcomes(spark):
    rows = [
        (1, '{"1": {"success": true, "data": {"store_appid": 2}}}'),
        (3, '{"3": {"success": false}}'),
        (4, ""), (5, "<html>"), (6, "null"), (7, "{}"), (8, None),
        (9, ' {"9": {"success": true, "data": {}}} '),
        (10, '{"10": {"success": true, "data": [1]}}'),
        (11, '{"12": {"success": true, "data": {}}}'),
    ]
    df = spark.createDataFrame(rows, "appid bigint, body string")
    got = {r["appid"]: r["outcome"] for r in classify_responses(df).collect()}
    assert got == {1: "ok", 3: "unavailable", 4: "malformed", 5: "malformed", 6: "throttled", 7: "error", 8: "error",
                   9: "ok", 10: "error", 11: "error"}


def test_cutoff_stops_at_the_fifth_failed_page(spark):
    failed = {2, 5, 6, 8, 9, 10}
    day = dt.date(2026, 1, 5)
    ts = dt.datetime(2026, 1, 5, 1, 0)
    rows = [(day, p, 500 if p in failed else 200, ts, "{}") for p in range(13)]
    df = spark.createDataFrame(rows, "snapshot_date date, page int, status int, fetched_at timestamp, body string")
    got = sorted(r["page"] for r in listing.kept_pages(df).collect())
    assert got == [0, 1, 3, 4, 7]


def test_a_refetched_page_uses_its_latest_good_attempt(spark):
    day = dt.date(2026, 1, 5)
    t = [dt.datetime(2026, 1, 5, 1, m) for m in range(4)]
    rows = [
        (day, 0, 200, t[0], '{"1": {"appid": 1}}'),
        (day, 0, 200, t[2], '{"2": {"appid": 2}}'),
        (day, 0, 502, t[3], "<html>"),
        (day, 1, None, t[1], None),
    ]
    df = spark.createDataFrame(rows, "snapshot_date date, page int, status int, fetched_at timestamp, body string")
    pages = {r["page"]: r for r in listing.select_pages(df).collect()}
    assert pages[0]["failed"] is False and pages[0]["body"] == '{"2": {"appid": 2}}'
    assert pages[1]["failed"] is True


def test_pending_keys_match_missing_ids_to_missing_ids(spark):
    keys = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "n")], "appid bigint, name string")
    done = spark.createDataFrame([(1,), (None,)], "appid bigint")
    got = sorted(tuple(r) for r in incremental.pending_keys(keys, done).collect())
    assert got == [(2, "b"), (2, "b")]


def test_batches_of_a_hundred_from_the_start_batch(spark):
    keys = spark.createDataFrame([(dt.date(2026, 1, 5), k, f"n{k}", 4) for k in range(250)],
                                 "snapshot_date date, appid bigint, name string, start_batch int")
    got = incremental.assign_batches(keys).collect()
    sizes = {}
    for r in got:
        sizes[r["batch"]] = sizes.get(r["batch"], 0) + 1
        assert r["position"] == r["appid"] + 1
    assert sizes == {4: 100, 5: 100, 6: 50}


def test_numbering_is_dense_and_ordered_across_many_tasks(spark):
    rows = [(d, k % 37 if k % 11 else None, f"n{k % 5}") for d in range(3) for k in range(500)]
    df = spark.createDataFrame(rows, "day int, appid bigint, name string")
    got = number_rows(df, ["day"], incremental.key_order(), partitions=7).collect()
    for d in range(3):
        mine = sorted((r for r in got if r["day"] == d), key=lambda r: r["position"])
        assert [r["position"] for r in mine] == list(range(1, 501))
        keys = [(r["appid"] is None, r["appid"] or 0, r["name"]) for r in mine]
        assert keys == sorted(keys)


def test_owners_ranges(spark):
    df = spark.createDataFrame([("20,000 .. 50,000",), (" 0 .. 20,000 ",), ("1,000,000..2,000,000",), ("many",), (None,), ("1,00 .. 5",)], "o string")
    got = [(r[0], r[1]) for r in df.select(owners_low(F.col("o")), owners_high(F.col("o"))).collect()]
    assert got == [(20000, 50000), (0, 20000), (1000000, 2000000), (None, None), (None, None), (None, None)]


_scalars = st.one_of(st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.text(max_size=12))
_values = st.recursive(
    _scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=4), st.dictionaries(st.text(max_size=6), inner, max_size=4)),
    max_leaves=12,
)


@settings(max_examples=60, deadline=None)
@given(st.lists(_values, min_size=1, max_size=8))
def test_python_literal_text_reads_back_as_the_same_value(spark, values):
    texts = [repr(v) for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(python_literal_to_json(F.col("t"))).collect()]
    for v, j in zip(values, got):
        assert j is not None and json.loads(j) == v


def test_arrays_with_odd_elements_keep_one_row_per_element(spark):
    cells = ["[{'id': 1, 'description': 'A'}, 2, 'x', null]", "[{'id': '1', 'description': 5}, {'id': true}]"]
    got = sorted((tuple(r) for r in unnest.explode_categories(_catalog(spark, "categories", cells)).collect()), key=str)
    want = [("0", 1, "A"), ("0", None, None), ("0", None, None), ("0", None, None), ("1", None, "5"), ("1", None, None)]
    assert got == sorted(want, key=str)


def test_dlc_lists_keep_non_integer_elements_as_null_ids(spark):
    cells = ["[1, '2', 3.5, 4]", "[10, 20]", "{'a': 1}", "5", "[]", "nan"]
    df = spark.createDataFrame([(dt.date(2026, 1, 5), str(i), c) for i, c in enumerate(cells)], "snapshot_date date, store_appid string, dlc string")
    got = sorted(((r["store_appid"], r["dlc_appid"]) for r in unnest.dlc_links(df).collect()), key=str)
    assert got == sorted([("0", 1), ("0", None), ("0", None), ("0", 4), ("1", 10), ("1", 20)], key=str)


def test_numbering_stays_dense_when_one_key_holds_most_rows(spark):
    # 600 identical hot rows among 1,000: the tie-breaker lets them span several range tasks.
    rows = [(1, 7, "hot")] * 600 + [(1, k, f"n{k}") for k in range(400)]
    df = spark.createDataFrame(rows, "day int, appid bigint, name string")
    got = sorted(number_rows(df, ["day"], incremental.key_order(), partitions=8).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, 1001))
    keys = [(r["appid"], r["name"]) for r in got]
    assert keys == sorted(keys)
