"""The fetch sources against an in-process transport. Its responses are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

from pyspark import cloudpickle

from catalogflow.sources import fetch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = dt.date(2026, 1, 5)


class FakeListing:
    """Pages 0-20 exist; 2, 5, 6, 8, 9 and 10 answer 500; later pages answer 404."""

    def __call__(self, url, params):
        page = int(params["page"])
        if page > 20:
            return 404, ""
        if page in {2, 5, 6, 8, 9, 10}:
            return 500, "<html>error</html>"
        return 200, '{"%d": {"appid": %d, "name": "game %d"}}' % (page, page, page)


class FakeStore:
    """Key 3 is rate limited twice, then answers; key 4 always answers null."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, params):
        appid = int(params["appids"])
        if appid in (3, 4):
            marker = os.path.join(self.folder, f"calls-{appid}")
            with open(marker, "a") as f:
                f.write("x")
            calls = os.path.getsize(marker)
            if appid == 4 or calls <= 2:
                return 429, "null"
        return 200, '{"%d": {"success": true, "data": {"store_appid": %d}}}' % (appid, appid)


def test_listing_fetch_stops_after_the_wave_reaching_the_cutoff(spark):
    out = tempfile.mkdtemp(prefix="fetch-listing-")
    rows = fetch.fetch_listing_pages(spark, FakeListing(), "fake://listing", DAY, out, 0, 1000, wave_pages=4).collect()
    pages = sorted(r["page"] for r in rows)
    # Waves of four: the fifth failure (page 9) falls in the wave 8-11, so 12 and later are never asked.
    assert pages == list(range(12))
    assert {r["page"] for r in rows if r["status"] == 500} == {2, 5, 6, 8, 9, 10}


class EndlessListing:
    """Answers every page, but pages from 9 on hold nothing."""

    def __call__(self, url, params):
        page = int(params["page"])
        return 200, '{"%d": {"appid": %d}}' % (page, page) if page < 9 else "{}" if page % 2 else "null"


def test_listing_fetch_ends_after_a_wave_of_empty_pages(spark):
    out = tempfile.mkdtemp(prefix="fetch-endless-")
    rows = fetch.fetch_listing_pages(spark, EndlessListing(), "fake://listing", DAY, out, wave_pages=4).collect()
    assert sorted(r["page"] for r in rows) == list(range(16))


class FakeDays:
    """Day 1 fails from page 0 on; day 2 answers pages 0-9 and then 404."""

    def __call__(self, url, params):
        page = int(params["page"])
        if params["date"] == "2026-01-05" or page > 9:
            return 404, ""
        return 200, '{"%d": {"appid": %d}}' % (page, page)


def test_listing_fetch_runs_each_day_to_its_own_cutoff(spark):
    out = tempfile.mkdtemp(prefix="fetch-days-")
    days = [dt.date(2026, 1, 5), dt.date(2026, 1, 6)]
    rows = fetch.fetch_listing_pages(spark, FakeDays(), "fake://listing", days, out, 0, 1000, wave_pages=4,
                                     day_param="date").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["snapshot_date"], []).append(r["page"])
    assert sorted(by_day[days[0]]) == list(range(8))
    assert sorted(by_day[days[1]]) == list(range(16))


def test_store_fetch_retries_rate_limits_a_bounded_number_of_times(spark):
    scratch = tempfile.mkdtemp(prefix="fetch-store-")
    keys = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "appid bigint")
    rows = fetch.fetch_store_details(keys, FakeStore(scratch), "fake://store", DAY, partitions=2,
                                     requests_per_window=0, max_retries=3, backoff_s=0.0).collect()
    calls = {}
    for r in rows:
        calls[r["appid"]] = calls.get(r["appid"], 0) + 1
    assert calls == {1: 1, 2: 1, 3: 3, 4: 4}
    assert all(r["snapshot_date"] == DAY for r in rows)


class LongListing:
    """Pages 0-59 exist; later pages answer 404."""

    def __call__(self, url, params):
        page = int(params["page"])
        return (200, '{"%d": {"appid": %d}}' % (page, page)) if page < 60 else (404, "")


def test_a_long_listing_takes_few_jobs_and_ends_with_the_same_wave(spark, monkeypatch):
    jobs = []
    fetch_pages = fetch.fetch_pages
    monkeypatch.setattr(fetch, "fetch_pages", lambda *args, **options: jobs.append(1) or fetch_pages(*args, **options))
    out = tempfile.mkdtemp(prefix="fetch-long-")
    rows = fetch.fetch_listing_pages(spark, LongListing(), "fake://listing", DAY, out, 0, 1000, wave_pages=2).collect()
    # The fifth failure (page 64) falls in the wave 64-65.
    assert sorted(r["page"] for r in rows) == list(range(66))
    assert len(jobs) < 20
