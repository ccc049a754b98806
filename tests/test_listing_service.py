"""The listing service as a table and as a stream. The service and its pages are made up for the test."""

from __future__ import annotations

import json
import os
import sys

from pyspark import cloudpickle

from catalogflow.sources.listing_service import listing_service

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeService:
    """Three days of pages 0, 3, 6, ... of which some fail. It has the days that ``folder`` names."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, params):
        if "date" not in params:
            return 200, json.dumps(os.listdir(self.folder))
        if "page" not in params:
            return 200, json.dumps(list(range(27, -1, -3)))
        day, page = int(params["date"][-2:]), params["page"]
        if page % 2 and day == 2:
            return (500, "<html>") if page != 9 else (None, None)
        return 200, None if page == 6 else "{}" if page == 12 else f"body {day} {page}"


def rows_of(day: int) -> set:
    pages = [p for p in range(0, 30, 3) if not (p % 2 and day == 2)]
    if day == 2:
        pages = [p for p in pages if p < 27]  # 27 is the fifth failure, and the last page
    return {(day, p, None if p == 6 else "{}" if p == 12 else f"body {day} {p}") for p in pages}


def found(df) -> list:
    return sorted(((r["snapshot_date"].day, r["page"], r["body"]) for r in df.collect()), key=str)


def test_a_day_ends_at_its_last_allowed_failure(spark, tmp_path):
    (tmp_path / "2026-01-02").touch()
    spark.dataSource.register(listing_service(FakeService(str(tmp_path)), "fake://listing", "strict_listing", max_failures=2))
    assert [p for _, p, _ in found(spark.read.format("strict_listing").load())] == [0, 6]


def test_many_days_share_few_tasks(spark, tmp_path):
    for day in range(1, 8):
        (tmp_path / f"2026-01-0{day}").touch()
    source = listing_service(FakeService(str(tmp_path)), "fake://listing", "shared_listing", most_tasks=3)
    spark.dataSource.register(source)
    table = spark.read.format("shared_listing").load()
    assert table.rdd.getNumPartitions() == 3
    assert found(table) == sorted(set().union(*[rows_of(day) for day in range(1, 8)]), key=str)
    stream = source({}).streamReader(None)
    shares = [p.days for p in stream.partitions({"last_day": "2026-01-02"}, {"last_day": "2026-01-07"})]
    assert shares == [["2026-01-03"], ["2026-01-04", "2026-01-05"], ["2026-01-06", "2026-01-07"]]
