"""Fetching raw responses from web APIs as Spark jobs, with a pluggable transport.

Both sources produce rows in the raw table shapes the rest of the library reads:

* :func:`fetch_listing_pages` asks a paged listing for pages ``start..end`` (inclusive) and yields
  ``(snapshot_date, page, status, fetched_at, body)``, one row per attempt;
* :func:`fetch_store_details` asks a per-key endpoint once per key row and yields
  ``(snapshot_date, appid, requested_at, status, body)``, one row per request, retrying a
  rate-limit reply (JSON ``null``) a bounded number of times.

Requests run inside Spark tasks (``mapInPandas``), spread over ``partitions`` tasks. Each task
paces itself so that all tasks together stay within ``requests_per_window`` per ``window_s``.
Because Spark may rerun a task, and every action would fetch again, responses are landed once and
read back, never re-derived. A transport is any picklable callable
``(url, params) -> (status, body)``; :class:`HttpTransport` uses the standard library.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.sources import listing

# The fetch functions run inside Python tasks; ship this module's code with them, so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, dict], "tuple[int | None, str | None]"]

# Responses that a task holds before it hands them to Spark.
_HELD = 200

PAGE_ROWS = "snapshot_date date, page int, status int, fetched_at timestamp, body string"
DETAIL_ROWS = "appid bigint, requested_at timestamp, status int, body string"


class HttpTransport:
    """GET ``url?params`` with the standard library; a failed connection gives ``(None, None)``."""

    def __init__(self, timeout_s: float = 30.0, retries: int = 2, retry_pause_s: float = 5.0):
        self.timeout_s = timeout_s
        self.retries = retries
        self.retry_pause_s = retry_pause_s

    def __call__(self, url: str, params: dict) -> tuple[int | None, str | None]:
        full = f"{url}?{urllib.parse.urlencode(params)}"
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(full, timeout=self.timeout_s) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as e:
                return e.code, e.read().decode("utf-8", errors="replace")
            except (urllib.error.URLError, OSError):
                if attempt == self.retries:
                    return None, None
                time.sleep(self.retry_pause_s)
        return None, None


def _min_interval(requests_per_window: int, window_s: float, tasks: int) -> float:
    """Seconds each task waits between requests so all tasks share one request budget."""
    return window_s * tasks / requests_per_window if requests_per_window else 0.0


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), _HELD):
            yield batch.iloc[start:start + _HELD]


def _page_fetcher(transport: Transport, url: str, params: dict, interval_s: float, day_param: str | None):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for batch in _in_parts(batches):
            out = []
            for day, page in zip(batch["snapshot_date"].tolist(), batch["page"].tolist()):
                wait = last + interval_s - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                request = {**params, "page": int(page)}
                if day_param:
                    request[day_param] = day.isoformat()
                status, body = transport(url, request)
                out.append((day, int(page), status, _utc_now(), body))
            yield pd.DataFrame(out, columns=["snapshot_date", "page", "status", "fetched_at", "body"]).astype({"status": "Int32"})

    return fetch


def fetch_pages(
    spark: SparkSession, transport: Transport, url: str, requests: list[tuple[dt.date, int]],
    params: dict | None = None, partitions: int = 8, requests_per_window: int = 0, window_s: float = 300.0,
    day_param: str | None = None,
) -> DataFrame:
    """Fetch the given (day, page) pairs once each, spread over ``partitions`` tasks; one row per attempt.

    ``day_param`` names a request parameter carrying the day, for sources that serve past days;
    a live listing serves only the current day and needs none.
    """
    params = {"request": "all", **(params or {})}
    tasks = max(1, min(partitions, len(requests)))
    ids = spark.createDataFrame(requests, "snapshot_date date, page int")
    ids = ids.repartitionByRange(tasks, "snapshot_date", "page").sortWithinPartitions("snapshot_date", "page")
    interval = _min_interval(requests_per_window, window_s, tasks)
    return ids.mapInPandas(_page_fetcher(transport, url, params, interval, day_param), PAGE_ROWS)


def fetch_listing_pages(
    spark: SparkSession, transport: Transport, url: str, days, out_path: str,
    page_start: int = 0, page_end: int | None = None, wave_pages: int = 64, max_failures: int = 5, **fetch_options,
) -> DataFrame:
    """Fetch listing days in waves of pages, landing them, until each day's failure cutoff.

    Pages from ``page_start`` on, up to ``page_end`` (inclusive) if it is given, are fetched in order for every
    day in ``days`` (one date or several) that is still running. A day ends with the wave in which ``max_failures``
    of its pages have failed in total, as the cutoff then keeps no later page, or with a wave of pages that were
    answered but hold no record. One Spark job fetches a wave or, once many pages are landed, a quarter as many
    pages again, so a long listing takes few jobs. What a job fetches after a day's end is left out of the result.
    Each job's pages are appended to ``out_path`` (partitioned by ``snapshot_date``) before the next starts.
    Returns the attempts landed for ``days``.
    """
    days = [days] if isinstance(days, dt.date) else sorted(set(days))
    failures, ends = dict.fromkeys(days, 0), {}
    page = page_start
    while page_end is None or page <= page_end:
        active = [d for d in days if d not in ends]
        if not active:
            break
        stop = page + wave_pages * max(1, (page - page_start) // wave_pages // 4)
        stop = stop if page_end is None else min(stop, page_end + 1)
        rows = fetch_pages(spark, transport, url, [(d, p) for d in active for p in range(page, stop)], **fetch_options)
        rows.write.mode("append").partitionBy("snapshot_date").parquet(out_path)
        landed = spark.read.parquet(out_path).where(F.col("snapshot_date").isin(active) & F.col("page").between(page, stop - 1))
        good = ~listing.attempt_failed(F.col("status"))
        records = F.when(good, F.size(F.map_keys(F.from_json("body", "map<string,string>"))))
        pages = landed.groupBy("snapshot_date", "page").agg(F.count_if(good).alias("good"), F.max(records).alias("records"))
        wave = F.floor((F.col("page") - page_start) / wave_pages).alias("wave")
        outcomes = pages.groupBy("snapshot_date", wave).agg(
            F.count_if(F.col("good") == 0).alias("failed"), F.count_if(F.col("good") > 0).alias("answered"), F.count_if(F.col("records") > 0).alias("filled")
        )
        for r in sorted(outcomes.collect(), key=lambda r: r["wave"]):
            day = r["snapshot_date"]
            if day in ends:
                continue
            failures[day] += r["failed"]
            if failures[day] >= max_failures or (r["answered"] and not r["filled"]):
                ends[day] = page_start + (r["wave"] + 1) * wave_pages
        page = stop
    landed = spark.read.parquet(out_path).where(F.col("snapshot_date").isin(days))
    if not ends:
        return landed
    end = F.create_map(*[F.lit(x) for item in ends.items() for x in item])
    return landed.where(F.col("page") < F.coalesce(F.try_element_at(end, F.col("snapshot_date")), F.col("page") + 1))


def _is_throttled(body: str | None) -> bool:
    return body is not None and body.strip() == "null"


def _detail_fetcher(transport: Transport, url: str, interval_s: float, max_retries: int, backoff_s: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for batch in _in_parts(batches):
            out = []
            for appid in batch["appid"].tolist():
                if appid is None or pd.isna(appid):
                    continue
                for attempt in range(max_retries + 1):
                    wait = last + interval_s - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                    status, body = transport(url, {"appids": int(appid)})
                    out.append((int(appid), _utc_now(), status, body))
                    if not _is_throttled(body) or attempt == max_retries:
                        break
                    time.sleep(backoff_s)
            yield pd.DataFrame(out, columns=["appid", "requested_at", "status", "body"]).astype({"status": "Int32"})

    return fetch


def fetch_store_details(
    keys: DataFrame, transport: Transport, url: str, week: dt.date, partitions: int = 8,
    requests_per_window: int = 200, window_s: float = 300.0, max_retries: int = 3, backoff_s: float = 10.0,
) -> DataFrame:
    """One lookup per key row (NULL ids skipped), retrying rate-limit replies ``max_retries`` times.

    Keys are spread over ``partitions`` tasks; together the tasks keep to ``requests_per_window``
    requests per ``window_s`` seconds. Land the result before using it: a rerun fetches again.
    """
    spread = keys.select("appid").where("appid IS NOT NULL").repartitionByRange(partitions, "appid").sortWithinPartitions("appid")
    fetcher = _detail_fetcher(transport, url, _min_interval(requests_per_window, window_s, partitions), max_retries, backoff_s)
    fetched = spread.mapInPandas(fetcher, DETAIL_ROWS)
    return fetched.select(F.lit(week).alias("snapshot_date"), "appid", "requested_at", "status", "body")
