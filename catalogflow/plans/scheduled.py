"""One scheduled run: the daily stats flow, then on Mondays the weekly catalogue flow.

:func:`run_scheduled` works on raw tables that hold the answers already; :func:`fetch_and_publish`
fetches them first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.plans.daily import DailyStore, run_daily, stats_table_name
from catalogflow.plans.weekly import WeeklyStore, run_weekly
from catalogflow.sources import fetch
from catalogflow.sources.sinks import published_counts
from catalogflow.workspace import new_run_dir, written


def run_scheduled(
    spark: SparkSession,
    run_date: dt.date,
    attempts: DataFrame,
    responses: DataFrame | Callable[[DataFrame], DataFrame],
    daily_store: DailyStore,
    weekly_store: WeeklyStore,
    sink,
    publish_with_pending: bool = False,
) -> DataFrame:
    """Run the flows due on ``run_date``; returns every table published with its row count.

    The daily flow runs first; if it fails the exception stops the run before the weekly flow.
    A week that has not begun starts from the day's key list. ``responses`` may be a function that
    looks that key list up. ``run_date`` is passed in, so reruns and backfills never depend on the
    host clock.
    """
    run_daily(spark, attempts, [run_date], daily_store, sink)
    out = published_counts(sink, [stats_table_name(run_date)])
    if run_date.weekday() == 0:
        lists = spark.read.parquet(daily_store.key_lists_path)
        todays = lists.where(F.col("snapshot_date") == F.lit(run_date)).select("appid", "name")
        answers = responses(todays) if callable(responses) else responses
        weekly = run_weekly(spark, run_date, answers, weekly_store, sink, publish_with_pending, key_list=todays)
        out = out.unionByName(weekly)
    return out


def fetch_and_publish(
    spark: SparkSession,
    run_date: dt.date,
    listing: tuple[fetch.Transport, str],
    store: tuple[fetch.Transport, str],
    daily_store: DailyStore,
    weekly_store: WeeklyStore,
    sink,
    publish_with_pending: bool = False,
    listing_options: dict | None = None,
    store_options: dict | None = None,
) -> DataFrame:
    """Fetch the day's listing and, on Mondays, look up every app it lists; then as :func:`run_scheduled`.

    ``listing`` and ``store`` are a transport and its URL each; the options go to
    :func:`~catalogflow.sources.fetch.fetch_listing_pages` and
    :func:`~catalogflow.sources.fetch.fetch_store_details`. Answers are stored in a fresh folder before
    anything is published from them, so a second run leaves one copy of every output.
    """
    raw = new_run_dir(spark, "fetched-listing")
    attempts = fetch.fetch_listing_pages(spark, *listing, run_date, raw, **(listing_options or {}))

    def look_up(keys: DataFrame) -> DataFrame:
        return written(fetch.fetch_store_details(keys, *store, run_date, **(store_options or {})), "fetched-details")

    return run_scheduled(spark, run_date, attempts, look_up, daily_store, weekly_store, sink, publish_with_pending)
