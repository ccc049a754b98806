"""Ready-to-run jobs over one data folder.

Each job takes a Spark session and the folder holding the raw and landed tables
(``listing_pages``, ``detail_responses``, ``catalog_batches``, ``ingest_ledger``,
``saved_keys``) and returns a DataFrame. Jobs that land or publish data write under a fresh
folder below the session's checkpoint directory and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow import tables
from catalogflow.functions.labels import day_label, table_suffix, utc_date, week_start
from catalogflow.operators import catalog_stats, incremental, listing_stats, payloads, publishers, similarity, tags, timelines, unnest
from catalogflow.operators.ordering import number_rows
from catalogflow.plans import weekly
from catalogflow.plans.current import CurrentTable
from catalogflow.plans.daily import DailyStore, key_lists, landed_pages, run_daily
from catalogflow.plans.ledger import Ledger
from catalogflow.plans.scheduled import run_scheduled
from catalogflow.schemas import CATALOG_COLUMNS, STATS_COLUMNS
from catalogflow.sources import landing, listing, scans, sinks
from catalogflow.sources.responses import classify_responses, ok_payloads
from catalogflow.sources.sinks import JdbcTableSink, ParquetTableSink
from catalogflow.streaming import jobs as streams
from catalogflow.workspace import new_run_dir, written

# The week the weekly lookup was interrupted in, as the tables describe it.
RESUME_WEEK = dt.date(2026, 12, 7)


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return scans.scan_landed(spark, tables.catalog_batches_path(folder))


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return classify_responses(tables.detail_responses(spark, folder))


def _app_days(spark: SparkSession, folder: str) -> DataFrame:
    return listing.app_day_records(tables.listing_pages(spark, folder))


# ---- listing decoding -------------------------------------------------------------------------

def keyed_json_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing attempt's body as one row per record, outer key dropped."""
    return listing.decode_records(tables.listing_pages(spark, folder), ["snapshot_date", "page", "fetched_at"])


def coerce_mixed_column(spark: SparkSession, folder: str) -> DataFrame:
    """score_rank of every listing record as text, whether it was sent as text or a number."""
    recs = listing.decode_records(tables.listing_pages(spark, folder), ["snapshot_date", "page"])
    return recs.select("snapshot_date", "page", "appid", listing.mixed_as_text(F.col("score_rank")).alias("score_rank"))


def page_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Kept listing pages per day: good pages before the fifth failed page."""
    return listing.kept_pages(tables.listing_pages(spark, folder)).select("snapshot_date", "page")


def daily_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of each day's kept pages: the rows of the daily stats snapshot, with date and page."""
    return listing.kept_records(tables.listing_pages(spark, folder))


def key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing day: records of kept pages and those with a non-null app id."""
    attempts = tables.listing_pages(spark, folder)
    recs = listing.kept_records(attempts)
    counts = recs.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("records"), F.count("appid").alias("keys")
    )
    days = attempts.select("snapshot_date").distinct()
    return days.join(counts, "snapshot_date", "left").select(
        "snapshot_date",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
    )


def sorted_key_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's (appid, name) key list with its 1-based position, appid ascending, missing last."""
    recs = daily_records(spark, folder).select("snapshot_date", "appid", "name")
    return number_rows(recs, ["snapshot_date"], incremental.key_order()).select(
        "snapshot_date", "position", "appid", "name"
    )


def page_fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing day: attempts, pages, refetched and failed pages, late arrivals, kept pages, records."""
    attempts = tables.listing_pages(spark, folder)
    per_page = attempts.groupBy("snapshot_date", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct(F.struct("status", "fetched_at", F.sha2("body", 256))).alias("_distinct"),
        F.count_if(~listing.attempt_failed(F.col("status"))).alias("_good"),
        F.count_if(utc_date(F.col("fetched_at")) > F.col("snapshot_date")).alias("_late"),
    )
    day = per_page.groupBy("snapshot_date").agg(
        F.sum("attempts").alias("attempts"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("_distinct") >= 2).alias("refetched"),
        F.count_if(F.col("_good") == 0).alias("failed"),
        F.sum("_late").alias("late"),
    )
    kept = listing.kept_pages(attempts)
    kept_counts = kept.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("kept"))
    rec_counts = listing.decode_records(kept, ["snapshot_date"]).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("records")
    )
    out = day.join(kept_counts, "snapshot_date", "left").join(rec_counts, "snapshot_date", "left")
    return out.select(
        "snapshot_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("attempts", "pages", "refetched", "failed", "late", "kept", "records")],
    )


def week_start_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Monday on or before each listing date, as YYYY-MM-DD."""
    days = tables.listing_pages(spark, folder).select("snapshot_date").distinct()
    return days.select("snapshot_date", day_label(week_start(F.col("snapshot_date"))).alias("week_start"))


def snapshot_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Day label, table suffix, week label and suffix, and stats table name of each listing date."""
    d = F.col("snapshot_date")
    days = tables.listing_pages(spark, folder).select("snapshot_date").distinct()
    return days.select(
        "snapshot_date",
        day_label(d).alias("day_label"),
        table_suffix(d).alias("table_suffix"),
        day_label(week_start(d)).alias("week_label"),
        table_suffix(week_start(d)).alias("week_suffix"),
        F.concat(F.lit("stats_all_"), table_suffix(d)).alias("stats_table"),
    )


# ---- listing analytics ------------------------------------------------------------------------

def stats_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per app and day: review and player counts and their change since the app's previous listed day."""
    return listing_stats.stats_daily_changes(_app_days(spark, folder))


def listing_arrivals_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Apps that arrive in or drop out of the listing from one listing date to the next."""
    attempts = tables.listing_pages(spark, folder)
    presence = listing.kept_records(attempts).where(F.col("appid").isNotNull()).select("snapshot_date", "appid").distinct()
    return listing_stats.listing_changes(presence, attempts.select("snapshot_date"))


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per app and day, a row when price or discount differs from the app's previous listed day."""
    return listing_stats.price_change_events(_app_days(spark, folder))


def owners_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The owners range text of every kept record as numeric lower and upper bounds."""
    return listing_stats.owners_bounds(daily_records(spark, folder))


def top_apps_by_ccu(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's 100 apps with the most concurrent players."""
    return listing_stats.top_apps_by_ccu(_app_days(spark, folder))


def top_apps_by_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's 100 most-owned apps, by the lower bound of their owners range."""
    return listing_stats.top_apps_by_owners(_app_days(spark, folder))


def publisher_app_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and publisher: distinct listed apps and the sum of their concurrent players."""
    return listing_stats.publisher_app_counts(_app_days(spark, folder))


def sale_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Each app's discount periods with the concurrent players before and during them."""
    return listing_stats.sale_effect(daily_records(spark, folder))


def overlapping_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with the other sales of its publisher that ran at the same time."""
    return timelines.overlapping_sales(listing_stats.sales(daily_records(spark, folder)))


def player_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The days on which an app's concurrent players moved to a lasting new level."""
    return timelines.player_shifts(daily_records(spark, folder))


def audience_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """For every two listing dates, estimates of the apps with players between them and on both.

    Each date's sketch is stored, and all spans are answered from the stored sketches.
    """
    kept = listing.kept_pages(tables.listing_pages(spark, folder))
    records = listing.decode_records(kept, ["snapshot_date"])
    stored = written(timelines.audience_summaries(records, kept.select("snapshot_date").distinct()), "audience_summaries")
    return timelines.audience_spans(stored)


def publisher_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Every publisher name with the entity that its similar spellings make up."""
    return publishers.publisher_entities(daily_records(spark, folder))


def app_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """A slowly changing history of each app's name, developer and publisher, one row per version."""
    return listing_stats.app_dimension_history(_app_days(spark, folder))


def approx_distinct_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing day, an estimate of the distinct publishers listed (0 without kept pages)."""
    attempts = tables.listing_pages(spark, folder)
    kept = listing.kept_pages(attempts)
    recs = listing.decode_records(kept, ["snapshot_date"])
    est = listing_stats.approx_distinct_publishers(recs)
    days = attempts.select("snapshot_date").distinct()
    return days.join(est, "snapshot_date", "left").select(
        "snapshot_date", F.coalesce("approx_publishers", F.lit(0)).cast("bigint").alias("approx_publishers")
    )


# ---- store responses --------------------------------------------------------------------------

def classify_responses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every store response with its outcome: ok, unavailable, malformed, throttled or error."""
    return _classified(spark, folder).select("snapshot_date", "appid", "requested_at", "status", "outcome")


def unwrap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """The payload of each ok store response, with its key fields typed."""
    return payloads.unwrap_envelope(tables.detail_responses(spark, folder))


def records_to_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, every top-level payload field name with how many ok payloads carry it."""
    return payloads.records_to_columns(tables.detail_responses(spark, folder))


def record_to_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every ok payload transposed into one (field, value) row per top-level field."""
    return payloads.record_to_pairs(tables.detail_responses(spark, folder))


def stringify_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every ok payload's 33 catalogue columns as text, in the form catalogue batches are landed in."""
    ok = ok_payloads(tables.detail_responses(spark, folder))
    return payloads.stringify_columns(ok, keep=["snapshot_date", "appid", "requested_at"])


def decisive_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Per week and requested id: responses, rate-limit replies and the decisive outcome with its time."""
    return incremental.decide_responses(_classified(spark, folder), bodies=False).drop("body")


def throttle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and rate-limit replies per five-minute window, flagged above 200 requests."""
    return payloads.throttle_report(_classified(spark, folder))


def _resume_keys(spark: SparkSession, folder: str, week: dt.date) -> DataFrame:
    keys = incremental.resume_lists(tables.ingest_ledger(spark, folder), tables.saved_keys(spark, folder))
    return keys.where(F.col("snapshot_date") == F.lit(week))


def lookup_with_fallback(spark: SparkSession, folder: str, week: dt.date = RESUME_WEEK) -> DataFrame:
    """Every key of the interrupted week's resume list with its payload or stub, or still pending."""
    keys = _resume_keys(spark, folder, week)
    decisions = incremental.decide_responses(_classified(spark, folder))
    looked = payloads.lookup_with_fallback(keys, decisions)
    return payloads.fallback_columns(looked).select("requested_appid", "outcome", "store_appid", "name")


# ---- checkpoints and batches --------------------------------------------------------------------

def latest_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, the last ledger entry written and the size of the key list it names."""
    return incremental.latest_checkpoint_with_size(tables.ingest_ledger(spark, folder), tables.saved_keys(spark, folder))


def batch_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, the pending keys of the latest checkpoint and the batches of 100 they need."""
    return incremental.batch_count(tables.ingest_ledger(spark, folder), tables.saved_keys(spark, folder))


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's pending keys in key order, numbered and cut into batches from the checkpoint's batch."""
    keys = incremental.resume_lists(tables.ingest_ledger(spark, folder), tables.saved_keys(spark, folder))
    return incremental.assign_batches(keys).select("snapshot_date", "position", "appid", "name", "batch")


def accumulate_done(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row's week, batch and app id: the keys each batch finished, stubs included."""
    return incremental.finished_ids(_landed(spark, folder))


def pending_keys(spark: SparkSession, folder: str, week: dt.date = RESUME_WEEK) -> DataFrame:
    """Keys listed on the week's Monday that no landed row of that week covers yet."""
    recs = daily_records(spark, folder).where(F.col("snapshot_date") == F.lit(week))
    landed = _landed(spark, folder).where(F.col("snapshot_date") == F.lit(week))
    return incremental.pending_keys(recs.select("appid", "name"), incremental.finished_ids(landed))


def ingest_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per week: listed keys, landed rows, stub rows and keys still pending."""
    recs = daily_records(spark, folder)
    key_rows = recs.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("key_rows"))
    latest = incremental.latest_checkpoint_with_size(tables.ingest_ledger(spark, folder), tables.saved_keys(spark, folder))
    return catalog_stats.ingest_coverage(_landed(spark, folder), key_rows, latest)


# ---- catalogue scans and counts -------------------------------------------------------------------

def scan_declared(spark: SparkSession, folder: str) -> DataFrame:
    """The landed catalogue by its 33 declared text columns, values unchanged."""
    return scans.scan_declared(spark, tables.catalog_batches_path(folder))


def scan_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed week of the catalogue as one bag, each row with its week."""
    return scans.scan_history(spark, tables.catalog_batches_path(folder))


def scan_snapshot(spark: SparkSession, folder: str, week: dt.date = dt.date(2026, 11, 30)) -> DataFrame:
    """One landed week of the catalogue with its batch numbers; other weeks are pruned at the scan."""
    return scans.scan_snapshot(spark, week, tables.catalog_batches_path(folder))


def scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The landed catalogue's stored schema, merged over all files: one row per column."""
    df = scans.scan_inferred(spark, tables.catalog_batches_path(folder))
    return scans.schema_report(spark, df)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of landed catalogue rows over all weeks."""
    return scans.scan_history(spark, tables.catalog_batches_path(folder)).agg(F.count(F.lit(1)).alias("rows"))


# ---- catalogue unnesting and analytics -------------------------------------------------------------

def unnest_price(spark: SparkSession, folder: str) -> DataFrame:
    """One price row per landed row: price_overview as six typed columns."""
    return unnest.unnest_price(_landed(spark, folder))


def unnest_metacritic(spark: SparkSession, folder: str) -> DataFrame:
    """One review-score row per landed row: metacritic as score and url."""
    return unnest.unnest_metacritic(_landed(spark, folder))


def explode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """One row per category element of each landed row."""
    return unnest.explode_categories(_landed(spark, folder))


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per genre element of each landed row, the genre id converted to an integer."""
    return unnest.explode_genres(_landed(spark, folder))


def unnest_price_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """As unnest_price, reading each cell as the Python literal it was printed from."""
    return unnest.unnest_price_repaired(_landed(spark, folder))


def unnest_metacritic_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """As unnest_metacritic, reading each cell as the Python literal it was printed from."""
    return unnest.unnest_metacritic_repaired(_landed(spark, folder))


def explode_categories_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """As explode_categories, reading each cell as the Python literal it was printed from."""
    return unnest.explode_categories_repaired(_landed(spark, folder))


def dlc_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed app's downloadable-content ids, one row per link."""
    return unnest.dlc_links(_landed(spark, folder))


def release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed app's release_date as a coming-soon flag, the date text and a real date."""
    return unnest.release_dates(_landed(spark, folder))


def platform_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed app's platforms as three operating-system support flags."""
    return unnest.platform_flags(_landed(spark, folder))


def language_support(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed app's supported languages, one row per language, with full audio flagged."""
    return unnest.language_support(_landed(spark, folder))


def normalize_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five frames the landed catalogue fans out into."""
    frames = unnest.normalize_catalog(_landed(spark, folder))
    counts = [f.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, f in frames.items()]
    return catalog_stats.union_all(counts)


def genre_app_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per week and genre: distinct apps and genre elements."""
    return catalog_stats.genre_app_counts(_landed(spark, folder))


def category_app_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per week and category: distinct apps and category elements."""
    return catalog_stats.category_app_counts(_landed(spark, folder))


def dlc_counts_by_game(spark: SparkSession, folder: str) -> DataFrame:
    """Per week and game: distinct DLC ids, ranked within the week."""
    return catalog_stats.dlc_counts_by_game(_landed(spark, folder))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Every app in a downloadable-content link of any week, with its family and the family's size."""
    return catalog_stats.product_families(unnest.dlc_links(_landed(spark, folder)))


def app_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard table: one row per app, its current store record beside its latest listing stats."""
    return catalog_stats.app_overview(_landed(spark, folder), daily_records(spark, folder))


def catalog_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every app's listing day with the store record in force on that day."""
    return timelines.catalog_as_of(_landed(spark, folder), daily_records(spark, folder))


def similar_apps(spark: SparkSession, folder: str) -> DataFrame:
    """For every app of the current catalogue, the ten others with the most similar descriptions."""
    text = ("short_description",)
    state = catalog_stats.merge_current_state(catalog_stats.current_state_candidates(_landed(spark, folder), text), text)
    missing = F.col("short_description").isin("nan", "None")
    return similarity.similar_apps(state.where("NOT is_stub").select("appid", F.when(~missing, F.col("short_description")).alias("text")))


def tag_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of genres and categories that apps carry together, with their support and lift."""
    return tags.tag_rules(_landed(spark, folder))


def catalog_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct and free apps by week, type and genre, with every subtotal."""
    return tags.catalog_cube(_landed(spark, folder))


def catalog_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, week and tracked field: a row when the field changed since the app's previous week."""
    return catalog_stats.catalog_field_changes(_landed(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed batch, the columns missing from its file (SQL NULL in every row)."""
    return catalog_stats.schema_drift_report(scans.scan_inferred(spark, tables.catalog_batches_path(folder)))


def legacy_literal_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per week and nested column: non-empty cells and those the plain JSON reading voids."""
    return catalog_stats.legacy_literal_audit(_landed(spark, folder))


def metacritic_vs_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's critic scores beside the same Monday's user review counts."""
    return catalog_stats.metacritic_vs_reviews(_landed(spark, folder), _app_days(spark, folder))


def approx_distinct_apps_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Per week and genre, an estimate of the distinct apps carrying the genre."""
    return catalog_stats.approx_distinct_apps_by_genre(_landed(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per week and currency: rows and approximate median and 90th percentile of final prices."""
    return catalog_stats.approx_price_quantiles(_landed(spark, folder))


# ---- flows that land and publish --------------------------------------------------------------------
# Each writes under a fresh folder below the session's checkpoint directory and returns what it
# reads back from there.

JDBC_URL_SETTING = "spark.catalogflow.jdbc.url"
# Spark bundles Apache Derby; its in-memory database lives inside this JVM and opens no port.
EMBEDDED_JDBC_URL = "jdbc:derby:memory:catalogflow;create=true"
STATS_PUBLISH_DAY = dt.date(2026, 12, 13)
CATALOG_PUBLISH_WEEK = dt.date(2026, 11, 30)


def _daily_store(run: str):
    return DailyStore(pages_path=f"{run}/landing/pages", key_lists_path=f"{run}/key_lists")


def _weekly_store(spark: SparkSession, run: str, folder: str):
    return weekly.WeeklyStore(
        catalog_path=f"{run}/landing/catalog",
        ledger=Ledger(spark, f"{run}/ledger", seed_folder=folder),
        earlier_landings=(tables.catalog_batches_path(folder),),
    )


def _parquet_sink(spark: SparkSession, run: str):
    return ParquetTableSink(spark, f"{run}/published")


def _days_with_kept_pages(attempts: DataFrame) -> list[dt.date]:
    days = listing.kept_pages(attempts).select("snapshot_date").distinct().collect()
    return sorted(r[0] for r in days)


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily flow for every listing date; returns the published rows with their date.

    Each date is its own run; a date without kept pages is refused and publishes nothing.
    """
    run = new_run_dir(spark, "daily_stats")
    attempts = tables.listing_pages(spark, folder)
    days = _days_with_kept_pages(attempts)
    return run_daily(spark, attempts, days, _daily_store(run), _parquet_sink(spark, run))


def land_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land every good page's records per (date, page), with no cutoff, and read them back."""
    run = new_run_dir(spark, "land_pages")
    store = _daily_store(run)
    good = listing.select_pages(tables.listing_pages(spark, folder)).where(~F.col("failed"))
    landing.land_pages(listing.page_landing_rows(good), store.pages_path)
    return landed_pages(spark, store).select("snapshot_date", "page", *STATS_COLUMNS)


def save_key_list(spark: SparkSession, folder: str) -> DataFrame:
    """Save each day's sorted key list as that day's partition and read the lists back."""
    run = new_run_dir(spark, "save_key_list")
    store = _daily_store(run)
    landing.save_key_lists(key_lists(daily_records(spark, folder)), store.key_lists_path)
    return spark.read.parquet(store.key_lists_path).select("snapshot_date", "position", "appid", "name")


def jdbc_overwrite(spark: SparkSession, folder: str, day: dt.date = STATS_PUBLISH_DAY) -> DataFrame:
    """Replace a JDBC table with the last day's stats snapshot and read it back.

    The database URL comes from the ``spark.catalogflow.jdbc.url`` setting; without it, Spark's
    bundled in-memory Derby database is used.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None) or EMBEDDED_JDBC_URL
    attempts = tables.listing_pages(spark, folder).where(F.col("snapshot_date") == F.lit(day))
    rows = listing.kept_records(attempts).select(*STATS_COLUMNS)
    sink = JdbcTableSink(spark, url)
    name = f"stats_all_{day.strftime('%Y_%m_%d')}"
    sink.write(rows, name)
    return sink.read(name, split_by="appid").select(*STATS_COLUMNS)


def publish_tables(spark: SparkSession, folder: str, week: dt.date = CATALOG_PUBLISH_WEEK) -> DataFrame:
    """Publish the five catalogue frames suffixed with one week, then count them back."""
    run = new_run_dir(spark, "publish_tables")
    sink = _parquet_sink(spark, run)
    frames = unnest.normalize_catalog(_landed(spark, folder))
    names = list(sinks.publish_tables(frames, week.strftime("%Y_%m_%d"), sink, prefix="catalog_"))
    return sinks.published_counts(sink, names)


def _ledger_weeks(spark: SparkSession, folder: str) -> list[dt.date]:
    return sorted(r[0] for r in tables.ingest_ledger(spark, folder).select("snapshot_date").distinct().collect())


def _resume_all_weeks(spark: SparkSession, folder: str, name: str):
    run = new_run_dir(spark, name)
    store = _weekly_store(spark, run, folder)
    responses = tables.detail_responses(spark, folder)
    for week in _ledger_weeks(spark, folder):
        weekly.resume_ingest(spark, week, responses, store)
    return store


def resume_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Resume every week from its latest checkpoint; returns the key rows landed."""
    store = _resume_all_weeks(spark, folder, "resume_ingest")
    return weekly.own_landed(spark, store).select(
        "snapshot_date", "requested_appid", "outcome",
        F.col("resolved_appid").alias("store_appid"), F.col("resolved_name").alias("name"), "batch",
    )


def start_week(spark: SparkSession, folder: str, week: dt.date = RESUME_WEEK) -> DataFrame:
    """Start a week without checkpoint from its Monday's key list; returns the key rows landed."""
    run = new_run_dir(spark, "start_week")
    store = weekly.WeeklyStore(f"{run}/landing/catalog", Ledger(spark, f"{run}/ledger"))
    keys = daily_records(spark, folder).where(F.col("snapshot_date") == F.lit(week)).select("appid", "name")
    landed = weekly.resume_ingest(spark, week, tables.detail_responses(spark, folder), store, key_list=keys)
    return landed.drop("snapshot_date")


def land_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The resumed weeks' landed batches in the landed text form."""
    store = _resume_all_weeks(spark, folder, "land_batches")
    return weekly.own_landed(spark, store).select("snapshot_date", "requested_appid", "batch", *CATALOG_COLUMNS)


def append_checkpoint(spark: SparkSession, folder: str, week: dt.date = RESUME_WEEK) -> DataFrame:
    """Resume the interrupted week, then read the ledger back with each entry's list size."""
    run = new_run_dir(spark, "append_checkpoint")
    store = _weekly_store(spark, run, folder)
    weekly.resume_ingest(spark, week, tables.detail_responses(spark, folder), store)
    entries = store.ledger.entries()
    sizes = incremental.list_sizes(store.ledger.saved_keys())
    out = entries.join(sizes, entries["pending_path"] == sizes["list_path"], "left")
    return out.select("seq", "snapshot_date", "batch", F.coalesce("pending_keys", F.lit(0)).cast("bigint").alias("pending_keys"))


def weekly_catalog(spark: SparkSession, folder: str, week: dt.date = RESUME_WEEK) -> DataFrame:
    """Resume the interrupted week and publish its five tables over all landed weeks."""
    run = new_run_dir(spark, "weekly_catalog")
    store = _weekly_store(spark, run, folder)
    return weekly.run_weekly(
        spark, week, tables.detail_responses(spark, folder), store, _parquet_sink(spark, run),
        publish_with_pending=True,
    )


def run_both_flows(spark: SparkSession, folder: str, run_date: dt.date = RESUME_WEEK) -> DataFrame:
    """The scheduled run for one date: daily stats, then the weekly catalogue on a Monday."""
    run = new_run_dir(spark, "run_both_flows")
    return run_scheduled(
        spark, run_date, tables.listing_pages(spark, folder), tables.detail_responses(spark, folder),
        _daily_store(run), _weekly_store(spark, run, folder), _parquet_sink(spark, run),
        publish_with_pending=True,
    )


def latest_catalog_state(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every landed week into a current table keyed by app id and read it back.

    The merge keeps, per app, the newest real record, so one upsert of all weeks equals upserting
    them one by one, in any order.
    """
    current = CurrentTable(spark, new_run_dir(spark, "latest_catalog_state"))
    current.upsert(_landed(spark, folder))
    return current.read()


# ---- streaming ------------------------------------------------------------------------------------

def lookup_state(spark: SparkSession, folder: str) -> DataFrame:
    """Store responses read as a stream; each key's decision, or when to ask for it again."""
    return streams.stream_lookup_state(spark, tables.stream_path(folder, "detail_responses"), new_run_dir(spark, "lookup_state"))


def stream_land_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The listing read as a stream and landed page by page; returns the landed records."""
    return streams.stream_land_pages(spark, tables.stream_path(folder, "listing_pages"), new_run_dir(spark, "stream_land_pages"))


def stream_response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Store responses read as a stream, counted per week and outcome."""
    return streams.stream_response_outcomes(spark, tables.stream_path(folder, "detail_responses"), new_run_dir(spark, "stream_response_outcomes"))


def stream_throttle_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Store responses read as a stream, counted per five-minute window."""
    return streams.stream_throttle_windows(spark, tables.stream_path(folder, "detail_responses"), new_run_dir(spark, "stream_throttle_windows"))


def stream_explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue batches read as a stream, their genre rows appended."""
    return streams.stream_explode_genres(spark, tables.stream_path(folder, "catalog_batches"), new_run_dir(spark, "stream_explode_genres"))
