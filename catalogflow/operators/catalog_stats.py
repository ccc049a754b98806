"""Analytics over the landed store catalogue, all weeks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions.ids import id_by_value, is_stub
from catalogflow.functions.literals import python_literal, reads_as_json, variant_int, variant_string
from catalogflow.functions.owners import owners_low
from catalogflow.operators.components import connected_components
from catalogflow.operators.listing_stats import latest_app_records
from catalogflow.operators.ordering import number_rows
from catalogflow.operators.unnest import array_elements, dlc_links, explode_categories, explode_genres, flatten_struct
from catalogflow.schemas import CATALOG_COLUMNS, CATALOG_EXTRA_COLUMNS, GENRE_SCHEMA, METACRITIC_SCHEMA, PRICE_SCHEMA

NESTED_COLUMNS = ["price_overview", "metacritic", "categories", "genres"]


def _element_counts(elements: DataFrame, label_col: str, out_col: str) -> DataFrame:
    """Per (week, label): distinct app ids and element rows.

    Spark plans the distinct count in two steps, first grouping by (week, label, app), so a
    label carried by a large share of all apps still spreads over many tasks.
    """
    e = elements.select(
        "snapshot_date", F.col(label_col).alias(out_col), id_by_value(F.col("store_appid")).alias("_app")
    )
    return e.groupBy("snapshot_date", out_col).agg(
        F.countDistinct("_app").alias("apps"), F.count(F.lit(1)).alias("elements")
    )


def genre_app_counts(landed: DataFrame) -> DataFrame:
    return _element_counts(explode_genres(landed, ["snapshot_date"]), "genres_description", "genre")


def category_app_counts(landed: DataFrame) -> DataFrame:
    return _element_counts(explode_categories(landed, ["snapshot_date"]), "categories_description", "category")


def approx_distinct_apps_by_genre(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`genre_app_counts`' app count, estimated with HyperLogLog++ in one aggregation."""
    e = explode_genres(landed, ["snapshot_date"])
    return e.groupBy("snapshot_date", F.col("genres_description").alias("genre")).agg(
        F.approx_count_distinct(id_by_value(F.col("store_appid")), rsd).alias("approx_apps")
    )


def approx_price_quantiles(landed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per week and currency: row count and approximate median and 90th percentile of final prices.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges summaries
    map-side, so even a currency holding most rows costs one summary per task.
    """
    p = unnest_price_with_week(landed)
    p = p.where(F.col("currency").isNotNull() & F.col("final").isNotNull())
    q = F.percentile_approx("final", [0.5, 0.9], accuracy)
    out = p.groupBy("snapshot_date", "currency").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("snapshot_date", "currency", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def unnest_price_with_week(landed: DataFrame) -> DataFrame:
    return flatten_struct(landed, "price_overview", PRICE_SCHEMA, ["snapshot_date", "name", "store_appid", "is_free"])


def dlc_counts_by_game(landed: DataFrame) -> DataFrame:
    """Per week and game: distinct DLC ids, ranked within the week (most first, then by app id).

    The rank is a distributed numbering, so a week's games are never sorted in one task.
    """
    links = dlc_links(landed).where(F.col("dlc_appid").isNotNull())
    links = links.select("snapshot_date", id_by_value(F.col("store_appid")).alias("appid"), "dlc_appid").where(
        F.col("appid").isNotNull()
    )
    counts = links.groupBy("snapshot_date", "appid").agg(F.countDistinct("dlc_appid").alias("dlc_apps"))
    ranked = number_rows(counts, ["snapshot_date"], [F.col("dlc_apps").desc(), F.col("appid").asc()], "rank")
    return ranked.select("snapshot_date", "appid", "dlc_apps", F.col("rank").cast("int").alias("rank"))


TRACKED_FIELDS = ["name", "type", "is_free", "short_description", "price_overview", "metacritic", "genres"]


def catalog_field_changes(landed: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per app, week and tracked field: a row when the field's set of texts differs from the app's
    previous landed week. Sets are compared by two anti-joins on digests of the distinct values.
    """
    fields = fields or TRACKED_FIELDS
    real = landed.where(~is_stub(F.col("type"))).select(
        id_by_value(F.col("store_appid")).alias("appid"), "snapshot_date", *fields
    ).where(F.col("appid").isNotNull())
    stack = "stack({n}, {pairs}) as (field, value)".format(
        n=len(fields), pairs=", ".join(f"'{f}', `{f}`" for f in fields)
    )
    values = real.selectExpr("appid", "snapshot_date", stack).select(
        "appid", "snapshot_date", "field",
        # Digests, as descriptions are long. NULL is a value of its own and takes part in equality.
        F.coalesce(F.sha2("value", 256), F.lit("null")).alias("value"),
    ).distinct()
    weeks = real.select("appid", "snapshot_date").distinct().withColumn(
        "prev_date", F.lag("snapshot_date").over(Window.partitionBy("appid").orderBy("snapshot_date"))
    ).where(F.col("prev_date").isNotNull())
    cur = values.join(weeks, ["appid", "snapshot_date"])
    prev = values.select("appid", F.col("snapshot_date").alias("prev_date"), "field", "value")
    new_values = cur.join(prev, ["appid", "prev_date", "field", "value"], "left_anti").select(
        "appid", "snapshot_date", "field", "prev_date"
    )
    older = values.join(
        weeks.select("appid", F.col("prev_date").alias("snapshot_date"), F.col("snapshot_date").alias("next_date")),
        ["appid", "snapshot_date"],
    )
    nxt = values.select("appid", F.col("snapshot_date").alias("next_date"), "field", "value")
    gone_values = older.join(nxt, ["appid", "next_date", "field", "value"], "left_anti").select(
        "appid", F.col("next_date").alias("snapshot_date"), "field", F.col("snapshot_date").alias("prev_date")
    )
    return new_values.unionByName(gone_values).distinct()


def current_state_candidates(landed: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Landed rows keyed by app id, ready for :func:`merge_current_state`."""
    return landed.select(
        id_by_value(F.col("store_appid")).alias("appid"),
        "snapshot_date", "batch", "name", "type", is_stub(F.col("type")).alias("is_stub"), *more,
    ).where(F.col("appid").isNotNull())


def merge_current_state(rows: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per app: its non-stub row of the latest week and highest batch, else its latest stub.

    Ties go to the smallest name, then type, then the columns ``more``, which are kept. The winner is a minimum of one ordering key, so
    merging weeks in any order, or the same week twice, gives the same table: an idempotent
    upsert. The minimum is combined map-side before the shuffle by app id.
    """
    key = F.struct(
        F.col("is_stub").alias("stub"),
        (-F.unix_date("snapshot_date")).alias("week"),
        (-F.col("batch")).alias("batch_desc"),
        F.col("name").alias("name"),
        F.col("type").alias("type"),
        *more,
        F.col("snapshot_date").alias("snapshot_date"),
        F.col("batch").alias("batch"),
    )
    best = rows.groupBy("appid").agg(F.min(key).alias("_w"))
    return best.select("appid", "_w.snapshot_date", "_w.batch", "_w.name", "_w.type", F.col("_w.stub").alias("is_stub"), *[f"_w.{c}" for c in more])


def app_overview(landed: DataFrame, records: DataFrame) -> DataFrame:
    """One typed row per app: its current store record beside its latest listing record.

    ``records`` are those of kept listing pages. An app known to one side only has NULLs for the other.
    """
    nested = ("price_overview", "metacritic", "genres")
    store = merge_current_state(current_state_candidates(landed, nested), nested).select(
        "appid",
        F.col("name").alias("_store_name"),
        F.when(~F.col("is_stub"), F.col("type")).alias("type"),
        F.col("snapshot_date").alias("catalog_date"),
        python_literal(F.col("price_overview")).alias("_price"),
        python_literal(F.col("metacritic")).alias("_metacritic"),
        F.coalesce(array_elements("genres", GENRE_SCHEMA)["description"], F.array().cast("array<string>")).alias("_genres"),
    )
    store = store.select(
        "appid", "_store_name", "type", "catalog_date",
        variant_string(F.col("_price"), "$.currency").alias("currency"),
        variant_int(F.col("_price"), "$.final").alias("final_price"),
        variant_int(F.col("_metacritic"), "$.score").alias("score"),
        F.array_sort(F.array_distinct(F.array_compact("_genres"))).alias("genres"),
    )
    listed = latest_app_records(records).withColumnsRenamed({"name": "_listed_name", "snapshot_date": "stats_date"})
    name = F.when(F.col("catalog_date").isNull(), F.col("_listed_name")).otherwise(F.col("_store_name"))
    return store.join(listed, "appid", "full").select(
        "appid", name.alias("name"), "type", "catalog_date", "currency", "final_price", "score", "genres",
        "stats_date", "positive", "negative", "ccu", owners_low(F.col("owners")).alias("owners_low"),
    )


def product_families(links: DataFrame) -> DataFrame:
    """Families of apps that downloadable-content links join, however long the chain.

    One row per app id in a link (``store_appid`` as text, ``dlc_appid``): its ``family``, the smallest
    app id of it, and the number of its ``apps``.
    """
    edges = links.select(id_by_value(F.col("store_appid")).alias("a"), F.col("dlc_appid").alias("b")).dropna()
    members = connected_components(edges)
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("apps"))
    return members.join(sizes, "component").select(F.col("node").alias("appid"), F.col("component").alias("family"), "apps")


def schema_drift_report(landed_all_columns: DataFrame) -> DataFrame:
    """Per landed batch, the text columns that are SQL NULL in every row of the batch.

    Such a column was missing from the batch's file. The text ``nan`` does not count as missing.
    """
    cols = CATALOG_COLUMNS + CATALOG_EXTRA_COLUMNS
    counts = landed_all_columns.groupBy("snapshot_date", "batch").agg(
        *[F.count(F.col(c)).alias(c) for c in cols]
    )
    stack = "stack({n}, {pairs}) as (column_name, present)".format(
        n=len(cols), pairs=", ".join(f"'{c}', `{c}`" for c in cols)
    )
    return counts.selectExpr("snapshot_date", "batch", stack).where("present = 0").select(
        "snapshot_date", "batch", "column_name"
    )


def legacy_literal_audit(landed: DataFrame) -> DataFrame:
    """Per week and nested column: non-empty cells, and those the plain JSON reading voids.

    Every row contributes one entry per nested column, so every (week, column) pair appears,
    zero counts included.
    """
    stack = "stack({n}, {pairs}) as (column_name, cell)".format(
        n=len(NESTED_COLUMNS), pairs=", ".join(f"'{c}', `{c}`" for c in NESTED_COLUMNS)
    )
    cells = landed.selectExpr("snapshot_date", stack)
    filled = F.col("cell").isNotNull() & (F.col("cell") != "nan")
    return cells.groupBy("snapshot_date", "column_name").agg(
        F.count_if(filled).alias("cells"),
        F.count_if(filled & ~reads_as_json(F.col("cell"))).alias("voided"),
    )


def metacritic_vs_reviews(landed: DataFrame, app_days: DataFrame) -> DataFrame:
    """Critic scores of each landed week beside the same Monday's user review counts."""
    scores = unnest_metacritic_with_week(landed).where(F.col("score").isNotNull()).select(
        "snapshot_date", id_by_value(F.col("store_appid")).alias("appid"), "score"
    ).where(F.col("appid").isNotNull()).distinct()
    reviews = app_days.select("snapshot_date", "appid", "positive", "negative")
    total = F.col("positive") + F.col("negative")
    return scores.join(reviews, ["snapshot_date", "appid"]).select(
        "snapshot_date", "appid", "score", "positive", "negative",
        F.when(total != 0, F.col("positive") / total).alias("positive_ratio"),
    )


def unnest_metacritic_with_week(landed: DataFrame) -> DataFrame:
    return flatten_struct(landed, "metacritic", METACRITIC_SCHEMA, ["snapshot_date", "name", "store_appid"])


def ingest_coverage(landed: DataFrame, key_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Per week: listed keys of that Monday, landed rows, stub rows and keys still pending.

    ``key_rows`` counts records per listing date; ``latest`` is the latest checkpoint per week
    with its pending-list size.
    """
    landed_counts = landed.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_if(is_stub(F.col("type"))).alias("stub_rows")
    )
    weeks = landed_counts.select("snapshot_date").unionByName(latest.select("snapshot_date")).distinct()
    out = weeks.join(landed_counts, "snapshot_date", "left").join(
        latest.select("snapshot_date", "pending_keys"), "snapshot_date", "left"
    ).join(key_rows, "snapshot_date", "left")
    return out.select(
        "snapshot_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("key_rows", "landed_rows", "stub_rows", "pending_keys")],
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
