"""Genres and categories across the catalogue: which go together, and how many apps each has."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.functions.ids import id_by_value, is_stub
from catalogflow.operators.unnest import explode_categories_repaired, explode_genres
from catalogflow.workspace import written


def _real_rows(landed: DataFrame) -> DataFrame:
    app = id_by_value(F.col("store_appid"))
    return landed.where(~is_stub(F.col("type")) & app.isNotNull()).withColumn("appid", app)


def tag_rules(landed: DataFrame, least_share: float = 0.01, least_apps: int = 10) -> DataFrame:
    """Sets of two or more tags that at least ``least_share`` of all apps, and ``least_apps``, carry together.

    An app's tags are the genres and categories of its latest week with a real record. ``lift`` compares the
    set with what chance would give. Common sets are grown from common tags by parallel FP-growth.
    """
    rows = _real_rows(landed).select("appid", "store_appid", "snapshot_date", "genres", "categories")
    latest = rows.groupBy("appid").agg(F.max("snapshot_date").alias("snapshot_date"))
    n = latest.count()
    rows = rows.join(latest, ["appid", "snapshot_date"])
    tag = lambda df, kind: df.where(F.col(f"{kind}_description").isNotNull()).select(
        id_by_value(F.col("store_appid")).alias("appid"), F.concat(F.lit(f"{'genre' if kind == 'genres' else 'category'}: "), f"{kind}_description").alias("tag")
    )
    tags = tag(explode_genres(rows), "genres").unionByName(tag(explode_categories_repaired(rows), "categories"))
    baskets = written(tags.groupBy("appid").agg(F.collect_set("tag").alias("items")), "app-tags")
    # Half a basket less, so that rounding doesn't ask for one more.
    least = (max(math.ceil(least_share * n - 1e-9), least_apps) - 0.5) / max(baskets.count(), 1)
    if least > 1:
        return baskets.limit(0).select(F.col("items").alias("tags"), F.lit(0).cast("bigint").alias("apps"), F.lit(0.0).alias("support"), F.lit(0.0).alias("lift"))
    common = written(FPGrowth(itemsCol="items", minSupport=least).fit(baskets).freqItemsets, "common-tags")
    singles = common.where(F.size("items") == 1).select(F.col("items")[0].alias("tag"), (F.col("freq") / n).alias("share"))
    sets = common.where(F.size("items") > 1).select(F.sort_array("items").alias("tags"), F.col("freq").alias("apps"))
    chance = sets.select("tags", "apps", F.explode("tags").alias("tag")).join(singles, "tag").groupBy("tags", "apps").agg(F.product("share").alias("chance"))
    support = F.col("apps") / n
    return chance.select("tags", "apps", support.alias("support"), (support / F.col("chance")).alias("lift"))


def catalog_cube(landed: DataFrame) -> DataFrame:
    """Distinct apps, and free ones, by week, type and genre, with every subtotal.

    A first aggregation makes one row of each app in each group, over all sets of columns at once; the second
    counts them. So no distinct count holds a group's apps together.
    """
    free = F.col("is_free") == "True"
    rows = _real_rows(landed).withColumn("free", F.coalesce(free, F.lit(False)))
    whole = rows.select("snapshot_date", "type", F.lit(None).cast("string").alias("genre"), F.lit(True).alias("all_genres"), "appid", "free")
    single = explode_genres(rows, ["snapshot_date", "type", "appid", "free"]).select(
        "snapshot_date", "type", F.col("genres_description").alias("genre"), F.lit(False).alias("all_genres"), "appid", "free"
    )
    always = ["genre", "all_genres", "appid"]
    sets = [[*chosen, *always] for chosen in (["snapshot_date", "type"], ["snapshot_date"], ["type"], [])]
    apps = whole.unionByName(single).groupingSets([[F.col(c) for c in s] for s in sets], "snapshot_date", "type", *always).agg(
        F.max("free").alias("free"), (F.grouping("snapshot_date") == 1).alias("all_dates"), (F.grouping("type") == 1).alias("all_types")
    )
    return apps.groupBy("snapshot_date", "type", "genre", "all_dates", "all_types", "all_genres").agg(
        F.count(F.lit(1)).alias("apps"), F.count_if("free").alias("free_apps")
    )
