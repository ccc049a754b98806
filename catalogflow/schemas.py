"""Declared schemas of the raw, landed and published tables.

Schemas are declared, never inferred: files landed on different days may hold different columns,
and a declared read makes absent columns NULL instead of failing or silently changing type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one record of the paged stats listing, in published order. The nine counters are
# 64-bit integers; the other eight fields are text (score_rank mixes "" and integers upstream).
STATS_FIELDS: list[tuple[str, T.DataType]] = [
    ("appid", T.LongType()),
    ("name", T.StringType()),
    ("developer", T.StringType()),
    ("publisher", T.StringType()),
    ("score_rank", T.StringType()),
    ("positive", T.LongType()),
    ("negative", T.LongType()),
    ("userscore", T.LongType()),
    ("owners", T.StringType()),
    ("average_forever", T.LongType()),
    ("average_2weeks", T.LongType()),
    ("median_forever", T.LongType()),
    ("median_2weeks", T.LongType()),
    ("price", T.StringType()),
    ("initialprice", T.StringType()),
    ("discount", T.StringType()),
    ("ccu", T.LongType()),
]
STATS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STATS_FIELDS])
STATS_COLUMNS = [n for n, _ in STATS_FIELDS]

# The 33 declared text columns of the landed store catalogue, in declared order.
CATALOG_COLUMNS = [
    "type", "name", "store_appid", "required_age", "is_free", "dlc", "detailed_description",
    "about_the_game", "short_description", "supported_languages", "reviews", "header_image",
    "website", "pc_requirements", "mac_requirements", "linux_requirements", "developers",
    "publishers", "packages", "package_groups", "platforms", "metacritic", "categories", "genres",
    "screenshots", "movies", "recommendations", "release_date", "support_info", "background",
    "background_raw", "content_descriptors", "price_overview",
]
# Text columns some store records carry beyond the declared ones.
CATALOG_EXTRA_COLUMNS = ["fullgame", "controller_support", "achievements", "legal_notice"]
CATALOG_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CATALOG_COLUMNS])

# Partition columns of the landed catalogue.
CATALOG_PARTITIONS = [("snapshot_date", T.DateType()), ("batch", T.IntegerType())]
CATALOG_STORED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in CATALOG_COLUMNS + CATALOG_EXTRA_COLUMNS]
    + [T.StructField(n, t, True) for n, t in CATALOG_PARTITIONS]
)

# Parse schemas of the four nested catalogue columns that are published as child tables.
PRICE_SCHEMA = (
    "struct<currency:string, initial:int, final:int, discount_percent:float, "
    "initial_formatted:string, final_formatted:string>"
)
METACRITIC_SCHEMA = "struct<score:int, url:string>"
CATEGORY_SCHEMA = "array<struct<id:int, description:string>>"
GENRE_SCHEMA = "array<struct<id:string, description:string>>"

LISTING_PAGES_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType(), True),
    T.StructField("page", T.IntegerType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

DETAIL_RESPONSES_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType(), True),
    T.StructField("appid", T.LongType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("snapshot_date", T.DateType(), True),
    T.StructField("written_at", T.TimestampType(), True),
    T.StructField("pending_path", T.StringType(), True),
    T.StructField("batch", T.IntegerType(), True),
])

SAVED_KEYS_SCHEMA = T.StructType([
    T.StructField("list_path", T.StringType(), True),
    T.StructField("appid", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
])
