"""Allow or block URLs: listed rules first, a learned verdict for the rest.

The learned part is a logistic regression on hashed character n-grams of host and path. It is
trained from a small table of labelled URLs and runs inside the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.tables import table_path

# (verdict, host and path). A rule holds for its host and all subdomains.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Invented addresses that teach the model what unwanted sites call themselves.
BLOCKED_URLS = (
    "http://casino-royal.example/win", "http://www.online-casino.example/slots", "http://big-casino.example/en/12",
    "http://free-spins.example/today", "http://best-bets.example/odds", "http://sport-bets.example/fr/7",
    "http://pills-online.example/buy", "http://pills-shop.example/order", "http://diet-pills.example/en/3",
    "http://spam-lists.example/list", "http://mail-spam.example/send", "http://spam-links.example/de/90",
    "http://ads-banner.example/click", "http://click-ads.example/go", "http://ads-server.example/en/44",
    "http://adult-dating.example/video", "http://www.adult-chat.example/cam", "http://adult-films.example/es/5",
    "http://win-money.example/now", "http://casino-jackpot.example/spin", "http://track-clicks.example/pixel",
    "http://cheap-loans.example/apply", "http://free-money.example/claim", "http://link-farm.example/page/8",
)
ALLOWED_URLS = (
    "http://www.city-library.example/books", "http://museum.example/en/12", "http://blog.gardener.example/roses",
    "http://weather.example/today", "http://news.example/de/90", "http://m.recipes.example/bread.html",
    "http://school.example/courses/3", "http://physics.example/papers", "http://www.orchestra.example/fr/7",
    "http://travel-notes.example/es/5", "http://history.example/en/44", "http://blog.theatre.example/reviews",
    "http://maps.example/region/north", "http://m.thornton.example/about", "http://www.northern.example/en/3",
    "http://stationery.example/page/8", "http://rendering.example/docs", "http://the-other.example/en/101",
    "http://blog.atheist.example/essay", "http://motion.example/studio", "http://www.then.example/de/17",
    "http://nation.example/parks", "http://m.thistle.example/fr/330", "http://tonight.example/events.html",
    "http://forest.example/trees", "http://blog.river.example/en/9", "http://bakery.example/menu",
    "http://www.thread.example/sewing", "http://heather.example/es/61", "http://ration.example/history",
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path. Both are empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct(verdict, rule), or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        on_site = (host == rule_host) | host.endswith(f".{rule_host}")
        fits = on_site & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def char_ngrams(host: Column, path: Column, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    """Distinct character n-grams of host and path; ``^`` and ``$`` mark the ends of the host."""
    site = F.concat(F.lit("^"), host, F.lit("$"), path)

    def of_size(n: int) -> Column:
        starts = F.when(F.length(site) >= n, F.sequence(F.lit(1), F.length(site) - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.substring(site, i, n))

    return F.array_distinct(F.concat(*[of_size(n) for n in sizes]))


def labelled_urls(spark: SparkSession) -> DataFrame:
    rows = [(u, 1.0) for u in BLOCKED_URLS] + [(u, 0.0) for u in ALLOWED_URLS]
    return spark.createDataFrame(rows, "url string, blocked double")


def fit(labels: DataFrame, features: int = 1 << 14, penalty: float = 0.01) -> PipelineModel:
    """Train from a table (url, blocked 0/1). The table has to be small: labelled by hand."""
    host, path = split_url(F.col("url"))
    rows = labels.where("blocked IS NOT NULL").select(char_ngrams(host, path).alias("ngrams"), F.col("blocked").cast("double"))
    return Pipeline(
        stages=[
            HashingTF(inputCol="ngrams", outputCol="features", numFeatures=features, binary=True),
            LogisticRegression(labelCol="blocked", regParam=penalty, probabilityCol="probability"),
        ]
    ).fit(rows)


def judge_urls(
    pages: DataFrame,
    model: PipelineModel,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: Sequence[tuple[str, str]] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and ``p_block``.

    The longest fitting rule decides. Pages without one are blocked if the model gives at least
    ``threshold``. A url without host has nothing to judge and is allowed.
    """
    host, path = split_url(F.col(url_col))
    sites = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    sites = sites.withColumn("ngrams", char_ngrams(F.col("host"), F.col("path")))
    p_block = vector_to_array("probability")[1]
    learned = F.when((F.col("p_block") >= threshold) & (F.col("host") != ""), "block").otherwise("allow")
    return (
        model.transform(sites)
        .withColumn("p_block", p_block)
        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce(F.col("found.verdict"), learned).alias("verdict"),
            "p_block",
        )
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return judge_urls(pages, fit(labelled_urls(spark)))
