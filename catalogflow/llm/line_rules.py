"""Quality rules: word statistics of each document, and lines that a host repeats across documents.

A host's boilerplate is found by hashing normalised lines and counting in how many distinct texts
of the host each one stands. Lines above the limits are taken out, and the rules judge what remains
as well. Copies of one text count once, so a copied document is not its own boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.inputs import WORD_GAP, documents
from catalogflow.workspace import written


def _words(text: Column) -> Column:
    return F.filter(F.split(text, WORD_GAP), lambda w: w != "")


def _repeat_words(df: DataFrame, words: str, count: str) -> DataFrame:
    """Add ``count``: words inside windows of three that stand twice or more in the text.

    Window hashes are sorted with their places; equal neighbours are repeats. Each repeated window
    covers the words from its place on that the one before it has not covered.
    """
    w = F.col(words)
    places = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
    hashed = F.transform(places, lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
    df = df.withColumn("_windows", F.sort_array(hashed))
    s = F.col("_windows")
    same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
    repeats = F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
    df = df.withColumn("_repeats", F.sort_array(F.transform(repeats, lambda x: x["i"]))).drop("_windows")
    r = F.col("_repeats")
    fresh = F.transform(r, lambda p, i: F.least(F.lit(3), p - F.coalesce(F.get(r, i - 1), p - 3)))
    return df.withColumn(count, F.aggregate(fresh, F.lit(0).cast("long"), lambda a, n: a + n)).drop("_repeats")


def _full_lines(text: str) -> Column:
    return F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0)


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ only in case and spaces."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, WORD_GAP, " "))))


def host_boilerplate(rows: DataFrame, min_texts: int, max_text_share: float) -> DataFrame:
    """Each host's boilerplate as ``boilerplate``, the hashes of its lines; hosts without any are left out.

    ``rows`` has host and text. As each of these lines stands in more than ``max_text_share`` of the host's
    texts, their number depends on the length of its texts, not on how many it has.
    """
    lines = F.array_distinct(F.transform(_full_lines("text"), _line_hash))
    rows = written(rows.select("host", F.xxhash64("text").alias("text_hash"), lines.alias("lines")), "line-hashes")
    hosts = rows.select("host", "text_hash").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_texts"))
    seen = rows.select("host", "text_hash", F.explode("lines").alias("line")).distinct()
    frequent = seen.groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= min_texts)
    h = hosts.select(F.col("host").alias("of_host"), "host_texts")
    frequent = frequent.join(h, F.col("host").eqNullSafe(F.col("of_host"))).where(F.col("texts") > F.col("host_texts") * max_text_share)
    return written(frequent.groupBy("of_host").agg(F.collect_list("line").alias("boilerplate")), "host-boilerplate")


def take_out_boilerplate(
    docs: DataFrame, text_col: str = "text", host_col: str = "source", min_texts: int = 10, max_text_share: float = 0.01
) -> DataFrame:
    """``docs`` with the boilerplate lines of their host taken out of the text.

    A line is boilerplate if it stands in at least ``min_texts`` distinct texts of its host and in
    more than ``max_text_share`` of them. Rows without host form a host of their own.
    """
    texts = docs.select(F.col(host_col).alias("host"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = host_boilerplate(texts, min_texts, max_text_share)
    rows = docs.join(found, F.col(host_col).eqNullSafe(F.col("of_host")), "left")
    left = F.filter(F.split(text_col, "\n"), lambda x: ~F.array_contains("boilerplate", _line_hash(x)))
    text = F.when(F.col("boilerplate").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    return rows.withColumn(text_col, text).select(*docs.columns)


def apply_line_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_texts: int = 10,
    max_text_share: float = 0.01,
    min_left_share: float = 0.5,
) -> DataFrame:
    """One row per input row: id, word statistics, ``base_failed``, ``kept``, ``n_boilerplate_words``.

    Boilerplate is taken out as in :func:`take_out_boilerplate`. A document is rejected if it fails the base
    rules (too few words, or more than ``max_repeat_percent`` of them in repeated windows), if what is left of
    it fails them, or if that is less than ``min_left_share`` of its words. A null text has no words and fails.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text.alias("text"), text.alias("left"))
    rows = take_out_boilerplate(rows, "left", "host", min_texts, max_text_share)
    rows = rows.withColumn("words", _words(F.col("text"))).withColumn("full_lines", _full_lines("text"))
    # Only texts that lost a line are judged a second time.
    rows = rows.withColumn("left_words", F.when(F.col("left") != F.col("text"), _words(F.col("left"))))
    rows = _repeat_words(_repeat_words(rows, "words", "n_repeat_words"), "left_words", "n_left_repeat_words")
    rows = rows.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.when(F.col("left_words").isNull(), F.size("words")).otherwise(F.size("left_words")).cast("long").alias("n_left"),
        "n_left_repeat_words",
    )
    # Stored, so that a filter on the verdict does not work the statistics out again.
    rows = written(rows, "line-statistics")

    fails = lambda n, repeats: (F.col(n) < min_words) | (100 * F.col(repeats) > max_repeat_percent * F.col(n))
    base_failed = fails("n_words", "n_repeat_words")
    left_failed = fails("n_left", "n_left_repeat_words") | (F.col("n_left") < min_left_share * F.col("n_words"))
    return rows.select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~left_failed).alias("kept"),
        (F.col("n_words") - F.col("n_left")).alias("n_boilerplate_words"),
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word statistics and whether it passes the base and line rules."""
    return apply_line_rules(documents(spark, folder))
