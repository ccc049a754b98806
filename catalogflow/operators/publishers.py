"""Bringing the spellings of one publisher together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.functions.text import strip_space
from catalogflow.operators.components import connected_components
from catalogflow.workspace import written


def _edits(length: Column) -> Column:
    """Edits that two names may differ by: one per ten characters of the longer one."""
    return F.floor(length / 10).cast("int")


def _part_start(length: Column, part: Column) -> Column:
    return F.floor(part * length / (_edits(length) + 1)).cast("int")


def _part(core: Column, start: Column, size: Column) -> Column:
    return core.substr(start + 1, size)


def similar_cores(cores: DataFrame) -> DataFrame:
    """All pairs (a, b) of distinct texts (core) that differ by at most one edit per ten characters.

    The longer text is cut into one part more than it may have edits, so one part stands unchanged in the
    other text, near its old place. Texts are joined by that part, its number and the length, then the edits are
    counted. A part that many texts share is split by length and number, and the rest of the skew is left to
    adaptive execution.
    """
    core, length = F.col("core"), F.length("core")
    numbers = F.sequence(F.lit(0), _edits(length))
    own = cores.where(length >= 10).select(core.alias("a"), length.alias("length"), F.explode(numbers).alias("part"))
    size = lambda n, part: _part_start(n, part + 1) - _part_start(n, part)
    own = own.select("a", "length", "part", _part(F.col("a"), _part_start(F.col("length"), F.col("part")), size(F.col("length"), F.col("part"))).alias("text"))

    # Lengths that a partner of this text's length or more can have, and the places where its parts can stand.
    lengths = F.filter(F.sequence(length, (length * 10 / 9).cast("int") + 1), lambda n: (n - length <= _edits(n)) & (n >= 10))
    probes = cores.select(core.alias("b"), length.alias("own"), F.explode(lengths).alias("length"))
    n, part, less = F.col("length"), F.col("part"), F.col("own") - F.col("length")
    probes = probes.select("*", F.explode(F.sequence(F.lit(0), _edits(n))).alias("part"))
    start, after = _part_start(n, part), _edits(n) - part
    first = F.greatest(start - part, start + less - after, F.lit(0))
    last = F.least(start + part, start + less + after, F.col("own") - size(n, part))
    probes = probes.where(first <= last).select("b", "length", "part", F.explode(F.sequence(first, last)).alias("start"))
    probes = probes.select("b", "length", "part", _part(F.col("b"), F.col("start"), size(n, part)).alias("text"))
    pairs = own.join(probes, ["length", "part", "text"]).where("a != b").select("a", "b").distinct()
    return pairs.where(F.levenshtein("a", "b") <= _edits(F.length("a")))


def publisher_entities(records: DataFrame) -> DataFrame:
    """One row per publisher name of ``records``: its entity, with the entity's names and distinct apps.

    Names are compared by their letters and digits, without case. A chain of similar names is one entity,
    called by its smallest name. A name without letters and digits stands alone.
    """
    named = records.select(strip_space(F.col("publisher")).alias("publisher"), "appid").where("publisher != ''").distinct()
    core = F.lower(F.regexp_replace("publisher", r"[^\p{L}\p{Nd}]", ""))
    named = written(named.withColumn("core", core), "publisher-names")
    links = connected_components(similar_cores(named.where("core != ''").select("core").distinct()))
    names = named.select("publisher", "core").distinct().join(links.withColumnRenamed("node", "core"), "core", "left")
    # No core holds a blank, so a name without core can't meet one.
    entity = F.when(F.col("core") == "", F.concat(F.lit(" "), "publisher")).otherwise(F.coalesce("component", "core"))
    names = written(names.select("publisher", entity.alias("id")), "publisher-entities")
    entities = names.groupBy("id").agg(F.min("publisher").alias("entity"), F.count(F.lit(1)).alias("names"))
    apps = named.join(names, "publisher").groupBy("id").agg(F.countDistinct("appid").alias("apps"))
    return names.join(entities, "id").join(apps, "id").select("publisher", "entity", "names", "apps")
