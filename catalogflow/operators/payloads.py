"""Store payloads: unwrapping, transposing, aligning and rendering them in the landed text form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions.labels import window_start_utc
from catalogflow.functions.literals import variant_bool, variant_int, variant_string
from catalogflow.schemas import CATALOG_COLUMNS
from catalogflow.sources.responses import OK, PENDING, THROTTLED, ok_payloads, with_payload


def _field(payload: Column, name: str) -> Column:
    return F.try_element_at(payload, F.lit(name))


def unwrap_envelope(responses: DataFrame) -> DataFrame:
    """The payload of each ok response under the requested id, with its key fields typed."""
    m = F.col("payload")
    return ok_payloads(responses).select(
        "snapshot_date", "appid", "requested_at",
        variant_int(_field(m, "store_appid"), "$", "bigint").alias("store_appid"),
        variant_string(_field(m, "name"), "$", numbers_as_text=False).alias("name"),
        variant_string(_field(m, "type"), "$", numbers_as_text=False).alias("type"),
        variant_bool(_field(m, "is_free"), "$").alias("is_free"),
        F.size(m).cast("int").alias("fields"),
    )


def record_to_pairs(responses: DataFrame) -> DataFrame:
    """One (field, value) row per top-level field of each ok payload.

    A string gives its content, JSON null gives NULL, and any other value its JSON text.
    """
    fields = ok_payloads(responses, "string")
    return fields.select("snapshot_date", "appid", "requested_at", F.explode("payload").alias("field", "value"))


def records_to_columns(responses: DataFrame) -> DataFrame:
    """Per week, the union of the ok payloads' field names, with how many payloads carry each.

    A JSON null counts as present. ``share`` divides by the week's ok responses, which are counted
    as one more entry of each payload.
    """
    names = F.concat(F.map_keys("payload"), F.array(F.lit(None).cast("string")))
    rows = ok_payloads(responses, "string").select("snapshot_date", F.explode(names).alias("field"))
    counts = rows.groupBy("snapshot_date", "field").agg(F.count(F.lit(1)).alias("payloads"))
    # The counts are one row per week and field name.
    total = F.max(F.when(F.col("field").isNull(), F.col("payloads"))).over(Window.partitionBy("snapshot_date"))
    return counts.withColumn("_ok", total).where(F.col("field").isNotNull()).select(
        "snapshot_date", "field", "payloads", (F.col("payloads") / F.col("_ok")).alias("share")
    )


def legacy_text(v: Column, json_text: Column, text_nulls: bool = True) -> Column:
    """Render one payload field the way landed batches store it, given the field and its JSON text.

    Absent gives ``nan``; JSON null gives ``None``; booleans give ``True``/``False``; numbers give
    their text; strings stay unchanged; objects and arrays give JSON text. With ``text_nulls``
    off, absent fields and JSON nulls are SQL NULL instead.
    """
    missing = F.lit("nan") if text_nulls else F.lit(None).cast("string")
    null = F.lit("None") if text_nulls else F.lit(None).cast("string")
    return (
        F.when(v.isNull(), missing)
        .when(json_text == "null", null)
        .when(json_text == "true", F.lit("True"))
        .when(json_text == "false", F.lit("False"))
        .when(json_text.startswith('"'), F.try_variant_get(v, "$", "string"))
        .otherwise(json_text)
    )


def stringify_columns(
    with_payloads: DataFrame, columns: list[str] | None = None, keep: list[str] | None = None, text_nulls: bool = True
) -> DataFrame:
    """Every listed payload field as text in the landed form (see :func:`legacy_text`).

    Each field is picked once and serialised once in its own projection, then rendered.
    """
    columns = columns or CATALOG_COLUMNS
    keep = keep or [c for c in with_payloads.columns if c != "payload"]
    m = F.col("payload")
    fields = with_payloads.select(*keep, *[_field(m, c).alias(f"_f_{c}") for c in columns])
    texts = fields.select("*", *[F.to_json(F.col(f"_f_{c}")).alias(f"_j_{c}") for c in columns])
    return texts.select(*keep, *[legacy_text(F.col(f"_f_{c}"), F.col(f"_j_{c}"), text_nulls).alias(c) for c in columns])


def lookup_with_fallback(keys: DataFrame, decisions: DataFrame) -> DataFrame:
    """Exactly one catalogue record per key row: the payload, or a stub from the key list.

    ``keys`` holds ``snapshot_date, appid, name`` and any further columns, which are kept (repeats,
    too); ``decisions`` one row per
    (snapshot_date, appid) from :func:`catalogflow.operators.incremental.decide_responses`. On ok
    the payload's id and name win even when they differ from the key; unavailable and malformed
    give a stub; no decision, or a NULL key, stays pending.
    """
    d = decisions.select("snapshot_date", F.col("appid").alias("_dappid"), F.col("outcome").alias("_outcome"), "body")
    j = keys.join(d, (keys["snapshot_date"] == d["snapshot_date"]) & (keys["appid"] == d["_dappid"]), "left")
    outcome = F.when(F.col("appid").isNull(), F.lit(PENDING)).otherwise(F.coalesce(F.col("_outcome"), F.lit(PENDING)))
    more = [c for c in keys.columns if c not in ("snapshot_date", "appid", "name")]
    looked = j.select(
        keys["snapshot_date"], keys["appid"], keys["name"].alias("key_name"), outcome.alias("outcome"), "body", *more
    )
    return with_payload(looked).select(
        "snapshot_date", F.col("appid").alias("requested_appid"), "key_name", "outcome", "payload", *more
    )


def fallback_columns(looked_up: DataFrame) -> DataFrame:
    """``requested_appid, outcome, store_appid, name`` of each looked-up key row."""
    m = F.col("payload")
    ok = F.col("outcome") == OK
    return looked_up.select(
        "snapshot_date", "requested_appid", "outcome",
        F.when(ok, variant_int(_field(m, "store_appid"), "$", "bigint")).otherwise(F.col("requested_appid")).alias("store_appid"),
        F.when(ok, variant_string(_field(m, "name"), "$", numbers_as_text=False)).otherwise(F.col("key_name")).alias("name"),
    )


def landed_text_columns(looked_up: DataFrame) -> DataFrame:
    """The 33 declared catalogue columns in landed text form, for every decided key row.

    ok rows render their payload fields (:func:`stringify_columns`); stubs carry the key's name
    (``None`` when missing) and id, every other column ``nan``. Pending rows are dropped: they
    land nothing. ``resolved_appid`` and ``resolved_name`` keep the typed id and name landed.
    """
    m = F.col("payload")
    ok = F.col("outcome") == OK
    with_resolved = looked_up.where(F.col("outcome") != PENDING).select(
        "*",
        F.when(ok, variant_int(_field(m, "store_appid"), "$", "bigint")).otherwise(F.col("requested_appid")).alias("resolved_appid"),
        F.when(ok, variant_string(_field(m, "name"), "$", numbers_as_text=False)).otherwise(F.col("key_name")).alias("resolved_name"),
    )
    keep = [c for c in with_resolved.columns if c != "payload"]
    rendered = stringify_columns(with_resolved, keep=keep)
    stubs = {
        "name": F.coalesce(F.col("key_name"), F.lit("None")),
        "store_appid": F.col("requested_appid").cast("string"),
    }
    cols = [F.when(ok, F.col(c)).otherwise(stubs.get(c, F.lit("nan"))).alias(c) for c in CATALOG_COLUMNS]
    return rendered.select(*keep, *cols)


def throttle_report(classified: DataFrame, minutes: int = 5, limit: int = 200) -> DataFrame:
    """Requests and rate-limit replies per fixed UTC window, flagged when above the limit."""
    w = classified.select(window_start_utc(F.col("requested_at"), minutes).alias("window_start"), "outcome")
    out = w.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("outcome") == THROTTLED).alias("throttled")
    )
    return out.withColumn("over_limit", F.col("requests") > limit)
