"""Classifying store lookups by their response body.

Each lookup is one row ``(snapshot_date, appid, requested_at, status, body)``. The HTTP status
never decides; only the body does. The body is parsed once and the entry under the requested id's
decimal text is looked up, giving one of five outcomes:

* ``ok``: the entry is an object with ``success`` true and an object ``data``, the payload;
* ``unavailable``: ``success`` is false, so the store has no such app;
* ``malformed``: the body is not one JSON value (empty, HTML);
* ``throttled``: the body is JSON ``null``, the store's rate-limit reply;
* ``error``: no body at all, or anything else (``{}``, no entry for the id, fields missing).

``ok``, ``unavailable`` and ``malformed`` are decisive; throttled and error lookups are retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.functions.literals import in_brackets, only_item

OK, UNAVAILABLE, MALFORMED, THROTTLED, ERROR, PENDING = (
    "ok", "unavailable", "malformed", "throttled", "error", "pending",
)
DECISIVE = (OK, UNAVAILABLE, MALFORMED)

# Bodies are real JSON; only landed text has single quotes.
_STRICT = {"allowSingleQuotes": "false"}


def _entry(data_type: str) -> Column:
    """The ``success`` and ``data`` under the requested id, from one typed parse of the body.

    Another entry that is no object voids that parse; such a body is read entry by entry.
    """
    entry_type = f"struct<success:boolean,data:{data_type}>"
    body, key = in_brackets(F.col("body")), F.col("appid").cast("string")
    typed = only_item(F.from_json(body, f"array<map<string,{entry_type}>>", _STRICT))
    texts = only_item(F.from_json(body, "array<map<string,string>>", _STRICT))
    return F.coalesce(F.try_element_at(typed, key), F.from_json(F.try_element_at(texts, key), entry_type, _STRICT))


def _is_ok(entry: Column) -> Column:
    return entry["success"] & entry["data"].isNotNull()


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` to every response row; repeats are kept."""
    entry = F.col("_entry")
    values = F.from_json(in_brackets(F.col("body")), "array<string>", _STRICT)
    outcome = (
        F.when(F.col("body").isNull(), F.lit(ERROR))
        .when(_is_ok(entry), F.lit(OK))
        .when(~entry["success"], F.lit(UNAVAILABLE))
        .when(entry.isNotNull(), F.lit(ERROR))
        .when(F.coalesce(F.size(values), F.lit(0)) != 1, F.lit(MALFORMED))
        .when(F.get(values, F.lit(0)).isNull(), F.lit(THROTTLED))
        .otherwise(F.lit(ERROR))
    )
    return responses.withColumn("_entry", _entry("struct<>")).withColumn("outcome", outcome).drop("_entry")


def _last_of_repeated(fields: Column) -> Column:
    """A map of fields in which the last of repeated names counts, as JSON readers have it."""
    names = F.map_keys(fields)
    later = lambda place: F.slice(names, place + 2, F.size(names))
    kept = F.filter(F.map_entries(fields), lambda e, place: ~F.array_contains(later(place), e["key"]))
    return F.when(F.size(F.array_distinct(names)) == F.size(names), fields).otherwise(F.map_from_entries(kept))


def ok_payloads(responses: DataFrame, value_type: str = "variant") -> DataFrame:
    """The ok responses with ``payload``, a map of top-level field to VARIANT, or to text.

    As text (``value_type="string"``) a value is a string's content, else its JSON text. The parse
    feeds an explode, which no later filter is pushed below, so each body is parsed once.
    """
    found = F.filter(F.array(_entry(f"map<string,{value_type}>")), _is_ok)
    payloads = F.transform(found, lambda e: _last_of_repeated(e["data"]))
    return responses.select("*", F.explode(payloads).alias("payload"))


def with_payload(decided: DataFrame) -> DataFrame:
    """Add ``payload`` (map of top-level field to VARIANT) to rows whose ``outcome`` is ok; NULL elsewhere."""
    payload = F.transform(F.array(_entry("map<string,variant>")), lambda e: _last_of_repeated(e["data"]))
    return decided.withColumn("payload", F.when(F.col("outcome") == OK, F.get(payload, F.lit(0))))


def decision_rank(outcome: Column) -> Column:
    """Precedence among decisive outcomes of equally late responses: ok, then unavailable."""
    return F.when(outcome == OK, 3).when(outcome == UNAVAILABLE, 2).when(outcome == MALFORMED, 1)
