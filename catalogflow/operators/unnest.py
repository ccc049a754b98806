"""Unnesting the landed catalogue's nested columns into child tables.

Two generic operators do the work:

* :func:`flatten_struct` expands a nested object column 1:1 into typed columns, keeping every row;
* :func:`explode_structs` turns a nested array column into one row per element, 1:N.

Both parse with ``from_json`` under Spark's lenient reader, which accepts the single-quoted text
batches were landed in. A cell that does not read as a whole (``nan``, a bare ``True`` or
``None``, a ``\\x`` escape) gives NULL fields or no rows. The ``*_repaired`` presets read the cell
as the Python literal it was printed from instead (see :mod:`catalogflow.functions.literals`).

Each preset parses its column once and projects the fields from that one parse; only the few
columns a child needs are read from the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogflow.functions.literals import (
    as_array,
    in_brackets,
    is_object,
    is_whole,
    only_item,
    python_literal,
    python_literal_to_json,
    variant_bool,
    variant_int,
    variant_number,
    variant_string,
)
from catalogflow.functions.text import signed_int32, strip_space
from catalogflow.schemas import (
    CATALOG_COLUMNS,
    CATEGORY_SCHEMA,
    GENRE_SCHEMA,
    METACRITIC_SCHEMA,
    PRICE_SCHEMA,
)


def flatten_struct(df: DataFrame, column: str, schema: str, keep: list[str], prefix: str = "") -> DataFrame:
    """Keep ``keep`` and expand ``column``, parsed by the struct ``schema``, into its fields."""
    parsed = df.select(*keep, only_item(F.from_json(in_brackets(F.col(column)), f"array<{schema}>")).alias("_s"))
    fields = parsed.schema["_s"].dataType.fieldNames()
    return parsed.select(*keep, *[F.col("_s")[f].alias(prefix + f) for f in fields])


def _element_field(e: Column, name: str, data_type: T.DataType) -> Column:
    """One field of a VARIANT array element, typed the way ``from_json`` types it."""
    path = f"$.{name}"
    if isinstance(data_type, T.StringType):
        return variant_string(e, path)
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return variant_int(e, path, data_type.simpleString())
    return variant_number(e, path, data_type.simpleString())


def _elementwise(column: Column, element: T.StructType) -> Column:
    """Elements of a JSON array cell read one by one, for cells the typed parse voided.

    ``from_json`` drops a whole array when one element has the wrong type; a cell that still
    reads as an array keeps one row per element, non-objects and ill-typed fields as NULLs.
    """
    elems = as_array(F.try_parse_json(python_literal_to_json(column)))
    typed = F.transform(elems, lambda e: F.struct(*[_element_field(e, f.name, f.dataType).alias(f.name) for f in element.fields]))
    return F.when(is_whole(column), typed)


def array_elements(column: str, schema: str) -> Column:
    """The elements of a cell parsed as an array of structs; a lone object is one element.

    Cells the typed parse voids but that still read as an array are read element by element. A cell
    that gives no array is NULL.
    """
    # A lone object is put in brackets of its own, so that it reads as an array of one.
    lone = F.ltrim(F.col(column)).startswith("{")
    cell = F.when(lone, in_brackets(F.col(column))).otherwise(F.col(column))
    typed = only_item(F.from_json(in_brackets(cell), f"array<{schema}>"))
    fast = F.get(F.filter(F.array(typed), lambda a: ~lone | (F.size(a) == 1)), F.lit(0))
    return F.coalesce(fast, _elementwise(F.col(column), T._parse_datatype_string(schema).elementType))


def explode_structs(
    df: DataFrame,
    column: str,
    schema: str,
    keep: list[str],
    prefix: str = "",
    casts: dict[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """One row per element of ``column`` (see :func:`array_elements`).

    Rows whose cell gives no array, or an empty one, produce nothing. Equal elements give equal
    rows and no position is kept. ``casts`` maps a field to a conversion applied after parsing.
    """
    casts = casts or {}
    parsed = df.select(*keep, F.explode(array_elements(column, schema)).alias("_e"))
    fields = T._parse_datatype_string(schema).elementType.fieldNames()
    return parsed.select(
        *keep, *[casts.get(f, lambda c: c)(F.col("_e")[f]).alias(prefix + f) for f in fields]
    )


def unnest_price(df: DataFrame) -> DataFrame:
    """price_overview expanded into six typed columns; rows without a price are kept."""
    return flatten_struct(df, "price_overview", PRICE_SCHEMA, ["name", "store_appid", "is_free"])


def unnest_metacritic(df: DataFrame) -> DataFrame:
    """metacritic expanded into score and url; rows without one are kept."""
    return flatten_struct(df, "metacritic", METACRITIC_SCHEMA, ["name", "store_appid"])


def explode_categories(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per category element: ``categories_id`` (int) and ``categories_description``."""
    return explode_structs(df, "categories", CATEGORY_SCHEMA, (keep or []) + ["store_appid"], "categories_")


def explode_genres(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per genre element; the genre id is landed as text and converted to an int."""
    return explode_structs(
        df, "genres", GENRE_SCHEMA, (keep or []) + ["store_appid"], "genres_", casts={"id": signed_int32}
    )


def dlc_links(df: DataFrame) -> DataFrame:
    """One row per element of the dlc list: the game-to-DLC edges; non-integers give NULL ids.

    Lists of integers take the typed parse; a list holding anything else is read element by element.
    """
    dlc = F.col("dlc")
    is_list = F.trim(dlc).startswith("[")
    fast = F.from_json(dlc, "array<bigint>")
    slow = F.when(
        F.from_json(dlc, "array<string>").isNotNull(),
        F.transform(as_array(F.try_parse_json(python_literal_to_json(dlc))), lambda e: variant_int(e, "$", "bigint")),
    )
    arr = F.when(is_list & is_whole(dlc), F.coalesce(fast, slow))
    return df.select("snapshot_date", "store_appid", F.explode(arr).alias("dlc_appid"))


def _with_literal(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """``keep`` plus ``_v``, the cell read as a Python literal, parsed once in its own projection."""
    return df.select(*keep, python_literal(F.col(column)).alias("_v"))


def _literal_rows(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """Rows whose ``column`` reads as a Python dict, with the parsed VARIANT in ``_v``.

    The test sits inside the explode, so the cell is not parsed again for a filter.
    """
    return df.select(*keep, F.explode(F.filter(F.array(python_literal(F.col(column))), is_object)).alias("_v"))


def unnest_price_repaired(df: DataFrame) -> DataFrame:
    """As :func:`unnest_price`, reading the cell as a Python literal; rows are never dropped."""
    parsed = _with_literal(df, "price_overview", ["name", "store_appid", "is_free"])
    v = F.when(is_object(F.col("_v")), F.col("_v"))
    return parsed.select(
        "name", "store_appid", "is_free",
        variant_string(v, "$.currency").alias("currency"),
        variant_int(v, "$.initial").alias("initial"),
        variant_int(v, "$.final").alias("final"),
        variant_number(v, "$.discount_percent", "float").alias("discount_percent"),
        variant_string(v, "$.initial_formatted").alias("initial_formatted"),
        variant_string(v, "$.final_formatted").alias("final_formatted"),
    )


def unnest_metacritic_repaired(df: DataFrame) -> DataFrame:
    """As :func:`unnest_metacritic`, reading the cell as a Python literal; a None url keeps the score."""
    parsed = _with_literal(df, "metacritic", ["name", "store_appid"])
    v = F.when(is_object(F.col("_v")), F.col("_v"))
    return parsed.select(
        "name", "store_appid",
        variant_int(v, "$.score").alias("score"),
        variant_string(v, "$.url", numbers_as_text=False).alias("url"),
    )


def explode_categories_repaired(df: DataFrame) -> DataFrame:
    """As :func:`explode_categories`, reading the cell as a Python literal; only dict elements count."""
    parsed = _with_literal(df, "categories", ["store_appid"])
    v = F.col("_v")
    elems = F.coalesce(as_array(v), F.when(is_object(v), F.array(v)))
    rows = parsed.select("store_appid", F.explode(elems).alias("_e")).where(is_object(F.col("_e")))
    return rows.select(
        "store_appid",
        variant_int(F.col("_e"), "$.id").alias("categories_id"),
        variant_string(F.col("_e"), "$.description", numbers_as_text=False).alias("categories_description"),
    )


def release_dates(df: DataFrame) -> DataFrame:
    """release_date objects as a coming-soon flag, the date text and a real date ('3 Dec, 2026')."""
    rows = _literal_rows(df, "release_date", ["snapshot_date", "store_appid"])
    text = variant_string(F.col("_v"), "$.date", numbers_as_text=False)
    well_formed = text.rlike(r"^[0-9]{1,2} [A-Z][a-z]{2}, [0-9]{4}$")
    parsed = F.to_date(F.try_to_timestamp(text, F.lit("d MMM, yyyy")))
    return rows.select(
        "snapshot_date", "store_appid",
        variant_bool(F.col("_v"), "$.coming_soon").alias("coming_soon"),
        text.alias("date_text"),
        F.when(well_formed, parsed).alias("release_date"),
    )


def platform_flags(df: DataFrame) -> DataFrame:
    """platforms objects as three operating-system support flags."""
    rows = _literal_rows(df, "platforms", ["snapshot_date", "store_appid"])
    return rows.select(
        "snapshot_date", "store_appid",
        *[variant_bool(F.col("_v"), f"$.{os}").alias(os) for os in ("windows", "mac", "linux")],
    )


FULL_AUDIO_MARK = "<strong>*</strong>"


def language_support(df: DataFrame) -> DataFrame:
    """supported_languages split into one row per language, flagging full audio support.

    Only the text before the first ``<br>`` lists languages; a language marked with
    ``<strong>*</strong>`` has full audio.
    """
    text = F.col("supported_languages")
    head = F.substring_index(text, "<br>", 1)
    parts = df.where(text.isNotNull() & (text != "nan")).select(
        "snapshot_date", "store_appid", F.explode(F.split(head, ",")).alias("_p")
    )
    part = strip_space(F.col("_p"))
    marked = part.contains(FULL_AUDIO_MARK)
    lang = strip_space(F.replace(part, F.lit(FULL_AUDIO_MARK), F.lit("")))
    return parts.select(
        "snapshot_date", "store_appid", lang.alias("language"), marked.alias("full_audio")
    ).where(F.col("language") != "")


def normalize_catalog(landed: DataFrame) -> dict[str, DataFrame]:
    """Fan the landed catalogue out into the raw table and its four child tables, by name.

    The five frames share one source plan. Each child reads at most four columns of it, so the
    wide raw rows are not cached; each output rescans only the columns it needs.
    """
    return {
        "raw": landed.select(*CATALOG_COLUMNS),
        "price": unnest_price(landed),
        "metacritic": unnest_metacritic(landed),
        "categories": explode_categories(landed),
        "genres": explode_genres(landed),
    }
