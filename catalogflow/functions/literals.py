"""Reading nested catalogue cells.

Landed catalogue batches hold nested values as the text Python printed for them: single-quoted
strings, bare ``True``/``False``/``None`` and ``\\xNN`` escapes. Two readings are offered:

* the plain reading hands the text to Spark's JSON parser, which accepts single-quoted strings but
  voids any cell holding a bare Python word or a ``\\x`` escape;
* the repaired reading first rewrites the Python literal into strict JSON with regular
  expressions, token by token, so those cells keep their values.

Both stay inside the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted string (either quote, backslash escapes) or a run of text outside strings.
_TOKEN = r"""(?s)'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|[^'"]++"""
# An escape preceded by an even run of backslashes, i.e. one that is really an escape.
_UNESCAPED = r"(?<!\\)((?:\\\\)*+)"


def _hex4(n: Column) -> Column:
    return F.lpad(F.hex(n), 4, "0")


def _long_escapes_to_json(inner: Column) -> Column:
    """Rewrite ``\\UXXXXXXXX`` escapes as JSON ``\\uXXXX`` escapes (a surrogate pair above U+FFFF).

    The string is cut into escapes and plain runs so an escaped backslash is never mistaken for
    the start of an escape. Only strings holding such an escape pay for this.
    """
    pieces = F.regexp_extract_all(inner, F.lit(r"(?s)\\U[0-9a-fA-F]{8}|\\.|[^\\]+"), F.lit(0))

    def fix(p: Column) -> Column:
        cp = F.conv(F.substring(p, 3, 8), 16, 10).cast("long")
        off = cp - F.lit(0x10000)
        pair = F.concat(
            F.lit("\\u"), _hex4(F.lit(0xD800) + F.shiftright(off, 10)),
            F.lit("\\u"), _hex4(F.lit(0xDC00) + off.bitwiseAND(F.lit(0x3FF))),
        )
        single = F.concat(F.lit("\\u"), _hex4(cp))
        return F.when(p.rlike(r"^\\U[0-9a-fA-F]{8}$"), F.when(cp <= 0xFFFF, single).otherwise(pair)).otherwise(p)

    return F.when(inner.contains("\\U"), F.array_join(F.transform(pieces, fix), "")).otherwise(inner)


def _string_token_to_json(tok: Column) -> Column:
    """Rewrite one quoted Python string token as a double-quoted JSON string."""
    inner = F.substring(tok, F.lit(2), F.length(tok) - 2)
    inner = F.regexp_replace(inner, F.lit(_UNESCAPED + r"\\x([0-9a-fA-F]{2})"), F.lit(r"$1\\u00$2"))
    inner = _long_escapes_to_json(inner)
    inner = F.regexp_replace(inner, F.lit(_UNESCAPED + r"\\'"), F.lit("$1'"))
    inner = F.regexp_replace(inner, F.lit(_UNESCAPED + '"'), F.lit(r'$1\\"'))
    return F.concat(F.lit('"'), inner, F.lit('"'))


def _bare_token_to_json(tok: Column) -> Column:
    tok = F.regexp_replace(tok, F.lit(r"\bTrue\b"), F.lit("true"))
    tok = F.regexp_replace(tok, F.lit(r"\bFalse\b"), F.lit("false"))
    return F.regexp_replace(tok, F.lit(r"\bNone\b"), F.lit("null"))


def python_literal_to_json(text: Column) -> Column:
    """Strict JSON text for a Python literal's text, or NULL when the text has a stray quote.

    Dicts, lists, strings, numbers, True, False and None map one to one onto JSON. Text that is
    no literal (``nan``, tuples, names) comes out as invalid JSON and so reads as NULL later.
    """
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))
    fixed = F.transform(
        tokens,
        lambda t: F.when(t.startswith("'") | t.startswith('"'), _string_token_to_json(t))
        .otherwise(_bare_token_to_json(t)),
    )
    covered = F.length(F.array_join(tokens, "")) == F.length(text)
    return F.when(covered, F.array_join(fixed, ""))


def whole_json(text: Column) -> Column:
    """JSON text parsed into a VARIANT; NULL unless the text is one value and nothing else.

    Spark's parser stops after the first value. Inside brackets, text after it breaks the array.
    """
    return only_item(as_array(F.try_parse_json(in_brackets(text))))


def in_brackets(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def only_item(items: Column) -> Column:
    """The item of an array of one, else NULL. ``items`` is evaluated once."""
    alone = F.filter(F.array(items), lambda a: F.size(a) == 1)
    return F.get(F.get(alone, F.lit(0)), F.lit(0))


def is_whole(text: Column) -> Column:
    """True when the lenient reader (single quotes allowed) finds one JSON value and nothing else."""
    items = F.from_json(in_brackets(text), "array<string>")
    return F.coalesce(F.size(items) == 1, F.lit(False))


def python_literal(text: Column) -> Column:
    """The Python literal text parsed into a VARIANT; NULL when it is not a readable literal."""
    return whole_json(python_literal_to_json(text))


def is_object(v: Column) -> Column:
    """True when a VARIANT holds an object. Cheap: reads no field, unlike ``schema_of_variant``."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def as_array(v: Column) -> Column:
    """The elements of a VARIANT array, or NULL when it holds no array."""
    return F.try_variant_get(v, "$", "array<variant>")


def variant_kind(v: Column) -> Column:
    """Type name of a scalar VARIANT value: STRING, BIGINT, DOUBLE, DECIMAL, BOOLEAN, VOID.

    Meant for scalars; for objects and arrays it walks the whole value, so test those with
    :func:`is_object` and :func:`as_array` instead.
    """
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def variant_int(v: Column, path: str, target: str = "int") -> Column:
    """An integer field of a VARIANT: NULL unless it is a JSON integer within the target range."""
    f = F.try_variant_get(v, path, "variant")
    return F.when(variant_kind(f) == "BIGINT", F.try_variant_get(f, "$", target))


def variant_number(v: Column, path: str, target: str = "float") -> Column:
    """Any JSON number (integer or fraction) as the target type; booleans and text give NULL."""
    f = F.try_variant_get(v, path, "variant")
    return F.when(variant_kind(f).isin("BIGINT", "DOUBLE", "DECIMAL", "FLOAT"), F.try_variant_get(f, "$", target))


def variant_string(v: Column, path: str, numbers_as_text: bool = True) -> Column:
    """A text field of a VARIANT; numbers give their JSON text when ``numbers_as_text``."""
    f = F.try_variant_get(v, path, "variant")
    kind = variant_kind(f)
    out = F.when(kind == "STRING", F.try_variant_get(f, "$", "string"))
    if numbers_as_text:
        out = out.when(kind.isin("BIGINT", "DOUBLE", "DECIMAL", "FLOAT"), F.to_json(f))
    return out


def variant_bool(v: Column, path: str) -> Column:
    f = F.try_variant_get(v, path, "variant")
    return F.when(variant_kind(f) == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))


def reads_as_json(text: Column) -> Column:
    """True when the cell reads as one JSON value under Spark's lenient reader (single quotes allowed).

    This is the test the plain nested-column reading applies: a cell failing it is voided.
    NULL cells give NULL.
    """
    return F.when(text.isNotNull(), is_whole(text))
