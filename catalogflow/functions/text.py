"""Small text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(text: Column) -> Column:
    """Remove surrounding white space, Unicode spaces such as U+00A0 included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def signed_int32(text: Column) -> Column:
    """Text to a 32-bit integer when it is decimal digits with an optional sign, else NULL.

    Surrounding white space is ignored; '1.5', 'x3' and out-of-range values give NULL.
    """
    t = strip_space(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
