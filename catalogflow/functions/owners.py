"""Owner-count ranges of the stats listing, printed as 'A .. B' with thousands commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"(\d{1,3}(?:,\d{3})+|\d+)"
_RANGE = r"^\s*" + _NUMBER + r"\s*\.\.\s*" + _NUMBER + r"\s*$"


def _bound(text: Column, idx: int) -> Column:
    matched = text.rlike(_RANGE)
    digits = F.regexp_replace(F.regexp_extract(text, _RANGE, idx), ",", "")
    return F.when(matched, digits.try_cast("bigint"))


def owners_low(text: Column) -> Column:
    return _bound(text, 1)


def owners_high(text: Column) -> Column:
    return _bound(text, 2)
