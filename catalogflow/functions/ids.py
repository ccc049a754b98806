"""App ids stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_by_value(text: Column) -> Column:
    """Read an id stored as text by its numeric value: '980' and '980.0' are 980.

    Landed batches print integer columns with gaps as floats, so the same id can read '980' in
    one batch and '980.0' in another. Text that is no whole number ('nan', 'None') gives NULL.
    """
    d = F.trim(text).try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def is_stub(type_text: Column) -> Column:
    """A landed row is a stub (failed lookup) when its type is the text 'nan' or SQL NULL."""
    return type_text.isNull() | (type_text == "nan")
