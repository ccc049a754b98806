"""Comparing DataFrames with expected rows as bags, tolerant of float rounding and JSON spacing."""

from __future__ import annotations

import json
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return "json:" + json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in tuple(r)) for r in rows)


def assert_same_bag(actual_rows, expected_rows, limit: int = 8):
    a, e = bag(actual_rows), bag(expected_rows)
    if a != e:
        missing = list((e - a).elements())[:limit]
        extra = list((a - e).elements())[:limit]
        raise AssertionError(
            f"rows differ: {sum((e - a).values())} expected rows missing, {sum((a - e).values())} unexpected\n"
            f"missing: {missing}\nunexpected: {extra}"
        )
