"""Small documents for the operators, with the odd rows that a crawl holds."""

from __future__ import annotations

import pytest


SCHEMA = "doc_id long, text string, lang string, source string, row long, digest string"


def prose(seed: int, n: int) -> str:
    """Invented words, made up for the tests."""
    x, words = seed * 7919 + 17, []
    for _ in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        words.append("".join("bdfglmnprst"[x >> k & 7] + "aeiou"[(x >> k + 3) % 5] for k in (4, 9, 14)))
    return " ".join(words)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and very long texts, copies, repeated rows and ids."""
    text = prose(1, 80)
    edited = text.split()
    edited[40] = "changed"
    rows = [
        (1, text, "en", "a"), (2, text, "en", None), (3, " ".join(edited), "en", "a"), (4, None, "en", "a"), (5, "", "de", "b"),
        (6, prose(2, 60) + "\n" + prose(1, 80), "de", "b"), (7, prose(3, 30_000), "de", "b"), (8, "x" * 5000, None, "b"),
        (9, " \n\t %% 12 !! ", "en", "a"), (10, "a\x0bb  c\r\nd \u00a0 é <|endoftext|>", "en", "a"), (None, text, "en", "a"),
        (None, None, None, None), (11, prose(4, 70), "en", "a"), (11, prose(4, 70), "en", "a"), (11, prose(5, 70), "en", "a"),
        (12, ("Sto Sto " * 60).strip(), "en", "a"),
    ]
    return [(*r, 7, "clashing name") for r in rows]


@pytest.fixture
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
