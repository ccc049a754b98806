"""Hashes of words and of runs of words, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def gap_bytes(characters: bytes) -> np.ndarray:
    """A flag for each byte: whether it separates words."""
    gaps = np.zeros(256, bool)
    gaps[list(characters)] = True
    return gaps


WHITE_SPACE = gap_bytes(b" \t\n\v\f\r")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class Words:
    """The words of many texts: ``hashes``, where each begins in ``raw`` and ends, and ``counts`` by text."""

    def __init__(self, texts: Sequence[bytes], gaps: np.ndarray = WHITE_SPACE):
        self.raw = b" ".join(texts)
        data = np.frombuffer(self.raw, np.uint8)
        inside = np.concatenate([[False], ~gaps[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.begins, self.ends = edges[::2], edges[1::2]
        sizes = self.ends - self.begins
        self.hashes = np.zeros(0, np.uint64)
        if len(sizes):
            powers = np.cumprod(np.full(int(sizes.max()), _FACTOR))
            letters = _BYTES[data[inside[1:-1]]]
            firsts = np.cumsum(sizes) - sizes
            letters *= powers[np.arange(len(letters)) - np.repeat(firsts, sizes)]
            self.hashes = mix(np.add.reduceat(letters, firsts))
        stops = np.cumsum([len(t) + 1 for t in texts])
        self.text_begins = np.concatenate([[0], stops[:-1]]).astype(np.int64) if len(texts) else np.zeros(0, np.int64)
        self.text_ends = stops - 1
        self.counts = np.diff(np.searchsorted(self.begins, stops), prepend=0)
        self.firsts = np.cumsum(self.counts) - self.counts


def runs(hashes: np.ndarray, n: int, factor: np.uint64 = _FACTOR) -> np.ndarray:
    """A hash of each run of ``n`` neighbours, put together from runs of 1, 2, 4, ... of them."""
    total = len(hashes) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    out, width, part, size = None, 0, hashes, 1
    with np.errstate(over="ignore"):
        while True:
            if n & 1:
                length = len(part) - width
                out = part if out is None else out[:length] * factor + part[width : width + length]
                width += size
            n >>= 1
            if not n:
                return mix(out)
            part = part[:-size] * factor + part[size:]
            size, factor = size * 2, factor * factor
