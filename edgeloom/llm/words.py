"""Texts as sequences of hashed words, and fixed-size filters over hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 1 << 23


class WordHasher:
    """Hashes the words (runs of letters and digits, in lower case) of a text without making strings of them.

    A word's hash is a polynomial in its characters, taken from running sums over
    the text, so a whole text costs a few array operations.
    """

    def __init__(self):
        self.alnum = np.array([chr(i).isalnum() for i in range(0xFFFF)] + [True])
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            size = max(n, 2 * len(self.powers))
            self.powers, self.inverse = (
                np.cumprod(np.where(np.arange(size) == 0, np.uint64(1), np.uint64(base)), dtype=np.uint64)
                for base in (BASE, pow(BASE, -1, 1 << 64))
            )

    def words(self, text: str | None) -> np.ndarray:
        chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
        inside = np.zeros(len(chars) + 2, bool)
        inside[1:-1] = self.alnum[np.minimum(chars, 0xFFFF)]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        self._grow(len(chars))
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum((chars + np.uint64(1)) * self.powers[: len(chars)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverse[starts] if len(starts) else sums[:0])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` words in a row; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = mixed(out + words[i : len(words) - size + 1 + i])
    return out


def hash_filter(rows: DataFrame, column: str) -> np.ndarray:
    """A bit for each value of a 64-bit integer column, modulo ``FILTER_BITS``: 1 MB, however many rows.

    A value whose bit is not set doesn't occur. With very many values the filter
    only passes more.
    """
    bit = F.pmod(column, F.lit(FILTER_BITS))
    parts = (
        rows.select(F.shiftright(bit, 5).alias("part"), F.expr(f"shiftleft(1L, cast(pmod({column}, 32) as int))").alias("b"))
        .groupBy("part")
        .agg(F.bit_or("b").alias("b"))
        .collect()
    )
    out = np.zeros(FILTER_BITS // 32, "<u4")
    for r in parts:
        out[r["part"]] = r["b"]
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def passes(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes may be in a ``hash_filter``."""
    return bits[(values & np.uint64(FILTER_BITS - 1)).astype(np.int64)]
