"""Hashes of words and of runs of words, for whole Arrow batches at once.

Words are the longest stretches without space, tab, line feed, vertical tab,
form feed and carriage return. Hashes have 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
SLICE_BYTES = 1 << 19

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
_LETTERS = np.random.RandomState(7).randint(1, 1 << 62, 256, dtype=np.int64).view(np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _LETTERS.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spreads every bit of each value over all bits."""
    h = h ^ np.uint64(salt)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse for every i below ``size``."""
    one = np.ones(size, dtype=np.uint64)
    up, down = one.copy(), one.copy()
    up[1:], down[1:] = np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values in each span, the same wherever the span lies."""
    up, down = _powers(1 << max(19, len(values).bit_length()))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """The words of a batch: ``first[i]`` is the number of the first word of text i."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``length`` words inside one text."""
        n = len(self.hashes)
        if n < length:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        at = np.arange(n - length + 1)
        room = np.repeat(self.first[1:], np.diff(self.first))[:len(at)] - at
        at = at[room >= length]
        return _spans(self.hashes, at, at + length), at

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """Number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))[word]


def words(texts: pa.Array, fold_case: bool = False) -> Words:
    """The words of each text; null counts as empty. ``fold_case`` takes A-Z as a-z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cut = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    begins[cut] = inside[cut + 1]
    stops[cut - 1] = inside[cut]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = _spans((_FOLDED if fold_case else _LETTERS)[data], starts, ends)
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), hashes)


def unused_names(table: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores in front as it takes to clash with no column."""
    taken, free = {c.lower() for c in table.columns}, []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        free.append(name)
    return free


# A filter is a fixed number of bits; a key may be present if its bit is set.
# What passes is compared exactly afterwards, so a full filter costs time only.
FILTER_BITS = 1 << 27


def key_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> DataFrame:
    """Bits of the keys (long), as at most ``bits / 32768`` rows (bucket, bitmap of 4 KiB)."""
    place = keys.select(F.pmod(column, F.lit(bits)).alias("place"))
    return (place.groupBy(F.expr("bitmap_bucket_number(place + 1)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place + 1))").alias("bitmap")))


def filter_bytes(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> bytes:
    """The filter as one value of ``bits / 8`` bytes, to broadcast to Python workers."""
    out = bytearray(bits // 8)
    for r in key_filter(keys, column, bits).toLocalIterator():
        out[(r.bucket - 1) * 4096:r.bucket * 4096] = r.bitmap
    return bytes(out)


def may_hold(bitmap: bytes, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (unsigned or signed 64 bits) may be in the filter."""
    place = keys.view(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return np.frombuffer(bitmap, np.uint8)[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
