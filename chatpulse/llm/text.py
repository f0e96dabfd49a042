"""Vectorized text hashing for Arrow batches: byte pieces, words and word n-grams as numpy arrays."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_RADIX = 0x9E3779B97F4A7C15 | 1
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)


class Words(NamedTuple):
    """The words of a piece: byte range, row within the piece, and a 64-bit hash of the bytes."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers live on between tasks, more of them than run at a time, and each would
    keep the most it ever took.
    """
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes.

    Yields (first row, end row, bytes, offsets of the rows in them); null texts are empty.
    A row longer than the limit is a piece of its own.  Memory freed meanwhile is released at the end.
    """
    column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    release_memory()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spot(ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A hash of a document and a place in it."""
    return mix(mix(ids.view(np.uint64)) + place.astype(np.uint64))


_powers_of: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of a base, kept for the next piece of a usual size."""
    known = _powers_of.get(base)
    if known is not None and count <= len(known):
        return known[:count]
    out = np.full(max(count, PIECE_BYTES // 2), base, np.uint64)
    out[0] = 1
    out = np.multiply.accumulate(out)
    if len(out) <= 2 * PIECE_BYTES:
        _powers_of[base] = out
    return out[:count]


class RangeHasher:
    """Hashes any byte ranges of one buffer in constant time each, from running sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = _BYTE_VALUES.take(data)
        values *= _powers(_RADIX, len(data))
        np.cumsum(values, out=self.sums[1:])
        self.shift = _powers(_RADIX_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split a piece at ASCII white space; words never cross rows."""
    letter = np.zeros(len(data) + 2, bool)
    np.logical_not(WHITE_SPACE.take(data), out=letter[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(letter[1:] & (~letter[:-1] | edge))
    end = np.flatnonzero(letter[:-1] & (~letter[1:] | edge))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return Words(start, end, row, RangeHasher(data)(start, end))


def ngrams(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the index of each run's first word."""
    count = len(found.hash) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(count, np.uint64)
    for k in range(size):
        value = value * np.uint64(_RADIX) + found.hash[k : k + count]
    first = np.flatnonzero(found.row[:count] == found.row[size - 1 :])
    return mix(value[first]), first


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower(data: np.ndarray) -> np.ndarray:
    """A piece with A-Z in lower case."""
    return _LOWER.take(data)


class HashFilter:
    """A Bloom filter over 64-bit hashes: never misses a member, and lets few others through.

    It has at least 16 bits per row, so it lets about 1.4 % of other hashes through, up to a size of
    2**MOST_BITS bits (32 MB).  Beyond that it lets more through; callers stay right, as they join exactly afterwards.
    """

    LEAST_BITS, MOST_BITS = 24, 28

    def __init__(self, hashes: DataFrame, column: str):
        """Build the filter from a column of longs of a written table; the driver receives at most 2**bits / 64 numbers."""
        bits = min(max((16 * hashes.count()).bit_length(), self.LEAST_BITS), self.MOST_BITS)
        self.shift = 64 - bits
        places = F.explode(F.array(F.shiftrightunsigned(column, self.shift), F.shiftrightunsigned(F.shiftleft(column, bits), self.shift)))
        rows = hashes.select(places.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
        found = rows.agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("mask")).toArrow()
        self.words = np.zeros(1 << (bits - 6), np.uint64)
        self.words[found["word"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
        self.bits = bits

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be a member."""
        found = self._set(hashes >> np.uint64(self.shift))
        rest = np.flatnonzero(found)
        found[rest] = self._set(hashes[rest] << np.uint64(self.bits) >> np.uint64(self.shift))
        return found

    def _set(self, place: np.ndarray) -> np.ndarray:
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
