"""Whole texts of an Arrow batch as one byte array, cut into words, lines and hashes.

Every separator used by the operations is ASCII, and no byte of a multi-byte
UTF-8 character is ASCII, so words and lines are found on bytes without decoding.
Hashes have 64 bits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Executor code is shipped by value, so a cluster needs no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text handled at a time; a longer text forms a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Bytes of words between white space (space, tab, line feed, vertical tab, form feed, carriage return).
SPACED_WORD = np.ones(256, bool)
SPACED_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Bytes of words of ASCII letters, digits and everything outside ASCII.
PLAIN_WORD = np.zeros(256, bool)
PLAIN_WORD[0x30:0x3A] = PLAIN_WORD[0x41:0x5B] = PLAIN_WORD[0x61:0x7B] = PLAIN_WORD[0x80:] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Texts:
    """Consecutive texts: ``data[starts[i]:ends[i]]`` is the UTF-8 of text ``i`` (null: empty)."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.starts = bounds[:-1]
        self.ends = bounds[1:]

    def __len__(self) -> int:
        return len(self.starts)

    def bytes(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def texts_of(column: pa.Array) -> Texts:
    """Texts of a string or binary Arrow array, sharing its memory."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0] : bounds[-1]], bounds - bounds[0])


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, Texts]]:
    """Split a column into row slices of about ``size`` bytes of text each."""
    whole = texts_of(column)
    row = 0
    while row < len(whole):
        begin = whole.starts[row]
        end = max(row + 1, int(np.searchsorted(whole.ends, begin + size, "right")))
        bounds = np.append(whole.starts[row:end], whole.ends[end - 1])
        yield slice(row, end), Texts(whole.data[begin : bounds[-1]], bounds - begin)
        row = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class _Tables(dict):
    """Power tables by base; they travel to executors empty and are filled there."""

    def __reduce__(self):
        return _Tables, ()


_powers = _Tables()


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table[:n]


class SpanHasher:
    """Hashes of any spans of ``data``, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n)[:-1], out=self.sums[1:])
        self.back = _power_table(_BASE_INVERSE, n)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def spans(inside: np.ndarray, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; no run crosses two texts."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(len(inside) + 1, bool)
    cut[texts.starts] = cut[-1] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


class Words:
    """Words of texts: spans, hashes, and the range ``first[i]:last[i]`` of text ``i``."""

    def __init__(self, texts: Texts, table: np.ndarray = SPACED_WORD, lower: bool = False):
        self.starts, self.ends = spans(table[texts.data], texts)
        self.first = np.searchsorted(self.starts, texts.starts)
        self.last = np.searchsorted(self.starts, texts.ends)
        self.counts = self.last - self.first
        self.hasher = SpanHasher(LOWER[texts.data] if lower else texts.data)
        self.hashes = self.hasher(self.starts, self.ends)

    def text_of(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Order-dependent hash of every ``n`` consecutive hashes, by the first one."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size = len(hashes) - n + 1
    h = hashes[:size].copy()
    for k in range(1, n):
        h = h * _STEP + hashes[k : k + size]
    return mixed(h)


def within(first: np.ndarray, last: np.ndarray, n: int, total: int) -> np.ndarray:
    """Mask over ``total - n + 1`` windows of ``n`` items: true where one range holds the whole window."""
    size = max(0, total - n + 1)
    ok = np.ones(size + n, bool)
    inner = last[(last > first) & (last < total)]
    for k in range(1, n):
        ok[np.maximum(inner - k, 0)] = False
    return ok[:size]


def covered(starts: np.ndarray, length: np.ndarray | int, total: int) -> np.ndarray:
    """Mask of the positions below ``total`` that the spans ``[start, start + length)`` cover."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, np.minimum(starts + length, total), 1)
    return np.cumsum(change[:-1]) > 0


def per_text(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each range."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[last] - sums[first]
