"""Vectorised reading of text columns inside tasks: bytes, words and rolling hashes.

A slice of an Arrow column becomes one byte array with document offsets, so a task spends no
Python call per word. Words are runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; these are single bytes in UTF-8, so splitting bytes is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text read at once; the arrays made from them take many times as much memory.
SLICE_BYTES = 1 << 20
#: Bytes of text whose results are packed together; more make fewer and larger rows.
PACKED_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(made)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x + np.uint64(salt * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _running(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values; empty if there are fewer."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = _running(values)
    return mix((sums[width:] - sums[:-width]) * powers(n)[1])


class Texts:
    """Whole documents of one slice: ``data`` holds their bytes, ``offsets`` their bounds."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets - offsets[0]

    def words(self) -> None:
        """Find the words: byte bounds ``start`` and ``end``, and ``bounds``, each document's first word."""
        inside = ~_SPACE[self.data]
        first = np.zeros(len(self.data) + 1, bool)
        first[self.offsets] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | first[1:-1]
        ends[:-1] &= ~inside[1:] | first[1:-1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.start, self.offsets)

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; call ``words`` first."""
        sums = _running(_CODES[self.data])
        return mix((sums[self.end] - sums[self.start]) * powers(len(self.data) + 1)[1][self.start])

    def byte_codes(self) -> np.ndarray:
        """A 64-bit value for each byte, to hash runs of bytes with ``rolling``."""
        return _CODES[self.data]


def within(bounds: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which runs of ``width`` items, out of ``total``, lie inside one document."""
    ok = np.ones(max(0, total - width + 1), bool)
    if width > 1 and len(ok):
        change = np.zeros(total + 2, np.int32)
        inner = np.unique(bounds[1:-1])
        np.add.at(change, np.maximum(inner - width + 1, 0), 1)
        np.add.at(change, inner, -1)
        ok = np.cumsum(change[:len(ok)]) == 0
    return ok


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``limit`` bytes of text, or one longer document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
        part = (np.cumsum(lengths) - lengths) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal ``keys``, from batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(k)) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
