"""Word hashes of whole Arrow text columns, without a Python object per word.

A word is a longest run of characters other than the ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return); ``A``-``Z``
count as lower case.  The hash of a word is a polynomial of its bytes, read
from running sums over the column's buffer, so a batch of documents costs a
few vector operations however many words it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE = 1 << 20       # bytes hashed at once
BATCH = 4 << 20       # bytes of text a caller should handle at once

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20240603).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]


class _Powers:
    """``base**i`` and ``base**-i`` modulo 2**64, computed on first use and
    left behind when a task's code is shipped."""

    tables: tuple[np.ndarray, np.ndarray] | None = None

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if self.tables is None or len(self.tables[0]) <= n:
            made = []
            for base in (_BASE, pow(_BASE, -1, 2**64)):
                table = np.full(max(n, PIECE) + 1, base, dtype=np.uint64)
                table[0] = 1
                made.append(np.cumprod(table, dtype=np.uint64))
            self.tables = (made[0], made[1])
        return self.tables

    def __reduce__(self):
        return type(self), ()


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null
    rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = BATCH) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` holding about ``limit`` bytes of text each, at
    least one row."""
    _, offsets = text_buffers(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        yield lo, hi
        lo = hi


@dataclass
class Words:
    """Words of several texts, in order.  ``first[i]:first[i + 1]`` are the
    words of text ``i``; ``prefixes`` has one column per asked length."""

    hashes: np.ndarray
    first: np.ndarray
    prefixes: np.ndarray


def hash_words(column: pa.Array, prefixes: tuple[int, ...] = ()) -> Words:
    """Hash every word of ``column``, and its first ``n`` bytes for every
    ``n`` in ``prefixes`` (the whole word where it is shorter)."""
    data, offsets = text_buffers(column)
    found, starts, heads = [], [], []
    pos = 0
    while pos < len(data):
        end = _cut(data, offsets, pos)
        piece = data[pos:end]
        word = ~_SPACE[piece]
        opens = word.copy()
        opens[1:] &= ~word[:-1]
        rows = offsets[np.searchsorted(offsets, pos):np.searchsorted(offsets, end)] - pos
        opens[rows] = word[rows]
        closes = word.copy()
        closes[:-1] &= ~word[1:] | opens[1:]
        start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        powers, inverse = _POWERS.upto(len(piece))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[piece] * powers[:len(piece)], out=sums[1:])
        back, before = inverse[start], sums[start]
        found.append(mix((sums[stop] - before) * back))
        if prefixes:
            heads.append(np.stack([mix((sums[np.minimum(start + n, stop)] - before) * back)
                                   for n in prefixes], axis=1))
        starts.append(start + pos)
        pos = end
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(np.concatenate(found) if found else np.zeros(0, np.uint64),
                 np.searchsorted(starts, offsets),
                 np.concatenate(heads) if heads else np.zeros((len(starts), len(prefixes)),
                                                              np.uint64))


def _cut(data: np.ndarray, offsets: np.ndarray, pos: int) -> int:
    """The end of the piece that begins at ``pos``: never inside a word."""
    size = PIECE
    while pos + size < len(data):
        end = pos + size
        row = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
        if row > pos:
            return row
        spaces = np.flatnonzero(_SPACE[data[pos:end]])
        if len(spaces):
            return pos + int(spaces[-1]) + 1
        size *= 2
    return len(data)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of the ``n``-word shingles of one text, sorted.  A text
    of fewer words is one shingle; one without words has none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    width = min(n, len(words))
    last = len(words) - width + 1
    total = np.full(last, width, dtype=np.uint64)
    for i in range(width):
        total = mix(total + words[i:i + last])
    return np.unique(total)
