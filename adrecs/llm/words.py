"""Words of whole text columns as arrays of 64-bit hashes, without a Python object per word.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  A word's hash depends only on its bytes, so it is
the same in every task and on every machine.  Two different words share a
hash about once in 2**64 pairs; callers treat the hash as the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[0x0A] = True

#: Bytes hashed at a time; bounds the working arrays, not the length of a text.
PIECE = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_FOLDED_VALUES = _BYTE_VALUES[_FOLDED]
_UP, _DOWN = _powers(_MULTIPLIER, PIECE + 1), _powers(_INVERSE, PIECE + 1)


@dataclass
class Segments:
    """Segments of a text column: hash, first byte and byte after the last, and each row's first segment."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def row(self, i: int) -> np.ndarray:
        """The hashes of row ``i``, in text order."""
        return self.hashes[self.bounds[i] : self.bounds[i + 1]]

    def rows(self) -> np.ndarray:
        """The row of each segment."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offset in them; a null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def split(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE, fold: bool = False) -> Segments:
    """Cut each row at the ``breaks`` bytes and hash what lies between; ``fold`` treats A-Z as a-z."""
    values = _FOLDED_VALUES if fold else _BYTE_VALUES
    row_starts = np.zeros(len(data) + 1, bool)
    row_starts[offsets] = True
    found, at = [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        if end < len(data):
            cuts = np.flatnonzero(breaks[data[at:end]])
            while not len(cuts) and end < len(data):  # one segment longer than a piece
                cuts = np.flatnonzero(breaks[data[end : end + PIECE]]) + end - at
                end = min(end + PIECE, len(data))
            end = at + int(cuts[-1]) + 1 if len(cuts) else len(data)
        piece = data[at:end]
        inside = ~breaks[piece]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | row_starts[at + 1 : end]
        last[:-1] &= ~inside[1:] | row_starts[at + 1 : end]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        n = len(piece)
        up, down = (_UP, _DOWN) if n <= PIECE else (_powers(_MULTIPLIER, n + 1), _powers(_INVERSE, n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[piece] * up[:n], out=sums[1:])
        found.append((mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)), s + at, e + at))
        at = end
    if not found:
        none = np.zeros(0, np.int64)
        return Segments(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    hashes, starts, ends = map(np.concatenate, zip(*found, strict=True))
    return Segments(hashes, starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts have about ``limit`` bytes; a longer text stays whole."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield batch.slice(start)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words, in order; none if there are fewer words."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * _UP[k + 1]
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Distinct ``size``-word shingles, sorted; fewer words form one shingle, no words none."""
    if 0 < len(hashes) < size:
        return mix(np.array([(hashes * _UP[1 : len(hashes) + 1]).sum() + np.uint64(len(hashes))], np.uint64))
    return np.unique(windows(hashes, size))
