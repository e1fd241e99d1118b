"""Words of whole text columns as NumPy arrays, without a Python object per word.

A column becomes one byte buffer in which every text ends with a line feed.
Words are maximal runs of the bytes that a 256-entry class allows.  Each word
gets a 64-bit hash of its bytes, a difference of prefix sums, so a run over a
buffer costs a few array passes however many words it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; a longer segment is hashed alone.
PIECE = 1 << 19
#: Text bytes that an Arrow function works on at once, unless one text is longer.
SLICE = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def byte_class(allowed: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(allowed)] = True
    return table


NOT_SPACE = ~byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")
NOT_LINE_FEED = ~byte_class(b"\n")
#: Digits, ASCII letters and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, PIECE + 1), factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


class Texts(NamedTuple):
    """``data`` holds text ``i`` from ``starts[i]`` to its line feed at ``ends[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def count(self, table: np.ndarray) -> np.ndarray:
        """Bytes of each text that ``table`` marks (the closing line feed counts if marked)."""
        return np.add.reduceat(table[self.data], self.starts, dtype=np.int64)


class Words(NamedTuple):
    text: np.ndarray  # row of the text
    start: np.ndarray  # byte positions in Texts.data, end exclusive
    end: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, most: int = SLICE) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` text bytes each; a longer text stands alone."""
    sizes = np.asarray(pc.binary_length(column).fill_null(0)).astype(np.int64)
    total, low = np.cumsum(sizes), 0
    while low < len(sizes):
        done = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, done + most, "right")))
        yield low, high
        low = high


def texts(column: pa.Array) -> Texts:
    """A string column as one buffer; a null text is an empty one."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    data = np.insert(data, offsets[1:], 10)
    ends = offsets[1:] + np.arange(len(column))
    return Texts(data, np.concatenate(([0], ends[:-1] + 1)).astype(np.int64), ends)


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes of each segment; segments are in order and do not overlap."""
    out, low = np.zeros(len(start), np.uint64), 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(end, start[low] + PIECE, "right")))
        first, last = start[low:high] - start[low], end[low:high] - start[low]
        piece = data[start[low] : end[high - 1]]
        if lower:
            piece = LOWER[piece]
        power, inverse = _power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUE[piece] * power[: len(piece)], out=sums[1:])
        out[low:high] = mixed((sums[last] - sums[first]) * inverse[first])
        low = high
    return out


def words(source: Texts, allowed: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """All words of all texts, in order.  ``allowed`` must exclude the line feed."""
    marks = np.zeros(len(source.data) + 1, np.int8)
    marks[1:] = allowed[source.data]
    turns = np.diff(marks)
    start, end = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    return Words(np.searchsorted(source.ends, start), start, end, hashes(source.data, start, end, lower))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``size`` words within one text."""
    n = len(found.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(size):
        key = key * np.uint64(_BASE) + found.hash[i : i + n]
    first = np.flatnonzero(found.text[:n] == found.text[size - 1 :])
    return first, mixed(key[first])


def per_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts, to compare within each text only."""
    return mixed(hashes + text.astype(np.uint64) * np.uint64(_BASE))
