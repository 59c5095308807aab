"""Words of whole Arrow text columns as numpy arrays, without a Python loop over rows or words.

Texts of a batch lie in one byte buffer. Words are found with byte masks and hashed as polynomials of
their bytes by differences of prefix sums, so the cost is a few array passes over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# An odd base has an inverse modulo 2**64, which moves each word's polynomial to exponent zero.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

# Bytes of text whose arrays are held in memory at once.
SLICE_BYTES = 1 << 21


def separator_table(separators: bytes) -> np.ndarray:
    """For each byte value, whether it separates words."""
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


WHITE_SPACE = separator_table(b" \t\n\x0b\x0c\r")

# Lower-cases the letters A-Z and leaves every other byte.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Words:
    """Words of some texts in order: 64-bit hashes, byte ranges, and where each text's words begin."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than texts


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the base and of its inverse, grown as longer buffers come."""

    def __init__(self) -> None:
        self.up = self.down = _powers(1, 0)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return self.up[:n], self.down[:n]


_TABLE = _PowerTable()


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``limit`` bytes; a longer text is a range of its own."""
    offsets = text_buffer(column)[1]
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1)
        yield begin, end
        begin = end


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without NULLs, and the offset of each text (and of the end)."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), at


def words_of(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words of a text column without NULLs: maximal runs of bytes that are not separators, A-Z lower-cased."""
    buffer, offsets = text_buffer(column)
    start = offsets[0]
    raw = buffer[start:offsets[-1]]
    offsets = offsets - start
    inside = ~separators[raw]
    # Texts follow each other without a gap, so a text's first byte can begin a word after a word.
    begins_word = inside.copy()
    begins_word[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(raw)]
    begins_word[edges] = inside[edges]
    ends_word = inside.copy()
    ends_word[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    ends_word[before] = inside[before]
    begins, ends = np.flatnonzero(begins_word), np.flatnonzero(ends_word) + 1
    up, down = _TABLE.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    hashes = mixed((sums[ends] - sums[begins]) * down[begins])
    return Words(hashes, begins, ends, np.searchsorted(begins, offsets))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted different hashes of all runs of ``size`` words of one text; of the whole text if it is shorter."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = mixed(out + hashes[k:len(hashes) - size + 1 + k] + np.uint64(size))
    return np.unique(out)
