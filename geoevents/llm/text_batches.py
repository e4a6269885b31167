"""Words, lines and shingles of whole Arrow columns, computed with numpy.

A column of texts is handled as one run of UTF-8 bytes with the offsets at
which texts begin, so that the work per byte is a few array operations.  A
word is a run of bytes other than space and the control characters tab to
carriage return.  Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
MAX_ROWS = 4096

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# All ASCII characters but letters and digits.
PUNCTUATION = np.array([n < 128 and not chr(n).isalnum() for n in range(256)])

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value per byte; with fold_case, A-Z have those of a-z."""
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * ODD)
    if fold_case:
        values[65:91] = values[97:123]
    return values


EXACT_CASE, FOLDED_CASE = byte_values(False), byte_values(True)

BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; at least count of them."""
    known = _powers.get(base, np.ones(1, np.uint64))
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    if len(known) <= 4 * CHUNK_BYTES:
        _powers[base] = known
    return known


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a sequence of 64-bit values; equal spans have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values))[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), len(values) + 1)[starts]
               + (ends - starts).astype(np.uint64) * ODD)


@dataclass
class Texts:
    """Some rows of a column: their bytes end to end, and where each text begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes that aren't separators, cut at the ends of texts: row, start and end of each."""
        inside = ~separator[self.data]
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        begin[self.offsets[:-1][full]] = inside[self.offsets[:-1][full]]
        end[self.offsets[1:][full] - 1] = inside[self.offsets[1:][full] - 1]
        starts = np.flatnonzero(begin)
        return self.row_of(starts), starts, np.flatnonzero(end) + 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row (counted from 0 in this piece) that holds each of the ascending byte positions."""
        return np.repeat(np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets)))

    def words(self, fold_case: bool = True, separator: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
        """The row and the hash of every word, in order."""
        row, starts, ends = self.spans(separator)
        return row, span_hashes((FOLDED_CASE if fold_case else EXACT_CASE)[self.data], starts, ends)


def pieces(column: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = MAX_ROWS) -> Iterator[Texts]:
    """The column in pieces of whole texts, each of about max_bytes (or one longer text) and max_rows at most."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        last = min(max(last, row + 1), row + max_rows, len(column))
        yield Texts(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


def shingles(row: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of size words within one text: its row, hash and first word's index."""
    if len(words) < size:
        return row[:0], words[:0], np.zeros(0, np.int64)
    count = len(words) - size + 1
    first = np.flatnonzero(row[:count] == row[size - 1:])
    total = np.zeros(len(first), np.uint64)
    for k, factor in enumerate(powers(BASE, size)[:size]):
        total += words[first + k] * factor
    return row[first], mix(total), first
