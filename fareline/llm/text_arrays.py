"""Words of many texts at once, as NumPy arrays over an Arrow string column.

A word is a maximal run of bytes other than the six ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return).  Words, lines and windows of words get 64-bit
polynomial hashes, computed from running sums, so that no Python loop touches single words.
Equal sequences have equal hashes on every machine; different ones collide with a chance
of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 64, 256, dtype=np.uint64, endpoint=False)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power(base: np.uint64, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64, kept for the next call."""
    if len(_powers[base]) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hasher(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function (starts, ends) that hashes codes[start:end] for each pair, wherever the span lies."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    inverse = _power(_BASE_INVERSE, len(codes) + 1)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each pair; independent of where the span lies."""
    return span_hasher(codes)(starts, ends)


@dataclass
class Texts:
    """A few consecutive texts: their bytes and where each begins (one more entry than texts)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def codes(self, fold_case: bool) -> np.ndarray:
        """A random 64-bit code for every byte; with fold_case A-Z get those of a-z."""
        return (_FOLDED_CODES if fold_case else _BYTE_CODES)[self.data]

    def word_bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, first): byte bounds of all words, and each text's first word number."""
        inside = ~BLANK[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        starts[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        begin = np.flatnonzero(starts)
        return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, self.offsets)

    def chunk_bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, first): like word_bounds, but each word with the blanks before it.

        Blanks at the end of a text, or an empty text, are a chunk too, so that chunks cover all bytes.
        """
        _, ends, first = self.word_bounds()
        last = np.full(len(self), -1, np.int64)
        filled = first[1:] > first[:-1]
        last[filled] = ends[first[1:][filled] - 1]
        open_end = last != self.offsets[1:]
        ends = np.insert(ends, first[1:][open_end], self.offsets[1:][open_end])
        return np.r_[0, ends[:-1]][:len(ends)], ends, first + np.r_[0, np.cumsum(open_end)]

    def words(self, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, first): the hash of every word, and each text's first word number."""
        begin, end, first = self.word_bounds()
        return span_hashes(self.codes(fold_case), begin, end), first


def window_hashes(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, hashes) of all runs of `length` consecutive words that lie within one text."""
    usable = np.repeat(np.maximum(first[1:] - length + 1, first[:-1]), np.diff(first))
    starts = np.flatnonzero(np.arange(len(words)) < usable)
    return starts, span_hashes(words, starts, starts + length)


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about slice_bytes; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, positions, data = column.buffers()
    offsets = np.frombuffer(positions, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def lowest_in_window(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For each start, the place of the smallest of the `width` values from there on (the first, in a tie)."""
    best, lowest = starts.copy(), values[starts]
    for step in range(1, width):
        other = values[starts + step]
        lower = other < lowest
        best[lower] = starts[lower] + step
        np.minimum(lowest, other, out=lowest)
    return best
