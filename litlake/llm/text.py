"""Vectorised word splitting and hashing of Arrow text columns.

Tasks work on whole texts in slices of bounded size. Words, window hashes and
counts are NumPy arrays over a slice, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
# Word hashes are computed over blocks of about this many bytes, which bounds their working memory.
HASH_BLOCK = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# Bytes of words made of letters and digits: 0-9, a-z and every byte of a non-ASCII character.
LETTERS_DIGITS = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
# Bytes of words parted by white space only.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
# A-Z in lower case, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    x ^= x >> np.uint64(29)
    x = x * _BASE
    return x ^ (x >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(int(_BASE), HASH_BLOCK + 1)
_INVERSE_POW = _powers(pow(int(_BASE), -1, 1 << 64), HASH_BLOCK + 1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(int(np.searchsorted(ends, origin + HASH_BLOCK, side="right")), first + 1)
        size = int(ends[last - 1] - origin)
        if size > HASH_BLOCK:  # one span longer than a block: hash its blocks in turn
            value = np.uint64(0)
            for at in range(0, size, HASH_BLOCK):
                block = data[origin + at:origin + min(at + HASH_BLOCK, size)].astype(np.uint64) + np.uint64(1)
                part = np.sum(block * _POW[:len(block)], dtype=np.uint64)
                value = mix(np.array([value], dtype=np.uint64))[0] ^ part
            out[first] = value
        else:
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum((data[origin:origin + size].astype(np.uint64) + np.uint64(1)) * _POW[:size], out=sums[1:])
            a, b = starts[first:last] - origin, ends[first:last] - origin
            out[first:last] = (sums[b] - sums[a]) * _INVERSE_POW[a]
        first = last
    return mix(out)


@dataclass
class TextSlice:
    """Some texts of a column: their bytes, and where each text starts in them."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> str:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes().decode("utf-8", "replace")


@dataclass
class Words:
    """The words of a slice, in order. Those of text r are ``first[r]:first[r + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of an Arrow column in slices; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1, row + 1)
        yield TextSlice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def split_words(part: TextSlice, word_bytes: np.ndarray, *, lower: bool = True) -> Words:
    """Runs of ``word_bytes`` in each text, with A-Z in lower case first when ``lower``."""
    data = LOWER[part.data] if lower else part.data
    inside = word_bytes[data]
    bounds = part.offsets[1:-1]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    at = bounds[bounds < len(data)]
    begins[at] = inside[at]
    at = bounds[bounds > 0] - 1
    closes[at] = inside[at]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets), hash_spans(data, starts, ends))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, across text boundaries too."""
    count = max(len(hashes) - size + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    for j in range(size):
        out *= _BASE
        out += hashes[j:j + count]
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each window of ``size`` words within a text.

    A text of fewer words, but not none, has one window of all of them.
    """
    rows, counts = words.rows, words.counts
    hashes = window_hashes(words.hashes, size)
    whole = rows[:len(hashes)] == rows[size - 1:] if len(hashes) else np.zeros(0, dtype=bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    extra = np.zeros(len(short), dtype=np.uint64)
    for j in range(size - 1):
        more = counts[short] > j
        extra[more] = extra[more] * _BASE + words.hashes[words.first[short[more]] + j]
    order = np.concatenate([rows[:len(hashes)][whole], short])
    return order, np.concatenate([hashes[whole], mix(extra ^ counts[short].astype(np.uint64))])


def signed(hashes: np.ndarray) -> np.ndarray:
    """Hashes as Spark's bigint."""
    return hashes.view(np.int64)
