"""Vectorised word splitting over Arrow text columns.

A word is a run of ASCII digits, ASCII letters (A-Z counted as a-z) and
characters outside ASCII. Words are found and hashed with array operations
on the UTF-8 bytes themselves, so no Python string is made per word. Texts
are handled in slices of about ``SLICE_BYTES``; a longer text forms a slice
of its own. Beside the text itself that takes a few bytes per character and
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = np.uint64(0xD1342543DE82EF95)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True
_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 1 << 63, 256).astype(np.uint64)


@dataclass
class WordSlice:
    """Words of consecutive texts.

    ``first_row`` is the index of the slice's first text in its column.
    ``starts`` and ``ends`` are byte positions in ``buffer`` (lower-cased);
    words ``text_first[i]`` to ``text_first[i + 1]`` belong to text ``i``.
    """

    first_row: int
    raw: np.ndarray
    buffer: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_first: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.text_offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.text_first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts())

    def phrase(self, first: int, length: int) -> bytes:
        """Words ``first`` to ``first + length`` joined by single spaces."""
        return b" ".join(
            self.buffer[self.starts[i] : self.ends[i]].tobytes() for i in range(first, first + length)
        )


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``size`` bytes, each of one row at least."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


@lru_cache(maxsize=1)
def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for one slice of bytes."""
    up, down = np.full(SLICE_BYTES + 1, _BASE, np.uint64), np.full(SLICE_BYTES + 1, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used alone."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def _long_span(data: np.ndarray) -> int:
    """Hash sum of a span longer than a slice, piece by piece."""
    up, _ = _power_tables()
    total = 0
    for first in range(0, len(data), SLICE_BYTES):
        piece = data[first : first + SLICE_BYTES]
        total += int((_BYTE_VALUE[piece] * up[: len(piece)]).sum()) * pow(_BASE, first, 1 << 64)
    return (total + len(data)) % (1 << 64)


def span_hashes(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans in order, equal for equal bytes wherever they stand.

    The sums behind them are made for ``SLICE_BYTES`` at a time, so a long
    text needs no more working memory than a short one.
    """
    up, down = _power_tables()
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = int(starts[first])
        last = int(np.searchsorted(ends, begin + SLICE_BYTES, side="right"))
        if last <= first:
            out[first] = _long_span(buffer[begin : ends[first]])
            first += 1
            continue
        size = int(ends[last - 1]) - begin
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[buffer[begin : begin + size]] * up[:size], out=total[1:])
        s, e = starts[first:last] - begin, ends[first:last] - begin
        out[first:last] = (total[e] - total[s]) * down[s] + (e - s).astype(np.uint64)
        first = last
    return mix(out)


def split_runs(keep: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in ``keep``; a run ends with its text."""
    before = np.empty(len(keep), bool)
    after = np.empty(len(keep), bool)
    if len(keep):
        before[0] = after[-1] = False
        before[1:], after[:-1] = keep[:-1], keep[1:]
        edges = offsets[offsets < len(keep)]
        before[edges] = False
        after[edges[edges > 0] - 1] = False
    return np.flatnonzero(keep & ~before), np.flatnonzero(keep & ~after) + 1


def word_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[WordSlice]:
    """Words of every text of a column, slice by slice, in row order."""
    data, offsets = text_bytes(column)
    for first, last in row_slices(offsets, size):
        at = offsets[first : last + 1] - offsets[first]
        raw = data[offsets[first] : offsets[last]]
        buffer = _LOWER[raw]
        starts, ends = split_runs(_IS_WORD[buffer], at)
        yield WordSlice(
            first, raw, buffer, at, starts, ends, np.searchsorted(starts, at), span_hashes(buffer, starts, ends)
        )


def windows(words: WordSlice, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``length`` words inside one text."""
    count = len(words.hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = words.hashes[:count].copy()
    for step in range(1, length):
        value *= _SHINGLE_BASE
        value += words.hashes[step : step + count]
    inside = np.zeros(count + length, np.int8)
    ends = words.text_first[1:]
    cut = np.maximum(np.maximum(ends - length + 1, words.text_first[:-1]), 0)
    # +1 where a text's last windows would run over its end, -1 where the next text begins.
    np.add.at(inside, np.minimum(cut, count), 1)
    np.add.at(inside, np.minimum(ends, count), -1)
    first = np.flatnonzero(np.cumsum(inside[:count]) == 0)
    return first, mix(value[first])


def phrase_hash(words: list[bytes]) -> int:
    """Hash of a phrase, equal to the window hash of the same words."""
    column = pa.array([b" ".join(words).decode()])
    for piece in word_slices(column):
        _, value = windows(piece, len(words))
        return int(value[0])
    raise ValueError("a phrase needs at least one word")
