"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that is at least ``max(SHORTEST, 3 q)`` words long and can't be made
longer on either side. Such a run of length ``l + q`` is a maximal pair: two
equal stretches of ``l`` words, ``q`` apart, with different words before and
after them. Pairs are read off the tree of LCP intervals, where an interval
of depth ``l`` holds the places that begin with the same ``l`` words. As
intervals merge from the deepest up, a pair is two places from different
children whose left words differ; it is a run exactly if its distance is at
most ``l / 2`` and ``l + q`` is long enough. Between two such places no third
one of their interval can stand, so only neighbours in text order are looked
at, and every merge costs no more than its smaller side.

Words are runs of characters other than ASCII white space, compared as they
are. A text takes about 100 bytes of memory per word while its places are
sorted.

Defined results: a null text counts as empty; a text without words has no
runs. Equal rows each get the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.llm.words import mix, row_slices, span_hashes, split_runs, text_bytes

SHORTEST = 24
# With l + q >= SHORTEST and q <= l / 2, equal stretches have this many words at least.
DEPTH = -(-2 * SHORTEST // 3)

_RADIX = 0xA0761D6478BD642F
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

RUN_TYPE = "struct<start:long,length:long,period:long>"


class _Stretches:
    """Hashes of any stretch of a word sequence."""

    def __init__(self, words: np.ndarray) -> None:
        up, self.down = (np.full(len(words) + 1, r, np.uint64) for r in (_RADIX, _RADIX_INVERSE))
        up[0] = self.down[0] = 1
        np.multiply.accumulate(up, out=up)
        np.multiply.accumulate(self.down, out=self.down)
        self.total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * up[:-1], out=self.total[1:])

    def __call__(self, first: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self.total[first + length] - self.total[first]) * self.down[first]


def _repeating_texts(words: np.ndarray, text_first: np.ndarray, stretches: _Stretches) -> np.ndarray:
    """Texts in which some stretch of ``DEPTH`` words occurs twice."""
    text = np.repeat(np.arange(len(text_first) - 1), np.diff(text_first))
    place = np.flatnonzero(np.arange(len(words)) + DEPTH <= text_first[1:][text])
    if not len(place):
        return place
    key = mix(stretches(place, DEPTH) + text[place].astype(np.uint64) * np.uint64(0xE7037ED1A0B428DB))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    return np.unique(text[place[order[1:][same]]])


def _sorted_places(words: np.ndarray) -> np.ndarray:
    """Suffix array of one text by prefix doubling."""
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    step = 1
    while True:
        key = rank << 32
        key[: n - step] |= rank[step:]
        order = np.argsort(key, kind="stable")
        new = np.ones(n, np.int64)
        new[1:] = key[order][1:] != key[order][:-1]
        rank[order] = np.cumsum(new)
        step *= 2
        if rank[order[-1]] == n or step >= n:
            return order


def _common_words(order: np.ndarray, stretches: _Stretches, first: int, n: int) -> np.ndarray:
    """Number of words that neighbours of the suffix array have in common."""
    a, b = order[:-1], order[1:]
    most = n - np.maximum(a, b)
    found = np.zeros(n - 1, np.int64)
    step = 1 << max(n.bit_length() - 1, 0)
    while step:
        longer = np.flatnonzero(found + step <= most)
        x, y = a[longer] + found[longer] + first, b[longer] + found[longer] + first
        same = stretches(x, step) == stretches(y, step)
        found[longer[same]] += step
        step >>= 1
    return found


def _interval_runs(places: list[int], common: list[int], left: list[int]) -> dict[tuple[int, int], int]:
    """Runs among places that share ``DEPTH`` words: start and length, with the smallest period.

    ``common[i]`` belongs to places ``i`` and ``i + 1``; ``left[p]`` is the word
    before place ``p``. Intervals are found bottom-up with a stack. Their
    merges are then undone from the root down: taking the smaller side out of
    a linked list in text order shows each place its neighbours at the merge.
    """
    count = len(places)
    # Merge i joins the intervals on both sides of border i; below[i] are the merges of its two sides.
    below = [[-1, -1] for _ in common]
    stack: list[int] = []
    for border, depth in enumerate(common):
        last = -1
        while stack and common[stack[-1]] > depth:
            last = stack.pop()
        below[border][0] = last
        if stack:
            below[stack[-1]][1] = border
        stack.append(border)

    runs: dict[tuple[int, int], int] = {}
    before, after, side = {}, {}, {}

    def link(first: int, last: int) -> None:
        ordered = sorted(places[first:last])
        for place, following in zip([-1, *ordered], [*ordered, -1], strict=True):
            after[place], before[following] = following, place

    link(0, count)
    todo = [(stack[0], 0, count)] if stack else []
    while todo:
        border, first, last = todo.pop()
        middle, depth = border + 1, common[border]
        small = (first, middle) if middle - first <= last - middle else (middle, last)
        taken = places[small[0] : small[1]]
        for place in taken:
            side[place] = border
        for place in taken:
            previous, following = before[place], after[place]
            for x, y in ((previous, place), (place, following)):
                if x >= 0 and y >= 0 and 2 * (y - x) <= depth and depth + y - x >= SHORTEST and left[x] != left[y]:
                    if side.get(x) != border or side.get(y) != border:
                        run = x, depth + y - x
                        runs[run] = min(runs.get(run, y - x), y - x)
        for place in taken:
            previous, following = before[place], after[place]
            if previous >= 0:
                after[previous] = following
            if following >= 0:
                before[following] = previous
        for merge, part in zip(below[border], ((first, middle), (middle, last)), strict=True):
            if merge >= 0:
                if part == small:
                    link(*part)
                todo.append((merge, *part))
    return runs


def runs_of_words(words: np.ndarray, stretches: _Stretches | None = None, first: int = 0) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of one text, given its word hashes.

    ``stretches`` may cover more words, of which the text begins at ``first``.
    """
    n = len(words)
    if n < SHORTEST:
        return []
    order = _sorted_places(words)
    common = _common_words(order, stretches or _Stretches(words), first, n)
    # The word before the text differs from every word.
    left = [-1, *np.unique(words, return_inverse=True)[1].tolist()]
    deep = np.concatenate([[False], common >= DEPTH, [False]])
    begins, ends = np.flatnonzero(~deep[:-1] & deep[1:]), np.flatnonzero(deep[:-1] & ~deep[1:])
    runs: dict[tuple[int, int], int] = {}
    for a, b in zip(begins, ends, strict=True):
        for run, period in _interval_runs(order[a : b + 1].tolist(), common[a:b].tolist(), left).items():
            runs[run] = min(runs.get(run, period), period)
    return sorted((start, length, period) for (start, length), period in runs.items())


def _slice_result(raw: np.ndarray, at: np.ndarray) -> tuple[list[list[tuple[int, int, int]]], np.ndarray, np.ndarray]:
    """Runs per text, the bytes of the kept words and each text's number of them."""
    starts, ends = split_runs(~_IS_SPACE[raw], at)
    hashes, text_first = span_hashes(raw, starts, ends), np.searchsorted(starts, at)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in at[1:]]
    keep = np.ones(len(starts), bool)
    stretches = _Stretches(hashes)
    for text in _repeating_texts(hashes, text_first, stretches):
        first, last = text_first[text], text_first[text + 1]
        runs[text] = runs_of_words(hashes[first:last], stretches, int(first))
        for start, length, period in runs[text]:
            keep[first + start + period : first + start + length] = False
    kept = np.flatnonzero(keep)
    text_kept = np.searchsorted(kept, text_first)
    # A kept word takes the space after it along, but for the last one of a text.
    stops = ends[kept] + 1
    full = np.flatnonzero(np.diff(text_kept))
    stops[text_kept[full + 1] - 1] -= 1
    edges = np.zeros(len(raw) + 2, np.int8)
    edges[starts[kept]] += 1
    edges[stops] -= 1
    chosen = np.cumsum(edges[: len(raw)], dtype=np.int8).astype(bool)
    data = np.where(_IS_SPACE[raw[chosen]], np.uint8(32), raw[chosen])
    size = np.zeros(len(at) - 1, np.int64)
    total = np.concatenate([[0], np.cumsum(stops - starts[kept])])
    size[:] = total[text_kept[1:]] - total[text_kept[:-1]]
    return runs, data, size


def collapse_runs(text: str | Column) -> Column:
    """Struct of ``runs`` (by start, then period) and ``text`` without their repetitions.

    Of each run only the first period stays. The remaining words are joined by
    single spaces.
    """

    def run(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        runs, parts, sizes = [], [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)]
        for first, last in row_slices(offsets):
            found, kept, size = _slice_result(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            runs += found
            parts.append(kept)
            sizes.append(size)
        ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)
        large = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(np.concatenate(parts)))
        flat = np.array([r for rows in runs for r in rows], np.int64).reshape(-1, 3)
        cut = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
        struct = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(cut, struct), large.cast(pa.string())], ["runs", "text"])

    return F.arrow_udf(run, f"struct<runs:array<{RUN_TYPE}>,text:string>")(text)
