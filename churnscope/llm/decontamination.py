"""Removal of benchmark passages from training documents.

Every run of ``window`` consecutive words of a benchmark item is a test
n-gram; an item with fewer words is one n-gram as a whole. The hashed
n-grams are broadcast, each task slides over the words of its documents and
looks every window up, and a hash that matches is verified on the words
themselves. The set is broadcast in blocks of at most ``block_ngrams``
n-grams, with one pass over the documents per block, so its size is bounded
however large the benchmark is.

Defined results: a null text has no words; such documents are never hit and
such items match nothing. Repeated items count separately by their ids, null
ids not at all; repeated documents each get the same result. Without items
no document is hit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored
from churnscope.llm.words import WordSlice, windows, word_slices

WINDOW = 10
BLOCK_NGRAMS = 500_000

_FILTER_BITS = 22
_FILTER_SHIFT = np.uint64(64 - _FILTER_BITS)
_PASSAGES = "struct<n_words: long, hit_words: array<int>, items: array<string>>"


def _item_ngrams(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in word_slices(batch.column(1)):
                counts, text = piece.counts(), piece.text_of_word()
                items, lengths, values, phrases = [], [], [], []
                for length in sorted({int(min(c, window)) for c in counts if c}):
                    first, value = windows(piece, length)
                    wanted = np.minimum(counts[text[first]], window) == length
                    items.append(piece.first_row + text[first[wanted]])
                    lengths.append(np.full(int(wanted.sum()), length, np.int32))
                    values.append(value[wanted].view(np.int64))
                    phrases += [piece.phrase(i, length) for i in first[wanted]]
                if items:
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(np.concatenate(items))),
                            pa.array(np.concatenate(lengths)),
                            pa.array(np.concatenate(values)),
                            pa.array(phrases, pa.binary()),
                        ],
                        ["item_id", "length", "hash", "phrase"],
                    )

    return run


class NgramSet:
    """One block of test n-grams: sorted hashes per length, with the words and items behind each."""

    def __init__(self, rows: list) -> None:
        behind: dict[int, dict[int, dict[bytes, set[str]]]] = {}
        for r in rows:
            phrases = behind.setdefault(r["length"], {}).setdefault(r["hash"] & (2**64 - 1), {})
            phrases.setdefault(bytes(r["phrase"]), set()).update([r["item_id"]] if r["item_id"] is not None else [])
        self.lengths = []
        for length, phrases in sorted(behind.items()):
            values = np.array(sorted(phrases), np.uint64)
            # One bit per hash rules out nearly every window before the search.
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[values >> _FILTER_SHIFT] = True
            self.lengths.append((length, values, seen, phrases))

    def hits(self, piece: WordSlice) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of every window that is a test n-gram."""
        for length, values, seen, phrases in self.lengths:
            first, value = windows(piece, length)
            maybe = np.flatnonzero(seen[value >> _FILTER_SHIFT])
            at = np.minimum(np.searchsorted(values, value[maybe]), len(values) - 1)
            for k in maybe[values[at] == value[maybe]]:
                items = phrases[int(value[k])].get(piece.phrase(first[k], length))
                if items is not None:
                    yield int(first[k]), length, items


def _scan(ngrams: Broadcast) -> Callable[[pa.Array], pa.Array]:
    def run(texts: pa.Array) -> pa.Array:
        n_words, words, items = [], [], []
        for piece in word_slices(texts):
            covered = np.zeros(len(piece.starts), bool)
            found: list[set[str]] = [set() for _ in range(piece.rows)]
            for first, length, names in ngrams.value.hits(piece):
                covered[first : first + length] = True
                found[np.searchsorted(piece.text_first, first, side="right") - 1] |= names
            hit = np.flatnonzero(covered)
            cut = np.searchsorted(hit, piece.text_first)
            place = hit - piece.text_first[np.searchsorted(piece.text_first, hit, side="right") - 1]
            n_words += piece.counts().tolist()
            words += [place[a:b].astype(np.int32) for a, b in zip(cut[:-1], cut[1:], strict=True)]
            items += [sorted(names) for names in found]
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(words, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "hit_words", "items"],
        )

    return run


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_ngrams: int = BLOCK_NGRAMS, column: str = "passages"
) -> DataFrame:
    """Add a struct of what ``text`` shares with the items of ``benchmark`` (``item_id``, ``text``).

    Its fields are ``n_words``, ``hit_words`` (the places of hit words, from
    0) and ``items`` (ids as text). A column of the same name is replaced.
    """
    spark = docs.sparkSession
    ngrams = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        _item_ngrams(window), "item_id string, length int, hash long, phrase binary"
    ).distinct()
    total = ngrams.count()
    blocks = max(1, -(-total // block_ngrams))
    if blocks > 1:
        ngrams = stored(ngrams, "benchmark-ngrams")
    for block in range(blocks):
        # At most about block_ngrams rows, whatever the size of the benchmark.
        part = ngrams.where(F.pmod(F.xxhash64("hash", "item_id"), F.lit(blocks)) == block).collect()
        new = F.arrow_udf(_scan(spark.sparkContext.broadcast(NgramSet(part))), _PASSAGES)("text")
        if block == 0:
            docs = docs.withColumn(column, new)
            continue
        # The next block needs a pass of its own, so that only one set is held at a time.
        docs = stored(docs, "passages").withColumn("_more", new).withColumn(
            column,
            F.struct(
                F.col(f"{column}.n_words"),
                F.array_sort(F.array_union(f"{column}.hit_words", "_more.hit_words")).alias("hit_words"),
                F.array_sort(F.array_union(f"{column}.items", "_more.items")).alias("items"),
            ),
        ).drop("_more")
    return docs


def _cut_words(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
    out = []
    for piece in word_slices(texts):
        for i in range(piece.rows):
            text = piece.raw[piece.text_offsets[i] : piece.text_offsets[i + 1]].tobytes()
            places = np.array(hit_words[piece.first_row + i].as_py() or [], int)
            begin, kept = 0, []
            for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1) if len(places) else ():
                first, last = piece.text_first[i] + run[0], piece.text_first[i] + run[-1]
                kept.append(text[begin : piece.starts[first] - piece.text_offsets[i]])
                begin = piece.ends[last] - piece.text_offsets[i]
            out.append(b"".join([*kept, text[begin:]]).decode())
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = WINDOW) -> DataFrame:
    """Documents without benchmark passages, with the columns of ``docs``.

    ``remove="documents"`` drops every document with a hit; ``"spans"`` keeps
    it and cuts each run of hit words out of its text. Other texts, nulls
    included, stay as they are.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    found = find_passages(docs, benchmark, window, column="_passages")
    hit = F.size("_passages.hit_words") > 0
    if remove == "documents":
        return found.where(~hit).select(*docs.columns)
    cut = F.arrow_udf(_cut_words, "string")("text", "_passages.hit_words")
    return found.withColumn("text", F.when(hit, cut).otherwise(F.col("text"))).select(*docs.columns)
