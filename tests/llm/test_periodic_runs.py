"""Periodic runs against a search through every period."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from churnscope.llm.periodic_runs import collapse_runs
from churnscope.llm.words import SLICE_BYTES, span_hashes
from tests.llm.samples import ODD, frame, prose


def _every_run(words):
    """Stretches of every period, longest first found; the smallest period of a stretch comes first."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - i + q >= max(24, 3 * q):
                found.setdefault((i, end - i + q), q)
            i = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def _collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _found(docs):
    rows = docs.select("doc_id", collapse_runs("text").alias("c")).select("doc_id", "c.*").collect()
    return {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["text"]) for r in rows}


def test_runs_match_a_search_through_every_period(spark):
    rng, texts = random.Random(3), {}
    for i in range(800):
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 5, 50]))}" for _ in range(rng.randrange(200))]
        for _ in range(rng.randrange(4)):
            if len(words) > 30:
                at, period = rng.randrange(len(words) - 5), rng.randrange(1, 12)
                for k in range(at + period, min(len(words), at + period * rng.randrange(2, 12))):
                    words[k] = words[k - period]
        texts[i] = "".join(w + rng.choice([" ", " ", "\n", " \t"]) for w in words)
    split = {i: [w for w in re.split("[ \t-\r]+", t) if w] for i, t in texts.items()}
    runs = {i: _every_run(w) for i, w in split.items()}
    assert sum(map(len, runs.values())) > 300
    got = _found(frame(spark, [(i, t, "s") for i, t in texts.items()]))
    assert got == {i: (runs[i], _collapsed(split[i], runs[i])) for i in texts}


def test_odd_and_very_long_texts(spark):
    got = _found(frame(spark, [r for r in ODD if r[0] is not None]))
    assert all(runs == [] and text == " ".join(re.split("[ \t-\r]+", (dict((r[0], r[1]) for r in ODD)[i] or "").strip(" \t\n"))) for i, (runs, text) in got.items())
    # Texts of several megabytes: one word throughout, one sentence throughout, and one word without an end.
    words = prose(4, 50)
    texts = [(1, "again " * 700_000, "s"), (2, f"{words} " * 12_000 + "end", "s"), (3, "x" * 5_000_000, "s")]
    got = _found(frame(spark, texts))
    assert got == {1: ([(0, 700_000, 1)], "again"), 2: ([(0, 600_000, 50)], words + " end"), 3: ([], "x" * 5_000_000)}
    assert frame(spark, texts[:0]).select(collapse_runs("text")).count() == 0


def test_word_hashes_do_not_depend_on_slices():
    rng = np.random.default_rng(1)
    sizes = [3, SLICE_BYTES + 7, 5, SLICE_BYTES // 2, SLICE_BYTES // 2 + 9, 1, 3 * SLICE_BYTES]
    spans = [rng.integers(97, 123, n).astype(np.uint8) for n in sizes]
    ends = np.cumsum([n + 1 for n in sizes]) - 1
    together = span_hashes(np.concatenate([np.append(s, 32) for s in spans]).astype(np.uint8), ends - sizes, ends)
    alone = [span_hashes(np.concatenate([[65], s]).astype(np.uint8), np.array([1]), np.array([len(s) + 1]))[0] for s in spans]
    assert together.tolist() == alone and len(set(alone)) == len(alone)
