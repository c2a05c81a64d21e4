"""License notices in texts, found by diagonal voting.

Every run of ``GRAM`` words of a text that also occurs in a notice template is
a hit, which votes for its diagonal: the text's place minus the template's. A
copied notice gathers its votes on one diagonal, or on neighbouring ones where
words were added or left out; hits that follow each other in text and template
are chained. Words between the hits are then matched one by one, so that a run
counts as found if its words follow each other with others, such as line
numbers, between them. A chain is a find if it holds ``MIN_MATCH`` of the
template's runs within ``STRETCH`` times its length, and if its words name the
same ``TERMS`` as the template. Of finds that overlap, the one with most runs
stays.

Plain phrases such as ``mit license`` are looked up as well, and each gives
the text its label. ``cc by nc`` holds the phrase ``cc by``, so it gives both
labels.

Defined results: a null text counts as empty and has no finds. Rows that
repeat are scanned each for itself. An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.words import WordSlice, windows, word_slices

GRAM = 3
MIN_MATCH = 0.6
STRETCH = 1.5
MAX_SHIFT = 3

# Hits that a chain must gain for each word by which it changes its diagonal.
_SHIFT_COST = 0.1

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard notices as their licenses word them, by label.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
_GPL = dict(TEMPLATES)["gpl"]
TEMPLATES += [("lgpl", _GPL.replace("GNU", "GNU Lesser")), ("agpl", _GPL.replace("GNU", "GNU Affero"))]
for _label, _name in {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}.items():
    TEMPLATES.append((_label, f"This work is licensed under a Creative Commons {_name} 4.0 International License."))
    if _label != "cc-by":
        TEMPLATES += [(_label, f"Licensed under {_label.upper()} 4.0"), (_label, _label.upper())]

# What tells notices of similar wording apart, with its spellings.
TERMS = {
    "noncommercial": ("noncommercial", "non commercial", "by nc"),
    "sharealike": ("sharealike", "share alike", "by sa", "nc sa"),
    "noderivatives": ("noderivatives", "no derivatives", "noderivs", "no derivs", "no derivative", "by nd", "nc nd"),
    "lesser": ("lesser general", "library general"),
    "affero": ("affero general",),
    "apache": ("apache",),
    "mozilla": ("mozilla",),
}
_TERM_WORDS = 2

_NOTICE = pa.struct([("label", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("share", pa.float64())])
_FOUND = pa.struct([
    *[(c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")],
    ("base_labels", pa.list_(pa.string())), ("notices", pa.list_(_NOTICE)), ("labels", pa.list_(pa.string())),
])
_FOUND_SQL = (
    "struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: array<string>,"
    " notices: array<struct<label: string, first: int, last: int, share: double>>, labels: array<string>>"
)


def _terms(phrase: bytes) -> frozenset[str]:
    """The ``TERMS`` that stand in words joined by spaces."""
    padded = b" " + phrase + b" "
    return frozenset(t for t, ways in TERMS.items() if any(f" {w} ".encode() in padded for w in ways))


@dataclass
class _Template:
    label: str
    words: list[bytes]
    terms: frozenset[str]

    @property
    def runs(self) -> int:
        return len(self.words) - GRAM + 1

    @property
    def longest(self) -> int:
        """Most words of a copy, with those added to it."""
        return int(STRETCH * len(self.words)) + 2 * MAX_SHIFT


def _read_templates() -> tuple[list[_Template], np.ndarray, np.ndarray, np.ndarray]:
    """The templates, and hash, template number and place of each of their runs, sorted by hash."""
    templates, value, number, at = [], [], [], []
    for label, text in TEMPLATES:
        for piece in word_slices(pa.array([text])):
            phrase = piece.phrase(0, len(piece.hashes))
            first, hashes = windows(piece, GRAM)
            value.append(hashes)
            number.append(np.full(len(first), len(templates)))
            at.append(first)
            templates.append(_Template(label, phrase.split(b" "), _terms(phrase)))
    value, number, at = np.concatenate(value), np.concatenate(number), np.concatenate(at)
    order = np.argsort(value, kind="stable")
    return templates, value[order], number[order], at[order]


def _chains(place: np.ndarray, at: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """Numbers of the hits of each chain, best chain first; hits are sorted by ``place``."""
    score, back, used = np.ones(len(place)), np.full(len(place), -1), np.zeros(len(place), bool)
    begin, end = np.searchsorted(place, place - reach), np.searchsorted(place, place)
    for i in np.flatnonzero(begin < end):
        near = slice(begin[i], end[i])
        in_text, in_template = place[i] - place[near], at[i] - at[near]
        shift = np.abs(in_text - in_template)
        follows = (in_template > 0) & ((shift == 0) | (np.minimum(in_text, in_template) >= GRAM))
        value = np.where(follows, score[near] - _SHIFT_COST * shift, 0.0)
        best = int(np.argmax(value))
        if value[best] > 0:
            score[i] += value[best]
            back[i] = begin[i] + best
    for i in np.argsort(-score, kind="stable"):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = back[i]
        if chain:
            yield np.array(chain[::-1])


def _aligned(piece: WordSlice, text: int, template: _Template, place: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Place of each of a template's words in a text, -1 for those not found, given the hits of a chain."""
    where = np.full(len(template.words), -1)
    for step in range(GRAM):
        where[at + step] = place + step
    known = np.flatnonzero(where >= 0)
    # Before the first hit and after the last one, as many words are looked at as a copy may have there.
    before, after = int(known[0]), len(where) - 1 - int(known[-1])
    begin = max(int(where[known[0]]) - int(STRETCH * before) - MAX_SHIFT, int(piece.text_first[text]))
    end = min(int(where[known[-1]]) + 1 + int(STRETCH * after) + MAX_SHIFT, int(piece.text_first[text + 1]))
    edges = [(-1, begin - 1), *((int(k), int(where[k])) for k in known), (len(where), end)]
    for (t, p), (next_t, next_p) in zip(edges, edges[1:], strict=False):
        if next_t - t > 1 and next_p - p > 1:
            words = piece.phrase(p + 1, next_p - p - 1).split(b" ")
            for block in SequenceMatcher(None, template.words[t + 1 : next_t], words, autojunk=False).get_matching_blocks():
                for k in range(block.size):
                    where[t + 1 + block.a + k] = p + 1 + block.b + k
    return where


def _copies(piece: WordSlice, text: int, template: _Template, place: np.ndarray, at: np.ndarray) -> Iterator[tuple]:
    """Runs found, share, label, first and last word of each copy of a template in a text."""
    for chain in _chains(place, at, template.longest):
        where = _aligned(piece, text, template, place[chain], at[chain])
        runs = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(where >= 0, GRAM).all(axis=1))
        found, first, last = len(runs), int(where[runs[0]]), int(where[runs[-1] + GRAM - 1])
        if found < MIN_MATCH * template.runs or last - first >= template.longest:
            continue
        # A notice that breaks off early may have its telling word just after the last run.
        more = min(_TERM_WORDS, len(template.words) - GRAM - int(runs[-1]), int(piece.text_first[text + 1]) - 1 - last)
        if _terms(piece.phrase(first, last - first + 1 + more)) == template.terms:
            yield found, found / template.runs, template.label, first, last


def _best_apart(finds: list[tuple]) -> list[tuple]:
    """Finds that overlap no better one, in order of place."""
    kept: list[tuple] = []
    for find in sorted(finds, key=lambda f: (-f[0], -f[1], f[3], f[2])):
        i = bisect(kept, find[3], key=lambda f: f[3])
        if (i == 0 or kept[i - 1][4] < find[3]) and (i == len(kept) or find[4] < kept[i][3]):
            kept.insert(i, find)
    return kept


def _scan(phrases: dict[str, str]):
    """Words, plain phrases and notices of each text."""
    templates, grams, number, at = _read_templates()
    wanted = {}
    for phrase, label in phrases.items():
        length = len(phrase.split())
        for piece in word_slices(pa.array([phrase])):
            wanted.setdefault(length, []).append((windows(piece, length)[1][0], phrase.encode(), label))

    def run(texts: pa.Array) -> pa.Array:
        out = []
        for piece in word_slices(texts):
            base: list[list[tuple[int, str]]] = [[] for _ in range(piece.rows)]
            for length, entries in wanted.items():
                first, value = windows(piece, length)
                for h, phrase, label in entries:
                    for i in first[value == h]:
                        if piece.phrase(i, length) == phrase:
                            text = np.searchsorted(piece.text_first, i, side="right") - 1
                            base[text].append((int(i), label))
            # A run may stand at several places of the templates; each is a hit.
            first, value = windows(piece, GRAM)
            low, high = np.searchsorted(grams, value), np.searchsorted(grams, value, side="right")
            times = high - low
            place = np.repeat(first, times)
            entry = np.arange(len(place)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
            cut = np.searchsorted(place, piece.text_first)
            for i, count in enumerate(piece.counts().tolist()):
                here, there = place[cut[i] : cut[i + 1]], entry[cut[i] : cut[i + 1]]
                finds = []
                for t in np.unique(number[there]):
                    mine = number[there] == t
                    finds += _copies(piece, i, templates[t], here[mine], at[there[mine]])
                finds, start = _best_apart(finds), int(piece.text_first[i])
                places = [p - start for p, _ in base[i]]
                out.append({
                    "n_words": count,
                    "n_base": len(places),
                    "first_word": min(places, default=None),
                    "last_word": max(places, default=None),
                    "base_labels": sorted({label for _, label in base[i]}),
                    "notices": [
                        {"label": label, "first": a - start, "last": b - start, "share": share}
                        for _, share, label, a, b in finds
                    ],
                    "labels": sorted({f[2] for f in finds} | {label for _, label in base[i]}),
                })
        return pa.array(out, _FOUND)

    return run


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``).

    Columns: doc_id, n_words, n_base (places of plain phrases), first_word and
    last_word (smallest and largest of these places), base_labels, notices
    (array of label, first and last word and share of the template found) and
    labels (of phrases and notices).
    """
    return docs.select("doc_id", F.arrow_udf(_scan(PHRASES), _FOUND_SQL)("text").alias("s")).select("doc_id", "s.*")
