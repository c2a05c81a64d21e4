"""Language identification: the family first, then the language within it.

Texts are described by the relative frequencies of hashed byte trigrams.
One-versus-one linear support vector machines vote on the language family;
machines between the languages of that family then separate close
relatives. A machine's decision is a mean of trigram weights over the text,
so scoring needs no feature matrix and reads whole texts of any length.

The machines are fitted on a bounded sample of labelled rows
(``sample_rows``, shared equally by the languages); everything else covers
all rows. The set of distinct language codes must be small, as the fit holds
one share of the sample for each.

Defined results: a text that is null or has no letter is ``und`` with score
0. Rows with a null language are not learned from. With one known language
every other text gets it; with none every text is ``und``. Equal texts get
equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.words import row_slices, text_bytes

BINS = 1 << 13
UNDETERMINED = "und"
LEAST_PER_LANGUAGE = 30

# Languages of one family by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "ug", "uz"),
    "uralic": ("et", "fi", "hu"),
    "semitic": ("am", "ar", "he", "mt"),
}

_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


def trigram_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bins of all letter trigrams of consecutive texts, and each text's first one.

    Letters are lower-cased, also those of Latin-1; other characters count as
    a space. Trigrams without two letters in a row are left out.
    """
    data, offsets = text_bytes(texts)
    for first, last in row_slices(offsets):
        rows = last - first
        size = np.diff(offsets[first : last + 1])
        # A space on both sides of each text keeps trigrams inside it.
        begin = offsets[first:last] - offsets[first] + 2 * np.arange(rows) + 1
        letters = np.full(int(size.sum()) + 2 * rows, 32, np.uint32)
        place = np.arange(int(size.sum())) + np.repeat(2 * np.arange(rows) + 1, size)
        letters[place] = _LETTER[data[offsets[first] : offsets[last]]]
        accented = (letters[:-1] == 0xC3) & (letters[1:] >= 0x80) & (letters[1:] < 0x9F) & (letters[1:] != 0x97)
        letters[1:][accented] += 0x20
        a, b, c = letters[:-2], letters[1:-1], letters[2:]
        kept = np.flatnonzero((b != 32) & ((a != 32) | (c != 32)))
        bins = ((a[kept] << 16 | b[kept] << 8 | c[kept]) * np.uint32(2654435761)) >> np.uint32(32 - 13)
        yield bins, np.searchsorted(kept, np.append(begin - 1, len(letters)))


def _machine(x: np.ndarray, y: np.ndarray, passes: int = 20, cost: float = 1.0) -> tuple[np.ndarray, float]:
    """Linear support vector machine by dual coordinate descent; ``y`` is +1 or -1."""
    rng = np.random.default_rng(0)
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    share = np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum())) * cost
    norm, alpha, w = (x**2).sum(1), np.zeros(len(y)), np.zeros(x.shape[1])
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(y)):
            new = min(max(alpha[i] - (y[i] * (x[i] @ w) - 1) / norm[i], 0.0), share[i])
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-4:
            break
    return w[:-1], float(w[-1])


@dataclass
class LanguageModel:
    """Machines between groups: column ``j`` of ``weights`` votes for ``pairs[j]``'s first or second group."""

    languages: list[str]
    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((BINS, 0), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def _choose(self, groups: list[str], margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group with most votes per row, the sum of margins breaking ties, and its smallest margin."""
        votes, least = np.zeros((len(margin), len(groups))), np.full((len(margin), len(groups)), 10.0)
        for j, (a, b) in enumerate(self.pairs):
            if a in groups and b in groups:
                for group, m in ((groups.index(a), margin[:, j]), (groups.index(b), -margin[:, j])):
                    votes[:, group] += (m > 0) + 0.01 * np.tanh(m)
                    least[:, group] = np.minimum(least[:, group], m)
        best = votes.argmax(1)
        return best, least[np.arange(len(best)), best]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        names, scores = [], []
        families = sorted({f"family:{family_of(x)}" for x in self.languages})
        for bins, first in trigram_slices(texts):
            count = np.diff(first)
            margin = np.empty((len(count), len(self.pairs)))
            for j in range(len(self.pairs)):
                total = np.concatenate([[0.0], np.cumsum(self.weights[:, j][bins], dtype=float)])
                margin[:, j] = (total[first[1:]] - total[first[:-1]]) / np.maximum(count, 1) + self.bias[j]
            family, sure = self._choose(families, margin)
            language = np.zeros(len(count), int)
            for f, name in enumerate(families):
                rows = np.flatnonzero(family == f)
                members = [x for x in self.languages if f"family:{family_of(x)}" == name]
                best, inner = self._choose(members, margin[rows])
                language[rows] = np.array([self.languages.index(x) for x in members])[best]
                sure[rows] = np.minimum(sure[rows], inner)
            names += [self.languages[i] for i in language]
            scores.append(1 / (1 + np.exp(-3 * np.clip(sure, -10, 10))))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def train_machines(features: np.ndarray, labels: list[str]) -> LanguageModel:
    """Fit all machines on rows of trigram counts and their languages."""
    model = LanguageModel(sorted(set(labels)))
    x = features / np.maximum(features.sum(1, keepdims=True), 1)
    # Dividing by the root of the mean frequency keeps common trigrams from deciding alone.
    scale = 1 / np.sqrt(x.mean(0) + 1 / BINS / 10)
    x, labels = x * scale, np.array(labels)
    families = np.array([f"family:{family_of(v)}" for v in labels])
    tasks = [(families, a, b) for a, b in combinations(sorted(set(families)), 2)]
    for family in sorted(set(families)):
        tasks += [(labels, a, b) for a, b in combinations(sorted(set(labels[families == family])), 2)]
    columns, bias = [], []
    for groups, a, b in tasks:
        rows = (groups == a) | (groups == b)
        w, c = _machine(x[rows], np.where(groups[rows] == a, 1.0, -1.0))
        model.pairs.append((str(a), str(b)))
        columns.append(w * scale)
        bias.append(c)
    if columns:
        model.weights, model.bias = np.column_stack(columns).astype(np.float32), np.array(bias)
    return model


def _trigram_counts(texts: pa.Array) -> pa.Array:
    out = []
    for bins, first in trigram_slices(texts):
        for a, b in zip(first[:-1], first[1:], strict=True):
            out.append(np.bincount(bins[a:b], minlength=BINS).astype(np.float32).tobytes())
    return pa.array(out, pa.binary())


def fit_languages(labelled: DataFrame, sample_rows: int = 2000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``sample_rows`` of the labelled rows.

    Distinct texts are chosen by their hash, equally many per language (at
    least ``LEAST_PER_LANGUAGE`` where it has them), so a rare language is
    learned as well as a common one and reruns agree.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    distinct = F.count_distinct(F.xxhash64("text")).alias("n")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(distinct).collect()}
    if not counts:
        return LanguageModel([])
    share = max(sample_rows / len(counts), LEAST_PER_LANGUAGE)
    part = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, share / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(place < part[F.col("lang")]).dropDuplicates(["lang", "text"])
    rows = sample.select("lang", F.arrow_udf(_trigram_counts, "binary")("text").alias("x")).collect()
    return train_machines(np.stack([np.frombuffer(r["x"], np.float32) for r in rows]), [r["lang"] for r in rows])


def predict_language(text: str | Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column."""
    text = F.col(text) if isinstance(text, str) else text

    def run(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, F.arrow_udf(run, "struct<lang: string, score: double>")(text)).otherwise(nothing)
