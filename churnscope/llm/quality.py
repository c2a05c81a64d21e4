"""Text quality by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics. Each class has
a Gaussian with a covariance shrunk towards its diagonal; the score is the
posterior of the good class, computed from Mahalanobis distances with
Cholesky factors that are kept in the model. The model is fitted on the
count, sum and cross products of the statistics of all labelled rows, which
Spark adds up, so no row reaches the driver.

Defined results: a null text counts as empty; an empty text has the
statistics of no words and gets the score they give. Rows with a null or
conflicting label are not learned from. A class without rows has no density;
with only one class, or none, every score is the share of the good class
(0.5 without rows). Repeated rows each get the same score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.words import WordSlice, word_slices

STATISTICS = ("word_length", "upper", "digits", "marks", "symbols", "spaces", "echoes", "distinct", "wide_gaps")

# Shares of ordinary prose. Each text counts as if so many bytes or words of
# it followed, so that a few odd characters do not decide on a short text.
PROSE_BYTES, PROSE_WORDS = 200.0, 40.0
_PROSE = {"upper": 0.03, "digits": 0.005, "marks": 0.03, "symbols": 0.002, "spaces": 0.17, "echoes": 0.005}
_PROSE_WORD_LENGTH, _PROSE_DISTINCT, _PROSE_WIDE_GAPS = 5.0, 0.95, 0.12

_UPPER = np.zeros(256, np.int64)
_UPPER[65:91] = 1
_DIGIT = np.zeros(256, np.int64)
_DIGIT[48:58] = 1
_MARK = np.zeros(256, np.int64)
_MARK[list(b".,;:?'\"-()")] = 1
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#$%&*+/<=>@[\\]^_`{|}~!")] = 1
_SPACE = np.zeros(256, np.int64)
_SPACE[[9, 10, 11, 12, 13, 32]] = 1


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_statistics(piece: WordSlice) -> np.ndarray:
    """One row of transformed statistics per text of a slice.

    Shares are taken as log(share + 0.02), which spreads the small values
    where clean texts lie.
    """
    size, count = np.diff(piece.text_offsets).astype(float), piece.counts().astype(float)
    text, h = piece.text_of_word(), piece.hashes

    def byte_share(name: str, table: np.ndarray) -> np.ndarray:
        found = _per_text(table[piece.raw], piece.text_offsets)
        return np.log((found + PROSE_BYTES * _PROSE[name]) / (size + PROSE_BYTES) + 0.02)

    def word_share(found: np.ndarray, prose: float) -> np.ndarray:
        return (_per_text(found, piece.text_first) + PROSE_WORDS * prose) / (count + PROSE_WORDS)

    same_text = text[1:] == text[:-1]
    echo, gap = np.zeros(len(h)), np.zeros(len(h))
    echo[1:] = (h[1:] == h[:-1]) & same_text
    gap[1:] = (piece.starts[1:] - piece.ends[:-1] > 1) & same_text
    # The text's number above 44 bits of the word's hash: one sort finds distinct words per text.
    key = np.sort((text.astype(np.uint64) << np.uint64(44)) | (h >> np.uint64(20)))
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    distinct = np.bincount((key[new] >> np.uint64(44)).astype(np.int64), minlength=piece.rows)
    return np.column_stack([
        np.log(word_share(piece.ends - piece.starts, _PROSE_WORD_LENGTH)),
        byte_share("upper", _UPPER),
        byte_share("digits", _DIGIT),
        byte_share("marks", _MARK),
        byte_share("symbols", _SYMBOL),
        byte_share("spaces", _SPACE),
        np.log(word_share(echo, _PROSE["echoes"]) + 0.02),
        # Distinct words grow as a power of the length; the exponent compares texts of any length.
        np.log(distinct + _PROSE_DISTINCT * PROSE_WORDS) / np.log(count + PROSE_WORDS),
        np.log(word_share(gap, _PROSE_WIDE_GAPS) + 0.02),
    ])


@dataclass(frozen=True)
class QualityModel:
    """Log priors, means and inverse Cholesky factors of the two classes."""

    log_prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray
    constant: float | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(x), self.constant)
        log_density = [
            self.log_prior[c] - 0.5 * (((x - self.mean[c]) @ self.whiten[c].T) ** 2).sum(1) - self.log_det[c]
            for c in (0, 1)
        ]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def _statistics_udf():
    def run(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(piece) for piece in word_slices(texts)]
        flat = np.concatenate(rows).ravel() if rows else np.zeros(0)
        return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(STATISTICS), dtype=np.int32), pa.array(flat))

    return F.arrow_udf(run, "array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) with the ``label`` (1 good, 0 bad) of their id in ``labels``.

    Texts become statistics before the join, so no text is shuffled.
    ``shrinkage`` is the share of each covariance taken from its diagonal.
    """
    width = len(STATISTICS)
    rows = docs.select("doc_id", _statistics_udf()("text").alias("x")).join(labels.where("label in (0, 1)"), "doc_id")
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(width)]
    products = [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}_{j}") for i in range(width) for j in range(i + 1)]
    found = {r["label"]: r for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *sums, *products).collect()}
    n = np.array([found[c]["n"] if c in found else 0 for c in (0, 1)], float)
    if not n.all():
        share = n[1] / n.sum() if n.sum() else 0.5
        return QualityModel(np.zeros(2), np.zeros((2, width)), np.zeros((2, width, width)), np.zeros(2), float(share))
    mean, whiten, log_det = np.zeros((2, width)), np.zeros((2, width, width)), np.zeros(2)
    for c in (0, 1):
        r = found[c]
        mean[c] = [r[f"s{i}"] / n[c] for i in range(width)]
        second = np.array([[r[f"p{max(i, j)}_{min(i, j)}"] / n[c] for j in range(width)] for i in range(width)])
        covariance = second - np.outer(mean[c], mean[c])
        spread = np.diag(np.maximum(np.diag(covariance), 0) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-6 * np.eye(width))
        whiten[c], log_det[c] = np.linalg.inv(factor), np.log(np.diag(factor)).sum()
    return QualityModel(np.log(n / n.sum()), mean, whiten, log_det)


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of a text column; higher means good is likelier."""

    def run(texts: pa.Array) -> pa.Array:
        parts = [model.score(text_statistics(piece)) for piece in word_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return F.arrow_udf(run, "double")(text)


def one_label_per_document(labels: DataFrame, label: str = "quality") -> DataFrame:
    """``doc_id`` and ``label`` of documents whose non-null labels agree."""
    return (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("_most"))
        .where(F.col("label") == F.col("_most"))
        .select("doc_id", "label")
    )
