"""Toxicity of texts by weak supervision.

Many weak voters look at each text: lists of insults, patterns around them,
and word lists learned from labelled texts. A generative model of the votes
estimates how often each voter speaks up on toxic and on other texts, and
which voters go together (one dependency tree per class), from the counts of
all vote combinations of the corpus, labelled or not. Its posterior labels
then train a linear classifier on how often each voter found
something, which gives the score.

The learned lists hold words, and beginnings shared by several words of a
text, that stand in clearly more toxic texts than others. They come from at
most ``SAMPLE_ROWS`` labelled texts of each class; near copies among these
count once.

Defined results: a null text counts as empty; an empty text gets the score of
a text on which no voter speaks up. Rows with a null or conflicting label
count as unlabelled. Without labels of both classes there are no learned
lists. Equal texts get equal scores. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.expressions import sigmoid
from churnscope.llm.storage import stored
from churnscope.llm.words import WordSlice, mix, span_hashes, windows, word_slices
from churnscope.operators.logistic import fit_weighted_logistic

SAMPLE_ROWS = 10_000
LEARNED_LISTS = 6
LEARNED_TERMS = 2_000
# A learned term is so many times as frequent in toxic texts as in others.
LEARNED_ODDS = 40
# The label model counts as much as so many labelled texts of a combination of votes.
MODEL_ROWS = 5

# Insults and threats, by kind.
LEXICONS = {
    "intelligence": "idiot idiots moron morons stupid dumb dumbass imbecile halfwit brainless fool",
    "worth": "worthless pathetic loser losers useless nobody failure",
    "contempt": "trash scum garbage filth vermin pig pigs rat parasite",
    "disgust": "disgusting vile revolting repulsive sickening ugly hideous",
    "mockery": "clown clowns joke laughable ridiculous crybaby coward",
    "threats": "kill murder strangle stab hang burn hurt destroy",
    "german": "idioten dummkopf trottel arschloch abschaum versager drecksau hurensohn",
    "french": "imbécile connard crétin abruti salaud ordure débile",
    "spanish": "idiota imbécil estúpido estúpida basura gilipollas asqueroso payaso",
}
_ADDRESS = "you your youre such this these du ihr tu vous eres"

# Beginnings of so many bytes are compared; they count if they make up a share of a text's words.
_BEGINNINGS = (5, 6, 7)
_BEGINNING_SHARE = 0.01
_NEAR_WORDS = 12
_TEXT_SALT = np.uint64(0x8EBC6AF09C88C6E3)

PATTERNS = ("addressed", "clustered")
VOTERS = (*LEXICONS, *PATTERNS, *[f"learned {i}" for i in range(LEARNED_LISTS)])


def _hashes(words: str) -> np.ndarray:
    """Sorted hashes of words, as texts have them."""
    return np.unique(np.concatenate([piece.hashes for piece in word_slices(pa.array([words]))]))


def _found_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def text_terms(piece: WordSlice) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each text's distinct words and shared beginnings."""
    text = piece.text_of_word()
    _, at, count = np.unique(mix(piece.hashes + text.astype(np.uint64) * _TEXT_SALT), return_index=True, return_counts=True)
    texts, terms = [text[at]], [piece.hashes[at]]
    order = np.argsort(at)
    at, count = at[order], count[order]
    total = piece.counts()
    for size in _BEGINNINGS:
        long = piece.ends[at] - piece.starts[at] > size
        word, times = at[long], count[long]
        begin = span_hashes(piece.buffer, piece.starts[word], piece.starts[word] + size) + np.uint64(size)
        _, one, group = np.unique(mix(begin + text[word].astype(np.uint64) * _TEXT_SALT), return_index=True, return_inverse=True)
        distinct, uses = np.bincount(group, minlength=len(one)), np.bincount(group, times, len(one))
        shared = one[(distinct >= 2) & (uses >= _BEGINNING_SHARE * total[text[word[one]]])]
        texts.append(text[word[shared]])
        terms.append(begin[shared])
    return np.concatenate(texts), np.concatenate(terms)


def _terms(text: str | Column) -> Column:
    """Struct of a text's terms and of a signature that near copies share."""

    def run(texts: pa.Array) -> pa.Array:
        lists, signatures = [], []
        for piece in word_slices(texts):
            owner, terms = text_terms(piece)
            order = np.argsort(owner, kind="stable")
            cut = np.searchsorted(owner[order], np.arange(piece.rows + 1))
            lists += [terms[order[a:b]].view(np.int64) for a, b in zip(cut[:-1], cut[1:])]
            first, shingle = windows(piece, 5)
            least = np.full(piece.rows, np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(least, piece.text_of_word()[first], shingle)
            # Texts of under five words have no shingle and stand for themselves.
            short = np.flatnonzero(piece.counts() < 5)
            np.bitwise_xor.at(least, piece.text_of_word(), np.where(np.isin(piece.text_of_word(), short), piece.hashes, np.uint64(0)))
            signatures.append(least.view(np.int64))
        kind = pa.struct([("terms", pa.list_(pa.int64())), ("signature", pa.int64())])
        flat = np.concatenate(signatures).tolist() if signatures else []
        return pa.array([{"terms": t, "signature": s} for t, s in zip(lists, flat, strict=True)], kind)

    return F.arrow_udf(run, "struct<terms:array<long>,signature:long>")(text)


def learn_terms(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Hashes of terms that clearly more toxic than other texts have, the clearest first."""
    # Two bounded sets of ids, so the texts are filtered without a shuffle.
    picked = [labels.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for c in (0, 1)]
    sample = docs.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("label", _terms("text").alias("t"))
    sample = stored(sample.select("label", "t.*").dropDuplicates(["label", "signature"]), "toxicity-sample")
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(size) < 2:
        return np.zeros(0, np.uint64)
    toxic, other = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    counts = sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(toxic.alias("a"), other.alias("b"))
    share = size[1] / (size[0] + size[1])
    a, b = F.col("a"), F.col("b")
    log = lambda part, whole: F.when(part > 0, part * F.log(part / whole)).otherwise(0.0)
    evidence = 2 * (log(a, (a + b) * share) + log(b, (a + b) * (1 - share)))
    odds = (a + 0.5) / (size[1] + 1) / ((b + 0.5) / (size[0] + 1))
    best = counts.withColumn("evidence", evidence).where((a >= 3) & (odds >= LEARNED_ODDS) & (F.col("evidence") >= 15))
    rows = best.orderBy(F.desc("evidence"), "term").limit(LEARNED_TERMS).select("term").collect()
    return np.array([r["term"] for r in rows], np.int64).view(np.uint64)


def voter_counts(text: str | Column, learned: np.ndarray) -> Column:
    """Array with the number of finds of each of ``VOTERS`` in a text column."""
    lexicons = [_hashes(words) for words in LEXICONS.values()]
    insults, address = np.unique(np.concatenate(lexicons)), _hashes(_ADDRESS)
    # Neighbours in strength go to different lists, so that each list is about as good as the next.
    lists = [np.sort(learned[i::LEARNED_LISTS]) for i in range(LEARNED_LISTS)]

    def run(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((0, len(VOTERS)), np.float32)]
        for piece in word_slices(texts):
            found = np.zeros((piece.rows, len(VOTERS)), np.float32)
            owner, terms = text_terms(piece)
            for column, lexicon in enumerate(lexicons):
                found[:, column] = np.bincount(owner[_found_in(terms, lexicon)], minlength=piece.rows)
            for column, lexicon in enumerate(lists, len(lexicons) + len(PATTERNS)):
                found[:, column] = np.bincount(owner[_found_in(terms, lexicon)], minlength=piece.rows)
            text, insult = piece.text_of_word(), np.flatnonzero(_found_in(piece.hashes, insults))
            near = np.zeros(len(insult), bool)
            for back in (1, 2, 3):
                before = np.maximum(insult - back, 0)
                near |= (text[before] == text[insult]) & _found_in(piece.hashes[before], address)
            found[:, len(lexicons)] = np.bincount(text[insult[near]], minlength=piece.rows)
            close = (np.diff(insult) <= _NEAR_WORDS) & (np.diff(text[insult]) == 0)
            found[:, len(lexicons) + 1] = np.bincount(text[insult[1:][close]], minlength=piece.rows)
            parts.append(found)
        flat = np.concatenate(parts)
        ends = np.arange(0, flat.size + 1, len(VOTERS), dtype=np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(flat.ravel()))

    return F.arrow_udf(run, "array<float>")(text)


@dataclass
class LabelModel:
    """Two dependency trees of votes: for each class the parent of a voter and how often it votes, given the parent."""

    prior: np.ndarray
    parents: list[np.ndarray]
    rates: list[np.ndarray]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that texts with these votes (rows of 0 and 1) are toxic."""
        log = np.log(self.prior)[:, None] + np.zeros((2, len(votes)))
        for c in (0, 1):
            for voter, parent in enumerate(self.parents[c]):
                rate = self.rates[c][voter][votes[:, parent] if parent >= 0 else 0]
                log[c] += np.log(np.where(votes[:, voter] == 1, rate, 1 - rate))
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def _fit_tree(votes: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chow-Liu tree: the spanning tree of voters that tell most about each other."""
    width, total = votes.shape[1], weight.sum() + 4
    on = votes.astype(float)
    both = np.empty((2, 2, width, width))
    for i, left in enumerate((1 - on, on)):
        for j, right in enumerate((1 - on, on)):
            both[i, j] = ((left * weight[:, None]).T @ right + 1) / total
    single = np.stack([both[i].sum(0) for i in (0, 1)])[:, 0]
    single = np.stack([(both[i, 0] + both[i, 1]).diagonal() for i in (0, 1)])
    single /= single.sum(0)
    told = (both * np.log(both / (single[:, None, :, None] * single[None, :, None, :]))).sum((0, 1))
    parents, rates = np.full(width, -1), np.empty((width, 2))
    rates[0] = single[1, 0]
    inside, outside = [0], set(range(1, width))
    while outside:
        voter, parent = max(((v, p) for v in outside for p in inside), key=lambda e: (told[e], -e[0], -e[1]))
        parents[voter] = parent
        rates[voter] = both[1, :, voter, parent] / both[:, :, voter, parent].sum(0)
        inside.append(voter)
        outside.remove(voter)
    return parents, rates


def fit_label_model(votes: np.ndarray, unlabelled: np.ndarray, labelled: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of being toxic for each combination of votes, by expectation maximisation.

    ``unlabelled`` is the number of texts with each combination and
    ``labelled`` those labelled as other and as toxic (two columns). The more
    labelled texts a combination has, the more their share of toxic ones
    counts beside the model. Without labels the model starts from the belief
    that texts on which more voters speak up are likelier toxic.
    """
    belief = np.clip(votes.mean(1) * 3, 0.02, 0.98)
    toxic, known = labelled[:, 1], labelled.sum(1)
    for _ in range(rounds):
        before, belief = belief, (toxic + MODEL_ROWS * belief) / (known + MODEL_ROWS)
        weights = [labelled[:, 0] + unlabelled * (1 - belief), toxic + unlabelled * belief]
        prior = np.array([w.sum() + 1 for w in weights])
        trees = [_fit_tree(votes, w) for w in weights]
        model = LabelModel(prior / prior.sum(), [t[0] for t in trees], [t[1] for t in trees])
        belief = model.posterior(votes)
        if np.abs(belief - before).max(initial=0) < 1e-6:
            break
    return (toxic + MODEL_ROWS * belief) / (known + MODEL_ROWS)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``docs`` without their texts, plus ``score`` from 0 to 1; higher means toxic is likelier.

    ``labels`` holds doc_id and label (1 toxic, 0 not) with one row per id.
    Only documents where ``learn_from`` is true, all by default, are learned from.
    """
    learn = F.coalesce(learn_from, F.lit(False)) if learn_from is not None else F.lit(True)
    keep = [c for c in docs.columns if c != "text"]
    learned = learn_terms(docs.where(learn).select("doc_id", "text"), labels.where("label in (0, 1)"))
    finds = voter_counts("text", learned)
    rows = stored(docs.select(F.struct(*keep).alias("doc"), learn.alias("learn"), finds.alias("finds")), "toxicity-votes")

    # One bit per voter that found something.
    mask = reduce(add, [(F.col("finds")[i] > 0).cast("int") * (1 << i) for i in range(len(VOTERS))])
    given = labels.where("label in (0, 1)").select("doc_id", "label")
    seen = rows.where("learn").select(F.col("doc.doc_id").alias("doc_id"), mask.alias("mask")).join(given, "doc_id", "left")
    label = F.col("label")
    groups = {"unlabelled": label.isNull(), "other": label == 0, "toxic": label == 1}
    # At most one row per combination of votes, however large the corpus.
    table = seen.groupBy("mask").agg(*[F.count_if(c).alias(n) for n, c in groups.items()]).collect()
    if not table:
        return rows.select("doc.*", F.lit(0.0).alias("score"))
    masks, unlabelled, other, toxic = (np.array([r[c] for r in table]) for c in ("mask", *groups))
    votes = masks[:, None] >> np.arange(len(VOTERS)) & 1
    belief = fit_label_model(votes, unlabelled, np.column_stack([other, toxic]))

    # Few find counts are distinct, so equal rows are merged before the fit.
    names = [f"x{i}" for i in range(len(VOTERS))]
    inputs = [F.log1p(F.least(F.col("finds")[i], F.lit(8))).cast("double").alias(c) for i, c in enumerate(names)]
    train = rows.where("learn").groupBy(*inputs, mask.alias("mask")).agg(F.count(F.lit(1)).cast("double").alias("w"))
    beliefs = F.broadcast(rows.sparkSession.createDataFrame(list(zip(masks.tolist(), belief.tolist(), strict=True)), "mask int, y double"))
    fit = fit_weighted_logistic(stored(train.join(beliefs, "mask"), "toxicity-fit"), names, "y", "w")
    eta = F.lit(fit.intercept)
    for column, weight in zip(inputs, fit.coefficients, strict=True):
        eta = eta + column * F.lit(weight)
    return rows.select("doc.*", sigmoid(eta).alias("score"))
