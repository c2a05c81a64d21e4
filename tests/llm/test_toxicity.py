"""Toxicity scores on held-out documents, and the label model on made-up votes."""

import os

import numpy as np
from pyspark.sql import functions as F

from churnscope.llm import jobs
from churnscope.llm.toxicity import VOTERS, fit_label_model, score_toxicity, voter_counts
from tests.llm.samples import ODD, frame, prose


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic is not null")
    scored = jobs.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.85
    assert counts.get((0, 1), 0) / counts[0, 0] < 0.01


def test_label_model_sees_through_voters_that_copy_each_other():
    # Three of the five made-up voters always agree, so together they are one voter that is right 80 % of the time.
    rng = np.random.default_rng(1)
    toxic = rng.random(20_000) < 0.3
    right = lambda p: np.where(rng.random(len(toxic)) < p, toxic, ~toxic)
    copied = right(0.8)
    votes, which, n = np.unique(
        np.column_stack([copied, copied, copied, right(0.9), right(0.9)]).astype(int), axis=0, return_inverse=True, return_counts=True
    )
    none = np.zeros((len(votes), 2))
    some = none.copy()
    some[:, 0], some[:, 1] = (np.bincount(which[:200], weights=w[:200], minlength=len(votes)) for w in (~toxic, toxic))
    found = fit_label_model(votes, n - some.sum(1), some)
    true = np.bincount(which, toxic) / n
    assert np.average(np.abs(found - true), weights=n) < 0.05
    # Without labels it still beats the majority, which always follows the copied vote.
    majority = ((votes.sum(1) > 2)[which] == toxic).mean()
    assert ((fit_label_model(votes, n, none)[which] > 0.5) == toxic).mean() > majority + 0.03


def test_insults_without_any_label(spark):
    insult = "you stupid worthless clown and pathetic loser, what disgusting trash"
    rows = [(i, prose(i, 60) + (f" {insult} {prose(i, 9)}" if i % 4 == 0 else ""), "s") for i in range(200)]
    docs = frame(spark, rows + [(i and 1000 + i, t, s) for i, t, s in ODD])
    none = docs.select("doc_id", F.lit(None).cast("int").alias("label")).limit(0)
    scored = score_toxicity(docs, none)
    assert set(scored.columns) == set(docs.columns) - {"text"} | {"score"}
    got = {r["doc_id"]: r["score"] for r in scored.where("doc_id < 1000").collect()}
    assert min(s for i, s in got.items() if i % 4 == 0) > 0.5 > max(s for i, s in got.items() if i % 4)


def test_voters_count_their_finds(spark):
    docs = frame(spark, [(1, "You are an idiot. IDIOT! A moron", "s"), (2, None, "s")])
    empty = np.zeros(0, np.uint64)
    got = {r["doc_id"]: dict(zip(VOTERS, r["v"], strict=True)) for r in docs.select("doc_id", voter_counts("text", empty).alias("v")).collect()}
    assert {k: v for k, v in got[1].items() if v} == {"intelligence": 2, "addressed": 1, "clustered": 2}
    assert not any(got[2].values())
