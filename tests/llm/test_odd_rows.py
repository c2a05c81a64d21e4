"""Every operator on nulls, blank and long texts, repeated rows, clashing column names and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnscope.llm.decontamination import decontaminate, find_passages
from churnscope.llm.exact_dedup import find_copies
from churnscope.llm.language import fit_languages, predict_language
from churnscope.llm.licenses import find_licenses
from churnscope.llm.mixing import mix_documents, plan_mix
from churnscope.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from churnscope.llm.quality import fit_quality, quality_score
from churnscope.llm.sharding import shard_documents
from churnscope.llm.token_counts import UnigramModel, token_count
from churnscope.llm.urls import judge_urls
from churnscope.llm.toxicity import score_toxicity
from tests.llm.samples import EXTRA, ODD, frame


def _benchmark(docs):
    return docs.select(F.col("doc_id").alias("item_id"), F.col("text"))


def _labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")).distinct()


ROW_BY_ROW = {
    "passages": lambda d: find_passages(d, _benchmark(d)),
    "copies": find_copies,
    "languages": lambda d: d.select(predict_language("text", fit_languages(d)).alias("p")),
    "licenses": find_licenses,
    "mix": lambda d: plan_mix(d, (3.0, 1.0, 2.0), 1.5),
    "near duplicates": group_near_duplicates,
    "quality": lambda d: d.select(quality_score("text", fit_quality(d, _labels(d)))),
    "shards": lambda d: shard_documents(d, 3),
    "tokens": lambda d: d.select(token_count("text", UnigramModel(["▁one", "▁", "o", "n", "e"]))),
    "toxicity": lambda d: score_toxicity(d, _labels(d)),
    "urls": lambda d: judge_urls(
        d.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")),
        _labels(d).select(F.col("doc_id").alias("page_id"), F.col("label").alias("good")), [("block", "net/")]
    ),
}


@pytest.mark.parametrize("name", ROW_BY_ROW)
def test_one_result_per_row(spark, name):
    odd = frame(spark, ODD)
    assert ROW_BY_ROW[name](odd).count() == len(ODD)
    assert ROW_BY_ROW[name](odd.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_keep_columns(spark, stage, tmp_path):
    odd = frame(spark, ODD)
    quality = odd.select("doc_id", F.lit(1).alias("quality"))
    quality.write.parquet(f"{tmp_path}/labels.parquet")
    _benchmark(odd.limit(0)).write.parquet(f"{tmp_path}/benchmark.parquet")
    out = stage(spark, odd, str(tmp_path))
    last = stage is corpus_pipeline.STAGES[-1][1]
    assert set(out.columns) == set(odd.columns) | ({"shard", "slot"} if last else set())
    own = [c for c in EXTRA if not (last and c == "shard")]
    assert {tuple(r) for r in out.select(*own).collect()} == {tuple(f"own {c}" for c in own)}
    assert stage(spark, odd.limit(0), str(tmp_path)).count() == 0


def test_defined_results(spark):
    odd = frame(spark, ODD)
    groups = group_near_duplicates(odd).where("doc_id in (1, 2, 4, 5, 6, 9)").collect()
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in groups}
    assert found == {1: (1, 0), 2: (2, 0), 4: (4, 1), 9: (4, 1), 5: (5, 1), 6: (5, 1)}
    assert drop_near_duplicates(odd).where("doc_id = 7").count() == 1
    copies = find_copies(odd)
    assert copies.where("kept").count() == copies.select("text_sha256").distinct().count()
    # A null text is equal to an empty one; the row without an id never stays before one that has it.
    assert {r["keep_id"] for r in copies.where("doc_id is null").collect()} == {None, 1}
    assert decontaminate(odd, _benchmark(odd)).where("text rlike '[a-z0-9]'").count() == 0
    assert mix_documents(odd, (1.0,)).where("text is null").count() == 0
