"""Training corpus pipeline: from raw documents to shuffled shards of a weighted mix.

The stages run in order; each is written as Parquet before the next one
reads it, so a stop loses at most one stage. All stages but the last return
the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.decontamination import decontaminate
from churnscope.llm.jobs import MIX_SHARE, QUALITY_THRESHOLD, SHARDS, SOURCE_WEIGHTS
from churnscope.llm.mixing import mix_documents
from churnscope.llm.near_duplicates import drop_near_duplicates
from churnscope.llm.quality import fit_quality, one_label_per_document, quality_score
from churnscope.llm.sharding import shard_documents
from churnscope.llm.storage import stored
from churnscope.sources.tables import table_location


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on all labelled ones, rejects.

    Null and empty texts are scored like any other, as texts without words.
    """
    labels = one_label_per_document(spark.read.parquet(table_location(sf_dir, "labels")))
    model = fit_quality(docs, labels)
    return docs.where(quality_score("text", model) >= F.lit(QUALITY_THRESHOLD)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Texts without words, null ones included, resemble nothing and all stay;
    rows that repeat both id and text count as one document.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item; null and empty texts stay."""
    return decontaminate(docs, spark.read.parquet(table_location(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words.

    Null texts and others without words are left out.
    """
    return mix_documents(docs, SOURCE_WEIGHTS, MIX_SHARE)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the mix and add each row's shard and slot; null and empty texts are ordinary rows."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_location(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
