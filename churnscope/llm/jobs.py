"""Corpus jobs ``(spark, base_dir) -> DataFrame`` over tables stored as ``<base_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.decontamination import find_passages
from churnscope.llm.exact_dedup import find_copies
from churnscope.llm.language import fit_languages, predict_language
from churnscope.llm.licenses import find_licenses
from churnscope.llm.mixing import plan_mix
from churnscope.llm.near_duplicates import group_near_duplicates
from churnscope.llm.quality import fit_quality, one_label_per_document, quality_score
from churnscope.llm.sharding import shard_documents
from churnscope.llm.storage import stored
from churnscope.llm.token_counts import UnigramModel, read_pieces, token_count
from churnscope.llm.toxicity import score_toxicity
from churnscope.llm.urls import judge_urls
from churnscope.sources.tables import table_location

SHARDS = 8
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(base_dir, name))


def _remainder(modulus: int) -> F.Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``modulus``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus, F.lit(-1))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assign every document to one of eight shards of equal row counts, in shuffled order.

    ``law`` names what the shards have in common (``rows``); ``grown_shard``
    is null, as another shard count gives a new shuffle. A null text counts as empty.
    """
    docs = _table(spark, base_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text") + 1, F.lit(1)).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
    )
    return shard_documents(docs, SHARDS, ("doc_id", "text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict each document's language from its text; a fifth of the documents is held out of the fit."""
    docs = _table(spark, base_dir, "documents")
    held = _remainder(5) == 0
    model = fit_languages(docs.where(~held))
    return docs.select("doc_id", held.alias("held_out"), predict_language("text", model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that stand in a passage shared with a benchmark item, and the items concerned."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, _table(spark, base_dir, "benchmark"))
    hits = F.size("passages.hit_words").cast("long")
    return found.select(
        "doc_id",
        "passages.n_words",
        hits.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "passages.items").cast("binary"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken of each document in a mix half as long again as the corpus, with sources weighted 3, 1, 2 in turn."""
    plan = plan_mix(_table(spark, base_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with equal text and the one that stays of each."""
    return find_copies(_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document; a quarter of the documents is held out of the fit."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held = _remainder(4) == 2
    labels = one_label_per_document(_table(spark, base_dir, "labels"))
    model = fit_quality(docs.where(~held), labels)
    scored = docs.select("doc_id", held.alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of each document; a quarter of the documents is held out of the fit."""
    held = _remainder(4) == 2
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", held.alias("held_out"))
    labels = one_label_per_document(_table(spark, base_dir, "labels"), "toxic")
    scored = score_toxicity(docs, labels, ~F.col("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near-duplicate texts and number of similar documents of each document."""
    groups = group_near_duplicates(_table(spark, base_dir, "documents"))
    return groups.select("doc_id", "class_id", "n_links")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of each document; ``score`` is 1 for a phrase, else the best notice's match."""
    found = find_licenses(_table(spark, base_dir, "documents"))
    best = F.coalesce(F.array_max("notices.share"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(best).alias("score"),
    )


def page_text(html: str) -> F.Column:
    """Text of a web page without scripts, styles, menus and tags, its white space as single spaces."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|nav|footer|aside|title)\b.*?</\1\s*>", " ")
    text = F.regexp_replace(text, r"<[^>]*>", " ")
    for entity, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL.

    A page counts as good if the quality model, fitted on the labelled
    documents, accepts its text.
    """
    labels = one_label_per_document(_table(spark, base_dir, "labels"))
    model = fit_quality(_table(spark, base_dir, "documents").select("doc_id", "text"), labels)
    pages = _table(spark, base_dir, "pages")
    good = (quality_score(page_text("html"), model) >= QUALITY_THRESHOLD).cast("int")
    judged = pages.where("page_id is not null").select("page_id", good.alias("good")).groupBy("page_id").agg(F.min("good").alias("good"))
    return judge_urls(pages, stored(judged, "page-quality"), URL_RULES)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of pre-tokens and tokens of each document."""
    docs = _table(spark, base_dir, "documents")
    counts = token_count("text", UnigramModel(read_pieces()))
    return docs.select("doc_id", counts.alias("c")).select("doc_id", "c.n_pretokens", "c.n_tokens")
