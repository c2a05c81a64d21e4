"""Incremental refresh of the stored feature table.

State is a versioned feature table plus a manifest row holding the highest
applied key of each raw table. Keys are assigned in arrival order, so rows
above the watermark are exactly the rows appended since the last refresh,
late events with old timestamps included. Merchant ids need not ascend: a
merchant is new if the stored table lacks it. Only merchants those rows touch
are recomputed, from their full history, and merged into a new version; the
manifest is written last, so a stopped refresh is simply redone.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.config import DEFAULT_CONFIG, FeatureConfig
from churnscope.operators.features import build_features
from churnscope.session import path_exists
from churnscope.sources.tables import BaseTables

MAX_BROADCAST_MERCHANTS = 100_000

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("max_merchant_id", T.LongType()),
    T.StructField("max_subscription_event_id", T.LongType()),
    T.StructField("max_app_event_id", T.LongType()),
    T.StructField("max_sales_id", T.LongType()),
])


def _manifests(spark: SparkSession, root: str) -> DataFrame:
    path = posixpath.join(root, "manifest")
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def current_manifest(spark: SparkSession, root: str):
    """Latest committed manifest row, or None before the first build."""
    return _manifests(spark, root).orderBy(F.desc("version")).limit(1).first()


def current_features(spark: SparkSession, root: str) -> DataFrame:
    m = current_manifest(spark, root)
    if m is None:
        raise FileNotFoundError(f"no committed feature table under {root}")
    return spark.read.parquet(posixpath.join(root, f"version={m['version']}"))


def _watermarks(tables: BaseTables) -> DataFrame:
    def mx(df: DataFrame, col: str, alias: str) -> DataFrame:
        return df.agg(F.max(col).alias(alias)).withColumn("_one", F.lit(1))

    parts = [
        mx(tables.merchants, "merchant_id", "max_merchant_id"),
        mx(tables.subscriptions, "event_id", "max_subscription_event_id"),
        mx(tables.app_events, "event_id", "max_app_event_id"),
        mx(tables.sales, "id", "max_sales_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "_one")
    return out.drop("_one")


def _commit(spark: SparkSession, root: str, version: int, features: DataFrame, marks: DataFrame) -> DataFrame:
    path = posixpath.join(root, f"version={version}")
    features.write.mode("overwrite").parquet(path)
    marks.select(F.lit(version).cast("long").alias("version"), *MANIFEST_SCHEMA.fieldNames()[1:]).write.mode(
        "append"
    ).parquet(posixpath.join(root, "manifest"))
    return spark.read.parquet(path)


def initial_build(spark: SparkSession, root: str, tables: BaseTables, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build and commit version 1 of the feature table from ``tables``."""
    feats = build_features(tables.merchants, tables.subscriptions, tables.app_events, tables.sales, cfg)
    return _commit(spark, root, 1, feats, _watermarks(tables))


def upsert_features(spark: SparkSession, root: str, tables: BaseTables, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge merchants touched by rows above the watermarks into a new version.

    With no new rows the current version is returned unchanged.
    """
    m = current_manifest(spark, root)
    if m is None:
        return initial_build(spark, root, tables, cfg)

    def above(df: DataFrame, col: str, mark) -> DataFrame:
        return df.where(F.col(col) > F.lit(mark)) if mark is not None else df

    touched = (
        tables.merchants.select("merchant_id").join(current_features(spark, root), "merchant_id", "left_anti")
        .unionByName(above(tables.subscriptions, "event_id", m["max_subscription_event_id"]).select("merchant_id"))
        .unionByName(above(tables.app_events, "event_id", m["max_app_event_id"]).select("merchant_id"))
        .unionByName(above(tables.sales, "id", m["max_sales_id"]).select("merchant_id"))
        .distinct()
        .checkpoint(eager=True)
    )
    n_touched = touched.count()
    if n_touched == 0:
        return current_features(spark, root)

    def of_touched(fact: DataFrame) -> DataFrame:
        # Few merchants are broadcast, so that other rows are dropped where they are read. For many, each fact would
        # have to be shuffled by merchant, and an active merchant would land whole in one task; features are built
        # for the merchants given, so there the facts stay as they are and only their daily sums meet the merchants.
        return fact.join(F.broadcast(touched), "merchant_id", "left_semi") if n_touched <= MAX_BROADCAST_MERCHANTS else fact

    fresh = build_features(
        tables.merchants.join(touched, "merchant_id", "left_semi"),
        of_touched(tables.subscriptions),
        of_touched(tables.app_events),
        of_touched(tables.sales),
        cfg,
    )
    kept = current_features(spark, root).join(touched, "merchant_id", "left_anti")
    merged = kept.unionByName(fresh)
    return _commit(spark, root, int(m["version"]) + 1, merged, _watermarks(tables))
