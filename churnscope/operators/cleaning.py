"""Cleaning of the two raw event logs.

Subscription events keep every row; app events are deduplicated on
(merchant, second, canonical type), keeping the row with the lowest event_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import app_event_type, normalize_timestamp, plan_tier, subscription_event_type

SUB_VIEW = "v_sub_events_clean"
APP_VIEW = "v_app_events_clean"


def clean_subscription_events(raw: DataFrame) -> DataFrame:
    """Parse times and canonicalise types and plan tiers; row count unchanged.

    Narrow projection only: no shuffle, so it fuses into the scan's codegen
    stage and Parquet column pruning applies to whatever the caller selects.
    """
    # The lower-cased type is projected once and matched by every rule;
    # Spark keeps the two projections apart rather than repeat lower().
    low = raw.withColumn("event_type_raw", F.lower("event_type"))
    return low.select(
        "event_id",
        "merchant_id",
        normalize_timestamp("event_timestamp").alias("event_timestamp"),
        "event_type_raw",
        subscription_event_type("event_type_raw").alias("event_type"),
        "monthly_price",
        "plan_code_raw",
        plan_tier("plan_code_raw").alias("plan_tier"),
    )


def normalize_app_events(raw: DataFrame) -> DataFrame:
    """App events with parsed time and canonical type, duplicates still present."""
    low = raw.withColumn("_type_low", F.lower("event_type"))
    return low.select(
        "event_id",
        "merchant_id",
        normalize_timestamp("event_timestamp").alias("event_timestamp"),
        app_event_type("_type_low").alias("event_type"),
        "metadata",
    )


def dedup_events(df: DataFrame, keys: list[str], order_by: str = "event_id") -> DataFrame:
    """Keep the first row by ``order_by`` within each group of ``keys``.

    NULL keys form their own group. Written as row_number() == 1, which Spark
    plans as a per-partition group limit before the shuffle, so duplicates
    are dropped map-side; unlike dropDuplicates the surviving row is defined.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_app_events(raw: DataFrame) -> DataFrame:
    """One row per (merchant_id, event_timestamp, event_type).

    The shuffle is keyed on all three columns, so a merchant with a large
    share of the log still spreads over many tasks.
    """
    keys = ["merchant_id", "event_timestamp", "event_type"]
    return dedup_events(normalize_app_events(raw), keys).select(*keys, "metadata")


def register_views(subscriptions_raw: DataFrame, app_events_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Expose both cleaned logs to SQL users as temporary views."""
    subs = clean_subscription_events(subscriptions_raw)
    app = clean_app_events(app_events_raw)
    subs.createOrReplaceTempView(SUB_VIEW)
    app.createOrReplaceTempView(APP_VIEW)
    return subs, app
