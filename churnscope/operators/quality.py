"""Data-quality audits of the raw tables: constraints, spellings, bad times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions import app_event_type, is_readable_timestamp, plan_tier, subscription_event_type
from churnscope.operators.cleaning import normalize_app_events
from churnscope.operators.common import beside, count_keys, union_all
from churnscope.sources.schemas import (
    APP_EVENTS,
    DIM_MERCHANTS,
    FACT_TABLES,
    PRIMARY_KEYS,
    RECOVERED_SALES,
    SUBSCRIPTION_EVENTS,
)
from churnscope.sources.tables import BaseTables

# Required columns audited by check_constraints, per table.
AUDITED_NOT_NULL = {
    DIM_MERCHANTS: ("install_date",),
    SUBSCRIPTION_EVENTS: ("merchant_id", "event_timestamp", "event_type"),
    APP_EVENTS: ("merchant_id", "event_timestamp", "event_type"),
    RECOVERED_SALES: ("merchant_id", "event_date", "recovered_sales_nzd"),
}


def _by_name(tables: BaseTables) -> dict[str, DataFrame]:
    return {
        DIM_MERCHANTS: tables.merchants,
        SUBSCRIPTION_EVENTS: tables.subscriptions,
        APP_EVENTS: tables.app_events,
        RECOVERED_SALES: tables.sales,
    }


def check_constraints(tables: BaseTables) -> DataFrame:
    """Violations per (table_name, rule): primary key, NOT NULL, merchant foreign key.

    pk: rows minus distinct non-null keys, counted exactly by ``count_keys``.
    The foreign-key count is a left-anti join of each fact's distinct merchant
    ids (small) against the dimension keys.
    Every rule yields a row, including zero counts.
    """
    frames = _by_name(tables)
    dim_keys = tables.merchants.select("merchant_id").where(F.col("merchant_id").isNotNull()).distinct()
    parts = []
    for name, df in frames.items():
        pk = PRIMARY_KEYS[name]
        nulls = {f"not_null:{c}": F.col(c).isNull() for c in AUDITED_NOT_NULL[name]}
        counts = count_keys(df, pk, **nulls)
        rules = {f"pk:{pk}": F.col("rows") - F.col("distinct_keys")} | {r: F.col(r) for r in nulls}
        stacked = counts.select(
            F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), n.alias("violations")) for r, n in rules.items()]))
        )
        parts.append(stacked.select(F.lit(name).alias("table_name"), "rule", "violations"))
        if name in FACT_TABLES:
            per_merchant = df.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
                F.count(F.lit(1)).alias("_rows")
            )
            orphans = per_merchant.join(dim_keys, "merchant_id", "left_anti").agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("violations")
            )
            parts.append(orphans.select(F.lit(name).alias("table_name"), F.lit("fk:merchant_id").alias("rule"), "violations"))
    return union_all(parts)


def unparseable_timestamps(tables: BaseTables) -> DataFrame:
    """Raw event rows whose time text is unreadable, from both event tables."""
    cols = ["event_id", "merchant_id", F.col("event_timestamp").alias("raw_timestamp"), "event_type"]
    subs = tables.subscriptions.where(~is_readable_timestamp("event_timestamp")).select(
        F.lit(SUBSCRIPTION_EVENTS).alias("table_name"), *cols
    )
    app = tables.app_events.where(~is_readable_timestamp("event_timestamp")).select(
        F.lit(APP_EVENTS).alias("table_name"), *cols
    )
    return subs.unionByName(app)


def event_type_spellings(tables: BaseTables) -> DataFrame:
    """Raw type spelling -> canonical type with raw row counts, both tables.

    Counted per raw spelling first (a hash aggregate), then mapped, so the
    rule expressions run once per spelling.
    """
    subs = tables.subscriptions.groupBy(F.col("event_type").alias("raw_event_type")).agg(F.count(F.lit(1)).alias("n"))
    app = tables.app_events.groupBy(F.col("event_type").alias("raw_event_type")).agg(F.count(F.lit(1)).alias("n"))
    subs = subs.select(
        F.lit(SUBSCRIPTION_EVENTS).alias("table_name"), "raw_event_type",
        subscription_event_type("raw_event_type").alias("event_type"), "n",
    )
    app = app.select(
        F.lit(APP_EVENTS).alias("table_name"), "raw_event_type", app_event_type("raw_event_type").alias("event_type"), "n"
    )
    return subs.unionByName(app)


def plan_tier_spellings(subscriptions: DataFrame) -> DataFrame:
    """Raw plan code (NULL its own row) -> plan tier with row counts."""
    counts = subscriptions.groupBy("plan_code_raw").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("plan_code_raw", plan_tier("plan_code_raw").alias("plan_tier"), "n")


def duplicate_sales_days(sales: DataFrame) -> DataFrame:
    """Merchant-days with two or more sales rows, their total and ids."""
    return (
        sales.groupBy("merchant_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col("recovered_sales_nzd").cast("decimal(18,2)")).cast("double").alias("total_nzd"),
            F.sort_array(F.collect_list("id")).alias("ids"),
        )
        .where(F.col("n_rows") >= 2)
    )


def sales_day_coverage(sales: DataFrame) -> DataFrame:
    """Span of sales dates per merchant and the days missing inside it.

    Distinct dates are counted exactly from a (merchant, date) pre-aggregate,
    so a merchant's rows are combined map-side before the shuffle.
    """
    per_day = sales.groupBy("merchant_id", "event_date").agg(F.count(F.lit(1)).alias("_rows"))
    span = per_day.groupBy("merchant_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("_rows").alias("n_rows"),
    )
    return span.select(
        "merchant_id", "first_date", "last_date",
        F.col("n_days").cast("long").alias("n_days"), F.col("n_rows").cast("long").alias("n_rows"),
        (F.datediff("last_date", "first_date") + 1 - F.col("n_days")).cast("long").alias("missing_days"),
    )


def app_event_dedup_summary(tables: BaseTables) -> DataFrame:
    """What cleaning removes from the app log: copies, same-second merges, bad times.

    Cleaned rows are the distinct (merchant, second, type) keys, counted with
    a hash aggregate; metadata never has to move.
    """
    raw = tables.app_events
    raw_stats = count_keys(raw, "event_id").select(F.col("rows").alias("raw_rows"), F.col("distinct_keys").alias("distinct_event_ids"))
    keys = normalize_app_events(raw).select("merchant_id", "event_timestamp", "event_type").distinct()
    # One row per merchant before the join, so a merchant with a large share of the log weighs no more than others.
    keys = keys.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("_keys"), F.count_if(F.col("event_timestamp").isNull()).alias("_untimed")
    )
    dim = tables.merchants.select("merchant_id").distinct().withColumn("_known", F.lit(True))
    # Merchants are one row each on the right side; Spark broadcasts them when
    # their measured size is under the broadcast threshold.
    per_merchant = keys.join(dim, "merchant_id", "left")
    clean_stats = per_merchant.agg(
        F.coalesce(F.sum("_keys"), F.lit(0)).alias("cleaned_rows"),
        F.coalesce(F.sum("_untimed"), F.lit(0)).alias("null_timestamp_rows"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_keys"))), F.lit(0)).alias("unknown_merchant_rows"),
    )
    both = beside(raw_stats, clean_stats)
    return both.select(
        F.col("raw_rows").cast("long"),
        F.col("distinct_event_ids").cast("long"),
        F.col("cleaned_rows").cast("long"),
        (F.col("distinct_event_ids") - F.col("cleaned_rows")).cast("long").alias("merged_duplicates"),
        F.col("null_timestamp_rows").cast("long"),
        F.col("unknown_merchant_rows").cast("long"),
    )
