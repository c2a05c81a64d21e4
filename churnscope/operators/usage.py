"""Product-usage rollups over the cleaned app log and recovered sales.

Counts of cleaned rows only need the deduplication key (merchant, second,
type), so these reports start from ``cleaned_event_keys``: a hash aggregate
with map-side combining that never moves metadata and keeps a very active
merchant spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.cleaning import normalize_app_events
from churnscope.operators.features import daily_activity, daily_sales

RELIABILITY_TYPES = ("sms_sent", "sms_failed", "integration_error")


def cleaned_event_keys(app_raw: DataFrame) -> DataFrame:
    """Distinct (merchant_id, event_timestamp, event_type): the rows of the cleaned log."""
    return normalize_app_events(app_raw).select("merchant_id", "event_timestamp", "event_type").distinct()


def usage_counts(keys: DataFrame, period: str) -> DataFrame:
    """Cleaned events per merchant, period and type ('month' or 'day'); NULL times skipped."""
    timed = keys.where(F.col("event_timestamp").isNotNull())
    if period == "month":
        bucket = F.trunc(F.to_date("event_timestamp"), "month").alias("month")
    elif period == "day":
        bucket = F.to_date("event_timestamp").alias("day")
    else:
        raise ValueError("period must be 'month' or 'day'")
    return timed.groupBy("merchant_id", bucket, "event_type").agg(F.count(F.lit(1)).alias("n"))


def monthly_sms_reliability(keys: DataFrame) -> DataFrame:
    """Platform-wide SMS and integration health per UTC month."""
    timed = keys.where(F.col("event_timestamp").isNotNull() & F.col("event_type").isin(*RELIABILITY_TYPES))
    t = F.col("event_type")
    out = timed.groupBy(F.trunc(F.to_date("event_timestamp"), "month").alias("month")).agg(
        F.count_if(t == "sms_sent").alias("sms_sent"),
        F.count_if(t == "sms_failed").alias("sms_failed"),
        F.count_if(t == "integration_error").alias("integration_errors"),
        F.count_distinct(F.when(t == "integration_error", F.col("merchant_id"))).alias("merchants_with_errors"),
    )
    att = F.col("sms_sent") + F.col("sms_failed")
    return out.withColumn("fail_share", F.when(att > 0, F.col("sms_failed") / att).cast("double"))


def top_error_merchants(keys: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` merchants with most integration errors, with first and last error time."""
    errs = keys.where((F.col("event_type") == "integration_error") & F.col("event_timestamp").isNotNull())
    per = errs.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("integration_errors"),
        F.min("event_timestamp").alias("first_error_ts"),
        F.max("event_timestamp").alias("last_error_ts"),
    )
    order = [F.desc("integration_errors"), F.asc("merchant_id")]
    top = per.orderBy(*order).limit(n)
    # At most n rows after the top-n: numbering them is a tiny single task.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "merchant_id", "integration_errors", "first_error_ts", "last_error_ts")


def monthly_recovered_sales(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Recovered sales per calendar month and merchant country (known merchants)."""
    per_day = sales.groupBy("merchant_id", "event_date").agg(
        F.sum(F.col("recovered_sales_nzd").cast("decimal(18,2)")).alias("_amt"), F.count(F.lit(1)).alias("_rows")
    )
    joined = per_day.join(merchants.select("merchant_id", "country"), "merchant_id")
    return joined.groupBy(F.trunc("event_date", "month").alias("month"), "country").agg(
        F.sum("_amt").cast("double").alias("total_nzd"),
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count_distinct("merchant_id").alias("n_merchants"),
    )


def reliability_stats(merchants: DataFrame, daily: DataFrame, days: int = 90) -> DataFrame:
    """SMS attempts, failures per attempt and integration errors per day over days 0..days-1.

    ``daily`` is the rollup of ``daily_activity`` with these types at least.
    """
    frame = merchants.select("merchant_id", "install_date")
    inwin = frame.join(daily, "merchant_id").where(
        (F.col("day") >= F.col("install_date")) & (F.col("day") < F.date_add("install_date", int(days)))
    )
    t = F.col("event_type")
    agg = inwin.groupBy("merchant_id").agg(
        F.sum(F.when(t == "sms_sent", F.col("n")).otherwise(0)).alias("_sent"),
        F.sum(F.when(t == "sms_failed", F.col("n")).otherwise(0)).alias("_failed"),
        F.sum(F.when(t == "integration_error", F.col("n")).otherwise(0)).alias("_errors"),
    )
    out = frame.join(agg, "merchant_id", "left")
    sent = F.coalesce(F.col("_sent"), F.lit(0)).cast("long")
    failed = F.coalesce(F.col("_failed"), F.lit(0)).cast("long")
    errors = F.coalesce(F.col("_errors"), F.lit(0)).cast("long")
    attempts = sent + failed
    return out.select(
        "merchant_id",
        attempts.alias("sms_attempts"),
        failed.alias("sms_failed"),
        F.when(attempts > 0, failed / attempts).otherwise(F.lit(0.0)).cast("double").alias("fail_per_attempt"),
        errors.alias("integration_errors"),
        (errors / F.lit(float(max(days, 1)))).cast("double").alias("integration_error_rate"),
    )


def horizon_roi(merchants: DataFrame, sales: DataFrame, days: int = 90, months: int = 3, price: float = 29.0) -> DataFrame:
    """Sales over days 0..days-1 since install over ``months`` of the Pro price."""
    frame = merchants.select("merchant_id", "install_date")
    daily = daily_sales(sales)
    inwin = frame.join(daily, "merchant_id").where(
        (F.col("event_date") >= F.col("install_date")) & (F.col("event_date") <= F.date_add("install_date", int(days) - 1))
    )
    agg = inwin.groupBy("merchant_id").agg(F.sum("amount").alias("_s"))
    sales_90d = F.coalesce(F.col("_s"), F.lit(0)).cast("double")
    divisor = float(months) * float(price)
    roi = sales_90d / F.lit(divisor) if divisor > 0 else F.lit(0.0)
    return frame.join(agg, "merchant_id", "left").select(
        "merchant_id", sales_90d.alias("sales_90d"), roi.cast("double").alias("roi_90d")
    )


def approx_active_merchants(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active merchants per UTC month; repeated events do not matter."""
    timed = events.where(F.col("event_timestamp").isNotNull())
    return timed.groupBy(F.trunc(F.to_date("event_timestamp"), "month").alias("month")).agg(
        F.approx_count_distinct("merchant_id", rsd).alias("active_merchants")
    )


def event_heavy_merchants(keys: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``min_share`` of the cleaned log, with counts and share.

    Per-merchant counts come from a partial (map-side) hash aggregate, so a
    merchant with a third of the rows costs one row per task before the
    shuffle; the counts are exact, which is inside any approximation bound.
    """
    per = keys.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("approx_events"))
    total = keys.agg(F.count(F.lit(1)).alias("_n"))
    joined = per.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return joined.select(
        "merchant_id", F.col("approx_events").cast("long"), (F.col("approx_events") / F.col("_n")).alias("share")
    ).where(F.col("share") >= F.lit(float(min_share)))
