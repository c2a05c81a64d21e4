"""Subscription lifecycle: first cancels, censoring, tenure, revenue, survival."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.operators.common import beside

TENURE_BANDS = ("under_60", "60_to_90", "over_90")


def first_cancels(subs_clean: DataFrame) -> DataFrame:
    """Per merchant: earliest timestamped cancel and the number of cancel rows."""
    cancels = subs_clean.where((F.col("event_type") == "cancel") & F.col("event_timestamp").isNotNull())
    return cancels.groupBy("merchant_id").agg(
        F.min("event_timestamp").alias("first_cancel_ts"), F.count(F.lit(1)).alias("n_cancels")
    )


def first_cancel_per_merchant(merchants: DataFrame, subs_clean: DataFrame) -> DataFrame:
    """First cancel time, cancel count and calendar days from install to it."""
    dim = merchants.select("merchant_id", "install_date")
    out = first_cancels(subs_clean).join(dim, "merchant_id", "left")
    return out.select(
        "merchant_id",
        "first_cancel_ts",
        F.col("n_cancels").cast("long"),
        F.datediff(F.to_date("first_cancel_ts"), F.col("install_date")).cast("int").alias("tenure_days"),
    )


def censor_events_at_cancel(app_clean: DataFrame, subs_clean: DataFrame) -> DataFrame:
    """Cleaned app events strictly before the merchant's first cancel.

    The cancel table, one row per merchant, is checkpointed first. The join
    then starts from stored rows, and Spark can split a merchant with a large
    share of the log over several tasks.
    """
    fc = first_cancels(subs_clean).select("merchant_id", "first_cancel_ts").checkpoint(eager=True)
    joined = app_clean.join(fc, "merchant_id", "left")
    keep = (
        F.col("event_timestamp").isNull()
        | F.col("first_cancel_ts").isNull()
        | (F.col("event_timestamp") < F.col("first_cancel_ts"))
    )
    return joined.where(keep).select(*app_clean.columns)


def censor_sales_at_cancel(sales: DataFrame, subs_clean: DataFrame) -> DataFrame:
    """Sales rows dated before the UTC date of the merchant's first cancel."""
    fc = first_cancels(subs_clean).select("merchant_id", F.to_date("first_cancel_ts").alias("_cancel_date"))
    joined = sales.join(fc, "merchant_id", "left")
    keep = F.col("_cancel_date").isNull() | (F.col("event_date") < F.col("_cancel_date"))
    return joined.where(keep).select(*sales.columns)


def cancel_tenure_bands(first_cancel: DataFrame) -> DataFrame:
    """Merchants per tenure band at first cancel (known merchants only); all bands listed."""
    t = F.col("tenure_days")
    band = F.when(t < 60, "under_60").when(t <= 90, "60_to_90").otherwise("over_90")
    counts = (
        first_cancel.where(t.isNotNull()).groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_merchants"))
    )
    spark = first_cancel.sparkSession
    bands = spark.createDataFrame([(b, i) for i, b in enumerate(TENURE_BANDS)], "band string, _order int")
    return bands.join(counts, "band", "left").select(
        "band", F.coalesce(F.col("n_merchants"), F.lit(0)).cast("long").alias("n_merchants")
    )


def upgrade_to_cancel_days(subs_clean: DataFrame) -> DataFrame:
    """First upgrade, first cancel strictly after it and whole days between them."""
    timed = subs_clean.where(F.col("event_timestamp").isNotNull())
    first_up = timed.where(F.col("event_type") == "upgrade_pro").groupBy("merchant_id").agg(
        F.min("event_timestamp").alias("first_upgrade_ts")
    )
    cancels = timed.where(F.col("event_type") == "cancel").select("merchant_id", F.col("event_timestamp").alias("_c"))
    after = cancels.join(first_up, "merchant_id").where(F.col("_c") > F.col("first_upgrade_ts"))
    out = after.groupBy("merchant_id", "first_upgrade_ts").agg(F.min("_c").alias("first_cancel_ts"))
    return out.select(
        "merchant_id",
        "first_upgrade_ts",
        "first_cancel_ts",
        F.timestamp_diff("DAY", F.col("first_upgrade_ts"), F.col("first_cancel_ts")).cast("long").alias("days_to_cancel"),
    )


def month_starts(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month start from ``first`` to ``last`` inclusive."""
    return spark.sql(
        f"SELECT explode(sequence(DATE'{first.isoformat()}', DATE'{last.isoformat()}', INTERVAL 1 MONTH)) AS month"
    )


def monthly_recurring_revenue(
    subs_clean: DataFrame, first: dt.date, last: dt.date, price: float = 29.0
) -> DataFrame:
    """Paying merchants and MRR at each month end from ``first`` to ``last``.

    Each merchant's state at the end of a month is its latest upgrade or
    cancel up to then (a cancel wins equal times). Per merchant the last
    event of each month gives a state change; +1/-1 deltas per month are
    summed into a table with one row per calendar month, and a running sum
    over that small table counts the paying merchants.
    """
    spark = subs_clean.sparkSession
    after_last = dt.date(last.year + last.month // 12, last.month % 12 + 1, 1)
    end_instant = F.lit(f"{after_last.isoformat()} 00:00:00").cast("timestamp")
    ev = subs_clean.where(
        F.col("event_type").isin("upgrade_pro", "cancel")
        & F.col("event_timestamp").isNotNull()
        & (F.col("event_timestamp") < end_instant)
    )
    ev = ev.select(
        "merchant_id",
        F.trunc(F.col("event_timestamp").cast("date"), "month").alias("month"),
        F.struct(
            F.col("event_timestamp").alias("ts"), (F.col("event_type") == "cancel").cast("int").alias("is_cancel")
        ).alias("_ev"),
    )
    month_end = ev.groupBy("merchant_id", "month").agg(F.max("_ev").alias("_last"))
    paying = (F.col("_last.is_cancel") == 0).cast("int")
    w = Window.partitionBy("merchant_id").orderBy("month")
    changes = month_end.withColumn("_paying", paying).withColumn(
        "_delta", F.col("_paying") - F.coalesce(F.lag("_paying").over(w), F.lit(0))
    )
    first_lit = F.lit(first)
    deltas = (
        changes.where(F.col("_delta") != 0)
        .withColumn("month", F.greatest(F.col("month"), first_lit))
        .groupBy("month")
        .agg(F.sum("_delta").alias("_delta"))
    )
    months = month_starts(spark, first, last)
    # One row per calendar month in the report: the running sum is small by design.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = months.join(deltas, "month", "left").withColumn(
        "paying_merchants", F.sum(F.coalesce(F.col("_delta"), F.lit(0))).over(running).cast("long")
    )
    return out.select("month", "paying_merchants", (F.col("paying_merchants") * F.lit(float(price))).alias("mrr"))


def survival_curve(cohort: DataFrame, merchants: DataFrame, subs_clean: DataFrame, days: int = 90) -> DataFrame:
    """Share of the cohort without a cancel on or before each day 0..days since install."""
    spark = cohort.sparkSession
    members = cohort.select("merchant_id").join(merchants.select("merchant_id", "install_date"), "merchant_id")
    # Stored once, as the cohort is both counted and joined.
    members = members.checkpoint(eager=True)
    fc = first_cancels(subs_clean).select("merchant_id", "first_cancel_ts")
    k = F.greatest(
        F.lit(0),
        F.floor(
            (F.col("first_cancel_ts").cast("double") - F.col("install_date").cast("timestamp").cast("double")) / 86400.0
        ),
    )
    per_day = (
        members.join(fc, "merchant_id")
        .withColumn("day", k.cast("int"))
        .where(F.col("day") <= days)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    n = members.agg(F.count(F.lit(1)).alias("n_cohort"))
    grid = spark.range(0, days + 1).select(F.col("id").cast("int").alias("day"))
    # days + 1 rows: a running total over this fixed grid is one small task.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    curve = grid.join(per_day, "day", "left").withColumn(
        "n_cancelled", F.sum(F.coalesce(F.col("_c"), F.lit(0))).over(running).cast("long")
    )
    out = beside(curve, n)
    return out.select(
        "day",
        F.col("n_cohort").cast("long"),
        "n_cancelled",
        F.when(F.col("n_cohort") > 0, (F.col("n_cohort") - F.col("n_cancelled")) / F.col("n_cohort")).cast("double").alias(
            "retained_share"
        ),
    )
