"""Month-by-month history of merchants, revenue movements and the causes and effects of failures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import days_since
from churnscope.operators.asof import latest_so_far
from churnscope.operators.features import daily_activity, daily_sales
from churnscope.operators.lifecycle import month_starts


def _month(time: str | Column) -> Column:
    return F.trunc(F.to_date(time), "month")


def billing_months(subs_clean: DataFrame) -> DataFrame:
    """Per merchant and month: its last upgrade or cancel (``state``), and whether it upgraded and cancelled.

    A cancel counts as later than an upgrade at the same time, so the largest
    ``state`` up to a month tells whether the merchant pays at its end.
    """
    is_cancel = (F.col("event_type") == "cancel").cast("int")
    events = subs_clean.where(F.col("event_type").isin("upgrade_pro", "cancel") & F.col("event_timestamp").isNotNull())
    return events.groupBy("merchant_id", _month("event_timestamp").alias("month")).agg(
        F.max(F.struct(F.col("event_timestamp").alias("ts"), is_cancel.alias("is_cancel"))).alias("state"),
        F.max(1 - is_cancel).alias("upgraded"),
        F.max(is_cancel).alias("cancelled"),
    )


def revenue_movements(subs_clean: DataFrame, first: dt.date, last: dt.date, price: float = 29.0) -> DataFrame:
    """New, returned and lost paying merchants of each month, with the counts before and after.

    Only months in which a merchant's state changes are summed; the running
    total goes over one row per calendar month.
    """
    earlier = Window.partitionBy("merchant_id").orderBy("month")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    pays = (F.col("state.is_cancel") == 0).cast("int")
    moves = billing_months(subs_clean).select(
        "month",
        (pays - F.coalesce(F.lag(pays).over(earlier), F.lit(0))).alias("change"),
        F.coalesce(F.max("upgraded").over(before), F.lit(0)).alias("known"),
    )
    # All months before the report count towards its first opening.
    start = F.add_months(F.lit(first), -1)
    sums = moves.where("change != 0").groupBy(F.greatest("month", start).alias("month")).agg(
        F.count_if(F.expr("change > 0 and known = 0")).alias("new_merchants"),
        F.count_if(F.expr("change > 0 and known = 1")).alias("returned"),
        F.count_if(F.expr("change < 0")).alias("lost"),
    )
    grid = month_starts(subs_clean.sparkSession, dt.date(first.year - (first.month == 1), (first.month - 2) % 12 + 1, 1), last)
    rows = grid.join(sums, "month", "left").na.fill(0)
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    net = F.col("new_merchants") + F.col("returned") - F.col("lost")
    rows = rows.withColumn("net", net).withColumn("closing", F.sum("net").over(running))
    return rows.where(F.col("month") >= F.lit(first)).select(
        "month", (F.col("closing") - F.col("net")).alias("opening"), "new_merchants", "returned", "lost", "closing",
        (F.col("net") * float(price)).alias("mrr_change"),
    )


def monthly_health(
    merchants: DataFrame, subs_clean: DataFrame, app_normalized: DataFrame, sales: DataFrame, last: dt.date, price: float = 29.0
) -> DataFrame:
    """Usage, reliability, sales and paying status per merchant and month, from install to ``last``.

    Every log is rolled up per merchant and month before the parts meet, so
    the windows see a few rows per merchant however busy it is.
    """
    types = {
        "dashboard_view": "dashboard_views", "sms_sent": "sms_sent", "sms_failed": "sms_failed",
        "integration_error": "integration_errors",
    }
    daily = daily_activity(app_normalized, list(types))
    is_type = lambda name: F.col("event_type") == name
    usage = daily.groupBy("merchant_id", _month("day").alias("month")).agg(
        *[F.sum(F.when(is_type(t), F.col("n"))).alias(c) for t, c in types.items()],
        F.max(F.when(is_type("dashboard_view"), F.col("last_ts"))).alias("last_dashboard"),
    )
    revenue = daily_sales(sales).groupBy("merchant_id", _month("event_date").alias("month")).agg(F.sum("amount").alias("amount"))
    installed = merchants.where(F.trunc("install_date", "month") <= F.lit(last))
    months = F.sequence(F.trunc("install_date", "month"), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    frame = installed.select("merchant_id", F.explode(months).alias("month"), F.lit(True).alias("listed"))
    parts = frame
    for part in (usage, revenue, billing_months(subs_clean)):
        parts = parts.unionByName(part, allowMissingColumns=True)
    rows = parts.groupBy("merchant_id", "month").agg(
        *[F.max(c).alias(c) for c in ("listed", *types.values(), "last_dashboard", "amount", "state", "cancelled")]
    )
    so_far = Window.partitionBy("merchant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"state": F.max("state").over(so_far), "last_dashboard": F.max("last_dashboard").over(so_far)})
    paying = F.coalesce((F.col("state.is_cancel") == 0).cast("int"), F.lit(0))
    recovered = F.coalesce("amount", F.lit(0)).cast("double")
    return rows.where("listed").select(
        "merchant_id",
        "month",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in types.values()],
        days_since(F.col("last_dashboard"), F.add_months("month", 1).cast("timestamp")).alias("days_since_last_dashboard"),
        recovered.alias("recovered_sales"),
        paying.alias("is_paying"),
        F.when(paying == 1, recovered / float(price)).alias("roi_ratio"),
        F.coalesce("cancelled", F.lit(0)).alias("cancelled"),
    )


def _text_at(metadata: str, key: str) -> Column:
    """The text under ``key`` of a valid JSON object; null for other values and invalid JSON."""
    value = F.try_variant_get(F.try_parse_json(metadata), f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def failure_causes(app_clean: DataFrame, subs_clean: DataFrame, days: int = 30) -> DataFrame:
    """Failed SMS and integration errors by logged cause, with merchants hit and cancels within ``days``.

    The cancels are stored before the join, so that Spark can split a
    merchant with a large share of the events.
    """
    kind = F.col("event_type")
    cause = F.when(kind == "sms_failed", _text_at("metadata", "reason")).otherwise(_text_at("metadata", "error"))
    events = app_clean.where(kind.isin("sms_failed", "integration_error") & F.col("event_timestamp").isNotNull())
    events = events.select("merchant_id", "event_timestamp", "event_type", cause.alias("cause"))
    cancels = subs_clean.where("event_type = 'cancel' and event_timestamp is not null")
    cancels = cancels.select("merchant_id", F.col("event_timestamp").alias("cancel_ts")).distinct().checkpoint(eager=True)
    wait = F.col("cancel_ts").cast("double") - F.col("event_timestamp").cast("double")
    followed = events.join(cancels, "merchant_id").where((wait > 0) & (wait <= days * 86400))
    followed = followed.groupBy("event_type", "cause").agg(F.count_distinct("merchant_id").alias("n_cancelled_30d"))
    followed = followed.select(F.col("event_type").alias("_type"), F.col("cause").alias("_cause"), "n_cancelled_30d")
    counts = events.groupBy("event_type", "cause").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("merchant_id").alias("n_merchants")
    )
    same = (F.col("event_type") == F.col("_type")) & F.col("cause").eqNullSafe(F.col("_cause"))
    return counts.join(followed, same, "left").select(
        "event_type", "cause", "n_events", "n_merchants", F.coalesce("n_cancelled_30d", F.lit(0)).alias("n_cancelled_30d")
    )


def sms_failure_after_error(app_normalized: DataFrame, partitions: int | None = None) -> DataFrame:
    """Share of SMS attempts that fail, by whole days since the merchant's last integration error.

    ``partitions`` is passed on to the lookup of the last error.
    """
    types = ("sms_sent", "sms_failed", "integration_error")
    keys = app_normalized.where(F.col("event_type").isin(*types) & F.col("event_timestamp").isNotNull())
    keys = keys.select("merchant_id", "event_timestamp", "event_type").distinct()
    error = F.when(F.col("event_type") == "integration_error", F.col("event_timestamp"))
    rows = latest_so_far(keys.withColumn("error_ts", error), "merchant_id", "event_timestamp", "error_ts", "last_error", partitions)
    failed = F.count_if(F.col("event_type") == "sms_failed")
    since = days_since(F.col("last_error"), F.col("event_timestamp"))
    return rows.where("event_type != 'integration_error'").groupBy(since.alias("days_since_error")).agg(
        F.count(F.lit(1)).alias("attempts"),
        failed.alias("failed"),
        F.count_distinct("merchant_id").alias("n_merchants"),
        (failed / F.count(F.lit(1))).alias("fail_share"),
    )
