"""The point-in-time merchant health table.

Every merchant has its own clock that starts at midnight UTC of its install
date. Activity is measured over the window days before ``prediction_ts``;
the label looks up to ``label_ts``.

Plan shape: each fact is pre-aggregated before it meets the merchant frame.
App events collapse to one row per (merchant, day, type) and sales to one row
per (merchant, date), with partial (map-side) aggregation, so a merchant that
owns a large share of the log never lands whole in one task. The frame then
joins these compact rollups on merchant_id with a range condition; the
rollup holds at most a few rows per merchant and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.config import DEFAULT_CONFIG, FeatureConfig
from churnscope.functions import days_since, roi_ratio, sms_fail_rate
from churnscope.operators.cleaning import clean_subscription_events, normalize_app_events

FEATURE_COLUMNS = (
    "merchant_id",
    "install_date",
    "prediction_ts",
    "label_ts",
    "country",
    "acquisition_channel",
    "industry",
    "is_pro_by_pred",
    "dashboard_views_30d",
    "sms_sent_30d",
    "sms_failed_30d",
    "integration_errors_30d",
    "sms_fail_rate_30d",
    "days_since_last_dashboard",
    "recovered_sales_30d",
    "roi_ratio_30d",
    "churn_by_90",
)

# Canonical app event types that feed the window counts, with output names.
WINDOW_COUNT_TYPES = (
    ("dashboard_view", "dashboard_views_30d"),
    ("sms_sent", "sms_sent_30d"),
    ("sms_failed", "sms_failed_30d"),
    ("integration_error", "integration_errors_30d"),
)


def _midnight(d: Column) -> Column:
    return d.cast("timestamp")


def prediction_frame(
    merchants: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG, prediction_days: Sequence[int] | None = None
) -> DataFrame:
    """One row per merchant (and prediction day) with its two cut-offs.

    ``pred_date`` is the calendar date of ``prediction_ts``. With several
    ``prediction_days`` each merchant is repeated once per day through an
    array explode, which stays a narrow transformation.
    """
    df = merchants
    if prediction_days is None:
        df = df.withColumn("prediction_day", F.lit(int(cfg.prediction_day)))
    else:
        df = df.withColumn("prediction_day", F.explode(F.array(*[F.lit(int(d)) for d in prediction_days])))
    pred_date = F.date_add("install_date", F.col("prediction_day"))
    return df.select(
        "merchant_id",
        "install_date",
        _midnight(pred_date).alias("prediction_ts"),
        _midnight(F.date_add("install_date", int(cfg.label_horizon_days))).alias("label_ts"),
        "country",
        "acquisition_channel",
        "industry",
        "prediction_day",
        pred_date.alias("pred_date"),
    )


def subscription_milestones(subs_clean: DataFrame) -> DataFrame:
    """Per merchant: first upgrade and first cancel time (NULL times ignored).

    "Any upgrade at or before t" is "first upgrade <= t", so one hash
    aggregate replaces the two existence subqueries and reads the log once.
    """
    return subs_clean.groupBy("merchant_id").agg(
        F.min(F.when(F.col("event_type") == "upgrade_pro", F.col("event_timestamp"))).alias("first_upgrade_ts"),
        F.min(F.when(F.col("event_type") == "cancel", F.col("event_timestamp"))).alias("first_cancel_ts"),
    )


def daily_activity(app_normalized: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated app activity rolled up per (merchant_id, day, event_type).

    ``n`` counts distinct event seconds (the cleaned rows) that day,
    ``n_midnight`` those at exactly 00:00:00, and ``last_ts`` the latest.
    Deduplication needs only the (merchant, second, type) key, so metadata is
    never shuffled. One shuffle by merchant, day and type serves it and the
    counts, and spreads a merchant with a large share of the log by its days.
    """
    df = app_normalized.where(F.col("event_timestamp").isNotNull())
    if types is not None:
        df = df.where(F.col("event_type").isin(*types))
    group = ["merchant_id", "day", "event_type"]
    # With a given number of partitions, Spark doesn't merge them into one large one per core: few events
    # share a key, so a task has to hold nearly as many keys as it gets rows.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select("merchant_id", F.to_date("event_timestamp").alias("day"), "event_type", "event_timestamp")
    return (
        keys.repartition(partitions, *group)
        .distinct()
        .groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("event_timestamp") == _midnight(F.col("day"))).alias("n_midnight"),
            F.max("event_timestamp").alias("last_ts"),
        )
    )


def feature_activity(app_events_raw: DataFrame) -> DataFrame:
    """Daily rollup of the app event types that features are made of."""
    return daily_activity(normalize_app_events(app_events_raw), [t for t, _ in WINDOW_COUNT_TYPES])


def window_event_counts(frame: DataFrame, daily: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Window counts per type and the latest dashboard view at or before prediction.

    The window is prediction_ts - window_days through prediction_ts, both
    ends inclusive: whole days pred_date - window_days .. pred_date - 1 plus
    events at exactly midnight of pred_date. The recency lookup has no lower
    bound, so the join keeps every day up to pred_date and the window bound
    sits inside each count.
    """
    f = frame.select("merchant_id", "prediction_day", "pred_date", "prediction_ts")
    joined = f.join(daily, "merchant_id").where(F.col("day") <= F.col("pred_date"))
    in_window = F.col("day") >= F.date_sub("pred_date", int(cfg.window_days))
    before = F.col("day") < F.col("pred_date")
    on_cutoff = F.col("day") == F.col("pred_date")
    aggs = []
    for event_type, name in WINDOW_COUNT_TYPES:
        is_type = F.col("event_type") == event_type
        aggs.append(
            F.sum(
                F.when(is_type & in_window & before, F.col("n"))
                .when(is_type & on_cutoff, F.col("n_midnight"))
                .otherwise(F.lit(0))
            ).alias(name)
        )
    is_dash = F.col("event_type") == "dashboard_view"
    aggs.append(
        F.max(
            F.when(is_dash & before, F.col("last_ts")).when(
                is_dash & on_cutoff & (F.col("n_midnight") > 0), F.col("prediction_ts")
            )
        ).alias("last_dashboard_ts")
    )
    return joined.groupBy("merchant_id", "prediction_day").agg(*aggs)


def daily_sales(sales: DataFrame) -> DataFrame:
    """Recovered sales per (merchant_id, event_date), restated rows summed.

    Money is summed as decimal(18,2) so totals do not depend on row order.
    """
    return sales.groupBy("merchant_id", "event_date").agg(
        F.sum(F.col("recovered_sales_nzd").cast("decimal(18,2)")).alias("amount")
    )


def window_sales(frame: DataFrame, daily: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sum of sales dated pred_date - window_days through pred_date (or the day before)."""
    f = frame.select("merchant_id", "prediction_day", "pred_date")
    last = F.col("pred_date") if cfg.include_prediction_day else F.date_sub("pred_date", 1)
    cond = (
        (f["merchant_id"] == daily["merchant_id"])
        & (daily["event_date"] >= F.date_sub(f["pred_date"], int(cfg.window_days)))
        & (daily["event_date"] <= last)
    )
    return (
        f.join(daily, cond)
        .groupBy(f["merchant_id"], f["prediction_day"])
        .agg(F.sum("amount").alias("sales_amount"))
    )


def assemble_features(
    frame: DataFrame,
    milestones: DataFrame,
    activity: DataFrame,
    sales: DataFrame,
    cfg: FeatureConfig = DEFAULT_CONFIG,
    keep_prediction_day: bool = False,
) -> DataFrame:
    """Left-join the per-merchant blocks onto the frame: one row per frame row."""
    keys = ["merchant_id", "prediction_day"]
    df = frame.join(milestones, "merchant_id", "left").join(activity, keys, "left").join(sales, keys, "left")
    is_pro = F.coalesce((F.col("first_upgrade_ts") <= F.col("prediction_ts")).cast("int"), F.lit(0))
    churn = F.coalesce((F.col("first_cancel_ts") <= F.col("label_ts")).cast("int"), F.lit(0))
    if cfg.observed_until is not None:
        seen = F.lit(cfg.observed_until.isoformat(sep=" ")).cast("timestamp")
        churn = F.when(F.col("label_ts") > seen, F.lit(None)).otherwise(churn)
    if cfg.exclude_already_churned:
        df = df.where(F.col("first_cancel_ts").isNull() | (F.col("first_cancel_ts") > F.col("prediction_ts")))
    counts = {name: F.coalesce(F.col(name), F.lit(0)).cast("long") for _, name in WINDOW_COUNT_TYPES}
    sales_30d = F.coalesce(F.col("sales_amount"), F.lit(0)).cast("double")
    cols = [
        "merchant_id",
        "install_date",
        "prediction_ts",
        "label_ts",
        "country",
        "acquisition_channel",
        "industry",
        is_pro.alias("is_pro_by_pred"),
        *[c.alias(n) for n, c in counts.items()],
        sms_fail_rate(counts["sms_failed_30d"], counts["sms_sent_30d"], cfg.fail_rate_basis).alias(
            "sms_fail_rate_30d"
        ),
        days_since(F.col("last_dashboard_ts"), F.col("prediction_ts")).alias("days_since_last_dashboard"),
        sales_30d.alias("recovered_sales_30d"),
        roi_ratio(sales_30d, is_pro, cfg.pro_price).alias("roi_ratio_30d"),
        churn.alias("churn_by_90"),
    ]
    if keep_prediction_day:
        cols.append(F.col("prediction_day").cast("int").alias("prediction_day"))
    return df.select(*cols)


def build_features(
    merchants: DataFrame,
    subscriptions_raw: DataFrame,
    app_events_raw: DataFrame,
    sales: DataFrame,
    cfg: FeatureConfig = DEFAULT_CONFIG,
    prediction_days: Sequence[int] | None = None,
    daily: DataFrame | None = None,
) -> DataFrame:
    """The 17-column customer-360 table (plus prediction_day for a backfill).

    ``daily`` is the app events' rollup (``feature_activity``) where the
    caller has it already; the raw events are then not read.

    With ``prediction_days`` the table holds one row per merchant and day,
    computed from the same rollups, so a multi-day backfill reads and
    aggregates each fact once.
    """
    frame = prediction_frame(merchants, cfg, prediction_days)
    milestones = subscription_milestones(
        clean_subscription_events(subscriptions_raw).where(F.col("event_type").isin("upgrade_pro", "cancel"))
    )
    activity = window_event_counts(frame, feature_activity(app_events_raw) if daily is None else daily, cfg)
    sales_30d = window_sales(frame, daily_sales(sales), cfg)
    return assemble_features(frame, milestones, activity, sales_30d, cfg, keep_prediction_day=prediction_days is not None)
