"""Jobs on paid periods, the run-off of revenue and the risk of leaving next month."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.expressions import sigmoid
from churnscope.operators import history, ranking
from churnscope.operators.cleaning import clean_subscription_events, normalize_app_events
from churnscope.operators.diagnostics import numeric_long
from churnscope.operators.logistic import fit_weighted_logistic, linear_predictor
from churnscope.operators.stats import exact_medians
from churnscope.operators.subscriptions import paid_periods, paying_ages, period_value, run_off
from churnscope.session import result_path, use_utc
from churnscope.sources.tables import load_tables, materialize

OBSERVED_UNTIL = dt.datetime(2026, 4, 1)
FIRST_MONTH = dt.date(2025, 3, 1)
LAST_MONTH = dt.date(2026, 3, 1)
PRICE = 29.0
NEXT_MONTH_TABLE = "next_month_churn"
NEXT_MONTH_FEATURES = (
    "dashboard_views", "sms_sent", "sms_failed", "integration_errors", "days_since_last_dashboard", "recovered_sales",
    "months_installed",
)


def paid_period_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each merchant's paid periods with their cost and the sales recovered in them, to show which paid for themselves."""
    use_utc(spark)
    tables = load_tables(spark, base_dir)
    periods = paid_periods(clean_subscription_events(tables.subscriptions), OBSERVED_UNTIL)
    return period_value(periods, tables.sales, OBSERVED_UNTIL, PRICE)


def revenue_run_off(spark: SparkSession, base_dir: str, months: int = 6) -> DataFrame:
    """What the payers of the last month will still bring in over the next ones, by how long past payers stayed."""
    use_utc(spark)
    subs = clean_subscription_events(load_tables(spark, base_dir).subscriptions)
    ages = paying_ages(paid_periods(subs, OBSERVED_UNTIL), subs, FIRST_MONTH, LAST_MONTH).checkpoint(eager=True)
    later = ages.select("merchant_id", F.add_months("month", -1).alias("month"), F.lit(1).alias("still"))
    past = ages.where(F.col("month") < F.lit(LAST_MONTH)).join(later, ["merchant_id", "month"], "left")
    # One row per month of age.
    stayed = {r[0]: (r[1], r[2]) for r in past.groupBy("age").agg(F.count(F.lit(1)), F.count("still")).collect()}
    paying = {r[0]: r[1] for r in ages.where(F.col("month") == F.lit(LAST_MONTH)).groupBy("age").count().collect()}
    expected = run_off(paying, stayed, months)
    ahead = [dt.date(LAST_MONTH.year + (LAST_MONTH.month - 1 + h) // 12, (LAST_MONTH.month - 1 + h) % 12 + 1, 1) for h in range(months + 1)]
    rows = spark.createDataFrame(list(zip(ahead, expected, strict=True)), "month date, expected_paying double")
    revenue = F.col("expected_paying") * PRICE
    return rows.select("month", "expected_paying", revenue.alias("expected_mrr"), (F.lit(expected[0] * PRICE) - revenue).alias("to_replace"))


def next_month_churn_scores(spark: SparkSession, base_dir: str, month: dt.date = LAST_MONTH) -> DataFrame:
    """Risk of every merchant paying in ``month`` to leave in the next one, learned from the months before.

    The scores are stored under the month and replaced by a rerun for it.
    There are none if nobody, or everybody, left before.
    """
    use_utc(spark)
    t = load_tables(spark, base_dir)
    subs, app = clean_subscription_events(t.subscriptions), normalize_app_events(t.app_events)
    health = history.monthly_health(t.merchants, subs, app, t.sales, month, PRICE).checkpoint(eager=True)
    installed = t.merchants.select("merchant_id", F.trunc("install_date", "month").alias("_installed"))
    later = health.select("merchant_id", F.add_months("month", -1).alias("month"), (1 - F.col("is_paying")).alias("left"))
    rows = health.where("is_paying = 1").join(installed, "merchant_id").join(later, ["merchant_id", "month"], "left")
    rows = rows.withColumn("months_installed", F.months_between("month", "_installed"))
    rows = rows.select("merchant_id", "month", "left", *[F.col(c).cast("double").alias(c) for c in NEXT_MONTH_FEATURES]).checkpoint(eager=True)
    train, current = rows.where(F.col("month") < F.lit(month)), rows.where(F.col("month") == F.lit(month))
    if train.select("left").distinct().count() < 2:
        scored = current.select("merchant_id", F.lit(0.0).alias("score")).limit(0)
    else:
        found = exact_medians(numeric_long(train.withColumnRenamed("left", "churn_by_90"), NEXT_MONTH_FEATURES)).collect()
        fills = dict.fromkeys(NEXT_MONTH_FEATURES, 0.0) | {r["feature"]: r["median"] for r in found if r["median"] is not None}
        unweighted = train.na.fill(fills).withColumn("_w", F.lit(1.0)).checkpoint(eager=True)
        fit = fit_weighted_logistic(unweighted, NEXT_MONTH_FEATURES, "left", "_w")
        eta = linear_predictor(NEXT_MONTH_FEATURES, fit.coefficients, fit.intercept)
        scored = current.na.fill(fills).select("merchant_id", sigmoid(eta).alias("score"))
    ranked = ranking.rank_by_score(scored, rank_col="risk_rank").select("merchant_id", "score", "risk_rank")
    return materialize(ranked, result_path(spark, base_dir, posixpath.join(NEXT_MONTH_TABLE, f"{month:%Y-%m}")))
