"""Jobs on monthly merchant history, revenue movements and failures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import history
from churnscope.operators.cleaning import clean_app_events, clean_subscription_events, normalize_app_events
from churnscope.session import result_path, use_utc
from churnscope.sources.tables import BaseTables, load_tables, materialize

FIRST_MONTH = dt.date(2025, 3, 1)
LAST_MONTH = dt.date(2026, 3, 1)
HEALTH_TABLE = "monthly_merchant_health"


def _tables(spark: SparkSession, base_dir: str) -> BaseTables:
    use_utc(spark)
    return load_tables(spark, base_dir)


def revenue_movements_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, returned and lost paying merchants per month, to show whether signups outrun churn."""
    subs = clean_subscription_events(_tables(spark, base_dir).subscriptions)
    return history.revenue_movements(subs, FIRST_MONTH, LAST_MONTH)


def monthly_merchant_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return each merchant's month-by-month history for dashboards."""
    t = _tables(spark, base_dir)
    subs, app = clean_subscription_events(t.subscriptions), normalize_app_events(t.app_events)
    health = history.monthly_health(t.merchants, subs, app, t.sales, LAST_MONTH)
    return materialize(health, result_path(spark, base_dir, HEALTH_TABLE))


def failure_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures by logged cause, with merchants hit and cancels that followed, to rank technical fixes."""
    t = _tables(spark, base_dir)
    return history.failure_causes(clean_app_events(t.app_events), clean_subscription_events(t.subscriptions))


def sms_failure_after_integration_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of failed SMS by days since the last integration error, to see whether errors stop alerts."""
    return history.sms_failure_after_error(normalize_app_events(_tables(spark, base_dir).app_events))
