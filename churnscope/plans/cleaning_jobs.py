"""Jobs over the cleaned event logs and raw-table audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import cleaning, diagnostics, quality
from churnscope.session import use_utc
from churnscope.sources.tables import load_tables


def clean_subscription_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing events with UTC times, canonical types and plan tiers (view v_sub_events_clean)."""
    use_utc(spark)
    t = load_tables(spark, base_dir)
    subs, _ = cleaning.register_views(t.subscriptions, t.app_events)
    return subs


def clean_app_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated app events with UTC times and canonical types (view v_app_events_clean)."""
    use_utc(spark)
    t = load_tables(spark, base_dir)
    _, app = cleaning.register_views(t.subscriptions, t.app_events)
    return app


def app_event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned app events per canonical type, most frequent first."""
    use_utc(spark)
    t = load_tables(spark, base_dir)
    app = cleaning.clean_app_events(t.app_events)
    return diagnostics.event_type_counts(app).orderBy(F.desc("n"), "event_type")


APP_EVENT_TYPE_COUNTS_SQL = """SELECT event_type, count(*) AS n FROM app_clean GROUP BY event_type ORDER BY n DESC, event_type"""


def plan_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned billing events per (plan tier, canonical type)."""
    use_utc(spark)
    t = load_tables(spark, base_dir)
    subs = cleaning.clean_subscription_events(t.subscriptions)
    return diagnostics.plan_event_counts(subs).orderBy(F.desc("n"), "plan_tier", "event_type")


PLAN_EVENT_COUNTS_SQL = """SELECT plan_tier, event_type, count(*) AS n FROM sub_clean GROUP BY plan_tier, event_type
ORDER BY n DESC, plan_tier, event_type"""


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key, NOT NULL and merchant foreign-key violations per rule."""
    return quality.check_constraints(load_tables(spark, base_dir))


CHECK_CONSTRAINTS_SQL = """
SELECT 'dim_merchants' AS table_name, 'pk:merchant_id' AS rule, CAST(count(*) - count(DISTINCT merchant_id) AS BIGINT) AS violations FROM dim_merchants
UNION ALL SELECT 'dim_merchants', 'not_null:install_date', CAST(count(*) FILTER (WHERE install_date IS NULL) AS BIGINT) FROM dim_merchants
UNION ALL SELECT 'fact_subscription_events', 'pk:event_id', CAST(count(*) - count(DISTINCT event_id) AS BIGINT) FROM fact_subscription_events
UNION ALL SELECT 'fact_subscription_events', 'not_null:merchant_id', CAST(count(*) FILTER (WHERE merchant_id IS NULL) AS BIGINT) FROM fact_subscription_events
UNION ALL SELECT 'fact_subscription_events', 'not_null:event_timestamp', CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) FROM fact_subscription_events
UNION ALL SELECT 'fact_subscription_events', 'not_null:event_type', CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) FROM fact_subscription_events
UNION ALL SELECT 'fact_subscription_events', 'fk:merchant_id', CAST(count(*) AS BIGINT) FROM fact_subscription_events f
  WHERE f.merchant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_merchants d WHERE d.merchant_id = f.merchant_id)
UNION ALL SELECT 'fact_app_events', 'pk:event_id', CAST(count(*) - count(DISTINCT event_id) AS BIGINT) FROM fact_app_events
UNION ALL SELECT 'fact_app_events', 'not_null:merchant_id', CAST(count(*) FILTER (WHERE merchant_id IS NULL) AS BIGINT) FROM fact_app_events
UNION ALL SELECT 'fact_app_events', 'not_null:event_timestamp', CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) FROM fact_app_events
UNION ALL SELECT 'fact_app_events', 'not_null:event_type', CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) FROM fact_app_events
UNION ALL SELECT 'fact_app_events', 'fk:merchant_id', CAST(count(*) AS BIGINT) FROM fact_app_events f
  WHERE f.merchant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_merchants d WHERE d.merchant_id = f.merchant_id)
UNION ALL SELECT 'fact_recovered_sales_daily', 'pk:id', CAST(count(*) - count(DISTINCT id) AS BIGINT) FROM fact_recovered_sales_daily
UNION ALL SELECT 'fact_recovered_sales_daily', 'not_null:merchant_id', CAST(count(*) FILTER (WHERE merchant_id IS NULL) AS BIGINT) FROM fact_recovered_sales_daily
UNION ALL SELECT 'fact_recovered_sales_daily', 'not_null:event_date', CAST(count(*) FILTER (WHERE event_date IS NULL) AS BIGINT) FROM fact_recovered_sales_daily
UNION ALL SELECT 'fact_recovered_sales_daily', 'not_null:recovered_sales_nzd', CAST(count(*) FILTER (WHERE recovered_sales_nzd IS NULL) AS BIGINT) FROM fact_recovered_sales_daily
UNION ALL SELECT 'fact_recovered_sales_daily', 'fk:merchant_id', CAST(count(*) AS BIGINT) FROM fact_recovered_sales_daily f
  WHERE f.merchant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_merchants d WHERE d.merchant_id = f.merchant_id)
"""


def unparseable_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw event rows whose time text cannot be read, for quarantine."""
    return quality.unparseable_timestamps(load_tables(spark, base_dir))


def event_type_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw event-type spelling, its canonical type and raw row count."""
    return quality.event_type_spellings(load_tables(spark, base_dir))


def plan_tier_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw plan code with its plan tier and row count."""
    return quality.plan_tier_spellings(load_tables(spark, base_dir).subscriptions)


def duplicate_sales_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant-days carrying more than one recovered-sales row."""
    return quality.duplicate_sales_days(load_tables(spark, base_dir).sales)


DUPLICATE_SALES_DAYS_SQL = """
SELECT merchant_id, event_date, count(*) AS n_rows,
  CAST(sum(CAST(recovered_sales_nzd AS DECIMAL(18,2))) AS DOUBLE) AS total_nzd, list_sort(list(id)) AS ids
FROM fact_recovered_sales_daily GROUP BY merchant_id, event_date HAVING count(*) >= 2
"""


def sales_day_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant: first and last sales date, days present and days missing."""
    return quality.sales_day_coverage(load_tables(spark, base_dir).sales)


SALES_DAY_COVERAGE_SQL = """
SELECT merchant_id, min(event_date) AS first_date, max(event_date) AS last_date,
  CAST(count(DISTINCT event_date) AS BIGINT) AS n_days, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(date_diff('day', min(event_date), max(event_date)) + 1 - count(DISTINCT event_date) AS BIGINT) AS missing_days
FROM fact_recovered_sales_daily GROUP BY merchant_id
"""


def app_event_dedup_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """What app-event cleaning removes: copies, same-second merges, bad times."""
    use_utc(spark)
    return quality.app_event_dedup_summary(load_tables(spark, base_dir))


APP_EVENT_DEDUP_SUMMARY_SQL = """SELECT
  (SELECT count(*) FROM fact_app_events) AS raw_rows,
  (SELECT count(DISTINCT event_id) FROM fact_app_events) AS distinct_event_ids,
  (SELECT count(*) FROM app_clean) AS cleaned_rows,
  (SELECT count(DISTINCT event_id) FROM fact_app_events) - (SELECT count(*) FROM app_clean) AS merged_duplicates,
  (SELECT count(*) FROM app_clean WHERE event_timestamp IS NULL) AS null_timestamp_rows,
  (SELECT count(*) FROM app_clean c WHERE NOT EXISTS (SELECT 1 FROM dim_merchants d WHERE d.merchant_id = c.merchant_id)) AS unknown_merchant_rows
"""
