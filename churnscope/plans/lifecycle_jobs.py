"""Jobs over subscription lifecycles and product usage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import lifecycle, usage
from churnscope.operators.cleaning import clean_app_events, clean_subscription_events, normalize_app_events
from churnscope.operators.features import feature_activity
from churnscope.plans.feature_jobs import cohort_from
from churnscope.session import use_utc
from churnscope.sources.tables import load_tables

MRR_FIRST_MONTH = dt.date(2025, 3, 1)
MRR_LAST_MONTH = dt.date(2026, 3, 1)


def _tables(spark: SparkSession, base_dir: str):
    use_utc(spark)
    return load_tables(spark, base_dir)


def first_cancel_per_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each merchant's first cancel, cancel count and tenure in days at that cancel."""
    t = _tables(spark, base_dir)
    return lifecycle.first_cancel_per_merchant(t.merchants, clean_subscription_events(t.subscriptions))


FIRST_CANCEL_CTE = """first_cancel AS (
  SELECT s.merchant_id, min(s.event_timestamp) AS first_cancel_ts, count(*) AS n_cancels
  FROM sub_clean s WHERE s.event_type = 'cancel' AND s.event_timestamp IS NOT NULL GROUP BY s.merchant_id
)"""

FIRST_CANCEL_PER_MERCHANT_SQL = f"""WITH {FIRST_CANCEL_CTE}
SELECT c.merchant_id, c.first_cancel_ts, c.n_cancels,
  CAST(CAST(c.first_cancel_ts AS DATE) - d.install_date AS INTEGER) AS tenure_days
FROM first_cancel c LEFT JOIN dim_merchants d ON d.merchant_id = c.merchant_id"""


def censor_app_events_at_cancel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned app events minus those at or after the merchant's first cancel."""
    t = _tables(spark, base_dir)
    return lifecycle.censor_events_at_cancel(clean_app_events(t.app_events), clean_subscription_events(t.subscriptions))


CENSOR_APP_EVENTS_AT_CANCEL_SQL = f"""WITH {FIRST_CANCEL_CTE}
SELECT a.* FROM app_clean a LEFT JOIN first_cancel c ON c.merchant_id = a.merchant_id
WHERE a.event_timestamp IS NULL OR c.first_cancel_ts IS NULL OR a.event_timestamp < c.first_cancel_ts"""


def censor_sales_at_cancel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recovered-sales rows dated before the UTC date of the merchant's first cancel."""
    t = _tables(spark, base_dir)
    return lifecycle.censor_sales_at_cancel(t.sales, clean_subscription_events(t.subscriptions))


CENSOR_SALES_AT_CANCEL_SQL = f"""WITH {FIRST_CANCEL_CTE}
SELECT r.* FROM fact_recovered_sales_daily r LEFT JOIN first_cancel c ON c.merchant_id = r.merchant_id
WHERE c.first_cancel_ts IS NULL OR r.event_date < CAST(c.first_cancel_ts AS DATE)"""


def cancel_tenure_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants by tenure at first cancel: under 60, 60 to 90 and over 90 days."""
    return lifecycle.cancel_tenure_bands(first_cancel_per_merchant(spark, base_dir))


CANCEL_TENURE_BANDS_SQL = f"""WITH {FIRST_CANCEL_CTE},
tenure AS (SELECT CAST(c.first_cancel_ts AS DATE) - d.install_date AS t FROM first_cancel c
  JOIN dim_merchants d ON d.merchant_id = c.merchant_id),
bands(band) AS (VALUES ('under_60'), ('60_to_90'), ('over_90'))
SELECT b.band, CAST(count(t.t) AS BIGINT) AS n_merchants FROM bands b LEFT JOIN tenure t ON b.band =
  CASE WHEN t.t < 60 THEN 'under_60' WHEN t.t <= 90 THEN '60_to_90' ELSE 'over_90' END
GROUP BY b.band"""


def upgrade_to_cancel_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each merchant's first upgrade to its first cancel after it."""
    t = _tables(spark, base_dir)
    return lifecycle.upgrade_to_cancel_days(clean_subscription_events(t.subscriptions))


UPGRADE_TO_CANCEL_DAYS_SQL = """WITH up AS (SELECT merchant_id, min(event_timestamp) AS first_upgrade_ts FROM sub_clean
  WHERE event_type = 'upgrade_pro' AND event_timestamp IS NOT NULL GROUP BY merchant_id),
c AS (SELECT u.merchant_id, u.first_upgrade_ts, min(s.event_timestamp) AS first_cancel_ts
  FROM up u JOIN sub_clean s ON s.merchant_id = u.merchant_id AND s.event_type = 'cancel'
  AND s.event_timestamp > u.first_upgrade_ts GROUP BY u.merchant_id, u.first_upgrade_ts)
SELECT merchant_id, first_upgrade_ts, first_cancel_ts,
  CAST(date_sub('day', first_upgrade_ts, first_cancel_ts) AS BIGINT) AS days_to_cancel FROM c"""


def monthly_recurring_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paying merchants and MRR at each month end, March 2025 to March 2026."""
    t = _tables(spark, base_dir)
    return lifecycle.monthly_recurring_revenue(
        clean_subscription_events(t.subscriptions), MRR_FIRST_MONTH, MRR_LAST_MONTH
    )


MONTHLY_RECURRING_REVENUE_SQL = """WITH months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-03-01', DATE '2026-04-01', INTERVAL 1 MONTH) t(m)),
ev AS (SELECT merchant_id, event_timestamp AS ts, CASE WHEN event_type = 'cancel' THEN 1 ELSE 0 END AS is_cancel
  FROM sub_clean WHERE event_type IN ('upgrade_pro', 'cancel') AND event_timestamp IS NOT NULL),
latest AS (SELECT m.month, e.merchant_id, arg_max(e.is_cancel, (e.ts, e.is_cancel)) AS last_cancel
  FROM months m JOIN ev e ON e.ts < CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP) GROUP BY m.month, e.merchant_id)
SELECT m.month, CAST(count(l.merchant_id) FILTER (WHERE l.last_cancel = 0) AS BIGINT) AS paying_merchants,
  count(l.merchant_id) FILTER (WHERE l.last_cancel = 0) * 29.0 AS mrr
FROM months m LEFT JOIN latest l ON l.month = m.month GROUP BY m.month"""


def pro_survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the Pro cohort not yet cancelled on each day 0 to 90 since install."""
    t = _tables(spark, base_dir)
    return lifecycle.survival_curve(cohort_from(spark, base_dir), t.merchants, clean_subscription_events(t.subscriptions))


PRO_SURVIVAL_CURVE_SQL = """WITH fc AS (SELECT merchant_id, min(event_timestamp) AS ts FROM sub_clean WHERE event_type = 'cancel'
  AND event_timestamp IS NOT NULL GROUP BY merchant_id),
k AS (SELECT p.merchant_id, fc.ts, d.install_date FROM pro_cohort p JOIN dim_merchants d ON d.merchant_id = p.merchant_id
  JOIN fc ON fc.merchant_id = p.merchant_id),
days AS (SELECT CAST(range AS INTEGER) AS day FROM range(0, 91)),
n AS (SELECT count(*) AS n FROM pro_cohort)
SELECT days.day, n.n AS n_cohort,
  CAST((SELECT count(*) FROM k WHERE k.ts < CAST(k.install_date + days.day + 1 AS TIMESTAMP)) AS BIGINT) AS n_cancelled,
  CASE WHEN n.n > 0 THEN (n.n - (SELECT count(*) FROM k WHERE k.ts < CAST(k.install_date + days.day + 1 AS TIMESTAMP))) / n.n END AS retained_share
FROM days, n"""


def monthly_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned app events per merchant, UTC month and type."""
    t = _tables(spark, base_dir)
    return usage.usage_counts(usage.cleaned_event_keys(t.app_events), "month")


MONTHLY_USAGE_SQL = """SELECT merchant_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS month, event_type, count(*) AS n
FROM app_clean WHERE event_timestamp IS NOT NULL GROUP BY 1, 2, 3"""


def daily_usage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned app events per merchant, UTC date and type."""
    t = _tables(spark, base_dir)
    return usage.usage_counts(usage.cleaned_event_keys(t.app_events), "day")


DAILY_USAGE_COUNTS_SQL = """SELECT merchant_id, CAST(event_timestamp AS DATE) AS day, event_type, count(*) AS n
FROM app_clean WHERE event_timestamp IS NOT NULL GROUP BY 1, 2, 3"""


def monthly_sms_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platform SMS delivery and integration health per UTC month."""
    t = _tables(spark, base_dir)
    return usage.monthly_sms_reliability(usage.cleaned_event_keys(t.app_events))


MONTHLY_SMS_RELIABILITY_SQL = """SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS month,
  count(*) FILTER (WHERE event_type = 'sms_sent') AS sms_sent,
  count(*) FILTER (WHERE event_type = 'sms_failed') AS sms_failed,
  count(*) FILTER (WHERE event_type = 'integration_error') AS integration_errors,
  count(DISTINCT merchant_id) FILTER (WHERE event_type = 'integration_error') AS merchants_with_errors,
  CASE WHEN count(*) FILTER (WHERE event_type IN ('sms_sent', 'sms_failed')) > 0 THEN
    count(*) FILTER (WHERE event_type = 'sms_failed') / count(*) FILTER (WHERE event_type IN ('sms_sent', 'sms_failed')) END AS fail_share
FROM app_clean WHERE event_timestamp IS NOT NULL AND event_type IN ('sms_sent', 'sms_failed', 'integration_error')
GROUP BY 1"""


def top_error_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty merchants with most integration errors."""
    t = _tables(spark, base_dir)
    return usage.top_error_merchants(usage.cleaned_event_keys(t.app_events), 20)


TOP_ERROR_MERCHANTS_SQL = """WITH per AS (SELECT merchant_id, count(*) AS integration_errors, min(event_timestamp) AS first_error_ts,
  max(event_timestamp) AS last_error_ts FROM app_clean
  WHERE event_type = 'integration_error' AND event_timestamp IS NOT NULL GROUP BY merchant_id)
SELECT CAST(row_number() OVER (ORDER BY integration_errors DESC, merchant_id) AS INTEGER) AS rank, *
FROM per ORDER BY integration_errors DESC, merchant_id LIMIT 20"""


def monthly_recovered_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recovered sales per calendar month and merchant country."""
    t = _tables(spark, base_dir)
    return usage.monthly_recovered_sales(t.sales, t.merchants)


MONTHLY_RECOVERED_SALES_SQL = """
SELECT CAST(date_trunc('month', r.event_date) AS DATE) AS month, d.country,
  CAST(sum(CAST(r.recovered_sales_nzd AS DECIMAL(18,2))) AS DOUBLE) AS total_nzd, count(*) AS n_rows,
  count(DISTINCT r.merchant_id) AS n_merchants
FROM fact_recovered_sales_daily r JOIN dim_merchants d ON d.merchant_id = r.merchant_id GROUP BY 1, 2"""


def reliability_stats_90d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant SMS attempts, failure share and integration errors per day, days 0-89."""
    t = _tables(spark, base_dir)
    return usage.reliability_stats(t.merchants, feature_activity(t.app_events), 90)


RELIABILITY_CTE = """rel AS (
  SELECT d.merchant_id,
    count(a.event_type) FILTER (WHERE a.event_type IN ('sms_sent', 'sms_failed')) AS sms_attempts,
    count(a.event_type) FILTER (WHERE a.event_type = 'sms_failed') AS sms_failed,
    count(a.event_type) FILTER (WHERE a.event_type = 'integration_error') AS integration_errors
  FROM dim_merchants d LEFT JOIN app_clean a ON a.merchant_id = d.merchant_id
    AND a.event_timestamp >= CAST(d.install_date AS TIMESTAMP)
    AND a.event_timestamp < CAST(d.install_date + INTERVAL 90 DAY AS TIMESTAMP)
  GROUP BY d.merchant_id
), rel90 AS (
  SELECT merchant_id, CAST(sms_attempts AS BIGINT) AS sms_attempts, CAST(sms_failed AS BIGINT) AS sms_failed,
    CASE WHEN sms_attempts > 0 THEN sms_failed / sms_attempts ELSE 0.0 END AS fail_per_attempt,
    CAST(integration_errors AS BIGINT) AS integration_errors, integration_errors / 90.0 AS integration_error_rate
  FROM rel
)"""

RELIABILITY_STATS_90D_SQL = f"WITH {RELIABILITY_CTE} SELECT * FROM rel90"


def horizon_roi_90d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant sales over days 0-89 over three months of the Pro price."""
    t = _tables(spark, base_dir)
    return usage.horizon_roi(t.merchants, t.sales)


HORIZON_ROI_CTE = """roi AS (
  SELECT d.merchant_id, CAST(coalesce(sum(CAST(r.recovered_sales_nzd AS DECIMAL(18,2))), 0) AS DOUBLE) AS sales_90d
  FROM dim_merchants d LEFT JOIN fact_recovered_sales_daily r ON r.merchant_id = d.merchant_id
    AND r.event_date BETWEEN d.install_date AND d.install_date + 89
  GROUP BY d.merchant_id
), roi90 AS (SELECT merchant_id, sales_90d, sales_90d / 87.0 AS roi_90d FROM roi)"""

HORIZON_ROI_90D_SQL = f"WITH {HORIZON_ROI_CTE} SELECT * FROM roi90"


def approx_active_merchants_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct active merchants per UTC month."""
    t = _tables(spark, base_dir)
    return usage.approx_active_merchants(normalize_app_events(t.app_events))


def approx_event_heavy_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants producing at least 1% of the cleaned app log."""
    t = _tables(spark, base_dir)
    return usage.event_heavy_merchants(usage.cleaned_event_keys(t.app_events))


STREAM_DAILY_RELIABILITY_SQL = """SELECT merchant_id, CAST(event_timestamp AS DATE) AS day,
  count(*) FILTER (WHERE event_type = 'sms_sent') AS sms_sent,
  count(*) FILTER (WHERE event_type = 'sms_failed') AS sms_failed,
  count(*) FILTER (WHERE event_type = 'integration_error') AS integration_errors
FROM app_clean WHERE event_timestamp IS NOT NULL AND event_type IN ('sms_sent', 'sms_failed', 'integration_error')
GROUP BY 1, 2"""

STREAM_LATEST_SUBSCRIPTION_STATE_SQL = """WITH timed AS (SELECT * FROM sub_clean WHERE event_timestamp IS NOT NULL),
last_ev AS (SELECT merchant_id, arg_max(event_timestamp, (event_timestamp, event_id)) AS last_event_ts,
  arg_max(event_type, (event_timestamp, event_id)) AS last_event_type FROM timed GROUP BY merchant_id),
flag AS (SELECT merchant_id, arg_max(CASE WHEN event_type = 'cancel' THEN 1 ELSE 0 END,
  (event_timestamp, CASE WHEN event_type = 'cancel' THEN 1 ELSE 0 END)) AS last_cancel
  FROM timed WHERE event_type IN ('upgrade_pro', 'cancel') GROUP BY merchant_id)
SELECT l.merchant_id, l.last_event_ts, l.last_event_type, coalesce(f.last_cancel = 0, false) AS is_paying
FROM last_ev l LEFT JOIN flag f ON f.merchant_id = l.merchant_id"""
