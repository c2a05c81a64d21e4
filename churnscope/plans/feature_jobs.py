"""Jobs that build the feature table and report on it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import CORRECTED_CONFIG, DEFAULT_CONFIG, FeatureConfig
from churnscope.operators import diagnostics
from churnscope.operators.features import build_features
from churnscope.session import result_path, use_utc
from churnscope.sources.tables import load_tables, materialize

FEATURE_TABLE = "merchant_health_features"
CORRECTED_FEATURE_TABLE = "merchant_health_features_corrected"
OBSERVED_FEATURE_TABLE = "merchant_health_features_observed"
OBSERVED_UNTIL = datetime(2026, 1, 1)
BACKFILL_DAYS = (15, 30, 45, 60)


def features_from(spark: SparkSession, base_dir: str, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The feature table computed from the base tables under ``base_dir`` (lazy)."""
    use_utc(spark)
    t = load_tables(spark, base_dir)
    return build_features(t.merchants, t.subscriptions, t.app_events, t.sales, cfg)


def cohort_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.pro_cohort(features_from(spark, base_dir))


def build_merchant_health_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the merchant health table (replacing it whole) and return it."""
    return materialize(features_from(spark, base_dir), result_path(spark, base_dir, FEATURE_TABLE))


def build_corrected_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature table with the corrections: no already-churned rows, sales window
    ending the day before prediction, failures over attempts."""
    return materialize(features_from(spark, base_dir, CORRECTED_CONFIG), result_path(spark, base_dir, CORRECTED_FEATURE_TABLE))


def build_features_observed_until(
    spark: SparkSession, base_dir: str, observed_until: datetime | None = OBSERVED_UNTIL
) -> DataFrame:
    """Feature table without labels for merchants whose 90 days end after ``observed_until``."""
    cfg = FeatureConfig(observed_until=observed_until)
    return materialize(features_from(spark, base_dir, cfg), result_path(spark, base_dir, OBSERVED_FEATURE_TABLE))


def feature_backfill_by_prediction_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows for prediction days 15, 30, 45 and 60, from one pass over each fact."""
    use_utc(spark)
    t = load_tables(spark, base_dir)
    return build_features(t.merchants, t.subscriptions, t.app_events, t.sales, DEFAULT_CONFIG, BACKFILL_DAYS)


def churn_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants, churners by day 90 and churn rate over all merchants."""
    return diagnostics.churn_summary(features_from(spark, base_dir))


CHURN_SUMMARY_SQL = """SELECT count(*) AS n_rows, CAST(coalesce(sum(churn_by_90), 0) AS BIGINT) AS n_churn, avg(churn_by_90) AS churn_rate
FROM features"""


def pro_churn_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants per (Pro flag, churn label)."""
    return diagnostics.pro_churn_counts(features_from(spark, base_dir)).orderBy("is_pro_by_pred", "churn_by_90")


PRO_CHURN_COUNTS_SQL = """SELECT is_pro_by_pred, churn_by_90, count(*) AS n FROM features GROUP BY 1, 2 ORDER BY 1, 2"""


def sample_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten merchants chosen by a seeded hash, for eyeball checks."""
    return diagnostics.sample_rows(features_from(spark, base_dir), n=10, seed=42)


SAMPLE_FEATURE_ROWS_SQL = """SELECT merchant_id, is_pro_by_pred, sms_fail_rate_30d, roi_ratio_30d, churn_by_90 FROM features
ORDER BY md5('42:' || CAST(merchant_id AS VARCHAR)), merchant_id LIMIT 10"""


def pro_cohort_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of Pro merchants the model trains on."""
    return diagnostics.cohort_size(cohort_from(spark, base_dir))


PRO_COHORT_SIZE_SQL = "SELECT count(*) AS n FROM pro_cohort"


def means_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fail rate, ROI ratio and integration errors of Pro merchants by label."""
    return diagnostics.means_by_label(cohort_from(spark, base_dir))


MEANS_BY_LABEL_SQL = """SELECT churn_by_90, avg(sms_fail_rate_30d) AS mean_sms_fail_rate_30d, avg(roi_ratio_30d) AS mean_roi_ratio_30d,
  avg(CAST(integration_errors_30d AS DOUBLE)) AS mean_integration_errors_30d
FROM pro_cohort GROUP BY churn_by_90"""


def cohort_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 10th, 50th and 90th percentiles of fail rate and ROI ratio (Pro cohort)."""
    return diagnostics.quantiles_wide(cohort_from(spark, base_dir), ("sms_fail_rate_30d", "roi_ratio_30d"))


COHORT_QUANTILES_SQL = "\nUNION ALL ".join(
    f"SELECT CAST({p} AS DOUBLE) AS quantile, quantile_cont(sms_fail_rate_30d, {p}) AS sms_fail_rate_30d, "
    f"quantile_cont(roi_ratio_30d, {p}) AS roi_ratio_30d FROM pro_cohort"
    for p in (0.1, 0.5, 0.9)
)


def feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls, distinct values, min, max and mean of every feature column."""
    return diagnostics.feature_profile(features_from(spark, base_dir))


def pro_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's input rows: Pro merchants, eleven predictors and the label."""
    return cohort_from(spark, base_dir)


def cohort_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and missing count of each numeric predictor over the Pro cohort."""
    return diagnostics.cohort_medians(cohort_from(spark, base_dir))


COHORT_MEDIANS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, median(CAST({c} AS DOUBLE)) AS median, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_missing FROM pro_cohort"
    for c in diagnostics.NUMERIC_FEATURES
)


def categorical_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot categories of the three attributes with counts and slots."""
    return diagnostics.categorical_vocabulary(cohort_from(spark, base_dir))


CATEGORICAL_VOCABULARY_SQL = """WITH cats AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce({c}, 'None') AS category, count(*) AS n FROM pro_cohort GROUP BY 2"
    for c in diagnostics.CATEGORICAL_FEATURES
) + """)
SELECT column_name, category, n,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY category COLLATE "binary") - 1 AS INTEGER) AS slot
FROM cats"""


def balanced_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced row weight per churn class."""
    return diagnostics.class_weights(cohort_from(spark, base_dir))


BALANCED_CLASS_WEIGHTS_SQL = """SELECT churn_by_90, count(*) AS n_class, (SELECT count(*) FROM pro_cohort) / (2.0 * count(*)) AS weight
FROM pro_cohort GROUP BY churn_by_90"""


def churn_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pro churn rate per country, acquisition channel and industry value."""
    return diagnostics.churn_rate_by_segment(cohort_from(spark, base_dir))


CHURN_RATE_BY_SEGMENT_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS attribute, {c} AS value, count(*) AS n, CAST(sum(churn_by_90) AS BIGINT) AS n_churn, "
    f"sum(churn_by_90) / count(*) AS churn_rate FROM pro_cohort GROUP BY {c}"
    for c in diagnostics.CATEGORICAL_FEATURES
)


def churn_rate_by_feature_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pro churn rate per decile of each numeric predictor."""
    return diagnostics.churn_rate_by_feature_decile(cohort_from(spark, base_dir))


CHURN_RATE_BY_FEATURE_DECILE_SQL = """WITH long AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, merchant_id, CAST({c} AS DOUBLE) AS value, churn_by_90 FROM pro_cohort WHERE {c} IS NOT NULL"
    for c in diagnostics.NUMERIC_FEATURES
) + """), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value, merchant_id) AS r,
    count(*) OVER (PARTITION BY feature) AS m FROM long)
SELECT feature, CAST(floor(10 * (r - 1) / m) + 1 AS INTEGER) AS decile, count(*) AS n, min(value) AS min_value,
  max(value) AS max_value, CAST(sum(churn_by_90) AS BIGINT) AS n_churn, sum(churn_by_90) / count(*) AS churn_rate
FROM ranked GROUP BY 1, 2"""


def install_cohort_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants, Pro adopters and Pro churners per install month."""
    return diagnostics.install_cohort_churn(features_from(spark, base_dir))


INSTALL_COHORT_CHURN_SQL = """SELECT CAST(date_trunc('month', install_date) AS DATE) AS install_month, count(*) AS merchants,
  count(*) FILTER (WHERE is_pro_by_pred = 1) AS pro_merchants,
  count(*) FILTER (WHERE is_pro_by_pred = 1 AND churn_by_90 = 1) AS pro_churned,
  CASE WHEN count(*) FILTER (WHERE is_pro_by_pred = 1) > 0 THEN
    count(*) FILTER (WHERE is_pro_by_pred = 1 AND churn_by_90 = 1) / count(*) FILTER (WHERE is_pro_by_pred = 1) END AS pro_churn_rate
FROM features GROUP BY 1"""


def feature_drift_by_install_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each numeric predictor per install month of the Pro cohort."""
    pro = features_from(spark, base_dir).where(F.col("is_pro_by_pred") == 1)
    return diagnostics.feature_drift_by_install_month(pro)


FEATURE_DRIFT_BY_INSTALL_MONTH_SQL = """WITH long AS (
""" + "\nUNION ALL ".join(
    f"SELECT CAST(date_trunc('month', install_date) AS DATE) AS install_month, '{c}' AS feature, "
    f"CAST({c} AS DOUBLE) AS value FROM features WHERE is_pro_by_pred = 1"
    for c in diagnostics.NUMERIC_FEATURES
) + """)
SELECT install_month, feature, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS n_null, avg(value) AS mean
FROM long GROUP BY 1, 2"""


def last_dashboard_recency_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pro merchants and churners per days-since-last-dashboard value."""
    return diagnostics.recency_distribution(cohort_from(spark, base_dir))


LAST_DASHBOARD_RECENCY_DISTRIBUTION_SQL = """SELECT days_since_last_dashboard, count(*) AS n, CAST(sum(churn_by_90) AS BIGINT) AS n_churn
FROM pro_cohort GROUP BY 1"""


def feature_auc_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Univariate ROC AUC of each numeric predictor against churn."""
    return diagnostics.feature_auc(cohort_from(spark, base_dir))


FEATURE_AUC_BY_COLUMN_SQL = """WITH long AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value, churn_by_90 FROM pro_cohort WHERE {c} IS NOT NULL"
    for c in diagnostics.NUMERIC_FEATURES
) + """), names(feature) AS (VALUES """ + ", ".join(f"('{c}')" for c in diagnostics.NUMERIC_FEATURES) + """),
pairs AS (
  SELECT p.feature,
    sum(CASE WHEN p.value > n.value THEN 1.0 WHEN p.value = n.value THEN 0.5 ELSE 0.0 END) AS wins
  FROM long p JOIN long n ON p.feature = n.feature AND p.churn_by_90 = 1 AND n.churn_by_90 = 0
  GROUP BY p.feature),
cnt AS (SELECT feature, count(*) FILTER (WHERE churn_by_90 = 1) AS pos, count(*) FILTER (WHERE churn_by_90 = 0) AS neg
  FROM long GROUP BY feature)
SELECT names.feature, CASE WHEN cnt.pos > 0 AND cnt.neg > 0 THEN pairs.wins / (cnt.pos * cnt.neg) END AS auc,
  CAST(coalesce(cnt.pos + cnt.neg, 0) AS BIGINT) AS n_used
FROM names LEFT JOIN cnt ON cnt.feature = names.feature LEFT JOIN pairs ON pairs.feature = names.feature"""


def feature_auc_by_install_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Univariate ROC AUC of each numeric predictor per install month of the Pro cohort."""
    pro = features_from(spark, base_dir).where(F.col("is_pro_by_pred") == 1)
    return diagnostics.feature_auc_by_install_month(pro)


FEATURE_AUC_BY_INSTALL_MONTH_SQL = """WITH long AS (
""" + "\nUNION ALL ".join(
    f"SELECT CAST(date_trunc('month', install_date) AS DATE) AS install_month, '{c}' AS feature, "
    f"CAST({c} AS DOUBLE) AS value, churn_by_90 FROM features WHERE is_pro_by_pred = 1 AND {c} IS NOT NULL"
    for c in diagnostics.NUMERIC_FEATURES
) + """), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY install_month, feature ORDER BY value) AS rn FROM long),
mid AS (SELECT *, avg(rn) OVER (PARTITION BY install_month, feature, value) AS mid_rank FROM numbered),
agg AS (
  SELECT install_month, feature, sum(mid_rank) FILTER (WHERE churn_by_90 = 1) AS rsum,
    count(*) FILTER (WHERE churn_by_90 = 1) AS p, count(*) FILTER (WHERE churn_by_90 = 0) AS q
  FROM mid GROUP BY 1, 2)
SELECT install_month, feature, CASE WHEN p > 0 AND q > 0 THEN (rsum - p * (p + 1) / 2.0) / (p * q) END AS auc,
  CAST(p AS BIGINT) AS n_pos, CAST(q AS BIGINT) AS n_neg
FROM agg"""


def approx_cohort_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each numeric predictor."""
    return diagnostics.approx_feature_quantiles(cohort_from(spark, base_dir))
