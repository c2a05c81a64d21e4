"""Each report against its DuckDB reference SQL.

The SQL reads the raw tables and, as sub_clean, app_clean, features and
pro_cohort, the library's own cleaned and feature tables, which have tests
with worked-out answers of their own.
"""

import math
import os

import duckdb
import pytest

from churnscope.plans import cleaning_jobs, feature_jobs, io_jobs, lifecycle_jobs, scorecard_jobs
from churnscope.sources.schemas import TABLE_NAMES
from churnscope.streaming import jobs as stream_jobs

CASES = [
    (cleaning_jobs.app_event_type_counts, cleaning_jobs.APP_EVENT_TYPE_COUNTS_SQL),
    (cleaning_jobs.plan_event_counts, cleaning_jobs.PLAN_EVENT_COUNTS_SQL),
    (cleaning_jobs.check_constraints, cleaning_jobs.CHECK_CONSTRAINTS_SQL),
    (cleaning_jobs.duplicate_sales_days, cleaning_jobs.DUPLICATE_SALES_DAYS_SQL),
    (cleaning_jobs.sales_day_coverage, cleaning_jobs.SALES_DAY_COVERAGE_SQL),
    (cleaning_jobs.app_event_dedup_summary, cleaning_jobs.APP_EVENT_DEDUP_SUMMARY_SQL),
    (feature_jobs.churn_summary, feature_jobs.CHURN_SUMMARY_SQL),
    (feature_jobs.pro_churn_counts, feature_jobs.PRO_CHURN_COUNTS_SQL),
    (feature_jobs.sample_feature_rows, feature_jobs.SAMPLE_FEATURE_ROWS_SQL),
    (feature_jobs.pro_cohort_size, feature_jobs.PRO_COHORT_SIZE_SQL),
    (feature_jobs.means_by_label, feature_jobs.MEANS_BY_LABEL_SQL),
    (feature_jobs.cohort_quantiles, feature_jobs.COHORT_QUANTILES_SQL),
    (feature_jobs.cohort_medians, feature_jobs.COHORT_MEDIANS_SQL),
    (feature_jobs.categorical_vocabulary, feature_jobs.CATEGORICAL_VOCABULARY_SQL),
    (feature_jobs.balanced_class_weights, feature_jobs.BALANCED_CLASS_WEIGHTS_SQL),
    (feature_jobs.churn_rate_by_segment, feature_jobs.CHURN_RATE_BY_SEGMENT_SQL),
    (feature_jobs.churn_rate_by_feature_decile, feature_jobs.CHURN_RATE_BY_FEATURE_DECILE_SQL),
    (feature_jobs.install_cohort_churn, feature_jobs.INSTALL_COHORT_CHURN_SQL),
    (feature_jobs.feature_drift_by_install_month, feature_jobs.FEATURE_DRIFT_BY_INSTALL_MONTH_SQL),
    (feature_jobs.feature_auc_by_install_month, feature_jobs.FEATURE_AUC_BY_INSTALL_MONTH_SQL),
    (feature_jobs.last_dashboard_recency_distribution, feature_jobs.LAST_DASHBOARD_RECENCY_DISTRIBUTION_SQL),
    (feature_jobs.feature_auc_by_column, feature_jobs.FEATURE_AUC_BY_COLUMN_SQL),
    (lifecycle_jobs.first_cancel_per_merchant, lifecycle_jobs.FIRST_CANCEL_PER_MERCHANT_SQL),
    (lifecycle_jobs.censor_app_events_at_cancel, lifecycle_jobs.CENSOR_APP_EVENTS_AT_CANCEL_SQL),
    (lifecycle_jobs.censor_sales_at_cancel, lifecycle_jobs.CENSOR_SALES_AT_CANCEL_SQL),
    (lifecycle_jobs.cancel_tenure_bands, lifecycle_jobs.CANCEL_TENURE_BANDS_SQL),
    (lifecycle_jobs.upgrade_to_cancel_days, lifecycle_jobs.UPGRADE_TO_CANCEL_DAYS_SQL),
    (lifecycle_jobs.monthly_recurring_revenue, lifecycle_jobs.MONTHLY_RECURRING_REVENUE_SQL),
    (lifecycle_jobs.pro_survival_curve, lifecycle_jobs.PRO_SURVIVAL_CURVE_SQL),
    (lifecycle_jobs.monthly_usage, lifecycle_jobs.MONTHLY_USAGE_SQL),
    (lifecycle_jobs.daily_usage_counts, lifecycle_jobs.DAILY_USAGE_COUNTS_SQL),
    (lifecycle_jobs.monthly_sms_reliability, lifecycle_jobs.MONTHLY_SMS_RELIABILITY_SQL),
    (lifecycle_jobs.top_error_merchants, lifecycle_jobs.TOP_ERROR_MERCHANTS_SQL),
    (lifecycle_jobs.monthly_recovered_sales, lifecycle_jobs.MONTHLY_RECOVERED_SALES_SQL),
    (lifecycle_jobs.reliability_stats_90d, lifecycle_jobs.RELIABILITY_STATS_90D_SQL),
    (lifecycle_jobs.horizon_roi_90d, lifecycle_jobs.HORIZON_ROI_90D_SQL),
    (scorecard_jobs.scorecard_risk, scorecard_jobs.SCORECARD_RISK_SQL),
    (scorecard_jobs.scorecard_roc_auc, scorecard_jobs.SCORECARD_ROC_AUC_SQL),
    (scorecard_jobs.scorecard_precision_lift_at_k, scorecard_jobs.SCORECARD_PRECISION_LIFT_AT_K_SQL),
    (scorecard_jobs.scorecard_confusion_matrix, scorecard_jobs.SCORECARD_CONFUSION_MATRIX_SQL),
    (scorecard_jobs.scorecard_gains_table, scorecard_jobs.SCORECARD_GAINS_TABLE_SQL),
    (io_jobs.export_base_tables_csv, io_jobs.EXPORT_BASE_TABLES_CSV_SQL),
    (stream_jobs.stream_daily_reliability, lifecycle_jobs.STREAM_DAILY_RELIABILITY_SQL),
    (stream_jobs.stream_latest_subscription_state, lifecycle_jobs.STREAM_LATEST_SUBSCRIPTION_STATE_SQL),
    (stream_jobs.stream_monthly_usage, lifecycle_jobs.MONTHLY_USAGE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(spark, sf001, tmp_path_factory):
    con = duckdb.connect()
    views = {t: os.path.join(sf001, f"{t}.parquet") for t in TABLE_NAMES}
    derived = {
        "sub_clean": cleaning_jobs.clean_subscription_events,
        "app_clean": cleaning_jobs.clean_app_events,
        "features": feature_jobs.build_merchant_health_features,
        "pro_cohort": feature_jobs.pro_cohort,
    }
    for name, job in derived.items():
        out, df = str(tmp_path_factory.mktemp(name) / "table"), job(spark, sf001)
        times = {c: df[c].cast("timestamp_ntz") for c, kind in df.dtypes if kind == "timestamp"}
        df.withColumns(times).write.parquet(out)
        views[name] = f"{out}/*.parquet"
    for name, path in views.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    got = job(spark, sf001)
    want = duck.execute(sql)
    assert [d[0] for d in want.description] == got.columns
    assert _rows(got.collect()) == _rows(want.fetchall())
