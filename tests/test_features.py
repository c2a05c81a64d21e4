from pyspark.sql import functions as F

from churnscope.config import CORRECTED_CONFIG, FeatureConfig
from churnscope.operators.features import FEATURE_COLUMNS, build_features, feature_activity
from tests.fixtures import EXPECTED_FEATURES, edge_tables

COMPUTED = (
    "is_pro_by_pred", "dashboard_views_30d", "sms_sent_30d", "sms_failed_30d", "integration_errors_30d",
    "sms_fail_rate_30d", "days_since_last_dashboard", "recovered_sales_30d", "roi_ratio_30d", "churn_by_90",
)


def _features(spark, cfg=FeatureConfig()):
    t = edge_tables(spark)
    return build_features(t.merchants, t.subscriptions, t.app_events, t.sales, cfg)


def test_edge_fixture_features(spark):
    df = _features(spark)
    assert tuple(df.columns) == FEATURE_COLUMNS
    got = {r["merchant_id"]: tuple(r[c] for c in COMPUTED) for r in df.collect()}
    assert got == EXPECTED_FEATURES


def test_feature_types(spark):
    types = dict(_features(spark).dtypes)
    assert types["is_pro_by_pred"] == "int" and types["churn_by_90"] == "int"
    assert types["dashboard_views_30d"] == "bigint" and types["days_since_last_dashboard"] == "bigint"
    assert types["prediction_ts"] == "timestamp" and types["install_date"] == "date"


def test_corrections(spark):
    df = _features(spark, CORRECTED_CONFIG)
    got = {r["merchant_id"]: r for r in df.collect()}
    assert 2 not in got  # cancelled before the prediction time
    assert got[1]["recovered_sales_30d"] == 10.0  # the prediction-day sale is excluded
    assert got[1]["sms_fail_rate_30d"] == 2.0 / 3.0  # failures over attempts


def test_events_after_prediction_change_nothing(spark):
    t = edge_tables(spark)
    base = build_features(t.merchants, t.subscriptions, t.app_events, t.sales).collect()
    late = spark.createDataFrame(
        [(100, 1, "2025-04-15 00:00:02", "sms_sent", None), (101, 3, "2025-05-01 00:00:00", "dashboard_view", None)],
        t.app_events.schema,
    )
    more = build_features(t.merchants, t.subscriptions, t.app_events.unionByName(late), t.sales).collect()
    assert sorted(base) == sorted(more)


def test_partitioning_does_not_change_result(spark):
    t = edge_tables(spark)
    a = build_features(t.merchants, t.subscriptions, t.app_events, t.sales).collect()
    b = build_features(
        t.merchants.repartition(3), t.subscriptions.repartition(5), t.app_events.repartition(7), t.sales.repartition(2)
    ).collect()
    assert sorted(a) == sorted(b)


def test_backfill_matches_single_day(spark):
    t = edge_tables(spark)
    multi = build_features(t.merchants, t.subscriptions, t.app_events, t.sales, prediction_days=[30, 45])
    single = build_features(t.merchants, t.subscriptions, t.app_events, t.sales)
    d45 = multi.where(F.col("prediction_day") == 45).drop("prediction_day").collect()
    assert sorted(d45) == sorted(single.collect())
    assert multi.count() == 10


def test_the_daily_rollup_moves_events_once(spark):
    """One shuffle, in as many partitions as are set, serves the deduplication and the counts."""
    daily = feature_activity(edge_tables(spark).app_events)
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange "), plan.count("REPARTITION_BY_NUM")) == (1, 1)
