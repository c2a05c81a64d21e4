"""Approximate reports against exact answers, and the profile's shape."""

import math

from pyspark.sql import functions as F

from churnscope.config import NUMERIC_FEATURES
from churnscope.operators import diagnostics, usage
from churnscope.plans import feature_jobs, lifecycle_jobs


def test_approx_quantiles_within_rank_bound(spark, sf001):
    cohort = feature_jobs.cohort_from(spark, sf001).cache()
    got = diagnostics.approx_feature_quantiles(cohort).collect()
    assert len(got) == 3 * len(NUMERIC_FEATURES)
    for r in got:
        vals = sorted(x[r["feature"]] for x in cohort.select(r["feature"]).collect() if x[r["feature"]] is not None)
        m = len(vals)
        assert r["n_used"] == m
        if m == 0:
            assert r["value"] is None
            continue
        target = math.ceil(r["quantile"] * m)
        positions = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * m + 1


def test_active_merchants_within_five_percent(spark, sf001):
    got = {r["month"]: r["active_merchants"] for r in lifecycle_jobs.approx_active_merchants_by_month(spark, sf001).collect()}
    keys = lifecycle_jobs.monthly_usage(spark, sf001)
    exact = {r["month"]: r["n"] for r in keys.groupBy("month").agg(F.count_distinct("merchant_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_heavy_merchants(spark, sf001):
    from churnscope.sources.tables import load_tables

    keys = usage.cleaned_event_keys(load_tables(spark, sf001).app_events)
    n = keys.count()
    exact = {r["merchant_id"]: r["c"] for r in keys.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["merchant_id"]: r for r in lifecycle_jobs.approx_event_heavy_merchants(spark, sf001).collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.005 * n:
            assert m not in got
    for m, r in got.items():
        assert abs(r["approx_events"] - exact[m]) <= 0.005 * n


def test_feature_profile(spark, sf001):
    rows = {r["column_name"]: r for r in feature_jobs.feature_profile(spark, sf001).collect()}
    assert len(rows) == 17
    assert rows["merchant_id"]["n_distinct"] == rows["merchant_id"]["n_rows"]
    assert rows["install_date"]["mean"] is None and len(rows["install_date"]["min_value"]) == 10
    assert len(rows["prediction_ts"]["max_value"]) == 19
    assert rows["roi_ratio_30d"]["n_null"] > 0
