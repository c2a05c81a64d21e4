"""End of observation, refresh with late merchants, spelling reports and the saved model reports."""

from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.config import FeatureConfig
from churnscope.functions import normalize_timestamp
from churnscope.operators import incremental
from churnscope.operators.features import build_features
from churnscope.operators.incremental import initial_build, upsert_features
from churnscope.operators.logistic import fit_weighted_logistic
from churnscope.plans import cleaning_jobs, feature_jobs, model_jobs
from churnscope.session import result_path
from churnscope.sources.schemas import APP_EVENTS, DIM_MERCHANTS, RECOVERED_SALES, SCHEMAS, SUBSCRIPTION_EVENTS
from churnscope.sources.tables import BaseTables
from tests.fixtures import edge_tables


def _tables(spark, merchants):
    """Made-up merchants (id, install date), each with a cancel ten days after install."""
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    cancels = [(i, m, f"{d.replace(day=d.day + 10)} 00:00:00", "cancel", 0.0, None) for i, (m, d) in enumerate(merchants)]
    return BaseTables(
        frame(DIM_MERCHANTS, [(m, d, "NZ", None, None, 1) for m, d in merchants]),
        frame(SUBSCRIPTION_EVENTS, cancels), frame(APP_EVENTS, []), frame(RECOVERED_SALES, []),
    )


def test_label_is_null_after_the_end_of_observation(spark):
    t = _tables(spark, [(1, date(2025, 10, 3)), (2, date(2025, 10, 4))])
    label = lambda cfg: {
        r["merchant_id"]: r["churn_by_90"]
        for r in build_features(t.merchants, t.subscriptions, t.app_events, t.sales, cfg).collect()
    }
    # Ninety days after 3 October is exactly 1 January.
    assert label(FeatureConfig(observed_until=datetime(2026, 1, 1))) == {1: 1, 2: None}
    assert label(FeatureConfig()) == {1: 1, 2: 1}


def test_refresh_finds_a_new_merchant_with_a_low_id(spark, tmp_path):
    initial_build(spark, str(tmp_path), _tables(spark, [(5, date(2025, 4, 1))]))
    later = _tables(spark, [(5, date(2025, 4, 1)), (2, date(2025, 4, 2))])
    later = BaseTables(later.merchants, later.subscriptions.limit(0), later.app_events, later.sales)
    assert {r["merchant_id"] for r in upsert_features(spark, str(tmp_path), later).collect()} == {2, 5}


def test_time_text_with_a_line_break_is_unreadable(spark):
    df = spark.createDataFrame([("2025-01-01 10:00:00\n",), ("2025-01-01 10:00:00",)], "t string")
    assert [r[0] for r in df.select(normalize_timestamp("t")).collect()] == [None, datetime(2025, 1, 1, 10)]


def test_spelling_reports(spark, sf001):
    types = {r["raw_event_type"]: r["event_type"] for r in cleaning_jobs.event_type_spellings(spark, sf001).collect()}
    want = {
        "trial-start": "trial_start", "UPGRADE": "upgrade_pro", "Subscription-Start": "upgrade_pro",
        "trial_cancelled": "cancel", "trial_upgrade": "trial_start", "dashboardView": "dashboard_view",
        "smsFail": "sms_failed", "sms-failed": "sms_failed", "sms_fail": "sms_fail", "SmsSent": "sms_sent",
        "integrationError": "integration_error", "login": "login",
    }
    assert {k: types[k] for k in want if k in types} == {k: v for k, v in want.items() if k in types}
    tiers = {r["plan_code_raw"]: r["plan_tier"] for r in cleaning_jobs.plan_tier_spellings(spark, sf001).collect()}
    want = {"free_trial": "free", "Pro Tier": "pro", "free_promo": "pro", "basic": None, None: None}
    assert {k: tiers[k] for k in want if k in tiers} == {k: v for k, v in want.items() if k in tiers}


def test_training_saves_both_reports(spark, sf001):
    metrics = {r["metric"]: r["value"] for r in model_jobs.train_churn_baseline(spark, sf001).collect()}
    out = result_path(spark, sf001, model_jobs.REPORT_TABLE)
    text = [r[0] for r in spark.read.text(f"{out}/baseline_metrics").collect()]
    assert f"ROC-AUC: {metrics['roc_auc']:.3f}" in text
    weights = spark.read.option("header", True).csv(f"{out}/top_coefficients")
    size = [abs(float(r["abs_coef"])) for r in weights.collect()]
    assert len(size) > 8 and size == sorted(size, reverse=True)
    risky = model_jobs.at_risk_merchants(spark, sf001).count()
    assert 0 < risky <= model_jobs.risk_reasons(spark, sf001).count() / 10 + 1


def test_an_unfinished_fit_is_an_error(spark):
    x = np.random.default_rng(1).normal(size=60)
    df = spark.createDataFrame([(float(v), float(v + (i % 3) - 1 > 0), 1.0) for i, v in enumerate(x)], "x double, y double, w double")
    assert fit_weighted_logistic(df, ["x"], "y", "w").iterations > 2
    with pytest.raises(ArithmeticError):
        fit_weighted_logistic(df, ["x"], "y", "w", max_iter=1)


def test_early_warning_scores(spark, sf001):
    first = model_jobs.early_warning_scores(spark, sf001).orderBy("risk_rank").collect()
    assert [r["risk_rank"] for r in first] == list(range(1, len(first) + 1))
    assert all(a["score"] >= b["score"] for a, b in zip(first, first[1:]))
    assert sum(r["outreach"] for r in first) == max(1, len(first) // 10)
    assert model_jobs.early_warning_scores(spark, sf001).orderBy("risk_rank").collect() == first
    # Nobody's outcome is known yet at that time.
    assert model_jobs.early_warning_scores(spark, sf001, datetime(2025, 4, 20)).count() == 0


def test_backtest_judges_the_early_warning_scores(spark, sf001):
    now = model_jobs.EARLY_WARNING_TIME
    rows = {r["cutoff"]: r for r in model_jobs.early_warning_backtest(spark, sf001, [datetime(2025, 4, 20), now]).collect()}
    none = rows[date(2025, 4, 20)]
    assert none["n_train"] == 0 and none["auc"] is None and none["lift_at_10pct"] is None
    churn = {r["merchant_id"]: r["churn_by_90"] for r in feature_jobs.build_corrected_features(spark, sf001).collect()}
    scores = model_jobs.early_warning_scores(spark, sf001).orderBy("risk_rank").collect()
    got = rows[now.date()]
    good, bad = ([r["score"] for r in scores if churn[r["merchant_id"]] == c] for c in (0, 1))
    assert (got["n_scored"], got["n_churn"]) == (len(scores), len(bad))
    wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    assert got["auc"] == pytest.approx(wins / len(bad) / len(good))
    chosen = [churn[r["merchant_id"]] for r in scores if r["outreach"]]
    assert got["precision_at_10pct"] == pytest.approx(sum(chosen) / len(chosen))
    assert got["lift_at_10pct"] == pytest.approx(sum(chosen) / len(chosen) * len(scores) / len(bad))


def test_a_refresh_of_many_merchants_equals_a_rebuild(spark, tmp_path, monkeypatch):
    """Facts of many merchants are not filtered first."""
    monkeypatch.setattr(incremental, "MAX_BROADCAST_MERCHANTS", 0)
    tables = edge_tables(spark)
    cut = tables.app_events.agg(F.percentile("event_id", 0.5)).first()[0]
    earlier = replace(tables, app_events=tables.app_events.where(F.col("event_id") <= cut), merchants=tables.merchants.where("merchant_id <> 2"))
    initial_build(spark, str(tmp_path), earlier)
    want = build_features(tables.merchants, tables.subscriptions, tables.app_events, tables.sales)
    assert sorted(upsert_features(spark, str(tmp_path), tables).collect()) == sorted(want.collect())
