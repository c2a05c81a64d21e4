"""Paid periods, run-off and next-month risk on made-up rows and against plain recomputation."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators.subscriptions import paid_periods, period_value, run_off
from churnscope.plans import history_jobs, lifecycle_jobs, subscription_jobs
from churnscope.sources.schemas import RECOVERED_SALES, SCHEMAS
from tests.test_model import _solved

T = dt.datetime
UNTIL = T(2025, 7, 1)


def test_periods_and_their_value(spark):
    events = [
        (1, T(2025, 3, 1, 12), "upgrade_pro"), (1, T(2025, 3, 2), "upgrade_pro"), (1, T(2025, 3, 31, 12), "cancel"),
        (1, T(2025, 4, 2), "cancel"), (1, T(2025, 5, 1), "upgrade_pro"), (1, T(2025, 5, 1), "upgrade_pro"),
        # A period without length, then one that the end of observation cuts off.
        (2, T(2025, 3, 1), "cancel"), (2, T(2025, 3, 5), "upgrade_pro"), (2, T(2025, 3, 5), "cancel"), (2, T(2025, 6, 30), "upgrade_pro"),
        (3, None, "upgrade_pro"), (3, T(2025, 7, 1), "upgrade_pro"), (3, T(2025, 6, 1), "renewal"),
    ]
    subs = spark.createDataFrame(events, "merchant_id long, event_timestamp timestamp, event_type string")
    sales = [(1, 1, dt.date(2025, 3, 1), 10.0), (2, 1, dt.date(2025, 3, 30), 5.0), (3, 1, dt.date(2025, 3, 30), 4.0),
             (4, 1, dt.date(2025, 3, 31), 99.0), (5, 1, dt.date(2025, 6, 30), 29.0), (6, 9, dt.date(2025, 6, 30), 1.0)]
    value = period_value(paid_periods(subs, UNTIL), spark.createDataFrame(sales, SCHEMAS[RECOVERED_SALES]), UNTIL)
    got = [tuple(r) for r in value.orderBy("merchant_id", "period").collect()]
    assert got == [
        (1, 1, T(2025, 3, 1, 12), T(2025, 3, 31, 12), 1, 29.0, 19.0, pytest.approx(19 / 29)),
        (1, 2, T(2025, 5, 1), None, 3, 87.0, 29.0, pytest.approx(1 / 3)),
        (2, 1, T(2025, 6, 30), None, 1, 29.0, 0.0, 0.0),
    ]


def test_open_periods_are_the_paying_merchants(spark, sf001):
    paying = {r["month"]: r["paying_merchants"] for r in lifecycle_jobs.monthly_recurring_revenue(spark, sf001).collect()}
    value = subscription_jobs.paid_period_value(spark, sf001)
    assert value.where("ended_at is null").count() == paying[dt.date(2026, 3, 1)]


def test_run_off_by_age():
    # Half of the payers of age 0 stay, all of age 1, a quarter of age 4; ages 2 and 3 take the nearest.
    stayed = {0: (10, 5), 1: (4, 4), 4: (8, 2)}
    assert run_off({0: 8, 2: 4}, stayed, 3) == [12, 4 + 4, 4 + 1, 4 + 0.25]
    assert run_off({0: 2}, {}, 1) == [2, None]


def test_run_off_matches_monthly_states(spark, sf001):
    health = history_jobs.monthly_merchant_health(spark, sf001).where("is_paying = 1").select("merchant_id", "month").collect()
    got = subscription_jobs.revenue_run_off(spark, sf001).orderBy("month").collect()
    last = dt.date(2026, 3, 1)
    assert [r["month"].month for r in got] == [3, 4, 5, 6, 7, 8, 9]
    assert got[0]["expected_paying"] == sum(r["month"] == last for r in health) and got[0]["to_replace"] == 0
    assert all(a["expected_paying"] >= b["expected_paying"] > 0 for a, b in zip(got, got[1:]))


def test_next_month_scores_are_those_of_the_exact_minimum(spark, sf001):
    month = dt.date(2026, 3, 1)
    rows = history_jobs.monthly_merchant_health(spark, sf001).collect()
    installed = {}
    by = defaultdict(dict)
    for r in rows:
        by[r["merchant_id"]][r["month"]] = r
        installed[r["merchant_id"]] = min(installed.get(r["merchant_id"], r["month"]), r["month"])
    order, x, left = [], [], []
    for merchant, months in by.items():
        for m, r in months.items():
            if r["is_paying"]:
                following = months.get(dt.date(m.year + m.month // 12, m.month % 12 + 1, 1))
                age = (m.year - installed[merchant].year) * 12 + m.month - installed[merchant].month
                x.append([np.nan if r[c] is None else float(r[c]) for c in subscription_jobs.NEXT_MONTH_FEATURES[:-1]] + [age])
                order.append((merchant, m))
                left.append(np.nan if m == month else 1 - following["is_paying"])
    x, left = np.array(x), np.array(left)
    train = ~np.isnan(left)
    x = np.where(np.isnan(x), np.nanmedian(x[train], axis=0), x)
    beta = _solved(x[train], left[train], np.ones(train.sum()))
    want = {m: 1 / (1 + np.exp(-(row @ beta[:-1] + beta[-1]))) for (m, _), row, t in zip(order, x, train) if not t}
    got = subscription_jobs.next_month_churn_scores(spark, sf001).orderBy("risk_rank").collect()
    assert {r["merchant_id"]: r["score"] for r in got} == pytest.approx(want, rel=1e-6)
    assert [r["merchant_id"] for r in got] == [r["merchant_id"] for r in sorted(got, key=lambda r: (-r["score"], r["merchant_id"]))]
