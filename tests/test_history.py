"""Monthly history and failure reports on made-up rows with worked-out answers, and against revenue reports."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from churnscope.operators import history
from churnscope.plans import history_jobs, lifecycle_jobs
from churnscope.sources.schemas import DIM_MERCHANTS, RECOVERED_SALES, SCHEMAS

T = dt.datetime
SUBS = [
    (1, T(2025, 1, 5), "upgrade_pro"), (1, T(2025, 3, 5), "cancel"), (1, T(2025, 5, 5), "upgrade_pro"),
    (2, T(2025, 3, 1), "upgrade_pro"), (2, T(2025, 4, 1), "cancel"), (2, T(2025, 4, 1), "upgrade_pro"),
    (3, T(2025, 4, 2), "upgrade_pro"), (3, T(2025, 4, 9), "cancel"), (3, None, "upgrade_pro"),
]
APP = [
    (1, T(2025, 3, 31, 12), "integration_error", '{"error":"timeout"}'), (1, T(2025, 4, 2, 11), "sms_failed", '{"reason":"carrier"}'),
    (1, T(2025, 4, 2, 12), "integration_error", '{"error":"timeout"'), (1, T(2025, 4, 2, 12), "sms_sent", None),
    (3, T(2025, 4, 1), "sms_failed", '{"reason":"carrier"}'), (3, T(2025, 3, 1), "sms_failed", '{"reason":5}'),
    (3, T(2025, 2, 20), "dashboard_view", None), (3, None, "sms_failed", None),
]


def _frames(spark):
    subs = spark.createDataFrame(SUBS, "merchant_id long, event_timestamp timestamp, event_type string")
    return subs, spark.createDataFrame(APP, "merchant_id long, event_timestamp timestamp, event_type string, metadata string")


def test_revenue_movements(spark):
    subs, _ = _frames(spark)
    got = [tuple(r)[1:] for r in history.revenue_movements(subs, dt.date(2025, 3, 1), dt.date(2025, 5, 1)).orderBy("month").collect()]
    # opening, new, returned, lost, closing, change; merchant 3 comes and goes within April.
    assert got == [(1, 1, 0, 1, 1, 0.0), (1, 0, 0, 1, 0, -29.0), (0, 0, 1, 0, 1, 29.0)]


def test_failure_causes(spark):
    subs, app = _frames(spark)
    got = {tuple(r) for r in history.failure_causes(app, subs).collect()}
    assert got == {
        ("integration_error", "timeout", 1, 1, 0), ("integration_error", None, 1, 1, 0),
        ("sms_failed", "carrier", 2, 2, 1), ("sms_failed", None, 1, 1, 0),
    }


def test_sms_failure_after_error(spark):
    _, app = _frames(spark)
    got = {tuple(r) for r in history.sms_failure_after_error(app).collect()}
    assert got == {(1, 1, 1, 1, 1.0), (0, 1, 0, 1, 0.0), (None, 2, 2, 1, 1.0)}


def test_last_error_of_a_merchant_spread_over_tasks(spark):
    # Made-up month of one merchant with nearly all rows: an error every 2,000 minutes, some at the time of an SMS.
    start = T(2025, 4, 1)
    rows = [(1, start + dt.timedelta(minutes=i), "sms_failed" if i % 3 else "sms_sent", None) for i in range(20_000)]
    errors = [start + dt.timedelta(minutes=i) for i in range(500, 20_000, 2_000)]
    rows += [(1, e, "integration_error", None) for e in errors] + [(m, start, "sms_sent", None) for m in (2, 3, None)]
    app = spark.createDataFrame(rows, "merchant_id long, event_timestamp timestamp, event_type string, metadata string")
    want = Counter()
    for merchant, time, kind, _ in rows:
        if kind != "integration_error":
            last = max((e for e in errors if e <= time), default=None) if merchant == 1 else None
            want[(time - last).days if last else None, kind] += 1
    got = history.sms_failure_after_error(app, partitions=6).collect()
    assert {r["days_since_error"]: (r["attempts"], r["failed"]) for r in got} == {
        d: (want[d, "sms_sent"] + want[d, "sms_failed"], want[d, "sms_failed"]) for d in {d for d, _ in want}
    }
    timed = app.select("merchant_id", "event_timestamp", F.lit(1).alias("v"))
    dealt = timed.repartitionByRange(6, "merchant_id", "event_timestamp").where("merchant_id = 1")
    assert dealt.select(F.spark_partition_id()).distinct().count() > 3


def test_monthly_health(spark):
    subs, app = _frames(spark)
    merchants = spark.createDataFrame([(3, dt.date(2025, 3, 9), None, None, None, 1), (2, dt.date(2025, 4, 30), None, None, None, 1)], SCHEMAS[DIM_MERCHANTS])
    sales = spark.createDataFrame([(1, 2, dt.date(2025, 4, 1), 29.0), (2, 3, dt.date(2025, 3, 9), 1.5)], SCHEMAS[RECOVERED_SALES])
    rows = history.monthly_health(merchants, subs, app, sales, dt.date(2025, 4, 1)).orderBy("merchant_id", "month").collect()
    assert [(r[0], r[1].month, *r[2:]) for r in rows] == [
        (2, 4, 0, 0, 0, 0, None, 29.0, 0, None, 1),
        (3, 3, 0, 0, 1, 0, 40, 1.5, 0, None, 0),
        (3, 4, 0, 0, 1, 0, 70, 0.0, 0, None, 1),
    ]


def test_movements_close_at_recurring_revenue(spark, sf001):
    paying = {r["month"]: r["paying_merchants"] for r in lifecycle_jobs.monthly_recurring_revenue(spark, sf001).collect()}
    moves = history_jobs.revenue_movements_by_month(spark, sf001).collect()
    assert {r["month"]: r["closing"] for r in moves} == paying
    assert all(r["opening"] + r["new_merchants"] + r["returned"] - r["lost"] == r["closing"] for r in moves)
    health = history_jobs.monthly_merchant_health(spark, sf001).where("is_paying = 1").groupBy("month").count().collect()
    assert {r["month"]: r["count"] for r in health} == {m: n for m, n in paying.items() if n}
