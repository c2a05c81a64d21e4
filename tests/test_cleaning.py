import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from churnscope.functions import normalize_timestamp
from churnscope.operators.cleaning import clean_app_events, clean_subscription_events, register_views
from churnscope.operators.common import count_keys
from churnscope.operators.quality import check_constraints, unparseable_timestamps
from tests.fixtures import APP, SUBSCRIPTIONS, edge_tables


def test_timestamp_shapes(spark):
    rows = [
        ("2025-04-14 22:00:00", dt.datetime(2025, 4, 14, 22, 0, 0)),
        ("2025-04-14T22:00:00.400", dt.datetime(2025, 4, 14, 22, 0, 0)),
        ("2025-04-14T22:00:00Z", dt.datetime(2025, 4, 14, 22, 0, 0)),
        ("2025-04-15 01:00:00+02:00", dt.datetime(2025, 4, 14, 23, 0, 0)),
        ("2025-04-14 20:00:00-05:00", dt.datetime(2025, 4, 15, 1, 0, 0)),
        ("1970-01-01T00:00:00", dt.datetime(1970, 1, 1)),
        ("", None),
        ("N/A", None),
        ("null", None),
        ("yesterday", None),
        ("0000-00-00 00:00:00", None),
        ("2025-13-45 25:61:00", None),
        ("2025-02-30 10:00:00", None),
        ("2025-02-28 24:00:00", None),
        ("31/12/2025 10:00", None),
        ("2025", None),
        ("2025-3-1 10:00:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r,) for r, _ in rows], "s string")
    got = [r["t"] for r in df.select(normalize_timestamp("s").alias("t")).collect()]
    assert got == [w for _, w in rows]


def test_subscription_rules(spark):
    t = edge_tables(spark)
    out = {r["event_id"]: r for r in clean_subscription_events(t.subscriptions).collect()}
    assert len(out) == len(SUBSCRIPTIONS)
    for row, want_type, want_tier in SUBSCRIPTIONS:
        got = out[row[0]]
        assert got["event_type"] == want_type, row
        assert got["plan_tier"] == want_tier, row
        assert got["event_type_raw"] == row[3].lower()


def test_app_cleaning_dedups_same_second(spark):
    t = edge_tables(spark)
    clean = clean_app_events(t.app_events)
    rows = clean.collect()
    assert len(rows) == 13
    kept = [r for r in rows if r["merchant_id"] == 1 and r["event_timestamp"] == dt.datetime(2025, 4, 14, 22)]
    assert len(kept) == 1 and kept[0]["metadata"] == '{"page":"first"}'
    types = {r["event_type"] for r in rows}
    assert "sms_fail" in types and "sms_failed" in types
    assert clean.where(F.col("event_timestamp").isNull()).count() == 1
    want = {w for _, w in APP}
    assert types == want


def test_views_answer_sql(spark):
    tables = edge_tables(spark)
    register_views(tables.subscriptions, tables.app_events)
    cancels = spark.sql("select event_id from v_sub_events_clean where event_type = 'cancel' order by event_id").collect()
    assert [r["event_id"] for r in cancels] == [4, 7, 9]
    # Event 4 repeats event 3 within the same second, so its page is gone.
    views = spark.sql("select metadata from v_app_events_clean where event_type = 'dashboard_view' and metadata is not null").collect()
    assert [r["metadata"] for r in views] == ['{"page":"first"}']


def test_unparseable_timestamps_are_listed_as_stored(spark):
    base = edge_tables(spark)
    # Made-up billing events with unreadable and readable times; identical copies are listed each.
    texts = ["N/A", "N/A", "2025-13-01 10:00:00", "", "2025-02-28T10:00:00Z", " 2025-02-28 10:00:00"]
    subs = spark.createDataFrame([(i // 2 * 2, 1, t, "Cancel", 0.0, None) for i, t in enumerate(texts)], base.subscriptions.schema)
    got = [tuple(r) for r in unparseable_timestamps(replace(base, subscriptions=subs)).collect()]
    bad = [("fact_subscription_events", i // 2 * 2, 1, t, "Cancel") for i, t in enumerate(texts) if i != 4]
    assert sorted(got) == sorted([*bad, ("fact_app_events", 11, 1, "junk", "sms_sent")])


def test_keys_are_counted_exactly_in_few_groups(spark):
    keys = [*range(-1000, 1000), 5, 5, None, None, 2**63 - 1, -(2**63)]
    rows = spark.createDataFrame([(k,) for k in keys], "k long")
    counts = count_keys(rows, "k", missing=F.col("k").isNull()).first()
    assert counts.asDict() == {"rows": 2006, "distinct_keys": 2002, "missing": 2}
    assert count_keys(rows.limit(0), "k").first().asDict() == {"rows": 0, "distinct_keys": 0}


def test_the_constraint_audit_holds_no_entry_per_key(spark):
    tables = edge_tables(spark)
    plan = check_constraints(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "count(distinct" not in plan
