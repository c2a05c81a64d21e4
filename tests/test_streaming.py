"""Streams fed in several files and restarted must converge to the batch result."""

import os
import tempfile

import pytest

from churnscope.operators.cleaning import clean_app_events
from churnscope.plans import cleaning_jobs, lifecycle_jobs
from churnscope.sources.schemas import APP_EVENTS, SCHEMAS
from churnscope.streaming import jobs
from churnscope.streaming.store import CellTable


def test_stream_restart_and_late_rows(spark):
    src = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    # Made-up feed: the second file carries a lower event_id for an existing key
    # and a row three weeks late; the third repeats the second file's rows.
    first = [
        (10, 1, "2025-05-01 10:00:00", "sms_sent", "late-copy"),
        (11, 1, "2025-05-01 10:00:00.500", "SMS_SENT", "second"),
        (12, 2, "junk", "login", None),
    ]
    second = [
        (5, 1, "2025-05-01 10:00:00", "smsSent", "first"),
        (13, 1, "2025-04-10 09:00:00", "sms_failed", None),
        (14, 2, "", "login", None),
    ]
    schema = SCHEMAS[APP_EVENTS]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "a"))
    for name in os.listdir(os.path.join(src, "a")):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src, "a", name), os.path.join(src, f"{APP_EVENTS}-1.parquet"))
    out1 = jobs.stream_clean_app_events(spark, src)
    assert out1.count() == 2
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(os.path.join(src, "b"))
    for name in os.listdir(os.path.join(src, "b")):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src, "b", name), os.path.join(src, f"{APP_EVENTS}-2.parquet"))
    got = sorted(jobs.stream_clean_app_events(spark, src).collect(), key=repr)
    want = sorted(clean_app_events(spark.createDataFrame(first + second, schema)).collect(), key=repr)
    assert got == want
    again = sorted(jobs.stream_clean_app_events(spark, src).collect(), key=repr)
    assert again == want
    daily = {(r["merchant_id"], str(r["day"])): r for r in jobs.stream_daily_reliability(spark, src).collect()}
    assert daily[(1, "2025-05-01")]["sms_sent"] == 1 and daily[(1, "2025-04-10")]["sms_failed"] == 1


# Made-up feed of two batches; the second changes a count of the first and adds a merchant.
BATCHES = [
    [(1, 1, "2025-05-01 10:00:00", "sms_sent", None), (2, 1, "2025-05-01 10:00:01", "sms_failed", None)],
    [(3, 1, "2025-05-01 11:00:00", "SMS_SENT", None), (4, 2, "2025-05-02 10:00:00", "sms_sent", None)],
]


@pytest.mark.parametrize("stop_at", ["clean", "daily", "log"])
def test_a_stop_at_any_write_loses_nothing(spark, tmp_path, monkeypatch, stop_at):
    """The table is a folder of part files, as large tables are."""
    folder, schema = str(tmp_path / f"{APP_EVENTS}.parquet"), SCHEMAS[APP_EVENTS]
    spark.createDataFrame(BATCHES[0], schema).write.parquet(folder)
    assert jobs.stream_daily_reliability(spark, str(tmp_path)).count() == 1
    spark.createDataFrame(BATCHES[1], schema).write.mode("append").parquet(folder)

    write, log = CellTable.write, jobs.StreamJob.log_batch

    def stopping_write(table, rows, sides):
        write(table, rows, sides)
        if table.path.endswith(stop_at):
            raise RuntimeError("stopped for the test")

    def stopping_log(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(CellTable, "write", stopping_write)
        if stop_at == "log":
            m.setattr(jobs.StreamJob, "log_batch", stopping_log)
        with pytest.raises(Exception, match="stopped for the test"):
            jobs.stream_daily_reliability(spark, str(tmp_path))
    assert jobs.StreamJob.log_batch is log
    got = {(r["merchant_id"], str(r["day"])): tuple(r)[2:] for r in jobs.stream_daily_reliability(spark, str(tmp_path)).collect()}
    assert got == {(1, "2025-05-01"): (2, 1, 0), (2, "2025-05-02"): (1, 0, 0)}


def test_streams_equal_batch_results(spark, sf0001):
    pairs = [(jobs.stream_monthly_usage, lifecycle_jobs.monthly_usage), (jobs.stream_clean_app_events, cleaning_jobs.clean_app_events)]
    for stream, batch in pairs:
        assert sorted(stream(spark, sf0001).collect(), key=repr) == sorted(batch(spark, sf0001).collect(), key=repr)


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_batches_replace_only_their_months_and_storage_stays_bounded(spark, tmp_path):
    folder, schema = str(tmp_path / f"{APP_EVENTS}.parquet"), SCHEMAS[APP_EVENTS]
    # Made-up feed: three months first, then ten batches of rows in the last month only.
    rows = [(i, i % 50, f"2025-0{4 + i % 3}-01 10:{i // 60 % 60:02}:{i % 60:02}", "sms_sent", "x" * 200) for i in range(3000)]
    spark.createDataFrame(rows, schema).write.parquet(folder)
    assert jobs.stream_clean_app_events(spark, str(tmp_path)).count() == 3000
    root = jobs.StreamJob(spark, "app_events", str(tmp_path)).root
    untouched = {f for f in _files(root) if "2025-04" in f or "2025-05" in f}
    sizes = []
    for batch in range(6):
        late = [(10_000 + 10 * batch + i, i, f"2025-06-02 0{batch}:00:00", "sms_failed", None) for i in range(10)]
        spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(folder)
        out = jobs.stream_clean_app_events(spark, str(tmp_path))
        assert out.count() == 3010 + 10 * batch
        sizes.append(sum(os.path.getsize(f) for f in _files(os.path.join(root, "clean"))))
    assert {f for f in _files(root) if "2025-04" in f or "2025-05" in f} == untouched
    assert sizes[-1] < 1.2 * sizes[1]


def test_a_batch_moves_its_events_once(spark, tmp_path, monkeypatch):
    """One shuffle lies between the feed and the files of cleaned events."""
    spark.createDataFrame(BATCHES[0] + BATCHES[1], SCHEMAS[APP_EVENTS]).write.parquet(str(tmp_path / f"{APP_EVENTS}.parquet"))
    write, plans = CellTable.write, []

    def noted(table, rows, sides):
        if table.path.endswith("clean"):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(table, rows, sides)

    monkeypatch.setattr(CellTable, "write", noted)
    assert jobs.stream_clean_app_events(spark, str(tmp_path)).count() == 4
    assert [p.count("Exchange ") for p in plans] == [1]
