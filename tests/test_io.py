import os
import tempfile
from datetime import date

from churnscope.plans import io_jobs
from churnscope.sources import ingest
from churnscope.sources.ingest import audit_table, ingest_tables
from churnscope.sources.schemas import APP_EVENTS, DIM_MERCHANTS, RECOVERED_SALES, SCHEMAS, SUBSCRIPTION_EVENTS
from churnscope.sources.tables import export_csv, read_table


def test_csv_round_trip(spark):
    # Made-up rows with commas, quotes, line breaks and long or empty text.
    rows = [
        (1, 10, "2025-01-01 00:00:00", "login", '{"page":"a, b"}'),
        (2, 10, "2025-01-01 00:00:01", "sms_sent", 'say "hi"\nthen stop'),
        (3, 11, "N/A", "login", None),
        (4, 11, "", "login", "x" * 5000),
    ]
    df = spark.createDataFrame(rows, SCHEMAS[APP_EVENTS])
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "app")
    export_csv(df, out)
    back = read_table(spark, out, APP_EVENTS, fmt="csv").collect()
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(tuple(r) for r in back) == sorted(want, key=lambda r: r[0])


def test_audit_reasons(spark):
    rows = [
        (1, 10, "2025-01-01 00:00:00", "login", None),
        (1, 10, "2025-01-01 00:00:00", "login", None),  # identical copy
        (2, 10, "2025-01-01 00:00:00", "login", None),
        (2, 10, "2025-01-02 00:00:00", "login", None),  # same key, different row
        (3, 99, "2025-01-01 00:00:00", "login", None),  # unknown merchant
        (4, 10, None, "login", None),  # missing time
    ]
    df = spark.createDataFrame(rows, SCHEMAS[APP_EVENTS])
    merchants = spark.createDataFrame([(10,)], "merchant_id long")
    got = sorted((r["event_id"], r["reason"] or "") for r in audit_table(df, APP_EVENTS, merchants).collect())
    assert got == [
        (1, ""), (1, "duplicate_copy"), (2, "pk_conflict:event_id"), (2, "pk_conflict:event_id"),
        (3, "fk:merchant_id"), (4, "not_null:event_timestamp"),
    ]


def _merchant(i, country="NZ", channel="organic", active=1):
    return (i, date(2025, 3, 1), country, channel, None, active)


def _save(spark, folder, merchants, sales):
    """A made-up source folder without events."""
    rows = {DIM_MERCHANTS: merchants, RECOVERED_SALES: sales, APP_EVENTS: [], SUBSCRIPTION_EVENTS: []}
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_ingest_accounts_for_every_row(spark, tmp_path):
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    # Merchant 3 has two rows that differ only in which column is null.
    merchants = [_merchant(1), _merchant(2), _merchant(3, country=None, channel="x"), _merchant(3, country="x", channel=None)]
    _save(spark, source, merchants, [(1, 1, date(2025, 4, 1), 5.0), (2, 2, date(2025, 4, 1), 6.0)])
    counts = lambda df: {r["table_name"]: tuple(r)[1:] for r in df.collect()}
    first = counts(ingest_tables(spark, source, target))
    assert first[DIM_MERCHANTS] == (4, 2, 2) and first[RECOVERED_SALES] == (2, 2, 0)
    assert counts(ingest_tables(spark, source, target)) == first
    # A later load restates one stored amount and adds a row.
    _save(spark, source, merchants[:2], [(1, 1, date(2025, 4, 1), 7.0), (2, 2, date(2025, 4, 1), 6.0), (3, 2, date(2025, 4, 2), 1.0)])
    assert counts(ingest_tables(spark, source, target))[RECOVERED_SALES] == (3, 2, 1)
    stored = spark.read.parquet(f"{target}/base/{RECOVERED_SALES}").orderBy("id").collect()
    assert [(r["id"], r["recovered_sales_nzd"]) for r in stored] == [(1, 5.0), (2, 6.0), (3, 1.0)]
    assert spark.read.parquet(f"{target}/quarantine/{RECOVERED_SALES}").first()["reason"] == "restated:id"


def test_default_only_for_a_column_no_file_has(spark, tmp_path):
    rows = spark.createDataFrame([_merchant(1, active=0), _merchant(2, active=None)], SCHEMAS[DIM_MERCHANTS])
    old, mixed = str(tmp_path / "old"), str(tmp_path / "mixed")
    rows.drop("is_active").write.parquet(old)
    assert {r["is_active"] for r in read_table(spark, old, DIM_MERCHANTS).collect()} == {1}
    rows.write.parquet(mixed)
    rows.drop("is_active").where("merchant_id = 1").write.mode("append").parquet(mixed)
    found = read_table(spark, mixed, DIM_MERCHANTS).where("is_active is not null").collect()
    assert [(r["merchant_id"], r["is_active"]) for r in found] == [(1, 0)]


def test_csv_keeps_edge_spaces(spark, tmp_path):
    rows = spark.createDataFrame([_merchant(1, "US "), _merchant(2, " US")], SCHEMAS[DIM_MERCHANTS])
    export_csv(rows, str(tmp_path / "csv"))
    assert sorted(read_table(spark, str(tmp_path / "csv"), DIM_MERCHANTS, "csv").collect()) == sorted(rows.collect())


def test_a_small_load_reads_only_its_own_key_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "KEYS_PER_RANGE", 100)
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    day = date(2025, 4, 1)
    _save(spark, source, [_merchant(1)], [(i, 1, day, float(i)) for i in range(1000)])
    ingest_tables(spark, source, target).collect()
    # Made-up later load: a stored row as it is, one restated, and two new ones.
    _save(spark, source, [_merchant(1)], [(990, 1, day, 990.0), (991, 1, day, 0.5), (1000, 1, day, 1.0), (1001, 1, day, 2.0)])
    base = f"{target}/base/{RECOVERED_SALES}"
    near = ingest.stored_near(spark, base, RECOVERED_SALES, read_table(spark, f"{source}/{RECOVERED_SALES}.parquet", RECOVERED_SALES))
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "key_range" in plan.split("PartitionFilters:")[1].split("PushedFilters:")[0]
    assert sorted(r["id"] for r in near.select("id").collect()) == list(range(900, 1000))
    counts = {r["table_name"]: tuple(r)[1:] for r in ingest_tables(spark, source, target).collect()}
    assert counts[RECOVERED_SALES] == (4, 3, 1)
    assert spark.read.parquet(base).count() == 1002


def test_source_folders_have_base_tables_of_their_own(spark, tmp_path):
    day = date(2025, 4, 1)
    folders = [str(tmp_path / name) for name in ("one", "two")]
    for amount, folder in enumerate(folders):
        _save(spark, folder, [_merchant(1)], [(1, 1, day, float(amount))])
    for folder in (*folders, *reversed(folders)):
        counts = {r["table_name"]: tuple(r)[1:] for r in io_jobs.ingest_base_tables(spark, folder).collect()}
        assert counts[RECOVERED_SALES] == (1, 1, 0)


def test_the_audit_moves_rows_once(spark):
    """One shuffle serves the search for conflicts, that for copies, the merchant check and the stored order."""
    rows = spark.createDataFrame([(i, 10 + i % 2, "2025-01-01 00:00:00", "login", None) for i in range(9)], SCHEMAS[APP_EVENTS])
    audited = audit_table(rows, APP_EVENTS, spark.createDataFrame([(10,)], "merchant_id long"))
    plan = audited._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange rangepartitioning"), plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 0, 1)
    assert audited.where("reason = 'fk:merchant_id'").count() == 4
