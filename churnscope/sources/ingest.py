"""Audited, idempotent loading of raw tables into the base tables.

Base tables are partitioned by key: each folder ``key_range=<n>`` holds the
rows of ``KEYS_PER_RANGE`` neighbouring keys, in order. Keys are given out as
rows arrive, so a load reads and compares only the few ranges that its own
keys fall into, however large the stored table is.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.sources.schemas import DIM_MERCHANTS, FACT_TABLES, PRIMARY_KEYS, REQUIRED_COLUMNS, SCHEMAS, TABLE_NAMES
from churnscope.sources.tables import export_csv, read_table, table_location
from churnscope.session import path_exists

RANGE_COL = "key_range"
KEYS_PER_RANGE = 1 << 24
MAX_BROADCAST_IDS = 1_000_000


def key_range(key: str) -> Column:
    return F.floor(F.col(key) / KEYS_PER_RANGE).cast("long").alias(RANGE_COL)


def stored_near(spark: SparkSession, path: str, name: str, rows: DataFrame) -> DataFrame | None:
    """Stored rows in the key ranges of ``rows``; None before the first load."""
    if not path_exists(spark, path):
        return None
    # One number per range of millions of keys.
    ranges = [r[0] for r in rows.select(key_range(PRIMARY_KEYS[name])).where(f"{RANGE_COL} is not null").distinct().collect()]
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField(RANGE_COL, T.LongType())])
    return spark.read.schema(schema).parquet(path).where(F.col(RANGE_COL).isin(ranges)).drop(RANGE_COL)


def audit_table(
    df: DataFrame, name: str, merchant_keys: DataFrame | None, stored: DataFrame | None = None
) -> DataFrame:
    """Each input row with ``reason``: NULL when accepted, else why it is quarantined, and ``is_stored``.

    Rows sharing a key but differing in any column are all rejected as a
    conflict; identical copies keep one row and reject the rest. ``stored``
    holds the table's rows of earlier loads: a row whose key is there with
    other values is rejected as restated, and one that is there as it is has
    ``is_stored`` set. The merchant check is a join
    against the merchants that facts name and the dimension lacks. They are
    few, so the facts stay where they are; where they are many, they are
    checkpointed, so that Spark can split one with a large share of the rows.
    """
    cols = [f.name for f in SCHEMAS[name].fields]
    pk = PRIMARY_KEYS[name]
    required = REQUIRED_COLUMNS[name]
    whole = F.struct(*cols)
    # Rows without a key are rejected anyway; a hash spreads them over the tasks.
    spread = F.when(F.col(pk).isNull(), F.xxhash64(*cols))
    by_key = Window.partitionBy(pk, "_spread")
    by_row = Window.partitionBy(pk, "_spread", *[c for c in cols if c != pk]).orderBy(F.lit(1))
    # One shuffle and one sort by keys serve both windows and the order in which rows are stored.
    audited = (
        df.withColumn("_spread", spread)
        .repartitionByRange(pk, "_spread")
        .withColumn("_copy", F.row_number().over(by_row))
        .withColumn("_differs", F.count_if(F.col("_copy") == 1).over(by_key) > 1)
    )
    if merchant_keys is not None and name in FACT_TABLES:
        ids = df.select(F.col("merchant_id").alias("_unknown_id")).where("_unknown_id is not null").distinct()
        strange = ids.join(merchant_keys, ids["_unknown_id"] == merchant_keys["merchant_id"], "left_anti").checkpoint(eager=True)
        if strange.count() <= MAX_BROADCAST_IDS:
            strange = F.broadcast(strange)
        audited = audited.join(strange, audited["merchant_id"] == strange["_unknown_id"], "left")
        unknown = F.col("_unknown_id").isNotNull()
    else:
        unknown = F.lit(False)
    known_key = restated = F.lit(False)
    if stored is not None:
        earlier = stored.select(F.col(pk).alias("_stored_key"), F.struct(*cols).alias("_stored_row"))
        audited = audited.join(earlier, audited[pk] == earlier["_stored_key"], "left")
        known_key = F.col("_stored_key").isNotNull()
        restated = known_key & ~F.col("_stored_row").eqNullSafe(whole)
    reason = F.when(F.col(pk).isNull(), F.lit(f"not_null:{pk}"))
    for c in required:
        reason = reason.when(F.col(c).isNull(), F.lit(f"not_null:{c}"))
    reason = (
        reason.when(unknown, F.lit("fk:merchant_id"))
        .when(F.col("_differs"), F.lit(f"pk_conflict:{pk}"))
        .when(restated, F.lit(f"restated:{pk}"))
        .when(F.col("_copy") > 1, F.lit("duplicate_copy"))
    )
    return audited.select(*cols, reason.alias("reason"), known_key.alias("is_stored"))


def ingest_tables(spark: SparkSession, source_dir: str, target_dir: str, fmt: str = "parquet") -> DataFrame:
    """Audit the four raw tables and append accepted rows to ``target_dir``.

    Returns one row per table: rows_read, rows_written (accepted rows, now
    stored) and rows_quarantined. Quarantined rows are written with their
    reason under ``<target_dir>/quarantine/<table>``, among them rows that
    restate a stored key with other values. Accepted rows that are already
    stored are not appended again, so a rerun, or a rerun after a stop, leaves
    each base table with every accepted row exactly once.
    """
    raw = {n: read_table(spark, table_location(source_dir, n, fmt), n, fmt) for n in TABLE_NAMES}
    base_path = {n: posixpath.join(target_dir, "base", n) for n in TABLE_NAMES}
    stored_dim = (
        spark.read.schema(SCHEMAS[DIM_MERCHANTS]).parquet(base_path[DIM_MERCHANTS]).select("merchant_id")
        if path_exists(spark, base_path[DIM_MERCHANTS])
        else None
    )
    dim_keys = raw[DIM_MERCHANTS].where(F.col("merchant_id").isNotNull() & F.col("install_date").isNotNull()).select(
        "merchant_id"
    )
    if stored_dim is not None:
        dim_keys = dim_keys.unionByName(stored_dim)
    stats = []
    for name in TABLE_NAMES:
        stored = stored_near(spark, base_path[name], name, raw[name])
        audited = audit_table(raw[name], name, dim_keys, stored).checkpoint(eager=True)
        fresh = audited.where(F.col("reason").isNull() & ~F.col("is_stored")).drop("reason", "is_stored")
        fresh = fresh.withColumn(RANGE_COL, key_range(PRIMARY_KEYS[name]))
        ordered = fresh.sortWithinPartitions(RANGE_COL, PRIMARY_KEYS[name])
        ordered.write.mode("append").partitionBy(RANGE_COL).parquet(base_path[name])
        audited.where(F.col("reason").isNotNull()).drop("is_stored").write.mode("overwrite").parquet(
            posixpath.join(target_dir, "quarantine", name)
        )
        stats.append(
            audited.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col("reason").isNull()).alias("rows_written"),
                F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined"),
            )
        )
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def export_tables_csv(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Write each base table as a CSV folder with a header; one count row per table."""
    rows = []
    for name in TABLE_NAMES:
        df = read_table(spark, table_location(source_dir, name), name)
        export_csv(df, posixpath.join(target_dir, name))
        rows.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_exported")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
