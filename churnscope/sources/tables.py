"""Scans and sinks of the base tables and of derived tables."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.sources.schemas import (
    APP_EVENTS,
    COLUMN_DEFAULTS,
    DIM_MERCHANTS,
    RECOVERED_SALES,
    SCHEMAS,
    SUBSCRIPTION_EVENTS,
)


@dataclass(frozen=True)
class BaseTables:
    """The four raw inputs, as lazy DataFrames."""

    merchants: DataFrame
    subscriptions: DataFrame
    app_events: DataFrame
    sales: DataFrame


def table_location(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of a table stored as ``<base_dir>/<name>.<fmt>``."""
    return posixpath.join(base_dir.rstrip("/"), f"{name}.{fmt}")


def apply_defaults(df: DataFrame, name: str) -> DataFrame:
    """Supply declared column defaults for columns the source lacks.

    An explicit NULL in a present column stays NULL, as with SQL defaults.
    """
    for column, value in COLUMN_DEFAULTS.get(name, {}).items():
        if column not in df.columns:
            field = SCHEMAS[name][column]
            df = df.withColumn(column, F.lit(value).cast(field.dataType))
    return df.select(*[f.name for f in SCHEMAS[name].fields])


def missing_columns(spark: SparkSession, path: str, columns: set[str]) -> set[str]:
    """Those of ``columns`` that no Parquet file of a table has.

    One file usually has them all; the others are looked at only if it lacks one.
    """
    for every_file in (False, True):
        columns = columns - set(spark.read.option("mergeSchema", every_file).parquet(path).columns)
        if not columns:
            break
    return columns


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one base table.

    The declared schema is applied, never inferred. A column with a declared
    default gets it only if no file of the table has the column. CSV is read
    with a header, doubled-quote escaping and multi-line fields.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
        defaults = set(COLUMN_DEFAULTS.get(name, {}))
        if defaults:
            df = df.drop(*missing_columns(spark, path, defaults))
    elif fmt == "csv":
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return apply_defaults(df, name)


def load_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> BaseTables:
    """Read the four base tables stored under ``base_dir``."""
    return BaseTables(
        merchants=read_table(spark, table_location(base_dir, DIM_MERCHANTS, fmt), DIM_MERCHANTS, fmt),
        subscriptions=read_table(
            spark, table_location(base_dir, SUBSCRIPTION_EVENTS, fmt), SUBSCRIPTION_EVENTS, fmt
        ),
        app_events=read_table(spark, table_location(base_dir, APP_EVENTS, fmt), APP_EVENTS, fmt),
        sales=read_table(spark, table_location(base_dir, RECOVERED_SALES, fmt), RECOVERED_SALES, fmt),
    )


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table.

    The whole table is rewritten on each run, so a rerun after a stop yields
    the same table. ``df`` must not read from ``path`` itself.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV folder with a header; NULL as an empty field, quotes doubled, edge spaces kept."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .csv(path)
    )
