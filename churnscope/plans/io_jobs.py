"""Jobs that load, export and incrementally refresh tables."""

from __future__ import annotations

import posixpath
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators.incremental import upsert_features
from churnscope.operators.sanitising import rows_per_merchant, sanitise
from churnscope.session import result_path, use_utc
from churnscope.sources.ingest import export_tables_csv, ingest_tables
from churnscope.sources.schemas import APP_EVENTS, DIM_MERCHANTS, RECOVERED_SALES, SUBSCRIPTION_EVENTS
from churnscope.sources.tables import load_tables, materialize, table_location

INGEST_DIR = "ingest"
CSV_EXPORT_DIR = "csv_export"
INCREMENTAL_TABLE = "merchant_health_features_incremental"
PUBLISHED_DIR = "published"


def ingest_base_tables(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Audit the raw tables in ``base_dir`` and append accepted rows to the base tables in ``target_dir``.

    Without a target, each source folder has base tables of its own.
    """
    return ingest_tables(spark, base_dir, target_dir or result_path(spark, base_dir, INGEST_DIR))


def export_base_tables_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export each base table as a CSV folder with a header line."""
    return export_tables_csv(spark, base_dir, result_path(spark, base_dir, CSV_EXPORT_DIR))


EXPORT_BASE_TABLES_CSV_SQL = """
SELECT 'dim_merchants' AS table_name, count(*) AS rows_exported FROM dim_merchants
UNION ALL SELECT 'fact_subscription_events', count(*) FROM fact_subscription_events
UNION ALL SELECT 'fact_app_events', count(*) FROM fact_app_events
UNION ALL SELECT 'fact_recovered_sales_daily', count(*) FROM fact_recovered_sales_daily"""


def refresh_features(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stored feature table up to date with the base tables in ``base_dir``.

    The first call builds it; later calls recompute only merchants touched
    by rows appended since, and merge them in.
    """
    use_utc(spark)
    return upsert_features(spark, root or result_path(spark, base_dir, INCREMENTAL_TABLE), load_tables(spark, base_dir))


def publish_sanitised_tables(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, secret: str | None = None
) -> DataFrame:
    """Write copies of the base tables without merchant identities; returns the merchants with their row counts.

    Outsiders can repeat the churn analysis on the copies. Each publication
    has a folder of its own; the merchants are written last, so a folder with
    them is complete. ``secret`` keys the pseudonyms and is stored nowhere.
    Without one, a random secret is drawn and forgotten; pass the same one
    again to keep pseudonyms equal between publications.
    """
    use_utc(spark)
    out_dir = out_dir or posixpath.join(result_path(spark, base_dir, PUBLISHED_DIR), uuid.uuid4().hex)
    copies = sanitise(load_tables(spark, base_dir), secret or secrets.token_hex(32))
    for name, df in (
        (SUBSCRIPTION_EVENTS, copies.subscriptions),
        (APP_EVENTS, copies.app_events),
        (RECOVERED_SALES, copies.sales),
        (DIM_MERCHANTS, copies.merchants),
    ):
        materialize(df, table_location(out_dir, name))
    return rows_per_merchant(load_tables(spark, out_dir))
