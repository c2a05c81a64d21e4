"""Declared schemas of the raw tables; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

DIM_MERCHANTS = "dim_merchants"
SUBSCRIPTION_EVENTS = "fact_subscription_events"
APP_EVENTS = "fact_app_events"
RECOVERED_SALES = "fact_recovered_sales_daily"

TABLE_NAMES = (DIM_MERCHANTS, SUBSCRIPTION_EVENTS, APP_EVENTS, RECOVERED_SALES)

# Event times arrive as raw text in several shapes; they stay text until the
# cleaning step parses them, so a bad value never fails a load.
SCHEMAS: dict[str, T.StructType] = {
    DIM_MERCHANTS: T.StructType([
        T.StructField("merchant_id", T.LongType()),
        T.StructField("install_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("is_active", T.IntegerType()),
    ]),
    SUBSCRIPTION_EVENTS: T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("monthly_price", T.DoubleType()),
        T.StructField("plan_code_raw", T.StringType()),
    ]),
    APP_EVENTS: T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("metadata", T.StringType()),
    ]),
    RECOVERED_SALES: T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("recovered_sales_nzd", T.DoubleType()),
    ]),
}

# Primary key, required columns and whether the table references a merchant.
PRIMARY_KEYS = {
    DIM_MERCHANTS: "merchant_id",
    SUBSCRIPTION_EVENTS: "event_id",
    APP_EVENTS: "event_id",
    RECOVERED_SALES: "id",
}
REQUIRED_COLUMNS = {
    DIM_MERCHANTS: ("install_date",),
    SUBSCRIPTION_EVENTS: ("merchant_id", "event_timestamp", "event_type"),
    APP_EVENTS: ("merchant_id", "event_timestamp", "event_type"),
    RECOVERED_SALES: ("merchant_id", "event_date", "recovered_sales_nzd"),
}
FACT_TABLES = (SUBSCRIPTION_EVENTS, APP_EVENTS, RECOVERED_SALES)

# Column defaults applied when a source file lacks the column altogether.
COLUMN_DEFAULTS = {
    DIM_MERCHANTS: {"is_active": 1},
    RECOVERED_SALES: {"recovered_sales_nzd": 0.0},
}
