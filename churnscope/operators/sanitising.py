"""Copies of the base tables that do not identify merchants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.sources.tables import BaseTables

# Industries that many merchants share; anything else is free text.
INDUSTRIES = ("Apparel", "Beauty", "Tech", "HomeGoods", "Sports")
ROUNDS = 8


def pseudonym(key: str | Column, secret: str) -> Column:
    """A 64-bit id in place of ``key``, by a Feistel permutation keyed with ``secret``.

    A permutation never gives two merchants one pseudonym and needs no lookup
    table, so a log is rewritten without a join. Null stays null.
    """
    key = F.col(key) if isinstance(key, str) else key

    def mask(half: Column, step: int) -> Column:
        text = F.concat_ws(":", F.lit(secret), F.lit(str(step)), half.cast("string"))
        return F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("long")

    # The rounds are written out, as Spark compiles plain expressions and
    # computes each half once, while a lambda is interpreted for every row.
    left, right = F.shiftrightunsigned(key, 32), key.bitwiseAND(F.lit(0xFFFFFFFF))
    for step in range(1, ROUNDS + 1):
        left, right = right, left.bitwiseXOR(mask(right, step))
    return F.shiftleft(left, 32).bitwiseOR(right)


def sanitise(tables: BaseTables, secret: str) -> BaseTables:
    """The four tables with pseudonyms for merchants, no metadata and no free-text industries.

    Merchants are sorted by pseudonym, as the order of the original ids would
    tell which is which.
    """

    def renamed(df: DataFrame) -> DataFrame:
        return df.withColumn("merchant_id", pseudonym("merchant_id", secret))

    industry = F.when(F.col("industry").isin(*INDUSTRIES), F.col("industry"))
    return BaseTables(
        merchants=renamed(tables.merchants).withColumn("industry", industry).sort("merchant_id"),
        subscriptions=renamed(tables.subscriptions),
        app_events=renamed(tables.app_events).withColumn("metadata", F.lit(None).cast("string")),
        sales=renamed(tables.sales),
    )


def rows_per_merchant(tables: BaseTables) -> DataFrame:
    """Every merchant row with its numbers of events and sales rows and its summed sales."""
    out = tables.merchants
    amount = F.sum(F.col("recovered_sales_nzd").cast("decimal(18,2)")).alias("recovered_sales")
    for facts, name, more in (
        (tables.subscriptions, "subscription_events", []),
        (tables.app_events, "app_events", []),
        (tables.sales, "sales_rows", [amount]),
    ):
        counts = facts.groupBy("merchant_id").agg(F.count(F.lit(1)).alias(name), *more)
        out = out.join(counts, "merchant_id", "left")
    return out.select(
        *tables.merchants.columns,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("subscription_events", "app_events", "sales_rows")],
        F.coalesce("recovered_sales", F.lit(0)).cast("double").alias("recovered_sales"),
    )
