"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """Place two one-row aggregates side by side (an equi-join on a constant key)."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def count_keys(df: DataFrame, key: str, **conditions: Column) -> DataFrame:
    """One row: ``rows``, ``distinct_keys`` (exact, without NULL) of a long column, and the rows that meet each condition.

    Neighbouring keys share a group, in which each has a bit. Keys that were
    given out in order thus need a small fraction of the groups of a distinct
    count; scattered ones need as many.
    """
    # 64 keys a group, the bits of a long.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(key).bitwiseAND(63).cast("int"))
    blocks = df.groupBy(F.shiftright(key, 6).alias("_block")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bit_or(bit).alias("_seen"),
        *[F.count_if(c).alias(name) for name, c in conditions.items()],
    )
    sums = {"rows": F.sum("rows"), "distinct_keys": F.sum(F.bit_count("_seen"))} | {name: F.sum(name) for name in conditions}
    return blocks.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in sums.items()])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def stack_columns(df: DataFrame, columns: list[str], name_col: str, value_col: str, value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` into (name_col, value_col) rows, keeping other columns."""
    keep = [c for c in df.columns if c not in columns]
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast(value_type).alias(value_col)) for c in columns])
    return df.select(*keep, F.inline(pairs))
