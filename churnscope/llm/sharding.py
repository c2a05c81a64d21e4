"""Reproducible shuffle of documents into shards.

Rows get consecutive global numbers from 0. A Feistel network permutes the
numbers, walking along its cycle where a value falls outside the range, so
every row's shard and slot follow from its number alone: position ``p`` of
the shuffle is slot ``p div shards`` of shard ``p mod shards``, and shard
sizes differ by at most one row.

The numbering depends on the rows alone and not on files or partitions:
rows are dealt by a hash into ``BUCKETS`` buckets, ordered inside each, and
shifted by the sizes of the buckets before. One small row per bucket is all
that a single task ever sorts.

Defined results: null texts and ids are ordinary values. Rows that agree in
all ``order_by`` columns may swap places between runs. An empty table gives
an empty result. Result columns replace columns of the same names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 16
ROUNDS = 6


def _by_place(docs: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``docs`` with columns named c0, c1 and so on, which clash with no helper column, and the new names of ``order_by``."""
    places = {c.lower(): f"c{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*places.values()), [places[c.lower()] for c in order_by]


def number_rows(docs: DataFrame, order_by: Sequence[str], column: str = "row_number", total: str = "rows") -> DataFrame:
    """Add a gapless global row number from 0 and the number of all rows."""
    rows, order = _by_place(docs, order_by)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)))
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    # At most BUCKETS rows, whatever the input.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"), F.sum("size").over(whole).alias("total")
    )
    inside = Window.partitionBy("bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    placed = rows.withColumn("place", F.row_number().over(inside).cast("long") - 1).join(F.broadcast(offsets), "bucket")
    kept = docs.drop(column, total).columns
    return placed.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns) if c in kept],
        (F.col("place") + F.col("offset")).alias(column),
        F.col("total").alias(total),
    )


def permute(value: Column, size: Column, seed: int = 0) -> Column:
    """Place of ``value`` in a pseudo-random permutation of 0 to ``size - 1``.

    The network works on the smallest rectangle that covers the range. Fewer
    than sqrt(size) + 1 of its cells lie outside, which bounds the walk back
    into the range; only the few rows that land there walk at all.
    """
    width = F.ceil(F.sqrt(size)).cast("long")
    height = F.ceil(size / width).cast("long")

    def mixed(half: Column, turn: Column, modulus: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), turn, half), modulus)

    def turn_over(halves: Column, turn: Column) -> Column:
        left, right = halves["left"], halves["right"]
        even = turn % 2 == 0
        return F.struct(
            F.when(even, (left + mixed(right, turn, width)) % width).otherwise(left).alias("left"),
            F.when(even, right).otherwise((right + mixed(left, turn, height)) % height).alias("right"),
        )

    def network(place: Column) -> Column:
        halves = F.struct((place % width).alias("left"), F.floor(place / width).cast("long").alias("right"))
        turns = F.array(*[F.lit(i) for i in range(ROUNDS)])
        return F.aggregate(turns, halves, turn_over, lambda h: h["left"] + h["right"] * width)

    once = network(value)
    outside = F.sequence(F.lit(1).cast("long"), width * height - size)
    walk = F.aggregate(outside, once, lambda place, _: F.when(place < size, place).otherwise(network(place)))
    return F.when(once < size, once).otherwise(walk)


def shard_documents(docs: DataFrame, shards: int, order_by: Sequence[str] = ("doc_id", "text"), seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard)."""
    rows, order = _by_place(docs, order_by)
    numbered = number_rows(rows, order, "number", "total")
    placed = numbered.withColumn("place", permute(F.col("number"), F.col("total"), seed))
    kept = docs.drop("shard", "slot").columns
    return placed.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns) if c in kept],
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )
