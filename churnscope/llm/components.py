"""Connected components of a distributed graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))


def _star_round(edges: DataFrame) -> DataFrame:
    """Hang every node's larger, then its smaller neighbours on the smallest of them."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = both.where("v > u").join(_least_neighbour(both), "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    large = large.where("u > v").distinct()
    small = large.join(_least_neighbour(large), "u")
    hung = small.select(F.explode(F.array(F.struct("u", "least"), F.struct(F.col("v").alias("u"), "least"))).alias("e"))
    return hung.select("e.u", F.col("e.least").alias("v")).where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``u`` and its component's smallest node ``v`` for every node that is not itself the smallest.

    ``edges`` has long columns ``u`` and ``v``. Each round is one table in the
    shared folder; rounds end when the edges no longer change, after about
    the logarithm of the longest path.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges
        edges, before = stored(_star_round(edges), "edges"), now
