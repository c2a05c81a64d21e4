"""As-of lookups within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_so_far(rows: DataFrame, group: str, time: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` of the row's group at or before its ``time``.

    With the time of certain events as ``value`` this is the last such event
    as of each row. Rows are dealt over tasks by group and time, so one group's
    rows spread over as many tasks as their number asks for; what earlier
    tasks found is carried over in one row per group and task. Rows of the
    same time stay together and see each other. Spark chooses the number of
    ``partitions`` by size unless it is given.
    """
    counts = [partitions] if partitions else []
    dealt = rows.repartitionByRange(*counts, group, time).withColumn("_part", F.spark_partition_id())
    # Stored, since another evaluation may cut the ranges elsewhere.
    dealt = dealt.checkpoint(eager=True)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy(group, "_part").agg(F.max(value).alias("_latest"))
    carried = carried.select(F.col(group).alias("_group"), F.col("_part").alias("_of"), F.max("_latest").over(before).alias("_carried"))
    inside = Window.partitionBy(group, "_part").orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
    found = dealt.withColumn("_inside", F.max(value).over(inside))
    found = found.join(carried, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return found.select(*rows.columns, F.greatest("_inside", "_carried").alias(out))
