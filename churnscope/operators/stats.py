"""Exact and approximate order statistics over long (feature, value) tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.ranking import global_rank


def exact_quantiles(
    values: DataFrame,
    probs: Sequence[float],
    group_col: str = "feature",
    value_col: str = "value",
    key: str = "merchant_id",
) -> DataFrame:
    """Linearly interpolated quantiles per group: (group, quantile, value, n_used).

    For m non-null values v[0..m-1] ascending and h = p (m - 1), the result is
    v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h]). Values are
    ranked with ``global_rank`` (no value map held in one task); only the
    two neighbours of each quantile survive the filter. Groups with no
    non-null value are absent.
    """
    rows = values.where(F.col(value_col).isNotNull())
    ranked = global_rank(
        rows, [F.col(value_col).asc(), F.col(key).asc()], group_by=[group_col], rank_col="_r", total_col="_m"
    )
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    # Few ranks are needed, so rows are filtered before they are repeated per quantile.
    near = F.exists(probs_arr, lambda p: (F.col("_r") - F.floor(p * (F.col("_m") - 1))).isin(1, 2))
    with_p = ranked.where(near).withColumn("_p", F.explode(probs_arr))
    h = F.col("_p") * (F.col("_m") - 1)
    lo = F.floor(h) + 1
    needed = with_p.withColumn("_lo", lo).where((F.col("_r") == F.col("_lo")) | (F.col("_r") == F.col("_lo") + 1))
    agg = needed.groupBy(group_col, "_p").agg(
        F.max(F.when(F.col("_r") == F.col("_lo"), F.col(value_col))).alias("_vlo"),
        F.max(F.when(F.col("_r") == F.col("_lo") + 1, F.col(value_col))).alias("_vhi"),
        F.max("_m").alias("n_used"),
    )
    frac = F.col("_p") * (F.col("n_used") - 1) - F.floor(F.col("_p") * (F.col("n_used") - 1))
    value = F.when(F.col("_vhi").isNull() | (frac == 0), F.col("_vlo")).otherwise(
        F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))
    )
    return agg.select(
        group_col, F.col("_p").alias("quantile"), value.cast("double").alias("value"), F.col("n_used").cast("long")
    )


def exact_medians(values: DataFrame, group_col: str = "feature", value_col: str = "value", key: str = "merchant_id") -> DataFrame:
    """Median per group: the middle value, or the mean of the two middle values."""
    rows = values.where(F.col(value_col).isNotNull())
    ranked = global_rank(
        rows, [F.col(value_col).asc(), F.col(key).asc()], group_by=[group_col], rank_col="_r", total_col="_m"
    )
    lo = F.floor((F.col("_m") + 1) / 2)
    hi = F.floor(F.col("_m") / 2) + 1
    mid = ranked.where((F.col("_r") == lo) | (F.col("_r") == hi))
    return mid.groupBy(group_col).agg(F.avg(F.col(value_col).cast("double")).alias("median"))


def approx_quantiles(
    values: DataFrame, probs: Sequence[float], group_col: str = "feature", value_col: str = "value", accuracy: int = 10000
) -> DataFrame:
    """Greenwald-Khanna quantiles per group (rank error <= m / accuracy).

    percentile_approx merges fixed-size summaries from each partition, so
    memory stays bounded however large the cohort grows. Values are actual
    data points, not interpolated.
    """
    rows = values.where(F.col(value_col).isNotNull())
    agg = rows.groupBy(group_col).agg(
        F.percentile_approx(value_col, [float(p) for p in probs], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n_used"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("quantile"), F.col("_q").alias("value"))
    return agg.select(group_col, F.inline(pairs), F.col("n_used").cast("long")).select(
        group_col, F.col("quantile").cast("double"), F.col("value").cast("double"), "n_used"
    )
