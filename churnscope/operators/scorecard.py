"""Fixed-weight churn scorecard from horizon ROI and reliability rates.

risk = clamp(sigmoid(intercept + sum(weight * (x - centre))), lo, hi)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions import clamp, sigmoid

# Published scorecard settings: intercept, clamp bounds and (column, weight, centre).
INTERCEPT = 0.55
BOUNDS = (0.03, 0.95)
TERMS: tuple[tuple[str, float, float], ...] = (
    ("roi_90d", -1.7, 1.0),
    ("fail_per_attempt", 3.6, 0.10),
    ("integration_error_rate", 1.8, 0.06),
)


def scorecard(
    df: DataFrame,
    intercept: float = INTERCEPT,
    terms: Sequence[tuple[str, float, float]] = TERMS,
    bounds: tuple[float, float] = BOUNDS,
    out_col: str = "risk",
) -> DataFrame:
    """Add the clamped logistic risk as one column expression."""
    logit = F.lit(float(intercept))
    for col, weight, centre in terms:
        logit = logit + F.lit(float(weight)) * (F.col(col) - F.lit(float(centre)))
    return df.withColumn(out_col, clamp(sigmoid(logit), bounds[0], bounds[1]))


def scorecard_risk(cohort: DataFrame, reliability: DataFrame, roi: DataFrame) -> DataFrame:
    """Risk of every cohort merchant with its label."""
    joined = (
        cohort.select("merchant_id", "churn_by_90")
        .join(reliability.select("merchant_id", "fail_per_attempt", "integration_error_rate"), "merchant_id", "left")
        .join(roi.select("merchant_id", "roi_90d"), "merchant_id", "left")
    )
    return scorecard(joined).select("merchant_id", "risk", "churn_by_90")
