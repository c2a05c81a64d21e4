"""Small numeric column helpers shared by features, metrics and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(num: Column, den: Column, otherwise: Column | float | None = None) -> Column:
    """``num / den`` as double when ``den`` is positive, else ``otherwise``."""
    out = F.when(den > 0, num.cast("double") / den.cast("double"))
    if otherwise is not None:
        out = out.otherwise(otherwise if isinstance(otherwise, Column) else F.lit(float(otherwise)))
    return out


def sms_fail_rate(failed: Column, sent: Column, basis: str = "sent") -> Column:
    """Failed SMS over sent SMS (or over attempts), 0.0 when the divisor is 0."""
    den = sent if basis == "sent" else sent + failed
    return safe_divide(failed, den, 0.0)


def days_since(last_ts: Column, at_ts: Column) -> Column:
    """Whole elapsed days from ``last_ts`` to ``at_ts``, truncated; NULL if none."""
    return F.timestamp_diff("DAY", last_ts, at_ts).cast("long")


def roi_ratio(sales: Column, is_pro: Column, price: float) -> Column:
    """Recovered sales over the monthly price for Pro merchants, else NULL."""
    return F.when(is_pro == 1, sales / F.lit(float(price)))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def clamp(x: Column, lo: float, hi: float) -> Column:
    return F.greatest(F.lit(float(lo)), F.least(F.lit(float(hi)), x))
