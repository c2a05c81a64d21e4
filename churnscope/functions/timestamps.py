"""Parsing of raw event-time text into UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, a space or 'T', time, an optional fraction and an
# optional 'Z' or +HH:MM / -HH:MM offset. Anything else is unreadable.
TIMESTAMP_SHAPE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_timestamp(raw: Column | str) -> Column:
    """UTC instant of raw event-time text, truncated to whole seconds.

    Offsets are subtracted and text without a zone is UTC. Text of any other
    shape, or with out-of-range fields (month 13, 30 February, hour 24, an
    offset beyond 18 hours), gives NULL rather than an error. One regular
    expression checks the shape; Spark's built-in string-to-timestamp cast
    then reads the fields and rejects invalid values, which keeps the whole
    expression inside generated code.
    """
    c = _as_column(raw)
    return F.when(c.rlike(TIMESTAMP_SHAPE), F.date_trunc("second", c.try_cast("timestamp")))


def is_readable_timestamp(raw: Column | str) -> Column:
    """True when ``normalize_timestamp`` yields a value; NULL text is False."""
    return F.coalesce(normalize_timestamp(raw).isNotNull(), F.lit(False))
