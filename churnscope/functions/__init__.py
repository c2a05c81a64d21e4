"""Column expressions used by the operators; all are JVM-side built-ins."""

from churnscope.functions.expressions import (
    clamp,
    days_since,
    roi_ratio,
    safe_divide,
    sigmoid,
    sms_fail_rate,
)
from churnscope.functions.rules import app_event_type, first_match, plan_tier, subscription_event_type
from churnscope.functions.timestamps import is_readable_timestamp, normalize_timestamp

__all__ = [
    "app_event_type",
    "clamp",
    "days_since",
    "first_match",
    "is_readable_timestamp",
    "normalize_timestamp",
    "plan_tier",
    "roi_ratio",
    "safe_divide",
    "sigmoid",
    "sms_fail_rate",
    "subscription_event_type",
]
