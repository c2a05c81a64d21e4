"""Canonical event types and plan tiers from dirty spellings.

Each mapping is an ordered list of (LIKE patterns, canonical value) rules over
the lower-cased text; the first matching rule wins. In LIKE patterns ``_``
matches any single character, so ``sms-failed`` is a failure while ``sms_fail``
matches no rule.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Sequence[str], str]

# Billing event types, in priority order.
SUBSCRIPTION_TYPE_RULES: tuple[Rule, ...] = (
    (("%cancel%",), "cancel"),
    (("%trial%",), "trial_start"),
    (("%upgrade%", "%subscription_start%"), "upgrade_pro"),
)

# Plan tiers, in priority order; the plan code is read with NULL as ''.
PLAN_TIER_RULES: tuple[Rule, ...] = (
    (("%pro%",), "pro"),
    (("%free%",), "free"),
)

# Product-usage event types, in priority order.
APP_TYPE_RULES: tuple[Rule, ...] = (
    (("%dashboard%",), "dashboard_view"),
    (("%sms_failed%", "%smsfail%"), "sms_failed"),
    (("%sms_sent%", "%smssent%"), "sms_sent"),
    (("%integration%",), "integration_error"),
)


def _pattern_test(text: Column, pattern: str) -> Column:
    """``text LIKE pattern``, guarded by a cheap substring test.

    Patterns with a ``_`` wildcard run as regular expressions; testing first
    for their longest literal piece (a necessary condition) skips the regex on
    almost every row without changing the result.
    """
    inner = pattern[1:-1] if len(pattern) >= 2 and pattern[0] == pattern[-1] == "%" else None
    if inner and "_" not in inner and "%" not in inner:
        return text.contains(inner)
    pieces = [p for p in re.split(r"[%_]", pattern) if p]
    like = text.like(pattern)
    if not pieces:
        return like
    return text.contains(max(pieces, key=len)) & like


def first_match(text: Column, rules: Sequence[Rule], default: Column | None = None) -> Column:
    """Value of the first rule with a LIKE pattern matching ``text``."""
    expr = None
    for patterns, value in rules:
        cond = None
        for pattern in patterns:
            hit = _pattern_test(text, pattern)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if default is not None:
        expr = expr.otherwise(default)
    return expr


def _lower(c: Column | str) -> Column:
    return F.lower(F.col(c) if isinstance(c, str) else c)


def subscription_event_type(raw: Column | str) -> Column:
    """cancel, trial_start or upgrade_pro; other types lower-cased as they are."""
    low = _lower(raw)
    return first_match(low, SUBSCRIPTION_TYPE_RULES, low)


def plan_tier(raw: Column | str) -> Column:
    """pro or free; NULL for anything else, including a NULL code."""
    low = F.coalesce(_lower(raw), F.lit(""))
    return first_match(low, PLAN_TIER_RULES)


def app_event_type(raw: Column | str) -> Column:
    """dashboard_view, sms_failed, sms_sent or integration_error; others lower-cased."""
    low = _lower(raw)
    return first_match(low, APP_TYPE_RULES, low)
