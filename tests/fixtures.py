"""Small hand-built input tables with known answers."""

from __future__ import annotations

import datetime as dt

from churnscope.sources.schemas import APP_EVENTS, DIM_MERCHANTS, RECOVERED_SALES, SCHEMAS, SUBSCRIPTION_EVENTS
from churnscope.sources.tables import BaseTables


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


MERCHANTS = [
    (1, d("2025-03-01"), "NZ", "organic", "Apparel", 1),
    (2, d("2025-03-01"), "AU", "twitter", None, 1),
    (3, d("2025-03-01"), "US", "discord", "Tech", 1),
    (4, d("2025-03-01"), "GB", "referral", "Beauty", 1),
    (5, d("2025-03-01"), "CA", "unknown", "Sports", 1),
]

# (row, expected event_type, expected plan_tier)
SUBSCRIPTIONS = [
    ((1, 1, "2025-03-01 09:00:00", "trial_start", 0.0, "free"), "trial_start", "free"),
    ((2, 1, "2025-03-10 10:00:00", "Subscription-Start", 29.0, "Pro Tier"), "upgrade_pro", "pro"),
    ((3, 2, "2025-03-09 10:00:00", "upgrade_pro", 29.0, "PRO_TIER"), "upgrade_pro", "pro"),
    ((4, 2, "2025-03-21 12:00:00", "Trial_Cancelled", 29.0, "free_promo"), "cancel", "pro"),
    ((5, 4, "2025-03-05 10:00:00", "trial_upgrade", 0.0, "FREE"), "trial_start", "free"),
    ((6, 4, "2025-04-15 00:00:01", "upgrade_pro", 29.0, "pro"), "upgrade_pro", "pro"),
    ((7, 4, "2025-05-30 12:00:00", "cancel", 29.0, None), "cancel", None),
    ((8, 5, "2025-04-15 00:00:00", "UPGRADE", 29.0, "pro_plan_v2"), "upgrade_pro", "pro"),
    ((9, 5, "2025-05-30 00:00:00", "cancel", 29.0, "basic"), "cancel", None),
    ((10, 1, "2025-04-20 08:00:00", "Paused", 29.0, "Pro"), "paused", "pro"),
]

# Event 4 repeats event 3 within the same second; event 11 has an unreadable time.
APP = [
    ((1, 1, "2025-03-15 23:59:59", "dashboard_view", None), "dashboard_view"),
    ((2, 1, "2025-03-16 00:00:00", "Dashboard_View", None), "dashboard_view"),
    ((3, 1, "2025-04-14 22:00:00", "DASHBOARD_VIEW", '{"page":"first"}'), "dashboard_view"),
    ((4, 1, "2025-04-14T22:00:00.400", "dashboard_view", '{"page":"second"}'), "dashboard_view"),
    ((5, 1, "2025-04-15 00:00:01", "dashboard_view", None), "dashboard_view"),
    ((6, 1, "2025-04-15 00:00:00", "smsSent", None), "sms_sent"),
    ((7, 1, "2025-04-01 08:00:00", "smsFail", None), "sms_failed"),
    ((8, 1, "2025-04-02 08:00:00", "sms-failed", None), "sms_failed"),
    ((9, 1, "2025-04-03 08:00:00", "sms_fail", None), "sms_fail"),
    ((10, 1, "2025-04-15 01:00:00+02:00", "integrationError", None), "integration_error"),
    ((11, 1, "junk", "sms_sent", None), "sms_sent"),
    ((12, 2, "2025-03-05 07:30:00", "dashboard_view", None), "dashboard_view"),
    ((13, 2, "2025-03-18 09:00:00", "SMS_FAILED", None), "sms_failed"),
    ((14, 4, "2025-04-01 08:00:00", "SMS_SENT", None), "sms_sent"),
]

SALES = [
    (1, 1, d("2025-03-15"), 100.0),
    (2, 1, d("2025-03-16"), 10.0),
    (3, 1, d("2025-04-15"), 48.0),
    (4, 1, d("2025-04-16"), 100.0),
    (5, 4, d("2025-04-01"), 14.5),
]

# merchant_id -> (is_pro, dash, sent, failed, errors, fail_rate, days_since, sales, roi, churn)
EXPECTED_FEATURES = {
    1: (1, 2, 1, 2, 1, 2.0, 0, 58.0, 2.0, 0),
    2: (1, 0, 0, 1, 0, 0.0, 40, 0.0, 0.0, 1),
    3: (0, 0, 0, 0, 0, 0.0, None, 0.0, None, 0),
    4: (0, 0, 1, 0, 0, 0.0, None, 14.5, None, 0),
    5: (1, 0, 0, 0, 0, 0.0, None, 0.0, 0.0, 1),
}

# Ranking-metric fixture: (merchant_id, label, score); ties go to the lower id.
SCORED = [
    (1, 1, 0.9), (2, 0, 0.8), (3, 1, 0.8), (4, 1, 0.5), (5, 0, 0.5),
    (6, 0, 0.4), (7, 0, 0.3), (8, 1, 0.2), (9, 0, 0.1), (10, 0, 0.1),
]


def edge_tables(spark) -> BaseTables:
    return BaseTables(
        merchants=spark.createDataFrame(MERCHANTS, SCHEMAS[DIM_MERCHANTS]),
        subscriptions=spark.createDataFrame([r for r, _, _ in SUBSCRIPTIONS], SCHEMAS[SUBSCRIPTION_EVENTS]),
        app_events=spark.createDataFrame([r for r, _ in APP], SCHEMAS[APP_EVENTS]),
        sales=spark.createDataFrame(SALES, SCHEMAS[RECOVERED_SALES]),
    )


def scored_frame(spark):
    return spark.createDataFrame(SCORED, "merchant_id long, label int, score double")
