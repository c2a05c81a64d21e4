"""Parameters of the point-in-time feature build."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class FeatureConfig:
    """Cut-offs, price and opt-in corrections of the feature table.

    The defaults reproduce the published feature definitions, oddities
    included; each correction is a flag that is off by default.

    prediction_day: features are measured at midnight of install_date + this.
    label_horizon_days: a cancel up to midnight of install_date + this churns.
    window_days: length of the activity and sales windows before prediction.
    pro_price: monthly Pro price that recovered sales are divided by.
    include_prediction_day: the sales window ends on the prediction date
        itself (31 dates); set False to stop the day before (30 dates).
    fail_rate_basis: "sent" divides failures by successes, "attempts" by
        successes plus failures.
    exclude_already_churned: drop merchants with a cancel at or before the
        prediction time.
    observed_until: end of observation (UTC). Merchants whose label time is
        later have a null label, as their outcome is not known yet. None
        labels every merchant.
    """

    prediction_day: int = 45
    label_horizon_days: int = 90
    window_days: int = 30
    pro_price: float = 29.0
    include_prediction_day: bool = True
    fail_rate_basis: str = "sent"
    exclude_already_churned: bool = False
    observed_until: datetime | None = None

    def __post_init__(self) -> None:
        if self.fail_rate_basis not in ("sent", "attempts"):
            raise ValueError("fail_rate_basis must be 'sent' or 'attempts'")
        if self.window_days < 0 or self.prediction_day < 0 or self.label_horizon_days < 0:
            raise ValueError("day counts must not be negative")
        if self.pro_price <= 0:
            raise ValueError("pro_price must be positive")


DEFAULT_CONFIG = FeatureConfig()
CORRECTED_CONFIG = FeatureConfig(
    include_prediction_day=False,
    fail_rate_basis="attempts",
    exclude_already_churned=True,
)

# The model's predictors: eight numeric features and three categorical attributes.
NUMERIC_FEATURES = (
    "dashboard_views_30d",
    "sms_sent_30d",
    "sms_failed_30d",
    "integration_errors_30d",
    "sms_fail_rate_30d",
    "days_since_last_dashboard",
    "recovered_sales_30d",
    "roi_ratio_30d",
)
CATEGORICAL_FEATURES = ("country", "acquisition_channel", "industry")
LABEL = "churn_by_90"
KEY = "merchant_id"
