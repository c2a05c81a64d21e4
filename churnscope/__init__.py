"""churnscope: subscription churn analytics on Spark.

The package turns raw billing events, product-usage events and daily recovered
sales of a subscription app into a point-in-time feature table with one row per
merchant, profiles it, trains an interpretable logistic churn model and reports
ranking metrics, churn drivers and at-risk merchants. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a large cluster.
"""

from churnscope.config import FeatureConfig

__all__ = ["FeatureConfig"]
