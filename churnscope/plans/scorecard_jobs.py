"""Jobs that score the Pro cohort with the fixed scorecard and measure it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import ranking, scorecard, usage
from churnscope.operators.diagnostics import pro_cohort
from churnscope.operators.features import build_features, feature_activity
from churnscope.plans.lifecycle_jobs import HORIZON_ROI_CTE, RELIABILITY_CTE
from churnscope.session import use_utc
from churnscope.sources.tables import load_tables

PRECISION_KS = (0.05, 0.10, 0.20)


def scorecard_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed-weight churn risk of each Pro merchant.

    The app log is read once: its daily rollup is stored and serves both the
    cohort's features and the reliability statistics.
    """
    use_utc(spark)
    t = load_tables(spark, base_dir)
    daily = feature_activity(t.app_events).checkpoint(eager=True)
    rel = usage.reliability_stats(t.merchants, daily, 90)
    roi = usage.horizon_roi(t.merchants, t.sales)
    cohort = pro_cohort(build_features(t.merchants, t.subscriptions, t.app_events, t.sales, daily=daily))
    return scorecard.scorecard_risk(cohort, rel, roi)


SCORECARD_RISK_CTES = f"""{RELIABILITY_CTE}, {HORIZON_ROI_CTE},
risk AS (
  SELECT p.merchant_id,
    greatest(0.03, least(0.95, 1.0 / (1.0 + exp(-(0.55 - 1.7 * (o.roi_90d - 1.0) + 3.6 * (r.fail_per_attempt - 0.10)
      + 1.8 * (r.integration_error_rate - 0.06)))))) AS risk,
    p.churn_by_90
  FROM pro_cohort p LEFT JOIN rel90 r ON r.merchant_id = p.merchant_id LEFT JOIN roi90 o ON o.merchant_id = p.merchant_id
)"""

SCORECARD_RISK_SQL = f"WITH {SCORECARD_RISK_CTES} SELECT * FROM risk"


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecard_risk(spark, base_dir)


def scorecard_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the scorecard risk against churn."""
    return ranking.roc_auc(_scored(spark, base_dir), label="churn_by_90", score="risk", key="merchant_id")


SCORECARD_ROC_AUC_SQL = f"""WITH {SCORECARD_RISK_CTES},
c AS (SELECT count(*) FILTER (WHERE churn_by_90 = 1) AS pos, count(*) FILTER (WHERE churn_by_90 = 0) AS neg FROM risk),
w AS (SELECT sum(CASE WHEN p.risk > n.risk THEN 1.0 WHEN p.risk = n.risk THEN 0.5 ELSE 0.0 END) AS wins
  FROM risk p JOIN risk n ON p.churn_by_90 = 1 AND n.churn_by_90 = 0)
SELECT CASE WHEN c.pos > 0 AND c.neg > 0 THEN w.wins / (c.pos * c.neg) END AS auc,
  CAST(c.pos AS BIGINT) AS n_pos, CAST(c.neg AS BIGINT) AS n_neg FROM c, w"""


def scorecard_precision_lift_at_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and lift of the riskiest 5, 10 and 20 percent."""
    return ranking.precision_lift_at_k(_scored(spark, base_dir), PRECISION_KS, label="churn_by_90", score="risk")


SCORECARD_PRECISION_LIFT_AT_K_SQL = f"""WITH {SCORECARD_RISK_CTES},
ranked AS (SELECT *, row_number() OVER (ORDER BY risk DESC, merchant_id) AS r, count(*) OVER () AS n,
  sum(churn_by_90) OVER () AS pos FROM risk),
ks(k) AS (VALUES (0.05), (0.10), (0.20)),
cut AS (SELECT CAST(k AS DOUBLE) AS k, CAST(greatest(1, floor(k * (SELECT count(*) FROM risk))) AS BIGINT) AS k_n FROM ks)
SELECT cut.k, cut.k_n, avg(ranked.churn_by_90) AS precision,
  CASE WHEN max(ranked.pos) > 0 THEN sum(ranked.churn_by_90) / max(ranked.pos) END AS recall,
  max(ranked.pos) / max(ranked.n) AS base_rate,
  CASE WHEN max(ranked.pos) = 0 THEN 'NaN'::DOUBLE ELSE avg(ranked.churn_by_90) / (max(ranked.pos) / max(ranked.n)) END AS lift
FROM cut JOIN ranked ON ranked.r <= cut.k_n GROUP BY cut.k, cut.k_n"""


def scorecard_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of the scorecard at threshold 0.5."""
    return ranking.confusion_matrix(_scored(spark, base_dir), 0.5, label="churn_by_90", score="risk")


SCORECARD_CONFUSION_MATRIX_SQL = f"""WITH {SCORECARD_RISK_CTES}
SELECT count(*) FILTER (WHERE churn_by_90 = 0 AND risk < 0.5) AS tn,
  count(*) FILTER (WHERE churn_by_90 = 0 AND risk >= 0.5) AS fp,
  count(*) FILTER (WHERE churn_by_90 = 1 AND risk < 0.5) AS fn,
  count(*) FILTER (WHERE churn_by_90 = 1 AND risk >= 0.5) AS tp FROM risk"""


def scorecard_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the scorecard at 0.5."""
    return ranking.classification_report(scorecard_confusion_matrix(spark, base_dir))


def scorecard_gains_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decile gains of the scorecard over the Pro cohort."""
    return ranking.gains_table(_scored(spark, base_dir), label="churn_by_90", score="risk")


SCORECARD_GAINS_TABLE_SQL = f"""WITH {SCORECARD_RISK_CTES},
ranked AS (SELECT *, row_number() OVER (ORDER BY risk DESC, merchant_id) AS r, count(*) OVER () AS m,
  sum(churn_by_90) OVER () AS pos FROM risk),
dec AS (SELECT CAST(floor(10 * (r - 1) / m) + 1 AS INTEGER) AS decile, count(*) AS n,
  CAST(sum(churn_by_90) AS BIGINT) AS n_churn, max(pos) AS pos, max(m) AS m FROM ranked GROUP BY 1)
SELECT decile, n, n_churn, n_churn / n AS churn_rate,
  CASE WHEN pos > 0 THEN sum(n_churn) OVER (ORDER BY decile) / pos END AS cumulative_recall,
  CASE WHEN pos > 0 THEN (n_churn / n) / (pos / m) END AS lift
FROM dec"""
