"""Jobs that split the Pro cohort, fit the churn model and report on it."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import CORRECTED_CONFIG, LABEL
from churnscope.operators import ranking
from churnscope.operators import model as model_ops
from churnscope.operators.cleaning import clean_subscription_events
from churnscope.operators.lifecycle import first_cancels
from churnscope.operators.model import (
    ChurnModel,
    class_counts,
    fit_churn_model,
    load_model,
    save_model,
    stratified_split,
    top_drivers,
)
from churnscope.plans.feature_jobs import cohort_from, features_from
from churnscope.session import result_path
from churnscope.sources.tables import export_csv, load_tables, materialize

EARLY_WARNING_TABLE = "early_warning"
EARLY_WARNING_TIME = datetime(2026, 1, 1)
BACKTEST_CUTOFFS = tuple(datetime(2025 + m // 12, m % 12 + 1, 1) for m in range(9, 15))
TEST_SIZE = 0.25
SEED = 42
THRESHOLD = 0.5
TOP_K = 0.10
REPORT_TABLE = "churn_baseline_report"


def _cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Pro cohort, checkpointed so fitting reuses it without recomputation."""
    return cohort_from(spark, base_dir).checkpoint(eager=True)


def _split(spark: SparkSession, base_dir: str) -> DataFrame:
    return stratified_split(_cohort(spark, base_dir), LABEL, TEST_SIZE, SEED).checkpoint(eager=True)


def _trained(spark: SparkSession, base_dir: str) -> tuple[DataFrame, ChurnModel]:
    split = _split(spark, base_dir)
    model = fit_churn_model(split.where(~F.col("is_test")).drop("is_test"))
    return split, model


def stratified_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each Pro merchant's label and whether it belongs to the 25% test holdout."""
    return _split(spark, base_dir).select("merchant_id", LABEL, "is_test")


STRATIFIED_HOLDOUT_SPLIT_SQL = """WITH counts AS (SELECT churn_by_90 AS c, count(*) AS k FROM pro_cohort GROUP BY 1),
tot AS (SELECT sum(k) AS n, CAST(ceil(0.25 * sum(k)) AS BIGINT) AS n_test FROM counts),
base AS (SELECT c, k, (k * n_test) // n AS q, (k * n_test) % n AS rem, n_test FROM counts, tot),
ordered AS (SELECT *, row_number() OVER (ORDER BY rem DESC, c) AS pos,
  n_test - (SELECT sum(q) FROM base) AS left_over FROM base),
quota AS (SELECT c, q + CASE WHEN pos <= left_over THEN 1 ELSE 0 END AS quota FROM ordered),
ranked AS (SELECT merchant_id, churn_by_90,
  row_number() OVER (PARTITION BY churn_by_90 ORDER BY md5('42:' || CAST(merchant_id AS VARCHAR)), merchant_id) AS r
  FROM pro_cohort)
SELECT r.merchant_id, r.churn_by_90, r.r <= q.quota AS is_test FROM ranked r JOIN quota q ON q.c = r.churn_by_90"""


def _fit_rows(spark: SparkSession, base_dir: str, strategy: str) -> DataFrame:
    cohort = _cohort(spark, base_dir)
    try:
        model = fit_churn_model(cohort, category_strategy=strategy)
    except ValueError:
        return spark.createDataFrame([], "feature string, coef double")
    coefs = model.coefficient_rows(spark).select("feature", "coef")
    icpt = spark.createDataFrame([("intercept", model.intercept)], "feature string, coef double")
    return coefs.unionByName(icpt)


def fit_churn_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named weights of the balanced L2 logistic model fitted on the whole Pro cohort."""
    return _fit_rows(spark, base_dir, "own")


def logistic_mode_imputed_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """As fit_churn_logistic, with missing categories filled by the most frequent value."""
    return _fit_rows(spark, base_dir, "mode")


def score_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn probability of each holdout merchant under the model fitted on training rows."""
    split, model = _trained(spark, base_dir)
    test = split.where(F.col("is_test")).drop("is_test")
    return model.score(test).select("merchant_id", LABEL, "score")


def _metric_rows(spark: SparkSession, scored: DataFrame, n_train: int) -> DataFrame:
    auc = ranking.roc_auc(scored, label=LABEL, score="score", key="merchant_id").select("auc")
    pk = ranking.precision_lift_at_k(scored, [TOP_K], label=LABEL, score="score").select("precision", "lift")
    cm = ranking.confusion_matrix(scored, THRESHOLD, label=LABEL, score="score")
    values = {"roc_auc": auc.first()["auc"]}
    first = pk.first()
    values["precision_at_10pct"] = first["precision"] if first else None
    values["lift_at_10pct"] = first["lift"] if first else None
    c = cm.first()
    for k in ("tn", "fp", "fn", "tp"):
        values[k] = float(c[k])
    values["n_train"] = float(n_train)
    values["n_test"] = float(sum(c[k] for k in ("tn", "fp", "fn", "tp")))
    rows = [(k, None if v is None else float(v)) for k, v in values.items()]
    return spark.createDataFrame(rows, "metric string, value double")


def _fmt(v, digits: int) -> str:
    return "nan" if v is None else f"{v:.{digits}f}"


def write_reports(spark: SparkSession, metrics: DataFrame, coefs: DataFrame, out_dir: str) -> None:
    """Save the metrics text and the coefficient CSV (largest magnitude first)."""
    m = {r["metric"]: r["value"] for r in metrics.collect()}
    lines = [
        "Churn baseline: balanced L2 logistic regression on the Pro cohort",
        f"Split: test_size={TEST_SIZE}, stratified by {LABEL}, seed={SEED}",
        f"Threshold: {THRESHOLD:.2f}",
        f"ROC-AUC: {_fmt(m.get('roc_auc'), 3)}",
        f"Precision@10%: {_fmt(m.get('precision_at_10pct'), 3)}",
        f"Lift@10%: {_fmt(m.get('lift_at_10pct'), 2)}x",
        "Confusion Matrix:",
        f"TN={int(m['tn'])} FP={int(m['fp'])}",
        f"FN={int(m['fn'])} TP={int(m['tp'])}",
    ]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("overwrite").text(
        posixpath.join(out_dir, "baseline_metrics")
    )
    # Model-sized: one row per weight, so a single ordered file is cheap.
    ordered = coefs.coalesce(1).sortWithinPartitions(F.desc("abs_coef"), F.asc("feature"))
    export_csv(ordered, posixpath.join(out_dir, "top_coefficients"))


def train_churn_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the training split, evaluate on the holdout and save the reports."""
    split, model = _trained(spark, base_dir)
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test")).drop("is_test")
    scored = model.score(test).checkpoint(eager=True)
    metrics = _metric_rows(spark, scored, train.count())
    write_reports(spark, metrics, model.coefficient_rows(spark), result_path(spark, base_dir, REPORT_TABLE))
    return metrics


def top_churn_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen largest weights of the trained model by magnitude."""
    _, model = _trained(spark, base_dir)
    return top_drivers(model.coefficient_rows(spark), 15)


def at_risk_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The riskiest tenth of all Pro merchants under the trained model."""
    split, model = _trained(spark, base_dir)
    scored = model.score(split.drop("is_test"))
    top = ranking.top_fraction(scored, TOP_K, score="score", key="merchant_id")
    return top.select(F.col("rank").alias("risk_rank"), "merchant_id", "score", LABEL)


def risk_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The driver group adding most to each Pro merchant's churn logit."""
    split, model = _trained(spark, base_dir)
    return model_ops.risk_reasons(model, split.drop("is_test"))


def holdout_gains_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decile gains of the trained model on its holdout."""
    return ranking.gains_table(score_holdout(spark, base_dir).checkpoint(eager=True), label=LABEL, score="score")


def holdout_precision_recall_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of the trained model at every distinct holdout score.

    Each row is one candidate outreach threshold: contacting every merchant
    scored at or above it reaches ``n_predicted`` merchants, ``tp`` of whom
    churn.
    """
    scored = score_holdout(spark, base_dir).checkpoint(eager=True)
    return ranking.precision_recall_curve(scored, label=LABEL, score="score")


def holdout_calibration_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted churn probability against observed churn per holdout score decile.

    The scores drive outreach budgets, so they should mean what they say: a
    decile scored at 0.4 on average should churn at about 40%.
    """
    scored = score_holdout(spark, base_dir).checkpoint(eager=True)
    return ranking.calibration_by_decile(scored, label=LABEL, score="score")


def holdout_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the holdout at threshold 0.5."""
    scored = score_holdout(spark, base_dir)
    return ranking.classification_report(ranking.confusion_matrix(scored, THRESHOLD, label=LABEL, score="score"))


def _corrected_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pro merchants' corrected features with their first cancel, stored as every cutoff reads them."""
    pro = features_from(spark, base_dir, CORRECTED_CONFIG).where("is_pro_by_pred = 1")
    cancels = first_cancels(clean_subscription_events(load_tables(spark, base_dir).subscriptions))
    return pro.join(cancels.drop("n_cancels"), "merchant_id", "left").checkpoint(eager=True)


def _known_and_current(cohort: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    """Merchants whose outcome is known at ``now``, and those still before it who have not cancelled."""
    at = F.lit(f"{now:%Y-%m-%d %H:%M:%S}").cast("timestamp")
    stays = F.col("first_cancel_ts").isNull() | (F.col("first_cancel_ts") > at)
    current = cohort.where((F.col("prediction_ts") <= at) & (F.col("label_ts") > at) & stays)
    return cohort.where(F.col("label_ts") <= at), current


def early_warning_scores(spark: SparkSession, base_dir: str, now: datetime = EARLY_WARNING_TIME) -> DataFrame:
    """Score Pro merchants between prediction and day 90 with a model of those whose outcome is known.

    The model and the scores are stored under ``now`` and replaced by a rerun
    for the same time. Scores come from the stored model. There are none if
    the known outcomes are all alike.
    """
    root = result_path(spark, base_dir, posixpath.join(EARLY_WARNING_TABLE, f"{now:%Y-%m-%dT%H%M%S}"))
    known, current = _known_and_current(_corrected_cohort(spark, base_dir), now)
    if len([n for n in class_counts(known, LABEL).values() if n]) < 2:
        scored = current.limit(0).withColumn("score", F.lit(0.0))
    else:
        model = replace(fit_churn_model(known), trained_until=now.isoformat())
        save_model(spark, model, posixpath.join(root, "model"))
        scored = load_model(spark, posixpath.join(root, "model")).score(current)
    ranked = ranking.rank_by_score(scored.select("merchant_id", "score"), rank_col="risk_rank")
    chosen = F.col("risk_rank") <= ranking.top_k_size(TOP_K)
    out = ranked.select("merchant_id", "score", "risk_rank", chosen.alias("outreach"))
    return materialize(out, posixpath.join(root, "scores"))


def early_warning_backtest(
    spark: SparkSession, base_dir: str, cutoffs: Sequence[datetime] = BACKTEST_CUTOFFS
) -> DataFrame:
    """How well early warning scores of past month starts tell who cancelled later.

    Each cutoff trains on the outcomes known then. The scored merchants of
    all cutoffs are ranked together, one group per cutoff.
    """
    cohort = _corrected_cohort(spark, base_dir)
    trained, scored = [], None
    for cutoff in cutoffs:
        known, current = _known_and_current(cohort, cutoff)
        counts = class_counts(known, LABEL)
        trained.append((cutoff.date(), sum(counts.values())))
        both = len([n for n in counts.values() if n]) == 2
        rows = fit_churn_model(known).score(current) if both else current.withColumn("score", F.lit(None).cast("double"))
        rows = rows.select(F.lit(cutoff.date()).alias("cutoff"), "merchant_id", "score", LABEL)
        scored = rows if scored is None else scored.unionByName(rows)
    scored = scored.checkpoint(eager=True)

    auc = ranking.roc_auc(scored, LABEL, "score", "merchant_id", ["cutoff"]).select("cutoff", "auc")
    order = [F.col("score").desc(), F.col("merchant_id").asc()]
    ranked = ranking.global_rank(scored, order, ["cutoff"], total_col="_n")
    top = F.when((F.col("rank") <= ranking.top_k_size(TOP_K)) & F.col("score").isNotNull(), F.col(LABEL))
    caught = ranked.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("n_scored"), F.sum(LABEL).alias("n_churn"), F.avg(top).alias("precision_at_10pct")
    )
    churn_share = F.col("n_churn") / F.col("n_scored")
    rows = spark.createDataFrame(trained, "cutoff date, n_train long").join(caught, "cutoff", "left").join(auc, "cutoff", "left")
    return rows.select(
        "cutoff",
        "n_train",
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
        F.coalesce("n_churn", F.lit(0)).alias("n_churn"),
        "auc",
        "precision_at_10pct",
        F.when(F.col("n_churn") > 0, F.col("precision_at_10pct") / churn_share).alias("lift_at_10pct"),
    )
