"""Interpretable churn model: exact stratified split, median filling, one-hot
encoding and a class-balanced L2 logistic regression fitted by distributed
Newton steps.

Only model-sized values reach the driver: class counts, eight fill values,
the category vocabularies and the weights. The rows stay distributed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.config import CATEGORICAL_FEATURES, KEY, LABEL, NUMERIC_FEATURES
from churnscope.functions.expressions import sigmoid
from churnscope.operators.diagnostics import numeric_long
from churnscope.operators.logistic import fit_weighted_logistic, linear_predictor
from churnscope.operators.ranking import global_rank
from churnscope.operators.stats import exact_medians

MISSING_CATEGORY = "None"

# Driver groups for explaining a merchant's churn logit.
DRIVER_GROUPS = (
    ("technical", ("sms_failed_30d", "integration_errors_30d", "sms_fail_rate_30d")),
    ("engagement", ("dashboard_views_30d", "sms_sent_30d", "days_since_last_dashboard")),
    ("value", ("recovered_sales_30d", "roi_ratio_30d")),
)


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per label value; a handful of rows at most, so collected."""
    return {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def split_quotas(counts: dict[int, int], test_size: float = 0.25) -> dict[int, int]:
    """Test rows per class: ceil(test_size * n) in total, shares kept.

    Each class gets floor(n_c * n_test / n); the rows still missing go one
    each to the classes with the largest remainders, lower label first.
    """
    n = sum(counts.values())
    if n == 0:
        return {}
    n_test = math.ceil(test_size * n)
    base = {c: (k * n_test) // n for c, k in counts.items()}
    rema = {c: (k * n_test) % n for c, k in counts.items()}
    left = n_test - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rema[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(
    cohort: DataFrame, label: str = LABEL, test_size: float = 0.25, seed: int = 42, key: str = KEY
) -> DataFrame:
    """Add ``is_test``: an exact-size, class-preserving, seeded holdout.

    Rows are ordered within their class by md5('<seed>:<key>') and the first
    quota rows of each class are test. The order depends only on the seed
    and key, so the split is independent of partitioning, and the ranking
    is distributed rather than a window over one class per task.
    """
    quotas = split_quotas(class_counts(cohort, label), test_size)
    order = [F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))).asc(), F.col(key).asc()]
    ranked = global_rank(cohort, order, group_by=[label], rank_col="_split_rank")
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == c, F.lit(q)).otherwise(quota)
    return ranked.withColumn("is_test", F.col("_split_rank") <= quota).drop("_split_rank")


def medians(df: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for even counts)."""
    rows = exact_medians(numeric_long(df.select(KEY, LABEL, *cols), cols)).collect()
    found = {r["feature"]: r["median"] for r in rows}
    return {c: found.get(c) for c in cols}


def most_frequent(df: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES) -> dict[str, str | None]:
    """Most frequent non-null value per column, smallest by code point on ties."""
    out = {}
    for c in cols:
        top = (
            df.where(F.col(c).isNotNull())
            .groupBy(c)
            .agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.desc("_n"), F.asc(c))
            .limit(1)
            .collect()
        )
        out[c] = top[0][c] if top else None
    return out


def balanced_weight(counts: dict[int, int], label: str = LABEL) -> Column:
    """Row weight n / (2 n_class) as a column expression."""
    n = sum(counts.values())
    w = F.lit(None).cast("double")
    for c, k in counts.items():
        w = F.when(F.col(label) == c, F.lit(n / (2.0 * k))).otherwise(w)
    return w


@dataclass
class ChurnModel:
    """A fitted churn model with the values needed to apply and explain it.

    ``vocabulary`` holds, per categorical column, its training values in
    code-point order, each with a coefficient of its own; a value not seen in
    training has none. ``trained_until`` is the time up to which outcomes were
    known, if the model was trained at a cut-off.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    fills: dict[str, float]
    category_fills: dict[str, str]
    vocabulary: dict[str, list[str]]
    feature_names: list[str]
    coefficients: list[float]
    intercept: float
    train_means: dict[str, float] = field(default_factory=dict)
    trained_until: str | None = None

    def prepare(self, df: DataFrame) -> DataFrame:
        """Fill numeric gaps with the training medians and categories with their fill."""
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(float(self.fills[c]))).alias(f"{c}__x") for c in self.numeric]
        cats = [F.coalesce(F.col(c), F.lit(self.category_fills[c])).alias(f"{c}__c") for c in self.categorical]
        return df.select("*", *filled, *cats)

    def look_up(self, df: DataFrame, numbers: dict[str, Sequence[float]], suffix: str) -> DataFrame:
        """Add ``<column><suffix>``: the number that belongs to a row's value, null for values not seen in training.

        A join, as a column may have any number of values.
        """
        for c in self.categorical:
            values = pa.table({f"{c}__v": pa.array(self.vocabulary[c], pa.string()), f"{c}{suffix}": numbers[c]})
            table = df.sparkSession.createDataFrame(values)
            df = df.join(table, F.col(f"{c}__c") == F.col(f"{c}__v"), "left").drop(f"{c}__v")
        return df

    def design(self, df: DataFrame) -> DataFrame:
        """``df`` with the filled numeric columns, and for each category the place of its value."""
        places = {c: pa.array(range(len(self.vocabulary[c])), pa.int32()) for c in self.categorical}
        return self.look_up(self.prepare(df), places, "__i")

    def score(self, df: DataFrame, out_col: str = "score") -> DataFrame:
        """Churn probability of each row, with the input columns kept."""
        weights, at = {}, len(self.numeric)
        for c in self.categorical:
            weights[c] = pa.array(self.coefficients[at : at + len(self.vocabulary[c])], pa.float64())
            at += len(self.vocabulary[c])
        eta = linear_predictor([f"{c}__x" for c in self.numeric], self.coefficients[: len(self.numeric)], self.intercept)
        for c in self.categorical:
            eta = eta + F.coalesce(f"{c}__w", F.lit(0.0))
        return self.look_up(self.prepare(df), weights, "__w").select(*df.columns, sigmoid(eta).alias(out_col))

    def coefficient_rows(self, spark) -> DataFrame:
        rows = [(n, float(c), abs(float(c))) for n, c in zip(self.feature_names, self.coefficients)]
        return spark.createDataFrame(rows, "feature string, coef double, abs_coef double")


def save_model(spark: SparkSession, model: ChurnModel, path: str) -> None:
    """Store a model as one row, replacing an earlier one at ``path``."""
    spark.createDataFrame([(json.dumps(asdict(model)),)], "model string").write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> ChurnModel:
    return ChurnModel(**json.loads(spark.read.schema("model string").parquet(path).first()["model"]))


def vocabularies(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Distinct values of each categorical column, sorted by code point.

    One pass for all columns; the result has one row per distinct value, which
    is the size of the one-hot block the model carries anyway.
    """
    if not cols:
        return {}
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in cols])).alias("e"))
    rows = stacked.select("e.k", "e.v").where(F.col("v").isNotNull()).distinct().collect()
    out = {c: [] for c in cols}
    for r in rows:
        out[r["k"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


def fit_churn_model(
    train: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    label: str = LABEL,
    C: float = 1.0,
    category_strategy: str = "own",
    max_iter: int = 100,
    tol: float = 1e-10,
) -> ChurnModel:
    """Fit the balanced L2 logistic model on ``train``.

    Minimises sum_i w_i logloss_i + ||b||^2 / (2 C) with w_i = n / (2 n_class)
    and an unpenalised intercept, by exact Newton steps (see
    ``operators/logistic.py``). Raises ValueError for a training set with a
    single class.
    """
    counts = class_counts(train, label)
    if len([c for c, k in counts.items() if k > 0]) < 2:
        raise ValueError("training set has a single class; a churn model needs both labels")
    fills = {c: (v if v is not None else 0.0) for c, v in medians(train, numeric).items()}
    if category_strategy == "own":
        cat_fills = {c: MISSING_CATEGORY for c in categorical}
    elif category_strategy == "mode":
        cat_fills = {c: (v if v is not None else MISSING_CATEGORY) for c, v in most_frequent(train, categorical).items()}
    else:
        raise ValueError("category_strategy must be 'own' or 'mode'")
    shell = ChurnModel(tuple(numeric), tuple(categorical), fills, cat_fills, {}, [], [], 0.0)
    vocab = vocabularies(shell.prepare(train).select(*[F.col(f"{c}__c").alias(c) for c in categorical]), categorical)
    shell = ChurnModel(tuple(numeric), tuple(categorical), fills, cat_fills, vocab, [], [], 0.0)
    names = [f"{c}__x" for c in numeric]
    sizes = {f"{c}__i": len(vocab[c]) for c in categorical}
    design = (
        shell.design(train)
        .select(*names, *sizes, F.col(label).cast("double").alias("_y"), balanced_weight(counts, label).alias("_w"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        fit = fit_weighted_logistic(design, names, "_y", "_w", 1.0 / C, max_iter, tol, sizes)
        means_row = design.agg(*[F.avg(f"{c}__x").alias(c) for c in numeric]).first()
    finally:
        design.unpersist()
    feature_names = list(numeric) + [f"{c}_{v}" for c in categorical for v in vocab[c]]
    return ChurnModel(
        tuple(numeric),
        tuple(categorical),
        fills,
        cat_fills,
        vocab,
        feature_names,
        fit.coefficients,
        fit.intercept,
        {c: float(means_row[c]) for c in numeric},
    )


def top_drivers(coefs: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` weights of largest magnitude, ties by feature name, ranked from 1."""
    order = [F.desc("abs_coef"), F.asc("feature")]
    top = coefs.orderBy(*order).limit(n)
    # At most n rows remain: numbering them is one tiny task.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "feature", "coef", "abs_coef"
    )


def risk_reasons(model: ChurnModel, cohort: DataFrame) -> DataFrame:
    """Per merchant: summed contribution coef * (x - training mean) of each driver group."""
    coef = dict(zip(model.feature_names, model.coefficients))
    prepared = model.prepare(cohort)
    sums = {}
    for group, cols in DRIVER_GROUPS:
        expr = F.lit(0.0)
        for c in cols:
            expr = expr + F.lit(coef[c]) * (F.col(f"{c}__x") - F.lit(model.train_means[c]))
        sums[group] = expr
    out = prepared.select(KEY, *[e.alias(g) for g, e in sums.items()])
    t, e, v = F.col("technical"), F.col("engagement"), F.col("value")
    top = F.when((t >= e) & (t >= v), "technical").when(e >= v, "engagement").otherwise("value")
    return out.withColumn("top_group", top)
