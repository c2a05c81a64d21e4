"""Reports over the cleaned logs and the feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.config import CATEGORICAL_FEATURES, KEY, LABEL, NUMERIC_FEATURES
from churnscope.operators.common import stack_columns
from churnscope.operators.ranking import global_rank, roc_auc
from churnscope.operators.stats import approx_quantiles, exact_medians, exact_quantiles

COHORT_COLUMNS = (KEY, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, LABEL)


def event_type_counts(app_clean: DataFrame) -> DataFrame:
    """Rows per canonical app event type, largest first."""
    return app_clean.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))


def plan_event_counts(subs_clean: DataFrame) -> DataFrame:
    """Rows per (plan_tier, event_type); a NULL tier is its own group."""
    return subs_clean.groupBy("plan_tier", "event_type").agg(F.count(F.lit(1)).alias("n"))


def churn_summary(features: DataFrame) -> DataFrame:
    """Merchants, churners and churn rate over the whole feature table."""
    return features.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(LABEL), F.lit(0)).cast("long").alias("n_churn"),
        F.avg(F.col(LABEL).cast("double")).alias("churn_rate"),
    )


def pro_churn_counts(features: DataFrame) -> DataFrame:
    return features.groupBy("is_pro_by_pred", LABEL).agg(F.count(F.lit(1)).alias("n"))


def sample_rows(features: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` merchants chosen by a seeded hash of the key (same seed, same rows).

    The sort key is md5('<seed>:<merchant_id>'); limit over an ordering is a
    per-task top-n, so only n rows per task ever move.
    """
    order = F.md5(F.concat(F.lit(f"{seed}:"), F.col(KEY).cast("string")))
    return (
        features.orderBy(order, F.col(KEY))
        .limit(n)
        .select(KEY, "is_pro_by_pred", "sms_fail_rate_30d", "roi_ratio_30d", LABEL)
    )


def pro_cohort(features: DataFrame) -> DataFrame:
    """Pro merchants with the eleven predictors and the label."""
    return features.where(F.col("is_pro_by_pred") == 1).select(*COHORT_COLUMNS)


def cohort_size(cohort: DataFrame) -> DataFrame:
    return cohort.agg(F.count(F.lit(1)).alias("n"))


def means_by_label(cohort: DataFrame, cols: Sequence[str] = ("sms_fail_rate_30d", "roi_ratio_30d", "integration_errors_30d")) -> DataFrame:
    return cohort.groupBy(LABEL).agg(*[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in cols])


def numeric_long(cohort: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """(merchant_id, label, feature, value) rows, one per numeric feature."""
    return stack_columns(cohort.select(KEY, LABEL, *cols), list(cols), "feature", "value")


def quantiles_wide(cohort: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
    """One row per probability with a column per feature (exact, interpolated)."""
    long = exact_quantiles(numeric_long(cohort, cols), probs)
    spark = cohort.sparkSession
    probs_df = spark.createDataFrame([(float(p),) for p in probs], "quantile double")
    wide = long.groupBy("quantile").pivot("feature", list(cols)).agg(F.first("value"))
    out = probs_df.join(wide, "quantile", "left")
    return out.select("quantile", *[F.col(c).cast("double").alias(c) for c in cols])


def cohort_medians(cohort: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Median and missing count per numeric feature (NULL median if all missing)."""
    spark = cohort.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "feature string, _pos int")
    missing = stack_columns(
        cohort.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]), list(cols), "feature", "n_missing", "long"
    )
    med = exact_medians(numeric_long(cohort, cols))
    return names.join(missing, "feature").join(med, "feature", "left").select("feature", "median", "n_missing")


def categorical_vocabulary(cohort: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES, missing: str = "None") -> DataFrame:
    """One-hot categories per column with row counts and 0-based slot by code point."""
    long = stack_columns(cohort.select(*cols), list(cols), "column_name", "category", "string")
    counts = long.withColumn("category", F.coalesce(F.col("category"), F.lit(missing))).groupBy(
        "column_name", "category"
    ).agg(F.count(F.lit(1)).alias("n"))
    ranked = global_rank(counts, [F.col("category").asc()], group_by=["column_name"], rank_col="_slot")
    return ranked.select("column_name", "category", "n", (F.col("_slot") - 1).cast("int").alias("slot"))


def class_weights(cohort: DataFrame) -> DataFrame:
    """Balanced weight n / (2 n_class) per label value present."""
    per = cohort.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_class"))
    # Two rows at most: a window over the whole table is one tiny task.
    total = F.sum("n_class").over(Window.partitionBy())
    return per.select(
        LABEL, F.col("n_class").cast("long"), (total.cast("double") / (2.0 * F.col("n_class"))).alias("weight")
    )


def churn_rate_by_segment(cohort: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    long = stack_columns(cohort.select(LABEL, *cols), list(cols), "attribute", "value", "string")
    return long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(LABEL).cast("long").alias("n_churn"),
        (F.sum(LABEL) / F.count(F.lit(1))).cast("double").alias("churn_rate"),
    )


def churn_rate_by_feature_decile(cohort: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    long = numeric_long(cohort, cols).where(F.col("value").isNotNull())
    ranked = global_rank(
        long, [F.col("value").asc(), F.col(KEY).asc()], group_by=["feature"], rank_col="_r", total_col="_m"
    )
    dec = ranked.withColumn("decile", (F.floor(10 * (F.col("_r") - 1) / F.col("_m")) + 1).cast("int"))
    return dec.groupBy("feature", "decile").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(LABEL).cast("long").alias("n_churn"),
        (F.sum(LABEL) / F.count(F.lit(1))).cast("double").alias("churn_rate"),
    )


def feature_drift_by_install_month(cohort: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per install month and numeric feature: rows, NULLs and the mean of the known values.

    Comparing months shows whether newer cohorts behave differently from the
    ones the model learnt from. The unpivot is a per-row projection and the
    rollup a partial hash aggregate, so a month holding most merchants costs
    one row per task before the shuffle.
    """
    month = cohort.select(F.trunc("install_date", "month").alias("install_month"), *cols)
    long = stack_columns(month, list(cols), "feature", "value")
    return long.groupBy("install_month", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.avg("value").alias("mean"),
    ).select("install_month", "feature", F.col("n").cast("long"), F.col("n_null").cast("long"), "mean")


def install_cohort_churn(features: DataFrame) -> DataFrame:
    pro = F.col("is_pro_by_pred") == 1
    out = features.groupBy(F.trunc("install_date", "month").alias("install_month")).agg(
        F.count(F.lit(1)).alias("merchants"),
        F.count_if(pro).alias("pro_merchants"),
        F.count_if(pro & (F.col(LABEL) == 1)).alias("pro_churned"),
    )
    return out.withColumn(
        "pro_churn_rate",
        F.when(F.col("pro_merchants") > 0, F.col("pro_churned") / F.col("pro_merchants")).cast("double"),
    )


def recency_distribution(cohort: DataFrame) -> DataFrame:
    return cohort.groupBy("days_since_last_dashboard").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).cast("long").alias("n_churn")
    )


def feature_auc(cohort: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Univariate AUC of each numeric feature against the label (non-null rows)."""
    long = numeric_long(cohort, cols).where(F.col("value").isNotNull())
    auc = roc_auc(long, label=LABEL, score="value", key=KEY, group_by=["feature"])
    spark = cohort.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(auc, "feature", "left").select(
        "feature", "auc", (F.coalesce(F.col("n_pos"), F.lit(0)) + F.coalesce(F.col("n_neg"), F.lit(0))).cast("long").alias("n_used")
    )


def feature_auc_by_install_month(pro: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Univariate AUC of each numeric feature within each install month (non-null rows).

    A predictor whose AUC drifts towards 0.5 in newer months is losing its
    signal. The AUC is one grouped rank-sum over (install_month, feature), so
    no month or feature is ranked in a single task.
    """
    month = pro.select(KEY, LABEL, F.trunc("install_date", "month").alias("install_month"), *cols)
    long = stack_columns(month, list(cols), "feature", "value").where(F.col("value").isNotNull())
    return roc_auc(long, label=LABEL, score="value", key=KEY, group_by=["install_month", "feature"])


def approx_feature_quantiles(cohort: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES, probs: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Approximate quantiles of each numeric feature (NULL value if all missing)."""
    spark = cohort.sparkSession
    grid = spark.createDataFrame([(c, float(p)) for c in cols for p in probs], "feature string, quantile double")
    approx = approx_quantiles(numeric_long(cohort, cols), probs)
    return grid.join(approx, ["feature", "quantile"], "left").select(
        "feature", "quantile", "value", F.coalesce(F.col("n_used"), F.lit(0)).cast("long").alias("n_used")
    )


def _text(col: str, dtype: T.DataType):
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(col), "yyyy-MM-dd")
    return F.col(col).cast("string")


def feature_profile(features: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values, min, max (as text) and mean per column.

    One wide aggregate computes every column's statistics in a single pass;
    distinct counts are exact.
    """
    numeric = (T.NumericType,)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in features.schema.fields:
        c = f.name
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_distinct(F.col(c)).alias(f"{c}__distinct"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            (F.avg(F.col(c).cast("double")) if isinstance(f.dataType, numeric) else F.lit(None).cast("double")).alias(
                f"{c}__mean"
            ),
        ]
    wide = features.agg(*aggs)
    rows = []
    for f in features.schema.fields:
        c = f.name
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").cast("long").alias("n_rows"),
                F.col(f"{c}__null").cast("long").alias("n_null"),
                F.col(f"{c}__distinct").cast("long").alias("n_distinct"),
                _text(f"{c}__min", f.dataType).alias("min_value"),
                _text(f"{c}__max", f.dataType).alias("max_value"),
                F.col(f"{c}__mean").alias("mean"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))
