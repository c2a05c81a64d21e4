"""Exact global ranks and ranking metrics without a single-task window.

A window with no PARTITION BY (or partitioned by a two-valued label) sorts
the whole input in one task. ``global_rank`` instead range-partitions the
rows on the full ordering, numbers rows inside each partition and adds the
row counts of all earlier partitions. Only one small row per partition
(and group) is ever combined, and that table is broadcast back. Ties in a
skewed sort key are still split across partitions by the later keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_LOCAL_BITS = 33  # monotonically_increasing_id packs the partition id above bit 33.


def _default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def global_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
    rank_col: str = "rank",
    num_partitions: int | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number over ``order_by`` within each ``group_by`` group.

    ``order_by`` must be a total order (end it with a unique key) for the
    numbering to be deterministic. The input is checkpointed once, so the
    numbering is computed a single time and survives executor loss. With
    ``total_col`` the group's row count is added as well.
    """
    n = num_partitions or _default_partitions(df)
    groups = [F.col(g) for g in group_by]
    ordered = df.repartitionByRange(n, *groups, *order_by).sortWithinPartitions(*groups, *order_by)
    ids = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ids = ids.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    ids = ids.checkpoint(eager=True)
    # Per (group, partition): first local index and row count. The groups
    # arrive sorted inside each partition, so a group's rows there are
    # contiguous and its first local index is the minimum.
    per_part = ids.groupBy(*group_by, "_pid").agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    keep = [*group_by, "_pid", "_first", "_before"]
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_cnt").over(Window.partitionBy(*groups)))
        keep.append(total_col)
    # One row per (group, partition): its size is bounded by the partition
    # count times the number of groups, never by the data.
    joined = ids.join(F.broadcast(offsets.select(*keep)), [*group_by, "_pid"])
    rank = F.col("_before") + F.col("_local") - F.col("_first") + F.lit(1)
    return joined.withColumn(rank_col, rank.cast("long")).drop("_mid", "_pid", "_local", "_first", "_before", "_cnt")


def roc_auc(
    scored: DataFrame,
    label: str = "label",
    score: str = "score",
    key: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Exact ROC AUC with ties counted one half: (group..., auc, n_pos, n_neg).

    Mann-Whitney form: rows are numbered by ascending score within each group
    (``key`` spreads a large tie group over partitions), a tie group's
    mid-rank is the mean of its first and last number, and the positives'
    mid-ranks are summed by a hash aggregate per score. AUC is NULL when a
    class is empty.
    """
    groups = list(group_by)
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        *groups, score, label, *([key] if key else [])
    )
    order = [F.col(score).asc()] + ([F.col(key).asc()] if key else [])
    ranked = global_rank(rows, order, group_by=groups, rank_col="_r")
    per_score = ranked.groupBy(*groups, score).agg(
        F.min("_r").alias("_lo"),
        F.max("_r").alias("_hi"),
        F.sum(F.col(label).cast("long")).alias("_pos"),
        F.count(F.lit(1)).alias("_cnt"),
    )
    mid = (F.col("_lo") + F.col("_hi")).cast("double") / 2.0
    tot = per_score.groupBy(*groups).agg(
        F.sum(F.col("_pos") * mid).alias("_rsum"),
        F.sum("_pos").alias("n_pos"),
        F.sum(F.col("_cnt") - F.col("_pos")).alias("n_neg"),
    )
    p = F.col("n_pos").cast("double")
    q = F.col("n_neg").cast("double")
    return tot.select(
        *groups,
        F.when((p > 0) & (q > 0), (F.col("_rsum") - p * (p + 1) / 2.0) / (p * q)).alias("auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"),
    )


def rank_by_score(scored: DataFrame, score: str = "score", key: str = "merchant_id", rank_col: str = "rank") -> DataFrame:
    """Rank rows by score descending, ties by lower key; adds the row count ``_n``."""
    return global_rank(scored, [F.col(score).desc(), F.col(key).asc()], rank_col=rank_col, total_col="_n")


def top_k_size(k: float) -> Column:
    """max(1, floor(k * n)) over the row count column ``_n``."""
    return F.greatest(F.lit(1), F.floor(F.lit(float(k)) * F.col("_n"))).cast("long")


def top_fraction(scored: DataFrame, k: float, score: str = "score", key: str = "merchant_id") -> DataFrame:
    """The max(1, floor(k * n)) highest-scoring rows, with their rank."""
    ranked = rank_by_score(scored, score, key)
    return ranked.where(F.col("rank") <= top_k_size(k)).drop("_n")


def precision_lift_at_k(
    scored: DataFrame, ks: Sequence[float], label: str = "label", score: str = "score", key: str = "merchant_id"
) -> DataFrame:
    """Per k: k_n, precision (mean label of the top k_n), recall, base rate, lift.

    Lift is NaN when the base rate is 0, and recall NULL without positives.
    The ranking is computed once and shared by every k.
    """
    ranked = rank_by_score(scored, score, key)
    y = F.col(label).cast("long")
    parts = []
    for k in ks:
        top = F.col("rank") <= top_k_size(k)
        parts.append(
            ranked.agg(
                F.lit(float(k)).alias("k"),
                F.max(top_k_size(k)).alias("k_n"),
                F.avg(F.when(top, y.cast("double"))).alias("precision"),
                F.sum(F.when(top, y)).alias("_tp"),
                F.sum(y).alias("_pos"),
                F.count(F.lit(1)).alias("_cnt"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    base = F.col("_pos").cast("double") / F.col("_cnt").cast("double")
    return out.where(F.col("_cnt") > 0).select(
        "k",
        F.col("k_n").cast("long").alias("k_n"),
        "precision",
        F.when(F.col("_pos") > 0, F.col("_tp").cast("double") / F.col("_pos")).alias("recall"),
        base.alias("base_rate"),
        F.when(base == 0, F.lit(float("nan"))).otherwise(F.col("precision") / base).alias("lift"),
    )


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, label: str = "label", score: str = "score") -> DataFrame:
    """tn, fp, fn, tp predicting 1 when score >= threshold."""
    pred = F.col(score) >= F.lit(float(threshold))
    y = F.col(label) == 1
    return scored.agg(
        F.count_if(~y & ~pred).alias("tn"),
        F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"),
        F.count_if(y & pred).alias("tp"),
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and averages.

    Input is one confusion row (tn, fp, fn, tp); an empty denominator gives
    0.0. Built as expressions over that one row and exploded to five rows.
    """
    c = {k: F.col(k).cast("double") for k in ("tn", "fp", "fn", "tp")}

    def div(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def f1(p: Column, r: Column) -> Column:
        return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    n = c["tn"] + c["fp"] + c["fn"] + c["tp"]
    p0, r0 = div(c["tn"], c["tn"] + c["fn"]), div(c["tn"], c["tn"] + c["fp"])
    p1, r1 = div(c["tp"], c["tp"] + c["fp"]), div(c["tp"], c["tp"] + c["fn"])
    s0, s1 = c["tn"] + c["fp"], c["tp"] + c["fn"]
    stage = counts.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        s0.alias("s0"), s1.alias("s1"), n.alias("n"), (c["tn"] + c["tp"]).alias("correct"),
    ).withColumn("f0", f1(F.col("p0"), F.col("r0"))).withColumn("f1", f1(F.col("p1"), F.col("r1")))

    def wavg(a: str, b: str) -> Column:
        return F.when(F.col("n") > 0, (F.col(a) * F.col("s0") + F.col(b) * F.col("s1")) / F.col("n")).otherwise(0.0)

    def row(lab: str, p: Column, r: Column, f: Column, sup: Column) -> Column:
        return F.struct(
            F.lit(lab).alias("label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), sup.cast("double").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, div(F.col("correct"), F.col("n")), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")),
    )
    out = stage.select(F.inline(rows))
    return out.select(
        "label", "precision", "recall", "f1", F.col("support").cast("long").alias("support")
    )


def gains_table(scored: DataFrame, label: str = "label", score: str = "score", key: str = "merchant_id") -> DataFrame:
    """Decile gains: rows ranked by score, rank r in decile floor(10 (r-1) / m) + 1."""
    ranked = rank_by_score(scored, score, key)
    dec = ranked.withColumn("decile", (F.floor(F.lit(10) * (F.col("rank") - 1) / F.col("_n")) + 1).cast("int"))
    per = dec.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(label).cast("long")).alias("n_churn"),
    )
    # At most ten rows: these running totals run in one small task by design.
    running = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pos = F.sum("n_churn").over(whole).cast("double")
    m = F.sum("n").over(whole).cast("double")
    rate = F.col("n_churn").cast("double") / F.col("n")
    base = pos / m
    return per.select(
        "decile",
        F.col("n").cast("long").alias("n"),
        F.col("n_churn").cast("long").alias("n_churn"),
        rate.alias("churn_rate"),
        F.when(pos > 0, F.sum("n_churn").over(running).cast("double") / pos).alias("cumulative_recall"),
        F.when(base > 0, rate / base).alias("lift"),
    )


def running_totals(
    df: DataFrame, order_by: Sequence[Column], cols: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Add ``cum_<col>``: the sum of ``col`` over all rows up to and including this one.

    ``order_by`` must be a total order. Rows are range-partitioned on it and
    summed within their partition; the totals of all earlier partitions (one
    row per partition, broadcast) are then added, so no task ever sees more
    than its own range.
    """
    n = num_partitions or _default_partitions(df)
    ordered = df.repartitionByRange(n, *order_by).withColumn("_pid", F.spark_partition_id())
    ordered = ordered.checkpoint(eager=True)
    inside = Window.partitionBy("_pid").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.select("*", *[F.sum(c).over(inside).alias(f"_in_{c}") for c in cols])
    per_part = ordered.groupBy("_pid").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the prefix over partitions is a tiny single task.
    offsets = per_part.select(
        "_pid", *[F.coalesce(F.sum(f"_tot_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in cols]
    )
    joined = local.join(F.broadcast(offsets), "_pid")
    out = joined.select("*", *[(F.col(f"_before_{c}") + F.col(f"_in_{c}")).alias(f"cum_{c}") for c in cols])
    return out.drop("_pid", *[f"_in_{c}" for c in cols], *[f"_before_{c}" for c in cols])


def precision_recall_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall when predicting 1 for every score >= each distinct score.

    One row per distinct non-null score, highest first: threshold,
    n_predicted, tp, precision and recall (NULL without positives). Scores
    are first collapsed to (score, rows, positives) by a partial hash
    aggregate, so a score shared by many rows costs one row per task.
    """
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    per_score = rows.groupBy(F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("pos")
    )
    cum = running_totals(per_score, [F.col("threshold").desc()], ["n", "pos"])
    # One row: the positive count is broadcast beside every threshold.
    total_pos = rows.agg(F.sum(F.col(label).cast("long")).alias("_total_pos")).withColumn("_one", F.lit(1))
    out = cum.withColumn("_one", F.lit(1)).join(F.broadcast(total_pos), "_one")
    return out.select(
        F.col("threshold").cast("double").alias("threshold"),
        F.col("cum_n").cast("long").alias("n_predicted"),
        F.col("cum_pos").cast("long").alias("tp"),
        (F.col("cum_pos").cast("double") / F.col("cum_n")).alias("precision"),
        F.when(F.col("_total_pos") > 0, F.col("cum_pos").cast("double") / F.col("_total_pos")).alias("recall"),
    )


def calibration_by_decile(scored: DataFrame, label: str = "label", score: str = "score", key: str = "merchant_id") -> DataFrame:
    """Mean predicted score against the observed rate per score decile.

    Deciles are those of ``gains_table`` (rank r by descending score in decile
    floor(10 (r - 1) / m) + 1), so decile 1 holds the highest scores. A
    well-calibrated model has mean_score close to observed_rate in every row.
    """
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    ranked = rank_by_score(rows, score, key)
    dec = ranked.withColumn("decile", (F.floor(F.lit(10) * (F.col("rank") - 1) / F.col("_n")) + 1).cast("int"))
    out = dec.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    )
    return out.select(
        "decile",
        F.col("n").cast("long"),
        F.col("min_score").cast("double"),
        F.col("max_score").cast("double"),
        F.col("mean_score").cast("double"),
        "observed_rate",
        (F.col("mean_score") - F.col("observed_rate")).alias("gap"),
    )
