import math

import pytest
from pyspark.sql import functions as F

from churnscope.operators import ranking
from tests.fixtures import SCORED, scored_frame


def test_auc(spark):
    row = ranking.roc_auc(scored_frame(spark), key="merchant_id").first()
    assert row["auc"] == pytest.approx(0.75)
    assert (row["n_pos"], row["n_neg"]) == (4, 6)


def test_auc_matches_pair_count(spark):
    rows = [(i, i % 3 == 0, float((i * 37) % 11)) for i in range(200)]
    df = spark.createDataFrame([(i, int(y), s) for i, y, s in rows], "merchant_id long, label int, score double")
    pos = [s for _, y, s in rows if y]
    neg = [s for _, y, s in rows if not y]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert ranking.roc_auc(df, key="merchant_id").first()["auc"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_single_class_is_null(spark):
    df = scored_frame(spark).withColumn("label", F.lit(0))
    assert ranking.roc_auc(df).first()["auc"] is None


def test_precision_lift(spark):
    got = {r["k"]: r for r in ranking.precision_lift_at_k(scored_frame(spark), [0.05, 0.10, 0.20]).collect()}
    assert (got[0.05]["precision"], got[0.05]["lift"]) == (1.0, 2.5)
    assert (got[0.10]["precision"], got[0.10]["lift"]) == (1.0, 2.5)
    assert got[0.20]["precision"] == 0.5 and got[0.20]["lift"] == pytest.approx(1.25)
    assert got[0.20]["k_n"] == 2


def test_lift_nan_without_positives(spark):
    df = scored_frame(spark).withColumn("label", F.lit(0))
    row = ranking.precision_lift_at_k(df, [0.1]).first()
    assert math.isnan(row["lift"]) and row["recall"] is None


def test_confusion_and_report(spark):
    cm = ranking.confusion_matrix(scored_frame(spark), 0.5).first()
    assert (cm["tn"], cm["fp"], cm["fn"], cm["tp"]) == (4, 2, 1, 3)
    rep = {r["label"]: r for r in ranking.classification_report(ranking.confusion_matrix(scored_frame(spark))).collect()}
    assert rep["1"]["precision"] == pytest.approx(0.6) and rep["1"]["recall"] == pytest.approx(0.75)
    assert rep["accuracy"]["f1"] == pytest.approx(0.7) and rep["accuracy"]["precision"] is None
    assert rep["weighted avg"]["support"] == 10


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("merchant_id"), (F.col("id") % 7).alias("g"), (F.col("id") % 13).alias("v"))
    ranked = ranking.global_rank(df, [F.col("v").asc(), F.col("merchant_id").asc()], group_by=["g"], total_col="_n")
    rows = ranked.collect()
    by_g = {}
    for r in rows:
        by_g.setdefault(r["g"], []).append((r["rank"], r["v"], r["merchant_id"], r["_n"]))
    for g, items in by_g.items():
        items.sort()
        assert [i[0] for i in items] == list(range(1, len(items) + 1))
        assert [(i[1], i[2]) for i in items] == sorted((i[1], i[2]) for i in items)
        assert all(i[3] == len(items) for i in items)


def test_gains_table(spark):
    rows = ranking.gains_table(scored_frame(spark)).orderBy("decile").collect()
    assert [r["n"] for r in rows] == [1] * 10
    assert rows[-1]["cumulative_recall"] == 1.0
    assert sum(r["n_churn"] for r in rows) == sum(y for _, y, _ in SCORED)


def test_running_totals_match_prefix_sums(spark):
    # Keys arrive shuffled and spread over several range partitions.
    rows = [(int((i * 7919) % 500), float(i % 13)) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(7)
    got = {r["k"]: r["cum_v"] for r in ranking.running_totals(df, [F.col("k").asc()], ["v"], num_partitions=5).collect()}
    acc, want = 0.0, {}
    for k, v in sorted(rows):
        acc += v
        want[k] = acc
    assert got == pytest.approx(want)


def test_precision_recall_curve_brute_force(spark):
    # Made-up scores with heavy ties, a NULL score and a NULL label.
    rows = [(i, int(i % 4 == 0), float((i * 13) % 9) / 9.0) for i in range(300)]
    rows += [(300, 1, None), (301, None, 0.5)]
    df = spark.createDataFrame(rows, "merchant_id long, label int, score double")
    got = {r["threshold"]: r for r in ranking.precision_recall_curve(df).collect()}
    valid = [(y, s) for _, y, s in rows if y is not None and s is not None]
    total_pos = sum(y for y, _ in valid)
    assert sorted(got) == sorted({s for _, s in valid})
    for t, r in got.items():
        chosen = [y for y, s in valid if s >= t]
        assert r["n_predicted"] == len(chosen)
        assert r["tp"] == sum(chosen)
        assert r["precision"] == pytest.approx(sum(chosen) / len(chosen))
        assert r["recall"] == pytest.approx(sum(chosen) / total_pos)


def test_precision_recall_curve_without_positives(spark):
    df = spark.createDataFrame([(1, 0, 0.2), (2, 0, 0.7)], "merchant_id long, label int, score double")
    rows = ranking.precision_recall_curve(df).collect()
    assert len(rows) == 2 and all(r["recall"] is None and r["precision"] == 0.0 for r in rows)


def test_calibration_by_decile_brute_force(spark):
    # Made-up scores with ties and a NULL label; 203 rows leave uneven deciles.
    rows = [(i, int((i * 31) % 7 < 3), round(((i * 17) % 40) / 40.0, 3)) for i in range(203)]
    rows.append((203, None, 0.9))
    df = spark.createDataFrame(rows, "merchant_id long, label int, score double")
    got = {r["decile"]: r for r in ranking.calibration_by_decile(df).collect()}
    valid = sorted([(-s, i, y, s) for i, y, s in rows if y is not None])
    m = len(valid)
    want = {}
    for r, (_, _, y, s) in enumerate(valid, start=1):
        want.setdefault((10 * (r - 1)) // m + 1, []).append((y, s))
    assert sorted(got) == sorted(want)
    for d, members in want.items():
        g = got[d]
        assert g["n"] == len(members)
        assert g["mean_score"] == pytest.approx(sum(s for _, s in members) / len(members))
        assert g["observed_rate"] == pytest.approx(sum(y for y, _ in members) / len(members))
        assert g["max_score"] == max(s for _, s in members) and g["min_score"] == min(s for _, s in members)
