import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.config import NUMERIC_FEATURES
from churnscope.operators.logistic import fit_weighted_logistic
from churnscope.operators.model import ChurnModel, fit_churn_model, risk_reasons, split_quotas, stratified_split, top_drivers
from churnscope.operators.ranking import top_fraction
from churnscope.operators.stats import exact_medians


def _newton(X, y, w, C=1.0, iters=100):
    """Reference solver: sum_i w_i logloss_i + |b|^2 / (2C), intercept unpenalised."""
    Xa = np.hstack([X, np.ones((X.shape[0], 1))])
    beta = np.zeros(Xa.shape[1])
    pen = np.full(Xa.shape[1], 1.0 / C)
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-Xa @ beta))
        grad = Xa.T @ (w * (p - y)) + pen * beta
        hess = (Xa * (w * p * (1 - p))[:, None]).T @ Xa + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def _cohort(spark, n=400, seed=7):
    # Made-up cohort with a planted signal: failures raise churn, engagement lowers it.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        failed = int(rng.poisson(3))
        sent = int(rng.poisson(20))
        dash = int(rng.poisson(10))
        logit = -0.5 + 0.6 * failed - 0.15 * dash
        y = int(rng.random() < 1 / (1 + np.exp(-logit)))
        country = ["NZ", "AU", "US"][i % 3]
        channel = None if i % 11 == 0 else ["organic", "twitter"][i % 2]
        industry = ["Tech", "Beauty", None][i % 3]
        rate = failed / sent if sent else 0.0
        recency = None if i % 9 == 0 else int(rng.integers(0, 40))
        sales = float(round(rng.random() * 300, 2))
        rows.append((i, country, channel, industry, dash, sent, failed, int(rng.poisson(1)), rate, recency, sales, sales / 29.0, y))
    schema = (
        "merchant_id long, country string, acquisition_channel string, industry string, dashboard_views_30d long, "
        "sms_sent_30d long, sms_failed_30d long, integration_errors_30d long, sms_fail_rate_30d double, "
        "days_since_last_dashboard long, recovered_sales_30d double, roi_ratio_30d double, churn_by_90 int"
    )
    return spark.createDataFrame(rows, schema), rows


def test_fit_matches_newton(spark):
    df, rows = _cohort(spark)
    model = fit_churn_model(df)
    num = np.array([[r[4], r[5], r[6], r[7], r[8], r[9], r[10], r[11]] for r in rows], dtype=object)
    y = np.array([r[12] for r in rows], dtype=float)
    recency = [r[9] for r in rows if r[9] is not None]
    med = float(np.median(recency))
    num[:, 5] = [med if v is None else v for v in num[:, 5]]
    X = num.astype(float)
    cats = []
    for idx in (1, 2, 3):
        vals = ["None" if r[idx] is None else r[idx] for r in rows]
        for v in sorted(set(vals)):
            cats.append([1.0 if x == v else 0.0 for x in vals])
    X = np.hstack([X, np.array(cats).T])
    n1 = y.sum()
    n0 = len(y) - n1
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * n0))
    beta = _newton(X, y, w)
    got = np.array(model.coefficients + [model.intercept])
    assert np.allclose(got, beta, rtol=1e-3, atol=1e-5)
    assert model.feature_names[8:11] == ["country_AU", "country_NZ", "country_US"]
    assert "acquisition_channel_None" in model.feature_names and "industry_None" in model.feature_names


def test_model_learns_planted_signal(spark):
    df, _ = _cohort(spark, n=600, seed=3)
    model = fit_churn_model(df)
    coef = dict(zip(model.feature_names, model.coefficients))
    assert coef["sms_failed_30d"] > 0 and coef["dashboard_views_30d"] < 0
    scored = model.score(df)
    from churnscope.operators.ranking import roc_auc

    assert roc_auc(scored, label="churn_by_90", score="score").first()["auc"] > 0.7


def test_single_class_rejected(spark):
    df, _ = _cohort(spark, n=50)
    with pytest.raises(ValueError):
        fit_churn_model(df.withColumn("churn_by_90", F.lit(0)))


def test_split_quotas():
    assert split_quotas({0: 75, 1: 32}) == {0: 19, 1: 8}
    q = split_quotas({0: 10, 1: 10})
    assert sum(q.values()) == 5 and q == {0: 3, 1: 2}


def test_split_exact_and_stable(spark):
    df, rows = _cohort(spark, n=401)
    a = stratified_split(df).select("merchant_id", "churn_by_90", "is_test")
    b = stratified_split(df.repartition(5)).select("merchant_id", "churn_by_90", "is_test")
    ra, rb = sorted(a.collect()), sorted(b.collect())
    assert ra == rb
    assert sum(r["is_test"] for r in ra) == 101


def test_medians_interpolate(spark):
    df = spark.createDataFrame([(1, "x", 1.0), (2, "x", 2.0), (3, "x", 3.0), (4, "x", 10.0), (5, "y", 4.0)],
                               "merchant_id long, feature string, value double")
    got = {r["feature"]: r["median"] for r in exact_medians(df).collect()}
    assert got == {"x": 2.5, "y": 4.0}


def test_top_drivers_order(spark):
    coefs = spark.createDataFrame([("a", 0.5, 0.5), ("b", -0.5, 0.5), ("c", 2.0, 2.0)], "feature string, coef double, abs_coef double")
    rows = top_drivers(coefs, 2).collect()
    assert [(r["rank"], r["feature"]) for r in rows] == [(1, "c"), (2, "a")]


def test_newton_fit_on_separable_large_scale_data(spark):
    # Made-up rows: the label is a step in x, and x is in the thousands, so a
    # full Newton step from zero overshoots and the line search must act.
    xs = [float(v) for v in range(0, 4000, 37)]
    rows = [(x, 1.0 if x > 2000 else 0.0, 1.0 + (i % 3)) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "x double, y double, w double").repartition(3)
    fit = fit_weighted_logistic(df, ["x"], "y", "w", penalty=1.0)
    X = np.array([[r[0]] for r in rows])
    y = np.array([r[1] for r in rows])
    w = np.array([r[2] for r in rows])
    got = np.array(fit.coefficients + [fit.intercept])

    def objective(beta):
        eta = X[:, 0] * beta[0] + beta[1]
        return float(np.sum(w * (np.logaddexp(0.0, eta) - y * eta)) + 0.5 * beta[0] ** 2)

    grad_eta = lambda beta: w * (1.0 / (1.0 + np.exp(-(X[:, 0] * beta[0] + beta[1]))) - y)
    g = np.array([np.sum(grad_eta(got) * X[:, 0]) + got[0], np.sum(grad_eta(got))])
    assert np.all(np.isfinite(got)) and got[0] > 0
    assert np.max(np.abs(g)) < 1e-6 * (1.0 + np.sum(w))
    for d in (np.array([1e-4, 0.0]), np.array([0.0, 1e-2])):
        assert objective(got) <= objective(got + d) and objective(got) <= objective(got - d)


def _solved(x, y, w, penalty=1.0):
    """Dense Newton on a full matrix, intercept last."""
    x = np.hstack([x, np.ones((len(x), 1))])
    pen = np.append(np.full(x.shape[1] - 1, penalty), 0.0)
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + np.diag(pen), x.T @ (w * (p - y)) + pen * beta)
        beta -= step
        if np.abs(step).max() < 1e-12:
            return beta
    raise AssertionError("no convergence")


def test_categories_equal_their_one_hot_columns(spark):
    # Made-up rows with two categorical columns, some without a value, and a feature in the thousands.
    rng = np.random.default_rng(4)
    n = 600
    a, b, x = rng.integers(0, 40, n), rng.integers(-1, 7, n), rng.normal(3000, 900, n)
    y, w = (rng.random(n) < 1 / (1 + np.exp(-(a % 3 - 1 + x / 3000 - 1)))).astype(float), rng.uniform(0.5, 2, n)
    rows = [(float(v), int(i), None if j < 0 else int(j), float(t), float(u)) for v, i, j, t, u in zip(x, a, b, y, w)]
    df = spark.createDataFrame(rows, "x double, a int, b int, y double, w double").repartition(5)
    fit = fit_weighted_logistic(df, ["x"], "y", "w", categories={"a": 40, "b": 7})
    want = _solved(np.column_stack([x, a[:, None] == np.arange(40), b[:, None] == np.arange(7)]).astype(float), y, w)
    assert np.allclose([*fit.coefficients, fit.intercept], want, rtol=1e-6, atol=1e-9)


def test_ten_thousand_categories(spark):
    # Made-up rows: the label leans to 1 in every third industry.
    rows = spark.range(60_000).select(
        F.col("id").alias("merchant_id"), F.lit("NZ").alias("country"), F.lit(None).cast("string").alias("acquisition_channel"),
        F.concat(F.lit("industry "), F.col("id") % 10_000).alias("industry"),
        *[(F.xxhash64("id", F.lit(c)) % 100).cast("double").alias(c) for c in NUMERIC_FEATURES],
        (F.pmod(F.xxhash64("id"), F.lit(100)) < F.when(F.col("id") % 10_000 % 3 == 0, 70).otherwise(20)).cast("int").alias("churn_by_90"),
    )
    model = fit_churn_model(rows)
    assert len(model.coefficients) == len(NUMERIC_FEATURES) + 10_002
    weight = dict(zip(model.feature_names, model.coefficients))
    leaning = [weight[f"industry_industry {i}"] for i in range(0, 10_000, 3)]
    other = [weight[f"industry_industry {i}"] for i in range(1, 10_000, 3)]
    assert np.mean(leaning) > np.mean(other) + 0.5
    # The balanced weights make the mean score of each class sum to one at the minimum.
    scores = {r[0]: r[1] for r in model.score(rows).groupBy("churn_by_90").agg(F.avg("score")).collect()}
    assert scores[0] + scores[1] == pytest.approx(1, abs=1e-6)


def test_most_frequent_category_fills_gaps(spark):
    df, _ = _cohort(spark, n=120)
    # Countries and channels are equally frequent, so the first by code point counts; industry has no value at all.
    channel = F.when(F.col("merchant_id") < 20, None).when(F.col("merchant_id") % 2 == 0, "b").otherwise("B")
    df = df.withColumn("acquisition_channel", channel).withColumn("industry", F.lit(None).cast("string"))
    model = fit_churn_model(df, category_strategy="mode")
    assert model.category_fills == {"country": "AU", "acquisition_channel": "B", "industry": "None"}
    assert model.vocabulary["acquisition_channel"] == ["B", "b"] and model.vocabulary["industry"] == ["None"]


def test_reasons_and_top_risks_of_fixed_weights(spark):
    means = dict.fromkeys(NUMERIC_FEATURES, 1.0)
    coef = dict(zip(NUMERIC_FEATURES, (-0.5, 0.0, 1.0, 2.0, 0.0, 0.25, -0.1, 0.0)))
    names = [*NUMERIC_FEATURES, "country_NZ", "country_US"]
    model = ChurnModel(
        NUMERIC_FEATURES, ("country",), dict.fromkeys(NUMERIC_FEATURES, 1.0), {"country": "None"}, {"country": ["NZ", "US"]},
        names, [*coef.values(), 1.0, -1.0], 0.0, means,
    )
    schema = "merchant_id long, country string, " + ", ".join(f"{c} double" for c in NUMERIC_FEATURES)
    one = dict.fromkeys(NUMERIC_FEATURES, 1.0)
    cases = {
        1: ({}, "NZ"), 2: ({"sms_failed_30d": 3.0, "dashboard_views_30d": None}, "US"), 3: ({"dashboard_views_30d": 0.0}, None),
        4: ({"recovered_sales_30d": -9.0}, "other"), 5: ({"integration_errors_30d": 1.5, "days_since_last_dashboard": 5.0}, "NZ"),
    }
    df = spark.createDataFrame([(i, c, *(one | change).values()) for i, (change, c) in cases.items()], schema)
    got = {r[0]: (*(round(v, 9) for v in r[1:4]), r[4]) for r in risk_reasons(model, df).collect()}
    # Ties go to technical, then engagement; a missing value counts as the training median.
    assert got == {
        1: (0, 0, 0, "technical"), 2: (2, 0, 0, "technical"), 3: (0, 0.5, 0, "engagement"), 4: (0, 0, 1, "value"), 5: (1, 1, 0, "technical"),
    }
    base = sum(coef.values())
    logit = {1: base + 1, 2: base + 2 - 1, 3: base + 0.5, 4: base + 1, 5: base + 3}
    scored = model.score(df)
    assert {r["merchant_id"]: r["score"] for r in scored.collect()} == pytest.approx({i: 1 / (1 + np.exp(-v)) for i, v in logit.items()})
    top = top_fraction(scored, 0.7, score="score", key="merchant_id").orderBy("rank")
    # Merchants 1, 2 and 4 are equally risky: the lower ids come first.
    assert [(r["rank"], r["merchant_id"]) for r in top.collect()] == [(1, 5), (2, 1), (3, 2)]
