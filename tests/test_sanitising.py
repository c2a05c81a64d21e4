"""Published copies keep the analysis but not the merchants."""

from churnscope.operators.features import build_features
from churnscope.operators.sanitising import pseudonym
from churnscope.plans.io_jobs import publish_sanitised_tables
from churnscope.session import use_utc
from churnscope.sources.schemas import SCHEMAS
from churnscope.sources.tables import load_tables, read_table, table_location


def test_pseudonyms_are_a_keyed_permutation(spark):
    ids = [0, 1, 2, -1, 2**63 - 1, -(2**63), 7300000000001, 1 << 32, None]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    one, again, other = ([r[0] for r in df.select(pseudonym("id", s)).collect()] for s in ("made-up", "made-up", "other"))
    assert one == again and one[-1] is None
    assert len(set(one)) == len(ids) and not set(one[:-1]) & set(ids) and not set(one[:-1]) & set(other[:-1])
    assert spark.range(20000).select(pseudonym("id", "made-up").alias("p")).distinct().count() == 20000


def test_copies_repeat_the_feature_table(spark, sf0001, tmp_path):
    use_utc(spark)
    out = str(tmp_path)
    rows = publish_sanitised_tables(spark, sf0001, out, "made-up secret")
    before, after = load_tables(spark, sf0001), load_tables(spark, out)
    features = [
        build_features(t.merchants, t.subscriptions, t.app_events, t.sales).drop("merchant_id", "industry")
        for t in (before, after)
    ]
    assert sorted(map(str, features[0].collect())) == sorted(map(str, features[1].collect()))
    total = rows.selectExpr("count(*)", "sum(app_events)", "round(sum(recovered_sales), 2)").first()
    known = before.app_events.join(before.merchants, "merchant_id", "left_semi").count()
    sold = before.sales.join(before.merchants, "merchant_id", "left_semi").selectExpr("round(sum(recovered_sales_nzd), 2)")
    assert tuple(total) == (before.merchants.count(), known, sold.first()[0])
    ids = before.merchants.select("merchant_id")
    for name in SCHEMAS:
        copy, table = (read_table(spark, table_location(d, name), name) for d in (out, sf0001))
        assert copy.schema == table.schema and copy.count() == table.count()
        assert copy.join(ids, "merchant_id").count() == 0
    assert after.app_events.where("metadata is not null").count() == 0


def test_pseudonyms_are_compiled(spark):
    """Spark interprets lambdas row by row, which takes most of a publication's time."""
    plan = spark.range(1).select(pseudonym("id", "made-up"))._jdf.queryExecution().executedPlan().toString()
    assert "sha2" in plan and "lambda" not in plan
