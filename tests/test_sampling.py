from pyspark.sql import functions as F
from sparkwright.plans import digits, flowers, pages


def test_exact_split_count_and_reproducible(spark, sf001):
    a = flowers.flower_exact_split(spark, sf001).cache()
    n = flowers.flowers(spark, sf001).count()
    assert a.count() == n
    assert a.where(F.col("split") == "train").count() == int(0.75 * n)
    b = flowers.flower_exact_split(spark, sf001)
    assert sorted(a.collect()) == sorted(b.collect())


def test_page_split_shares(spark, sf001):
    labelled = pages.page_random_split(spark, sf001).cache()
    n = labelled.count()
    for name, p in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
        share = labelled.where(F.col("split") == name).count() / n
        assert abs(share - p) <= 4 * (p * (1 - p) / n) ** 0.5


def test_minibatch_laws(spark, sf001):
    batches = digits.digit_minibatches(spark, sf001).cache()
    n = digits.digits(spark, sf001).where(F.col("split") == "train").count()
    for epoch in (0, 1, 2):
        e = batches.where(F.col("epoch") == epoch)
        assert e.count() == (n // 50) * 50
        assert e.select("image_id").distinct().count() == e.count()
        sizes = {r["count"] for r in e.groupBy("batch").count().collect()}
        assert sizes <= {50}
    again = digits.digit_minibatches(spark, sf001)
    assert sorted(again.collect()) == sorted(batches.collect())
