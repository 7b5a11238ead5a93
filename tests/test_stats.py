import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from sparkwright.operators import stats
from sparkwright.operators.ordering import running_totals
from sparkwright.plans import digits, flowers, housing, pages

SQL_CASES = [
    (flowers.species_counts, flowers.SPECIES_COUNTS_SQL),
    (flowers.species_entropy, flowers.SPECIES_ENTROPY_SQL),
    (flowers.petal_information_gain, flowers.PETAL_INFORMATION_GAIN_SQL),
    (flowers.flower_split_gains, flowers.FLOWER_SPLIT_GAINS_SQL),
    (flowers.flower_best_split, flowers.FLOWER_BEST_SPLIT_SQL),
    (pages.page_records_clean, pages.PAGE_RECORDS_CLEAN_SQL),
    (pages.page_category_index, pages.PAGE_CATEGORY_INDEX_SQL),
    (pages.page_category_dictionary, pages.PAGE_CATEGORY_DICTIONARY_SQL),
    (pages.page_features, pages.PAGE_FEATURES_SQL),
    (pages.page_category_entropy, pages.PAGE_CATEGORY_ENTROPY_SQL),
    (pages.page_news_auc_hard, pages.PAGE_NEWS_AUC_HARD_SQL),
    (pages.page_score_auc, pages.PAGE_SCORE_AUC_SQL),
    (housing.housing_gram_matrix, housing.HOUSING_GRAM_MATRIX_SQL),
    (housing.housing_standardize, housing.HOUSING_STANDARDIZE_SQL),
    (digits.digit_pixel_summary, digits.DIGIT_PIXEL_SUMMARY_SQL),
    (digits.digit_pixel_histogram, digits.DIGIT_PIXEL_HISTOGRAM_SQL),
    (digits.digit_max_pool, digits.DIGIT_MAX_POOL_SQL),
    (digits.digit_box_filter, digits.DIGIT_BOX_FILTER_SQL),
    (digits.photo_max_pool, digits.PHOTO_MAX_POOL_SQL),
    (digits.photo_line_feature_maps, digits.PHOTO_LINE_FEATURE_MAPS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_odd_tables_match_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_entropy_and_best_split_goldens(spark):
    df = spark.createDataFrame([(float(x), y) for x, y in zip(range(1, 7), [0, 0, 1, 1, 2, 2])], "x double, y int")
    assert stats.entropy(df, "y").first()["entropy"] == pytest.approx(1.584963, abs=1e-6)
    best = stats.best_split(stats.split_gains(df, ["x"], "y")).collect()
    assert [(r.threshold, round(r.gain, 6)) for r in best] == [(3.0, 0.918296)]
    none = spark.createDataFrame([(1.0, 0), (2.0, 0)], "x double, y int")
    assert stats.best_split(stats.split_gains(none, ["x"], "y")).count() == 0


def test_running_totals_match_pandas(spark):
    pdf = pd.DataFrame({"g": [i % 3 for i in range(500)], "k": [(i * 7919) % 1000 for i in range(500)],
                        "v": [i % 11 for i in range(500)]})
    df = spark.createDataFrame(pdf)
    got = running_totals(df, [F.col("k").asc()], ["v"], partition_by=["g"], num_ranges=5).toPandas()
    want = pdf.sort_values(["g", "k"]).assign(v_before=lambda d: d.groupby("g")["v"].cumsum() - d["v"])
    merged = got.merge(want, on=["g", "k", "v"], suffixes=("", "_want"))
    assert len(merged) == 500
    assert (merged["v_before"] == merged["v_before_want"]).all()


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 10, 10, 5]], "c int")
    got = [(r.bin, r.rows) for r in stats.equal_width_histogram(df, "c", 10).orderBy("bin").collect()]
    assert got == [(0, 1)] + [(b, 0) for b in range(1, 5)] + [(5, 1)] + [(b, 0) for b in range(6, 9)] + [(9, 2)]
    same = spark.createDataFrame([(3,), (3,)], "c int")
    assert [r.rows for r in stats.equal_width_histogram(same, "c", 10).orderBy("bin").collect()] == [2] + [0] * 9


def test_gain_without_labels_is_zero(spark):
    from sparkwright.operators import stats

    for table in (spark.range(3), spark.range(0)):
        row = stats.information_gain(table.selectExpr("id", "cast(null as string) as label"), "label", F.col("id") < 2).first()
        assert tuple(row) == (0, 0, 0.0)
