"""Sparse products, recommendations and the item catalogue."""

import pytest
from conftest import assert_matches_sql, rows

from sparkwright.operators.matrices import matrix_multiply
from sparkwright.plans import key_value
from sparkwright.plans import recommendations as rec


def lines(spark, tmp_path, *texts, name="user_history.csv"):
    """A table folder holding these made-up lines."""
    table = spark.createDataFrame([(i, name, t) for i, t in enumerate(texts)], "line_id long, file_name string, line string")
    table.write.parquet(f"{tmp_path}/kv_lines.parquet")
    return str(tmp_path)


def test_wide_inner_indices_are_dealt_out(spark):
    cells = [(i, k, i + k + 1.0) for i in range(30) for k in range(3) if k == 0 or i % 5 == k]
    a = spark.createDataFrame(cells, "i int, j int, v double")
    want = {}
    for i, k, v in cells:
        for j, m, w in cells:
            if k == m:
                want[i, j] = want.get((i, j), 0) + v * w
    b = a.selectExpr("j as i", "i as j", "v")
    for part in (1000, 4):
        assert {(r.i, r.j): r.v for r in matrix_multiply(a, b, part_rows=part).collect()} == pytest.approx(want)


def test_recommendations_of_three_users(spark, tmp_path):
    root = lines(spark, tmp_path, "u1\tz\n", "u1\tb,a,,a\r\n", "u2\tb,c", "u3\ta,c", "u4\t", "u5")
    want = [("u1", 1, "c", 2), ("u2", 1, "a", 2), ("u3", 1, "b", 2)]
    assert rows(rec.user_item_recommendations(spark, root).collect()) == want
    assert rows(rec.user_item_recommendations(spark, root, lambda history: filter(None, history.split(",")) if history else ()).collect()) == want


def test_hidden_item_of_three_users(spark, tmp_path):
    root = lines(spark, tmp_path, "u1\ta,b", "u2\tb,a", "u3\tc,b", "u4\tonly", "u5\tx,y")
    got = {r.user: tuple(r)[1:] for r in rec.recommendation_hit_test(spark, root).collect()}
    assert got == {"u1": ("b", 1, 1), "u2": ("a", 1, 1), "u3": ("b", None, 2), "u5": ("y", None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(rec.user_item_recommendations(spark, root), rec.USER_ITEM_RECOMMENDATIONS_SQL, root)
    assert_matches_sql(rec.recommendation_hit_test(spark, root), rec.RECOMMENDATION_HIT_TEST_SQL, root)
    assert_matches_sql(key_value.item_catalogue_load(spark, root), key_value.ITEM_CATALOGUE_LOAD_SQL, root)


def test_unusable_item_lines_are_set_aside(spark, tmp_path):
    good = ["k\tT \tCafÉ\t1.50\r\n", "k\tnew\tA\t2\n", "m\t\t\t0"]
    bad = ["k\tlater\tA\t1e3", "k\tx\t1", "\tx\tA\t1", "k\tx\tA\t.5", "k\tx\tA\t1\n\n", "", "k\tx\tA\t1\t"]
    root = lines(spark, tmp_path, *good, *bad, name="item_list.csv")
    got = key_value.item_catalogue_load(spark, root, quarantine=f"{tmp_path}/bad")
    assert rows(got.collect()) == [("k", "new", "a", 2.0, 1), ("m", "", "", 0.0, 2)]
    aside = spark.read.parquet(f"{tmp_path}/bad").collect()
    assert {r.line_id for r in aside} == set(range(3, 10)) and all(r.reason for r in aside)
