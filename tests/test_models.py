import math

import pytest
from pyspark.sql import functions as F

from sparkwright.models.linear import fit_line_methods
from sparkwright.models.trees import tree_curve
from sparkwright.plans import flowers, pages


def test_flower_models(spark, sf001):
    rows = flowers.flower_tree_classifier(spark, sf001).collect()
    assert rows and all(r.correct == (r.prediction == r.species) for r in rows)
    curve = flowers.flower_tree_depth_curve(spark, sf001).collect()
    assert [r.max_depth for r in sorted(curve)] == list(range(1, 15))
    assert all(r.error_rate == pytest.approx(1 - r.accuracy) for r in curve)
    grid = flowers.flower_logistic_grid_search(spark, sf001).collect()
    assert len(grid) == 9
    for r in grid:
        assert r.rank == 1 + sum(o.mean_accuracy > r.mean_accuracy for o in grid)


def test_line_fits_recover_planted_line(spark):
    from sparkwright.functions.random import standard_normal, uniform

    pts = spark.range(20000).select((F.lit(2.0) * uniform("x", "id")).alias("x"), "id")
    pts = pts.select("x", (F.lit(4.0) + F.lit(3.0) * F.col("x") + standard_normal("e", "id")).alias("y"))
    fits = {r.method: (r.intercept, r.slope) for r in fit_line_methods(pts).collect()}
    for method, (b, w) in fits.items():
        target = (4.45, 2.55) if method == "lasso" else (4.0, 3.0)
        assert abs(b - target[0]) < 0.1 and abs(w - target[1]) < 0.1, method


def test_tree_curve_laws(spark):
    from sparkwright.functions.random import uniform

    pts = spark.range(5000).select((F.lit(-3.0) + F.lit(6.0) * uniform("x", "id")).alias("x"), "id")
    pts = pts.select("x", (F.sin("x") + F.lit(0.05) * uniform("y", "id")).alias("y"))
    curve = tree_curve(pts, "x", "y", [2, 4, 6], -3.0, 3.0, 50).collect()
    assert len(curve) == 150
    for d in (2, 4, 6):
        assert len({r.prediction for r in curve if r.max_depth == d}) <= 2 ** d
    assert max(abs(r.prediction - math.sin(r.x) - 0.025) for r in curve if r.max_depth == 6) < 0.2


def test_digit_models_learn_and_restore(spark, data_dir):
    from sparkwright.plans import digit_models

    root = f"{data_dir}/sf0.1"
    matrix = digit_models.digits_confusion_matrix(spark, root).toPandas()
    assert len(matrix) == 100
    assert matrix[matrix.label == matrix.prediction].images.sum() >= 0.85 * matrix.images.sum() > 0
    restored = digit_models.digits_model_restore_score(spark, root).toPandas()
    assert (restored.label == restored.prediction).mean() >= 0.85
    assert restored[restored.label == restored.prediction].in_top_3.all()
    fixed = digit_models.digits_fixed_layer_scoring(spark, root).limit(20).toPandas()
    assert all(len(x) == 10 and int(p) == max(range(10), key=lambda i: x[i]) for x, p in zip(fixed.logits, fixed.prediction))
