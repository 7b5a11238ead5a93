import numpy as np
import pytest

from sparkwright.models import linear
from sparkwright.plans import housing


@pytest.fixture()
def three_points(spark):
    return spark.createDataFrame([(0.0, 4.0), (1.0, 7.0), (2.0, 10.0)], "x double, y double")


def test_closed_form_goldens(three_points):
    g = linear.gram(three_points, ["x"], "y")
    assert linear.solve_ridge(g) == pytest.approx([4.0, 3.0])
    assert linear.solve_ridge(g, 1.0) == pytest.approx([5.0, 2.0])
    assert linear.solve_elastic_net(g, 0.15, 1.0) == pytest.approx([4.225, 2.775])
    theta, _ = linear.gradient_descent(g, np.zeros(2), 0.1, 1, scale=1.0)
    assert theta == pytest.approx([0.7, 0.9])


def _numpy_data(spark, root, scale=False):
    pdf = housing.complete_blocks(spark, root).toPandas()
    x = np.column_stack([pdf[c] for c in housing.HOUSING_FEATURES]).astype(float)
    if scale:
        x = (x - x.mean(0)) / x.std(0)
    return np.column_stack([np.ones(len(pdf)), x]), pdf[housing.TARGET].to_numpy(float)


def test_normal_equation_and_ridge_match_numpy(spark, sf001):
    x, y = _numpy_data(spark, sf001)
    got = np.array([r.coefficient for r in housing.housing_normal_equation(spark, sf001).collect()])
    assert got == pytest.approx(np.linalg.lstsq(x, y, rcond=None)[0], rel=1e-6, abs=1e-8)
    ridge = np.array([r.coefficient for r in housing.housing_ridge(spark, sf001).collect()])
    assert ridge == pytest.approx(np.linalg.solve(x.T @ x + np.diag([0] + [1] * 8), x.T @ y), rel=1e-6, abs=1e-8)


def test_lasso_optimality(spark, sf001):
    x, y = _numpy_data(spark, sf001)
    w = np.array([r.coefficient for r in housing.housing_lasso(spark, sf001).collect()])
    grad = x.T @ (x @ w - y) / len(y)
    assert abs(grad[0]) < 1e-6
    for j in range(1, 9):
        if w[j] != 0:
            assert grad[j] + 0.15 * np.sign(w[j]) == pytest.approx(0, abs=1e-5)
        else:
            assert abs(grad[j]) <= 0.15 + 1e-6


def test_descent_laws(spark, sf001):
    x, y = _numpy_data(spark, sf001, scale=True)
    ls = np.mean((x @ np.linalg.lstsq(x, y, rcond=None)[0] - y) ** 2)
    hist = [r.mse for r in housing.housing_gradient_descent(spark, sf001).orderBy("epoch").collect()]
    assert all(b <= a + 1e-12 for a, b in zip(hist, hist[1:]))
    assert hist[-1] <= 1.05 * ls
    mom = [r.mse for r in housing.housing_momentum_descent(spark, sf001).orderBy("epoch").collect()]
    assert mom[-1] <= 1.01 * ls
    sgd = np.array([r.coefficient for r in housing.housing_sgd(spark, sf001).collect()])
    assert np.mean((x @ sgd - y) ** 2) <= 1.05 * ls


def test_penalized_sgd_objectives(spark, sf001):
    x, y = _numpy_data(spark, sf001, scale=True)
    rows = housing.housing_penalized_sgd(spark, sf001).collect()
    g = linear.Gram([], np.block([[x.T @ x, (x.T @ y)[:, None]], [(y @ x)[None, :], np.array([[y @ y]])]]))
    a = 1e-4
    for name, l1, l2 in housing.SGD_PENALTIES:
        th = np.array([r.coefficient for r in rows if r.penalty == name])

        def objective(t):
            return 0.5 * np.mean((x @ t - y) ** 2) + a * (l1 * np.abs(t[1:]).sum() + l2 * 0.5 * (t[1:] ** 2).sum())

        exact = linear.solve_elastic_net(g, a * (l1 + l2), l1 / (l1 + l2))
        assert objective(th) <= 1.01 * objective(exact)
