"""Least-squares models from sufficient statistics, and stochastic gradient fits.

Every quadratic-loss fit here needs only the cross-product (Gram) matrix of
``[1, x_1..x_d, y]``: one distributed aggregation with map-side partial sums.
The solve or the descent iterations then run on a (d+2) x (d+2) matrix on the
driver, so their cost does not grow with the rows.

The gradient of a mini-batch needs only that batch's matrix, so stochastic fits deal
the rows into many small groups, build the matrices of all groups in one aggregation
and draw groups for every step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.random import uniform
from sparkwright.operators.features import column_moments, scaled

INTERCEPT = "intercept"
# Groups that stochastic fits deal the rows into, and their fewest steps an epoch.
ROW_GROUPS, EPOCH_STEPS = 1024, 100


@dataclass
class Gram:
    """``G = Z'Z`` for ``Z = [1, features..., target]``."""

    names: list[str]
    matrix: np.ndarray

    @property
    def n(self) -> float:
        return float(self.matrix[0, 0])

    @property
    def xtx(self) -> np.ndarray:
        return self.matrix[:-1, :-1]

    @property
    def xty(self) -> np.ndarray:
        return self.matrix[:-1, -1]

    @property
    def yty(self) -> float:
        return float(self.matrix[-1, -1])

    def mse(self, theta: np.ndarray) -> float:
        """Mean squared error of ``X theta`` (``theta`` includes the intercept)."""
        return float((theta @ self.xtx @ theta - 2 * theta @ self.xty + self.yty) / self.n)


def gram_columns(features: Sequence[str], target: str) -> list[str]:
    return ["bias", *features, target]


def gram_sums(df: DataFrame, features: Sequence[str], target: str, *by: Column) -> DataFrame:
    """``sum(z_i * z_j)`` for ``i <= j``, over all rows or per group (one aggregation, partial sums per task)."""
    names = gram_columns(features, target)
    cols = [F.lit(1.0)] + [F.col(c).cast("double") for c in [*features, target]]
    sums = [F.sum(cols[i] * cols[j]).alias(f"g_{i}_{j}") for i in range(len(names)) for j in range(i, len(names))]
    return df.groupBy(*by).agg(*sums)


def gram_table(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """The full symmetric matrix as rows ``row_name, col_name, value``."""
    names = gram_columns(features, target)
    sums = gram_sums(df, features, target)
    cells = [F.struct(F.lit(names[i]).alias("row_name"), F.lit(names[j]).alias("col_name"),
                      F.col(f"g_{min(i, j)}_{max(i, j)}").alias("value"))
             for i in range(len(names)) for j in range(len(names))]
    return sums.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def gram(df: DataFrame, features: Sequence[str], target: str) -> Gram:
    """Collect the Gram matrix (parameter-sized) to the driver."""
    names = gram_columns(features, target)
    return Gram(names, _symmetric(gram_sums(df, features, target).first(), len(names)))


def _symmetric(row: Row, k: int) -> np.ndarray:
    m = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            m[i, j] = m[j, i] = row[f"g_{i}_{j}"] or 0.0
    return m


def solve_ridge(g: Gram, alpha: float = 0.0) -> np.ndarray:
    """Minimise ``SSE + alpha * |w|^2`` with an unpenalised intercept (``alpha = 0``: OLS)."""
    a = g.xtx.copy()
    d = np.ones(a.shape[0])
    d[0] = 0.0
    a += alpha * np.diag(d)
    return np.linalg.solve(a, g.xty)


def solve_elastic_net(g: Gram, alpha: float, l1_ratio: float, tol: float = 1e-14,
                      max_sweeps: int = 200_000) -> np.ndarray:
    """Minimise ``SSE/(2n) + alpha*r*|w|_1 + alpha*(1-r)/2*|w|^2`` (intercept unpenalised).

    Cyclic coordinate descent in covariance form on the centred statistics;
    coordinates are scaled to unit variance internally so convergence does not
    depend on feature units. ``l1_ratio = 1`` is the lasso.
    """
    n = g.n
    mean = g.matrix[0, :] / n
    cov = g.matrix / n - np.outer(mean, mean)
    c = cov[1:-1, 1:-1]
    cy = cov[1:-1, -1]
    sd = np.sqrt(np.clip(np.diag(c), 0, None))
    sd[sd == 0] = 1.0
    cs = c / np.outer(sd, sd)
    cys = cy / sd
    l1 = alpha * l1_ratio / sd
    l2 = alpha * (1 - l1_ratio) / sd ** 2
    v = np.zeros(len(cys))
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(len(v)):
            rho = cys[j] - cs[j] @ v + cs[j, j] * v[j]
            new = np.sign(rho) * max(abs(rho) - l1[j], 0.0) / (cs[j, j] + l2[j]) if cs[j, j] + l2[j] > 0 else 0.0
            delta = max(delta, abs(new - v[j]))
            v[j] = new
        if delta < tol:
            break
    w = v / sd
    intercept = mean[-1] - mean[1:-1] @ w
    return np.concatenate([[intercept], w])


def gradient_descent(g: Gram, theta0: np.ndarray, rate: float, steps: int, scale: float = 2.0,
                     momentum: float = 0.0, log_every: int = 100) -> tuple[np.ndarray, list[tuple[int, float]]]:
    """Full-batch descent ``theta -= rate * v``, ``v = momentum * v + (scale/m) X'(X theta - y)``.

    Returns the final parameters and ``(step, mse before that step)`` every
    ``log_every`` steps.
    """
    theta = np.array(theta0, dtype=float)
    v = np.zeros_like(theta)
    history = []
    for step in range(steps):
        if step % log_every == 0:
            history.append((step, g.mse(theta)))
        grad = scale / g.n * (g.xtx @ theta - g.xty)
        v = momentum * v + grad
        theta = theta - rate * v
    return theta, history


def coefficient_frame(spark: SparkSession, names: Sequence[str], theta: np.ndarray,
                      name_col: str = "feature") -> DataFrame:
    """Parameter-sized result rows ``feature, coefficient``."""
    return spark.createDataFrame([(n, float(t)) for n, t in zip(names, theta)],
                                 f"{name_col} string, coefficient double")


def standardized(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> tuple[DataFrame, list]:
    """Features scaled to zero mean and unit population variance, plus the moments used."""
    moments = column_moments(df, features)
    out = df.select(*keep, *[scaled(F.col(c).cast("double"), m, s).alias(c)
                             for c, (m, s) in zip(features, moments)])
    return out, moments


def sgd_fit(df: DataFrame, features: Sequence[str], target: str, epochs: int = 50, batch_size: int = 32,
            t0: float = 5.0, t1: float | None = 50.0, l1: float = 0.0, l2: float = 0.0, seed: int = 42,
            theta0: np.ndarray | None = None) -> np.ndarray:
    """Mini-batch SGD for ``mean (x.theta - y)^2 + l2*|w|^2 + l1*|w|_1`` (intercept unpenalised).

    Rows fall into ``ROW_GROUPS`` groups by a hash of their values. Each step draws whole
    groups with replacement, as many as hold about ``batch_size`` rows (at least one), and
    follows their gradient. The rate is ``t0 / (t + t1)`` with ``t`` the step count (the
    constant ``t0`` when ``t1`` is None), and L1 is applied by soft thresholding. An epoch
    draws as many rows as there are, in at least ``EPOCH_STEPS`` steps. The result is the
    mean over the second half of all steps (Polyak averaging), which removes most of the
    gradient noise. Rows with a null in any column are left out; without rows the start
    values (zeros) return.
    """
    columns = [*features, target]
    data = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    group = F.floor(uniform(seed, *columns) * ROW_GROUPS).alias("row_group")
    rows = gram_sums(data, features, target, group).orderBy("row_group").collect()
    theta = np.zeros(len(features) + 1) if theta0 is None else np.array(theta0, dtype=float)
    if not rows:
        return theta
    groups = np.stack([_symmetric(r, len(columns) + 1) for r in rows])
    n = groups[:, 0, 0].sum()
    drawn = max(1, round(batch_size * len(groups) / n))
    steps = max(EPOCH_STEPS, round(len(groups) / drawn))
    random = np.random.default_rng(seed)
    weights = np.arange(len(theta)) > 0
    mean, t = np.zeros_like(theta), 0
    for epoch in range(epochs):
        picks = random.integers(0, len(groups), (steps, drawn))
        for batch in (groups[p].sum(axis=0) for p in picks):
            rate = t0 if t1 is None else t0 / (t + t1)
            gradient = 2 / batch[0, 0] * (batch[:-1, :-1] @ theta - batch[:-1, -1])
            theta = theta - rate * (gradient + 2 * l2 * weights * theta)
            if l1:
                theta = np.where(weights, np.sign(theta) * np.maximum(np.abs(theta) - rate * l1, 0), theta)
            t += 1
            late = t - epochs * steps // 2
            if late > 0:
                mean += (theta - mean) / late
    return mean


def fit_line_methods(points: DataFrame, x: str = "x", y: str = "y", ridge_alpha: float = 1.0,
                     lasso_alpha: float = 0.15, enet_alpha: float = 1e-4, enet_l1_ratio: float = 0.15,
                     gd_rate: float = 0.1, gd_steps: int = 1000, sgd_epochs: int = 500,
                     sgd_batch: int = 32) -> DataFrame:
    """Intercept and slope of a line by six methods: ``method, intercept, slope``.

    ols, ridge (``SSE + alpha w^2``), lasso and elastic net (``SSE/2n`` plus
    penalties) and full-batch descent from 0 (gradient ``X'(X theta - y)/m``)
    all work on one Gram matrix; sgd (rate ``5/(t+50)``) draws groups of rows.
    """
    spark = points.sparkSession
    data = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna().cache()
    g = gram(data, ["x"], "y")
    fits = [("ols", solve_ridge(g)), ("ridge", solve_ridge(g, ridge_alpha)),
            ("lasso", solve_elastic_net(g, lasso_alpha, 1.0)),
            ("elastic_net", solve_elastic_net(g, enet_alpha, enet_l1_ratio)),
            ("batch_gd", gradient_descent(g, np.zeros(2), gd_rate, gd_steps, scale=1.0)[0]),
            ("sgd", sgd_fit(data, ["x"], "y", epochs=sgd_epochs, batch_size=sgd_batch))]
    data.unpersist()
    return spark.createDataFrame([(m, float(t[0]), float(t[1])) for m, t in fits],
                                 "method string, intercept double, slope double")
