"""Jobs over census blocks (``house_blocks``): least squares, penalised fits,
gradient descent and scaling for the median house value.

Rows with a NULL in any of the eight features are left out of every fit.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.models import linear
from sparkwright.session import fresh_dir
from sparkwright.sources.tables import HOUSING_FEATURES, read_table

log = logging.getLogger(__name__)

TARGET = "med_house_val"
COEFFICIENT_NAMES = [linear.INTERCEPT, *HOUSING_FEATURES]
DESCENT_SEED = 42


def blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "house_blocks")


def complete_blocks(spark: SparkSession, root: str) -> DataFrame:
    return blocks(spark, root).dropna(subset=HOUSING_FEATURES)


def housing_gram_matrix(spark: SparkSession, root: str) -> DataFrame:
    """``Z'Z`` for ``Z = [bias, eight features, target]`` as 100 rows."""
    return linear.gram_table(complete_blocks(spark, root), HOUSING_FEATURES, TARGET)


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in HOUSING_FEATURES)
_GRAM_NAMES = ["bias", *HOUSING_FEATURES, TARGET]
_GRAM_EXPR = {n: ("1.0" if n == "bias" else n) for n in _GRAM_NAMES}
HOUSING_GRAM_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS row_name, '{b}' AS col_name, sum({_GRAM_EXPR[a]} * {_GRAM_EXPR[b]})::DOUBLE AS value "
    f"FROM house_blocks WHERE {_COMPLETE}" for a in _GRAM_NAMES for b in _GRAM_NAMES)


def ols_coefficients(spark: SparkSession, root: str) -> np.ndarray:
    return linear.solve_ridge(linear.gram(complete_blocks(spark, root), HOUSING_FEATURES, TARGET), 0.0)


def housing_normal_equation(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary least squares with an intercept: ``theta = (X'X)^-1 X'y``."""
    return linear.coefficient_frame(spark, COEFFICIENT_NAMES, ols_coefficients(spark, root))


def housing_ols_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every block scored by the least-squares fit, with its residual.

    The nine coefficients are literals in a map-only projection; prediction and
    residual are NULL when a feature is NULL. MSE and RMSE over the complete
    rows are logged.
    """
    theta = ols_coefficients(spark, root)
    pred = F.lit(float(theta[0]))
    for c, w in zip(HOUSING_FEATURES, theta[1:]):
        pred = pred + F.lit(float(w)) * F.col(c)
    scored = blocks(spark, root).select("block_id", pred.alias("prediction"),
                                        (F.col(TARGET) - pred).alias("residual"))
    mse = scored.agg(F.avg(F.col("residual") ** 2)).first()[0]
    log.info("housing least squares: mse=%s rmse=%s", mse, None if mse is None else mse ** 0.5)
    return scored


def housing_standardize(spark: SparkSession, root: str) -> DataFrame:
    """The eight features scaled to zero mean and unit population variance."""
    out, _ = linear.standardized(complete_blocks(spark, root), HOUSING_FEATURES, keep=["block_id"])
    return out


HOUSING_STANDARDIZE_SQL = (
    "WITH b AS (SELECT * FROM house_blocks WHERE " + _COMPLETE + "), s AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in HOUSING_FEATURES)
    + " FROM b) SELECT block_id, "
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in HOUSING_FEATURES)
    + " FROM b, s")


def scaled_gram(spark: SparkSession, root: str) -> linear.Gram:
    """Gram matrix of ``[1, standardized features, target]``."""
    scaled_df, _ = linear.standardized(complete_blocks(spark, root), HOUSING_FEATURES, keep=[TARGET])
    return linear.gram(scaled_df, HOUSING_FEATURES, TARGET)


def _descent(spark: SparkSession, root: str, momentum: float, steps: int = 10_000, rate: float = 0.01,
             seed: int = DESCENT_SEED, coefficients_path: str | None = None) -> DataFrame:
    g = scaled_gram(spark, root)
    start = np.random.default_rng(seed).uniform(-1.0, 1.0, size=len(COEFFICIENT_NAMES))
    theta, history = linear.gradient_descent(g, start, rate, steps, scale=2.0, momentum=momentum)
    path = coefficients_path or fresh_dir(spark, "housing-descent-coefficients")
    linear.coefficient_frame(spark, COEFFICIENT_NAMES, theta).write.parquet(path)
    log.info("descent coefficients written to %s; final mse=%s; least-squares mse=%s",
             path, g.mse(theta), g.mse(linear.solve_ridge(g)))
    return spark.createDataFrame([(int(e), float(m)) for e, m in history], "epoch int, mse double")


def housing_gradient_descent(spark: SparkSession, root: str) -> DataFrame:
    """Full-batch descent on standardized features, 10,000 steps at rate 0.01; MSE every 100 steps.

    One pass over the rows builds the scaled Gram matrix; every step then
    costs a 9 x 9 product. The final coefficients are written as Parquet.
    """
    return _descent(spark, root, momentum=0.0)


def housing_momentum_descent(spark: SparkSession, root: str) -> DataFrame:
    """Momentum descent (0.9) on standardized features at rate 0.01; MSE every 100 steps."""
    return _descent(spark, root, momentum=0.9)


def housing_sgd(spark: SparkSession, root: str, epochs: int = 50, batch_size: int = 64) -> DataFrame:
    """Mini-batch SGD with rate ``5 / (t + 50)`` on standardized features."""
    scaled_df, _ = linear.standardized(complete_blocks(spark, root), HOUSING_FEATURES, keep=[TARGET])
    theta = linear.sgd_fit(scaled_df, HOUSING_FEATURES, TARGET, epochs=epochs, batch_size=batch_size)
    return linear.coefficient_frame(spark, COEFFICIENT_NAMES, theta)


def _penalised(spark: SparkSession, root: str, alpha: float, l1_ratio: float) -> DataFrame:
    g = linear.gram(complete_blocks(spark, root), HOUSING_FEATURES, TARGET)
    return linear.coefficient_frame(spark, COEFFICIENT_NAMES, linear.solve_elastic_net(g, alpha, l1_ratio))


def housing_ridge(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Minimise ``SSE + alpha * sum(w^2)``; intercept unpenalised; exact solve."""
    g = linear.gram(complete_blocks(spark, root), HOUSING_FEATURES, TARGET)
    return linear.coefficient_frame(spark, COEFFICIENT_NAMES, linear.solve_ridge(g, alpha))


def housing_lasso(spark: SparkSession, root: str, alpha: float = 0.15) -> DataFrame:
    """Minimise ``SSE/(2n) + alpha * sum|w|`` by coordinate descent on the Gram matrix."""
    return _penalised(spark, root, alpha, 1.0)


def housing_elastic_net(spark: SparkSession, root: str, alpha: float = 1e-4, l1_ratio: float = 0.15) -> DataFrame:
    """Minimise ``SSE/(2n) + a*r*sum|w| + a*(1-r)/2*sum w^2``."""
    return _penalised(spark, root, alpha, l1_ratio)


# Penalty mixes of the stochastic fits: (name, L1 weight, L2 weight) of R(w).
SGD_PENALTIES = [("l2", 0.0, 1.0), ("l1", 1.0, 0.0), ("elasticnet", 0.15, 0.85)]


def housing_penalized_sgd(spark: SparkSession, root: str, alpha: float = 1e-4, epochs: int = 100,
                          batch_size: int = 64, rate: float = 0.05) -> DataFrame:
    """Stochastic fits of ``mean(r^2)/2 + alpha * R(w)`` for L2, L1 and elastic-net ``R``.

    Averaged SGD: a constant ``rate`` with the later iterates averaged, the usual
    choice for least squares.
    """
    scaled_df, _ = linear.standardized(complete_blocks(spark, root), HOUSING_FEATURES, keep=[TARGET])
    scaled_df = scaled_df.cache()
    rows = []
    for name, l1w, l2w in SGD_PENALTIES:
        # Doubling the objective gives mean(r^2) + 2*alpha*R(w), the form the solver takes.
        theta = linear.sgd_fit(scaled_df, HOUSING_FEATURES, TARGET, epochs=epochs, batch_size=batch_size,
                               t0=rate, t1=None, l1=2 * alpha * l1w, l2=alpha * l2w)
        rows += [(name, n, float(t)) for n, t in zip(COEFFICIENT_NAMES, theta)]
    scaled_df.unpersist()
    return spark.createDataFrame(rows, "penalty string, feature string, coefficient double")
