"""Reproducible randomness from row content.

Every draw is a pure function of a seed and some row columns, so results do
not depend on partitioning, task retries or execution order - a lost executor
recomputes exactly the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def uniform(seed: int | str, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) hashed from ``seed`` and ``cols`` (53 bits)."""
    h = F.xxhash64(F.lit(str(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def standard_normal(seed: int | str, *cols: Column | str) -> Column:
    """A standard normal draw by the Box-Muller transform of two hashed uniforms."""
    u1 = F.lit(1.0) - uniform(f"{seed}:n1", *cols)   # in (0, 1]
    u2 = uniform(f"{seed}:n2", *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def poisson(mean: float, seed: int | str, *cols: Column | str) -> Column:
    """A Poisson(mean) count by inverting the CDF at a hashed uniform.

    The CDF is tabulated until its tail falls below 2^-53, the resolution of
    the uniform, so the inversion is exact at that resolution.
    """
    u = uniform(seed, *cols)
    cdf, p, k = 0.0, math.exp(-mean), 0
    expr = None
    while True:
        cdf += p
        cond = u < F.lit(cdf)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
        if 1.0 - cdf < 1.0 / _TWO_POW_53 or k > 200:
            break
        k += 1
        p *= mean / k
    return expr.otherwise(F.lit(k + 1))
