"""Array-column expressions for vectors stored as ``array<double>`` (JVM-side higher-order functions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def add_bias(features: Column | str, value: float = 1.0) -> Column:
    """Prepend a constant (the intercept column) to a feature array."""
    return F.array_prepend(_c(features), F.lit(float(value)))


def softmax(logits: Column | str) -> Column:
    """Class probabilities, computed stably as ``exp(x - max) / sum``."""
    x = _c(logits)
    shifted = F.transform(x, lambda v: F.exp(v - F.array_max(x)))
    total = F.aggregate(shifted, F.lit(0.0), lambda a, v: a + v)
    return F.transform(shifted, lambda v: v / total)


def argmax(values: Column | str) -> Column:
    """0-based position of the largest value, the first one on ties."""
    x = _c(values)
    return (F.array_position(x, F.array_max(x)) - 1).cast("int")


def in_top_k(logits: Column | str, label: Column | str, k: int) -> Column:
    """True when fewer than ``k`` logits are strictly above the label's logit (ties are hits)."""
    x = _c(logits)
    target = F.get(x, _c(label))
    return F.size(F.filter(x, lambda v: v > target)) < k


def log_softmax_loss(logits: Column | str, label: Column | str) -> Column:
    """``-ln p(label)`` from logits by log-sum-exp (never the log of 0)."""
    x = _c(logits)
    m = F.array_max(x)
    lse = m + F.log(F.aggregate(x, F.lit(0.0), lambda a, v: a + F.exp(v - m)))
    return lse - F.get(x, _c(label))


def relu_units(features: Column | str, weights: list[list[float]], biases: list[float]) -> Column:
    """Sum over units ``u`` of ``max(x . w_u + b_u, 0)`` for a small fixed set of units."""
    x = _c(features)
    total = None
    for w, b in zip(weights, biases):
        dot = F.aggregate(F.zip_with(x, F.array(*[F.lit(float(v)) for v in w]), lambda a, c: a * c),
                          F.lit(0.0), lambda acc, v: acc + v)
        unit = F.greatest(dot + F.lit(float(b)), F.lit(0.0))
        total = unit if total is None else total + unit
    return total


def dropout(values: Column | str, keep: float, seed: int | str, key: Column | str, step: int = 0) -> Column:
    """Zero each element with probability ``1 - keep`` and scale survivors by ``1/keep``.

    The keep decision is a hash of the seed, the row key, the step and the
    element position, so it is reproducible and partition-independent.
    ``keep = 1`` returns the values unchanged (scoring).
    """
    x = _c(values)
    if keep >= 1.0:
        return x
    k = _c(key)

    def keep_or_drop(v, i):
        h = F.xxhash64(F.lit(f"{seed}:{step}"), k, i)
        u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
        return F.when(u < F.lit(keep), v / F.lit(keep)).otherwise(F.lit(0.0))

    return F.transform(x, keep_or_drop)
