"""Summing many partial vectors without funnelling them into one task.

Per-partition partial results (Gram rows, parameter copies) are combined in a
tree: each level sums the partials of at most ``fanout`` consecutive source
partitions per key, so no group ever holds more than ``fanout`` vectors, and
the number of partials shrinks by ``fanout`` per level - the DataFrame form of
``treeAggregate``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.session import ship_package

FANOUT = 32


def _summer(keys: Sequence[str], with_part: bool):
    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(np.stack([np.asarray(v, dtype=np.float64) for v in pdf["values"]]), axis=0)
        out = {k: [pdf[k].iloc[0]] for k in keys}
        if with_part:
            out = {"part": [int(pdf["part"].iloc[0])], **out}
        out["values"] = [total]
        return pd.DataFrame(out)

    return combine


def tree_reduce(partials: DataFrame, keys: Sequence[str], parts: int, fanout: int = FANOUT) -> DataFrame:
    """Sum ``(part, keys..., values)`` partials in tree levels until at most ``fanout`` parts remain.

    ``parts`` is the number of distinct ``part`` ids (source partitions). The
    result has the same columns; each key has at most ``fanout`` rows left.
    """
    ship_package(partials.sparkSession)
    keys = list(keys)
    types = dict(partials.dtypes)
    key_schema = ", ".join(f"{k} {types[k]}" for k in keys)
    level, n = partials, parts
    while n > fanout:
        level = (level.withColumn("part", (F.col("part") / F.lit(fanout)).cast("int"))
                 .groupBy("part", *keys)
                 .applyInPandas(_summer(keys, True), f"part int, {key_schema}, values array<double>"))
        n = math.ceil(n / fanout)
    return level


def tree_sum(partials: DataFrame, keys: Sequence[str], parts: int, fanout: int = FANOUT) -> DataFrame:
    """Element-wise sums of ``values`` per ``keys`` from ``(part, keys..., values)`` rows."""
    keys = list(keys)
    types = dict(partials.dtypes)
    key_schema = ", ".join(f"{k} {types[k]}" for k in keys)
    level = tree_reduce(partials, keys, parts, fanout)
    return level.groupBy(*keys).applyInPandas(_summer(keys, False), f"{key_schema}, values array<double>")
