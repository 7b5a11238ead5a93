"""Feature engineering: missing markers, category indexes, one-hot blocks, scaling.

Scaling statistics are one aggregation whose few scalars (mean and deviation
per feature) are shipped back as literals, so the scaled table is a map-only
projection. Category indexes are computed as DataFrames and joined to the rows
(broadcast only after a size check), never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.ordering import global_rank
from sparkwright.operators.relational import broadcast_if_small


def missing_to_zero(col: str, marker: str = "?") -> Column:
    """``marker`` becomes 0.0, anything else must parse as a number or the job fails."""
    c = F.col(col)
    parsed = c.try_cast("double")
    bad = F.raise_error(F.concat(F.lit(f"column {col}: not a number or '{marker}': "), c))
    return F.when(c == F.lit(marker), F.lit(0.0)).otherwise(
        F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(parsed, bad.cast("double"))))


def frequency_index(df: DataFrame, col: str, index_col: str = "index", count_col: str = "count") -> DataFrame:
    """Index of each distinct value: most frequent first, ties by value (0-based)."""
    counts = df.groupBy(F.col(col)).agg(F.count(F.lit(1)).alias(count_col))
    ranked = global_rank(counts, [F.col(count_col).desc(), F.col(col).asc()], rank_col="_r")
    return ranked.select(col, (F.col("_r") - 1).cast("int").alias(index_col), count_col)


def value_index(df: DataFrame, col: str, index_col: str = "id") -> DataFrame:
    """Dense 0-based id of each distinct value in ascending value order."""
    ranked = global_rank(df.select(col).distinct(), [F.col(col).asc()], rank_col="_r")
    return ranked.select(col, (F.col("_r") - 1).cast("int").alias(index_col))


def one_hot(index: Column, width: int) -> Column:
    """Full-width 0/1 indicator array; a NULL index gives all zeros."""
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda i: F.when(i == index, F.lit(1.0)).otherwise(F.lit(0.0))) if width > 0 \
        else F.array().cast("array<double>")


def attach_index(df: DataFrame, col: str, index: DataFrame, index_col: str) -> DataFrame:
    """Left-join each row to its category index (the dictionary is broadcast when small)."""
    return df.join(broadcast_if_small(index.select(col, index_col)), col, "left")


def column_moments(df: DataFrame, cols: Sequence[str]) -> list[tuple[float, float]]:
    """``(mean, population deviation)`` per column from one aggregation."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return [(row[f"m{i}"], row[f"s{i}"]) for i in range(len(cols))]


def scaled(col: Column, mean: float | None, std: float | None) -> Column:
    """``(x - mean) / std``, or 0.0 when the deviation is 0 (a constant column)."""
    if not std:
        return F.lit(0.0)
    return (col - F.lit(mean)) / F.lit(std)


def standardize_array(df: DataFrame, col: str, width: int, out: str | None = None) -> DataFrame:
    """Each position of an array column scaled to zero mean and unit population variance."""
    pos = [F.col(col)[i] for i in range(width)]
    row = df.agg(*[F.avg(p).alias(f"m{i}") for i, p in enumerate(pos)],
                 *[F.stddev_pop(p).alias(f"s{i}") for i, p in enumerate(pos)]).first()
    values = [scaled(p, row[f"m{i}"], row[f"s{i}"]) for i, p in enumerate(pos)]
    return df.withColumn(out or col, F.array(*values))
