"""Matrices stored as coordinate tables ``(i, j, v)``: products and transposes.

A product joins on the inner index and sums per output cell, so neither
operand has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.relational import broadcast_if_small

# Entries of an inner index that meet those of the other side in one task.
PART_ROWS = 1000


def transpose(m: DataFrame) -> DataFrame:
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def matrix_multiply(a: DataFrame, b: DataFrame, transpose_a: bool = False, part_rows: int = PART_ROWS) -> DataFrame:
    """``A @ B`` (or ``A' @ B``) for coordinate tables; cells with no terms are absent.

    ``i`` and ``j`` may be of any type. Both tables are read twice: once to find the inner indices with
    more than ``part_rows`` entries on a side. Those entries are dealt into parts, and every part of one
    side meets every part of the other in a task of its own.
    """
    left = (transpose(a) if transpose_a else a).select("i", F.col("j").alias("k"), F.col("v").alias("av"))
    right = b.select(F.col("i").alias("k"), "j", F.col("v").alias("bv"))
    sizes = [m.groupBy("k").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias(n)) for m, n in ((left, "rows"), (right, "columns"))]
    wide = broadcast_if_small(sizes[0].join(sizes[1], "k").where("rows > 1 or columns > 1"))

    def dealt(m: DataFrame, index: str, own: str, other: str) -> DataFrame:
        m = m.join(wide, "k", "left").withColumn(f"{own}_part", F.coalesce(F.pmod(F.xxhash64(index), own), F.lit(0)))
        return m.withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(other) - 1, F.lit(0)).cast("long")))).drop("rows", "columns")

    joined = dealt(left, "i", "rows", "columns").join(dealt(right, "j", "columns", "rows"), ["k", "rows_part", "columns_part"])
    return joined.groupBy("i", "j").agg(F.sum(F.col("av") * F.col("bv")).alias("v"))


def from_rows(spark, rows: list[list[float]]) -> DataFrame:
    """Coordinate table of a small literal matrix."""
    return spark.createDataFrame([(i, j, float(v)) for i, r in enumerate(rows) for j, v in enumerate(r)],
                                 "i int, j int, v double")
