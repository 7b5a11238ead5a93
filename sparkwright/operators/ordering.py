"""Global orderings that stay distributed.

A window over the whole table (``row_number().over(Window.orderBy(...))``)
moves every row into one task. Here the rows are range-partitioned and sorted on
the sort key and written once to the checkpoint folder. Each range then numbers
its own rows by their place in it, and adds the totals of the ranges before it -
a table with one row per range and group. Tables of every size take this plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.session import checkpointed, shuffle_partitions

_RANGE, _ROW = "_range_id", "_range_row"


def _ranged(df: DataFrame, order_by: Sequence[Column | str], partition_by: Sequence[str],
            num_ranges: int | None) -> DataFrame:
    """``df`` in sorted range partitions, with the range of each row and its place in the range."""
    keys = [F.col(c) if isinstance(c, str) else c for c in [*partition_by, *order_by]]
    n = num_ranges or shuffle_partitions(df.sparkSession)
    ranged = checkpointed(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))
    # The generated id holds the partition above its lower 33 bits, and the row's place in them.
    return (ranged.withColumn(_RANGE, F.spark_partition_id())
            .withColumn(_ROW, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))


def _join_per_range(rows: DataFrame, per_range: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add the columns of a table with one row per range and group (null groups included)."""
    extra = [c for c in per_range.columns if c not in (_RANGE, *partition_by)]
    right = per_range.select(*extra, *[F.col(c).alias(f"{c}_of_range") for c in (_RANGE, *partition_by)])
    # Without groups there is one row per range partition: bounded by the partition count.
    right = right if partition_by else F.broadcast(right)
    same = F.col(_RANGE) == F.col(f"{_RANGE}_of_range")
    for c in partition_by:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_of_range"))
    return rows.join(right, same).select(*rows.columns, *extra)


def running_totals(df: DataFrame, order_by: Sequence[Column | str], sums: Sequence[str],
                   partition_by: Sequence[str] = (), suffix: str = "_before",
                   num_ranges: int | None = None) -> DataFrame:
    """Add ``<c><suffix>``: the sum of ``c`` over all rows strictly before each row.

    Rows are ordered by ``order_by`` within each ``partition_by`` group; the
    order should be total (ties are broken arbitrarily). Work is spread over
    ``num_ranges`` range partitions, so one huge group is split as well.
    """
    ranged = _ranged(df, order_by, partition_by, num_ranges)
    local_w = (Window.partitionBy(_RANGE, *partition_by).orderBy(_ROW)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.select("*", *[F.coalesce(F.sum(c).over(local_w), F.lit(0)).alias(f"_{c}_local")
                                 for c in sums])
    totals = ranged.groupBy(_RANGE, *partition_by).agg(*[F.sum(c).alias(f"_{c}_range") for c in sums])
    prev_w = (Window.partitionBy(*partition_by).orderBy(_RANGE)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(_RANGE, *partition_by,
                            *[F.coalesce(F.sum(f"_{c}_range").over(prev_w), F.lit(0)).alias(f"_{c}_offset")
                              for c in sums])
    joined = _join_per_range(local, offsets, partition_by)
    return joined.select(*[F.col(c) for c in df.columns],
                         *[(F.col(f"_{c}_local") + F.col(f"_{c}_offset")).alias(f"{c}{suffix}")
                           for c in sums])


def global_rank(df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank",
                partition_by: Sequence[str] = (), num_ranges: int | None = None) -> DataFrame:
    """1-based position of each row in ``order_by`` (per ``partition_by`` group), no gaps.

    A row's rank is its place in its range, less the place where its group
    begins there, plus the group's rows in earlier ranges; rows are not
    shuffled again for it.
    """
    ranged = _ranged(df, order_by, partition_by, num_ranges)
    spans = ranged.groupBy(_RANGE, *partition_by).agg(F.min(_ROW).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    prev_w = Window.partitionBy(*partition_by).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(_RANGE, *partition_by,
                         (F.coalesce(F.sum("_rows").over(prev_w), F.lit(0)) - F.col("_first")).alias("_shift"))
    ranked = _join_per_range(ranged, spans, partition_by)
    return ranked.select(*[F.col(c) for c in df.columns if c != rank_col],
                         (F.col(_ROW) + F.col("_shift") + 1).alias(rank_col))
