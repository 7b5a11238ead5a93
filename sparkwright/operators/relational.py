"""Relational building blocks: size-checked broadcast, joins, cogroup, pair operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest measured size a side may have to be shipped whole to every executor.
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring its size in bytes.

    The size is the summed length of the rows written as JSON, which is above
    their size in memory for most columns. A larger side is returned unchanged
    and joined by shuffle (AQE can still switch strategy at run time).
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str, right_name: str) -> DataFrame:
    """Every key of either side with the sorted values from each side.

    A side with no rows for a key gives an empty array, never NULL. Both sides
    are tagged and unioned so a single shuffle on ``key`` serves both.
    """
    tagged = (left.select(F.col(key), F.col(left_value).alias("_l"), F.lit(None).cast("string").alias("_r"))
              .unionByName(right.select(F.col(key), F.lit(None).cast("string").alias("_l"),
                                        F.col(right_value).alias("_r"))))
    return (tagged.groupBy(key)
            .agg(F.sort_array(F.collect_list("_l")).alias(left_name),
                 F.sort_array(F.collect_list("_r")).alias(right_name)))


def latest_by(df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Per ``keys``, the values from the row with the largest ``order_col``.

    ``max_by`` over a struct is a hash aggregate with map-side combine; no
    window sort of each key group is needed.
    """
    packed = F.struct(*[F.col(c) for c in [order_col, *value_cols]])
    best = F.max_by(packed, F.col(order_col)).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order_col, *value_cols]]))


def row_checksum(df: DataFrame) -> tuple[int, int]:
    """Order-free fingerprint of a table: row count and the sum of 64-bit row hashes.

    One aggregation with map-side partial sums; the sum is kept as a decimal
    so it cannot overflow.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same multiset of rows (by count and hash sum)."""
    return row_checksum(a) == row_checksum(b.select(*a.columns))
