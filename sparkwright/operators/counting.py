"""Token counting and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def token_counts(df: DataFrame, tokens: Column, word_col: str = "word",
                 count_col: str = "count") -> DataFrame:
    """One row per distinct token with its number of occurrences.

    ``explode`` feeds a partial (map-side) aggregate, so a very frequent token
    is pre-counted in every task before the shuffle and cannot skew it.
    """
    return (df.select(F.explode(tokens).alias(word_col))
            .groupBy(word_col).agg(F.count(F.lit(1)).alias(count_col)))


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of k
    rows per task, so only ``k`` rows per partition cross the network.
    """
    limited = df.orderBy(*order_by).limit(k)
    ranked = limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return ranked.select(rank_col, *df.columns)


def by_count_then_word(count_col: str = "count", word_col: str = "word") -> list[Column]:
    """Most frequent first, ties by the token in code-point order."""
    return [F.col(count_col).desc(), F.col(word_col).asc()]
