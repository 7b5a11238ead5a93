"""Counting statistics: class counts, entropy, information gain, split search,
summaries and histograms.

Entropy is computed from class counts ``c`` with total ``n`` as
``log2(n) - sum(c * log2(c)) / n`` bits, so only the small per-class count
table is aggregated, never the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.ordering import running_totals
from sparkwright.operators.relational import broadcast_if_small
from sparkwright.session import checkpointed

MAX_CLASSES = 10_000


def xlog2x(c: Column) -> Column:
    """``c * log2(c)`` with 0 for ``c = 0``."""
    return F.when(c > 0, c * F.log2(c)).otherwise(F.lit(0.0))


def entropy_of_counts(counts: Sequence[Column]) -> Column:
    """Entropy in bits of a class-count vector given as columns (0 when empty)."""
    n = sum(counts[1:], counts[0])
    s = sum([xlog2x(c) for c in counts[1:]], xlog2x(counts[0]))
    return F.when(n > 0, F.log2(n) - s / n).otherwise(F.lit(0.0))


def class_counts(df: DataFrame, label: str, count_col: str = "rows") -> DataFrame:
    """Rows per distinct label value (NULL forms its own group)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(count_col))


def entropy(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Entropy of ``label`` (rows with a non-NULL label), overall or per ``by`` group.

    Returns ``by..., rows, classes, entropy``.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(*by, label).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c").cast("double")
    agg = counts.groupBy(*by).agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("classes"),
                                  F.sum(xlog2x(c)).alias("_s"))
    n = F.col("rows").cast("double")
    return agg.select(*by, "rows", "classes",
                      F.when(n > 0, F.log2(n) - F.col("_s") / n).otherwise(F.lit(0.0)).alias("entropy"))


def distinct_classes(df: DataFrame, label: str) -> list:
    """The sorted distinct non-NULL labels (a classification target: few values)."""
    values = [r[0] for r in df.where(F.col(label).isNotNull()).select(label).distinct()
              .limit(MAX_CLASSES + 1).collect()]
    if len(values) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
    return sorted(values)


def _class_count_columns(label: str, classes: list) -> list[Column]:
    return [F.sum(F.when(F.col(label) == F.lit(v), 1).otherwise(0)).cast("double").alias(f"_c{i}")
            for i, v in enumerate(classes)]


def information_gain(df: DataFrame, label: str, left: Column) -> DataFrame:
    """Gain of splitting on predicate ``left`` against the rest: ``left_rows, right_rows, gain``.

    Rows without a label don't count; a table of such rows has gain 0.
    """
    classes = distinct_classes(df, label) or [None]
    k = len(classes)
    sides = (df.where(F.col(label).isNotNull()).withColumn("_left", left)
             .groupBy().agg(*[F.count(F.when(F.col("_left") & (F.col(label) == F.lit(v)), 1))
                              .cast("double").alias(f"_l{i}") for i, v in enumerate(classes)],
                            *[F.count(F.when(~F.col("_left") & (F.col(label) == F.lit(v)), 1))
                              .cast("double").alias(f"_r{i}") for i, v in enumerate(classes)]))
    return sides.select(*_gain_columns([F.col(f"_l{i}") for i in range(k)], [F.col(f"_r{i}") for i in range(k)]))


def _gain_columns(left: list[Column], right: list[Column]) -> list[Column]:
    nl = sum(left[1:], left[0])
    nr = sum(right[1:], right[0])
    n = nl + nr
    total = [a + b for a, b in zip(left, right)]
    gain = F.when(n > 0, entropy_of_counts(total) - (nl / n) * entropy_of_counts(left)
                  - (nr / n) * entropy_of_counts(right)).otherwise(F.lit(0.0))
    return [nl.cast("long").alias("left_rows"), nr.cast("long").alias("right_rows"), gain.alias("gain")]


def split_gains(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Gain of ``x < t`` against ``x >= t`` for every feature and observed value ``t``.

    Rows are first reduced to class counts per ``(feature, value)``; the counts
    left of each threshold are then running totals in value order, computed
    over range partitions so that one feature's values are spread over many
    tasks. Returns ``feature, threshold, left_rows, gain``.
    """
    classes = distinct_classes(df, label)
    k = len(classes)
    stacked = df.select(label, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("p"))
    points = (stacked.select(label, "p.feature", "p.value")
              .where(F.col(label).isNotNull() & F.col("value").isNotNull()))
    per_value = checkpointed(points.groupBy("feature", "value").agg(*_class_count_columns(label, classes)))
    sums = [f"_c{i}" for i in range(k)]
    left = running_totals(per_value, [F.col("value").asc()], sums, partition_by=["feature"])
    totals = per_value.groupBy("feature").agg(*[F.sum(c).alias(f"{c}_all") for c in sums])
    joined = left.join(broadcast_if_small(totals), "feature")
    lcols = [F.col(f"{c}_before") for c in sums]
    rcols = [F.col(f"{c}_all") - F.col(f"{c}_before") for c in sums]
    g = _gain_columns(lcols, rcols)
    return joined.select("feature", F.col("value").alias("threshold"), g[0], g[2])


def best_split(gains: DataFrame, digits: int = 9) -> DataFrame:
    """The threshold with the largest strictly positive gain (rounded to ``digits``
    for comparison), ties to the lowest threshold then feature name; no row if none."""
    g = F.round("gain", digits)
    return (gains.where(g > 0).orderBy(g.desc(), F.col("threshold").asc(), F.col("feature").asc())
            .limit(1).select("feature", "threshold", "gain"))


def equal_width_histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins between the minimum and maximum of ``col``.

    Bin ``b`` covers ``[lo + b*w, lo + (b+1)*w)``; the maximum goes in the last
    bin; all rows go in bin 0 when ``lo = hi``. Returns ``bin, lower, upper,
    rows`` with empty bins included. Only ``lo`` and ``hi`` reach the driver.
    """
    spark = df.sparkSession
    lo, hi = df.agg(F.min(col).cast("double"), F.max(col).cast("double")).first()
    if lo is None:
        lo = hi = 0.0
    w = (hi - lo) / bins
    x = F.col(col).cast("double")
    b = (F.lit(0) if w == 0 else
         F.least(F.floor((x - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(bins - 1)))
    counts = df.where(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
