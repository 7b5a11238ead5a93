"""Decision trees and forests on Spark ML, their node tables, and scoring helpers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import fresh_dir

TREE_SEED = 42


def with_vector(df: DataFrame, array_col: str = "features", out: str = "features") -> DataFrame:
    """Array column to an ML vector column."""
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def tree_classifier(impurity: str = "gini", max_depth: int = 5, max_bins: int = 32,
                    label: str = "label", features: str = "features") -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol=label, featuresCol=features, impurity=impurity,
                                  maxDepth=max_depth, maxBins=max_bins, seed=TREE_SEED)


def forest_classifier(impurity: str = "gini", max_depth: int = 5, max_bins: int = 32, num_trees: int = 10,
                      label: str = "label", features: str = "features") -> RandomForestClassifier:
    return RandomForestClassifier(labelCol=label, featuresCol=features, impurity=impurity, maxDepth=max_depth,
                                  maxBins=max_bins, numTrees=num_trees, seed=TREE_SEED)


def tree_regressor(max_depth: int = 5, max_bins: int = 32, label: str = "label",
                   features: str = "features") -> DecisionTreeRegressor:
    return DecisionTreeRegressor(labelCol=label, featuresCol=features, impurity="variance",
                                 maxDepth=max_depth, maxBins=max_bins, seed=TREE_SEED)


def node_table(spark: SparkSession, model, feature_names: Sequence[str], path: str | None = None) -> DataFrame:
    """The fitted tree as one row per node, read from the model's saved node data.

    Columns: node_id, prediction, impurity, gain, left_child, right_child
    (-1 for a leaf), feature (name of the split column, NULL for a leaf),
    threshold (continuous split: go left when ``value <= threshold``),
    categories (categorical split: values that go left), is_leaf.
    """
    path = path or fresh_dir(spark, "tree-model")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    names = F.array(*[F.lit(n) for n in feature_names])
    is_leaf = F.col("leftChild") < 0
    split = F.col("split")
    continuous = split["numCategories"] < 0
    return nodes.select(
        F.col("id").alias("node_id"), "prediction", "impurity", "gain",
        F.col("leftChild").alias("left_child"), F.col("rightChild").alias("right_child"),
        F.when(~is_leaf, F.get(names, split["featureIndex"])).alias("feature"),
        F.when(~is_leaf & continuous, F.get(split["leftCategoriesOrThreshold"], 0)).alias("threshold"),
        F.when(~is_leaf & ~continuous, split["leftCategoriesOrThreshold"]).alias("categories"),
        is_leaf.alias("is_leaf"))


def _cut(nodes: pd.DataFrame, values: np.ndarray, depths: Sequence[int]) -> np.ndarray:
    """Per leaf of one tree, from left to right, the value it gets when the tree ends at each of ``depths``."""
    left, right = (nodes[c].to_numpy() for c in ("leftChild", "rightChild"))
    prediction = nodes["prediction"].to_numpy()
    levels = [np.zeros(1, np.int64)]
    while len(inner := levels[-1][left[levels[-1]] >= 0]):
        levels.append(np.concatenate([left[inner], right[inner]]))
    given = []
    for depth in depths:
        ends = left < 0
        for level in levels[depth:]:
            ends[level] = True
        # Spark joins two leaves of one parent that predict the same.
        for level in reversed(levels[:depth]):
            inner = level[~ends[level]]
            a, b = left[inner], right[inner]
            ends[inner] = ends[a] & ends[b] & (prediction[a] == prediction[b])
        end = np.arange(len(nodes))
        for level in levels:
            inner = level[left[level] >= 0]
            for child in (left[inner], right[inner]):
                end[child] = np.where(ends[end[inner]], end[inner], child)
        given.append(values[end[left < 0]])
    return np.stack(given, axis=1)


def scores_by_depth(model, rows: DataFrame, depths: Sequence[int], num_trees: Sequence[int] | None = None,
                    out: str = "scores") -> DataFrame:
    """``rows`` with an array: the score that ``model`` would give had its trees been grown to each of ``depths`` only.

    A tree grows from the top, so a shallow one is the upper part of a deeper one with the same settings. With
    ``num_trees``, one number for each depth, only so many first trees of a forest count: they are grown apart
    from each other, so they are a forest too. The
    score is a classifier's raw score of class 1, or a regressor's prediction. Only nodes reach the driver, which
    holds the model anyway.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "tree-model")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    forest = "treeID" in nodes.columns
    nodes = nodes.select("treeID", "nodeData.*") if forest else nodes.withColumn("treeID", F.lit(0))
    nodes = (nodes.withColumn("value", F.get("impurityStats", 1) if hasattr(model, "numClasses") else F.col("prediction"))
             .withColumn("total", F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b))
             .select("treeID", "id", "leftChild", "rightChild", "prediction", "value", "total").toPandas())
    tables = []
    for _, tree in nodes.sort_values(["treeID", "id"]).groupby("treeID"):
        values = tree["value"].to_numpy()
        tables.append(_cut(tree, values / tree["total"].to_numpy() if forest else values, depths))
    shared = spark.sparkContext.broadcast(tables)
    counted = np.array(num_trees or [len(tables)] * len(depths))

    @F.pandas_udf("array<double>")
    def looked_up(leaves: pd.Series) -> pd.Series:
        at = np.stack(leaves.to_numpy()).astype(np.int64)
        return pd.Series(list(sum(table[at[:, i]] * (i < counted) for i, table in enumerate(shared.value))))

    scored = model.copy().setLeafCol("_leaf").transform(rows)
    leaves = vector_to_array("_leaf") if forest else F.array("_leaf")
    return scored.select(*rows.columns, looked_up(leaves).alias(out))


def tree_curve(points: DataFrame, x: str, y: str, depths, grid_from: float, grid_to: float, grid_points: int,
               max_bins: int = 256) -> DataFrame:
    """Regression trees of each depth on ``(x, y)``, predicted on an evenly spaced grid.

    Returns ``max_depth, x, prediction``; the grid includes both ends.
    """
    from pyspark.ml.feature import VectorAssembler

    spark = points.sparkSession
    train = VectorAssembler(inputCols=[x], outputCol="features").transform(
        points.select(F.col(x).cast("double").alias(x), F.col(y).cast("double").alias("label"))).cache()
    step = (grid_to - grid_from) / (grid_points - 1)
    grid = spark.range(grid_points).select((F.lit(grid_from) + F.col("id") * F.lit(step)).alias(x))
    grid = VectorAssembler(inputCols=[x], outputCol="features").transform(grid)
    curves = None
    for d in depths:
        model = tree_regressor(d, max_bins).fit(train)
        part = model.transform(grid).select(F.lit(d).cast("int").alias("max_depth"), F.col(x).alias("x"),
                                            "prediction")
        curves = part if curves is None else curves.unionByName(part)
    return curves
