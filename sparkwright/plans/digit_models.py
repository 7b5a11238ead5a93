"""Digit classifiers fitted by Spark ML: softmax regression and a layered network,
their reports, a saved model scored again, and dense layers with fixed weights.

Spark ML sums gradients over partitions in a tree, so every image takes part in every
step however the table is partitioned, and only parameters travel.
"""

from __future__ import annotations

import hashlib
import logging

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.models.versions import ModelVersions
from sparkwright.plans.digits import digits
from sparkwright.session import CacheScope, checkpoint_root, checkpointed, ship_package

log = logging.getLogger(__name__)

SEED = 42
LAYERS = [784, 300, 100, 10]


def _vectors(images: DataFrame) -> DataFrame:
    pixels = array_to_vector(F.col("pixels").cast("array<double>"))
    return images.select("image_id", "split", "label", pixels.alias("features"))


def _fit(spark: SparkSession, root: str, estimator) -> Model:
    with CacheScope() as scope:
        return estimator.fit(scope.keep(_vectors(digits(spark, root).where("split = 'train'"))))


def fit_softmax(spark: SparkSession, root: str) -> Model:
    """Softmax regression on all training digits; a slight penalty keeps separable classes finite."""
    return _fit(spark, root, LogisticRegression(family="multinomial", maxIter=100, regParam=1e-3))


def fit_network(spark: SparkSession, root: str) -> Model:
    """A network with two hidden layers on all training digits."""
    return _fit(spark, root, MultilayerPerceptronClassifier(layers=LAYERS, maxIter=100, seed=SEED))


def _score(spark: SparkSession, root: str, model: Model) -> DataFrame:
    """Every digit with its class scores and most probable class (the lowest on ties)."""
    scored = model.transform(_vectors(digits(spark, root)))
    return scored.withColumn("prediction", F.col("prediction").cast("int"))


def _test_rows(scored: DataFrame) -> DataFrame:
    return scored.where("split = 'test'").select("image_id", "label", "prediction",
                                                 (F.col("prediction") == F.col("label")).alias("correct"))


def split_report(scored: DataFrame) -> DataFrame:
    """Per split: images, accuracy and mean cross-entropy."""
    likely = F.get(vector_to_array("probability"), F.col("label"))
    return (scored.groupBy("split")
            .agg(F.count(F.lit(1)).alias("images"),
                 F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                 F.avg(-F.log(F.greatest(likely, F.lit(1e-300)))).alias("loss")))


def digits_softmax_regression(spark: SparkSession, root: str) -> DataFrame:
    """Softmax regression on digit pixels: every test image with its predicted class."""
    scored = _score(spark, root, fit_softmax(spark, root))
    log.info("softmax regression by split: %s", split_report(scored).collect())
    return _test_rows(scored)


def digits_softmax_overfit_check(spark: SparkSession, root: str) -> DataFrame:
    """Softmax regression's accuracy and loss on train, validation and test side by side."""
    return split_report(_score(spark, root, fit_softmax(spark, root)))


def digits_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Test images per label and class predicted by softmax regression; all 100 pairs, zeros included."""
    scored = _score(spark, root, fit_softmax(spark, root))
    log.info("softmax regression by split: %s", split_report(scored).collect())
    counts = _test_rows(scored).groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("images"))
    pairs = spark.range(100).select(F.floor(F.col("id") / 10).cast("int").alias("label"),
                                    (F.col("id") % 10).cast("int").alias("prediction"))
    return pairs.join(counts, ["label", "prediction"], "left").select("label", "prediction", F.coalesce("images", F.lit(0)).alias("images"))


def network_versions(spark: SparkSession, root: str, folder: str | None = None) -> ModelVersions:
    """Saved digit networks of one table: under ``folder``, or below the session's checkpoint folder."""
    of_table = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return ModelVersions(spark, folder or f"{checkpoint_root(spark)}/digit-networks-{of_table}")


def digits_mlp(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The two-hidden-layer network: every test image with its predicted class. The network is saved as a new version."""
    model = fit_network(spark, root)
    network_versions(spark, root, folder).save(model)
    scored = _score(spark, root, model)
    log.info("network by split: %s", split_report(scored).collect())
    return _test_rows(scored)


def digits_model_restore_score(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Score the test digits with the latest saved network: logits, class and whether the label is among the top three.

    Where none was saved yet, one is fitted and saved first. Accuracy and top-3 accuracy are logged.
    """
    saved = network_versions(spark, root, folder)
    if not saved.versions():
        saved.save(fit_network(spark, root))
    scored = _score(spark, root, saved.load()).where("split = 'test'")
    logits = vector_to_array("rawPrediction", "float32")
    scored = scored.select("image_id", "label", logits.alias("logits"), "prediction")
    better = F.size(F.filter("logits", lambda x: x > F.get(F.col("logits"), F.col("label"))))
    scored = checkpointed(scored.withColumn("in_top_3", better < 3))
    hits = [F.avg(hit.cast("double")).alias(name) for hit, name in (
        (F.col("prediction") == F.col("label"), "accuracy"), (F.col("in_top_3"), "top_3_accuracy"))]
    log.info("restored network: %s", scored.agg(*hits).first())
    return scored


def digits_training_history(spark: SparkSession, root: str) -> DataFrame:
    """The training loss of the softmax digit model after every iteration: ``step, loss``."""
    losses = fit_softmax(spark, root).summary.objectiveHistory
    return spark.createDataFrame([(step, float(loss)) for step, loss in enumerate(losses)], "step int, loss double")


def digits_fixed_layer_scoring(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Every digit scored through dense ReLU layers (784-300-100-10) with fixed, seeded weights.

    Weights are normal with deviation 0.1, cut at two deviations; biases are 0.1. They are
    broadcast once and each task scores its own rows.
    """
    ship_package(spark)
    rng = np.random.default_rng(seed)
    weights = spark.sparkContext.broadcast([np.clip(rng.normal(size=shape), -2, 2) * 0.1 for shape in zip(LAYERS, LAYERS[1:])])

    def run(batches):
        for b in batches:
            x = np.asarray(b.column("pixels").flatten(), dtype=np.float64).reshape(b.num_rows, LAYERS[0])
            for k, w in enumerate(weights.value):
                x = x @ w + 0.1
                x = np.maximum(x, 0) if k + 2 < len(LAYERS) else x
            yield pa.RecordBatch.from_arrays(
                [b.column("image_id"), b.column("label"), pa.array(x.astype(np.float32).tolist(), pa.list_(pa.float32())),
                 pa.array(x.argmax(axis=1).astype(np.int32))], ["image_id", "label", "logits", "prediction"])

    return digits(spark, root).select("image_id", "label", "pixels").mapInArrow(
        run, "image_id long, label int, logits array<float>, prediction int")
