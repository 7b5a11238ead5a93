"""Jobs over flower measurements (``flower_samples``): class statistics, the
decision stump, the exact seeded split, and species classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators import stats
from sparkwright.operators.sampling import exact_split_labels
from sparkwright.sources.tables import FLOWER_FEATURES, read_table

SPLIT_SEED = 42
TRAIN_SHARE = 0.75


def flowers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flower_samples")


def species_counts(spark: SparkSession, root: str) -> DataFrame:
    """Samples per species (NULL species is a group of its own)."""
    return stats.class_counts(flowers(spark, root), "species")


SPECIES_COUNTS_SQL = "SELECT species, count(*)::BIGINT AS rows FROM flower_samples GROUP BY species"


def species_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Entropy in bits of the species distribution (non-NULL species)."""
    return stats.entropy(flowers(spark, root), "species")


SPECIES_ENTROPY_SQL = r"""
WITH c AS (SELECT species, count(*)::DOUBLE AS c FROM flower_samples WHERE species IS NOT NULL GROUP BY species)
SELECT coalesce(sum(c), 0)::BIGINT AS rows, count(*)::BIGINT AS classes,
       CASE WHEN sum(c) > 0 THEN log2(sum(c)) - sum(c * log2(c)) / sum(c) ELSE 0.0 END AS entropy FROM c
"""


def petal_information_gain(spark: SparkSession, root: str, threshold: float = 2.5) -> DataFrame:
    """Information gain of ``petal_length < threshold`` against the rest."""
    df = flowers(spark, root).where(F.col("petal_length").isNotNull())
    return stats.information_gain(df, "species", F.col("petal_length") < threshold)


def _gain_sql(side_expr: str, where: str) -> str:
    return f"""
WITH r AS (SELECT species, {side_expr} AS lft FROM flower_samples WHERE species IS NOT NULL AND {where}),
c AS (SELECT lft, species, count(*)::DOUBLE AS c FROM r GROUP BY ALL),
h AS (SELECT lft, sum(c) AS n, log2(sum(c)) - sum(c * log2(c)) / sum(c) AS e FROM c GROUP BY lft),
a AS (SELECT sum(c) AS n, log2(sum(c)) - sum(c * log2(c)) / sum(c) AS e
      FROM (SELECT species, sum(c) AS c FROM c GROUP BY species))
SELECT coalesce((SELECT n FROM h WHERE lft), 0)::BIGINT AS left_rows,
       coalesce((SELECT n FROM h WHERE NOT lft), 0)::BIGINT AS right_rows,
       (SELECT e FROM a) - coalesce((SELECT sum(n * e) FROM h), 0) / (SELECT n FROM a) AS gain
"""


PETAL_INFORMATION_GAIN_SQL = _gain_sql("petal_length < 2.5", "petal_length IS NOT NULL")


def flower_split_gains(spark: SparkSession, root: str) -> DataFrame:
    """Gain of every candidate threshold on every measurement."""
    return stats.split_gains(flowers(spark, root), FLOWER_FEATURES, "species")


FLOWER_SPLIT_GAINS_SQL = r"""
WITH p AS (
  SELECT species, f.feature, f.value FROM flower_samples,
  (SELECT unnest([{'feature': 'sepal_length', 'value': sepal_length}, {'feature': 'sepal_width', 'value': sepal_width},
                  {'feature': 'petal_length', 'value': petal_length}, {'feature': 'petal_width', 'value': petal_width}]) AS f)
  WHERE species IS NOT NULL AND f.value IS NOT NULL),
cls AS (SELECT DISTINCT species FROM p),
v AS (SELECT DISTINCT feature, value FROM p),
lc AS (SELECT v.feature, v.value AS t, cls.species,
              (SELECT count(*) FROM p WHERE p.feature = v.feature AND p.species = cls.species AND p.value < v.value)::DOUBLE AS l,
              (SELECT count(*) FROM p WHERE p.feature = v.feature AND p.species = cls.species AND p.value >= v.value)::DOUBLE AS r
       FROM v, cls),
g AS (SELECT feature, t, sum(l) AS nl, sum(r) AS nr,
             sum(CASE WHEN l > 0 THEN l * log2(l) ELSE 0 END) AS sl,
             sum(CASE WHEN r > 0 THEN r * log2(r) ELSE 0 END) AS sr,
             sum(CASE WHEN l + r > 0 THEN (l + r) * log2(l + r) ELSE 0 END) AS sa
      FROM lc GROUP BY feature, t)
SELECT feature, t AS threshold, nl::BIGINT AS left_rows,
       (log2(nl + nr) - sa / (nl + nr))
       - CASE WHEN nl > 0 THEN nl / (nl + nr) * (log2(nl) - sl / nl) ELSE 0 END
       - CASE WHEN nr > 0 THEN nr / (nl + nr) * (log2(nr) - sr / nr) ELSE 0 END AS gain
FROM g
"""


def flower_best_split(spark: SparkSession, root: str) -> DataFrame:
    """Decision stump: the threshold with the largest strictly positive gain."""
    return stats.best_split(flower_split_gains(spark, root))


FLOWER_BEST_SPLIT_SQL = r"""
SELECT feature, threshold, gain FROM (""" + FLOWER_SPLIT_GAINS_SQL + r""")
WHERE round(gain, 9) > 0 ORDER BY round(gain, 9) DESC, threshold, feature LIMIT 1
"""


def flower_exact_split(spark: SparkSession, root: str, seed: int = SPLIT_SEED,
                       train_share: float = TRAIN_SHARE) -> DataFrame:
    """Seeded split with exactly ``floor(train_share * n)`` training rows."""
    labelled = exact_split_labels(flowers(spark, root), train_share, ["sample_id"], seed)
    return labelled.select("sample_id", "split")


# ---------------------------------------------------------------- classifiers

def complete_flowers(spark: SparkSession, root: str) -> DataFrame:
    return flowers(spark, root).dropna(subset=["species", *FLOWER_FEATURES])


def _species_data(spark: SparkSession, root: str, seed: int = SPLIT_SEED, scope=None):
    """Complete rows with ``features``, a numeric ``label`` and the exact 75% split."""
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    data = exact_split_labels(complete_flowers(spark, root), TRAIN_SHARE, ["sample_id"], seed)
    indexer = StringIndexer(inputCol="species", outputCol="label", stringOrderType="alphabetAsc").fit(data)
    assembled = VectorAssembler(inputCols=FLOWER_FEATURES, outputCol="features").transform(indexer.transform(data))
    from sparkwright.session import CacheScope

    assembled = (scope or CacheScope(release=False)).keep(assembled)
    train = assembled.where(F.col("split") == "train")
    test = assembled.where(F.col("split") == "test")
    return train, test, list(indexer.labels)


def _species_names(labels: list[str]) -> F.Column:
    return F.get(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int"))


def flower_tree_classifier(spark: SparkSession, root: str, max_depth: int = 6) -> DataFrame:
    """Entropy tree (depth 6) for species on the exact 75% split, one row per test sample.

    Test accuracy and error rate are logged.
    """
    import logging

    from sparkwright.models import trees

    train, test, labels = _species_data(spark, root)
    model = trees.tree_classifier("entropy", max_depth, 32).fit(train)
    scored = model.transform(test).select("sample_id", "species", _species_names(labels).alias("prediction"))
    out = scored.withColumn("correct", F.col("prediction") == F.col("species"))
    acc = out.agg(F.avg(F.col("correct").cast("double"))).first()[0]
    logging.getLogger(__name__).info("flower tree: accuracy %s, error rate %s", acc, None if acc is None else 1 - acc)
    return out


def flower_tree_depth_curve(spark: SparkSession, root: str, depths: range = range(1, 15)) -> DataFrame:
    """Test accuracy and error rate of the entropy species tree for each depth."""
    from sparkwright.models import trees, tuning
    from sparkwright.session import CacheScope

    with CacheScope() as scope:
        train, test, _ = _species_data(spark, root, scope=scope)

        def fit_and_score(params):
            model = trees.tree_classifier("entropy", params["max_depth"], 32).fit(train)
            acc = model.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
            return acc, None

        results = tuning.evaluate(tuning.grid(max_depth=list(depths)), fit_and_score)
    return spark.createDataFrame([(r.params["max_depth"], r.metric, 1 - r.metric) for r in results],
                                 "max_depth int, accuracy double, error_rate double")


LOGISTIC_TOLS = [1e-4, 1e-3, 1e-2]
LOGISTIC_CS = [0.4, 0.6, 0.8]


def stratified_folds(df: DataFrame, label: str, key: str, folds: int, seed: int) -> DataFrame:
    """Fold ``(rank within class) mod folds``, ranking each class by a seeded hash.

    Each fold then holds each class's rows to within one row of an equal share.
    """
    from sparkwright.functions.random import uniform
    from sparkwright.operators.ordering import global_rank

    keyed = df.withColumn("_u", uniform(seed, key))
    ranked = global_rank(keyed, [F.col("_u"), F.col(key)], rank_col="_r", partition_by=[label])
    return ranked.withColumn("fold", ((F.col("_r") - 1) % folds).cast("int")).drop("_u", "_r")


def flower_logistic_grid_search(spark: SparkSession, root: str, folds: int = 3, seed: int = SPLIT_SEED) -> DataFrame:
    """Stratified three-fold search of multinomial L2 logistic regression over tol and C.

    The objective ``0.5 |w|^2 + C * sum(cross-entropy)`` equals Spark's
    ``mean(cross-entropy) + regParam / 2 * |w|^2`` with ``regParam = 1 / (C n)``,
    ``n`` the training-fold size, without feature standardisation.
    """
    import time

    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    from sparkwright.models import tuning

    data = complete_flowers(spark, root)
    data = StringIndexer(inputCol="species", outputCol="label", stringOrderType="alphabetAsc").fit(data).transform(data)
    data = VectorAssembler(inputCols=FLOWER_FEATURES, outputCol="features").transform(data)
    from sparkwright.session import CacheScope

    scope = CacheScope()
    data = scope.keep(stratified_folds(data, "label", "sample_id", folds, seed).select("features", "label", "fold"))
    parts = [(scope.keep(data.where(F.col("fold") != k)), scope.keep(data.where(F.col("fold") == k)))
             for k in range(folds)]
    sizes = [tr.count() for tr, _ in parts]

    def fit_and_score(params):
        start = time.perf_counter()
        accs = []
        for (tr, held), n in zip(parts, sizes):
            lr = LogisticRegression(family="multinomial", regParam=1.0 / (params["c"] * n), elasticNetParam=0.0,
                                    standardization=False, tol=params["tol"], maxIter=1000)
            scored = lr.fit(tr).transform(held)
            accs.append(scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0])
        mean = sum(accs) / len(accs)
        std = (sum((a - mean) ** 2 for a in accs) / len(accs)) ** 0.5
        return mean, None, (std, time.perf_counter() - start)

    results = tuning.evaluate(tuning.grid(tol=LOGISTIC_TOLS, c=LOGISTIC_CS), fit_and_score)
    scope.release()
    rows = []
    for r in results:
        higher = sum(1 for o in results if o.metric > r.metric)
        rows.append((r.params["tol"], r.params["c"], r.metric, r.extra[0], 1 + higher, r.extra[1]))
    return spark.createDataFrame(
        rows, "tol double, c double, mean_accuracy double, std_accuracy double, rank int, seconds double")
