"""Jobs over labelled web pages (``site_pages``) and pages to score
(``site_pages_fresh``): record cleaning, category dictionaries, feature rows,
splits, label statistics and ranking metrics.

Records arrive as all-string columns with ``?`` for a missing value. In the 22
numeric columns ``?`` reads as 0; in the category it stays a category of its
own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.models.metrics import auc_table, hard_auc_table
from sparkwright.operators import features as feat
from sparkwright.operators import stats
from sparkwright.operators.ordering import running_totals
from sparkwright.operators.sampling import random_split_labels
from sparkwright.session import checkpointed
from sparkwright.sources.tables import PAGE_NUMERIC_COLUMNS, read_table

SPLIT_SEED = 42
SPLIT_WEIGHTS = (8.0, 1.0, 1.0)
SPLIT_NAMES = ("train", "validation", "test")


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_pages")


def fresh_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_pages_fresh")


def clean_records(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """url and category unchanged; numeric columns (and label, when present) as doubles.

    Columns named in ``extra`` are carried along unchanged.
    """
    numeric = PAGE_NUMERIC_COLUMNS + (["label"] if "label" in df.columns else [])
    carried = [c for c in extra if c not in ("url", "alchemy_category")]
    return df.select("url", "alchemy_category", *carried, *[feat.missing_to_zero(c).alias(c) for c in numeric])


def page_records_clean(spark: SparkSession, root: str) -> DataFrame:
    """Typed page records; fails when a numeric field is neither ``?`` nor a number."""
    return clean_records(pages(spark, root))


def _num_sql(c: str) -> str:
    return f"CASE WHEN {c} = '?' THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS {c}"


PAGE_RECORDS_CLEAN_SQL = ("SELECT url, alchemy_category, " + ", ".join(_num_sql(c) for c in PAGE_NUMERIC_COLUMNS)
                          + ", " + _num_sql("label") + " FROM site_pages")


def page_category_index(spark: SparkSession, root: str) -> DataFrame:
    """Category index: most frequent first, ties by name."""
    idx = feat.frequency_index(pages(spark, root), "alchemy_category")
    return idx.select(F.col("alchemy_category").alias("category"), "index", "count")


PAGE_CATEGORY_INDEX_SQL = r"""
SELECT alchemy_category AS category,
       (row_number() OVER (ORDER BY count(*) DESC, alchemy_category) - 1)::INTEGER AS index,
       count(*)::BIGINT AS count
FROM site_pages GROUP BY alchemy_category
"""


def page_category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based ids of the distinct categories in value order."""
    idx = feat.value_index(pages(spark, root), "alchemy_category")
    return idx.select(F.col("alchemy_category").alias("category"), "id")


PAGE_CATEGORY_DICTIONARY_SQL = r"""
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS id
FROM (SELECT DISTINCT alchemy_category AS category FROM site_pages)
"""


def feature_rows(records: DataFrame, index: DataFrame, index_col: str, width: int,
                 keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """``keep..., features (one-hot block then 22 numerics)`` plus ``label`` when present."""
    cleaned = clean_records(records, extra=keep)
    withidx = feat.attach_index(cleaned, "alchemy_category", index, index_col)
    features = F.concat(feat.one_hot(F.col(index_col), width), F.array(*[F.col(c) for c in PAGE_NUMERIC_COLUMNS]))
    extra = [F.col("label")] if "label" in cleaned.columns else []
    return withidx.select(*keep, features.alias("features"), *extra)


def page_features(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready rows: frequency-indexed one-hot category, 22 numerics, label."""
    df = pages(spark, root)
    idx = feat.frequency_index(df, "alchemy_category")
    width = idx.count()
    return feature_rows(df, idx, "index", width)


PAGE_FEATURES_SQL = r"""
WITH idx AS (""" + PAGE_CATEGORY_INDEX_SQL + r"""), k AS (SELECT count(*) AS k FROM idx)
SELECT url, list_concat(list_transform(range(k.k), lambda i: CASE WHEN i = idx.index THEN 1.0 ELSE 0.0 END),
       [""" + ", ".join(f"CASE WHEN {c} = '?' THEN 0.0 ELSE CAST({c} AS DOUBLE) END" for c in PAGE_NUMERIC_COLUMNS) + r"""])
       AS features, CAST(label AS DOUBLE) AS label
FROM site_pages JOIN idx ON site_pages.alchemy_category = idx.category, k
"""


def split_pages(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded 8:1:1 train / validation / test labels, hashed from ``urlid``."""
    return random_split_labels(df, SPLIT_WEIGHTS, SPLIT_NAMES, ["urlid"], seed)


def page_random_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 8:1:1 split of the labelled pages."""
    return split_pages(pages(spark, root)).select("urlid", "split")


def page_category_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Per category: pages, evergreen share and label entropy in bits."""
    df = pages(spark, root)
    ent = stats.entropy(df, "label", by=["alchemy_category"])
    share = df.groupBy("alchemy_category").agg(F.count(F.lit(1)).alias("pages"),
                                               F.avg((F.col("label") == "1").cast("double")).alias("evergreen_share"))
    return (share.join(ent, "alchemy_category", "left")
            .select(F.col("alchemy_category").alias("category"), "pages", "evergreen_share",
                    F.coalesce("entropy", F.lit(0.0)).alias("entropy")))


PAGE_CATEGORY_ENTROPY_SQL = r"""
WITH c AS (SELECT alchemy_category AS category, label, count(*)::DOUBLE AS c FROM site_pages GROUP BY ALL)
SELECT category, sum(c)::BIGINT AS pages, sum(CASE WHEN label = '1' THEN c ELSE 0 END) / sum(c) AS evergreen_share,
       log2(sum(c)) - sum(c * log2(c)) / sum(c) AS entropy
FROM c GROUP BY category
"""


def page_news_auc_hard(spark: SparkSession, root: str) -> DataFrame:
    """AUC of ``is_news`` (``?`` as 0) used as a hard evergreen prediction."""
    df = pages(spark, root).select(feat.missing_to_zero("is_news").alias("p"),
                                   feat.missing_to_zero("label").alias("y"))
    return hard_auc_table(df, "p", "y")


PAGE_NEWS_AUC_HARD_SQL = r"""
WITH d AS (SELECT CASE WHEN is_news = '?' THEN 0.0 ELSE CAST(is_news AS DOUBLE) END AS p,
                  CAST(label AS DOUBLE) AS y FROM site_pages),
r AS (SELECT avg(CASE WHEN y = 1 THEN (p = 1)::INT END)::DOUBLE AS tpr,
             avg(CASE WHEN y <> 1 THEN (p <> 1)::INT END)::DOUBLE AS tnr FROM d)
SELECT (tpr + tnr) / 2 AS auc, tpr, tnr FROM r
"""


def page_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of ``alchemy_category_score`` (``?`` as 0) for evergreen pages."""
    df = pages(spark, root).select(feat.missing_to_zero("alchemy_category_score").alias("s"),
                                   feat.missing_to_zero("label").alias("y"))
    return auc_table(df, "s", "y")


PAGE_SCORE_AUC_SQL = r"""
WITH d AS (SELECT CASE WHEN alchemy_category_score = '?' THEN 0.0 ELSE CAST(alchemy_category_score AS DOUBLE) END AS s,
                  CAST(label AS DOUBLE) AS y FROM site_pages),
r AS (SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS rk FROM d),
c AS (SELECT sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS p, sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS n,
             sum(CASE WHEN y = 1 THEN rk ELSE 0 END) AS rs FROM r)
SELECT CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2.0) / (p * n) END AS auc,
       p::BIGINT AS positives, n::BIGINT AS negatives FROM c
"""


def _feature_values(pages: DataFrame, fresh: int) -> DataFrame:
    """``feature, value, labelled, fresh``: how often each text stands in each column of one table."""
    columns = ["alchemy_category", *PAGE_NUMERIC_COLUMNS]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns]))
    counts = pages.select(cells.alias("cell")).groupBy("cell.feature", "cell.value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("feature", "value", (F.col("rows") * (1 - fresh)).alias("labelled"), (F.col("rows") * fresh).alias("fresh"))


def page_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far labelled and fresh pages differ per feature, from 0 (alike) to 1.

    For numbers it is the largest difference between the shares of pages up to any value, for the category
    half the sum of all differences between shares. Both tables are merged in one ordering, spread over ranges.
    """
    values = checkpointed(_feature_values(read_table(spark, root, "site_pages"), 0)
                          .unionByName(_feature_values(read_table(spark, root, "site_pages_fresh"), 1)))
    sides = ("labelled", "fresh")
    total = lambda name, *of: [F.sum(c).alias(f"{name}_{c}") for c in of]
    missing = values.groupBy("feature").agg(*total("all", *sides), *[
        F.sum(F.when(F.col("value") == "?", F.col(c)).otherwise(0)).alias(f"no_{c}") for c in sides])
    is_category = F.col("feature") == "alchemy_category"
    categories = (values.where(is_category).groupBy("feature", "value").agg(*[F.sum(c).alias(c) for c in sides]).join(missing, "feature")
                  .groupBy("feature").agg((F.sum(F.abs(F.col("labelled") / F.col("all_labelled") - F.col("fresh") / F.col("all_fresh"))) / 2).alias("distance")))
    numbers = (values.where(~is_category & (F.col("value") != "?")).withColumn("value", F.col("value").cast("double"))
               .groupBy("feature", "value").agg(*[F.sum(c).alias(c) for c in sides]))
    upto = running_totals(numbers, ["value"], sides, ["feature"]).join(numbers.groupBy("feature").agg(*total("all", *sides)), "feature")
    share = lambda c: (F.col(f"{c}_before") + F.col(c)) / F.nullif(F.col(f"all_{c}"), F.lit(0))
    distances = upto.groupBy("feature").agg(F.max(F.abs(share("labelled") - share("fresh"))).alias("distance")).unionByName(categories)
    return missing.join(distances, "feature", "left").select(
        "feature", (F.col("no_labelled") / F.nullif("all_labelled", F.lit(0))).alias("missing_labelled"),
        (F.col("no_fresh") / F.nullif("all_fresh", F.lit(0))).alias("missing_fresh"), "distance")


_NUMBERS = ", ".join(PAGE_NUMERIC_COLUMNS)
PAGE_FEATURE_DRIFT_SQL = f"""
WITH v AS (SELECT 0 AS fresh, feature, value FROM (UNPIVOT site_pages ON alchemy_category, {_NUMBERS} INTO NAME feature VALUE value)
           UNION ALL SELECT 1, feature, value FROM (UNPIVOT site_pages_fresh ON alchemy_category, {_NUMBERS} INTO NAME feature VALUE value)),
m AS (SELECT feature, avg((value = '?')::INTEGER) FILTER (fresh = 0) AS missing_labelled,
             avg((value = '?')::INTEGER) FILTER (fresh = 1) AS missing_fresh FROM v GROUP BY feature),
c AS (SELECT feature, value, count(*) FILTER (fresh = 0) / (SELECT count(*) FROM site_pages) AS a,
             count(*) FILTER (fresh = 1) / (SELECT count(*) FROM site_pages_fresh) AS b
      FROM v WHERE feature = 'alchemy_category' GROUP BY ALL),
n AS (SELECT feature, value::DOUBLE AS x, fresh FROM v WHERE feature <> 'alchemy_category' AND value <> '?'),
k AS (SELECT feature, x, sum(1 - fresh) OVER w / sum(1 - fresh) OVER (PARTITION BY feature) AS a,
             sum(fresh) OVER w / sum(fresh) OVER (PARTITION BY feature) AS b FROM n WINDOW w AS (PARTITION BY feature ORDER BY x)),
d AS (SELECT feature, max(abs(a - b)) AS distance FROM k GROUP BY feature
      UNION ALL SELECT feature, sum(abs(a - b)) / 2 FROM c GROUP BY feature)
SELECT feature, missing_labelled, missing_fresh, distance FROM m LEFT JOIN d USING (feature)
"""
