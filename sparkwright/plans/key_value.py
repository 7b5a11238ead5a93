"""Jobs over three tab-separated key/value files read line by line (``kv_lines``).

``item_list.csv`` lines are ``key, title, category, price``; ``user_history.csv``
lines are a user key and comma-separated item keys; ``feature_scores.csv``
lines are a feature name and a number. Field 0 is the key; a later line for a
key replaces an earlier one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.text import strip_line_ending
from sparkwright.operators.counting import top_k
from sparkwright.operators.relational import cogroup, latest_by
from sparkwright.session import fresh_dir
from sparkwright.sources.tables import read_table

log = logging.getLogger(__name__)

# Destination hash for each source file.
HASH_FOR_FILE = {
    "item_list.csv": "rcmd_item_list",
    "user_history.csv": "rcmd_user_history",
    "feature_scores.csv": "rcmd_features_score",
}


def kv_fields(spark: SparkSession, root: str) -> DataFrame:
    """Lines with only the final line ending removed, and their tab-separated fields."""
    lines = read_table(spark, root, "kv_lines")
    stripped = lines.select("line_id", "file_name", strip_line_ending("line").alias("text"))
    return stripped.withColumn("fields", F.split("text", "\t", -1))


def kv_hash_entries(spark: SparkSession, root: str) -> DataFrame:
    """The ``(hash_name, field, value, line_id)`` rows that the hash load writes.

    The field is the text before the first tab (lines without a tab are
    skipped). Item lines keep the whole line as the value; the other files
    keep the second field. The largest ``line_id`` wins per field.
    """
    f = kv_fields(spark, root).where(F.size("fields") >= 2)
    hash_name = F.element_at(F.create_map(*[F.lit(x) for kv in HASH_FOR_FILE.items() for x in kv]),
                             F.col("file_name"))
    value = F.when(F.col("file_name") == "item_list.csv", F.col("text")).otherwise(F.get(F.col("fields"), 1))
    entries = f.select(hash_name.alias("hash_name"), F.get(F.col("fields"), 0).alias("field"),
                       value.alias("value"), "line_id").where(F.col("hash_name").isNotNull())
    return latest_by(entries, ["hash_name", "field"], "line_id", ["value"]).select(
        "hash_name", "field", "value", "line_id")


def kv_hash_load(spark: SparkSession, root: str) -> DataFrame:
    """Winning hash entries, written to the store named by ``sparkwright.kv.client_factory``.

    The setting is ``module:function`` returning a client with ``pipeline()``
    (``hset``/``execute``); writes go in pipelined batches per partition.
    Without it the entries are returned unwritten.
    """
    from sparkwright.sources.sinks import factory_from_setting, load_hashes

    entries = kv_hash_entries(spark, root)
    factory = spark.conf.get("sparkwright.kv.client_factory", None)
    if factory:
        load_hashes(entries, factory_from_setting(factory))
    return entries


_KV_FIELDS_SQL = r"""
SELECT line_id, file_name, t AS text, string_split(t, chr(9)) AS fields
FROM (SELECT line_id, file_name, regexp_replace(line, '\r?\n$', '') AS t FROM kv_lines)
"""

KV_HASH_LOAD_SQL = r"""
WITH f AS (""" + _KV_FIELDS_SQL + r"""),
e AS (SELECT CASE file_name WHEN 'item_list.csv' THEN 'rcmd_item_list'
                            WHEN 'user_history.csv' THEN 'rcmd_user_history'
                            WHEN 'feature_scores.csv' THEN 'rcmd_features_score' END AS hash_name,
             fields[1] AS field,
             CASE WHEN file_name = 'item_list.csv' THEN text ELSE fields[2] END AS value, line_id
      FROM f WHERE len(fields) >= 2)
SELECT hash_name, field, arg_max(value, line_id) AS value, max(line_id) AS line_id
FROM e WHERE hash_name IS NOT NULL GROUP BY hash_name, field
"""


def _history_entries(f: DataFrame) -> DataFrame:
    return (f.select(F.get(F.col("fields"), 0).alias("user"),
                     F.explode(F.split(F.get(F.col("fields"), 1), ",", -1)).alias("item"))
            .where(F.col("item") != ""))


def item_history_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per item key: all listed prices and all users whose history lists it."""
    f = kv_fields(spark, root)
    prices = (f.where((F.col("file_name") == "item_list.csv") & (F.size("fields") >= 4))
              .select(F.get(F.col("fields"), 0).alias("item"), F.get(F.col("fields"), 3).alias("price")))
    users = _history_entries(f.where((F.col("file_name") == "user_history.csv") & (F.size("fields") >= 2)))
    return cogroup(prices, users, "item", "price", "user", "prices", "users")


ITEM_HISTORY_COGROUP_SQL = r"""
WITH f AS (""" + _KV_FIELDS_SQL + r"""),
p AS (SELECT fields[1] AS item, fields[4] AS price FROM f
      WHERE file_name = 'item_list.csv' AND len(fields) >= 4),
u AS (SELECT item, user_ FROM (SELECT fields[1] AS user_, unnest(string_split(fields[2], ',')) AS item
      FROM f WHERE file_name = 'user_history.csv' AND len(fields) >= 2) WHERE item <> ''),
k AS (SELECT item FROM p UNION SELECT item FROM u)
SELECT k.item,
       coalesce((SELECT list_sort(list(price)) FROM p WHERE p.item = k.item), []) AS prices,
       coalesce((SELECT list_sort(list(user_)) FROM u WHERE u.item = k.item), []) AS users
FROM k
"""


def top_items_by_history(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` items in the most users' current histories, with current titles."""
    f = kv_fields(spark, root)
    current = latest_by(f.where(F.col("file_name") == "user_history.csv")
                        .select(F.get(F.col("fields"), 0).alias("user"), "line_id", "fields"),
                        ["user"], "line_id", ["fields"])
    items = (current.select("user", F.explode(F.array_distinct(F.split(F.get(F.col("fields"), 1), ",", -1))).alias("item"))
             .where(F.col("item") != ""))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("users"))
    top = top_k(counts, k, [F.col("users").desc(), F.col("item").asc()])
    # Only the k winning items need a title: their lines are picked out with the
    # k-row top list broadcast (a fixed bound), before the latest-line reduction.
    item_lines = (f.where(F.col("file_name") == "item_list.csv")
                  .select(F.get(F.col("fields"), 0).alias("item"), "line_id", "fields")
                  .join(F.broadcast(top.select("item")), "item"))
    titles = latest_by(item_lines, ["item"], "line_id", ["fields"]).select(
        "item", F.get(F.col("fields"), 1).alias("title"))
    return top.join(titles, "item", "left").select("rank", "item", "users", "title")


TOP_ITEMS_BY_HISTORY_SQL = r"""
WITH f AS (""" + _KV_FIELDS_SQL + r"""),
cur AS (SELECT fields[1] AS user_, arg_max(fields, line_id) AS fields FROM f
        WHERE file_name = 'user_history.csv' GROUP BY 1),
it AS (SELECT DISTINCT user_, item FROM (SELECT user_, unnest(string_split(fields[2], ',')) AS item FROM cur
       WHERE len(fields) >= 2) WHERE item <> ''),
c AS (SELECT item, count(*)::BIGINT AS users FROM it GROUP BY item),
t AS (SELECT fields[1] AS item, arg_max(fields, line_id) AS fields FROM f
      WHERE file_name = 'item_list.csv' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY users DESC, c.item) AS INTEGER) AS rank, c.item, users,
       CASE WHEN len(t.fields) >= 2 THEN t.fields[2] END AS title
FROM c LEFT JOIN t ON c.item = t.item ORDER BY users DESC, c.item LIMIT 10
"""


def item_lines(spark: SparkSession, root: str) -> DataFrame:
    """Item lines with their four fields typed, and a ``reason`` for those that can't be used (else null)."""
    f = kv_fields(spark, root).where("file_name = 'item_list.csv'").withColumn("size", F.size("fields"))
    field = lambda k: F.get(F.col("fields"), k)
    reason = (F.when(F.col("size") != 4, F.concat(F.col("size").cast("string"), F.lit(" fields, not 4")))
              .when(field(0) == "", "no item key")
              .when(~field(3).rlike(r"\A[0-9]+(\.[0-9]+)?\z"), "price is not a plain number"))
    lower = F.translate(field(2), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return f.select("line_id", "text", field(0).alias("item"), field(1).alias("title"), lower.alias("category"),
                    F.when(reason.isNull(), field(3)).cast("double").alias("price"), reason.alias("reason"))


def item_catalogue_load(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """The latest usable line of every item, typed. The others are written to the new folder ``quarantine``.

    The quarantine table has ``line_id, line, reason``; by default it goes to a fresh folder below the
    checkpoint folder, which the log names.
    """
    lines = item_lines(spark, root)
    folder = quarantine or fresh_dir(spark, "item-quarantine")
    lines.where("reason is not null").select("line_id", F.col("text").alias("line"), "reason").write.parquet(folder)
    log.info("item lines set aside: %s", folder)
    good = lines.where("reason is null")
    return latest_by(good, ["item"], "line_id", ["title", "category", "price"]).select("item", "title", "category", "price", "line_id")


ITEM_CATALOGUE_LOAD_SQL = r"""
WITH f AS (""" + _KV_FIELDS_SQL + r"""),
g AS (SELECT line_id, fields FROM f WHERE file_name = 'item_list.csv' AND len(fields) = 4 AND fields[1] <> ''
      AND regexp_full_match(fields[4], '[0-9]+(\.[0-9]+)?'))
SELECT fields[1] AS item, arg_max(fields[2], line_id) AS title,
       translate(arg_max(fields[3], line_id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS category,
       arg_max(fields[4], line_id)::DOUBLE AS price, max(line_id) AS line_id
FROM g GROUP BY fields[1]
"""
