"""Item recommendations from user histories (``kv_lines``), and a test of how good they are.

Two items support each other by the number of users who hold both. The table of supports is the
product of the user-by-item table with itself, and a user's scores are the product of the user's
row with that table, so both are sparse matrix products.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.udfs import generate_rows
from sparkwright.operators.matrices import matrix_multiply
from sparkwright.operators.ordering import running_totals
from sparkwright.operators.relational import latest_by
from sparkwright.plans.key_value import _KV_FIELDS_SQL, kv_fields
from sparkwright.session import checkpointed

log = logging.getLogger(__name__)


def user_histories(spark: SparkSession, root: str) -> DataFrame:
    """``user, history``: the item keys of each user's latest history line, as written."""
    f = kv_fields(spark, root).where((F.col("file_name") == "user_history.csv") & (F.size("fields") >= 2))
    lines = f.select(F.get("fields", F.lit(0)).alias("user"), F.get("fields", F.lit(1)).alias("history"), "line_id")
    return latest_by(lines, ["user"], "line_id", ["history"]).select("user", "history")


def _listed(history: str = "history"):
    return F.array_remove(F.split(history, ","), "")


def held_items(histories: DataFrame, items_of: Callable[[str], Iterable[str]] | None = None) -> DataFrame:
    """Each item of each user once: ``user, item``.

    ``items_of`` turns one history into its items; by default these are its comma-separated,
    non-empty entries, by Spark's own functions.
    """
    if items_of is None:
        return histories.select("user", F.explode(F.array_distinct(_listed())).alias("item"))
    rows = generate_rows(histories, lambda history: ((item,) for item in items_of(history)), ["history"], "item string")
    return rows.select("user", "item").distinct()


def _matrix(held: DataFrame) -> DataFrame:
    return held.select(F.col("user").alias("i"), F.col("item").alias("j"), F.lit(1).cast("long").alias("v"))


def item_support(held: DataFrame) -> DataFrame:
    """``i, j, v``: the number of users who hold both items, for all pairs that any user holds."""
    pairs = matrix_multiply(_matrix(held), _matrix(held), transpose_a=True)
    return checkpointed(pairs.where("i != j"))


def recommend(histories: DataFrame, k: int = 10, items_of: Callable[[str], Iterable[str]] | None = None) -> DataFrame:
    """The ``k`` items outside each user's history with the largest support from it: ``user, rank, item, score``."""
    held = checkpointed(held_items(histories, items_of))
    scores = matrix_multiply(_matrix(held), item_support(held)).toDF("user", "item", "score")
    new = scores.join(held, ["user", "item"], "left_anti")
    best = Window.partitionBy("user").orderBy(F.col("score").desc(), "item")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user", "rank", "item", "score")


def user_item_recommendations(spark: SparkSession, root: str, items_of: Callable[[str], Iterable[str]] | None = None) -> DataFrame:
    """Ten items per user that other users' histories hold together with the user's own."""
    return recommend(user_histories(spark, root), 10, items_of)


_HELD_SQL = r"""
f AS (""" + _KV_FIELDS_SQL + r"""),
h AS (SELECT fields[1] AS user, arg_max(fields[2], line_id) AS history FROM f
      WHERE file_name = 'user_history.csv' AND len(fields) >= 2 GROUP BY 1),
held AS (SELECT DISTINCT user, item FROM (SELECT user, unnest(string_split(history, ',')) AS item FROM h) WHERE item <> '')
"""

USER_ITEM_RECOMMENDATIONS_SQL = "WITH " + _HELD_SQL + r""",
s AS (SELECT a.item AS i, b.item AS j, count(*) AS n FROM held a JOIN held b ON a.user = b.user AND a.item <> b.item GROUP BY ALL),
scored AS (SELECT held.user, s.j AS item, sum(s.n)::BIGINT AS score FROM held JOIN s ON held.item = s.i
           WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.user = held.user AND o.item = s.j) GROUP BY ALL)
SELECT user, row_number() OVER (PARTITION BY user ORDER BY score DESC, item)::INTEGER AS rank, item, score
FROM scored QUALIFY rank <= 10
"""


def recommendation_hit_test(spark: SparkSession, root: str) -> DataFrame:
    """Where co-occurrence and plain popularity rank the last item of each user, hidden for the test.

    Users with two or more items are tested. Only other users' histories count. The shares of users
    whose hidden item is among the first ten are logged.
    """
    listed = user_histories(spark, root).select("user", _listed().alias("listed"), F.array_distinct(_listed()).alias("items"))
    listed = checkpointed(listed)
    held = listed.select("user", F.explode("items").alias("item"))
    tested = checkpointed(listed.where(F.size("items") > 1).select("user", F.element_at("listed", -1).alias("hidden"), "items"))
    rest = tested.select("user", F.explode(F.array_remove("items", F.col("hidden"))).alias("item"))

    # The user's own history counts once for each item of the rest, and only for the hidden item.
    scores = matrix_multiply(_matrix(rest), item_support(held)).toDF("user", "item", "score").join(rest, ["user", "item"], "left_anti")
    own = tested.select("user", F.col("hidden").alias("item"), (F.size("items") - 1).alias("own"))
    scores = checkpointed(scores.join(own, ["user", "item"], "left").withColumn("score", F.col("score") - F.coalesce("own", F.lit(0))))
    hidden = scores.where("own is not null and score > 0").select("user", F.col("item").alias("hidden"), F.col("score").alias("at"))
    ahead = (F.col("score") > F.col("at")) | ((F.col("score") == F.col("at")) & (F.col("item") <= F.col("hidden")))
    item_rank = scores.join(hidden, "user").where(ahead).groupBy("user").agg(F.count(F.lit(1)).alias("item_rank"))

    # Items ahead of (users - 1, hidden) in the order of popularity, which the hidden item itself always is.
    popular = checkpointed(held.groupBy("item").agg(F.count(F.lit(1)).alias("users")))
    wanted = tested.join(popular.select(F.col("item").alias("hidden"), (F.col("users") - 1).alias("others")), "hidden").where("others > 0")
    probes = wanted.select(F.col("hidden").alias("item"), F.col("others").alias("users")).distinct()
    order = popular.select("item", "users", F.lit(1).alias("one")).unionByName(probes.withColumn("one", F.lit(0)))
    places = running_totals(order, [F.col("users").desc(), F.col("item"), F.col("one")], ["one"]).where("one = 0")
    places = places.select(F.col("item").alias("hidden"), F.col("one_before").alias("ahead"))
    known = rest.join(popular, "item").join(wanted.select("user", "hidden", "others"), "user").where(
        (F.col("users") > F.col("others")) | ((F.col("users") == F.col("others")) & (F.col("item") < F.col("hidden"))))
    known = known.groupBy("user").agg(F.count(F.lit(1)).alias("known"))
    popular_rank = (wanted.join(places, "hidden").join(known, "user", "left")
                    .select("user", (F.col("ahead") - F.coalesce("known", F.lit(0))).alias("popular_rank")))

    found = checkpointed(tested.select("user", "hidden").join(item_rank, "user", "left").join(popular_rank, "user", "left"))
    shares = found.agg(*[F.avg(F.coalesce(F.col(c) <= 10, F.lit(False)).cast("double")).alias(c) for c in ("item_rank", "popular_rank")])
    log.info("hidden items among the first ten: %s", shares.first())
    return found


RECOMMENDATION_HIT_TEST_SQL = "WITH " + _HELD_SQL + r""",
l AS (SELECT user, list_filter(string_split(history, ','), lambda x: x <> '') AS l FROM h),
t AS (SELECT user, l[-1] AS hidden FROM l WHERE len(list_distinct(l)) > 1),
c AS (SELECT t.user, t.hidden, i.item FROM t, (SELECT DISTINCT item FROM held) i
      WHERE i.item = t.hidden OR NOT EXISTS (SELECT 1 FROM held WHERE held.user = t.user AND held.item = i.item)),
o AS (SELECT c.user, c.hidden, c.item, count(DISTINCT b.user) AS users,
             count(r.item) AS score
      FROM c LEFT JOIN held b ON b.item = c.item AND b.user <> c.user
      LEFT JOIN held m ON m.user = b.user AND m.item <> c.item
      LEFT JOIN held r ON r.user = c.user AND r.item = m.item AND r.item <> c.hidden GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY user ORDER BY score DESC, item) AS by_score,
             row_number() OVER (PARTITION BY user ORDER BY users DESC, item) AS by_users FROM o)
SELECT user, hidden, CASE WHEN score > 0 THEN by_score END AS item_rank, CASE WHEN users > 0 THEN by_users END AS popular_rank
FROM k WHERE item = hidden
"""
