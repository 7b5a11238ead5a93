"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight; a source takes
its documents by rising key until its word budget is full. A budget above the source's
size takes whole epochs first and samples only the rest. A source's cut is found from
word totals of key ranges, then inside the one range where the budget ends, so the
sampling needs no global sort, and documents compare their own key with the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.functions.random import uniform
from sparkwright.llm.words import word_count
from sparkwright.operators.relational import broadcast_if_small
from sparkwright.session import checkpointed

RANGES = 4096


def quality_weight(text: str, words: Column) -> Column:
    """From 1 to 4: documents with fewer runs of digits and symbols per word weigh more."""
    runs = F.coalesce(F.regexp_count(text, F.lit(r"[^\p{L}\s]+")), F.lit(0))
    return F.lit(1.0) + F.lit(3.0) * words / F.greatest(words + runs, F.lit(1))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: words each source gives to the mix.

    Sources in code point order, null last, take the weights in turn and split ``share``
    times all words by them; none exceeds ``most`` times its size, and what is left over
    is split again. That is one common rate per weight: the sources that meet their limit
    first, by limit per weight, keep the limit, and the others divide the rest.
    """
    everyone = Window.partitionBy(F.lit(0))
    position = F.row_number().over(everyone.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    t = sizes.withColumn("weight", F.get(turn, F.pmod(position, F.lit(len(weights)))))
    t = t.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = everyone.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    t = (t.withColumn("total", F.sum("source_size").over(everyone) * F.lit(float(share)))
         .withColumn("limits_before", F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0.0)))
         .withColumn("weight_left", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))))
    # The rate at the first source, in that order, that stays below its limit holds for all after it.
    t = t.withColumn("rate", (F.col("total") - F.col("limits_before")) / F.col("weight_left"))
    free = F.min(F.when(F.col("rate") * F.col("weight") < F.col("limit"), F.struct("limits_before", "rate"))).over(everyone)
    t = t.withColumn("free", free)
    capped = F.col("free").isNull() | (F.col("limits_before") < F.col("free.limits_before"))
    target = F.when(capped, F.col("limit")).otherwise(F.least(F.col("limit"), F.col("free.rate") * F.col("weight")))
    return t.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 8, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                quality: Column | None = None, out: str = "mix") -> DataFrame:
    """All rows of ``docs`` with a struct column ``out``: ``size, source_size, target, copies, taken``.

    ``size`` counts words, ``copies`` says how often the mix repeats the document and
    ``taken`` is their product. Null and empty texts have size 0 and take nothing; a null
    source is a source of its own. A column that bears the name ``out`` is replaced. The draw depends on
    id, text and seed alone: reruns agree, and rows equal in both are taken or left together.
    """
    # Counted in a column of its own, or every expression on it would count the words again.
    docs = docs.withColumn("_mix_words", word_count(text))
    size = F.col("_mix_words")
    weight = quality if quality is not None else quality_weight(text, size)
    # Rises with the exponential key, and spreads it over 0 to 1.
    key = F.lit(1.0) - F.pow(F.lit(1.0) - uniform(seed, F.col(doc_id), F.col(text)), F.lit(1.0) / weight)
    docs = docs.withColumn("_mix_key", key)
    drawn = docs.select(F.col(source).alias("source"), size.alias("size"), F.col("_mix_key").alias("key"))
    in_range = F.floor(F.col("key") * RANGES)
    drawn = checkpointed(drawn.withColumn("range", in_range).where("size > 0"))
    ranges = checkpointed(drawn.groupBy("source", "range").agg(F.sum("size").alias("words")))

    every = docs.select(F.col(source).alias("source")).distinct().withColumn("words", F.lit(0).cast("long"))
    sizes = ranges.select("source", "words").unionByName(every).groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = checkpointed(source_targets(sizes, weights, share, most))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = plan.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    rows = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.withColumn("before", F.coalesce(F.sum("words").over(rows), F.lit(0)))
    ends = (before.alias("r").join(broadcast_if_small(plan).alias("p"), F.expr("r.source <=> p.source"))
            .where("before <= rest and before + words > rest").select("r.source", "range", "before", "rest"))
    last = (drawn.alias("d").join(broadcast_if_small(ends).alias("e"),
                                  F.expr("d.source <=> e.source and d.range = e.range"))
            .select("d.source", "d.key", "d.size", "e.before", "e.rest"))
    up_to = Window.partitionBy("source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    # The document on which the budget ends counts if at least half of it fits.
    middle = F.col("before") + F.coalesce(F.sum("size").over(up_to), F.lit(0)) + F.col("size") / 2
    cuts = last.withColumn("fits", middle <= F.col("rest")).where("fits").groupBy("source").agg(F.max("key").alias("cut"))
    plan = (plan.alias("p").join(ends.alias("e"), F.expr("p.source <=> e.source"), "left")
            .join(cuts.alias("c"), F.expr("p.source <=> c.source"), "left")
            .select(F.col("p.source").alias("_mix_source"), F.struct(
                "source_size", "target", "epochs", (F.coalesce("range", F.lit(0)) / RANGES).alias("full"),
                F.coalesce("cut", F.lit(-1.0)).alias("cut")).alias("_mix_plan")))
    key, plan_of = F.col("_mix_key"), lambda name: F.col("_mix_plan")[name]
    copies = plan_of("epochs") + ((key < plan_of("full")) | (key <= plan_of("cut"))).cast("int")
    joined = docs.join(broadcast_if_small(plan), docs[source].eqNullSafe(F.col("_mix_source")))
    mix = F.struct(size.alias("size"), plan_of("source_size").alias("source_size"), plan_of("target").alias("target"),
                   copies.alias("copies"), (size * copies).alias("taken"))
    return joined.select(*[docs[c] for c in docs.columns if c not in (out, "_mix_words", "_mix_key")], mix.alias(out))
