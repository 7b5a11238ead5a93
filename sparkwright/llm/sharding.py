"""Stable assignment of keys to shards by jump consistent hashing, in Spark's own functions.

A key walks upwards through the shard numbers in random jumps that depend on the key
and the place it stands at, and stays at the last place below the shard count. With one
shard more, a key either stays or jumps into the new shard, and no table of shards exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.session import checkpointed

# A walk below 2^31 shards takes 22 jumps on average; none of 2^64 keys is expected to take this many.
MOST_JUMPS = 128


def jump_shard(key: Column | str, shards: int) -> Column:
    """Shard of ``key`` among ``shards`` shards, from 0. A null key has a fixed shard."""
    key = F.col(key) if isinstance(key, str) else key

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1  # 1 to 2^31
        beyond = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / draw)).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("at"), beyond.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda s: s["at"].cast("int"))


def shard_documents(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 1, ``slot`` numbers a shard's documents from
    0 without gaps, and ``grown_shard`` is the shard after adding one more. A null text
    counts as empty; a null id has a fixed shard; rows that share an id share its shard
    and have slots of their own.

    The narrow rows are written once. Each written part numbers its own rows per shard
    and starts where the parts before it end, so no task holds a whole shard.
    """
    data = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    placed = checkpointed(docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(data) + 1).cast("long").alias("size"),
                         F.crc32(data).alias("text_crc32"), jump_shard(F.col(doc_id), shards).alias("shard"),
                         jump_shard(F.col(doc_id), shards + 1).alias("grown_shard")))
    placed = placed.withColumn("part", F.spark_partition_id())
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("slot", F.row_number().over(own) - 1).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("start")).alias("slot"),
                    "grown_shard"))
