"""A training corpus from raw documents: five filters and assignments, each a whole pass of its own.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. ``run`` writes the
result of each stage as Parquet and reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.decontamination import contaminated
from sparkwright.llm.language import UNDETERMINED, language, train
from sparkwright.llm.mixing import mix_sources
from sparkwright.llm.near_duplicates import near_duplicates
from sparkwright.llm.sharding import jump_shard
from sparkwright.session import fresh_dir

SHARDS = 16


# Bits per byte of a text that no model makes shorter.
RAW_BITS = 8.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that the best language's model codes no shorter than raw bytes.

    These are gibberish and languages that no labelled document has. Null and empty texts go; repeated rows
    stay or go together.
    """
    found = docs.select(F.struct(*docs.columns).alias("row"), language(docs, train(docs)).alias("found"))
    return found.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.bits") < RAW_BITS)).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Documents without words, or without an id, are in no group and stay. Rows that share an id stay or go together.
    """
    copies = near_duplicates(docs, similarity_percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item. Documents without words, or without an id, stay.

    Items below five words count only where they are the whole document: so few words in a row are no sign of a copy.
    """
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    leaks = contaminated(docs, benchmark, short_items=False).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    Rows equal in id and text are repeated or left out together. Documents without words add nothing to any
    target and go.
    """
    name = "_mix"
    while name in docs.columns:
        name += "_"
    mixed = mix_sources(docs, out=name)
    copies = F.when(F.col(name)["size"] > 0, F.col(name)["copies"]).otherwise(0).cast("int")
    return mixed.select(F.explode(F.array_repeat(F.struct(*docs.columns), copies)).alias("row")).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` each document belongs to, by its id; a column of that name is replaced. Null ids share one."""
    return docs.withColumn("shard", jump_shard("doc_id", SHARDS))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    base = fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs
