"""Selecting documents that resemble good ones, by importance resampling on hashed n-grams.

Two models count hashed words and word pairs: one over documents labelled good, one over
the whole corpus. A document's weight is the ratio of its likelihoods under both per 100 words, and
adding Gumbel noise to the logarithm and taking the largest values draws documents
without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.random import uniform
from sparkwright.llm.words import _BASE, mix, pieces, word_hashes
from sparkwright.operators.ordering import global_rank
from sparkwright.session import checkpointed, ship_package

BUCKETS = 10_000
# A text's log ratio is scaled to this length, or a long text's rounding errors would outweigh its kind.
WORDS = 100
# Labelled documents the target model learns from, at most.
TARGET_SAMPLE = 20_000


def _features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per run of texts: first row, end row, n-gram buckets in order, and where each text's begin.

    Every word gives its own bucket and the one of its pair with the next word of the text.
    """
    for first, last, raw, starts in pieces(texts):
        words, at = word_hashes(raw, starts)
        pairs = words.copy()
        pairs[:-1] = mix(words[:-1] * _BASE + words[1:])
        ends = at[1:][np.diff(at) > 0] - 1  # the last word of a text has no next one
        pairs[ends] = words[ends]
        buckets = np.stack([words % np.uint64(BUCKETS), pairs % np.uint64(BUCKETS)], axis=1).astype(np.int64)
        yield first, last, buckets, at


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False)
        for first, last, buckets, at in _features(batch.column(0)):
            counts[0] += np.bincount(buckets.ravel(), minlength=BUCKETS)
            chosen = np.repeat(good[first:last], np.diff(at))
            counts[1] += np.bincount(buckets[chosen].ravel(), minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])],
                                     ["bucket", "corpus", "good"])


def log_ratios(docs: DataFrame, good_ids: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Per bucket: log probability among good documents less the one in the whole corpus (add-one smoothed)."""
    ship_package(docs.sparkSession)
    marked = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(good_ids), "doc_id", "left")
    marked = marked.select("text", F.coalesce("good", F.lit(False)).alias("good"))
    sums = marked.mapInArrow(_count, "bucket long, corpus long, good long").groupBy("bucket").agg(F.sum("corpus"), F.sum("good"))
    counts = np.zeros((BUCKETS, 2))
    for bucket, corpus, good in sums.collect():
        counts[bucket] = corpus, good
    p = np.log(counts + 1) - np.log(counts.sum(axis=0) + BUCKETS)
    return p[:, 1] - p[:, 0]


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 4,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, log_weight, selected``.

    ``share`` of all documents are selected, by default the share of good ones among the
    labelled (``quality`` 1 of 0 and 1). The target model learns from at most
    ``TARGET_SAMPLE`` good documents, drawn by id; the corpus model counts every document.
    Null and wordless texts weigh 1 (log 0). Equal rows draw the same noise; ties at the
    cut are selected together. Without a good document every weight is 1.
    """
    spark = docs.sparkSession
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    if share is None:
        share = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
        share = 1.0 if share is None else share
    good = (known.where("quality = 1 and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_SAMPLE)
            .select("doc_id", F.lit(True).alias("good")))
    ratios = spark.sparkContext.broadcast(log_ratios(docs, good, doc_id, text))

    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for first, last, buckets, at in _features(texts):
            some = np.flatnonzero(np.diff(at) > 0)
            if len(some):
                sums = np.add.reduceat(ratios.value[buckets].sum(axis=1), at[some])
                out[first + some] = sums * WORDS / np.diff(at)[some]
        return pa.array(out)

    noise = -F.log(-F.log(F.greatest(uniform(seed, F.col(doc_id), F.col(text)), F.lit(1e-300))))
    drawn = docs.select(F.col(doc_id).alias("doc_id"), F.arrow_udf(weigh, "double")(F.col(text)).alias("log_weight"),
                        noise.alias("noise"))
    drawn = checkpointed(drawn.withColumn("key", F.col("log_weight") + F.col("noise")))
    wanted = round(share * drawn.count())
    last = global_rank(drawn.select("key"), [F.col("key").desc()]).where(F.col("rank") == wanted).first()
    cut = last["key"] if last else float("inf")
    return drawn.select("doc_id", "log_weight", (F.col("key") >= cut).alias("selected"))
