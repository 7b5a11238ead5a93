"""Benchmark passages inside training documents, by size-partitioned MinHash containment.

A short test item inside a long document has a tiny Jaccard similarity with it, so
sketches of both sides would miss it. Only the items are sketched: by the smallest of
their shingle hashes, as many as the size class of the item needs for a document that
holds the asked share of the item to hold at least one of them (a document can lack at
most the rest of the shingles). Documents look up all their shingles in that small
sketch table where they are read, and every hit is confirmed at once on the full
shingle sets. Documents are never shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.words import SEPARATOR, word_count

# Largest sketch table held by each executor at once; larger benchmarks are searched in parts.
PART_BYTES = 32 << 20


def with_shingles(df: DataFrame, text: str, out: str, size: int = 5) -> DataFrame:
    """Add ``out``: the distinct hashes of all runs of ``size`` lower-cased words of ``text``.

    A text with fewer words has one, of its whole sequence; one without words (or null) has none.
    """
    words = F.filter(F.split(F.lower(F.col(text)), SEPARATOR), lambda w: w != "")
    hashes = F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<long>"))

    def shingles(of: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(of) - size),
                           lambda i: F.xxhash64(*[F.get(of, i + k) for k in range(size)]))
        return (F.when(F.size(of) >= size, F.array_distinct(runs))
                .when(F.size(of) > 0, F.array(F.xxhash64(of))).otherwise(of))

    # Bound to a variable, the word hashes are computed once per text and not once per shingle.
    return df.withColumn(out, F.get(F.transform(F.array(hashes), shingles), F.lit(0)))


def sketch_length(shingles: Column, containment: float) -> Column:
    """Hashes to keep of an item: enough for the largest item of its size class (powers of two)."""
    largest = F.pow(F.lit(2.0), F.floor(F.log2(shingles)) + 1)
    return (F.floor(largest * (1 - containment)) + 1).cast("int")


def contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, shingle_words: int = 5,
                 doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", short_items: bool = True) -> DataFrame:
    """Rows ``(doc_id, item_id, containment)``: documents holding at least that share of an item's shingles.

    One row per pair of ids, with the largest share where ids repeat. Null, empty and
    wordless texts match nothing. An item of fewer words than a shingle is found wherever a document
    has its words in a row; without ``short_items``, only in a document of exactly those words.
    Null ids are carried through as they are.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    found = [_holding(docs, items, containment, shingle_words)]
    if short_items:
        words = word_count("text")
        # Texts are hashed once more for each length below a shingle's that the benchmark has.
        lengths = items.select(words.alias("n")).where(F.col("n").between(1, shingle_words - 1)).distinct().collect()
        found += [_holding(docs, items.where(words == n), containment, n) for n, in lengths]
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def _holding(docs: DataFrame, items: DataFrame, containment: float, shingle_words: int) -> DataFrame:
    """Documents and the items they hold by runs of ``shingle_words`` words; pairs may repeat."""
    items = with_shingles(items, "text", "item", shingle_words).where(F.size("item") > 0)
    sketch = F.slice(F.array_sort("item"), 1, sketch_length(F.size("item"), containment))
    # Explode the sketch of each item; the item's full set stays beside it for the exact check.
    sketches = items.select("item_id", "item", F.explode(sketch).alias("shingle"))
    size = sketches.agg(F.sum(F.size("item") * 8 + 48)).first()[0] or 0
    parts = max(1, math.ceil(size / PART_BYTES))
    texts = with_shingles(docs, "text", "document", shingle_words)
    # The outer form spares the filter on empty arrays, which would hash every text once more.
    shingles = texts.select("doc_id", "document", F.explode_outer("document").alias("shingle"))
    share = F.size(F.array_intersect("item", "document")) / F.size("item")

    def search(part: int) -> DataFrame:
        some = sketches.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(parts)) == part)
        return (shingles.join(F.broadcast(some), "shingle").select("doc_id", "item_id", share.alias("containment"))
                .where(F.col("containment") >= containment))

    return reduce(DataFrame.unionByName, map(search, range(parts)))
