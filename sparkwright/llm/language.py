"""Language of whole texts by prediction by partial matching on bytes.

Each language has a tree of byte contexts up to three bytes long. A byte that followed
the longest context in training is coded from that context's counts; otherwise the
context pays for an escape and the next shorter one is asked (escape method C). The
counts are frozen after training, so the exact code length of every byte window is a
table entry, and a text belongs to the language that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.random import uniform
from sparkwright.llm.words import _LOWER, pieces
from sparkwright.session import ship_package

UNDETERMINED = "und"
# Training documents drawn per language, in expectation.
SAMPLE_PER_LANGUAGE = 2000
_ORDERS = 4  # contexts of 0 to 3 bytes


def windows(raw: memoryview) -> np.ndarray:
    """The last four bytes at every place of a text (A-Z lower-cased), as one number; a space stands before it."""
    b = np.frombuffer(b"   " + bytes(raw).translate(_LOWER), np.uint8).astype(np.uint32)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def _window_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        for first, last, raw, starts in pieces(batch.column(1)):
            found: dict[str, list[np.ndarray]] = {}
            for i in range(first, last):
                found.setdefault(langs[i], []).append(windows(raw[starts[i - first]:starts[i - first + 1]]))
            for lang, grams in found.items():
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)],
                    ["lang", "gram", "n"])


class ContextTrees:
    """Code lengths, in bits, of the windows seen in training, for every language at once."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        self.keys, self.bits, self.contexts, self.escapes = [], [], [], []
        by_lang = [counts[counts["lang"] == x] for x in self.langs]
        for order in range(_ORDERS):
            mask = np.uint32((1 << 8 * (order + 1)) - 1)
            keys = np.unique(counts["gram"].to_numpy(np.uint32) & mask)
            owners = np.unique(keys >> np.uint32(8))
            bits = np.zeros((len(keys), len(self.langs)), np.float32)
            escapes = np.zeros((len(owners), len(self.langs)), np.float32)
            owner = np.searchsorted(owners, keys >> np.uint32(8))
            shorter = self.code_lengths(keys, order)
            for k, rows in enumerate(by_lang):
                n = np.bincount(np.searchsorted(keys, rows["gram"].to_numpy(np.uint32) & mask), rows["n"], len(keys))
                total, kinds = np.bincount(owner, n, len(owners)), np.bincount(owner, n > 0, len(owners))
                with np.errstate(divide="ignore"):
                    escapes[:, k] = np.where(total > 0, np.log2(total + kinds) - np.log2(np.maximum(kinds, 1)), 0)
                    seen = np.log2(np.maximum(total + kinds, 1))[owner] - np.log2(n)
                bits[:, k] = np.where(n > 0, seen, escapes[owner, k] + shorter[:, k])
            self.keys.append(keys), self.bits.append(bits)
            self.contexts.append(owners), self.escapes.append(escapes)

    def code_lengths(self, grams: np.ndarray, orders: int = _ORDERS) -> np.ndarray:
        """Bits of the last byte of each window given the bytes before it, a column per language."""
        if not orders:
            return np.full((len(grams), len(self.langs)), 8, np.float32)
        keys, contexts = self.keys[orders - 1], self.contexts[orders - 1]
        grams = grams & np.uint32((1 << 8 * orders) - 1)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = self.bits[orders - 1][at]
        new = np.flatnonzero(keys[at] != grams)
        if len(new):
            owner = grams[new] >> np.uint32(8)
            at = np.minimum(np.searchsorted(contexts, owner), len(contexts) - 1)
            known = (contexts[at] == owner)[:, None]
            out[new] = self.escapes[orders - 1][at] * known + self.code_lengths(grams[new], orders - 1)
        return out

    def predict(self, texts: pa.Array) -> pa.Array:
        """Language, its share of the likelihood over all languages, and bits per byte; null texts are undetermined.

        Three spaces stand before every text, as in training, so that no text depends on its neighbours.
        """
        total, size = np.zeros((len(texts), len(self.langs))), np.ones(len(texts))
        spaces, nothing = (pa.scalar(x, pa.large_string()) for x in ("   ", ""))
        spaced = pc.binary_join_element_wise(spaces, pc.fill_null(texts, "").cast(pa.large_string()), nothing)
        for first, last, raw, starts in pieces(spaced):
            bits = self.code_lengths(windows(raw))
            bits[starts[:-1, None] + np.arange(3)] = 0
            total[first:last] = np.add.reduceat(bits, starts[:-1], axis=0, dtype=np.float64)
            size[first:last] = np.maximum(np.diff(starts) - 3, 1)
        best = total.argmin(axis=1)
        score = 1 / np.exp2(np.maximum(total.min(axis=1)[:, None] - total, -1000)).sum(axis=1)
        null = texts.is_null().to_numpy(zero_copy_only=False)
        lang = np.where(null, UNDETERMINED, np.array(self.langs, object)[best])
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(np.where(null, 0.0, score)),
                                           pa.array(total.min(axis=1) / size)], ["lang", "score", "bits"])


def train(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees | None:
    """Context trees from a bounded sample of labelled documents; None without a labelled text.

    About ``per_language`` whole documents of each language are drawn by a hash of
    their text, which bounds the counts that reach the driver.
    """
    ship_package(docs.sparkSession)
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    drawn = known.where(uniform("language", F.col("text")) < F.element_at(share, F.col("lang")))
    counts = drawn.mapInArrow(_window_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    return ContextTrees(table) if len(table) else None


def _predict(model: Broadcast, texts: pa.Array) -> pa.Array:
    return model.value.predict(texts)


def language(docs: DataFrame, model: ContextTrees | None, text: str = "text") -> Column:
    """A struct ``lang, score, bits`` for each text of ``docs``; ``und`` and 0 if it is null or holds no letter.

    ``bits`` is the code length per byte under that language: high for gibberish and for languages that
    training didn't hold. Without a model every text is undetermined.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits"))
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        return _predict(shared, texts)

    return F.arrow_udf(run, "lang string, score double, bits double")(F.when(F.col(text).rlike(r"\p{L}"), F.col(text)))
