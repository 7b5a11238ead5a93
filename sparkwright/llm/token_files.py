"""Token ids of documents in compressed files, in ascending document order.

The files are Parquet: a row is a block of whole documents with their ids, token counts
and the range-coded token ids. Blocks decode on their own, so readers split and retry freely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.range_coder import decode, encode
from sparkwright.llm.word_tokens import WordIds, byte_bpe
from sparkwright.llm.words import pieces
from sparkwright.operators.relational import broadcast_if_small
from sparkwright.session import ship_package, shuffle_partitions

END_ID = 0
# A block closes at the first document that fills it.
BLOCK_TOKENS = 1 << 20


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> tuple[WordIds, int]:
    from tokenizers import Tokenizer

    return WordIds(byte_bpe(definition), marks=True), Tokenizer.from_str(definition).get_vocab_size()


def _encode(words: WordIds, texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, raw, starts in pieces(texts):
        places, of_text = words.places_of(raw, starts)
        ids, begin = words.ids_of(places)
        yield from np.split(ids.astype("<u4"), begin[of_text[1:-1]])


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


_BLOCKS = "part int, block int, doc_ids array<long>, lengths array<long>, tokens binary"


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``END_ID``, under the new folder ``path``.

    Documents go in ascending id order, null ids first and repeated ids by text; a null text
    counts as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words, vocabulary), part, block = _word_ids(definition.value), TaskContext.get().partitionId(), 0
        ids, found, size = [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(x) + 1 for x in found]], pa.list_(pa.int64())),
                pa.array([encode(np.concatenate([y for x in found for y in (x, [END_ID])]), vocabulary)], pa.binary())],
                ["part", "block", "doc_ids", "lengths", "tokens"])

        for batch in _slices(batches):
            for one, tokens in zip(batch.column(0).to_pylist(), _encode(words, batch.column(1))):
                ids.append(one), found.append(tokens)
                size += len(tokens) + 1
                if size >= BLOCK_TOKENS:
                    yield row()
                    block, ids, found, size = block + 1, [], [], 0
        if ids:
            yield row()

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, _BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id, start, n_tokens, ids`` (``ids`` as little-endian 32-bit binary).

    ``start`` counts the ids of all documents before it. A damaged block fails its checksum.
    """
    ship_package(spark)
    blocks = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 1):
            part, block, doc_ids, lengths, tokens = (c[0].as_py() for c in batch.columns)
            ids, ends = decode(tokens), np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays([
                pa.array([part] * len(ends), pa.int32()), pa.array([block] * len(ends), pa.int32()),
                pa.array(doc_ids, pa.int64()), pa.array(ends - lengths), pa.array(lengths, pa.int64()),
                pa.array([ids[b - n:b].tobytes() for b, n in zip(ends, lengths)], pa.binary())],
                ["part", "block", "doc_id", "inside", "n_tokens", "ids"])

    docs = blocks.select("part", "block", "doc_ids", "lengths", "tokens").mapInArrow(
        run, "part int, block int, doc_id long, inside long, n_tokens long, ids binary")
    # Only the token counts are read for these: first of whole parts, then of the blocks within each.
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    up_to = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", up_to(Window.orderBy("part")).alias("before"))
    starts = sizes.withColumn("within", up_to(Window.partitionBy("part").orderBy("block"))).join(parts, "part")
    starts = starts.select("part", "block", (F.col("before") + F.col("within")).alias("base"))
    # One narrow row per block: sent to the readers while it is small, so that the ids stay where they are.
    return (docs.join(broadcast_if_small(starts), ["part", "block"])
            .select("doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids"))

