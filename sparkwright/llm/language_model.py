"""Log probabilities of texts under a word-pair model of the whole corpus.

The model never exists in one place. Documents are dealt into blocks of bounded size, and
each block counts its own words and pairs. Counts meet their equals of other blocks by
hash, and a block gets back the corpus totals in the order of its keys. From these it
builds a small trie of just the entries its documents need: sorted successors of every
context as one monotone Elias-Fano sequence, with smoothed probabilities quantised to a
byte, in memory-mapped levels.

A pair's probability is its count backed by the word's own probability as if that had been
seen ``PRIOR`` times after the context; words have add-one probabilities.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.words import _BASE, mix, pieces, word_hashes
from sparkwright.session import ship_package

BLOCK_BYTES = 8 << 20
PRIOR = 5.0
_END, _BEGIN = np.uint64(1), np.uint64(2)
# Bytes kept of a word's and of a pair's hash while counts travel.
_WIDTH = {1: 8, 2: 6}


def _mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped file that ends with the last reference to it."""
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as file:
        file.write(values.tobytes())
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """A rising sequence of distinct numbers: low bits as they are, high parts as counts in unary."""

    def __init__(self, values: np.ndarray, universe: int):
        self.shift = np.uint64(max(0, int(universe // max(1, len(values))).bit_length() - 1))
        high = (values >> self.shift).astype(np.int64)
        kind = np.min_scalar_type((1 << int(self.shift)) - 1)
        self.low = _mapped((values & np.uint64((1 << int(self.shift)) - 1)).astype(kind))
        bits = np.ones(len(values) + int(universe >> int(self.shift)) + 2, np.uint8)
        bits[high + np.arange(len(values))] = 0  # a 1 ends each high part
        bits = np.concatenate([bits, np.zeros(-len(bits) % 64, np.uint8)])
        self.high = _mapped(np.packbits(bits, bitorder="little").reshape(-1, 8))
        self.before = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))])

    def _first(self, high: np.ndarray) -> np.ndarray:
        """Index of the first value with at least this high part."""
        k = np.maximum(high - 1, 0)
        word = np.searchsorted(self.before, k, "right") - 1
        ones = np.cumsum(np.unpackbits(self.high[word], axis=1, bitorder="little"), axis=1, dtype=np.uint8)
        inside = (ones <= (k - self.before[word])[:, None]).sum(axis=1)
        return np.where(high > 0, word * 64 + inside - k, 0)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Index of each wanted number, -1 if it isn't there."""
        out = np.full(len(wanted), -1)
        for at in range(0, len(wanted), 1 << 16):
            some = wanted[at:at + (1 << 16)]
            high = (some >> self.shift).astype(np.int64)
            place, end = self._first(high), self._first(high + 1)
            low = some & np.uint64((1 << int(self.shift)) - 1)
            left = np.flatnonzero(place < end)
            while len(left):
                hit = self.low[place[left]] == low[left]
                out[at + left[hit]] = place[left[hit]]
                place[left] += 1
                left = left[~hit]
                left = left[place[left] < end[left]]
        return out


class Quantised:
    """Numbers as one byte each: the mean of those in the same 256th of their range."""

    def __init__(self, values: np.ndarray):
        edges = np.linspace(values.min(), values.max(), 257)[1:-1] if len(values) else np.zeros(0)
        codes = np.searchsorted(edges, values, "right")
        n = np.bincount(codes, minlength=len(edges) + 1)
        self.codes = _mapped(codes.astype(np.uint8))
        self.levels = np.bincount(codes, values, len(edges) + 1) / np.maximum(n, 1)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.levels[self.codes[at]]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of the texts, each text with an end token; the token before each; tokens per text."""
    found, sizes = [], []
    for _, _, raw, starts in pieces(texts):
        words, at = word_hashes(raw, starts)
        found.append(np.insert(words, at[1:], _END))
        sizes.append(np.diff(at) + 1)
    tokens, sizes = np.concatenate(found), np.concatenate(sizes)
    previous = np.roll(tokens, 1)
    previous[np.cumsum(sizes) - sizes] = _BEGIN
    return tokens, previous, sizes


def _pairs(tokens: np.ndarray, previous: np.ndarray) -> np.ndarray:
    return mix(previous * _BASE + tokens) & ~np.uint64(0xFFFF)


def _pack(keys: np.ndarray, order: int) -> bytes:
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :_WIDTH[order]].tobytes()


def _unpack(data: list[bytes], order: int) -> np.ndarray:
    flat = np.frombuffer(b"".join(data), np.uint8).reshape(-1, _WIDTH[order])
    return np.pad(flat, ((0, 0), (0, 8 - _WIDTH[order]))).view(">u8").ravel().astype(np.uint64)


_PARTS = "order int, part long, block long, keys binary, counts binary"
_SCHEMA = pa.schema([("order", pa.int32()), ("part", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()),
                     ("counts", pa.binary())])


def _count(table: pa.Table, blocks: int, orders: tuple[int, ...]) -> pa.Table:
    """A block's distinct words and pairs with their training counts, cut by key into ``blocks`` parts."""
    tokens, previous, sizes = _tokens(table.column("text"))
    learn = np.repeat(table.column("learn").to_numpy(), sizes)
    block, rows = table.column("block")[0].as_py(), []
    edges = np.array([(i << 64) // blocks for i in range(1, blocks)], np.uint64)
    for order in orders:
        keys, place = np.unique(tokens if order == 1 else _pairs(tokens, previous), return_inverse=True)
        counts = np.bincount(place, learn, len(keys)).astype(np.uint32)
        cuts = [0, *np.searchsorted(keys, edges), len(keys)]
        rows += [(order, part, block, _pack(keys[a:b], order), counts[a:b].tobytes())
                 for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)


def _merge(table: pa.Table) -> tuple[int, list[np.ndarray], np.ndarray, np.ndarray]:
    order = table.column("order")[0].as_py()
    own = [np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()]
    _, place = np.unique(_unpack(table.column("keys").to_pylist(), order), return_inverse=True)
    return order, own, place, np.bincount(place, np.concatenate(own)).astype(np.int64)


def _vocabulary(table: pa.Table) -> pa.Table:
    total = _merge(table)[3]
    return pa.table({"tokens": [int(total.sum())], "words": [int((total > 0).sum())]})


def _totals(table: pa.Table) -> pa.Table:
    """For each block, the corpus counts of its keys in their order; the block knows the keys."""
    _, own, place, total = _merge(table)
    ends = np.cumsum([len(x) for x in own])
    counts = [total[place[end - len(x):end]].astype(np.uint32).tobytes() for x, end in zip(own, ends)]
    return pa.Table.from_arrays([*table.select(["order", "part", "block"]).columns, pa.nulls(len(own), pa.binary()),
                                 pa.array(counts, pa.binary())], schema=_SCHEMA)


def _corpus_counts(model: pa.Table, order: int) -> np.ndarray:
    """Corpus counts of a block's sorted words or pairs."""
    some = model.filter(pa.array(model.column("order").to_numpy() == order)).sort_by("part")
    return np.frombuffer(b"".join(some.column("counts").to_pylist()), np.uint32).astype(np.int64)


def _score(docs: pa.Table, model: pa.Table, total: int, distinct: int) -> pa.Table:
    tokens, previous, sizes = _tokens(docs.column("text"))
    words, word = np.unique(tokens, return_inverse=True)
    count = _corpus_counts(model, 1)
    log_word = np.log10(count + 1) - np.log10(total + distinct + 1)

    _, first, pair = np.unique(_pairs(tokens, previous), return_index=True, return_inverse=True)
    pair_count = _corpus_counts(model, 2)
    # As many texts begin as end.
    context = np.searchsorted(words, np.where(previous == _BEGIN, _END, previous))
    context = np.where(previous == _BEGIN, len(words), context)
    count_of_context = np.append(count, count[np.searchsorted(words, _END)])

    # The trie: successors of each context by word, as one rising sequence over all contexts.
    key = (context[first] * len(words) + word[first]).astype(np.uint64)
    known = np.flatnonzero(pair_count > 0)
    known = known[np.argsort(key[known])]
    node = first[known]
    smoothed = (pair_count[known] + PRIOR * 10 ** log_word[word[node]]) / (count_of_context[context[node]] + PRIOR)
    successors = EliasFano(key[known], (len(words) + 1) * len(words))
    chances, back_off = Quantised(np.log10(smoothed)), Quantised(np.log10(PRIOR / (count_of_context + PRIOR)))

    at = successors.find(key)
    log_pair = back_off[context[first]] + log_word[word[first]]
    log_pair[at >= 0] = chances[at[at >= 0]]
    starts = np.cumsum(sizes) - sizes
    sums = lambda x: np.add.reduceat(x, starts)
    return pa.table({"doc_id": docs.column("doc_id"), "n_tokens": sizes, "n_known": sums((count > 0)[word].astype(np.int64)),
                     "train_tokens": np.full(len(sizes), total), "base_score": sums(log_word[word]), "score": sums(log_pair[pair])})


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows where ``learn`` holds. ``base_score`` is the text's log10
    probability from add-one word counts alone, ``score`` the one of the pair model. Null and
    empty texts are scored as an end token; null ids are carried through.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    blocked = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def vocabulary(batches):
        for batch in batches:
            if len(batch):
                yield from _count(pa.Table.from_batches([batch]), blocks, (1,)).to_batches()

    words = (blocked.mapInArrow(vocabulary, _PARTS).groupBy("part").applyInArrow(_vocabulary, "tokens long, words long")
             .agg(F.sum("tokens"), F.sum("words")).first())
    total, distinct = words[0] or 0, words[1] or 0
    counts = blocked.groupBy("block").applyInArrow(lambda t: _count(t, blocks, (1, 2)), _PARTS)
    model = counts.groupBy("order", "part").applyInArrow(_totals, _PARTS)
    return (blocked.groupBy("block").cogroup(model.toDF(*model.columns).groupBy("block"))
            .applyInArrow(lambda d, m: _score(d, m, total, distinct),
                          "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
