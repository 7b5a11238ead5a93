"""Which tokens of two tokenizers stand for the same stretches of text.

Where a token of either tokenizer ends at the same byte, the text is cut. All tokens between
two cuts form a group, and each token of one side is linked with each of the other side there.
The cuts of many documents are found in lockstep: one pair of NumPy vectors points at the
current tokens of every document, each step moves the pointer whose token ends first, and
finished documents leave the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkwright.llm.word_tokens import WordIds, byte_alphabet, byte_bpe
from sparkwright.llm.words import pieces
from sparkwright.operators.relational import broadcast_if_small
from sparkwright.session import checkpointed, ship_package

# Words that one place in the vectors handles; longer documents take several.
LANE_WORDS = 64
# Links listed at a time; groups with more than LARGE are counted by distinct tokens.
LISTED, LARGE = 1 << 22, 1 << 10
# Stands for a word whose tokens don't spell it.
UNSPELLED = -1


class TwoTokenizers:
    """A byte-level tokenizer and a piece tokenizer, with the bytes that each of their tokens stands for."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces_of = SentencePieceProcessor(model_proto=piece_model)
        encode = byte_bpe(byte_definition)
        value = {c: b for b, c in enumerate(byte_alphabet())}
        vocabulary = _vocabulary(byte_definition)
        left = [b""] * (max(vocabulary.values()) + 1)
        for entry, at in vocabulary.items():
            left[at] = bytes(value[c] for c in entry) if all(c in value for c in entry) else entry.encode()
        right = [bytes([int(pieces_of.id_to_piece(k)[3:5], 16)]) if pieces_of.is_byte(k)
                 else pieces_of.id_to_piece(k).replace("▁", " ").encode() for k in range(pieces_of.get_piece_size())]

        def spelled(words: list[str], ids: list[list[int]], table: list[bytes]) -> list[list[int]]:
            return [found if b"".join([table[k] for k in found]) == word.encode() else [UNSPELLED]
                    for word, found in zip(words, ids)]

        # The piece tokenizer puts the leading space before each word itself.
        self.words = WordIds(lambda words: spelled(words, encode(words), left),
                             lambda words: spelled(words, pieces_of.encode([w[1:] for w in words], num_threads=1), right))
        self.lengths = [np.array([len(x) for x in table], np.int64) for table in (left, right)]
        self.digits = [_digits(len(table)) for table in (left, right)]


def _vocabulary(definition: str) -> dict[str, int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).get_vocab()


def _digits(n: int) -> np.ndarray:
    """The decimal digits of 0 to n-1 as bytes, right-aligned, with zero bytes before them and for one mark after them."""
    width = len(str(n - 1))
    return np.array([list(f"{k}\0".rjust(width + 1, "\0").encode()) for k in range(n)], np.uint8)


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups of two token sequences by the bytes where their tokens end.

    ``starts_*`` are the first tokens of documents, which begin and end at the same bytes on both
    sides. Returns for each group, in order: its first token and token count on each side.
    """
    count_a, first_b, count_b = (np.zeros(len(ends_a), np.int64) for _ in range(3))
    a, b, from_a, from_b = starts_a, starts_b, starts_a, starts_b
    stop = np.append(starts_a[1:], len(ends_a))
    while len(a):
        at_a, at_b = ends_a[a], ends_b[b]
        cut = at_a == at_b
        a, b = a + (at_a <= at_b), b + (at_b <= at_a)
        head = from_a[cut]  # every token of a group is linked with every one of its other side
        count_a[head], first_b[head], count_b[head] = a[cut] - head, from_b[cut], b[cut] - from_b[cut]
        from_a, from_b = np.where(cut, a, from_a), np.where(cut, b, from_b)
        running = a < stop
        if not running.all():
            a, b, from_a, from_b, stop = a[running], b[running], from_a[running], from_b[running], stop[running]
    first_a = np.flatnonzero(count_a)
    return first_a, count_a[first_a], first_b[first_a], count_b[first_a]


def _sum_by(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


def _within(counts: np.ndarray) -> np.ndarray:
    """0 to n-1 for each n of ``counts``."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def count_links(ids_a: np.ndarray, ids_b: np.ndarray, groups: tuple[np.ndarray, ...], owner: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(owner * width + id_a) * width + id_b`` of all links, ascending, and how many links each has."""
    first_a, count_a, first_b, count_b = groups
    links = count_a * count_b
    found = []
    for k in np.flatnonzero(links > LARGE):
        a, times_a = np.unique(ids_a[first_a[k]:first_a[k] + count_a[k]], return_counts=True)
        b, times_b = np.unique(ids_b[first_b[k]:first_b[k] + count_b[k]], return_counts=True)
        keys = ((owner[k] * width + a.astype(np.int64)) * width)[:, None] + b
        found.append((keys.ravel(), np.outer(times_a, times_b).ravel()))
    small = np.flatnonzero(links <= LARGE)
    slices = np.cumsum(links[small]) // LISTED
    for part in np.split(small, np.flatnonzero(np.diff(slices)) + 1):
        inside, wide = _within(links[part]), np.repeat(count_b[part], links[part])
        a = ids_a[np.repeat(first_a[part], links[part]) + inside // wide].astype(np.int64)
        b = ids_b[np.repeat(first_b[part], links[part]) + inside % wide]
        keys, times = np.unique((np.repeat(owner[part], links[part]) * width + a) * width + b, return_counts=True)
        found.append((keys, times))
    return found[0] if len(found) == 1 else _sum_by(*map(np.concatenate, zip(*found)))


def write_groups(ids: list[np.ndarray], digits: list[np.ndarray], groups: tuple[np.ndarray, ...],
                 last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, ``a1,a2|b1;a3|b2,b3``, without a mark after the ``last`` groups; and where each token's part ends."""
    first_a, count_a, first_b, count_b = groups
    width = max(table.shape[1] for table in digits)
    out = np.zeros((len(ids[0]) + len(ids[1]), width), np.uint8)
    ends_a, ends_b = np.cumsum(count_a), np.cumsum(count_b)
    at_a = np.arange(len(ids[0])) + np.repeat(ends_b - count_b, count_a)
    at_b = np.arange(len(ids[1])) + np.repeat(ends_a, count_b)
    for at, table, one in ((at_a, digits[0], ids[0]), (at_b, digits[1], ids[1])):
        out[at, width - table.shape[1]:] = table[one]
        out[at, -1] = ord(",")
    out[at_a[ends_a - 1], -1] = ord("|")
    out[at_b[ends_b - 1], -1] = ord(";")
    out[at_b[ends_b[last] - 1], -1] = 0
    filled = out != 0
    return out[filled], np.cumsum(filled.sum(1))


def _align(texts: pa.Array, two: TwoTokenizers) -> Iterator[list[pa.Array]]:
    """Columns of the alignment for runs of whole texts."""
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    spaced = pc.binary_join_element_wise(space, pc.fill_null(texts, "").cast(pa.large_string()), nothing)
    width = max(map(len, two.lengths))
    for first, last, raw, starts in pieces(spaced):
        places, of_text = two.words.places_of(raw, starts)
        tokens = [two.words.ids_of(places, k) for k in (0, 1)]
        lost = [np.searchsorted(begin, np.flatnonzero(ids == UNSPELLED), "right") - 1 for ids, begin in tokens]
        if lost := set((np.searchsorted(of_text, np.concatenate(lost), "right") - 1).tolist()):
            counts = np.diff(of_text)
            keep = ~np.isin(np.arange(last - first), list(lost))
            places, counts = places[np.repeat(keep, counts)], counts * keep
            of_text = np.concatenate([[0], np.cumsum(counts)])
            tokens = [two.words.ids_of(places, k) for k in (0, 1)]
        (ids_a, begin_a), (ids_b, begin_b) = tokens
        lanes = np.flatnonzero(_within(np.diff(of_text)) % LANE_WORDS == 0)
        groups = lockstep(np.cumsum(two.lengths[0][ids_a]), np.cumsum(two.lengths[1][ids_b]), begin_a[lanes], begin_b[lanes])
        text_a, text_b = begin_a[of_text], begin_b[of_text]
        edge = np.searchsorted(groups[0], text_a)  # first group of each text
        n_groups = np.diff(edge)
        owner = np.repeat(np.arange(last - first), n_groups)
        keys, times = count_links(ids_a, ids_b, groups, owner, width)
        cuts = np.searchsorted(keys, np.arange(last - first + 1) * width * width)
        written, part = write_groups([ids_a, ids_b], two.digits, groups, edge[1:][n_groups > 0] - 1)
        written_at = np.append(0, part)[text_a + text_b]
        total = np.append(0, np.cumsum(groups[1] * groups[3]))
        yield [pa.array(np.diff(text_a)), pa.array(np.diff(text_b)), pa.array(n_groups), pa.array(np.diff(total[edge])),
               pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(written_at.astype(np.int64)), pa.py_buffer(written)),
               pa.LargeListArray.from_arrays(cuts, keys % (width * width)), pa.LargeListArray.from_arrays(cuts, times)]


@lru_cache(maxsize=1)
def _two(byte_definition: str, piece_model: bytes) -> TwoTokenizers:
    return TwoTokenizers(byte_definition, piece_model)


_COLUMNS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string",
            "pairs": "array<long>", "times": "array<long>"}


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, text: str = "text") -> DataFrame:
    """Add what two tokenizers make of each whole text; ``text`` itself is left out.

    ``byte_tokenizer`` is the definition of a byte-level tokenizer (A), which reads the text after one
    space, and ``piece_model`` the model of a piece tokenizer (B), which puts that space itself. New columns:

    * ``n_a, n_b, n_groups, n_links``: tokens, groups and linked token pairs;
    * ``groups``: the ids of each group in order, ``a1,a2|b1;a3|b2,b3``;
    * ``pairs, times``: each linked pair of ids once, as ``a * vocabulary_width + b``, and how often it is linked.

    Null and empty texts, and texts that the tokens of either side don't spell exactly, have no tokens.
    Columns of ``docs`` with one of these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_tokenizer, encoding="utf-8") as definition, open(piece_model, "rb") as model:
        files = spark.sparkContext.broadcast((definition.read(), model.read()))
    kept = [c for c in docs.columns if c not in {text, *_COLUMNS}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        two = _two(*files.value)
        types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        for batch in batches:
            at = 0
            for columns in _align(batch.column(len(kept)), two):
                rows = len(columns[0])
                columns = [c.cast(t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([*batch.slice(at, rows).columns[:-1], *columns], [*kept, *_COLUMNS])
                at += rows

    schema = StructType([*docs.select(*kept).schema, *StructType.fromDDL(", ".join(map(" ".join, _COLUMNS.items())))])
    return docs.select(*kept, F.col(text)).mapInArrow(run, schema)


def vocabulary_width(byte_tokenizer: str, piece_model: str) -> int:
    """Entries of the larger vocabulary, which ``pairs`` are numbered by."""
    from sentencepiece import SentencePieceProcessor

    with open(byte_tokenizer, encoding="utf-8") as definition:
        left = max(_vocabulary(definition.read()).values()) + 1
    return max(left, SentencePieceProcessor(model_file=piece_model).get_piece_size())


def link_support(aligned: DataFrame, width: int) -> DataFrame:
    """One row per linked pair of ids: ``pair, a, b, documents, best``.

    ``documents`` is how many documents link the pair and ``best`` whether no other pair of the same
    ``a`` has more. The table is bounded by the vocabularies, not by the corpus.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    counts = checkpointed(counts.withColumn("a", F.floor(F.col("pair") / width).cast("int")))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("pair", "a", (F.col("pair") % width).cast("int").alias("b"), "documents",
                                         (F.col("documents") == F.col("most")).alias("best"))


def add_support(aligned: DataFrame, support: DataFrame, key: str) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to each row of ``aligned``: links whose pair is its ``a``'s best, and the sum
    of ``documents`` over all links. ``key`` tells the rows apart."""
    support = broadcast_if_small(support.select("pair", "documents", "best"))
    links = aligned.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(key, F.col("link.pairs").alias("pair"), "link.times")
    sums = links.join(support, "pair").groupBy(key).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("documents") * F.col("times")).alias("count_sum"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return aligned.join(sums, key, "left").select(*[aligned[c] for c in aligned.columns], zero("n_best"), zero("count_sum"))
