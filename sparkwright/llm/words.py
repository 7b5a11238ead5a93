"""Word hashes and shingle sets of whole texts, computed on Arrow string columns with NumPy.

A word is a maximal run of characters other than the space and the ASCII
controls tab to carriage return; A-Z are lower-cased first. Texts stay UTF-8
bytes throughout, so a batch is hashed without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The same word, as a regular expression for Spark's own functions.
WORD = r"[^\x20\x09-\x0D]+"
SEPARATOR = r"[\x20\x09-\x0D]+"

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_SEPARATOR = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Bytes of text hashed at a time; one longer text makes a longer piece.
PIECE_BYTES = 2 << 20
# Sums of powers agree for some pairs of regular words from about 500 bytes on, so words beyond this are digested whole.
LONG_WORD = 256


def word_count(text: Column | str) -> Column:
    """Number of words of a text column (null: 0), by Spark's own functions."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


def pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts: first row, end row, their bytes, text starts in them.

    Null texts count as empty. The starts have one entry more than the run has rows.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = memoryview(data) if data is not None else memoryview(b"")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + PIECE_BYTES, "right")) - 1)
        yield first, last, raw[int(ends[first]):int(ends[last])], ends[first:last + 1] - ends[first]
        first = last


def span_hashes(data: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span ``at`` to ``end``; equal bytes have equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[at]) * _powers(_BASE_INVERSE, len(data))[at])
    for k in np.flatnonzero(end - at > LONG_WORD).tolist():
        hashes[k] = int.from_bytes(blake2b(data[at[k]:end[k]], digest_size=8).digest(), "little")
    return hashes


def word_hashes(raw: memoryview, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in ``raw`` in order, and where each text's words begin (one more entry)."""
    data = np.frombuffer(bytes(raw).translate(_LOWER), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    word = ~_IS_SEPARATOR[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = starts[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = word[inner]  # a text always begins a new word
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    ends[inner - 1] = word[inner - 1]
    at, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return span_hashes(data, at, end), np.searchsorted(at, starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; with fewer words, of the whole sequence; without words, none."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k:k + n]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a string array."""
    for first, last, raw, starts in pieces(texts):
        words, at = word_hashes(raw, starts)
        for i in range(last - first):
            yield np.unique(shingle_hashes(words[at[i]:at[i + 1]], size))
