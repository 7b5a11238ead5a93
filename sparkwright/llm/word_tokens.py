"""Token ids of whole texts, looked up word by word on their bytes with NumPy.

A single space between two other characters always begins a new piece, for byte-level
tokenizers and for those that mark word starts with a piece of their own, and neither merges
across it. So a text's ids are those of its words in order, and each worker encodes a word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

import numpy as np

from sparkwright.llm.words import span_hashes

# Distinct words whose ids a worker remembers before it starts over.
REMEMBERED = 1_000_000
# Slots of an empty table; it doubles before half of them are taken.
_SLOTS = 1 << 20

_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_MARK = np.isin(_BYTES, list(b".,;:!?"))
# Bytes that neither are nor begin white space or a control character.
_PLAIN = (_BYTES > 32) & ~np.isin(_BYTES, [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])

Encoder = Callable[[list[str]], Sequence[Sequence[int]]]


# Latin letters with at most one space before them: one piece in byte-level tokenizers.
_LETTERS = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")


def byte_alphabet() -> str:
    """The character that byte-level tokenizers write for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


def byte_bpe(definition: str) -> Encoder:
    """Encoder of a byte-level ``tokenizers`` definition (JSON text); names of special tokens are ordinary text.

    Plain words go straight to the merges, which takes half the time.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    merge, alphabet = tokenizer.model.tokenize, byte_alphabet()

    def encode(words: list[str]) -> list[list[int]]:
        ids = [[token.id for token in merge(word.encode().decode("latin-1").translate(alphabet))]
               if _LETTERS.fullmatch(word) else None for word in words]
        others = [k for k, found in enumerate(ids) if found is None]
        for at, found in zip(others, tokenizer.encode_batch_fast([words[k] for k in others], add_special_tokens=False)):
            ids[at] = found.ids
        return ids

    return encode


def word_starts(data: np.ndarray, texts: np.ndarray, marks: bool = False) -> np.ndarray:
    """Where the words of the UTF-8 texts that begin at ``texts`` (last entry: the end) start; a word's space leads it.

    Spaces beside a character that might be white space itself (lead bytes C2, E1, E2 and E3) don't begin a word.
    With ``marks``, a punctuation mark or line feed after a letter begins one too, and so do a letter after a line feed and
    that line feed: of several white-space characters in a row, byte-level tokenizers keep the last one apart.
    """
    begins = np.zeros(len(data), bool)
    at = np.flatnonzero(data == 32)
    at = at[(at > 2) & (at < len(data) - 1)]
    before, after = _PLAIN[data[at - 1]], _PLAIN[data[at + 1]]
    odd = (data[at - 1] >= 128) & ((data[at - 2] == 0xC2) | ((data[at - 3] >= 0xE1) & (data[at - 3] <= 0xE3)))
    begins[at[before & after & ~odd]] = True
    if marks:
        letter, mark, feed = _LETTER[data], _MARK[data], data == 10
        begins[1:] |= letter[:-1] & (mark | feed)[1:]
        line = np.append(False, feed[:-1] & letter[1:])
        line[texts[:-1][texts[:-1] < len(data)]] = False  # the feed ends another text
        begins |= line
        begins[:-1] |= line[1:]
    begins[texts[:-1][texts[:-1] < texts[1:]]] = True
    return np.flatnonzero(begins)


class WordIds:
    """Remembers the ids that one or more encoders give for each distinct word.

    Words are found by hash in a table with open addressing, a whole batch at a time.
    """

    def __init__(self, *encoders: Encoder, marks: bool = False):
        self.encoders = encoders
        self.marks = marks
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # hashes by place
        self.hashes = np.zeros(_SLOTS, np.uint64)
        self.places = np.zeros(_SLOTS, np.int32)
        self.ids = [np.empty(0, np.int32) for _ in self.encoders]
        self.ends = [np.zeros(1, np.int64) for _ in self.encoders]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash: where it is, or the free one where its search ends."""
        last = len(self.hashes) - 1
        slots = (hashes & np.uint64(last)).astype(np.int64)
        there = self.hashes[slots]
        open_ = np.flatnonzero((there != hashes) & (there != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & last
            there = self.hashes[slots[open_]]
            open_ = open_[(there != hashes[open_]) & (there != 0)]
        return slots

    def places_of(self, raw: memoryview, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of every word of the texts in ``raw``, and where each text's words begin (one more entry)."""
        data = np.frombuffer(raw, np.uint8)
        at = word_starts(data, texts, self.marks)
        ends = np.append(at[1:], len(data))
        hashes = span_hashes(data, at, ends) | np.uint64(1 << 63)  # never the 0 of a free slot
        if len(self.known) > REMEMBERED:
            self._forget()
        slots = self._slots(hashes)
        missing = np.flatnonzero(self.hashes[slots] == 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            first = missing[first]
            self._insert(new)
            self.learn([str(raw[a:b], "utf-8") for a, b in zip(at[first].tolist(), ends[first].tolist())])
            slots[missing] = self._slots(hashes[missing])
        return self.places[slots], np.searchsorted(at, texts)

    def _insert(self, new: np.ndarray) -> None:
        places = np.arange(len(self.known), len(self.known) + len(new), dtype=np.int32)
        self.known = np.concatenate([self.known, new])
        size = len(self.hashes)
        while size < 2 * len(self.known):
            size *= 2
        if size > len(self.hashes):
            self.hashes, self.places = np.zeros(size, np.uint64), np.zeros(size, np.int32)
            new, places = self.known, np.arange(len(self.known), dtype=np.int32)
        while len(new):
            slots = self._slots(new)
            self.hashes[slots] = new  # of several that end at the same free slot, the last one stays
            stays = self.hashes[slots] == new
            self.places[slots[stays]] = places[stays]
            new, places = new[~stays], places[~stays]

    def learn(self, words: list[str]) -> None:
        for k, encode in enumerate(self.encoders):
            ids = encode(words)
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((x for one in ids for x in one), np.int32, int(counts.sum()))
            self.ids[k] = np.concatenate([self.ids[k], flat])
            self.ends[k] = np.concatenate([self.ends[k], self.ends[k][-1] + np.cumsum(counts)])

    def ids_of(self, places: np.ndarray, encoder: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words at ``places`` in a row, and where each word's ids begin (one more entry)."""
        ends = self.ends[encoder]
        counts = ends[places + 1] - ends[places]
        starts = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[encoder][np.repeat(ends[places] - starts[:-1], counts) + np.arange(starts[-1])], starts
