"""Lossless compression of token ids by an adaptive range coder with mixed contexts.

A block of ids is cut into many lanes that are coded side by side, one id of every lane
at a time, with one model for all of them. The model remembers which id last followed
each id and each pair of ids, and how often that came true. From both memories' records
it learns how likely either of them is right; an id that neither foresees is coded by the
block's own id frequencies. Encoder and decoder learn the same after every step, each
block starts afresh, and a checksum guards it.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MOST_LANES, LANE_LENGTH = 4096, 256
_HEADER = struct.Struct("<IIII")  # ids, lanes, vocabulary, crc32 of the ids
_HALF, _MASK = np.uint64(32), np.uint64(0xFFFFFFFF)
_SURE = 15  # highest record of a memory
_REFRESH = 4  # steps between updates of the id frequencies in use


class _Coder:
    """Range coder state of every lane: 64 bits, moved out or in 32 at a time."""

    def __init__(self, lanes: int, streams: tuple[np.ndarray, np.ndarray] | None = None):
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0), np.uint64)
        self.out: list[tuple[np.ndarray, np.ndarray]] = []
        self.words = None
        if streams:
            self.words, self.next = streams[0].astype(np.uint64), streams[1].copy()
            self.code = self.words[self.next] << _HALF | self.words[self.next + 1]
            self.next += 2

    def target(self, lanes: np.ndarray | slice, total: np.ndarray) -> np.ndarray:
        """Where in 0 to total - 1 the next symbol of each lane lies."""
        at = (self.code[lanes] - self.low[lanes]) // (self.range[lanes] // total)
        return np.minimum(at, total - np.uint64(1)).astype(np.int64)

    def narrow(self, lanes: np.ndarray | slice, start: np.ndarray, size: np.ndarray, total: np.ndarray) -> None:
        """Take the symbol of that start and size out of ``total`` in each lane."""
        step = self.range[lanes] // total
        low, wide = self.low[lanes] + step * start.astype(np.uint64), step * size.astype(np.uint64)
        self.low[lanes], self.range[lanes] = low, wide
        go = np.flatnonzero(wide <= _MASK)
        if len(go):
            low, wide = low[go], wide[go]
            lanes = go if isinstance(lanes, slice) else lanes[go]
            # A range that straddles a border of the upper half gives up what lies beyond it.
            settled = (low ^ (low + wide)) >> _HALF == 0
            wide = np.where(settled, wide, (~low + np.uint64(1)) & _MASK)
            if self.words is None:
                self.out.append((lanes, low >> _HALF))
            else:
                self.code[lanes] = self.code[lanes] << _HALF | self.words[np.minimum(self.next[lanes], len(self.words) - 1)]
                self.next[lanes] += 1
            self.low[lanes], self.range[lanes] = low << _HALF, wide << _HALF

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        every = np.arange(len(self.low))
        self.out += [(every, self.low >> _HALF), (every, self.low & _MASK)]
        lanes, words = (np.concatenate(x) for x in zip(*self.out))
        return words[np.argsort(lanes, kind="stable")].astype("<u4"), np.bincount(lanes, minlength=len(every))


class _Model:
    def __init__(self, lanes: int, vocabulary: int):
        self.counts, self.steps = np.ones(vocabulary, np.int64), 0
        self.after_one, self.after_two = np.zeros(1 << 16, np.int32), np.zeros(1 << 18, np.int32)
        self.sure_one, self.sure_two = np.zeros(1 << 16, np.uint8), np.zeros(1 << 18, np.uint8)
        self.cases = np.ones((3, (_SURE + 1) ** 2), np.int64)  # neither, after one, after two came true
        self.last = np.zeros((2, lanes), np.int64)

    def step(self, coder: _Coder, ids: np.ndarray | None) -> np.ndarray:
        """Code one id of every lane (None: decode it), and learn from them."""
        every = slice(None)
        if self.steps % _REFRESH == 0:
            self.coded, self.cumulated = self.counts.copy(), np.cumsum(self.counts)
        self.steps += 1
        one = self.last[0] & 0xFFFF
        two = (self.last[0] * 0x9E3779B1 + self.last[1] * 0x85EBCA77 >> 7) & 0x3FFFF
        guess_one, guess_two = self.after_one[one], self.after_two[two]
        sure_one, sure_two = self.sure_one[one], self.sure_two[two]
        case = sure_two.astype(np.int64) * (_SURE + 1) + sure_one
        neither, first, second = (n[case] for n in self.cases)
        both = neither + first
        total = (both + second).astype(np.uint64)
        if ids is None:
            at = coder.target(every, total)
            is_two, is_one = at >= both, (at >= neither) & (at < both)
        else:
            is_two = ids == guess_two
            is_one = (ids == guess_one) & ~is_two
        coder.narrow(every, np.where(is_two, both, neither * is_one), np.where(is_two, second, np.where(is_one, first, neither)),
                     total)

        new = np.flatnonzero(~(is_two | is_one))
        total = np.uint64(self.cumulated[-1])
        if ids is None:
            ids = np.where(is_two, guess_two, guess_one).astype(np.int64)
            ids[new] = np.searchsorted(self.cumulated, coder.target(new, total), "right")
        fresh = ids[new]
        size = self.coded[fresh]
        coder.narrow(new, self.cumulated[fresh] - size, size, total)

        np.add.at(self.counts, fresh, 8)
        kind = is_two * 2 + is_one
        self.cases += np.bincount(kind * self.cases.shape[1] + case, minlength=self.cases.size).reshape(3, -1) * 4
        self.sure_one[one] = np.where(ids == guess_one, np.minimum(sure_one + 1, _SURE), sure_one >> 1)
        self.sure_two[two] = np.where(ids == guess_two, np.minimum(sure_two + 1, _SURE), sure_two >> 1)
        self.after_one[one] = self.after_two[two] = ids
        self.last = np.stack([ids, self.last[0]])
        return ids


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block of ids, each below ``vocabulary``."""
    ids = ids.astype("<u4")
    lanes = int(np.clip(len(ids) // LANE_LENGTH, 1, MOST_LANES))
    header = _HEADER.pack(len(ids), lanes, vocabulary, zlib.crc32(ids.tobytes()))
    if not len(ids):
        return header
    padded = np.zeros(-(-len(ids) // lanes) * lanes, np.int64)
    padded[:len(ids)] = ids
    coder, model = _Coder(lanes), _Model(lanes, vocabulary)
    for column in padded.reshape(lanes, -1).T:
        model.step(coder, column)
    words, lengths = coder.finish()
    return header + lengths.astype("<u4").tobytes() + words.tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if they don't match its checksum."""
    n, lanes, vocabulary, check = _HEADER.unpack_from(block)
    ids = np.zeros(0, "<u4")
    if n:
        lengths = np.frombuffer(block, "<u4", lanes, _HEADER.size).astype(np.int64)
        words = np.frombuffer(block, "<u4", offset=_HEADER.size + 4 * lanes)
        if lengths.sum() != len(words):
            raise ValueError("token block is cut short")
        # A damaged block may read beyond its end, to this word.
        coder, model = _Coder(lanes, (np.append(words, 0), np.cumsum(lengths) - lengths)), _Model(lanes, vocabulary)
        steps = [model.step(coder, None) for _ in range(-(-n // lanes))]
        ids = np.stack(steps, axis=1).ravel()[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("token block doesn't match its checksum")
    return ids
