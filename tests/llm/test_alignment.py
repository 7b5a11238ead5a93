"""Token alignment against one pointer per text."""

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkwright.llm.alignment import add_support, align_tokens, link_support, lockstep, vocabulary_width
from sparkwright.llm.word_tokens import byte_alphabet, word_starts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up: odd spaces, marks, letters outside the vocabularies, names of special tokens, and a run in which no ends meet.
TEXTS = ["The quick brown fox, unbelievably!", "  two  spaces ", "été naïve x  y « z »", "a\r\n\tb\nC.D", "<|endoftext|> <s> <0x41>", "日本語 の 文",
         "😀 😀", "a" * 3000, "=-" * 400 + " word", "to be or not to be " * 90, None, "", " ", "a▁b", "'s don't I'LL 12,5%", "\x00 \x1c x"]


def plain(text, left, right):
    """Groups by moving two pointers; none if a side's tokens don't spell the text."""
    byte = {c: b for b, c in enumerate(byte_alphabet())}
    a = [(k, bytes(byte[c] for c in left.id_to_token(k))) for k in left.encode(f" {text}", add_special_tokens=False).ids] if text else []
    b = [(k, bytes([int(right.id_to_piece(k)[3:5], 16)]) if right.is_byte(k) else right.id_to_piece(k).replace("▁", " ").encode())
         for k in right.encode(text)] if text else []
    if not a or {b"".join(x for _, x in one) for one in (a, b)} != {f" {text}".encode()}:
        return []
    ends = [np.cumsum([len(x) for _, x in one]).tolist() for one in (a, b)]
    groups, at = [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        to = [one.index(cut) + 1 for one in ends]
        groups.append(tuple([k for k, _ in one[i:j]] for one, i, j in zip((a, b), at, to)))
        at = to
    return groups


def test_alignment_equals_two_pointers(spark):
    left, right = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    left.encode_special_tokens = True
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id long, text string, groups string")
    aligned = align_tokens(table, *FILES).persist()
    width = vocabulary_width(*FILES)
    support = link_support(aligned, width)
    got = {r.id: r for r in add_support(aligned, support, "id").collect()}
    groups = {i: plain(t, left, right) for i, t in enumerate(TEXTS)}
    links = {i: Counter((x, y) for a, b in g for x in a for y in b) for i, g in groups.items()}
    counts = Counter(pair for one in links.values() for pair in one)
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    assert {(r.a, r.b): r.documents for r in support.collect()} == counts
    for i, g in groups.items():
        r, n = got[i], links[i]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(n.values()))
        assert dict(zip(r.pairs, r.times)) == {a * width + b: k for (a, b), k in n.items()}
        assert (r.n_best, r.count_sum) == (sum(k for p, k in n.items() if counts[p] == best[p[0]]), sum(k * counts[p] for p, k in n.items()))
    assert not groups[13] and groups[9] and sum(map(bool, groups.values())) == 13
    assert align_tokens(table.where("false"), *FILES).count() == 0
    assert aligned.select(F.sum("n_a")).first()[0] > 0


def test_long_words_are_aligned_each_on_its_own(spark):
    """Made-up words: two of equal letters in mirrored order, and a run whose tokens have over 2^31 links."""
    left, right = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    odd = [bin(i).count("1") % 2 for i in range(1 << 11)]
    texts = ["".join("ab"[x] for x in odd), "".join("ba"[x] for x in odd)]
    table = spark.createDataFrame([*enumerate(texts), (2, "*." * 50_000)], "id long, text string").coalesce(1)
    got = {r.id: r for r in align_tokens(table, *FILES).collect()}
    for i, text in enumerate(texts):
        groups = plain(text, left, right)
        assert got[i].groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    assert sum(got[2].times) == got[2].n_links
    assert max(got[2].times) > 1 << 31


def test_documents_of_unequal_length_in_lockstep():
    ends_a, ends_b = np.array([2, 5, 6, 9, 11]), np.array([1, 2, 6, 8, 9, 10, 11])
    first_a, count_a, first_b, count_b = lockstep(ends_a, ends_b, np.array([0, 3]), np.array([0, 3]))
    assert list(zip(first_a, count_a, first_b, count_b)) == [(0, 1, 0, 2), (1, 2, 2, 1), (3, 1, 3, 2), (4, 1, 5, 2)]


def test_words_start_at_single_spaces_only():
    data = " ab c  d  e. f\ng".encode()
    starts = [0, len(data)]
    assert word_starts(np.frombuffer(data, np.uint8), np.array(starts)).tolist() == [0, 3, data.index(b" f")]
    assert len(word_starts(np.frombuffer(data, np.uint8), np.array(starts), marks=True)) == 6
