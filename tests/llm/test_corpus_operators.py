"""Corpus operators on small rows made up here, against brute force, exact round trips and held-out texts."""

import collections
import math
import os
import random
import zlib

import numpy as np
import pytest

from sparkwright.llm import jobs
from sparkwright.llm import near_duplicates as nd
from sparkwright.llm import vectors
from sparkwright.llm.decontamination import contaminated
from sparkwright.llm.html_text import extract_main_text, main_text
from sparkwright.llm.language import UNDETERMINED, language, train
from sparkwright.llm.language_model import PRIOR, score_texts
from sparkwright.llm.mixing import mix_sources
from sparkwright.llm.near_duplicates import near_duplicates
from sparkwright.llm.quality import resample
from sparkwright.llm.range_coder import decode, encode
from sparkwright.llm.sharding import shard_documents
from sparkwright.llm.token_files import read_tokens, write_tokens
from sparkwright.llm.vectors import near_vectors
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, shard string, mix string, size int"


def made_up(rng, n, syllables="ka to mi re su lo ne va"):
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(2, 4))) for _ in range(n))


def corpus():
    """60 invented texts of which some are changed copies, and odd rows; the last columns clash with results."""
    rng = random.Random(5)
    texts = [made_up(rng, rng.randint(1, 200)) for _ in range(40)]
    for k in range(10):
        words = texts[k].split()
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), texts[k].upper()]
    texts += [None, "", " \t\n", "one", "one", "two words", made_up(rng, 60_000), "12 34 !!"]
    rows = [(i, t, "xx" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "a", "b", 1) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[1], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets = {r[0]: shingles(r[1]) for r in corpus() if r[0] is not None}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = near_duplicates(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), find(r.doc_id), find(r.doc_id) == r.doc_id)
    assert near_duplicates(empty).count() == 0


def test_large_group_of_changed_copies_is_one_group(spark):
    rng = random.Random(1)
    base = made_up(rng, 200).split()
    rows = [(500, " ".join(base))]
    for i in range(300):
        words = list(base)
        for place in rng.sample(range(0, 200, 20), 2):
            words[place] = f"w{i}x{place}"
        rows.append((i, " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), similarity_percent=85)
    assert {r.component_id for r in got.collect()} == {0}


def test_partners_that_share_a_template_with_all_others_are_found(spark):
    rng = random.Random(3)
    template = made_up(rng, 404)
    rows = []
    for i in range(300):
        shared = made_up(rng, 15)
        rows += [(2 * i + k, f"{template} {shared} {made_up(rng, 33)}") for k in range(2)]
    sets = [shingles(t) for _, t in rows]

    def similarity(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    assert similarity(0, 1) >= 0.83 > similarity(0, 2)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), similarity_percent=83)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i - i % 2 for i in range(600)}


def test_contamination_equals_direct_containment(spark, docs, empty):
    rng = random.Random(9)
    items = [(i, made_up(rng, n)) for i, n in enumerate([6, 15, 30, 70])] + [(8, None), (9, ""), (10, "one")]
    half = items[3][1].split()[:40]
    more = [(900 + i, f"{made_up(rng, 500)}\n{t} {made_up(rng, 9)}") for i, t in items[:4]] + [(950, " ".join(half))]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {(d, i) for d, t in {(r.doc_id, r.text) for r in table.collect()} for i, x in items
            if shingles(x) and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x))}
    assert {(r.doc_id, r.item_id) for r in contaminated(table, benchmark).collect()} == want >= {(903, 3), (900, 0)}
    assert contaminated(empty, benchmark).count() == 0
    assert contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_inside_documents(spark):
    table = spark.createDataFrame([(1, "so the Quick  brown fox jumps over"), (2, "brown quick fox"), (3, "quick brown"), (4, None)],
                                  "doc_id long, text string")
    items = spark.createDataFrame([(1, "quick brown"), (2, "fox"), (3, "the quick brown fox"), (4, ""), (5, "quick")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(table, items).collect()}
    assert found == {(1, 1), (1, 2), (1, 3), (1, 5), (2, 2), (2, 5), (3, 1), (3, 5)}
    assert {(r.doc_id, r.item_id) for r in contaminated(table, items, short_items=False).collect()} == {(3, 1)}


def test_shards_are_even_gapless_and_stable(spark, docs, empty):
    ids = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    got = shard_documents(ids).toPandas()
    assert (got["size"] == 3).all() and (got["text_crc32"] == zlib.crc32("é".encode())).all()
    assert ((got["grown_shard"] == got["shard"]) | (got["grown_shard"] == 16)).all()
    assert 0 < (got["grown_shard"] == 16).mean() < 2 / 17
    assert got["shard"].value_counts().between(170, 330).all() and got["shard"].nunique() == 16
    for table in (got, shard_documents(docs).toPandas()):
        for _, one in table.groupby("shard"):
            assert sorted(one["slot"]) == list(range(len(one)))
    assert shard_documents(empty).count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), rng.choices(["a", "b", "c", None], [6, 2, 1, 1])[0]) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(table).select("doc_id", "source", "mix.*").toPandas()
    sizes = got.groupby("source", dropna=False)["size"].sum()
    total, caps, weights = 1.5 * sizes.sum(), 2 * sizes, dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    low, high = 0.0, 1e9
    for _ in range(200):  # the common rate, by bisection
        rate = (low + high) / 2
        filled = sum(min(caps[s if s else np.nan], rate * w) for s, w in weights.items())
        low, high = (rate, high) if filled < total else (low, rate)
    for s, w in weights.items():
        one = got[got["source"].isna() if s is None else got["source"] == s]
        target = min(2 * one["size"].sum(), rate * w)
        assert one["target"].iloc[0] == pytest.approx(target, rel=1e-6)
        assert abs(one["taken"].sum() - target) <= 60
    assert (got["taken"] == got["size"] * got["copies"]).all() and got["copies"].between(0, 2).all()
    assert sorted(mix_sources(docs).select("doc_id", "mix.taken").collect(), key=str) == sorted(
        mix_sources(docs.repartition(5)).select("doc_id", "mix.taken").collect(), key=str)
    assert set(mix_sources(docs).columns) == set(docs.columns) and mix_sources(empty).count() == 0


def test_languages_of_unseen_texts(spark, docs, empty):
    rng = random.Random(3)
    kinds = {"aa": "ka to mi re su", "bb": "sch ung ein lich er", "cc": "ção nho da os em"}
    rows = [(made_up(rng, 80, s), k) for k, s in kinds.items() for _ in range(30)]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    new = [(made_up(rng, 12, s), k) for k, s in kinds.items() for _ in range(20)] + [(None, "und"), ("", "und"), ("12 !", "und")]
    table = spark.createDataFrame(new, "text string, lang string")
    got = table.select("lang", language(table, model).alias("found")).collect()
    assert all(r["lang"] == r["found"]["lang"] and 0 <= r["found"]["score"] <= 1 for r in got)
    assert train(empty) is None
    assert {r[0]["lang"] for r in docs.select(language(docs, None)).collect()} == {UNDETERMINED}
    # Code lengths are probabilities: over all next bytes they sum to at most one.
    after = np.frombuffer(b" kat", ">u4").astype(np.uint32) & np.uint32(0xFFFFFF00) | np.arange(256, dtype=np.uint32)
    assert (np.exp2(-model.code_lengths(after)).sum(axis=0) <= 1 + 1e-5).all()


def test_resampling_prefers_good_texts(spark, empty):
    rng = random.Random(4)
    rows = [(i, made_up(rng, 60) if i % 4 else made_up(rng, 60, "## $$ %% &&")) for i in range(400)] + [(None, None), (999, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 3)] + [(None, None)], "doc_id long, quality int")
    got = resample(table, labels).collect()
    bad = [r.selected for r in got if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4 == 0]
    good = [r.selected for r in got if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4]
    assert len(got) == 402 and sum(bad) <= 10 and sum(good) >= 290
    assert resample(empty, labels).count() == 0 and resample(table, labels.limit(0)).count() == 402


def test_range_coder_round_trips_and_finds_damage():
    rng = np.random.default_rng(0)
    for ids in (np.zeros(0), np.array([7]), np.zeros(3000), rng.integers(0, 500, 9999), np.tile(rng.integers(0, 500, 50), 400)):
        assert (decode(encode(ids, 500)) == ids).all()
    assert len(encode(np.tile(np.arange(100), 300), 500)) < 6000
    block = bytearray(encode(rng.integers(0, 500, 5000), 500))
    block[-40] ^= 1
    with pytest.raises(ValueError):
        decode(bytes(block))


def test_token_files_hold_the_ids_of_whole_texts(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(file)
    whole.encode_special_tokens = True
    write_tokens(docs, str(tmp_path / "t"), file)
    got = sorted(read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    rows = sorted(corpus(), key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    assert len(got) == len(rows)
    for r, (doc_id, text, *_) in zip(got, rows):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, r.n_tokens, bytes(r.ids)) == (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_tokens(empty, str(tmp_path / "e"), file)
    assert read_tokens(spark, str(tmp_path / "e")).count() == 0


def test_token_files_keep_paragraphs_and_long_words_apart(spark, tmp_path):
    """Made-up texts: white space before a line's first letter, two long words of equal letters, and a run of empty texts."""
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(file)
    odd = [bin(i).count("1") % 2 for i in range(1 << 11)]
    texts = ["one\n\ntwo\n \nthree.\r\nfour \nfive\n\n", "six\n\n\n", "seven", "".join("ab"[x] for x in odd), "".join("ba"[x] for x in odd), *[""] * 600]
    write_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), str(tmp_path / "t"), file)
    got = {r.doc_id: np.frombuffer(bytes(r.ids), "<u4").tolist() for r in read_tokens(spark, str(tmp_path / "t")).collect()}
    assert got == {i: [*whole.encode(text, add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}


def test_scores_equal_the_formula(docs, empty):
    rows = {(r[0], r[1]) for r in corpus()}
    tokens = {r: [*(r[1] or "").lower().split(), 0] for r in rows}
    learn = [tokens[r[:2]] for r in corpus() if r[0] is not None and r[0] % 3]
    words = collections.Counter(w for t in learn for w in t)
    pairs = collections.Counter(p for t in learn for p in zip([1, *t], t))
    words_before = words | collections.Counter({1: len(learn)})
    total, size = sum(words.values()), sum(words.values()) + len(words) + 1
    got = score_texts(docs, F.col("doc_id") % 3 > 0).collect()
    assert len(got) == len(corpus())
    by_id = {r[0]: t for r, t in tokens.items()}
    for r in got:
        text = by_id[r.doc_id]
        base = sum(math.log10((words[w] + 1) / size) for w in text)
        score = sum(math.log10((pairs[a, b] + PRIOR * (words[b] + 1) / size) / (words_before[a] + PRIOR)) for a, b in zip([1, *text], text))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), sum(words[w] > 0 for w in text), total)
        assert r.base_score == pytest.approx(base) and abs(r.score - score) <= 0.02 * len(text)
    assert score_texts(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("dimensions", [3, 5])
def test_links_across_lists_count_at_both_ends(spark, dimensions):
    x = np.random.default_rng(dimensions).normal(size=(3000, dimensions))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.n_links for r in near_vectors(table, cosine=0.98).collect()} == dict(enumerate(links.tolist()))


def test_near_vectors_work_in_small_pieces(spark, monkeypatch):
    """Made-up crowds of near-equal vectors: links are the same however few rows fit a working array."""
    rng = np.random.default_rng(3)
    x = (np.repeat(rng.normal(size=(3, 8)), 200, axis=0) + rng.normal(size=(600, 8)) * 0.2).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    monkeypatch.setattr(vectors, "CELLS", 1 << 12)
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<float>").coalesce(1)
    assert {r.vec_id: r.n_links for r in near_vectors(table).collect()} == dict(enumerate(links.tolist()))


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 16))
    x[300:400] = x[:100] + rng.normal(size=(100, 16)) * 0.1
    x[400:450] = x[0] * 3
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] + [1.0] * 15), (905, [1.0]), (None, x[0].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    root = np.arange(600)
    for _ in range(20):
        root = np.where(links, root[None], 600).min(axis=1)
    assert len(got) == len(rows)
    assert np.mean([got[i].n_links == links[i].sum() - 1 and got[i].component_id == root[i] for i in range(600)]) >= 0.98
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 906))
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_main_text_spread_over_siblings_without_an_article_element():
    rng = random.Random(2)
    blocks = [[made_up(rng, 45) for _ in range(4)] for _ in range(2)]
    first, second = ("<div>" + "".join(f"<p>{t}</p>" for t in b) + "</div>" for b in blocks)
    links = "<ul>" + "<li><a href=/x>Another page</a></li>" * 9 + "</ul>"
    rows = [made_up(rng, 40) for _ in range(3)]
    items = "<ul>" + "".join(f"<li>{t}</li>" for t in rows) + "</ul>"
    table = "<table>" + "".join(f"<tr><td>{t}</td></tr>" for t in rows) + "</table>"
    one, two, three = (" ".join(t) for t in (*blocks, rows))
    assert main_text(f"<body>{links}{first}{second}{links}</body>") == f"{one} {two}"
    assert main_text(f"<body>{links}<h1>A title</h1>{first}{second}{links}</body>") == f"A title {one} {two}"
    assert main_text(f"<body>{links}{first}{items}{links}</body>") == f"{one} {three}"
    assert main_text(f"<body>{links}{first}{table}{links}</body>") == f"{one} {three}"


def test_names_alone_do_not_remove_text():
    text = [made_up(random.Random(k), 60) for k in range(4)]
    page = (f"<article><div class='elementor-widget'><p>{text[0]}</p></div><h2 id='related'>Others</h2><p>{text[1]}</p>"
            f"<section id='social-effects'><p>{text[2]}</p></section><div class='widget'><p>{text[3]}</p></div>"
            "<div class='share'><a href=/s>Share this</a></div></article>")
    assert main_text(page) == f"{text[0]} Others {text[1]} {text[2]} {text[3]}"


def test_furniture_without_end_tags_ends_where_html_ends_it():
    text = [made_up(random.Random(k), 60) for k in range(2)]
    want = " ".join(text)
    assert main_text(f"<div><p class=ad>Buy<p>{text[0]}<p>{text[1]}</div>") == want
    assert main_text(f"<article><ul><li class=promo>Buy<li>{text[0]}</ul><p>{text[1]}</article>") == want
    assert main_text(f"<article><div><aside><p>Buy</div><p>{text[0]}<p>{text[1]}</article>") == want
    assert main_text(f"<html><head><title>T</title><body><p>{text[0]}<p>{text[1]}") == want


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy this now please</div>"
            "<div id=content><h1>A  head</h1><p>Some <b>bold</b> text &amp; more,\n with words.<p>The second part<br>goes on.</div>"
            "<form><input><p>Your name</p></form><script>var a = '</p>';</script><div class=comments><p>Reader says hello</p></div></body></html>")
    want = "A head Some bold text & more, with words. The second part goes on."
    assert main_text(page) == want
    assert [main_text(x) for x in (None, "", "<!-- -->", "plain  text", "<p>a<p>b")] == ["", "", "", "plain text", "a b"]
    rows = [(1, "u", page, "x"), (2, None, None, None), (None, "u", "<div>" * 5000 + "deep", "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(1, want, len(want)), (2, "", 0), (None, "deep", 4)]


def test_jobs_run_on_odd_tables(spark, odd_dir):
    for job in (jobs.document_shards, jobs.document_languages, jobs.source_mix, jobs.document_scores, jobs.document_near_duplicates):
        assert job(spark, odd_dir).count() == 1000


def test_shared_passages_rarely_make_documents_meet(spark):
    rng = random.Random(4)
    passages = [made_up(rng, 40) for _ in range(30)]
    rows = [(i, " ".join(rng.sample(passages, 8))) for i in range(300)]
    # The last two are alike: one passage in two hundred words differs a little.
    rows += [(500, rows[0][1] + " one two three"), (501, made_up(rng, 3))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: shingles(t) for i, t in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b]
    want = {(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    common = spark.sparkContext.broadcast(nd.common_parts(table, 5, 80))
    names = table.mapInArrow(nd._lookups(5, 80, common), "doc_id long, names array<long>")
    prints = table.mapInArrow(nd._fingerprints(5), "doc_id long, n_shingles long, set_a long, set_b long, "
                              "buckets array<long>, sketch array<long>")
    alone = spark.createDataFrame([], "node long, component long")
    met = {tuple(r) for r in nd.links_between_groups(names, prints, alone, 80).collect()}
    assert want <= met and len(met) < len(want) + len(pairs) / 100
    assert {r.doc_id: r.component_id for r in near_duplicates(table).collect()}[500] == 0


def test_sketches_tell_long_texts_apart(spark):
    rng = random.Random(8)
    long, other = made_up(rng, 4000), made_up(rng, 4000)
    near, short = f"{long} {made_up(rng, 500)}", made_up(rng, 60)
    rows = [(0, long), (1, near), (2, other), (3, short), (4, f"{short} end"), (5, None)]
    prints = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(
        nd._fingerprints(5), "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>, sketch array<long>")
    pairs = spark.createDataFrame([(a, b) for a in range(6) for b in range(a + 1, 6)], "a long, b long")
    assert {tuple(r) for r in nd.plausible(pairs, prints, 80).collect()} == {(0, 1), (3, 4)}


@pytest.mark.parametrize("percent", [50, 80, 85, 99])
def test_similar_sets_always_share_a_lookup(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(1, 40), 100, 300, 1000]:
        for _ in range(10):
            x = rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
            gone = int(rng.integers(0, n * (100 - percent) // 100 + 1))
            new = int(rng.integers(0, (n - gone) * 100 // percent - n + 1))
            y = np.concatenate([x[gone:], rng.integers(0, 1 << 63, new, dtype=np.uint64) * np.uint64(2) + np.uint64(1)])
            x, y = np.unique(x), np.unique(y)
            if gone + new:
                names = np.unique(np.concatenate([nd.lookups(x, percent, None), nd.lookups(y, percent, None)]))
                common = names, rng.integers(0, 3, len(names))
                assert len(np.intersect1d(nd.lookups(x, percent, common), nd.lookups(y, percent, common)))
                assert np.bitwise_count((nd.sketch(x) ^ nd.sketch(y)).view(np.uint64)).sum() <= gone + new


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_similar_sets_agree_ahead_of_a_shared_name_and_others_rarely(percent):
    def passing(x, y, common):
        (a, ahead_a), (b, ahead_b) = nd.lookups_ahead(x, percent, common), nd.lookups_ahead(y, percent, common)
        _, i, j = np.intersect1d(a, b, return_indices=True)
        differing = ahead_a[i] ^ ahead_b[j]
        near = [np.bitwise_count(differing & np.uint32((1 << 8 * k) - 1)) <= k for k in range(1, nd.FOLLOWING + 1)]
        return len(i), int(np.logical_and.reduce(near).sum())

    rng = np.random.default_rng(percent)
    for n in [*range(10, 60), 100, 1000]:
        x = rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
        x, y = np.unique(x), np.unique(x[n * (100 - percent) // 100:])
        names = np.unique(np.concatenate([nd.lookups(x, percent, None), nd.lookups(y, percent, None)]))
        assert len(x) == len(y) or passing(x, y, (names, rng.integers(0, 3, len(names))))[1]
    # Sets that share a long passage, but are far from similar at 80%, share names whose surroundings differ.
    if percent == 80:
        passage, *rest = (rng.integers(0, 1 << 64, n, dtype=np.uint64) for n in (6000, 4000, 4000))
        shared, near = passing(*(np.sort(np.concatenate([passage, r])) for r in rest), (x[:0], x[:0]))
        assert shared > 100 and near < shared / 5


def test_languages_do_not_depend_on_other_rows(spark, docs):
    import pyarrow as pa

    model = train(spark.createDataFrame([("the cat sat on the mat", "en"), ("der Hund und die Katze", "de")] * 9, "text string, lang string"))
    texts = ["Die", "the end", None, "", "cat", "ein Hund und", "x" * 50, "die"]
    together = model.predict(pa.array(texts)).to_pylist()
    assert together == [model.predict(pa.array([t], pa.string())).to_pylist()[0] for t in texts]
    assert together[0]["lang"] == "de" and together[6]["bits"] > 8 > together[1]["bits"]


def test_mix_keeps_columns_named_like_its_own(spark):
    names = ["target", "epochs", "source_size", "mix_source", "copies"]
    rows = [(i, "some words here", "s", *[i] * 5) for i in range(9)]
    mixed = mix_sources(spark.createDataFrame(rows, ["doc_id", "text", "source", *names]), out="taken").where("taken.size = 3")
    assert all(set(r[3:8]) == {r.doc_id} for r in mixed.collect()) and mixed.count() == 9


def test_near_duplicates_broadcast_copies_and_not_all_documents(spark, monkeypatch):
    # Made-up texts: 300 different ones, 5 exact copies and 5 near copies.
    rng = random.Random(8)
    texts = [made_up(rng, 60) for _ in range(300)]
    texts += texts[:5] + [t + " end" for t in texts[5:10]]
    sent, original = [], nd.broadcast_if_small
    monkeypatch.setattr(nd, "broadcast_if_small", lambda df: sent.append(df.count()) or original(df))
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got if not r.kept} == {300 + i: i for i in range(10)}
    assert sent and max(sent) <= 20
