from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from sparkwright.functions.text import head_field, space_tokens, tail_field, whitespace_tokens
from sparkwright.operators.counting import by_count_then_word, token_counts, top_k
from sparkwright.plans import log_text

SQL_CASES = [
    (log_text.top_words, log_text.TOP_WORDS_SQL),
    (log_text.word_count_space, log_text.WORD_COUNT_SPACE_SQL),
    (log_text.word_count_whitespace, log_text.WORD_COUNT_WHITESPACE_SQL),
    (log_text.word_frequency_ranking, log_text.WORD_FREQUENCY_RANKING_SQL),
    (log_text.word_count_text_export, log_text.WORD_COUNT_TEXT_EXPORT_SQL),
    (log_text.message_word_count, log_text.MESSAGE_WORD_COUNT_SQL),
    (log_text.all_text_word_count, log_text.ALL_TEXT_WORD_COUNT_SQL),
    (log_text.top_senders, log_text.TOP_SENDERS_SQL),
    (log_text.sender_block_status, log_text.SENDER_BLOCK_STATUS_SQL),
    (log_text.kafka_payload, log_text.KAFKA_PUBLISH_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", SQL_CASES[:3] + SQL_CASES[5:9], ids=[c[0].__name__ for c in SQL_CASES[:3] + SQL_CASES[5:9]])
def test_odd_tables_match_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_top_words_small(spark):
    df = spark.createDataFrame([("7 up 7",), ("up",), ("left 7 up up down",), (None,)], "line string")
    got = top_k(token_counts(df, space_tokens("line")), 3, by_count_then_word()).collect()
    assert [(r.rank, r.word, r["count"]) for r in got] == [(1, "up", 4), (2, "7", 3), (3, "down", 1)]


def test_tokenisers_on_odd_text(spark):
    # Made-up lines with double spaces, tabs, no-break and ideographic spaces.
    lines = ["a  b", "", " x\ty ", "p q　r", "m\nn", " s\x1ct"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    space = [r[0] for r in df.select(space_tokens("line")).collect()]
    white = [r[0] for r in df.select(whitespace_tokens("line")).collect()]
    assert space == [x.replace("\n", " ").split(" ") for x in lines]
    assert white == [x.split() for x in lines]


def test_sender_split(spark):
    df = spark.createDataFrame([("alice login now",), ("bob",), (" lead",), ("",)], "line string")
    got = df.select(head_field("line").alias("n"), tail_field("line").alias("l")).collect()
    assert [(r.n, r.l) for r in got] == [("alice", "login now"), ("bob", None), ("", "lead"), ("", None)]


def test_ranking_over_ranges_equals_one_window(spark, sf001):
    from sparkwright.operators.ordering import global_rank

    counts = log_text.word_count_space(spark, sf001)
    ranged = global_rank(counts, by_count_then_word(), num_ranges=7)
    window = Window.orderBy(*by_count_then_word())
    whole = counts.withColumn("rank", F.row_number().over(window).cast("long"))
    assert sorted(whole.collect()) == sorted(ranged.collect())


def test_bootstrap_laws(spark, sf001):
    lines = log_text.log_lines(spark, sf001)
    n = lines.count()
    sample = log_text.bootstrap_sample_lines(spark, sf001).cache()
    m = sample.count()
    assert abs(m - n) <= 6 * n ** 0.5
    assert sample.join(lines.distinct(), lines.columns, "left_anti").count() == 0
    again = log_text.bootstrap_sample_lines(spark, sf001)
    assert sorted(again.collect()) == sorted(sample.collect())
    distinct_in = lines.select("line_id").distinct().count()
    absent = distinct_in - sample.select("line_id").distinct().count()
    if distinct_in >= 10000:
        assert abs(absent / distinct_in - 0.3679) <= 0.01


def test_export_round_trip(spark, sf001, tmp_path):
    path = str(tmp_path / "export")
    back = log_text.word_count_text_export(spark, sf001, path=path)
    counts = {r.word: r["count"] for r in log_text.word_count_space(spark, sf001).collect()}
    parsed = {}
    for r in back.collect():
        word, _, count = r.line.rpartition("\t")
        parsed[word] = int(count)
    assert parsed == counts
    first_file = sorted(p for p in (tmp_path / "export").iterdir() if p.name.startswith("part-"))[0]
    top = first_file.read_text(encoding="utf-8").split("\n")[0]
    assert int(top.rpartition("\t")[2]) == max(counts.values())


def test_kafka_payload_round_trip(spark, sf001):
    payload = log_text.kafka_payload(spark, sf001)
    assert payload.where(F.col("msg_key").isNotNull()).count() == 0
    decoded = payload.select("line_id", F.col("msg_value").cast("string").alias("line"))
    assert decoded.exceptAll(log_text.log_lines(spark, sf001).select("line_id", "line")).count() == 0


def test_phrase_counts(spark, sf001):
    lines = [r.line.split() for r in log_text.log_lines(spark, sf001).collect()]
    want = Counter(" ".join(p) for words in lines for p in zip(words, words[1:]))
    assert {r["phrase"]: r["count"] for r in log_text.log_phrase_counts(spark, sf001).collect()} == want
