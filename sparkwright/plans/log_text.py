"""Word and sender counts over received log lines and broker messages.

``log_lines`` holds text lines as a socket receiver got them; ``feed_messages``
holds messages as a log broker delivered them (re-deliveries repeat the
``(topic, part_no, msg_offset)`` identity). Counting is a tokenise-explode-
aggregate plan with map-side pre-aggregation, so hot tokens and the hot sender
never concentrate in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.random import poisson
from sparkwright.functions.text import head_field, space_tokens, utf8_text, whitespace_tokens
from sparkwright.functions.udfs import generate_rows
from sparkwright.operators.counting import by_count_then_word, token_counts, top_k
from sparkwright.operators.ordering import global_rank
from sparkwright.operators.relational import broadcast_if_small, same_rows
from sparkwright.session import fresh_dir
from sparkwright.sources.tables import read_table

BOOTSTRAP_SEED = 42


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def distinct_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per message identity; re-delivered copies collapse to one."""
    msgs = read_table(spark, root, "feed_messages")
    return msgs.dropDuplicates(["topic", "part_no", "msg_offset"])


def word_count_space(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every space-separated token (empty tokens included)."""
    return token_counts(log_lines(spark, root), space_tokens("line"))


WORD_COUNT_SPACE_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[ \n]')) AS word FROM log_lines)
GROUP BY word
"""


def top_words(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent space-separated tokens, ties by token."""
    return top_k(word_count_space(spark, root), k, by_count_then_word())


TOP_WORDS_SQL = r"""
WITH c AS (""" + WORD_COUNT_SPACE_SQL + r""")
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 3
"""


def word_count_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every white-space-delimited word; no empty words."""
    return token_counts(log_lines(spark, root), whitespace_tokens("line"))


WORD_COUNT_WHITESPACE_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(line,
        '[\s\x{0b}\p{Zs}\x{85}\x{2028}\x{2029}\x{1c}-\x{1f}]+')) AS word FROM log_lines)
WHERE word <> ''
GROUP BY word
"""


def word_frequency_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every token with its gap-free rank by count descending, then token.

    The ranking is distributed (range buckets plus per-bucket offsets), so a
    vocabulary of billions of tokens never meets in a single task.
    """
    counts = word_count_space(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    ranked = global_rank(counts, by_count_then_word())
    return ranked.select("rank", "word", "count")


WORD_FREQUENCY_RANKING_SQL = r"""
WITH c AS (""" + WORD_COUNT_SPACE_SQL + r""")
SELECT row_number() OVER (ORDER BY count DESC, word)::BIGINT AS rank, word, count FROM c
"""


def word_count_text_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write ``token<TAB>count`` lines, most frequent first, as a text folder.

    The folder is written by a global sort (range partitions, ordered part
    files), read back, and checked against the computed lines; the read-back
    lines are returned. Lines are separated by ``\\n`` only, so a carriage
    return inside a token survives the round trip.
    """
    path = path or fresh_dir(spark, "word-count-export")
    counts = word_count_space(spark, root)
    lines = (counts.orderBy(*by_count_then_word())
             .select(F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string")).alias("line")))
    lines.write.option("lineSep", "\n").text(path)
    back = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    expected = counts.select(F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string")).alias("line"))
    if not same_rows(back, expected):
        raise RuntimeError(f"exported word counts in {path} differ from the computed counts")
    return back


WORD_COUNT_TEXT_EXPORT_SQL = r"""
SELECT word || chr(9) || CAST(count AS VARCHAR) AS line FROM (""" + WORD_COUNT_SPACE_SQL + r""")
"""


def message_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts over each distinct broker message (split on U+0020 only)."""
    msgs = distinct_messages(spark, root).select(utf8_text("msg_value").alias("text"))
    return token_counts(msgs.where(F.col("text").isNotNull()), space_tokens("text", split_lines=False))


MESSAGE_WORD_COUNT_SQL = r"""
WITH m AS (SELECT DISTINCT ON (topic, part_no, msg_offset) topic, part_no, msg_offset, msg_value
           FROM feed_messages)
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(decode(msg_value), ' ')) AS word FROM m WHERE msg_value IS NOT NULL)
GROUP BY word
"""


def all_text_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts over log lines and broker messages together, with each part.

    Both bags are tagged and unioned before one aggregation, so the plan has a
    single shuffle on the token.
    """
    log_tokens = log_lines(spark, root).select(F.explode(space_tokens("line")).alias("word"),
                                               F.lit(1).alias("from_log"))
    msgs = distinct_messages(spark, root).select(utf8_text("msg_value").alias("text"))
    msg_tokens = (msgs.where(F.col("text").isNotNull())
                  .select(F.explode(space_tokens("text", split_lines=False)).alias("word"),
                          F.lit(0).alias("from_log")))
    both = log_tokens.unionByName(msg_tokens)
    return (both.groupBy("word")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("from_log").cast("long").alias("log_count"),
                 F.sum(F.lit(1) - F.col("from_log")).cast("long").alias("message_count")))


ALL_TEXT_WORD_COUNT_SQL = r"""
WITH l AS (""" + WORD_COUNT_SPACE_SQL + r"""),
     m AS (""" + MESSAGE_WORD_COUNT_SQL + r""")
SELECT coalesce(l.word, m.word) AS word,
       (coalesce(l.count, 0) + coalesce(m.count, 0))::BIGINT AS count,
       coalesce(l.count, 0)::BIGINT AS log_count,
       coalesce(m.count, 0)::BIGINT AS message_count
FROM l FULL OUTER JOIN m ON l.word = m.word
"""


def sender_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per sender (text before the first space)."""
    return (log_lines(spark, root).select(head_field("line").alias("name"))
            .groupBy("name").agg(F.count(F.lit(1)).alias("lines")))


def top_senders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` senders with the most lines, ties by name."""
    return top_k(sender_counts(spark, root), k, [F.col("lines").desc(), F.col("name").asc()])


SENDER_COUNTS_SQL = r"""
SELECT CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS name,
       count(*)::BIGINT AS lines
FROM log_lines GROUP BY 1
"""

TOP_SENDERS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY lines DESC, name) AS INTEGER) AS rank, name, lines
FROM (""" + SENDER_COUNTS_SQL + r""") ORDER BY lines DESC, name LIMIT 10
"""


def sender_block_status(spark: SparkSession, root: str) -> DataFrame:
    """Every sender with its line count and block-list score (NULL when not listed)."""
    blocked = broadcast_if_small(read_table(spark, root, "blocked_names"))
    return sender_counts(spark, root).join(blocked, "name", "left").select("name", "lines", "score")


SENDER_BLOCK_STATUS_SQL = r"""
SELECT s.name, s.lines, b.score FROM (""" + SENDER_COUNTS_SQL + r""") s
LEFT JOIN blocked_names b ON s.name = b.name
"""


def bootstrap_sample_lines(spark: SparkSession, root: str, seed: int = BOOTSTRAP_SEED,
                           fraction: float = 1.0) -> DataFrame:
    """Resample with replacement: each row repeated Poisson(``fraction``) times.

    The count is drawn from a hash of the seed and the row, so the sample is
    reproducible and independent of partitioning. Exact copies of a row are
    numbered first, so that each draws a count of its own.
    """
    lines = log_lines(spark, root)
    copies = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    numbered = copies.select(*lines.columns, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
    k = poisson(fraction, seed, "line_id", "arrived_at", "line", "_copy")
    return (numbered.withColumn("_k", k).where(F.col("_k") > 0)
            .select(F.explode(F.array_repeat(F.struct(*lines.columns), F.col("_k"))).alias("r"))
            .select("r.*"))


def kafka_payload(spark: SparkSession, root: str) -> DataFrame:
    """One unkeyed UTF-8 message per log line, unchanged (repeats included)."""
    return log_lines(spark, root).select(
        "line_id", F.lit(None).cast("binary").alias("msg_key"), F.encode("line", "UTF-8").alias("msg_value"))


def kafka_publish_lines(spark: SparkSession, root: str) -> DataFrame:
    """Build the message payload and, when a broker is configured, publish it.

    Session settings choose the way out: ``sparkwright.kafka.producer_factory``
    (``module:function`` returning a client with ``send``/``flush``) sends
    through that client, batched and flushed per partition;
    ``sparkwright.kafka.bootstrap`` writes through Spark's Kafka source. The
    topic is ``sparkwright.kafka.topic``. Without either, the payload is
    returned unsent.
    """
    from sparkwright.sources.sinks import factory_from_setting, publish_messages, publish_with_connector

    payload = kafka_payload(spark, root)
    topic = spark.conf.get("sparkwright.kafka.topic", "log-lines")
    factory = spark.conf.get("sparkwright.kafka.producer_factory", None)
    servers = spark.conf.get("sparkwright.kafka.bootstrap", None)
    if factory:
        publish_messages(payload, topic, factory_from_setting(factory))
    elif servers:
        publish_with_connector(payload, topic, servers)
    return payload


KAFKA_PUBLISH_LINES_SQL = r"""
SELECT line_id, NULL::BLOB AS msg_key, encode(line) AS msg_value FROM log_lines
"""


def two_word_phrases(line: str | None) -> Iterator[tuple[str]]:
    """Each pair of neighbouring words of a line."""
    words = (line or "").split()
    for pair in zip(words, words[1:]):
        yield (" ".join(pair),)


def log_phrase_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each two-word phrase occurs in the log lines, by a generator run as a table function."""
    lines = read_table(spark, root, "log_lines").select("line")
    return generate_rows(lines, two_word_phrases, ["line"], "phrase string").groupBy("phrase").count()
