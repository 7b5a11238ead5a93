import json
import os
import sys

import pytest
from pyspark import cloudpickle

from sparkwright.functions.text import strip_line_ending
from sparkwright.plans import key_value, log_text
from sparkwright.sources.delimited import read_delimited, write_quoted_delimited
from sparkwright.sources.sinks import load_hashes, publish_messages


# The fake clients below are shipped to Spark's Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileProducer:
    """A stand-in broker client made up for the test: appends sends to a local file."""

    def __init__(self, path):
        self.path, self.buffer = path, []

    def send(self, topic, value=None, key=None):
        self.buffer.append({"topic": topic, "key": key, "value": value.decode("utf-8")})

    def flush(self):
        with open(self.path, "a", encoding="utf-8") as f:
            for m in self.buffer:
                f.write(json.dumps(m) + "\n")
        self.buffer = []


class FileHashClient:
    """A stand-in key/value store client made up for the test: pipelines append to a file."""

    def __init__(self, path):
        self.path = path
        self.calls = 0

    def pipeline(self):
        client = self

        class Pipe:
            def __init__(self):
                self.ops = []

            def hset(self, name, field, value):
                self.ops.append([name, field, value])

            def execute(self):
                with open(client.path, "a", encoding="utf-8") as f:
                    f.write(json.dumps(self.ops) + "\n")

        return Pipe()


def test_publish_sends_every_line_once(spark, sf001, tmp_path):
    out = str(tmp_path / "sent.jsonl")
    payload = log_text.kafka_payload(spark, sf001)
    publish_messages(payload, "log-lines", lambda: FileProducer(out), batch_rows=500)
    sent = [json.loads(x) for x in open(out, encoding="utf-8")]
    lines = sorted(r.line for r in log_text.log_lines(spark, sf001).collect())
    assert sorted(m["value"] for m in sent) == lines
    assert all(m["key"] is None and m["topic"] == "log-lines" for m in sent)


def test_hash_load_batches_and_last_line_wins(spark, sf001, tmp_path):
    out = str(tmp_path / "hashes.jsonl")
    entries = key_value.kv_hash_entries(spark, sf001)
    load_hashes(entries, lambda: FileHashClient(out), batch_rows=100)
    batches = [json.loads(x) for x in open(out, encoding="utf-8")]
    assert all(len(b) <= 100 for b in batches)
    written = {(n, f): v for b in batches for n, f, v in b}
    expected = {(r.hash_name, r.field): r.value for r in entries.collect()}
    assert written == expected
    assert os.path.getsize(out) > 0


STANDIN_MODULE = '''
import json


class Producer:
    """Stand-in broker client made up for the test; appends messages to a file."""

    def __init__(self):
        self.buffer = []

    def send(self, topic, value=None, key=None):
        self.buffer.append({"topic": topic, "key": key, "value": value.decode("utf-8")})

    def flush(self):
        with open(OUT + ".kafka", "a", encoding="utf-8") as f:
            f.writelines(json.dumps(m) + "\\n" for m in self.buffer)
        self.buffer = []


class Store:
    """Stand-in key/value client made up for the test; appends pipelines to a file."""

    def pipeline(self):
        class Pipe:
            ops = []

            def hset(self, name, field, value):
                self.ops.append([name, field, value])

            def execute(self):
                with open(OUT + ".kv", "a", encoding="utf-8") as f:
                    f.write(json.dumps(self.ops) + "\\n")
                self.ops = []

        return Pipe()


def producer():
    return Producer()


def store():
    return Store()
'''


def test_jobs_send_through_configured_factories(spark, sf001, tmp_path):
    out = str(tmp_path / "sent")
    module = tmp_path / "standin_clients_for_sinks.py"
    module.write_text(f"OUT = {out!r}\n" + STANDIN_MODULE, encoding="utf-8")
    spark.sparkContext.addPyFile(str(module))
    sys.path.insert(0, str(tmp_path))
    try:
        spark.conf.set("sparkwright.kafka.producer_factory", "standin_clients_for_sinks:producer")
        spark.conf.set("sparkwright.kv.client_factory", "standin_clients_for_sinks:store")
        log_text.kafka_publish_lines(spark, sf001)
        key_value.kv_hash_load(spark, sf001)
    finally:
        spark.conf.unset("sparkwright.kafka.producer_factory")
        spark.conf.unset("sparkwright.kv.client_factory")
        sys.path.remove(str(tmp_path))
    sent = [json.loads(x) for x in open(out + ".kafka", encoding="utf-8")]
    assert len(sent) == log_text.log_lines(spark, sf001).count()
    written = {(n, f): v for line in open(out + ".kv", encoding="utf-8") for n, f, v in json.loads(line)}
    assert written == {(r.hash_name, r.field): r.value for r in key_value.kv_hash_entries(spark, sf001).collect()}


def test_quoted_files_read_back_both_ways(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from sparkwright.sources.delimited import read_delimited, read_raw_delimited, write_quoted_delimited
    from sparkwright.sources.tables import PAGE_COLUMNS, read_table

    pages = read_table(spark, sf001, "site_pages")
    path = str(tmp_path / "pages")
    write_quoted_delimited(pages, path, "\t", files=3)
    cleaned = pages.select(*[F.regexp_replace(c, "\r\n|[\r\n\t]", " ").alias(c) for c in PAGE_COLUMNS])
    parsed = read_delimited(spark, path, PAGE_COLUMNS)
    assert sorted(parsed.collect()) == sorted(cleaned.collect())
    raw = read_raw_delimited(spark, path, PAGE_COLUMNS)
    unquoted = cleaned.select(*[F.translate(c, '"', "").alias(c) for c in PAGE_COLUMNS])
    assert sorted(raw.collect()) == sorted(unquoted.collect())


class _Lost:
    def get(self, timeout=None):
        raise RuntimeError("not delivered")


class LosingProducer:
    """Stand-in client whose flush succeeds although no message arrives."""

    def send(self, topic, value=None, key=None):
        return _Lost()

    def flush(self):
        pass


def test_lost_messages_fail_the_job(spark):
    rows = spark.createDataFrame([(None, b"x")], "msg_key binary, msg_value binary")
    with pytest.raises(Exception, match="not delivered"):
        publish_messages(rows, "t", LosingProducer)


def test_edge_spaces_and_line_endings_survive(spark, tmp_path):
    rows = [("  lead", "trail  "), ("a", " ")]
    write_quoted_delimited(spark.createDataFrame(rows, "x string, y string"), str(tmp_path / "d"))
    assert sorted(map(tuple, read_delimited(spark, str(tmp_path / "d"), ["x", "y"]).collect())) == sorted(rows)
    lines = spark.createDataFrame([("a\n\n",), ("a\r\n",), ("a",)], "line string")
    assert [r[0] for r in lines.select(strip_line_ending("line")).collect()] == ["a\n", "a", "a"]
