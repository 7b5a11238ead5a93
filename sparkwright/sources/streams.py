"""Streaming sources: sockets and message brokers.

Socket and broker sources deliver the same columns the file-stream stand-ins
use, so the downstream jobs in ``streaming`` run unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket as ``line, arrived_at`` (arrival timestamps)."""
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", True).load())
    return raw.select(F.col("value").alias("line"), F.col("timestamp").alias("arrived_at"))


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: str | None = None,
                   pattern: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Broker messages with the ``feed_messages`` columns, from the earliest offsets by default.

    Consumed offsets are recorded in the query's checkpoint folder, so a
    restart resumes after the last committed batch. Needs Spark's Kafka
    connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets))
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", topics)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("part_no"), F.col("offset").alias("msg_offset"),
                      F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                      F.col("timestamp").alias("sent_at"))
