"""Writers to external systems, batched per partition.

Clients are created on the executors by a caller-supplied factory, so the
library needs no particular client package and tests can inject a fake one.
Each partition opens one client, sends in batches, and flushes before the
task ends, so a failed task is simply retried by Spark.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from sparkwright.session import ship_package


def publish_messages(payload: DataFrame, topic: str, producer_factory: Callable[[], Any],
                     key_col: str = "msg_key", value_col: str = "msg_value",
                     batch_rows: int = 5000) -> None:
    """Send every payload row to ``topic`` and flush before each task finishes.

    The producer must offer ``send(topic, value=..., key=...)`` and ``flush()``,
    as common Kafka clients do. What ``send`` returns is asked for its result
    after each flush, so a message that was not delivered fails the task, which
    Spark retries.
    """

    ship_package(payload.sparkSession)

    def send_partition(rows):
        producer = producer_factory()
        sent = []

        def confirm():
            producer.flush()
            for future in sent:
                if hasattr(future, "get"):
                    future.get()
            sent.clear()

        try:
            for row in rows:
                key = row[key_col]
                sent.append(producer.send(topic, value=bytes(row[value_col]) if row[value_col] is not None else None,
                                          key=bytes(key) if key is not None else None))
                if len(sent) >= batch_rows:
                    confirm()
            confirm()
        finally:
            close = getattr(producer, "close", None)
            if close:
                close()

    payload.select(key_col, value_col).foreachPartition(send_partition)


def publish_with_connector(payload: DataFrame, topic: str, bootstrap_servers: str,
                           key_col: str = "msg_key", value_col: str = "msg_value") -> None:
    """Write the payload with Spark's Kafka data source (needs the connector on the classpath)."""
    (payload.selectExpr(f"{key_col} AS key", f"{value_col} AS value")
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def load_hashes(entries: DataFrame, client_factory: Callable[[], Any], batch_rows: int = 1000,
                hash_col: str = "hash_name", field_col: str = "field", value_col: str = "value") -> None:
    """Write ``(hash, field, value)`` rows into external hashes in pipelined batches.

    The client must offer ``pipeline()`` returning an object with
    ``hset(name, field, value)`` and ``execute()``, as Redis clients do. One
    pipeline round trip carries ``batch_rows`` writes.
    """

    ship_package(entries.sparkSession)

    def write_partition(rows):
        client = client_factory()
        pipe = client.pipeline()
        pending = 0
        for row in rows:
            pipe.hset(row[hash_col], row[field_col], row[value_col])
            pending += 1
            if pending >= batch_rows:
                pipe.execute()
                pipe = client.pipeline()
                pending = 0
        if pending:
            pipe.execute()
        close = getattr(client, "close", None)
        if close:
            close()

    entries.select(hash_col, field_col, value_col).foreachPartition(write_partition)


def factory_from_setting(spec: str) -> Callable[[], Any]:
    """Resolve ``"package.module:function"`` to the client factory it names.

    The module must be importable on the executors (installed, or shipped with
    ``addPyFile``).
    """
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)
