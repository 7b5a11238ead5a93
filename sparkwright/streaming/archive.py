"""An archive of broker messages that holds each once, however often and late they are delivered.

Every micro-batch writes its new messages, the rows it received per topic and partition, and the
position reached there. Messages beyond the saved position are new. Only those before it are
looked up in the archive, so a batch doesn't search what it can't repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.relational import broadcast_if_small
from sparkwright.streaming import runner

PARTITION = ["topic", "part_no"]
MESSAGE = [*PARTITION, "msg_offset"]


def archive_messages(messages: DataFrame, folder: str):
    """Archive the stream ``messages`` under ``folder``; returns the started query.

    Its tables are ``archive`` (the messages), ``received`` (rows per topic and partition of each batch)
    and ``positions`` (the largest offset so far, in the latest batch). A batch that is tried again replaces
    what it wrote. Called with the same folder again, the stream goes on where it stopped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch={batch_id}"
        earlier = spark.read.schema(f"{messages.select(*MESSAGE).schema.toDDL()}, batch bigint") if batch_id else None
        batch = batch.persist()
        reached = batch.groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("rows"), F.max("msg_offset").alias("position"))
        reached.write.mode("overwrite").parquet(f"{folder}/received/{part}")
        new = batch.dropDuplicates(MESSAGE)
        positions = reached.select(*PARTITION, "position")
        if batch_id:
            saved = spark.read.parquet(f"{folder}/positions/batch={batch_id - 1}")
            known = broadcast_if_small(saved.withColumnRenamed("position", "saved"))
            new = new.join(known, PARTITION, "left")
            late = broadcast_if_small(new.where("msg_offset <= saved").select(*MESSAGE))
            seen = earlier.parquet(f"{folder}/archive").where(F.col("batch") < batch_id).join(late, MESSAGE, "left_semi").select(*MESSAGE)
            new = new.drop("saved").join(seen, MESSAGE, "left_anti").select(*batch.columns)
            positions = positions.unionByName(saved).groupBy(*PARTITION).agg(F.max("position").alias("position"))
        new.write.mode("overwrite").parquet(f"{folder}/archive/{part}")
        positions.write.mode("overwrite").parquet(f"{folder}/positions/{part}")
        batch.unpersist()

    return runner.run_batches(messages, write, f"{folder}/checkpoint")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: messages, repeated deliveries, null values, first and last offset, and offsets that never came."""
    stored = spark.read.parquet(f"{folder}/archive").groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("msg_value").isNull(), 1)).alias("tombstones"),
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"))
    received = spark.read.parquet(f"{folder}/received").groupBy(*PARTITION).agg(F.sum("rows").alias("rows"))
    return stored.join(received, PARTITION).select(
        *PARTITION, "messages", (F.col("rows") - F.col("messages")).alias("redelivered"), "tombstones", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"))
