"""Session construction and shared-folder helpers.

Library jobs never invent machine-local paths on a cluster: durable outputs
(checkpoints, saved models, exported text, stream state) go under the folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Iterative jobs checkpoint every few rounds; Spark removes those no frame refers to any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state in RocksDB: large keyed state spills to local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload each batch's state changes rather than full snapshots, and skip the
    # extra lookup per write that exact state row counts would need.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Heap for a local-mode session, where the driver JVM also runs every task.
LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str | None = None, app: str = "sparkwright",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    When the setting is absent a fresh temporary folder is used, but only in
    local mode; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        named = tempfile.mkdtemp(prefix="sparkwright-ckpt-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut.

    The rows are packed into one struct while they are written. Otherwise Spark
    remembers how columns were computed from each other, and may use that in later
    joins on sides that lack those columns.
    """
    checkpoint_root(df.sparkSession)
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("row")).checkpoint(eager=True).select("row.*")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


class CacheScope:
    """Owns the frames a job caches, and releases them when the job is done with them.

    Jobs whose result is built from driver-side values (metrics, chosen
    parameters) release everything on exit; jobs that return a lazy frame
    built on cached data keep it (``release=False``).
    """

    def __init__(self, release: bool = True):
        self.release_on_exit = release
        self.frames: list = []

    def keep(self, df):
        from pyspark import StorageLevel

        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.frames.append(df)
        return df

    def release(self) -> None:
        for df in self.frames:
            df.unpersist()
        self.frames.clear()

    def __enter__(self) -> CacheScope:
        return self

    def __exit__(self, *exc) -> None:
        if self.release_on_exit:
            self.release()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``sparkwright`` importable in the Python workers of this Spark context.

    The package is zipped once per application into the checkpoint folder
    (through the cluster's file system) and registered with ``addPyFile``, so
    tasks that run Python (Arrow-batched kernels, training, sinks) can import
    it whatever the executors have installed.
    """
    import io
    import os
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(package.rglob("*.py")):
            archive.write(path, os.path.join("sparkwright", str(path.relative_to(package))))
    target = f"{fresh_dir(spark, 'package')}/sparkwright.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    stream = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath, True)
    stream.write(bytearray(buffer.getvalue()))
    stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
