"""Explicit schemas for the tables the jobs read, and a reader that applies them.

Reading with a declared schema skips inference, fails fast on drift, and lets
the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwright.session import ship_package

PAGE_NUMERIC_COLUMNS = [
    "alchemy_category_score", "avglinksize", "commonlinkratio_1", "commonlinkratio_2",
    "commonlinkratio_3", "commonlinkratio_4", "compression_ratio", "embed_ratio",
    "framebased", "frameTagRatio", "hasDomainLink", "html_ratio", "image_ratio",
    "is_news", "lengthyLinkDomain", "linkwordscore", "news_front_page",
    "non_markup_alphanum_characters", "numberOfLinks", "numwords_in_url",
    "parametrizedLinkRatio", "spelling_errors_ratio",
]
PAGE_COLUMNS = ["url", "urlid", "boilerplate", "alchemy_category", *PAGE_NUMERIC_COLUMNS, "label"]

HOUSING_FEATURES = ["med_inc", "house_age", "ave_rooms", "ave_bedrms",
                    "population", "ave_occup", "latitude", "longitude"]
FLOWER_FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

SCHEMAS = {
    "log_lines": "line_id bigint, arrived_at timestamp, line string",
    "feed_messages": ("topic string, part_no int, msg_offset bigint, msg_key binary, "
                      "msg_value binary, sent_at timestamp"),
    "blocked_names": "name string, score bigint",
    "link_lines": "line_id bigint, line string",
    "kv_lines": "line_id bigint, file_name string, line string",
    "site_pages": ", ".join(f"{c} string" for c in PAGE_COLUMNS),
    "site_pages_fresh": ", ".join(f"{c} string" for c in PAGE_COLUMNS[:-1]),
    "hourly_rentals": ("instant bigint, station_id int, dteday string, season int, yr int, "
                       "mnth int, hr int, holiday int, weekday int, workingday int, "
                       "weathersit int, temp double, atemp double, hum double, "
                       "windspeed double, casual int, registered int, cnt int"),
    "flower_samples": ("sample_id bigint, sepal_length double, sepal_width double, "
                       "petal_length double, petal_width double, species string"),
    "house_blocks": ("block_id bigint, " + ", ".join(f"{c} double" for c in HOUSING_FEATURES)
                     + ", med_house_val double"),
    "digit_images": "image_id bigint, split string, label int, pixels array<float>",
    "photos": "photo_id bigint, height int, width int, channels int, pixels array<float>",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``root`` with its declared schema."""
    ship_package(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    A table stored as a folder of part files is streamed as that folder (new
    files become new micro-batches); a single file is streamed from its
    parent folder through a file-name filter.
    """
    ship_package(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
