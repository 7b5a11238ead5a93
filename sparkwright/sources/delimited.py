"""Delimited text files read two ways.

* ``read_delimited``: Spark's CSV reader with a header and an explicit
  all-string schema (quotes handled by the reader).
* ``read_raw_delimited``: the raw line path - read lines, drop every line equal
  to the header line, delete every double quote, split on the separator, and
  name the fields by position. Quoting is not interpreted, so a separator
  inside a value would shift fields; writers replace it first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.text import strip_quotes


def all_string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str], sep: str = "\t") -> DataFrame:
    """Headered files through Spark's CSV reader; a doubled quote inside a quoted field is one quote."""
    return (spark.read.schema(all_string_schema(columns)).option("header", True).option("sep", sep)
            .option("quote", '"').option("escape", '"').csv(path))


def read_raw_delimited(spark: SparkSession, path: str, columns: Sequence[str], sep: str = "\t") -> DataFrame:
    """Raw line path over every file under ``path``; the header is the first line read."""
    lines = spark.read.schema("value string").text(path)
    header = lines.first()
    if header is None:
        return spark.createDataFrame([], all_string_schema(columns))
    body = lines.where(F.col("value") != F.lit(header["value"]))
    fields = F.split(strip_quotes("value"), sep, -1)
    return body.select(*[F.get(fields, i).alias(c) for i, c in enumerate(columns)])


def write_quoted_delimited(df: DataFrame, path: str, sep: str = "\t", files: int | None = None) -> None:
    """Write every column quoted, with a header line in each file.

    A separator or line break inside a value becomes one space first, so the
    raw line path can read the files back.
    """
    cleaned = [F.regexp_replace(F.col(c).cast("string"), "\r\n|[\r\n" + sep + "]", " ").alias(c) for c in df.columns]
    out = df.select(*cleaned)
    if files:
        out = out.repartition(files)
    (out.write.option("sep", sep).option("header", True).option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("escape", "\"")
     .option("lineSep", "\n").csv(path))
