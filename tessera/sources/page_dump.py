"""Reading page dumps: one page per line, ``name:html``.

A dump is a Parquet table with a ``line`` column or text files, plain or
compressed (bzip2 and gzip are decompressed by Spark's text source; bzip2
files are also split across tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType())])


def read_page_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The dump's lines as a single ``line`` column."""
    if fmt == "parquet":
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    if fmt == "text":
        return spark.read.text(path).select(F.col("value").alias("line"))
    raise ValueError(f"unknown format {fmt!r}")


def _has_colon():
    return F.coalesce(F.col("line").contains(":"), F.lit(False))


def split_records(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """(page, html) per line: the trimmed text before the first colon, and
    everything after it unchanged. Lines without a colon are skipped
    (``on_error='drop'``) or stop the job (``'fail'``)."""
    if on_error == "fail":
        lines = lines.where(
            F.when(_has_colon(), F.lit(True)).otherwise(F.raise_error(F.lit("page dump line without a colon")))
        )
    elif on_error == "drop":
        lines = lines.where(_has_colon())
    else:
        raise ValueError("on_error must be 'drop' or 'fail'")
    parts = F.split(F.col("line"), ":", 2)
    return lines.select(F.trim(F.get(parts, 0)).alias("page"), F.get(parts, 1).alias("html"))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Lines set aside because they hold no colon, with the reason."""
    return lines.where(~_has_colon()).select(
        "line",
        F.when(F.col("line").isNull() | (F.col("line") == ""), F.lit("empty line"))
        .otherwise(F.lit("no colon"))
        .alias("reason"),
    )


def read_page_dump(spark: SparkSession, path: str, on_error: str = "drop", fmt: str = "parquet") -> DataFrame:
    return split_records(read_page_lines(spark, path, fmt), on_error)
