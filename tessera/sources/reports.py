"""Text report sinks.

Each report is one text line per result row. Large reports are written in
parallel, one file per task; small ranked results can be written as a single
file in a given order (their size is bounded by the ranking's k).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def number_text(c: Column) -> Column:
    """A double as text; a missing value prints as NaN."""
    return F.coalesce(c.cast("double").cast("string"), F.lit("NaN"))


def mean_line(station: str = "station_id", mean: str = "mean_tmax") -> Column:
    """'<station> <mean>'"""
    return F.concat_ws(" ", F.col(station), number_text(F.col(mean)))


def min_max_line(station: str = "station_id") -> Column:
    """'<station>\\t- <tmin>, <tmax>'"""
    return F.concat(
        F.col(station), F.lit("\t- "), number_text(F.col("mean_tmin")), F.lit(", "), number_text(F.col("mean_tmax"))
    )


def series_line(station: str = "station_id", series: str = "series") -> Column:
    """'<station>\\t[(<year>,<tmin>,<tmax>),...]'"""
    entries = F.transform(
        F.col(series),
        lambda e: F.concat(
            F.lit("("), e["year"].cast("string"), F.lit(","),
            number_text(e["mean_tmin"]), F.lit(","), number_text(e["mean_tmax"]), F.lit(")"),
        ),
    )
    return F.concat(F.col(station), F.lit("\t["), F.array_join(entries, ","), F.lit("]"))


def tab_rank_line(page: str = "page", rank: str = "rank") -> Column:
    """'<page>\\t<rank>'"""
    return F.concat(F.col(page), F.lit("\t"), F.col(rank).cast("string"))


def pair_rank_line(page: str = "page", rank: str = "rank") -> Column:
    """'(<page>,<rank>)'"""
    return F.concat(F.lit("("), F.col(page), F.lit(","), F.col(rank).cast("string"), F.lit(")"))


def write_report(df: DataFrame, line: Column, path: str) -> None:
    """Write one line per row, in parallel."""
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_ordered_parts(df: DataFrame, line: Column, order_by: str, path: str) -> None:
    """Write lines in the order of ``order_by`` as part files whose
    concatenation, in file-name order, is the ordered report.

    Range partitions keep the writing spread over many tasks, so a large
    report never passes through one task.
    """
    (
        df.select(line.alias("value"), F.col(order_by).alias("_o"))
        .repartitionByRange("_o")
        .sortWithinPartitions("_o")
        .select("value")
        .write.mode("errorifexists")
        .text(path)
    )


def write_ordered(df: DataFrame, line: Column, order_by: str | Column, path: str) -> None:
    """Write a small result as one text file in the given order.

    Only for results of bounded size, such as a top-k ranking or one number.
    """
    (
        df.select(line.alias("value"), F.col(order_by) if isinstance(order_by, str) else order_by.alias("_o"))
        .repartition(1)
        .sortWithinPartitions(order_by if isinstance(order_by, str) else "_o")
        .select("value")
        .write.mode("errorifexists")
        .text(path)
    )
