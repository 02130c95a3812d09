"""Ordering operators: top-k, dense positions in a total order, and laying
out rows grouped and sorted without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_k(df: DataFrame, score: str, key: str, k: int = 100, position: str = "position") -> DataFrame:
    """The ``k`` rows with the highest ``score``, ties to the smaller ``key``.

    Spark plans this as a per-task top-k followed by one merge of at most
    ``k`` rows per task (TakeOrderedAndProject), so no input row is shuffled.
    The position window then runs over those ``k`` rows only.
    """
    order = [F.col(score).desc_nulls_last(), F.col(key).asc()]
    top = df.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias(position),
        *[c for c in df.columns],
    )


def with_positions(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "position",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number all rows without gaps in the total order ``order_by``.

    A window with no partition key would send every row to one task. Instead
    the rows are range-partitioned and sorted within partitions, so each row's
    place inside its partition is known from ``monotonically_increasing_id``;
    the partition sizes (one row per partition, a bounded table) give each
    partition's offset. The sorted rows are checkpointed first so that the
    numbering and the counts see the same partitions. Equal keys get distinct,
    consecutive numbers.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    tagged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_row_tag", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged).select(
        *df.columns,
        F.shiftright("_row_tag", _LOCAL_BITS).alias("_part"),
        F.col("_row_tag").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"),
    )
    sizes = tagged.groupBy("_part").agg((F.max("_local") + 1).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    # one row per partition: a size bound known before the join
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local") + F.lit(start)).cast("bigint").alias(name),
        *df.columns,
    )


def with_running_totals(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], totals: dict[str, str]) -> DataFrame:
    """Add sums over all rows of a group up to and including each row.

    ``totals`` maps new columns to those they add up. ``order`` must tell the
    rows of a group apart. Rows are summed within range partitions, and each
    partition starts from what comes before it, so a large group or a single
    one is spread over many tasks.
    """
    n = shuffle_partitions(df.sparkSession)
    parted = cut_lineage(df.repartitionByRange(n, *group, *order).withColumn("_part", F.spark_partition_id()))
    own = parted.groupBy("_part", *group).agg(*(F.sum(c).alias(f"_own_{t}") for t, c in totals.items()))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # a row for each partition and group that meet: few, as groups are in order
    starts = own.select("_part", *group, *(F.coalesce(F.sum(f"_own_{t}").over(before), F.lit(0)).alias(f"_start_{t}") for t in totals))
    within = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = parted.select("*", *(F.sum(c).over(within).alias(f"_within_{t}") for t, c in totals.items()))
    return summed.join(starts, ["_part", *group]).select(
        *df.columns, *((F.col(f"_start_{t}") + F.col(f"_within_{t}")).alias(t) for t in totals)
    )


def with_shared_positions(df: DataFrame, score: Column, name: str = "position") -> DataFrame:
    """Positions from 1 by descending ``score``; equal scores share one, and the next comes after all of them."""
    scored = df.withColumn("_score", score)
    levels = scored.groupBy("_score").agg(F.count("*").alias("_level")).withColumn("_order", -F.col("_score"))
    counted = with_running_totals(levels, [], ["_order"], {"_upto": "_level"})
    places = counted.select("_score", (F.col("_upto") - F.col("_level") + 1).cast("bigint").alias(name))
    return scored.join(places, "_score").select(*df.columns, name)


def sort_within_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[str], num_partitions: int | None = None,
    layout: str = "hash",
) -> DataFrame:
    """Secondary sort: each group's rows contiguous and ordered by ``order``,
    with no global sort.

    ``layout='hash'`` puts all rows of a group in one partition (one hash
    exchange on the group key, then a sort inside each partition; Spark's
    sort spills, so a large group is slow but not fatal). ``layout='range'``
    range-partitions on group and order keys instead: a group's rows stay
    contiguous and ordered across adjacent partitions, and a very large group
    is split over several tasks.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    if layout == "hash":
        return df.repartition(n, *group).sortWithinPartitions(*group, *order)
    if layout == "range":
        return df.repartitionByRange(n, *group, *order).sortWithinPartitions(*group, *order)
    raise ValueError("layout must be 'hash' or 'range'")
