"""Station statistics over typed readings (see ``tessera.sources.observations``).

Every aggregate here is a single hash aggregation: Spark combines rows inside
each task before the shuffle, so a station holding a large share of all rows
costs one partial row per task, not a hot partition. Means are always sums
over counts of the readings themselves, never averages of averages.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import sort_within_groups, top_k

TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")

SERIES_TYPE = "array<struct<year:int,mean_tmin:double,mean_tmax:double>>"


def select_elements(obs: DataFrame, elements: Iterable[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Readings of the named elements, matched exactly and case-sensitively."""
    return obs.where(F.col("element").isin(list(elements)))


def _of(element: str) -> Column:
    return F.when(F.col("element") == element, F.col("value"))


def element_mean(obs: DataFrame, element: str = "TMAX") -> DataFrame:
    """Mean and number of readings of one element per station."""
    return (
        select_elements(obs, [element])
        .groupBy("station_id")
        .agg(F.avg("value").alias("mean_value"), F.count("value").alias("n_readings"))
    )


def tmax_means(obs: DataFrame) -> DataFrame:
    """Mean TMAX per station, for stations with at least one TMAX reading."""
    return element_mean(obs, "TMAX").select("station_id", F.col("mean_value").alias("mean_tmax"))


def _means(obs: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        select_elements(obs)
        .groupBy(*keys)
        .agg(F.avg(_of("TMIN")).alias("mean_tmin"), F.avg(_of("TMAX")).alias("mean_tmax"))
    )


def station_means(obs: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station in one pass; a missing element gives NULL."""
    return _means(obs, ["station_id"])


def paired_means(obs: DataFrame) -> DataFrame:
    """Station means for stations that report both TMIN and TMAX.

    The result of an inner join of the two per-element means, computed as one
    aggregation followed by a filter, which needs no join at all.
    """
    return station_means(obs).where(F.col("mean_tmin").isNotNull() & F.col("mean_tmax").isNotNull())


def yearly_means(obs: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station and calendar year."""
    return _means(obs, ["station_id", "year"])


def summarize(obs: DataFrame, keys: Sequence[str] = ("station_id",), *more: Column) -> DataFrame:
    """Mergeable summary: sum and count of TMIN and TMAX per key.

    A sum over no values is 0 with count 0, so summaries of separate batches
    add up column by column. ``more`` are further aggregates of the same rows.
    """
    return (
        select_elements(obs)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum(_of("TMIN")), F.lit(0.0)).alias("tmin_sum"),
            F.count(_of("TMIN")).alias("tmin_count"),
            F.coalesce(F.sum(_of("TMAX")), F.lit(0.0)).alias("tmax_sum"),
            F.count(_of("TMAX")).alias("tmax_count"),
            *more,
        )
    )


SUMMARY_TYPES = {"tmin_sum": "double", "tmin_count": "bigint", "tmax_sum": "double", "tmax_count": "bigint"}
SUMMARY_COLUMNS = list(SUMMARY_TYPES)


def merge_summaries(parts: Iterable[DataFrame], keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Add up summaries of separate batches, then divide.

    The result does not depend on how rows were split into batches.
    """
    parts = list(parts)
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMMARY_COLUMNS])


def with_means(summary: DataFrame) -> DataFrame:
    """Adds mean_tmin and mean_tmax to a summary; NULL where a count is 0."""
    return summary.withColumns(
        {
            "mean_tmin": F.try_divide("tmin_sum", "tmin_count"),
            "mean_tmax": F.try_divide("tmax_sum", "tmax_count"),
        }
    )


def station_series(obs: DataFrame) -> DataFrame:
    """One row per station with its yearly means as a year-ordered list.

    The list holds one entry per year with readings, so its length is bounded
    by the calendar span, not by the number of readings.
    """
    yearly = yearly_means(obs)
    return yearly.groupBy("station_id").agg(
        F.sort_array(F.collect_list(F.struct("year", "mean_tmin", "mean_tmax"))).alias("series")
    )


def station_reports(yearly: DataFrame) -> DataFrame:
    """(station_id, mean_tmin, mean_tmax, series) from summaries per station and year.

    The overall means are those of all readings, so years weigh by their readings.
    """
    entry = F.struct("year", "mean_tmin", "mean_tmax")
    totals = with_means(yearly).groupBy("station_id").agg(
        *(F.sum(c).alias(c) for c in SUMMARY_COLUMNS), F.sort_array(F.collect_list(entry)).alias("series"),
    )
    return with_means(totals).select("station_id", "mean_tmin", "mean_tmax", "series")


def sort_within_station(obs: DataFrame, num_partitions: int | None = None, layout: str = "hash") -> DataFrame:
    """TMIN and TMAX readings laid out so that each station's rows sit
    together, ascending by year: in one partition (``layout='hash'``) or over
    adjacent partitions (``'range'``, which splits a very large station)."""
    rows = select_elements(obs).select("station_id", "year", "element", "value")
    return sort_within_groups(rows, ["station_id"], ["year"], num_partitions, layout)


def top_stations_by_tmax(obs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` stations with the highest mean TMAX, ties to the smaller id."""
    return top_k(tmax_means(obs), "mean_tmax", "station_id", k)


def latest_readings(obs: DataFrame) -> DataFrame:
    """One reading per (station, day, element): the most recently delivered
    value, the larger value when two arrive at the same instant.

    ``max_by`` is a two-phase aggregate, so repeated deliveries of one key
    are reduced inside each task before the shuffle.
    """
    return (
        select_elements(obs)
        .groupBy("station_id", "obs_date", "year", "element")
        .agg(F.max_by("value", F.struct("ingested_at", "value")).alias("value"))
    )


def corrected_station_means(obs: DataFrame) -> DataFrame:
    """Station means in which every (station, day, element) counts once, with
    its latest delivered value."""
    return station_means(latest_readings(obs))


def element_coverage(obs: DataFrame) -> DataFrame:
    """Per station and year: days with a TMIN reading, with a TMAX reading,
    with both, the year's length, and the share of days with both.

    Two grouped aggregations (per station-day, then per station-year) with
    partial aggregation; repeated readings of one day count once.
    """
    days = select_elements(obs).groupBy("station_id", "year", "obs_date").agg(
        F.max((F.col("element") == "TMIN").cast("int")).alias("has_tmin"),
        F.max((F.col("element") == "TMAX").cast("int")).alias("has_tmax"),
    )
    year_days = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), F.make_date("year", F.lit(1), F.lit(1)))
    return (
        days.groupBy("station_id", "year")
        .agg(
            F.sum("has_tmin").cast("bigint").alias("tmin_days"),
            F.sum("has_tmax").cast("bigint").alias("tmax_days"),
            F.sum(F.col("has_tmin") * F.col("has_tmax")).cast("bigint").alias("both_days"),
        )
        .withColumn("days_in_year", year_days.cast("int"))
        .withColumn("both_share", F.col("both_days") / F.col("days_in_year"))
    )
