"""Weather jobs over a folder of tables holding ``weather_obs``.

Each function takes a session and the folder, reads the raw readings, and
returns the job's result as a DataFrame. Jobs that produce files (typed
tables, reports, summary tables) write them below the shared checkpoint
folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.observations import utc_date
from tessera.operators import stations
from tessera.operators.ordering import with_positions
from tessera.sources import reports
from tessera.sources.observations import (
    load_triaged,
    quarantined_observations,
    read_observations,
    read_raw_observations,
    type_observations,
    write_triaged,
)
from tessera.sources.versioned import VersionedTable
from tessera.session import new_run_dir, table_path

WEATHER_TABLE = "weather_obs"
# Deliveries before this instant (UTC, in microseconds since the epoch) form
# the first batch in the batch-merge job: 2005-01-01T00:00:00Z.
BATCH_SPLIT_MICROS = 1_104_537_600_000_000


def observations(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed valid readings of the folder's weather_obs table."""
    return read_observations(spark, table_path(data_dir, WEATHER_TABLE), on_error=on_error)


def ingest_observations(spark: SparkSession, raw: DataFrame, out_dir: str,
                        on_error: str = "drop") -> tuple[DataFrame, DataFrame]:
    """Type raw readings and write the typed table and the
    quarantine table as the two ``status`` partitions of ``out_dir/readings``.

    Under ``on_error='fail'`` the first invalid row stops the job before
    anything is committed. Returns (typed, quarantine) as stored.
    """
    write_triaged(raw, f"{out_dir}/readings", on_error)
    return load_triaged(spark, f"{out_dir}/readings")


def observations_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation table written from the raw readings; bad rows set aside."""
    raw = read_raw_observations(spark, table_path(data_dir, WEATHER_TABLE))
    typed, _quarantine = ingest_observations(spark, raw, new_run_dir(spark, "observations_ingest"))
    return typed


def select_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed TMIN and TMAX readings, before any aggregation."""
    return stations.select_elements(observations(spark, data_dir)).select(
        "station_id", "obs_date", "element", "value"
    )


def element_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMAX and number of TMAX readings per station."""
    return stations.element_mean(observations(spark, data_dir), "TMAX")


def station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and mean TMAX per station; a missing element gives NULL."""
    return stations.station_means(observations(spark, data_dir))


def station_paired_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station means for stations that report both TMIN and TMAX."""
    return stations.paired_means(observations(spark, data_dir))


def station_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable TMIN/TMAX sums and counts per station."""
    return stations.summarize(observations(spark, data_dir))


def station_year_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable TMIN/TMAX sums and counts per station and calendar year."""
    return stations.summarize(observations(spark, data_dir), ["station_id", "year"])


def merge_station_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of two delivery batches (before 2005 UTC and the rest), merged."""
    early = F.unix_micros("ingested_at") < F.lit(BATCH_SPLIT_MICROS)
    batches = stations.summarize(observations(spark, data_dir).withColumn("early", early), ["early", "station_id"])
    return stations.with_means(stations.merge_summaries([batches]))


def yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station and calendar year."""
    return stations.yearly_means(observations(spark, data_dir))


def station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station with its yearly means in year order."""
    return stations.station_series(observations(spark, data_dir))


def sort_within_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """TMIN/TMAX readings with each station in one partition, ascending by year."""
    return stations.sort_within_station(observations(spark, data_dir))


def station_readings_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """TMIN/TMAX readings sorted by station and year over adjacent partitions,
    so that a station with very many readings is spread over several tasks."""
    return stations.sort_within_station(observations(spark, data_dir), layout="range")


def top_stations_by_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 stations with the highest mean TMAX."""
    return stations.top_stations_by_tmax(observations(spark, data_dir), 100)


def stored_report(result: DataFrame, line: Column, out_dir: str) -> DataFrame:
    """Store a result once, as rows and as report lines, and return the stored rows."""
    result.write.parquet(f"{out_dir}/rows")
    rows = result.sparkSession.read.schema(result.schema).parquet(f"{out_dir}/rows")
    reports.write_report(rows, line, f"{out_dir}/report")
    return rows


def station_tmax_mean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMAX per station, written as '<station> <mean>' lines."""
    result = stations.tmax_means(observations(spark, data_dir))
    return stored_report(result, reports.mean_line(), new_run_dir(spark, "station_tmax_mean_report"))


def station_min_max_means_report(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Mean TMIN and TMAX per station, written as tab-separated report lines."""
    result = stations.station_means(observations(spark, data_dir, on_error))
    return stored_report(result, reports.min_max_line(), new_run_dir(spark, "station_min_max_means_report"))


def station_yearly_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-ordered series per station, written as report lines."""
    result = stations.station_series(observations(spark, data_dir))
    return stored_report(result, reports.series_line(), new_run_dir(spark, "station_yearly_series_report"))


def station_yearly_means_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means in total order by station, then year, stored in that order."""
    yearly = stations.yearly_means(observations(spark, data_dir))
    ordered = with_positions(yearly, ["station_id", "year"])
    out = new_run_dir(spark, "station_yearly_means_sorted")
    # the numbered rows are still range-partitioned in position order, so
    # sorting inside each partition gives files that are in order end to end
    ordered.sortWithinPartitions("position").write.parquet(out)
    return spark.read.parquet(out).select("position", "station_id", "year", "mean_tmin", "mean_tmax")


def apply_summary_batch(table: VersionedTable, batch: DataFrame, label: str) -> bool:
    """Merge one batch's per-station summary into the stored summary table.

    Rows of the same station are added, new stations inserted. A batch whose
    label is already committed is skipped, so a restarted job never counts a
    batch twice. Returns whether the batch was applied.
    """
    if label in table.labels():
        return False
    current = table.read()
    merged = batch if current is None else stations.merge_summaries([current, batch])
    table.commit(merged.select("station_id", *stations.SUMMARY_COLUMNS), label)
    return True


def delivery_month(ingested_at: Column) -> Column:
    """Month of delivery (UTC) as yyyymm; 0 where the instant isn't known."""
    day = utc_date(ingested_at)
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def summary_upsert_job(spark: SparkSession, obs: DataFrame, table_dir: str) -> DataFrame:
    """Bring a stored summary table up to date with the readings delivered by now.

    The table has a part for each month of delivery (UTC) and station. Every part
    knows how many readings it stands for, and a checksum of them. Months whose
    readings are no longer those that the table has seen are summarised again and
    their parts replaced, so it doesn't matter when a reading arrives or which
    instant it carries, and none counts twice. A run commits all its changes at
    once; one that was stopped before has changed nothing.
    """
    table = VersionedTable(spark, f"{table_dir}/summary")
    readings = stations.select_elements(obs).withColumn("month", delivery_month(F.col("ingested_at")))
    digest = F.xxhash64("station_id", "obs_date", "element", "value", "ingested_at").cast("decimal(20,0)")
    seen = F.count("*").alias("readings"), F.sum(digest).cast("decimal(38,0)").alias("checksum")
    parts = table.read()
    if parts is None:
        table.commit(stations.summarize(readings, ["month", "station_id"], *seen), "0")
        return stations.merge_summaries([table.read()])
    now = readings.groupBy("month").agg(*seen)
    before = parts.groupBy("month").agg(F.sum("readings").alias("old_readings"), F.sum("checksum").cast("decimal(38,0)").alias("old_checksum"))
    same = F.col("readings").eqNullSafe(F.col("old_readings")) & F.col("checksum").eqNullSafe(F.col("old_checksum"))
    changed = [row["month"] for row in now.join(before, "month", "full").where(~same).select("month").collect()]  # months at most
    if changed:
        renewed = stations.summarize(readings.where(F.col("month").isin(changed)), ["month", "station_id"], *seen)
        table.commit(parts.where(~F.col("month").isin(changed)).unionByName(renewed), str(int(table.latest().label) + 1))
    return stations.merge_summaries([table.read()])


def station_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station summary table, kept current as readings are delivered."""
    return summary_upsert_job(spark, observations(spark, data_dir), new_run_dir(spark, "station_summary_upsert"))


def station_means_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station over the latest delivered value of each
    station, day and element, so repeated and corrected deliveries count once."""
    return stations.corrected_station_means(observations(spark, data_dir))


def station_element_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per station and year with TMIN, TMAX and both, to find gaps in
    the temperature series."""
    return stations.element_coverage(observations(spark, data_dir))


def station_reports_job(spark: SparkSession, obs_path: str, out_dir: str, on_error: str = "drop", fmt: str = "csv") -> DataFrame:
    """Overall means and yearly series per station from files of readings.

    Under ``on_error='drop'`` the invalid lines are counted by reason in
    ``out_dir/rejected``; under ``'fail'`` the first one stops the job. The
    report has one text line per station.
    """
    raw = read_raw_observations(spark, obs_path, fmt)
    if on_error == "drop":
        quarantined_observations(raw).groupBy("reason").count().write.parquet(f"{out_dir}/rejected")
    yearly = stations.summarize(type_observations(raw, on_error), ["station_id", "year"])
    return stored_report(stations.station_reports(yearly), reports.series_line(), out_dir)
