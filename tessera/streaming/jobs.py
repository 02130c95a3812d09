"""Structured Streaming jobs: running station means, page adjacency kept
current as pages arrive, and scoring rows as they arrive.

Aggregating jobs keep sums, counts or the chosen list per key in the state
store (in the checkpoint folder) and emit changed keys each micro-batch.
Each micro-batch's changes are written as a new set of files tagged with the
batch id; the current result is the newest row of every key. A batch that is
run again after a restart writes the same rows again, which changes nothing,
and the checkpoint ensures no input row is counted twice or lost. No
watermark is set, so late rows are never dropped; state holds one row per
key (station, station-year or page).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.observations import MICROS_PER_DAY, station_key
from tessera.operators import classify as c
from tessera.operators import links as lk
from tessera.operators import stations
from tessera.sources.observations import RAW_SCHEMA, type_observations
from tessera.sources.page_dump import LINE_SCHEMA, split_records
from tessera.sources.points import usable
from tessera.session import new_run_dir

POINT_SCHEMA = "point_id bigint, features array<double>"
OUTAGE_MICROS = 30 * MICROS_PER_DAY  # a station may be silent for 30 days


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _changes_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(
            f"{sink}/{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        )

    return write


def run_keyed_updates(updates: DataFrame, sink: str, checkpoint: str, once: bool = True) -> None:
    """Runs an aggregating stream in update mode into ``sink``; with
    ``once`` it processes what has arrived and stops."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_changes_writer(sink))
        .option("checkpointLocation", checkpoint)
    )
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()


def _latest_snapshot(spark: SparkSession, sink: str) -> int | None:
    try:
        row = spark.read.parquet(f"{sink}_snapshots").agg(F.max("batch_id")).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def current_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest row of every key written by ``run_keyed_updates``.

    A two-phase ``max_by`` per key: change rows are reduced inside each task
    before the shuffle, with no sort. After ``compact_changes`` only the
    snapshot and newer changes are read: the ``batch_id`` filter lets Parquet
    statistics skip every older change file.
    """
    changes = spark.read.parquet(f"{sink}/*")
    since = _latest_snapshot(spark, sink)
    if since is not None:
        changes = changes.where(F.col("batch_id") >= since)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), "batch_id").alias("_row")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact_changes(spark: SparkSession, sink: str, keys: list[str]) -> int | None:
    """Write the current rows as one snapshot tagged with the newest batch id,
    then record that id, so later reads skip all earlier change files.

    Nothing is deleted. A compaction stopped before its id is recorded is
    simply not used. Returns the snapshot's batch id.
    """
    changes = spark.read.parquet(f"{sink}/*")
    newest = changes.agg(F.max("batch_id")).first()[0]
    if newest is None or newest == _latest_snapshot(spark, sink):
        return newest
    rows = current_rows(spark, sink, keys).withColumn("batch_id", F.lit(newest).cast("bigint"))
    rows.write.parquet(f"{sink}/{newest:010d}-snapshot-{uuid.uuid4().hex[:8]}")
    spark.range(1).select(F.lit(newest).cast("bigint").alias("batch_id")).write.mode("append").parquet(
        f"{sink}_snapshots"
    )
    return newest


def station_summaries_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Running TMIN/TMAX sums and counts per key over a stream of raw readings."""
    return stations.summarize(type_observations(stream, "drop"), keys)


def running_means(spark: SparkSession, folder: str, glob: str | None, state_dir: str, keys: list[str],
                  files_per_batch: int | None = None) -> DataFrame:
    """Runs the running-means stream over ``folder`` and returns the current means."""
    stream = file_stream(spark, folder, RAW_SCHEMA, glob, files_per_batch)
    run_keyed_updates(station_summaries_stream(stream, keys), f"{state_dir}/changes", f"{state_dir}/checkpoint")
    summary = current_rows(spark, f"{state_dir}/changes", keys)
    return stations.with_means(summary).select(*keys, "mean_tmin", "mean_tmax")


def streaming_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running TMIN/TMAX means per station over the table read as a stream."""
    return running_means(spark, data_dir, "weather_obs.parquet", new_run_dir(spark, "streaming_station_means"),
                         ["station_id"])


def streaming_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running TMIN/TMAX means per station and year over the table read as a stream."""
    return running_means(spark, data_dir, "weather_obs.parquet", new_run_dir(spark, "streaming_yearly_means"),
                         ["station_id", "year"])


def delivery_spans(readings: DataFrame, silence: int = OUTAGE_MICROS) -> DataFrame:
    """(station_id, period, first_delivery, last_delivery) for periods as long as the silence allowed.

    No outage fits into one period, so its first and last delivery are all that
    has to be kept, in whatever order readings arrive.
    """
    station, period = station_key(F.col("station_id")), F.floor(F.unix_micros("ingested_at") / F.lit(silence))
    delivered = readings.where((station != "") & F.col("ingested_at").isNotNull())
    return delivered.groupBy(station.alias("station_id"), period.alias("period")).agg(
        F.min("ingested_at").alias("first_delivery"), F.max("ingested_at").alias("last_delivery"),
    )


def outages(spans: DataFrame, silence: int = OUTAGE_MICROS) -> DataFrame:
    """(station_id, last_delivery, next_delivery) of every longer silence; one that still lasts has no next delivery."""
    latest = spans.agg(F.max("last_delivery").alias("latest")).scalar()
    following = F.lead("first_delivery").over(Window.partitionBy("station_id").orderBy("period"))
    gaps = spans.withColumn("next_delivery", following).withColumn("until", F.coalesce("next_delivery", latest))
    return gaps.where(F.unix_micros("until") - F.unix_micros("last_delivery") > silence).select("station_id", "last_delivery", "next_delivery")


def station_outages(spark: SparkSession, folder: str, glob: str | None, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Takes in the readings that have arrived in ``folder`` and returns all outages known by then.

    Run again on the same ``state_dir``, it reads new files only; an outage
    that was still open is completed once its station has returned.
    """
    stream = file_stream(spark, folder, RAW_SCHEMA, glob, files_per_batch)
    run_keyed_updates(delivery_spans(stream), f"{state_dir}/changes", f"{state_dir}/checkpoint")
    return outages(current_rows(spark, f"{state_dir}/changes", ["station_id", "period"]))


def streaming_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that fell silent for more than 30 days, from the table read as a stream."""
    return station_outages(spark, data_dir, "weather_obs.parquet", new_run_dir(spark, "streaming_station_outages"))


def adjacency_stream(stream: DataFrame) -> DataFrame:
    """Chosen outlink list per page name over a stream of dump lines."""
    records = lk.record_outlinks(lk.extract_links(lk.filter_pages(split_records(stream, "drop"))))
    return lk.dedupe_pages(records)


def current_adjacency(spark: SparkSession, folder: str, glob: str | None, state_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Runs the adjacency stream over ``folder`` and returns the current lists."""
    stream = file_stream(spark, folder, LINE_SCHEMA, glob, files_per_batch)
    run_keyed_updates(adjacency_stream(stream), f"{state_dir}/changes", f"{state_dir}/checkpoint")
    return current_rows(spark, f"{state_dir}/changes", ["page"]).select("page", "outlinks")


def streaming_link_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency per page name kept current over the dump read as a stream."""
    return current_adjacency(spark, data_dir, "page_dump.parquet", new_run_dir(spark, "streaming_link_extraction"))


def score_stream(spark: SparkSession, ensemble: PipelineModel, folder: str, glob: str | None, state_dir: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Scores arriving rows with a loaded ensemble into a Parquet sink.

    The file sink and the checkpoint together write every row exactly once.
    """
    stream = usable(file_stream(spark, folder, POINT_SCHEMA, glob, files_per_batch))
    scored = c.predict(ensemble, stream).select("point_id", "prediction")
    query = (
        scored.writeStream.format("parquet")
        .option("path", f"{state_dir}/predictions")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{state_dir}/predictions")


def streaming_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores rows of the table read as a stream with a saved ensemble."""
    from tessera.plans.classify import trained_model_dir

    ensemble = c.load_ensemble(trained_model_dir(spark, data_dir))
    return score_stream(spark, ensemble, data_dir, "score_points.parquet", new_run_dir(spark, "streaming_predict"))
