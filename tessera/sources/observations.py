"""Reading daily weather readings into a typed observation table.

Raw readings come as a Parquet table of text columns or as headerless CSV
lines in the layout of yearly station files (station, date, element, value,
three flags, time). Both are typed by the same expressions. Invalid rows are
either set aside with a reason, dropped, or stop the job (``on_error``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.observations import (
    element_name,
    observation_date,
    reading_value,
    rejection_reason,
    station_key,
)

RAW_TEXT_FIELDS = ["station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time"]

RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in RAW_TEXT_FIELDS]
    + [T.StructField("ingested_at", T.TimestampType())]
)

TYPED_COLUMNS = [
    "station_id", "obs_date", "year", "element", "value",
    "m_flag", "q_flag", "s_flag", "obs_time", "ingested_at",
]

ON_ERROR_MODES = ("drop", "fail")


def read_raw_observations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw readings with an explicit schema, never inferred.

    ``fmt='parquet'`` reads a table with the columns of ``RAW_SCHEMA``;
    ``fmt='csv'`` reads headerless comma-separated lines (plain or compressed)
    whose first eight fields are taken by position; later fields are ignored.
    Fields may be quoted; an empty one without quotes is missing.
    """
    if fmt == "parquet":
        return spark.read.schema(RAW_SCHEMA).parquet(path)
    if fmt == "csv":
        schema = ", ".join(f"{name} string" for name in RAW_TEXT_FIELDS)
        return spark.read.csv(path, schema, escape='"').withColumn("ingested_at", F.lit(None).cast("timestamp"))
    raise ValueError(f"unknown format {fmt!r}")


def _reason(raw: DataFrame):
    return rejection_reason(F.col("station_id"), F.col("obs_date"), F.col("value"))


def type_observations(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed valid readings; repeated rows stay.

    ``station_id`` and ``element`` are trimmed with case kept, ``obs_date``
    becomes a DATE, ``year`` its calendar year and ``value`` a DOUBLE taken as
    written (-9999 stays). ``on_error='fail'`` stops the job at the first
    invalid row, inside the same scan rather than in a second pass.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    if on_error == "fail":
        reason = _reason(raw)
        raw = raw.where(
            F.when(reason.isNull(), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid observation row: "), reason))
            )
        )
    else:
        raw = raw.where(_reason(raw).isNull())
    date = observation_date(F.col("obs_date"))
    return raw.select(
        station_key(F.col("station_id")).alias("station_id"),
        date.alias("obs_date"),
        F.year(date).alias("year"),
        element_name(F.col("element")).alias("element"),
        reading_value(F.col("value")).alias("value"),
        "m_flag", "q_flag", "s_flag", "obs_time", "ingested_at",
    )


def quarantined_observations(raw: DataFrame) -> DataFrame:
    """Invalid raw rows with every raw field and the reason they were set aside."""
    return raw.withColumn("reason", _reason(raw)).where(F.col("reason").isNotNull())


def read_observations(spark: SparkSession, path: str, on_error: str = "drop", fmt: str = "parquet") -> DataFrame:
    """Typed valid readings straight from storage."""
    return type_observations(read_raw_observations(spark, path, fmt), on_error)


QUARANTINE_COLUMNS = RAW_TEXT_FIELDS + ["ingested_at", "reason"]
_CHECKED = ["station_id", "obs_date", "element", "value"]


def triage_observations(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Every raw row once, with a ``status`` of 'valid' or 'quarantine'.

    Valid rows carry the typed columns; quarantined rows carry their raw
    text in ``raw_*`` columns and a ``reason`` (typed columns NULL). Written
    partitioned by ``status``, this gives the typed table and the quarantine
    table. Under ``on_error='fail'`` the first invalid
    row stops the job instead.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    reason = _reason(raw)
    if on_error == "fail":
        raw = raw.where(
            F.when(reason.isNull(), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid observation row: "), reason))
            )
        )
    valid = reason.isNull()
    date = observation_date(F.col("obs_date"))
    return raw.select(
        F.when(valid, station_key(F.col("station_id"))).alias("station_id"),
        F.when(valid, date).alias("obs_date"),
        F.when(valid, F.year(date)).alias("year"),
        F.when(valid, element_name(F.col("element"))).alias("element"),
        F.when(valid, reading_value(F.col("value"))).alias("value"),
        "m_flag", "q_flag", "s_flag", "obs_time", "ingested_at",
        *[F.when(~valid, F.col(c)).alias(f"raw_{c}") for c in _CHECKED],
        reason.alias("reason"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
    )


TRIAGED_SCHEMA = (
    "station_id string, obs_date date, year int, element string, value double, m_flag string, q_flag string, s_flag string, "
    "obs_time string, ingested_at timestamp, " + ", ".join(f"raw_{c} string" for c in _CHECKED) + ", reason string, status string"
)


def write_triaged(raw: DataFrame, path: str, on_error: str = "drop") -> None:
    """Write the ``status`` partitions one after the other: rows stream through, where one partitioned write would sort each task's."""
    rows = triage_observations(raw, on_error)
    if on_error == "fail":  # all rows are valid, or the job stops
        rows.drop("status").write.mode("errorifexists").parquet(f"{path}/status=valid")
        return
    for status in ("valid", "quarantine"):
        rows.where(F.col("status") == status).drop("status").write.mode("errorifexists").parquet(f"{path}/status={status}")


def load_triaged(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(typed table, quarantine table) written by ``write_triaged``."""
    table = spark.read.schema(TRIAGED_SCHEMA).parquet(path)
    typed = table.where(F.col("status") == "valid").select(*TYPED_COLUMNS)
    quarantine = table.where(F.col("status") == "quarantine").select(
        *[F.col(f"raw_{c}").alias(c) if c in _CHECKED else F.col(c) for c in QUARANTINE_COLUMNS]
    )
    return typed, quarantine
