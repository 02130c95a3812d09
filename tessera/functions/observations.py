"""Column expressions that validate and type raw daily readings.

All of them are built-in Spark expressions, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading is a plain decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Observation days are written as exactly eight digits, yyyyMMdd.
EIGHT_DIGIT_DATE = r"\A[0-9]{8}\z"
DATE_FORMAT = "yyyyMMdd"

MICROS_PER_DAY = 86_400_000_000


def station_key(station_id: Column) -> Column:
    """Station id without surrounding blanks; padded spellings are one station."""
    return F.trim(station_id)


def element_name(element: Column) -> Column:
    """Element code without surrounding blanks; case is kept ('tmax' is not TMAX)."""
    return F.trim(element)


def observation_date(obs_date: Column) -> Column:
    """The DATE written as yyyyMMdd, or NULL when it is not a real calendar day."""
    return F.when(obs_date.rlike(EIGHT_DIGIT_DATE), F.try_to_date(obs_date, DATE_FORMAT))


def reading_value(value: Column) -> Column:
    """The reading as DOUBLE, or NULL when the text is not a plain decimal."""
    text = F.trim(value)
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))


def rejection_reason(station_id: Column, obs_date: Column, value: Column) -> Column:
    """Why a raw row cannot be typed, or NULL for a valid row."""
    station = station_key(station_id)
    return (
        F.when(station.isNull() | (station == ""), F.lit("empty station_id"))
        .when(obs_date.isNull(), F.lit("missing obs_date"))
        .when(observation_date(obs_date).isNull(), F.lit("invalid obs_date"))
        .when(value.isNull(), F.lit("missing value"))
        .when(reading_value(value).isNull(), F.lit("invalid value"))
    )


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))
