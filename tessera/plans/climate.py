"""Station comparisons over a folder of tables holding ``weather_obs`` and ``stations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import climate
from tessera.plans.weather import observations
from tessera.session import table_path

STATION_SCHEMA = "station_id string, name string, region string, latitude double, longitude double, elevation double"


def station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, regions and positions of the listed stations."""
    return spark.read.schema(STATION_SCHEMA).parquet(table_path(data_dir, "stations"))


def station_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each station's daily TMAX lies from that of stations within 100 km."""
    return climate.neighbour_check_of(observations(spark, data_dir), station_list(spark, data_dir))


def station_break_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year in which each station's TMAX shifted most clearly against its neighbours, and by how much."""
    return climate.station_breaks_of(observations(spark, data_dir), station_list(spark, data_dir))


def station_temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust trend of the yearly mean TMIN and TMAX of each station, per year."""
    return climate.temperature_trends(observations(spark, data_dir))


def gridded_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly departures of TMIN and TMAX from the stations' normals, averaged over the area."""
    return climate.gridded_anomalies(climate.station_anomalies(observations(spark, data_dir)), station_list(spark, data_dir))


def region_elevation_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per region, 500 m band of elevation and year."""
    return climate.regional_climate(observations(spark, data_dir), station_list(spark, data_dir))
