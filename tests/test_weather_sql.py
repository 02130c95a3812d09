"""The weather jobs against their SQL statements, run in DuckDB over the
same tables."""

import os

import duckdb
import pytest

from tessera.plans import weather
from tessera.plans import weather_sql as sql
from tests.util import compare_rows, duck_rows, spark_rows

CASES = {
    "observations_ingest": sql.OBSERVATIONS_INGEST_SQL,
    "select_elements": sql.SELECT_ELEMENTS_SQL,
    "element_mean": sql.ELEMENT_MEAN_SQL,
    "station_means": sql.STATION_MEANS_SQL,
    "station_paired_means": sql.STATION_PAIRED_MEANS_SQL,
    "station_summaries": sql.STATION_SUMMARIES_SQL,
    "station_year_summaries": sql.STATION_YEAR_SUMMARIES_SQL,
    "merge_station_summaries": sql.MERGED_STATION_SUMMARIES_SQL,
    "yearly_means": sql.YEARLY_MEANS_SQL,
    "station_series": sql.STATION_SERIES_SQL,
    "sort_within_station": sql.SORT_WITHIN_STATION_SQL,
    "top_stations_by_tmax": sql.TOP_STATIONS_BY_TMAX_SQL,
    "station_tmax_mean_report": sql.STATION_TMAX_MEANS_SQL,
    "station_min_max_means_report": sql.STATION_MEANS_SQL,
    "station_yearly_series_report": sql.STATION_SERIES_SQL,
    "station_yearly_means_sorted": sql.STATION_YEARLY_MEANS_SORTED_SQL,
    "station_summary_upsert": sql.STATION_SUMMARIES_SQL,
    "station_means_corrected": sql.STATION_MEANS_CORRECTED_SQL,
    "station_element_coverage": sql.STATION_ELEMENT_COVERAGE_SQL,
}


def folders(root):
    return [d for d in ("sf0.001", "odd") if os.path.exists(os.path.join(root, d, "weather_obs.parquet"))]


@pytest.mark.parametrize("name", sorted(CASES))
def test_weather_job_matches_sql(spark, data_root, name):
    for folder in folders(data_root):
        data_dir = os.path.join(data_root, folder)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW weather_obs AS SELECT * FROM read_parquet('{data_dir}/weather_obs.parquet')")
        got = spark_rows(getattr(weather, name)(spark, data_dir))
        assert compare_rows(got, duck_rows(con, CASES[name])) == "match", (folder, name)
