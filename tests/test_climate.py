"""Station comparisons against their SQL statements, and where positions are awkward."""

import datetime
import math
import os
import statistics

import duckdb
import pytest

from tessera.operators.climate import areas_of_use, blocks_of_use, nearby_departures, nearby_pairs, station_breaks
from tessera.plans import climate
from tessera.plans import climate_sql as sql
from tests.test_weather_sql import folders
from tests.util import compare_rows, duck_rows, spark_rows

CASES = {
    "station_neighbour_check": sql.STATION_NEIGHBOUR_CHECK_SQL,
    "station_break_years": sql.STATION_BREAK_YEARS_SQL,
    "station_temperature_trends": sql.STATION_TEMPERATURE_TRENDS_SQL,
    "gridded_temperature_anomalies": sql.GRIDDED_TEMPERATURE_ANOMALIES_SQL,
    "region_elevation_climate": sql.REGION_ELEVATION_CLIMATE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    for folder in folders(data_root):
        data_dir = os.path.join(data_root, folder)
        con = duckdb.connect()
        for table in ("weather_obs", "stations"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
        got = spark_rows(getattr(climate, name)(spark, data_dir))
        want = duck_rows(con, CASES[name])
        assert got and compare_rows(got, want) == "match", (folder, name)


def test_neighbours_across_the_date_line_and_at_the_poles(spark):
    places = [
        ("east", 10.0, 179.8), ("west", 10.0, -179.8), ("pole", 89.9, 0.0), ("beyond", 89.9, 180.0), ("side", 89.5, 90.0),
        ("south", -90.0, 12.0), ("near south", -89.95, -100.0), ("alone", 45.0, 45.0), ("same", 45.0, 46.0), ("equal", 45.0, 46.0), ("nowhere", None, None),
    ]

    def km(a, b):
        (p, q), (r, s) = ([math.radians(x) for x in place[1:]] for place in (a, b))
        return 6371 * math.acos(min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))

    expected = {(a[0], b[0]) for a in places[:-1] for b in places[:-1] if a[0] != b[0] and km(a, b) <= 100}
    found = nearby_pairs(spark.createDataFrame(places, "station_id string, latitude double, longitude double")).collect()
    assert {(r.station_id, r.neighbour_id) for r in found} == expected and len(found) == len(expected)
    assert ("east", "west") in expected and ("pole", "beyond") in expected


def test_a_moved_station_is_found(spark):
    yearly = {"moved": [1, 2, 1, 21, 22, 21], "steady": [5, 5, 5], "short": [1, 90]}  # made-up departures from the neighbours
    rows = [(s, f"{2000 + y}-07-0{day}", 100.0 + v, n, 100.0) for s, values in yearly.items() for y, v in enumerate(values) for day in (1, 2) for n in "ab"]
    compared = spark.createDataFrame(rows, "station_id string, obs_date string, value double, neighbour_id string, neighbour_value double")
    found = station_breaks(compared.selectExpr("station_id", "date(obs_date) AS obs_date", "value", "neighbour_id", "neighbour_value"))
    assert sorted(map(tuple, found.collect())) == [("moved", 6, 2003, 20.0), ("steady", 3, 2001, 0.0)]


def test_values_move_once_however_many_neighbours_there_are(spark):
    """Made-up stations: 30 close together, two on either side of the date line and one alone."""
    places = [(f"s{i:02}", 51.0 + i / 100, 11.0) for i in range(30)] + [("east", 10.0, 179.9), ("west", 10.0, -179.9), ("alone", -30.0, 20.0)]
    stations = spark.createDataFrame(places, "station_id string, latitude double, longitude double")
    areas = areas_of_use(stations).collect()
    assert sorted(a.station_id for a in areas if a.home) == sorted(p[0] for p in places if p[0] != "alone")
    assert len(areas) == 30 + 2 * 2

    rows = [(p[0], datetime.date(2020, 1, day), float(i * i % 17 + day)) for i, p in enumerate(places) for day in (1, 2, 3) if (i + day) % 3 or p[0] == "east"]
    found = nearby_departures(spark.createDataFrame(rows, "station_id string, obs_date date, value double"), stations).collect()
    near = {s: [p[0] for p in places if p[0] != s and p[0][0] == "s" == s[0] or {p[0], s} == {"east", "west"}] for s, *_ in places}
    expected = {}
    for station, date, value in rows:
        others = {s: v for s, d, v in rows if d == date and s in near[station]}
        if others:
            expected[station, date] = (value - statistics.median(others.values()), sorted(others))
    assert {(r.station_id, r.obs_date): (r.departure, sorted(r.neighbours)) for r in found} == expected and len(found) == len(expected)


def test_values_move_once_to_a_block_of_areas(spark):
    """Made-up stations: four where four areas of one block meet, two on either side of a border of blocks, listed twice."""
    places = [(f"s{i}{j}", 2.0 + i / 10, 2.0 + j / 10) for i in (-1, 1) for j in (-1, 1)] + 2 * [("in", 5.9, 30.5), ("out", 6.1, 30.5)]
    stations = spark.createDataFrame(places, "station_id string, latitude double, longitude double")
    moved = sorted((r.station_id, r.block, len(r.areas)) for r in blocks_of_use(stations).collect())
    assert moved == [(s, 360 * b + 5, 2) for s in ("in", "out") for b in (0, 1)] + [(f"s{i}{j}", 0, 4) for i in (-1, 1) for j in (-1, 1)]

    days = spark.createDataFrame([(s, datetime.date(2020, 1, 1), v) for s, v in (("in", 7.0), ("out", 3.0), ("s11", 5.0), ("s-11", 6.0))], "station_id string, obs_date date, value double")
    found = sorted((r.station_id, r.departure) for r in nearby_departures(days, stations).collect())
    assert found == [("in", 4.0), ("in", 4.0), ("out", -4.0), ("out", -4.0), ("s-11", 1.0), ("s11", -1.0)]
