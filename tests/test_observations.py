import datetime

import pytest
from pyspark.sql import Row

from tessera.operators import stations
from tessera.sources.observations import (
    RAW_SCHEMA,
    quarantined_observations,
    read_observations,
    type_observations,
)

# Made-up readings in the layout of yearly station files, with odd rows.
LINES = [
    "S1,19120101,TMAX,100,,,E,",
    "S1,19120102,TMAX,200,,,E,",
    "S1,19120101,TMIN,-50,,,E,",
    "S1,19120101,PRCP,999,,,E,",
    "S1,19130101,TMAX,30,,,E,",
    "S1,19130101,TMIN,10,,,E,",
    "S2,19120101,TMAX,70",
    " S3 ,19120101, TMIN , -20 ,,,E,",
    "S4,19120101,PRCP,5,,,E,",
    "S5,19120101,TMAX,oops,,,E,",
]

ODD = [
    ("S6", "20070231", "TMAX", "1"),  # not a calendar day
    ("S6", "2004-07-15", "TMAX", "1"),
    ("S6", "", "TMAX", "1"),
    ("S6", "20070101", "TMAX", "1e3"),
    ("S6", "20070101", "TMAX", "--5"),
    ("S6", "20070101", "TMAX", None),
    ("  ", "20070101", "TMAX", "3"),
    ("S6", "20070101", "tmax", "7"),  # other case: kept as element 'tmax'
    ("S6", "20070101", "TMAX", "+4.5"),
    ("S6", "20070101", "TMAX", "-9999"),
]


def raw_frame(spark):
    rows = []
    for line in LINES:
        f = (line.split(",") + [None] * 8)[:8]
        rows.append(Row(*[x if x != "" else None for x in f[:4]], None, None, None, None, datetime.datetime(2020, 1, 1)))
    for s, d, e, v in ODD:
        rows.append(Row(s, d, e, v, None, None, None, None, datetime.datetime(2020, 1, 1)))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_csv_lines_type_and_aggregate(spark, scratch):
    path = f"{scratch}/obs.csv"
    with open(path, "w") as f:
        f.write("\n".join(LINES) + "\n")
    with pytest.raises(Exception):
        read_observations(spark, path, on_error="fail", fmt="csv").count()
    obs = read_observations(spark, path, on_error="drop", fmt="csv")
    assert obs.count() == 9
    tmax = {r.station_id: r.mean_value for r in stations.element_mean(obs).collect()}
    assert tmax == {"S1": 110.0, "S2": 70.0}
    means = {r.station_id: (r.mean_tmin, r.mean_tmax) for r in stations.station_means(obs).collect()}
    assert means == {"S1": (-20.0, 110.0), "S2": (None, 70.0), "S3": (-20.0, None)}
    assert [r.station_id for r in stations.paired_means(obs).collect()] == ["S1"]
    s1 = stations.summarize(obs).where("station_id = 'S1'").first()
    assert (s1.tmin_sum, s1.tmin_count, s1.tmax_sum, s1.tmax_count) == (-40.0, 2, 330.0, 3)
    series = stations.station_series(obs).where("station_id = 'S1'").first().series
    assert [tuple(e) for e in series] == [(1912, -50.0, 150.0), (1913, 10.0, 30.0)]


def test_odd_rows_and_quarantine_law(spark):
    raw = raw_frame(spark)
    typed = type_observations(raw)
    bad = quarantined_observations(raw)
    assert typed.count() + bad.count() == raw.count()
    s6 = typed.where("station_id = 'S6'").collect()
    assert sorted((r.element, r.value) for r in s6) == [("TMAX", -9999.0), ("TMAX", 4.5), ("tmax", 7.0)]
    reasons = {r.reason for r in bad.collect()}
    assert {"invalid obs_date", "invalid value", "missing value", "empty station_id"} <= reasons
    assert stations.select_elements(typed, ["TMAX"]).where("element = 'tmax'").count() == 0


def test_merge_over_any_split_equals_one_pass(spark):
    obs = type_observations(raw_frame(spark))
    a, b = obs.where("value < 0"), obs.where("value >= 0")
    merged = stations.with_means(stations.merge_summaries([stations.summarize(a), stations.summarize(b)]))
    direct = {r.station_id: (r.mean_tmin, r.mean_tmax) for r in stations.station_means(obs).collect()}
    assert {r.station_id: (r.mean_tmin, r.mean_tmax) for r in merged.collect()} == direct


def test_range_layout_keeps_station_runs_ordered(spark):
    obs = type_observations(raw_frame(spark))
    parts = stations.sort_within_station(obs, num_partitions=3, layout="range").rdd.glom().collect()
    flat = [(r.station_id, r.year) for part in parts for r in part]
    assert flat == sorted(flat)


def test_sort_within_station_layout(spark):
    obs = type_observations(raw_frame(spark))
    laid = stations.sort_within_station(obs, num_partitions=3)
    parts = laid.rdd.glom().collect()
    seen = {}
    for i, part in enumerate(parts):
        stations_in_part = [r.station_id for r in part]
        for s in set(stations_in_part):
            assert s not in seen
            seen[s] = i
            idx = [j for j, x in enumerate(stations_in_part) if x == s]
            assert idx == list(range(idx[0], idx[-1] + 1))
            years = [part[j].year for j in idx]
            assert years == sorted(years)


def test_latest_delivery_wins(spark):
    t1, t2 = datetime.datetime(2020, 1, 1), datetime.datetime(2020, 6, 1)
    # made-up deliveries: a correction, an exact repeat and a same-instant conflict
    rows = [
        ("S1", "20190101", "TMAX", "10", t1), ("S1", "20190101", "TMAX", "12", t2),
        ("S1", "20190102", "TMAX", "20", t1), ("S1", "20190102", "TMAX", "20", t1),
        ("S2", "20190101", "TMIN", "-3", t1), ("S2", "20190101", "TMIN", "-1", t1),
    ]
    raw = spark.createDataFrame([Row(s, d, e, v, None, None, None, None, t) for s, d, e, v, t in rows], RAW_SCHEMA)
    got = {r.station_id: (r.mean_tmin, r.mean_tmax) for r in stations.corrected_station_means(type_observations(raw)).collect()}
    assert got == {"S1": (None, 16.0), "S2": (-1.0, None)}


def test_ingest_job_law_on_table(spark, data_root, scratch):
    import os

    from tessera.plans.weather import ingest_observations
    from tessera.sources.observations import read_raw_observations

    folder = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(folder, "weather_obs.parquet")):
        folder = os.path.join(data_root, "sf0.001")
    raw = read_raw_observations(spark, os.path.join(folder, "weather_obs.parquet"))
    typed, bad = ingest_observations(spark, raw, f"{scratch}/ingest")
    assert typed.count() + bad.count() == raw.count()
    assert typed.count() == type_observations(raw).count()
    assert bad.where("reason IS NULL").count() == 0
    assert set(bad.columns) >= set(raw.columns)
    with pytest.raises(Exception):
        ingest_observations(spark, raw, f"{scratch}/ingest_fail", on_error="fail")


def test_both_tables_are_written_even_without_invalid_rows(spark, scratch):
    """Each status is a write of its own, whose rows aren't sorted."""
    from tessera.sources.observations import write_triaged

    raw = spark.createDataFrame([Row("S1", "20190101", "TMAX", "5", None, None, None, None, None)], RAW_SCHEMA)
    write_triaged(raw, f"{scratch}/readings")
    assert [spark.read.parquet(f"{scratch}/readings/status={s}").count() for s in ("valid", "quarantine")] == [1, 0]
