import datetime

from pyspark.sql import Row

from tessera.operators import stations
from tessera.plans.weather import apply_summary_batch
from tessera.sources.observations import RAW_SCHEMA, type_observations
from tessera.sources.versioned import VersionedTable
from tessera.streaming import jobs

T0 = datetime.datetime(2020, 1, 1)

# Made-up deliveries: a late reading, a repeat, a bad value and padded ids.
BATCH_1 = [("S1", "20190101", "TMAX", "10"), ("S1", "20190101", "TMAX", "10"), ("S2", "20190105", "TMIN", "x")]
BATCH_2 = [(" S1", "20180301", "TMIN", "-5"), ("S2", "20190105", "TMIN", "-7"), ("S3", "20190106", "PRCP", "1")]


def write_batch(spark, rows, path):
    df = spark.createDataFrame([Row(*r, None, None, None, None, T0) for r in rows], RAW_SCHEMA)
    df.coalesce(1).write.parquet(path)


def test_running_means_restart(spark, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    write_batch(spark, BATCH_1, f"{src}/b1")
    first = jobs.running_means(spark, f"{src}/*", None, state, ["station_id"])
    assert {r.station_id: r.mean_tmax for r in first.collect()} == {"S1": 10.0}
    write_batch(spark, BATCH_2, f"{src}/b2")
    again = jobs.running_means(spark, f"{src}/*", None, state, ["station_id"])
    got = {r.station_id: (r.mean_tmin, r.mean_tmax) for r in again.collect()}
    assert got == {"S1": (-5.0, 10.0), "S2": (-7.0, None)}
    rerun = jobs.running_means(spark, f"{src}/*", None, state, ["station_id"])
    assert {r.station_id: (r.mean_tmin, r.mean_tmax) for r in rerun.collect()} == got
    # compaction keeps the result, and later deliveries still apply on top
    assert jobs.compact_changes(spark, f"{state}/changes", ["station_id"]) is not None
    write_batch(spark, [("S2", "20190107", "TMAX", "4")], f"{src}/b3")
    after = jobs.running_means(spark, f"{src}/*", None, state, ["station_id"])
    got["S2"] = (-7.0, 4.0)
    assert {r.station_id: (r.mean_tmin, r.mean_tmax) for r in after.collect()} == got
    yearly = jobs.running_means(spark, f"{src}/*", None, f"{scratch}/state2", ["station_id", "year"])
    assert sorted((r.station_id, r.year) for r in yearly.collect()) == [("S1", 2018), ("S1", 2019), ("S2", 2019)]


def test_adjacency_stream_keeps_longest_list(spark, scratch):
    # made-up page lines; the second delivery of A is shorter and loses
    pages = [
        ['A:<html><div id="bodyContent"><a href="./B.html"/><a href="./C.html"/></div></html>', "junk"],
        ['A:<html><div id="bodyContent"><a href="./B.html"/></div></html>', 'B:<html/>'],
    ]
    for i, lines in enumerate(pages):
        spark.createDataFrame([Row(line=x) for x in lines], "line string").coalesce(1).write.parquet(f"{scratch}/in/{i}")
        got = jobs.current_adjacency(spark, f"{scratch}/in/*", None, f"{scratch}/state")
    assert {r.page: list(r.outlinks) for r in got.collect()} == {"A": ["B", "C"], "B": []}


def test_summary_upsert_skips_applied_batches(spark, scratch):
    obs1 = type_observations(spark.createDataFrame([Row(*r, None, None, None, None, T0) for r in BATCH_1], RAW_SCHEMA))
    obs2 = type_observations(spark.createDataFrame([Row(*r, None, None, None, None, T0) for r in BATCH_2], RAW_SCHEMA))
    table = VersionedTable(spark, f"{scratch}/summary")
    assert apply_summary_batch(table, stations.summarize(obs1), "2019")
    restarted = VersionedTable(spark, f"{scratch}/summary")
    assert not apply_summary_batch(restarted, stations.summarize(obs1), "2019")
    assert apply_summary_batch(restarted, stations.summarize(obs2), "2020")
    got = {r.station_id: tuple(r)[1:] for r in restarted.read().collect()}
    want = {r.station_id: tuple(r)[1:] for r in stations.summarize(obs1.unionByName(obs2)).collect()}
    assert got == want


def test_outages_are_reported_and_then_completed(spark, scratch):
    def deliver(name, *rows):
        days = [(station, T0 + datetime.timedelta(days=day)) for station, day in rows]
        spark.createDataFrame([Row(s, None, "SNOW", *[None] * 5, at) for s, at in days], RAW_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{name}")
        found = jobs.station_outages(spark, f"{scratch}/in/*", None, f"{scratch}/state").collect()
        return {(r.station_id, (r.last_delivery - T0).days, r.next_delivery and (r.next_delivery - T0).days) for r in found}

    assert deliver("a", ("S1", 0), (" S1", 0), ("S2", 0), ("S2", 30), ("", 5)) == set()  # 30 days are no outage
    assert deliver("b", ("S2", 55)) == {("S1", 0, None)}
    assert deliver("c", ("S1 ", 70), ("S1", 70)) == {("S1", 0, 70)}
    assert deliver("d", ("S1", 29), ("S2", 100)) == {("S1", 29, 70), ("S2", 55, 100)}  # a late file


def test_outages_of_the_whole_table(spark, small_dir):
    times = {}
    for r in spark.read.parquet(f"{small_dir}/weather_obs.parquet").select("station_id", "ingested_at").collect():
        if station := r.station_id.strip(" "):
            times.setdefault(station, set()).add(r.ingested_at)
    month, latest, expected = datetime.timedelta(days=30), max(map(max, times.values())), set()
    for station, at in times.items():
        at = sorted(at)
        expected |= {(station, a, b) for a, b in zip(at, [*at[1:], None]) if (b or latest) - a > month}
    assert {tuple(r) for r in jobs.streaming_station_outages(spark, small_dir).collect()} == expected and expected
