"""Deliveries that arrive over several runs, reports, and odd inputs."""

import datetime
import os
import subprocess
import sys

import pytest
from pyspark.sql import Row

from tessera.functions.markup import PARSERS
from tessera.operators import stations
from tessera.operators.pagerank import convergence_profile, pagerank_to_fixed_point
from tessera.plans import weather
from tessera.sources import reports
from tessera.sources.observations import RAW_SCHEMA, type_observations
from tessera.sources.versioned import VersionedTable
from tessera.sources.points import unusable, usable


def readings(spark, rows):
    """Made-up TMAX readings: (station, day, value, instant of delivery)."""
    return type_observations(spark.createDataFrame(
        [Row(s, day, "TMAX", value, None, None, None, None, delivered) for s, day, value, delivered in rows], RAW_SCHEMA
    ))


def at(year, month):
    return datetime.datetime(year, month, 1, tzinfo=datetime.timezone.utc)


def test_later_deliveries_are_merged_once(spark, scratch):
    first = [("ZXW1", "20180101", "10", at(2018, 1)), ("ZXW1", "20190101", "20", at(2019, 2)), ("ZXW1", "20190101", "7", None)]
    late = [
        ("ZXW1", "20180105", "30", at(2019, 6)), ("ZXW2", "20200101", "5", at(2020, 1)),
        ("ZXW1", "20180102", "40", at(2018, 1)),  # an instant that the table has seen
        ("ZXW3", "20170102", "50", at(2017, 3)),  # an earlier one
        ("ZXW1", "20190101", "20", at(2019, 2)),  # a repeated reading counts again
    ]
    weather.summary_upsert_job(spark, readings(spark, first), scratch)
    for _ in range(2):  # the second run finds nothing new
        got = weather.summary_upsert_job(spark, readings(spark, first + late), scratch)
        want = stations.summarize(readings(spark, first + late))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert len(VersionedTable(spark, f"{scratch}/summary").log()) == 2


def test_stopped_run_changes_nothing_and_the_next_one_goes_on(spark, scratch, monkeypatch):
    first = [("ZXW1", "20180101", "10", at(2018, 1))]
    more = first + [("ZXW1", "20190101", "20", at(2019, 2)), ("ZXW1", "20180103", "1", at(2018, 1))]
    weather.summary_upsert_job(spark, readings(spark, first), scratch)

    def write_and_stop(table, parts, label):
        parts.write.parquet(f"{scratch}/summary/unfinished")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(VersionedTable, "commit", write_and_stop)
        weather.summary_upsert_job(spark, readings(spark, more), scratch)
    assert VersionedTable(spark, f"{scratch}/summary").read().count() == 1
    assert [tuple(r) for r in weather.summary_upsert_job(spark, readings(spark, more), scratch).collect()] == [("ZXW1", 0.0, 0, 31.0, 3)]


def test_unreadable_log_is_not_taken_for_an_empty_table(spark, scratch):
    spark.range(1).selectExpr("CAST(id AS string)").write.text(f"{scratch}/_log")
    with pytest.raises(Exception):
        VersionedTable(spark, scratch).log()


def test_report_lines_are_the_returned_rows(spark, scratch):
    rows = readings(spark, [("ZXW1", "20180101", "10", at(2018, 1)), ("ZXW1", "20180102", "20", at(2018, 1))])
    returned = weather.stored_report(stations.tmax_means(rows), reports.mean_line(), scratch + "/out")
    lines = [r.value for r in spark.read.text(scratch + "/out/report").collect()]
    assert lines == [f"{r.station_id} {r.mean_tmax}" for r in returned.collect()] == ["ZXW1 15.0"]


@pytest.mark.parametrize("parser", ["xml", "html"])
def test_container_id_may_hold_character_references(parser):
    page = '<html><a href="./Menu.html"/><div id="body&#67;ontent"><a href="./A.html"/><a href="./B.html"/></div></html>'
    assert PARSERS[parser](page) == ["./A.html", "./B.html"]


def test_numbers_and_labels_are_checked_to_the_end(spark):
    assert readings(spark, [("ZXW1", "20180101", "5\n", at(2018, 1)), ("ZXW1", "20180101\n", "5", at(2018, 1))]).count() == 0
    points = spark.createDataFrame([(1, [0.0], 1.0), (2, [0.0], 7.0), (3, [0.0], None)], "point_id bigint, features array<double>, label double")
    assert [r.point_id for r in usable(points, 1).collect()] == [1]
    assert {r.reason for r in unusable(points, 1).collect()} == {"label is not 0 or 1"}


def graph(spark):
    vertices = spark.createDataFrame([("a", 1), ("b", 1), ("c", 0)], "page string, out_degree bigint")
    return vertices, spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")


def test_fixed_point_ends_below_rounding(spark):
    got = {r.page: r["rank"] for r in pagerank_to_fixed_point(*graph(spark), rel_tol=1e-17).collect()}
    rank = {page: 1 / 3 for page in "abc"}
    for _ in range(400):
        base = 0.15 / 3 + 0.85 * rank["c"] / 3
        rank = {"a": base, "b": base + 0.85 * rank["a"], "c": base + 0.85 * rank["b"]}
    assert got == pytest.approx(rank, rel=1e-12)


def test_convergence_report_leaves_nothing_cached(spark):
    before = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    assert convergence_profile(*graph(spark), iterations=2).count() == 2
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == before


def test_page_parser_reaches_workers_that_cannot_import_it(scratch):
    source = os.path.dirname(os.path.dirname(os.path.abspath(weather.__file__)))
    program = f"""
import sys
sys.path.insert(0, {os.path.dirname(source)!r})
from tessera.operators.links import extract_links
from tessera.session import build_session
spark = build_session("local[1]")
page = '<html><div id="bodyContent"><a href="./B.html"/></div></html>'
rows = spark.createDataFrame([("A", page)], "page string, html string")
print("LINKS", extract_links(rows).collect())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", program], cwd=scratch, env=env, capture_output=True, text=True, timeout=300)
    assert "./B.html" in done.stdout.partition("LINKS")[2], done.stderr[-2000:]
