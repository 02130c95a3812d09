import contextlib
import io

from pyspark.sql import functions as F

from tessera.operators import stations
from tessera.operators.ordering import top_k
from tessera.plans import weather
from tessera.sources import reports


def lines_of(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_station_line_layouts(spark, scratch):
    df = spark.createDataFrame(
        [("S1", -20.0, 110.0, [(1912, -50.0, 150.0), (1913, 10.0, 30.0)]), ("S2", None, 70.0, [(1912, None, 70.0)])],
        "station_id string, mean_tmin double, mean_tmax double, "
        "series array<struct<year:int,mean_tmin:double,mean_tmax:double>>",
    )
    reports.write_report(df, reports.mean_line(), f"{scratch}/a")
    assert lines_of(spark, f"{scratch}/a") == ["S1 110.0", "S2 70.0"]
    reports.write_report(df, reports.min_max_line(), f"{scratch}/b")
    assert lines_of(spark, f"{scratch}/b") == ["S1\t- -20.0, 110.0", "S2\t- NaN, 70.0"]
    reports.write_report(df, reports.series_line(), f"{scratch}/c")
    assert lines_of(spark, f"{scratch}/c") == ["S1\t[(1912,-50.0,150.0),(1913,10.0,30.0)]", "S2\t[(1912,NaN,70.0)]"]


def test_ordered_ranking_file(spark, scratch):
    ranks = spark.createDataFrame([(f"P({i})", 1.0 / (i + 1)) for i in range(300)], "page string, rank double")
    top = top_k(ranks, "rank", "page", 100)
    reports.write_ordered(top, reports.pair_rank_line(), "position", f"{scratch}/r")
    files = [f for f in spark.read.text(f"{scratch}/r").inputFiles()]
    assert len(files) == 1
    lines = [r.value for r in spark.read.text(f"{scratch}/r").collect()]
    assert len(lines) == 100 and lines[0] == "(P(0),1.0)" and lines[1] == "(P(1),0.5)"


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_weather_plan_stays_in_the_jvm_and_prunes(spark, small_dir):
    plan = plan_of(weather.station_means(spark, small_dir))
    assert "Python" not in plan and "MapInArrow" not in plan
    assert "ReadSchema: struct<station_id:string,obs_date:string,element:string,value:string>" in plan
    assert "partial_avg" in plan


def test_top_k_is_a_per_task_top_k(spark, small_dir):
    plan = plan_of(stations.top_stations_by_tmax(weather.observations(spark, small_dir)))
    assert "TakeOrderedAndProject" in plan


def test_ordered_parts_concatenate_in_order(spark, scratch):
    df = spark.range(0, 5000).selectExpr("id * 7919 % 5000 AS point_id", "CAST(id % 2 AS INT) AS prediction")
    df = df.repartition(6)
    # keep small range partitions apart so the order across files is tested
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        reports.write_ordered_parts(df, F.col("point_id").cast("string"), "point_id", f"{scratch}/p")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    files = sorted(spark.read.text(f"{scratch}/p").inputFiles())
    assert len(files) > 1
    lines = []
    for f in files:
        with open(f.replace("file://", "").replace("file:", ""), encoding="utf-8") as handle:
            lines += [int(x) for x in handle.read().split()]
    assert lines == sorted(lines) and len(lines) == 5000
