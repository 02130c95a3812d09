import bz2

import pytest

from tessera.plans.ranking import rank_pages_job
from tests.test_links import DUMP


def write_dump(path, lines):
    with bz2.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_bzip2_dump_ranks_end_to_end(spark, scratch):
    write_dump(f"{scratch}/dump.txt.bz2", DUMP)
    top = rank_pages_job(spark, f"{scratch}/dump.txt.bz2", f"{scratch}/job", fmt="text")
    rows = top.orderBy("position").collect()
    assert [r.position for r in rows] == [1, 2, 3, 4]
    assert {r.page for r in rows} == {"A", "B", "Broken", "C,_D"}
    assert abs(sum(r.rank for r in rows) - 1) < 1e-12
    lines = [r.value for r in spark.read.text(f"{scratch}/job/ranking").collect()]
    assert [x.split("\t")[0] for x in lines] == [r.page for r in rows]
    vertices = {r.page for r in spark.read.parquet(f"{scratch}/job/parse/graph/vertices").collect()}
    assert vertices == {"A", "B", "Broken", "C,_D"}


def test_fail_mode_stops_the_job(spark, scratch):
    write_dump(f"{scratch}/dump.txt.bz2", DUMP)
    with pytest.raises(Exception):
        rank_pages_job(spark, f"{scratch}/dump.txt.bz2", f"{scratch}/job", on_error="fail", fmt="text")


def test_tolerant_parser_keeps_links_after_markup_errors(spark, scratch):
    write_dump(f"{scratch}/dump.txt.bz2", DUMP)
    top = rank_pages_job(spark, f"{scratch}/dump.txt.bz2", f"{scratch}/job", fmt="text", parser="html")
    graph = spark.read.parquet(f"{scratch}/job/parse/graph/edges")
    assert ("Broken", "B") in [tuple(r) for r in graph.collect()]
    assert top.count() == 4
