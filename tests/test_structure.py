"""Groups of vertices that reach each other, and what lies around the largest, against plain searches."""

import random

import pytest

from tessera.operators.structure import parts_around_core
from tessera.plans import pages
from tests.test_page_jobs import FOLDERS, clean_links


def reachable(links, start):
    seen, todo = {start}, [start]
    while todo:
        for other in links.get(todo.pop(), ()):
            if other not in seen:
                seen.add(other)
                todo.append(other)
    return seen


def plain_parts(links, order=lambda v: v):
    reach = {v: reachable(links, v) for v in links}
    groups = {v: frozenset(w for w in reach[v] if v in reach[w]) for v in links}
    core = min(groups.values(), key=lambda g: (-len(g), min(map(order, g))), default=frozenset())
    result = {}
    for v, group in groups.items():
        before, behind = bool(reach[v] & core), any(v in reach[w] for w in core)
        part = "core" if v in core else "in" if before else "out" if behind else "apart"
        result[v] = (min(group, key=order), len(group), part)
    return result


def parts(spark, links):
    vertices = spark.createDataFrame([(v,) for v in links], "id long")
    edges = spark.createDataFrame([(v, w) for v, ws in links.items() for w in ws], "src long, dst long")
    return {r.id: (r.component, r.n_pages, r.part) for r in parts_around_core(vertices, edges).collect()}


SHAPES = {
    "empty": {},
    "no links": {1: [], 2: []},
    "circles of one size": {5: [6], 6: [5, 1], 1: [2], 2: [1], 9: [5], 7: []},
    "path between circles": {1: [2], 2: [3], 3: [1, 4], 4: [5], 5: [6], 6: [7], 7: [5, 8], 8: [], 0: [5]},
}


@pytest.mark.parametrize("shape", SHAPES)
def test_small_shapes(spark, shape):
    assert parts(spark, SHAPES[shape]) == plain_parts(SHAPES[shape])


def test_random_graph_and_its_reverse(spark):
    draw = random.Random(4)
    links = {v: sorted({draw.randrange(60) for _ in range(draw.choice([0, 1, 1, 2]))} - {v}) for v in range(60)}
    found = parts(spark, links)
    assert found == plain_parts(links)
    turned = {v: [w for w in links if v in links[w]] for v in links}
    swap = {"in": "out", "out": "in"}
    assert parts(spark, turned) == {v: (c, n, swap.get(p, p)) for v, (c, n, p) in found.items()}


@pytest.mark.parametrize("name", FOLDERS)
def test_core_of_a_dump(spark, data_root, name):
    expected = plain_parts(clean_links(f"{data_root}/{name}/page_dump.parquet"), str.encode)
    found = {r.page: (r.component, r.n_pages, r.part) for r in pages.link_graph_core(spark, f"{data_root}/{name}").collect()}
    assert found == expected and len({p for _, _, p in found.values()}) > 1
