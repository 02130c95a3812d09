import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.operators import pagerank as pr
from tessera.operators.ordering import top_k, with_positions
from tessera.plans.ranking import resumable_pagerank

LISTS = {"A": ["B", "C"], "B": ["C", "X"], "C": ["A", "D"], "D": [], "E": ["A"]}

EXPECTED = {
    "drop_1": {"A": 0.319, "B": 0.149, "C": 0.319, "D": 0.149, "E": 0.064},
    "drop_10": {"A": 0.251919847, "B": 0.170800354, "C": 0.315761064, "D": 0.197866866, "E": 0.063651869},
    "add_10": {"A": 0.226200225, "B": 0.164536765, "C": 0.234470052, "D": 0.168052041, "E": 0.068403814,
               "X": 0.138337102},
    "pruned_1": {"A": 0.319, "B": 0.149, "C": 0.234, "D": 0.149},
    "pruned_11": {"A": 0.106835023, "B": 0.094525029, "C": 0.135276087, "D": 0.106835023},
}


@pytest.fixture
def lists(spark):
    return spark.createDataFrame(sorted(LISTS.items()), "page string, outlinks array<string>")


def ranks_of(df, key="page"):
    return {r[key]: r["rank"] for r in df.collect()}


def assert_ranks(got, want, tol=1e-9):
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < tol, (k, got[k], want[k])


def test_drop_missing(spark, lists):
    graph = g.clean_graph(lists)
    assert_ranks(ranks_of(pr.pagerank(graph.vertices, graph.edges, iterations=1)), EXPECTED["drop_1"])
    ranks = ranks_of(pr.pagerank(graph.vertices, graph.edges))
    assert_ranks(ranks, EXPECTED["drop_10"])
    assert abs(sum(ranks.values()) - 1) < 1e-12


def test_add_missing(spark, lists):
    graph = g.graph_with_missing(lists)
    assert_ranks(ranks_of(pr.pagerank(graph.vertices, graph.edges)), EXPECTED["add_10"])


def test_unresolved_modes(spark, lists):
    assert_ranks(ranks_of(pr.pagerank_lists(lists, "drop")), EXPECTED["drop_10"])
    assert_ranks(ranks_of(pr.pagerank_lists(lists, "add")), EXPECTED["add_10"])
    keep = ranks_of(pr.pagerank_lists(lists, "keep", iterations=1))
    # B sends half its rank to the missing X, which is lost
    assert set(keep) == set("ABCDE") and abs(keep["C"] - (0.03 + 0.85 * (0.1 + 0.1 + 0.04))) < 1e-12
    assert sum(keep.values()) < 1


def test_pruned(spark, lists):
    assert_ranks(ranks_of(pr.pagerank_pruned(lists, iterations=1)), EXPECTED["pruned_1"])
    assert_ranks(ranks_of(pr.pagerank_pruned(lists, iterations=11)), EXPECTED["pruned_11"])


def test_matrix_forms_match_adjacency(spark, lists):
    graph = g.clean_graph(lists)
    ids = g.assign_ids(graph.vertices)
    assert {r.page: r.id for r in ids.collect()} == {"A": 0, "B": 1, "C": 2, "D": 3, "E": 4}
    degrees = g.id_vertices(graph, ids)
    encoded = g.encode_edges(graph.edges, ids)
    assert sorted(tuple(r) for r in g.decode_ids(encoded, ids).collect()) == sorted(
        tuple(r) for r in graph.edges.collect()
    )
    matrix = g.transition_matrix(encoded, degrees)
    sums = {r.col_id: r.s for r in matrix.groupBy("col_id").agg(F.sum("weight").alias("s")).collect()}
    assert all(abs(s - 1) < 1e-12 for s in sums.values())
    by_name = {0: "A", 1: "B", 2: "C", 3: "D", 4: "E"}
    for method in ("broadcast", "shuffle"):
        got = ranks_of(pr.pagerank(degrees, None, "id", method=method, links=pr.matrix_links(matrix)), "id")
        assert_ranks({by_name[k]: v for k, v in got.items()}, EXPECTED["drop_10"])
    # a vector over the broadcast limit falls back to the shuffle join
    vector = g.initial_ranks(degrees, 5)
    small = pr.multiply(pr.matrix_links(matrix), vector, "id", "broadcast", n=5, broadcast_limit=1)
    full = pr.multiply(pr.matrix_links(matrix), vector, "id", "broadcast", n=5)
    assert sorted(tuple(r) for r in small.collect()) == sorted(tuple(r) for r in full.collect())


def python_fixed_point(rounds=2000, a=0.15):
    out = {p: [t for t in ts if t in LISTS] for p, ts in LISTS.items()}
    n = len(out)
    r = dict.fromkeys(out, 1.0 / n)
    for _ in range(rounds):
        d = sum(r[p] for p in out if not out[p])
        inc = dict.fromkeys(out, 0.0)
        for p, ts in out.items():
            for t in ts:
                inc[t] += r[p] / len(ts)
        r = {p: a / n + (1 - a) * (inc[p] + d / n) for p in out}
    return r


def test_heavy_sources_are_split(spark, scratch):
    # one source holds most links: it is split off and still gives the same ranks
    many = {"H": [f"T{i:03d}" for i in range(60)], "T000": ["H"], "T001": ["T000", "H"]}
    many.update({f"T{i:03d}": [] for i in range(2, 60)})
    lists = spark.createDataFrame(sorted(many.items()), "page string, outlinks array<string>")
    graph = g.clean_graph(lists)
    it = pr.RankIteration(graph.vertices, graph.edges)
    assert it.table.n_heavy == 1
    got = ranks_of(it.run(10))
    it.release()
    n, a = len(many), 0.15
    r = dict.fromkeys(many, 1.0 / n)
    for _ in range(10):
        d = sum(r[p] for p in many if not many[p])
        inc = dict.fromkeys(many, 0.0)
        for p, ts in many.items():
            for t in ts:
                inc[t] += r[p] / len(ts)
        r = {p: a / n + (1 - a) * (inc[p] + d / n) for p in many}
    assert_ranks(got, r, 1e-12)


def test_convergence_profile(spark, lists):
    graph = g.clean_graph(lists)
    rows = sorted(pr.convergence_profile(graph.vertices, graph.edges, iterations=3).collect())
    assert [r["round"] for r in rows] == [1, 2, 3]
    first = EXPECTED["drop_1"]
    assert abs(rows[0].l1_change - sum(abs(v - 0.2) for v in first.values())) < 1e-12
    assert abs(rows[0].dangling_mass - 0.2) < 1e-12 and abs(rows[1].dangling_mass - first["D"]) < 1e-12
    assert all(abs(r.rank_sum - 1) < 1e-12 for r in rows)


def test_fixed_point(spark, lists):
    graph = g.clean_graph(lists)
    fixed = ranks_of(pr.pagerank_to_fixed_point(graph.vertices, graph.edges))
    many = python_fixed_point()
    for k in many:
        assert abs(fixed[k] - many[k]) <= 1e-6 * many[k]
    assert abs(sum(fixed.values()) - 1) < 1e-9


def test_resume_after_stop_equals_full_run(spark, lists, scratch):
    graph = g.clean_graph(lists)
    assert resumable_pagerank(spark, graph, scratch, stop_after=4) is None
    resumed = ranks_of(resumable_pagerank(spark, graph, scratch))
    assert_ranks(resumed, EXPECTED["drop_10"])


def test_top_k_ties_and_bound(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0), ("d", 0.5)], "page string, rank double")
    rows = top_k(df, "rank", "page", k=3).collect()
    assert [(r.position, r.page) for r in rows] == [(1, "c"), (2, "a"), (3, "b")]
    assert top_k(df, "rank", "page", k=100).count() == 4


def test_positions_are_dense_and_ordered(spark):
    # repeated keys, nulls and several partitions
    rows = [(f"k{i % 37:03d}", i % 5 if i % 11 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, y int").repartition(7)
    got = with_positions(df, ["k", "y"], num_partitions=5).collect()
    assert sorted(r.position for r in got) == list(range(1, 501))
    ordered = [(r.k, r.y) for r in sorted(got, key=lambda r: r.position)]
    assert ordered == sorted(rows, key=lambda t: (t[0], -1 if t[1] is None else t[1]))


def test_empty_graph_gives_empty_ranks(spark):
    empty = spark.createDataFrame([], "page string, outlinks array<string>")
    graph = g.clean_graph(empty)
    assert pr.pagerank(graph.vertices, graph.edges, iterations=2).count() == 0
    assert pr.pagerank_pruned(empty, iterations=2).count() == 0
    assert g.assign_ids(graph.vertices).count() == 0
    assert top_k(pr.pagerank(graph.vertices, graph.edges, iterations=1), "rank", "page").count() == 0


def test_fixed_point_never_copies_the_vector_through_the_driver(spark, monkeypatch):
    plans, cut_lineage = [], pr.cut_lineage

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(pr, "cut_lineage", noted)
    ring = spark.createDataFrame([(i, (i + 1) % 50) for i in range(50)], "src long, dst long")
    vertices = ring.select(F.col("src").alias("id"), F.lit(1).cast("long").alias("out_degree"))
    ranks = pr.pagerank_to_fixed_point(vertices, None, "id", links=ring.withColumn("weight", F.lit(1.0))).collect()
    assert len(ranks) == 50 and all(abs(r["rank"] - 0.02) < 1e-9 for r in ranks)
    assert plans and not any("Broadcast" in plan for plan in plans)
