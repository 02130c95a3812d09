"""Laws that tie the graph queries together, over a real page dump."""

from pyspark.sql import functions as F

from tessera.plans import pages


def test_contributions_and_step_laws(spark, small_dir):
    incoming = pages.rank_contributions(spark, small_dir).agg(F.sum("incoming")).first()[0]
    mass = pages.dangling_mass(spark, small_dir).first().mass
    assert abs(incoming + mass - 1) < 1e-12
    step = pages.pagerank_step(spark, small_dir)
    assert abs(step.agg(F.sum("rank")).first()[0] - 1) < 1e-12
    attached = pages.attach_ranks(spark, small_dir)
    assert attached.count() == step.count() and attached.where("rank IS NULL OR outlinks IS NULL").count() == 0


def test_matrix_products_agree(spark, small_dir):
    a = {r.id: r.value for r in pages.matvec_broadcast(spark, small_dir).collect()}
    b = {r.id: r.value for r in pages.matvec_shuffle(spark, small_dir).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-15 for k in a)


def test_snapshot_roundtrip_keeps_every_cell(spark, small_dir):
    cells = pages.graph_snapshot_roundtrip(spark, small_dir)
    matrix = pages.transition_matrix(spark, small_dir)
    assert cells.count() == matrix.count() == cells.select("row_id", "col_id").distinct().count()


def test_vertex_and_edge_laws(spark, small_dir):
    vertices = {r.page for r in pages.page_dump_to_graph(spark, small_dir).collect()}
    in_dump = {r.page for r in pages.complete_vertices(spark, small_dir).where("in_dump").collect()}
    assert in_dump == vertices
    assert pages.page_count(spark, small_dir).first().n_pages == len(vertices)
    lists = {r.page: sorted(r.outlinks) for r in pages.dedupe_pages(spark, small_dir).collect() if len(r.outlinks)}
    regrouped = {}
    for r in pages.to_edges(spark, small_dir).collect():
        regrouped.setdefault(r.src, []).append(r.dst)
    assert {k: sorted(v) for k, v in regrouped.items()} == lists
    decoded = sorted(tuple(r) for r in pages.decode_ids(spark, small_dir).collect())
    clean = sorted((p, t) for p, ts in lists.items() for t in ts if t in vertices)
    assert decoded == clean


def test_ids_are_dense_in_byte_order(spark, small_dir):
    rows = sorted(pages.assign_page_ids(spark, small_dir).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == list(range(len(rows)))
    names = [r.page.encode("utf-8") for r in rows]
    assert names == sorted(names)


def test_ranks_do_not_depend_on_partitioning(spark, small_dir):
    from tessera.plans import ranking

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = {r.page: r.rank for r in ranking.pagerank(spark, small_dir).collect()}
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        eleven = {r.page: r.rank for r in ranking.pagerank(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three.keys() == eleven.keys()
    assert all(abs(three[p] - eleven[p]) <= 1e-15 for p in three)
