"""The shape of a directed graph: which vertices reach each other, and what lies around the largest such group.

Labels travel along the links in rounds, each a join and an aggregation whose
result is checkpointed; only vertices whose label changed send it on. The
number of rounds follows the length of the paths, not the size of the graph.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage, shuffle_partitions


def spread_smallest(edges: DataFrame, start: DataFrame) -> DataFrame:
    """(id, label): the smallest label among those of a vertex and of all that reach it.

    ``edges`` has (src, dst), ``start`` an (id, label) for some vertices.
    Vertices that no label reaches are absent.
    """
    parts = shuffle_partitions(edges.sparkSession)
    links = edges.select("src", "dst").repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    labels = start.select("id", "label", F.lit(True).alias("is_new"))
    while True:
        moving = labels.where("is_new").select(F.col("id").alias("src"), "label")
        sent = links.join(moving, "src").select(F.col("dst").alias("id"), "label", F.lit(None).cast("bigint").alias("known"))
        best = labels.select("id", "label", F.col("label").alias("known")).unionByName(sent).groupBy("id").agg(
            F.min("label").alias("label"), F.min("known").alias("known"),
        )
        labels = cut_lineage(best.select("id", "label", (F.col("known").isNull() | (F.col("label") < F.col("known"))).alias("is_new")))
        if labels.where("is_new").isEmpty():
            links.unpersist()
            return labels.select("id", "label")


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _without_loose_ends(edges: DataFrame) -> DataFrame:
    """Links that may lie on a circle: again and again, those leave that come from nowhere or lead nowhere."""
    n = edges.count()
    while n:
        entered, left = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        edges = cut_lineage(edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"))
        before, n = n, edges.count()
        if n == before:
            break
    return edges


def strong_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id among the vertices that a vertex reaches and is reached by.

    Every vertex first takes the smallest id that reaches it. Among those that
    share one, the vertices that lead back to it form its component. The rest
    goes on in the next round, with the links inside such groups only.
    """
    found = vertices.sparkSession.createDataFrame([], "id bigint, label bigint")
    edges = _without_loose_ends(edges.where("src != dst"))
    while not edges.isEmpty():
        ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        reached_by = spread_smallest(edges, ends.select("id", F.col("id").alias("label")))
        src, dst = (reached_by.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label")) for end in ("src", "dst"))
        inside = cut_lineage(edges.join(src, "src").join(dst, "dst").where("src_label = dst_label").select("src", "dst"))
        members = spread_smallest(_turned(inside), reached_by.where("id = label"))
        found = found.unionByName(members)
        for end in ("src", "dst"):
            inside = inside.join(members.select(F.col("id").alias(end)), end, "left_anti")
        edges = _without_loose_ends(inside.select("src", "dst"))
    return vertices.select("id").join(found, "id", "left").select("id", F.coalesce("label", "id").alias("component"))


def parts_around_core(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component, n_pages, part) of every vertex.

    The core is the largest component, of equal ones that with the smallest
    id. ``part`` is 'core', 'in' for vertices that reach it, 'out' for those it
    reaches, and 'apart' for all others.
    """
    components = cut_lineage(strong_components(vertices, edges))
    sizes = components.groupBy("component").agg(F.count("*").alias("n_pages"))
    largest = sizes.orderBy(F.desc("n_pages"), "component").first()
    core = components.where(F.col("component") == (largest["component"] if largest else None)).select("id", F.lit(0).cast("bigint").alias("label"))
    before, behind = (spread_smallest(links, core).select("id", F.lit(True).alias(name)) for links, name in ((_turned(edges), "before"), (edges, "behind")))
    part = F.when(F.col("before") & F.col("behind"), "core").when(F.col("before"), "in").when(F.col("behind"), "out").otherwise("apart")
    placed = components.join(before, "id", "left").join(behind, "id", "left").join(sizes, "component")
    return placed.select("id", "component", "n_pages", part.alias("part"))
