"""Link graphs as tables: vertices (page, out_degree) and edges (src, dst).

The clean graph keeps one list per page name and drops links to names that
are not pages. The dictionary, matrix and rank-vector operators give the
integer-id form used by matrix PageRank.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.links import build_adjacency, to_edges
from tessera.operators.ordering import with_positions


@dataclass
class LinkGraph:
    """vertices: (page, out_degree); edges: (src, dst), distinct, no self-links."""

    vertices: DataFrame
    edges: DataFrame


def with_degrees(names: DataFrame, edges: DataFrame) -> DataFrame:
    """(page, out_degree) of every name, 0 for pages without links."""
    counts = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return names.join(counts, names["page"] == counts["src"], "left").select(
        names["page"], F.coalesce(F.col("out_degree"), F.lit(0)).cast("bigint").alias("out_degree")
    )


def clean_graph(lists: DataFrame) -> LinkGraph:
    """Graph of the pages in ``lists`` (page, outlinks), one row per name.

    Links to names without a page are dropped by a semi join against the page
    names; Spark chooses a broadcast when the names are small and a
    skew-aware sort-merge join otherwise (heavily linked pages).
    """
    names = lists.select("page")
    edges = to_edges(lists).join(names.withColumnRenamed("page", "dst"), "dst", "left_semi").select("src", "dst")
    return LinkGraph(with_degrees(names, edges), edges)


def graph_with_missing(lists: DataFrame) -> LinkGraph:
    """Graph that keeps every link: targets without a page become dangling vertices."""
    edges = to_edges(lists)
    names = complete_vertices(lists).select("page")
    return LinkGraph(with_degrees(names, edges), edges)


def complete_vertices(lists: DataFrame) -> DataFrame:
    """(page, in_dump): every page name, and every target that has no page."""
    pages = lists.select("page", F.lit(True).alias("in_dump"))
    targets = lists.select(F.explode("outlinks").alias("page"), F.lit(False).alias("in_dump"))
    return pages.unionByName(targets).groupBy("page").agg(F.max("in_dump").alias("in_dump"))


def adjacency(graph: LinkGraph) -> DataFrame:
    """(page, outlinks) of a graph, sorted sets, empty for dangling pages."""
    return build_adjacency(graph.vertices.select("page"), graph.edges)


def page_count(graph: LinkGraph) -> DataFrame:
    """One row: n_pages, the number of distinct vertices."""
    return graph.vertices.agg(F.count_distinct("page").alias("n_pages"))


def out_degrees(graph: LinkGraph) -> DataFrame:
    return graph.vertices.select("page", "out_degree", (F.col("out_degree") == 0).alias("is_dangling"))


def assign_ids(vertices: DataFrame, key: str = "page") -> DataFrame:
    """(page, id): ids 0 to n-1 in ascending byte order of the names.

    Built from range partitions and per-partition offsets, never a window
    over all rows in one task; independent of input order and partitioning.
    """
    return with_positions(vertices.select(key).distinct(), [key], name="id", start=0).select(key, "id")


def encode_edges(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(src_id, dst_id) for pairs whose both ends have an id; others drop out."""
    src = dictionary.select(F.col("page").alias("src"), F.col("id").alias("src_id"))
    dst = dictionary.select(F.col("page").alias("dst"), F.col("id").alias("dst_id"))
    return pairs.join(src, "src").join(dst, "dst").select("src_id", "dst_id")


def decode_ids(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(src, dst) names for (src_id, dst_id); undoes ``encode_edges``."""
    src = dictionary.select(F.col("id").alias("src_id"), F.col("page").alias("src"))
    dst = dictionary.select(F.col("id").alias("dst_id"), F.col("page").alias("dst"))
    return encoded.join(src, "src_id").join(dst, "dst_id").select("src", "dst")


def id_vertices(graph: LinkGraph, dictionary: DataFrame) -> DataFrame:
    """(id, out_degree) for every vertex."""
    return graph.vertices.join(dictionary, "page").select("id", "out_degree")


def transition_matrix(encoded: DataFrame, degrees: DataFrame) -> DataFrame:
    """(row_id, col_id, weight): one cell per link u->v with row v, column u
    and weight 1/out_degree(u). Dangling pages have no cells."""
    return encoded.join(degrees.withColumnRenamed("id", "src_id"), "src_id").select(
        F.col("dst_id").alias("row_id"),
        F.col("src_id").alias("col_id"),
        (F.lit(1.0) / F.col("out_degree")).alias("weight"),
    )


def initial_ranks(degrees: DataFrame, n: int, key: str = "id") -> DataFrame:
    """(key, out_degree, rank) with rank 1/N for every vertex."""
    # an empty graph has no rows, so any divisor will do
    return degrees.select(key, "out_degree", F.lit(1.0 / max(n, 1)).alias("rank"))


def dangling_mass(ranks: DataFrame) -> DataFrame:
    """One row: the total rank of vertices without outlinks, 0.0 when none."""
    return ranks.agg(
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("mass")
    )


def attach_ranks(adjacency: DataFrame, ranks: DataFrame, how: str = "full") -> DataFrame:
    """(page, rank, outlinks): ranks joined onto adjacency lists by name.

    ``how='full'`` keeps names present on either side (a missing side gives
    NULL), ``'inner'`` only names on both, ``'left'`` every adjacency row.
    """
    return adjacency.join(ranks.select("page", "rank"), "page", how).select("page", "rank", "outlinks")


DELTA_SCHEMA = "change string, page string, target string"


def graph_delta(old: LinkGraph, new: LinkGraph) -> DataFrame:
    """(change, page, target): pages and links that only one of two graphs has.

    ``change`` is page_added, page_removed, link_added or link_removed.
    """

    def rows(graph: LinkGraph, side: int) -> DataFrame:
        pages = graph.vertices.select("page", F.lit(None).cast("string").alias("target"))
        return pages.unionByName(graph.edges.select(F.col("src").alias("page"), F.col("dst").alias("target"))).withColumn("side", F.lit(side))

    # what both have adds up to nothing
    sides = rows(old, -1).unionByName(rows(new, 1)).groupBy("page", "target").agg(F.sum("side").alias("side")).where("side != 0")
    kind = F.when(F.col("target").isNull(), F.lit("page")).otherwise(F.lit("link"))
    return sides.select(F.concat(kind, F.when(F.col("side") > 0, "_added").otherwise("_removed")).alias("change"), "page", "target")


def apply_delta(graph: LinkGraph, delta: DataFrame) -> LinkGraph:
    """The graph with the changes of ``graph_delta`` made to it."""

    def renewed(now: DataFrame, kind: str, *columns: str) -> DataFrame:
        changed = delta.select("change", F.col("page").alias(columns[0]), *(F.col("target").alias(c) for c in columns[1:]))
        gone, added = (changed.where(F.col("change") == f"{kind}_{how}").select(*columns) for how in ("removed", "added"))
        return now.select(*columns).join(gone, list(columns), "left_anti").unionByName(added)

    edges = renewed(graph.edges, "link", "src", "dst")
    return LinkGraph(with_degrees(renewed(graph.vertices, "page", "page"), edges), edges)
