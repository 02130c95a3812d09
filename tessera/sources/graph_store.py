"""Storing parsed graphs and matrix snapshots so ranking jobs can restart
without parsing the dump again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.graph import LinkGraph, clean_graph, with_degrees

VERTEX_SCHEMA = "page string, out_degree bigint"
EDGE_SCHEMA = "src string, dst string"
DICTIONARY_SCHEMA = "page string, id bigint"
MATRIX_SCHEMA = "row_id bigint, col_id bigint, weight double"
RANKS_SCHEMA = "id bigint, out_degree bigint, rank double"


def save_graph(graph: LinkGraph, path: str) -> None:
    graph.vertices.select("page", "out_degree").write.mode("errorifexists").parquet(f"{path}/vertices")
    graph.edges.select("src", "dst").write.mode("errorifexists").parquet(f"{path}/edges")


def store_clean_graph(lists: DataFrame, path: str) -> LinkGraph:
    """Store the clean graph of page lists and return it as stored.

    The links are matched with the page names once; out-degrees are counted
    from the stored links.
    """
    clean_graph(lists).edges.write.mode("errorifexists").parquet(f"{path}/edges")
    edges = lists.sparkSession.read.schema(EDGE_SCHEMA).parquet(f"{path}/edges")
    with_degrees(lists.select("page"), edges).write.mode("errorifexists").parquet(f"{path}/vertices")
    return load_graph(lists.sparkSession, path)


def load_graph(spark: SparkSession, path: str) -> LinkGraph:
    return LinkGraph(
        spark.read.schema(VERTEX_SCHEMA).parquet(f"{path}/vertices"),
        spark.read.schema(EDGE_SCHEMA).parquet(f"{path}/edges"),
    )


def save_matrix_snapshot(dictionary: DataFrame, matrix: DataFrame, ranks: DataFrame, path: str) -> None:
    """Writes the name dictionary, the link matrix and a rank vector."""
    dictionary.select("page", "id").write.mode("errorifexists").parquet(f"{path}/dictionary")
    matrix.select("row_id", "col_id", "weight").write.mode("errorifexists").parquet(f"{path}/matrix")
    ranks.select("id", "out_degree", "rank").write.mode("errorifexists").parquet(f"{path}/ranks")


def load_matrix_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spark.read.schema(DICTIONARY_SCHEMA).parquet(f"{path}/dictionary"),
        spark.read.schema(MATRIX_SCHEMA).parquet(f"{path}/matrix"),
        spark.read.schema(RANKS_SCHEMA).parquet(f"{path}/ranks"),
    )
