"""PageRank jobs over a folder of tables holding ``page_dump``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.operators import pagerank as pr
from tessera.operators.ordering import top_k, with_shared_positions
from tessera.operators.page_search import FOUND, best_pages, searches_for
from tessera.operators.page_words import INDEX_SCHEMA
from tessera.plans.pages import (
    NEXT_PAGE_TABLE,
    PAGE_TABLE,
    MatrixForm,
    clean_matrix,
    page_dump_to_graph_job,
    page_search_index_job,
    stored_matrix,
    stored_page_lists,
)
from tessera.sources import reports
from tessera.sources.versioned import VersionedTable
from tessera.session import cut_lineage, new_run_dir, table_path

TOP_K = 100


def _named(ranks: DataFrame, m: MatrixForm) -> DataFrame:
    """(page, rank) for (id, rank): the only step of a ranking that reads page names."""
    return ranks.join(m.dictionary, "id").select("page", "rank")


def _matrix_ranks(m: MatrixForm, method: str = "auto") -> DataFrame:
    return pr.pagerank(m.degrees, None, "id", method=method, links=pr.matrix_links(m.matrix))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of the clean graph after 10 updates."""
    m = clean_matrix(spark, data_dir)
    return _named(_matrix_ranks(m), m)


def pagerank_add_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank with link targets that have no page added as dangling pages."""
    out = new_run_dir(spark, "graph")
    m = stored_matrix(g.graph_with_missing(stored_page_lists(spark, data_dir, out)), f"{out}/ids")
    return _named(_matrix_ranks(m), m)


def pagerank_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks when pages that receive nothing drop out each round (11 rounds)."""
    lists = stored_page_lists(spark, data_dir, new_run_dir(spark, "graph"))
    return pr.pagerank_pruned(lists, iterations=11)


def pagerank_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix PageRank on ids with the vector copied to tasks when small enough."""
    return _matrix_ranks(clean_matrix(spark, data_dir), "broadcast")


def pagerank_matrix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix PageRank on ids with the vector partitioned."""
    return _matrix_ranks(clean_matrix(spark, data_dir), "shuffle")


def pagerank_fixed_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank run until every rank is within 1e-6 (relative) of the fixed point."""
    m = clean_matrix(spark, data_dir)
    return _named(pr.pagerank_to_fixed_point(m.degrees, None, "id", links=pr.matrix_links(m.matrix)), m)


def _run_with_snapshots(spark: SparkSession, it: pr.RankIteration, state_dir: str, iterations: int, stop_after: int | None) -> DataFrame | None:
    """Go on from the newest stored vector, and store one after every round."""
    snapshots = VersionedTable(spark, f"{state_dir}/ranks")
    last = snapshots.latest()
    done = int(last.label) if last else 0

    def store(i: int, ranks: DataFrame) -> None:
        snapshots.commit(ranks, str(i))
        if stop_after is not None and i >= stop_after and i < iterations:
            raise _Stopped()

    try:
        ranks = it.run(iterations, ranks=snapshots.read() if last else None, first_round=done + 1, on_round=store)
    except _Stopped:
        return None
    finally:
        it.release()
    return snapshots.read() if snapshots.latest() else ranks


def resumable_pagerank(spark: SparkSession, graph: g.LinkGraph, state_dir: str, iterations: int = pr.ITERATIONS,
                       stop_after: int | None = None) -> DataFrame | None:
    """PageRank that stores the vector after every round under ``state_dir``.

    A new run over the same ``state_dir`` starts from the newest committed
    snapshot and performs only the remaining rounds. ``stop_after`` ends the
    run after that many rounds (returns None), as an interrupted job would.
    """
    ranks = _run_with_snapshots(spark, pr.RankIteration(graph.vertices, graph.edges, "page"), state_dir, iterations, stop_after)
    return ranks and ranks.select("page", "rank")


class _Stopped(Exception):
    pass


def prepared_matrix(spark: SparkSession, dump_path: str, state_dir: str, on_error: str = "drop", fmt: str = "parquet") -> MatrixForm:
    """The dump's links in matrix form, parsed on the first call for a state folder and read from it afterwards.

    A parse counts only when it is complete. What a stopped one has left stays
    unused. A state folder belongs to one dump.
    """
    parses = VersionedTable(spark, f"{state_dir}/parses")
    source = f"{fmt} {dump_path}"
    if parses.latest() is None:
        folder = f"{state_dir.rstrip('/')}/parse-{uuid.uuid4().hex}"
        stored_matrix(page_dump_to_graph_job(spark, dump_path, folder, on_error, fmt), f"{folder}/ids")
        parses.commit(spark.range(1).select(F.lit(f"{folder}/ids").alias("folder")), source)
    if parses.latest().label != source:
        raise ValueError(f"{state_dir} holds the state of {parses.latest().label}, not of {source}")
    return MatrixForm(spark, parses.read().first()["folder"])


def pagerank_resume_job(spark: SparkSession, dump_path: str, state_dir: str, on_error: str = "drop", fmt: str = "parquet",
                        iterations: int = pr.ITERATIONS, stop_after: int | None = None) -> DataFrame | None:
    """PageRank of a dump whose whole state is kept in a folder that the caller names.

    Run again on the same folder, it neither parses the dump nor repeats a
    complete round. See ``resumable_pagerank`` for ``stop_after``.
    """
    m = prepared_matrix(spark, dump_path, state_dir, on_error, fmt)
    it = pr.RankIteration(m.degrees, None, "id", links=pr.matrix_links(m.matrix))
    ranks = _run_with_snapshots(spark, it, state_dir, iterations, stop_after)
    return ranks and _named(ranks, m)


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-graph PageRank with a snapshot after every round."""
    return pagerank_resume_job(spark, table_path(data_dir, PAGE_TABLE), new_run_dir(spark, "pagerank_resume"))


def rank_dump_files_job(spark: SparkSession, dump_path: str, state_dir: str, on_error: str = "drop", fmt: str = "text",
                        k: int = TOP_K, iterations: int = pr.ITERATIONS, stop_after: int | None = None) -> DataFrame | None:
    """The top k pages of dump files, by a job that may be stopped and started again.

    ``dump_path`` names text files, plain or compressed, or a folder of them.
    ``state_dir`` keeps the parsed links, every round's ranks and the ranking
    (``ranking-*``, one text file of '<page>\\t<rank>' lines), so the same call
    goes on where the last one ended.
    """
    results = VersionedTable(spark, f"{state_dir}/top")
    if str(k) not in results.labels():
        m = prepared_matrix(spark, dump_path, state_dir, on_error, fmt)
        it = pr.RankIteration(m.degrees, None, "id", method="broadcast", links=pr.matrix_links(m.matrix))
        ranks = _run_with_snapshots(spark, it, state_dir, iterations, stop_after)
        if ranks is None:
            return None
        top = cut_lineage(_top_named(ranks, m, k))
        reports.write_ordered(top, reports.tab_rank_line(), "position", f"{state_dir.rstrip('/')}/ranking-{uuid.uuid4().hex}")
        results.commit(top, str(k))
    return results.read(next(r.path for r in results.log() if r.label == str(k)))


def top_k_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 highest-ranked pages with their positions."""
    m = clean_matrix(spark, data_dir)
    return _top_named(_matrix_ranks(m), m, TOP_K)


def _top_named(ranks: DataFrame, m: MatrixForm, k: int) -> DataFrame:
    """(position, page, rank) of the ``k`` highest ranks; ids follow the order of names, so equal ranks go by name."""
    return m.dictionary.join(F.broadcast(top_k(ranks, "rank", "id", k)), "id").select("position", "page", "rank")


def rank_pages_job(spark: SparkSession, dump_path: str, out_dir: str, on_error: str = "drop",
                   fmt: str = "parquet", k: int = TOP_K, parser: str = "xml") -> DataFrame:
    """Page dump to the named top k by adjacency-list PageRank.

    Stores the parsed graph, then writes the ranking as one text file of
    '<page>\\t<rank>' lines in position order.
    """
    graph = page_dump_to_graph_job(spark, dump_path, f"{out_dir}/parse", on_error, fmt, parser)
    m = stored_matrix(graph, f"{out_dir}/ids")
    top = _top_named(_matrix_ranks(m), m, k)
    top.write.parquet(f"{out_dir}/top")
    top = spark.read.parquet(f"{out_dir}/top")
    reports.write_ordered(top, reports.tab_rank_line(), "position", f"{out_dir}/ranking")
    return top


def rank_pages_top_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ranking job: page dump to the named top 100, written as text."""
    return rank_pages_job(spark, table_path(data_dir, PAGE_TABLE), new_run_dir(spark, "rank_pages"))


def rank_pages_top_100_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 under the pruning semantics, written as '(<page>,<rank>)' lines."""
    out = new_run_dir(spark, "rank_pages_pruned")
    lists = stored_page_lists(spark, data_dir, out)
    top = top_k(pr.pagerank_pruned(lists, iterations=11), "rank", "page", TOP_K)
    top.write.parquet(f"{out}/top")
    top = spark.read.parquet(f"{out}/top")
    reports.write_ordered(top, reports.pair_rank_line(), "position", f"{out}/ranking")
    return top


def rank_pages_matrix_job(spark: SparkSession, dump_path: str, out_dir: str, method: str, k: int = TOP_K,
                          on_error: str = "drop", fmt: str = "parquet") -> DataFrame:
    """Names to ids, sparse matrix, power iteration, named top k.

    The dictionary, matrix and final vector are stored as tables; the top k
    is taken on ids and only those k ids are looked up in the dictionary.
    """
    m = stored_matrix(page_dump_to_graph_job(spark, dump_path, f"{out_dir}/parse", on_error, fmt), f"{out_dir}/ids")
    _matrix_ranks(m, method).write.parquet(f"{out_dir}/ranks")
    _top_named(spark.read.parquet(f"{out_dir}/ranks"), m, k).write.parquet(f"{out_dir}/top")
    top = spark.read.parquet(f"{out_dir}/top")
    reports.write_ordered(top, reports.tab_rank_line(), "position", f"{out_dir}/ranking")
    return top


def rank_pages_top_100_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole matrix ranking job with the vector copied to tasks."""
    return rank_pages_matrix_job(spark, table_path(data_dir, PAGE_TABLE), new_run_dir(spark, "rank_pages_matrix"), "broadcast")


def rank_pages_top_100_matrix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole matrix ranking job with the vector partitioned."""
    return rank_pages_matrix_job(spark, table_path(data_dir, PAGE_TABLE), new_run_dir(spark, "rank_pages_matrix"), "shuffle")


def pagerank_convergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast the ranks settle: L1 change, rank sum and dangling mass per update."""
    m = clean_matrix(spark, data_dir)
    return pr.convergence_profile(m.degrees, None, "id", links=pr.matrix_links(m.matrix))


def rank_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each page climbed or fell between the folder's two dumps.

    Positions are shared by pages whose ranks agree to 12 decimals.
    """
    sides = []
    for name, table in (("old", PAGE_TABLE), ("new", NEXT_PAGE_TABLE)):
        out = new_run_dir(spark, "rank_change_report")
        m = stored_matrix(page_dump_to_graph_job(spark, table_path(data_dir, table), f"{out}/parse"), f"{out}/ids")
        placed = with_shared_positions(_named(_matrix_ranks(m), m), F.round("rank", 12))
        sides.append(placed.select("page", F.col("rank").alias(f"{name}_rank"), F.col("position").alias(f"{name}_position")))
    return sides[0].join(sides[1], "page", "full").select(
        "page", "old_rank", "new_rank", "old_position", "new_position", (F.col("old_position") - F.col("new_position")).alias("climb"),
    )


def prepare_search_job(spark: SparkSession, dump_path: str, out_dir: str, on_error: str = "drop", fmt: str = "parquet") -> None:
    """Store what searches need, a word index and the ranks of all pages, in ``out_dir``."""
    page_search_index_job(spark, dump_path, out_dir, on_error, fmt)
    m = stored_matrix(page_dump_to_graph_job(spark, dump_path, f"{out_dir}/parse", on_error, fmt), f"{out_dir}/ids")
    _named(_matrix_ranks(m), m).write.mode("errorifexists").parquet(f"{out_dir}/page_ranks")


def search_job(spark: SparkSession, prepared_dir: str, texts: DataFrame, column: str, k: int = FOUND) -> DataFrame:
    """Answer a batch of searches, the texts in ``column``, from what ``prepare_search_job`` stored."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{prepared_dir}/index")
    return best_pages(index, spark.read.parquet(f"{prepared_dir}/page_ranks"), searches_for(texts, column), k)


def page_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the article texts for the words of every page name, the most important pages first."""
    out = new_run_dir(spark, "page_search")
    prepare_search_job(spark, table_path(data_dir, PAGE_TABLE), out)
    return search_job(spark, out, spark.read.parquet(f"{out}/page_ranks"), "page")
