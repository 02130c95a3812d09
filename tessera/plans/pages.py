"""Page-dump jobs over a folder of tables holding ``page_dump``.

The parse (markup reading in Python) is the expensive step; jobs that use its
result more than once store it as a table first and work from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.operators import links as lk
from tessera.operators import page_search as ps
from tessera.operators import page_words as pw
from tessera.operators import related_pages as rp
from tessera.operators.pagerank import RankIteration, multiply, weighted_links
from tessera.operators.structure import parts_around_core
from tessera.sources.graph_store import DICTIONARY_SCHEMA, RANKS_SCHEMA, load_matrix_snapshot, save_graph, save_matrix_snapshot, store_clean_graph
from tessera.sources.page_dump import invalid_lines, read_page_dump, read_page_lines, split_records
from tessera.session import new_run_dir, table_path

PAGE_TABLE, NEXT_PAGE_TABLE = "page_dump", "page_dump_next"


def records(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """(page, html) of article pages."""
    return lk.filter_pages(read_page_dump(spark, table_path(data_dir, PAGE_TABLE), on_error))


def page_lists(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """(page, outlinks): one chosen list per page name, unresolved targets kept."""
    return lk.dedupe_pages(lk.record_outlinks(lk.extract_links(records(spark, data_dir, on_error))))


def stored_page_lists(spark: SparkSession, data_dir: str, out_dir: str, on_error: str = "drop") -> DataFrame:
    """``page_lists`` parsed once and stored under ``out_dir``."""
    page_lists(spark, data_dir, on_error).write.mode("errorifexists").parquet(f"{out_dir}/lists")
    return spark.read.parquet(f"{out_dir}/lists")


def stored_clean_graph(spark: SparkSession, data_dir: str) -> g.LinkGraph:
    """The clean graph with its vertices and links stored, for jobs that read them again and again."""
    out = new_run_dir(spark, "graph")
    return store_clean_graph(stored_page_lists(spark, data_dir, out), f"{out}/graph")


def clean_graph(spark: SparkSession, data_dir: str) -> g.LinkGraph:
    """The clean graph, parsed once into a stored table."""
    lists = stored_page_lists(spark, data_dir, new_run_dir(spark, "graph"))
    return g.clean_graph(lists)


# --- record-level queries -------------------------------------------------

def read_page_dump_job(spark: SparkSession, dump_path: str, out_dir: str, on_error: str = "drop",
                       fmt: str = "parquet") -> DataFrame:
    """Split a dump into (page, html) records; under ``on_error='drop'`` the
    lines without a colon are written to ``out_dir/invalid_lines`` with a
    reason, under ``'fail'`` the first one stops the job."""
    lines = read_page_lines(spark, dump_path, fmt)
    if on_error == "drop":
        invalid_lines(lines).write.mode("errorifexists").parquet(f"{out_dir}/invalid_lines")
    split_records(lines, on_error).write.mode("errorifexists").parquet(f"{out_dir}/records")
    return spark.read.parquet(f"{out_dir}/records")


def read_page_dump_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page records of the dump; lines without a colon set aside."""
    return read_page_dump_job(spark, table_path(data_dir, PAGE_TABLE), new_run_dir(spark, "read_page_dump"))


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article page records: names that are non-empty and hold no '~'."""
    return records(spark, data_dir)


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hrefs inside each article body, reading pages as XML."""
    return lk.extract_links(records(spark, data_dir), "xml")


def extract_links_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hrefs inside each article body, reading pages as tolerant HTML."""
    return lk.extract_links(records(spark, data_dir), "html")


def normalize_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded relative article links per href, repeats and self-links kept."""
    return lk.normalize_links(lk.extract_links(records(spark, data_dir)))


def clean_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct page-to-page links without self-links."""
    return lk.clean_edges(lk.normalize_links(lk.extract_links(records(spark, data_dir))))


def dedupe_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chosen outlink list per page name, unresolved targets kept."""
    return page_lists(spark, data_dir)


def build_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged outlink sets per page name from the clean link list."""
    out = new_run_dir(spark, "build_adjacency")
    lk.with_targets(lk.extract_links(records(spark, data_dir))).write.parquet(f"{out}/targets")
    parsed = spark.read.parquet(f"{out}/targets")  # one row for each record, with or without links
    links = parsed.select(F.col("page").alias("src"), F.explode("targets").alias("dst"))
    return lk.build_adjacency(parsed.select("page").distinct(), lk.clean_edges(links))


def to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of the chosen outlink lists."""
    return lk.to_edges(page_lists(spark, data_dir))


# --- graph jobs -----------------------------------------------------------

def page_dump_to_graph_job(spark: SparkSession, dump_path: str, out_dir: str, on_error: str = "drop",
                           fmt: str = "parquet", parser: str = "xml") -> g.LinkGraph:
    """Parse a dump once and store the clean graph (vertices and edges).

    The dump is scanned once; lines without a colon are skipped
    (``on_error='drop'``) or stop the job (``'fail'``). ``read_page_dump_job``
    and ``graph_profile`` keep or count them when that is wanted. Returns the
    stored graph. ``parser='html'`` reads pages as tolerant HTML instead of XML.
    """
    recs = lk.filter_pages(split_records(read_page_lines(spark, dump_path, fmt), on_error))
    lk.dedupe_pages(lk.record_outlinks(lk.extract_links(recs, parser))).write.mode("errorifexists").parquet(
        f"{out_dir}/lists"
    )
    return store_clean_graph(spark.read.parquet(f"{out_dir}/lists"), f"{out_dir}/graph")


def page_dump_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole parse job: the stored clean graph as adjacency lists."""
    graph = page_dump_to_graph_job(spark, table_path(data_dir, PAGE_TABLE), new_run_dir(spark, "page_dump_to_graph"))
    return g.adjacency(graph)


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of exact counts describing the dump and its graph."""
    out = new_run_dir(spark, "graph_profile")
    lines = read_page_lines(spark, table_path(data_dir, PAGE_TABLE))
    hrefs = lk.extract_links(lk.filter_pages(split_records(lines, "drop")))
    hrefs.write.parquet(f"{out}/hrefs")
    hrefs = spark.read.parquet(f"{out}/hrefs")
    lists = lk.dedupe_pages(lk.record_outlinks(hrefs))
    lists.write.parquet(f"{out}/lists")
    lists = spark.read.parquet(f"{out}/lists")
    graph = g.clean_graph(lists)
    pages = lists.select("page")
    pairs = lk.to_edges(lists)
    resolved = pairs.join(pages.withColumnRenamed("page", "dst"), "dst", "left_semi")
    inlinked = resolved.select(F.col("dst").alias("page")).distinct()
    name = F.when(F.contains("line", F.lit(":")), F.trim(F.substring_index("line", ":", 1)))
    of_lines = lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(name.isNull()).alias("n_invalid"),
        F.count_if((name == "") | name.contains("~")).alias("n_discarded"),
    ).first().asDict()
    counts = {
        "n_pages": pages.agg(F.count(F.lit(1))),
        "n_self_links": lk.normalize_links(hrefs).where(F.col("src") == F.col("dst")).agg(F.count(F.lit(1))),
        "n_unresolved": pairs.join(pages.withColumnRenamed("page", "dst"), "dst", "left_anti").agg(F.count(F.lit(1))),
        "n_edges": resolved.agg(F.count(F.lit(1))),
        "n_dangling": graph.vertices.where(F.col("out_degree") == 0).agg(F.count(F.lit(1))),
        "n_no_inlink": pages.join(inlinked, "page", "left_anti").agg(F.count(F.lit(1))),
    }
    return scalars_row(counts).select(*(F.lit(n).cast("bigint").alias(c) for c, n in of_lines.items()), "*")


def scalars_row(counts: dict[str, DataFrame]) -> DataFrame:
    """Single-value frames as one row with one BIGINT column each, by a
    union and one aggregate rather than joins."""
    tagged = None
    for name, frame in counts.items():
        part = frame.select(F.lit(name).alias("name"), F.col(frame.columns[0]).cast("bigint").alias("v"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[F.max(F.when(F.col("name") == n, F.col("v"))).alias(n) for n in counts])


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of pages N of the clean graph."""
    return g.page_count(clean_graph(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree and dangling flag of every page of the clean graph."""
    return g.out_degrees(clean_graph(spark, data_dir))


def complete_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page names and link targets without a page, flagged."""
    return g.complete_vertices(stored_page_lists(spark, data_dir, new_run_dir(spark, "complete_vertices")))


class MatrixForm:
    """Name dictionary, out-degrees and transition matrix of a graph, stored once below a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.dictionary, self.matrix, start = load_matrix_snapshot(spark, path)
        self.degrees = start.select("id", "out_degree")

    @property
    def encoded(self) -> DataFrame:
        """Links as (src_id, dst_id)."""
        return self.matrix.select(F.col("col_id").alias("src_id"), F.col("row_id").alias("dst_id"))


def stored_matrix(graph: g.LinkGraph, path: str) -> MatrixForm:
    """Give the pages of a graph dense ids, and store everything that ranking needs as numbers."""
    spark = graph.vertices.sparkSession
    g.assign_ids(graph.vertices).write.mode("errorifexists").parquet(f"{path}/dictionary")
    names = spark.read.schema(DICTIONARY_SCHEMA).parquet(f"{path}/dictionary")
    degrees = g.id_vertices(graph, names)
    g.initial_ranks(degrees, names.count()).write.mode("errorifexists").parquet(f"{path}/ranks")
    degrees = spark.read.schema(RANKS_SCHEMA).parquet(f"{path}/ranks").select("id", "out_degree")
    g.transition_matrix(g.encode_edges(graph.edges, names), degrees).write.mode("errorifexists").parquet(f"{path}/matrix")
    return MatrixForm(spark, path)


def clean_matrix(spark: SparkSession, data_dir: str) -> MatrixForm:
    """The clean graph of the folder's dump in matrix form."""
    return stored_matrix(stored_clean_graph(spark, data_dir), new_run_dir(spark, "matrix"))


def assign_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 0..n-1 for the clean graph's pages in byte order of names."""
    return g.assign_ids(clean_graph(spark, data_dir).vertices)


def encode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of the chosen lists as id pairs; links with an unknown end dropped."""
    return clean_matrix(spark, data_dir).encoded


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded links turned back into names."""
    m = clean_matrix(spark, data_dir)
    return g.decode_ids(m.encoded, m.dictionary)


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse link matrix: one cell per link, weight 1/out-degree of the source."""
    return clean_matrix(spark, data_dir).matrix


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting rank vector: 1/N and the out-degree per id."""
    m = clean_matrix(spark, data_dir)
    n = m.degrees.count()
    return g.initial_ranks(m.degrees, n)


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting rank held by pages without outlinks."""
    graph = clean_graph(spark, data_dir)
    n = graph.vertices.count()
    return g.dangling_mass(g.initial_ranks(graph.vertices, n, "page"))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flowing into each page in the first round."""
    graph = clean_graph(spark, data_dir)
    n = graph.vertices.count()
    links = weighted_links(graph.edges, graph.vertices, "page")
    start = g.initial_ranks(graph.vertices, n, "page")
    return multiply(links, start, "page", "auto", n).select(F.col("dst").alias("page"), "incoming")


def _first_update(graph: g.LinkGraph) -> DataFrame:
    it = RankIteration(graph.vertices, graph.edges, "page")
    ranks = it.step(it.start()).select("page", "rank")
    it.release()
    return ranks


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after one update from 1/N."""
    return _first_update(clean_graph(spark, data_dir))


def attach_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after one update joined back onto the adjacency lists (full outer)."""
    graph = clean_graph(spark, data_dir)
    return g.attach_ranks(g.adjacency(graph), _first_update(graph), "full")


def _unit_vector(m: MatrixForm) -> tuple[DataFrame, int]:
    n = m.degrees.count()
    return g.initial_ranks(m.degrees, n), n


def matvec_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link matrix times the 1/N vector, the vector copied to tasks when small enough."""
    m = clean_matrix(spark, data_dir)
    vector, n = _unit_vector(m)
    links = m.matrix.select(F.col("col_id").alias("src"), F.col("row_id").alias("dst"), "weight")
    return multiply(links, vector, "id", "broadcast", n).select(F.col("dst").alias("id"), F.col("incoming").alias("value"))


def matvec_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link matrix times the 1/N vector, the vector partitioned."""
    m = clean_matrix(spark, data_dir)
    vector, n = _unit_vector(m)
    links = m.matrix.select(F.col("col_id").alias("src"), F.col("row_id").alias("dst"), "weight")
    return multiply(links, vector, "id", "shuffle", n).select(F.col("dst").alias("id"), F.col("incoming").alias("value"))


def graph_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dictionary, matrix and starting ranks; reload them and return the
    matrix cells with both names attached."""
    m = clean_matrix(spark, data_dir)
    vector, _ = _unit_vector(m)
    path = new_run_dir(spark, "graph_snapshot")
    save_matrix_snapshot(m.dictionary, m.matrix, vector, path)
    dictionary, matrix, _ranks = load_matrix_snapshot(spark, path)
    src = dictionary.select(F.col("id").alias("col_id"), F.col("page").alias("src"))
    dst = dictionary.select(F.col("id").alias("row_id"), F.col("page").alias("dst"))
    return matrix.join(src, "col_id").join(dst, "row_id").select("row_id", "col_id", "src", "dst", "weight")


# --- texts, related pages and later dumps -----------------------------------

def page_search_index_job(spark: SparkSession, dump_path: str, out_dir: str, on_error: str = "drop", fmt: str = "parquet") -> DataFrame:
    """Index the words of a dump's article texts.

    ``out_dir/index`` holds the rows in order of words, so a lookup reads only
    the row groups that can hold its words (see ``find_words``).
    """
    chosen = pw.one_record_per_page(lk.filter_pages(read_page_dump(spark, dump_path, on_error, fmt)))
    pw.count_words(pw.article_texts(chosen)).write.mode("errorifexists").parquet(f"{out_dir}/counts")
    counts = spark.read.parquet(f"{out_dir}/counts")
    return pw.write_index(pw.word_scores(counts), f"{out_dir}/index")


def page_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the article texts with a relevance score per page."""
    return page_search_index_job(spark, table_path(data_dir, PAGE_TABLE), new_run_dir(spark, "page_search_index"))


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most related pages of every page, by how many pages link to both."""
    m = clean_matrix(spark, data_dir)
    related = rp.most_related(m.encoded, m.degrees)
    names = m.dictionary.select(F.col("id").alias("related_id"), F.col("page").alias("related"))
    return related.join(m.dictionary, "id").join(names, "related_id").select("page", "position", "related", "n_common", "similarity")


def link_suggestions_job(spark: SparkSession, dump_path: str, out_dir: str, on_error: str = "drop", fmt: str = "parquet") -> DataFrame:
    """Find pages that a dump's texts name without linking to them, and store them as ``out_dir/suggestions``."""
    graph = page_dump_to_graph_job(spark, dump_path, f"{out_dir}/parse", on_error, fmt)
    texts = pw.article_texts(pw.one_record_per_page(lk.filter_pages(read_page_dump(spark, dump_path, on_error, fmt))))
    ps.link_suggestions(ps.mentioned_pages(texts, graph.vertices), graph.edges).write.mode("errorifexists").parquet(f"{out_dir}/suggestions")
    return spark.read.parquet(f"{out_dir}/suggestions")


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that a text names without linking to them, as suggestions for its editors."""
    return link_suggestions_job(spark, table_path(data_dir, PAGE_TABLE), new_run_dir(spark, "link_suggestions"))


def link_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages all reach each other, and which lie before, behind or apart from them."""
    m = clean_matrix(spark, data_dir)
    names = m.dictionary.select(F.col("id").alias("component"), F.col("page").alias("component_name"))
    edges = m.encoded.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    placed = parts_around_core(m.degrees, edges).join(m.dictionary, "id").join(names, "component")
    return placed.select("page", F.col("component_name").alias("component"), "n_pages", "part")


def link_graph_delta_job(spark: SparkSession, old: g.LinkGraph, new: g.LinkGraph, out_dir: str) -> DataFrame:
    """Write what changed between two graphs, and the old graph brought up to date with it."""
    g.graph_delta(old, new).write.mode("errorifexists").parquet(f"{out_dir}/delta")
    delta = spark.read.schema(g.DELTA_SCHEMA).parquet(f"{out_dir}/delta")
    save_graph(g.apply_delta(old, delta), f"{out_dir}/graph")
    return delta


def link_graph_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages and links added or removed between the folder's two dumps."""
    out = new_run_dir(spark, "link_graph_delta")
    old, new = (
        page_dump_to_graph_job(spark, table_path(data_dir, table), f"{out}/{table}") for table in (PAGE_TABLE, NEXT_PAGE_TABLE)
    )
    return link_graph_delta_job(spark, old, new, out)
