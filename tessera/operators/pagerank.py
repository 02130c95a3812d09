"""PageRank by power iteration over link tables.

    r0(v)   = 1/N
    r'(v)   = a/N + (1 - a) * (sum over u->v of r(u)/outdeg(u) + D/N)
    D       = sum of r(u) over vertices without outlinks

``a`` is the teleport probability (0.15). One loop serves the adjacency form
(keys are page names) and the matrix forms (keys are dense ids); they differ
only in how each round multiplies the link weights by the rank vector:

* ``shuffle``: the weighted links stay cached, hash-partitioned by source,
  and the rank vector is shuffled to them each round;
* ``broadcast``: the rank vector is copied to every task, used only when its
  size (known exactly from N) is under a limit; beyond it the round falls
  back to a partitioned join;
* ``auto``: copied when it is under the limit, partitioned otherwise.

The cached links are sorted by source inside each partition, so the
sort-merge join of a round neither shuffles nor sorts them.

Each round's vector is checkpointed to the shared checkpoint folder, which
cuts the lineage and survives the loss of executors. Only scalars (N and the
dangling mass) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage, shuffle_partitions

TELEPORT = 0.15
ITERATIONS = 10
# bytes per (id, rank) row of the vector in Spark's row format, names not counted, for the broadcast check
VECTOR_ROW_BYTES = 32
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def weighted_links(edges: DataFrame, vertices: DataFrame, key: str) -> DataFrame:
    """(src, dst, weight) with weight 1/out_degree(src)."""
    degrees = vertices.select(F.col(key).alias("src"), "out_degree")
    return edges.join(degrees, "src").select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("weight"))


def multiply(links: DataFrame, ranks: DataFrame, key: str, method: str = "auto", n: int | None = None,
             broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """(dst, incoming): sum over links u->v of weight * rank(u), for every v
    with at least one link in."""
    vector = ranks.select(F.col(key).alias("src"), "rank")
    if method == "broadcast" and n is not None and n * VECTOR_ROW_BYTES <= broadcast_limit:
        vector = F.broadcast(vector)
    elif method == "shuffle":
        vector = vector.hint("merge")
    elif method not in ("broadcast", "auto"):
        raise ValueError("method must be 'auto', 'shuffle' or 'broadcast'")
    return links.join(vector, "src").groupBy("dst").agg(F.sum(F.col("weight") * F.col("rank")).alias("incoming"))


def update(vertices: DataFrame, incoming: DataFrame, key: str, n: int, dangling,
           teleport: float = TELEPORT, *keep: str) -> DataFrame:
    """The next rank vector: every vertex, including those with no link in,
    with the columns ``keep`` of ``vertices``.

    ``dangling`` is the dangling mass, a number or a scalar column (such as
    ``dangling_scalar(ranks)``, evaluated by Spark as a subquery).
    """
    n = max(n, 1)  # an empty graph has no rows to update
    base = F.lit(teleport / n) + F.lit((1.0 - teleport) / n) * dangling
    joined = vertices.join(incoming, vertices[key] == incoming["dst"], "left")
    return joined.select(
        vertices[key].alias(key),
        "out_degree",
        (base + F.lit(1.0 - teleport) * F.coalesce(F.col("incoming"), F.lit(0.0))).alias("rank"),
        *keep,
    )


def dangling_scalar(ranks: DataFrame):
    """The dangling mass of ``ranks`` as a scalar subquery column (0.0 when none)."""
    return ranks.agg(
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0))
    ).scalar()


class LinkTable:
    """Weighted links (src, dst, weight) cached for one multiplication per round.

    Links are cached hash-partitioned and sorted by source. A source with more
    links than one partition's fair share (total links / partitions) would make
    a hot partition, so such heavy sources are split off: their links are
    spread by (src, dst) and meet their ranks by broadcast. Fewer sources than
    there are partitions can exceed the fair share, which bounds that
    broadcast.
    """

    def __init__(self, links: DataFrame, degrees: DataFrame, key: str, parts: int, total: int | None = None):
        """``total`` is the number of links when already known (the sum of
        ``out_degree``)."""
        degrees = degrees.select(F.col(key).alias("src"), "out_degree")
        if total is None:
            total = degrees.agg(F.sum("out_degree")).first()[0] or 0
        share = max(1, total // parts)
        self.heavy = degrees.where(F.col("out_degree") > share).select("src").persist(StorageLevel.MEMORY_AND_DISK)
        self.n_heavy = self.heavy.count()
        links = links.select("src", "dst", "weight")
        if self.n_heavy:
            heavy = F.broadcast(self.heavy)
            self.heavy_links = (
                links.join(heavy, "src", "left_semi").repartition(parts, "src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
            )
            links = links.join(heavy, "src", "left_anti")
        self.links = links.repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)

    def incoming(self, ranks: DataFrame, key: str, method: str = "auto", vector_bytes: int | None = None,
                 broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
        """(dst, incoming) for every target with at least one link in. The
        vector is copied to tasks only if ``vector_bytes`` is known and small."""
        vector = ranks.select(F.col(key).alias("src"), "rank")
        small = vector_bytes is not None and vector_bytes <= broadcast_limit
        if method in ("broadcast", "auto") and small:
            joined = self.links.join(F.broadcast(vector), "src")
        elif method == "shuffle":
            joined = self.links.join(vector.hint("merge"), "src")
        else:
            joined = self.links.join(vector, "src")
        parts = joined.select("dst", (F.col("weight") * F.col("rank")).alias("share"))
        if self.n_heavy:
            heavy_vector = vector.join(F.broadcast(self.heavy), "src", "left_semi")
            heavy = self.heavy_links.join(F.broadcast(heavy_vector), "src")
            parts = parts.unionByName(heavy.select("dst", (F.col("weight") * F.col("rank")).alias("share")))
        return parts.groupBy("dst").agg(F.sum("share").alias("incoming"))

    def release(self) -> None:
        self.links.unpersist()
        self.heavy.unpersist()
        if self.n_heavy:
            self.heavy_links.unpersist()


class RankIteration:
    """Prepared inputs of a PageRank run over ``vertices`` (key, out_degree)
    and ``edges`` (src, dst)."""

    def __init__(self, vertices: DataFrame, edges: DataFrame, key: str = "page", n: int | None = None,
                 teleport: float = TELEPORT, method: str = "auto",
                 broadcast_limit: int = BROADCAST_LIMIT_BYTES, links: DataFrame | None = None,
                 num_partitions: int | None = None):
        """``links`` (src, dst, weight) may be given instead of ``edges``,
        for instance a stored transition matrix. ``num_partitions`` sizes the
        cached links and vertices. The default, the session's shuffle
        partition count, is also what each round's sums are partitioned into,
        so they meet the cached vertices without another shuffle; a different
        count costs one shuffle of the N-row sums per round."""
        spark = vertices.sparkSession
        parts = num_partitions or shuffle_partitions(spark)
        self.key = key
        self.teleport = teleport
        self.method = method
        self.broadcast_limit = broadcast_limit
        self.vertices = (
            vertices.select(key, "out_degree")
            .repartition(parts, key)
            .sortWithinPartitions(key)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        name_bytes = F.octet_length(key) if dict(vertices.dtypes)[key] == "string" else F.lit(0)
        counts = self.vertices.agg(F.count(F.lit(1)), F.sum("out_degree"), F.sum(name_bytes)).first()
        self.n = n if n is not None else counts[0]
        self.vector_bytes = counts[0] * VECTOR_ROW_BYTES + (counts[2] or 0)
        if links is None:
            links = weighted_links(edges, self.vertices, key)
        self.table = LinkTable(links, self.vertices, key, parts, counts[1] or 0)
        self.links = self.table.links

    def start(self) -> DataFrame:
        """The starting vector, 1/N everywhere: a projection of the cached
        vertices, so it needs no checkpoint of its own."""
        return self.vertices.select(self.key, "out_degree", F.lit(1.0 / max(self.n, 1)).alias("rank"))

    def step(self, ranks: DataFrame, with_change: bool = False) -> DataFrame:
        """The next vector; ``with_change`` adds by how much each rank has changed."""
        dangling = dangling_scalar(ranks)
        incoming = self.table.incoming(ranks, self.key, self.method, self.vector_bytes, self.broadcast_limit)
        if self.method == "shuffle":
            incoming = incoming.hint("merge")
        if not with_change:
            return cut_lineage(update(self.vertices, incoming, self.key, self.n, dangling, self.teleport))
        last = ranks.select(F.col(self.key), "out_degree", F.col("rank").alias("last"))
        new = update(last, incoming, self.key, self.n, dangling, self.teleport, "last")
        return cut_lineage(new.select(self.key, "out_degree", "rank", F.abs(F.col("rank") - F.col("last")).alias("change")))

    def run(self, iterations: int = ITERATIONS, ranks: DataFrame | None = None, first_round: int = 1,
            on_round: Callable[[int, DataFrame], None] | None = None) -> DataFrame:
        ranks = ranks if ranks is not None else self.start()
        for i in range(first_round, iterations + 1):
            ranks = self.step(ranks)
            if on_round is not None:
                on_round(i, ranks)
        return ranks

    def release(self) -> None:
        self.table.release()
        self.vertices.unpersist()


def matrix_links(matrix: DataFrame) -> DataFrame:
    """A transition matrix (row_id, col_id, weight) as weighted links."""
    return matrix.select(F.col("col_id").alias("src"), F.col("row_id").alias("dst"), "weight")


def pagerank(vertices: DataFrame, edges: DataFrame | None, key: str = "page", iterations: int = ITERATIONS,
             teleport: float = TELEPORT, method: str = "auto", links: DataFrame | None = None) -> DataFrame:
    """(key, rank) after ``iterations`` updates from 1/N; every vertex stays."""
    it = RankIteration(vertices, edges, key, teleport=teleport, method=method, links=links)
    ranks = it.run(iterations)
    it.release()
    return ranks.select(key, "rank")


def pagerank_to_fixed_point(vertices: DataFrame, edges: DataFrame | None, key: str = "page",
                            teleport: float = TELEPORT, rel_tol: float = 1e-6,
                            max_iterations: int = 1000, links: DataFrame | None = None) -> DataFrame:
    """Ranks within relative ``rel_tol`` of the fixed point of the update.

    The update is a contraction by (1 - a) in the L1 norm, so after a round
    that changed the vector by d (L1), every rank is within
    d * (1 - a) / a of its fixed value, and every fixed rank is at least a/N.
    Rounds run until that bound is below ``rel_tol`` times a/N. Two vectors of
    ranks differ by 2 at most, so after ln(2N / (a * rel_tol)) / -ln(1 - a)
    rounds the bound holds without being measured; on very large graphs, where
    rounding hides such small changes, the rounds end there.
    """
    # over so many rounds, copies of the vector would add up on the driver
    it = RankIteration(vertices, edges, key, teleport=teleport, method="shuffle", links=links)
    ranks = it.start()
    bound = rel_tol * teleport / max(it.n, 1)
    enough = math.ceil(math.log(2 / bound) / -math.log(1.0 - teleport))
    for done in range(1, max_iterations + 1):
        ranks = it.step(ranks, with_change=True)
        change = ranks.agg(F.sum("change")).first()[0]
        if (change or 0.0) * (1.0 - teleport) / teleport <= bound or done >= enough:
            it.release()
            return ranks.select(key, "rank")
    it.release()
    raise RuntimeError(f"no fixed point within {max_iterations} rounds")


def pagerank_pruned(lists: DataFrame, iterations: int = 11, teleport: float = TELEPORT) -> DataFrame:
    """Ranks as computed when pages that receive nothing drop out of a round.

    ``lists`` (page, outlinks) keeps targets that are not pages; N is the
    number of pages and stays fixed; shares sent to non-pages are lost; the
    dangling mass is taken over current pages with empty lists.
    """
    spark = lists.sparkSession
    parts = shuffle_partitions(spark)
    pages = (
        lists.select("page", F.size("outlinks").cast("bigint").alias("out_degree"))
        .repartition(parts, "page")
        .sortWithinPartitions("page")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n = max(pages.count(), 1)  # an empty dump has no rows to rank
    links = lists.select(
        F.col("page").alias("src"), F.explode("outlinks").alias("dst"), (F.lit(1.0) / F.size("outlinks")).alias("weight")
    )
    table = LinkTable(links, pages, "page", parts)
    ranks = cut_lineage(pages.select("page", "out_degree", F.lit(1.0 / n).alias("rank")))
    for _ in range(iterations):
        base = F.lit(teleport / n) + F.lit((1.0 - teleport) / n) * dangling_scalar(ranks)
        incoming = table.incoming(ranks, "page")
        ranks = cut_lineage(
            pages.join(incoming, pages["page"] == incoming["dst"]).select(
                "page", "out_degree", (base + F.lit(1.0 - teleport) * F.col("incoming")).alias("rank")
            )
        )
    table.release()
    pages.unpersist()
    return ranks.select("page", "rank")


UNRESOLVED_MODES = ("drop", "add", "keep")


def pagerank_lists(lists: DataFrame, unresolved: str = "drop", iterations: int = ITERATIONS,
                   teleport: float = TELEPORT) -> DataFrame:
    """PageRank over chosen lists (page, outlinks) that may name missing pages.

    * ``drop``: links to missing pages are removed first; ranks sum to 1.
    * ``add``: missing targets become dangling vertices and count in N.
    * ``keep``: such links count in the out-degree and their share is lost;
      N is the number of pages and every page stays.
    """
    from tessera.operators.graph import clean_graph, graph_with_missing

    if unresolved not in UNRESOLVED_MODES:
        raise ValueError(f"unresolved must be one of {UNRESOLVED_MODES}")
    if unresolved == "keep":
        vertices = lists.select("page", F.size("outlinks").cast("bigint").alias("out_degree"))
        links = lists.select(
            F.col("page").alias("src"), F.explode("outlinks").alias("dst"),
            (F.lit(1.0) / F.size("outlinks")).alias("weight"),
        )
        return pagerank(vertices, None, "page", iterations, teleport, links=links)
    graph = clean_graph(lists) if unresolved == "drop" else graph_with_missing(lists)
    return pagerank(graph.vertices, graph.edges, "page", iterations, teleport)


def convergence_profile(vertices: DataFrame, edges: DataFrame | None, key: str = "page", iterations: int = ITERATIONS,
                        teleport: float = TELEPORT, links: DataFrame | None = None) -> DataFrame:
    """Per update: round number, L1 change of the rank vector, rank sum and
    the dangling mass the round started from.

    Each row is a one-row aggregate over two checkpointed vectors; the rows
    are combined by a union, so no vector passes through the driver.
    """
    it = RankIteration(vertices, edges, key, teleport=teleport, links=links)
    ranks = it.start()
    rows = None
    for i in range(1, iterations + 1):
        new = it.step(ranks)
        prev = ranks.select(F.col(key).alias("_k"), F.col("rank").alias("_prev"), F.col("out_degree").alias("_deg"))
        row = new.join(prev, new[key] == prev["_k"]).agg(
            F.lit(i).alias("round"),
            F.sum(F.abs(F.col("rank") - F.col("_prev"))).alias("l1_change"),
            F.sum("rank").alias("rank_sum"),
            F.coalesce(F.sum(F.when(F.col("_deg") == 0, F.col("_prev"))), F.lit(0.0)).alias("dangling_mass"),
        )
        rows = row if rows is None else rows.unionByName(row)
        ranks = new
    profile = cut_lineage(rows)
    it.release()
    return profile
