"""From page records to link lists.

Only ``extract_links`` runs Python: it parses markup in Arrow batches with
``mapInArrow``. Everything else is built-in array and aggregate expressions.
The pages are filtered and pruned to (page, html) before the parse.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.batches import parsed_pages
from tessera.functions.links import link_targets, outlink_set
from tessera.functions.markup import CONTAINER_ID, CONTAINER_TAG, PARSERS

HREFS_SCHEMA = "page string, hrefs array<string>"


def filter_pages(pages: DataFrame) -> DataFrame:
    """Drops records whose name is empty or holds '~' (non-article pages)."""
    return pages.where((F.col("page") != "") & ~F.col("page").contains("~"))


def _href_batches(parser: str, container_id: str, container_tag: str):
    parse = PARSERS[parser]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return parsed_pages(batches, lambda html: parse(html, container_id, container_tag) if html else [], "hrefs", pa.list_(pa.string()))

    return run


def extract_links(pages: DataFrame, parser: str = "xml", container_id: str = CONTAINER_ID,
                  container_tag: str = CONTAINER_TAG) -> DataFrame:
    """(page, hrefs): raw href values of anchors inside the article container
    (the ``container_tag`` element whose id is ``container_id``), in document
    order with repeats. ``parser='xml'`` stops at the first well-formedness
    error; ``'html'`` tolerates ordinary HTML."""
    if parser not in PARSERS:
        raise ValueError(f"parser must be one of {sorted(PARSERS)}")
    return pages.select("page", "html").mapInArrow(_href_batches(parser, container_id, container_tag), HREFS_SCHEMA)


def with_targets(hrefs: DataFrame) -> DataFrame:
    """(page, targets): decoded relative article targets of each record."""
    return hrefs.select("page", link_targets(F.col("hrefs")).alias("targets"))


def normalize_links(hrefs: DataFrame) -> DataFrame:
    """(src, dst) per kept href; repeats and self-links stay."""
    return with_targets(hrefs).select(F.col("page").alias("src"), F.explode("targets").alias("dst"))


def clean_edges(links: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs without self-links."""
    return links.where(F.col("src") != F.col("dst")).distinct()


def record_outlinks(hrefs: DataFrame) -> DataFrame:
    """(page, outlinks) per record: its distinct targets other than itself,
    ascending by bytes."""
    return with_targets(hrefs).select("page", outlink_set(F.col("targets"), F.col("page")).alias("outlinks"))


def dedupe_pages(records: DataFrame) -> DataFrame:
    """One list per page name: the longest wins, then the greatest element by
    element. Lists are chosen, not merged.

    ``max`` is computed in two phases, so a name repeated many times is
    reduced inside each task before the shuffle.
    """
    best = F.max(F.struct(F.size("outlinks").alias("n"), F.col("outlinks").alias("outlinks")))
    return records.groupBy("page").agg(best.alias("best")).select("page", F.col("best.outlinks").alias("outlinks"))


def to_edges(adjacency: DataFrame) -> DataFrame:
    """One (src, dst) row per list element; empty lists give no row."""
    return adjacency.select(F.col("page").alias("src"), F.explode("outlinks").alias("dst"))


def build_adjacency(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per vertex with the sorted set of its edge targets, empty when
    it has none. A page's list is as long as its own distinct links."""
    grouped = edges.groupBy("src").agg(F.array_sort(F.collect_set("dst")).alias("outlinks"))
    return vertices.join(grouped, vertices["page"] == grouped["src"], "left").select(
        vertices["page"], F.coalesce(F.col("outlinks"), F.array().cast("array<string>")).alias("outlinks")
    )
