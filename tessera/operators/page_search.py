"""Searches over a stored word index, and pages that a text names without linking to them."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.page_words import words
from tessera.session import cut_lineage

FOUND = 10
# Flags by which a text's phrases are sorted out before they are shuffled: 16 MB in each worker, however many names there are.
NAME_FLAGS = 1 << 27


def searches_for(texts: DataFrame, name: str) -> DataFrame:
    """(search, words) from a column of search texts; ``words`` are distinct and sorted."""
    return texts.select(F.col(name).alias("search"), F.array_sort(F.array_distinct(words(name))).alias("words")).where("size(words) > 0").distinct()


def pages_with_all(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """(words, page) for each page that holds all of some ``words``, a column of distinct lists.

    Pages come from the list of the rarest word; the other words only confirm
    them, so frequent words cost no more than the rarest one has pages.
    """
    held_by = index.groupBy("word").agg(F.count("*").alias("n"))
    rarest = wanted.select("words", F.explode("words").alias("word")).join(held_by, "word", "left").groupBy("words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("first"),
    ).where("first.n > 0").select("words", F.col("first.word").alias("word"))
    candidates = rarest.join(index.select("word", "page"), "word").select("words", "page", F.array_except("words", F.array("word")).alias("others"))
    asked = candidates.where("size(others) > 0").select("words", "page", F.explode("others").alias("word"))
    confirmed = asked.join(index.select("word", "page"), ["word", "page"]).groupBy("words", "page").agg(F.count("*").alias("n"))
    return candidates.where("size(others) = 0").select("words", "page").unionByName(
        confirmed.where("n = size(words) - 1").select("words", "page"),
    )


def best_pages(index: DataFrame, ranks: DataFrame, searches: DataFrame, k: int = FOUND) -> DataFrame:
    """(search, position, page, rank, n_found): the ``k`` highest ranked pages that hold all words of a search.

    Searches for the same words are answered once. Ranks compare to 12
    decimals, equal ones go by name.
    """
    found = cut_lineage(pages_with_all(index, searches.select("words").distinct()).join(ranks.select("page", "rank"), "page"))
    counts = found.groupBy("words").agg(F.count("*").alias("n_found"))
    order = Window.partitionBy("words").orderBy(F.desc(F.round("rank", 12)), "page")
    # tasks keep only k rows of each search before the shuffle
    top = found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return searches.join(top.join(counts, "words"), "words").select("search", "position", "page", "rank", "n_found")


def _name_flags(phrases: DataFrame, flags: int) -> bytes:
    """A bit for each remainder that a phrase's checksum leaves; at most ``flags / 32`` rows reach the driver."""
    places = phrases.select(F.pmod(F.crc32("phrase"), F.lit(flags)).alias("place"))
    cells = places.groupBy(F.expr("place div 32").alias("cell")).agg(F.expr("bit_or(shiftleft(1L, int(place % 32)))").alias("bits"))
    rows = cells.toPandas()
    packed = np.zeros(flags // 32, dtype="<u4")
    packed[rows["cell"].to_numpy(dtype="int64")] = rows["bits"].to_numpy(dtype="int64")
    return packed.tobytes()


def _phrase_finder(shared_flags, flags: int, lengths: frozenset[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    longest = max(lengths, default=0)

    def phrases(text: list[str], held: bytes) -> Iterator[str]:
        coded = [word.encode() for word in text]
        for i in range(len(text)):
            checksum = zlib.crc32(coded[i])
            for end in range(i + 1, min(i + longest, len(text)) + 1):
                if end > i + 1:
                    checksum = zlib.crc32(b" " + coded[end - 1], checksum)
                place = checksum % flags
                if end - i in lengths and held[place >> 3] >> (place & 7) & 1:
                    yield " ".join(text[i:end])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, text in zip(batch.column("page"), batch.column("words")):
                counts = Counter(phrases(text.as_py() or [], shared_flags.value))
                columns = [pa.array([page.as_py()] * len(counts), pa.string()), pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page", "phrase", "n_mentions"])

    return find


def mentioned_pages(texts: DataFrame, names: DataFrame, flags: int = NAME_FLAGS) -> DataFrame:
    """(page, suggested, n_mentions): other pages whose names stand in a page's text, word for word.

    ``texts`` has (page, text), ``names`` the ``page`` names to look for. Case
    and what stands between words don't matter; mentions may overlap. Phrases
    that can't be a name stay in their task; the join then settles the rest.
    """
    spoken = names.select(F.col("page").alias("suggested"), words("page").alias("words")).where("size(words) > 0")
    spoken = cut_lineage(spoken.select("suggested", F.array_join("words", " ").alias("phrase"), F.size("words").alias("n_words")))
    lengths = frozenset(row[0] for row in spoken.select("n_words").distinct().collect())
    held = texts.sparkSession.sparkContext.broadcast(_name_flags(spoken, flags))
    found = texts.select("page", words("text").alias("words")).mapInArrow(
        _phrase_finder(held, flags, lengths), "page string, phrase string, n_mentions bigint",
    )
    return found.join(spoken, "phrase").where("page != suggested").select("page", "suggested", "n_mentions")


def link_suggestions(mentions: DataFrame, edges: DataFrame) -> DataFrame:
    """Mentions of pages that the text's page doesn't link to."""
    linked = edges.select(F.col("src").alias("page"), F.col("dst").alias("suggested"))
    return mentions.join(linked, ["page", "suggested"], "left_anti")
