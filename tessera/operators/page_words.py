"""From page records to an index of the words in their article texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.batches import parsed_pages
from tessera.functions.markup import xml_body_text

# Words are runs of letters and decimal digits of any script.
NO_WORD = r"[^\p{L}\p{Nd}]+"
INDEX_SCHEMA = "word string, page string, n_times bigint, score double"


def one_record_per_page(pages: DataFrame) -> DataFrame:
    """(page, html): of several records of a name the longest, then the greatest in byte order."""
    best = F.max(F.struct(F.length("html").alias("n"), F.col("html").alias("html")))
    return pages.groupBy("page").agg(best.alias("best")).select("page", "best.html")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return parsed_pages(batches, lambda html: xml_body_text(html) if html else "", "text", pa.string())


def article_texts(pages: DataFrame) -> DataFrame:
    """(page, text): what stands in the article body, with a line break for every tag."""
    return pages.select("page", "html").mapInArrow(_texts, "page string, text string")


def words(text: str) -> Column:
    """All words of a text in lower case, in order and with repeats."""
    return F.transform(F.filter(F.split(text, NO_WORD), lambda w: w != ""), F.lower)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, page, n_times) of every word in each text.

    A text without words has one row whose word is null, so that all pages are
    still counted. A page's rows add up inside its task before they are shuffled.
    """
    return texts.select("page", F.explode_outer(words("text")).alias("word")).groupBy("word", "page").agg(F.count("word").alias("n_times"))


def word_scores(counts: DataFrame) -> DataFrame:
    """(word, page, n_times, score): a word weighs more the fewer pages hold it."""
    pages = counts.agg(F.count_distinct("page")).first()[0]
    held_by = counts.where("word IS NOT NULL").groupBy("word").agg(F.count("*").alias("n_pages"))
    score = F.col("n_times") * F.log(F.lit(float(pages)) / F.col("n_pages"))
    return counts.join(held_by, "word").select("word", "page", "n_times", score.alias("score"))


def write_index(scores: DataFrame, path: str) -> DataFrame:
    """Store an index in order of words; a very common word goes on over several files."""
    scores.repartitionByRange("word", "page").sortWithinPartitions("word", "page").write.mode("errorifexists").parquet(path)
    return scores.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


def find_words(index: DataFrame, *wanted: str) -> DataFrame:
    """Rows of some words, whose case doesn't matter."""
    return index.where(F.col("word").isin([word.lower() for word in wanted]))
