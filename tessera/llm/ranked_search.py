"""Find the documents that answer texts best, by the words they share.

Every task turns its documents into impact lists, one for each word of the
searches, ordered by what the word adds to a document's score. A search reads
its lists from the top. Each document met is looked up in all lists at once,
which also marks its places there. Up to a list's best position every place has
been seen, so a document not yet met scores at most the sum of what stands next
to the best positions. A search ends when that sum is below the score of the last
document to be returned; equal scores are read on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import stored
from tessera.llm.texts import annotate, ragged
from tessera.llm.words import ALPHANUMERIC, split_words

BLOCK_BYTES = 1 << 20  # of search texts that are copied to every task at a time
SEGMENT_ENTRIES = 2_000_000  # words of documents that a task holds in its lists at once
FIRST_PLACES = 32  # of each list, read in the first step; every further step reads twice as many
FULL_IMPACT, LENGTH_PERCENT = 1_000_000_000, 90

COUNTS = T.StructType([
    T.StructField("n_terms", T.LongType()),
    T.StructField("terms", T.ArrayType(T.IntegerType())),
    T.StructField("times", T.ArrayType(T.IntegerType())),
])


def _term_counter(vocabulary):
    def begin():
        known = vocabulary.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            words = split_words(texts, ALPHANUMERIC)
            sizes = np.diff(words.first)
            place = np.minimum(np.searchsorted(known, words.hash), max(len(known) - 1, 0))
            hit = known[place] == words.hash if len(known) else np.zeros(len(words.hash), bool)
            owner = np.repeat(np.arange(len(sizes)), sizes)[hit]
            cells, times = np.unique(owner * max(len(known), 1) + place[hit], return_counts=True)
            owner, term = np.divmod(cells, max(len(known), 1))
            per_text = np.bincount(owner, minlength=len(sizes))
            return [pa.array(sizes), ragged(pa.array(term.astype(np.int32)), per_text), ragged(pa.array(times.astype(np.int32)), per_text)]

        return compute

    return begin


class Segment(NamedTuple):
    """Impact lists of some documents, and the same entries by document."""

    ids: list  # ascending
    start: np.ndarray  # term t has the places start[t] to start[t + 1]
    doc: np.ndarray  # by place
    impact: np.ndarray  # by place, descending within a list
    first: np.ndarray  # document d has the entries first[d] to first[d + 1]
    term: np.ndarray  # by entry
    place: np.ndarray  # by entry


def make_segment(ids: list, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, lengths: np.ndarray, n_vocabulary: int) -> Segment:
    """``sizes`` counts the terms of each document, ``lengths`` is its share of the impact formula."""
    order = sorted(range(len(ids)), key=ids.__getitem__)
    first = np.concatenate([[0], np.cumsum(sizes)])
    entry = np.concatenate([np.arange(first[i], first[i + 1]) for i in order]) if order else np.zeros(0, np.int64)
    sizes, terms, times = sizes[order], terms[entry], times[entry].astype(np.int64)
    doc = np.repeat(np.arange(len(order)), sizes)
    impact = FULL_IMPACT * times // (1000 * times + 8 * lengths[order][doc])
    by_place = np.lexsort((-impact, terms))
    place = np.empty(len(entry), np.int64)
    place[by_place] = np.arange(len(entry))
    return Segment(
        [ids[i] for i in order], np.searchsorted(terms[by_place], np.arange(n_vocabulary + 1)), doc[by_place], impact[by_place],
        np.concatenate([[0], np.cumsum(sizes)]), terms, place,
    )


def best_documents(segment: Segment, terms: np.ndarray, weights: np.ndarray, k: int, known: list[tuple[int, object]]) -> list[tuple[int, object]]:
    """The ``k`` best pairs of negative score and id, from a segment and those ``known`` from others."""
    start, end = segment.start[terms], segment.start[terms + 1]
    weight_of = np.zeros(len(segment.start), np.int64)
    weight_of[terms] = weights
    searched = np.zeros(len(segment.start), bool)
    searched[terms] = True
    met = np.zeros(len(segment.ids), bool)
    seen = np.zeros(len(segment.doc) + 1, bool)  # by place
    best = start.copy()  # the first place of each list that hasn't been seen
    scores, docs = np.array([-s for s, _ in known], np.int64), np.zeros(0, np.int64)
    found = np.zeros(0, np.int64)
    read, step = start.copy(), FIRST_PLACES
    while True:
        open_lists = best < end
        bound = int((weights[open_lists] * segment.impact[best[open_lists]]).sum())
        if len(scores) >= k and bound < np.partition(scores, -k)[-k] or not (read < end).any():
            break
        upto = np.minimum(read + step, end)
        new = np.unique(np.concatenate([segment.doc[i:j] for i, j in zip(read, upto)]))
        read, step = upto, 2 * step
        new = new[~met[new]]
        met[new] = True
        # direct access: all entries of the new documents
        counts = segment.first[new + 1] - segment.first[new]
        entry = np.arange(counts.sum()) + np.repeat(segment.first[new] - np.cumsum(counts) + counts, counts)
        owner = np.repeat(np.arange(len(new)), counts)
        mine = searched[segment.term[entry]]
        entry, owner = entry[mine], owner[mine]
        place = segment.place[entry]
        seen[place] = True
        score = np.zeros(len(new), np.int64)
        np.add.at(score, owner, weight_of[segment.term[entry]] * segment.impact[place])
        scores, found, docs = np.concatenate([scores, score]), np.concatenate([found, score]), np.concatenate([docs, new])
        for t in range(len(terms)):
            unseen = np.flatnonzero(~seen[best[t]:end[t]])[:1]
            best[t] = best[t] + unseen[0] if len(unseen) else end[t]
    # documents are numbered in the order of their ids
    top = np.lexsort((docs, -found))[:k]
    return sorted([*known, *((-int(found[i]), segment.ids[docs[i]]) for i in top if found[i] > 0)])[:k]


def _searcher(searches, n_vocabulary: int, n_docs: int, n_terms: int, k: int, segment_entries: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in searches.value]
        held: list[pa.RecordBatch] = []

        def search() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            terms, times = (table[name].combine_chunks() for name in ("terms", "times"))
            lengths = 100 - LENGTH_PERCENT + LENGTH_PERCENT * table["n_terms"].to_numpy() * n_docs // n_terms
            segment = make_segment(
                table["id"].to_pylist(), np.diff(terms.offsets.to_numpy()), terms.flatten().to_numpy(), times.flatten().to_numpy(), lengths, n_vocabulary,
            )
            for i, (words, weights) in enumerate(searches.value):
                best[i] = best_documents(segment, words, weights, k, best[i])
            held.clear()

        for batch in batches:
            at = 0
            ends = batch.column("terms").offsets.to_numpy()
            while at < batch.num_rows:
                room = segment_entries - sum(len(b.column("terms").flatten()) for b in held)
                upto = max(at + 1, int(np.searchsorted(ends, ends[at] + room, "right")) - 1)
                held.append(batch.slice(at, upto - at))
                at = upto
                if at < batch.num_rows:
                    search()
        if held:
            search()
        rows = [(i, id, -score) for i, found in enumerate(best) for score, id in found]
        if rows:
            search_no, id, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(search_no, pa.int32()), pa.array(id), pa.array(score, pa.int64())], ["search", "id", "score"])

    return run


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    segment_entries: int = SEGMENT_ENTRIES,
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each text of ``queries``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, equal
    scores by ascending id. A word counts more the fewer documents hold it, the
    more often a document repeats it, and the shorter the document is.

    Words are runs of digits, letters and non-ASCII characters, compared
    without regard to the case of A-Z. Texts that share an item id are one
    search with the words of all; so are those without an id. Null and empty
    texts have no words: as searches they find nothing, as documents they
    aren't found and don't count. A document without an id counts but isn't
    returned; repeated rows are documents of their own.
    """
    items = queries.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    blocks = max(1, -(-size // block_bytes))
    found = [_search_block(docs, items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b), k, id, text, segment_entries) for b in range(blocks)]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def _search_block(docs: DataFrame, items: DataFrame, k: int, id: str, text: str, segment_entries: int) -> DataFrame:
    spark = docs.sparkSession
    texts: dict[object, list[str]] = {}
    for row in items.collect():  # about block_bytes of text
        texts.setdefault(row["item"], []).append(row["text"])
    words = [np.unique(split_words(pa.array(of), ALPHANUMERIC).hash) for of in texts.values()]
    vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)

    counted = stored(annotate(docs, [id], text, _term_counter(spark.sparkContext.broadcast(vocabulary)), COUNTS).where("n_terms > 0"), "search")
    total = counted.agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
    held_by = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the words of one block
        held_by[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * int(n) + 1))) for n in held_by], np.int64)
    terms = [np.searchsorted(vocabulary, of) for of in words]
    searches = spark.sparkContext.broadcast([(of, weight[of]) for of in terms])

    run = _searcher(searches, len(vocabulary), total["docs"], total["terms"] or 1, k, segment_entries)
    lists = counted.select(F.col("row")[id].alias("id"), "n_terms", "terms", "times").where("id IS NOT NULL AND size(terms) > 0")
    schema = T.StructType([T.StructField("search", T.IntegerType()), T.StructField("id", docs.schema[id].dataType), T.StructField("score", T.LongType())])
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    best = lists.mapInArrow(run, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(texts)), T.StructType([T.StructField("search", T.IntegerType()), items.schema["item"]]))
    return best.join(F.broadcast(names), "search").select("item", "rank", "id", "score")
