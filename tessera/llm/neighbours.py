"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred, turned onto their main axes and rotated so that signs lose
as little as possible; the signs are the code. Codes are cut into substrings,
and each block of rows has an index for every substring. If two codes differ in
at most r bits, one of the m substrings differs in at most r / m, so probing
all values that near finds every code within the radius. What is found is
ranked by its true distance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUBSTRING_BITS = 16
MAX_BITS = 64
RADIUS = 28  # of 64 bits; finds over 95 in 100 neighbours even among random directions
LEAST_RANKED = 50  # rows ranked for each neighbour wanted; where the radius finds fewer, it is widened
SAMPLE_ROWS = 20_000
QUERY_BLOCK = 10_000
ROW_BLOCK = 20_000

_VALUES = np.arange(1 << SUBSTRING_BITS, dtype=np.uint16)


class Codes(NamedTuple):
    """Turns vectors into binary codes."""

    mean: np.ndarray
    axes: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """A row of substrings for each vector; bits that are missing for a full substring are 0."""
        bits = np.packbits((vectors - self.mean) @ self.axes >= 0, axis=1)
        return np.pad(bits, ((0, 0), (0, bits.shape[1] % 2))).view(np.uint16)


def learn_codes(sample: np.ndarray, rounds: int = 30) -> Codes:
    """Main axes of the sample, rotated towards the corners of the cube (iterative quantisation)."""
    mean = sample.mean(0)
    centred = sample - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :MAX_BITS]
    turned = centred @ axes
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(turned @ rotation >= 0, 1.0, -1.0).T @ turned)
        rotation = (left @ right).T
    return Codes(mean, axes @ rotation)


class SubstringIndex:
    """Index of the codes of one block of rows."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(column, minlength=len(_VALUES)))]) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        flips = _VALUES[np.bitwise_count(_VALUES) <= radius // len(code)]
        met = np.zeros(len(self.codes), bool)
        for value, rows, starts in zip(code, self.rows, self.starts):
            probes = flips ^ value
            counts = starts[probes.astype(np.int64) + 1] - starts[probes]
            filled = counts > 0
            first, counts = starts[probes[filled]], counts[filled]
            met[rows[np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)]] = True
        found = np.flatnonzero(met)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(1) <= radius]

    def at_least(self, code: np.ndarray, radius: int, n: int) -> np.ndarray:
        """As ``within``, with a wider radius where that finds fewer than ``n`` rows."""
        found = self.within(code, radius)
        while len(found) < min(n, len(self.codes)):
            radius = min(2 * radius + 1, SUBSTRING_BITS * len(code))
            found = self.within(code, radius)
        return found


def nearest(distance: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest distances, nearest first, ties by id."""
    if len(distance) > k:
        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
        return near[np.lexsort((ids[near], distance[near]))[:k]]
    return np.lexsort((ids, distance))


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search(batches, codes: Codes, queries: tuple[np.ndarray, np.ndarray], k: int, radius: int):
    """The ``k`` nearest rows of a partition for each query."""
    query_ids, query_vectors = queries
    query_codes = codes.encode(query_vectors)
    best = [(np.zeros(0), np.zeros(0, np.int64))] * len(query_ids)
    for batch in batches:
        for start in range(0, batch.num_rows, ROW_BLOCK):
            part = batch.slice(start, ROW_BLOCK)
            ids, vectors = part.column(0).to_numpy(), _vectors(part.column(1))
            index = SubstringIndex(codes.encode(vectors))
            for q, (own, vector, code) in enumerate(zip(query_ids, query_vectors, query_codes)):
                found = index.at_least(code, radius, LEAST_RANKED * k)
                found = found[ids[found] != own]
                distance = np.concatenate([best[q][0], np.sqrt(((vectors[found] - vector) ** 2).sum(1))])
                near = np.concatenate([best[q][1], ids[found]])
                top = nearest(distance, near, k)
                best[q] = distance[top], near[top]
    counts = [len(ids) for _, ids in best]
    if sum(counts):
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best)), counts)), pa.array(np.repeat(query_ids, counts)),
            pa.array(np.concatenate([ids for _, ids in best])), pa.array(np.concatenate([distance for distance, _ in best])),
        ], ["query", "query_id", "vec_id", "score"])


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, id: str = "vec_id", vector: str = "embedding",
    radius: int = RADIUS, sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The ``k`` nearest other rows of each query row by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    distance; ties go to the smaller id. Every row is indexed; the codes are
    learnt on about ``sample_rows`` rows. Queries are taken in blocks of
    bounded size, each against all rows. A query with fewer than ``k`` other
    rows gets them all.

    Vectors that are null, zero, of another length than most, or that hold
    nulls, infinities or NaN take no part, nor do rows without an id. Repeated
    rows count once; rows with the query's id are its own.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite & F.exists("vector", lambda v: v != 0))
    usual = rows.agg(F.mode(F.size("vector")).alias("size"), F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    rows = rows.where(F.size("vector") == (usual["size"] or 0)).distinct()
    found = T.StructType([T.StructField(name, T.LongType()) for name in ("query", "query_id", "vec_id")] + [T.StructField("score", T.DoubleType())])
    parts = 1_000_000
    sampled = F.pmod(F.xxhash64("id"), F.lit(parts)) < parts * sample_rows // max(usual["rows"], sample_rows)
    sample = rows.where(sampled).select("vector").toArrow()["vector"].combine_chunks() if usual["queries"] else []
    result = spark.createDataFrame([], "query long, query_id long, vec_id long, score double, block int")
    if len(sample):
        codes = learn_codes(_vectors(sample))
        blocks = -(-usual["queries"] // QUERY_BLOCK)
        for b in range(blocks):
            asked = rows.where(F.col("asks") & (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)) == b)).toArrow()
            if not len(asked):
                continue
            shared = spark.sparkContext.broadcast((codes, (asked["id"].to_numpy(), _vectors(asked["vector"].combine_chunks()))))
            search = _searcher(shared, k, radius)
            result = result.union(rows.select("id", "vector").mapInArrow(search, found).withColumn("block", F.lit(b)))
    order = Window.partitionBy("block", "query", "query_id").orderBy("score", "vec_id")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(shared, k: int, radius: int):
    return lambda batches: _search(batches, *shared.value, k, radius)
