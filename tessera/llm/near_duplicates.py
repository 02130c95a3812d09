"""Group documents whose word shingles are nearly the same.

Signatures come from min-max hashing: each permutation of the shingle hashes
gives two values, the smallest and the largest. Documents that agree in a band
of values meet in a bucket, and links are confirmed on the full shingle sets.

Each bucket has a hub: the member that meets the most others in all bands. All
that meet the same hub form its family. A family's texts are dealt into parts
of bounded size, each with the hub, whose shingles are compared as matrix
products. Most families have one part and are done by that. In larger ones,
members that nothing joins to the hub are compared with all other parts too. A
task holds two parts at most, whatever the family's size. Texts are moved, not
their shingles, which take more space.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import connected_components, stored
from tessera.llm.texts import annotate, ragged
from tessera.llm.words import NON_SPACE, mix, runs, split_words

SHINGLE_WORDS = 5
PERCENT = 85  # of shared shingles among all shingles of two documents
PERMUTATIONS = 84  # two signature values each
BAND_VALUES = 6  # 28 bands: of pairs that are just similar enough, two in a million never meet
PART_SHINGLES = 100_000  # in one of the two parts that a task compares
COLUMNS = 4096  # shingles in one matrix product
COPIED_KEYS = 2_000_000  # up to so many text keys, of 8 bytes, are copied to every task

SIGNATURE = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("shingle_set", T.LongType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
])


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray, list[int | None]]:
    """Distinct shingle hashes of each text in ascending order, their counts, and a number for each set."""
    hashes, first = runs(split_words(texts, NON_SPACE), shingle_words)
    sets = [np.unique(hashes[i:j].view(np.int64)) for i, j in zip(first[:-1], first[1:])]
    names = [int.from_bytes(hashlib.blake2b(s, digest_size=8).digest(), "little", signed=True) if len(s) else None for s in sets]
    return np.concatenate(sets) if sets else np.zeros(0, np.int64), np.array([len(s) for s in sets], np.int64), names


def min_max_bands(hashes: np.ndarray, counts: np.ndarray, permutations: int, band_values: int) -> np.ndarray:
    """A row of band keys for every set that isn't empty."""
    rng = np.random.default_rng(7)
    masks, factors = rng.integers(0, 1 << 64, (2, permutations), np.uint64)
    start = np.cumsum(counts[counts > 0]) - counts[counts > 0]
    values = np.empty((2 * permutations, len(start)), np.uint64)
    flat = hashes.view(np.uint64)
    for k in range(permutations):
        order = (flat ^ masks[k]) * (factors[k] | np.uint64(1))
        values[k] = np.minimum.reduceat(order, start)
        values[permutations + k] = np.maximum.reduceat(order, start)
    keys = np.zeros((2 * permutations // band_values, len(start)), np.uint64)
    for k in range(band_values):
        keys = mix(keys ^ values[k::band_values][:len(keys)]) + np.uint64(k)
    return mix(keys + np.arange(len(keys), dtype=np.uint64)[:, None]).T.view(np.int64)


def _signatures(shingle_words: int, permutations: int, band_values: int):
    def begin():
        def compute(texts: pa.Array) -> list[pa.Array]:
            hashes, counts, names = shingle_sets(texts, shingle_words)
            n = 2 * permutations // band_values
            keys = min_max_bands(hashes, counts, permutations, band_values).ravel() if len(hashes) else hashes
            return [pa.array(counts), pa.array(names, pa.int64()), ragged(pa.array(keys), n * (counts > 0))]

        return compute

    return begin


def families(bands: DataFrame) -> DataFrame:
    """Pairs (``hub``, ``member``) of sets that meet in a bucket.

    ``bands`` has the columns ``bucket`` and ``member``. The hub of a bucket is
    the member that meets the most sets in all its buckets.
    """
    crowds = bands.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    crowded = stored(bands.join(crowds, "bucket"), "copies")
    met = crowded.groupBy("member").agg(F.sum("crowd").alias("met"))
    hubs = crowded.join(met, "member").groupBy("bucket").agg(F.max(F.struct("met", "member"))["member"].alias("hub"))
    return crowded.join(hubs, "bucket").where("hub != member").select("hub", "member").distinct()


def joined(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one that similar sets join it to."""
    size = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.concatenate([[True], flat[1:] != flat[:-1]])
    column = np.cumsum(new) - 1
    shared_by = np.bincount(column)
    column, owner = column[shared_by[column] > 1], owner[shared_by[column] > 1]
    column = np.unique(column, return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max()) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        shared += part @ part.T
    linked = 100 * shared >= percent * (size[:, None] + size[None] - shared)
    root, left = np.arange(len(sets)), np.ones(len(sets), bool)
    while left.any():
        first = int(np.argmax(left))
        left[first] = False
        front = [first]
        while front:
            near = np.flatnonzero(linked[front.pop()] & left)
            left[near] = False
            root[near] = first
            front.extend(near.tolist())
    return root


def _compare(dealt: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """What each ``member`` of a ``part`` of a ``hub``'s family is joined to: the hub if possible, else another ``root``."""

    def search(table: pa.Table) -> pa.Table:
        hubs, members = table["hub"].to_numpy(), table["member"].to_numpy()
        rows = np.unique(members, return_index=True)[1]
        rows = rows[np.argsort(members[rows] != hubs[0], kind="stable")]  # the hub leads
        hashes, counts, _ = shingle_sets(table["text"].take(pa.array(rows)).combine_chunks(), shingle_words)
        root = joined(np.split(hashes, np.cumsum(counts)[:-1]), percent)
        return pa.table({"hub": hubs[rows], "member": members[rows], "root": members[rows][root]})

    return dealt.join(texts, "text_key").select("hub", "part", "member", "text").groupBy("hub", "part").applyInArrow(
        search, "hub long, member long, root long",
    )


def similar_sets(pairs: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs (``root``, ``member``) that join all similar sets of the same family.

    ``pairs`` has ``hub`` and ``member``; ``sets`` has ``shingle_set``,
    ``n_shingles`` and ``text_key``, the key of a text in ``docs`` with that set.
    """
    about = sets.select(F.col("shingle_set").alias("member"), "text_key", (F.col("n_shingles") + 100).alias("size"))
    family = stored(pairs.union(pairs.select("hub", "hub").distinct()).join(about, "member"), "copies")

    def parts_of(members: DataFrame, name: str) -> DataFrame:
        return members.groupBy("hub").agg(F.ceil(F.sum("size") / PART_SHINGLES).alias(name))

    def numbers(count: str):
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    def own(count: str):
        return F.pmod(F.xxhash64("member"), F.col(count))

    parts = parts_of(family, "parts")
    dealt = family.join(parts, "hub").withColumn("part", F.explode(F.when(F.col("hub") == F.col("member"), numbers("parts")).otherwise(F.array(own("parts")))))
    found = stored(_compare(dealt, _texts(docs, family), shingle_words, percent), "copies")
    links = found.where("root != member").select("root", "member")

    apart = found.where("root != hub").select("hub", "member").join(parts.where("parts > 1"), "hub")
    apart = stored(apart.join(family, ["hub", "member"]), "copies")
    if apart.isEmpty():
        return links
    # every part of those left over meets every part of the family
    family = family.join(parts, "hub").join(parts_of(apart, "apart"), "hub")
    apart = apart.join(parts_of(apart, "apart"), "hub")
    number = F.col("first") * F.col("parts") + F.col("second")
    columns = ["hub", "member", "text_key", number.alias("part")]
    dealt = family.withColumns({"first": F.explode(numbers("apart")), "second": own("parts")}).select(columns).union(
        apart.withColumns({"first": own("apart"), "second": F.explode(numbers("parts"))}).select(columns)
    )
    more = _compare(dealt, _texts(docs, family), shingle_words, percent)
    return links.union(more.where("root != member").select("root", "member"))


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each text whose ``text_key`` is wanted, once."""
    keys = stored(wanted.select("text_key").distinct(), "copies")
    if keys.count() <= COPIED_KEYS:
        keys = F.broadcast(keys)  # else all texts are shuffled to find these
    return docs.select("text_key", "text").join(keys, "text_key", "left_semi").dropDuplicates(["text_key"])


def near_duplicates(
    docs: DataFrame,
    keep: list[str],
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    permutations: int = PERMUTATIONS,
    band_values: int = BAND_VALUES,
) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns for every document the struct ``row`` with the columns ``keep``,
    ``n_shingles``, ``component`` (a number for the group) and
    ``component_id`` (the smallest id in it). Documents are linked when at
    least ``percent`` of all their distinct shingles are shared, and grouped
    along links of any length.

    Words are separated by white space and compared without regard to the case
    of A-Z. A text of fewer words than a shingle is one shingle. A null or
    empty text has none, is linked with nothing, has a null ``component`` and
    its own id. Null ids are passed over when the smallest is taken.
    """
    kept = F.struct(*(F.col(f"`{name}`") for name in keep)).alias("kept")
    docs = docs.select(kept, F.col(id).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    begin = _signatures(shingle_words, permutations, band_values)
    signed = stored(annotate(docs, ["kept", "id", "text_key"], "text", begin, SIGNATURE), "signatures")
    sets = signed.where("shingle_set IS NOT NULL").groupBy("shingle_set").agg(
        F.min("row.id").alias("first_id"), F.min("row.text_key").alias("text_key"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
    )
    sets = stored(sets, "signatures")

    pairs = stored(families(sets.select(F.explode("bands").alias("bucket"), F.col("shingle_set").alias("member"))), "copies")
    groups = connected_components(similar_sets(pairs, sets, docs, shingle_words, percent))
    groups = sets.select("shingle_set", "first_id").join(groups.withColumnRenamed("node", "shingle_set"), "shingle_set", "left").select(
        "shingle_set", "first_id", F.coalesce("component", "shingle_set").alias("component")
    )
    least = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    member = groups.select("shingle_set", "component").join(least, "component")
    return signed.join(member, "shingle_set", "left").select(
        F.col("row.kept").alias("row"),
        "n_shingles",
        "component",
        F.when(F.col("shingle_set").isNull(), F.col("row.id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The document with the smallest id of each group of near copies, unchanged.

    Of repeated rows one stays. Documents without words all stay. A document
    without an id stays only if none of its group has one.
    """
    has_words = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    row_key = F.xxhash64(id, text).alias("row_key")
    worded = docs.where(has_words)
    grouped = near_duplicates(worded.select(row_key, F.col(id).alias("id"), F.col(text).alias("text")), ["row_key", "id"], "id", "text", **options)
    first = F.min(F.struct(F.col("row.id").isNull(), F.col("row.id"), F.col("row.row_key").alias("row_key")))
    chosen = grouped.groupBy("component").agg(first["row_key"].alias("row_key")).select("row_key")
    # one shuffle by the key serves both steps
    kept = worded.select(row_key, F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"))
    kept = kept.join(chosen, "row_key", "left_semi").dropDuplicates(["row_key"])
    return kept.select("doc.*").union(docs.where(~has_words))
