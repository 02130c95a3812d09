"""Find all pairs of documents that share most of their word shingles.

One minus the share of common shingles is a distance, so what is near one text
and far from another can't be near a third that lies beside the second. The join
rests on that, and finds every pair:

1. A text with too many shingles that occur nowhere else has no partner. Most
   texts end here.
2. Similar texts share one of their first shingles, in the order of hashes with
   the most frequent ones last. For each such shingle one text is the pivot of a
   region, to which all others with that shingle belong, unless they are too long
   or too short to be similar.
3. A large region is divided among some of its texts as new pivots. Each member
   goes to the nearest, and also to those hardly farther away: whoever is similar
   to it may lie just beyond the border, by no more than twice the greatest
   distance between partners. The new regions are divided in the same way, until
   they are small or their texts lie so close together that borders don't help.
4. The members of a region are compared with each other, a bounded part at a
   time. A pair that meets in several regions counts in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import connected_components, stored
from tessera.llm.near_duplicates import shingle_sets
from tessera.llm.texts import annotate, ragged

SHINGLE_WORDS = 5
PERCENT = 80  # of shared shingles among all shingles of two texts
SAMPLED_HASHES = -(1 << 63) + (1 << 62)  # the lowest quarter of all hashes is looked at first
REGION_MEMBERS = 200  # larger regions are divided
PIVOTS = 8  # new regions at a time
PART_SHINGLES = 1_000_000  # of a region in one of the two parts that are compared at a time
MEMBER_SHINGLES = 500  # what a member counts for besides its own, so a part has 2,000 members at most
COLUMNS = 4096  # shingles in one matrix product
COPIED_KEYS = 2_000_000  # up to so many row keys, of 8 bytes, are copied to every task
SHORTENED_BITS = 24  # of hashes, where it only matters whether shingles occur again
FREQUENT_SHINGLES = 200_000  # at most so many are put last
SETS_AT_A_TIME = 500
COPIED_SHINGLES = 4_000_000  # of all pivots together, in the same way

SUMMARY = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("shingle_set", T.LongType()),
])
SHINGLES = T.StructType([T.StructField("member", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType()))])


def _summaries(shingle_words: int):
    """Size and number of each text's shingle set."""

    def begin():
        def compute(texts: pa.Array) -> list[pa.Array]:
            _, counts, names = shingle_sets(texts, shingle_words)
            return [pa.array(counts), pa.array(names, pa.int64())]

        return compute

    return begin


def _sets(shingle_words: int, below: int | None = None):
    """Shingle sets of texts; only hashes ``below`` a limit are returned, if there is one."""

    def begin():
        def compute(texts: pa.Array) -> list[pa.Array]:
            hashes, counts, names = shingle_sets(texts, shingle_words)
            names = pa.array(names, pa.int64())
            if below is None:
                return [names, ragged(pa.array(hashes), counts)]
            low = hashes < below
            owner = np.repeat(np.arange(len(counts)), counts)[low]
            return [names, ragged(pa.array(hashes[low]), np.bincount(owner, minlength=len(counts)))]

        return compute

    return begin


def _occurrences(shingles: DataFrame, members: int = REGION_MEMBERS) -> DataFrame:
    """(member, own, shingle, n): how many shingles each member has to itself, and which are in more than ``members`` rows.

    ``shingles`` has ``member`` and ``shingle``. Hashes move without their last
    bytes, so a few own shingles may be taken for common ones, never the reverse.
    """
    found = shingles.groupBy(_short("shingle").alias("shingle")).agg(F.min("member").alias("member"), F.max("member").alias("last"), F.count("*").alias("n"))
    alone = F.col("member") == F.col("last")
    found = found.where(alone | (F.col("n") > members)).groupBy(F.when(alone, F.col("member")).alias("member"), F.when(~alone, F.col("shingle")).alias("shingle"))
    return found.agg(F.count("*").alias("own"), F.max("n").alias("n"))


def _short(shingle: str) -> Column:
    return F.shiftleft(F.shiftright(shingle, SHORTENED_BITS), SHORTENED_BITS)


def _may_have_partners(sets: DataFrame, occurrences: DataFrame, percent: int) -> DataFrame:
    """Sets with few enough shingles of their own; ``sets`` has ``member`` and ``n_shingles``."""
    own = occurrences.where("member IS NOT NULL").select("member", "own")
    return sets.join(own, "member", "left").where(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("n_shingles")).drop("own")


def _most_frequent(occurrences: DataFrame) -> np.ndarray:
    """Shortened hashes of the most frequent shingles. Which ones are left out changes only how many texts meet."""
    most = occurrences.where("shingle IS NOT NULL").orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES)
    return most.select("shingle").toArrow()["shingle"].to_numpy()


def _first_shingles(sets: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """(member, n_shingles, shingle): as many shingles of each set as it takes to have one in common with any partner.

    All sets are read in the order of hashes, but the ``frequent`` shingles come
    last, since they lead to texts that have little else in common.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SETS_AT_A_TIME):
                part = batch.slice(start, SETS_AT_A_TIME)
                size = part.column("n_shingles").to_numpy().astype(np.int64)
                values, owner = part.column("shingles").flatten().to_numpy(), np.repeat(np.arange(len(size)), size)
                late = np.isin(values >> SHORTENED_BITS << SHORTENED_BITS, frequent)
                values = values[np.lexsort((late, owner))]  # keeps the order of hashes
                firsts = size - (size * percent + 99) // 100 + 1  # any partner has all but these, less one
                chosen = np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size) < np.repeat(firsts, size)
                rows = owner[chosen]
                yield pa.RecordBatch.from_arrays(
                    [part.column("member").take(pa.array(rows)), pa.array(size[rows]), pa.array(values[chosen])], ["member", "n_shingles", "shingle"],
                )

    return sets.select("member", "n_shingles", "shingles").mapInArrow(run, "member long, n_shingles long, shingle long")


def _pivots(firsts: DataFrame) -> DataFrame:
    """(shingle, scale, pivot): the smallest of the sets that share a first shingle and may be similar by their sizes.

    Partners lie on the same scale of sizes or on neighbouring ones, so a scale
    without sets parts the smaller ones from the larger.
    """
    scales = firsts.groupBy("shingle", "scale").agg(F.min("member").alias("least"), F.max("member").alias("last"))
    shared = scales.groupBy("shingle").agg(F.collect_list(F.struct("scale", "least", "last")).alias("all")).where("size(all) > 1 OR all[0].least < all[0].last")
    begins = F.filter("all.scale", lambda s: ~F.array_contains("all.scale", s - 1))

    def begin(scale: Column) -> Column:
        return F.array_max(F.filter("begins", lambda b: b <= scale))

    runs = shared.withColumn("begins", begins).select("shingle", "all", "begins", F.explode("all.scale").alias("scale")).select(
        "shingle", "scale", F.filter("all", lambda e: begin(e["scale"]) == begin(F.col("scale"))).alias("run"),
    )
    return runs.select("shingle", "scale", F.array_min("run.least").alias("pivot"), F.array_max("run.last").alias("last")).where("pivot < last")


def _first_regions(sets: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """Every set in the regions of the pivots it shares a first shingle with."""
    scale = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 1e-9))
    firsts = stored(_first_shingles(sets, frequent, percent).select("member", scale.alias("scale"), "shingle"), "shingles")
    pivots = _pivots(firsts)
    met = stored(firsts.join(pivots, ["shingle", "scale"]).select("member", "pivot").distinct(), "regions")
    # a pivot that lies in the region of a smaller one leaves its own region to it, so copies of a text meet once
    under = met.groupBy(F.col("member").alias("pivot")).agg(F.min("pivot").alias("region"))
    placed = met.join(under, "pivot").groupBy("member").agg(F.array_sort(F.collect_set("region")).alias("regions"))
    return sets.join(placed, "member").select("*", F.explode("regions").alias("region")).select(
        "region", "member", "n_shingles", "shingles", F.filter("regions", lambda r: r < F.col("region")).alias("earlier"),
    )


def _copied(keys: DataFrame, n: int, limit: int = COPIED_KEYS) -> DataFrame:
    """A table that is copied to every task of a join if its ``n`` values are few, so that the other side stays where it is."""
    return F.broadcast(keys) if n <= limit else keys


def _distance(shingles: Column, size: Column, other: Column) -> Column:
    shared = F.size(F.array_intersect(shingles, other))
    return 1 - shared / (size + F.size(other) - shared)


def divide_regions(regions: DataFrame, percent: int, members: int = REGION_MEMBERS, pivots: int = PIVOTS) -> DataFrame:
    """Divide regions of more than ``members`` sets, again and again, wherever that saves comparisons.

    ``regions`` has ``region``, ``member``, ``n_shingles``, ``shingles`` and
    ``earlier``, the regions in which a pair of members would have met before.
    """
    window = 2 * (1 - percent / 100) + 1e-9
    settled = None
    while True:
        sizes = regions.groupBy("region").agg(F.count("*").alias("size"))
        large = stored(sizes.where(F.col("size") > members), "regions")
        n = large.count()
        if not n:
            return regions if settled is None else settled.union(regions)
        large = _copied(large, n)
        by_chance = Window.partitionBy("region").orderBy(F.xxhash64("region", "member"), "member")
        picked = regions.select("region", "member").join(large, "region").withColumn("n", F.row_number().over(by_chance)).where(F.col("n") <= pivots)
        picked = _copied(stored(picked.select("region", "member"), "regions"), 2 * n * pivots)
        sets = stored(regions.join(picked, ["region", "member"], "left_semi").select("region", "n_shingles", "shingles"), "regions")
        chosen = sets.groupBy("region").agg(F.collect_list("shingles").alias("of_pivots"))  # ``pivots`` sets for a region
        chosen = _copied(chosen, sets.agg(F.sum("n_shingles")).first()[0], COPIED_SHINGLES)
        crowded = regions.join(large.select("region"), "region", "left_semi")
        far = crowded.join(chosen, "region").withColumn("far", F.transform("of_pivots", lambda p: _distance(F.col("shingles"), F.col("n_shingles"), p)))
        near = F.filter(F.transform("far", lambda d, i: F.when(d <= F.array_min("far") + window, i)), lambda i: i.isNotNull())
        near = stored(far.select("region", "member", near.alias("near")), "regions")
        parts = near.select("region", F.explode("near").alias("part")).groupBy("region", "part").count()
        effort = parts.groupBy("region").agg(F.sum(F.col("count") * F.col("count")).alias("effort"))
        divided = _copied(stored(large.join(effort, "region").where("2 * effort < size * size").select("region"), "regions"), n)

        def name(i: Column) -> Column:
            return F.xxhash64("region", i)

        new = regions.join(divided, "region", "left_semi").join(near, ["region", "member"]).select("*", F.posexplode("near").alias("at", "part")).select(
            name(F.col("part")).alias("region"), "member", "n_shingles", "shingles",
            F.concat("earlier", F.transform(F.slice("near", F.lit(1), F.col("at")), name)).alias("earlier"),
        )
        rest = regions.join(divided, "region", "left_anti")
        settled = rest if settled is None else settled.union(rest)
        regions = stored(new, "regions")


def _shared(lists: pa.ListArray) -> np.ndarray:
    """How many values each two lists have in common."""
    n, values = len(lists), lists.flatten().to_numpy()
    owner = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    common = times[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        i, j = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((n, COLUMNS), np.float32)
        part[owner[i:j], column[i:j] - start] = 1
        shared += part @ part.T
    return shared


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """For each member the number of its partners here, and the smallest member it is joined with."""
    _, once = np.unique(table["member"].to_numpy(), return_index=True)
    table = table.take(pa.array(once))  # in the order of members
    size, part = table["n_shingles"].to_numpy(), table["part"].to_numpy()
    shared = _shared(table["shingles"].combine_chunks())
    linked = 100 * shared >= percent * (size[:, None] + size[None] - shared)
    np.fill_diagonal(linked, False)
    if part.min() < part.max():
        linked &= part[:, None] != part[None]  # each part is compared with itself elsewhere
    new = linked & (_shared(table["earlier"].combine_chunks()) == 0)
    least = np.arange(len(size))
    for i in range(len(size)):
        if least[i] == i:  # not reached from a smaller member
            front = np.array([i])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (least > i))
                least[front] = i
    member = table["member"].to_numpy()
    return pa.table({"member": member, "joined": member[least], "links": new.sum(axis=1).astype(np.int64)})


def compare_regions(regions: DataFrame, percent: int, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """Compare all members of each region; see ``_compare`` for what comes back."""
    counted = regions.groupBy("region").agg(F.ceil(F.sum(F.col("n_shingles") + MEMBER_SHINGLES) / part_shingles).cast("int").alias("parts"))
    several = stored(counted.where("parts > 1"), "regions")
    own = F.pmod(F.xxhash64("member"), F.col("parts")).cast("int").alias("part")
    dealt = regions.join(_copied(several, several.count()), "region", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).select("*", own)
    dealt = dealt.select(
        "region", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "part", "member", "n_shingles", "shingles", "earlier",
    ).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    # the parts of a large region go to different tasks
    dealt = dealt.repartition("region", "low", "high")
    return dealt.groupBy("region", "low", "high").applyInArrow(lambda table: _compare(table, percent), "member long, joined long, links long")


def similar_documents(
    docs: DataFrame,
    keep: list[str],
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    region_members: int = REGION_MEMBERS,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Which documents share at least ``percent`` of all their distinct shingles.

    Returns for every document the struct ``row`` with the columns ``keep``,
    ``n_shingles``, ``shingle_set`` (equal for documents with the same
    shingles), ``n_links`` (how many other sets it is similar to) and
    ``component_id`` (the smallest id that links of any length lead to).

    Words are separated by white space and compared without regard to the case
    of A-Z. A text of fewer words than a shingle is one shingle. A null or
    empty text has none, is similar to nothing and has its own id as
    ``component_id``. Null ids are passed over when the smallest is taken.
    """
    key = F.xxhash64(F.col(id), F.col(text))
    keyed = docs.select(F.struct(*(F.col(f"`{name}`") for name in keep)).alias("row"), F.col(id).alias("id"), key.alias("key"), F.col(text).alias("text"))
    summed = stored(annotate(keyed, ["row", "id", "key"], "text", _summaries(shingle_words), SUMMARY).select(
        "row.row", "row.id", "row.key", "n_shingles", "shingle_set",
    ), "summaries")
    found = summed.where("shingle_set IS NOT NULL")
    sets = stored(found.groupBy(F.col("shingle_set").alias("member")).agg(
        F.first("n_shingles").alias("n_shingles"), F.min("id").alias("first_id"), F.min("key").alias("key"),
    ), "summaries")

    # read from the texts once more, since storing these hashes takes half as much room as the texts
    sample = annotate(keyed, [], "text", _sets(shingle_words, SAMPLED_HASHES), SHINGLES).select("member", F.explode("shingles").alias("shingle"))
    keys = stored(_may_have_partners(sets, _occurrences(sample), percent).select("key"), "summaries")
    if keys.count() <= COPIED_KEYS:
        keys = F.broadcast(keys)  # else all texts are shuffled to find these
    texts = keyed.select("key", "text").join(keys, "key", "left_semi")
    full = stored(annotate(texts, [], "text", _sets(shingle_words), SHINGLES).select("member", F.size("shingles").alias("n_shingles"), "shingles"), "shingles")
    every = full.select("member", F.explode("shingles").alias("shingle"))
    occurrences = stored(_occurrences(every), "shingles")
    frequent = _most_frequent(occurrences)
    names = stored(_may_have_partners(full.select("member", "n_shingles").distinct(), occurrences, percent).select("member"), "shingles")
    if names.count() <= COPIED_KEYS:
        names = F.broadcast(names)
    likely = stored(full.join(names, "member", "left_semi"), "shingles")  # repeated rows give a set more than once

    regions = divide_regions(stored(_first_regions(likely, frequent, percent), "regions"), percent, region_members)
    compared = stored(compare_regions(regions, percent, part_shingles), "links")
    links = compared.groupBy("member").agg(F.sum("links").alias("n_links"))
    groups = connected_components(compared.where("joined < member").select("member", "joined"))
    groups = sets.join(groups.withColumnRenamed("node", "member"), "member", "left").select(
        "member", "first_id", F.coalesce("component", "member").alias("component"),
    )
    least = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = groups.join(least, "component").join(links, "member", "left").select(F.col("member").alias("shingle_set"), "component_id", "n_links")
    return summed.join(known, "shingle_set", "left").select(
        "row", "n_shingles", "shingle_set", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("shingle_set").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )
