"""A tree of digests over a table, and proofs that records belong to it.

The records of each group (such as a language) are the leaves of a binary tree
in the order of their ids, and the roots of these trees are the leaves of one
more. Every node is the digest of its children, so the last root changes with
any record.

Records are proved partition by partition. What all records of a partition can't
work out themselves is a small set of nodes, each of which is fetched once
however many records need it. From these and its leaves a partition derives the
nodes between, and then writes out the proof of every single record.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import stored
from tessera.operators.ordering import with_positions

PARTITION_BITS = 12
TOP = -1  # the tree of the groups' roots; the groups' own trees count from 0

NODES = "tree long, size long, height int, index long, digest string"


class Manifest(NamedTuple):
    """Leaves with their places, the nodes above them, and the digest of everything."""

    leaves: DataFrame  # row, tree, size (leaves of the tree), index, digest
    nodes: DataFrame
    trees: int
    root: str | None  # null for an empty table
    partition_bits: int  # a task takes 2 ** partition_bits neighbours at a time


def record_digest(*columns: str) -> Column:
    """SHA-256 of a record: each value with its length in bytes, so that no two records read alike."""
    text = [F.col(f"`{name}`").cast("string") for name in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _parents(digests: list[str]) -> list[str]:
    return [_digest(*digests[i:i + 2]) for i in range(0, len(digests), 2)]


def _above(table: pa.Table, levels: int) -> pa.Table:
    """The nodes that neighbours have above them on some levels, or up to the root."""
    order = np.argsort(table["index"].to_numpy())
    digests = table["digest"].take(pa.array(order)).to_pylist()
    tree, size, height, index = (table[name][int(order[0])].as_py() for name in ("tree", "size", "height", "index"))
    found = []
    for _ in range(levels):
        if size == 1:
            break
        digests, size, height, index = _parents(digests), (size + 1) // 2, height + 1, index // 2
        found.append(pa.table({
            "tree": pa.array([tree] * len(digests), pa.int64()),
            "size": pa.array([size] * len(digests), pa.int64()),
            "height": pa.array([height] * len(digests), pa.int32()),
            "index": pa.array(np.arange(index, index + len(digests))),
            "digest": digests,
        }))
    return pa.concat_tables(found)


def _grow(leaves: DataFrame, size: int, bits: int) -> DataFrame:
    """All nodes of trees with at most ``size`` leaves each, the leaves included."""
    level, every, height = leaves, leaves, 0
    while size > 1:
        blocks = level.where("size > 1").withColumn("block", F.shiftright("index", bits))
        above = stored(blocks.groupBy("tree", "block").applyInArrow(lambda table: _above(table, bits), NODES), "merkle")
        every = every.union(above)
        height += bits
        level, size = above.where(F.col("height") == height), -(-size >> bits)
    return every


def build_manifest(records: DataFrame, digest: str, group: str, order: list[str], keep: list[str], partition_bits: int = PARTITION_BITS) -> Manifest:
    """Trees over ``records``, whose column ``digest`` holds their digests.

    Groups come in ascending order with null first, records of a group in that
    of the columns ``order`` and then of their digests, so that repeated ids
    have a defined place too. Each further level joins two neighbours; a last
    one without a neighbour is digested alone.
    """
    rows = records.select(F.struct(*(F.col(f"`{name}`") for name in keep)).alias("row"), F.col(group).alias("group"), F.col(digest).alias("digest"), *(
        F.col(name).alias(f"order_{i}") for i, name in enumerate(order)
    ))
    by = ["group", *(f"order_{i}" for i in range(len(order))), "digest"]
    placed = with_positions(rows, by, "position", start=0).select("position", "row", "group", "digest")
    groups = placed.groupBy("group").agg(F.min("position").alias("start"), F.count("*").alias("size"))
    groups = stored(with_positions(groups, ["start"], "tree", start=0), "merkle")
    at = groups.withColumnRenamed("group", "of")
    leaves = stored(placed.join(at, F.col("group").eqNullSafe(F.col("of"))).select(
        "row", "tree", "size", (F.col("position") - F.col("start")).alias("index"), "digest",
    ), "merkle")
    counts = groups.agg(F.count("*").alias("trees"), F.max("size").alias("largest")).first()
    trees = counts["trees"]

    own = _grow(leaves.select("tree", "size", F.lit(0).alias("height"), "index", "digest"), counts["largest"] or 0, partition_bits)
    roots = own.where("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), F.lit(0).alias("height"), F.col("tree").alias("index"), "digest")
    top = _grow(stored(roots, "merkle"), trees, partition_bits)
    root = top.where("size = 1").first()
    return Manifest(leaves, own.union(top), trees, root and root["digest"], partition_bits)


def missing_nodes(known: np.ndarray, size: int) -> list[tuple[int, np.ndarray]]:
    """For each height the nodes needed to get from some leaves to the root, besides those that follow from them.

    ``known`` holds the leaves' places in ascending order, ``size`` is the number of all leaves.
    """
    needed = []
    while size > 1:
        beside = known ^ 1
        needed.append((len(needed), np.setdiff1d(beside[beside < size], known)))
        known, size = np.unique(known >> 1), (size + 1) // 2
    return needed


def _climb(known: np.ndarray, digests: list[str], size: int, fetched: dict[tuple[int, int], str]) -> tuple[list[tuple[pa.Array, pa.Array]], str]:
    """What stands before and after each leaf's ancestor at every height, and the root."""
    steps, at = [], known
    while size > 1:
        have = dict(zip(known.tolist(), digests))
        for i in (known ^ 1).tolist():
            if i < size and i not in have:
                have[i] = fetched[len(steps), i]
        places = np.array(sorted(have))
        level = pa.array([*(have[i] for i in places.tolist()), ""])
        beside = np.where((at ^ 1) < size, np.searchsorted(places, at ^ 1), len(places))
        steps.append(tuple(level.take(pa.array(np.where(at & 1 == side, beside, len(places)))) for side in (1, 0)))
        known = np.unique(places >> 1)
        digests = [_digest(have[i], have.get(i + 1, "")) for i in (2 * known).tolist()]
        at, size = at >> 1, (size + 1) // 2
    return steps, digests[0]


def prove(manifest: Manifest, chosen: Column | None = None) -> DataFrame:
    """A proof for every record, or those that ``chosen`` (on ``row``) picks.

    Returns ``row``, ``digest``, ``subroot`` (the root of the record's group)
    and ``steps``: for each level up to the last root, what is digested
    ``before`` and ``after`` the node below; one or both are empty.
    """
    leaves = manifest.leaves if chosen is None else manifest.leaves.where(chosen)
    leaves = leaves.withColumn("block", F.shiftright("index", manifest.partition_bits))
    trees = manifest.trees

    def missing(table: pa.Table) -> pa.Table:
        tree, block, size = (table[name][0].as_py() for name in ("tree", "block", "size"))
        own = missing_nodes(np.sort(table["index"].to_numpy()), size)
        rows = [(tree, block, of, height, i) for of, needed in ((tree, own), (TOP, missing_nodes(np.array([tree]), trees))) for height, at in needed for i in at.tolist()]
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["to_tree", "to_block", "tree", "height", "index"])

    places = leaves.select("tree", "block", "size", "index")
    needed = stored(places.groupBy("tree", "block").applyInArrow(missing, "to_tree long, to_block long, tree long, height int, index long"), "merkle")
    # whole partitions need nothing below their own height, so most nodes are passed over
    lowest = needed.where(F.col("tree") != TOP).agg(F.min("height")).first()[0]
    nodes = manifest.nodes.where((F.col("tree") == TOP) | (F.col("height") >= F.lit(lowest)))
    fetched = stored(needed.join(nodes, ["tree", "height", "index"]).select("to_tree", "to_block", "tree", "height", "index", "digest"), "merkle")

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        own = own.sort_by("index")
        nodes: dict[bool, dict[tuple[int, int], str]] = {True: {}, False: {}}
        for tree, height, index, digest in zip(*(others[name].to_pylist() for name in ("tree", "height", "index", "digest"))):
            nodes[tree == TOP][height, index] = digest
        steps, subroot = _climb(own["index"].to_numpy(), own["digest"].to_pylist(), own["size"][0].as_py(), nodes[False])
        above, _ = _climb(np.array([own["tree"][0].as_py()]), [subroot], trees, nodes[True])
        n = own.num_rows
        steps += [tuple(pa.array(side.to_pylist() * n) for side in step) for step in above]
        by_row = pa.array(np.arange(len(steps) * n).reshape(-1, n).T.ravel())
        sides = [pa.concat_arrays([step[k] for step in steps]).take(by_row) if steps else pa.array([], pa.string()) for k in (0, 1)]
        offsets = pa.array(np.arange(n + 1) * len(steps), pa.int32())
        proofs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, ["before", "after"]))
        return pa.table({"row": own["row"], "digest": own["digest"], "subroot": [subroot] * n, "steps": proofs})

    schema = f"row {leaves.schema['row'].dataType.simpleString()}, digest string, subroot string, steps array<struct<before: string, after: string>>"
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("to_tree", "to_block")).applyInArrow(expand, schema)


def folded(digest: Column, steps: str = "steps") -> Column:
    """The root that follows from a record's digest and its proof."""
    return F.aggregate(steps, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def proof_digest(steps: str = "steps") -> Column:
    """Digest of all that a proof holds, from the record upwards."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)
