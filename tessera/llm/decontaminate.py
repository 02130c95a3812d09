"""Find and remove benchmark passages in training documents.

The benchmark's word windows are broadcast as a compact sorted hash table,
every document is scanned against it, and each hit is confirmed on the words
themselves. The windows are dealt into blocks of bounded size: a benchmark of
any length is scanned block by block, never broadcast as a whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import annotate, ragged
from tessera.llm.words import ALPHANUMERIC, Words, split_words, windows
from tessera.session import cut_lineage

WINDOW_WORDS = 13
BLOCK_BYTES = 64 << 20  # benchmark text in one broadcast; its table takes about five times as much in each Python worker

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_words", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])


class WindowTable(NamedTuple):
    """Different windows of one length, sorted by hash.

    ``text[start:end]`` are a window's words, joined by blanks, and
    ``items[owners]`` the items that have it.
    """

    words: int
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    owners: np.ndarray
    items: list[tuple[int, ...]]
    text: bytes


def _merged(hashes: np.ndarray, item: np.ndarray, words: Callable[[int], bytes], items: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, ...]]]:
    """The first row of each different window, where its items are listed, and the lists.

    Items often share a long passage. All its windows then have one list, so a
    text that holds the passage is compared once, not once for every item.
    """
    lists = {(i,): i for i in range(items)}
    first, owners = np.ones(len(hashes), bool), item.copy()
    start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    end = np.append(start[1:], len(hashes))
    for i, j in zip(start[end - start > 1].tolist(), end[end - start > 1].tolist()):
        rows = defaultdict(list)
        for row in range(i, j):
            rows[words(row)].append(row)
        first[i:j] = False
        for same in rows.values():
            first[same[0]] = True
            owners[same[0]] = lists.setdefault(tuple(sorted({*item[same].tolist()})), len(lists))
    return np.flatnonzero(first), owners[first], list(lists)


def _joined(words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words joined by blanks, and where each begins and ends."""
    length = words.end - words.start
    end = np.cumsum(length + 1) - 1
    start = end - length
    flat = np.full(int(end[-1]) + 1 if len(end) else 0, 0x20, np.uint8)
    if len(flat):
        source = np.arange(len(flat)) - np.repeat(start - words.start, length + 1)
        word = np.ones(len(flat), bool)
        word[end] = False
        flat[word] = words.data[source[word]]
    return flat.tobytes(), start, end


def window_tables(texts: list[str | None], n: int = WINDOW_WORDS) -> list[WindowTable]:
    """The windows of benchmark texts: runs of ``n`` words, or all words of a shorter text."""
    words = split_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
    text, start, end = _joined(words)
    size = np.diff(words.first)
    tables = []
    for length in sorted({n, *size[(size > 0) & (size < n)].tolist()}):
        at, hashes = windows(words, length)
        item = np.searchsorted(words.first, at, "right") - 1
        used = size[item] == length if length < n else slice(None)
        at, hashes, item = at[used], hashes[used], item[used]
        if len(at):
            order = np.argsort(hashes, kind="stable")
            at, hashes = at[order], hashes[order]
            low, high = start[at], end[at + length - 1]
            rows, owners, items = _merged(hashes, item[order].astype(np.int32), lambda row: text[low[row]:high[row]], len(texts))
            tables.append(WindowTable(length, hashes[rows], low[rows], high[rows], owners, items, text))
    return tables


def _same_words(words: Words, at: int, table: WindowTable, row: int) -> bool:
    """Whether the window at word ``at`` has the very words of a table row."""
    wanted = table.text[table.start[row]:table.end[row]]
    last = at + table.words
    if words.end[last - 1] - words.start[at] == len(wanted) and words.text(at, last) == wanted:
        return True
    return b" ".join(words.text(k, k + 1) for k in range(at, last)) == wanted


def scan(words: Words, tables: list[WindowTable]) -> tuple[np.ndarray, list[set[int]]]:
    """Which words lie in a benchmark window, and the items met in each text."""
    covered = np.zeros(len(words.hash) + 1, np.int64)
    met: list[set[int]] = [set() for _ in range(len(words.first) - 1)]
    for table in tables:
        at, hashes = windows(words, table.words)
        low = np.searchsorted(table.hash, hashes, "left")
        found = np.flatnonzero(table.hash[np.minimum(low, len(table.hash) - 1)] == hashes)
        owner = np.searchsorted(words.first, at[found], "right") - 1
        high = np.searchsorted(table.hash, hashes[found], "right")
        lists: dict[int, set[int]] = defaultdict(set)
        for first, text, i, j in zip(at[found].tolist(), owner.tolist(), low[found].tolist(), high.tolist()):
            if same := [row for row in range(i, j) if _same_words(words, first, table, row)]:
                covered[first] += 1
                covered[first + table.words] -= 1
                lists[text].update(table.owners[same].tolist())
        for text, numbers in lists.items():
            met[text].update(*(table.items[k] for k in numbers))
    return np.cumsum(covered[:-1]) > 0, met


def _scanner(block) -> Callable:
    """What a task does with one broadcast block of windows."""

    def begin():
        tables, names = block.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            words = split_words(texts, ALPHANUMERIC)
            hit, met = scan(words, tables)
            at = np.flatnonzero(hit)
            owner = np.searchsorted(words.first, at, "right") - 1
            items = [sorted({names[i] for i in of if names[i] is not None}) for of in met]
            return [
                pa.array(np.diff(words.first)),
                ragged(pa.array((at - words.first[owner]).astype(np.int32)), np.bincount(owner, minlength=len(texts))),
                pa.array(items, pa.list_(pa.string())),
            ]

        return compute

    return begin


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Benchmark windows in whole documents.

    Returns for every document the struct ``row`` with the columns ``keep``,
    ``n_words``, ``hit_words`` (ascending numbers, from 0, of the words that
    lie in a window) and ``items`` (ids of the items met).

    Words are runs of digits, letters and non-ASCII characters, compared
    without regard to the case of A-Z. A null or empty text has no words; a
    benchmark text without words matches nothing; an item without an id marks
    words but isn't listed. Repeated items count once. An empty benchmark
    leaves every document clean.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    blocks = max(1, -(-size // block_bytes))

    def scanned(df: DataFrame, columns: list[str], k: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()  # about block_bytes of text
        block = spark.sparkContext.broadcast((window_tables([r["text"] for r in rows], window_words), [r["id"] for r in rows]))
        return annotate(df, columns, text, _scanner(block), HITS)

    if blocks == 1:
        return scanned(docs, keep, 0)
    found = cut_lineage(scanned(docs, [*dict.fromkeys([*keep, text])], 0))
    for k in range(1, blocks):
        before = found.select("row", "hit_words", "items", F.col("row")[text].alias(text))
        after = scanned(before, ["row", "hit_words", "items"], k)
        found = cut_lineage(after.select(
            F.col("row.row").alias("row"),
            "n_words",
            F.array_sort(F.array_union("row.hit_words", "hit_words")).alias("hit_words"),
            F.array_union("row.items", "items").alias("items"),
        ))
    return found.withColumn("row", F.struct(*(F.col("row")[name].alias(name) for name in keep)))


def is_contaminated(n_words: str = "n_words", hit_words: str = "hit_words", one_in: int = 20):
    """At least one word in ``one_in`` lies in a benchmark window."""
    hits = F.size(hit_words)
    return (hits > 0) & (hits * one_in >= F.col(n_words))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that aren't contaminated, unchanged."""
    found = find_benchmark_passages(docs, benchmark, docs.columns, text)
    return found.where(~is_contaminated()).select("row.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """All documents, with the words of benchmark passages cut out of their texts.

    What stands between two words of a passage goes with them. A null text
    stays null.
    """

    def begin():
        def compute(texts: pa.Array, hits: pa.Array) -> list[pa.Array]:
            return [pa.array([_cut(t, h) for t, h in zip(texts.to_pylist(), hits.to_pylist())], pa.string())]

        return compute

    found = find_benchmark_passages(docs, benchmark, docs.columns, text)
    flat = found.select("row", "hit_words", F.col("row")[text].alias("text"))
    cut = annotate(flat, ["row"], "text", begin, T.StructType([T.StructField("rest", T.StringType())]), ("hit_words",))
    return cut.select(*((F.col("rest") if name == text else F.col("row.row")[name]).alias(name) for name in docs.columns))


def _cut(text: str | None, hits: list[int]) -> str | None:
    if not hits:
        return text
    raw = text.encode()
    words = split_words(pa.array([text]), ALPHANUMERIC)
    parts, done = [], 0
    for run in np.split(np.array(hits), np.flatnonzero(np.diff(hits) > 1) + 1):
        parts.append(raw[done:words.start[run[0]]])
        done = words.end[run[-1]]
    return b"".join([*parts, raw[done:]]).decode()
