"""Score texts with a class-based bigram model.

Exchange clustering puts words into classes so that the class of a word says most
about the class of the next. A text's probability is the product, over its words,
of the probability of the word's class after the class before it, and of the word
within its class.

The most frequent words are exchanged one by one, which gives the classes their
first shape. Then all words of the training texts are dealt to the classes in
parallel: each sweep counts the classes next to every word and moves the word
where these are most likely.

Frequent words, up to a fixed number, are copied to every task; counts and
classes of the others are joined to the places where they occur.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import stored
from tessera.llm.texts import annotate, ragged, slices
from tessera.llm.words import split_words, text_bytes

HEAD_WORDS = 1_000_000  # frequent words copied to every task, 20 bytes each
FIRST_WORDS = 1000  # exchanged one by one
CLASSES = 40
SWEEPS = 6
PARALLEL_SWEEPS = 3  # over all words
ADDED = 0.1  # to every count
FLUSH_WORDS = 2_000_000  # added up at a time in a task, with some 100 bytes each
FLUSH_PAIRS = 1_000_000  # in the same way
END = 0  # the token after the last word
END_CLASS, NO_CLASS, WIDTH = CLASSES, CLASSES + 1, CLASSES + 2  # unknown words have no class


class Head(NamedTuple):
    """Frequent words in order of their hashes, numbered by how frequent they are. The end has the number after the last."""

    words: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray  # by number, with the end


class ClassModel(NamedTuple):
    """Frequent words with their classes, and the tables to score with (log10)."""

    head: Head
    of: np.ndarray  # class of each number
    after: np.ndarray  # probability of a class (column) after another (row)
    class_logs: np.ndarray  # occurrences of all words of a class


def _counted(batches):
    """Word hashes and counts of a partition, with one end for each text."""
    hashes, counts, size = [], [], 0

    def flush():
        distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.bincount(at, np.concatenate(counts)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(total)], ["word", "count"])

    for batch in batches:
        for i, j in slices(batch, batch.column(0)):
            distinct, n = np.unique(split_words(batch.column(0).slice(i, j - i)).hash, return_counts=True)
            hashes += [distinct, np.array([END], np.uint64)]
            counts += [n, [j - i]]
            size += len(distinct) + 1
            if size > FLUSH_WORDS:
                yield flush()
                hashes, counts, size = [], [], 0
    if size:
        yield flush()


def _tokens(texts: pa.Array, head: Head):
    """Words of the texts, and all tokens with an end after each text: numbers of frequent words, hashes of others."""
    split = split_words(texts)
    number = split.hash.view(np.int64)
    if len(head.words):
        at = np.minimum(np.searchsorted(head.words, split.hash), len(head.words) - 1)
        number = np.where(head.words[at] == split.hash, head.numbers[at], number)
    return split, np.insert(number, split.first[1:], len(head.words))


def _before(tokens: np.ndarray, end: int) -> np.ndarray:
    """The token before each; texts begin after an end."""
    return np.concatenate([[end], tokens[:-1]])[:len(tokens)]


def _numbered(shared):
    """The tokens of each slice of texts as packed numbers, -1 for words that aren't held; and a row for each pair with such a word."""

    def number(batches):
        head = shared.value
        end = len(head.words)
        for batch in batches:
            for i, j in slices(batch, batch.column(0)):
                tokens = _tokens(batch.column(0).slice(i, j - i), head)[1]
                held = (tokens >= 0) & (tokens <= end)
                rare = ~(held & _before(held, True))
                before, word = _before(tokens, end)[rare], tokens[rare]
                packed = np.where(held, tokens, -1).astype(np.int32).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([packed]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())], ["tokens", "before", "word"])
                yield pa.RecordBatch.from_arrays([pa.nulls(len(word), pa.binary()), pa.array(before), pa.array(word)], ["tokens", "before", "word"])

    return number


def _joined(pairs: DataFrame, others: DataFrame, end: int) -> DataFrame:
    """Add ``before_class``, ``word_class`` and ``word_count`` of words that aren't copied to tasks; null for the rest.

    Few pairs have two such words. All others are moved once, to their one word.
    """
    rare = {name: ~F.col(name).between(0, end) for name in ("before", "word")}
    both = rare["before"] & rare["word"]

    def found(name: str) -> DataFrame:
        return others.select(F.col("word").alias(f"{name}_found"), F.col("class").alias(f"{name}_class"), F.col("count").alias(f"{name}_count"))

    one = pairs.where(~both).join(found("one"), F.when(rare["word"], F.col("word")).otherwise(F.col("before")) == F.col("one_found"), "left").select(
        *pairs.columns, F.when(rare["before"], F.col("one_class")).alias("before_class"),
        F.when(rare["word"], F.col("one_class")).alias("word_class"), F.when(rare["word"], F.col("one_count")).alias("word_count"),
    )
    two = pairs.where(both)
    for name in rare:
        two = two.join(found(name), F.col(name) == F.col(f"{name}_found"), "left")
    return one.union(two.select(one.columns))


def _classed(rare: DataFrame, others: DataFrame | None, end: int) -> DataFrame:
    """Pairs with the classes of words that aren't copied to tasks."""
    classes = ["before_class", "word_class"]
    if others is None:
        return rare.withColumns({name: F.lit(None).cast("int") for name in classes})
    return stored(_joined(rare, others, end).select("before", "word", *classes), "pairs")


def _packed_pairs(batches, of: np.ndarray):
    """Both tokens of each pair of held ones, and their classes, a slice of texts at a time."""
    for batch in batches:
        for packed in batch.column(0):
            word = np.frombuffer(packed.as_buffer(), np.int32)
            before = _before(word, len(of) - 1)
            both = (word >= 0) & (before >= 0)
            before, word = before[both], word[both]
            yield before, word, of[before], of[word]


def _rare_pairs(batches, of: np.ndarray):
    """The same for pairs with a word that isn't held, whose class was joined."""
    for batch in batches:
        before, word = (batch.column(k).to_numpy() for k in range(2))
        classes = []
        for token, found in ((before, batch.column(2)), (word, batch.column(3))):
            held = (token >= 0) & (token < len(of))
            classes.append(np.where(held, of[np.where(held, token, 0)], found.fill_null(NO_CLASS).to_numpy()))
        yield before, word, *classes


def _class_table(packed: DataFrame, rare: DataFrame, shared) -> np.ndarray:
    """How often each class (column) comes after each other (row)."""

    def counting(pairs):
        def count(batches):
            total = np.zeros(WIDTH * WIDTH, np.int64)
            for _, _, before, word in pairs(batches, shared.value):
                total += np.bincount(before * WIDTH + word, minlength=WIDTH * WIDTH)
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "count"])

        return count

    found = packed.mapInArrow(counting(_packed_pairs), "pair long, count long").union(rare.mapInArrow(counting(_rare_pairs), "pair long, count long"))
    found = found.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    table = np.zeros(WIDTH * WIDTH)
    table[found["pair"].to_numpy()] = found["count"].to_numpy()
    return table.reshape(WIDTH, WIDTH)


def _first_pairs(packed: DataFrame, first: int) -> np.ndarray:
    """How often each of the ``first`` words (column) comes after each other (row)."""

    def count(batches):
        total = np.zeros(first * first, np.int64)
        for batch in batches:
            for tokens in batch.column(0):
                word = np.frombuffer(tokens.as_buffer(), np.int32).astype(np.int64)
                before = _before(word, -1)
                both = (word >= 0) & (word < first) & (before >= 0) & (before < first)
                total += np.bincount(before[both] * first + word[both], minlength=first * first)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "count"])

    found = packed.mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    table = np.zeros(first * first)
    table[found["pair"].to_numpy()] = found["count"].to_numpy()
    return table.reshape(first, first)


def _neighbours(pairs, shared):
    """For each word in a part of a partition, how often each class comes before and after it, as packed numbers count * 2 * WIDTH + place."""

    def gathered(parts):
        before, word, before_class, word_class = (np.concatenate(side) for side in zip(*parts))
        at = np.concatenate([word, before]).astype(np.int64)
        names = None
        if len(at) and (at.min() < 0 or at.max() >= len(shared.value)):  # hashes
            names, at = np.unique(at, return_inverse=True)
        at *= 2 * WIDTH
        at[:len(word)] += before_class
        at[len(word):] += WIDTH + word_class
        key, times = np.unique(at, return_counts=True)
        word, place = np.divmod(key, 2 * WIDTH)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        start = (8 * np.append(first, len(key))).astype(np.int32)
        seen = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(start), pa.py_buffer(times * (2 * WIDTH) + place)])
        word = word[first] if names is None else names[word[first]]
        for i in range(0, len(word), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(word[i:i + 10_000]), seen.slice(i, 10_000)], ["word", "seen"])

    def gather(batches):
        parts, size = [], 0
        for part in pairs(batches, shared.value):
            parts.append(part)
            size += len(part[0])
            if size > FLUSH_PAIRS:
                yield from gathered(parts)
                parts, size = [], 0
        if size:
            yield from gathered(parts)

    return gather


def likeliest_classes(seen: np.ndarray, first: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class of each word in which the classes next to it are most likely.

    Word i has ``seen[first[i]:first[i + 1]]``, as ``_neighbours`` gives them.
    """
    own = table[:, :CLASSES] + ADDED, table[:CLASSES].T + ADDED
    logs = np.concatenate([np.log(part / part.sum(0)) for part in own])
    words = len(first) - 1
    times, place = np.divmod(seen, 2 * WIDTH)
    near = np.bincount(np.repeat(np.arange(words) * (2 * WIDTH), np.diff(first)) + place, times, words * 2 * WIDTH)
    return (near.reshape(words, 2 * WIDTH) @ logs).argmax(1)


def _dealt(table: np.ndarray):
    """The class of each word, and how often it occurs."""

    def deal(batches):
        for batch in batches:
            if batch.num_rows:
                offsets = batch.column(1).offsets.to_numpy()
                packed, start = text_bytes(batch.column(1).flatten().cast(pa.binary()))
                seen, first = packed.view(np.int64), start[offsets - offsets[0]] // 8
                classes = likeliest_classes(seen, first, table)
                times, place = np.divmod(seen, 2 * WIDTH)
                count = np.add.reduceat(times * (place < WIDTH), first[:-1])  # a word has one token before it wherever it occurs
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(classes.astype(np.int32)), pa.array(count)], ["word", "class", "count"])

    return deal


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each word, from the counts of one word (row) before another (column).

    Words start in classes by their order. In every sweep each word in turn
    goes to the class in which the classes say most about their successors.
    """
    n = len(pairs)
    classes = max(1, min(classes, n))
    of = np.arange(n) % classes
    member = np.eye(classes)[of]
    between = member.T @ pairs @ member

    def f(x):
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for w in range(n):
            old, own = of[w], pairs[w, w]
            to, back = pairs[w] @ member, pairs[:, w] @ member  # counts of the classes after and before the word
            to[old] -= own
            back[old] -= own
            between[old] -= to
            between[:, old] -= back
            between[old, old] -= own
            row, column = between.sum(1) + back, between.sum(0) + to  # these follow or precede the word in any class
            # information gained by adding the word to each class; only that class's row and column change
            gain = (f(between + to) - f(between)).sum(1) + (f(between + back[:, None]) - f(between)).sum(0)
            same = np.diag(between)
            gain += f(same + to + back + own) - f(same + to) - f(same + back) + f(same)
            gain -= f(row + to.sum() + own) - f(row) + f(column + back.sum() + own) - f(column)
            best = int(np.argmax(gain))
            if gain[best] <= gain[old] + 1e-9:
                best = old
            between[best] += to
            between[:, best] += back
            between[best, best] += own
            member[w, old], member[w, best] = 0, 1
            of[w] = best
            moved += best != old
        if not moved:
            break
    return of


def _train(texts: DataFrame, counts: DataFrame) -> tuple[ClassModel, int, int, DataFrame]:
    """The model, the number of training tokens, of distinct ones, and counts and classes of the words it doesn't hold."""
    context = texts.sparkSession.sparkContext
    sizes = counts.groupBy(F.floor(F.log2("count")).cast("int").alias("power")).agg(F.count("*").alias("words"), F.sum("count").alias("tokens")).collect()
    power, held = 0, 0  # the head is all words with at least 2 ** power occurrences
    for row in sorted(sizes, key=lambda row: -row["power"]):
        held += row["words"]
        if held > HEAD_WORDS:
            power = row["power"] + 1
            break
    frequent = (F.col("count") >= 2 ** power) | (F.col("word") == END)
    table = counts.where(frequent).toArrow()
    hashes, n = table["word"].to_numpy().view(np.uint64), table["count"].to_numpy()
    order = np.argsort(hashes)
    ends = n[hashes == END].sum()
    order = order[hashes[order] != END]
    hashes, n = hashes[order], n[order]
    by_count = np.lexsort((hashes, -n))
    numbers = np.empty(len(n), np.int64)
    numbers[by_count] = np.arange(len(n))
    head, end = Head(hashes, numbers, np.append(n[by_count], ends)), len(n)

    numbered = stored(texts.mapInArrow(_numbered(context.broadcast(head)), "tokens binary, before long, word long"), "tokens")
    packed = numbered.where("tokens IS NOT NULL").select("tokens")
    rare = numbered.where("tokens IS NULL").select("before", "word")
    first = min(end, FIRST_WORDS)
    start = _first_pairs(packed, first)
    of = np.full(end + 1, NO_CLASS, np.int32)
    of[:first] = exchange_classes(start)
    of[end] = END_CLASS

    dealt = None  # classes and counts of the other words
    for _ in range(PARALLEL_SWEEPS):
        shared = context.broadcast(of)
        classed = _classed(rare, dealt, end)
        table = _class_table(packed, classed, shared)
        seen = packed.mapInArrow(_neighbours(_packed_pairs, shared), "word long, seen binary").union(
            classed.mapInArrow(_neighbours(_rare_pairs, shared), "word long, seen binary")
        ).groupBy("word").agg(F.collect_list("seen").alias("seen"))
        found = stored(seen.mapInArrow(_dealt(table), "word long, class int, count long"), "classes")
        held = found.where(F.col("word").between(0, end - 1)).select("word", "class").toArrow()
        of = of.copy()
        of[held["word"].to_numpy()] = held["class"].to_numpy()
        if power:
            dealt = found.where(~F.col("word").between(0, end))
    table = _class_table(packed, _classed(rare, dealt, end), context.broadcast(of))
    in_class = table.sum(0)
    table[NO_CLASS] = in_class  # after an unknown word, classes are as frequent as anywhere
    possible = (in_class > 0) | (np.arange(WIDTH) >= END_CLASS)
    after = table + ADDED * possible
    after = np.log10(np.where(possible, after / after.sum(1, keepdims=True), 1))
    model = ClassModel(head, of, after, np.log10(np.maximum(in_class, 1)))
    total = sum(row["tokens"] for row in sizes)
    if dealt is None:
        dealt = counts.limit(0).withColumn("class", F.lit(0))
    return model, total, sum(row["words"] for row in sizes), dealt


_OTHERS = [("before", T.LongType()), ("word", T.LongType()), ("times", T.LongType())]
SCORED = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("known", T.LongType()),
    T.StructField("counts", T.DoubleType()), T.StructField("model", T.DoubleType()),
    T.StructField("others", T.ArrayType(T.StructType([T.StructField(*field) for field in [*_OTHERS, ("before_held", T.IntegerType()), ("word_held", T.IntegerType())]]))),
])


def _scorer(shared):
    def begin():
        model = shared.value
        end = len(model.head.words)
        count_logs = np.log10(model.head.counts + ADDED)
        within = np.log10(np.maximum(model.head.counts, 1)) - model.class_logs[model.of]
        within[end] = 0

        def compute(texts: pa.Array) -> list[pa.Array]:
            words, tokens = _tokens(texts, model.head)
            before = _before(tokens, end)
            n, size = len(texts), np.diff(words.first) + 1
            owner = np.repeat(np.arange(n), size)
            held, held_before = (tokens >= 0) & (tokens <= end), (before >= 0) & (before <= end)
            both = held & held_before
            logs, score = np.zeros(len(tokens)), np.zeros(len(tokens))
            logs[held], score[held] = count_logs[tokens[held]], within[tokens[held]]
            score[both] += model.after[model.of[before[both]], model.of[tokens[both]]]
            # pairs with a word that isn't held, each with the times it occurs in the text
            pairs = np.stack([owner, before, tokens], 1)[~both]
            pairs = pairs[np.lexsort(pairs.T[::-1])]
            once = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1))[:len(pairs)])
            pairs, times = pairs[once], np.diff(once, append=len(pairs))
            sides = [(side, (side >= 0) & (side <= end)) for side in pairs[:, 1:].T]
            classes = [pa.array(model.of[np.where(inside, side, 0)], pa.int32(), mask=~inside) for side, inside in sides]
            names = [pa.array(np.where(inside, end, side)) for side, inside in sides]  # of words that are held, only the class matters from here on
            others = pa.StructArray.from_arrays([*names, pa.array(times), *classes], SCORED["others"].dataType.elementType.names)
            return [
                pa.array(size),
                pa.array(np.bincount(owner, held & ((tokens != end) | (model.head.counts[end] > 0)), n).astype(np.int64)),
                pa.array(np.bincount(owner, logs, n)),
                pa.array(np.bincount(owner, score, n)),
                ragged(others, np.bincount(pairs[:, 0], minlength=n)),
            ]

        return compute

    return begin


def language_scores(docs: DataFrame, training: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Log10 probability of whole documents under a model learnt from other documents.

    Returns the struct ``row`` with the columns ``keep``; ``n_tokens``, words
    and one end; ``n_known``, those that occur in ``training``;
    ``train_tokens``; ``base_score``, the score by word counts alone with 0.1
    added to each; and ``score``, that of the class model.

    Words are separated by white space and compared without regard to the case
    of A-Z. Null and empty texts are an end alone, in training too. Without
    training texts all words are unknown.
    """
    texts = training.select(F.col(text).alias("text"))
    counts = texts.mapInArrow(_counted, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    counts = stored(counts, "words")
    model, total, distinct, others = _train(texts, counts)
    base = float(np.log10(total + ADDED * (distinct + 1)))

    shared = docs.sparkSession.sparkContext.broadcast(model)
    keyed = docs.withColumn("text key", F.xxhash64(text))
    scored = stored(annotate(keyed, [*keep, "text key"], text, _scorer(shared), SCORED), "scores")
    # equal texts have equal sums: look up the words of one of them
    missing = scored.where(F.size("others") > 0).groupBy(F.col("row")["text key"].alias("key")).agg(F.first("others").alias("others"))
    missing = _joined(missing.select("key", F.inline("others")), others, len(model.head.words))
    before, word = (F.coalesce(f"{name}_held", f"{name}_class", F.lit(NO_CLASS)) for name in ("before", "word"))
    move = F.element_at(F.lit(model.after.ravel().tolist()), before * WIDTH + word + 1)
    inside = F.when(F.col("word_count").isNotNull(), F.log10("word_count") - F.element_at(F.lit(model.class_logs.tolist()), word + 1)).otherwise(0.0)
    looked_up = F.col("word_held").isNull()
    missing = missing.groupBy("key").agg(
        F.sum(F.when(looked_up, F.col("times") * F.log10(F.coalesce("word_count", F.lit(0)) + F.lit(ADDED))).otherwise(0.0)).alias("logs"),
        F.sum(F.when(F.col("word_count").isNotNull(), F.col("times")).otherwise(0)).alias("found"),
        F.sum(F.col("times") * (move + inside)).alias("moves"),
    )
    logs, found, moves = (F.coalesce(name, F.lit(0)) for name in ("logs", "found", "moves"))
    return scored.join(missing, F.col("row")["text key"] == F.col("key"), "left").select(
        F.struct(*(F.col("row")[name].alias(name) for name in keep)).alias("row"),
        "n_tokens",
        (F.col("known") + found).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counts") + logs - F.col("n_tokens") * base).alias("base_score"),
        (F.col("model") + moves).alias("score"),
    )
