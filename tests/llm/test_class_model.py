import math
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import class_model
from tessera.llm.class_model import exchange_classes, language_scores
from tests.llm.conftest import ODD_TEXTS, plain_words


def test_exchange_finds_alternating_classes():
    rng = np.random.default_rng(0)
    side = rng.integers(0, 2, 30)
    pairs = np.where(side[:, None] != side[None], rng.integers(20, 40, (30, 30)), 0)
    of = exchange_classes(pairs.astype(float), classes=2)
    assert (of == side).all() or (of != side).all()


@pytest.mark.parametrize("head", [1000, 2])
def test_scores_add_up(spark, odd_docs, monkeypatch, head):
    """Counts match plain ones, and the words that can follow share a probability of one."""
    monkeypatch.setattr(class_model, "HEAD_WORDS", head)
    train = ["a b a b a c", "b a b", "A a d", None]
    counts = Counter(w for t in train for w in [*plain_words(t), "\n"])
    total = counts.total() + 0.1 * (len(counts) + 1)
    # one more word after the same beginning; "new" stands for all unknown words
    texts = ["a b " + w for w in ("a", "b", "c", "d", "new")] + ["a b"] + ODD_TEXTS
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    found = {r.row.doc_id: r for r in language_scores(frame(texts), frame(train), ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        tokens = [*plain_words(text), "\n"]
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(t in counts for t in tokens), counts.total())
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / total) for t in tokens))
        assert found[i].score < 0


def test_without_training_texts(spark, odd_docs):
    rows = language_scores(odd_docs, odd_docs.limit(0), ["doc_id"]).collect()
    assert len(rows) == odd_docs.count() and all(r.n_known == 0 == r.train_tokens and r.score <= 0 for r in rows)


def order_scores(spark, head, monkeypatch):
    """Scores of three made-up texts after training on texts in which words of two kinds alternate."""
    rng = np.random.default_rng(1)
    word = lambda side: f"{side}{int(300 * rng.random() ** 3)}"
    train = [" ".join(word("ab"[k % 2]) for k in range(40)) for _ in range(150)]
    texts = ["a1 b2 a3 b4 a5 b6", "a1 a3 a5 b2 b4 b6", "a211 b222 a233 new"]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    monkeypatch.setattr(class_model, "FIRST_WORDS", 20)
    monkeypatch.setattr(class_model, "HEAD_WORDS", head)
    found = {r.row.doc_id: r.score for r in language_scores(frame(texts), frame(train), ["doc_id"]).collect()}
    return [found[i] for i in range(len(texts))]


def test_words_outside_the_first_exchange_are_classed_by_their_neighbours(spark, monkeypatch):
    alternating, sorted_words, _ = order_scores(spark, 1000, monkeypatch)
    assert alternating > sorted_words + 1


@pytest.mark.parametrize("head", [150, 60])
def test_scores_do_not_depend_on_where_words_are_looked_up(spark, monkeypatch, head):
    assert order_scores(spark, head, monkeypatch) == pytest.approx(order_scores(spark, 1000, monkeypatch))


def test_pairs_are_moved_once_for_each_rare_word(spark):
    """Words up to 9 are held; of the others, 20 and 30 are known, repeated pairs too."""
    pairs = [(1, 20), (1, 20), (20, 2), (3, 99), (99, 9), (20, 30), (30, 99)]
    others = spark.createDataFrame([(20, 5, 3), (30, 6, 1)], "word long, class int, count long")
    joined = class_model._joined(spark.createDataFrame(pairs, "before long, word long"), others, 9)
    known = {20: (5, 3), 30: (6, 1)}
    expected = [(b, w, known.get(b, [None])[0], *known.get(w, (None, None))) for b, w in pairs]
    assert sorted(map(str, joined.select("before", "word", "before_class", "word_class", "word_count").collect())) == sorted(
        f"Row(before={b}, word={w}, before_class={x}, word_class={y}, word_count={n})" for b, w, x, y, n in expected
    )
    parts = joined._jdf.queryExecution().optimizedPlan().children()
    assert [parts.apply(k).toString().count("Join LeftOuter") for k in range(parts.size())] == [1, 2]


def test_counts_come_with_the_classes():
    """A word seen after class 1 three times and before class 2 twice, and one seen only after an end."""
    after, before = [3 * 2 * class_model.WIDTH + 1], [2 * 2 * class_model.WIDTH + class_model.WIDTH + 2]
    ended = [2 * class_model.WIDTH + class_model.END_CLASS]
    seen = [[np.array(part).tobytes() for part in parts] for parts in ([after, before], [ended])]
    batch = pa.RecordBatch.from_arrays([pa.array([70, 80]), pa.array(seen, pa.list_(pa.binary()))], ["word", "seen"])
    (dealt,) = class_model._dealt(np.ones((class_model.WIDTH, class_model.WIDTH)))([batch])
    assert dealt.select(["word", "count"]).to_pylist() == [{"word": 70, "count": 3}, {"word": 80, "count": 1}]


def test_neighbours_are_counted_in_little_memory():
    """Made-up numbers of six million words: a task adds up a bounded part of them at a time."""
    rng = np.random.default_rng(2)
    of = rng.integers(0, class_model.CLASSES, 1001).astype(np.int32)
    slices = [rng.integers(0, 1000, 500_000).astype(np.int32) for _ in range(12)]
    batches = (pa.RecordBatch.from_arrays([pa.array([part.tobytes()])], ["tokens"]) for part in slices)
    tracemalloc.start()
    try:
        found = 0
        for batch in class_model._neighbours(class_model._packed_pairs, SimpleNamespace(value=of))(batches):
            found += sum((np.frombuffer(seen, np.int64) // (2 * class_model.WIDTH)).sum() for seen in batch.column(1).to_pylist())
        assert found == 2 * 6_000_000  # each pair counts for both of its words
        assert tracemalloc.get_traced_memory()[1] < 200 << 20
    finally:
        tracemalloc.stop()
