import math
import random
import re
from collections import Counter, defaultdict

from tessera.llm.queries import benchmark_search
from tessera.llm.ranked_search import ranked_search
from tests.llm.conftest import LOWER

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def every_score(docs, items, k=10):
    """Score each document for each item by the formula, one at a time."""
    counts = [(id, Counter(terms(text))) for id, text in docs if terms(text)]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    words = defaultdict(set)
    for item, text in items:
        words[item] |= set(terms(text))
    found = []
    for item, of in words.items():
        scored = []
        for id, c in counts:
            length = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in of if c[t]
            )
            if score > 0 and id is not None:
                scored.append((-score, id))
        found += [(item, rank, id, -score) for rank, (score, id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


def rows(found):
    return sorted(((r.item_id, r.rank, r.doc_id, r.score) for r in found.collect()), key=str)


def test_equals_scoring_every_document(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]

    def text(n):
        return " ".join(words[min(int(rng.paretovariate(0.6)), 300) - 1] for _ in range(n))

    docs = [(i, text(rng.randrange(1, 60))) for i in range(900)]
    docs += [(1000 + i, docs[3][1]) for i in range(40)]  # equal scores, more than are returned
    docs += [(2000, None), (2001, ""), (2002, "..."), (2003, "W1 w1, W2!"), (2004, "é漢字 w7"), (None, "w5 w250")]
    items = [(f"q{i}", text(12)) for i in range(25)] + [("copy", docs[3][1]), ("none", "unknown words"), ("null", None), ("q1", "w9 É漢字 é漢字"), (None, "w3")]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    items_df = spark.createDataFrame(items, "item_id string, text string")
    expected = every_score(docs, items)
    assert rows(ranked_search(docs_df, items_df)) == expected
    # many small segments, and searches in several blocks
    assert rows(ranked_search(docs_df, items_df, block_bytes=800, segment_entries=500)) == expected


def test_odd_tables(spark, odd_docs):
    items = spark.createDataFrame([("a", "one two"), ("a", "one two"), ("b", "")], "item_id string, text string")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = ranked_search(odd_docs, items)
    assert [(r.rank, r.score) for r in found.orderBy("rank").collect()] == [(rank, score) for _, rank, _, score in every_score(docs, [("a", "one two")])]
    assert ranked_search(odd_docs.limit(0), items).count() == 0
    assert ranked_search(odd_docs, items.limit(0)).count() == 0
    assert ranked_search(odd_docs.withColumn("doc_id", odd_docs.doc_id.cast("string")), items).count() == found.count()


def test_benchmark_items_find_documents(spark, small_dir):
    found = benchmark_search(spark, small_dir)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    assert rows(found) == every_score(docs, items)
