import random

import pyarrow as pa

from tessera.llm.decontaminate import find_benchmark_passages, is_contaminated, remove_contaminated, remove_passages, scan, window_tables
from tessera.llm.words import ALPHANUMERIC, split_words
from tests.llm.conftest import LOWER, re

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(docs, items, n):
    windows = {}
    for item, text in items:
        words = WORDS.findall((text or "").translate(LOWER))
        size = min(n, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, met = WORDS.findall((text or "").translate(LOWER)), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    met |= ids
        out.append((doc, len(words), sorted(hit), {str(i) for i in met if i is not None}))
    return out


def found(docs, items, spark, **options):
    df = find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"), ["doc_id"], **options
    )
    return sorted((r.row.doc_id, r.n_words, list(r.hit_words), set(r["items"])) for r in df.collect())


def test_matches_every_window_in_one_block_or_many(spark):
    rng = random.Random(3)
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(["a", "B", "cé", "9"]) for _ in range(n))
    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(3, "a b"), (None, "9 9 a"), (20, None), (21, "!?")]
    docs = [(i, text(rng.randint(0, 40))) for i in range(60)] + [(60, None), (61, ""), (61, "")]
    want = sorted(brute(docs, items, 4))
    assert found(docs, items, spark, window_words=4) == want
    assert found(docs, items, spark, window_words=4, block_bytes=60) == want


def test_removes_documents_or_passages(spark, odd_docs):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, f"Begin {passage}, end"), (2, "x " * 300 + passage), (3, None)], "doc_id int, text string")
    bench = spark.createDataFrame([(1, passage.upper())], "item_id int, text string")
    assert sorted(r.doc_id for r in remove_contaminated(docs, bench).collect()) == [2, 3]
    assert {r.doc_id: r.text for r in remove_passages(docs, bench).collect()} == {1: "Begin , end", 2: "x " * 300, 3: None}
    assert remove_contaminated(odd_docs, bench).columns == odd_docs.columns
    assert remove_contaminated(odd_docs, bench.limit(0)).count() == odd_docs.count()


def test_a_twentieth_of_the_words_is_enough(spark):
    rows = spark.createDataFrame([(20, [1]), (21, [1]), (0, [])], "n_words long, hit_words array<int>")
    assert [r[0] for r in rows.select(is_contaminated()).collect()] == [True, False, False]


def test_a_passage_shared_by_many_items_is_one_entry():
    shared = " ".join(f"w{k}" for k in range(30))
    items = [f"{shared} own{i}" for i in range(500)] + [shared, "short one", "short one"]
    (short, long) = window_tables(items)
    assert (len(short.hash), len(long.hash)) == (1, 18 + 500)
    hit, met = scan(split_words(pa.array([f"x {shared} y", "a short one", f"{shared} own7", "w1 w2"]), ALPHANUMERIC), [short, long])
    assert met == [set(range(501)), {501, 502}, set(range(501)), set()]
    assert hit.tolist() == [False, *[True] * 30, False, False, True, True, *[True] * 31, False, False]
