import os
import random
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import metric_join
from tessera.llm.metric_join import _first_regions, _most_frequent, _occurrences, similar_documents
from tests.llm.test_near_duplicates import shingles


def compared_in_pairs(docs, percent=80):
    """Number of shingles, of other similar sets, and smallest linked id of each document, comparing all pairs."""
    sets = [shingles(text) for _, text in docs]
    different = list(dict.fromkeys(s for s in sets if s))
    partners = {s: [t for t in different if t != s and 100 * len(s & t) >= percent * len(s | t)] for s in different}
    group = {s: i for i, s in enumerate(different)}
    for s in different:
        for t in partners[s]:
            old, new = group[t], group[s]
            group = {u: new if g == old else g for u, g in group.items()}
    least = {}
    for (id, _), s in zip(docs, sets):
        if s and id is not None:
            least[group[s]] = min(id, least.get(group[s], id))
    return sorted(((id, len(s), len(partners[s]) if s else 0, least.get(group[s]) if s else id) for (id, _), s in zip(docs, sets)), key=str)


def rows(found):
    return sorted(((r.row.doc_id, r.n_shingles, r.n_links, r.component_id) for r in found.collect()), key=str)


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(60)]  # common to texts that have nothing else in common
    docs = []
    for family in range(8):  # copies with ever more words replaced, around the limit of similarity
        base = [f"v{rng.randrange(10**6)}" for _ in range(90)] + passage * (family % 2)
        for _ in range(30):
            copy = list(base)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(len(base))] = f"v{rng.randrange(10**6)}"
            docs.append(" ".join(copy))
    docs += [" ".join([*(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(25))), *passage]) for _ in range(60)]
    docs += [docs[0], docs[0].upper(), "one two", "ONE  two", "one", "", None, " \n"]
    rng.shuffle(docs)
    docs = list(enumerate(docs))
    df = spark.createDataFrame(docs, "doc_id int, text string").repartition(3)
    expected = compared_in_pairs(docs)
    # small limits, so that regions are divided and compared in parts
    assert rows(similar_documents(df, ["doc_id"], region_members=20, part_shingles=5000)) == expected
    assert rows(similar_documents(df, ["doc_id"])) == expected


def test_odd_tables(spark, odd_docs):
    found = similar_documents(odd_docs, ["doc_id"])
    assert rows(found) == compared_in_pairs([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert similar_documents(odd_docs.limit(0), ["doc_id"]).count() == 0


def shingle_table(spark, sets):
    # made-up hashes, in ascending order as the real ones
    rows = [(member, len(shingles), [s << 32 for s in sorted(shingles)]) for member, shingles in sets.items()]
    return spark.createDataFrame(rows, "member long, n_shingles int, shingles array<long>")


def test_a_common_passage_brings_only_partners_together(spark):
    passage = set(range(30))  # these come first in the order of hashes
    sets = {i: passage | {1000 * (i // 2 + 1) + k for k in range(70)} | {10**6 + i} for i in range(80)}
    table = shingle_table(spark, sets)
    frequent = _most_frequent(_occurrences(table.select("member", F.explode("shingles").alias("shingle")), members=20))
    assert sorted(frequent) == [s << 32 for s in sorted(passage)]
    found = {(r.region, r.member) for r in _first_regions(table, frequent, 80).collect()}
    assert found == {(i - i % 2, i) for i in range(80)}


def test_texts_of_very_different_length_do_not_meet(spark):
    table = shingle_table(spark, {1: range(100), 2: range(1000), 3: range(1, 1001), 4: range(81)})
    found = {(r.region, r.member) for r in _first_regions(table, np.zeros(0, np.int64), 80).collect()}
    assert found == {(1, 1), (1, 4), (2, 2), (2, 3)}


def test_texts_without_partners_take_little_room(spark, monkeypatch):
    """What is stored of texts that have nothing in common is small beside the texts."""
    rng = random.Random(5)
    docs = [(i, " ".join(f"v{rng.randrange(10**9)}" for _ in range(2000))) for i in range(100)]
    tables = []

    def stored(df, name):
        tables.append(store(df, name))
        return tables[-1]

    store = metric_join.stored
    monkeypatch.setattr(metric_join, "stored", stored)
    found = similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), ["doc_id"])
    assert rows(found) == sorted(((i, 1996, 0, i) for i, _ in docs), key=str)
    size = sum(os.path.getsize(urlparse(file).path) for table in tables for file in table.inputFiles())
    assert size < sum(len(text) for _, text in docs) / 10
