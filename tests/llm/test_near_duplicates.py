import itertools
import random

from tessera.llm.components import connected_components
from tessera.llm.near_duplicates import keep_one_of_each_group, near_duplicates
from tests.llm.conftest import plain_words


def shingles(text):
    words = plain_words(text)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups(docs):
    """Smallest id of each document's group, comparing all pairs."""
    sets = [shingles(text) for _, text in docs]
    of = list(range(len(docs)))
    for a, b in itertools.combinations(range(len(docs)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
            of = [of[a] if x == of[b] else x for x in of]
    return sorted((id, len(s), min(docs[k][0] for k in range(len(docs)) if of[k] == of[j])) for j, ((id, _), s) in enumerate(zip(docs, sets)))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    docs = []
    for _ in range(6):  # families of copies with ever more words replaced, around the limit of similarity
        base = [f"v{rng.randrange(10**6)}" for _ in range(150)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(150)] = f"v{rng.randrange(10**6)}"
            docs.append(" ".join(copy))
    docs += [docs[0], docs[0].upper(), "one two", "ONE  two", "one", "", None, " \n"]
    docs = list(enumerate(docs))
    rng.shuffle(docs)
    found = near_duplicates(spark.createDataFrame(docs, "doc_id int, text string"), ["doc_id"])
    assert sorted((r.row.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == groups(docs)


def test_keeps_one_document_of_each_group(spark, odd_docs):
    kept = keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    # the three without words stay; repeated rows go
    assert kept.where("text IS NULL OR trim(text) IN ('', '\\n\\t')").count() == 3
    assert kept.count() == 10
    assert keep_one_of_each_group(odd_docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def test_families_of_many_parts_are_joined_whole(spark, monkeypatch):
    monkeypatch.setattr("tessera.llm.near_duplicates.PART_SHINGLES", 1500)  # about six texts
    rng = random.Random(5)
    text = [f"v{rng.randrange(10**6)}" for _ in range(150)]
    docs = []
    for _ in range(60):  # each copy differs a little more from the first
        docs.append(" ".join(text))
        text[rng.randrange(150)] = f"v{rng.randrange(10**6)}"
    docs = list(enumerate(docs))
    found = near_duplicates(spark.createDataFrame(docs, "doc_id int, text string"), ["doc_id"])
    assert sorted((r.row.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == groups(docs)


def test_columns_may_have_the_names_used_inside(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 5, 6), (2, "a b c d e f", 7, 8)], "doc_id int, text string, row_key int, text_key int")
    assert keep_one_of_each_group(docs).collect() == [(1, "a b c d e f", 5, 6)]
    assert {r.row.text_key for r in near_duplicates(docs, ["text_key"]).collect()} == {6, 8}
