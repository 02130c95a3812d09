"""Searches and link suggestions against plain readings of the same dump."""

from collections import Counter

import pytest
import regex

from tessera.operators.page_search import best_pages, mentioned_pages, searches_for
from tessera.plans import pages, ranking
from tests.plain_pages import texts
from tests.test_graph_bruteforce import python_lists, python_pagerank
from tests.test_page_jobs import FOLDERS, clean_links


def spoken(text):
    return [word.lower() for word in regex.findall(r"[\p{L}\p{Nd}]+", text)]


@pytest.mark.parametrize("name", FOLDERS)
def test_searches_for_all_page_names(spark, data_root, name):
    dump = f"{data_root}/{name}/page_dump.parquet"
    held = {page: set(spoken(text)) for page, text in texts(dump).items()}
    ranks, _ = python_pagerank(python_lists(dump))
    found = {}
    for r in ranking.page_search(spark, f"{data_root}/{name}").collect():
        found.setdefault(r.search, {})[r.position] = r
    expected = {page: {p for p in held if set(spoken(page)) <= held[p]} for page in held if spoken(page)}
    assert set(found) == {search for search, hits in expected.items() if hits} and found
    for search, rows in found.items():
        hits = expected[search]
        assert sorted(rows) == list(range(1, min(10, len(hits)) + 1))
        assert {r.n_found for r in rows.values()} == {len(hits)} and {r.page for r in rows.values()} <= hits
        best = sorted((ranks[p] for p in hits), reverse=True)[:10]
        assert [rows[i].rank for i in sorted(rows)] == pytest.approx(best, abs=2e-12)


def test_order_case_and_repeats_of_words_do_not_matter(spark):
    index = spark.createDataFrame([("red", "A", 1, 0.0), ("fox", "A", 1, 0.0), ("red", "B", 1, 0.0), ("fox", "C", 1, 0.0), ("fox", "B", 2, 0.0)], "word string, page string, n_times long, score double")
    ranks = spark.createDataFrame([("A", 0.3), ("B", 0.3 + 1e-15), ("C", 0.4)], "page string, rank double")
    asked = spark.createDataFrame([("Red fox",), ("fox, RED fox",), ("fox",), ("owl fox",), ("--",), (None,)], "q string")
    found = [(r.search, r.position, r.page, r.n_found) for r in best_pages(index, ranks, searches_for(asked, "q"), 2).collect()]
    both = [(q, i, p, 2) for q in ("Red fox", "fox, RED fox") for i, p in ((1, "A"), (2, "B"))]
    assert sorted(found) == sorted(both + [("fox", 1, "C", 3), ("fox", 2, "A", 3)])


@pytest.mark.parametrize("name", FOLDERS)
def test_mentions_without_a_link(spark, data_root, name):
    dump = f"{data_root}/{name}/page_dump.parquet"
    links, phrases = clean_links(dump), {}
    for page in links:
        if spoken(page):
            phrases.setdefault(tuple(spoken(page)), []).append(page)
    expected = Counter()
    for page, text in texts(dump).items():
        said = spoken(text)
        for n in {len(phrase) for phrase in phrases}:
            for i in range(len(said) - n + 1):
                for other in phrases.get(tuple(said[i:i + n]), ()):
                    if other != page and other not in links[page]:
                        expected[page, other] += 1
    found = pages.link_suggestions(spark, f"{data_root}/{name}").collect()
    assert {(r.page, r.suggested): r.n_mentions for r in found} == expected and len(found) == len(expected) > 0


def test_mentions_overlap_and_survive_shared_flags(spark):
    said = spark.createDataFrame([("X", "new york, New-York new york city"), ("Y", None), ("Z", "")], "page string, text string")
    names = spark.createDataFrame([("New_York",), ("york new york",), ("City",), ("--",), ("X",)], "page string")
    for flags in (32, 1 << 20):  # with 32, most phrases pass for names until they are joined
        found = {(r.page, r.suggested): r.n_mentions for r in mentioned_pages(said, names, flags).collect()}
        assert found == {("X", "New_York"): 3, ("X", "york new york"): 2, ("X", "City"): 1}
