"""Jobs over page texts and links against plain computations over the same tables."""

import bz2
import itertools
import math
import os
from collections import Counter, defaultdict

import pytest
import regex

from tessera.operators.graph import apply_delta
from tessera.operators.page_words import find_words
from tessera.plans import pages, ranking
from tessera.plans.pages import page_dump_to_graph_job
from tests.plain_pages import texts
from tests.test_graph_bruteforce import python_lists, python_pagerank

FOLDERS = ["sf0.001", "odd"]


def clean_links(path):
    lists = python_lists(path)
    return {page: {t for t in targets if t in lists} for page, targets in lists.items()}


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_index_of_article_words(spark, folder):
    counts = {page: Counter(regex.findall(r"[\p{L}\p{Nd}]+", text)) for page, text in texts(f"{folder}/page_dump.parquet").items()}
    lower = {page: Counter() for page in counts}
    for page, words in counts.items():
        for word, n in words.items():
            lower[page][word.lower()] += n
    held_by = Counter(word for words in lower.values() for word in words)
    expected = {(w, page): (n, n * math.log(len(lower) / held_by[w])) for page, words in lower.items() for w, n in words.items()}
    index = pages.page_search_index(spark, folder)
    found = {(r.word, r.page): (r.n_times, r.score) for r in index.collect()}
    assert set(found) == set(expected) and len(expected) > 100
    assert all(found[k] == (expected[k][0], pytest.approx(expected[k][1], abs=1e-9)) for k in expected)
    word = max(held_by)
    assert find_words(index, word.upper()).count() == held_by[word]


def plain_related(links, k=10):
    linking = defaultdict(set)
    for page, targets in links.items():
        for target in targets:
            linking[target].add(page)
    near = defaultdict(list)
    for a, b in itertools.permutations(linking, 2):
        if common := len(linking[a] & linking[b]):
            near[a].append((-common / len(linking[a] | linking[b]), b.encode(), b, common))
    return sorted((a, i, b, n, -s) for a, of in near.items() for i, (s, _, b, n) in enumerate(sorted(of)[:k], 1))


def test_related_pages(spark, folder):
    found = pages.related_pages(spark, folder)
    expected = plain_related(clean_links(f"{folder}/page_dump.parquet"))
    assert sorted(map(tuple, found.collect())) == expected and expected


def test_delta_brings_the_old_graph_up_to_date(spark, folder):
    old, new = (clean_links(f"{folder}/{table}.parquet") for table in ("page_dump", "page_dump_next"))
    sides = [{(p, None) for p in links} | {(p, t) for p, ts in links.items() for t in ts} for links in (old, new)]

    def named(rows, how):
        return {(f"{'page' if t is None else 'link'}_{how}", p, t) for p, t in rows}

    found = [tuple(r) for r in pages.link_graph_delta(spark, folder).collect()]
    expected = named(sides[1] - sides[0], "added") | named(sides[0] - sides[1], "removed")
    assert set(found) == expected and len(found) == len(expected) > 0


def test_updated_graph_equals_the_new_one(spark, data_root, scratch):
    old, new = (page_dump_to_graph_job(spark, f"{data_root}/sf0.001/{t}.parquet", f"{scratch}/{t}") for t in ("page_dump", "page_dump_next"))
    delta = pages.link_graph_delta_job(spark, old, new, f"{scratch}/delta")
    updated = apply_delta(old, delta)
    for got, want in ((updated.vertices, new.vertices), (updated.edges, new.edges)):
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert pages.link_graph_delta_job(spark, new, new, f"{scratch}/none").count() == 0


def test_rank_changes(spark, folder):
    expected = {}
    for side, table in enumerate(("page_dump", "page_dump_next")):
        ranks, _ = python_pagerank(python_lists(f"{folder}/{table}.parquet"))
        rounded = sorted((round(r, 12) for r in ranks.values()), reverse=True)
        for page, rank in ranks.items():
            expected.setdefault(page, [None] * 4)[side] = pytest.approx(rank, abs=1e-12)
            expected[page][2 + side] = rounded.index(round(rank, 12)) + 1
    found = {r.page: r for r in ranking.rank_change_report(spark, folder).collect()}
    assert set(found) == set(expected)
    for page, (old, new, old_position, new_position) in expected.items():
        r = found[page]
        assert [r.old_rank, r.new_rank] == [old, new]
        assert (r.old_position is None, r.new_position is None) == (old_position is None, new_position is None)
        assert r.climb == (None if None in (r.old_position, r.new_position) else r.old_position - r.new_position)
    # a rank that lies on the edge of rounding may fall to either side
    same = sum((r.old_position, r.new_position) == tuple(expected[p][2:]) for p, r in found.items())
    assert same >= 0.99 * len(found)


def test_ranking_of_dump_files_goes_on_after_a_stop(spark, data_root, scratch, monkeypatch):
    lines = [r.line for r in spark.read.parquet(f"{data_root}/sf0.001/page_dump.parquet").collect()]
    os.mkdir(f"{scratch}/dump")
    for i in range(3):
        with bz2.open(f"{scratch}/dump/{i}.bz2", "wt", encoding="utf-8") as out:
            out.writelines(line.replace("\n", " ") + "\n" for line in lines[i::3])
    ranks, _ = python_pagerank(python_lists(f"{data_root}/sf0.001/page_dump.parquet"))
    expected = sorted(ranks, key=lambda page: (-ranks[page], page.encode()))[:100]
    state = f"{scratch}/state"
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):  # stopped after parsing, before it is recorded

        def stop(*_):
            raise RuntimeError("stopped")

        patched.setattr(ranking.VersionedTable, "commit", stop)
        ranking.rank_dump_files_job(spark, f"{scratch}/dump", state)
    assert ranking.rank_dump_files_job(spark, f"{scratch}/dump", state, stop_after=4) is None
    monkeypatch.setattr(ranking, "page_dump_to_graph_job", None)  # from here on nothing is parsed
    for _ in range(2):
        top = ranking.rank_dump_files_job(spark, f"{scratch}/dump", state).orderBy("position").collect()
        assert [r.page for r in top] == expected
    assert [int(r.label) for r in ranking.VersionedTable(spark, f"{state}/ranks").log()] == list(range(1, 11))
    text = [r.value for r in spark.read.text(f"{state}/ranking-*").collect()]
    assert [line.split("\t")[0] for line in text] == expected
    with pytest.raises(ValueError):
        ranking.rank_dump_files_job(spark, f"{scratch}/other", state, k=5)
