"""The page-dump graph and its ranks against a plain-Python computation
over the same table."""

import os

import pyarrow.parquet as pq
import pytest

from tessera.plans import pages, ranking
from tests.plain_pages import article

HEX = set("0123456789abcdefABCDEF")


def java_url_decode(s):
    """URL decoding with the rules of java.net.URLDecoder (UTF-8); None on error."""
    out, i, n = [], 0, len(s)
    while i < n:
        c = s[i]
        if c == "+":
            out.append(" ")
            i += 1
        elif c == "%":
            buf = bytearray()
            while i + 2 < n and s[i] == "%":
                tok = s[i + 1:i + 3]
                if not (all(ch in HEX for ch in tok) or (tok[0] in "+" and tok[1] in HEX)):
                    return None
                buf.append(int(tok, 16))
                i += 3
            if i < n and s[i] == "%":
                return None
            out.append(buf.decode("utf-8", errors="replace"))
        else:
            out.append(c)
            i += 1
    return "".join(out)


def target(href):
    d = java_url_decode(href)
    d = href if d is None else d
    if not (d.startswith(".") and "/" in d and d.endswith(".html")):
        return None
    name = d.rsplit("/", 1)[1][: -len(".html")].strip(" ")
    return name if name and "~" not in name else None


def python_lists(path):
    best = {}
    for line in pq.read_table(path).column("line").to_pylist():
        if line is None or ":" not in line:
            continue
        name, html = line.split(":", 1)
        name = name.strip(" ")
        if not name or "~" in name:
            continue
        targets = {t for t in map(target, article(html)[0]) if t is not None and t != name}
        cand = (len(targets), sorted(targets, key=lambda x: x.encode("utf-8")))
        if name not in best or cand > best[name]:
            best[name] = cand
    return {k: v[1] for k, v in best.items()}


def python_pagerank(lists, rounds=10, a=0.15):
    pages_ = set(lists)
    out = {p: [t for t in ts if t in pages_] for p, ts in lists.items()}
    n = len(pages_)
    r = {p: 1.0 / n for p in pages_}
    for _ in range(rounds):
        d = sum(r[p] for p in pages_ if not out[p])
        inc = dict.fromkeys(pages_, 0.0)
        for p, ts in out.items():
            for t in ts:
                inc[t] += r[p] / len(ts)
        r = {p: a / n + (1 - a) * (inc[p] + d / n) for p in pages_}
    return r, out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(os.path.join(path, "page_dump.parquet")):
        pytest.skip(f"no page_dump in {request.param}")
    return path


@pytest.fixture(scope="module")
def expected(small_dir):
    lists = python_lists(os.path.join(small_dir, "page_dump.parquet"))
    ranks, out = python_pagerank(lists)
    return lists, ranks, out


def test_lists_match(spark, small_dir, expected):
    lists, _, _ = expected
    got = {r.page: list(r.outlinks) for r in pages.dedupe_pages(spark, small_dir).collect()}
    assert got == lists


def test_clean_graph_match(spark, small_dir, expected):
    _, _, out = expected
    got = {r.page: list(r.outlinks) for r in pages.page_dump_to_graph(spark, small_dir).collect()}
    assert got == {p: sorted(ts, key=lambda x: x.encode("utf-8")) for p, ts in out.items()}


def test_ranks_and_top_k_match(spark, small_dir, expected):
    _, ranks, _ = expected
    got = {r.page: r.rank for r in ranking.pagerank(spark, small_dir).collect()}
    assert set(got) == set(ranks)
    assert all(abs(got[p] - ranks[p]) <= 1e-12 for p in ranks)
    top = [(r.position, r.page) for r in ranking.rank_pages_top_100(spark, small_dir).orderBy("position").collect()]
    want = sorted(ranks, key=lambda p: (-ranks[p], p.encode("utf-8")))[:100]
    assert [p for _, p in top] == want
    matrix = [r.page for r in ranking.rank_pages_top_100_matrix_columns(spark, small_dir).orderBy("position").collect()]
    assert matrix == want


def test_profile_counts(spark, small_dir, expected):
    lists, _, out = expected
    row = pages.graph_profile(spark, small_dir).first()
    assert row.n_pages == len(lists)
    assert row.n_edges == sum(len(v) for v in out.values())
    assert row.n_unresolved == sum(len(v) for v in lists.values()) - row.n_edges
    assert row.n_dangling == sum(1 for v in out.values() if not v)
    linked = {t for v in out.values() for t in v}
    assert row.n_no_inlink == len(set(lists) - linked)
    lines = pq.read_table(os.path.join(small_dir, "page_dump.parquet")).column("line").to_pylist()
    assert row.n_lines == len(lines)
    assert row.n_invalid == sum(1 for x in lines if x is None or ":" not in x)
