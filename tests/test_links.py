import bz2

import pyarrow as pa
import pytest
from pyspark.sql import Row

from tessera.functions.markup import html_body_links, xml_body_links
from tessera.operators import links as lk
from tessera.sources.page_dump import read_page_dump, split_records

# A made-up page dump covering container scope, nesting, repeats, self-links,
# decoding, case, missing hrefs, absolute URLs, '~' names, bad escapes,
# fragments, a parse error and a duplicate page.
DUMP = [
    'A:<html><a href="./Nav.html"/><div id="bodyContent"><div><a href="../x/B.html"/></div><a href="./B.html"/>'
    '<a href="./A.html"/><a href="./C%2C_D.html"/></div><a href="./Foot.html"/></html>',
    'B:<html><DIV id="BODYCONTENT"><a name="top"/><a href="http://example.org/A.html"/><a href="./Talk~A.html"/>'
    '<A href="./100%.html"/><a href="./C+D.html"/><a href="./A.html#top"/></DIV></html>',
    'Broken:<html><div id="bodyContent"><a href="./A.html"/><p></b><a href="./B.html"/></div></html>',
    'C,_D:<html><div id="bodyContent">no links: none</div></html>',
    'Talk~A:<html><div id="bodyContent"><a href="./A.html"/></div></html>',
    "A:<html/>",
    "no colon here",
    "",
    " :<html/>",
]

EXPECTED = {"A": ["B", "C,_D"], "B": ["100%", "C D"], "Broken": ["A"], "C,_D": []}


def lines_frame(spark, lines=DUMP):
    return spark.createDataFrame([Row(line=x) for x in lines], "line string")


def test_adjacency_from_dump(spark):
    records = lk.filter_pages(split_records(lines_frame(spark)))
    lists = lk.dedupe_pages(lk.record_outlinks(lk.extract_links(records)))
    assert {r.page: list(r.outlinks) for r in lists.collect()} == EXPECTED


def test_split_records_rules(spark):
    rows = split_records(lines_frame(spark)).collect()
    assert len(rows) == 7
    assert ("", "<html/>") in [(r.page, r.html) for r in rows]
    assert [r.html for r in rows if r.page == "C,_D"] == ['<html><div id="bodyContent">no links: none</div></html>']
    with pytest.raises(Exception):
        split_records(lines_frame(spark), "fail").count()


def test_compressed_text_dump(spark, scratch):
    path = f"{scratch}/dump.txt.bz2"
    with bz2.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(DUMP) + "\n")
    pages = read_page_dump(spark, path, fmt="text")
    assert pages.count() == 7


def test_normalize_links_keeps_repeats_and_self_links(spark):
    records = lk.filter_pages(split_records(lines_frame(spark)))
    pairs = sorted((r.src, r.dst) for r in lk.normalize_links(lk.extract_links(records)).collect())
    assert pairs.count(("A", "B")) == 2 and ("A", "A") in pairs and ("Broken", "A") in pairs
    clean = sorted((r.src, r.dst) for r in lk.clean_edges(lk.normalize_links(lk.extract_links(records))).collect())
    assert ("A", "A") not in clean and clean.count(("A", "B")) == 1


def test_xml_reader_stops_at_first_error():
    page = '<html><div id="bodyContent"><a href="x"/>&nbsp;<a href="y"/></div></html>'
    assert xml_body_links(page) == ["x"]
    assert xml_body_links('<html><div id="other"><a href="x"/></div></html>') == []


def test_html_reader_is_tolerant():
    page = (
        '<html><div id="BodyContent"><a href="a&amp;b">x</a><br><img src="i">&nbsp;'
        '<div><a href="n"></div></span><a href="m"></div><a href="out"></html>'
    )
    assert html_body_links(page) == ["a&b", "n", "m"]
    assert html_body_links('<div id="bodyContent"><a href="z">') == ["z"]


def test_other_container_tag():
    page = '<html><nav id="Menu"><a href="/a">x</a></nav><a href="/b"></a></html>'
    assert html_body_links(page, "menu", "nav") == ["/a"]
    assert xml_body_links(page, "menu", "nav") == ["/a"]


def test_html_parser_over_dump(spark):
    records = lk.filter_pages(split_records(lines_frame(spark)))
    got = {r.page: list(r.hrefs) for r in lk.extract_links(records, "html").collect() if r.page == "Broken"}
    assert got == {"Broken": ["./A.html", "./B.html"]}


def test_large_batches_are_parsed_a_few_pages_at_a_time():
    """Made-up pages of 1.5 MB each: only one is parsed before its links are passed on."""
    html = '<div id="bodyContent"><a href="./a.html">a</a>' + "x" * 1_500_000 + "</div>"
    batch = pa.RecordBatch.from_pydict({"page": ["a", "b", "c", "d"], "html": [html, html, None, html]})
    found = list(lk._href_batches("xml", "bodyContent", "div")(iter([batch])))
    assert len(found) == 3
    assert pa.Table.from_batches(found)["hrefs"].to_pylist() == [["./a.html"], ["./a.html"], [], ["./a.html"]]
