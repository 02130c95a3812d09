"""Plain readings of page dumps, to compare the library's results with."""

import xml.sax
from collections import defaultdict

import pyarrow.parquet as pq


class _Body(xml.sax.ContentHandler):
    def __init__(self):
        super().__init__()
        self.open, self.links, self.text = [], [], []

    def startElement(self, name, attrs):
        self.open.append(name.lower() == "div" and attrs.get("id", "").lower() == "bodycontent")
        self.text.append(" ")
        if any(self.open) and name.lower() == "a" and "href" in attrs:
            self.links.append(attrs["href"])

    def endElement(self, name):
        self.open.pop()
        self.text.append(" ")

    def characters(self, content):
        if any(self.open):
            self.text.append(content)


def article(html):
    """hrefs and text of the article body, up to the first error in the markup."""
    body = _Body()
    parser = xml.sax.make_parser()
    parser.setFeature(xml.sax.handler.feature_external_ges, False)
    parser.setContentHandler(body)
    try:
        parser.feed(html)
        parser.close()
    except xml.sax.SAXException:
        pass
    return body.links, "".join(body.text)


def records(path):
    """(name, html) of all articles in a dump."""
    lines = [line for line in pq.read_table(path).column("line").to_pylist() if line and ":" in line]
    named = [(line.split(":", 1)[0].strip(" "), line.split(":", 1)[1]) for line in lines]
    return [(name, html) for name, html in named if name and "~" not in name]


def texts(path):
    """The text of each name's chosen record."""
    chosen = defaultdict(str)
    for name, html in records(path):
        chosen[name] = max(chosen[name], html, key=lambda h: (len(h), h.encode()))
    return {name: article(html)[1] for name, html in chosen.items()}
