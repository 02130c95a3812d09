"""Per-page helpers that collect anchor hrefs inside an article container.

They run inside Arrow batches on executors (see
``tessera.operators.links.extract_links``); each call handles one page.
"""

from __future__ import annotations

from html.parser import HTMLParser
from xml.parsers import expat

CONTAINER_TAG = "div"
CONTAINER_ID = "bodyContent"


def xml_body_links(html: str, container_id: str = CONTAINER_ID, container_tag: str = CONTAINER_TAG) -> list[str]:
    """hrefs of anchors inside the container, reading the page as XML.

    Tag names and the id value compare case-insensitively; attribute names
    are taken as written (lower case). No external DTD is loaded. Reading
    stops at the first well-formedness error and the anchors seen before it
    are kept.
    """
    wanted = container_id.lower()
    tag_name = container_tag.lower()
    links: list[str] = []
    stack: list[bool] = []
    inside = 0

    def start(tag, attrs):
        nonlocal inside
        name = tag.lower()
        opens = name == tag_name and (attrs.get("id") or "").lower() == wanted
        stack.append(opens)
        if opens:
            inside += 1
        if inside and name == "a":
            href = attrs.get("href")
            if href is not None:
                links.append(href)

    def end(tag):
        nonlocal inside
        if stack and stack.pop():
            inside -= 1

    parser = expat.ParserCreate(encoding="UTF-8")
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    try:
        parser.Parse(html.encode("utf-8"), True)
    except expat.ExpatError:
        pass
    return links


def xml_body_text(html: str, container_id: str = CONTAINER_ID, container_tag: str = CONTAINER_TAG) -> str:
    """Character data inside the container, reading the page as XML.

    A line break stands for every tag, so words on both sides stay apart. Text
    before the first well-formedness error is kept.
    """
    wanted = container_id.lower()
    tag_name = container_tag.lower()
    parts: list[str] = []
    stack: list[bool] = []
    inside = 0

    def start(tag, attrs):
        nonlocal inside
        opens = tag.lower() == tag_name and (attrs.get("id") or "").lower() == wanted
        stack.append(opens)
        inside += opens
        parts.append("\n")

    def end(tag):
        nonlocal inside
        inside -= stack.pop()
        parts.append("\n")

    def text(data):
        if inside:
            parts.append(data)

    parser = expat.ParserCreate(encoding="UTF-8")
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = text
    try:
        parser.Parse(html.encode("utf-8"), True)
    except expat.ExpatError:
        pass
    return "".join(parts).strip("\n")


class _BodyLinks(HTMLParser):
    def __init__(self, container_id: str, container_tag: str):
        super().__init__(convert_charrefs=True)
        self.wanted = container_id.lower()
        self.tag = container_tag.lower()
        self.depth = 0
        self.links: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == self.tag:
            if self.depth:
                self.depth += 1
            elif any(k == "id" and (v or "").lower() == self.wanted for k, v in attrs):
                self.depth = 1
        elif tag == "a" and self.depth:
            for key, value in attrs:
                if key == "href":
                    if value is not None:
                        self.links.append(value)
                    break

    def handle_endtag(self, tag):
        if tag == self.tag and self.depth:
            self.depth -= 1


def html_body_links(html: str, container_id: str = CONTAINER_ID, container_tag: str = CONTAINER_TAG) -> list[str]:
    """hrefs of anchors inside the container, reading the page as tolerant HTML.

    Nested container tags are counted, void tags need no end tag, unknown
    entities are accepted, stray end tags are ignored and a missing end tag
    runs to the end of the page.
    """
    parser = _BodyLinks(container_id, container_tag)
    parser.feed(html)
    parser.close()
    return parser.links


PARSERS = {"xml": xml_body_links, "html": html_body_links}
