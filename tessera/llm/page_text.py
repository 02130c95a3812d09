"""Extract the main text of web pages by what the pages of a host agree on.

Every page is read into its containers and the blocks of text in them. A page
votes for the container that holds its text, named by its tags and generalised
classes from the root. The votes of a host are added up in Spark, and every page
is then extracted at its host's winning path. A page that lacks it, or has no
host, goes by its own vote.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import stored
from tessera.llm.texts import annotate

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|button|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    # a quote opens a value only after an equals sign; nothing is read twice, however many tags aren't closed
    r"|<[!?][^<>]*+>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?>[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NUMBERS = re.compile(r"\d+")
_NAME_PARTS = re.compile(r"[a-z]+")

CONTAINERS = {"body", "head", "div", "article", "section", "main", "nav", "aside", "header", "footer", "form", "table", "ul", "ol", "dl", "figure", "blockquote"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "em", "font", "i", "img", "kbd", "label", "mark", "q", "s", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
EMPTY = {"area", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Containers that hold no article text, by their tag and by the words in their class, id or role
OTHER_TAGS = {"head", "nav", "aside", "footer", "form"}
OTHER_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus",
    "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related",
    "replies", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}
READERS = {"comment", "comments", "disqus", "replies"}  # never the article, however long
ADVERTS = {"ad", "ads", "advert", "advertisement", "promo", "promotion", "sponsor", "sponsored"}  # these count for any tag
# Beginnings of class names that tell of what is next to a text, or what it is about
ABOUT = ("has-", "no-", "with-", "without-", "category-", "tag-", "topic-", "format-", "type-")
COPIED_BYTES = 32 << 20  # of hosts and their paths, up to which they are copied to every task
WHOLE = {"article", "main"}  # what these hold belongs together
MOST = 0.9
NO_HEADING = 9  # below all levels


class Container(NamedTuple):
    path: str
    tag: str
    parent: int
    other: bool
    named: bool = False  # only its name speaks against it


class Page(NamedTuple):
    containers: list[Container]
    blocks: list[tuple[int, str, int]]  # container, text, level of a heading or 0


def _names(attributes: str) -> tuple[list[str], set[str]]:
    """Generalised classes, ids and roles of a tag, and the words in those that tell of its purpose."""
    names = []
    for match in _ATTRIBUTE.finditer(attributes) if attributes else ():
        names += _NUMBERS.sub("#", (match[2] or match[3] or match[4] or "").lower()).split()
    return names, {part for name in names if not name.startswith(ABOUT) for part in _NAME_PARTS.findall(name)}


def _open(tag: str, attributes: str, parent: int, containers: list[Container]) -> Container:
    names, words = _names(attributes) if tag != "body" else ([], set())  # a body's names differ from page to page
    above = containers[parent]
    page_header = tag == "header" and above.tag in ("", "body")  # others belong to an article
    other = above.other or tag in OTHER_TAGS or tag not in CONTAINERS or page_header or not READERS.isdisjoint(words)
    return Container(f"{above.path}/{'.'.join([tag, *sorted(set(names))])}", tag, parent, other, not OTHER_NAMES.isdisjoint(words))


def _judge_names(page: Page) -> Page:
    """Leave out containers named like menus or adverts, unless one holds the page's title and most of its text."""
    if not any(c.named for c in page.containers):
        return page
    size, titled = [0] * len(page.containers), [False] * len(page.containers)
    for at, text, heading in page.blocks:
        if not page.containers[at].other:
            size[at] += len(text)
            titled[at] |= heading == 1
    for at in range(len(size) - 1, 0, -1):
        above = page.containers[at].parent
        size[above] += size[at]
        titled[above] |= titled[at]
    judged: list[Container] = []
    for at, c in enumerate(page.containers):
        holds_text = 2 * size[at] > size[0] and (titled[at] or size[at] == size[0])
        judged.append(c._replace(other=c.other or c.named and not holds_text or c.parent >= 0 and judged[c.parent].other))
    return Page(judged, page.blocks)


def read_page(source: str) -> Page:
    """Containers and text blocks of a page, in page order. Copes with tags that aren't closed."""
    containers, blocks = [Container("", "", -1, False)], []
    at, done, heading, parts = 0, 0, 0, []
    advert, opened = "", 0  # an advert within a line: its tag, and how many like it are open

    def end_block() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            blocks.append((at, text, heading))
        parts.clear()

    for match in _TOKEN.finditer(source):
        if match.start() > done and not advert:
            parts.append(source[done:match.start()])
        done = match.end()
        if not match[3]:
            continue
        closing, tag = match[2], match[3].lower()
        promotes = not closing and match[4] and tag not in EMPTY and tag not in CONTAINERS and not ADVERTS.isdisjoint(_names(match[4])[1])
        if tag in INLINE:
            if advert == tag:
                opened += -1 if closing else 1
                advert = advert if opened else ""
            elif promotes and not advert:
                advert, opened = tag, 1
            continue
        advert = ""
        end_block()
        heading = int(tag[1]) if not closing and tag in ("h1", "h2") else 0
        box = containers[at].tag  # only an advert's box has a tag that isn't a container's
        if not closing and box and box not in CONTAINERS and box in ("p", tag):
            at = containers[at].parent
        if tag not in CONTAINERS and not promotes and not (closing and tag == box):
            continue
        if not closing:
            if tag == "body":
                at = 0  # an unclosed head ends here
            containers.append(_open(tag, match[4], at, containers))
            at = len(containers) - 1
            continue
        above = at
        while above and containers[above].tag != tag:
            above = containers[above].parent
        if above:
            at = containers[above].parent
    if not advert:
        parts.append(source[done:])
    end_block()
    return _judge_names(Page(containers, blocks))


def main_container(page: Page) -> tuple[int, int]:
    """The container that holds the page's text, and how much of it.

    Goes down from the root as long as one container holds most of the text
    and no heading is left behind that stands above its own. For an article,
    more than half of the text is enough.
    """
    size, headed = [0] * len(page.containers), set()
    level = [NO_HEADING] * len(page.containers)  # of the highest heading inside
    for at, text, heading in page.blocks:
        if not page.containers[at].other:
            size[at] += len(text)
            if heading:
                headed.add(at)
                level[at] = min(level[at], heading)
    for at in range(len(size) - 1, 0, -1):
        above = page.containers[at].parent
        size[above] += size[at]
        level[above] = min(level[above], level[at])
    best = 0
    while page.containers[best].tag not in WHOLE and best not in headed:
        inside = [k for k in range(best + 1, len(size)) if page.containers[k].parent == best and size[k]]
        largest = max(inside, key=size.__getitem__, default=None)
        if largest is None or level[largest] > level[best]:
            break
        if size[largest] < MOST * size[best] and (page.containers[largest].tag not in WHOLE or 2 * size[largest] <= size[best]):
            break
        best = largest
    return best, size[best]


def text_at(page: Page, path: str | None) -> str:
    """Blocks of the containers at a path, or else of the page's own main container, one to a line."""
    inside = [c.path == path for c in page.containers]
    if path is None or not any(inside):
        inside = [k == main_container(page)[0] for k in range(len(page.containers))]
    for k, container in enumerate(page.containers[1:], 1):
        inside[k] = inside[k] or inside[container.parent]
    return "\n".join(text for at, text, _ in page.blocks if inside[at] and not page.containers[at].other)


def _vote():
    def compute(pages: pa.Array) -> list[pa.Array]:
        votes = []
        for source in pages.to_pylist():
            page = read_page(source or "")
            best, size = main_container(page)
            votes.append((page.containers[best].path, size))
        paths, sizes = zip(*votes)
        return [pa.array(paths, pa.string()), pa.array(sizes, pa.int64())]

    return compute


def _extract():
    def compute(pages: pa.Array, paths: pa.Array) -> list[pa.Array]:
        return [pa.array([text_at(read_page(s), p) if s else "" for s, p in zip(pages.to_pylist(), paths.to_pylist())], pa.string())]

    return compute


def main_texts(pages: DataFrame, keep: list[str], url: str = "url", source: str = "html") -> DataFrame:
    """The main text of every page.

    Returns the struct ``row`` with the columns ``keep``, and ``text``: the
    blocks of the article, one to a line, with character references decoded and
    white space joined. Menus, headers, footers, side bars, notices, adverts,
    forms, scripts, styles and comments are left out. A null or empty page, and
    one without text, has an empty text.
    """
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select(*(F.col(f"`{name}`").alias(f"kept {name}") for name in keep), F.col(source).alias("source"), F.nullif(host, F.lit("")).alias("host"))
    votes = annotate(pages.where("host IS NOT NULL"), ["host"], "source", _vote, T.StructType([T.StructField("path", T.StringType()), T.StructField("size", T.LongType())]))
    votes = votes.groupBy("row.host", "path").agg(F.sum("size").alias("size")).where("size > 0")
    agreed = stored(votes.groupBy("host").agg(F.max(F.struct("size", "path"))["path"].alias("path")), "hosts")
    if (agreed.agg(F.sum(F.octet_length("host") + F.octet_length("path"))).first()[0] or 0) <= COPIED_BYTES:
        agreed = F.broadcast(agreed)  # else the pages are shuffled by host
    found = annotate(
        pages.join(agreed, "host", "left"), [f"kept {name}" for name in keep], "source", _extract, T.StructType([T.StructField("text", T.StringType())]), ("path",)
    )
    return found.select(F.struct(*(F.col("row")[f"kept {name}"].alias(name) for name in keep)).alias("row"), "text")
