"""Column expressions that turn raw hrefs into link targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTICLE_SUFFIX = ".html"


def decoded_href(href: Column) -> Column:
    """URL-decoded as UTF-8 ('+' becomes a space); the raw text when decoding fails."""
    return F.coalesce(F.try_url_decode(href), href)


def link_target(text: Column) -> Column:
    """The page a decoded href points to, or NULL when it is not a relative article link.

    Kept hrefs start with '.', contain '/' and end with '.html'; the target is
    the last path segment without the suffix, trimmed, and must be non-empty
    and free of '~'.
    """
    segment = F.substring_index(text, "/", -1)
    name = F.trim(F.regexp_replace(segment, r"\.html\z", ""))
    keep = text.startswith(".") & text.contains("/") & text.endswith(ARTICLE_SUFFIX)
    return F.when(keep & (name != "") & ~name.contains("~"), name)


def link_targets(hrefs: Column) -> Column:
    """Targets of every kept href, in document order with repeats."""
    return F.filter(F.transform(F.transform(hrefs, decoded_href), link_target), lambda t: t.isNotNull())


def outlink_set(targets: Column, page: Column) -> Column:
    """Distinct targets other than the page itself, ascending by bytes."""
    return F.array_sort(F.array_distinct(F.filter(targets, lambda t: t != page)))
