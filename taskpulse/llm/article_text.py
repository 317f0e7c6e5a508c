"""Extract the article of a web page by the density of its text.

For every element the composite text density is worked out: characters per tag,
lowered where text stands in links.  The element whose children have the largest
sum of densities holds the article.  What stands beside the way from there up to
the body belongs to it as well if it is a heading, or as dense as the thinnest
element on that way or the thinnest paragraph of the article.  Sentences right
beside the article are a short lead or a closing line and belong to it too.

``<article>`` and ``<main>`` are the author's own bounds of the article: nothing
outside them is taken, and within them only what is mostly links can go.  Of
several ``<article>`` elements all stay that have half as much text per tag as the way.  Lists that
hold nothing but links are menus wherever they stand.

Elements that never hold article text, by their tag or by a class, id or role
that names them (menus, adverts, comments and the like), are left out first.
White space counts as one space; blocks are joined by one space in page order.
A NULL or empty page, and a page without text, give the empty text.  Broken
markup is read as far as it goes: what isn't a tag is text, and elements that
stay open end with their parent.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from taskpulse.sources.tables import table_path

#: Comments, elements whose content isn't markup, tags, and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|textarea|iframe|noscript|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Tags that end an open element of the same group, as their end tags may be omitted.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
CONTAINERS = frozenset("article aside blockquote body div dl footer form header li main nav ol section table td ul".split())

NEVER_ARTICLE = frozenset("head nav footer aside form dialog menu button select object canvas".split())
#: Names of parts that aren't article text, and words that such names are combined with, as in "related-posts".
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies copyright disclaimer disqus footer masthead menu nav navbar navigation newsletter notice notices popup promo "
    "recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "widgets".split())
PLACE_WORDS = frozenset(
    "area articles bar block bottom box btn buttons consent container content form global group header icons inner item "
    "items left line link links list main message middle module outer page panel post posts primary right section secondary "
    "site slot stories thread top unit wrap wrapper".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+(?:x[0-9]+)?")
#: A part that ends so is taken for sentences.
SENTENCE_ENDS = tuple(".!?…:\"”»。")
HEADER = frozenset(("header", "page-header", "site-header", "topbar"))


@dataclass(eq=False)
class Element:
    """An element with the measures of its whole content and its text in page order."""

    name: str
    named: str = ""
    parent: Element | None = None
    children: list[Element] = field(default_factory=list)
    parts: list[str | Element] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    #: The outermost article around the element, itself included, else the main part, if any.
    bounds: Element | None = None
    #: Outermost articles in the element, itself included.
    articles: int = 0

    @property
    def density_sum(self) -> float:
        return sum(child.density for child in self.children)


@lru_cache(1 << 16)
def _names_side_part(name: str) -> bool:
    words = [w.lower() for w in NAME_WORD.findall(name)]
    return not SIDE_WORDS.isdisjoint(words) and all(w in SIDE_WORDS or w in PLACE_WORDS or w[0].isdigit() for w in words)


def _is_side_part(name: str, named: str, in_article: bool) -> bool:
    if name in NEVER_ARTICLE:
        return True
    if name in ("html", "body", "main"):
        return False
    words = named.split()
    return any(map(_names_side_part, words)) or (not in_article and (name == "header" or not HEADER.isdisjoint(words)))


def parse(page: str) -> list[Element]:
    """The elements of a page, parents first; side parts and their content are missing."""
    root = Element("html")
    elements, at, position = [root], root, 0
    side: list[str] = []  # open tags from a side part on; nothing below is kept
    open_tags = Counter()  # above the current place, so that end tags without a start tag needn't be looked for

    def add_text(text: str) -> None:
        if text and not side:
            text = html.unescape(text)
            at.parts.append(text)
            at.chars += len(text.strip())

    def end(names: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        nonlocal at
        if not any(open_tags[name] for name in names):
            return
        found = at
        while found.parent and found.name not in names and found.name not in within:
            found = found.parent
        if found.parent and found.name in names:
            while at is not found.parent:
                open_tags[at.name] -= 1
                at = at.parent

    for tag in MARKUP.finditer(page):
        add_text(page[position:tag.start()])
        position = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if side:
            if tag["end"] and name in side:
                while side.pop() != name:
                    pass
            elif not tag["end"] and name not in EMPTY:
                side.append(name)
        elif tag["end"]:
            end((name,))
        elif name in EMPTY:
            at.tags += 1
            at.parts.append("" if name in INLINE else " ")
        else:
            if name not in INLINE:
                end(("p",), CONTAINERS)
                end(CLOSES.get(name, ()), CONTAINERS - {name, "td"})
            named = " ".join(a or b or c for a, b, c in NAMED.findall(tag["attributes"])) if tag["attributes"] else ""
            if _is_side_part(name, named, at.bounds is not None):
                side.append(name)
                at.parts.append(" ")
                continue
            element = Element(name, named, at, bounds=at.bounds)
            if name == "article" and not (at.bounds and at.bounds.name == "article"):
                element.bounds, element.articles = element, 1
            elif name == "main" and not at.bounds:
                element.bounds = element
            open_tags[name] += 1
            at.children.append(element)
            at.parts.append(element)
            elements.append(element)
            at = element
    add_text(page[position:])
    return elements


def measure(elements: list[Element]) -> None:
    """Add up the content of every element and work out its density."""
    for e in reversed(elements):
        if e.name == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
        if e.parent:
            e.parent.chars += e.chars
            e.parent.tags += e.tags + 1
            e.parent.link_chars += e.link_chars
            e.parent.link_tags += e.link_tags
            e.parent.articles += e.articles
    page = elements[0]
    linked = page.link_chars / max(page.chars, 1)
    for e in elements:
        if e.chars:
            tags, link_chars, link_tags = max(e.tags, 1), max(e.link_chars, 1), max(e.link_tags, 1)
            base = math.log(e.chars / max(e.chars - e.link_chars, 1) * e.link_chars + linked * e.chars + math.e)
            e.density = e.chars / tags * max(math.log(e.chars * tags / (link_chars * link_tags)), 0) / max(math.log(base), 1)


def text_of(element: Element) -> str:
    """The text below an element; blocks are set apart by a space."""
    found, stack = [], [element]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            found.append(part)
        elif part.name in INLINE:
            stack.extend(reversed(part.parts))
        else:
            stack.extend([" ", *reversed(part.parts), " "])
    return " ".join("".join(found).split())


def _is_menu(element: Element) -> bool:
    """Whether a list has several links and no other text."""
    return element.name in ("ul", "ol") and element.link_tags > 2 and element.chars == element.link_chars


def _own_per_tag(element: Element) -> float:
    """Characters outside links per tag."""
    return (element.chars - element.link_chars) / max(element.tags, 1)


def _is_heading(element: Element) -> bool:
    return element.name in HEADINGS or bool(element.children) and all(c.name in HEADINGS for c in element.children)


def _trim(parent: Element, step: Element | None, threshold: float, beside: bool) -> None:
    """Leave only headings, articles and what is dense beside ``step``; text with its inline elements is one part.

    With ``beside``, sentences stay as well, and within bounds all that isn't mostly links.
    """
    def belongs(chars: int, link_chars: int, text: Callable[[], str]) -> bool:
        return beside and chars > 2 * link_chars and (parent.bounds is not None or text().endswith(SENTENCE_ENDS))

    kept = []
    for inline, run in groupby(parent.parts, lambda p: p is not step and (isinstance(p, str) or p.name in INLINE)):
        run = list(run)
        if inline:
            chars = sum(len(p.strip()) if isinstance(p, str) else p.chars for p in run)
            link_chars = sum(p.link_chars for p in run if isinstance(p, Element))
            own = chars - link_chars
            stays = own * math.log(max(own, 1)) >= threshold or belongs(chars, link_chars, lambda: text_of(Element("", parts=run)))
            kept += run if stays else [" "]
        else:
            kept += [p for p in run if p is step or p.articles or p.density >= threshold or _is_heading(p)
                     or belongs(p.chars, p.link_chars, lambda: text_of(p))]
    parent.parts = kept


def article_text(page: str | None) -> str:
    """The article of one page."""
    elements = parse(page or "")
    measure(elements)
    best = max(elements, key=lambda e: e.density_sum)
    if not best.density_sum:
        return text_of(elements[0])
    way = [best]
    while way[-1].parent and way[-1].name != "body":
        way.append(way[-1].parent)
    sparse = min(map(_own_per_tag, way)) / 2
    articles = [e for e in elements if e.name == "article" and e.bounds is e]
    for e in elements:
        if e.parent and _is_menu(e) or e.name == "article" and e.bounds is e is not best.bounds and _own_per_tag(e) < sparse:
            e.parts = []
    if best.bounds:
        way = way[:way.index(best.bounds) + 1]
    paragraphs = [e for e in best.children if e.name == "p" and e.chars > 2 * e.link_chars]
    threshold = min(e.density for e in way + paragraphs)
    if best.articles and best.name != "article" and 2 * sum(e.chars for e in articles) > best.chars:
        _trim(best, None, threshold, beside=False)
    for step, parent in zip(way, way[1:]):
        _trim(parent, step, threshold, beside=step is best or parent.bounds is not None)
    return " ".join(filter(None, map(text_of, articles if best.bounds in articles else way[-1:])))


@F.pandas_udf(T.StringType())
def _article_texts(pages: pd.Series) -> pd.Series:
    return pages.map(article_text)


def main_text(html_column: str) -> Column:
    """The article of each page of a column, never NULL."""
    return _article_texts(F.coalesce(F.col(html_column), F.lit("")))


def page_articles(spark: SparkSession, location: str) -> DataFrame:
    """The article text of every web page and its length."""
    pages = spark.read.parquet(table_path(location, "pages"))
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
