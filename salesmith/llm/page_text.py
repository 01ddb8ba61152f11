"""The main text of web pages, without what a site repeats on its pages.

Every element subtree of a page is hashed, and Spark counts per host on how
many different pages a subtree occurs. Subtrees that recur across a host's
pages are its template: menus, notices, footers. They are deleted, inside
``article`` and ``main`` elements too, where sites repeat notices and boxes.
Single passages stay, because several articles may share them.

Menus and adverts often have other words on every page. So subtrees beside an
article are hashed a second time by their frame: elements and classes without
text. What a site has too few pages to show goes by its name or class, or
because it stands beside an article.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.config import materialize

# A subtree belongs to the template if it is on so many different pages of the host,
# at the same place or on this share of the host's pages.
MIN_PAGES = 3
MIN_SHARE = 0.1
# What pages lose is broadcast if it is at most so many subtrees.
BROADCAST_SUBTREES = 1_000_000

# Elements without article text.
_NO_TEXT = frozenset("head nav footer aside form button select menu dialog iframe svg object "
                     "canvas audio video map".split())
# Elements that stand in a line of text and do not end it.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
                    "s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr input link meta param source track".split())
_CONTENT = frozenset({"article", "main"})
# Elements too common or too large to be a part of a template: whole pages and
# articles, and single passages, which several texts may share.
_NO_CANDIDATE = frozenset("html body article main p h1 h2 h3 h4 h5 h6 li dd dt td th tr blockquote pre "
                          "figcaption".split())
# Words in a class, id or role that name such parts of a page.
_NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|gdpr|"
    r"header|masthead|menu|modal|nav(?:bar|igation)?|newsletter|notice|popup|promo\w*|related|"
    r"repl(?:y|ies)|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_DIGITS = re.compile("[0-9]+")
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|<[a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)


@dataclass
class _Element:
    """An open element: what it is, and what its subtree holds so far."""

    name: str
    dropped: bool
    content: bool
    number: int
    place: int = 0
    label: str = ""
    children: int = 0
    parts: list[bytes] = field(default_factory=list)
    frames: list[bytes] = field(default_factory=list)
    has_text: bool = False
    has_content: bool = False
    in_article: bool = False


@dataclass
class Page:
    """A page's text blocks and its subtrees.

    A block is its text, the numbers of the elements around it, whether it lies
    in an article, and whether a name says that it is no article text.
    ``subtrees`` maps the number of an element with text to its hashes, and
    ``places`` every hash to where it first stands in the page.
    """

    blocks: list[tuple[str, tuple[int, ...], bool, bool]] = field(default_factory=list)
    subtrees: dict[int, list[int]] = field(default_factory=dict)
    places: dict[int, int] = field(default_factory=dict)

    def text(self, template: set[int], by_name: bool = True) -> str:
        """The blocks outside template subtrees.

        With ``by_name``, also without those that names tell, and only the
        article's if there is one.
        """
        gone = {n for n, hashes in self.subtrees.items() if not template.isdisjoint(hashes)}
        article = any(inside for _, _, inside, _ in self.blocks)
        return "\n".join(text for text, around, inside, dropped in self.blocks
                         if not (by_name and (dropped or article and not inside))
                         and not gone.intersection(around))


def _number(digest: bytes) -> int:
    return int.from_bytes(digest, "big", signed=True)


def _names(attributes: str) -> str:
    return " ".join("".join(m) for m in _ATTRIBUTE.findall(attributes)) if attributes else ""


def parse(html: str | None) -> Page:
    """Read a page in one pass. Unclosed and misplaced tags are tolerated."""
    page, html = Page(), html or ""
    beside: list[tuple[_Element, int]] = []  # elements without article text, and their frames
    stack = [_Element("", False, False, 0)]
    line: list[str] = []
    count = last = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            top = stack[-1]
            top.parts.append(text.encode("utf-8", "surrogatepass"))
            top.has_text = True
            top.has_content |= top.content
            page.blocks.append((text, tuple(e.number for e in stack), top.content, top.dropped))

    def note(element: _Element, digest: int) -> None:
        page.subtrees.setdefault(element.number, []).append(digest)
        page.places.setdefault(digest, element.place)

    def close() -> None:
        done, above = stack.pop(), stack[-1]
        digest = xxhash.xxh64_digest(b"\0".join([done.name.encode(), *done.parts]))
        frame = xxhash.xxh64_digest(b"\0".join([done.label.encode("utf-8", "surrogatepass"),
                                                *done.frames]), seed=1)
        above.parts.append(digest)
        if above.frames[-1:] != [frame]:  # a menu has the same frame with any number of entries
            above.frames.append(frame)
        above.has_text |= done.has_text
        above.has_content |= done.has_content
        if done.has_text and done.name not in _NO_CANDIDATE:
            note(done, _number(digest))
            if not done.has_content:
                beside.append((done, _number(frame)))

    for markup in _MARKUP.finditer(html):
        line.append(html[last:markup.start()])
        last = markup.end()
        name = (markup[3] or "").lower()
        if not name or name in _INLINE:
            continue
        if name == "br":
            line.append(" ")
            continue
        end_block()
        if name in _VOID:
            continue
        if markup[2]:
            if any(e.name == name for e in stack):
                while stack[-1].name != name:
                    close()
                close()
            continue
        # A paragraph ends where another block begins, an item where the next one does.
        if stack[-1].name == "p" or name in ("li", "tr", "td", "th", "option", "dt", "dd") \
                and stack[-1].name == name:
            close()
        if markup[4].endswith("/"):
            continue
        above, count = stack[-1], count + 1
        above.children += 1
        named = _names(markup[4])
        dropped = above.dropped or name in _NO_TEXT or (name == "header" and not above.content) \
            or bool(named and name not in ("html", "body") and _NAMED.search(named))
        stack.append(_Element(name, dropped, not dropped and (above.content or name in _CONTENT),
                              count, zlib.crc32(f"{name}{above.children}".encode("utf-8", "replace"),
                                                above.place),
                              f"{name} {_DIGITS.sub('', named)}",
                              in_article=above.in_article or name in _CONTENT))
    line.append(html[last:])
    end_block()
    while len(stack) > 1:
        close()
    if stack[0].has_content:
        for element, frame in beside:
            if not element.in_article:
                note(element, frame)
    return page


def host(url: str) -> Column:
    """The host of an address, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"://([^/?#]*)", 1))


def _page(url: str, html: str) -> Column:
    return F.xxhash64(host(url), html)


def _read(htmls: pd.Series) -> pd.DataFrame:
    """A hash of each page's text, and its subtrees with their places."""
    rows = []
    for page in map(parse, htmls):
        text = page.text(set()).encode("utf-8", "surrogatepass")
        rows.append((_number(xxhash.xxh64_digest(text)), list(page.places), list(page.places.values())))
    return pd.DataFrame(rows, columns=["content", "subtree", "place"])


def page_subtrees(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The subtrees of every different page: ``host``, ``page``, ``content``, ``subtree``, ``place``.

    ``page`` is a hash of the page with its host, ``content`` one of its text. A
    page without subtrees has one row, in which ``subtree`` is NULL.
    """
    read = F.pandas_udf(_read, "content long, subtree array<long>, place array<long>")
    return (pages.select(host(url).alias("host"), _page(url, html).alias("page"),
                         read(html).alias("read"))
            .select("host", "page", "read.content",
                    F.explode_outer(F.arrays_zip("read.subtree", "read.place")).alias("at"))
            .select("host", "page", "content", "at.subtree", "at.place")
            .distinct())


def site_templates(subtrees: DataFrame) -> DataFrame:
    """The ``host`` and ``subtree`` of what recurs across a host's pages.

    Pages with the same text count once, so an article that is found under
    several addresses is no template. A passage that a few articles of a large
    site share at different places is none either.
    """
    texts = subtrees.groupBy("host", "content", "subtree").agg(F.min("place").alias("place"))
    sizes = texts.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    recurring = (texts.where("subtree is not null")
                 .groupBy("host", "subtree", "place").agg(F.count("*").alias("n"))
                 .groupBy("host", "subtree").agg(F.sum("n").alias("n"), F.max("n").alias("at_place"))
                 .where(F.col("n") >= MIN_PAGES))
    return (recurring.join(sizes, "host")
            .where((F.col("at_place") >= MIN_PAGES) | (F.col("n") >= MIN_SHARE * F.col("pages")))
            .select("host", "subtree"))


def main_text(pages: DataFrame, url: str = "url", html: str = "html",
              name: str = "text", by_name: bool = True) -> DataFrame:
    """Add ``name``, the main text of every page; empty if it has none.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by line ends. A NULL page is
    empty; pages without an address share one host. A column called ``name`` is
    replaced. Without ``by_name``, only what the site repeats goes.
    """
    subtrees = materialize(page_subtrees(pages, url, html))
    templates = materialize(subtrees.join(site_templates(subtrees), ["host", "subtree"])
                            .groupBy("page").agg(F.collect_set("subtree").alias("template")))
    if (templates.agg(F.sum(F.size("template"))).first()[0] or 0) <= BROADCAST_SUBTREES:
        templates = F.broadcast(templates)

    @F.pandas_udf("string")
    def text(htmls: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([parse(h).text(set() if t is None else set(t), by_name)
                          for h, t in zip(htmls, found)], dtype="object")

    keyed = pages.select(F.struct("*").alias("row"), _page(url, html).alias("page"))
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c != name]
    return (keyed.join(templates, "page", "left")
            .select(*kept, text(F.col("row")[html], "template").alias(name)))
