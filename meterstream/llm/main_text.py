"""Main text of web pages: subtrees that recur across a site are its template and are deleted."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterstream.llm.tables import read_table, small_batches, stored, text_or_empty

#: Elements without content of their own.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
#: Elements that are never part of an article's text.
ASIDE = RAW | {"head", "nav", "header", "footer", "aside", "button", "select", "dialog", "menu", "svg", "object"}
#: Whole class names, ids and roles of navigation, notices, adverts and reader comments. As a part of a name (``with-sidebar``,
#: ``elementor-widget``) these words also mark wrappers of an article and say nothing.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "related", "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
    "comment-list", "comment-respond", "comments-area", "related-posts",
}
#: Names of readers' comments and of the parts of a page that hold them; an article in there is a comment.
COMMENT_NAMES = {"comment", "comments", "comment-body", "comment-list", "comments-area", "disqus", "replies"}
#: Elements that begin a block of text of their own.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure", "form", "h1", "h2", "h3", "h4",
    "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | ASIDE
#: Open elements that the start of another one closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Quotes count only at the start of an attribute's value. Nothing here is tried twice, and an unclosed tag ends at the next one.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|</([a-zA-Z][^\s/<>]*)[^<>]*>|<([a-zA-Z][^\s/<>]*)((?>[^<>=]+|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)>""", re.S
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"\s+")


class Element:
    """An element with its texts and elements in page order."""

    __slots__ = ("aside", "comments", "content", "declared", "inside", "name", "wraps")

    def __init__(self, name: str, attributes: str = "", parent: Element | None = None) -> None:
        self.name, self.content = name, []
        names = {name for found in _NAMES.findall(attributes) for name in "".join(found).lower().split()} if "=" in attributes else set()
        self.aside = name in ASIDE or (name not in ("html", "body", "article", "main") and bool(names & ASIDE_NAMES))
        self.inside = parent is not None and (parent.inside or parent.aside)  # whether an aside is around it
        self.comments = bool(names & COMMENT_NAMES) or parent is not None and parent.comments
        self.declared = name == "main" or name == "article" and not self.comments
        self.wraps = False  # whether a declared article or main part is inside


def parse(page: str) -> Element:
    """The element tree of a page; unclosed and stray tags are borne with.

    The root is ``declared`` if an article or main part stands outside all asides.
    """
    root = Element("html")
    stack, at = [root], 0
    opened_names: Counter[str] = Counter()  # open elements of each name
    while found := _MARKUP.search(page, at):
        if found.start() > at:
            stack[-1].content.append(html.unescape(page[at : found.start()]))
        at = found.end()
        if close := found[1]:
            name = close.lower()
            if opened_names[name]:
                while len(stack) > 1:
                    ended = stack.pop().name
                    opened_names[ended] -= 1
                    if ended == name:
                        break
        elif opened := found[2]:
            name = opened.lower()
            if name in BLOCKS:
                while len(stack) > 1 and (stack[-1].name == "p" or any(e.name == "p" for e in stack[-3:]) and stack[-1].name not in BLOCKS):
                    opened_names[stack.pop().name] -= 1
            if len(stack) > 1 and stack[-1].name in CLOSED_BY.get(name, ()):
                opened_names[stack.pop().name] -= 1
            element = Element(name, found[3], stack[-1])
            stack[-1].content.append(element)
            if element.declared:
                for outer in reversed(stack):
                    if outer.wraps:
                        break
                    outer.wraps = True
                root.declared = root.declared or not element.inside
            if name in RAW:
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                element.content.append(page[at : end.start() if end else len(page)])
                at = end.end() if end else len(page)
            elif name not in VOID and not found[3].endswith("/"):
                stack.append(element)
                opened_names[name] += 1
    stack[-1].content.append(html.unescape(page[at:]))
    return root


def subtree_hashes(root: Element) -> dict[int, int]:
    """A 64-bit hash of each element with text below it, by the element's identity."""
    hashes: dict[int, int] = {}
    todo = [(root, False)]
    while todo:
        element, ready = todo.pop()
        if not ready:
            todo.append((element, True))
            todo += [(part, False) for part in element.content if isinstance(part, Element)]
            continue
        parts = [hashes.get(id(part)) if isinstance(part, Element) else _SPACE.sub(" ", part).strip() for part in element.content]
        if parts := [part for part in parts if part]:
            hashes[id(element)] = _digest(element.name, parts)
    return hashes


def _digest(name: str, parts: list[int | str]) -> int:
    return int.from_bytes(hashlib.blake2b(repr((name, parts)).encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def blocks(root: Element, deleted: set[int], hashes: dict[int, int]) -> list[str]:
    """Texts of the blocks outside deleted subtrees and asides, with single blanks.

    Only whole blocks are deleted, never a phrase inside a sentence. What a page declares as its article is never taken for template, even
    if other pages of the site repeat a passage of it, and no element around an article or main part is deleted as a whole, unless it is
    an aside with a teaser and the page has its article elsewhere. A form goes unless it holds most of the page's text.
    """
    out: list[list[str]] = [[]]
    whole = cache(partial(_text_size, root))
    todo: list[tuple[Element | str | None, bool]] = [(root, False)]
    while todo:
        part, declared = todo.pop()
        if part is None:
            out.append([])
        elif isinstance(part, str):
            out[-1].append(part)
        elif part.name == "br":
            out[-1].append(" ")
        else:
            declared = declared or part.name == "article"
            edge = [(None, declared)] if part.name in BLOCKS else []
            aside = part.aside or part.name == "form" and 2 * _text_size(part) < whole()
            kept = part.wraps and not (aside and root.declared) or not aside and (declared or part.name not in BLOCKS or hashes.get(id(part)) not in deleted)
            todo += [*edge, *((inner, declared) for inner in reversed(part.content) if kept), *edge]
    return [text for parts in out if (text := _SPACE.sub(" ", "".join(parts)).strip())]


def _text_size(element: Element) -> int:
    """Characters of text in an element, blanks left out."""
    size, todo = 0, [element]
    while todo:
        for part in todo.pop().content:
            if isinstance(part, str):
                size += len("".join(part.split()))
            elif part.name not in RAW:
                todo.append(part)
    return size


def _hash(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, pages, found = batch.column("host").to_pylist(), [], []
        for page in batch.column("html").to_pylist():
            root = parse(page)
            hashes = subtree_hashes(root)
            pages.append(hashes.get(id(root), 0))
            found.append(np.array([*set(hashes.values())], np.int64))
        sizes = [len(own) for own in found]
        columns = [pa.array(hosts, pa.string()).take(pa.array(np.repeat(np.arange(len(hosts)), sizes))), pa.array(np.repeat(np.array(pages, np.int64), sizes)), pa.array(np.concatenate(found))]
        yield pa.RecordBatch.from_arrays(columns, ["host", "page", "subtree"])


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True):
            root = parse(page)
            deleted = set(template or ())
            texts.append("\n".join(blocks(root, deleted, subtree_hashes(root) if deleted else {})))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def host_of(url: str) -> "F.Column":
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(pages: DataFrame, least_pages: int = 10, least_share: float = 0.2) -> DataFrame:
    """``host`` and its ``template``: hashes of subtrees on at least that many, and that share, of its distinct pages.

    A site with fewer pages than ``least_pages`` has no template. Copies of a
    page count once, so an article that is published at several addresses is
    not taken for a template.
    """
    found = pages.mapInArrow(_hash, "host string, page long, subtree long").distinct()
    counts = found.groupBy("host", "subtree").agg(F.count("*").alias("pages"))
    sizes = found.where("subtree = page").groupBy("host").agg(F.count("*").alias("all_pages"))
    recurring = counts.where(F.col("pages") >= least_pages).join(sizes, "host").where(F.col("pages") >= least_share * F.col("all_pages"))
    return recurring.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", least_pages: int = 10, least_share: float = 0.2) -> DataFrame:
    """All columns of the pages but the markup, with the main ``text`` (in place of a column of that name): one line for each block.

    Subtrees of the site's template outside its declared articles go, as do elements that HTML itself or
    their class names mark as navigation, adverts, notices or reader
    comments. At most ``1 / least_share`` times a page's subtrees can recur,
    which bounds a template. Null or empty markup gives an empty text, pages
    without an address share one nameless host, and repeated rows each return.
    """
    small_batches(pages.sparkSession)
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text"))).alias("row"), host_of(url_col).alias("host"), text_or_empty(html_col).alias("html"))
    templates = stored(site_templates(rows.select("host", "html"), least_pages, least_share))
    ready = rows.join(templates, "host", "left").select("row", "html", "template")
    return ready.mapInArrow(_extract, StructType([ready.schema["row"], StructField("text", StringType())])).select("row.*", "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
