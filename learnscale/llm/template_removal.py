"""Main text of web pages, without what a site repeats on its pages.

Every element of a page has a hash of its whole subtree. Spark counts next to how many different texts of a host each
subtree stands, and subtrees that recur next to many of them are deleted. Copies of an article don't make it a template, as
what stands next to it is the same each time. Paragraphs and headings inside an article always stay.

Elements are also left out if they say by their tag, role or class that they are no part of the text. A class never
removes an element that holds the article, as many sites describe the layout of a whole page by words such as sidebar.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnscale.llm.text import bound_arrow_batches
from learnscale.session import work_path

MIN_TEXTS = 5
MIN_SHARE = 0.1

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SKIPPED = frozenset("head nav footer aside form script style noscript template button select textarea iframe svg dialog menu".split())
_MAIN = frozenset(("article", "main"))
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd figcaption td th".split())
_BLOCKS = _TEXT | _MAIN | frozenset(
    "address body caption details div dl fieldset figure header hgroup hr html ol section summary table tbody tfoot thead tr ul title".split()) | _SKIPPED
#: An element that may stay open ends where one of these begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert alertdialog menu".split())
#: Words in classes and ids of elements that never hold the text.
_NEVER_TEXT = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|popup|comments?|disqus|respond|replies|breadcrumbs?|pagination|pager|"
    r"share|sharing|related|recommended|newsletter|subscribe|signup|login)(?:$|[_-])", re.I)
#: Words for other boxes around a text, which classes of the whole page use as well.
_BOX = re.compile(r"(?:^|[_-])(?:banner|notice|modal|overlay|sidebar|widget|menu|nav|navbar|social|masthead|footer)(?:$|[_-])", re.I)
_CONTENT = re.compile(r"(?:^|[_-])(?:content|post|entry|story|article|main|body|page|layout|wrapper|container)(?:$|[_-])", re.I)
#: A name with one of these tells what a page has or lacks, as in has-sidebar or no-comments.
_STATE = re.compile(r"(?:^|[_-])(?:has|no|not|with|without|is|show|hide|enabled|disabled|open|closed|on|off)(?:$|[_-])", re.I)


@lru_cache(100_000)
def _kind(names: str) -> str:
    """What classes and ids say: "never" part of the text, a "box" unless it holds the article, or nothing."""
    own = [n for n in names.split() if not _STATE.search(n)]
    if any(map(_NEVER_TEXT.search, own)):
        return "never"
    boxes = [n for n in own if _BOX.search(n)]
    return "box" if boxes and not any(_CONTENT.search(n) for n in own if n not in boxes) else ""


@dataclass
class _Element:
    tag: str
    skipped: bool  #: it or an element around it is no part of the text
    main: bool  #: it is an article, or inside one
    box: int = -1  #: its number, if its class says that it is a box
    digest: xxhash.xxh3_64 = field(default_factory=xxhash.xxh3_64)


class _Page(HTMLParser):
    """Collects the blocks of a page with the subtrees that hold them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._found: list[tuple[str, bool, list[int], list[int]]] = []
        self.blocks: list[tuple[str, bool, list[int]]] = []  #: text, inside an article, places of its subtrees
        self._boxes: list[set[str]] = []  #: for each box the tags in it that show where the article is
        self.subtrees: list[int] = []  #: hash of each subtree that may be deleted
        self._open: list[tuple[_Element, int]] = [(_Element("", False, False), -1)]
        self._text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self._found.append((text, self._open[-1][0].main, [at for _, at in self._open if at >= 0], [e.box for e, _ in self._open if e.box >= 0]))

    def _close(self) -> None:
        element, at = self._open.pop()
        value = element.digest.intdigest()
        if at >= 0:
            self.subtrees[at] = value
        self._open[-1][0].digest.update(value.to_bytes(8, "little"))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_block()
            ends = _ENDS.get(tag) or {"p"}
            for i in range(len(self._open) - 1, 0, -1):
                name = self._open[i][0].tag
                if name in ends or name == "p":
                    while len(self._open) > i:
                        self._close()
                    break
                if name in _BLOCKS:
                    break
        elif tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            return
        around = self._open[-1][0]
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")}
        kind = _kind(f"{named.get('class', '')} {named.get('id', '')}") if named and tag not in ("html", "body") else ""
        off = (tag in _SKIPPED or "hidden" in named or named.get("aria-hidden") == "true" or named.get("role") in _ROLES
               or tag == "header" and not around.main or kind == "never")
        main = around.main or tag in _MAIN
        element = _Element(tag, around.skipped or off, main)
        if tag in ("article", "main", "h1", "p") and self._boxes and not element.skipped:
            for other, _ in self._open:
                if other.box >= 0:
                    self._boxes[other.box].add(tag)
        if kind == "box":
            element.box = len(self._boxes)
            self._boxes.append(set())
        element.digest.update(f"{tag} {named.get('class', '')} {named.get('id', '')}")
        deletable = tag in _BLOCKS and tag not in ("html", "body") and not (main and (tag in _TEXT or tag in _MAIN))
        if deletable:
            self.subtrees.append(0)
        self._open.append((element, len(self.subtrees) - 1 if deletable else -1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML has no empty elements of this form but the void ones

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            name = self._open[i][0].tag
            if name == tag:
                if tag in _BLOCKS or any(x.tag in _BLOCKS for x, _ in self._open[i:]):
                    self._end_block()
                while len(self._open) > i:
                    self._close()
                return
            if name in _BLOCKS and tag not in _BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        around = self._open[-1][0]
        around.digest.update(" ".join(data.split()))
        if not around.skipped:
            self._text.append(data)

    def finish(self, html: str) -> _Page:
        self.feed(html)
        self.close()
        self._end_block()
        while len(self._open) > 1:
            self._close()
        off = {i for i, tags in enumerate(self._boxes) if not (tags & _MAIN or {"h1", "p"} <= tags)}
        self.blocks = [(text, main, around) for text, main, around, boxes in self._found if off.isdisjoint(boxes)]
        return self


def main_text(html: str | None, recurring: frozenset[int] = frozenset()) -> str:
    """The blocks of a page that are neither skipped nor inside a recurring subtree, one a line.

    If some of them stand inside an article or main element, only those count. Empty for null.
    """
    page = _Page().finish(html or "")
    kept = [(text, main) for text, main, around in page.blocks if not any(page.subtrees[i] in recurring for i in around)]
    article = [text for text, main in kept if main]
    return "\n".join(article or [text for text, _ in kept])


def _neighbours(page: _Page) -> Iterator[tuple[int, int]]:
    """Each subtree with text and a hash of the longest block outside it; subtree 0 stands for no element at all."""
    blocks = sorted(((len(text), text, set(around)) for text, _, around in page.blocks), key=lambda b: b[:2], reverse=True)
    for i in {-1}.union(*(around for _, _, around in blocks)):
        outside = next((text for _, text, around in blocks if i not in around), "")
        yield page.subtrees[i] if i >= 0 else 0, xxhash.xxh3_64_intdigest(outside)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different pairs of subtree and text next to it on the pages of each host."""
    for batch in batches:
        found = {(host, *pair) for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                 for pair in _neighbours(_Page().finish(html or ""))}
        yield pa.RecordBatch.from_pydict({
            "host": pa.array([h for h, _, _ in found], pa.string()), "subtree": pa.array([x - (1 << 63) if x else 0 for _, x, _ in found], pa.int64()),
            "text": pa.array([x - (1 << 63) for _, _, x in found], pa.int64())})


def site_templates(pages: DataFrame, host: str = "host", html: str = "html", min_texts: int = MIN_TEXTS,
                   min_share: float = MIN_SHARE) -> DataFrame:
    """For each host with any: the hashes of subtrees next to at least ``min_texts`` and ``min_share`` of its different texts.

    The counts are written first, so that every page is parsed once for both the subtrees and the texts of its host.
    """
    spark, path = pages.sparkSession, work_path(pages.sparkSession, "subtree_counts")
    (pages.select(F.coalesce(host, F.lit("")).alias("host"), html).mapInArrow(_pairs, "host string, subtree long, text long").distinct()
     .groupBy("host", "subtree").agg(F.count("*").alias("texts")).where(f"subtree = 0 or texts >= {int(min_texts)}").write.parquet(path))
    counts = spark.read.parquet(path)
    total = counts.where("subtree = 0").select("host", F.col("texts").alias("total"))
    often = counts.where("subtree != 0").join(total, "host")
    return often.where(F.col("texts") >= min_share * F.col("total")).groupBy("host").agg(F.collect_list("subtree").alias("subtrees"))


def extract_main_text(pages: DataFrame, host: str = "host", html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of every page. Pages without a host count as one site.

    The templates are written first, so that Spark knows their size: small ones go to every executor, and
    only large ones make the pages move.
    """
    spark = pages.sparkSession
    bound_arrow_batches(spark)
    path = work_path(spark, "site_templates")
    site_templates(pages, host, html).write.parquet(path)
    templates = spark.read.parquet(path).select(F.col("host").alias("_site"), F.col("subtrees").alias("_subtrees"))

    def extract(html: pa.Array, subtrees: pa.Array) -> pa.Array:
        known: dict[tuple, frozenset[int]] = {}
        out = []
        for page, own in zip(html.to_pylist(), subtrees.to_pylist()):
            key = tuple(own or ())
            if key not in known:
                known[key] = frozenset(x + (1 << 63) for x in key)
            out.append(main_text(page, known[key]))
        return pa.array(out, pa.string())

    joined = pages.join(templates, F.coalesce(F.col(host), F.lit("")) == F.col("_site"), "left")
    return joined.withColumn(name, F.arrow_udf(extract, "string").asNondeterministic()(F.col(html), F.col("_subtrees"))).drop("_site", "_subtrees")
