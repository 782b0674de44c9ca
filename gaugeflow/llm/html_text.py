"""Extract the main text of web pages, without what a host repeats.

Markup tells most of a page's furniture: menus, footers, adverts, comments. Where a
page marks no article, the rest shows by repetition: runs of six words are counted
over all pages of a host, and blocks that runs of several distinct pages cover are
furniture too. A longer repeated passage is covered by the runs in it.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.tokens import Words, hash_words, mix, text_bytes, windows
from gaugeflow.plans.common import write_and_reload

#: Elements without text of the article, and elements without any text.
FURNITURE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "iframe", "noscript",
                  "svg", "template"}
#: Elements without visible text that end only at their own end tag, whatever they hold.
RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.I) for tag in ("script", "style", "textarea", "title")}
#: Names in a class, id or role that mark furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "login", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
    "promoted", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: A name made of these and the words above marks furniture too, such as site-footer; has-sidebar does not.
PLACE_WORDS = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "global", "group", "inner",
    "item", "items", "links", "list", "main", "outer", "page", "panel", "posts", "primary", "secondary", "section",
    "site", "slot", "top", "unit", "wrap", "wrapper"}
ARTICLE_TAGS = {"article", "main"}
INLINE_TAGS = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
               "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
               "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: These end where the next of their kind begins; a paragraph ends at any block.
UNCLOSED_TAGS = {"dd", "dt", "li", "option", "td", "th", "tr"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: A comment, a declaration or a tag with its attributes; each ends at the latest where the page ends.
#: Nothing in it is read twice, so broken markup costs no more time than any other.
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)"
    r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"?|'[^']*+'?|[^\s>]*+))*+)>?)", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

ARTICLE, OTHER = 1, 0
RUN_WORDS = 6
MOST_COVERED = 0.8
#: Share of a page's visible text from which on marked articles are its main text, and not teasers.
LEAST_MARKED = 0.2
#: Number of distinct pages of a host from which on a run is furniture.
LEAST_PAGES = 4


def names_furniture(attributes: str) -> bool:
    """Whether a whole name in the class, id or role of an element marks furniture."""
    for value in NAMES.findall(attributes):
        for name in "".join(value).lower().split():
            words = set(re.findall(r"[a-z]+", name))
            if words & FURNITURE_WORDS and words <= FURNITURE_WORDS | PLACE_WORDS:
                return True
    return False


def read_markup(page: str) -> Iterator[tuple[str, int, bool, str, str]]:
    """Stretches of text, each with the tag after it: text, place, whether it is an end tag, name and attributes."""
    at = 0
    while found := MARKUP.search(page, at):
        tag = (found[2] or "").lower()
        yield page[at:found.start()], found.start(), bool(found[1]), tag, found[3] or ""
        at = found.end()
        if tag in RAW_ENDS and not found[1]:
            end = RAW_ENDS[tag].search(page, at)
            at = end.start() if end else len(page)
    yield page[at:], len(page), False, "", ""


def page_blocks(page: str) -> list[tuple[str, int]]:
    """Blocks of visible text outside marked furniture, each with whether an article element holds it.

    An element that holds the page's article is no furniture, whatever its name. Articles
    inside furniture, such as comments, stay hidden where the page has text in another one.
    """
    shown: set[int] = set()
    blocks, filled, around = _read_blocks(page, shown)
    for tag in ("main", "article"):
        if tag in around and tag not in filled:
            shown = shown | around[tag][1]
            blocks, filled, around = _read_blocks(page, shown)
    return blocks


def _read_blocks(page: str, shown: set[int]) -> tuple[list[tuple[str, int]], set[str], dict[str, tuple[int, set[int]]]]:
    """Blocks of a page in which the elements that start at the places ``shown`` are no furniture.

    Also the article tags with visible text, and for each article tag the places of the
    elements that hide its least hidden ones, after how many hide each of these. An
    element left open ends with the element around it.
    """
    blocks: list[tuple[str, int]] = []
    pieces: list[str] = []
    opened: list[tuple[str, bool]] = []
    names: Counter[str] = Counter()
    hiding: list[int] = []
    holding: list[str] = []
    filled: set[str] = set()
    around: dict[str, tuple[int, set[int]]] = {}

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((text, ARTICLE if holding else OTHER))
            if holding and len(filled) < len(ARTICLE_TAGS):
                filled.update(holding)
        pieces.clear()

    def end_element() -> str:
        name, hides = opened.pop()
        names[name] -= 1
        if hides:
            hiding.pop()
        if name in ARTICLE_TAGS:
            holding.pop()
        return name

    for text, place, is_end, tag, attributes in read_markup(page):
        if not hiding:
            pieces.append(text)
        if not tag or tag in RAW_ENDS or tag in INLINE_TAGS and not hiding and not NAMES.search(attributes):
            if tag == "br":
                pieces.append(" ")
            continue
        if is_end:
            if names[tag]:
                if tag not in INLINE_TAGS:
                    end_block()
                while end_element() != tag:
                    pass
            continue
        if opened and tag not in INLINE_TAGS and (opened[-1][0] == "p" or opened[-1][0] == tag in UNCLOSED_TAGS):
            end_block()
            end_element()
        hides = place not in shown and (
            tag in FURNITURE_TAGS or tag == "header" and not holding
            or tag not in ARTICLE_TAGS | {"body", "html"} and names_furniture(attributes))
        if hiding and tag in ARTICLE_TAGS:
            least, places = around.get(tag, (len(hiding) + 1, set()))
            if len(hiding) < least:
                around[tag] = len(hiding), set(hiding)
            elif len(hiding) == least:
                places.update(itertools.takewhile(lambda outer: outer not in places, reversed(hiding)))
        if tag not in INLINE_TAGS or hides:
            end_block()
        if tag not in VOID_TAGS and not attributes.rstrip().endswith("/"):
            opened.append((tag, hides))
            names[tag] += 1
            if hides:
                hiding.append(place)
            if tag in ARTICLE_TAGS:
                holding.append(tag)
    end_block()
    return blocks, filled, around


def split_article(blocks: list[tuple[str, int]]) -> tuple[str | None, list[str]]:
    """The text of a page's marked articles, if they are its main text, and all other blocks."""
    marked = [text for text, kind in blocks if kind == ARTICLE]
    if marked and sum(map(len, marked)) >= LEAST_MARKED * sum(len(text) for text, _ in blocks):
        return "\n\n".join(marked), [text for text, kind in blocks if kind == OTHER]
    return None, [text for text, _ in blocks]


def _read_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each page that marks its article, and the blocks outside articles of every page."""
    for batch in batches:
        for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            pages = [split_article(page_blocks(page or "")) for page in rows.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("page_id"), rows.column("url"), pa.array([text for text, _ in pages], pa.string()),
                 pa.array([blocks for _, blocks in pages], pa.list_(pa.string()))], ["page_id", "url", "text", "blocks"])


def block_runs(blocks: list[str], host: int) -> tuple[Words, np.ndarray]:
    """Words of a page's blocks, and the hash of the host and the run that starts at each word."""
    words = hash_words(*text_bytes(pa.array(blocks, pa.string())), lower=True)
    return words, mix(windows(words.hashes, range(RUN_WORDS)) ^ np.uint64(host % 2**64)).view(np.int64)


def _list_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct run of each page."""
    for batch in batches:
        for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            runs = [np.unique(block_runs(blocks, host)[1]) for blocks, host in
                    zip(rows.column("blocks").to_pylist(), rows.column("host").to_pylist())]
            page = pa.array(np.repeat(np.arange(len(runs)), [len(r) for r in runs]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row").take(page), rows.column("content").take(page),
                 rows.column("marked").take(page), pa.array(np.concatenate(runs))],
                ["row", "content", "marked", "run"])


def own_text(blocks: list[str], host: int, repeated: list[int] | None) -> str:
    """Join the blocks that the repeated runs of a page don't cover."""
    if repeated:
        words, runs = block_runs(blocks, host)
        covered = np.zeros(len(words.hashes), bool)
        starts = np.flatnonzero(np.isin(runs, np.array(repeated, np.int64)))
        for k in range(RUN_WORDS):
            covered[starts + k] = True
        share = np.bincount(words.owners(), covered, len(blocks)) / np.maximum(np.diff(words.offsets), 1)
        blocks = [text for text, part in zip(blocks, share) if part <= MOST_COVERED]
    return "\n\n".join(blocks)


def _join_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            texts = [own_text(*page) for page in
                     zip(*(rows.column(name).to_pylist() for name in ("blocks", "host", "repeated")))]
            yield pa.RecordBatch.from_arrays(
                [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Where a page marks its article, that is its text; elsewhere all blocks that are not
    furniture. Character references are decoded, white space in a block becomes one
    space, and blocks are joined by an empty line. A null or empty page has the empty
    text; repeated rows are kept. Pages without a host count as one host. Pages of equal
    text count once, so copies of a page don't make it furniture. The runs of a host are
    counted by hash, so no task holds a host.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z]+://([^/?#]+)", 1), F.lit(""))
    read = (pages.select("page_id", "url", "html")
            .mapInArrow(_read_pages, "page_id long, url string, text string, blocks array<string>")
            .select("*", F.xxhash64(host).alias("host"), F.xxhash64("text", "blocks").alias("content"),
                    F.col("text").isNotNull().alias("marked"), F.monotonically_increasing_id().alias("row")))
    # Written, so that pages are read once and their row numbers stay.
    read = write_and_reload(spark, read, "page-blocks")
    runs = (read.where(F.size("blocks") > 0).select("row", "host", "content", "marked", "blocks")
            .mapInArrow(_list_runs, "row long, content long, marked boolean, run long"))
    often = runs.groupBy("run").agg(F.count_distinct("content").alias("n")).where(F.col("n") >= LEAST_PAGES)
    # Both written first, so that Spark plans the joins from their sizes.
    often = write_and_reload(spark, often.select("run"), "repeated-runs")
    found = (runs.where("NOT marked").join(often, "run", "left_semi")
             .groupBy("row").agg(F.collect_list("run").alias("repeated")))
    found = write_and_reload(spark, found, "runs-of-pages")
    other = (read.where("NOT marked").select("row", "page_id", "url", "host", "blocks").join(found, "row", "left")
             .select("page_id", "url", "host", "blocks", "repeated")
             .mapInArrow(_join_blocks, "page_id long, url string, text string"))
    return (read.where("marked").select("page_id", "url", "text").unionByName(other)
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
