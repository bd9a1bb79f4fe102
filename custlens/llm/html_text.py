"""Main text of web pages by comparing each page with its nearest neighbour.

Pages of a site share their menus, notices and footers. Each page is paired with the page of
the same host whose URL path comes closest, the lines of both are aligned by a longest
common subsequence, and lines that both have are deleted. What the markup itself says comes
first: lines inside an article are its text even if another page quotes them, and elements
marked as navigation, advert, form, comment and the like are none even if no other page has
them. Lines without either mark are decided by the comparison.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.batches import map_batches
from custlens.llm.hashing import word_hashes
from custlens.operators.ranking import positions
from custlens.session import stored

# Elements without an end tag, elements that hold a block of text, and elements whose
# content is never part of the main text. A form is dropped inside an article only: elsewhere it
# can hold the whole page.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
DROPPED = set("aside button canvas dialog fieldset footer head iframe menu nav noscript object script select style svg template textarea".split())
# Names in a class, id or role that say the same, unless the article itself follows inside.
# Only whole names count: "no-sidebar" and "related-work" hold main text.
DROPPED_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice popup promo promotion related search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Last parts of names such as "cookie-banner" and "ad-slot", which count by their first part.
CONTAINERS = set("area banner bar body box container form list overlay panel popup section slot thread unit widget wrap wrapper".split())
# Readers' comments are no main text even where each of them is an article.
COMMENTS = set("comment comments disqus".split())
# Elements that end an open one of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
GONE, NONE, OPEN, MAIN = "gone", "none", "open", "main"


def marked_names(names: str) -> set[str]:
    """The words of ``DROPPED_WORDS`` that an element's names stand for."""
    parts = [re.split("[-_]+", name) for name in names.lower().split()]
    return {p[0] for p in parts if len(p) == 1 or len(p) == 2 and p[1] in CONTAINERS} & DROPPED_WORDS


class PageLines(HTMLParser):
    """Lines of a page (one per block, white space as single spaces), each with its mark."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str]] = []
        self.text: list[str] = []
        self.elements: list[tuple[str, str]] = []
        self.feed(html)
        self.close()
        self.end_line()

    @property
    def mark(self) -> str:
        return self.elements[-1][1] if self.elements else OPEN

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line and self.mark not in (GONE, NONE):
            self.lines.append((line, self.mark))

    def leave(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` holds it."""
        for i in range(len(self.elements) - 1, -1, -1):
            tag = self.elements[i][0]
            if tag in tags:
                self.end_line()
                del self.elements[i:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self.end_line()
            self.leave({"p"}, BLOCK - {"p"})
            if tag in CLOSES:
                self.leave(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        named = dict(attrs)
        names = marked_names(" ".join(named.get(k) or "" for k in ("class", "id", "role", "itemprop")))
        mark = self.mark
        if mark == GONE or tag in DROPPED or "hidden" in named:
            mark = GONE
        elif tag == "header" and mark != MAIN or tag == "form" and mark == MAIN:
            mark = NONE
        elif tag not in ("html", "body", "main") and names:
            mark = GONE if names & COMMENTS or "article" in {t for t, _ in self.elements} else NONE
        elif tag in ("article", "main") or named.get("role") == "main" or named.get("itemprop") == "articleBody":
            mark = MAIN
        self.elements.append((tag, mark))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            if tag in {t for t, _ in self.elements}:
                self.end_line()
                self.leave({tag}, set())
        else:
            for i in range(len(self.elements) - 1, -1, -1):
                if self.elements[i][0] == tag:
                    del self.elements[i:]
                    return
                if self.elements[i][0] in BLOCK:
                    return

    def handle_data(self, data: str) -> None:
        if self.mark not in (GONE, NONE):
            self.text.append(data)


def length_rows(own: list[int], other: list[int]) -> Iterator[int]:
    """Rows of the length table of common subsequences. Each is one number whose clear bits are
    the places in ``other`` where the length grows, so a row costs one addition."""
    places: dict[int, int] = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    full = row = (1 << len(other)) - 1
    yield row
    for line in own:
        both = row & places.get(line, 0)
        row = (row + both | row - both) & full
        yield row


def last_lengths(own: list[int], other: list[int]) -> np.ndarray:
    """Length of a longest common subsequence of ``own`` and each beginning of ``other``."""
    for row in length_rows(own, other):
        pass
    bits = np.frombuffer(row.to_bytes(len(other) // 8 + 1, "little"), np.uint8)
    return np.append(0, np.cumsum(1 - np.unpackbits(bits, bitorder="little")[: len(other)].astype(np.int64)))


def shared_lines(own: list[int], other: list[int], cells: int = 1 << 28) -> list[int]:
    """Indexes into ``own`` of a longest common subsequence with ``other``.

    Pages whose table has more than ``cells`` cells (of one bit) are cut in two where a longest
    one passes, so memory does not grow with the product of their lengths.
    """
    if len(own) * len(other) > cells and len(own) > 1:
        half = len(own) // 2
        lengths = last_lengths(own[:half], other) + last_lengths(own[half:][::-1], other[::-1])[::-1]
        cut = int(lengths.argmax())
        return shared_lines(own[:half], other[:cut], cells) + [half + i for i in shared_lines(own[half:], other[cut:], cells)]
    rows = list(length_rows(own, other))
    found, i, j = [], len(own), len(other)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        elif not rows[i - 1] >> j - 1 & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.append(i)
    return found[::-1]


def page_lines(pages: DataFrame) -> DataFrame:
    """Columns ``page_id`` and ``url``, ``lines``, and for the lines without a mark their
    indexes ``open`` and ``digests``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                found = [PageLines(h or "").lines for h in part["html"]]
                opened = [[i for i, (_, mark) in enumerate(lines) if mark == OPEN] for lines in found]
                texts = [["".join(lines[i][0].split()).encode("utf-8", "replace") for i in o] for lines, o in zip(found, opened)]
                yield part[["page_id", "url"]].assign(
                    lines=[[line for line, _ in lines] for lines in found],
                    open=opened,
                    digests=[word_hashes(t)[0].view("int64") if t else [] for t in texts],
                )

    kinds = [pages.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    schema = f"page_id {kinds[0]}, url {kinds[1]}, lines array<string>, open array<int>, digests array<bigint>"
    return map_batches(pages.select("page_id", "url", "html"), run, schema)


def repeated_lines(rows: DataFrame) -> DataFrame:
    """``host``, ``content`` and ``cut``: the lines that a page shares with its nearest neighbour.

    ``rows`` has ``host``, ``path``, ``content``, ``open`` and ``digests``. Rows of a host with
    the same content are one page, at the first of their paths, so that no page is compared
    with its own copy. Neighbours are the pages before and after in the order of host and
    path; the one whose path agrees for longer is nearer, and a page alone on its host has none.
    """
    first = [F.min("path").alias("path"), F.first("open").alias("open"), F.first("digests").alias("digests")]
    pages = stored(rows.filter("host is not null").groupBy("host", "content").agg(*first), "distinct_pages")
    placed = positions(pages, [], [F.col("host"), F.col("path"), F.col("content")])
    placed = stored(placed, "page_order")
    other = placed.select(F.explode(F.array(F.col("position") - 1, F.col("position") + 1)).alias("position"), F.struct("host", "path", "digests").alias("other"))

    def agreeing(a: str, b: str) -> int:
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = []
            for path, opened, own, near in zip(batch["path"], batch["open"], batch["digests"], batch["near"]):
                nearest = max(near, key=lambda o: (agreeing(path, o["path"]), o["path"], len(o["digests"])))
                cuts.append([int(opened[i]) for i in shared_lines(list(own), list(nearest["digests"]))])
            yield batch[["host", "content"]].assign(cut=cuts)

    pairs = placed.join(other, "position").filter("host = other.host")
    near = pairs.groupBy("host", "content").agg(F.first("path").alias("path"), F.first("open").alias("open"), F.first("digests").alias("digests"), F.collect_list("other").alias("near"))
    return near.mapInPandas(run, "host string, content bigint, cut array<int>").filter(F.size("cut") > 0)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each row of ``pages``.

    Blocks are joined by a line break in page order. A page that is null, empty or without
    main text has an empty ``text``. Rows may repeat, and copies of a page on one host have the
    same text. A page without a URL has no neighbour.
    """
    address = F.regexp_replace(F.lower("url"), r"^[a-z]+://(www\.)?", "")
    rows = page_lines(pages).withColumns({
        "host": F.regexp_extract(address, r"^[^/?#]*", 0),
        "path": F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1),
        "content": F.xxhash64("lines", "open"),
    })
    rows = stored(rows, "page_lines")
    cuts = stored(repeated_lines(rows), "repeated_lines")
    left = F.filter("lines", lambda _, i: ~F.array_contains("cut", i))
    text = F.array_join(F.when(F.col("cut").isNull(), F.col("lines")).otherwise(left), "\n")
    found = rows.join(cuts, ["host", "content"], "left").select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
