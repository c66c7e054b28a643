"""Main text of web pages, found by what the pages of a host have in common.

The pages of a host share templates, so their articles lie in the same places.  A place is the
path of containers around a text: tags with their classes, numbers generalised
(``page>body>div.post-0``).  Every page scores its containers by the text in them, links aside, and
votes for the innermost one that holds most of it.  Spark counts the votes of each host.  Each
page is then read again and gives all text in the host's winning container; a page that has
none of the winners gives that of its own.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
left out wherever they are, by their tags or by words in their class or id.  Character
references are decoded and white space within a block becomes one space.  Blocks are joined by
line breaks.  Null and empty pages, and pages without an article, have an empty text.  Pages
without a host vote together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.stored import stored

# Share of a page's text that the container it votes for must hold.
MOST_TEXT = 0.7

# A container wins with this share of its host's votes, so a host can have several templates.
LEAST_VOTES = 0.05

# A host's winners are copied, so that the pages of a large host need not meet in one task.
SALTS = 32

# The path of a whole page, and how many containers a path can name; what lies deeper belongs
# to the last of them.
ROOT = "page"
DEEPEST = 40

CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center", "blockquote", "ul", "ol", "dl", "table"}

# Elements that hold an article as a whole; words in their class do not count against them.
TRUSTED = {"html", "body", "main", "article"}

DROPPED_TAGS = {
    "head", "title", "nav", "menu", "footer", "aside", "form", "button", "select", "textarea", "script", "style",
    "noscript", "template", "iframe", "object", "svg", "canvas", "dialog",
}

# Words of class names and ids that mark what does not belong to the article.
DROPPED_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "recommended", "related", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}

# These belong to the article if they are inside it, and to the page if not.
HEADERS = {"header"}

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

INLINE_TAGS = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}


class PageReader(HTMLParser):
    """Collects ``blocks``: (path of containers, text, characters inside links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, int]] = []
        # Open elements: tag, path, whether their text is left out, whether in an article.
        self.open: list[tuple[str, str, bool, bool]] = [("", ROOT, False, False)]
        self.count: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = 0

    def read(self, html: str) -> list[tuple[str, str, int]]:
        self.feed(html)
        self.close()
        self.end_block()
        return self.blocks

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.open[-1][1], text, self.linked))
            self.text, self.linked = [], 0

    def cut(self, tag: str) -> None:
        """Close the innermost element ``tag`` and all in it."""
        while True:
            closed = self.open.pop()[0]
            self.count[closed] -= 1
            if closed == tag:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
            if self.count["p"]:
                self.cut("p")
        if tag in VOID_TAGS:
            self.handle_data(" ")
            return
        _, path, dropped, inside = self.open[-1]
        names = " ".join(value or "" for name, value in attributes if name in ("class", "id"))
        words = set(re.findall("[a-z]+", names.lower())) if names and tag not in TRUSTED else set()
        dropped = dropped or tag in DROPPED_TAGS or bool(words & DROPPED_WORDS)
        dropped = dropped or (not inside and (tag in HEADERS or bool(words & HEADERS)))
        if tag in CONTAINERS and path.count(">") < DEEPEST:
            classes = next((value or "" for name, value in attributes if name == "class"), "")
            path += ">" + ".".join([tag, *sorted(re.sub("[0-9]+", "0", classes.replace(">", "")).split())])
        self.open.append((tag, path, dropped, inside or tag in ("article", "main")))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        # Only void elements close themselves.
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        if self.count[tag]:
            self.cut(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)
            if self.count["a"]:
                self.linked += len(data)


def within(path: str, container: str) -> bool:
    return path == container or path.startswith(container + ">")


def best_container(blocks: list[tuple[str, str, int]]) -> str | None:
    """The innermost path with most of the page's text, links aside."""
    held: Counter[str] = Counter()
    for path, text, linked in blocks:
        score = max(len(text) - linked, 0) + 1
        parts = path.split(">")
        for k in range(len(parts)):
            held[">".join(parts[: k + 1])] += score
    if not held:
        return None
    enough = MOST_TEXT * sum(max(len(text) - linked, 0) + 1 for _, text, linked in blocks)
    return max((p for p, score in held.items() if score >= enough), key=lambda p: (p.count(">"), p))


def main_text(html: str | None, winners: list[str] | None) -> str:
    """Text of the first of ``winners`` that the page has, or else of its own best container."""
    blocks = PageReader().read(html or "")
    for container in [*(winners or []), best_container(blocks)]:
        found = [text for path, text, _ in blocks if container is not None and within(path, container)]
        if found:
            return "\n".join(found)
    return ""


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_containers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host, winners``: containers that the pages of a host vote for, most votes first."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_container(PageReader().read(page.as_py() or "")) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(best, pa.string())], names=["host", "path"])

    votes = pages.select(_host(F.col(url)).alias("host"), F.col(html).alias("html")).mapInArrow(vote, "host string, path string")
    counted = votes.where("path is not null").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    # Paths with few votes are taken out before those of a host are brought together.
    totals = counted.groupBy("host").agg(F.sum("votes").alias("total"))
    winning = counted.join(totals, "host").where(F.col("votes") >= LEAST_VOTES * F.col("total"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("less"), "path")))
    return winning.groupBy("host").agg(ranked.alias("ranked")).select("host", F.col("ranked.path").alias("winners"))


def extract_texts(pages: DataFrame, id_col: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, text`` and its number of characters ``n_chars`` for each page."""
    winners = stored(host_containers(pages, url, html), "host-containers")
    salted = winners.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), _host(F.col(url)).alias("host"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("id", "url"), F.lit(SALTS)).cast("int")).join(salted, ["host", "salt"], "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), paths.as_py()) for page, paths in zip(batch.column("html"), batch.column("winners"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.select("id", "url", "html", "winners").mapInArrow(extract, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_col), "url", "text", F.length("text").cast("long").alias("n_chars"))
