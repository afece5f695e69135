"""Main text of web pages.

Markup decides first: an article or main element holds the text, and menus,
headers, footers, sidebars, notices, adverts, forms and comments do not.  Pages
without such an element keep what markup leaves open, less the boilerplate of their
host.  For that the suffixes of all token streams of a host are named by their leading
tokens, by prefix doubling, and dealt out by these names, so that the distinct pages
of each run of tokens are counted over the whole host; runs found on several are
removed and the others stay.  Copies of one text, small changes included, count as
one page, so that a text does not become boilerplate by being repeated.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatloom.llm.common import saved, table

#: Elements that never hold the main text, and elements that do.
ASIDE = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "button", "select",
         "textarea", "iframe", "svg", "dialog", "menu", "head", "title"}
MAIN = {"article", "main"}

#: Elements that stand in a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Whole class names, ids and roles that mark a part as not the main text.  Names that
#: only contain such a word, as no-sidebar or has-comments, tell of the page's layout.
MARKS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
         "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
         "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
         "ad-banner", "ad-container", "ad-slot", "ad-unit", "comment-list", "comments-area", "cookie-banner",
         "cookie-consent", "cookie-notice", "footer-menu", "main-menu", "main-nav", "main-navigation", "nav-bar", "nav-menu",
         "newsletter-signup", "page-footer", "related-articles", "related-posts", "share-buttons", "side-bar", "site-footer",
         "site-nav", "site-navigation", "social-links", "social-share", "widget-area"}

#: A name of several parts marks a part of the page when it ends in a mark, as reader-comments, or
#: begins with one and ends in such a word, as advert-box; but not after a word on the layout.
BOXES = {"area", "block", "box", "container", "form", "list", "panel", "section", "slot", "unit", "wrap", "wrapper"}
LAYOUT = {"has", "hide", "left", "no", "right", "show", "with", "without"}


def is_mark(name: str) -> bool:
    """Whether a class name, id or role tells of something beside the main text."""
    parts = name.split("-")
    return name in MARKS or len(parts) > 1 and parts[0] not in LAYOUT and (
        parts[-1] in MARKS or parts[0] in MARKS and parts[-1] in BOXES)


#: Elements that marks never leave out, as they hold the page or its main text.
HOLDERS = {"html", "body"} | MAIN

#: A run of this many tokens (a power of two) on this many pages of a host is boilerplate.
RUN_TOKENS, RUN_PAGES = 8, 3


class PageReader(HTMLParser):
    """Collects the blocks of a page as (text, whether it lies in the main element)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, bool, bool]] = []  # element, left out, in the main element
        self.names = [Counter()]  # names of open elements: outside main elements, then in each from its own on

    def state(self) -> tuple[bool, bool]:
        return self.open[-1][1:] if self.open else (False, False)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.state()[1]))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
            if self.open and self.open[-1][0] == "p":
                self.leave()
        elif tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        named = {w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().replace("_", "-").split()}
        out, main = self.state()
        marked = tag in ASIDE or tag not in HOLDERS and any(map(is_mark, named)) or tag == "header" and not main
        if marked or tag not in INLINE:
            if marked and tag in INLINE:
                self.end_block()
            self.open.append((tag, out or marked, main or tag in MAIN and not out))
            if tag in MAIN:
                self.names.append(Counter())
            self.names[-1][tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        # nothing inside a main element ends it but its own end
        if self.names[-1][tag]:
            if tag in INLINE:
                self.end_block()
            while self.leave() != tag:
                pass

    def leave(self) -> str:
        """Close the innermost element and return its name."""
        tag = self.open.pop()[0]
        self.names[-1][tag] -= 1
        if tag in MAIN:
            self.names.pop()
        return tag

    def handle_data(self, data: str) -> None:
        if not self.state()[0]:
            self.text.append(data)

    def unknown_decl(self, data: str) -> None:
        pass


def page_blocks(html: str) -> tuple[list[str], bool]:
    """The blocks of a page, and whether they come from its main element."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    main = [t for t, inside in reader.blocks if inside]
    return (main, True) if main else ([t for t, _ in reader.blocks], False)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        read = [page_blocks(h or "") for h in batch["html"]]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                            "blocks": [b for b, _ in read], "settled": [s for _, s in read]})


def run_digests(tokens: list[str], host: int) -> np.ndarray:
    """For each place with RUN_TOKENS tokens from there on, a 64-bit digest of them and the host."""
    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ b >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ x >> np.uint64(32)

    digests, size = pd.util.hash_array(np.array(tokens, dtype=object)), 1
    while size < RUN_TOKENS:
        digests = joined(digests[:-size], digests[size:])
        size *= 2
    return joined(digests, np.full(len(digests), host, np.int64).view(np.uint64)).view(np.int64)


def _tokens(blocks: list[str]) -> list[str]:
    return [t for b in blocks for t in b.split()]


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"_stream": batch["_stream"], "_runs": [
            np.unique(run_digests(_tokens(b), h)) for b, h in zip(batch["blocks"], batch["_host"], strict=True)]})


def copies(tokens: list[str], host: int, runs: np.ndarray, pages: np.ndarray) -> int:
    """How many pages hold the text of this one, given on how many ``pages`` each of its shared ``runs`` is.

    A token found on n pages weighs 1/n, so a menu on every page says little and a
    text of its own much.  Half of the weight, and a run's worth of tokens, must be on
    no more pages than the result.
    """
    digests, order = run_digests(tokens, host), np.argsort(runs)
    runs, pages = runs[order], pages[order]
    at = np.minimum(np.searchsorted(runs, digests), len(runs) - 1)
    found = np.where(runs[at] == digests, pages[at], 1)
    held = np.ones(len(tokens), np.int64)
    for k in range(RUN_TOKENS):
        held[k:k + len(found)] = np.maximum(held[k:k + len(found)], found)
    held.sort()
    weight = np.cumsum(1 / held)
    return int(held[max(RUN_TOKENS - 1, np.searchsorted(weight, weight[-1] / 2))])


def _shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"_stream": batch["_stream"], "_share": [
            1 / copies(_tokens(b), h, r, n) for b, h, r, n in zip(
                batch["blocks"], batch["_host"], batch["_runs"], batch["_pages"], strict=True)]})


def _without_boilerplate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for blocks, host, common in zip(batch["blocks"], batch["_host"], batch["_common"], strict=True):
            digests = run_digests(_tokens(blocks), host)
            starts = np.flatnonzero(np.isin(digests, common)) if common is not None else np.zeros(0, np.int64)
            covered = np.zeros(len(digests) + RUN_TOKENS - 1, bool)
            for k in range(RUN_TOKENS):
                covered[starts + k] = True
            kept, at = [], 0
            for b in blocks:
                tokens = b.split()
                kept.append(" ".join(t for t, c in zip(tokens, covered[at:at + len(tokens)], strict=True) if not c))
                at += len(tokens)
            out.append([b for b in kept if b])
        yield batch[["page_id", "url"]].assign(blocks=out)


def common_runs(pages: DataFrame) -> DataFrame:
    """Per token stream (_stream) of ``pages`` with boilerplate, the digests of its boilerplate runs (_common).

    Pages with the same tokens are one stream, and n near copies count 1/n each.
    """
    streams = pages.select("_stream", "_host", "blocks").dropDuplicates(["_stream"])
    held = streams.mapInPandas(_runs, "_stream long, _runs array<long>").select("_stream", F.explode("_runs").alias("_run"))
    held = saved(held, "page-runs")
    often = held.groupBy("_run").agg(F.count(F.lit(1)).alias("_pages")).filter("_pages > 1")
    shared = saved(held.join(often, "_run"), "shared-runs")
    by_page = shared.groupBy("_stream").agg(F.collect_list("_run").alias("_runs"), F.collect_list("_pages").alias("_pages"))
    shares = streams.join(by_page, "_stream").mapInPandas(_shares, "_stream long, _share double")
    common = (shared.join(shares, "_stream").groupBy("_run").agg(F.sum("_share").alias("_different"))
              .filter(F.col("_different") > RUN_PAGES - 0.001))
    return shared.join(common, "_run", "left_semi").groupBy("_stream").agg(F.collect_list("_run").alias("_common"))


def main_texts(pages: DataFrame) -> DataFrame:
    """One row (page_id, url, text, n_chars) per page: its main blocks joined by blank lines.

    NULL and empty pages have an empty text, repeated rows get one row each, and an
    empty table gives no rows.
    """
    read = saved(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
                 .mapInPandas(_read, "page_id long, url string, blocks array<string>, settled boolean"), "page-blocks")
    host = F.xxhash64(F.coalesce(F.regexp_extract("url", r"^[a-z]+://([^/?#]+)", 1), F.lit("")))
    stream = F.array_join("blocks", " ")
    # a page with fewer tokens than a run has no boilerplate
    settled = F.col("settled") | (F.size(F.split(stream, " ")) < RUN_TOKENS)
    open_ = read.filter(~settled).withColumn("_host", host).withColumn("_stream", F.xxhash64("_host", stream))
    cleaned = open_.join(common_runs(open_), "_stream", "left").select("page_id", "url", "blocks", "_host", "_common").mapInPandas(
        _without_boilerplate, "page_id long, url string, blocks array<string>")
    text = F.array_join("blocks", "\n\n")
    return read.filter(settled).select("page_id", "url", "blocks").union(cleaned).select(
        "page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(table(spark, tables, "pages"))
