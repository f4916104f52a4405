"""Main text of web pages, found with one style tree per site.

All pages of a host are merged into a tree of styles: a node is a chain of
tags with their classes.  A node whose texts come back from page to page has
little entropy to offer and is unimportant; one that says something new on
every page is important.  An inner node is as important as the text below it.
The unimportant branches of the host's tree are then cut from each page.
Copies of a page count once.

Markup helps where entropy cannot tell: adverts and menus that change from
page to page are cut for their tags and classes, and an ``article`` is kept on
sites with few pages.  But a form, or a class such as ``widget``, says nothing
if it encloses most of a page's text: then it is part of the page's layout.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import materialize, ship_by_value
from tidewater.llm.arrow_text import blocks
from tidewater.sources.tables import read_table

#: Branches less important than this are cut.
LEAST_IMPORTANCE = 0.4
#: What markup declares as content is cut below this, when nearly all pages say the same, and never on fewer pages.
LEAST_OF_CONTENT, FEW_PAGES = 0.1, 5
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTENT = {"article", "main"}
#: Tags that may enclose a whole page, so that their classes say nothing about a part of it.
WHOLE_PAGE = {"html", "body"}
BOILERPLATE = {"head", "nav", "footer", "aside", "menu", "dialog", "button", "select"}
#: Words in a class, id or role that mark adverts, notices and reader comments.
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments", "contentinfo", "cookie",
    "cookies", "newsletter", "sponsored", "subscribe"}
#: Words that mark menus and side matter, but also the layout around a text.
FRAME_WORDS = {
    "banner", "footer", "menu", "nav", "navbar", "navigation", "notice", "popup", "promo", "related", "share", "sidebar",
    "social", "widget"}
#: A form or frame with more than this share of the text around it belongs to the layout.
LAYOUT = 0.8
#: Class names that tell a state of the page or post, such as ``has-sidebar`` or ``comments-open``.
_STATE = re.compile("(?:has|no|with|without|is|not)-.*|.*-(?:open|opened|closed|on|off|enabled|disabled)")
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|iframe|textarea|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[a-z/!?][^>]*>", re.S | re.I)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _marks(attributes: str | None) -> list[str]:
    """The names in the class, id and role of a tag, without digits."""
    found = " ".join("".join(m) for m in _MARKS.findall(attributes or "")).lower()
    return sorted({"-".join(re.findall("[a-z]+", name)) for name in found.split()} - {""})


def _mark_words(names: list[str]) -> set[str]:
    return {word for name in names if not _STATE.fullmatch(name) for word in name.split("-")}


def page_blocks(page: str) -> list[tuple[str, str]]:
    """``(style, text)`` of every text block in page order.  A style is the chain of enclosing tags.

    Adverts within a line of text, such as in a ``span``, are left out.
    """
    found, words, path, hidden, at = [], [], [], [], 0

    def flush():
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            found.append(("/".join(path), text))
        words.clear()

    for token in _TOKEN.finditer(page):
        if not hidden:
            words.append(page[at:token.start()])
        at, tag = token.end(), (token["tag"] or "").lower()
        if tag in INLINE:
            if tag == "br":
                words.append(" ")
            elif token["end"]:
                if hidden and hidden[-1][0] == tag:
                    hidden.pop()
            elif tag not in VOID and (hidden or token["attributes"] and BOILERPLATE_WORDS & _mark_words(_marks(token["attributes"]))):
                hidden.append((tag, len(path)))
            continue
        if not tag:
            continue
        flush()
        names = [x.split(".")[0] for x in path]
        if token["end"]:
            if tag in names:
                del path[len(names) - 1 - names[::-1].index(tag):]
        elif tag not in VOID:
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and names and names[-1] == tag or names[-1:] == ["p"]:
                path.pop()    # these end the one before them
        while hidden and hidden[-1][1] > len(path):      # an inline tag ends with its block at the latest
            hidden.pop()
        if not token["end"] and tag not in VOID:
            path.append(".".join([tag, *_marks(token["attributes"])]))
    if not hidden:
        words.append(page[at:])
    flush()
    return found


def _cut_by_tag(parts: list[str]) -> bool:
    inside = False
    for part in parts:
        tag = part.partition(".")[0]
        if tag in BOILERPLATE or tag == "header" and not inside:
            return True
        inside = inside or tag in CONTENT
    return False


def declared(found: list[tuple[str, str]]) -> dict[str, str]:
    """For each style of a page ``content``, ``boilerplate`` or nothing, as its tags and classes say themselves.

    Classes and forms around an ``article`` or ``main``, or around nearly all text, do not speak for it.
    """
    lengths, size, says = Counter(), Counter(), {}
    for style, text in found:
        lengths[style] += len(text)
    for style, n in lengths.items():
        parts = style.split("/")
        if _cut_by_tag(parts):
            says[style] = "boilerplate"
            continue
        size.update({k: n for k in ["", *("/".join(parts[:k + 1]) for k in range(len(parts)))]})
    for style in lengths.keys() - says.keys():
        verdict, scope, node = "", size[""], ""
        for part in style.split("/"):
            tag, *names = part.split(".")
            node = f"{node}/{part}" if node else part
            words = _mark_words(names) if names and tag not in WHOLE_PAGE else set()
            if tag in CONTENT:
                verdict, scope = "content", size[node]
            if BOILERPLATE_WORDS & words or (tag == "form" or FRAME_WORDS & words) and size[node] <= LAYOUT * scope:
                verdict = "boilerplate"
        says[style] = verdict
    return says


def own_blocks(page: str | None) -> list[tuple[str, str]]:
    """``(node, text)`` of the blocks that markup does not rule out; a node is a style with what it declares."""
    found = page_blocks(page or "")
    says = declared(found)
    return [(f"{says[style]}:{style}", text) for style, text in found if says[style] != "boilerplate"]


def _features(batches):
    for block in blocks(batches, "html"):
        rows = []
        for host, page in zip(block.column("host").to_pylist(), block.column("html").to_pylist()):
            found = own_blocks(page)
            # Pages that differ only in what markup rules out, such as another advert, are one page.
            key = hashlib.blake2b(repr(found).encode("utf-8", "replace"), digest_size=8).digest()
            seen = set()
            for node, text in dict.fromkeys(found):
                rows.append((host, int.from_bytes(key, "big", signed=True), node, text, node not in seen))
                seen.add(node)
        columns = zip(*rows) if rows else [()] * 5
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "page", "node", "text", "opens"])


def unimportant(nodes: list[tuple[str, float, int, int]]) -> list[str]:
    """The nodes to cut from a site's tree, given as ``node, entropy, pages, size``.

    A branch is as important as the text below it on average.  One that has more than half of the site's text is
    never cut as a whole.
    """
    own, size, worth = {}, Counter(), Counter()
    for node, entropy, pages, n in nodes:
        says, _, style = node.partition(":")
        sure = pages < 2 or says == "content" and (pages < FEW_PAGES or entropy >= LEAST_OF_CONTENT)
        own[node] = 1.0 if sure else entropy
        parts = style.split("/")
        branches = ["/".join(parts[:k]) for k in range(1, len(parts) + 1)]
        size.update(dict.fromkeys(branches, n))
        worth.update(dict.fromkeys(branches, n * own[node]))
    most = sum(n for *_, n in nodes) / 2
    low = {branch for branch, n in size.items() if n <= most and worth[branch] < LEAST_IMPORTANCE * n}

    def cut(node: str) -> bool:
        parts = node.partition(":")[2].split("/")
        return own[node] < LEAST_IMPORTANCE or any("/".join(parts[:k]) in low for k in range(1, len(parts)))
    return sorted(filter(cut, own))


def _cut_lists(batches):
    for batch in batches:
        nodes = [[(x["node"], x["entropy"], x["pages"], x["size"]) for x in of] for of in batch.column("nodes").to_pylist()]
        yield pa.RecordBatch.from_pydict({"host": batch.column("host"), "cut": pa.array(map(unimportant, nodes), pa.list_(pa.string()))})


def style_trees(pages: DataFrame) -> DataFrame:
    """``host, node, entropy, pages, size`` over all pages (``host, html``).

    ``entropy`` is that of a node's texts over the distinct pages, as a share of the most it could have: 1 if no text
    of the node comes back, 0 if all pages say the same.  ``size`` is the node's text on all distinct pages.
    """
    # A row per text of a distinct page; ``opens`` marks one of them for each node, so its sum counts the node's pages.
    texts = (pages.select("host", "html").mapInArrow(_features, "host string, page long, node string, text string, opens boolean")
             .select("host", "node", "page", F.xxhash64("text").alias("text"), F.length("text").alias("length"),
                     F.col("opens").cast("int").alias("opens")).distinct()
             .groupBy("host", "node", "text", "length").agg(F.count("*").alias("n"), F.sum("opens").alias("opens")))
    spread = F.try_divide(F.sum(F.col("n") * F.log("n")), F.sum("n") * F.log(F.sum("n")))
    return texts.groupBy("host", "node").agg((1 - F.coalesce(spread, F.lit(0.0))).alias("entropy"), F.sum("opens").alias("pages"),
                                             F.sum(F.col("n") * F.col("length")).alias("size"))


def _extract(batches):
    for block in blocks(batches, "html"):
        texts = []
        for page, cut in zip(block.column("html").to_pylist(), block.column("cut").to_pylist()):
            cut = set(cut or ())
            texts.append("\n".join(text for node, text in own_blocks(page) if node not in cut))
        yield pa.RecordBatch.from_pydict({"page_id": block.column("page_id"), "url": block.column("url"), "text": texts,
                                          "n_chars": np.array([len(t) for t in texts], np.int64)})


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``.

    Blocks are in page order, one to a line, with single spaces.  Null html
    gives an empty text.  Pages without a host form one site; repeated rows
    get equal texts.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    # One row per host, as long as its list of styles.  Written first, so Spark knows whether it is small.
    cuts = materialize(style_trees(pages).groupBy("host").agg(F.collect_list(F.struct("node", "entropy", "pages", "size")).alias("nodes"))
                       .mapInArrow(_cut_lists, "host string, cut array<string>").where(F.size("cut") > 0), "trees")
    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.join(cuts, "host", "left").select("page_id", "url", "html", "cut")
            .mapInArrow(_extract, f"page_id {kind}, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))


ship_by_value(__name__)
