"""Main text of web pages, with a style tree of each site.

The pages of a host share templates. Their element trees are laid over each
other: a node of the merged tree is a path of tags and classes. A node whose
content is the same on page after page tells little and has a low importance;
one whose content differs has a high one. Elements that say what they are, such
as ``nav`` or ``article``, keep that meaning. Low branches are cut from each page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipreg.llm.shared import saved, small_side

#: Nodes below this importance are cut, if the host shows them on enough pages.
LEAST_IMPORTANCE, LEAST_PAGES = 0.5, 5

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"<]*"|'[^'<]*'|[^>"'])*)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Za-z][a-z]+|[A-Z]+|[a-z]")
#: Elements whose content is not markup.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that do not start a new block of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
MAIN = {"article", "main"}
NOISE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "object", "canvas"}
#: Parts of class names, ids and roles that mark what is not the article.
NOISE_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
disclaimer footer form masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related respond
search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget""".split())
#: Elements that an open element of the same kind ends at.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class Block(NamedTuple):
    """Text between two block borders. ``known``: True inside the article, False in a part that is none, else None."""

    path: str
    known: bool | None
    text: str


def _role(tag: str, attributes: str, known: bool | None) -> tuple[bool | None, str]:
    names = " ".join(filter(None, (x for m in _NAMES.findall(attributes) for x in m))) if "=" in attributes else ""
    if known is False or tag in NOISE or tag == "header" and known is None:
        return False, names
    if names and NOISE_NAMES & {x.lower() for x in _PART.findall(names)} and tag not in ("html", "body", *MAIN):
        return False, names
    return True if tag in MAIN else known, names


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without scripts, styles and comments."""
    found: list[Block] = []
    stack: list[tuple[str, str, bool | None]] = [("", "", None)]
    text: list[str] = []

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            # Inline elements do not count as a place of their own.
            found.append(Block(stack[-1][1], stack[-1][2], joined))

    at = 0
    while token := _TOKEN.search(page, at):
        text.append(page[at: token.start()])
        at = token.end()
        closing, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        if tag in RAW and not closing:
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in INLINE and not closing and "=" not in attributes:
            continue
        if closing:
            # The end of an inline element reaches no further than the block that it stands in.
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag or tag in INLINE and stack[i][0] not in INLINE), 0)
            if stack[place][0] == tag:
                if tag not in INLINE or stack[-1][2] != stack[place - 1][2]:
                    flush()
                del stack[place:]
            continue
        known, names = _role(tag, attributes, stack[-1][2])
        if tag in INLINE:
            if known != stack[-1][2]:
                flush()
                stack.append((tag, stack[-1][1], known))
            continue
        flush()
        ended = CLOSED_BY_NEXT.get(tag, set()) | ({"p"} if tag in _ENDS_P else set())
        if stack[-1][0] in ended:
            stack.pop()
            known, names = _role(tag, attributes, stack[-1][2])
        if tag not in VOID:
            stack.append((tag, f"{stack[-1][1]}/{tag}.{names}" if names else f"{stack[-1][1]}/{tag}", known))
    text.append(page[at:])
    flush()
    return found


def main_text(page: str, low: set[int]) -> str:
    """The page's blocks, without those that tags or names mark as no part of the text and those whose node is in ``low``."""
    return "\n".join(b.text for b in blocks(page) if b.known is not False and _hash(b.path) not in low)


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def host(url: Column) -> Column:
    """The host of an address; null for a null address, which is a site of its own."""
    return F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def style_tree(pages: DataFrame) -> DataFrame:
    """Nodes of each host's merged tree: ``host, node, pages, importance``.

    The importance is the entropy of the node's contents, each weighted by the pages
    that show it: 0 if all its pages show the same, 1 if no content comes twice.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for site, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen: set[int] = set()
                for node, content in {(_hash(b.path), _hash(b.text)) for b in blocks(page.as_py() or "")}:
                    rows.append((site, node, content, int(node not in seen)))
                    seen.add(node)
            columns = zip(*rows) if rows else [()] * 4
            yield pa.record_batch([pa.array(x, k) for x, k in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                                  ["host", "node", "content", "first"])

    contents = pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(nodes, "host string, node long, content long, first long")
    return (
        contents.groupBy("host", "node", "content").agg(F.count("*").alias("shown"), F.sum("first").alias("first"))
        .groupBy("host", "node").agg(F.sum("first").alias("pages"), (F.sum(F.col("shown") * F.log("shown")) / F.sum("shown")).alias("sameness"))
        .select("host", "node", "pages", F.when(F.col("pages") > 1, 1 - F.col("sameness") / F.log("pages")).otherwise(1.0).alias("importance"))
    )


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    White space inside a block becomes one space, and blocks are joined by line
    feeds. Pages without text or with null html give an empty text. Rows that
    repeat a page_id each get a row.
    """
    low = (
        style_tree(pages).where((F.col("importance") < LEAST_IMPORTANCE) & (F.col("pages") >= LEAST_PAGES))
        .groupBy("host").agg(F.collect_set("node").alias("low"))
    )
    low = small_side(saved(low.withColumnRenamed("host", "site")), 10_000)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", set(nodes.as_py() or ())) for page, nodes in zip(batch.column("html"), batch.column("low"))]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    sites = pages.select("page_id", "url", "html").join(low, host(F.col("url")).eqNullSafe(F.col("site")), "left")
    texts = sites.select("page_id", "url", "html", "low").mapInArrow(extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
