"""Extracts the main text of web pages, using what the pages of a site have in common.

Pages of one host are merged into a site style tree: a node for every path of
elements, such as ``body/div.story/p``, with the layouts and contents that its
pages show there.  A node that varies from page to page matters; one that
looks and reads the same everywhere is decoration.  Importance is the larger
of the two normalised entropies.

Elements can also say what they are.  Menus, footers, adverts and the like
are never main text, however much they vary.  The style tree decides about the
other containers; inside marked articles only about those whose names hint at
an aside, such as ``cookie-notice``.  An article that a site shows on many
pages counts once there, so it isn't taken for decoration.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage
from tripnet.llm.url_reputation import host_of

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|[^<]+|<""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
MAIN = frozenset(["article", "main"])
ASIDE = frozenset("nav header footer aside form button select menu dialog head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus"
    " footer header menu nav navbar navigation newsletter notice popup promo related search share sidebar social sponsored".split()
)
# Elements that hold text of their container, such as its headings and lists.
TEXT = frozenset("blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split())
# Elements that end where the next of their kind begins.
SELF_ENDING = {"p": frozenset(["p"]), "li": frozenset(["li"]), "td": frozenset(["td", "th"]), "tr": frozenset(["tr", "td", "th"]), "dd": frozenset(["dt", "dd"])}


class Element(NamedTuple):
    """An open element: what it is in its site's style tree, and what it says about itself."""

    node: int
    marked: bool
    aside: bool
    removable: bool


ROOT = Element(0, False, False, False)


@functools.lru_cache(maxsize=100_000)
def _element(parent: Element, tag: str, names: tuple[str, ...]) -> Element:
    """The element of a tag and its class, id and role names within ``parent``.

    The style tree may remove containers.  Headings, paragraphs and the like
    without a name of their own stay or go with their container: a site that
    writes "Summary" above every summary doesn't mean it as decoration.
    Within articles, a container must also hint at being an aside.
    """
    node = int.from_bytes(blake2b(f"{parent.node}/{tag}.{'.'.join(names)}".encode("utf-8", "replace"), digest_size=8).digest(), signed=True)
    marked = parent.marked or tag in MAIN or "main" in names
    aside = parent.aside or tag in ASIDE or not ASIDE_NAMES.isdisjoint(names)
    hinted = any(part in ASIDE_NAMES for name in names for part in re.split("[-_]", name))
    return Element(node, marked, aside, hinted if marked else bool(names) or tag not in TEXT)


def _tokens(page: str) -> Iterator[re.Match[str] | str]:
    """Tags, and the text between them as plain strings."""
    # After the last ">" no tag can end, so no tag is looked for there.
    end, last = page.rfind(">") + 1, None
    for last in TOKEN.finditer(page, 0, end):
        if last[3] is not None:
            yield last
        elif last[0][0] != "<" or last[0] == "<":
            yield last[0]
    cut_off = last is not None and last[3] is None and last[0][:1] == "<" and not last[0].endswith(">")
    if not cut_off:
        yield page[end:].partition("<!--")[0]


def page_events(page: str) -> Iterator[Element | str | None]:
    """A page as its elements where they open, None where one closes, and its blocks of text.

    White space runs, line breaks included, become one space.
    """
    tags, open_elements, text = [], [ROOT], []
    counts: Counter[str] = Counter()

    def block() -> Iterator[str]:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            yield words

    def close() -> None:
        counts[tags.pop()] -= 1
        open_elements.pop()

    for token in _tokens(page):
        if isinstance(token, str):
            text.append(token)
            continue
        closing, tag, attributes = token[2], token[3].lower(), token[4]
        if tag in INLINE:
            continue
        if tag in VOID:
            text.append(" ")
            continue
        yield from block()
        if closing:
            while counts[tag]:
                last = tags[-1]
                close()
                yield None
                if last == tag:
                    break
            continue
        if tags and tags[-1] in SELF_ENDING.get(tag, SELF_ENDING["p"]):
            close()
            yield None
        names = sorted({n for found in NAMES.findall(attributes) for n in "".join(found).lower().split()}) if attributes else []
        tags.append(tag)
        counts[tag] += 1
        open_elements.append(_element(open_elements[-1], tag, tuple(names)))
        yield open_elements[-1]
    yield from block()
    yield from [None] * len(tags)


def _checksum(number: int, before: int) -> int:
    return crc32(number.to_bytes(8, signed=True), before)


def page_nodes(page: str) -> list[tuple[int, int, int, int]]:
    """``(node, layout, content, article)`` of each node that holds text outside asides.

    ``layout`` and ``content`` are checksums of what lies below the node.
    Nodes that hold marked articles have the checksum of these, others -1.
    """
    found: dict[int, list[int]] = {}
    article = 0
    # Of each open element: checksums of layout and content, and whether it holds text and article text.
    open_elements: list[tuple[Element, list[int]]] = [(ROOT, [0, 0, 0, 0])]
    for event in page_events(page):
        element, own = open_elements[-1]
        if isinstance(event, Element):
            open_elements.append((event, [0, 0, 0, 0]))
        elif isinstance(event, str):
            if not element.aside:
                words = crc32(event.encode("utf-8", "replace"))
                own[:] = _checksum(0, own[0]), _checksum(words, own[1]), 1, own[3] | element.marked
                article = _checksum(words, article) if element.marked else article
        else:
            open_elements.pop()
            if own[2]:
                for total, node in ((found.setdefault(element.node, [0, 0, 0, 0]), 0), (open_elements[-1][1], element.node)):
                    total[:] = _checksum(own[0], _checksum(node, total[0])), _checksum(own[1], total[1]), 1, total[3] | own[3]
    return [(node, layout, content, article if holds else -1) for node, (layout, content, _, holds) in found.items()]


def style_tree(pages: DataFrame) -> DataFrame:
    """``(host, node, importance)`` for pages ``(host, html)``: one row per node of each host's style tree.

    Importance runs from 0 (every page the same) to 1 (no two pages alike).
    Pages that show the same article count as one for the nodes that hold it.
    """

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, *node) for host, page in zip(batch["host"], batch["html"], strict=True) for node in page_nodes(page or "")]
            yield pd.DataFrame(rows, columns=["host", "node", "layout", "content", "article"])

    seen = pages.select("host", "html").mapInPandas(look, "host string, node long, layout long, content long, article long")
    seen = seen.groupBy("host", "node", "layout", "content", "article").agg(F.count("*").alias("n"))
    seen = seen.withColumn("n", F.when(F.col("article") < 0, F.col("n")).otherwise(1))
    views = F.explode(F.array(F.struct(F.lit("layout").alias("kind"), F.col("layout").alias("view")), F.struct(F.lit("content").alias("kind"), F.col("content").alias("view"))))
    counts = seen.select("host", "node", "n", views.alias("v")).groupBy("host", "node", "v.kind", "v.view").agg(F.sum("n").alias("n"))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    varied = counts.groupBy("host", "node", "kind").agg(F.when(total > 1, entropy / F.log(total)).otherwise(1.0).alias("varied"), total.alias("pages"))
    return varied.groupBy("host", "node").agg(F.max("varied").alias("importance"), F.max("pages").alias("pages"))


def main_text(page: str, unimportant: frozenset[int] = frozenset()) -> str:
    """All blocks outside asides and unimportant containers, joined by empty lines."""
    blocks, removed = [], [False]
    aside = [False]
    for event in page_events(page):
        if isinstance(event, Element):
            removed.append(removed[-1] or (event.removable and event.node in unimportant))
            aside.append(event.aside)
        elif isinstance(event, str):
            if not removed[-1] and not aside[-1]:
                blocks.append(event)
        else:
            removed.pop()
            aside.pop()
    return "\n\n".join(blocks)


def extract_text(pages: DataFrame, unimportant_below: float = 0.2, doubt: float = 2.0, most_broadcast: int = 1_000_000) -> DataFrame:
    """``(page_id, url, text)``, one row per page; repeated rows each have theirs.

    Containers less important than ``unimportant_below`` are removed.  A few
    pages say little about a site, so each importance is drawn towards a half
    as if ``doubt`` more pages had shown it.  Null and empty pages have an
    empty text; pages with a null or malformed address form one site.  Up to
    ``most_broadcast`` unimportant nodes are broadcast, more are joined by
    host.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    importance = (F.col("importance") * F.col("pages") + doubt / 2) / (F.col("pages") + doubt)
    dull = style_tree(pages).where(importance < unimportant_below)
    dull = cut_lineage(dull.groupBy("host").agg(F.collect_set("node").alias("dull")))
    if (dull.agg(F.sum(F.size("dull"))).first()[0] or 0) <= most_broadcast:
        dull = F.broadcast(dull)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page or "", frozenset(() if nodes is None else nodes)) for page, nodes in zip(batch["html"], batch["dull"], strict=True)]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts})

    return pages.join(dull, "host", "left").select("page_id", "url", "html", "dull").mapInPandas(extract, "page_id long, url string, text string")
