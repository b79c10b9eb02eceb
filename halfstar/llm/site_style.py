"""Main text of web pages, found with a style tree of each site.

All pages of a host are merged into one tree, a *node* of which is a container
reached by the same elements and classes on every page.  Its importance is the mean
of two normalised entropies: of how many blocks of text a page has there
(presentation), and of what they say (content), the latter weighed by how much text
outside links the node holds beside the host's richest node.  Menus say little but
links, notices and footers repeat or stay short and of one shape, while articles vary
in both.  Branches of low importance are removed from every page of the host.  Pages
with the same HTML count once, headings weigh as much as the page's longest text,
and a marked article is never cut.

Elements that say what they are go first: navigation, headers, footers, asides,
forms, scripts, styles, and any element whose class or id names a menu, an
advert, a notice, a sidebar or comments.  If the page marks an article or main
part, only that part is kept, with the headings (but nothing else) of its own header.
An article within a form or a labelled element counts if the page has none outside:
such an element can wrap the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.common import lower_ascii, stored
from halfstar.session import send_code

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the page's own text.
DROPPED = set("""nav header footer aside script style noscript template head title iframe object svg
canvas audio video button select textarea dialog menu annotation annotation-xml""".split())
# A class or id made of these words names something other than the article.
LABELS = set("""ad ads adv advert advertisement advertising adbox banner sponsor sponsored promo promotion
nav navbar navigation menu submenu breadcrumb breadcrumbs header masthead footer sidebar aside widget
comment comments reply replies disqus notice notices cookie cookies consent gdpr alert popup modal overlay newsletter subscribe
subscription signup login share sharing social related recommended toolbar pagination pager skip""".split())
# Elements named by these can hold articles, but never the page's own.
OTHERS = set("""ad ads adv advert advertisement advertising adbox sponsor sponsored promo promotion
comment comments reply replies disqus related recommended""".split())
# Readers' comments, in whatever longer name, unless it only says whether there are any.
READERS = {"comment", "comments", "replies", "disqus"}
WHETHER = set("no not has have with without open closed allow enabled disabled free count".split())
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}
# Elements that run within a line of text; all others begin a new block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s
samp small span strike strong sub sup time tt u var wbr math semantics mrow mi mn mo ms mtext mspace mstyle mpadded mfenced
mfrac msqrt mroot msub msup msubsup munder mover munderover""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# An open element of the first kind ends where one of the second begins.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
               "th": {"td", "th", "tr"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "select", "article", "main", "section", "div", "body"}
_WORD = re.compile(r"(?<![a-z0-9])[a-z]+")
LOW_IMPORTANCE = 0.2
FEW_PAGES = 10          # a host's node seen on fewer pages is left alone
BROADCAST_NODES = 200_000
# Whether an element's text is left out: no; all but headings; unless an article begins in it; always.
KEPT, TITLES, WRAPPER, GONE = range(4)


def _named(tag: str, named: dict[str, str]) -> int:
    """What an element's name, classes, id and role say about its text."""
    if tag in DROPPED:
        return GONE
    if tag in ("html", "body", "article", "main"):
        return KEPT
    found = WRAPPER if tag == "form" or named.get("role") in ROLES else KEPT
    for name in f"{named.get('class', '')} {named.get('id', '')}".lower().split() if named else ():
        # All words count: "cookie-notice" is a notice, "no-sidebar" no sidebar.
        words = set(_WORD.findall(name))
        if words and words <= LABELS:
            found = max(found, WRAPPER if words.isdisjoint(OTHERS) else GONE)
        elif not words.isdisjoint(READERS) and words.isdisjoint(WHETHER):
            found = GONE
    return found


def _node(parent: int, tag: str, style: str, place: int) -> int:
    """A number for the node that an element belongs to.  It stands for the whole way
    from the root, so that memory doesn't grow with the depth of nesting."""
    name = f"{parent}/{tag}.{style}[{place}]"
    return int.from_bytes(blake2b(name.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class _Open:
    """An open element: what becomes of its text, and its node of the style tree."""

    __slots__ = ("tag", "node", "dropped", "level", "linked", "parts")

    def __init__(self, tag: str, node: int = 0, dropped: int = KEPT, level: int | None = None, linked: bool = False):
        self.tag, self.node, self.dropped, self.level, self.linked = tag, node, dropped, level, linked
        self.parts = 0  # containers that began in it


class _Page(HTMLParser):
    """The blocks of one page: ``(node, article level, text, weight)``.

    The level is None outside articles and main parts, else the number of
    labelled elements that would have left the article out.  The weight counts the
    characters outside links, and is -1 for headings.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [_Open("")]
        self.tags = Counter()  # of the open elements
        self.text: list[str] = []
        self.unlinked = 0
        self.blocks: list[tuple[int, int | None, str, int]] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                # Inline elements around the text don't tell apart styles.
                holder = next(e for e in reversed(self.open) if e.tag not in INLINE)
                self.blocks.append((holder.node, holder.level, text, -1 if holder.tag in HEADINGS else self.unlinked))
            self.text, self.unlinked = [], 0

    def _close(self, depth: int) -> None:
        if any(e.tag not in INLINE for e in self.open[depth:]):
            self._end_block()
        self.tags.subtract(e.tag for e in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag in VOID:
                self.text.append(" " if tag in ("br", "wbr") and not self.open[-1].dropped else "")
                return
        else:
            self._end_block()
            if tag in VOID:
                return
            for depth in range(len(self.open) - 1, 0, -1):
                other = self.open[depth].tag
                if other == "p" or tag in IMPLIED_END.get(other, ()):
                    self._close(depth)
                    break
                if other in HOLDERS or other in DROPPED:
                    break
        named = {k: v for k, v in attrs if v and k in ("class", "id", "role")} if attrs else {}
        parent = self.open[-1]
        node, dropped, level = parent.node, parent.dropped, parent.level
        if tag in ("article", "main") and dropped != GONE:
            level = (level or 0) + (dropped == WRAPPER)
            dropped = KEPT
        if tag in HEADINGS and dropped == TITLES:
            dropped = KEPT
        dropped = max(dropped, TITLES if tag == "header" and level is not None else _named(tag, named))
        style = named.get("class", "")
        if tag in HOLDERS or tag in HEADINGS or style and tag not in INLINE:
            # Unnamed parts of the body are told apart by their order.
            place = parent.parts if parent.tag == "body" and not style and tag in HOLDERS else 0
            parent.parts += tag in HOLDERS
            if level is None and not dropped:  # other text is never part of a node
                node = _node(node, tag, style, place)
        self.tags[tag] += 1
        self.open.append(_Open(tag, node, dropped, level, parent.linked or tag == "a"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1) if self.tags[tag] > 0 else ():
            if self.open[depth].tag == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.text.append(data)
            if not self.open[-1].linked:
                self.unlinked += len(data.strip())


def page_blocks(html: str | None) -> list[tuple[int | None, str, int]]:
    """Node, text and weight of a page's blocks in page order, without labelled
    frame elements, and only of the article where the page marks one.  Blocks of
    a marked article have no node: they can't be part of the site's frame."""
    blocks = _Page(html or "").blocks
    levels = {level for _, level, *_ in blocks if level is not None}
    # A labelled element's article may be a mere teaser: text outside stays too.
    kept = {0} if 0 in levels else {None, min(levels, default=None)}
    return [(node if level is None else None, text, weight) for node, level, text, weight in blocks if level in kept]


def host_of(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def _entropy(counts: DataFrame, name: str) -> DataFrame:
    """Entropy of ``n`` within each node, as a share of the largest possible."""
    total = F.sum("n")
    return counts.groupBy("host", "node").agg(
        total.alias("total"), F.sum("weight").alias("weight"),
        ((F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)).alias(name)).where(F.col("total") >= FEW_PAGES)


def node_importance(pages: DataFrame) -> DataFrame:
    """``host``, ``node`` and ``importance`` (0 to 1) in each host's style tree.

    ``pages`` has ``host`` and ``html``.  Nodes on fewer than ``FEW_PAGES`` different
    pages are left out.
    """
    send_code(pages.sparkSession)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, html in zip(*(batch[c].to_pylist() for c in ("host", "page", "html"))):
                found: dict[int, tuple[list[str], list[int]]] = {}
                for node, text, weight in page_blocks(html):
                    if node is not None:
                        texts, weights = found.setdefault(node, ([], []))
                        texts.append(text)
                        weights.append(weight)
                longest = max((sum(w) for _, w in found.values()), default=0)
                rows += [(host, page, node, "\n".join(texts), len(texts), longest if weights[0] < 0 else sum(weights))
                         for node, (texts, weights) in found.items()]
            types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64())
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["host", "page", "node", "said", "blocks", "weight"])

    seen = pages.select("host", F.xxhash64("html").alias("page"), "html") \
        .mapInArrow(nodes, "host string, page long, node long, said string, blocks int, weight long") \
        .select("host", "page", "node", F.xxhash64("said").alias("said"), "blocks", "weight").distinct() \
        .groupBy("host", "node", "said", "blocks").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    seen = stored(seen, "style-nodes")
    content, presentation = (
        _entropy(seen.groupBy("host", "node", column).agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")), name)
        for column, name in (("said", "content"), ("blocks", "presentation")))
    weight = F.col("weight") / F.col("total")
    share = F.coalesce(F.try_divide(weight, F.max(weight).over(Window.partitionBy("host"))), F.lit(0.0))
    return content.withColumn("content", F.col("content") * share).drop("weight", "total") \
        .join(presentation.drop("weight", "total"), ["host", "node"]) \
        .select("host", "node", ((F.col("content") + F.col("presentation")) / 2).alias("importance"))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
              threshold: float = LOW_IMPORTANCE) -> DataFrame:
    """The main text of every page.

    Returns ``row`` (the input columns but the HTML) and ``text``: blocks in page
    order, one a line, with character references decoded and white space within
    a block turned into single blanks.  Null, empty and textless pages give an
    empty text.  If the style tree would leave nothing of a page, the page's
    blocks all stay.
    """
    rest = [F.col(f"`{c}`") for c in pages.columns if c != html_col]
    hosted = pages.select(F.struct(*rest).alias("row"), host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    nodes = stored(node_importance(hosted).where(F.col("importance") < threshold).select("host", "node"), "site-frames")
    frames = nodes.groupBy("host").agg(F.collect_list("node").alias("frame"))
    if nodes.count() <= BROADCAST_NODES:
        frames = F.broadcast(frames)

    @F.arrow_udf("string")
    def kept(html: pa.Array, frame: pa.Array) -> pa.Array:
        texts = []
        for page, low in zip(html.to_pylist(), frame.to_pylist()):
            blocks, frames = page_blocks(page), set(low or ())
            texts.append("\n".join([t for node, t, _ in blocks if node not in frames] or [t for _, t, _ in blocks]))
        return pa.array(texts, pa.string())

    return hosted.join(frames, "host", "left").select("row", kept("html", "frame").alias("text"))
