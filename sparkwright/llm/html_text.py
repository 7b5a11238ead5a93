"""The main text of web pages by composite text density.

Every element gets a density: its characters per tag inside it, lowered by the share of
them that sits in links. A node's density sum adds up the densities of its children, so
it is largest where many dense blocks stand side by side - at the article, rather than at
one paragraph or at the body. The lowest density on the path from that node up to the
body is the threshold: from there the text is the largest-sum part of each subtree whose
density reaches it, with the headings above and what stands between. An article element around the node settles the bounds. Furniture is cut out
beforehand: by its tag, or by a name that its links or its low density confirm.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
FURNITURE = frozenset("nav header footer aside form script style noscript template head title iframe object svg canvas "
                      "button select textarea dialog menu".split())
# Whole names in class, id or role that suggest furniture.
MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent "
                  "disqus footer form header login menu modal nav navbar navigation newsletter notice notices pager "
                  "pagination popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget "
                  "alert banners contentinfo search complementary".split())
# What a head can hold; anything else ends it.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
# Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main menu nav ol p pre section table ul".split())
# A start tag that ends an open element of its own kind, up to the list or table around it.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
            "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total", "named")

    def __init__(self, tag: str, named: bool = False):
        self.tag, self.parts = tag, []  # parts: strings and nodes in page order
        self.named = named  # has a name that suggests furniture
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class _Tree(HTMLParser):
    """Builds the element tree, closing what the page leaves open; furniture is open like the rest, but hangs on no parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("body")
        self.open = [self.root]

    def close_to(self, tags: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within or self.open[i].tag in FURNITURE:
                return

    def handle_starttag(self, tag, attrs):
        if self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self.open.pop()
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self.close_to({"p"}, {"table", "td", "th", "li", "blockquote", "div", "article", "section"})
        if tag in SIBLINGS:
            self.close_to(*SIBLINGS[tag])
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        node = Node(tag, not MARKS.isdisjoint(marks.split()) and tag not in HEADINGS and tag not in ("article", "main"))
        if tag not in FURNITURE:
            self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        self.open[-1].parts.append(data)


def _in_order(root: Node) -> list[Node]:
    """All nodes, each before those inside it."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        found.append(node)
        todo.extend(p for p in reversed(node.parts) if isinstance(p, Node))
    return found


def measure(root: Node) -> list[Node]:
    """Fill in the counts, densities and density sums of a tree; returns its nodes, outer ones first."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        node.density = 0.0
        for part in node.parts:
            if isinstance(part, Node):
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
            else:
                node.chars += len(_SPACE.sub(" ", part).strip())
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    ratio = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            text = max(node.chars - node.link_chars, 1)
            # Link text lowers the density through the base of the logarithm: 1 or so without links.
            base = math.log(node.chars / text * node.link_chars + ratio * node.chars + math.e)
            adjusted = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * math.log(max(adjusted, 1) + 1) / math.log(base + 1)
        node.total = sum(p.density for p in node.parts if isinstance(p, Node) and p.tag not in INLINE)
    return nodes


def _path(root: Node, wanted: Node) -> list[Node]:
    above = {id(p): node for node in _in_order(root) for p in node.parts if isinstance(p, Node)}
    path = [wanted]
    while path[-1] is not root:
        path.append(above[id(path[-1])])
    return path


def _drop_named(nodes: list[Node]) -> bool:
    """Cut out what is named as furniture and also is mostly links, less dense than the main part or
    apart from the article elements of the page; whether there was any."""
    named = [n for n in nodes if n.named]
    if not named:
        return False
    best = max(nodes, key=lambda n: n.total)
    around = {id(n) for n in _path(nodes[0], best)}
    furniture = {id(n) for n in named if id(n) not in around and (n.link_chars * 2 >= n.chars or n.density < best.density)}
    articles = [n for n in nodes if n.tag in ("article", "main") and n.chars]
    if articles:
        inside = {id(n) for article in articles for n in _in_order(article)}
        furniture |= {id(n) for n in named if id(n) not in inside and inside.isdisjoint(map(id, _in_order(n)))}
    for node in nodes:
        node.parts = [p for p in node.parts if id(p) not in furniture]
    return bool(furniture)


def _collect(node: Node) -> str:
    """Text of a subtree: white space inside a block is one space, and blocks are joined by one."""
    out, todo = [], [node]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
            continue
        if part.tag not in INLINE:
            out.append(" ")
            todo.append(" ")
        todo.extend(reversed(part.parts))
    return _SPACE.sub(" ", "".join(out)).strip()


def _keep_dense(nodes: list[Node], threshold: float) -> None:
    """Cut a tree down to the largest-sum part of each subtree that reaches the threshold, and what belongs to these parts."""
    largest: dict[int, Node] = {}
    for node in reversed(nodes):
        inside = [largest[id(p)] for p in node.parts if isinstance(p, Node)]
        largest[id(node)] = max([node, *inside], key=lambda n: n.total)
    whole = {id(largest[id(n)]) for n in nodes if n.chars and n.density >= threshold}
    holding = set(whole)
    for node in reversed(nodes):
        if any(id(p) in holding if isinstance(p, Node) else len(p.strip()) >= max(threshold, 1) for p in node.parts):
            holding.add(id(node))
    todo = [nodes[0]]
    while todo:
        node = todo.pop()
        if id(node) in whole or id(node) not in holding:
            continue
        parts = node.parts
        held = [i for i, p in enumerate(parts)
                if (id(p) in holding if isinstance(p, Node) else len(p.strip()) >= max(threshold, 1))]
        # Titles above the text belong to it, and so does what stands between its parts, unless it is mostly links.
        titles = [i for i, p in enumerate(parts[:held[0]]) if isinstance(p, Node) and p.tag in HEADINGS and p.link_chars * 2 < p.chars]
        first, kept = min(titles + held[:1]), set(held)
        node.parts = [p for i, p in enumerate(parts) if i in kept or first <= i <= held[-1]
                      and (isinstance(p, str) or p.link_chars * 2 <= p.chars)]
        todo.extend(parts[i] for i in held if isinstance(parts[i], Node))


def main_text(html: str | None) -> str:
    """The article of a page; empty for null, empty and textless pages."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    nodes = measure(tree.root)
    if _drop_named(nodes):
        nodes = measure(tree.root)
    best = max(nodes, key=lambda n: n.total)  # the outermost of equals
    path = _path(tree.root, best)
    threshold = min(n.density for n in path)
    declared = [n for n in path if n.tag == "article"] or [n for n in path if n.tag == "main"]
    if declared:
        return _collect(declared[-1])
    _keep_dense(nodes, threshold)
    return _collect(tree.root)


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars`` (code points). Null html gives an empty text.

    Pages are parsed one at a time inside Arrow batches, so memory follows the longest page.
    """
    ship_package(pages.sparkSession)

    def run(column: pa.Array) -> pa.Array:
        return pa.array((main_text(x.as_py()) for x in column), pa.string())

    text = F.arrow_udf(run, "string")(F.col(html))
    return (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
