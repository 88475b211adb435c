"""Main text of web pages by composite text density.

The page becomes a tree.  Each node's density is its characters per tag,
lowered where much of the text is in links.  The node whose children have the
largest sum of densities holds the article, and is returned whole.  Blocks
beside it belong to it only if they are dense enough themselves.  Parts that
name themselves as something else, such as menus and comments, are left out
first, unless they hold the article or most of the text.  Within an article only
a class or role that means such a part as a whole counts, or an id that means
reader comments, and never on a heading or paragraph.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecs.llm.words import slices

#: Elements without text of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page's text.
LEFT_OUT = frozenset(
    "head title style script noscript template svg canvas iframe object button select textarea option".split()
)
#: Elements that are other parts of a page by their kind.
OTHER_ELEMENTS = frozenset("nav aside footer form dialog menu".split())
#: A block beside the article belongs to it from this part of the article's density.
BESIDE = 0.25
#: Elements that begin a line of text of their own.
BLOCKS = frozenset(
    "html body address article aside blockquote caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hgroup hr li main menu nav dialog ol p pre section summary table tbody td tfoot th thead tr ul br".split()
)
#: Blocks that are pieces of a text, never the whole of it.
_PIECES = frozenset("p h1 h2 h3 h4 h5 h6 hgroup li ul ol dl dt dd blockquote pre table thead tbody tfoot tr figure figcaption br".split())
#: Words in an element's class, id or role that say it is no part of the article.
OTHER_PARTS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion related "
    "reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that name a part together with one of ``OTHER_PARTS``, as in related-posts or share-buttons.
PART_KINDS = frozenset(
    "area articles bar block box button buttons content container form icons inline inner item items label links list outer panel posts row section slot "
    "stories text title unit wrap wrapper".split()
)
#: Never another part inside an article, whatever their names: headings and paragraphs.
TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 hgroup blockquote pre".split())
_NAMES = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
#: An element that opens ends these, if it is directly inside one.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_INLINE_KEPT = frozenset("a abbr b bdi bdo cite code data del dfn em i ins kbd mark q s samp small span strong sub sup time u var font".split())


@dataclass(slots=True)
class Node:
    """An element with its texts and elements in page order."""

    tag: str
    parent: Node | None = None
    parts: list[Node | str] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    child_densities: float = 0.0
    other: bool = False  # names itself as another part of the page


def _is_other(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in OTHER_ELEMENTS or tag == "header" and not in_article:
        return True
    if tag in ("body", "html", "main", "article"):
        return False
    for name, value in attributes:
        if name in ("hidden",) or name == "aria-hidden" and value == "true":
            return True
        if not value:
            continue
        if in_article:
            named = name in ("class", "role") or name == "id" and ("comments" in value or "disqus" in value)
            if named and tag not in TEXT_ELEMENTS and any(map(_names_a_part, value.split())):
                return True
        elif name in ("class", "id", "role") and not OTHER_PARTS.isdisjoint(x.lower() for x in _NAMES.findall(value)):
            return True
    return False


def _names_a_part(name: str) -> bool:
    """Whether a whole class name or role means another part; an article's header has its title."""
    words = {x.lower() for x in _NAMES.findall(name)}
    return not words.isdisjoint(OTHER_PARTS) and "header" not in words and words <= OTHER_PARTS | PART_KINDS


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("root")
        self.skipped: list[str] = []  # open elements of a part that is left out
        self.articles = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            if tag not in VOID:
                self.skipped.append(tag)
            return
        if tag in BLOCKS and tag != "br":
            self._end_paragraph()
        while self.at.tag in _CLOSES.get(tag, ()):
            self.at = self.at.parent
        if tag in LEFT_OUT:
            self.skipped.append(tag)
            return
        node = Node(tag, self.at, other=tag not in VOID and _is_other(tag, attrs, self.articles > 0))
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node
            self.articles += tag == "article"

    def _end_paragraph(self) -> None:
        """A block ends an open paragraph, and inline elements left open in it."""
        node = self.at
        while node.tag in _INLINE_KEPT:
            node = node.parent
        if node.tag == "p":
            self.at = node.parent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                del self.skipped[len(self.skipped) - 1 - self.skipped[::-1].index(tag) :]
            elif tag in ("body", "html", "article", "main"):
                self.skipped = []  # never closed
            else:
                return
            if self.skipped or tag not in ("body", "html", "article", "main"):
                return
        node = self.at
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            while self.at is not node:
                self.articles -= self.at.tag == "article"
                self.at = self.at.parent
            self.articles -= node.tag == "article"
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.at.parts.append(data)


def _order(root: Node) -> list[Node]:
    """All nodes, children before parents."""
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        order.append(node)
        waiting += [p for p in node.parts if isinstance(p, Node)]
    return order[::-1]


def _leave_out(root: Node) -> None:
    """Take out the parts that name themselves as something else, but none that holds the article or most of the text."""
    order = _order(root)
    plain: dict[int, int] = {}  # characters outside links
    for node in order:
        own = sum(len(p.strip()) if isinstance(p, str) else plain[id(p)] for p in node.parts)
        plain[id(node)] = 0 if node.tag == "a" else own
    within: dict[int, int] = {id(root): 0}  # other parts around each node
    inside: dict[int, Node] = {}
    for node in reversed(order[:-1]):
        within[id(node)] = within[id(node.parent)] + node.other
        around = inside.get(id(node.parent))
        if around or node.tag in ("article", "main"):
            inside[id(node)] = around or node
    articles = [n for n in order if inside.get(id(n)) is n and plain[id(n)]]
    article = min(articles, key=lambda n: (within[id(n)], -plain[id(n)]), default=None)
    holders, node = set(), article
    while node is not None:
        holders.add(id(node))
        node = node.parent
    most = plain[id(article or root)] / 2

    def leaves(part: Node | str) -> bool:
        return isinstance(part, Node) and part.other and id(part) not in holders and (inside.get(id(part)) is not article or plain[id(part)] <= most)

    for node in order:
        node.parts = [p for p in node.parts if not leaves(p)]


def _measure(root: Node) -> list[Node]:
    """Fill in characters, tags and densities; return the nodes, children before parents."""
    order = _order(root)
    for node in order:
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part.strip())
            else:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    body = next((n for n in order if n.tag == "body"), root)
    share = body.link_chars / max(1, body.chars)
    for node in order:
        if not node.chars:
            continue
        plain = max(1, node.chars - node.link_chars)
        base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
        links = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
        node.density = node.chars / max(1, node.tags) * max(0.0, math.log(links + 1) / math.log(base + 1))
        node.child_densities = sum(p.density for p in node.parts if isinstance(p, Node))
    return order


def _lines(node: Node, article: Node, threshold: float) -> list[str]:
    """The blocks of a subtree in page order: all of the article, and what is dense enough beside it."""
    path, at = set(), article
    while at is not None:
        path.add(id(at))
        at = at.parent
    lines, now = [], []

    def end() -> None:
        if line := " ".join("".join(now).split()):
            lines.append(line)
        now.clear()

    waiting: list[Node | str | None] = [node]
    while waiting:
        part = waiting.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            now.append(part)
        elif part.tag == "br":
            end()
        else:
            if part.tag in BLOCKS:
                end()
                waiting.append(None)
            beside = id(part) in path and part is not article
            waiting += reversed([p for p in part.parts if not beside or isinstance(p, str) or id(p) in path or _belongs(p, threshold)])
    end()
    return lines


def _belongs(node: Node, threshold: float) -> bool:
    """Whether a node beside the article is part of it: a title, or dense text."""
    return node.tag in ("h1", "hgroup", "header") or node.density >= threshold


def main_text(html: str) -> str:
    """The article of a page, one block a line; empty if the page has no text."""
    tree = _Tree()
    tree.feed(html)
    if tree.rawdata.startswith("<!--"):
        tree.rawdata = ""  # a comment that is never closed runs to the end
    tree.close()
    _leave_out(tree.root)
    order = _measure(tree.root)
    best = max(reversed(order), key=lambda n: n.child_densities)
    if not best.child_densities:
        best = max(reversed(order), key=lambda n: n.density)
    # Paragraphs that are parts of one article belong together, whichever of them is densest.
    while best.parent is not None and (best.tag in _INLINE_KEPT or best.tag in _PIECES):
        best = best.parent
    node = best
    while node is not None and node.tag not in ("article", "main"):
        node = node.parent
    article = top = node = node or best
    threshold = BESIDE * article.density
    while article.tag not in ("article", "main", "body") and node.parent is not None and node.tag != "body":
        beside = [p for p in node.parent.parts if isinstance(p, Node) and p is not node and p.chars]
        if any(_belongs(p, threshold) for p in beside):
            top = node.parent
        elif beside:
            break
        node = node.parent
    return "\n".join(_lines(top, article, threshold))


def extract_text(pages: DataFrame) -> DataFrame:
    """Columns page_id, url, text and n_chars: the main text of every whole page.

    White space within a block becomes one space, and blocks are joined by line
    feeds.  A null or empty page has an empty text; markup that is never closed
    is read as browsers read it; equal rows are each returned; other columns
    are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(x) if x else "" for x in part.column("html").to_pylist()]
                arrays = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
