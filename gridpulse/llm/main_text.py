"""The main text of web pages, found by scoring the tree of containers.

Every paragraph gives points for its length and commas to its ancestors, full points to the
nearest and fewer further up, discounted by the share of its text inside links. The best
container lies in the article, which reaches up to the lowest container that also holds
whatever else reads like one. Menus, headers, footers, adverts, forms, notices and comments are known by their tags,
roles and class names and never count. Inside an article most names count only where the
content agrees: mostly links, or no running text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTML elements by what they mean for the text
UNREAD = "script|style|title|noscript|template|textarea|iframe|object|svg|math|select|xmp"
CONTAINERS = {"html", "body", "div", "article", "main", "section", "table", "tbody", "thead", "tr", "ul", "ol", "dl", "figure", "details", "center", "blockquote"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "th", "dt", "dd", "pre", "figcaption", "caption", "summary", "address", "hr"}
ASIDE = {"nav", "header", "footer", "aside", "button", "dialog", "menu", "head", "fieldset"}
IN_HEAD = {"html", "head", "meta", "link", "base", "basefont", "bgsound"}  # any other element ends an open head
# words in a class, id or role that mark what is not part of an article
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
    consent notice notices notification alert popup modal dialog newsletter subscribe subscription sidebar menu
    nav navbar navigation breadcrumb breadcrumbs masthead footer comment comments disqus replies respond share sharing
    social related recommended toolbar pagination pager login signup search contentinfo complementary""".split())
# whole classes or roles that say the same inside an article too, where other names may speak of its subject
SURE_NAMES = set("""ad ads advert advertisement sidebar comments comments-area comment-list commentlist comment-respond
    navigation contentinfo complementary""".split())
HEADER_NAMES = {"header", "site-header", "page-header"}  # an article may have one of its own

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_PART = re.compile(
    rf"<!--.*?(?:-->|$)|<(?P<unread>{UNREAD})\b{_ATTRIBUTES}(?:/>|>.*?(?:</(?P=unread)\b[^>]*+>|$))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>{_ATTRIBUTES})>|<[!?][^>]*+>?|</?[a-z][^<>]*+(?:>|$)",
    re.I | re.S,
)
_MARKED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_IMPRINT = re.compile(r"(?:©|\(c\)|copyright)\s*(?:©|\(c\)|\d{4}|$)|©", re.I)
_SENTENCE_ENDS, _CLOSERS = tuple(".!?…。！？।؟"), "\"'”’»)]"


@dataclass
class _Node:
    tag: str
    parent: _Node | None
    aside: bool  # never part of an article, by its tag or an ancestor's
    named: bool  # probably not part of an article, by its names or as a form
    in_article: bool = False  # is marked as an article, or lies in one
    doubted: bool = False  # its names alone do not tell, as it lies inside an article
    points: float = 0.0
    titled: bool = False  # holds a heading
    size: int = 0
    linked: int = 0  # how much of the size lies inside links
    running: bool = False  # holds running text
    parts: int = 0  # how many containers in it, itself included, have article text of their own
    own: bool = False  # has article text of its own
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def _named_aside(attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether names mark what is not part of an article, and whether the content has to confirm it."""
    marks = [(found[0].lower(), "".join(found[1:]).lower()) for found in _MARKED.findall(attributes)]
    names = " ".join(value for _, value in marks)
    named = not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names)) or not in_article and not HEADER_NAMES.isdisjoint(names.split())
    sure = any(kind != "id" and not SURE_NAMES.isdisjoint(value.split()) for kind, value in marks)
    return named or sure, in_article and not sure


def _runs(text: str, linked: int) -> bool:
    """Whether a block reads like running text: long or a sentence, and mostly outside links."""
    return 2 * linked < len(text) and (len(text) >= 80 or text.rstrip(_CLOSERS).endswith(_SENTENCE_ENDS))


def _blocks(html: str) -> tuple[_Node, list[_Node]]:
    """The container tree, each container with its own blocks of text in page order."""
    root = _Node("", None, False, False)
    nodes, node, order = [root], root, 0
    pieces: list[str] = []
    in_link, link_size = False, 0
    opened: Counter[str] = Counter()  # containers that are open now

    def close() -> None:
        nonlocal order, link_size
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            node.blocks.append((order, text, min(link_size, len(text))))
            order += 1
        pieces.clear()
        link_size = 0

    at = 0
    for part in _PART.finditer(html):
        text = html[at : part.start()]
        at = part.end()
        if text:
            pieces.append(text)
            link_size += len(text) if in_link else 0
        tag, ends, attributes = (part["tag"] or "").lower(), part["end"], part["attributes"]
        if node.tag == "head" and tag and not ends and tag not in IN_HEAD:
            close()
            opened["head"] -= 1
            node = node.parent
        if tag in ("br", "wbr"):
            pieces.append(" " if tag == "br" else "")
        elif tag == "a":
            in_link = not ends
        elif tag in PARAGRAPHS:
            close()
            node.titled = node.titled or tag in ("h1", "h2")
        elif tag in CONTAINERS or tag in ASIDE or tag == "form":
            close()
            if not ends:
                inside = node.in_article
                aside = tag in ASIDE and not (tag == "header" and inside)
                named, doubted = _named_aside(attributes, inside) if attributes and tag not in ("html", "body") else (False, False)
                if tag == "form":
                    named, doubted = True, False
                aside = aside or bool(attributes and tag not in ("html", "body") and _HIDDEN.search(attributes))
                node = _Node(tag, node, node.aside or aside, named, inside or tag in ("article", "main"), doubted)
                nodes.append(node)
                opened[tag] += 1
            elif opened[tag]:
                ended = ""
                while ended != tag:
                    ended, node = node.tag, node.parent
                    opened[ended] -= 1
    pieces.append(html[at:])
    close()
    return root, nodes


def main_text(html: str) -> str:
    """The blocks of the article in page order, joined by an empty line; empty if there is none."""
    root, nodes = _blocks(html)
    for node in reversed(nodes):
        if not node.aside:
            node.size += sum(len(text) for _, text, _ in node.blocks)
            node.linked += sum(linked for _, _, linked in node.blocks)
            node.running = node.running or any(_runs(text, linked) for _, text, linked in node.blocks)
        if node.parent:
            node.parent.size += node.size
            node.parent.linked += node.linked
            node.parent.running = node.parent.running or node.running
    kept = []
    for node in nodes:
        # neither a name nor a form rules out what holds most of the page, nor a name the running text of an article
        named = node.named and 2 * node.size <= root.size and not (node.doubted and node.running and 2 * node.linked <= node.size)
        if node.parent and (node.parent.aside or named):
            node.aside = True
        if not node.aside:
            kept.append(node)
            total = 0.0
            for _, text, linked in node.blocks:
                points = (1 + text.count(",") + min(len(text) / 100, 10)) * (1 - linked / len(text))
                if not _IMPRINT.match(text):
                    total += points
                    node.own = node.own or _runs(text, linked)
                above, share = node, 1.0
                while above and share > 0.1:
                    above.points += points * share
                    above, share = above.parent, share / 2
            node.own = node.own or node.titled or total >= 3
    best = max(kept, key=lambda x: x.points, default=None)
    if best is None or not best.points:
        return ""
    top, node = None, best
    while node:
        if node.tag in ("article", "main"):
            top = node
        node = node.parent
    marked = top is not None
    if not marked:
        best.own = True
        if best.parent and any(2 * linked < len(text) for _, text, linked in best.parent.blocks):
            best.parent.own = True
        for node in reversed(kept):
            node.parts += node.own
            if node.parent:
                node.parent.parts += node.parts
        top = best
        while top.parts < root.parts:
            top = top.parent

    def belongs(node: _Node) -> bool:
        if marked or node.parts:
            return True
        if node.blocks and node.tag != "figure" and _IMPRINT.match(node.blocks[0][1]):
            return False
        # links beside the article are a menu, links within its text are not
        return node.parent.own or 2 * node.linked <= node.size

    inside, found = {id(top)}, list(top.blocks)
    for node in kept:
        if node.parent and id(node.parent) in inside and belongs(node):
            inside.add(id(node))
            found += node.blocks
    return "\n\n".join(text for _, text, _ in sorted(found))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main text of every page, from its whole HTML.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Character
    references are decoded, and white space inside a block becomes one space. A null or
    empty page, or one without any text outside menus and the like, gives an empty text.
    Markup cut off at the end of a page is dropped. Repeated rows are read like any others, and
    an empty table gives no rows. Returns ``page_id``, ``url`` and ``text``.
    """

    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "") for x in column], pa.string())

    return pages.select("page_id", "url", extracted("html").alias("text"))
