"""Main text of web pages by composite text density.

A page's elements form a tree.  Menus, notices and the like are cut off first.
Forms, and blocks whose names only hint at such content, go too, but never the
one with most of the page's text: pages may be one large form, or have a
``has-sidebar`` around everything.  Every remaining element gets a density:
characters per tag,
lowered by the share of characters and tags inside links.  The element whose
children have the largest density sum holds the article's centre; the main
text is the largest element around it that stays above the smallest density
between it and the body.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
UNWANTED = {
    "script", "style", "noscript", "template", "head", "title", "nav", "header", "footer", "aside", "button",
    "select", "textarea", "input", "iframe", "object", "svg", "dialog", "menu", "del",
}
UNWANTED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
# Words in class and id names of blocks that are not part of an article.
UNWANTED_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "cookie", "cookies", "consent", "disqus", "footer", "header", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "related", "replies",
    "share", "sharing", "sidebar", "social", "subscribe", "toolbar", "widget",
}
# Before such a word, a name says how a page looks: "no-comments", "has-sidebar".
STATE_WORDS = {"has", "is", "no", "with", "without"}
# Elements of running text; their names count only if they hold less than a sentence or two.
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "th", "dt", "dd", "pre", "blockquote", "figcaption"}
SENTENCE_CHARS = 80
# A doubtful element is put back if it has this much text, and so many times more than what is left without it.
ARTICLE_CHARS = 250
ARTICLE_TIMES = 4
# A start tag of these ends an open paragraph.
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1",
    "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
CLOSED_BY_SAME = {"li": {"ul", "ol", "menu"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}, "option": {"select"}, "dt": {"dl"}, "dd": {"dl"}}
ARTICLE = {"article", "main"}
WHITE_SPACE = re.compile(r"\s+")
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Element:
    __slots__ = (
        "tag", "parent", "children", "unwanted", "doubtful", "plain", "held",
        "chars", "tags", "link_chars", "link_tags", "density", "total",
    )

    def __init__(self, tag: str, parent: Element | None, unwanted: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.unwanted, self.doubtful = tag, parent, unwanted, doubtful
        self.children: list[Element | str] = []


class PageTree(HTMLParser):
    """Builds the element tree, closing what authors left open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("body", None)
        self.path = [self.root]
        # Places in ``path`` of the open elements of each tag.
        self.places: dict[str, list[int]] = {}

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self.close_up_to("p", {"article", "div", "section", "td", "li", "blockquote"})
        elif tag in CLOSED_BY_SAME:
            self.close_up_to(tag, CLOSED_BY_SAME[tag])
        unwanted, doubtful = named_as_unwanted(tag, attrs)
        # An article's own header has its heading.
        unwanted |= tag in UNWANTED and not (tag == "header" and self.places.get("article"))
        element = Element(tag, self.open, unwanted, doubtful or tag == "form")
        self.open.children.append(element)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.path))
            self.path.append(element)
            self.open = element

    def handle_endtag(self, tag):
        if tag not in VOID:
            self.close_up_to(tag, ARTICLE if tag in INLINE or tag == "p" else ())

    def close_up_to(self, tag, stop):
        """Closes the innermost open ``tag``, unless one of ``stop`` lies inside it."""
        places = self.places.get(tag)
        if not places or any(self.places.get(other, places)[-1:] > places[-1:] for other in stop):
            return
        for _ in range(len(self.path) - places[-1]):
            self.places[self.path.pop().tag].pop()
        self.open = self.path[-1]

    def handle_data(self, data):
        self.open.children.append(data)


def named_as_unwanted(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether attributes show that an element is not part of an article, or only hint at it."""
    doubtful = False
    for name, value in attrs:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True, False
        if name == "role" and value in UNWANTED_ROLES:
            return True, False
        if name == "style" and value and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True, False
        if name in ("class", "id") and value and tag not in ARTICLE:
            for single in value.split():
                parts = [part.lower() for part in NAME_PARTS.findall(single)]
                if not UNWANTED_NAMES.isdisjoint(parts):
                    if len(parts) == 1:
                        return True, False
                    doubtful |= parts[0] not in STATE_WORDS
    return False, doubtful


def cut_surroundings(root: Element) -> None:
    """Marks doubtful elements as unwanted, but not those with most of the text."""
    order, stack = [], [(root, False)]
    while stack:
        element, linked = stack.pop()
        linked |= element.tag == "a"
        element.plain = 0 if linked else sum(len(c.strip()) for c in element.children if isinstance(c, str))
        element.held = element.plain
        order.append(element)
        stack += [(c, linked) for c in element.children if not isinstance(c, str) and not c.unwanted]
    for element in reversed(order):
        element.doubtful &= element.tag not in TEXT_TAGS or element.held < SENTENCE_CHARS
        if element.parent is not None:
            element.parent.held += element.held
            element.parent.plain += 0 if element.doubtful else element.plain

    # The outermost doubtful elements, by falling text.
    waiting: list[tuple[int, int, Element]] = []

    def add_doubtful_inside(element):
        inside = [element]
        while inside:
            for child in inside.pop().children:
                if isinstance(child, str) or child.unwanted:
                    continue
                if child.doubtful:
                    heapq.heappush(waiting, (-child.held, id(child), child))
                else:
                    inside.append(child)

    text = root.plain
    add_doubtful_inside(root)
    while waiting:
        _, _, element = heapq.heappop(waiting)
        if element.held >= ARTICLE_CHARS and element.held > ARTICLE_TIMES * text:
            text += element.plain
            add_doubtful_inside(element)
        else:
            element.unwanted = True


def measure(root: Element) -> None:
    """Sets the density of every wanted element and the sum over its children."""
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        element.children = [c for c in element.children if isinstance(c, str) or not c.unwanted]
        order.append(element)
        stack += [c for c in element.children if not isinstance(c, str)]
    for element in reversed(order):
        inner = [c for c in element.children if not isinstance(c, str)]
        element.chars = sum(len(c.strip()) for c in element.children if isinstance(c, str)) + sum(c.chars for c in inner)
        element.tags = sum(c.tags + 1 for c in inner)
        link = element.tag == "a"
        element.link_chars = element.chars if link else sum(c.link_chars for c in inner)
        element.link_tags = element.tags + 1 if link else sum(c.link_tags for c in inner)
    share = root.link_chars / max(root.chars, 1)
    for element in reversed(order):
        element.total = sum(c.density for c in element.children if not isinstance(c, str))
        chars, tags = element.chars, max(element.tags, 1)
        if not chars:
            element.density = 0.0
            continue
        links, link_tags = max(element.link_chars, 1), max(element.link_tags, 1)
        base = math.log(chars / max(chars - element.link_chars, 1) * element.link_chars + share * chars + math.e)
        element.density = chars / tags * math.log(max(chars / links * tags / link_tags, 1.0) + 1) / math.log(base + 1)


def content_element(root: Element) -> Element:
    """The element that holds the article."""
    best, stack = root, [root]
    while stack:
        element = stack.pop()
        if element.total > best.total or (element.total == best.total and best.parent is element.parent is None):
            best = element
        stack += [c for c in element.children if not isinstance(c, str)]
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    # Widen to the outermost element whose own share of the page is as dense
    # as the thinnest element on the way to the body.
    threshold = min(element.density for element in path)
    chosen = best
    for outer in path[1:]:
        beside = [c for c in outer.children if not isinstance(c, str) and c is not chosen and c.chars]
        if any(c.density >= threshold and c.link_chars * 2 <= c.chars for c in beside) or outer.tag in INLINE | {"p"}:
            chosen = outer
    return chosen


def text_blocks(element: Element) -> list[str]:
    """Text of the element's blocks in page order, white space collapsed."""
    blocks, parts, stack = [], [], [element]

    def end_block():
        text = WHITE_SPACE.sub(" ", "".join(parts)).strip()
        if text:
            blocks.append(text)
        parts.clear()

    while stack:
        node = stack.pop()
        if node is None:
            end_block()
        elif isinstance(node, str):
            parts.append(node)
        elif node.tag in INLINE:
            parts.append(" " if node.tag == "br" else "")
            stack += reversed(node.children)
        else:
            end_block()
            stack.append(None)
            stack += reversed(node.children)
    end_block()
    return blocks


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    if not html:
        return ""
    # A page cut off inside a tag: the rest of the tag is no text.
    last = html.rfind("<")
    if last > html.rfind(">") and re.match(r"<[a-zA-Z/!?]|<$", html[last:]):
        html = html[:last]
    tree = PageTree()
    tree.feed(html)
    tree.close()
    cut_surroundings(tree.root)
    measure(tree.root)
    return "\n".join(text_blocks(content_element(tree.root)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Returns ``page_id``, ``url``, ``text`` and ``n_chars``.  Null,
    empty and textless pages give an empty text.
    """
    columns = pages.select("page_id", "url", "html")
    return columns.mapInArrow(_extract, "page_id bigint, url string, text string, n_chars bigint")
