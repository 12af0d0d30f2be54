"""The main text of web pages, by scoring the elements of their trees.

Every block of text gives points to the elements around it, for its length and its
commas, less the further up they are.  An element's score is discounted by the share of
its text that lies in links.  A marked article is taken with those of its siblings that
score well or read like prose.  Without one, the article is the smallest element around
the best one that has no more prose beside it, less the lists of links at its edges.  What
never belongs to an article (menus, headers and footers of the page, forms, scripts,
adverts, comments) takes no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math".split())  # their content is no markup of the page
DROPPED = RAW | frozenset("nav footer aside button select dialog menu head object audio video canvas".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rt rp s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
BLOCKS_END_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split()
)
# An element that is begun closes open ones of these names, up to the named borders.
CLOSES = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)), "body": (("head",), ()),
}
_CLUTTER_WORDS = (
    r"(?:ads?|advert[^\W_]*|banner|sponsor[^\W_]*|promo[^\W_]*|comments?|disqus|respond|sidebar|cookies?|consent|gdpr|notice|popup|modal|newsletter|"
    r"subscribe|related|share|sharing|social|breadcrumbs?|menu|navbar|navigation|nav|footer|masthead|pagination|pager|skip)"
)
_BOX_WORDS = (
    r"(?:site|page|posts?|articles?|entry|main|box|list|section|area|wrap(?:per)?|container|content|bar|buttons?|btn|links?|icons?|signup|form|"
    r"slot|unit|thread|inner|outer|block|items?|top|bottom|left|right|primary|secondary|header|title|count|widgets?|to|us|\d+)"
)
# Names made of such words only are clutter's own; others, like social-impact, only hold one.
CLUTTER_NAME = re.compile(rf"(?:{_BOX_WORDS}[_-]+)*{_CLUTTER_WORDS}(?:[_-]+(?:{_CLUTTER_WORDS}|{_BOX_WORDS}))*", re.I)
CLUTTER_PART = re.compile(rf"(?:^|[\s_-])(?:{_CLUTTER_WORDS}|widget)(?:$|[\s_-])", re.I)
# Names that mean nothing but clutter, so that what bears them goes at any length.
ALWAYS_CLUTTER = re.compile(
    r"(?:(?:site|posts?|articles?|entry|reader|user|left|right|top|bottom)[_-])*"
    r"(?:comments?|comment-?list|disqus|respond|sidebar|advert[^\W_]*|ads?|sponsored|(?:cookies?|gdpr|consent)[_-](?:banner|notice|consent|bar|popup|box))"
    r"(?:[_-](?:list|area|section|thread|wrapper|container|box|body|content|text|items?|inner|outer|block|slot|unit|left|right|\d+))*", re.I,
)
CLUTTER_ROLES = frozenset("banner navigation menu menubar".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTENT = HEADINGS | frozenset("p pre blockquote table figure ul ol dl".split())
# What an element's text decides: names that only hold a word of clutter or are made of
# such words, forms, and headers that stand outside an article.
PART_OF_NAME, OWN_NAME, FORM, HEADER = 1, 2, 3, 4
SHORT, SHORT_INLINE = 400, 80  # characters of a notice, and of a link or label in a line
_TAG = re.compile(r"<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[!?/][^>]*>)", re.S)
_ATTRIBUTE = re.compile(r"([^\s/=\"'][^\s/=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")


@dataclass(slots=True, eq=False)
class Element:
    name: str
    parent: Element | None
    dropped: bool
    clutter: int = 0  # how it is judged once its text is known: see _is_clutter
    score: float = 0.0
    size: int = 0  # characters of text below
    in_links: int = 0
    blocks: list[str | Element] = field(default_factory=list)


def _judge(name: str, attributes: str) -> tuple[bool, int]:
    """Whether an element is dropped whatever it holds, and how far its names speak for clutter."""
    if name in DROPPED:
        return True, 0
    if name == "form":
        return False, FORM
    if not attributes or name in ("html", "body", "article", "main"):
        return False, 0
    clutter = 0
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value.lower() in CLUTTER_ROLES:
            return True, 0
        # Ids are often made from the text of a heading.
        if name not in HEADINGS and (key == "class" or key == "id" and name not in INLINE):
            if name not in INLINE and any(map(ALWAYS_CLUTTER.fullmatch, value.split())):
                return True, 0
            if any(map(CLUTTER_NAME.fullmatch, value.split())):
                clutter = OWN_NAME
            elif CLUTTER_PART.search(value):
                clutter = max(clutter, PART_OF_NAME)
    return False, clutter


def parse(html: str) -> Element:
    """The tree of block elements with their text; broken markup is read like browsers do."""
    root = here = Element("html", None, False)
    text: list[str] = []
    links = 0  # open links
    linked = 0
    marks: list[tuple[str, int, int]] = []  # open inline elements from one named like clutter on: where their text begins, or -1

    def end_block() -> None:
        nonlocal linked
        marks.clear()
        if text:
            if block := " ".join(unescape("".join(text)).split()):
                # Text waits only outside dropped elements, which may begin inside its block.
                owner = here
                while owner.dropped:
                    owner = owner.parent
                owner.blocks.append(block)
                owner.size += len(block)
                owner.in_links += min(linked, len(block))
            text.clear()
        linked = 0

    def close(names: tuple[str, ...], borders: tuple[str, ...]) -> None:
        nonlocal here
        at = here
        while at.parent and at.name not in names:
            if at.name in borders:
                return
            at = at.parent
        if at.parent:
            here = at.parent

    def close_dropped(name: str) -> None:
        """Ends the innermost dropped element of an inline name, if one is open."""
        nonlocal here
        at = here
        while at.dropped and at.name != name:
            at = at.parent
        if at.dropped:
            here = at.parent

    at, n = 0, len(html)
    last_end = html.rfind(">")  # no tag is whole after it
    while at < n:
        tag = html.find("<", at)
        whole = 0 <= tag < last_end or html.startswith("<!--", tag) and tag >= 0
        found = _TAG.match(html, tag) if whole else None
        stop = tag if tag >= 0 else n
        if stop > at and not here.dropped:
            text.append(html[at:stop])
            linked += links and stop - at
        if tag < 0:
            break
        if not found:  # a lone "<", or a tag that the page's end cuts off
            if tag > last_end and re.match(r"</?[a-zA-Z!]", html[tag : tag + 3]):
                break
            if not here.dropped:
                text.append("<")
            at = tag + 1
            continue
        at = found.end()
        if found[2] is None:
            continue
        name, closing = found[2].lower(), found[1]
        if name in INLINE:
            if name == "a":
                links = 0 if closing else 1
            if here.dropped and (closing or name == "a"):  # a link also ends where the next one begins
                close_dropped(name)
            if closing:
                if not here.dropped and any(mark[0] == name for mark in marks):
                    while (mark := marks.pop())[0] != name:
                        pass
                    if mark[1] >= 0 and sum(map(len, text[mark[1] :])) <= SHORT_INLINE:
                        del text[mark[1] :]
                        linked = mark[2]
                continue
            # Inside a dropped element all inline ones are followed, so that each end tag finds its own.
            dropped, clutter = _judge(name, found[3]) if not here.dropped else (True, 0)
            if name not in VOID:
                if dropped:
                    here = Element(name, here, True)
                elif clutter == OWN_NAME or marks:
                    marks.append((name, len(text) if clutter == OWN_NAME else -1, linked))
            continue
        if closing:
            if name == "br" or name == "p" and not here.dropped:
                end_block()
            end_block()
            close((name,), ("article", "body") if name not in ("article", "body", "html") else ())
            continue
        if name == "br":
            text.append(" ")
            continue
        end_block()
        if name in BLOCKS_END_P:
            close(("p",), ("article", "td", "th", "li", "div", "section", "blockquote", "main", "table", "body"))
        elif name in CLOSES:
            close(*CLOSES[name])
        if name in VOID or found[3].endswith("/") and name in ("svg", "math"):
            continue
        if name in RAW:
            end = re.compile(f"</{name}[\\s/>]", re.I).search(html, at)
            if end is None:
                break
            at = html.find(">", end.start()) + 1 or n
            continue
        dropped, clutter = _judge(name, found[3]) if not here.dropped else (True, 0)
        if name == "header" and not _in_article(here):
            clutter = HEADER
        here = Element(name, here, dropped or name == "header" and here.name in ("body", "html"), clutter)
        if not here.dropped:
            here.parent.blocks.append(here)
    end_block()
    return root


def _in_article(element: Element | None) -> bool:
    while element and element.name not in ("article", "main"):
        element = element.parent
    return element is not None


def _is_clutter(element: Element, page: int) -> bool:
    """Whether an element is clutter by its text; ``page``: characters of the whole page.

    One that is named like clutter is if it is mostly links, or short.  A form is unless
    it wraps most of the page, and a header outside the article unless it has the title.
    """
    if element.clutter == FORM:
        return element.size * 2 <= page
    if element.clutter == HEADER:
        return all(inside.name != "h1" for inside in _elements(element))
    return element.clutter > 0 and (element.in_links * 2 > element.size or element.clutter == OWN_NAME and element.size <= SHORT)


def _elements(root: Element) -> list[Element]:
    """The elements of a tree, outer ones first."""
    order, stack = [], [root]
    while stack:
        order.append(here := stack.pop())
        stack.extend(b for b in here.blocks if isinstance(b, Element))
    return order


def _score(root: Element) -> list[Element]:
    """Takes clutter out of the tree and scores the rest; returns its elements, inner ones first."""
    elements = _elements(root)
    page = sum(here.size for here in elements)
    for here in reversed(elements):
        here.blocks = [b for b in here.blocks if isinstance(b, str) or not _is_clutter(b, page)]
        for block in here.blocks:
            if isinstance(block, Element):
                here.size += block.size
                here.in_links += block.in_links
    order = _elements(root)
    for here in reversed(order):
        for block in here.blocks:
            if isinstance(block, str) and len(block) >= 25:
                points = 1 + block.count(",") + block.count("، ") + min(len(block) / 100, 3)
                # A paragraph's own element only wraps it: its container gets the points.
                at = here.parent if here.name in ("p", "pre", "blockquote", "td", "h1", "h2", "h3", "h4", "li") and here.parent else here
                share = 1.0
                while at and share > 0.2:
                    at.score += points * share
                    at, share = at.parent, share / 2
    for here in order:
        here.score *= 1 - here.in_links / max(1, here.size)
    return order[::-1]


def _is_menu(block: str | Element) -> bool:
    return isinstance(block, Element) and block.in_links * 2 > block.size and block.name not in ("p", "table", "pre", "blockquote", *HEADINGS)


def _is_prose(block: str | Element) -> bool:
    size, in_links = (len(block), 0) if isinstance(block, str) else (block.size, block.in_links)
    return size >= 80 and in_links < size / 4


def _is_content(block: str | Element) -> bool:
    """Whether a block beside the best element is a part of an article by its kind, however short."""
    return isinstance(block, str) or block.name in CONTENT and block.size > 0 and block.in_links * 2 <= block.size


def _whole_article(best: Element) -> Element:
    """The outermost element around the best one in which more of the article lies beside it."""
    article = here = best
    while around := here.parent:
        at = next(k for k, block in enumerate(around.blocks) if block is here)
        before, after = around.blocks[:at], around.blocks[at + 1 :]
        if any(_is_prose(block) or _is_content(block) for block in before + after):
            article = around
        # Menus stand at the edges; a list of links between or under headings is the article's.
        while before and _is_menu(before[0]):
            before.pop(0)
        while after and _is_menu(after[-1]) and not (len(after) > 1 and isinstance(after[-2], Element) and after[-2].name in HEADINGS):
            after.pop()
        around.blocks = [*before, here, *after]
        here = around
    return article


def _texts(element: Element) -> Iterator[str]:
    stack: list[str | Element] = [element]
    while stack:
        here = stack.pop()
        if isinstance(here, Element):
            stack.extend(reversed(here.blocks))
        else:
            yield here


def main_text(html: str | None) -> str:
    """The blocks of the page's article, one per line; empty if there is none.

    White space inside a block is one blank.  Null, empty and textless pages give an
    empty text; a page without a clear article gives what is left of its body.
    """
    if not html:
        return ""
    order = _score(parse(html))
    articles = [e for e in order if e.name in ("article", "main") and e.size]
    best = max(articles or order, key=lambda e: e.score)
    if not best.score:  # only short blocks: the whole article or page
        best = max(articles or order, key=lambda e: e.size)
    parts: list[Element] = [best if articles else _whole_article(best)]
    if articles and best.parent:
        parts = []
        for sibling in best.parent.blocks:
            if isinstance(sibling, Element) and (
                sibling is best
                or sibling.score >= max(10, best.score / 5) and sibling.name not in ("ul", "ol")
                or sibling.name in ("p", "h1") and sibling.size >= 80 and sibling.in_links < sibling.size / 4
                or best.parent.name == "main" and _is_content(sibling)
            ):
                parts.append(sibling)
    return "\n".join(text for part in parts for text in _texts(part))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; repeated rows are read each.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return pages.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
