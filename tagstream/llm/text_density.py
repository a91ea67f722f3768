"""Main text of web pages by composite text density.

A page is parsed into its element tree without menus, forms, adverts and the
like. Every element gets a density: characters per tag, lowered by the share of
them that are links. Article text is dense, so the element whose children have the
largest sum of densities is the core of the main text. The sparsest element between the core and
the body sets the threshold: the selection grows to an enclosing element while most
of the text that this adds is at least that dense. An enclosing ``article`` or
``main`` element is taken whole.

Null and empty pages give an empty text. Pages are parsed whole, broken and
unclosed markup included, and each page is judged alone.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never main text.
DROPPED = frozenset("head title script style noscript template nav footer header aside button select textarea "
                    "iframe object svg canvas dialog menu".split())
BLOCKS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
                   "hr li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
# An opening tag of the first set ends an open element of the second.
CLOSES = {tag: frozenset({"p"}) for tag in BLOCKS - {"body", "dd", "dt", "li", "td", "th", "tr"}}
CLOSES |= {"li": frozenset({"li", "p"}), "dd": frozenset({"dd", "dt", "p"}), "dt": frozenset({"dd", "dt", "p"}),
           "td": frozenset({"td", "th", "p"}), "th": frozenset({"td", "th", "p"}), "tr": frozenset({"tr", "td", "th", "p"})}
# Only here "<path/>" is an element without content.
FOREIGN = frozenset({"svg", "math"})
# A page may leave out </head>: these tags end it.
AFTER_HEAD = BLOCKS | {"body", "nav", "header", "footer", "aside", "form"}
# Beyond these an opening tag does not look for elements to end.
FENCES = frozenset("article body div main section table ul ol dl blockquote nav header footer aside form menu dialog".split())

# Whole class names, ids and roles that mark page furniture, and those that mark reader comments.
PLACE = r"(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global)[_-]?)?"
PART = r"(?:[_-]?(?:left|right|top|bottom|primary|secondary|list|links|box|bar|area|section|block|menu|nav|form|buttons?|\d+))?"
FURNITURE = re.compile(
    rf"(?<!\S){PLACE}(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|sidebar|side-bar|nav|navbar|navigation|menu|breadcrumbs?|"
    r"footer|header|masthead|cookies?|consent|gdpr|notice|newsletter|subscribe|signup|login|popup|modal|overlay|share|sharing|social|"
    rf"related|recommend\w*|pagination|pager|widget|toolbar|search|complementary|contentinfo|hidden){PART}(?!\S)", re.I)
COMMENTS = re.compile(rf"(?<!\S)(?:comments?|commentlist|disqus(?:_thread)?|respond|replies|reply){PART}(?!\S)", re.I)
STORY = frozenset({"article", "main"})


class Element:
    """An element with its text and children in page order, and the counts of its whole subtree."""
    __slots__ = ("tag", "parent", "items", "chars", "tags", "link_chars", "link_tags", "density", "density_sum", "mark")

    def __init__(self, tag: str, parent: Element | None):
        self.tag, self.parent, self.items = tag, parent, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0
        self.mark = ""  # "furniture" or "comments" where the page says so


class TreeBuilder(HTMLParser):
    """Element tree of a page without the elements that never hold main text.

    A dropped element is parsed like any other, so it ends where a browser ends it,
    but its parent does not list it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("body", None)
        self.head: Element | None = None  # while it is open
        self.marked = False  # whether any element is

    def handle_starttag(self, tag, attrs):
        if self.head is not None and tag in AFTER_HEAD:
            self.at, self.head = self.head.parent, None
        if tag in ("html", "body"):
            return
        if tag in CLOSES:
            self._close(CLOSES[tag])
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        element = Element(tag, self.at)
        if tag not in DROPPED and not hidden:
            self.at.items.append(element)
            if tag not in STORY:
                if marks and COMMENTS.search(marks):
                    element.mark = "comments"
                elif tag == "form" or (marks and FURNITURE.search(marks)):
                    element.mark = "furniture"
                self.marked = self.marked or element.mark != ""
        if tag not in VOID:
            self.at = element
            if tag == "head":
                self.head = element

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # "<p/>" opens an element, as browsers have it
        if tag in FOREIGN or self._inside(FOREIGN):
            self.handle_endtag(tag)  # ... except in drawings

    def _inside(self, tags: frozenset) -> bool:
        element = self.at
        while element is not None and element.tag not in tags:
            element = element.parent
        return element is not None

    def _close(self, tags: frozenset) -> None:
        """End the nearest open element of ``tags``, unless a fence lies between."""
        element = self.at
        while element.parent is not None and element.tag not in tags:
            if element.tag in FENCES:
                return
            element = element.parent
        if element.parent is not None:
            self.at = element.parent
            self._close(tags)

    def handle_endtag(self, tag):
        if tag in ("html", "body"):
            self.at, self.head = self.root, None  # text after the end still belongs to the page
            return
        element = self.at
        while element.parent is not None and element.tag != tag:
            element = element.parent
        if element.parent is not None:
            self.at = element.parent
            if tag == "head":
                self.head = None

    def handle_data(self, data):
        self.at.items.append(data)


def drop_marked(root: Element) -> None:
    """Remove marked elements, but not those that the main text lies in.

    A marked element stays when it holds an ``article`` or ``main`` element and the page
    has none with text elsewhere. One that is no comment section also stays when it holds
    most of the page's text outside links, unless such an element stands beside it.
    """
    order, stack, in_story = [], [(root, False, False)], set()
    while stack:
        element, inside, story = stack.pop()
        inside, story = inside or element.mark != "", story or element.tag in STORY
        order.append((element, inside))
        if story:
            in_story.add(id(element))
        stack += [(x, inside, story) for x in element.items if isinstance(x, Element)]
    plain, free = dict.fromkeys((id(e) for e, _ in order), 0), dict.fromkeys((id(e) for e, _ in order), 0)
    stories, story_outside = set(), False
    for element, inside in reversed(order):  # children before their parents
        key, up = id(element), id(element.parent)
        own = sum(len("".join(x.split())) for x in element.items if isinstance(x, str))
        plain[key] = 0 if element.tag == "a" else plain[key] + own
        free[key] = 0 if element.tag == "a" or inside else free[key] + own  # text outside marked elements
        if element.tag in STORY:
            stories.add(key)
            story_outside = story_outside or free[key] > 0
        if element.parent is not None:
            plain[up] += plain[key]
            free[up] += free[key]
            if key in stories:
                stories.add(up)
    for element, _ in order:
        key = id(element)
        most = element.mark == "furniture" and 2 * plain[key] > plain[id(root)]
        keep = most and key in in_story if story_outside else most or key in stories
        if element.mark and not keep:
            element.parent.items = [x for x in element.parent.items if x is not element]


def measure(root: Element) -> list[Element]:
    """Fill in the counts and densities of the whole tree; returns its elements in page order."""
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack += [x for x in reversed(element.items) if isinstance(x, Element)]
    for element in reversed(order):
        element.chars += sum(len("".join(x.split())) for x in element.items if isinstance(x, str))
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.link_tags + 1
        if element.parent is not None:
            up = element.parent
            up.chars += element.chars
            up.tags += element.tags + 1
            up.link_chars += element.link_chars
            up.link_tags += element.link_tags
    link_share = root.link_chars / max(1, root.chars)
    for element in order:
        chars, links, tags = element.chars, element.link_chars, max(1, element.tags)
        if chars:
            plain = max(1, chars - links)
            base = math.log(chars / plain * links + link_share * chars + math.e)
            spread = chars / max(1, links) * tags / max(1, element.link_tags)
            element.density = chars / tags * max(0.0, math.log(max(1.0, spread)) / base)
    for element in order:
        if element.parent is not None:
            element.parent.density_sum += element.density
    return order


def main_element(root: Element) -> Element:
    """The element that holds the main text."""
    order = measure(root)
    core = max(order, key=lambda e: e.density_sum)  # the first of equals
    path = []
    element = core
    while element.parent is not None:
        path.append(element)
        element = element.parent
    marked = [e for e in path if e.tag in ("article", "main")]
    if marked:
        return marked[0]
    threshold = min([root.density, *(e.density for e in path)])
    chosen = core
    while chosen.parent is not None and _mostly_dense(chosen.parent, chosen, threshold):
        chosen = chosen.parent
    return chosen


def _mostly_dense(element: Element, chosen: Element, threshold: float) -> bool:
    """Whether most text of ``element`` outside ``chosen`` lies in children that reach the threshold."""
    rest = [e for e in element.items if isinstance(e, Element) and e is not chosen]
    chars = element.chars - chosen.chars
    return 2 * sum(e.chars for e in rest if e.density >= threshold) >= chars


def blocks(element: Element) -> list[str]:
    """Texts of the blocks of an element in page order, white space folded, empty ones left out."""
    done, open_text = [], []

    def end_block():
        text = " ".join("".join(open_text).split())
        if text:
            done.append(text)
        open_text.clear()

    stack: list = [element]
    while stack:
        item = stack.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            open_text.append(item)
        elif item.tag == "br":
            open_text.append(" ")
        elif item.tag in BLOCKS:
            end_block()
            stack += [None, *reversed(item.items)]
        else:
            stack += reversed(item.items)
    end_block()
    return done


def page_text(html: str | None) -> str:
    """Main text of one page: its blocks joined by an empty line."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    if builder.marked:
        drop_marked(builder.root)
    return "\n\n".join(blocks(main_element(builder.root)))


def extract_main_text(html: Column) -> Column:
    """String column with the main text of each page; never null."""
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([page_text(page) for page in pages], dtype=object)

    return F.pandas_udf(extract, "string")(html)
