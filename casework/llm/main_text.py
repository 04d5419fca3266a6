"""The main text of web pages, by composite text density.

A page is read into a tree of elements. Menus, headers, footers, sidebars,
notices, adverts, forms, comments of readers, scripts and styles are known by
their element or by the words of their class, id or role, and left out, unless
such a form or named element is wrapped around the page's own text. A name
like "market-share" inside an article counts only with form fields or links. Every
remaining element has a density: characters outside links for each element
outside links. The element whose children's densities add up to the most holds
the text; its parents below the body are taken in as long as they are as dense
as the body, and so are elements of the same kind beside it, unless it is an
article.

White space inside a block becomes one space, and blocks are joined by one
space. A null or empty page has no text; broken markup is read as far as it
goes, and elements left open end with their parent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

START = re.compile(r"<!--|<[a-zA-Z!?/]")
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>""", re.S)
# For the rest of a page once a quote in a tag never ends: a tag ends with the next >.
UNQUOTED = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>", re.S)
LABELS = re.compile(r"""(?:^|\s)(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template textarea title iframe xmp".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
LEFT_OUT = set("nav header footer aside button select dialog menu svg canvas object head".split())
# Elements that end an open one of the same kind, or a paragraph, by starting.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = set("ul ol dl table article section div body html blockquote main tbody thead tfoot tr".split())
ENDED = {"p"}.union(*SIBLINGS.values())
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|adsense|sponsor(?:ed)?|promos?|banner|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|aside|widgets?|"
    r"cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|comments?|disqus|replies|respond|share|sharing|social|related|recommended|pagination|pager|"
    r"complementary|contentinfo|dialog)(?:$|[\s_-])", re.I)

READERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.I)
# These also name what an article is about, as in "market-share".
TOPICS = re.compile(r"(?:share|sharing|search|social|related|alert|notices?|menu|login|respond|replies)", re.I)
# Why an element is left out, the stronger reason last: a name that may be a topic, its name, that readers wrote it, what it is.
TOPIC, NAMED, BY_READERS, ALWAYS = 1, 2, 3, 4


class Node:
    __slots__ = ("chars", "fields", "inside", "link_chars", "link_tags", "out", "parent", "stop", "tag", "tags")

    def __init__(self, tag: str, parent: Node | None, out: int):
        self.tag, self.parent, self.out = tag, parent, out
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.fields = False
        self.inside: list[Node | str] = []
        # The nearest element, from this one upwards, that a new element may end or has to stay in.
        self.stop: Node = self if parent is None or tag in HOLDERS or tag in ENDED else parent.stop

    def density(self) -> float:
        return (self.chars - self.link_chars) / max(1, self.tags - self.link_tags)


def left_out(tag: str, attributes: str) -> int:
    """Why an element is no part of the main text, or 0."""
    if tag in LEFT_OUT:
        return ALWAYS
    why = NAMED if tag == "form" else 0
    for name, value in LABELS.findall(attributes) if attributes.strip() else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return ALWAYS
        if name in ("class", "id", "role") and tag not in ("body", "html", "article", "main") and BOILERPLATE.search(value):
            hits = [x for x in value.split() if BOILERPLATE.search(x)]
            topic = name != "role" and all(re.search(r"[_-]", x) and not BOILERPLATE.search(TOPICS.sub("", x)) for x in hits)
            why = max(why, TOPIC if topic else BY_READERS if READERS.search(value) else NAMED)
    return why


def settle_topics(root: Node) -> None:
    """Keeps elements of an article whose name may be a topic, if they have no form fields and are no list of links."""
    order = [root]
    for node in order:
        order.extend(x for x in node.inside if isinstance(x, Node))
    if not any(n.out == TOPIC for n in order):
        return
    within, sizes = set(), {}
    for node in order:
        if node.tag in ("article", "main") or node.parent and id(node.parent) in within:
            within.add(id(node))
    for node in reversed(order):
        below = [x for x in node.inside if isinstance(x, Node)]
        chars = sum(len(x.strip()) if isinstance(x, str) else sizes[id(x)][0] for x in node.inside)
        sizes[id(node)] = chars, chars if node.tag == "a" else sum(sizes[id(x)][1] for x in below)
        node.fields = node.fields or node.tag in ("form", "button", "select") or any(x.fields for x in below)
        if node.out == TOPIC:
            prose = id(node) in within and not node.fields and 2 * sizes[id(node)][1] < chars
            node.out = 0 if prose else NAMED


def parse(html: str) -> Node:
    """The tree of a page's elements and texts."""
    root = here = Node("html", None, 0)
    at = look = 0
    last, markup, opened = html.rfind(">"), MARKUP, Counter()

    def leave(node: Node) -> Node:
        """Ends the open elements up to ``node``."""
        inner = here
        while inner is not node.parent:
            opened[inner.tag] -= 1
            inner = inner.parent
        return inner

    while start := START.search(html, max(at, look)):
        look = start.end()
        if start.start() > last and start[0] != "<!--":
            continue  # no tag ends from here on
        m = markup.match(html, start.start())
        if not m:
            markup = UNQUOTED
            m = markup.match(html, start.start())
        if m.start() > at:
            if here.tag == "head" and html[at:m.start()].strip():
                here = leave(here)
            here.inside.append(unescape(html[at:m.start()]))
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if opened[tag] > 0:
                node = here
                while node.tag != tag:
                    node = node.parent
                here = leave(node)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*+>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                here.inside.append(" ")
            here.fields = here.fields or tag == "input"
            continue
        if here.tag == "head":
            here = leave(here)  # its end may be omitted
        if tag in ("html", "body"):
            here.out = here.out or left_out("body", m[3])
            continue
        if tag not in INLINE:
            ends, node = SIBLINGS.get(tag, {"p"}), here.stop
            while node is not root and node.tag not in ends and node.tag not in HOLDERS:
                node = node.parent.stop
            if node.tag in ends:
                here = leave(node)
        node = Node(tag, here, left_out(tag, m[3]))
        here.inside.append(node)
        if not m[3].endswith("/") or tag in HOLDERS or tag == "p":
            here = node
            opened[tag] += 1
    if at < len(html):
        if here.tag == "head":
            here = here.parent
        here.inside.append(unescape(html[at:]))
    return root


def open_wrappers(root: Node) -> None:
    """Takes in the named elements and forms around the page's article or most of its text.

    Text outside links counts. Most of it decides only if there is no article or it has less than a tenth.
    """
    order, seen = [root], set()
    for node in order:
        order.extend(x for x in node.inside if isinstance(x, Node) and x.out != ALWAYS)
    if not any(n.out for n in order):
        return
    for node in order:
        if node.tag in ("h1", "main"):  # no part of what readers write
            up = node
            while (up := up.parent) and id(up) not in seen:
                seen.add(id(up))
                up.out = NAMED if up.out == BY_READERS else up.out
    size = {}
    for node in reversed(order):
        inner = sum(size[id(x)] for x in node.inside if isinstance(x, Node) and x.out not in (ALWAYS, BY_READERS))
        size[id(node)] = 0 if node.tag == "a" else inner + sum(len("".join(x.split())) for x in node.inside if isinstance(x, str))
    total, own, todo = size[id(root)], [], [root]
    for node in todo:
        own += [node] if node.tag in ("article", "main") else []
        todo.extend(x for x in node.inside if isinstance(x, Node) and x.out not in (ALWAYS, BY_READERS))
    article = max(own, key=lambda n: (n.tag == "main" and size[id(n)] > 0, size[id(n)]), default=None)
    if article and size[id(article)]:
        up = article
        while up := up.parent:
            up.out = 0
    if not article or 10 * size[id(article)] < total:
        for node in todo:
            if node.out == NAMED and 2 * size[id(node)] > total:
                node.out = 0


def walk(root: Node) -> list[Node]:
    """The kept elements, parents first."""
    order = [root]
    for node in order:
        order.extend(x for x in node.inside if isinstance(x, Node) and not x.out)
    return order


def main_text(html: str | None) -> str:
    """The main text of one page."""
    if not html:
        return ""
    root = parse(html)
    settle_topics(root)
    open_wrappers(root)
    order = walk(root)
    for node in reversed(order):
        node.chars += sum(len("".join(x.split())) for x in node.inside if isinstance(x, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags
        if node.parent:
            node.parent.chars += node.chars
            node.parent.tags += node.tags
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
    blocks = [n for n in order if n.tag not in INLINE]
    sums = {id(n): n.density() for n in blocks}
    for n in blocks:
        inner = [x.density() for x in n.inside if isinstance(x, Node) and not x.out]
        if inner:
            sums[id(n)] = sum(inner)
    best = max(blocks, key=lambda n: sums[id(n)])
    least = root.density()
    while best.parent not in (None, root) and best.parent.density() >= least:
        best = best.parent
    parts: list[str] = []
    todo: list[Node | str] = [best]
    if best.parent and best.tag not in ("article", "main"):
        # A text may be spread over elements of one kind, side by side.
        todo = [x for x in reversed(best.parent.inside) if x is best or isinstance(x, Node) and not x.out and x.tag == best.tag and x.density() >= least]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            parts.append(x)
        elif not x.out:
            edge = [] if x.tag in INLINE else [" "]
            todo += [*edge, *reversed(x.inside), *edge]
    return " ".join("".join(parts).split())


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the page's source replaced by its main text."""
    rest = [f for f in pages.schema.fields if f.name not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                b = whole.slice(k, 500)
                texts = pa.array([main_text(x.as_py()) for x in b.column(html_col)], pa.string())
                yield pa.RecordBatch.from_arrays([*(b.column(f.name) for f in rest), texts], [*(f.name for f in rest), text_col])

    return pages.select(*(f"`{f.name}`" for f in rest), f"`{html_col}`").mapInArrow(run, T.StructType([*rest, T.StructField(text_col, T.StringType())]))
