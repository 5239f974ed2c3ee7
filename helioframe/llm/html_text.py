"""Extract the main text of web pages with a minimum cut.

A page becomes a row of text blocks. Each block pays one cost for being called content and another for being called
boilerplate; both come from a linear classifier over its own features. Neighbours pay for being called differently, the
more so the closer they are in the document tree. The cheapest labelling is a minimum cut between a content terminal and a
boilerplate terminal, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
SILENT = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "button", "canvas"}
RAW = {"script", "style", "textarea", "title", "template", "noscript", "iframe"}
CLOSED_BY = {
    "p": {
        "p", "div", "ul", "ol", "dl", "table", "section", "article", "aside", "header", "footer", "nav", "main", "form", "pre",
        "blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "figure", "address", "fieldset", "details",
    },
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
}
CHROME_TAGS = {"nav", "footer", "aside", "header", "form", "menu", "dialog"}
CONTENT_TAGS = {"article", "main"}
CLOSERS = set().union(*CLOSED_BY.values())
CHROME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|nav\w*|newsletter|notice|"
    r"pagination|popup|promo\w*|related(?=$|\s|[_-](?:articles?|content|items?|links?|news|pages?|posts?|products?|reading|stories|topics))|replies|reply|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])"
)
_LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[_-]\S*")  # say what else is on the page, not what the element is
_HEADER_NAMES = re.compile(r"(?:(?<=[\s_-])|^)header(?=$|[\s_-])")  # inside an article, they hold its title
UNNAMED_TAGS = {"html", "body", "main", "article"}  # hold the article, whatever they are called
#: Log odds of content: where the block stands counts most, its own shape decides where the page says nothing.
WEIGHTS = {"bias": -0.6, "in_content": 3.0, "in_chrome": -9.0, "in_list": 0.8, "paragraph": 0.8, "heading": 0.6, "length": 0.35, "links": -3.5, "links_in_content": -1.5, "stops": 0.8}
ADJACENT, NEAR = 0.15, 0.6
SCALE = 1000
# A quote only opens a value behind an equals sign. What breaks off lasts to the end of the page, so nothing is read twice.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.DOTALL
)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Element:
    """An open element. It knows what its ancestors say about its text, so that no text looks at all of them."""

    __slots__ = ("article", "block", "chrome", "content", "form", "linked", "number", "parent", "silent", "tag")

    def __init__(self, tag: str, above: Element | None = None, names: str = "", number: int = 0) -> None:
        self.tag, self.number = tag, number
        self.linked = tag == "a" or (above is not None and above.linked)
        self.silent = tag in SILENT or (above is not None and above.silent)
        self.parent = above.block if above else None
        if above and tag in INLINE:
            self.block = above.block
            return
        self.block, outer = self, self.parent
        self.article = tag == "article" or (outer is not None and outer.article)
        self.content = (tag in CONTENT_TAGS) + (outer.content if outer else 0)  # how many of these elements are around
        self.form = self if tag == "form" else outer and outer.form
        names = _LAYOUT_NAMES.sub(" ", names)
        if self.article:
            names = _HEADER_NAMES.sub(" ", names)
        named = tag not in UNNAMED_TAGS and bool(CHROME_NAMES.search(names))
        own = tag != "form" and (named or (tag in CHROME_TAGS and not (tag == "header" and self.article)))
        self.chrome = own or (outer is not None and outer.chrome)  # forms are judged when the whole page is known


class Block:
    """The text between two block boundaries, and the element around it."""

    __slots__ = ("element", "in_chrome", "linked", "parts", "text")

    def __init__(self, element: Element) -> None:
        self.element, self.in_chrome, self.parts, self.linked, self.text = element, element.chrome, [], 0, ""


def page_blocks(page: str) -> list[Block]:
    """The blocks with text, in page order; `linked` is the share of their characters inside links.

    Markup that breaks off, unclosed elements and unknown tags are read as browsers do. Scripts and styles have no text.
    """
    path = [Element("")]
    opened: Counter[str] = Counter()
    blocks, now = [], Block(path[0])
    at, number = 0, 0

    def add(raw: str) -> None:
        if raw and not path[-1].silent:
            now.parts.append(raw)
            now.linked += len(raw) if path[-1].linked else 0

    def cut() -> None:
        nonlocal now
        if now.parts:
            blocks.append(now)
        now = Block(path[-1].block)

    def close(k: int) -> None:
        """Close the element at this place of the path and all inside it."""
        opened.subtract(x.tag for x in path[k:])
        del path[k:]

    while at < len(page):
        found = _TOKEN.search(page, at)
        add(page[at : found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if opened[tag] > 0:
                close(next(k for k in range(len(path) - 1, 0, -1) if path[k].tag == tag))
            if tag not in INLINE:
                cut()
            continue
        for k in range(len(path) - 1, 0, -1) if tag in CLOSERS else ():
            if tag in CLOSED_BY.get(path[k].tag, ()):
                close(k)
                break
            if path[k].tag not in INLINE and path[k].tag not in CLOSED_BY:
                break
        attributes = found[3].rstrip()
        alone = attributes.endswith("/") and attributes[-2:-1] in ("", " ", "\n", "\t", '"', "'")  # not a value's own last stroke
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not alone and not (tag == "form" and path[-1].block.form):
            number += 1
            path.append(Element(tag, path[-1], " ".join("".join(x) for x in _NAMED.findall(attributes)).lower(), number))
            opened[tag] += 1
        if tag == "br":
            add(" ")
        elif tag not in INLINE:
            cut()
    cut()
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
        block.linked /= max(sum(map(len, block.parts)), 1)
    blocks = [x for x in blocks if x.text]
    around = wrapping_forms(blocks)
    for block in blocks:
        form = block.element.form
        block.in_chrome |= form is not None and form.number not in around
    return blocks


def wrapping_forms(blocks: list[Block]) -> set[int]:
    """Numbers of the forms around the article: those with an article element inside, or with paragraphs and most of the page's text."""
    around, told, sizes, total = set(), set(), Counter(), 0
    for block in blocks:
        if block.in_chrome:
            continue
        total += len(block.text)
        form = block.element.form
        if form and block.element.content > form.content:
            around.add(form.number)
        if form and not form.content:
            sizes[form.number] += len(block.text)
            if block.element.tag in {"p", "blockquote", "pre"}:
                told.add(form.number)
    return around | {number for number in told if 2 * sizes[number] > total}


def content_odds(block: Block) -> float:
    own, inside = block.element.tag, block.element.content > 0
    return (
        WEIGHTS["bias"]
        + WEIGHTS["in_content"] * inside
        + WEIGHTS["in_chrome"] * block.in_chrome
        + WEIGHTS["in_list"] * (own in {"li", "td", "th", "dt", "dd"})
        + WEIGHTS["paragraph"] * (own in {"p", "blockquote", "pre"})
        + WEIGHTS["heading"] * (own in {"h1", "h2", "h3", "h4", "h5", "h6"})
        + WEIGHTS["length"] * log1p(len(block.text) / 20)
        + WEIGHTS["links_in_content" if inside else "links"] * block.linked
        + WEIGHTS["stops"] * bool(re.search(r"[.!?:]$", block.text))
    )


def minimum_cut(to_source: list[int], to_sink: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each node stays on the source's side of a minimum cut. `edges` hold (node, node, capacity) both ways."""
    n = len(to_source)
    source, sink = n, n + 1
    heads: list[list[int]] = [[] for _ in range(n + 2)]
    to, room = [], []

    def link(a: int, b: int, there: int, back: int) -> None:
        heads[a].append(len(to))
        heads[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for k in range(n):
        common = min(to_source[k], to_sink[k])  # this much flows straight through
        if to_source[k] > common:
            link(source, k, to_source[k] - common, 0)
        if to_sink[k] > common:
            link(k, sink, to_sink[k] - common, 0)
    for a, b, capacity in edges:
        link(a, b, capacity, capacity)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in heads[a]:
                if room[e] and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [k in level for k in range(n)]
        tried = [0] * (n + 2)
        trail: list[int] = []
        a = source
        while True:
            if a == sink:
                pushed = min(room[e] for e in trail)
                for e in trail:
                    room[e] -= pushed
                    room[e ^ 1] += pushed
                trail, a = [], source
                continue
            while tried[a] < len(heads[a]):
                e = heads[a][tried[a]]
                if room[e] and level.get(to[e]) == level[a] + 1:
                    break
                tried[a] += 1
            else:
                if not trail:
                    break
                a = to[trail.pop() ^ 1]
                tried[a] += 1
                continue
            trail.append(e)
            a = to[e]


def label_blocks(blocks: list[Block]) -> list[bool]:
    """True for the blocks that the minimum cut leaves with the content."""
    content, other, edges = [], [], []
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        chance = 1 / (1 + exp(-content_odds(block)))
        content.append(round(SCALE * -log1p(-min(chance, 0.9999))))
        other.append(round(SCALE * -log1p(-min(1 - chance, 0.9999))))
        parent = block.element.parent.number if block.element.parent else 0
        if k:
            edges.append((k - 1, k, round(SCALE * ADJACENT)))
        if parent in last:
            edges.append((last[parent], k, round(SCALE * NEAR)))
        last[parent] = k
    return minimum_cut(content, other, edges)


def main_text(page: str) -> str:
    blocks = page_blocks(page)
    return "\n".join(block.text for block, keep in zip(blocks, label_blocks(blocks), strict=True) if keep)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column("html")]
        sizes = pa.array([len(x) for x in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page row: the article without menus, headers, footers, side bars, adverts, forms, scripts and comments.

    References are decoded, white space inside a block is one space, and blocks are joined by a line feed in page
    order. Null and empty pages have an empty text. Repeated rows each get a result.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
