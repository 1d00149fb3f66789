"""Extracting the main text of web pages by scoring their element trees."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import map_batches

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(?P<close>/?)(?P<name>[A-Za-z][A-Za-z0-9:-]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
OPAQUE = set("script style noscript template svg iframe object canvas textarea select title annotation annotation-xml".split())  # never text of the article
FURNITURE = set("nav header footer aside form button menu dialog head".split())
BLOCKS = set("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
ANCHORS = set("main article h1".split())  # elements that tell where the text of a page is
# An opening tag on the left ends an open element on the right, as browsers do for omitted end tags.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}} | {b: {"p"} for b in BLOCKS - {"li", "dt", "dd", "tr", "td", "th", "html", "body"}}
UNWANTED = re.compile(r"(?:^|[\s_-])(?:ads?|alerts?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|menu|modal|nav\w*|newsletter|notice|"
                      r"pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
LAYOUT = re.compile(r"(?<!\S)(?:no|has|with|without|elementor)[_-]\S*", re.I)  # names that tell how a page is built, not what an element is
DISCUSSION = re.compile(r"(?<!\S)(?:comments?|disqus|replies|respond)(?![^\s_-])", re.I)


@dataclass(eq=False)
class Element:
    name: str
    parent: Element | None = None
    dropped: bool = False  # furniture by its name or marks
    discussion: bool = False
    children: list = field(default_factory=list)  # elements and strings in page order
    score: float = 0.0
    letters: int = 0
    linked: int = 0
    plain: int = 0  # letters outside links, furniture included
    holds: set = field(default_factory=set)  # which of ANCHORS are inside


def parse(page: str) -> Element:
    """Element tree of a page; missing and stray end tags are tolerated, raw text elements are skipped whole."""
    root = here = Element("html")
    elements = []
    at = 0
    opened: Counter[str] = Counter()  # open elements by name, so that only tags that end one look for it

    def leave(node: Element) -> Element:
        """Ends ``node`` and all that is open inside it."""
        inner = here
        while inner is not node.parent:
            opened[inner.name] -= 1
            inner = inner.parent
        return inner

    while match := MARKUP.search(page, at):
        if match.start() > at:
            here.children.append(page[at:match.start()])
        at, name = match.end(), (match["name"] or "").lower()
        if not name:
            continue
        if match["close"]:
            if opened[name]:
                node = here
                while node.name != name:
                    node = node.parent
                here = leave(node)
            continue
        if name in OPAQUE:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        node = here if any(opened[n] for n in ENDS.get(name, ())) else root
        while node.parent is not None and node.name not in ("table", "ul", "ol", "dl", "div", "article", "section", "body"):
            up = node.parent
            if node.name in ENDS[name]:
                here = leave(node)
            node = up
        marks = " ".join(a.strip("\"'") for a in ATTRIBUTE.findall(match["rest"])) if match["rest"] else ""
        named = bool(marks and name not in ("html", "body", "article", "main") and UNWANTED.search(LAYOUT.sub("", marks)))
        child = Element(name, here, (named or name in FURNITURE) and not (name == "header" and _inside(here, "article")),
                        bool(marks and DISCUSSION.search(marks)))
        elements.append(child)
        here.children.append(child)
        if name not in EMPTY and not match[0].endswith("/>"):
            here = child
            opened[name] += 1
    here.children.append(page[at:])
    _spare_wrappers(root, elements)
    return root


def _spare_wrappers(root: Element, elements: list[Element]) -> None:
    """Keeps elements that look like furniture but enclose the text of the page, such as a form around everything.

    These hold the main element, or a heading of the first rank or most of the letters outside links. But where paragraphs stand free of furniture, most letters do not
    count, so that a long notice stays furniture, and neither does the heading if others stand free too, as with a site's name above the page. Where an article or main element
    stands free of furniture, only parts of such an element can enclose text; elsewhere, so does what holds an article.
    ``elements`` are in page order.
    """
    for node in reversed(elements):
        up = node.parent
        if node.name != "a":
            node.plain += sum(len(c.strip()) for c in node.children if isinstance(c, str))
            up.plain += node.plain
        up.holds |= node.holds
        if node.name in ANCHORS and not (node.name == "article" and node.discussion):
            up.holds.add(node.name)
    root.plain += sum(len(c.strip()) for c in root.children if isinstance(c, str))
    covered, inside = {id(root): False}, {id(root): False}
    for node in elements:
        covered[id(node)] = covered[id(node.parent)] or node.dropped
        inside[id(node)] = inside[id(node.parent)] or node.parent.name in ("article", "main")
    free = any(n.name in ("article", "main") and not n.discussion and not covered[id(n)] for n in elements)
    loose = {n.name for n in elements if not covered[id(n)] and n.plain}
    paragraphs, headings = bool(loose & {"p", "pre", "blockquote"}), bool(loose & HEADINGS)
    for node in elements:
        titled = "h1" in node.holds and (inside[id(node)] or not (paragraphs and headings))
        if node.dropped and ("main" in node.holds or not free and "article" in node.holds
                             or (inside[id(node)] or not free) and (titled or 2 * node.plain > root.plain and not paragraphs and not node.discussion)):
            node.dropped = False


def _inside(node: Element | None, name: str) -> bool:
    while node is not None and node.name != name:
        node = node.parent
    return node is not None


def _walk(root: Element):
    """Kept elements and strings in page order: (element, None) on entry, (parent, string), and (element, False) on leaving."""
    stack: list = [(root, None)]
    while stack:
        node, what = stack.pop()
        yield node, what
        if what is None:
            stack.append((node, False))
            stack += [(c, None) if isinstance(c, Element) else (node, c) for c in reversed(node.children) if isinstance(c, str) or not c.dropped]


def _best(root: Element) -> Element:
    """The element that holds the whole article.

    A paragraph gives one point, one per comma and one per hundred letters (three at most) to its parent and half to the
    grandparent. A container's points are discounted by the share of its letters inside links. The article or main element around the
    best container counts as a whole, or the whole page where there is none. Beside the text, lines and blocks that are mostly links go.
    """
    links = 0
    containers = []
    own: dict[int, list[str]] = {}
    for node, what in _walk(root):
        if what is None:
            links += node.name == "a"
        elif what is False:
            links -= node.name == "a"
            if node.parent is not None:
                node.parent.letters += node.letters
                node.parent.linked += node.linked
            text = "".join(own.pop(id(node), ()))
            if node.name not in BLOCKS:
                if node.parent is not None and text:
                    own.setdefault(id(node.parent), []).append(text)
            elif text.strip():
                points = 1 + text.count(",") + min(len(text) / 100, 3)
                target = node.parent if node.name in ("p", "pre", "blockquote", "li", "td") or node.name in HEADINGS else node
                for share in (1, 0.5):
                    if target is not None:
                        target.score += points * share
                        target = target.parent
            containers.append(node)
        else:
            size = len(what.strip())
            node.letters += size
            node.linked += size if links else 0
            own.setdefault(id(node), []).append(what)

    def value(node: Element) -> float:
        return node.score * (1 - node.linked / max(node.letters, 1))

    best = max(containers, key=value, default=root)
    while best.parent is not None and (best.name not in BLOCKS or best.name in ("p", "ul", "ol", "li") or best.name in HEADINGS):
        best = best.parent
    around = [best]
    while around[-1].parent is not None:
        around.append(around[-1].parent)
    declared = [n for n in around if n.name in ("article", "main")]
    top = declared[-1] if declared else around[-1]
    inner = next((n for n in reversed(declared) if n.name == "article"), top if declared else best)
    while inner is not top:
        outer = inner.parent
        lines = groupby(outer.children, lambda c: id(c) if isinstance(c, Element) and c.name in BLOCKS else 0)
        outer.children = [c for line in (list(group) for _, group in lines) if inner in line or not _mostly_links(line) for c in line]
        inner = outer
    return top


def _mostly_links(line: list) -> bool:
    """Whether over half of the letters of neighbouring elements and strings are inside links; headings never count as such."""
    elements = [c for c in line if isinstance(c, Element)]
    letters = sum(c.letters for c in elements) + sum(len(c.strip()) for c in line if isinstance(c, str))
    return 2 * sum(c.linked for c in elements) > letters and elements[0].name not in HEADINGS


def main_text(page: str | None) -> str:
    """The article of a page: one line per block, white space within a block as one space, references decoded."""
    if not page:
        return ""
    blocks, parts = [], []

    def close() -> None:
        if line := " ".join(html.unescape("".join(parts)).split()):
            blocks.append(line)
        parts.clear()

    for node, what in _walk(_best(parse(page))):
        if isinstance(what, str):
            parts.append(what)
        elif node.name in BLOCKS:
            close()
        elif node.name == "br":
            parts.append(" ")
    close()
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id`` and ``text`` of every row; a NULL, empty or text-free page gives an empty text. Other columns are not read."""

    def convert(batch: pa.RecordBatch) -> list:
        return [batch.column(0), [main_text(p) for p in batch.column(1).to_pylist()]]

    return map_batches(pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")), convert,
                       f"id {pages.schema[id_col].dataType.simpleString()}, text string")
