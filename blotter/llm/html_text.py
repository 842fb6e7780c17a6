"""Main text of web pages by scoring the tree of page elements.

Every paragraph earns points for its length and its commas and passes them to
the elements around it, half as many at each step up.  An element's score is
then discounted by the share of its text that stands inside links.  The best
element is the article; siblings that score well or read like prose join it.

Forms and elements named like side matter are left out, unless they wrap the
article: the first main or article element or, on pages without one, most of
the points.  An article element after more text than it holds is a comment or a
teaser and does not count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from blotter.llm.arrow import add_columns

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED = frozenset(
    "aside audio button canvas dialog fieldset footer head header iframe input label menu "
    "nav noscript object script select style svg template textarea title video".split()
)
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
PARAGRAPH_ENDS = frozenset(
    "address article blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main nav ol p pre section table ul".split()
)
SELF_CLOSING = {
    "li": ("li", frozenset(("ul", "ol"))),
    "dt": ("dt dd", frozenset(("dl",))),
    "dd": ("dt dd", frozenset(("dl",))),
    "tr": ("tr td th", frozenset(("table",))),
    "td": ("td th", frozenset(("tr", "table"))),
    "th": ("td th", frozenset(("tr", "table"))),
    "option": ("option", frozenset(("select",))),
}
P_STOPS = frozenset(("table", "td", "th", "button"))
SIDE_NAMES = re.compile(
    r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|comments?|disqus|"
    r"respon(?:d|ses)|repl(?:y|ies)|reader-?comments|notices?|cookies?|consent|gdpr|newsletter|"
    r"subscri\w+|sign-?up|log-?in|share|sharing|social|related|recommend\w*|breadcrumbs?|menu|"
    r"nav\w*|foot(?:er)?|header|masthead|toolbar|pagination|pager|popup|modal|skip-?link)(?=$|[\s_-])",
    re.IGNORECASE,
)
# Page builders wrap side boxes in widgets, and some of them every paragraph too.
BOX_NAMES = re.compile(r"(?:^|[\s_-])widget(?=$|[\s_-])", re.IGNORECASE)
SIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))
SIBLING_SHARE = 0.2
PROSE_CHARS = 80


class _Element:
    __slots__ = ("tag", "parent", "score", "points", "chars", "linked", "aside", "doubtful", "box", "boxed", "out", "open_p")

    def __init__(self, tag: str, parent: _Element | None, aside: bool, doubtful: bool = False, box: bool = False) -> None:
        self.tag, self.parent, self.aside, self.doubtful, self.box = tag, parent, aside, doubtful, box
        self.score = self.points = 0.0
        self.chars = self.linked = 0
        self.boxed = parent is not None and (parent.box or parent.boxed)
        self.out = False
        self.open_p = self if tag == "p" else None if parent is None or tag in P_STOPS else parent.open_p

    def around(self) -> Iterator[_Element]:
        """This element and all around it, from the inside out."""
        node: _Element | None = self
        while node is not None:
            yield node
            node = node.parent

    def density(self) -> float:
        """Share of the text that is not inside links."""
        return 1 - self.linked / self.chars if self.chars else 0.0


class _Page(HTMLParser):
    """Builds the elements of a page and its text blocks, tolerating open tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("", None, False)
        self.elements = [self.root]
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[_Element, str]] = []
        self.links: list[int] = []
        self.articles: dict[str, tuple[_Element, int]] = {}
        self.text: list[str] = []
        self.linked = 0
        self.in_link = False

    def end_block(self) -> None:
        """Close the current block."""
        if not self.text:
            return
        block = " ".join("".join(self.text).split())
        linked, self.linked = self.linked, 0
        self.text = []
        if block:
            self.blocks.append((self.at, block))
            self.links.append(min(linked, len(block)))

    def leave_out(self, article: _Element | None) -> None:
        """Mark side matter, from the outside in.

        What only looks like it stays if it wraps the article or, on a page
        without one, most of the points.  Boxes count as side matter unless most
        of the text stands in boxes.
        """
        wrappers = {id(node) for node in article.around()} if article else ()
        boxed = 0.0
        for node in self.elements:
            up = node.parent
            wraps = id(node) in wrappers if article else 2 * node.points > self.root.points
            node.out = (up is not None and up.out) or (node.doubtful and not wraps)
            if node.box and not node.out and not node.boxed:
                boxed += node.points
        if 2 * boxed <= (article or self.root).points:
            for node in self.elements:
                wraps = id(node) in wrappers if article else 2 * node.points > self.root.points
                node.out = node.out or (node.parent is not None and node.parent.out) or (node.box and not wraps)

    def score_blocks(self) -> None:
        """Drop the blocks of side matter; the others hand their points to the elements around them."""
        found = [(place, block, linked, 1 + block.count(",") + min(len(block) / 100, 3))
                 for (place, block), linked in zip(self.blocks, self.links)]
        for place, _, _, points in found:
            place.points += points
        for node in reversed(self.elements[1:]):
            node.parent.points += node.points
        article, before = self.articles.get("main") or self.articles.get("article") or (None, 0)
        self.leave_out(article)
        if article and article.tag == "article" and sum(f[3] for f in found[:before] if not f[0].out) > article.points:
            self.leave_out(None)
        self.blocks = []
        for place, block, linked, points in found:
            if place.out:
                continue
            self.blocks.append((place, block))
            place.chars += len(block)
            place.linked += linked
            scored = place.parent if place.tag == "p" and place.parent is not None else place
            scored.score += points
        for node in reversed(self.elements[1:]):
            node.parent.score += node.score / 2
            node.parent.chars += node.chars
            node.parent.linked += node.linked

    def close_inside(self, node: _Element) -> None:
        """Close ``node`` and all that is open inside it."""
        while self.at is not node:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent
        self.open[node.tag] -= 1
        self.at = node.parent

    def leave(self, tags: str, stops: frozenset[str]) -> None:
        """Close the nearest open element of ``tags`` that lies below ``stops``."""
        names = tags.split()
        if not any(self.open[name] for name in names):
            return
        for node in self.at.around():
            if node.parent is None or node.tag in stops:
                return
            if node.tag in names:
                self.close_inside(node)
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Pass over ``<![...>``, whatever it holds, as browsers do."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.in_link = self.in_link or tag == "a"
            return
        if tag == "br":
            self.text.append(" ")
            return
        self.end_block()
        self.in_link = False
        if tag in VOID:
            return
        if tag in PARAGRAPH_ENDS and self.at.open_p is not None:
            self.close_inside(self.at.open_p)
        if tag in SELF_CLOSING:
            self.leave(*SELF_CLOSING[tag])
        aside = self.at.aside or tag in SKIPPED
        doubtful, box = tag == "form", False
        if attrs and not aside and tag not in ("html", "body", *ARTICLE_TAGS):
            named = dict(attrs)
            role = (named.get("role") or "").lower()
            aside = "hidden" in named or (named.get("aria-hidden") or "").lower() == "true" or role in SIDE_ROLES
            names = f"{named.get('class') or ''} {named.get('id') or ''}"
            doubtful = doubtful or role == "form" or bool(SIDE_NAMES.search(names))
            box = bool(BOX_NAMES.search(names))
        self.at = _Element(tag, self.at, aside, doubtful, box)
        self.elements.append(self.at)
        self.open[tag] += 1
        if tag in ARTICLE_TAGS and not aside:
            self.articles.setdefault(tag, (self.at, len(self.blocks)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        self.end_block()
        self.leave(tag, frozenset())

    def handle_data(self, data: str) -> None:
        if not self.at.aside:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data)


def main_text(html: str) -> str:
    """The article text of one page, empty when the page has none."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    page.score_blocks()
    if not page.blocks:
        return ""
    filled = [node for node in page.elements if node.chars and (node.tag != "p" or node.parent is None)]
    best = max(filled, key=lambda n: n.score * n.density())
    best = next((node for node in best.around() if node.tag in ARTICLE_TAGS), best)
    bar = SIBLING_SHARE * best.score * best.density()

    def joins(node: _Element) -> bool:
        """Whether a sibling of the best element belongs to the article."""
        if node is best:
            return True
        if best.parent is None or best.tag in ARTICLE_TAGS:
            return False
        prose = node.tag == "p" and node.chars >= PROSE_CHARS and node.density() > 0.75
        heading = node.tag in ("h1", "h2") and node.density() > 0.75
        return prose or heading or node.score * node.density() >= bar

    kept: set[int] = set()
    for node in page.elements:
        beside = node is best or (node.parent is not None and node.parent is best.parent)
        if id(node.parent) in kept or (beside and joins(node)):
            kept.add(id(node))
    return " ".join(block for place, block in page.blocks if id(place) in kept)


def extract_text(df: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """``df`` with ``output``: the main text of the page in column ``html``.

    White space inside a block becomes one space and blocks are joined by one.
    A null or empty page, or one without an article, gives an empty text.  Time
    grows with the length of a page, however deep or broken its markup is.
    """

    def compute(pages: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(p) if p else "" for p in pages.to_pylist()], pa.string())]

    return add_columns(df, [html], T.StructType([T.StructField(output, T.StringType())]), compute)
