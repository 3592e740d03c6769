"""Main text of web pages, by text-to-tag ratio.

A streaming parser cuts a page into lines, one per block element. Lines rich in
text and poor in tags are content: the ratio is smoothed along the page with a
Gaussian, lines above the page's spread form clusters, and each cluster grows to the
article it lies in, so that titles and short paragraphs stay. On a page without articles
they grow to the nearest common div, section or body, and main headings stay as well.

What an element is called, such as "sidebar" or "comments", is evidence against its
own text only. It never outweighs an article, a main heading or much text in the element.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tubetally.llm.frames import map_slices
from tubetally.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end the line before them.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that are never part of an article.
FURNITURE = frozenset(
    "aside button canvas dialog footer head iframe label legend menu nav noscript object script select style svg "
    "template textarea title".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that mark page furniture.
HINTS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer menu modal nav navbar navigation newsletter notice notices pagination popup promo related "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words beside them that only say where such an element is or what it looks like.
PLACES = frozenset(
    "area bar bottom box block button buttons container content form inner item items left link links list panel post "
    "right section signup slot thread top unit wrap wrapper".split()
)
#: Text from which an element stays if its name says more than that it is furniture, as in "related-work".
MUCH_TEXT = 150
#: Elements that hold one article.
ARTICLES = frozenset(("article", "main"))
#: Elements that may hold a page's content when it has no article.
SECTIONS = frozenset(("div", "section", "body"))
#: An open element on the left ends where one of those on the right starts.
ENDED_BY = {
    "p": BLOCKS,
    "li": frozenset(("li",)),
    "tr": frozenset(("tr", "tbody", "tfoot")),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "option": frozenset(("option",)),
}
#: Spread of the smoothing, in lines.
SIGMA = 1.0


#: How an element's name or kind speaks against it.
NONE, WEAK, STRONG = range(3)


def evidence(attrs: list[tuple[str, str | None]]) -> int:
    """Strong if a name means furniture and nothing else, weak if it has such a word among others."""
    found = NONE
    for name in " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower().split():
        words = {word for word in re.split(r"[^a-z]+", name) if word}
        if not HINTS.isdisjoint(words):
            if words <= HINTS | PLACES:
                return STRONG
            found = WEAK
    return found


@dataclass
class Element:
    """An element of a page; ``parent`` is the place of the one around it, which always comes before it."""

    tag: str
    parent: int
    article: int = 0
    against: int = NONE
    title: bool = False
    holds_main: bool = False
    n_chars: int = 0
    n_lines: int = 0
    out: bool = False


@dataclass
class Line:
    """Text of one block, the tags in it, and the innermost element around it."""

    text: str
    tags: int
    element: int


class _Lines(HTMLParser):
    """Collects the lines and elements of a page from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", 0)]
        self.open = [0]
        self.counts: Counter[str] = Counter()
        self.hidden = 0  # open elements around this point whose text is never read
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append(Line(text, self.tags, self.open[-1]))
        self.parts, self.tags = [], 0

    def close_last(self) -> str:
        element = self.elements[self.open.pop()]
        self.counts[element.tag] -= 1
        self.hidden -= element.out
        return element.tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        last = self.elements[self.open[-1]].tag
        if last in ENDED_BY and tag in ENDED_BY[last]:
            self.end_line()
            self.close_last()
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            self.parts.append(" ")
            return
        around = self.elements[self.open[-1]]
        named = evidence(attrs) if attrs and tag not in HEADINGS and tag not in ("html", "body") else NONE
        element = Element(tag, self.open[-1], around.article, named, around.title or tag == "h1")
        # Inside a line there is no article to spare, so the name decides at once.
        element.out = tag in FURNITURE or (tag == "header" and not around.article) or (tag not in BLOCKS and named == STRONG)
        if tag == "form" and not named:
            element.against = STRONG
        place = len(self.elements)
        if not self.hidden and not element.out and (tag == "h1" or (tag in ARTICLES and named != STRONG)):
            if tag in ARTICLES and not around.article:
                element.article = place
            element.holds_main, at = True, element.parent
            while at and not self.elements[at].holds_main:
                self.elements[at].holds_main = True
                at = self.elements[at].parent
        self.elements.append(element)
        self.open.append(place)
        self.counts[tag] += 1
        self.hidden += element.out

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            while self.counts[tag]:
                if self.close_last() == tag:
                    return
            return
        if tag in ("td", "th"):
            self.parts.append(" ")
        # An inline end tag without its start inside the block closes nothing.
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.elements[self.open[depth]].tag
            if name == tag:
                while len(self.open) > depth:
                    self.close_last()
                return
            if name in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)


def without_furniture(lines: list[Line], elements: list[Element]) -> list[Line]:
    """Leave out lines of elements whose names speak against them and whose contents don't speak for them."""
    for line in lines:
        elements[line.element].n_chars += len(line.text)
        elements[line.element].n_lines += 1
    for element in reversed(elements[1:]):
        elements[element.parent].n_chars += element.n_chars
        elements[element.parent].n_lines += element.n_lines
    half = elements[0].n_chars / 2
    for element in elements[1:]:
        out = element.against == STRONG and not (element.tag == "form" and element.n_chars > half)
        out |= element.against == WEAK and element.n_chars < MUCH_TEXT
        element.out = elements[element.parent].out or (out and not element.holds_main)
    return [line for line in lines if not elements[line.element].out]


def content_lines(lines: list[Line], elements: list[Element]) -> list[Line]:
    """The lines of the content regions, in page order."""
    lines = without_furniture(lines, elements)
    if not lines:
        return []
    ratio = np.array([len(line.text) / max(line.tags, 1) for line in lines])
    reach = int(3 * SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    enough = min(smooth.std(), smooth.max())
    # Smoothing also lifts poor lines beside a cluster; those don't say where it lies.
    clusters = (smooth >= enough) & (ratio >= min(enough, ratio[smooth >= enough].max()))
    rich = [lines[i].element for i in np.flatnonzero(clusters)]
    article = {line.element: elements[line.element].article for line in lines}
    articles = {article[i] for i in rich} - {0} or set(article.values()) - {0}
    if articles:
        return [line for line in lines if article[line.element] in articles]
    # Elements are in page order, so what holds the first and the last rich line holds all between.
    around, other = min(rich), max(rich)
    while around != other:
        around, other = (elements[around].parent, other) if around > other else (around, elements[other].parent)
    # An element with a single line is a paragraph, not what holds the content.
    while around and (elements[around].tag not in SECTIONS or elements[around].n_lines < 2):
        around = elements[around].parent
    inside = [True] + [False] * (len(elements) - 1) if not around else [False] * len(elements)
    inside[around] = True
    for place in range(around + 1, len(elements)):
        inside[place] = inside[elements[place].parent]
    return [line for line in lines if inside[line.element] or elements[line.element].title]


def main_text(html: str) -> str:
    """The article's blocks joined by an empty line; empty if the page has none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return "\n\n".join(line.text for line in content_lines(parser.lines, parser.elements))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    The whole ``html`` is read; null or empty html gives an empty text, and a
    page that is cut short gives what it holds. Other columns are ignored.
    """

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in slices:
            texts = [main_text(html or "") for html in part["html"]]
            yield {"page_id": part["page_id"], "url": part["url"], "text": texts, "n_chars": list(map(len, texts))}

    return map_slices(pages.select("page_id", "url", "html"), "page_id long, url string, text string, n_chars long", rows)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return extract(read_table(spark, tables_dir, "pages"))
