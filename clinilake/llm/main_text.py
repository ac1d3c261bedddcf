"""The main text of web pages, found by scoring the page's tree.

Each paragraph earns points for its length and its commas. Its container gets
them in full, the one above half, and those further up less. A container's score
is then discounted by the share of its text that is links. The best container only
tells where the article is: the ``article`` or ``main`` element around it is kept as a
whole, and so are other articles beside it that score well. On pages without such
elements, all that stands beside the best container is kept, unless it is mostly
links. Menus, notices, adverts, forms and comments are left out everywhere.

A null page is empty. Broken markup is read as browsers do in the common cases:
open paragraphs, missing end tags, stray signs. The result has one line for each
block of text, and repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clinilake.sources.tables import read_table

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text isn't shown or isn't prose. All that can stand in a head is among them, but not the head, whose end tag may be left out.
SILENT = frozenset("audio button canvas datalist iframe map math noframes noscript object option script select style svg template textarea title video".split())
#: Containers that aren't part of an article.
ASIDE = frozenset("aside dialog footer form header menu nav".split())
#: Words in a container's class or id that say the same.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form header"
    " login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related reply replies respond share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those for what readers write, which can be longer than the article.
REMARK_NAMES = frozenset("comment comments disqus reply replies respond".split())
#: Words that only say where or how, so that ``share-buttons`` is about sharing, but ``share-prices`` isn't.
PLACE_NAMES = frozenset(
    "area articles bar block body bottom box buttons container content feed group holder icons inner item items layout left link links list"
    " main menu outer panel posts region right row section slot stories text thread top unit widget wrap wrapper zone".split()
)
#: A start tag ends an open element of these, up to the next of the others.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: How many containers above a paragraph get points for it.
REACH = 5

#: Share of an article's score from which another article beside it is kept.
SIBLING_SHARE = 0.2

DECLARATION = re.compile(r"<!\[[^>]*>?")
NAME = re.compile(r"[a-z0-9]+")


@lru_cache(10_000)
def named_aside(names: str) -> frozenset[str]:
    """The words by which a class or id says that something isn't part of an article."""
    found = set()
    for name in names.lower().split():
        words = NAME.findall(name)
        if words and words[-1] in ASIDE_NAMES:
            found.add(words[-1])
        elif words and words[0] in ASIDE_NAMES and all(w in PLACE_NAMES or w.isdigit() for w in words[1:]):
            found.add(words[0])
    return frozenset(found)


class Element:
    """A container. ``doubt`` says whether its tag or names speak against it: 0 no, 1 unless it holds most of the page, 2 always."""

    __slots__ = ("above", "aside", "doubt", "first", "last", "score", "tag")

    def __init__(self, tag: str, above: Element | None, doubt: int, first: int):
        self.tag, self.above, self.doubt, self.first, self.last, self.score, self.aside = tag, above, doubt, first, -1, 0.0, False


class Page(HTMLParser):
    """The containers of a page, and its blocks of text in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [Element("html", None, 0, 0)]
        self.elements = [self.open[0]]
        self.blocks: list[tuple[str, int, Element]] = []  # text, characters in links, container
        self.pieces: list[str] = []
        self.linked = self.links = 0
        self.silent: str | None = None
        self.feed(DECLARATION.sub("", html) if "<![" in html else html)
        self.close()
        self.end_block()
        for element in self.open:
            element.last = len(self.blocks)

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append((text, min(self.linked, len(text)), self.open[-1]))
            self.pieces, self.linked = [], 0

    def end_element(self, at: int) -> None:
        """Close the open element at this depth and all inside it."""
        self.end_block()
        for element in self.open[at:]:
            element.last = len(self.blocks)
        del self.open[at:]

    def depth(self, tags: set[str], within: set[str]) -> int:
        """Where one of ``tags`` is open, or 0."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                return i
            if self.open[i].tag in within:
                break
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            return
        if tag in SILENT:
            self.silent = tag
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            if self.open[-1].tag == "p":
                self.end_element(len(self.open) - 1)
            if tag in ENDS and (at := self.depth(*ENDS[tag])):
                self.end_element(at)
            self.links = 0
            if tag not in EMPTY and tag not in ("html", "body"):
                above = self.open[-1]
                names = frozenset().union(*(named_aside(v) for k, v in attrs if k in ("class", "id") and v)) if attrs and tag not in HEADINGS else ()
                doubt = 2 if tag in ASIDE and tag != "form" or names and names & REMARK_NAMES else int(tag == "form" or bool(names))
                self.open.append(Element(tag, above, doubt, len(self.blocks)))
                self.elements.append(self.open[-1])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent:
                self.silent = None
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            if at := self.depth({tag}, set()):
                self.end_element(at)
            else:
                self.end_block()

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def outermost(element: Element | None, tag: str) -> Element | None:
    """The outermost element with this tag that is or holds ``element``."""
    found = None
    while element is not None:
        found = element if element.tag == tag else found
        element = element.above
    return found


def mark_asides(page: Page, points: list[float]) -> None:
    """Settle which elements aren't part of an article, with all inside them.

    Forms and names like ``with-sidebar`` may surround a whole page. An element with more than half of all points
    is therefore kept in spite of them if it is more than a note or two; readers' remarks count neither for it nor against it.
    """
    remarks, around = bytearray(len(points)), set()
    for element in page.elements:
        if element.tag in ("article", "main"):
            above = element.above
            while above and above not in around:
                around.add(above)
                above = above.above
        if element.doubt == 2:
            remarks[element.first : element.last] = b"\1" * (element.last - element.first)
    sums = [0.0, *accumulate(0.0 if gone else worth for gone, worth in zip(remarks, points))]
    for element in page.elements:  # the outer ones come first
        most = 2 * (sums[element.last] - sums[element.first]) > sums[-1] and (element.last - element.first > 2 or element in around)
        element.aside = bool(element.above and element.above.aside) or element.doubt == 2 or element.doubt == 1 and not most


def main_text(html: str | None) -> str:
    """The blocks of the page's main text, one a line."""
    page = Page(html or "")
    points = [(1 - linked / len(text)) * ((len(text) >= 25) + min(len(text) / 100, 3) + text.count(",")) for text, linked, _ in page.blocks]
    mark_asides(page, points)
    for worth, (text, linked, element) in zip(points, page.blocks):
        if element.aside:
            continue
        container = element.above if element.tag == "p" or element.tag in HEADINGS else element
        for level in range(REACH):
            if container is None:
                break
            container.score += worth / (1, 2, 6, 9, 12)[level]
            container = container.above
    lengths, links = [0], [0]
    for text, linked, element in page.blocks:
        lengths.append(lengths[-1] + len(text) * (not element.aside))
        links.append(links[-1] + linked * (not element.aside))

    def rated(e: Element) -> float:
        return e.score * (1 - (links[e.last] - links[e.first]) / max(1, lengths[e.last] - lengths[e.first]))

    def mostly_links(first: int, last: int) -> bool:
        return 2 * (links[last] - links[first]) > lengths[last] - lengths[first]

    best = max(page.elements, key=rated)
    if rated(best) <= 0:
        return ""
    if article := outermost(best, "article"):
        least = SIBLING_SHARE * rated(article)
        kept = [(e.first, e.last) for e in page.elements if e is article or e.above is article.above and e.tag == "article" and not e.aside and rated(e) >= least]
    elif main := outermost(best, "main"):
        kept = [(main.first, main.last)]
    else:
        kept = [(e.first, e.last) for e in page.elements if e.above is best.above and (e is best or e.tag in HEADINGS or not mostly_links(e.first, e.last))]
        kept += [(i, i + 1) for i, (_, _, element) in enumerate(page.blocks) if element is best.above and not mostly_links(i, i + 1)]
    return "\n".join([text for first, last in sorted(kept) for text, _, element in page.blocks[first:last] if not element.aside])


EXTRACTED = "page_id long, url string, text string, n_chars long"


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``page_id, url, html``, and its number of characters."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(html.as_py()) for html in part.column("html")]
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[c.split()[0] for c in EXTRACTED.split(", ")])

    return pages.select("page_id", "url", "html").mapInArrow(extract, EXTRACTED)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page of the corpus."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
