"""Extract the main text of web pages by composite text density.

A page is read into a tree of elements. Parts that say what they are (menus,
footers, forms, adverts, comments ...) are left out first. Every other element
gets a density: its characters per tag, lowered where many of them belong to
links. Paragraphs of an article are dense and stand next to each other, so the
element whose children's densities add up to most holds the article. The least
density between it and the body is the threshold that other parts of the page
must reach to belong to the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span
    strike strong sub sup time tt u var""".split())
CELLS = {"td", "th"}
#: Elements that a new one of the same kind ends.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": CELLS, "th": CELLS, "option": {"option"}}

#: Elements that never hold the article.
NEVER_TEXT = set("""aside audio button canvas datalist dialog footer head iframe menu nav noframes noscript object script select
    style svg template textarea title video""".split())
#: Words in a class, id or role that name a part beside the article.
BESIDE = set("""ad ads advert advertisement advertisements advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog disqus footer menu menubar modal nav navbar
    navigation newsletter notice notices popup promo related search share sharing sidebar social sponsor sponsored subscribe
    toolbar""".split())
#: Such a word does not name the part if one of these stands before it, as in "has-sidebar".
EXCEPT = {"has", "no", "with", "without"}
NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Element:
    __slots__ = ("tag", "parent", "content", "beside", "holds_title", "chars", "tags", "link_chars", "link_tags", "density", "inner")

    def __init__(self, tag: str, parent: Element | None, beside: bool):
        self.tag, self.parent, self.content, self.beside = tag, parent, [], beside
        self.holds_title = tag in ("main", "h1")
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.inner = 0.0


class PageTree(HTMLParser):
    """The page's elements in page order; the first one is the root."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", None, False)]
        self.at, self.open = self.elements[0], Counter()
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if self.open["p"] and tag not in INLINE and tag not in VOID:
            self._end({"p"}, INLINE)
        if tag in SIBLINGS:
            self._end(SIBLINGS[tag], INLINE | CELLS | {"p"})
        if tag in VOID:
            self.at.tags += 1
            self.at.content.append(" ")
            return
        element = Element(tag, self.at, self._is_beside(tag, dict(attrs)))
        self.at.content.append(element)
        self.elements.append(element)
        self.open[tag] += 1
        self.at = element

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            self._end({tag}, INLINE if tag in INLINE else None)

    def handle_data(self, data: str) -> None:
        self.at.content.append(data)
        self.at.chars += len(data)

    def parse_starttag(self, i: int) -> int:
        """As in browsers, a tag without an end takes the rest of the page with it."""
        end = super().parse_starttag(i)
        return len(self.rawdata) if end < 0 else end

    def parse_comment(self, i: int, report: int = 1) -> int:
        """A comment without an end reaches to the end of the page."""
        end = self.rawdata.find("-->", i + 2)
        return len(self.rawdata) if end < 0 else end + 3

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections belong to XML; browsers skip them up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _end(self, tags: set[str], through: set[str] | None) -> None:
        """Close the innermost open element of ``tags``, unless one outside ``through`` is in the way."""
        found = self.at
        while found.parent and found.tag not in tags:
            if through is not None and found.tag not in through:
                return
            found = found.parent
        while found.parent and self.at is not found.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _is_beside(self, tag: str, attrs: dict) -> bool:
        if tag in NEVER_TEXT or tag == "header" and not self.open["article"]:
            return True
        names = " ".join(attrs.get(a) or "" for a in ("class", "id", "role")).split()
        words = [[w.lower() for w in NAME_WORDS.findall(name)] for name in names]
        return tag == "form" or any(BESIDE.intersection(w) and not EXCEPT.intersection(w) for w in words)


def _measure(elements: list[Element]) -> None:
    """Add up characters and tags from the leaves to the root, then work out the densities."""
    for element in reversed(elements):
        # A form or an oddly named part around the whole article is no reason to leave that out.
        if element.holds_title and element.tag not in NEVER_TEXT and element.tag != "header":
            element.beside = False
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.tags + 1
        above = element.parent
        if above and not element.beside:
            above.holds_title |= element.holds_title
            above.chars += element.chars
            above.tags += element.tags + 1
            above.link_chars += element.link_chars
            above.link_tags += element.link_tags
    page = elements[0]
    linked = page.link_chars / max(1, page.chars)
    for element in reversed(elements):
        chars, tags = element.chars, max(1, element.tags)
        element.density = chars / tags
        if linked and chars:
            plain = max(1, chars - element.link_chars)
            base = math.log(chars / plain * element.link_chars + linked * chars + math.e)
            element.density *= math.log(chars / max(1, element.link_chars) * tags / max(1, element.link_tags)) / math.log(base)
        if element.parent and not element.beside:
            element.parent.inner += element.density


def _outermost(element: Element, tag: str) -> Element | None:
    found = None
    while element:
        found = element if element.tag == tag else found
        element = element.parent
    return found


def _chosen(elements: list[Element]) -> tuple[set[Element], set[Element]]:
    """Elements whose text is taken whole, and those above them."""
    shown = []
    hidden = set()
    for element in elements:
        if element.beside or element.parent in hidden:
            hidden.add(element)
        else:
            shown.append(element)
    best = max(shown, key=lambda e: e.inner)
    article = _outermost(best, "article")
    if not article:
        # The body may win over a short article; if most of its text is in one, that is meant.
        article = max((e for e in shown if e.tag == "article"), key=lambda e: e.chars, default=None)
        if article and 2 * article.chars < best.chars:
            article = None
    if article:
        best = article
    path, above = set(), best.parent
    while above:
        path.add(above)
        above = above.parent
    if article:
        return {best}, path
    threshold = min((e.density for e in path), default=0.0)
    others = {e for e in shown if e.parent in path and e not in path and (e.density >= threshold or e.tag == "h1")}
    return {best} | others, path


def main_text(html: str | None) -> str:
    """The blocks of the main text, white space within them reduced to one space, with an empty line between."""
    elements = PageTree(html or "").elements
    _measure(elements)
    whole, path = _chosen(elements)
    blocks, words = [], []

    def end_block() -> None:
        if block := " ".join("".join(words).split()):
            blocks.append(block)
        words.clear()

    # Elements still to be read; None ends a block.
    ahead = [(elements[0], elements[0] in whole)]
    while ahead:
        part, taken = ahead.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            if taken:
                words.append(part)
        elif not part.beside and (taken or part in whole or part in path):
            inside = [(c, taken or part in whole) for c in reversed(part.content)]
            if part.tag in CELLS:
                words.append(" ")
            elif part.tag not in INLINE:
                end_block()
                ahead.append((None, True))
            ahead += inside
    end_block()
    return "\n\n".join(blocks)


def extract_text(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` as struct ``page``, with the main ``text`` of its ``html``; empty if there is none."""

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.select(F.struct("*").alias("page"), text("html").alias("text"))


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every stored page."""
    found = extract_text(read_table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
