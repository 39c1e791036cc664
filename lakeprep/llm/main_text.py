"""Extract the main text of web pages by composite text density.

Every element of a page has a density: its characters per tag, lowered by the
share of them that stands in links. The element whose children's densities have
the largest sum holds the article; children within a line of text, such as bold
words, don't count. The ``article``, ``main`` or wrapper around it adds all its
blocks that aren't mostly links, so short ones such as headlines stay. The lowest
density on the way up to the body is the threshold for neighbours along that way
to belong to the article too.
Elements that can't be part of an article by their tag, role or class name are left
out before that. A name doesn't count against an element that holds the article or
most of the page's unlinked text: wrappers are often named after what they also hold.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import chain
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.tasks import ship_code

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+")

#: Elements whose content isn't markup.
RAW = frozenset("script style title textarea noscript template iframe xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within the text of a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br".split()
)
LEFT_OUT = frozenset("head nav footer aside form button select dialog menu svg math object audio video canvas".split())
#: Words in a class name, id or role that mark an element as no part of the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted promotion related search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Of these, the ones that readers write; they can be longer than the article.
DISCUSSION = frozenset("comment comments disqus".split())
#: An element that ends when one of its own kind begins in the same parent.
ENDS_ALIKE = frozenset("li dt dd tr td th option".split())


class _Element:
    __slots__ = ("chars", "density", "last", "link_chars", "link_tags", "names", "parent", "sum", "tag", "tags")

    def __init__(self, tag: str, parent: int, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.names = tag, parent, names
        self.chars = self.tags = self.link_chars = self.link_tags = self.last = 0
        self.density = self.sum = 0.0


def _left_out(tag: str, opened: Counter[str]) -> bool:
    if tag == "header":  # the site's, not the article's
        return not opened["article"] and not opened["main"]
    return tag in LEFT_OUT


def _listed_names(attributes: str) -> frozenset[str]:
    """The words in an element's class, id and role that mark it as no part of the article."""
    if not attributes:
        return frozenset()
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
    return LEFT_OUT_NAMES.intersection(_PARTS.findall(names))


def _read(html: str) -> tuple[list[_Element], list[tuple[int, int, str, bool]]]:
    """The page's elements in order, and its texts as (element, block, text, whether it is a link).

    A top headline counts as text even if it links to its own page.
    """
    elements = [_Element("body", -1)]
    texts: list[tuple[int, int, str, bool]] = []
    open_: list[tuple[str, int]] = []  # tag and element; -1 below an element that is left out
    opened: Counter[str] = Counter()  # the same by tag, so that a broken page needs no search through all of them
    blocks: list[int] = []  # places in open_ of elements that aren't within a line
    at = block = place = 0

    def add(text: str) -> None:
        if place >= 0 and text:
            text = unescape(text) if "&" in text else text
            texts.append((place, block, text, opened["a"] > 0 and not opened["h1"]))
            n = len(text.strip())
            elements[place].chars += n
            if opened["a"]:
                elements[place].link_chars += n

    def close(size: int) -> None:
        nonlocal place
        for tag, _ in open_[size:]:
            opened[tag] -= 1
        del open_[size:]
        while blocks and blocks[-1] >= size:
            blocks.pop()
        place = open_[-1][1] if open_ else 0

    def start(tag: str) -> None:
        if tag not in INLINE:
            blocks.append(len(open_))
        open_.append((tag, place))
        opened[tag] += 1

    # No tag ends later, so an open quote isn't searched for its end again and again.
    last = html.rfind(">") + 1
    while match := _TAG.search(html, at, last):
        add(html[at : match.start()])
        at = match.end()
        tag = match[2]
        if tag is None:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                at = len(html)
            continue
        tag = tag.lower()
        if match[1]:
            if opened[tag]:
                close(next(i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag))
            block += tag not in INLINE
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I | re.A).search(html, at)
            at = end.start() if end else len(html)
            place = -1
            start(tag)
            continue
        if tag not in INLINE:
            block += 1
            around = open_[blocks[-1]][0] if blocks else ""
            if around == "p" or (around == tag and tag in ENDS_ALIKE):
                close(blocks[-1])
        if place >= 0:
            elements[place].tags += 1
            elements[place].link_tags += tag == "a"
        if tag in VOID:
            if tag == "br":
                add(" ")
            continue
        if tag in ("html", "body"):
            continue
        if place >= 0 and not _left_out(tag, opened):
            elements.append(_Element(tag, place, _listed_names(match[3])))
            place = len(elements) - 1
        else:
            place = -1
        start(tag)
    add(html[at:].partition("<!--")[0])
    return elements, texts


def _drop_named(elements: list[_Element]) -> set[int]:
    """Empty the elements that their names mark as no part of the article, and return them with all they hold."""
    if not any(own.names for own in elements):
        return set()
    plain = [own.chars - own.link_chars for own in elements]
    last = list(range(len(elements)))
    for i in range(len(elements) - 1, 0, -1):
        above = elements[i].parent
        plain[above] += plain[i]
        last[above] = max(last[above], last[i])
    whole = [i for i, own in enumerate(elements) if own.tag in ("article", "main") and plain[i]]
    # Single comments and teasers can be articles too: the longest one counts.
    whole = [i for i in whole if not elements[i].names] or whole
    whole = [i for i in whole if elements[i].tag == "article"] or whole
    article = max(whole, key=lambda i: plain[i], default=-1)
    dropped: set[int] = set()
    for i, own in enumerate(elements):
        if not own.names or own.tag in ("article", "main") or i in dropped or i <= article <= last[i]:
            continue
        beside = article > last[i] or 0 <= article <= last[article] < i
        if 2 * plain[i] > plain[0] and not (beside and own.names & DISCUSSION):
            continue
        dropped.update(range(i, last[i] + 1))
    for i in dropped:
        own = elements[i]
        own.chars = own.tags = own.link_chars = own.link_tags = 0
    return dropped


def _measure(elements: list[_Element]) -> None:
    for i in range(len(elements) - 1, -1, -1):
        own = elements[i]
        own.last = max(own.last, i)
        if own.parent >= 0:
            above = elements[own.parent]
            above.last = max(above.last, own.last)
            above.chars += own.chars
            above.tags += own.tags
            above.link_chars += own.link_chars
            above.link_tags += own.link_tags
    body = elements[0]
    linked = body.link_chars / max(body.chars, 1)
    for own in elements:
        if own.chars:
            tags, links = max(own.tags, 1), max(own.link_tags, 1)
            plain = max(own.chars - own.link_chars, 1)
            against = log(own.chars / plain * own.link_chars + linked * own.chars + e)
            freedom = log(1 + own.chars / max(own.link_chars, 1) * tags / links)
            own.density = own.chars / tags * freedom / (1 + log(against))
            if own.parent >= 0 and own.tag not in INLINE:
                elements[own.parent].sum += own.density


def _around(elements: list[_Element], way: list[int]) -> int:
    """The element that holds the whole article, of those on the way up from its densest part."""
    named = [i for i in way if elements[i].tag in ("article", "main")]
    if named:
        whole, on_way = named[0], set(way)
        for i in named[1:]:
            others = chain(range(i + 1, whole), range(elements[whole].last + 1, elements[i].last + 1))
            if any(elements[k].tag == "article" and k not in on_way for k in others):
                break
            whole = i
        return whole
    best = elements[way[0]]
    for i in way[1:]:
        if elements[i].chars > best.chars:
            plain = elements[i].chars - elements[i].link_chars
            return i if 2 * (best.chars - best.link_chars) > plain else way[0]
    return way[0]


def main_text(html: str | None) -> str:
    """The article of a page: a line for each block, white space in a block as one blank."""
    if not html:
        return ""
    elements, texts = _read(html)
    dropped = _drop_named(elements)
    _measure(elements)
    best = max(range(len(elements)), key=lambda i: (elements[i].sum, i)) if elements[0].sum else 0
    way = [best]
    while elements[way[-1]].parent > 0:
        way.append(elements[way[-1]].parent)
    threshold = min(elements[i].density for i in way)
    inside = set(range(best, elements[best].last + 1))
    if best:
        above, on_way = {elements[i].parent for i in way}, set(way)
        for i, own in enumerate(elements):
            if own.parent in above and i not in on_way and own.tag not in INLINE and own.density >= threshold:
                inside.update(range(i, own.last + 1))
    whole = _around(elements, way)
    blocks: dict[int, list[str]] = {}
    nearby: dict[int, int] = {}  # unlinked less linked characters of the other blocks around the densest part
    for place, block, text, linked in texts:
        if place not in dropped and whole <= place <= elements[whole].last:
            nearby[block] = nearby.get(block, 0) + len(text.strip()) * (-1 if linked else 1)
    for place, block, text, _ in texts:
        if place in dropped:
            continue
        around = whole <= place <= elements[whole].last and nearby[block] >= 0
        if around or place in inside:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main text to each page: ``page, text``, the row as a struct of all its columns and its article.

    A null or empty page, or one without an article, has an empty text. Repeated
    rows are treated alike, and an empty table gives an empty result.
    """
    ship_code(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.select(F.struct("*").alias("page"), extract(F.coalesce("html", F.lit(""))).alias("text"))
