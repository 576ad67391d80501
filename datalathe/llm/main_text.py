"""The main text of web pages, by scoring the tree of their elements.

Every paragraph earns points for its length and its commas. It passes them to the
elements around it, fewer the farther out they are, and less the more of its text
is links. The element with the most points holds the article; its siblings stay if
they earned a fair share too. Menus, forms, adverts, comments and the like are cut
out by their tags, roles and names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Comments, tags with their attributes, and other markup. Unclosed ones run to the end.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""(?:^|\s)(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)

#: Elements inside a line whose content isn't read.
_SKIPPED = {t: re.compile(rf"</{t}(?=[\s/>]|\Z)", re.IGNORECASE) for t in (
    "script style title textarea noscript iframe template noembed noframes svg select button object audio video canvas".split())}
#: Elements that run inside a line. All others but the empty ones start a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output progress q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr html head body".split())
#: Elements that can hold an article; other blocks are its paragraphs, headings and lists.
_HOLDERS = frozenset("html article main section div td center".split())

#: Elements, and words in names and roles, that stand beside an article.
_CUT = frozenset("nav footer aside form dialog menu".split())
_COMMENTS = frozenset("comment comments disqus replies respond".split())
_BESIDE = _COMMENTS | frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies dialog footer gdpr menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_HEADERS = frozenset("header masthead".split())

#: What an opening tag closes besides an open paragraph, and where it stops looking.
_CLOSES = {t: frozenset(["p", *c.split()]) for t, c in {
    "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}.items()}
_WALLS = frozenset("ul ol dl table article section div main".split())

_LEVELS = 5
_PARENT_SHARE = 0.75
_SIBLING_SHARE = 0.2
_LINK_SHARE = 0.25


@dataclass
class Element:
    tag: str
    parent: int
    beside: bool
    cut: bool
    points: float = 0.0
    text: int = 0
    links: float = 0.0

    def score(self) -> float:
        return 0.0 if self.cut else self.points * (1 - self.links / max(self.text, 1))


def _beside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element stands beside the article by its tag, role or names."""
    if tag in _CUT or tag == "header" and not in_article or _HIDDEN.search(attributes):
        return True
    wanted = _COMMENTS if tag in ("article", "main") else _BESIDE if in_article else _BESIDE | _HEADERS
    for names in _NAMES.findall(attributes):
        for name in names.strip("\"'").split():
            words = [w.lower() for w in _NAME_WORD.findall(name)]
            if words and words[0] not in ("has", "no", "with", "without") and not wanted.isdisjoint(words):
                return True
    return False


class Page:
    """The elements of a page, each after its parent, and (element, text) of its blocks."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("html", -1, False, False)]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._tags = [0], Counter()
        self._pieces: list[str] = []
        self._linked, self._links = False, 0
        self._read(html)

    def _read(self, html: str) -> None:
        place, endless = 0, set()
        while match := _MARKUP.search(html, place):
            self._text(html[place:match.start()])
            place, tag = match.end(), (match["tag"] or "").lower()
            if tag in _SKIPPED:
                if not match["end"] and tag not in endless and not match["rest"].endswith("/"):
                    if end := _SKIPPED[tag].search(html, place):
                        place = end.start()
                    elif tag in ("script", "style"):
                        place = len(html)
                    endless |= set() if end else {tag}
            elif tag == "hr":
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
            elif tag == "a":
                self._linked = not match["end"]
            elif tag and tag not in _EMPTY and tag not in _INLINE and "-" not in tag:
                if match["end"]:
                    self._close(frozenset([tag]))
                else:
                    self._begin(tag, match["rest"])
        self._text(html[place:])
        self._end_block()

    def _text(self, piece: str) -> None:
        if piece:
            self._pieces.append(unescape(piece) if "&" in piece else piece)
            self._links += len(piece) if self._linked else 0

    def _begin(self, tag: str, attributes: str) -> None:
        self._close(_CLOSES.get(tag, frozenset("p")), _WALLS)
        if tag in ("article", "main") and self._tags["form"]:
            self._free_forms()
        parent = self._open[-1]
        beside = _beside(tag, attributes, self._tags["article"] + self._tags["main"] > 0)
        self.elements.append(Element(tag, parent, beside, beside or self.elements[parent].cut))
        self._open.append(len(self.elements) - 1)
        self._tags[tag] += 1

    def _free_forms(self) -> None:
        """A form around an article is the frame of the page, not a part of it."""
        cut = False
        for element in map(self.elements.__getitem__, self._open):
            cut = element.cut = cut or element.beside and element.tag != "form"

    def _close(self, tags: frozenset[str], walls: frozenset[str] = frozenset()) -> None:
        """End the block, and the innermost open element of ``tags`` with all it holds."""
        self._end_block()
        if not any(self._tags[t] for t in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.elements[self._open[depth]].tag
            if tag in tags:
                self._tags.subtract(self.elements[n].tag for n in self._open[depth:])
                del self._open[depth:]
                self._linked = False
                return
            if tag in walls:
                return

    def _end_block(self) -> None:
        block, at = " ".join("".join(self._pieces).split()), self._open[-1]
        if block and not self.elements[at].cut:
            self.blocks.append((at, block))
            self._reward(at, block, min(1.0, self._links / len(block)))
        self._pieces.clear()
        self._links = 0

    def _reward(self, at: int, block: str, link_share: float) -> None:
        points = (1 - link_share) * (block.count(",") + min(len(block) / 100, 3.0))
        level = int(self.elements[at].tag in _HOLDERS)
        while at >= 0 and level <= _LEVELS:
            element = self.elements[at]
            element.points += points / level if level else 0.0
            element.text += len(block)
            element.links += link_share * len(block)
            at, level = element.parent, level + 1

    def _frames(self, tag: str) -> list[int]:
        """The outermost element ``tag`` around each element, itself included, or 0."""
        frames = [0]
        for n, e in enumerate(self.elements[1:], 1):
            frames.append(frames[e.parent] or (n if e.tag == tag and not e.cut else 0))
        return frames

    def article(self) -> set[int]:
        """The elements that hold the article: the best one and siblings like it.

        What lies in an article element is preferred to the rest, then what lies in
        a main element, and either is kept whole. Without them, the best element
        grows as long as the one around it earned nearly as much elsewhere.
        """
        scores = [e.score() for e in self.elements]
        articles, mains = self._frames("article"), self._frames("main")
        best = max(range(len(scores)), key=lambda n: (scores[n] > 0 and articles[n] > 0, scores[n] > 0 and mains[n] > 0, scores[n]))
        if not scores[best]:
            return set()
        framed = articles[best] or mains[best]
        best = framed or best
        while not framed and best and scores[self.elements[best].parent] >= _PARENT_SHARE * scores[best]:
            best = self.elements[best].parent
        chosen = self.elements[best]

        def stays(n: int, e: Element) -> bool:
            if e.cut or e.parent != chosen.parent:
                return False
            if e.tag == chosen.tag:
                return scores[n] >= _SIBLING_SHARE * scores[best]
            return not framed and e.tag not in _HOLDERS and e.links < _LINK_SHARE * e.text

        return {best} | {n for n, e in enumerate(self.elements) if stays(n, e)}


def main_text(html: str | None) -> str:
    """The blocks of the article in ``html`` in page order, one per line.

    White space inside a block becomes one space. Pages without text beside links,
    menus and the like give an empty text, and so does NULL.
    """
    page = Page(html or "")
    kept = page.article()
    for n, element in enumerate(page.elements):
        if element.parent in kept and not element.cut:
            kept.add(n)
    return "\n".join(block for n, block in page.blocks if n in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and ``n_chars``, its number
    of characters, in place of ``html``. Every row stays, repeated ones too. Other
    columns that carry a result's name are replaced."""
    pages = pages.drop("text", "n_chars")
    others = [f for f in pages.schema.fields if f.name != "html"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch[f.name] for f in others], texts], [*[f.name for f in others], "text"])

    return pages.mapInArrow(extract, StructType([*others, StructField("text", StringType())])).withColumn(
        "n_chars", F.length("text").cast("long"))
