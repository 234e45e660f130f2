"""The main text of web pages by two passes over their blocks.

First each block of text is judged by itself: blocks in menus, forms, adverts
and the like, and blocks made of links outside an article element, are boilerplate; long blocks with many
function words are text.  Short blocks, and those without function words such as
tables, tell too little, so in the second pass each takes the label of the
nearest decided block around it.

Names such as ``sidebar`` mark boilerplate, but also the layout around an
article that has a sidebar.  So a marked element is boilerplate only if the
article is not in it.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent function words, by language.
STOP_WORDS = frozenset("""
a about after all an and any are as at be been but by can could do for from had has have he her his how i if in into is
it its may more most no not of on one or other our out she so some such than that the their them then there these they
this to was we were what when which who will with would you your
aber als am an auch auf aus bei bin bis da das dass dem den der des die durch ein eine einem einen einer er es für hat
ich ihr im in ist kann mit nach nicht noch nur oder sich sie sind so über um und uns unter vom von vor war was wenn wie
wir wird zu zum zur
au aux avec ce cette ces comme dans de des du elle en est et été il ils je la le les leur lui mais ne nous on ou où par
pas plus pour qu que qui sa se ses si son sont sur un une vous
al como con cuando de del desde donde el ella en entre era es esta este ha hay la las le lo los más me mi muy no nos o
para pero por porque que se ser si sin sobre son su sus también te un una y ya yo
""".split())
# Elements that start a new block.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td
tfoot th thead title tr ul
""".split())
# Elements whose content is never part of an article.
OUTSIDE = frozenset("""
aside button dialog footer form head header menu nav noscript option select
""".split())
NAMING = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Names in such attributes that mark such content, or the layout around it.
MARKED = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|"""
    r"""notice|popup|modal|newsletter|subscribe|comments?|disqus|replies|sidebar|widget|menu|nav\w*|breadcrumbs?|"""
    r"""pagination|footer|masthead|share|social|related|search)(?![a-z])""", re.I)
# A tag that never ends takes the rest of the page, as in browsers; so each character is looked at once.
PARTS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|svg|iframe|textarea|object)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9]*)((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^'">])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|([^<]+|<)""", re.I | re.S)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Pages may leave out some end tags.  By start tag: the open elements that it ends, and those that it doesn't look past.
CELLS = ("table", "caption", "td", "th")
ENDED = {
    "body": (("head",), ()),
    "li": (("li",), ("ul", "ol", "menu", *CELLS)),
    "option": (("option",), ("select",)),
    "optgroup": (("option", "optgroup"), ("select",)),
    "tr": (("tr", "caption"), ("table",)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", *CELLS))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (("tbody", "thead", "tfoot", "caption"), ("table",))),
}
LOOSE = frozenset(("p", *ENDED))
IN_PARAGRAPH = frozenset(("select", "option", "legend"))
ENDINGS = defaultdict(list, {name: [rule] for name, rule in ENDED.items()})
for _name in BLOCKS - IN_PARAGRAPH:
    ENDINGS[_name].append((("p",), ("button", *CELLS)))
WORDS = re.compile(r"\w+")


@dataclass(frozen=True)
class BlockRules:
    """``short`` is in characters, the densities are shares of a block's words and characters.

    ``max_marked`` is the largest share of a page's running text in a marked element that is boilerplate.
    """

    short: int = 70
    min_stop_words: float = 0.08
    max_links: float = 0.2
    max_marked: float = 0.3


class OpenElements:
    """The elements that are open at one place of a page, outermost first."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.firm: list[int] = []  # places of blocks whose end tag cannot be left out
        self.outside: list[int] = []  # places of elements outside the article
        self.marked: list[tuple[int, Marked]] = []

    def start(self, name: str, outside: bool) -> None:
        at = len(self.names)
        self.names.append(name)
        self.places[name].append(at)
        if name in BLOCKS and name not in LOOSE:
            self.firm.append(at)
        if outside:
            self.outside.append(at)

    def last(self, names: tuple[str, ...]) -> int:
        """The place of the innermost open element with one of the names, or -1."""
        return max((own[-1] for n in names if (own := self.places.get(n))), default=-1)

    def ended_by(self, name: str, ends: bool) -> int:
        """The place of the outermost element that a tag ends, with all inside it; -1 if it ends none.

        The end tag of an element within lines, such as ``b``, does not end a block around it.
        """
        if ends:
            at = self.last((name,))
            return at if name in BLOCKS or name in OUTSIDE or not self.firm or at > self.firm[-1] else -1
        found = []
        for names, walls in ENDINGS.get(name, ()):
            wall = self.last(walls)
            found += [own[-1] for n in names if (own := self.places.get(n)) and own[-1] > wall]
        return min(found, default=-1)

    def end(self, at: int, blocks: int) -> None:
        """Close the elements from a place on, when the page has had so many blocks."""
        while self.marked and self.marked[-1][0] >= at:
            self.marked.pop()[1].end = blocks
        for name in self.names[at:]:
            self.places[name].pop()
        del self.names[at:]
        for places in (self.firm, self.outside):
            while places and places[-1] >= at:
                places.pop()


@dataclass
class Marked:
    """An element with a name of boilerplate: its blocks, and whether the page's first article or h1 is in it.

    ``apart`` tells that the article is in no such element.
    """

    first: int
    end: int = -1
    main: bool = False
    apart: bool = False


@dataclass
class Block:
    text: str
    linked: int
    outside: bool
    heading: bool
    in_article: bool


def blocks_of(page: str) -> tuple[list[Block], list[Marked]]:
    """The page's blocks with text, in order, white space reduced to single blanks; and its marked elements."""
    blocks: list[Block] = []
    parts: list[str] = []
    around, marked = OpenElements(), []
    awaited, apart = {"article", "main", "h1"}, False
    linked = in_link = 0
    heading = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            in_article = bool(around.places.get("article") or around.places.get("main"))
            blocks.append(Block(text, linked, bool(around.outside), heading, in_article))
        parts.clear()
        linked = 0

    for part in PARTS.finditer(page):
        text = part[5]
        if text is not None:
            parts.append(text)
            if in_link:
                linked += len(text.strip())
            continue
        if part[3] is None:
            continue
        name, ends = part[3].lower(), bool(part[2])
        if name in BLOCKS:
            close()
            heading = not ends and name in ("h1", "h2", "h3", "h4", "h5", "h6")
            in_link = 0
        elif name == "a":
            in_link = not ends
        elif name == "br":
            parts.append(" ")
        if name in EMPTY:
            continue
        if (at := around.ended_by(name, ends)) >= 0:
            if around.outside and around.outside[-1] >= at or around.marked and around.marked[-1][0] >= at:
                close()
            around.end(at, len(blocks))
        if ends:
            continue
        if name in awaited and not around.outside:
            awaited -= {name} if name == "h1" else {"article", "main"}
            apart |= name != "h1" and not around.marked
            for _, element in around.marked:
                element.main = True
        outside = name in OUTSIDE and not (name == "header" and around.places.get("article"))
        if outside:
            close()
        elif name not in ("html", "body", "main", "article") and any(map(MARKED.search, NAMING.findall(part[4]))):
            close()
            marked.append(Marked(len(blocks)))
            around.marked.append((len(around.names), marked[-1]))
        around.start(name, outside)
    close()
    around.end(0, len(blocks))
    for element in marked:
        element.apart = apart
    return blocks, marked


def _judge(block: Block, rules: BlockRules) -> bool | None:
    """Whether a block is text, as far as it tells by itself.

    Links mark menus only outside the article: inside, they are its sources.
    """
    if block.outside or block.linked > rules.max_links * len(block.text) and not block.in_article:
        return False
    if len(block.text) < rules.short:
        return None
    words = WORDS.findall(block.text.lower())
    if sum(w in STOP_WORDS for w in words) >= rules.min_stop_words * len(words):
        return True
    return None


def _drop_marked(blocks: list[Block], labels: list[bool | None], marked: list[Marked], rules: BlockRules) -> None:
    """Set apart the blocks of marked elements, except those around the article.

    These hold the page's first article or h1 with running text, or, if the
    page has no article element, much of all running text; their blocks keep
    their own labels.
    """
    running = [0, *itertools.accumulate(len(b.text) if label else 0 for b, label in zip(blocks, labels, strict=True))]
    depth = [0] * (len(blocks) + 1)
    for element in marked:
        own = running[element.end] - running[element.first]
        if element.apart or not (own > rules.max_marked * running[-1] or element.main and (own or not running[-1])):
            depth[element.first] += 1
            depth[element.end] -= 1
    for i, inside in enumerate(itertools.accumulate(depth[:-1])):
        if inside:
            blocks[i].outside, labels[i] = True, False


def main_text(page: str | None, rules: BlockRules = BlockRules()) -> str:
    """The article's blocks, joined by an empty line; empty if the page has none.

    An undecided block is text if the nearest decided block before or after it
    is text and not farther than the other; headings look only at what
    follows, and blocks inside and outside article elements only at their own kind.  A page without any decided text keeps its undecided blocks.
    """
    blocks, marked = blocks_of(page or "")
    labels = [_judge(b, rules) for b in blocks]
    _drop_marked(blocks, labels, marked, rules)
    if True not in labels:
        return "\n\n".join(b.text for b, label in zip(blocks, labels, strict=True) if label is None)
    away = len(blocks) + 1

    def nearest(order: range) -> list[tuple[int, bool]]:
        found, decided = [(away, False)] * len(blocks), {True: (-away, False), False: (-away, False)}
        for place, i in enumerate(order):
            side = blocks[i].in_article
            if labels[i] is not None and not blocks[i].outside:
                decided[side] = place, labels[i]
            found[i] = place - decided[side][0], decided[side][1]
        return found

    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    kept = []
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            sides = [after[i]] if block.heading and after[i][0] < away else [before[i], after[i]]
            closest = min(distance for distance, _ in sides)
            label = any(text for distance, text in sides if distance == closest)
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract(page: Column, rules: BlockRules = BlockRules()) -> Column:
    """The main text of a column of raw pages (NULL and pages without text: empty)."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, rules) for p in pages], dtype="object")

    return extracted(page)
