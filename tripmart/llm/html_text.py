"""Main text of web pages by composite text density.

For every block element the density is its characters for each tag, adjusted for characters in links.
An article is the block whose children have the largest sum of densities; only blocks at least as dense
as the sparsest one between the densest block and the body are considered. Where that block is one section of
several, the article is the element around them. Elements that are furniture by their tag or class (menus, adverts, forms,
comments and the like) take no part.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import arrays

#: Elements without text of the article, elements that never have an end tag, and elements that stay inside a line.
FURNITURE = frozenset("aside button datalist dialog footer form head iframe input menu nav noscript object option script select style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark furniture, except on an article, and on what holds most of the page's text.
FURNITURE_WORDS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
                            "disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo promotion related respond share "
                            "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Start tags that end an open element of the same group.
_PARAGRAPH = {"p"}
_ENDS = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "tr", "td", "th"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}}
_SCOPES = frozenset("article aside blockquote body div dl footer form header html main nav ol section table ul".split())
#: Elements whose content is not markup.
_RAW = frozenset(("script", "style", "textarea", "title", "iframe", "noscript"))
#: A comment's start, a declaration, or a tag with its attributes; quotes count only after an equals sign. Nothing is tried twice.
_TAG = re.compile(r"""<(?:(!--)|[!?][^>]*+>|(/?)([a-zA-Z][^\s/>]*+)((?>=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(>?))""")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
_CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


class _Block:
    __slots__ = ("tag", "parent", "parts", "tags", "links", "furniture", "marked", "chars", "link_chars", "density")

    def __init__(self, tag: str, parent: _Block | None, furniture: bool):
        self.tag, self.parent, self.furniture, self.marked = tag, parent, furniture, False
        self.parts: list[str | _Block] = []
        self.tags, self.links, self.chars, self.link_chars, self.density = 1, 0, 0, 0, 0.0


class _Page:
    """A page as a tree of block elements with the text between them; inline elements only count as tags."""

    def __init__(self, html: str) -> None:
        self.root = _Block("html", None, False)
        self.open: list[tuple[str, _Block]] = [("html", self.root)]
        self.count: Counter[str] = Counter()
        self.in_link = 0
        at, end, quoted = 0, html.rfind(">") + 1, True
        while found := _TAG.search(html, at, end):
            if found.start() > at:
                self._add(html[at:found.start()])
            at = found.end()
            comment, closes, name, attributes, closed = found.groups()
            if comment:
                close = html.find("-->", at)
                at = close + 3 if close >= 0 else len(html)
            if name is None:
                continue
            if not (quoted and closed):
                # Every later tag that seems to end is in quotes, so the quotes can't be trusted from here on.
                quoted, at = False, html.index(">", found.start()) + 1
                attributes = html[found.start(4):at - 1]
            tag = name.lower()
            if closes:
                self._end(tag)
            elif tag in _RAW:
                close = re.compile(rf"</{tag}[^>]*+>", re.IGNORECASE).search(html, at, max(at, end))
                at = close.end() if close else len(html)
            else:
                self._start(tag, attributes)
        self._add(_CUT_TAG.sub("", html[at:]))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._end_implied(_ENDS.get(tag, _PARAGRAPH))
        block = self.open[-1][1]
        furniture = tag in FURNITURE or (tag == "header" and not (self.count["article"] or self.count["main"]))
        marked = False
        if attributes and not furniture and tag not in ("article", "main"):
            marked = any(not FURNITURE_WORDS.isdisjoint(re.split(r"[^a-z]+", value.lower())) for value in _NAMES.findall(attributes))
        if tag in INLINE and not furniture and not marked:
            block.tags += 1
            if tag == "br":
                block.parts.append(" ")
            if tag == "a":
                block.links += 1
                self.in_link += 1
        else:
            inner = _Block(tag, block, furniture or block.furniture)
            inner.marked = marked
            block.parts.append(inner)
            block = inner
        if tag not in VOID:
            self.open.append((tag, block))
            self.count[tag] += 1

    def _end_implied(self, tags: set[str]) -> None:
        if not any(self.count[t] for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self._cut(i)
                return
            if self.open[i][0] in _SCOPES:
                return

    def _cut(self, i: int) -> None:
        self.in_link -= sum(tag == "a" for tag, _ in self.open[i:])
        self.in_link = max(self.in_link, 0)
        self.count.subtract(tag for tag, _ in self.open[i:])
        del self.open[i:]

    def _end(self, tag: str) -> None:
        if not self.count[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._cut(i)
                return
            if tag in INLINE and self.open[i][0] in _SCOPES:
                return

    def _add(self, data: str) -> None:
        block = self.open[-1][1]
        if data and not block.furniture:
            data = unescape(data)
            block.parts.append(data)
            size = len(data) - data.count(" ")
            block.chars += size
            if self.in_link:
                block.link_chars += size


def _in_order(root: _Block) -> list[_Block]:
    """Blocks that are no furniture, every parent before its children."""
    out, waiting = [], [root]
    while waiting:
        block = waiting.pop()
        out.append(block)
        waiting += [p for p in block.parts if isinstance(p, _Block) and not p.furniture]
    return out


def _drop_marked(root: _Block) -> None:
    """Make marked blocks furniture, but not the wrapper of the article: one that holds over twice the plain text outside marked blocks.

    Where an article or main element is outside marked blocks, the wrapper can only be inside it.
    """
    nearest: dict[int, _Block] = {}
    within: dict[int, frozenset[str]] = {}
    held: dict[int, int] = {}
    blocks = _in_order(root)
    for b in blocks:
        owner = nearest[id(b)] = b if b.marked or b is root else nearest[id(b.parent)]
        within[id(b)] = within.get(id(b.parent), frozenset()) | ({b.tag} & {"article", "main"})
        held[id(owner)] = held.get(id(owner), 0) + b.chars - b.link_chars
    named = next((tag for tag in ("article", "main") if any(b.tag == tag and nearest[id(b)] is root for b in blocks)), None)
    wrapper = max((b for b in blocks if b is root or (b.marked and (named is None or named in within[id(b)]))), key=lambda b: held[id(b)])
    if held[id(wrapper)] > 2 * held[id(root)]:
        while wrapper is not None:
            wrapper.marked, wrapper = False, wrapper.parent
    for b in blocks:
        b.furniture = b.marked or (b.parent is not None and b.parent.furniture)


def _whole(block: _Block, total: dict[int, float], threshold: float) -> _Block:
    """The outermost element in which blocks beside `block` or its parents are text of the article too; an article element is never left.

    Inside an article element that is any block as dense as the threshold; elsewhere it is one of the same kind with blocks of its own.
    """
    above = [block]
    while above[-1].tag not in ("article", "main") and above[-1].parent is not None:
        above.append(above[-1].parent)
    article = above[-1].tag in ("article", "main")
    for inner, outer in reversed(list(zip(above, above[1:]))):
        for b in outer.parts:
            if (isinstance(b, _Block) and b is not inner and not b.furniture and b.density >= threshold
                    and (article or (b.tag == inner.tag and total[id(b)] > 0))):
                return outer
    return block


def _main_block(root: _Block) -> _Block:
    """The block with the largest sum of child densities among those above the threshold of the path to the body, or the article around it."""
    _drop_marked(root)
    blocks = _in_order(root)
    for block in reversed(blocks):
        if block.parent is not None:
            for name in ("chars", "link_chars", "tags", "links"):
                setattr(block.parent, name, getattr(block.parent, name) + getattr(block, name))
    share = root.link_chars / max(root.chars, 1)
    for b in blocks:
        plain = max(b.chars - b.link_chars, 1)
        base = math.log(b.chars / plain * b.link_chars + share * b.chars + math.e)
        odds = b.chars / max(b.link_chars, 1) * b.tags / max(b.links, 1)
        b.density = b.chars / b.tags * math.log(odds) / base if odds > 1 else 0.0
    densest = max(blocks, key=lambda b: b.density)
    threshold, step = densest.density, densest
    while step is not None:
        threshold, step = min(threshold, step.density), step.parent
    total = {id(b): 0.0 for b in blocks}
    for b in blocks[1:]:
        total[id(b.parent)] += b.density
    return _whole(max((b for b in blocks if b.density >= threshold), key=lambda b: total[id(b)]), total, threshold)


def _text(block: _Block) -> str:
    """Blocks of text in page order, each on a line, white space within them as single spaces."""
    lines: list[str] = []
    current: list[str] = []
    waiting: list[str | _Block | None] = [block]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            current.append(part)
            continue
        if line := " ".join("".join(current).split()):
            lines.append(line)
        current = []
        if part is not None and not part.furniture:
            waiting += [None, *reversed(part.parts)]
    return "\n".join(lines)


def main_text(html: str | None) -> str:
    """The article of one page; empty for null, an empty page or one without any text outside furniture."""
    if not html:
        return ""
    return _text(_main_block(_Page(html).root))


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every page. An input column of that name is replaced, repeated rows stay, and no pages give no rows."""
    return arrays.with_columns(pages, [F.col(html)], pa.schema([(text, pa.string())]), lambda column: [[main_text(h) for h in column.to_pylist()]])
