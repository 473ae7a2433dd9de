"""The main text of web pages.

A streaming parser turns a page into blocks of text and counts the tags in each. Blocks
with much text for their tags are content: the ratio is smoothed over neighbouring blocks
with a Gaussian, so that a heading or a short paragraph goes with the text around it, and
the logarithms of the ratios are split into two clusters. The content element that holds
most of the upper cluster is the article. On a page without such elements it is the
smallest element around the whole upper cluster. All text of the article stays, also that
of blocks in the lower cluster.

Elements that are never part of an article (menus, adverts, forms, comments and the like)
are known by tag, role, class or id, and take no part. A name alone doesn't rule out a
content element, nor what surrounds one with most of the page's text, unless it is that of
comments.

A null or empty page and one without any article text give an empty text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
NEVER = frozenset(
    "head script style noscript template nav aside form footer button select textarea iframe object svg canvas menu dialog "
    "audio video".split())
CONTENT = frozenset(["article", "main"])
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol "
    "p pre section table ul".split())
NEVER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog menu menubar alert form".split())
#: Class and id names, or last words of such, that mark what surrounds an article.
NEVER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer disqus footer gdpr hidden masthead menu modal nav navbar navigation newsletter notice overlay pagination "
    "popup promo promoted promotion recommended related respond share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription toolbar widget".split())
COMMENT_NAMES = frozenset("comment comments disqus respond".split())
#: Names that mean something else as the last word of a longer one, such as overflow-hidden.
WHOLE_NAMES = frozenset("hidden share skip social widget".split())
#: Last words that say nothing about what an element holds.
PLAIN_WORDS = frozenset("bar box button buttons item items link links list posts slot unit".split())
#: Words of names that tell what else a page has, such as has-sidebar.
STATE_WORDS = frozenset("has no with without".split())
#: Elements whose ids are often made from the text of a heading.
HEADED = frozenset("section h1 h2 h3 h4 h5 h6".split())
#: Elements that are a part of an article rather than a whole one.
PARTS = frozenset("p pre blockquote figure figcaption h1 h2 h3 h4 h5 h6 ul ol li dl dt dd".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: Standard deviation of the Gaussian, in blocks.
SPREAD = 1.0
#: Characters for each tag from which a block is content, however much text others have.
PROSE = 25


def _surrounding(tag: str, attrs: dict[str, str | None]) -> str:
    """The name by which an element isn't part of an article, or an empty string."""
    ids = (attrs.get("id") or "").split()
    for name in (attrs.get("class") or "").split() + ids:
        words = [w.lower() for w in _NAME.findall(name)]
        if not STATE_WORDS.isdisjoint(words):
            continue
        while len(words) > 1 and words[-1] in PLAIN_WORDS:
            words.pop()
        if words and words[-1] in NEVER_NAMES and (len(words) == 1 or (words[-1] not in WHOLE_NAMES and not (tag in HEADED and name in ids))):
            return words[-1]
    return ""


class _Block(NamedTuple):
    text: str
    tags: int
    content: int
    """Number of its content element, or 0."""
    element: int
    linked: bool
    """Whether all text is in links."""


class _Blocks(HTMLParser):
    """Collects blocks of text and the elements around them from the parser's events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        #: Open elements as (tag, whether it is left out, number of its content element or 0, its own number).
        self.open: list[tuple[str, bool, int, int]] = []
        #: Elements that end a block, as (number of the one around it, tag, name that marks surroundings); the first is the page.
        self.elements: list[tuple[int, str, str]] = [(0, "", "")]
        self.blocks: list[_Block] = []
        self.text: list[str] = []
        self.linked = True
        self.tags = 0
        self.contents = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            _, _, content, element = self.open[-1] if self.open else ("", False, 0, 0)
            self.blocks.append(_Block(text, self.tags, content, element, self.linked))
            self.tags = 0
        self.text.clear()
        self.linked = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append("\n")
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH and any(t == "p" for t, *_ in self.open[-8:]):
            self._close("p")
        _, out, content, element = self.open[-1] if self.open else ("", False, 0, 0)
        named = dict(attrs)
        out = out or self._left_out(tag, named, content)
        if not out:
            name = _surrounding(tag, named) if attrs and tag not in ("html", "body") else ""
            if tag in INLINE:
                out = bool(name)
            else:
                self.elements.append((element, tag, name))
                element = len(self.elements) - 1
        if not content and not out and tag in CONTENT:
            self.contents += 1
            content = self.contents
        self.open.append((tag, out, content, element))

    @staticmethod
    def _left_out(tag: str, attrs: dict[str, str | None], content: int) -> bool:
        if tag in ("html", "body"):
            return False
        if tag in NEVER or (tag == "header" and not content) or "hidden" in attrs:
            return True
        return bool(attrs) and ((attrs.get("role") or "").lower() in NEVER_ROLES or bool(_HIDDEN.search(attrs.get("style") or "")))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost element of this name and all inside it; inline ends stay within their block."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)
            self.linked = self.linked and (any(t == "a" for t, *_ in self.open[-4:]) or not data.strip())

    def article_blocks(self) -> list[_Block]:
        """The blocks outside all elements that are left out for their names."""
        commented, left_out = [], []
        for around, _, name in self.elements:
            commented.append(name in COMMENT_NAMES or bool(commented and commented[around]))
        sizes = [0] * len(self.elements)
        for block in self.blocks:
            sizes[block.element] += len(block.text) * (not commented[block.element])
        total = sum(sizes)
        holds = [False] * len(self.elements)
        for i in range(len(self.elements) - 1, 0, -1):
            around, tag, _ = self.elements[i]
            holds[i] = holds[i] or (tag in CONTENT and 2 * sizes[i] > total)
            holds[around] = holds[around] or holds[i]
            sizes[around] += sizes[i]
        for i, (around, tag, name) in enumerate(self.elements):
            left_out.append(commented[i] or bool(name and tag not in CONTENT and not holds[i]) or bool(i and left_out[around]))
        return [b for b in self.blocks if not left_out[b.element]]

    def around(self, blocks: list[_Block]) -> int:
        """The smallest element around all these blocks that can be a whole article."""
        found = blocks[0].element
        for block in blocks:
            other = block.element
            while found != other:  # an element's number is higher than that of any around it
                found, other = min(found, other), self.elements[max(found, other)][0]
        while self.elements[found][1] in PARTS:
            found = self.elements[found][0]
        return found

    def within(self, blocks: list[_Block], element: int) -> list[bool]:
        inside: list[bool] = []
        for i, (around, _, _) in enumerate(self.elements):
            inside.append(i == element or bool(i and inside[around]))
        return [inside[b.element] for b in blocks]


def _upper_cluster(ratios: np.ndarray) -> np.ndarray:
    """Which logarithms of ratios, smoothed over their neighbours, are nearer to the upper of two means, or those of prose."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SPREAD**2))
    padded = np.pad(ratios, 3)
    smooth = np.convolve(padded, kernel, "valid") / np.convolve(np.pad(np.ones_like(ratios), 3), kernel, "valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        if upper.all():
            break
        means = smooth[~upper].mean(), smooth[upper].mean()
        if means == (low, high):
            break
        low, high = means
    return upper | (smooth >= np.log(PROSE))


def main_text(html: str | None) -> str:
    """The blocks of the page's article, one to a line."""
    parser = _Blocks()
    parser.feed(html or "")
    if parser.rawdata.startswith("<!--"):  # a comment without end takes the rest of the page
        parser.rawdata = ""
    parser.close()
    parser.end_block()
    blocks = parser.article_blocks()
    if not blocks:
        return ""
    upper = _upper_cluster(np.log([len(b.text) / max(1, b.tags) for b in blocks]))
    held = [0] * (parser.contents + 1)
    for block, chosen in zip(blocks, upper, strict=True):
        held[block.content] += len(block.text) * bool(chosen)
    article = max(range(1, len(held)), key=held.__getitem__, default=0)
    if article and held[article]:
        return "\n".join(b.text for b in blocks if b.content == article)
    element = parser.around([b for b, chosen in zip(blocks, upper, strict=True) if chosen])
    inside = [(b, chosen) for b, chosen, within in zip(blocks, upper, parser.within(blocks, element), strict=True) if within]
    if parser.elements[element][1] in ("", "html", "body"):
        # Nothing sets the article apart from the page's menus, which are links only.
        text = [i for i, (b, chosen) in enumerate(inside) if chosen or not b.linked]
        inside = inside[text[0] : text[-1] + 1]
    return "\n".join(b.text for b, _ in inside)


def extract_main_text(html: Column) -> Column:
    """The main text of each page, never null."""

    @F.pandas_udf("string")
    def main_texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return main_texts(html)
