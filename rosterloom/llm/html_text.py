"""Extract the main text of web pages.

The standard library's parser streams a page's events. Text is cut into lines
at block elements, each line gets the ratio of its text to its tags, and the
ratios are smoothed by a Gaussian. Lines above the page's threshold tell where the
content is: the articles that hold them or, on a page that marks none, all from
the first to the last of them, with the short lines around them up to the next menu.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rosterloom.session import ship_rosterloom

#: Elements whose text is never part of an article.
LEFT_OUT = frozenset("""
    aside button datalist dialog footer head header iframe input label legend menu nav noscript object
    script select style svg template textarea title video audio canvas
""".split())
#: Classes, ids and roles of elements that hold something else than the article.
OTHER_NAMES = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus disclaimer footer header menu nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe widget
""".split())
#: Words that such names are joined with and that only say where or how it is held, as in site-footer or comment-list.
AROUND = frozenset("area bar box buttons container links list section site wrapper".split())
#: Elements that don't end the line of text they stand in.
INLINE = frozenset("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr
""".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a whole article; one is taken or left as a whole.
WHOLE = frozenset(["article", "main"])
#: Elements that an article can't lie in: one that seems to was never closed.
NO_ARTICLE = frozenset(["nav", "head", "header", "title"])

#: What an element's start closes if it is still open, and the elements that keep it from doing so.
_CELLS = frozenset(["table", "td", "th", "caption"])
_CLOSES = {tag: (frozenset(["p"]), _CELLS | {"button", "object"}) for tag in """
    address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hgroup hr main menu nav ol p pre search section summary table ul
""".split()} | {
    "li": (frozenset(["li"]), _CELLS | {"ul", "ol", "menu"}),
    "dt": (frozenset(["dt", "dd"]), _CELLS | {"dl"}),
    "dd": (frozenset(["dt", "dd"]), _CELLS | {"dl"}),
    "td": (frozenset(["td", "th"]), frozenset(["table"])),
    "th": (frozenset(["td", "th"]), frozenset(["table"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "body": (frozenset(["head"]), frozenset()),
}
_TABLE = frozenset("table caption colgroup thead tbody tfoot tr td th".split())

#: Lines on either side that smooth a line's ratio, as the Gaussian's deviation.
SIGMA = 1.0
_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SIGMA) ** 2)
_BLANKS = re.compile(r"\s+")


class _In(IntEnum):
    """What an open element is part of."""

    PAGE = 0
    ARTICLE = 1
    DOUBTFUL = 2  # an article that is named like something else, or lies in an element that is
    NAMED = 3  # left out for its name, but for articles inside
    OUT = 4


def _named_otherwise(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role says that the element isn't part of the article."""
    for key, value in attrs:
        if key in ("class", "id", "role") and value:
            for name in value.lower().split():
                parts = set(re.split("[_-]+", name)) - AROUND
                if parts and parts <= OTHER_NAMES:
                    return True
    return False


@dataclass
class _Line:
    text: str
    tags: int
    article: int  # outermost one, or 0
    part: _In
    form: int  # or 0
    links: int
    linked: bool  # all but a few characters are links, and it is no heading


class _Lines(HTMLParser):
    """Collects lines of text with their tags and the article they belong to."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.text: list[str] = []
        self.tags = self.links = self.link_chars = self.forms = 0
        self.path: list[tuple[str, _In, int]] = [("", _In.PAGE, 0)]  # open elements: name, what of, outermost article or 0
        self.open: Counter[str] = Counter()
        self.articles = 0

    def end_line(self) -> None:
        text = _BLANKS.sub(" ", "".join(self.text)).strip()
        if text:
            _, part, article = self.path[-1]
            linked = self.link_chars > 0.9 * len(text.replace(" ", "")) and not any(self.open[h] for h in HEADINGS)
            self.lines.append(_Line(text, self.tags, article, part, self.forms if self.open["form"] else 0, self.links, linked))
        self.text, self.tags, self.links, self.link_chars = [], 0, 0, 0

    def close_element(self, names: Container[str], stops: Container[str]) -> None:
        """Close the innermost open element of these names with all inside it, unless one of ``stops`` lies between."""
        for at in range(len(self.path) - 1, 0, -1):
            if self.path[at][0] in names:
                self.cut_path(at)
                return
            if self.path[at][0] in stops:
                return

    def cut_path(self, at: int) -> None:
        if self.path[-1][1] < _In.NAMED and self.path[at - 1][1:] != self.path[-1][1:]:
            self.end_line()
        self.open.subtract(name for name, _, _ in self.path[at:])
        del self.path[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _CLOSES:
            names, stops = _CLOSES[tag]
            if any(self.open[n] for n in names):
                self.close_element(names, stops)
        if tag in WHOLE and self.path[-1][1] == _In.OUT:
            root = next(at for at in range(len(self.path)) if self.path[at][1] == _In.OUT)
            if self.path[root][0] in NO_ARTICLE:
                self.cut_path(root)
        _, part, article = self.path[-1]
        if part < _In.NAMED:
            if tag == "br":
                self.text.append(" ")
            elif tag not in INLINE:
                self.end_line()
        if part == _In.OUT or tag in LEFT_OUT:
            part = _In.OUT
        elif tag == "main":
            part = _In.PAGE if part == _In.NAMED else part
        elif tag not in ("html", "body"):
            named = bool(attrs) and _named_otherwise(attrs)
            if tag == "article":
                part = _In.DOUBTFUL if named or part in (_In.NAMED, _In.DOUBTFUL) else _In.ARTICLE
            elif named:
                part = _In.NAMED
        if part < _In.NAMED:
            self.tags += 1
            self.links += tag == "a"
            self.forms += tag == "form"
            if tag in WHOLE:
                self.articles += 1
                article = article or self.articles
        if tag not in VOID:
            self.path.append((tag, part, article))
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.path[-1][1] < _In.NAMED and tag not in INLINE:
            self.end_line()
        if self.open[tag] and tag not in ("html", "body"):
            self.close_element((tag,), () if tag in _TABLE else _CELLS)

    def handle_data(self, data: str) -> None:
        if self.path[-1][1] < _In.NAMED:
            self.text.append(data)
            if self.open["a"]:
                self.link_chars += len("".join(data.split()))


def _without_forms(lines: list[_Line]) -> list[_Line]:
    """Leave out the text of forms, but for one that holds most of the page: some sites wrap every page in a form."""
    sizes = Counter()
    for line in lines:
        sizes[line.form] += len(line.text)
    wraps = {f for f, n in sizes.items() if 2 * n > sizes.total()}
    return [line for line in lines if not line.form or line.form in wraps]


def _grown(lines: list[_Line], first: int, last: int) -> list[_Line]:
    """Lines ``first`` to ``last`` and those around them, such as a title or a closing remark, up to the next menu."""
    def menu(at: int, beyond: int) -> bool:
        return lines[at].linked and (lines[at].links > 1 or 0 <= beyond < len(lines) and lines[beyond].linked)

    while first and not menu(first - 1, first - 2):
        first -= 1
    while last + 1 < len(lines) and not menu(last + 1, last + 2):
        last += 1
    return lines[first:last + 1]


def main_text(html: str) -> str:
    """The page's article: its blocks in order, joined by two line feeds."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = _without_forms(parser.lines)
    # Comments and teasers may be articles too, but on a page of nothing else they are what it is about.
    if any(line.part == _In.ARTICLE for line in lines):
        lines = [line for line in lines if line.part != _In.DOUBTFUL]
    if not lines:
        return ""
    ratios = np.array([len(line.text) / max(line.tags, 1) for line in lines])
    smooth = np.convolve(ratios, _KERNEL)[3:-3] / np.convolve(np.ones(len(ratios)), _KERNEL)[3:-3]
    high = np.flatnonzero(smooth >= min(smooth.std(), smooth.max()))
    chosen = {lines[i].article for i in high} - {0}
    # Where the page marks its article, lines outside it are none of it.
    kept = [line for line in lines if line.article in chosen] if chosen else _grown(lines, high[0], high[-1])
    return "\n\n".join(line.text for line in kept)


def extract_text(html: Column | str) -> Column:
    """The main text of a page, without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by two line feeds. A null or empty page, or one
    without content, gives an empty text.
    """
    ship_rosterloom(SparkSession.active())

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p or "") for p in pages.to_pylist()], pa.string())

    return texts(html)
