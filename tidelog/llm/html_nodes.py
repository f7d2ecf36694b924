"""A page's elements with their text, and the features by which an element is judged."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("title script style template noscript iframe object svg canvas audio video select textarea button".split())
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
# An opening tag of the key closes an open element of the value, up to the nearest container.
CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",), "tbody": ("tr", "td", "th", "thead"),
}
CONTAINERS = frozenset("ul ol dl table body html div section article main nav aside header footer form blockquote".split())

TAG_GROUPS = (
    ("article", "main"), ("nav", "menu"), ("header",), ("footer",), ("aside",), ("form", "fieldset", "input"), ("p", "blockquote", "pre"),
    ("h1", "h2", "h3", "h4", "h5", "h6"), ("ul", "ol", "li", "dl", "dt", "dd"), ("a",), ("div", "section"), ("table", "tbody", "tr", "td", "th"),
)
# Words in class, id and role attributes that speak for and against main text.
CONTENT_TOKENS = frozenset("article content post entry story body main text page".split())
OTHER_TOKENS = frozenset(
    "nav navigation menu header masthead top footer bottom copyright sidebar side aside widget related recommended more comment comments "
    "reply replies discussion disqus ad ads advert advertisement banner sponsor sponsored promo promotion cookie cookies consent notice "
    "notices alert popup modal overlay newsletter subscribe signup login search form share sharing social breadcrumb breadcrumbs tags "
    "pagination pager toolbar legal disclaimer complementary contentinfo".split()
)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")
CONTENT_MARK = "\ue000"  # marks main text in training pages


class Page(HTMLParser):
    """Elements in page order. ``texts`` has (element, text) and, with element -1, block borders.

    The head ends, also without an end tag, at the first tag or text that cannot stand in it.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.tokens = ["html"], [-1], [frozenset()]
        self.texts: list[tuple[int, str]] = []
        self.open, self.in_head = [0], False
        self.unseen, self.depth = "", 0  # the unseen element that is open, and how often
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.depth:
            self.depth += tag == self.unseen
            return
        self.in_head = tag == "head" or self.in_head and tag in IN_HEAD
        if tag in UNSEEN:
            self.unseen, self.depth = tag, 1
            return
        if self.in_head:
            return
        if tag not in INLINE:
            self._close_implied("p" if tag not in CLOSES else tag, CLOSES.get(tag, ("p",)))
            self.texts.append((-1, ""))
        elif tag == "br":
            self.texts.append((self.open[-1], " "))
        if tag in VOID or tag == "html":
            return
        named = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.tokens.append(frozenset(t.lower() for t in _TOKEN.findall(named)) if named else frozenset())
        self.open.append(len(self.tags) - 1)

    def _close_implied(self, tag: str, closed: tuple[str, ...]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[at]]
            if name in closed:
                del self.open[at:]
                return
            if name in CONTAINERS:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.depth:
            self.depth -= tag == self.unseen
            return
        if tag == "head":
            self.in_head = False
            return
        if tag not in INLINE:
            self.texts.append((-1, ""))
        for at in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[at]] == tag:
                del self.open[at:]
                return
            if tag in INLINE and self.tags[self.open[at]] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.depth or self.in_head and data.isspace():
            return
        self.in_head = False
        if data:
            self.texts.append((self.open[-1], data))

    def blocks(self, kept: np.ndarray) -> str:
        """Text of the kept elements: a line per block, white space inside it as one space."""
        lines, line = [], []
        for element, text in [*self.texts, (-1, "")]:
            if element >= 0:
                if kept[element]:
                    line.append(text)
            elif line:
                joined = _SPACE.sub(" ", "".join(line)).strip()
                if joined:
                    lines.append(joined)
                line = []
        return "\n".join(lines)

    def features(self) -> np.ndarray:
        """One row per element: its text and tags, those around it, and its names and ancestors'."""
        n = len(self.tags)
        parents = np.array(self.parents)
        own = np.zeros((n, 6))  # characters, characters in links, words, marks, runs, elements
        own[:, 5] = 1
        for element, text in self.texts:
            if element >= 0 and not text.isspace():
                own[element, :5] += (len(text), 0, text.count(" ") + 1, text.count(".") + text.count(","), 1)
        linked = np.array([tag == "a" for tag in self.tags])
        good = np.array([len(t & CONTENT_TOKENS) for t in self.tokens], float)
        bad = np.array([len(t & OTHER_TOKENS) for t in self.tokens], float)
        groups = np.array([[tag in group for group in TAG_GROUPS] for tag in self.tags], float)
        above = np.zeros((n, 4 + len(TAG_GROUPS)))
        for k in range(1, n):
            p = parents[k]
            linked[k] |= linked[p]
            above[k, 0] = above[p, 0] + 1
            above[k, 1:3] = above[p, 1:3] + (good[p], bad[p])
            above[k, 4:] = np.maximum(above[p, 4:], groups[p])
        own[:, 1] = own[:, 0] * linked
        whole = own.copy()
        for k in range(n - 1, 0, -1):
            whole[parents[k]] += whole[k]
        before = np.cumsum(own[:, 0]) - own[:, 0]
        up = np.maximum(parents, 0)
        siblings = np.bincount(up, minlength=n)[up]
        first = np.full(n, n)
        np.minimum.at(first, up[1:], np.arange(1, n))
        total = max(1.0, whole[0, 0])
        chars = np.maximum(whole[:, 0], 1)
        return np.column_stack([
            np.log1p(whole[:, 0]), whole[:, 1] / chars, whole[:, 2] / np.maximum(whole[:, 4], 1), 100 * whole[:, 3] / chars,
            100 * whole[:, 5] / chars, whole[:, 0] / total, before / total, whole[:, 0] / np.maximum(whole[up, 0], 1),
            np.log1p(siblings), (np.arange(n) - first[up]) / np.maximum(whole[up, 5], 1), good, bad, groups, above,
        ])


def decode(parents: list[int], chances: np.ndarray) -> np.ndarray:
    """Which elements hold main text: the likeliest choice in which no kept element lies in a
    dropped one. The page itself is always kept."""
    n = len(parents)
    keep, drop = np.log(chances), np.log1p(-chances)
    gain = keep.copy()
    for k in range(n - 1, 0, -1):
        gain[parents[k]] += max(gain[k], drop[k])
        drop[parents[k]] += drop[k]
    kept = np.ones(n, bool)
    for k in range(1, n):
        kept[k] = kept[parents[k]] and gain[k] > drop[k]
    return kept
