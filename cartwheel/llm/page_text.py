"""Main text of web pages from flat text blocks.

A page is cut at its block elements into a flat list of text blocks. Each block is
described by its word count and link density, those of the blocks before and after
it, and what its containers say: article, or navigation, advert, form and the like.
Inside an article, a name that merely hints at the latter leaves the decision to word
count and link density, as does a page without an article. A small decision tree, grown from the labelled blocks below, keeps or drops it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Elements whose content is never text of the page.
UNSEEN = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "title", "select", "object", "canvas", "audio", "video", "annotation", "annotation-xml"}
# Elements that end the text block before and after them.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "button", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup",
    "hr", "html", "label", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "tr", "ul",
}
# Containers that hold no article text.
CHROME = {"nav", "aside", "footer", "form", "button", "dialog", "menu", "label", "head"}
CHROME_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "alert", "menu", "menubar", "toolbar"}
# Words of class names and ids that mark such containers.
CHROME_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "copyright", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "promoted", "recommended",
    "related", "replies", "respond", "responses", "search", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor",
    "sponsored", "subscribe", "subscription", "toc", "toolbar", "topbar", "widget", "widgets",
}
# Those that also name parts of an article, such as its header or a table of contents. Inside one they are a hint only.
UNSURE_WORDS = {"header", "related", "search", "toc", "widget", "widgets"}
# A class such as ``has-sidebar`` tells what stands beside an element.
BESIDE_WORDS = {"has", "is", "no", "not", "with", "without"}
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story", "body", "text"}
# Elements whose ids are link targets named after their text, such as ``related-work``.
ANCHORED = {"h1", "h2", "h3", "h4", "h5", "h6", "section", "p", "li", "dt", "dd", "table", "tr", "td", "th", "figure", "figcaption", "blockquote", "pre", "caption"}
# Ids that mark the readers' comments, also on a section inside an article.
COMMENT_IDS = {"comment", "comments", "respond"}
# Elements without an end tag of their own in the container stack.
_VOID = {"hr"}
_CLOSED_BY_SIBLING = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|</?[a-zA-Z][^>]*+(?:>|\Z)""", re.S)
# Where an unseen element ends. Its content can hold anything that looks like a tag, such as ``i<n`` in a script.
_UNSEEN_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I) for name in UNSEEN}
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORD = re.compile(r"[a-z]+")

# Labelled blocks: words, link density, in a chrome container, in an article container, and whether
# the block is main text when it stands among running text, and among menus.
LABELLED_BLOCKS = [
    (1, 1.0, 1, 0, 0, 0), (5, 0.0, 1, 0, 0, 0), (14, 0.0, 1, 0, 0, 0), (60, 0.1, 1, 0, 0, 0), (150, 0.0, 1, 0, 0, 0),
    (3, 1.0, 1, 1, 0, 0), (8, 0.0, 1, 1, 0, 0), (45, 0.0, 1, 1, 0, 0),
    (1, 0.0, 0, 0, 1, 0), (5, 0.0, 0, 0, 1, 0), (9, 0.2, 0, 0, 1, 0), (18, 0.0, 0, 0, 1, 1), (35, 0.3, 0, 0, 1, 1),
    (90, 0.1, 0, 0, 1, 1), (200, 0.0, 0, 0, 1, 1), (3, 1.0, 0, 0, 0, 0), (12, 0.8, 0, 0, 0, 0), (50, 0.9, 0, 0, 0, 0),
]
# The same inside an article, in a container whose name hints at chrome, such as ``related-work``.
HINTED_BLOCKS = [
    (1, 0.0, 0, 1, 1, 0), (4, 0.0, 0, 1, 1, 0), (9, 0.1, 0, 1, 1, 0), (18, 0.0, 0, 1, 1, 1), (45, 0.2, 0, 1, 1, 1), (150, 0.0, 0, 1, 1, 1),
    (2, 1.0, 0, 1, 0, 0), (6, 0.9, 0, 1, 0, 0), (14, 0.8, 0, 1, 0, 0), (50, 0.9, 0, 1, 0, 0),
]
# Inside an article, all other blocks are part of it, also linked headings and references.
ARTICLE_BLOCKS = [(block[0], density, 0, 1, 1, 1) for block in LABELLED_BLOCKS + HINTED_BLOCKS for density in (0.0, 0.25, 0.85, 1.0)]
# Neighbours of a block: words and link density of running text, and of menus and the like.
TEXT_NEIGHBOURS = [(15, 0.0), (40, 0.1), (120, 0.0)]
MENU_NEIGHBOURS = [(0, 0.0), (2, 1.0), (3, 0.0), (6, 0.9)]


def labelled_rows() -> np.ndarray:
    """Every labelled block between all pairs of neighbours; the last column is the label."""
    around = [(*before, *after) for before in TEXT_NEIGHBOURS + MENU_NEIGHBOURS for after in TEXT_NEIGHBOURS + MENU_NEIGHBOURS]
    return np.array(
        [
            (words, density, *near, chrome, article, hinted, in_text if {near[:2], near[2:]} & {*TEXT_NEIGHBOURS} else in_menus)
            for hinted, blocks in ((0, LABELLED_BLOCKS + ARTICLE_BLOCKS), (1, HINTED_BLOCKS))
            for words, density, chrome, article, in_text, in_menus in blocks
            for near in around
        ],
        dtype=float,
    )


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 12) -> tuple:
    """A decision tree by Gini impurity: (feature, threshold, tree up to it, tree above it) or (share of ones,)."""
    share = float(y.mean())
    if depth == 0 or share in (0.0, 1.0):
        return (share,)
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = y[x[:, f] <= threshold]
            high = y[x[:, f] > threshold]
            impurity = len(low) * low.mean() * (1 - low.mean()) + len(high) * high.mean() * (1 - high.mean())
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, f, float(threshold))
    if best is None:
        return (share,)
    _, f, threshold = best
    low = x[:, f] <= threshold
    return f, threshold, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


@cache
def fit_blocks() -> tuple:
    """Grow the tree that tells main text from the rest of a page."""
    table = labelled_rows()
    return grow_tree(table[:, :-1], table[:, -1])


def _names_chrome(value: str) -> tuple[bool, bool]:
    """Whether class names name a chrome container, and whether they only hint at one."""
    named = hinted = False
    for name in value.split():
        words = set(_WORD.findall(name))
        chrome = words & CHROME_WORDS
        if chrome and not words & BESIDE_WORDS:
            sure = words == chrome and bool(chrome - UNSURE_WORDS)
            named |= sure
            hinted |= not sure
    return named, hinted


def _says(attributes: str, in_article: bool, whole_ids: set[str] | None = None) -> tuple[bool, bool, bool, bool]:
    """Whether an element's attributes close it to article text, name it a chrome container, hint at one, and name it an article container.

    Outside an article every chrome word counts as a name. With ``whole_ids``, an id
    names a chrome container only if all its words are among them.
    """
    closed = named = hinted = article = False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id"):
            words = set(_WORD.findall(value))
            if name == "id" and whole_ids is not None:
                named |= bool(words) and words <= whole_ids
            elif in_article:
                sure, unsure = _names_chrome(value)
                named |= sure
                hinted |= unsure
            else:
                named |= not words.isdisjoint(CHROME_WORDS)
            article |= not words.isdisjoint(ARTICLE_WORDS)
        elif name == "role":
            closed |= value in CHROME_ROLES
            article |= value in ("main", "article")
        elif name == "hidden" or name == "aria-hidden" and value == "true":
            closed = True
        elif name == "style":
            closed |= re.search(r"display\s*:\s*none", value) is not None
    return closed, named, hinted, article and not closed and not named


@dataclass
class _Container:
    """An open element, with what it inherits."""

    name: str = ""
    # Inside navigation, an aside, hidden content and the like.
    closed: bool = False
    # Containers named like chrome: inside the article that the element belongs to, and around that article.
    named: int = 0
    around: int = 0
    # In an article container, and in an article element.
    article: bool = False
    element: bool = False
    # Inside an article, in a container whose name hints at chrome.
    hinted: bool = False


def text_blocks(html: str) -> list[tuple[str, int, float, bool, bool, bool]]:
    """Blocks in page order: text, words, link density, in a chrome container, in an article container, in one that hints at chrome.

    A class such as ``has-sidebar`` on a wrapper says nothing about the article in it, so articles do not inherit
    such names. Teasers and comments can be article elements too. They stand in more such containers than the
    page's own article, and count as chrome.
    """
    blocks: list[tuple[str, int, float, _Container]] = []
    articles: list[int] = []
    parts: list[tuple[str, bool]] = []
    stack = [_Container()]
    in_link, at = False, 0

    def close() -> None:
        if parts:
            text = " ".join(unescape("".join(p for p, _ in parts)).split())
            if text:
                words = text.count(" ") + 1
                linked = sum(len(unescape(p).split()) for p, link in parts if link)
                blocks.append((text, words, min(1.0, linked / words), stack[-1]))
            parts.clear()

    while m := _MARKUP.search(html, at):
        if m.start() > at:
            parts.append((html[at:m.start()], in_link))
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if name in UNSEEN:
            if not m[1] and not m[3].endswith("/"):
                end = _UNSEEN_END[name].search(html, at)
                at = end.end() if end else len(html)
        elif name == "a":
            in_link = not m[1]
        elif name == "br":
            parts.append((" ", in_link))
        elif name in BLOCKS:
            close()
            in_link = False
            if m[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
                if depth:
                    del stack[depth:]
                continue
            while stack[-1].name in _CLOSED_BY_SIBLING and name in _CLOSED_BY_SIBLING[stack[-1].name]:
                stack.pop()
            if name in _VOID:
                continue
            outer = stack[-1]
            whole_ids = (COMMENT_IDS if outer.element else CHROME_WORDS) if outer.article and name in ANCHORED else None
            closed, named, hinted, article = _says(m[3], outer.element, whole_ids) if m[3] else (False,) * 4
            if name in ("body", "html"):
                stack.append(_Container(name))
            elif name in ("article", "main"):
                comment = (closed or named) and "comment" in m[3].lower()
                inner = _Container(name, outer.closed, outer.named + comment, outer.around, True, outer.element or name == "article")
                if not comment and not outer.element:
                    inner.named, inner.around = 0, outer.named if name == "article" else 0
                    if name == "article" and not outer.closed:
                        articles.append(inner.around)
                stack.append(inner)
            else:
                # Some sites wrap the whole page in one form.
                closed |= name in CHROME and name != "form"
                # A header inside an article holds its title; elsewhere it is the site's.
                named |= name == "form" or name == "header" and not outer.article
                stack.append(_Container(name, outer.closed or closed, outer.named + named, outer.around, outer.article or article, outer.element, outer.hinted or hinted))
    if at < len(html):
        parts.append((html[at:], in_link))
    close()
    least = min(articles, default=0)
    return [(*block, c.closed or c.named > 0 or c.around > least, c.article, c.hinted) for *block, c in blocks]


def main_text(tree: tuple, html: str) -> str:
    """The blocks that ``tree`` keeps, one per line; empty for a page without any."""
    blocks = text_blocks(html)
    edge = ("", 0, 0.0, False, False, False)
    kept = []
    for before, block, after in zip([edge, *blocks], blocks, [*blocks[1:], edge]):
        values = (block[1], block[2], before[1], before[2], after[1], after[2], *block[3:])
        node = tree
        while len(node) > 1:
            node = node[2] if values[node[0]] <= node[1] else node[3]
        if node[0] >= 0.5:
            kept.append(block[0])
    return "\n".join(kept)


def page_text(html: Column, tree: tuple | None = None) -> Column:
    """Main text of each whole page. Null and empty pages give an empty text."""
    fitted = tree or fit_blocks()

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(fitted, p or "") for p in pages], dtype=object)

    return pandas_udf(run, "string")(html)
