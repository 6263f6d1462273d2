"""Main-text extraction from web pages.

A page becomes a flat list of text blocks. Each block is described by the word count and link
density of itself and its neighbours, and by whether it stands in an article or in a part that
page authors mark as something else. A small decision tree, trained on the labelled table below,
keeps the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from reviewlab.llm.schemas import schema_with

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_side_part")

# One labelled block per line: the features in the order above, then 1 for main text.
LABELLED_BLOCKS = """
   8 0.00   0 0.00  60 0.00 1 0 1
  60 0.00   8 0.00  45 0.02 1 0 1
   1 0.00  45 0.00  70 0.00 1 0 1
   2 0.00   1 0.00   1 0.00 1 0 1
   6 1.00  80 0.05  40 0.00 1 0 1
 120 0.10  30 0.00   0 0.00 1 0 1
   3 0.00   0 0.00   0 0.00 1 0 1
  15 0.40  20 0.10  25 0.20 1 0 1
   8 0.00   1 1.00  60 0.00 1 0 1
   8 0.00   1 1.00   1 0.00 1 0 1
   4 1.00   2 1.00  55 0.00 1 0 1
   1 0.00   3 1.00   2 1.00 1 0 1
   5 0.00  60 0.00   1 1.00 1 0 1
   3 1.00   5 1.00   4 1.00 1 0 1
  40 0.00   2 1.00   6 1.00 1 0 1
   1 1.00   1 1.00   1 1.00 1 1 0
  12 0.00  50 0.00  40 0.00 1 1 0
  45 0.00  60 0.00  10 0.00 1 1 0
   4 1.00   4 1.00  70 0.00 1 1 0
   1 1.00   0 0.00   1 1.00 0 1 0
   2 1.00   1 1.00   9 0.00 0 1 0
   9 0.00   2 1.00  60 0.00 0 1 0
  14 0.00  70 0.00   0 0.00 0 1 0
  70 0.00  40 0.00  55 0.00 0 1 0
  25 0.20  90 0.00  12 0.50 0 1 0
   5 0.00   3 0.00   4 0.00 0 1 0
  80 0.01   0 0.00  65 0.00 0 0 1
  65 0.00  80 0.01  30 0.05 0 0 1
  30 0.05  65 0.00  75 0.00 0 0 1
   7 0.00   0 0.00  80 0.00 0 0 1
   6 0.00  50 0.00  60 0.00 0 0 1
   9 0.00  45 0.02  35 0.00 0 0 1
  22 0.10  60 0.00   0 0.00 0 0 1
  18 0.00  25 0.00  40 0.00 0 0 1
 150 0.00   0 0.00   0 0.00 0 0 1
  12 0.00  14 0.00  16 0.00 0 0 1
   7 0.00   1 1.00  75 0.00 0 0 1
   9 0.00   2 1.00  40 0.05 0 0 1
  60 0.00   1 1.00  50 0.00 0 0 1
  45 0.02  70 0.00   1 1.00 0 0 1
  35 0.00   2 1.00   2 1.00 0 0 1
  16 0.00  50 0.00   2 1.00 0 0 1
   5 0.00  60 0.00   1 1.00 0 0 1
   2 0.00   1 1.00  60 0.00 0 0 1
   3 0.00  60 0.00  45 0.00 0 0 1
   1 0.00  40 0.00  70 0.00 0 0 1
   2 0.00  55 0.00   1 1.00 0 0 1
   1 0.00  30 0.00   0 0.00 0 0 1
   4 0.00   0 0.00  50 0.00 0 0 1
   1 1.00   2 1.00   1 1.00 0 0 0
   2 1.00   1 1.00  60 0.00 0 0 0
   3 0.90  40 0.00   3 1.00 0 0 0
  12 0.95   8 0.90  10 1.00 0 0 0
  25 0.80   5 1.00   6 1.00 0 0 0
   4 0.60   2 1.00   3 1.00 0 0 0
   3 0.00   2 1.00   1 1.00 0 0 0
   4 0.00   1 1.00   2 1.00 0 0 0
   2 0.00   3 1.00   0 0.00 0 0 0
"""

_SKIPPED = {"script", "style", "noscript", "template", "title", "svg", "math", "iframe", "object", "canvas", "audio",
            "video", "select", "option", "datalist", "textarea", "button"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
           "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
           "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
           "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Their content is text to a parser, so that an end tag is the only way out of them
_RAW = {"script", "style", "title", "textarea", "iframe"}
_SIDE_TAGS = {"nav", "aside", "footer", "menu", "dialog"}
_SIDE_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "form", "dialog", "alert", "menu"}
_SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promos?|banner|nav|navbar|navigation|menu|"
    r"breadcrumbs?|sidebar|footer|masthead|comments?|disqus|replies|cookies?|consent|gdpr|notice|popup|modal|overlay|"
    r"newsletter|subscribe|subscription|signup|login|social|share|sharing|related|recommended|pagination|pager|widget)"
    r"(?:$|[\s_-])", re.IGNORECASE)
# Names that say how a page is laid out ("has-sidebar", "page-no-nav", "sidebar-layout"), not what a part is
_LAYOUT_NAMES = re.compile(
    r"(?:(?<![^\s_-])(?:has|have|with|without|no|not|non|hide|show)[_-]|(?<!\S)[^\s]+[_-]layout(?!\S))\S*", re.IGNORECASE)
# Parts whose articles are other people's texts or other pages' teasers, never the page's own
_OTHER_TEXTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promos?|comments?|disqus|replies|related|"
    r"recommended)(?:$|[\s_-])", re.IGNORECASE)


def _side_mark(tag: str, attrs: dict[str, str | None], in_article: bool) -> int:
    """0 for no side part, 1 for one that may still wrap the page's article, 2 for one that can't."""
    names = _LAYOUT_NAMES.sub(" ", f"{attrs.get('class') or ''} {attrs.get('id') or ''}")
    if tag in ("nav", "aside", "footer") or _OTHER_TEXTS.search(names):
        return 2
    return int(tag in _SIDE_TAGS or (tag == "header" and not in_article) or attrs.get("role") in _SIDE_ROLES
               or _SIDE_NAMES.search(names) is not None)


class _Blocks(HTMLParser):
    """Collects (text, words, words in links, in article, in side part, number of its form) of every block.

    ``shown`` numbers the skipped elements whose content counts after all, since they are never closed.
    """

    def __init__(self, shown: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, bool, int]] = []
        self._shown = shown
        self._open: list[tuple[str, bool, int, int]] = []
        self._text: list[str] = []
        self._linked: list[str] = []
        self._links = self._forms = self._starts = 0
        self._skipped: list[str] = []
        self._numbers: list[int] = []
        self._left: set[int] = set()

    def never_closed(self) -> frozenset[int]:
        return frozenset(self._left | {n for tag, n in zip(self._skipped, self._numbers) if tag not in _RAW})

    def _inside(self) -> tuple[str, bool, int, int]:
        return self._open[-1] if self._open else ("", False, 0, 0)

    def _end_skip(self, tag: str) -> None:
        first = self._skipped.index(tag)
        del self._skipped[first:], self._numbers[first:]

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            _, article, side, form = self._inside()
            self.blocks.append((text, len(text.split()), len(" ".join(self._linked).split()), article, side > 0, form))
        self._text, self._linked = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _SKIPPED:
            self._starts += 1
            if tag == "button" and tag in self._skipped:  # buttons don't nest, so the first was left open
                self._left.add(self._numbers[self._skipped.index(tag)])
                self._end_skip(tag)
            if self._starts not in self._shown:
                self._skipped.append(tag)
                self._numbers.append(self._starts)
        elif tag == "a":
            self._links = 1
        elif tag == "br":
            self._text.append(" ")
        if tag not in _BLOCKS or self._skipped:
            return
        self.end_block()
        if self._open and self._open[-1][0] == "p":
            self._open.pop()
        if tag in _VOID:
            return
        _, article, side, form = self._inside()
        if tag == "form":
            self._forms += 1
            form = self._forms
        if tag == "main" or (tag == "article" and side < 2):
            side = form = 0
        elif tag not in ("html", "body", "article"):
            side = max(side, _side_mark(tag, dict(attrs), article))
        self._open.append((tag, article or tag in ("article", "main"), side, form))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _SKIPPED:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._skipped:
            self._end_skip(tag)
        elif tag == "a":
            self._links = 0
        elif tag in _BLOCKS and not self._skipped:
            self.end_block()
            for i in range(len(self._open) - 1, -1, -1):
                if self._open[i][0] == tag:
                    del self._open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._text.append(data)
            if self._links:
                self._linked.append(data)


@dataclass(frozen=True)
class Node:
    """A leaf has no feature; otherwise values up to ``limit`` go ``low`` and others ``high``."""

    share: float
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Node:
    """A classification tree: each split leaves the least Gini impurity."""
    share = float(labels.mean())
    best = (len(labels) * share * (1 - share) - 1e-9, -1, 0.0)
    if depth and 0 < share < 1:
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] <= limit
                impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
                best = min(best, (impurity, feature, float(limit)))
    _, feature, limit = best
    if feature < 0:
        return Node(share)
    low = rows[:, feature] <= limit
    return Node(share, feature, limit, fit_tree(rows[low], labels[low], depth - 1),
                fit_tree(rows[~low], labels[~low], depth - 1))


@cache
def default_tree() -> Node:
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], dtype=float)
    return fit_tree(table[:, :-1], table[:, -1])


def _parsed(html: str, shown: frozenset[int] = frozenset()) -> _Blocks:
    parser = _Blocks(shown)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser


def main_text(html: str | None, tree: Node | None = None) -> str:
    """The kept blocks in page order, joined by an empty line; '' for a null or empty page."""
    if not html:
        return ""
    parser = _parsed(html)
    if unclosed := parser.never_closed():
        parser = _parsed(html, unclosed)
    about = [(words, links / words) for _, words, links, *_ in parser.blocks]
    around = [(0, 0.0), *about, (0, 0.0)]
    # A form with most of the page's words wraps the page; others are parts beside the text.
    in_form = Counter()
    for _, words, _, _, _, form in parser.blocks:
        in_form[form] += words
    wrapper = {form for form, words in in_form.items() if form == 0 or 2 * words > in_form.total()}
    kept = []
    for i, (text, _, _, article, side, form) in enumerate(parser.blocks):
        features, node = (*about[i], *around[i], *around[i + 2], article, side or form not in wrapper), tree or default_tree()
        while node.feature >= 0:
            node = node.low if features[node.feature] <= node.limit else node.high
        if node.share >= 0.5:
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, tree: Node | None = None) -> DataFrame:
    """Adds ``text``, the main text of ``html``, to ``pages``; a column of that name is replaced."""
    tree = tree or default_tree()
    kept = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), tree) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return kept.mapInArrow(run, schema_with(kept, text=StringType()))
