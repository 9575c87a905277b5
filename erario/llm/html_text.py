"""The main text of web pages, from flat text blocks and a small decision tree.

A page is cut into blocks at block-level tags, without building a document tree.  Every
block is described by its number of words, the share of them inside links, the same two
figures of its neighbours, and where it stands: within an article, and within a part that
names itself a menu, advert, footer or the like.  A decision tree trained on the labelled
blocks below tells text from the rest.
"""

from __future__ import annotations

import functools
import html as html_lib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|svg|iframe|select|textarea|title|button|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*>
      | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
      | </?[a-z][^>]*(?:>|\Z)
      | (?P<text>[^<]+|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_BLOCKS = frozenset(
    """address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4
    h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split()
)
#: Elements whose nesting matters; the rest only separate blocks.
_HOLDERS = frozenset("article aside div footer form header main menu nav ol section table ul fieldset details figure dialog".split())
_SIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SIDE_NAMES = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies discussion disqus footer masthead menu modal nav navbar navigation newsletter notice notices
    popup promo promoted related replies responses search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)
#: Words that a side part's name may have besides those above, as in "site-footer"; names
#: like "with-sidebar" tell something else about their element.
_PLAIN_NAMES = frozenset(
    """area bar block body box buttons container content inner items links list main post posts primary secondary section
    site top bottom wrap wrapper""".split()
)

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "side_part", "article"]

#: Labelled blocks: the features above, then 1 for text.  ``side_part`` is 1 in a menu,
#: advert, footer, form or comment; ``article`` is 1 in an article, 0 on pages without
#: one, and -1 outside the article of a page that has one.
LABELLED = [
    (9, 0.0, 0, 0.0, 40, 0.0, 0, 1, 1), (40, 0.0, 9, 0.0, 1, 0.0, 0, 1, 1), (1, 0.0, 40, 0.0, 60, 0.0, 0, 1, 1),
    (2, 0.0, 1, 0.0, 3, 0.0, 0, 1, 1), (120, 0.1, 5, 0.0, 0, 0.0, 0, 1, 1), (4, 1.0, 80, 0.0, 70, 0.0, 0, 1, 1),
    (3, 1.0, 4, 1.0, 3, 1.0, 0, 1, 1), (6, 0.0, 3, 1.0, 12, 1.0, 0, 1, 1), (300, 0.0, 20, 0.0, 20, 0.0, 0, 1, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, 1, -1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, -1, 0), (2, 1.0, 1, 1.0, 10, 0.0, 1, -1, 0),
    (10, 0.0, 1, 1.0, 9, 0.0, 1, -1, 0), (45, 0.0, 1, 1.0, 9, 0.0, 1, -1, 0), (12, 0.0, 60, 0.0, 0, 0.0, 1, -1, 0),
    (30, 0.0, 50, 0.0, 45, 0.0, 1, 1, 0), (8, 0.5, 90, 0.0, 60, 0.0, 1, 1, 0), (150, 0.0, 90, 0.0, 0, 0.0, 1, 1, 0),
    (5, 0.0, 0, 0.0, 9, 0.0, 0, -1, 0), (25, 0.0, 3, 1.0, 9, 0.0, 0, -1, 0), (60, 0.0, 90, 0.0, 0, 0.0, 0, -1, 0),
    (3, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0), (2, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0), (4, 0.8, 3, 1.0, 60, 0.0, 0, 0, 0),
    (12, 0.9, 5, 1.0, 14, 0.9, 0, 0, 0), (20, 0.7, 80, 0.0, 15, 0.8, 0, 0, 0), (35, 0.6, 8, 1.0, 30, 0.7, 0, 0, 0),
    (3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0), (4, 0.0, 3, 1.0, 4, 0.0, 0, 0, 0), (2, 0.0, 3, 0.0, 2, 0.0, 0, 0, 0),
    (60, 0.0, 8, 0.0, 70, 0.0, 0, 0, 1), (45, 0.1, 60, 0.0, 5, 0.0, 0, 0, 1), (18, 0.0, 50, 0.0, 40, 0.0, 0, 0, 1),
    (7, 0.0, 2, 1.0, 60, 0.0, 0, 0, 1), (5, 0.0, 50, 0.0, 45, 0.0, 0, 0, 1), (2, 0.0, 40, 0.0, 55, 0.0, 0, 0, 1),
    (25, 0.2, 30, 0.1, 2, 1.0, 0, 0, 1), (200, 0.05, 0, 0.0, 0, 0.0, 0, 0, 1), (16, 0.0, 3, 1.0, 3, 1.0, 0, 0, 1),
    (90, 0.0, 1, 1.0, 10, 0.0, 1, 0, 0), (12, 0.0, 70, 0.0, 60, 0.0, 1, 0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0),
]


def _grow(rows: np.ndarray, labels: np.ndarray, depth: int) -> tuple | int:
    """A decision tree by Gini impurity: ``(feature, threshold, below, above)`` or a label."""
    majority = int(2 * labels.sum() >= len(labels))
    if depth == 0 or labels.min() == labels.max():
        return majority
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            below = rows[:, feature] < threshold
            parts = [labels[below], labels[~below]]
            impurity = sum(2 * len(p) * p.mean() * (1 - p.mean()) for p in parts)
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, float(threshold), below)
    if best is None:
        return majority
    _, feature, threshold, below = best
    return feature, threshold, _grow(rows[below], labels[below], depth - 1), _grow(rows[~below], labels[~below], depth - 1)


@functools.cache
def trained_tree(depth: int = 6) -> tuple | int:
    table = np.array(LABELLED, float)
    return _grow(table[:, :-1], table[:, -1], depth)


def _is_text(features: tuple, tree: tuple | int) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, below, above = tree
        tree = below if features[feature] < threshold else above
    return bool(tree)


def _names_side_part(attributes: str) -> bool:
    """Whether a whole class name, id or role says that the element is a side part."""
    for found in _NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            words = {w for w in re.split(r"[^a-z0-9]+", name) if w and not w.isdigit()}
            if words & _SIDE_NAMES and words <= _SIDE_NAMES | _PLAIN_NAMES:
                return True
    return False


def _placed(found: list[tuple[str, int, int, bool, bool, int]]) -> list[tuple[str, int, int, bool, bool]]:
    """Blocks whose last figure, the named side parts around them, is settled into ``side``.

    A name doesn't make a side part of what wraps the page's article: if every article is
    in such parts and the outermost ones hold more words than the rest, they are the text.
    """
    articles = [(marks, n) for _, n, _, side, article, marks in found if article and not side]
    around = min((marks for marks, _ in articles), default=0)
    rest = sum(n for _, n, _, side, article, marks in found if not (side or article or marks))
    if sum(n for marks, n in articles if marks == around) <= rest:
        around = 0
    return [(*block, side or marks > around * article, article) for *block, side, article, marks in found]


def blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """``(text, words, words in links, in a side part, in an article)`` of each non-empty block."""
    out: list[tuple[str, int, int, bool, bool, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
    in_link = False

    def close() -> None:
        words = "".join(parts).split()
        if words:
            out.append((" ".join(words), len(words), min(len(words), len(" ".join(linked).split())), *stack[-1][1:]))
        parts.clear()
        linked.clear()

    for token in _TOKEN.finditer(page):
        if text := token["text"]:
            text = html_lib.unescape(text)
            parts.append(text)
            if in_link:
                linked.append(text)
            continue
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS or tag in _HOLDERS:
            close()
            if tag not in _HOLDERS:
                continue
            if token["end"]:
                # An end tag also ends what was left open within its element.
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if at:
                    del stack[at:]
                continue
            _, side, article, marks = stack[-1]
            named = tag != "main" and _names_side_part(token["attributes"])
            side = side or tag in _SIDE_TAGS or (tag == "header" and not article) or (tag == "article" and named)
            stack.append((tag, side, article or tag in ("article", "main"), marks + named))
    close()
    return _placed(out)


def main_text(page: str) -> str:
    """The text blocks of one page in page order, with an empty line between them."""
    found = blocks(page)
    articles = any(article for *_, side, article in found if not side)
    tree = trained_tree()
    shape = [(0, 0.0), *((n, links / n) for _, n, links, *_ in found), (0, 0.0)]
    kept = []
    for i, (text, _, _, side, article) in enumerate(found, 1):
        place = 1 if article else -articles
        if _is_text((*shape[i], *shape[i - 1], *shape[i + 1], side, place), tree):
            kept.append(text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col`` instead of its HTML.

    Null and empty pages, and pages without main text, give an empty text.
    """

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda page: main_text(page or ""), na_action=None).astype(object)

    return pages.withColumn(text_col, text_of(F.coalesce(F.col(html_col), F.lit("")))).drop(*[html_col] * (html_col != text_col))
