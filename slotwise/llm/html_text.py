"""Extract the main text of web pages.

A page is read as flat blocks of text.  A decision tree tells article blocks
from the rest by their number of words, their share of linked words, the same
of the blocks before and after, and what the enclosing elements are for.  The
tree is grown from the small table below each time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|svg|iframe|object|textarea|select|button|title|canvas|audio|video"
# Attributes up to the end of a tag; a quote opens a value only right after `=`.
ATTRIBUTES = r"(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b{ATTRIBUTES}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr math mi mn mo mrow msub msup mtext".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What an element is for, by its name or by words in its class, id or role.
ARTICLE_TAGS = frozenset("article main".split())
ASIDE_TAGS = frozenset("nav footer aside form menu dialog head".split())
ARTICLE_WORDS = frozenset("article content entry main post story text body".split())
ASIDE_WORDS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|form|gdpr|header|login|menu|modal|nav\w*|newsletter|notice|notification"
    r"|popup|promo\w*|recommended|related|replies|reply|search|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|tags|toolbar|widget"
)
# Words that leave the meaning of a name as it is: `site-footer` is a footer, but `with-sidebar` is no sidebar.
PLAIN_WORDS = ARTICLE_WORDS | frozenset(
    "area author bar block bottom box buttons column container group icons inner item items left links list outer page primary right secondary section site slot thread title top unit wrap wrapper".split()
)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
FORM_END = re.compile(r"</form\b", re.I)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

# Labelled blocks: words, linked share, the same of the block before and after,
# purpose of the enclosing element (1 article, 0 unknown, -1 other), and whether the block is article text.
EXAMPLES = (
    (80, 0.0, 60, 0.0, 75, 0.0, 1, True), (45, 0.1, 9, 0.0, 60, 0.0, 1, True), (9, 0.0, 12, 0.0, 70, 0.0, 1, True),
    (1, 0.0, 90, 0.0, 3, 0.0, 1, True), (2, 0.0, 50, 0.0, 14, 0.3, 1, True), (30, 0.5, 40, 0.0, 44, 0.1, 1, True),
    (12, 0.0, 1, 1.0, 30, 0.0, 1, True), (6, 0.0, 6, 0.0, 0, 0.0, 1, True), (150, 0.02, 8, 0.0, 9, 0.6, 1, True),
    (65, 0.0, 50, 0.0, 2, 1.0, 1, True), (3, 0.0, 44, 0.0, 4, 1.0, 1, True), (20, 0.1, 3, 1.0, 2, 1.0, 1, True),
    (5, 0.0, 2, 1.0, 1, 1.0, 1, True), (38, 0.0, 2, 1.0, 3, 0.9, 1, True), (10, 0.3, 25, 0.0, 6, 1.0, 1, True),
    (4, 1.0, 60, 0.0, 3, 1.0, 1, False), (2, 1.0, 2, 1.0, 2, 1.0, 1, False), (7, 0.95, 50, 0.0, 5, 1.0, 1, False),
    (70, 0.0, 50, 0.0, 65, 0.0, 0, True), (40, 0.1, 10, 0.0, 55, 0.0, 0, True), (28, 0.0, 60, 0.0, 4, 0.5, 0, True),
    (14, 0.0, 45, 0.0, 80, 0.0, 0, True), (8, 0.0, 3, 1.0, 64, 0.0, 0, True), (120, 0.05, 0, 0.0, 0, 0.0, 0, True),
    (25, 0.0, 2, 1.0, 20, 0.0, 0, True), (11, 0.0, 66, 0.0, 40, 0.0, 0, True), (5, 0.0, 70, 0.0, 55, 0.0, 0, True),
    (58, 0.0, 61, 0.0, 3, 1.0, 0, True), (33, 0.0, 2, 1.0, 2, 1.0, 0, True), (47, 0.1, 35, 0.0, 5, 0.9, 0, True),
    # Articles in an outer frame that is named after a sidebar, or is a form.
    (52, 0.05, 3, 1.0, 64, 0.0, 1, True), (18, 0.0, 71, 0.0, 2, 1.0, 1, True), (90, 0.0, 2, 0.5, 41, 0.1, 0, True), (36, 0.0, 88, 0.0, 5, 0.8, 0, True),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, False), (3, 1.0, 2, 1.0, 40, 0.0, 0, False), (6, 0.0, 2, 1.0, 2, 1.0, 0, False),
    (4, 0.0, 3, 0.7, 1, 1.0, 0, False), (9, 0.6, 4, 0.9, 6, 0.8, 0, False), (20, 0.9, 3, 1.0, 5, 1.0, 0, False),
    (7, 0.0, 6, 0.5, 0, 0.0, 0, False), (3, 0.0, 4, 0.0, 2, 0.0, 0, False), (35, 0.8, 2, 1.0, 30, 0.9, 0, False),
    (1, 1.0, 0, 0.0, 1, 1.0, -1, False), (8, 0.0, 1, 1.0, 12, 0.0, -1, False), (60, 0.0, 40, 0.0, 70, 0.0, -1, False),
    (25, 0.0, 70, 0.0, 0, 0.0, -1, False), (110, 0.02, 30, 0.0, 28, 0.0, -1, False), (15, 0.2, 80, 0.0, 3, 1.0, -1, False),
)


class Split(NamedTuple):
    """Blocks whose `feature` is at most `limit` go to `low`, others to `high`."""

    feature: int
    limit: float
    low: Split | bool
    high: Split | bool


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Split | bool:
    """A decision tree that splits where the two sides are purest (Gini index)."""
    if not depth or labels.all() or not labels.any():
        return bool(labels.mean() >= 0.5)

    def impurity(side: np.ndarray) -> float:
        share = side.mean()
        return len(side) * share * (1 - share)

    best = None
    # Of equally good splits the one on the later feature, the enclosing element, is taken.
    for feature in reversed(range(rows.shape[1])):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            score = impurity(labels[low]) + impurity(labels[~low])
            if best is None or score < best[0] - 1e-9:
                best = (score, feature, float(limit), low)
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, limit, low = best
    return Split(feature, limit, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1))


def trained_tree(examples: tuple = EXAMPLES) -> Split | bool:
    table = np.array(examples, float)
    return grow(table[:, :-1], table[:, -1].astype(bool))


def decide(tree: Split | bool, block: tuple) -> bool:
    while isinstance(tree, Split):
        tree = tree.low if block[tree.feature] <= tree.limit else tree.high
    return tree


def _named_purpose(attributes: str, outer: int) -> tuple[bool, bool, bool]:
    """Whether class, id or role name something else than an article, an article, and an article's own text.

    Inside an article, a header is the article's own.
    """
    aside = article = own = False
    for name in " ".join(NAMING.findall(attributes)).replace('"', " ").replace("'", " ").split():
        words = [word.lower() for word in NAME_WORDS.findall(name)]
        others = [word for word in words if ASIDE_WORDS.fullmatch(word) and not (word == "header" and outer == 1)]
        aside |= bool(others) and all(word in others or word in PLAIN_WORDS for word in words)
        article |= not ARTICLE_WORDS.isdisjoint(words)
        own |= words == ["article"] or len(words) > 1 and ARTICLE_WORDS.issuperset(words)
    return aside, article, own


def _purpose(tag: str, attributes: str, outer: int, framing: bool = False) -> int:
    """1 inside an article, -1 inside something else, -2 if hidden, 0 if unknown; the nearest element that tells decides.

    `framing` is set for a form around most of the page, which says nothing.
    """
    if outer == -2 or attributes and HIDDEN.search(attributes):
        return -2
    if framing:
        return outer
    if attributes and tag not in ("html", "body"):
        aside, article, own = _named_purpose(attributes, outer)
        if aside:
            return -1
        if own or article and outer >= 0:
            return 1
    if tag in ARTICLE_TAGS:
        return 1
    if tag in ASIDE_TAGS or tag == "header" and outer < 1:
        return -1
    return outer


def _frames_page(html: str, start: int) -> bool:
    """Whether the form whose content begins at `start` holds most of the page's text."""
    end = FORM_END.search(html, start)
    inside, whole = (len("".join(MARKUP.sub(" ", part).split())) for part in (html[start : end.start() if end else len(html)], html))
    return 2 * inside > whole


def text_blocks(html: str) -> Iterator[tuple[str, int, float, int]]:
    """Text, number of words, linked share and purpose of each block, in page order."""
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    purpose, path = 0, []

    def block() -> tuple[str, int, float, int] | None:
        text = " ".join("".join(parts).split())
        words = text.count(" ") + 1
        return (text, words, min(1.0, linked / words), purpose) if text else None

    for found in MARKUP.finditer(html):
        if found.start() > at:
            text = unescape(html[at : found.start()])
            parts.append(text)
            linked += len(text.split()) if in_link else 0
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not found[2]
        if tag == "br":
            parts.append(" ")
        if tag in INLINE:
            continue
        if done := block():
            yield done
        parts, linked = [], 0
        if found[2]:
            # An end tag closes the latest element of its name and all within.
            for depth in range(len(path) - 1, -1, -1):
                if path[depth][0] == tag:
                    purpose = path[depth][1]
                    del path[depth:]
                    break
        elif tag not in VOID and tag != "p":
            path.append((tag, purpose))
            purpose = _purpose(tag, found[4], purpose, tag == "form" and _frames_page(html, at))
            in_link = False
    if at < len(html):
        parts.append(unescape(html[at:]))
    if done := block():
        yield done


def main_text(html: str, tree: Split | bool) -> str:
    """The article's blocks, joined by an empty line."""
    blocks = list(text_blocks(html))
    none = ("", 0, 0.0, 0)
    kept = []
    for before, (text, words, links, purpose), after in zip([none, *blocks], blocks, [*blocks[1:], none]):
        if decide(tree, (words, links, *before[1:3], *after[1:3], purpose)):
            kept.append(text)
    return "\n\n".join(kept)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """`page_id, url, text` with the main text of each page.

    Null and empty pages have empty text.  Unclosed elements end with the one
    around them, and a tag cut off at the end of a page is dropped.  Repeated
    rows get a result each; other columns are ignored.
    """
    tree = trained_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.col(html).alias("html"))
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes[:2])
    return rows.mapInArrow(run, f"{schema}, text string")
