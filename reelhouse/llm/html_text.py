"""Main text of web pages: flat text blocks, judged by a small decision tree.

A page is cut into blocks at the tags that break lines. Each block is described
by its number of words and the share of them inside links, the same for the
blocks before and after it, and three facts about its place: within an element
whose name or class marks page furniture, within an article element, and in a
heading. Word counts and link density alone can't tell a one-line paragraph from
a one-line advert, hence those facts. The tree is grown from the labelled table
in ``html_examples``.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.html_examples import LABELLED_PAGES

# Elements whose content is never text of the page, up to their end tag.
_HIDDEN = r"script|style|noscript|template|title|textarea|select|svg|iframe"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+|[^>]*)>""", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u "
                    "var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLES = frozenset("article main".split())
_FURNITURE_TAGS = frozenset("nav footer aside form dialog button menu".split())
# Words in a class, id or role that mark furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form "
    "gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo related reply search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
# Elements that a new paragraph, item or cell of the same kind ends.
_SELF_CLOSING = frozenset("p li td th tr dt dd option".split())


def blocks(page: str | None) -> tuple[list[str], np.ndarray]:
    """The text blocks of a page in order, and one row of own features for each.

    White space inside a block becomes one space. The features are: words, link
    density, in furniture, in an article, in a heading.
    """
    page = page or ""
    texts, rows, open_tags = [], [], []
    parts: list[str] = []
    depth = {"furniture": 0, "article": 0, "heading": 0, "link": 0}
    linked = at = 0

    def kinds(tag: str, attributes: str) -> list[str]:
        names = {w for m in _NAMES.finditer(attributes) for w in re.findall("[a-z]+", m[1].lower())}
        furniture = tag in _FURNITURE_TAGS or names & _FURNITURE_NAMES or tag == "header" and not depth["article"]
        return [k for k, is_one in (("furniture", furniture and tag != "body"), ("article", tag in _ARTICLES),
                                    ("heading", tag in _HEADINGS), ("link", tag == "a")) if is_one]

    def close_block() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            texts.append(" ".join(words))
            rows.append((len(words), min(1.0, linked / len(words)), depth["furniture"] > 0, depth["article"] > 0,
                         depth["heading"] > 0))
        parts.clear()
        linked = 0

    def text(upto: int) -> None:
        nonlocal linked
        if upto > at:
            parts.append(page[at:upto])
            if depth["link"]:
                linked += len(page[at:upto].split())

    for m in _TOKEN.finditer(page):
        text(m.start())
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag not in _INLINE:
            close_block()
        if m[2]:
            if any(t == tag for t, _ in open_tags):
                while True:
                    last, what = open_tags.pop()
                    for k in what:
                        depth[k] -= 1
                    if last == tag:
                        break
        elif tag not in _VOID and not m[4].endswith("/"):
            if tag in _SELF_CLOSING and open_tags and open_tags[-1][0] == tag:
                for k in open_tags.pop()[1]:
                    depth[k] -= 1
            what = kinds(tag, m[4])
            # Only tags that matter are kept open, so unclosed ones can't pile up.
            if what or tag not in _INLINE and tag not in _SELF_CLOSING:
                open_tags.append((tag, what))
                for k in what:
                    depth[k] += 1
    text(len(page))
    close_block()
    return texts, np.array(rows, float).reshape(-1, 5)


def with_neighbours(rows: np.ndarray) -> np.ndarray:
    """Add words and link density of the blocks before and after, 0 at the ends of the page."""
    edge = np.zeros((1, 2))
    return np.hstack([rows, np.vstack([edge, rows[:-1, :2]])[:len(rows)], np.vstack([rows[1:, :2], edge])[:len(rows)]])


@dataclass(frozen=True)
class Node:
    """A leaf with its answer, or a question with the nodes for "at most" and "above"."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    below: Node | None = None
    above: Node | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.below is None:
            return np.full(len(x), self.answer)
        low = x[:, self.feature] <= self.limit
        out = np.empty(len(x), bool)
        out[low], out[~low] = self.below.predict(x[low]), self.above.predict(x[~low])
        return out


def grow(x: np.ndarray, y: np.ndarray, depth: int = 4) -> Node:
    """A decision tree that splits where the Gini impurity falls most; the first feature wins ties."""
    leaf = Node(bool(2 * y.sum() > len(y)))
    if not depth or y.all() or not y.any():
        return leaf

    def impurity(part: np.ndarray) -> float:
        return len(part) * part.mean() * (1 - part.mean())

    best = (impurity(y) - 1e-9, -1, 0.0)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            best = min(best, (impurity(y[low]) + impurity(y[~low]), feature, limit))
    _, feature, limit = best
    if feature < 0:
        return leaf
    low = x[:, feature] <= limit
    return Node(leaf.answer, feature, float(limit), grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1))


@lru_cache(maxsize=1)
def main_text_tree() -> Node:
    """The tree grown from the labelled pages."""
    x, y = [], []
    for page in LABELLED_PAGES:
        texts, rows = blocks(page)
        x.append(with_neighbours(rows))
        y.extend(t[0] == "+" for t in texts)
    return grow(np.vstack(x), np.array(y))


def _main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree = main_text_tree()
    for batch in batches:
        out = []
        for page in batch["html"]:
            texts, rows = blocks(page.as_py())
            keep = tree.predict(with_neighbours(rows))
            out.append(" ".join(t for t, k in zip(texts, keep, strict=True) if k))
        yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(out, pa.string())})


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Null and empty pages, and pages without main text, give an empty text.
    Repeated rows each come back; an empty table gives an empty one.
    """
    rows = pages.select(*[F.col(f"`{c}`").alias(n) for n, c in (("page_id", id_col), ("url", url_col), ("html", html_col))])
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(_main_texts, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
