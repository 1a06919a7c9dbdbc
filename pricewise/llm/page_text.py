"""Main text of web pages, by a graphical model over the tree of their elements.

Every block element is a node that belongs to the article, or holds it, or does neither. Its tag, the words of its
class and id, and its own text speak for one or the other; so does what its parent and its
children are. Sum-product messages, first up the tree and then down, give each node's exact
marginal. The weights are those that make the labels of :mod:`labelled_pages` likeliest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.labelled_pages import labelled_pages
from pricewise.llm.words import chunks

#: Elements without an end tag, elements that never show text, and elements within a line.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style head title template noscript svg iframe object select textarea button".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small
    span strike strong sub sup time tt u var""".split())
#: Elements that a head may hold; any other one, or text, ends it.
METADATA = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: A new one of these ends an open one of the same group.
SIBLINGS = {tag: group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for tag in group}

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TRAINING_STEPS = 200


class Page(HTMLParser):
    """Block elements of one page, and its text blocks in order with the element each belongs to."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.names, self.labels = [-1], [("document", "")], [False]
        self.blocks: list[tuple[int, str]] = []
        self.linked = [0]
        self._open: list[tuple[str, int]] = [("document", 0)]
        self._hidden, self._links = 0, 0
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text:
            self.blocks.append((self._open[-1][1], text))

    def _close(self, index: int) -> None:
        """Close the open element at ``index`` and all within it."""
        if any(tag not in INLINE and tag not in HIDDEN for tag, _ in self._open[index:]):
            self._end_block()
        for tag, _ in self._open[index:]:
            self._hidden -= tag in HIDDEN
            self._links -= tag == "a"
        del self._open[index:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self._open[-1][0] == "head" and tag not in METADATA:
            self.handle_endtag("head")
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self._text.append(" ")
            return
        if tag in INLINE or tag in HIDDEN:
            self._hidden += tag in HIDDEN
            self._links += tag == "a"
            self._open.append((tag, self._open[-1][1]))
            return
        if tag in ("html", "body"):
            self.labels[0] |= any(name == "data-content" for name, _ in attrs)
            return
        group = SIBLINGS.get(tag)
        for index in range(len(self._open) - 1, 0, -1):
            other = self._open[index][0]
            if other == "p" or group and other in group:
                self._close(index)
                break
            if other not in INLINE:
                break
        self._end_block()
        named = {name: value or "" for name, value in attrs}
        self.parents.append(self._open[-1][1])
        self.names.append((tag, " ".join(named.get(name, "") for name in ("class", "id", "role"))))
        self.labels.append("data-content" in named)
        self.linked.append(0)
        self._open.append((tag, len(self.parents) - 1))

    def handle_endtag(self, tag: str) -> None:
        for index in range(len(self._open) - 1, 0, -1):
            if self._open[index][0] == tag:
                self._close(index)
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self._hidden:
            self._text.append(data)
            if self._links:
                self.linked[self._open[-1][1]] += len(data)


@cache
def _name_features(tag: str, words: str) -> tuple[str, ...]:
    return (f"tag {tag}", *sorted({f"word {word.lower().removesuffix('s')}" for word in _NAME_WORDS.findall(words)}))


def _share(size: int, linked: int) -> str:
    return "none" if not linked else "some" if linked < 0.5 * size else "most"


def _text_features(tag: str, size: int, linked: int, size_below: int, linked_below: int) -> tuple[str, ...]:
    length = next((str(limit) for limit in (0, 25, 80, 250) if size <= limit), "more")
    share = _share(size, linked)
    return (f"length {length}", f"links {share}", f"{tag} with links {share}",
            f"{tag} around links {_share(size_below, linked_below)}")


class Forest:
    """The element trees of several pages as arrays, level by level."""

    def __init__(self, pages: list[Page]):
        sizes = [len(page.parents) for page in pages]
        self.first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.parent = np.concatenate([np.array(page.parents) + first for page, first in zip(pages, self.first)]
                                     or [np.zeros(0, np.int64)])
        depths: list[int] = []
        self.features: list[tuple[str, ...]] = []
        for page in pages:
            own, depth = [0] * len(page.parents), [0] * len(page.parents)
            for node, text in page.blocks:
                own[node] += len(text)
            for node in range(1, len(depth)):
                depth[node] = depth[page.parents[node]] + 1
            depths += depth
            below, linked_below = own.copy(), page.linked.copy()
            for node in range(len(depth) - 1, 0, -1):
                below[page.parents[node]] += below[node]
                linked_below[page.parents[node]] += linked_below[node]
            self.features += [_name_features(*name) + _text_features(name[0], *sizes) for name, *sizes in zip(
                page.names, own, page.linked, below, linked_below, strict=True)]
        depth = np.array(depths, np.int64)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])[1:] if len(order) else []

    def infer(self, evidence: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node's probability of being content, and the expected number of each parent-child pair.

        ``evidence`` is a node's own log odds, ``link`` the log potential by parent's and child's state.
        """
        below = np.stack([np.zeros(len(evidence)), evidence], 1)
        message = np.zeros_like(below)
        for nodes in reversed(self.levels):
            message[nodes] = np.logaddexp.reduce(link + below[nodes, None, :], axis=2)
            np.add.at(below, self.parent[nodes], message[nodes])
        belief, pairs = below, np.zeros((2, 2))
        for nodes in self.levels:
            without = belief[self.parent[nodes]] - message[nodes]
            joint = link + without[:, :, None] + belief[nodes, None, :]
            belief[nodes] = np.logaddexp.reduce(joint, axis=1)
            pairs += np.exp(joint - np.logaddexp.reduce(joint, axis=(1, 2))[:, None, None]).sum(0)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700))), pairs


def learn(pages: list[str]) -> tuple[dict[str, float], np.ndarray]:
    """Feature weights and parent-child potentials that make the pages' labels likeliest."""
    parsed = [Page(html) for html in pages]
    forest = Forest(parsed)
    labels = np.concatenate([np.array(page.labels) for page in parsed])
    names = {name: i for i, name in enumerate(sorted({x for row in forest.features for x in row}))}
    node = np.repeat(np.arange(len(labels)), [len(row) for row in forest.features])
    feature = np.array([names[x] for row in forest.features for x in row])
    weights, link = np.zeros(len(names)), np.zeros((2, 2))
    seen = np.zeros((2, 2))
    children = np.concatenate(forest.levels)
    np.add.at(seen, (labels[forest.parent[children]].astype(int), labels[children].astype(int)), 1)
    squares, link_squares = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(TRAINING_STEPS):
        share, pairs = forest.infer(np.bincount(node, weights[feature], len(labels)), link)
        slope = np.bincount(feature, (labels - share)[node], len(names)) - 0.3 * weights
        link_slope = seen - pairs - 0.3 * link
        squares += slope**2
        link_squares += link_slope**2
        weights += 0.5 * slope / np.sqrt(squares)
        link += 0.5 * link_slope / np.sqrt(link_squares)
    return {name: float(weights[i]) for name, i in names.items()}, link


def main_texts(pages: list[str], weights: dict[str, float], link: np.ndarray) -> list[str]:
    """The article of each page: its content blocks, with an empty line between them."""
    parsed = [Page(html) for html in pages]
    forest = Forest(parsed)
    scores: dict[tuple[str, ...], float] = {}
    for row in set(forest.features):
        scores[row] = sum(weights.get(name, 0.0) for name in row)
    content = forest.infer(np.array([scores[row] for row in forest.features]), link)[0] > 0.5
    return ["\n\n".join(text for node, text in page.blocks if content[first + node])
            for page, first in zip(parsed, forest.first.tolist())]


def extract_main_text(pages: DataFrame, training_pages: list[str] | None = None) -> DataFrame:
    """Main text of every page: ``page_id``, ``url`` and ``text``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Menus, headers, footers, sidebars, notices,
    adverts, forms and reader comments are left out, as are scripts, styles and markup.
    Character references are decoded, white space within a block is one space, and blocks are
    joined by an empty line. A null or empty page, or one without an article, gives an empty
    text. Pages are independent, so repeated rows are fine; other columns are ignored.

    ``training_pages`` are pages whose article elements, and those around them, have the attribute ``data-content``; by
    default the library's own layouts.
    """
    weights, link = learn(training_pages or labelled_pages())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            texts = main_texts([html or "" for html in batch.column("html").to_pylist()], weights, link)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages and its length in characters."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
