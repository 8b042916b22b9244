"""Extract the main text of web pages with a tree-structured graphical model.

The block elements of a page form a tree. Each node is main text, clutter, or only
frames the page; the top of a piece of clutter has a label of its own, as it may stand
anywhere. What a node looks like (tag, words of its class and id, text
length, share of links) gives its own potential, and a table of parent and child
labels ties it to its parent. On a tree, sum-product messages passed up to the root
and down again give each node's exact marginal. Blocks of nodes that are main text
with a chance of one half or more are kept.

All potentials are learned from labelled pages.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from html import unescape
from operator import mul, truediv

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.llm.labelled import logistic_fit
from marginkit.llm.labelled_pages import labelled_pages
from marginkit.llm.tables import on_batches

#: Labels of a node: frame of the page, main text, the top of a piece of clutter, and what lies within it.
LABELS = FRAME, MAIN, CLUTTER, WITHIN = range(4)

#: Elements within a line; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold anything, and those whose content is not text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("head script style noscript template svg iframe object textarea select button title".split())
RAW = frozenset("script style textarea title".split())
#: Elements that an opening tag of the same group ends.
_GROUPS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

# A quote opens a value only right after an equals sign; elsewhere it is a sign like others.
_VALUE = r"\s*+(?:\"[^\"]*+\"|'[^']*+')?+"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|={_VALUE})*+)>|<[!?][^>]*>|<[/a-zA-Z!?][^<>]*\Z", re.DOTALL
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_MARKED = re.compile(r"data-main=\"([01])\"")


@dataclass
class Node:
    parent: int
    tag: str
    names: tuple[str, ...] = ()
    marked: str = ""
    chars: int = 0
    linked: int = 0


@dataclass
class Page:
    """Block elements in page order, each after its parent, and the blocks of text with their nodes."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "root")])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """Read a page, well formed or not: open elements end with their parents or with the page."""
    page = Page()
    opened: list[tuple[str, int]] = [("root", 0)]
    pieces: list[str] = []
    silent, links, at = 0, 0, 0

    def flush() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            page.blocks.append((opened[-1][1], text))

    def close(depth: int) -> None:
        nonlocal silent, links
        if any(tag not in INLINE for tag, _ in opened[depth:]):
            flush()
        for tag, _ in opened[depth:]:
            silent -= tag in SILENT
            links -= tag == "a"
        del opened[depth:]

    def text(until: int) -> None:
        if until > at and not silent:
            piece = unescape(html[at:until])
            pieces.append(piece)
            node, size = page.nodes[opened[-1][1]], len(piece.strip())
            node.chars += size
            node.linked += size if links else 0

    while (found := _TAG.search(html, at)) is not None:
        text(found.start())
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == tag), 0)
            if depth:
                close(depth)
            continue
        if tag == "br":
            pieces.append(" ")
        if tag not in INLINE:
            ends = _GROUPS.get(tag, ())
            for i in range(len(opened) - 1, 0, -1):
                if opened[i][0] in ends or opened[i][0] == "p":
                    close(i)
                    break
                if opened[i][0] not in INLINE and opened[i][0] not in ends:
                    break
            flush()
        if tag in VOID:
            continue
        node = opened[-1][1]
        if tag not in INLINE:
            names = {w for m in _NAMES.finditer(found[3]) for w in re.split(r"[\W_\d]+", (m[1] or m[2] or m[3] or "").lower()) if w}
            marked = _MARKED.search(found[3])
            page.nodes.append(Node(node, tag, tuple(sorted(names)), marked[1] if marked else ""))
            node = len(page.nodes) - 1
        opened.append((tag, node))
        silent += tag in SILENT
        links += tag == "a"
        if tag in RAW:
            end = re.compile(rf"</{tag}", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
    text(len(html))
    flush()
    return page


def looks(node: Node) -> list[str]:
    """Features of a node by itself. Names count without a plural ending."""
    size = "none" if not node.chars else "short" if node.chars < 60 else "long"
    return [f"<{node.tag}>", f"text {size}", f"links {node.linked * 2 > node.chars}", *{name.removesuffix("s") for name in node.names}]


@dataclass(frozen=True)
class PageModel:
    """Weights of each feature for each label, and how labels of parent and child go together."""

    weights: dict[str, tuple[float, ...]]
    ties: tuple[tuple[float, ...], ...]

    def closest(self, feature: str) -> str:
        """The feature, or the longest known name of five letters or more that it begins with."""
        if feature in self.weights or feature.startswith("<"):
            return feature
        return next((feature[:n] for n in range(len(feature) - 1, 4, -1) if feature[:n] in self.weights), feature)

    def chances(self, node: Node) -> list[float]:
        """Chance of each label from the node's own features."""
        known = [self.weights[x] for x in map(self.closest, ("", *looks(node))) if x in self.weights]
        return _shares([1 / (1 + math.exp(-max(-12.0, min(12.0, sum(w[label] for w in known))))) for label in LABELS])

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Chance of each node to be main text, by messages up and down the tree."""
        belief = [self.chances(node) for node in nodes]
        belief[0] = [float(label == FRAME) for label in LABELS]
        up = [[1.0] * len(LABELS)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            up[i] = _shares([sum(map(mul, tie, belief[i])) for tie in self.ties])
            parent = nodes[i].parent
            belief[parent] = _shares(list(map(mul, belief[parent], up[i])))
        turned = list(zip(*self.ties, strict=True))
        for i in range(1, len(nodes)):
            above = list(map(truediv, belief[nodes[i].parent], up[i]))
            down = [sum(map(mul, tie, above)) for tie in turned]
            belief[i] = _shares(list(map(mul, belief[i], down)))
        return [x[MAIN] for x in belief]

    def text(self, html: str | None) -> str:
        page = parse(html or "")
        main = self.marginals(page.nodes)
        return "\n\n".join(block for node, block in page.blocks if main[node] >= 0.5)


def _shares(values: list[float]) -> list[float]:
    total = sum(values)
    return [max(x / total, 1e-12) for x in values]


def train(pages: list[str] | None = None) -> PageModel:
    """Learn from pages whose main text and clutter are marked.

    A logistic regression for each label weighs the features. A tie is how much more
    often two labels meet as parent and child than by chance.
    """
    described, labels, pairs = [], [], np.full((len(LABELS), len(LABELS)), 0.5)
    for html in labelled_pages() if pages is None else pages:
        nodes = parse(html).nodes
        own = [FRAME]
        for node in nodes[1:]:
            above = own[node.parent]
            own.append({"1": MAIN, "0": CLUTTER}.get(node.marked, WITHIN if above == CLUTTER else above))
            pairs[own[node.parent], own[-1]] += 1
        described += [looks(node) for node in nodes[1:]]
        labels += own[1:]
    names = sorted({x for features in described for x in features})
    place = {name: i for i, name in enumerate(names)}
    x, y = np.zeros((len(labels), len(names))), np.array(labels)
    for row, features in zip(x, described, strict=True):
        row[[place[f] for f in features]] = 1
    fitted = np.array([logistic_fit(x, (y == label).astype(float), penalty=1e-5) for label in LABELS])
    chance = pairs.sum(axis=1, keepdims=True) * pairs.sum(axis=0) / pairs.sum()
    return PageModel(
        {name: tuple(w) for name, w in zip([*names, ""], fitted.T.tolist(), strict=True)},
        tuple(map(tuple, (pairs / chance).tolist())),
    )


def main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every page.

    Blocks are trimmed, hold single spaces and are joined by an empty line. Null and
    empty pages, and pages without main text, have an empty text.
    """
    learned = model or train()
    extract = on_batches(lambda htmls: pd.Series([learned.text(h) for h in htmls], dtype=object), "string")
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
