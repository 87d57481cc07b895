"""Main text of web pages by message passing over the document tree.

Every block of a page is clutter, content, or a frame that holds the content and
other things. What it looks like (tag, class names, length, links) speaks for one
of these states, and so does the state of the block around it. These potentials are learned by counting on labelled
pages. On a new page, sum-product messages run from the leaves up and from the
root down, which gives each block's exact probability of being content given the
whole page; runs of text above one half are the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.html_samples import sample_pages
from grantlake.llm.html_tree import Node, parse


def _features(node: Node) -> list[str]:
    if node.tag == "#text":
        size = len(node.text)
        return [f"length {size.bit_length() // 2}", f"links {4 * node.linked // max(size, 1)}"]
    return [f"tag {node.tag}", *(f"name {n}" for n in set(node.names))]


CLUTTER, CONTENT, FRAME = STATES = (0, 1, 2)


def _states(nodes: list[Node], main: set[str]) -> list[int]:
    """The state of every node of a labelled page.

    Blocks with main text below them are content from the innermost one that
    holds all of it downwards, and frames above that one.
    """
    held = [int(n.tag == "#text" and n.text in main) for n in nodes]
    total = sum(held)
    for k in range(len(nodes) - 1, 0, -1):
        held[nodes[k].parent] += held[k]
    outer = {nodes[k].parent for k in range(1, len(nodes)) if held[k] == total and nodes[k].tag != "#text"}
    return [CLUTTER if not h else FRAME if k in outer else CONTENT for k, h in enumerate(held)]


@dataclass(frozen=True)
class LayoutModel:
    """``looks[feature][state]`` in logarithms, and ``steps[is text][parent state][state]`` as probabilities."""

    looks: dict[str, list[float]]
    steps: tuple[tuple[tuple[float, ...], ...], ...]

    def marginals(self, nodes: list[Node]) -> list[list[float]]:
        """Probability of each state for every node."""
        below = []  # potentials from a node's own looks and, as messages arrive, from everything under it
        for node in nodes:
            known = [self.looks[f] for f in _features(node) if f in self.looks]
            below.append(_scaled([exp(sum(look[s] for look in known)) for s in STATES]))
        upward = [(1.0, 1.0, 1.0)] * len(nodes)
        for k in range(len(nodes) - 1, 0, -1):
            a, b, c = below[k]
            upward[k] = tuple(row[0] * a + row[1] * b + row[2] * c for row in self.steps[nodes[k].tag == "#text"])
            over = below[nodes[k].parent]
            below[nodes[k].parent] = _scaled([x * m for x, m in zip(over, upward[k])])
        full = below[:]
        for k in range(1, len(nodes)):
            # What the rest of the page says about the parent is its belief without this node's own message.
            a, b, c = (x / m for x, m in zip(full[nodes[k].parent], upward[k]))
            p, q, r = self.steps[nodes[k].tag == "#text"]
            full[k] = _scaled([x * (a * p[s] + b * q[s] + c * r[s]) for s, x in enumerate(below[k])])
        return full


def _scaled(values: list[float]) -> list[float]:
    """The values with sum 1 and none quite zero, so that long products neither vanish nor divide by nothing."""
    total = sum(values)
    return [max(v / total, 1e-60) for v in values]


def learn(pages: Iterable[tuple[str, str]], passes: int = 8, rate: float = 0.3) -> LayoutModel:
    """Learn from (html, main text) pages; the main text has one line for each block.

    Potentials start from counts. Blocks of one page are alike, which counting
    takes for independent evidence, so a few passes then move every look towards
    the true states and away from the marginals that messages give. All pages
    are held in memory: a few thousand are plenty.
    """
    looks = [Counter() for _ in STATES]
    totals = [[2.0] * len(STATES) for _ in range(2)]
    steps = [[[0.01] * len(STATES) for _ in STATES] for _ in range(2)]
    parsed = [(parse(page), set(text.split("\n"))) for page, text in pages]
    labelled = [(nodes, _states(nodes, main)) for nodes, main in parsed]
    for nodes, states in labelled:
        for node, state in zip(nodes, states):
            leaf = int(node.tag == "#text")
            looks[state].update(_features(node))
            totals[leaf][state] += 1
            if node.parent >= 0:
                steps[leaf][states[node.parent]][state] += 1
    found = {}
    for feature in sorted(set().union(*looks)):
        total = totals[feature.startswith(("length", "links"))]
        found[feature] = [log((looks[s][feature] + 0.5) / total[s]) for s in STATES]
    rows = tuple(tuple(tuple(x / sum(row) for x in row) for row in step) for step in steps)
    model = LayoutModel(found, rows)
    for _ in range(passes):
        for nodes, states in labelled:
            for node, state, belief in zip(nodes, states, model.marginals(nodes)):
                for feature in _features(node):
                    for s in STATES:
                        found[feature][s] += rate * ((s == state) - belief[s])
    return model


@lru_cache(maxsize=1)
def default_model() -> LayoutModel:
    """The layout learned from the built-in sample pages."""
    return learn(sample_pages())


def main_text(page: str, model: LayoutModel) -> str:
    """Content blocks in page order, one on each line; empty if there are none."""
    nodes = parse(page)
    likely = model.marginals(nodes)
    return "\n".join(n.text for n, p in zip(nodes, likely) if n.tag == "#text" and p[CONTENT] > 0.5)


def extract_main_text(pages: DataFrame, model: LayoutModel | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page has an empty text. Rows that repeat are
    extracted again; an empty table gives an empty result.
    """
    layout = model or default_model()

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, layout) for p in pages], dtype=object)

    found = pages.select("page_id", "url", text(F.coalesce("html", F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
