"""Token counts that follow edits without encoding the whole text again.

A document is kept as a segment tree whose leaves are runs of pre-tokens. An
edit finds the leaves it touches from the subtree sums, encodes only those and
the context that their borders depend on, and updates the sums above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import whole_text

#: Least characters in a leaf.
LEAF = 256

#: How byte-pair vocabularies of this family split a text before encoding it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A single space between two other characters always starts a pre-token, whatever lies around it.
_LEAF = re.compile(rf".{{{LEAF},}}?\S(?= \S)|.+", re.S)

EDITS = "array<struct<start: int, removed: int, inserted: string>>"


@lru_cache(maxsize=2)
def token_counter(ranks_file: str) -> Callable[[str], int]:
    """Counts tokens of a text with the byte-pair ranks in ``ranks_file``."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    encoding = tiktoken.Encoding("counts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


class CountTree:
    """A text in leaves, with sums of characters and tokens over every subtree."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self._count = count
        self.leaves = _LEAF.findall(text) or [""]
        self.encoded = len(text)
        self._size = 1 << (len(self.leaves) - 1).bit_length()
        self._chars, self._tokens = [0] * (2 * self._size), [0] * (2 * self._size)
        for k, leaf in enumerate(self.leaves):
            self._chars[self._size + k], self._tokens[self._size + k] = len(leaf), count(leaf)
        for node in range(self._size - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self._chars[node] = self._chars[2 * node] + self._chars[2 * node + 1]
        self._tokens[node] = self._tokens[2 * node] + self._tokens[2 * node + 1]

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds character ``position`` and where the leaf begins."""
        node, begin = 1, 0
        while node < self._size:
            node *= 2
            if position - begin >= self._chars[node] and self._chars[node + 1]:
                begin += self._chars[node]
                node += 1
        return node - self._size, begin

    def _set(self, leaf: int, text: str) -> None:
        node = self._size + leaf
        self.leaves[leaf] = text
        self._chars[node], self._tokens[node] = len(text), self._count(text) if text else 0
        while node > 1:
            node //= 2
            self._sum(node)

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` by ``inserted``; ranges beyond the text are cut to it."""
        total = self._chars[1]
        start = min(max(start, 0), total)
        end = min(start + max(removed, 0), total)
        # A border stays one only while the characters next to it stay.
        first, begin = self._find(max(start - 2, 0))
        last, _ = self._find(min(end, max(total - 1, 0)))
        old = "".join(self.leaves[first : last + 1])
        new = old[: start - begin] + inserted + old[end - begin :]
        self.encoded += len(new)
        parts = _LEAF.findall(new)
        room = last - first + 1
        parts = parts[: room - 1] + ["".join(parts[room - 1 :])]
        for k in range(room):
            self._set(first + k, parts[k] if k < len(parts) else "")


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Token counts of each document before and after its edits.

    ``docs`` has doc_id, text and ``edits``, an array of (start, removed,
    inserted) applied in order, each to the text that the ones before left.
    Returns doc_id, n_tokens, n_chars, edited_tokens, edited_chars and
    ``encoded_chars``, the characters encoded for the edits. Null texts count
    as empty, null edits as none, and a null insertion as deletion.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = token_counter(ranks_file)
        for batch in batches:
            rows = []
            for text, edits in zip(batch["text"], batch["edits"]):
                tree = CountTree(text, counter)
                before = tree.tokens
                for edit in edits:
                    tree.edit(int(edit["start"]), int(edit["removed"]), edit["inserted"])
                rows.append((before, len(text), tree.tokens, tree._chars[1], tree.encoded - len(text)))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_chars", "edited_tokens", "edited_chars", "encoded_chars"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    known = docs.select("doc_id", whole_text().alias("text"), F.col("edits").cast(EDITS).alias("edits"))
    filled = "named_struct('start', ifnull(e.start, 0), 'removed', ifnull(e.removed, 0), 'inserted', ifnull(e.inserted, ''))"
    rows = known.withColumn("edits", F.expr(f"transform(array_compact(ifnull(edits, array())), e -> {filled})"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInPandas(
        count,
        f"doc_id {kind}, n_tokens bigint, n_chars bigint, edited_tokens bigint, edited_chars bigint, encoded_chars bigint",
    )
