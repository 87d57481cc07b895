"""The best-matching documents for each text of a query set, by shared terms.

A first pass over the documents keeps, per document, its length and how often it
has each term of the queries; what a term weighs follows from the whole table. The
second pass ranks. For a query, documents are grouped by the mask of the terms they
have. A mask tells the highest score that any of its documents can reach, so masks
are evaluated from the highest down, and the rest is left out once even its highest
score is below the results already found. Each task hands on its own best documents
per query, and the best of these are the result.

Queries are taken in blocks with a bounded number of terms, so any number of them
can be asked. Every block reads the documents once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import materialize, whole_text
from grantlake.operators.topk import top_k_per_group

#: ASCII characters that end a term: all but letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Byte table that lower-cases A-Z and turns the characters of BREAKS into spaces.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Distinct terms in a block of queries, unless one query alone has more.
BLOCK_TERMS = 4096

#: Documents whose term counts a task holds in one table.
BLOCK_DOCUMENTS = 1024

#: Stands in for a missing document id, which comes after all others.
NO_ID = 2**63 - 1


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def distinct_terms(column: str) -> Column:
    """The terms of a text, each once."""
    lower = F.translate(whole_text(column), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.array_distinct(F.split(lower, BREAKS)), lambda t: t != "")


@dataclass
class QueryBlock:
    """Queries by their ids, with the numbers of their terms; ``terms`` holds every term once."""

    ids: list
    queries: list[np.ndarray]
    terms: dict[bytes, int]


def query_blocks(items: DataFrame, block_terms: int = BLOCK_TERMS) -> Iterator[QueryBlock]:
    """The queries in ``items`` (item_id, text), in blocks of at most ``block_terms`` terms."""
    terms = items.select("item_id", F.explode(distinct_terms("text")).alias("term"))
    block = QueryBlock([], [], {})
    for item, found in terms.groupBy("item_id").agg(F.sort_array(F.collect_set("term"))).toLocalIterator():
        keys = [t.encode("utf-8", "surrogatepass") for t in found]
        if block.ids and len(block.terms) + len(keys) > block_terms:
            yield block
            block = QueryBlock([], [], {})
        block.ids.append(item)
        block.queries.append(np.array([block.terms.setdefault(t, len(block.terms)) for t in keys]))
    if block.ids:
        yield block


def count_query_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """(doc_id, size, terms, counts): each document's number of terms, and those of ``terms`` it has."""

    @F.pandas_udf("size bigint, terms array<int>, counts array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = terms_of(text)
                counts = Counter(words)
                found = [t for t in counts if t in terms]
                rows.append((len(words), [terms[t] for t in found], [counts[t] for t in found]))
            yield pd.DataFrame(rows, columns=["size", "terms", "counts"])

    counted = docs.select(F.coalesce(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id"), count(whole_text()).alias("found"))
    return counted.select("doc_id", "found.*")


@dataclass
class Weights:
    """What the whole table says: number of documents and terms, and per query term its weight and highest part of a score."""

    documents: int
    all_terms: int
    weight: np.ndarray
    highest: np.ndarray

    def norms(self, sizes) -> np.ndarray:
        """Length part of the score: 100 for a document of average length."""
        return np.array([10 + 90 * int(n) * self.documents // self.all_terms for n in sizes], dtype=np.int64)


def term_parts(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Between 0 and a million, more for a term that occurs more often in a shorter document."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * norms)


def weigh(counted: DataFrame, n_terms: int) -> Weights:
    some = counted.filter("size > 0")
    total = some.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.min("size"), F.lit(0))).first()
    each = some.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms")
    held, most = np.zeros(n_terms, dtype=np.int64), np.zeros(n_terms, dtype=np.int64)
    # One row per term of the block.
    for term, documents, highest in each.agg(F.count("*"), F.max("t.counts")).collect():
        held[term], most[term] = documents, highest
    weight = [math.floor(1000 * math.log((2 * total[0] + 2) / (2 * int(df) + 1))) for df in held]
    found = Weights(total[0], total[1], np.array(weight, dtype=np.int64), most)
    if total[0]:
        found.highest = found.weight * term_parts(most, found.norms([total[2]]))
    return found


def by_mask(present: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """Highest possible score per document: rows of ``present`` with equal masks are summed once."""
    bits = np.packbits(present, axis=1)
    words = np.zeros((len(bits), -(-bits.shape[1] // 8) * 8), dtype=np.uint8)
    words[:, : bits.shape[1]] = bits
    masks = words.view(np.uint64 if words.shape[1] == 8 else f"V{words.shape[1]}")[:, 0]
    _, first, group = np.unique(masks, return_index=True, return_inverse=True)
    return (present[first] @ highest)[group]


class Leaders:
    """The ``k`` best documents of every query so far."""

    def __init__(self, queries: list[np.ndarray], weights: Weights, k: int):
        self.queries, self.weights, self.k = queries, weights, k
        self.scores = [np.empty(0, dtype=np.int64) for _ in queries]
        self.docs = [np.empty(0, dtype=np.int64) for _ in queries]

    def _keep_best(self, q: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.r_[self.docs[q], docs], np.r_[self.scores[q], scores]
        best = np.lexsort((docs, -scores))[: self.k]
        self.docs[q], self.scores[q] = docs[best], scores[best]

    def add(self, docs: np.ndarray, norms: np.ndarray, counts: np.ndarray) -> None:
        """Rank documents, given how often each has each term (one row per document)."""
        for q, terms in enumerate(self.queries):
            table = counts[:, terms]
            possible = by_mask(table > 0, self.weights.highest[terms])
            order = np.argsort(-possible, kind="stable")
            at, step = 0, 4 * self.k
            while at < len(order):
                # A document that can only tie may still win by its id.
                least = self.scores[q][-1] if len(self.scores[q]) == self.k else 1
                some = order[at : at + step]
                some = some[possible[some] >= least]
                if not len(some):
                    break
                parts = term_parts(table[some].astype(np.int64), norms[some, None])
                scores = parts @ self.weights.weight[terms]
                self._keep_best(q, docs[some][scores > 0], scores[scores > 0])
                at, step = at + step, 2 * step


def _count_table(rows: pd.DataFrame, n_terms: int) -> np.ndarray:
    table = np.zeros((len(rows), n_terms), dtype=np.int32)
    at = np.repeat(np.arange(len(rows)), rows["terms"].map(len))
    table[at, np.concatenate([*rows["terms"], []]).astype(int)] = np.concatenate([*rows["counts"], []])
    return table


def _search_block(docs: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    counted = materialize(count_query_terms(docs, block.terms), "term-counts")
    weights, queries, n_terms = weigh(counted, len(block.terms)), block.queries, len(block.terms)

    def leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Leaders(queries, weights, k)
        for b in batches:
            for start in range(0, len(b), BLOCK_DOCUMENTS):
                rows = b.iloc[start : start + BLOCK_DOCUMENTS]
                best.add(rows["doc_id"].to_numpy(), weights.norms(rows["size"]), _count_table(rows, n_terms))
        sizes = [len(d) for d in best.docs]
        yield pd.DataFrame({
            "query": np.repeat(np.arange(len(sizes)), sizes),
            "doc_id": np.concatenate(best.docs), "score": np.concatenate(best.scores),
        })

    found = counted.filter("size > 0").mapInPandas(leaders, "query int, doc_id bigint, score bigint")
    order = [F.desc("score"), F.asc("doc_id")]
    ranked = top_k_per_group(found, ["query"], order, k, ["doc_id"], "rank")
    return ranked.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every item with a score above 0.

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII;
    only A-Z are lower-cased. Equal scores are ranked by ascending id, a missing id
    last. ``doc_id`` is a whole number. A null or blank text has no terms, so it
    neither matches nor counts as a document. A repeated document is ranked each
    time it occurs. Rows that share an item_id are one item with the terms of all.
    An empty table on either side gives an empty result.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    results = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")]
    for block in query_blocks(items, block_terms):
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query int, item_id {kind}")
        found = _search_block(docs, block, k).join(F.broadcast(names), "query")
        results.append(materialize(found.select("item_id", "rank", "doc_id", "score"), "search-results"))
    return reduce(DataFrame.union, results[1:] or results)
