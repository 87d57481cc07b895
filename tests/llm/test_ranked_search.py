"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from grantlake.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_search(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for _, _, n in counts)
    held = Counter(t for _, c, _ in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in wanted}
        scored = []
        for doc, c, n in counts:
            m = 100 - 90 + 90 * n * n_docs // n_terms
            scored.append((sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items() if c[t]), doc))
        best = sorted((-s, doc is None, doc) for s, doc in scored if s > 0)[:k]
        rows += [(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(best, 1)]
    return sorted(rows, key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("block_terms", [4096, 50])
def test_results_equal_scoring_everything(spark, sf_small, small_docs, block_terms):
    items = spark.read.parquet(os.path.join(sf_small, "benchmark.parquet"))
    if block_terms < 100:  # several blocks, of one or two items each
        items = items.filter("item_id < 4")
    expected = plain_search(small_docs.select("doc_id", "text").collect(), items.collect())
    assert found(search(small_docs, items, block_terms=block_terms)) == expected


def test_odd_rows(spark, odd_docs, no_docs):
    # Made up: shared ids, missing texts, one item of more than 64 terms, ties and unknown words.
    many = " ".join(f"w{k}" for k in range(90)) + " naïve katze"
    rows = [(1, "THE cat!"), (1, "dog"), (2, None), (3, ""), (None, "hund-und_katze"), (4, "nowhere"), (5, many), (6, "x"), (6, "x")]
    items = spark.createDataFrame(rows, "item_id int, text string")
    docs = odd_docs.select("doc_id", "text").collect()
    result = search(odd_docs, items)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert found(result) == plain_search(docs, rows)
    assert found(search(odd_docs, items, k=1)) == plain_search(docs, rows, 1)
    assert search(no_docs, items).count() == 0 and search(odd_docs, items.limit(0)).count() == 0
