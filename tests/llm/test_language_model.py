"""Elias-Fano search and the n-gram model against plain counts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from grantlake.llm import ngram_model, queries
from grantlake.llm.elias_fano import EliasFano, encode


@pytest.mark.parametrize("count, limit", [(0, 10), (1, 10), (900, 1000), (50_000, 1 << 62), (5000, 1 << 20)])
def test_search_equals_binary_search(count, limit):
    draw = np.random.default_rng(count)
    values = np.unique(draw.integers(0, limit, count))
    asked = np.concatenate((values, draw.integers(0, limit, 500)))
    places = {int(v): k for k, v in enumerate(values)}
    assert EliasFano(encode(values)).find(asked).tolist() == [places.get(int(v), -1) for v in asked]


def plain_score(texts: list[str | None], text: str | None, order: int) -> float:
    """The model's formula over plain dictionaries of all n-grams."""
    words = [ngram_model.tokens_of(t or "") for t in texts]
    grams = Counter(
        tuple([ngram_model.END, *w][i:j]) for w in words for i in range(len(w)) for j in range(i + 2, min(i + order, len(w) + 1) + 1)
    )
    singles = Counter(x for w in words for x in w)
    for word, n in singles.items():
        grams[(word,)] = n
    successors = Counter(g[:-1] for g in grams if len(g) > 1)
    total, asked = 0.0, [ngram_model.END] + ngram_model.tokens_of(text or "")
    for i in range(1, len(asked)):
        p = (singles[asked[i]] + 1) / (sum(singles.values()) + len(singles) + 1)
        for size in range(1, min(order, i + 1)):
            context = tuple(asked[i - size : i])
            if successors[context]:
                held = max(grams[(*context, asked[i])] - ngram_model.DISCOUNT, 0)
                p = (held + ngram_model.DISCOUNT * successors[context] * p) / grams[context]
        total += math.log10(p)
    return total


@pytest.mark.parametrize("order", [2, 3, 4])
@pytest.mark.parametrize("section", [7, 2_000_000])
def test_scores_equal_plain_counts(spark, order, section):
    """Also where frequent words have their successors in several sections."""
    texts = ["a b a b c", "A b a b d", "a b", "", "c c c d", None, "a c a d a a b e", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    model = ngram_model.train(docs, order, section)
    assert bool(model.split) == (section == 7)
    asked = [*texts, "a b e", "new a b new", "d a c", "b"]
    rows = [ngram_model.tokens_of(t or "") for t in asked]
    p = ngram_model.Scorer(model).log_probabilities(rows)[2]
    found = np.add.reduceat(p, np.cumsum([0, *map(len, rows)])[:-1])
    assert found.tolist() == pytest.approx([plain_score(texts, t, order) for t in asked], abs=2e-3)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_probabilities(spark, order):
    texts = ["a b a b c", "A b a b d", "a b", "", "c c c d", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    model = ngram_model.train(docs, order)
    counts = Counter(w for t in texts for w in ngram_model.tokens_of(t or ""))
    assert (model.tokens, model.vocabulary) == (sum(counts.values()), len(counts))
    for row in ngram_model.score(docs, model).collect():
        words = ngram_model.tokens_of(texts[row["doc_id"]] or "")
        base = sum(math.log10((counts[w] + 1) / (model.tokens + model.vocabulary + 1)) for w in words)
        assert row["base_score"] == pytest.approx(base) and row["n_tokens"] == row["n_known"] == len(words)
        assert row["score"] == pytest.approx(base) if order == 1 else row["score"] < 0
    # Whatever the context, the probabilities of all words and of one unknown word add up to one.
    for context in ("", "a", "a b", "zz", "c c"):
        last = sorted(counts) + [b"unknown"]
        extended = [(k, f"{context} {w.decode()}" if w != ngram_model.END else context) for k, w in enumerate(last)]
        with_next = ngram_model.score(spark.createDataFrame(extended, "doc_id int, text string"), model).collect()
        end = {r["doc_id"]: r["score"] for r in with_next}[last.index(ngram_model.END)]
        assert end < 0
        blocks = [[*ngram_model.tokens_of(context)[:-1], w] for w in last]
        _, _, p = ngram_model.Scorer(model).log_probabilities(blocks)
        ends = np.cumsum([len(b) for b in blocks]) - 1
        assert (10 ** p[ends]).sum() == pytest.approx(1, abs=1e-3)


def test_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(1, "red fox"), (2, "blue jay")], "doc_id int, text string")
    rows = ngram_model.score(docs, ngram_model.train(docs)).collect()
    assert all(r["score"] > r["base_score"] + 0.5 for r in rows)


def test_document_scores_use_two_words_of_context(spark, tmp_path):
    texts = ["a x b", "c x d"] * 30 + ["a x d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scores = {r["doc_id"]: r["score"] for r in queries.language_model_scores(spark, str(tmp_path)).collect()}
    assert scores[0] > scores[60] + 0.5


def test_odd_rows_and_held_out_gain(odd_docs, no_docs, small_docs):
    model = ngram_model.train(odd_docs)
    assert ngram_model.score(odd_docs, model).filter("score < 0").count() == 10
    empty = ngram_model.train(no_docs)
    assert empty.tokens == 0 and ngram_model.score(odd_docs, empty).filter("score = 0").count() == 10
    model = ngram_model.train(small_docs.filter("doc_id % 5 > 0"))
    held = ngram_model.score(small_docs.filter("doc_id % 5 = 0"), model).selectExpr("sum(score)", "sum(base_score)")
    score, base = held.first()
    assert score > base
