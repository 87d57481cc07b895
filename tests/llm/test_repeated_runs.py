"""Repeating stretches against a search of all periods."""

from __future__ import annotations

import hashlib
import random

from grantlake.llm.repeated_runs import find_runs, repeated_runs, run_report


def plain_runs(words, least=6, copies=4):
    """Try every period; keep maximal stretches that no smaller period explains."""
    found, n = [], len(words)
    for q in range(1, n // copies + 1):
        k = q
        while k < n:
            end = k
            while end < n and words[end] == words[end - q]:
                end += 1
            start, length = k - q, end - k + q
            smaller = any(words[start + p : end] == words[start : end - p] for p in range(1, q))
            if end > k and length >= max(least, copies * q) and not smaller:
                found.append((start, length, q))
            k = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def as_tuples(runs):
    return [tuple(r) for r in runs.tolist()]


def test_runs_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 5])) for _ in range(draw.randint(0, 70))]
        for _ in range(draw.randint(0, 3)):
            if words:
                a = draw.randrange(len(words))
                p = draw.randint(1, 1 + (len(words) - a) // 4)
                for k in range(a, draw.randint(a, len(words))):
                    words[k] = words[a + (k - a) % p]
        assert as_tuples(find_runs(words)) == plain_runs(words)
        assert as_tuples(find_runs(words, 3, 3)) == plain_runs(words, 3, 3)


def test_long_texts_of_few_words_take_linear_memory():
    assert as_tuples(find_runs(["a"] * 300_000)) == [(0, 300_000, 1)]
    period = ["a"] * 9 + ["b"]
    runs = as_tuples(find_runs(period * 20_000))
    assert (0, 200_000, 10) in runs and len(runs) == 20_001


def test_report_of_odd_documents(spark, odd_docs, no_docs):
    # Made up: a phrase that comes five times, inside other words.
    rows = [(1, "so it was\tno no way no no way no\nno way no no way no no way at all"), (2, "a a a a a"), (3, "x x x x x x y y y y y y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    report = {r["doc_id"]: r for r in run_report(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(report[1])[1:6] == (1, 3, 15, 3, 5000)
    assert report[1]["runs_sha256"] == sha("3,15,3\n") and report[1]["collapsed_sha256"] == sha("so it was no no way at all")
    assert tuple(report[2])[1:6] == (0, None, None, None, None) and report[2]["runs_sha256"] == sha("")
    assert tuple(report[3])[1:6] == (2, 0, 6, 1, 6000) and report[3]["collapsed_sha256"] == sha("x y")
    odd = repeated_runs(odd_docs).collect()
    assert len(odd) == 10 and sorted(r["n_words"] for r in odd)[:3] == [0, 0, 0]
    assert [(r["length"], r["period"]) for row in odd if row["doc_id"] == 7 for r in row["runs"]] == [(12000, 3)]
    assert run_report(no_docs).count() == 0
