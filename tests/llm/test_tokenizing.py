"""Encoding, token counts and packing against the tokenizer libraries."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake.llm import packing, sentencepiece_scan, token_counts


@pytest.mark.parametrize("chunk", [50, 1 << 16])
def test_pieces_equal_the_librarys_and_decode_back(odd_docs, tokenizers, chunk):
    from sentencepiece import SentencePieceProcessor

    file = f"{tokenizers}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=file)
    rows = sentencepiece_scan.encode(odd_docs, file, chunk).withColumn("back", sentencepiece_scan.decoded("ids", file))
    found = rows.collect()
    assert len(found) == 10
    for row in found:
        assert row["ids"] == library.encode(row["text"]) and row["back"] == row["text"]


def test_transfer_matrices_combine_associatively(tokenizers):
    vocab = sentencepiece_scan.vocabulary(f"{tokenizers}/piece_bpe_32k.model")
    text = sentencepiece_scan.escaped("Donaudampfschifffahrtsgesellschaft" * 3)
    a, b, c = (sentencepiece_scan.transfer_matrix(text, i, j, vocab) for i, j in [(0, 20), (20, 50), (50, 80)])
    left = sentencepiece_scan.max_plus(sentencepiece_scan.max_plus(a, b), c)
    assert np.array_equal(left, sentencepiece_scan.max_plus(a, sentencepiece_scan.max_plus(b, c)))
    assert np.array_equal(left, sentencepiece_scan.transfer_matrix(text, 0, 80, vocab))


def test_counts_follow_edits(small_docs, tokenizers):
    count = token_counts.token_counter(f"{tokenizers}/byte_bpe_50k.tiktoken")
    draw = random.Random(1)
    for row in small_docs.limit(60).collect():
        text = row["text"]
        tree = token_counts.CountTree(text, count)
        for _ in range(6):
            start, removed = draw.randint(0, len(text)), draw.choice([0, 1, 7, 900])
            inserted = draw.choice(["", " ", "  x", "'s", "new words", "\n\n  ", text[:700]])
            text = text[:start] + inserted + text[start + removed :]
            tree.edit(start, removed, inserted)
            assert tree.text == text and tree.tokens == count(text)


def test_count_tokens_takes_odd_rows(odd_docs, no_docs, tokenizers):
    file = f"{tokenizers}/byte_bpe_50k.tiktoken"
    edit = "array(named_struct('start', 1, 'removed', 2, 'inserted', cast(NULL AS string)), NULL)"
    edits = F.when(F.col("doc_id") != 4, F.expr(edit))
    found = token_counts.count_tokens(odd_docs.withColumn("edits", edits), file).collect()
    count = token_counts.token_counter(file)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for row in found:
        if row["doc_id"] in (1, 3, 4, 7):
            text = texts[row["doc_id"]]
            assert row["n_tokens"] == count(text) and row["edited_tokens"] == count(text[:1] + text[3:])
    assert len(found) == 10
    assert token_counts.count_tokens(no_docs.withColumn("edits", edits), file).count() == 0


def _sequences(rows):
    by = {}
    for r in rows:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    return by


def test_packing_places_every_token_once(odd_docs, no_docs, small_docs, tokenizers):
    from tokenizers import Tokenizer

    file = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(file)
    for docs in (odd_docs, small_docs):
        rows = packing.pack_documents(docs, file).collect()
        expected = []
        for r in docs.collect():
            ids = [*library.encode(r["text"] or "", add_special_tokens=False).ids, 1]
            for k in range(0, len(ids), 2048):
                part = np.array(ids[k : k + 2048], dtype="<u4")
                expected.append((str(r["doc_id"]), k, len(part), zlib.crc32(part.tobytes()), len(ids)))
        columns = ("start", "length", "ids_crc32", "doc_tokens")
        assert sorted(expected) == sorted((str(r["doc_id"]), *(r[c] for c in columns)) for r in rows)
        packed = _sequences(rows)
        assert sorted(packed) == list(range(len(packed)))
        for spans in packed.values():
            ends = [0]
            for offset, length in sorted(spans):
                assert offset == ends[-1]
                ends.append(offset + length)
            assert ends[-1] <= 2048
    tokens = sum(length for spans in packed.values() for _, length in spans)
    assert tokens > 0.95 * 2048 * len(packed)
    assert packing.pack_documents(no_docs, file).count() == 0


def test_least_squares_meets_the_optimality_conditions():
    draw = np.random.default_rng(3)
    a, b = draw.random((12, 30)), draw.random(12)
    x = packing.non_negative_least_squares(a, b)
    slope = a.T @ (a @ x - b)
    assert (x >= 0).all() and (slope > -1e-5).all() and np.abs(slope[x > 0]).max() < 1e-5


def test_window_plan_uses_the_histogram_exactly():
    histogram = np.random.default_rng(4).integers(0, 400, 65)
    histogram[0] = 0  # every piece has a token, so none falls into bin 0
    used = np.zeros(65, dtype=int)
    for shape, times in packing.plan_windows(histogram):
        assert sum(shape) <= 64 and times > 0
        np.add.at(used, list(shape), times)
    assert np.array_equal(used, histogram)
