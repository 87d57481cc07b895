"""Text quality from random-indexing word vectors and a small neural network.

Each word is seen twice: as itself and as its written form (capitals, symbols,
length). Both hash into a fixed number of entries. An entry owns a sparse random
index vector, and its word vector sums the index vectors of what stood beside it
in the training texts. A document is the mean of its words' vectors plus a few
ratios; two layers in numpy turn that into a probability, calibrated with a
temperature fitted on training rows held back from the weights.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import free_name, materialize, whole_text

WORD_ENTRIES, FORM_ENTRIES, DIMENSIONS = 4096, 1024, 24
ENTRIES = WORD_ENTRIES + FORM_ENTRIES

#: At most so many labelled rows are learned from, chosen by a hash of their id.
MAX_TRAINING_ROWS = 6000

_RUN = re.compile(r"(.)\1+")


class WordEntries(dict):
    """Word to (word entry << 16 | form entry), remembered for up to ``limit`` words."""

    limit = 1_000_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        letters = "".join("A" if c.isupper() else "a" if c.isalpha() else "9" if c.isdigit() else c for c in word)
        form = _RUN.sub(r"\1\1", letters) + str(min(len(word), 40) // 4)
        own = zlib.crc32(word.lower().encode("utf-8", "surrogatepass")) % WORD_ENTRIES
        self[word] = code = own << 16 | zlib.crc32(form.encode("utf-8", "surrogatepass")) % FORM_ENTRIES
        return code


def _index_vectors() -> np.ndarray:
    """One sparse vector of -1, 0 and 1 per entry, the same in every process."""
    draw = np.random.default_rng(7).integers(0, 6, (ENTRIES, DIMENSIONS))
    return (draw == 0).astype(np.float32) - (draw == 1)


def _codes(text: str, entries: WordEntries) -> tuple[np.ndarray, np.ndarray]:
    both = np.array(list(map(entries.__getitem__, text.split())), dtype=np.int64)
    return both >> 16, (both & 0xFFFF) + WORD_ENTRIES


def _context_sums(texts: Iterator[str]) -> np.ndarray:
    """For each entry the sum of its neighbours' index vectors."""
    entries, index = WordEntries(), _index_vectors()
    sums = np.zeros((ENTRIES, DIMENSIONS))
    for text in texts:
        for code in _codes(text, entries):
            for here, there in ((code[:-1], code[1:]), (code[1:], code[:-1])):
                pairs, times = np.unique(here * ENTRIES + there, return_counts=True)
                np.add.at(sums, pairs // ENTRIES, index[pairs % ENTRIES] * times[:, None])
    return sums


def document_vector(text: str, vectors: np.ndarray, entries: WordEntries) -> np.ndarray:
    """Mean word vector of the whole text, then length, repetition and variety; zeros if it has no words."""
    word, form = _codes(text, entries)
    out = np.zeros(vectors.shape[1] + 3, dtype=np.float32)
    if len(word):
        counts = np.bincount(word, minlength=ENTRIES) + np.bincount(form, minlength=ENTRIES)
        out[:-3] = counts.astype(np.float32) @ vectors / len(word)
        same = np.count_nonzero(word[1:] == word[:-1]) / len(word)
        variety = np.count_nonzero(counts[:WORD_ENTRIES]) / min(len(word), WORD_ENTRIES)
        out[-3:] = math.log1p(len(word)) / 10, same, variety
    return out


@dataclass
class QualityModel:
    """Word vectors, network weights and temperature; about half a megabyte in all."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.spread @ w1 + b1) @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _fit_network(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, hidden: int = 16, steps: int = 400) -> QualityModel:
    """Full-batch Adam on four fifths of the rows; the temperature is fitted on the rest."""
    rng = np.random.default_rng(11)
    mean, spread = x.mean(0), x.std(0) + 1e-3
    weights = [rng.normal(0, 0.2, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.2, hidden), np.zeros(1)]
    model = QualityModel(vectors, mean, spread, weights)
    held = np.arange(len(y)) % 5 == 4
    if not held.any():
        held[:] = True
    train = ~held if (~held).any() else held
    z, t = (x[train] - mean) / spread, y[train]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        h = np.tanh(z @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3][0], -30, 30))) - t) / len(t)
        back = np.outer(error, weights[2]) * (1 - h**2)
        slopes = [z.T @ back + 1e-4 * weights[0], back.sum(0), h.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    logits, truth = model.logits(x[held]), y[held]
    loss = lambda temperature: np.logaddexp(0, np.where(truth > 0, -1, 1) * logits / temperature).mean()
    model.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn ``labels.quality`` (0 or 1) from at most ``max_rows`` labelled documents.

    Null ids and labels are ignored. With no labelled text at all the model
    gives every document the same score of one half.
    """
    label = F.max("quality").cast("double").alias("label")
    known = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(label)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = materialize(labelled, "labelled-texts")  # read twice below

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = _context_sums(text for batch in batches for text in batch["text"])
        yield pd.DataFrame({"sums": [found.astype(np.float32).tobytes()]})

    vectors = _index_vectors().astype(np.float64)
    for row in sample.coalesce(8).mapInPandas(sums, "sums binary").collect():  # eight rows of half a megabyte
        vectors += np.frombuffer(row["sums"], dtype=np.float32).reshape(ENTRIES, DIMENSIONS)
    vectors = (vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)).astype(np.float32)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries = WordEntries()
        for b in batches:
            rows = [document_vector(t, vectors, entries).tobytes() for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "label": b["label"], "x": rows})

    schema = f"doc_id {dict(sample.dtypes)['doc_id']}, label double, x binary"
    rows = sample.mapInPandas(features, schema).collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), bytes(r["x"])))
    if not rows:
        width = DIMENSIONS + 3
        zero = [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)]
        return QualityModel(vectors, np.zeros(width), np.ones(width), zero)
    x = np.array([np.frombuffer(r["x"], dtype=np.float32) for r in rows], dtype=np.float64)
    return _fit_network(x, np.array([r["label"] for r in rows]), vectors)


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability, from the whole text alone, that its quality label is 1.

    Null and empty texts get the score of a text without words. Other columns
    pass through; one already called ``column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own, entries = shared.value, WordEntries()
        for texts in batches:
            x = np.array([document_vector(t, own.vectors, entries) for t in texts], dtype=np.float64)
            yield pd.Series(own.probability(x) if len(x) else [], dtype="float64")

    return docs.withColumn(column, score(whole_text()))


def keep_good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, with their own columns."""
    score = free_name(docs, "_quality")
    return with_quality(docs, model, score).filter(F.col(score) >= threshold).drop(score)
