"""Packing tokenized documents into fixed windows with little padding.

Documents longer than a window fill whole windows first; what remains of each
is one piece. Piece lengths are counted in a histogram of narrow bins. All
combinations of up to three bins that fill a window exactly are enumerated, and
non-negative least squares finds how often to repeat each so that together they
use up the histogram. Repeats are rounded down, and what is left over is packed
greedily, largest bin first. The solver sees only the histogram, whose size does
not depend on the corpus; placing pieces is a join with the resulting plan.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import materialize, whole_text

#: Token lengths are rounded up to a multiple of this in the histogram.
GRAIN = 8

_PIECES = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, bin int, block int, place bigint"


class WordIds(dict):
    """Token ids, as little-endian 32-bit bytes, of strings between spaces.

    The tokenizer never joins characters across white space, so the ids of a
    text are those of its space-separated parts in order. Frequent parts are
    looked up; the table is emptied when it holds ``limit`` parts. Made for
    vocabularies that lower-case and split words from punctuation.
    """

    def __init__(self, tokenizer_file: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self._encode, self._limit = Tokenizer.from_file(tokenizer_file).encode, limit

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self._limit:
            self.clear()
        if part.isascii() and part.isalpha() and not part.islower():
            found = self[part.lower()]  # the vocabulary has lower case only
        elif len(part) > 1 and part[-1] in ".,!?" and part[-2].isalpha():
            found = self[part[:-1]] + self[part[-1]]  # letters and marks are never joined
        else:
            ids = self._encode(part, add_special_tokens=False).ids if part else []
            found = np.array(ids, dtype="<u4").tobytes()
        self[part] = found
        return found

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def cut_pieces(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of at most ``window`` tokens of every document, with where each came from.

    ``block`` is the task that cut the piece and ``place`` its number among the
    task's pieces of the same length bin.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, block = WordIds(tokenizer_file), TaskContext.get().partitionId()
        seen = [0] * (-(-window // GRAIN) + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.of_text(text) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    own = ids[4 * start : 4 * (start + window)]
                    length = len(own) // 4
                    bin_ = -(-length // GRAIN)
                    rows.append((doc_id, start, length, zlib.crc32(own), total, bin_, block, seen[bin_]))
                    seen[bin_] += 1
            yield pd.DataFrame(
                rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "bin", "block", "place"]
            ).astype({"doc_id": batch["doc_id"].dtype})

    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.mapInPandas(cut, f"doc_id {dict(texts.dtypes)['doc_id']}, {_PIECES}")


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-7) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    scale = tolerance * max(1.0, float(np.abs(b).max(initial=0.0)))
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max(initial=-np.inf) <= scale:
            break
        active[int(gain.argmax())] = True
        while True:
            own = np.flatnonzero(active)
            best = np.linalg.lstsq(a[:, own], b, rcond=None)[0]
            if (best > 0).all():
                x[:] = 0
                x[own] = best
                break
            low = best <= 0
            step = np.min(x[own][low] / np.maximum(x[own][low] - best[low], 1e-300))
            x[own] += step * (best - x[own])
            active[own[x[own] <= 1e-12]] = False
            x[~active] = 0
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(bins of one window, number of such windows) that use up ``histogram`` exactly.

    ``histogram[k]`` counts the pieces of bin k. The last bin fills a window, and
    bin 0 is empty because every piece has a token.
    """
    full, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan = [((full,), int(left[full]))] if left[full] else []
    left[full] = 0
    shapes = [(k, full - k) for k in range(1, full // 2 + 1)]
    shapes += [
        (i, j, full - i - j) for i, j in itertools.combinations_with_replacement(range(1, full), 2) if full - i - j >= j
    ]
    shapes = [s for s in shapes if all(left[k] for k in s)]
    if shapes:
        uses = np.zeros((full, len(shapes)))
        for column, shape in enumerate(shapes):
            for k in shape:
                uses[k, column] += 1
        repeats = non_negative_least_squares(uses, left[:full].astype(float))
        for column in np.argsort(-repeats, kind="stable"):
            shape = shapes[column]
            times = min([int(repeats[column] + 1e-6), *(int(left[k]) // shape.count(k) for k in shape)])
            if times > 0:
                plan.append((shape, times))
                np.subtract.at(left, list(shape), times)
    while left.any():
        room, shape = full, []
        for k in np.flatnonzero(left)[::-1].tolist():
            fit = min(room // k, int(left[k]))
            shape += [k] * fit
            room -= fit * k
        times = min(int(left[k]) // shape.count(k) for k in set(shape))
        plan.append((tuple(shape), times))
        np.subtract.at(left, shape, times)
    return plan


def _layout(plan: list[tuple[tuple[int, ...], int]], bins: int) -> list[tuple[int, int, int, int, int]]:
    """(bin, first piece, piece after the last, pieces in each window, first window) per bin of each shape."""
    used, begun, rows = [0] * bins, 0, []
    for shape, times in plan:
        for k in sorted(set(shape)):
            each = shape.count(k)
            rows.append((k, used[k], used[k] + each * times, each, begun))
            used[k] += each * times
        begun += times
    return rows


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Give every piece of ``cut_pieces`` a ``sequence_id`` and its ``offset`` there.

    The input should be a written table: its block and place columns number the
    pieces of each bin without a global sort.
    """
    spark, bins = pieces.sparkSession, -(-window // GRAIN) + 1
    per_block = pieces.groupBy("block", "bin").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(bins, dtype=np.int64)
    for row in per_block.groupBy("bin").agg(F.sum("n").alias("n")).collect():
        histogram[row["bin"]] = row["n"]
    before = per_block.selectExpr(
        "block", "bin", "sum(n) OVER (PARTITION BY bin ORDER BY block ROWS UNBOUNDED PRECEDING) - n AS before"
    )
    layout = spark.createDataFrame(
        _layout(plan_windows(histogram), bins), "bin int, low long, high long, each long, first long"
    )
    numbered = pieces.join(before, ["block", "bin"]).withColumn("n", F.col("place") + F.col("before"))
    placed = numbered.join(F.broadcast(layout), "bin").filter("n >= low AND n < high")
    return placed.withColumn("sequence_id", F.expr("first + (n - low) DIV each")).selectExpr(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY length DESC, bin, n ROWS UNBOUNDED PRECEDING) - length"
        " AS offset",
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and pack all tokens into windows.

    One row per piece: doc_id, start (tokens of the document before it),
    length, ids_crc32, doc_tokens, sequence_id and offset. Null and empty texts
    are the end id alone; rows that repeat are packed again; an empty table
    gives an empty result. Every token lies in exactly one piece.
    """
    return pack(materialize(cut_pieces(docs, tokenizer_file, window, end_id), "packing"), window)
