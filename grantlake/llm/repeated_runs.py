"""Stretches of a text that repeat the same few words over and over.

A run with period q is a stretch in which every word equals the one q words
before it. Seen as a table of words against their earlier occurrences, it is a
diagonal of matches at lag q. Each word extends the diagonal of its latest earlier
occurrence, and a diagonal that stops is a run if it has become long enough.

One word occurs too often for that in long texts, so a word counts together with
those before it: windows of 1, 2, 4, ... words find the periods up to their own
width, because inside a run a window that covers a whole period comes back after
exactly one period. Windows that occur once are dropped before the width doubles,
which leaves next to nothing of ordinary text after two or three steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import whole_text


def _ended_diagonals(ends: np.ndarray, lags: np.ndarray, width: int, least: int, copies: int) -> np.ndarray:
    """(start, length, period) of the diagonals among windows of ``width`` words that are long enough."""
    mine = lags > width // 2
    mine &= lags <= width
    ends, lags = ends[mine], lags[mine]
    if not len(ends):
        return np.empty((0, 3), dtype=np.int64)
    first = np.flatnonzero(np.r_[True, (np.diff(ends) != 1) | (np.diff(lags) != 0)])
    last = np.r_[first[1:], len(ends)] - 1
    period = lags[first]
    length = ends[last] - ends[first] + width + period
    long = length >= np.maximum(least, copies * period)
    return np.stack([ends[last] + 1 - length, length, period], axis=1)[long]


def find_runs(words: list, least: int = 6, copies: int = 4) -> np.ndarray:
    """All runs of ``words``, as rows (start, length, period) in order of start, then period.

    A run has at least ``least`` words and ``copies`` (3 or more) times its smallest
    period, and cannot be extended on either side.
    """
    size, seen, width = len(words), {}, 1
    keys = np.fromiter(map(seen.setdefault, words, count()), np.int64, size)
    ends, found = np.arange(size), [np.empty((0, 3), dtype=np.int64)]
    while len(ends) and copies * (width // 2 + 1) <= size:
        order = np.argsort(keys, kind="stable")
        again = np.diff(keys[order]) == 0
        earlier, later = order[:-1][again], order[1:][again]
        lags = np.zeros(len(ends), dtype=np.int64)
        lags[later] = ends[later] - ends[earlier]
        found.append(_ended_diagonals(ends, lags, width, least, copies))
        # Only a window that occurs again can be half of a wider one that does.
        names = np.full(size, -1)
        names[ends[order]] = np.cumsum(np.r_[False, ~again])
        repeated = lags > 0
        repeated[earlier] = True
        names[ends[~repeated]] = -1
        ends = ends[repeated]
        ends = ends[ends >= width]
        ends = ends[names[ends - width] >= 0]
        keys = names[ends - width] * size + names[ends]
        width *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed_words(words: list, runs: np.ndarray) -> list:
    """``words`` without those that a run repeats: of each run, its first period stays."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def repeated_runs(docs: DataFrame, least: int = 6, copies: int = 4) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs``.

    Words are what ASCII white space separates. ``runs`` lists (start, length,
    period), counted in words from 0, in order of start, then period; ``collapsed`` is the
    text with one period left of every run and single spaces between words. A null
    or blank text has no words, no runs and an empty collapsed text. Repeated rows
    and ids give a row each; an empty table gives an empty result.
    """

    @F.pandas_udf("n_words bigint, start array<bigint>, length array<bigint>, period array<bigint>, collapsed string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = text.encode("utf-8", "surrogatepass").split()
                runs = find_runs(words, least, copies)
                kept = b" ".join(collapsed_words(words, runs)).decode("utf-8", "surrogatepass")
                rows.append((len(words), *runs.T, kept))
            yield pd.DataFrame(rows, columns=["n_words", "start", "length", "period", "collapsed"])

    scanned = docs.select("doc_id", scan(whole_text()).alias("found"))
    runs = F.arrays_zip("found.start", "found.length", "found.period")
    return scanned.select("doc_id", "found.n_words", runs.alias("runs"), "found.collapsed")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run and checksums of all runs and the collapsed text.

    Of equally long runs the first one counts, then the one with the smallest
    period. ``exponent_milli`` is how often its period fits, in thousandths. A
    document without runs has nulls there. ``runs_sha256`` is taken over one line
    ``start,length,period`` per run.
    """
    order = "array_max(transform(runs, r -> struct(r.length, -r.start AS back, -r.period AS few)))"
    longest = repeated_runs(docs).withColumn("longest", F.expr(order))
    lines = "concat_ws('', transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'))"
    return longest.selectExpr(
        "doc_id", "CAST(size(runs) AS BIGINT) AS n_runs", "-longest.back AS start", "longest.length", "-longest.few AS period",
        "1000 * longest.length DIV -longest.few AS exponent_milli",
        f"sha2({lines}, 256) AS runs_sha256", "sha2(collapsed, 256) AS collapsed_sha256",
    )
