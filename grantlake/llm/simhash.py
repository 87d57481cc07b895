"""Near-duplicate documents by SimHash fingerprints around covering anchors.

A document's 64-bit fingerprint is the bitwise majority over the XXH64 hashes of
its word shingles. Two fingerprints at most four bits apart agree to within two
bits on one of their 32-bit halves. Each half is compared around *anchors*: the
words of the [31, 26] Hamming code (covering radius 1) with the remaining bit
kept as it is. The point midway between two halves that differ in two bits lies
within one bit of both and within the covering radius of some anchor, so both
fingerprints meet at an anchor no further away than covering radius plus half
the threshold. There are at most 17 such anchors per half, whatever the data.

Equal fingerprints are merged before any comparison, so thousands of exact
copies cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import LOWER_AZ, free_name, materialize, whole_text
from grantlake.operators.components import connected_components

#: Bits in which linked fingerprints may differ at most; the anchors are laid out for it.
MAX_DISTANCE = 4


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """Majority of the shingle hashes per bit; 0 for a text without words.

    Words are split at ASCII white space after lower-casing A-Z. A text with
    fewer words than a shingle is one shingle. Repeated shingles count again.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER_AZ).split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle_words + 1]
    total, counts, step = len(starts), np.zeros(64, np.int64), 1 << 16
    for k in range(0, total, step):
        spans = zip(starts[k : k + step].tolist(), ends[shingle_words - 1 :][k : k + step].tolist())
        hashes = np.array([digest(joined[i:j], 42) for i, j in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def _anchors(halves: np.ndarray) -> Iterator[np.ndarray]:
    """Every anchor within covering radius plus one bit of each 32-bit value, slot by slot; -1 where there is none."""
    word, rest = halves & 0x7FFFFFFF, halves & 0x80000000
    syndrome = np.zeros_like(word)
    for bit in range(31):
        syndrome ^= np.where((word >> bit) & 1, bit + 1, 0)
    flip = lambda position: np.where(position > 0, np.int64(1) << np.maximum(position - 1, 0), 0)
    home = word ^ flip(syndrome)
    yield home | rest
    yield home | (rest ^ 0x80000000)
    for first in range(1, 32):
        second = first ^ syndrome
        pair = (syndrome > 0) & (second > first)
        yield np.where(pair, (word ^ flip(np.full_like(word, first)) ^ flip(second)) | rest, -1)


def _meeting_points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fp"].to_numpy(np.int64)
        for half in (0, 1):
            values = (prints >> (32 * half)) & 0xFFFFFFFF
            for anchor in _anchors(values):
                there = anchor >= 0
                yield pd.DataFrame({"anchor": anchor[there] | (half << 32), "fp": prints[there]})


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, row_key, fp) per row of ``docs``; ``row_key`` digests id and text."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in b["text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "row_key": b["row_key"], "fp": prints})

    rows = docs.select("doc_id", whole_text().alias("text"), _row_key().alias("row_key"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInPandas(of_batches, f"doc_id {kind}, row_key bigint, fp bigint")


def _row_key():
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("?")), whole_text())


def link_fingerprints(distinct_prints: DataFrame) -> DataFrame:
    """(fp, other): each pair of different fingerprints at most ``MAX_DISTANCE`` bits apart.

    Every fingerprint becomes up to 34 rows, which Spark cannot foresee, so the
    join is told to shuffle both sides: sent to every executor, the rows would
    first have to fit in the driver's memory.
    """
    met = distinct_prints.select("fp").mapInPandas(_meeting_points, "anchor bigint, fp bigint")
    a, b = met.alias("a"), met.hint("merge").alias("b")
    near = (F.col("a.fp") < F.col("b.fp")) & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= MAX_DISTANCE)
    return (
        a.join(b, (F.col("a.anchor") == F.col("b.anchor")) & near)
        .select(F.col("a.fp").alias("fp"), F.col("b.fp").alias("other"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, row_key, fingerprint, component_id, kept_key) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, and
    ``kept_key`` the row_key of the one row that stands for the group. Null
    texts count as empty; empty texts share fingerprint zero. A row with a null
    id takes part, but null is a group's id only if no member has an id.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash")
    classes = materialize(
        prints.groupBy("fp").agg(F.min("doc_id").alias("low_id"), _first_row().alias("first")), "simhash-classes"
    )
    found = connected_components(link_fingerprints(classes), "fp", "other").select(
        F.col("node").alias("fp"), F.col("component").alias("root")
    )
    rooted = classes.join(found, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("low_id").alias("component_id"), F.min("first").alias("first"))
    labels = rooted.select("fp", "root").join(groups, "root").select("fp", "component_id", "first.row_key")
    labels = labels.withColumnRenamed("row_key", "kept_key")
    return prints.join(labels, "fp").select(
        "doc_id", "row_key", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "kept_key"
    )


def _first_row():
    """Orders rows by id with null ids last, then by row key."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows that repeat completely count as copies of each other. Columns are
    returned as they came.
    """
    key, turn = free_name(docs, "_row_key"), free_name(docs, "_turn")
    kept = near_duplicate_groups(docs, shingle_words).filter("row_key = kept_key").select(F.col("row_key").alias(key))
    keyed = docs.withColumn(key, _row_key()).join(kept.distinct(), key, "left_semi")
    return (
        keyed.selectExpr("*", f"row_number() OVER (PARTITION BY `{key}` ORDER BY `{key}`) AS `{turn}`")
        .filter(F.col(turn) == 1)
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
