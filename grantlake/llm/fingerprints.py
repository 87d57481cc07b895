"""Document fingerprints: a quartile digest of hashed byte triplets.

Triplets of nearby bytes are hashed into 128 buckets. The digest keeps, for each
bucket, the quartile its count falls into, and the text's length on a
logarithmic scale. Two digests are compared by a difference score with an upper
bound, so likeness runs from 0 to 1 and equal texts always have likeness 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import whole_text

BUCKETS = 128

#: Distances of a triplet's second and third byte from its first.
TRIPLETS = ((1, 2), (1, 3), (2, 4))

#: Difference at which two digests count as unrelated: two random ones differ by about 160 on average.
MAX_DIFFERENCE = 160


def bucket_counts(data: bytes) -> np.ndarray:
    """How many triplets fall into each bucket; two bytes of zero stand on either side of a text."""
    counts, step, reach = np.zeros(BUCKETS, np.int64), 1 << 20, 4
    padded = np.frombuffer(b"\0\0" + data + b"\0\0\0\0", np.uint8) if data else np.zeros(0, np.uint8)
    for begin in range(0, len(padded) - reach, step):
        part = padded[begin : begin + step + reach].astype(np.uint32)
        first = part[:-reach]
        for kind, (second, third) in enumerate(TRIPLETS):
            mixed = (first << 16 | part[second : len(first) + second] << 8 | part[third : len(first) + third]) + np.uint32(
                kind << 24
            )
            counts += np.bincount(mixed * np.uint32(2654435761) >> np.uint32(25), minlength=BUCKETS)
    return counts


def digest(text: str) -> str:
    """66 hex digits: two for the length, then two bits for each bucket."""
    data = text.encode("utf-8", "surrogatepass")
    counts = bucket_counts(data)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = (counts[:, None] > limits).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = quartiles[:, 0] << 6 | quartiles[:, 1] << 4 | quartiles[:, 2] << 2 | quartiles[:, 3]
    length = min(255, round(6 * math.log2(1 + len(data))))
    return f"{length:02x}{packed.astype(np.uint8).tobytes().hex()}"


def digest_column(text: Column) -> Column:
    """The digest of each whole text; null for null."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else digest(t) for t in texts], dtype=object)

    return of(text)


def _unpacked(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, 1 + BUCKETS // 4)
    quartiles = np.stack([data[:, 1:] >> shift & 3 for shift in (6, 4, 2, 0)], axis=2)
    return data[:, 0].astype(np.int64), quartiles.reshape(len(data), -1).astype(np.int64)


def likeness(a: pd.Series, b: pd.Series) -> np.ndarray:
    """1 for equal digests, down to 0 for a difference of ``MAX_DIFFERENCE`` or more.

    The difference adds up the quartile steps of all buckets and one for each
    step in length beyond the first.
    """
    (size_a, code_a), (size_b, code_b) = _unpacked(a), _unpacked(b)
    steps = np.abs(code_a - code_b).sum(axis=1) + np.maximum(np.abs(size_a - size_b) - 1, 0)
    return 1 - np.minimum(steps, MAX_DIFFERENCE) / MAX_DIFFERENCE


def digest_likeness(a: str, b: str) -> Column:
    """Likeness of two digest columns; null where either is null."""

    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        known = left.notna() & right.notna()
        out = pd.Series([None] * len(left), index=left.index, dtype="Float64")
        if known.any():
            out[known] = likeness(left[known], right[known])
        return out

    return of(F.col(a), F.col(b))


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """(doc_id, columns, next_columns): each row with the row of the next smaller doc_id; the first follows the last.

    Rows are dealt into ranges of ids, as many as there are shuffle partitions.
    The largest row of each range is also copied to the range above, where it
    follows that range's smallest row, so no task orders the whole table. Rows
    with one id are ordered by a hash of their text, null ids come last, and a
    single row follows itself.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [k / ranges for k in range(1, ranges)] or [0.5]
    edges = sorted(set(docs.agg(F.percentile_approx("doc_id", steps, 10_000)).first()[0] or []))
    place = f"size(filter(array({', '.join(f'{e}L' for e in edges)}), e -> e < doc_id)) + 1" if edges else "1"
    ranged = docs.select(
        "doc_id", *columns, F.expr(f"if(doc_id IS NULL, 0, {place})").alias("_range"), F.xxhash64("text").alias("_hash")
    )
    tops = ranged.groupBy("_range").agg(F.max(F.struct("doc_id", "_hash")).alias("top")).orderBy("_range").collect()
    above = [(r["_range"], *r["top"], tops[(k + 1) % len(tops)]["_range"]) for k, r in enumerate(tops)]
    heads = spark.createDataFrame(above, "_range int, _top long, _hash long, _above int")
    same = (ranged["_range"] == heads["_range"]) & (ranged["_hash"] == heads["_hash"])
    found = ranged.join(F.broadcast(heads), same & ranged["doc_id"].eqNullSafe(heads["_top"]), "left")
    dealt = found.select("doc_id", *columns, ranged["_hash"], ranged["_range"].alias("_own"), "_above").select(
        "doc_id", *columns, "_hash", F.posexplode(F.expr("array_compact(array(_own, _above))")).alias("_copy", "_range")
    )
    order = "(PARTITION BY _range ORDER BY _copy, doc_id DESC NULLS LAST, _hash DESC)"
    following = [F.expr(f"lead(`{c}`) OVER {order}").alias(f"next_{c}") for c in columns]
    return dealt.select("doc_id", *columns, *following, "_copy").filter("_copy = 0").drop("_copy")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well digests recognise a text whose last third was replaced.

    The replacement is the beginning of the next document. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. Null texts count as empty.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    marked = texts.withColumn("fingerprint", digest_column(F.col("text")))
    paired = with_next_document(marked, ["text", "fingerprint"])
    cut = "char_length(text) DIV 3"
    edited = f"concat(substring(text, 1, char_length(text) - ({cut})), substring(next_text, 1, int({cut})))"
    changed = paired.selectExpr(
        "doc_id", "CAST(char_length(text) AS bigint) AS n_chars", "fingerprint", "next_fingerprint", f"{edited} AS edited"
    ).withColumn("edited_fingerprint", digest_column(F.col("edited")))
    return changed.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", digest_likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        digest_likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
