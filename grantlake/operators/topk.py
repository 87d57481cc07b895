"""Top-k rows per group, safe for groups that hold a large share of the rows.

A window partitioned by the group key puts a whole group in one task. Here
the rows are first ranked inside (group, salt) sub-groups, keeping at most k
per sub-group, and only those candidates are ranked per group. The global
top k of a group is always among the sub-group top k's, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 32


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_cols: Sequence[str],
    position_col: str = "position",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` (a total order).

    ``salt_cols`` (the non-group part of the row key) spread a group over
    ``salt_buckets`` sub-groups. Adds ``position_col`` (1..k, int).
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(position_col, F.row_number().over(w2).cast("int")).filter(
        F.col(position_col) <= k
    )
