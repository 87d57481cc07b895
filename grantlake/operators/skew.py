"""Skew-aware joins.

One key may hold a large share of a table's rows (one inventor on a third of
all patents). A shuffle join sends every row of a key to one task, so such a
key would make one task as large as a third of the job. Here the rows of hot
keys are spread over several tasks, and the other side's rows for just those
keys are repeated in each.

Hot keys are given as a list found by :func:`detect_hot_keys` (at most
``1 / share`` of them) or as a small DataFrame of keys, so what is repeated is
bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SHARE = 0.001

#: Tasks that share the rows of one hot key.
SPREAD = 32

HotKeys = DataFrame | Sequence[str] | None


def detect_hot_keys(df: DataFrame, key: str, share: float = DEFAULT_SHARE) -> tuple[str, ...]:
    """Keys of ``df[key]`` that may hold at least ``share`` of its rows (a list).

    Uses Spark's one-pass frequent-items algorithm, which returns a superset of
    the frequent keys with at most ``1 / share`` entries. Meant for iterative
    algorithms that reuse the list many times; false positives only send a
    few extra keys down the spread path.
    """
    row = df.select(key).filter(F.col(key).isNotNull()).stat.freqItems([key], share).first()
    if row is None:
        return ()
    return tuple(sorted(str(k) for k in (row[0] or []) if k is not None))


def hot_key_list(hot: HotKeys) -> tuple[str, ...]:
    """Materialise hot keys as a list (bounded by construction)."""
    if hot is None:
        return ()
    if isinstance(hot, DataFrame):
        return tuple(sorted(r[0] for r in hot.collect() if r[0] is not None))
    return tuple(hot)


def split_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner", hot: HotKeys = None) -> DataFrame:
    """``left.join(right, on, how)`` with the rows of hot keys spread over SPREAD tasks.

    A hot key's rows in ``left`` get one of SPREAD numbers by their content, and
    its rows in ``right`` are repeated for every number, so each side is still
    read once. ``right`` must hold few rows per key (a keyed table or an
    aggregate). Supported ``how``: inner, left, left_semi, left_anti. Rows with a
    null key are never hot.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"split_join does not support how={how!r}")
    keys = hot_key_list(hot)
    if not keys:
        return left.join(right, on, how)
    is_hot = F.col(on).isin(list(keys))
    number = F.pmod(F.xxhash64(*left.columns), F.lit(SPREAD)).cast("int")
    numbers = F.when(is_hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    spread = left.withColumn("_number", F.when(is_hot, number).otherwise(F.lit(0)))
    repeated = right.withColumn("_number", F.explode(numbers))
    return spread.join(repeated, [on, "_number"], how).drop("_number")
