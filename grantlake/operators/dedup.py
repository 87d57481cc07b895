"""First-row-wins deduplication.

``dropDuplicates`` keeps an arbitrary row per key. Loads here must keep the
row that came first in the file, even when later rows are better. Each value
column is taken with ``min_by(value, ordinal)``: the value on the row with
the smallest unique ordinal, null included. These are ordinary aggregates, so

* Spark combines them map-side (partial aggregation), and a key holding a
  large share of the rows never lands in one task whole;
* each column is a separate aggregate, so a consumer that needs only some of
  the columns lets Catalyst prune the others, down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_col: str = "line_no",
    count_col: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the values of the row with the smallest ``order_col``.

    ``order_col`` must be unique within a key. The result has the key columns,
    ``order_col`` (the winning ordinal) and ``value_cols``, plus the key's row
    count as ``count_col`` when given (computed in the same aggregation).
    """
    aggs = [F.min(order_col).alias(order_col)]
    aggs += [F.min_by(c, order_col).alias(c) for c in value_cols]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)
