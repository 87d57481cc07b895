"""Co-occurrence pairs: items that share a hub (inventors sharing a patent).

Pairs are formed inside each hub by a self-join on the hub key, keeping
``a < b`` so each unordered pair is produced once per shared hub, then counted
with partial aggregation. The output itself is the list of every pair, so the
work is proportional to the sum over hubs of (team size choose 2); hubs are
patents, whose teams are short, so no hub is a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def co_occurrence_pairs(links: DataFrame, hub_col: str, item_col: str, a: str, b: str, count_col: str) -> DataFrame:
    """(a, b, count): unordered pairs of distinct items and their shared hubs.

    ``links`` holds unique (hub, item) pairs.
    """
    left = links.select(F.col(hub_col), F.col(item_col).alias(a))
    right = links.select(F.col(hub_col), F.col(item_col).alias(b))
    joined = left.join(right, hub_col).filter(F.col(a) < F.col(b))
    return joined.groupBy(a, b).agg(F.count(F.lit(1)).alias(count_col))


def item_degrees(links: DataFrame, pairs: DataFrame, item_col: str, a: str, b: str) -> DataFrame:
    """Per linked item: hubs (patent_count) and distinct partners (coinventor_count)."""
    ends = pairs.select(F.col(a).alias(item_col)).unionByName(pairs.select(F.col(b).alias(item_col)))
    partners = ends.groupBy(item_col).agg(F.count(F.lit(1)).alias("coinventor_count"))
    hubs = links.groupBy(item_col).agg(F.count(F.lit(1)).alias("patent_count"))
    return hubs.join(partners, item_col, "left").select(
        item_col, "patent_count", F.coalesce("coinventor_count", F.lit(0)).cast("long").alias("coinventor_count")
    )
