"""Profiles of raw feeds: what every column of a delivery holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(feed: DataFrame, name: str) -> DataFrame:
    """One row per column of ``feed`` but line_no: counts, extremes and the most common value.

    Every row is turned into (column, value) pairs, and equal pairs are counted
    before they are shuffled, so all columns share one scan and a value on very
    many rows is a few partial counts. Values are compared in code-point order; nulls
    are what counts as missing.
    """
    columns = [c for c in feed.columns if c != "line_no"]
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns)))
    counted = feed.select(pairs.alias("pair")).groupBy("pair.column_name", "pair.value").agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()
    most_first = F.when(present, F.struct(-F.col("n"), "value"))
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("missing_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.char_length("value")).alias("max_length"),
        F.min_by("value", most_first).alias("top_value"),
        F.max(F.when(present, F.col("n"))).alias("top_count"),
    )
    # A feed without rows still has its columns.
    named = feed.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    zero = {"row_count": 0, "missing_count": 0, "distinct_count": 0}
    return named.join(found, "column_name", "left").fillna(zero).select(F.lit(name).alias("feed"), *found.columns)


def profile_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several cleaned feeds, by name."""
    return reduce(DataFrame.union, (profile_columns(feed, name) for name, feed in feeds.items()))
