"""Results read from the tables a feed stream keeps current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.model import COMPANIES, INVENTORS, MODEL_TABLES
from grantlake.plans.analytics import with_growth
from grantlake.streaming.loader import COMPANY_COUNTS, INVENTOR_COUNTS, YEAR_COUNTS, stored, total_counts


def model_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """(table_name, row_count) of the five model tables kept by the stream."""
    rows = []
    for table in MODEL_TABLES:
        df = stored(spark, store_root, table)
        rows.append((table, 0 if df is None else df.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def yearly_trends(spark: SparkSession, store_root: str) -> DataFrame:
    """Patents per year with previous year and growth, from the streamed counts."""
    counts = total_counts(spark, store_root, YEAR_COUNTS, "year")
    if counts is None:
        return spark.createDataFrame([], "year int, patent_count bigint, previous_year_count bigint, yoy_growth double")
    return (
        with_growth(counts.select(F.col("year").cast("int").alias("year"), "patent_count"))
        .select("year", "patent_count", "previous_year_count", "yoy_growth")
        .orderBy(F.desc("year"))
    )


def top_companies(spark: SparkSession, store_root: str, k: int = 10) -> DataFrame:
    """The company leaderboard from the streamed per-company counts."""
    counts = total_counts(spark, store_root, COMPANY_COUNTS, "company_id")
    if counts is None:
        return spark.createDataFrame([], "company_id string, name string, patent_count bigint")
    top = counts.orderBy(F.desc("patent_count"), "company_id").limit(k)
    names = stored(spark, store_root, COMPANIES).select("company_id", "name")
    return names.join(F.broadcast(top), "company_id").select("company_id", "name", "patent_count").orderBy(
        F.desc("patent_count"), "company_id"
    )


def inventor_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """Per linked inventor: name and patent count, from the streamed counts."""
    counts = total_counts(spark, store_root, INVENTOR_COUNTS, "inventor_id")
    if counts is None:
        return spark.createDataFrame([], "inventor_id string, name string, patent_count bigint")
    names = stored(spark, store_root, INVENTORS).select("inventor_id", "name")
    return counts.join(names, "inventor_id").select("inventor_id", "name", "patent_count")
