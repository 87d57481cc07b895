"""Reading query results from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Links are counted first, so that names are looked up once for each inventor.
TOP_INVENTORS_JDBC_SQL = """
SELECT people.inventor_id, people.name, people.country, counted.patent_count
FROM (SELECT inventor_id, COUNT(*) AS patent_count FROM patent_inventors GROUP BY inventor_id) counted
JOIN inventors people ON people.inventor_id = counted.inventor_id
"""


def read_table_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range scans over numeric ``column``."""
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=dict(properties or {}),
    )


def read_top_inventors_jdbc(
    spark: SparkSession, url: str, k: int = 10, properties: dict[str, str] | None = None, partitions: int = 4
) -> DataFrame:
    """Run the top-inventors query inside the database and read the result.

    The database numbers the leaderboard rows; Spark reads them in
    ``partitions`` parallel ranges of that number and applies ``k`` as a
    filter that the JDBC source pushes down. ``k`` is validated as an integer
    and never spliced into the SQL text. (Spark's JDBC reader has no
    statement parameters, so the cut is a pushed predicate rather than a
    bound ``LIMIT``.)
    """
    if not isinstance(k, int) or k < 0:
        raise ValueError("k must be a non-negative integer")
    ranked = (
        "SELECT * FROM (SELECT t.*, ROW_NUMBER() OVER (ORDER BY patent_count DESC, inventor_id) AS position "
        f"FROM ({TOP_INVENTORS_JDBC_SQL}) t) r"
    )
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({ranked}) leaderboard")
        .option("partitionColumn", "position")
        .option("lowerBound", 1)
        .option("upperBound", max(k, 1) + 1)
        .option("numPartitions", partitions)
        .options(**(properties or {}))
        .load()
    )
    return (
        df.filter(df["position"] <= k)
        .orderBy("position")
        .select("inventor_id", "name", "country", df["patent_count"].cast("long").alias("patent_count"))
    )
