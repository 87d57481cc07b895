"""Writing the model into a relational database over JDBC.

Tables are written entities first, links after, each replaced as a whole
(``mode("overwrite")`` with ``truncate`` so the table definition survives),
in batches, with column types matching the model's DDL. The JDBC driver jar
for the target database must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.model import MODEL_TABLES, SQL_COLUMN_TYPES, Model


def write_model_jdbc(
    spark: SparkSession,
    model: Model,
    url: str,
    table_names: dict[str, str] | None = None,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    partitions: int = 8,
) -> DataFrame:
    """Write the five model tables to ``url``; return (table_name, row_count) read back.

    ``partitions`` caps the number of concurrent connections per table.
    """
    names = {t: t for t in MODEL_TABLES} | (table_names or {})
    props = dict(properties or {})
    counts = []
    for table, df in model.tables().items():
        (
            df.coalesce(partitions)
            .write.mode("overwrite")
            .option("truncate", "true")
            .option("batchsize", batch_size)
            .option("createTableColumnTypes", SQL_COLUMN_TYPES[table])
            .jdbc(url, names[table], properties=props)
        )
        back = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {names[table]}) counted", properties=props)
        counts.append((table, int(back.first()[0])))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
