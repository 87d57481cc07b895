"""Making the model queryable with Spark SQL.

``register_model_views`` exposes the five model tables and the
``patent_summary`` view as temporary views, so analysts can query the model
with ``spark.sql``. ``create_model_tables`` creates them as stored tables and a
stored view in the session's catalog, over a published snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.model import MODEL_TABLES, PATENTS, SCHEMAS, Model
from grantlake.plans.analytics import patent_summary


def register_model_views(spark: SparkSession, model: Model, prefix: str = "") -> list[str]:
    """Register the model tables and ``patent_summary`` as temp views; return their names."""
    names = []
    for table, df in model.tables().items():
        df.createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    patent_summary(model).createOrReplaceTempView(prefix + "patent_summary")
    names.append(prefix + "patent_summary")
    return names


SUMMARY_VIEW = """
CREATE VIEW {db}.patent_summary AS
SELECT p.patent_id, p.title, p.year,
       coalesce(i.links, 0) AS inventor_count, coalesce(c.links, 0) AS company_count
FROM {db}.patents p
LEFT JOIN (SELECT patent_id, count(*) AS links FROM {db}.patent_inventors GROUP BY patent_id) i ON i.patent_id = p.patent_id
LEFT JOIN (SELECT patent_id, count(*) AS links FROM {db}.patent_companies GROUP BY patent_id) c ON c.patent_id = p.patent_id
"""


def create_model_tables(spark: SparkSession, snapshot: str, database: str = "default") -> list[str]:
    """Drop and recreate the five typed tables over ``snapshot`` and the stored view patent_summary.

    The tables have the model's declared columns, also where the snapshot has no
    rows. They point at the snapshot's files, which dropping them leaves alone.
    Returns the names of the six relations.
    """
    db = f"`{database}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"DROP VIEW IF EXISTS {db}.patent_summary")
    for table in MODEL_TABLES:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table])
        # The load stores patents in a folder per year.
        parts = "PARTITIONED BY (year)" if table == PATENTS else ""
        spark.sql(f"DROP TABLE IF EXISTS {db}.{table}")
        spark.sql(f"CREATE TABLE {db}.{table} ({columns}) USING parquet {parts} LOCATION '{snapshot}/{table}'")
        if parts:
            spark.catalog.recoverPartitions(f"{db}.{table}")
    spark.sql(SUMMARY_VIEW.format(db=db))
    return [f"{database}.{name}" for name in (*MODEL_TABLES, "patent_summary")]


def describe_relations(spark: SparkSession, relations: list[str]) -> DataFrame:
    """(relation, position, column_name, data_type, row_count) for every column of ``relations``."""
    rows = []
    for name in relations:
        found = spark.table(name)
        count = found.count()
        rows += [(name.rpartition(".")[2], k, f.name, f.dataType.simpleString(), count) for k, f in enumerate(found.schema, 1)]
    return spark.createDataFrame(rows, "relation string, position int, column_name string, data_type string, row_count bigint")
