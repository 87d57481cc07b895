"""Every delivered version of each patent, with the current one marked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.functions.dates import strict_iso_date
from grantlake.plans.load import valid_key
from grantlake.plans.model_sql import with_model
from grantlake.sinks.snapshots import new_snapshot, publish, read_table, write_counted

VERSIONS = "patent_versions"


def patent_versions(patent_feed: DataFrame) -> DataFrame:
    """One row per patent and distinct content, numbered in order of first appearance.

    The content is title, filing date and the withdrawn mark, cleaned as in the
    load; two missing values are equal. The highest version is the current one,
    even if its title is blank or its date unreadable. Exact repeats of a row
    leave the history as it is.
    """
    rows = patent_feed.filter(valid_key("patent_id")).select(
        "patent_id", F.coalesce("patent_title", F.lit("")).alias("title"),
        strict_iso_date("patent_date").alias("filing_date"), "withdrawn", "line_no",
    )
    contents = rows.groupBy("patent_id", "title", "filing_date", "withdrawn").agg(F.min("line_no").alias("first_line_no"))
    in_order = Window.partitionBy("patent_id").orderBy("first_line_no")
    return contents.select(
        "patent_id", F.row_number().over(in_order).alias("version"), "title", "filing_date", "withdrawn", "first_line_no",
        F.lead("first_line_no").over(in_order).isNull().alias("is_current"),
    )


def publish_patent_versions(spark: SparkSession, patent_feed: DataFrame, root: str) -> DataFrame:
    """Store the history under ``root`` in place of the previous one, and return the stored table."""
    snapshot = new_snapshot(root)
    write_counted(patent_versions(patent_feed), f"{snapshot}/{VERSIONS}")
    publish(spark, root, snapshot)
    return read_table(spark, root, VERSIONS)


# ------------------------------------------------------------------------
# The history stated as SQL (DuckDB), used by the tests.

PATENT_VERSIONS_SQL = with_model("""
, v AS (SELECT patent_id, coalesce(patent_title, '') AS title,
               CASE WHEN regexp_full_match(patent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(patent_date, '%Y-%m-%d') AS DATE) END AS filing_date, withdrawn, line_no
        FROM pf WHERE patent_id IS NOT NULL AND length(patent_id) <= 100),
c AS (SELECT patent_id, title, filing_date, withdrawn, min(line_no) AS first_line_no FROM v GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY first_line_no)::INTEGER AS version,
             max(first_line_no) OVER (PARTITION BY patent_id) AS latest FROM c)
SELECT patent_id, version, title, filing_date, withdrawn, first_line_no, first_line_no = latest AS is_current FROM n
""")
