"""Patent counts for every combination of year, type and inventor country, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.model import Model
from grantlake.operators.skew import split_join
from grantlake.plans.model_sql import with_model
from grantlake.plans.trends import dated_first_rows
from grantlake.sinks.snapshots import new_snapshot, publish, read_table, write_counted
from grantlake.sources.feeds import Feeds

CUBE = "patent_cube"


def _typed_patents(patent_feed: DataFrame) -> DataFrame:
    """(patent_id, year, patent_type) of the dated patents, the type taken from their first row."""
    dated = dated_first_rows(patent_feed, ["patent_type"])
    return dated.filter("year > 0").select("patent_id", "year", F.coalesce("patent_type", F.lit("Unknown")).alias("patent_type"))


def patent_cube(feeds: Feeds, located: Model) -> DataFrame:
    """(year, patent_type, country, patent_count); a null dimension means all of its values.

    ``located`` is the model whose inventors carry their location's country. A
    patent counts once in the row of each of its inventors' countries and once
    in every row for all countries, so countries may add up to more than their
    total. That is why there are two sums: one over the distinct countries of each
    patent, one over the patents. Both start from counts of the finest groups, so
    the subtotals never touch the patents again.
    """
    patents = _typed_patents(feeds.patents)
    countries = split_join(
        located.patent_inventors, located.inventors.select("inventor_id", "country"), "inventor_id", "inner", located.hot_inventors
    ).select("patent_id", F.coalesce("country", F.lit("Unknown")).alias("country")).distinct()
    by_country = patents.join(countries, "patent_id", "left").groupBy(
        "year", "patent_type", F.coalesce("country", F.lit("Unknown")).alias("country")
    ).agg(F.count("*").alias("n"))
    overall = patents.groupBy("year", "patent_type").agg(F.count("*").alias("n"))
    total = F.sum("n").alias("patent_count")
    with_country = by_country.groupingSets(
        [["year", "patent_type", "country"], ["year", "country"], ["patent_type", "country"], ["country"]],
        "year", "patent_type", "country",
    ).agg(total)
    return with_country.unionByName(overall.cube("year", "patent_type").agg(total), allowMissingColumns=True)


def publish_patent_cube(spark: SparkSession, feeds: Feeds, located: Model, root: str) -> DataFrame:
    """Store the cube under ``root`` in place of the previous one, and return the stored table."""
    snapshot = new_snapshot(root)
    write_counted(patent_cube(feeds, located).coalesce(1), f"{snapshot}/{CUBE}")
    publish(spark, root, snapshot)
    return read_table(spark, root, CUBE)


# ------------------------------------------------------------------------
# The cube stated as SQL (DuckDB), used by the tests.

PATENT_CUBE_SQL = with_model("""
, d AS (SELECT p.patent_id, p.year, coalesce(f.patent_type, 'Unknown') AS patent_type, coalesce(l.country, 'Unknown') AS country
        FROM patents p JOIN pfirst f USING (patent_id) LEFT JOIN patent_inventors pi USING (patent_id)
        LEFT JOIN located l USING (inventor_id) WHERE p.year > 0)
SELECT year, patent_type, country, count(DISTINCT patent_id) AS patent_count
FROM d GROUP BY CUBE (year, patent_type, country) HAVING count(*) > 0
""")
