"""Moves of inventors from company to company."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.model import Model
from grantlake.plans.model_sql import with_model


def yearly_companies(model: Model) -> DataFrame:
    """(inventor_id, year, company_id): the company on most of the inventor's patents of that year.

    Ties go to the smallest company id. Years without any company are left out.
    """
    patents = model.dated_patents().select("patent_id", "year")
    shared = patents.join(model.patent_inventors, "patent_id").join(model.patent_companies, "patent_id")
    counts = shared.groupBy("inventor_id", "year", "company_id").agg(F.count("*").alias("n"))
    return counts.groupBy("inventor_id", "year").agg(F.min_by("company_id", F.struct(-F.col("n"), "company_id")).alias("company_id"))


def inventor_moves(model: Model) -> DataFrame:
    """Per pair of companies, how often inventors went from one to the other, and how many did.

    A move is a change of company between two consecutive years that an inventor
    has one in, however far apart; someone who goes back and forth moves each time.
    """
    career = Window.partitionBy("inventor_id").orderBy("year")
    steps = yearly_companies(model).select("inventor_id", F.lag("company_id").over(career).alias("from_company"), F.col("company_id").alias("to_company"))
    each = steps.filter("from_company <> to_company").groupBy("from_company", "to_company", "inventor_id").agg(F.count("*").alias("n"))
    return each.groupBy("from_company", "to_company").agg(F.sum("n").alias("moves"), F.count("*").alias("inventors"))


# ------------------------------------------------------------------------
# The moves stated as SQL (DuckDB), used by the tests.

INVENTOR_MOVES_SQL = with_model("""
, n AS (SELECT pi.inventor_id, p.year, pc.company_id, count(DISTINCT p.patent_id) AS n
        FROM patents p JOIN patent_inventors pi USING (patent_id) JOIN patent_companies pc USING (patent_id)
        WHERE p.year > 0 GROUP BY ALL),
y AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY inventor_id, year ORDER BY n DESC, company_id) = 1),
s AS (SELECT inventor_id, lag(company_id) OVER (PARTITION BY inventor_id ORDER BY year) AS from_company,
             company_id AS to_company FROM y)
SELECT from_company, to_company, count(*) AS moves, count(DISTINCT inventor_id) AS inventors
FROM s WHERE from_company <> to_company GROUP BY ALL
""")
