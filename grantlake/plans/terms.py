"""Words of patent titles over the years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.arithmetic import percent_of
from grantlake.model import Model
from grantlake.plans.model_sql import pct_sql, with_model

#: Everything but letters, combining marks and decimal digits of any script.
BETWEEN_TERMS = r"[^\p{L}\p{M}\p{Nd}]+"


def distinct_terms(text: str) -> Column:
    """The distinct lower-case words of a text; accents stay, and nothing is normalized."""
    return F.filter(F.array_distinct(F.split(F.lower(text), BETWEEN_TERMS)), lambda t: t != "")


def title_term_trends(model: Model) -> DataFrame:
    """Per word and grant year: patents with the word in their title, their share, and the word's first year.

    Patents with a blank title have no words but count among their year's patents.
    """
    patents = model.dated_patents().select("year", "title")
    per_year = patents.groupBy("year").agg(F.count("*").alias("all_patents"))
    used = patents.select("year", F.explode(distinct_terms("title")).alias("term"))
    counts = used.groupBy("term", "year").agg(F.count("*").alias("patent_count")).join(per_year, "year")
    # A term has at most one row per year here.
    return counts.select(
        "term", "year", "patent_count", percent_of("patent_count", "all_patents").alias("percentage"),
        F.min("year").over(Window.partitionBy("term")).alias("first_year"),
    )


# ------------------------------------------------------------------------
# The trends stated as SQL (DuckDB), used by the tests.

TITLE_TERM_TRENDS_SQL = with_model(f"""
, w AS (SELECT patent_id, year, unnest(list_distinct(string_split_regex(lower(title), '{BETWEEN_TERMS}'))) AS term
        FROM patents WHERE year > 0),
c AS (SELECT term, year, count(*) AS n FROM w WHERE term <> '' GROUP BY ALL),
y AS (SELECT year, count(*) AS total FROM patents WHERE year > 0 GROUP BY year)
SELECT term, year, n AS patent_count, {pct_sql('n', 'total')} AS percentage, min(year) OVER (PARTITION BY term) AS first_year
FROM c JOIN y USING (year)
""")
