"""Country analyses with each inventor's country taken from the location feed.

The model's stored country is blank by default; these analyses build the
model with the country of the place named on each inventor's first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.model import MAX_NAME_LENGTH, Model
from grantlake.operators.skew import split_join
from grantlake.plans.analytics import country_shares, top_countries
from grantlake.plans.load import company_first_rows, location_countries
from grantlake.sources.feeds import Feeds
from grantlake.plans.model_sql import pct_sql, with_model


def top_countries_by_location(located: Model) -> DataFrame:
    """Country shares over a model whose inventors carry their location country."""
    return top_countries(located)


def _dated_links_with_country(located: Model) -> DataFrame:
    links = split_join(
        located.patent_inventors,
        located.inventors.select("inventor_id", "country"),
        "inventor_id",
        "inner",
        located.hot_inventors,
    )
    return links.join(located.dated_patents().select("patent_id", "year"), "patent_id")


def country_yearly_trends(located: Model) -> DataFrame:
    """Distinct dated patents per inventor country group and year."""
    rows = _dated_links_with_country(located).select("country", "year", "patent_id").distinct()
    counts = rows.groupBy("country", "year").agg(F.count(F.lit(1)).alias("patent_count"))
    return counts.select(F.coalesce("country", F.lit("Unknown")).alias("country"), "year", "patent_count")


def inventors_per_country_year(located: Model) -> DataFrame:
    """Distinct active inventors per inventor country group and year."""
    rows = _dated_links_with_country(located).select("country", "year", "inventor_id").distinct()
    counts = rows.groupBy("country", "year").agg(F.count(F.lit(1)).alias("inventor_count"))
    return counts.select(F.coalesce("country", F.lit("Unknown")).alias("country"), "year", "inventor_count")


def owner_country_shares(feeds: Feeds, model: Model) -> DataFrame:
    """Patents and percentage share per owner country.

    A company's country is the location feed's country for the place named on
    its first assignee row (null when missing or unknown, labelled
    'Unknown'), the same rule the inventor shares use. Shares are over the
    company links, a patent counting once per country group it touches.
    """
    first = company_first_rows(feeds.assignees).filter(F.length("name") <= MAX_NAME_LENGTH)
    countries = first.join(location_countries(feeds.locations), "location_id", "left").select("company_id", "country")
    links = split_join(model.patent_companies, countries, "company_id", "inner", model.hot_companies)
    return country_shares(links)


# ------------------------------------------------------------------------
# Expected results stated as SQL (DuckDB), used by the tests.

TOP_COUNTRIES_BY_LOCATION_SQL = with_model(f"""
, g AS (SELECT l.country, count(DISTINCT pi.patent_id) AS n
        FROM located l JOIN patent_inventors pi USING (inventor_id) GROUP BY l.country),
t AS (SELECT sum(n)::BIGINT AS s FROM g)
SELECT coalesce(country, 'Unknown') AS country, n AS patent_count, {pct_sql('n', 's')} AS percentage
FROM g, t ORDER BY patent_count DESC, country
""")

COUNTRY_YEARLY_TRENDS_SQL = with_model("""
SELECT coalesce(l.country, 'Unknown') AS country, p.year, count(DISTINCT pi.patent_id) AS patent_count
FROM located l JOIN patent_inventors pi USING (inventor_id) JOIN patents p USING (patent_id)
WHERE p.year > 0 GROUP BY l.country, p.year
""")

INVENTORS_PER_COUNTRY_YEAR_SQL = with_model("""
SELECT coalesce(l.country, 'Unknown') AS country, p.year, count(DISTINCT pi.inventor_id) AS inventor_count
FROM located l JOIN patent_inventors pi USING (inventor_id) JOIN patents p USING (patent_id)
WHERE p.year > 0 GROUP BY l.country, p.year
""")

OWNER_COUNTRY_SHARES_SQL = with_model(f"""
, oc AS (SELECT c.company_id, l.country FROM cfirst c LEFT JOIN lfirst l ON l.location_id = c.location_id
         WHERE length(c.name) <= 255),
g AS (SELECT oc.country, count(DISTINCT pc.patent_id) AS n
      FROM oc JOIN patent_companies pc USING (company_id) GROUP BY oc.country),
t AS (SELECT sum(n)::BIGINT AS s FROM g)
SELECT coalesce(country, 'Unknown') AS country, n AS patent_count, {pct_sql('n', 's')} AS percentage
FROM g, t ORDER BY patent_count DESC, country
""")
