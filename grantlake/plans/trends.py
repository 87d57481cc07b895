"""Time-based analyses: grants per year, month, release, type and company.

All per-year windows run over aggregated rows (one per year, or one per
company and year), never over raw links, so no window sees more than a few
dozen rows per partition key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.arithmetic import percent_of
from grantlake.functions.dates import release_date, strict_iso_date, year_or_zero
from grantlake.model import Model
from grantlake.operators.topk import top_k_per_group
from grantlake.plans.analytics import with_growth, year_counts
from grantlake.plans.load import first_patent_rows
from grantlake.plans.model_sql import pct_sql, with_model


def monthly_grants(model: Model) -> DataFrame:
    """Dated patents per grant year and month."""
    dated = model.patents.filter(F.col("filing_date").isNotNull())
    return dated.groupBy(
        F.year("filing_date").cast("int").alias("year"), F.month("filing_date").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("patent_count"))


def cumulative_patents_by_year(model: Model) -> DataFrame:
    """Dated patents per year with the running total from the first year."""
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return year_counts(model).select("year", "patent_count", F.sum("patent_count").over(w).alias("cumulative_count"))


def dated_company_links(model: Model) -> DataFrame:
    """(company_id, patent_id, year) for company links to dated patents."""
    return model.patent_companies.join(model.dated_patents().select("patent_id", "year"), "patent_id")


def company_year_counts(model: Model) -> DataFrame:
    """(company_id, year, patent_count) over dated patents."""
    return dated_company_links(model).groupBy("company_id", "year").agg(F.count(F.lit(1)).alias("patent_count"))


def company_yearly_trends(model: Model) -> DataFrame:
    """Per company and year: patents, previous listed year's count and growth."""
    return with_growth(company_year_counts(model), ["company_id"]).select(
        "company_id", "year", "patent_count", "previous_year_count", "yoy_growth"
    )


def company_rolling_3yr_counts(model: Model) -> DataFrame:
    """Per company and year: patents that year and over the two calendar years before.

    A patent has one year, so distinct patents over a span of years is the
    sum of the yearly counts; gap years contribute 0 through a range frame.
    """
    w = Window.partitionBy("company_id").orderBy("year").rangeBetween(-2, 0)
    return company_year_counts(model).select(
        "company_id", "year", "patent_count", F.sum("patent_count").over(w).alias("rolling_3yr_count")
    )


def top_companies_per_year(model: Model, k: int = 5) -> DataFrame:
    """For every grant year the k companies with most dated patents (ties by id)."""
    counts = company_year_counts(model)
    top = top_k_per_group(counts, ["year"], [F.desc("patent_count"), F.asc("company_id")], k, ["company_id"])
    return top.join(model.companies, "company_id").select("year", "company_id", "name", "patent_count", "position")


def first_time_inventors_per_year(model: Model) -> DataFrame:
    """Per year: distinct active inventors and those whose first dated year it is."""
    active = (
        model.patent_inventors.join(model.dated_patents().select("patent_id", "year"), "patent_id")
        .select("inventor_id", "year")
        .distinct()
    )
    first = active.groupBy("inventor_id").agg(F.min("year").alias("year"))
    new = first.groupBy("year").agg(F.count(F.lit(1)).alias("new_inventors"))
    per_year = active.groupBy("year").agg(F.count(F.lit(1)).alias("active_inventors"))
    return per_year.join(new, "year", "left").select(
        "year", "active_inventors", F.coalesce("new_inventors", F.lit(0)).cast("long").alias("new_inventors")
    )


def inventor_cohort_retention(model: Model) -> DataFrame:
    """Per year of first patents and year since then: how many of those inventors patented again.

    Years in which nobody of a cohort was active are listed too, up to the last grant year.
    """
    dated = model.dated_patents().select("patent_id", "year")
    inventors = (
        model.patent_inventors.join(dated, "patent_id")
        .groupBy("inventor_id")
        .agg(F.min("year").alias("cohort_year"), F.collect_set("year").alias("years"))
    )
    active = (
        inventors.select("cohort_year", F.explode("years").alias("year"))
        .groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # Everyone is active in the first year, so its count is the cohort's size.
    sizes = active.filter("years_since = 0").select("cohort_year", F.col("active").alias("cohort_size"))
    last = dated.agg(F.max("year").alias("last_year"))
    grid = sizes.crossJoin(last).select(
        "cohort_year", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("last_year") - F.col("cohort_year"))).alias("years_since")
    )
    active_inventors = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(active, ["cohort_year", "years_since"], "left").select(
        "cohort_year", "years_since", "cohort_size", active_inventors.alias("active_inventors"),
        percent_of(active_inventors, F.col("cohort_size")).alias("retention"),
    )


def dated_first_rows(patent_feed: DataFrame, columns: list[str]) -> DataFrame:
    first = first_patent_rows(patent_feed, ["patent_date", *columns])
    return first.withColumn("filing_date", strict_iso_date("patent_date")).withColumn(
        "year", year_or_zero("filing_date")
    )


def patent_type_mix_by_year(patent_feed: DataFrame) -> DataFrame:
    """Per year and first-row patent type: patents and share of the year's patents."""
    rows = dated_first_rows(patent_feed, ["patent_type"]).filter("year > 0")
    counts = rows.groupBy("year", "patent_type").agg(F.count(F.lit(1)).alias("patent_count"))
    # One row per (year, type): the per-year window holds a handful of rows.
    total = F.sum("patent_count").over(Window.partitionBy("year"))
    return counts.select("year", "patent_type", "patent_count", percent_of(F.col("patent_count"), total).alias("percentage"))


def claims_by_year(patent_feed: DataFrame) -> DataFrame:
    """Per year: patents, those with a usable claim count, mean and maximum claims."""
    rows = dated_first_rows(patent_feed, ["num_claims"]).filter("year > 0")
    claims = F.when(F.col("num_claims").rlike(r"^[0-9]+\z"), F.expr("try_cast(num_claims AS BIGINT)"))
    return (
        rows.withColumn("claims", claims)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("patents"),
            F.count("claims").alias("with_claims"),
            F.avg("claims").alias("avg_claims"),
            F.max("claims").alias("max_claims"),
        )
    )


def late_arrivals(patent_feed: DataFrame, days: int = 7) -> DataFrame:
    """Patents whose first row came in a release more than ``days`` after grant."""
    rows = dated_first_rows(patent_feed, ["filename"]).withColumn("release_date", release_date("filename"))
    late = F.datediff("release_date", "filing_date")
    return rows.filter(F.col("filing_date").isNotNull() & F.col("release_date").isNotNull() & (late > days)).select(
        "patent_id", "filing_date", "release_date", late.cast("int").alias("days_late")
    )


def release_file_counts(patent_feed: DataFrame) -> DataFrame:
    """Rows and distinct present patent ids per weekly release file."""
    return patent_feed.groupBy("filename").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("patent_id").alias("distinct_patents")
    ).select("filename", release_date("filename").alias("release_date"), "row_count", "distinct_patents")


# ------------------------------------------------------------------------
# Expected results stated as SQL (DuckDB), used by the tests.

_GROWTH = f"CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE {pct_sql('n - p', 'p')} END"

MONTHLY_GRANTS_SQL = with_model("""
SELECT year(filing_date)::INTEGER AS year, month(filing_date)::INTEGER AS month, count(*) AS patent_count
FROM patents WHERE filing_date IS NOT NULL GROUP BY ALL
""")

CUMULATIVE_PATENTS_BY_YEAR_SQL = with_model("""
SELECT year, count(*) AS patent_count,
       (sum(count(*)) OVER (ORDER BY year))::BIGINT AS cumulative_count
FROM patents WHERE year > 0 GROUP BY year
""")

COMPANY_YEARLY_TRENDS_SQL = with_model(f"""
, c AS (SELECT pc.company_id, p.year, count(*) AS n FROM patent_companies pc
        JOIN patents p USING (patent_id) WHERE p.year > 0 GROUP BY ALL),
l AS (SELECT *, lag(n) OVER (PARTITION BY company_id ORDER BY year) AS p FROM c)
SELECT company_id, year, n AS patent_count, p AS previous_year_count, {_GROWTH} AS yoy_growth FROM l
""")

COMPANY_ROLLING_3YR_COUNTS_SQL = with_model("""
, l AS (SELECT pc.company_id, p.year, pc.patent_id FROM patent_companies pc
        JOIN patents p USING (patent_id) WHERE p.year > 0),
c AS (SELECT company_id, year, count(*) AS n FROM l GROUP BY ALL)
SELECT c.company_id, c.year, c.n AS patent_count,
       (SELECT count(DISTINCT l.patent_id) FROM l
        WHERE l.company_id = c.company_id AND l.year BETWEEN c.year - 2 AND c.year) AS rolling_3yr_count
FROM c
""")

TOP_COMPANIES_PER_YEAR_SQL = with_model("""
, c AS (SELECT p.year, pc.company_id, count(*) AS n FROM patent_companies pc
        JOIN patents p USING (patent_id) WHERE p.year > 0 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, company_id) AS position FROM c)
SELECT r.year, r.company_id, co.name, r.n AS patent_count, r.position::INTEGER AS position
FROM r JOIN companies co USING (company_id) WHERE position <= 5
""")

FIRST_TIME_INVENTORS_PER_YEAR_SQL = with_model("""
, a AS (SELECT DISTINCT pi.inventor_id, p.year FROM patent_inventors pi
        JOIN patents p USING (patent_id) WHERE p.year > 0),
f AS (SELECT inventor_id, min(year) AS fy FROM a GROUP BY ALL)
SELECT year, count(*) AS active_inventors,
       count(*) FILTER (WHERE year = fy) AS new_inventors
FROM a JOIN f USING (inventor_id) GROUP BY year
""")

_FIRST_ROWS = """
, fr AS (SELECT f.*, p.filing_date, p.year FROM pfirst f JOIN patents p USING (patent_id))
"""

PATENT_TYPE_MIX_BY_YEAR_SQL = with_model(_FIRST_ROWS + f"""
, c AS (SELECT year, patent_type, count(*) AS n FROM fr WHERE year > 0 GROUP BY ALL),
t AS (SELECT year, sum(n)::BIGINT AS s FROM c GROUP BY year)
SELECT c.year, c.patent_type, c.n AS patent_count, {pct_sql('c.n', 't.s')} AS percentage
FROM c JOIN t USING (year)
""")

CLAIMS_BY_YEAR_SQL = with_model(_FIRST_ROWS + """
, v AS (SELECT year, CASE WHEN regexp_full_match(num_claims, '[0-9]+') THEN TRY_CAST(num_claims AS BIGINT) END AS c
        FROM fr WHERE year > 0)
SELECT year, count(*) AS patents, count(c) AS with_claims, avg(c) AS avg_claims, max(c) AS max_claims
FROM v GROUP BY year
""")

_RELEASE = """CASE WHEN regexp_full_match(filename, 'ipg[0-9]{6}\\.xml') THEN CAST(try_strptime(
  (CASE WHEN CAST(substr(filename, 4, 2) AS INTEGER) <= 25 THEN '20' ELSE '19' END) || substr(filename, 4, 6),
  '%Y%m%d') AS DATE) END"""

LATE_ARRIVALS_SQL = with_model(_FIRST_ROWS + f"""
, r AS (SELECT patent_id, filing_date, {_RELEASE} AS release_date FROM fr)
SELECT patent_id, filing_date, release_date, (release_date - filing_date)::INTEGER AS days_late
FROM r WHERE filing_date IS NOT NULL AND release_date IS NOT NULL AND release_date - filing_date > 7
""")

RELEASE_FILE_COUNTS_SQL = with_model(f"""
SELECT filename, {_RELEASE} AS release_date, count(*) AS row_count, count(DISTINCT patent_id) AS distinct_patents
FROM pf GROUP BY filename
""")
