"""The standard analyses over the patent model.

Each function takes a :class:`grantlake.model.Model` and returns a lazy
DataFrame with a fixed column order. Link tables hold unique pairs whose ends
exist, so "distinct patents per inventor" is a plain partial-aggregated count.

Ties are broken by ascending id (code-point order) wherever a cut or a
position depends on order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.arithmetic import growth_percent, percent_of, ratio_2dp
from grantlake.model import Model
from grantlake.plans.model_sql import pct_sql, with_model
from grantlake.operators.ranking import leaderboard_ranks
from grantlake.operators.skew import split_join


def inventor_patent_counts(model: Model) -> DataFrame:
    """(inventor_id, patent_count) for every linked inventor."""
    return model.patent_inventors.groupBy("inventor_id").agg(F.count(F.lit(1)).alias("patent_count"))


def company_patent_counts(model: Model) -> DataFrame:
    """(company_id, patent_count) for every linked company."""
    return model.patent_companies.groupBy("company_id").agg(F.count(F.lit(1)).alias("patent_count"))


def top_inventors(model: Model, k: int = 10) -> DataFrame:
    """The k inventors linked to the most distinct patents (ties by inventor_id)."""
    top = inventor_patent_counts(model).orderBy(F.desc("patent_count"), "inventor_id").limit(k)
    return (
        model.with_inventors(top)
        .select("inventor_id", "name", "country", "patent_count")
        .orderBy(F.desc("patent_count"), "inventor_id")
    )


def top_companies(model: Model, k: int = 10) -> DataFrame:
    """The k companies linked to the most distinct patents (ties by company_id)."""
    top = company_patent_counts(model).orderBy(F.desc("patent_count"), "company_id").limit(k)
    return (
        model.with_companies(top)
        .select("company_id", "name", "patent_count")
        .orderBy(F.desc("patent_count"), "company_id")
    )


def country_shares(links_with_country: DataFrame) -> DataFrame:
    """Distinct patents and percentage share per raw country group.

    ``links_with_country`` has (patent_id, country). Groups are formed on the
    raw value (null, '' and 'Unknown' differ); null is labelled 'Unknown'
    afterwards. The denominator is the sum of the group counts.
    """
    per_group = (
        links_with_country.select("country", "patent_id")
        .distinct()
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )
    total = per_group.agg(F.sum("patent_count").alias("_total"))
    return (
        per_group.crossJoin(F.broadcast(total))
        .select(
            F.coalesce(F.col("country"), F.lit("Unknown")).alias("country"),
            "patent_count",
            percent_of("patent_count", "_total").alias("percentage"),
        )
        .orderBy(F.desc("patent_count"), "country")
    )


def top_countries(model: Model) -> DataFrame:
    """Patents and percentage share per inventor country as the model stores it."""
    links = split_join(
        model.patent_inventors,
        model.inventors.select("inventor_id", "country"),
        "inventor_id",
        "inner",
        model.hot_inventors,
    )
    return country_shares(links)


def year_counts(model: Model) -> DataFrame:
    """(year, patent_count) over dated patents."""
    return model.dated_patents().groupBy("year").agg(F.count(F.lit(1)).alias("patent_count"))


def with_growth(counts: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Add previous listed year's count and growth to (…, year, patent_count)."""
    w = Window.partitionBy(*(partition or [])).orderBy("year")
    prev = F.lag("patent_count").over(w)
    return counts.withColumn("previous_year_count", prev).withColumn(
        "yoy_growth", growth_percent("patent_count", "previous_year_count")
    )


def yearly_trends(model: Model) -> DataFrame:
    """Dated patents per year with the previous listed year's count and growth.

    One row per year, so the un-partitioned window sees a few dozen rows. It
    runs newest first (``lead`` is the previous listed year), so its output is
    already in the result order and the final sort needs no extra exchange.
    """
    w = Window.orderBy(F.desc("year"))
    return (
        year_counts(model)
        .withColumn("previous_year_count", F.lead("patent_count").over(w))
        .withColumn("yoy_growth", growth_percent("patent_count", "previous_year_count"))
        .select("year", "patent_count", "previous_year_count", "yoy_growth")
        .orderBy(F.desc("year"))
    )


def _name_lists(links_of_top: DataFrame, names: DataFrame, entity_col: str, out: str) -> DataFrame:
    # The links of k patents are few, but their count also depends on team
    # sizes, so Spark decides on a broadcast from the measured size.
    named = names.join(links_of_top, entity_col)
    # Distinct names sorted by code point (binary string order), ', '-joined;
    # null when the patent has no names at all.
    name_list = F.expr("listagg(DISTINCT name, ', ') WITHIN GROUP (ORDER BY name)")
    return named.groupBy("patent_id").agg(name_list.alias(out))


def joined_data(model: Model, k: int = 20) -> DataFrame:
    """The k most recent patents (year desc, id asc) with their name lists.

    The k patents are chosen first, so only their links are joined and
    aggregated (k times the team size), never the full fan-out of every
    patent's inventors times its owners.
    """
    recent = model.patents.select("patent_id", "title", "year").orderBy(
        F.desc_nulls_first("year"), "patent_id"
    ).limit(k)
    recent_ids = recent.select("patent_id")
    inv_links = model.patent_inventors.join(F.broadcast(recent_ids), "patent_id")
    com_links = model.patent_companies.join(F.broadcast(recent_ids), "patent_id")
    inventors = _name_lists(inv_links, model.inventors.select("inventor_id", "name"), "inventor_id", "inventors")
    assignees = _name_lists(com_links, model.companies.select("company_id", "name"), "company_id", "assignees")
    return (
        recent.join(inventors, "patent_id", "left")
        .join(assignees, "patent_id", "left")
        .select("patent_id", "title", "year", "inventors", "assignees")
        .orderBy(F.desc_nulls_first("year"), "patent_id")
    )


def dated_inventor_stats(model: Model) -> DataFrame:
    """Per inventor with dated patents: total_patents, active_years, first and last year."""
    dated = model.patent_inventors.join(model.dated_patents().select("patent_id", "year"), "patent_id")
    return dated.groupBy("inventor_id").agg(
        F.count(F.lit(1)).alias("total_patents"),
        F.count_distinct("year").alias("active_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def cte_analysis(model: Model, top: int = 20) -> DataFrame:
    """The top inventors by dated patents against the mean over all of them."""
    stats = dated_inventor_stats(model).select("inventor_id", "total_patents", "active_years")
    mean = stats.agg(F.avg("total_patents").alias("_mean"))
    leaders = stats.orderBy(F.desc("total_patents"), "inventor_id").limit(top)
    w = Window.orderBy(F.desc("total_patents"), "inventor_id")
    ranked = leaders.crossJoin(F.broadcast(mean)).withColumn("rank", F.row_number().over(w).cast("long"))
    named = model.with_inventors(ranked)
    return named.select(
        "rank",
        "name",
        "country",
        "total_patents",
        "active_years",
        ratio_2dp("total_patents", "active_years").alias("patents_per_year"),
        F.when(F.col("total_patents") > F.col("_mean"), F.lit("Above Average"))
        .otherwise(F.lit("Below Average"))
        .alias("performance_category"),
    ).orderBy("rank")


def ranked_inventors(model: Model, top: int = 50, buckets: int = 4) -> DataFrame:
    """The first ``top`` inventors with rank measures over all linked inventors."""
    ranked = leaderboard_ranks(inventor_patent_counts(model), "inventor_id", "patent_count", top, buckets)
    named = model.with_inventors(ranked)
    return named.orderBy("_r").select(
        "inventor_id", "name", "country", "patent_count", "rank", "dense_rank", "percent_rank", "quartile"
    )


def patent_summary(model: Model) -> DataFrame:
    """Every patent with its distinct inventor and company counts (0 when none).

    Each side is counted per patent first, so the join never forms the
    inventors-times-companies fan-out.
    """
    inv = model.patent_inventors.groupBy("patent_id").agg(F.count(F.lit(1)).alias("inventor_count"))
    com = model.patent_companies.groupBy("patent_id").agg(F.count(F.lit(1)).alias("company_count"))
    return model.patents.join(inv, "patent_id", "left").join(com, "patent_id", "left").select(
        "patent_id",
        "title",
        "year",
        F.coalesce("inventor_count", F.lit(0)).cast("long").alias("inventor_count"),
        F.coalesce("company_count", F.lit(0)).cast("long").alias("company_count"),
    )


# ------------------------------------------------------------------------
# Expected results of the analyses above stated as SQL (DuckDB), used by the tests.

TOP_COUNTRIES_SQL = with_model(f"""
, g AS (SELECT i.country, count(DISTINCT pi.patent_id) AS n
        FROM inventors i JOIN patent_inventors pi ON i.inventor_id = pi.inventor_id GROUP BY i.country),
t AS (SELECT sum(n)::BIGINT AS s FROM g)
SELECT coalesce(country, 'Unknown') AS country, n AS patent_count, {pct_sql('n', 's')} AS percentage
FROM g, t ORDER BY patent_count DESC, country
""")

YEARLY_TRENDS_SQL = with_model(f"""
, y AS (SELECT year, count(*) AS n FROM patents WHERE year > 0 GROUP BY year),
l AS (SELECT year, n, lag(n) OVER (ORDER BY year) AS p FROM y)
SELECT year::INTEGER AS year, n AS patent_count, p AS previous_year_count,
       CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE {pct_sql('n - p', 'p')} END AS yoy_growth
FROM l ORDER BY year DESC
""")

JOINED_DATA_SQL = with_model("""
, recent AS (SELECT patent_id, title, year FROM patents ORDER BY year DESC, patent_id LIMIT 20),
inv AS (SELECT pi.patent_id, string_agg(DISTINCT i.name, ', ' ORDER BY i.name) AS inventors
        FROM patent_inventors pi JOIN inventors i USING (inventor_id)
        WHERE pi.patent_id IN (SELECT patent_id FROM recent) GROUP BY pi.patent_id),
com AS (SELECT pc.patent_id, string_agg(DISTINCT c.name, ', ' ORDER BY c.name) AS assignees
        FROM patent_companies pc JOIN companies c USING (company_id)
        WHERE pc.patent_id IN (SELECT patent_id FROM recent) GROUP BY pc.patent_id)
SELECT r.patent_id, r.title, r.year, inv.inventors, com.assignees
FROM recent r LEFT JOIN inv USING (patent_id) LEFT JOIN com USING (patent_id)
ORDER BY r.year DESC, r.patent_id
""")
