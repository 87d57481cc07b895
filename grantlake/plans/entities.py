"""Per-inventor and per-company analyses over the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions.arithmetic import percent_of
from grantlake.model import Model
from grantlake.operators.ranking import full_ranks
from grantlake.operators.topk import top_k_per_group
from grantlake.plans.analytics import company_patent_counts, dated_inventor_stats, inventor_patent_counts
from grantlake.plans.model_sql import pct_sql, with_model

_MEASURES = ["rank", "dense_rank", "percent_rank", "quartile"]


def ranked_inventors_full(model: Model, buckets: int = 4) -> DataFrame:
    """Rank measures for every linked inventor (not only a leaderboard)."""
    ranked = full_ranks(inventor_patent_counts(model), "inventor_id", "patent_count", buckets)
    return model.inventors.join(ranked, "inventor_id").select(
        "inventor_id", "name", "country", "patent_count", *_MEASURES
    )


def ranked_companies(model: Model, buckets: int = 4) -> DataFrame:
    """Rank measures for every linked company by distinct patents."""
    ranked = full_ranks(company_patent_counts(model), "company_id", "patent_count", buckets)
    return model.companies.join(ranked, "company_id").select("company_id", "name", "patent_count", *_MEASURES)


def inventor_active_span(model: Model) -> DataFrame:
    """First and last dated year, distinct active years and dated patents per inventor."""
    return dated_inventor_stats(model).select(
        "inventor_id", "first_year", "last_year", "active_years", "total_patents"
    )


def company_patent_share(model: Model) -> DataFrame:
    """Each linked company's patents and share of all patents with a company."""
    counts = company_patent_counts(model)
    total = model.patent_companies.select("patent_id").distinct().agg(F.count(F.lit(1)).alias("_t"))
    return (
        counts.join(model.companies, "company_id")
        .crossJoin(F.broadcast(total))
        .select("company_id", "name", "patent_count", percent_of("patent_count", "_t").alias("percentage"))
    )


def company_inventor_pairs(model: Model) -> DataFrame:
    """(company_id, inventor_id, shared_patents): patents linked to both.

    Joined on patent id (teams and owner lists are short), then counted per
    pair with map-side partial aggregation.
    """
    joint = model.patent_companies.join(model.patent_inventors, "patent_id")
    return joint.groupBy("company_id", "inventor_id").agg(F.count(F.lit(1)).alias("shared_patents"))


def company_inventor_counts(model: Model) -> DataFrame:
    """Per linked company: its patents and the distinct inventors on them."""
    inventors = company_inventor_pairs(model).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("inventor_count")
    )
    return (
        company_patent_counts(model)
        .join(model.companies, "company_id")
        .join(inventors, "company_id", "left")
        .select(
            "company_id",
            "name",
            "patent_count",
            F.coalesce("inventor_count", F.lit(0)).cast("long").alias("inventor_count"),
        )
    )


def inventor_main_company(model: Model) -> DataFrame:
    """For each inventor, the company owning most of its patents (ties by company id).

    A ``min`` over (-shared, company_id) per inventor is an ordinary partial
    aggregate, so a prolific inventor is reduced map-side.
    """
    pairs = company_inventor_pairs(model)
    best = pairs.groupBy("inventor_id").agg(
        F.min(F.struct((-F.col("shared_patents")).alias("neg"), F.col("company_id"))).alias("_best")
    )
    return best.select(
        "inventor_id", F.col("_best.company_id").alias("company_id"), (-F.col("_best.neg")).alias("shared_patents")
    )


def top_inventors_per_company(model: Model, k: int = 3) -> DataFrame:
    """For each company, its k inventors named on most of its patents (ties by id)."""
    pairs = company_inventor_pairs(model)
    top = top_k_per_group(
        pairs, ["company_id"], [F.desc("shared_patents"), F.asc("inventor_id")], k, ["inventor_id"]
    )
    return top.select("company_id", "inventor_id", "shared_patents", "position")


# ------------------------------------------------------------------------
# Expected results stated as SQL (DuckDB), used by the tests.

RANKED_INVENTORS_FULL_SQL = with_model("""
, c AS (SELECT i.inventor_id, i.name, i.country, count(*) AS patent_count
        FROM inventors i JOIN patent_inventors pi USING (inventor_id) GROUP BY ALL)
SELECT inventor_id, name, country, patent_count,
       rank() OVER w AS rank, dense_rank() OVER w AS dense_rank, percent_rank() OVER w AS percent_rank,
       CAST(ntile(4) OVER (ORDER BY patent_count DESC, inventor_id) AS INTEGER) AS quartile
FROM c WINDOW w AS (ORDER BY patent_count DESC)
""")

RANKED_COMPANIES_SQL = with_model("""
, c AS (SELECT co.company_id, co.name, count(*) AS patent_count
        FROM companies co JOIN patent_companies pc USING (company_id) GROUP BY ALL)
SELECT company_id, name, patent_count,
       rank() OVER w AS rank, dense_rank() OVER w AS dense_rank, percent_rank() OVER w AS percent_rank,
       CAST(ntile(4) OVER (ORDER BY patent_count DESC, company_id) AS INTEGER) AS quartile
FROM c WINDOW w AS (ORDER BY patent_count DESC)
""")

INVENTOR_ACTIVE_SPAN_SQL = with_model("""
SELECT pi.inventor_id, min(p.year) AS first_year, max(p.year) AS last_year,
       count(DISTINCT p.year) AS active_years, count(DISTINCT p.patent_id) AS total_patents
FROM patent_inventors pi JOIN patents p USING (patent_id) WHERE p.year > 0 GROUP BY pi.inventor_id
""")

COMPANY_PATENT_SHARE_SQL = with_model(f"""
, t AS (SELECT count(DISTINCT patent_id) AS t FROM patent_companies),
c AS (SELECT company_id, count(*) AS n FROM patent_companies GROUP BY ALL)
SELECT c.company_id, co.name, c.n AS patent_count, {pct_sql('c.n', 't.t')} AS percentage
FROM c JOIN companies co USING (company_id), t
""")

COMPANY_INVENTOR_COUNTS_SQL = with_model("""
SELECT pc.company_id, co.name, count(DISTINCT pc.patent_id) AS patent_count,
       count(DISTINCT pi.inventor_id) AS inventor_count
FROM patent_companies pc JOIN companies co USING (company_id)
LEFT JOIN patent_inventors pi ON pi.patent_id = pc.patent_id
GROUP BY pc.company_id, co.name
""")

INVENTOR_MAIN_COMPANY_SQL = with_model("""
, s AS (SELECT pi.inventor_id, pc.company_id, count(*) AS shared_patents
        FROM patent_inventors pi JOIN patent_companies pc USING (patent_id) GROUP BY ALL)
SELECT inventor_id, company_id, shared_patents FROM (
  SELECT *, row_number() OVER (PARTITION BY inventor_id ORDER BY shared_patents DESC, company_id) AS r FROM s)
WHERE r = 1
""")

TOP_INVENTORS_PER_COMPANY_SQL = with_model("""
, s AS (SELECT pc.company_id, pi.inventor_id, count(*) AS shared_patents
        FROM patent_inventors pi JOIN patent_companies pc USING (patent_id) GROUP BY ALL)
SELECT company_id, inventor_id, shared_patents, position::INTEGER AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY shared_patents DESC, inventor_id) AS position
  FROM s) WHERE position <= 3
""")
