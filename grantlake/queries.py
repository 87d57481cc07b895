"""Named queries: one function per query, each taking (spark, feeds_dir).

``feeds_dir`` is a folder holding the raw feeds as Parquet
(``patent_feed.parquet``, ``inventor_feed.parquet``, ``assignee_feed.parquet``
and ``location_feed.parquet``). Every function reads the feeds and returns the
query's DataFrame. Most are lazy; jobs, graphs, full rankings and the search for
hot keys run Spark jobs while the query is built.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.plans import (
    analytics,
    approx,
    audit,
    cube,
    entities,
    geography,
    history,
    jobs,
    moves,
    organizations,
    profile,
    terms,
    trends,
)
from grantlake.plans.load import (
    LoadOptions,
    build_model,
    load_companies,
    load_inventors,
    load_patents,
    model_from_feeds,
    model_with_stored_links,
    quarantine_rejects,
)
from grantlake.session import new_run_folder
from grantlake.sinks.catalog import create_model_tables as create_tables
from grantlake.sinks.catalog import describe_relations
from grantlake.sinks.snapshots import current_snapshot
from grantlake.sources.feeds import (
    ASSIGNEE_FEED,
    INVENTOR_FEED,
    LOCATION_FEED,
    PATENT_FEED,
    clean_feed,
    read_feed,
    read_feeds,
)


def top_inventors(spark: SparkSession, feeds_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_inventors(model_from_feeds(spark, feeds_dir), k)


def top_companies(spark: SparkSession, feeds_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_companies(model_from_feeds(spark, feeds_dir), k)


def top_countries(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.top_countries(model_from_feeds(spark, feeds_dir))


def yearly_trends(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.yearly_trends(model_from_feeds(spark, feeds_dir))


def joined_data(spark: SparkSession, feeds_dir: str, k: int = 20) -> DataFrame:
    return analytics.joined_data(model_from_feeds(spark, feeds_dir), k)


def cte_analysis(spark: SparkSession, feeds_dir: str, top: int = 20) -> DataFrame:
    return analytics.cte_analysis(model_from_feeds(spark, feeds_dir), top)


def ranked_inventors(spark: SparkSession, feeds_dir: str, top: int = 50) -> DataFrame:
    return analytics.ranked_inventors(model_from_feeds(spark, feeds_dir), top)


def patent_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.patent_summary(model_from_feeds(spark, feeds_dir))


def normalize_null_tokens(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return clean_feed(read_feed(spark, feeds_dir, PATENT_FEED))


def load_patents_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return load_patents(read_feeds(spark, feeds_dir).patents)


def load_inventors_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return load_inventors(read_feeds(spark, feeds_dir).inventors)


def load_companies_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return load_companies(read_feeds(spark, feeds_dir).assignees)


def load_patent_inventors_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return model_from_feeds(spark, feeds_dir).patent_inventors


def load_patent_companies_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return model_from_feeds(spark, feeds_dir).patent_companies


def quarantine_rejects_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    feeds = read_feeds(spark, feeds_dir)
    return quarantine_rejects(feeds, build_model(feeds))


# ---------------------------------------------------------------- trends


def _model(spark: SparkSession, feeds_dir: str):
    return model_from_feeds(spark, feeds_dir)


def _located(spark: SparkSession, feeds_dir: str):
    return model_from_feeds(spark, feeds_dir, country_from_locations=True)


def monthly_grants(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return trends.monthly_grants(_model(spark, feeds_dir))


def cumulative_patents_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return trends.cumulative_patents_by_year(_model(spark, feeds_dir))


def company_yearly_trends(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return trends.company_yearly_trends(_model(spark, feeds_dir))


def company_rolling_3yr_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return trends.company_rolling_3yr_counts(_model(spark, feeds_dir))


def top_companies_per_year(spark: SparkSession, feeds_dir: str, k: int = 5) -> DataFrame:
    return trends.top_companies_per_year(_model(spark, feeds_dir), k)


def first_time_inventors_per_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return trends.first_time_inventors_per_year(_model(spark, feeds_dir))


def inventor_cohort_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return trends.inventor_cohort_retention(_model(spark, feeds_dir))


def patent_type_mix_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return trends.patent_type_mix_by_year(read_feeds(spark, feeds_dir).patents)


def claims_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return trends.claims_by_year(read_feeds(spark, feeds_dir).patents)


def late_arrivals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return trends.late_arrivals(read_feeds(spark, feeds_dir).patents)


def release_file_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return trends.release_file_counts(read_feeds(spark, feeds_dir).patents)


# ----------------------------------------------------------------- audits


def unlinked_patents(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.unlinked_patents(_model(spark, feeds_dir))


def orphan_links(spark: SparkSession, feeds_dir: str) -> DataFrame:
    feeds = read_feeds(spark, feeds_dir)
    return audit.orphan_links(feeds, build_model(feeds))


def conflicting_patent_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.conflicting_patent_rows(read_feed(spark, feeds_dir, PATENT_FEED))


def company_name_variants(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.company_name_variants(read_feeds(spark, feeds_dir).assignees)


def inventor_name_variants(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.inventor_name_variants(read_feeds(spark, feeds_dir).inventors)


def duplicate_feed_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    raw = {name: read_feed(spark, feeds_dir, name) for name in (PATENT_FEED, INVENTOR_FEED, ASSIGNEE_FEED, LOCATION_FEED)}
    return audit.duplicate_feed_rows(raw)


def invalid_dates_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.invalid_dates_report(read_feeds(spark, feeds_dir).patents)


def team_size_distribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.team_size_distribution(_model(spark, feeds_dir))


def assignees_per_patent_distribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.assignees_per_patent_distribution(_model(spark, feeds_dir))


# --------------------------------------------------------------- entities


def ranked_inventors_full(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return entities.ranked_inventors_full(_model(spark, feeds_dir))


def ranked_companies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return entities.ranked_companies(_model(spark, feeds_dir))


def inventor_active_span(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return entities.inventor_active_span(_model(spark, feeds_dir))


def company_patent_share(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return entities.company_patent_share(_model(spark, feeds_dir))


def company_inventor_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return entities.company_inventor_counts(_model(spark, feeds_dir))


def inventor_main_company(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return entities.inventor_main_company(_model(spark, feeds_dir))


def top_inventors_per_company(spark: SparkSession, feeds_dir: str, k: int = 3) -> DataFrame:
    return entities.top_inventors_per_company(_model(spark, feeds_dir), k)


# -------------------------------------------------------------- geography


def top_countries_by_location(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return geography.top_countries_by_location(_located(spark, feeds_dir))


def country_yearly_trends(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return geography.country_yearly_trends(_located(spark, feeds_dir))


def inventors_per_country_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return geography.inventors_per_country_year(_located(spark, feeds_dir))


# ---------------------------------------------------------------- reports


# ---------------------------------------------------------------- network


# ----------------------------------------------------------------- approx


def approx_distinct_inventors_per_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return approx.approx_distinct_inventors_per_year(_model(spark, feeds_dir))


def approx_top_companies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return approx.approx_top_companies(_model(spark, feeds_dir))


def approx_team_size_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return approx.approx_team_size_quantiles(_model(spark, feeds_dir))


def sample_patents_by_year(spark: SparkSession, feeds_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    return approx.sample_patents_by_year(_model(spark, feeds_dir), n, seed)


def patent_count_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return approx.patent_count_forecast(_model(spark, feeds_dir))


# ------------------------------------------------------------------- jobs
# Jobs write under a fresh folder in the session's shared folder
# (spark.checkpoint.dir) and return what they wrote.


def _loaded_model_root(spark: SparkSession, feeds_dir: str, purpose: str, **options) -> str:
    root = new_run_folder(spark, purpose)
    jobs.etl_full_load(spark, feeds_dir, f"{root}/model", **options)
    return root


def etl_full_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return jobs.etl_full_load(spark, feeds_dir, f"{new_run_folder(spark, 'etl')}/model")


def run_all_queries(spark: SparkSession, feeds_dir: str) -> DataFrame:
    root = _loaded_model_root(spark, feeds_dir, "analyses")
    return jobs.run_all_queries(spark, f"{root}/model", f"{root}/output").counts


def dashboard_tables(spark: SparkSession, feeds_dir: str) -> DataFrame:
    root = _loaded_model_root(spark, feeds_dir, "dashboard")
    return jobs.dashboard_tables(spark, f"{root}/model", f"{root}/dashboard")


def end_to_end_run(spark: SparkSession, feeds_dir: str, generated_at: str | None = None) -> DataFrame:
    stamp = generated_at or datetime.now(timezone.utc).replace(tzinfo=None).isoformat(timespec="seconds")
    return jobs.end_to_end_run(spark, feeds_dir, new_run_folder(spark, "run"), stamp)


def check_model_integrity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    root = _loaded_model_root(spark, feeds_dir, "integrity")
    return jobs.model_integrity(spark, f"{root}/model")


def purge_withdrawn_patents(spark: SparkSession, feeds_dir: str) -> DataFrame:
    root = _loaded_model_root(spark, feeds_dir, "purge")
    return jobs.purge_withdrawn_patents(spark, feeds_dir, f"{root}/model")


def export_report_csv(spark: SparkSession, feeds_dir: str) -> DataFrame:
    model = model_with_stored_links(read_feeds(spark, feeds_dir))
    return jobs.export_report_csv(spark, jobs.standard_results(model), f"{new_run_folder(spark, 'reports')}")


def report_document_json(spark: SparkSession, feeds_dir: str, generated_at: str | None = None) -> DataFrame:
    stamp = generated_at or datetime.now(timezone.utc).replace(tzinfo=None).isoformat(timespec="seconds")
    results = jobs.standard_results(model_with_stored_links(read_feeds(spark, feeds_dir)))
    return jobs.report_document_json(results, f"{new_run_folder(spark, 'report')}/report.json", stamp)


# ------------------------------------------------------------ incremental


def assignee_name_resolution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return organizations.resolve_assignees(read_feeds(spark, feeds_dir).assignees)


def organization_patent_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    feeds = read_feeds(spark, feeds_dir)
    model = build_model(feeds, detect_skew=False)
    return organizations.organization_patent_counts(
        organizations.resolve_assignees(feeds.assignees), model.patent_companies
    )


def owner_country_shares(spark: SparkSession, feeds_dir: str) -> DataFrame:
    feeds = read_feeds(spark, feeds_dir, with_locations=True)
    return geography.owner_country_shares(feeds, build_model(feeds))


# ------------------------------------------------- records, cubes and careers


def create_model_tables(spark: SparkSession, feeds_dir: str, database: str = "patent_model") -> DataFrame:
    """Load the feeds, create the SQL tables and the summary view, and list their columns and row counts."""
    root = _loaded_model_root(spark, feeds_dir, "tables")
    relations = create_tables(spark, current_snapshot(spark, f"{root}/model"), database)
    return describe_relations(spark, relations)


def load_with_options(
    spark: SparkSession,
    feeds_dir: str,
    date_layouts: tuple[str, ...] = ("yyyy-MM-dd", "yyyy/MM/dd", "yyyyMMdd", "dd/MM/yyyy"),
    missing_name: str | None = "nan",
) -> DataFrame:
    """Full load of feeds with other date layouts and name rules; returns the dated, named inventor links."""
    root = _loaded_model_root(spark, feeds_dir, "options", options=LoadOptions(date_layouts, missing_name))
    return jobs.dated_inventor_links(jobs.read_model(spark, f"{root}/model"))


def patent_version_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    feed = read_feeds(spark, feeds_dir).patents
    return history.publish_patent_versions(spark, feed, new_run_folder(spark, "history"))


def dashboard_cube(spark: SparkSession, feeds_dir: str) -> DataFrame:
    feeds = read_feeds(spark, feeds_dir, with_locations=True)
    located = build_model(feeds, country_from_locations=True)
    return cube.publish_patent_cube(spark, feeds, located, new_run_folder(spark, "cube"))


def profile_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    names = (PATENT_FEED, INVENTOR_FEED, ASSIGNEE_FEED, LOCATION_FEED)
    return profile.profile_feeds({name: clean_feed(read_feed(spark, feeds_dir, name)) for name in names})


def inventor_moves(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return moves.inventor_moves(_model(spark, feeds_dir))


def title_term_trends(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return terms.title_term_trends(_model(spark, feeds_dir))
