"""Composite jobs: the full load, the analysis run, dashboard tables, reports.

Each job writes its outputs under a folder it is given and returns a small
DataFrame of what it wrote (names and row counts), so callers and schedulers
can check a run without re-reading the outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.model import (
    COMPANIES,
    INVENTORS,
    MODEL_TABLES,
    PATENT_COMPANIES,
    PATENT_INVENTORS,
    PATENTS,
    REJECTS,
    SCHEMAS,
    Model,
)
from grantlake.operators.skew import split_join
from grantlake.plans import analytics, reports
from grantlake.plans.audit import assert_integrity, check_model_integrity
from grantlake.plans.load import (
    DEFAULT_OPTIONS,
    LoadOptions,
    find_rejected,
    load_companies,
    load_inventors,
    load_patents,
    load_patent_companies,
    load_patent_inventors,
    quarantine_rejects,
)
from grantlake.sinks.csv import csv_header, write_csv_file
from grantlake.sinks.files import exists
from grantlake.sinks.json import write_json_document
from grantlake.sinks.snapshots import current_snapshot, new_snapshot, publish, read_table, small_result, stored_once, write_counted
from grantlake.plans.model_sql import with_model
from grantlake.sources.feeds import ASSIGNEE_FEED, INVENTOR_FEED, PATENT_FEED, read_feeds
from grantlake.sources.text_feeds import land_text_feeds


class RejectedRows(RuntimeError):
    """A strict load met a row it would have to reject."""


def _counts(spark: SparkSession, name_col: str, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, f"{name_col} string, row_count bigint")


def read_model(spark: SparkSession, model_root: str) -> Model:
    """The model tables of the current snapshot under ``model_root``."""
    t = {name: read_table(spark, model_root, name, SCHEMAS[name]) for name in MODEL_TABLES}
    return Model(
        t[PATENTS], t[INVENTORS], t[COMPANIES], t[PATENT_INVENTORS], t[PATENT_COMPANIES],
        inventor_keys=t[PATENT_INVENTORS].select("inventor_id"), company_keys=t[PATENT_COMPANIES].select("company_id"),
    )


def etl_full_load(
    spark: SparkSession,
    feeds_dir: str,
    model_root: str,
    *,
    skip_missing: bool = False,
    strict: bool = False,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Full refresh of the model under ``model_root`` from the feeds in ``feeds_dir``.

    Entity tables are written first; the link tables are then checked against
    the *written* patents (reading them back cuts the lineage), and the
    rejects table is written beside them. The new snapshot is published only
    when all six tables are written. With ``strict`` the load raises instead of
    writing any reject. Returns (table_name, row_count).
    """
    feeds = read_feeds(spark, feeds_dir, skip_missing=skip_missing)
    snap = new_snapshot(model_root)
    counts: list[tuple[str, int]] = []
    # Partitioned by year: year filters in the analyses prune whole folders. Rebalancing
    # first gives each year a few large files instead of one from every task.
    by_year = load_patents(feeds.patents, options).hint("rebalance", "year")
    counts.append((PATENTS, write_counted(by_year, f"{snap}/{PATENTS}", partition_by=["year"])))
    counts.append((INVENTORS, write_counted(load_inventors(feeds.inventors, options=options), f"{snap}/{INVENTORS}")))
    counts.append((COMPANIES, write_counted(load_companies(feeds.assignees), f"{snap}/{COMPANIES}")))
    patents = spark.read.schema(SCHEMAS[PATENTS]).parquet(f"{snap}/{PATENTS}")
    rejected = find_rejected(feeds, options)
    inv_links = load_patent_inventors(feeds.inventors, patents, rejected.inventors)
    com_links = load_patent_companies(feeds.assignees, patents, rejected.companies)
    model = Model(
        patents,
        spark.read.schema(SCHEMAS[INVENTORS]).parquet(f"{snap}/{INVENTORS}"),
        spark.read.schema(SCHEMAS[COMPANIES]).parquet(f"{snap}/{COMPANIES}"),
        inv_links,
        com_links,
    )
    rejects = quarantine_rejects(feeds, model, options, rejected)
    if strict and not rejects.isEmpty():
        first = rejects.orderBy("feed", "line_no").first()
        raise RejectedRows(f"{first['feed']} line {first['line_no']}: {first['reason']}")
    counts.append((PATENT_INVENTORS, write_counted(inv_links, f"{snap}/{PATENT_INVENTORS}")))
    counts.append((PATENT_COMPANIES, write_counted(com_links, f"{snap}/{PATENT_COMPANIES}")))
    counts.append((REJECTS, write_counted(rejects, f"{snap}/{REJECTS}")))
    publish(spark, model_root, snap)
    return _counts(spark, "table_name", counts)


def dated_inventor_links(model: Model) -> DataFrame:
    """Every patent-inventor link with the patent's date and the inventor's name."""
    dated = model.patent_inventors.join(model.patents.select("patent_id", "filing_date", "year"), "patent_id")
    named = split_join(dated, model.inventors.select("inventor_id", "name"), "inventor_id", "inner", model.hot_inventors)
    return named.select("patent_id", "inventor_id", "filing_date", "year", "name")


STANDARD_RESULTS = (
    "top_inventors",
    "top_companies",
    "top_countries",
    "yearly_trends",
    "joined_data",
    "cte_analysis",
    "ranked_inventors",
)


def standard_results(model: Model) -> dict[str, DataFrame]:
    """The seven standard analyses, by name, with their default parameters."""
    return {
        "top_inventors": analytics.top_inventors(model, 10),
        "top_companies": analytics.top_companies(model, 10),
        "top_countries": analytics.top_countries(model),
        "yearly_trends": analytics.yearly_trends(model),
        "joined_data": analytics.joined_data(model, 20),
        "cte_analysis": analytics.cte_analysis(model),
        "ranked_inventors": analytics.ranked_inventors(model, 50),
    }


@dataclass
class AnalysisRun:
    """Results of :func:`run_all_queries`: DataFrames by name plus row counts."""

    results: dict[str, DataFrame]
    counts: DataFrame


def run_all_queries(spark: SparkSession, model_root: str, output_dir: str) -> AnalysisRun:
    """Run the seven analyses on the published model and write ``<name>.csv`` each.

    The results are small (leaderboards, one row per country or year), so
    each is written as one CSV file; an empty result gives a header-only file.
    Each is computed once, also for those who use the returned results again.
    """
    model = read_model(spark, model_root)
    results = {name: small_result(df) for name, df in standard_results(model).items()}
    counts = [(name, write_csv_file(df, f"{output_dir.rstrip('/')}/{name}.csv")) for name, df in results.items()]
    return AnalysisRun(results, _counts(spark, "result", counts))


REPORT_FILES = (
    ("top_inventors_report", "top_inventors"),
    ("top_companies_report", "top_companies"),
    ("country_trends", "top_countries"),
)


def export_report_csv(spark: SparkSession, results: dict[str, DataFrame], reports_dir: str) -> DataFrame:
    """Write the report CSV files: both leaderboards again and country shares."""
    rows = []
    for file_name, result in REPORT_FILES:
        df = results[result]
        n = write_csv_file(df, f"{reports_dir.rstrip('/')}/{file_name}.csv")
        rows.append((file_name, n, csv_header(df)))
    return spark.createDataFrame(rows, "file_name string, row_count bigint, header string")


def report_document_json(results: dict[str, DataFrame], path: str, generated_at: str) -> DataFrame:
    """Assemble the nested report from standard results and write it as one JSON document.

    The document is computed once, for the file and for the returned row.
    """
    yearly = small_result(results["yearly_trends"])
    doc = small_result(reports.report_document(
        generated_at,
        results["top_inventors"],
        results["top_companies"],
        results["top_countries"],
        yearly,
        results["cte_analysis"],
    ))
    write_json_document(doc, path)
    return doc


DASHBOARD_TABLES = ("top_companies", "top_inventors", "top_countries", "yearly_trends", "recent_patents", "kpis")


def dashboard_tables(spark: SparkSession, model_root: str, output_root: str) -> DataFrame:
    """Save the six dashboard tables as a published snapshot under ``output_root``."""
    model = read_model(spark, model_root)
    # The key figures are taken from these three again.
    yearly = small_result(analytics.yearly_trends(model))
    companies = small_result(analytics.top_companies(model, 10))
    inventors = small_result(analytics.top_inventors(model, 10))
    tables = {
        "top_companies": companies,
        "top_inventors": inventors,
        "top_countries": analytics.top_countries(model),
        "yearly_trends": yearly,
        "recent_patents": analytics.joined_data(model, 15),
        "kpis": reports.dashboard_kpis(yearly, companies, inventors),
    }
    snap = new_snapshot(output_root)
    counts = [(name, write_counted(df.coalesce(1), f"{snap}/{name}")) for name, df in tables.items()]
    publish(spark, output_root, snap)
    return _counts(spark, "table_name", counts)


def end_to_end_run(spark: SparkSession, feeds_dir: str, run_root: str, generated_at: str) -> DataFrame:
    """Load, analyses, report CSVs and the JSON report, in that order.

    A failed load raises before any analysis runs. Returns one row per
    artifact with its row count.
    """
    root = run_root.rstrip("/")
    loaded = etl_full_load(spark, feeds_dir, f"{root}/model")
    artifacts = [(r["table_name"], r["row_count"]) for r in loaded.collect()]
    run = run_all_queries(spark, f"{root}/model", f"{root}/output")
    artifacts += [(r["result"], r["row_count"]) for r in run.counts.collect()]
    files = export_report_csv(spark, run.results, f"{root}/reports")
    artifacts += [(r["file_name"], r["row_count"]) for r in files.collect()]
    report_document_json(run.results, f"{root}/reports/report.json", generated_at)
    artifacts.append(("report_json", 1))
    return _counts(spark, "artifact", artifacts)


def text_feeds_run(spark: SparkSession, text_dir: str, run_root: str, generated_at: str) -> DataFrame:
    """:func:`end_to_end_run` over tab-separated feeds, landed first as tables under ``run_root``.

    ``text_dir`` holds a folder of text files per feed. A missing feed raises
    before anything is written.
    """
    landed = f"{run_root.rstrip('/')}/landed"
    land_text_feeds(spark, text_dir, landed, [PATENT_FEED, INVENTOR_FEED, ASSIGNEE_FEED])
    return end_to_end_run(spark, landed, run_root, generated_at)


def model_integrity(spark: SparkSession, model_root: str, fail: bool = True) -> DataFrame:
    """Check the published model; raise IntegrityError on any violation when ``fail``."""
    report = check_model_integrity(spark, read_model(spark, model_root))
    if fail:
        assert_integrity(report)
    return report


def purge_withdrawn_patents(spark: SparkSession, feeds_dir: str, model_root: str) -> DataFrame:
    """Remove withdrawn patents and cascade to their links, as a new snapshot.

    A patent is withdrawn if any feed row with its exact id has withdrawn
    '1'. Inventors and companies stay. Purging twice equals purging once.
    """
    feed = read_feeds(spark, feeds_dir).patents
    # Stored, so that Spark sees how few they are and need not shuffle the model's tables to leave them out.
    withdrawn = stored_once(feed.filter(F.col("withdrawn") == "1").select("patent_id").distinct(), "withdrawn")
    model = read_model(spark, model_root)
    tables = {
        PATENTS: model.patents.join(withdrawn, "patent_id", "left_anti"),
        INVENTORS: model.inventors,
        COMPANIES: model.companies,
        PATENT_INVENTORS: model.patent_inventors.join(withdrawn, "patent_id", "left_anti"),
        PATENT_COMPANIES: model.patent_companies.join(withdrawn, "patent_id", "left_anti"),
    }
    snap = new_snapshot(model_root)
    counts = [
        (name, write_counted(df, f"{snap}/{name}", partition_by=["year"] if name == PATENTS else None))
        for name, df in tables.items()
    ]
    previous = current_snapshot(spark, model_root)
    if previous is not None and exists(spark, f"{previous}/{REJECTS}"):
        write_counted(spark.read.parquet(f"{previous}/{REJECTS}"), f"{snap}/{REJECTS}")
    publish(spark, model_root, snap)
    return _counts(spark, "table_name", counts)



# ------------------------------------------------------------------------
# Expected results stated as SQL (DuckDB), used by the tests.

PURGE_WITHDRAWN_PATENTS_SQL = with_model("""
, w AS (SELECT DISTINCT patent_id FROM pf WHERE withdrawn = '1' AND patent_id IS NOT NULL)
SELECT 'patents' AS table_name, count(*) AS row_count FROM patents WHERE patent_id NOT IN (SELECT patent_id FROM w)
UNION ALL SELECT 'inventors', count(*) FROM inventors
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'patent_inventors', count(*) FROM patent_inventors WHERE patent_id NOT IN (SELECT patent_id FROM w)
UNION ALL SELECT 'patent_companies', count(*) FROM patent_companies WHERE patent_id NOT IN (SELECT patent_id FROM w)
""")
