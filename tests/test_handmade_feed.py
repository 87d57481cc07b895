"""The load and the analyses on a small hand-made feed with known answers."""

from __future__ import annotations

import json
import os

import pytest

from grantlake import queries
from grantlake.plans import analytics, jobs
from grantlake.sinks.snapshots import current_snapshot
from grantlake.sources.feeds import MissingFeed, MissingFeedColumn
from tests.handmade import write_feeds


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("handmade")))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_model_tables(spark, feeds):
    patents = {r["patent_id"]: r for r in queries.load_patents_table(spark, feeds).collect()}
    assert sorted(patents) == ["P1", "P2", "P3", "P4", "P5", "P6", "P7"]
    assert patents["P1"]["title"] == "Rotor" and patents["P1"]["year"] == 2018
    assert patents["P3"]["title"] == "" and patents["P7"]["year"] == 0 and patents["P7"]["filing_date"] is None
    inventors = dict(rows(queries.load_inventors_table(spark, feeds), "inventor_id", "name"))
    assert inventors == {"I1": "Ada Park", "I2": "Bo Lindén", "I3": "Ada Park", "I4": "Osei", "I5": "Eve Ruiz"}
    companies = dict(rows(queries.load_companies_table(spark, feeds), "company_id", "name"))
    assert companies == {"C1": "Acme", "C2": "Borealis", "C3": "", "C4": "Dormant"}
    assert queries.load_patent_inventors_table(spark, feeds).count() == 8
    assert queries.load_patent_companies_table(spark, feeds).count() == 5
    rejects = rows(queries.quarantine_rejects_table(spark, feeds), "feed", "line_no", "reason")
    assert sorted(rejects) == [("assignee_feed", 6, "orphan_patent"), ("inventor_feed", 10, "orphan_patent")]


def test_country_labels_and_shares(spark):
    links = spark.createDataFrame(
        [("P1", "US"), ("P2", "US"), ("P4", "US"), ("P1", "DE"), ("P3", "DE"), ("P4", None), ("P7", None), ("P5", "")],
        "patent_id string, country string",
    )
    assert rows(analytics.country_shares(links), "country", "patent_count", "percentage") == [
        ("US", 3, 37.5), ("DE", 2, 25.0), ("Unknown", 2, 25.0), ("", 1, 12.5)]


def test_full_load_publishes_and_replaces(spark, feeds, tmp_path):
    root = str(tmp_path / "model")
    first = dict(rows(jobs.etl_full_load(spark, feeds, root), "table_name", "row_count"))
    assert first == {"patents": 7, "inventors": 5, "companies": 4, "patent_inventors": 8, "patent_companies": 5, "rejects": 2}
    snap = current_snapshot(spark, root)
    again = dict(rows(jobs.etl_full_load(spark, feeds, root), "table_name", "row_count"))
    assert again == first and current_snapshot(spark, root) != snap
    assert jobs.read_model(spark, root).patents.count() == 7
    report = dict(rows(jobs.model_integrity(spark, root), "check_name", "violations"))
    assert len(report) == 11 and set(report.values()) == {0}


def test_strict_load_raises_on_reject(spark, feeds, tmp_path):
    with pytest.raises(jobs.RejectedRows):
        jobs.etl_full_load(spark, feeds, str(tmp_path / "model"), strict=True)
    assert current_snapshot(spark, str(tmp_path / "model")) is None


def test_missing_feed(spark, tmp_path):
    folder = write_feeds(spark, str(tmp_path / "feeds"))
    empty = str(tmp_path / "none")
    os.makedirs(empty)
    with pytest.raises(MissingFeed):
        jobs.etl_full_load(spark, empty, str(tmp_path / "m1"))
    counts = dict(rows(jobs.etl_full_load(spark, empty, str(tmp_path / "m2"), skip_missing=True), "table_name", "row_count"))
    assert set(counts.values()) == {0}
    assert queries.load_patents_table(spark, folder).count() == 7


def test_drifted_header(spark, tmp_path):
    folder = str(tmp_path / "drift")
    write_feeds(spark, folder)
    raw = spark.read.parquet(f"{folder}/patent_feed.parquet").drop("patent_title")
    raw.write.mode("overwrite").parquet(f"{folder}/drifted.parquet")
    from grantlake.plans.load import load_patents
    from grantlake.sources.feeds import clean_feed, conform

    titles = {r["title"] for r in load_patents(clean_feed(conform(spark.read.parquet(f"{folder}/drifted.parquet"), "patent_feed"))).collect()}
    assert titles == {""}
    with pytest.raises(MissingFeedColumn, match="patent_date"):
        conform(raw.drop("patent_date"), "patent_feed")


def test_all_equal_counts_are_below_average(spark, tmp_path):
    patents = [("A", "t", "2020-01-07", "x"), ("B", "t", "2020-01-14", "x")]
    inventors = [("A", "X", "Xa", "Q"), ("B", "Y", "Ya", "Q")]
    folder = write_feeds(spark, str(tmp_path / "equal"), patents, inventors, [("A", "C", "Co")])
    cats = {r["performance_category"] for r in queries.cte_analysis(spark, folder).collect()}
    assert cats == {"Below Average"}


def test_exports(spark, feeds, tmp_path):
    out = str(tmp_path / "run")
    artifacts = dict(rows(jobs.end_to_end_run(spark, feeds, out, "2026-01-01T00:00:00"), "artifact", "row_count"))
    assert artifacts["report_json"] == 1 and artifacts["top_inventors"] == 4 and artifacts["country_trends"] == 1
    with open(f"{out}/output/top_companies.csv", encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["company_id,name,patent_count", "C1,Acme,3", "C2,Borealis,1", "C3,,1"]
    with open(f"{out}/output/joined_data.csv", encoding="utf-8") as fh:
        text = fh.read()
    assert '"Ada Park, Bo Lindén","Acme, Borealis"' in text and "P4,Sensor,2021,Ada Park,\", Acme\"" in text
    with open(f"{out}/reports/report.json", encoding="utf-8") as fh:
        doc = json.load(fh)
    assert doc["metadata"] == {"generated_at": "2026-01-01T00:00:00", "total_patents": 6}
    assert doc["yearly_trends"][-1] == {"year": 2018, "patents": 2, "growth": None}
    assert doc["insights"]["most_prolific_inventor"] == {"name": "Ada Park", "patents": 3, "patents_per_year": 1.5}
    assert doc["top_countries"] == [{"country": "", "patents": 6, "share": 1.0}]


def test_empty_results_write_header_and_empty_insights(spark, tmp_path):
    patents = [("A", "t", "bad-date", "x")]
    folder = write_feeds(spark, str(tmp_path / "undated"), patents, [("Z", "X", "Xa", "Q")], [("Z", "C", "Co")])
    out = str(tmp_path / "run")
    jobs.end_to_end_run(spark, folder, out, "2026-01-01T00:00:00")
    with open(f"{out}/output/yearly_trends.csv", encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["year,patent_count,previous_year_count,yoy_growth"]
    with open(f"{out}/reports/report.json", encoding="utf-8") as fh:
        doc = json.load(fh)
    assert doc["insights"] == {} and doc["yearly_trends"] == [] and doc["top_inventors"] == []
    assert doc["metadata"]["total_patents"] == 0


def test_model_as_sql_views_and_tables(spark, feeds, tmp_path):
    from grantlake.plans.load import model_from_feeds
    from grantlake.sinks.catalog import create_model_tables, register_model_views

    names = register_model_views(spark, model_from_feeds(spark, feeds), prefix="hm_")
    assert "hm_patent_summary" in names
    assert spark.sql("SELECT count(*) FROM hm_patent_summary WHERE inventor_count = 0").first()[0] == 1
    root = str(tmp_path / "model")
    jobs.etl_full_load(spark, feeds, root)
    created = create_model_tables(spark, current_snapshot(spark, root))
    assert "default.patents" in created
    assert spark.table("default.patents").count() == 7
    assert spark.table("default.patent_inventors").count() == 8
