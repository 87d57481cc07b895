"""Jobs compute each result once and leave rejected entities out without shuffling links by entity."""

from __future__ import annotations

from grantlake.plans import jobs
from grantlake.plans.load import find_rejected, load_patent_inventors, load_patents, model_with_stored_links
from grantlake.sources.feeds import ASSIGNEE_FEED, INVENTOR_FEED, PATENT_FEED, Feeds, feed_schema, read_feeds
from tests.handmade import write_feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rejected_entities_are_those_with_a_long_first_name(spark):
    long = "x" * 256
    rows = [
        (1, "P1", "0", "I1", long, None, None, None),
        (2, "P1", "1", "I2", "Ann", None, None, None),
        (3, "P2", "0", "I2", long, None, None, None),
        (4, "P2", "1", "I1", "Bo", None, None, None),
    ]
    feeds = Feeds(
        spark.createDataFrame([(n, f"P{n}", *[None] * 8) for n in (1, 2)], feed_schema(PATENT_FEED)),
        spark.createDataFrame(rows, feed_schema(INVENTOR_FEED)),
        spark.createDataFrame([], feed_schema(ASSIGNEE_FEED)),
    )
    rejected = find_rejected(feeds)
    assert [tuple(r) for r in rejected.inventors.collect()] == [("I1", 1)] and rejected.companies.isEmpty()
    links = load_patent_inventors(feeds.inventors, load_patents(feeds.patents), rejected.inventors)
    assert "hashpartitioning(inventor_id" not in plan(links)
    assert sorted(tuple(r) for r in links.collect()) == [("P1", "I2"), ("P2", "I2")]


def test_results_are_not_computed_again(spark, tmp_path):
    feeds_dir = write_feeds(spark, str(tmp_path / "feeds"))
    jobs.etl_full_load(spark, feeds_dir, str(tmp_path / "model"))
    run = jobs.run_all_queries(spark, str(tmp_path / "model"), str(tmp_path / "output"))
    assert all("FileScan" not in plan(df) for df in run.results.values())
    model = model_with_stored_links(read_feeds(spark, feeds_dir))
    report = jobs.report_document_json(jobs.standard_results(model), str(tmp_path / "report.json"), "now")
    assert "FileScan" not in plan(report) and report.count() == 1
