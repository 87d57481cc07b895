"""Physical-plan checks: no Python evaluation in the analyses, pruned scans."""

from __future__ import annotations

import re

import pytest

from grantlake import queries
from grantlake.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_count_reads_only_needed_columns(spark, sf_small):
    text = plan_text(queries.yearly_trends(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("patent_title" not in s for s in schemas)


def test_leaderboard_reads_names_of_its_winners_only(spark, sf_small):
    text = plan_text(queries.top_inventors(spark, sf_small))
    # Parents stand before children: names are aggregated above the join with the winners.
    names, winners = text.index("min_by(disambig_inventor_name_first"), text.index("TakeOrderedAndProject(limit=10", 30)
    assert names < text.index("BroadcastHashJoin [inventor_id") < winners


def test_leaderboard_ranks_only_the_prefix(spark, sf_small):
    text = plan_text(queries.ranked_inventors(spark, sf_small))
    assert "TakeOrderedAndProject" in text


def test_orphan_links_hold_one_table_of_ids_per_task(spark, sf_small):
    """Joining counted ids with patents took a sort and a table per feed in the same task."""
    text = plan_text(queries.orphan_links(spark, sf_small))
    assert "HashAggregate" in text and "Join" not in text and "Sort" not in text


def test_links_are_checked_without_sorting_them(spark, sf_small):
    """Sorting every link by patent spilled when a task held many."""
    for name in ("load_patent_inventors_table", "load_patent_companies_table"):
        text = plan_text(getattr(queries, name)(spark, sf_small))
        assert "ShuffledHashJoin [patent_id" in text and "SortMergeJoin [patent_id" not in text


def test_rejects_are_found_without_sorting_rows_by_patent(spark, sf_small):
    text = plan_text(queries.quarantine_rejects_table(spark, sf_small))
    assert text.count("ShuffledHashJoin [patent_id") == 2 and "SortMergeJoin [patent_id" not in text


def test_purge_reads_the_feed_once(spark, sf_small, tmp_path, monkeypatch):
    """Each purged table used to search the feed for withdrawn patents again."""
    jobs.etl_full_load(spark, sf_small, str(tmp_path))
    plans, write = [], jobs.write_counted
    monkeypatch.setattr(jobs, "write_counted", lambda df, *args, **kw: plans.append(plan_text(df)) or write(df, *args, **kw))
    jobs.purge_withdrawn_patents(spark, sf_small, str(tmp_path))
    assert len(plans) == 6 and not any("withdrawn#" in text for text in plans)
