"""Integrity checks on a broken model, dashboard tables, CSV read-back, the command and skewed joins."""

from __future__ import annotations

import re

import pytest
from grantlake.model import SCHEMAS, Model
from grantlake.operators.skew import split_join
from grantlake.plans.audit import IntegrityError, assert_integrity, check_model_integrity
from grantlake.plans.jobs import dashboard_tables, etl_full_load
from grantlake.queries import top_inventors
from tests.handmade import write_feeds


def test_every_integrity_check_counts_its_violations(spark):
    # Made-up rows that break each rule a known number of times.
    def table(name, rows):
        return spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name]))

    patent = lambda key: (key, "t", "", None, 0)
    model = Model(
        table("patents", [patent("P1"), patent("P1"), patent("P2"), patent(None)]),
        table("inventors", [("I1", "a", ""), ("I1", "a", ""), ("I1", "b", ""), ("I2", "n" * 256, "")]),
        table("companies", [("C1", "a"), ("C1", "b"), ("C" * 101, "c")]),
        table("patent_inventors", [("P1", "I1"), ("P1", "I1"), ("P8", "I2"), ("P9", "I9")]),
        table("patent_companies", [("P1", "C1"), ("P1", "C1"), ("P1", "C1"), ("P2", "C7"), ("P2", "C8"), ("P7", "C9")]),
    )
    report = check_model_integrity(spark, model)
    assert {r["check_name"]: r["violations"] for r in report.collect()} == {
        "patents_duplicate_key": 1,
        "inventors_duplicate_key": 2,
        "companies_duplicate_key": 1,
        "patent_inventors_duplicate_key": 1,
        "patent_companies_duplicate_key": 2,
        "patent_inventors_orphan_patent": 2,
        "patent_inventors_orphan_inventor": 1,
        "patent_companies_orphan_patent": 1,
        "patent_companies_orphan_company": 3,
        "null_key": 1,
        "over_length": 2,
    }
    with pytest.raises(IntegrityError, match="over_length"):
        assert_integrity(report)


def test_dashboard_tables(spark, tmp_path):
    feeds = write_feeds(spark, str(tmp_path / "feeds"))
    etl_full_load(spark, feeds, str(tmp_path / "model"))
    counts = dashboard_tables(spark, str(tmp_path / "model"), str(tmp_path / "dashboard"))
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {
        "top_companies": 3, "top_inventors": 4, "top_countries": 1, "yearly_trends": 3, "recent_patents": 7, "kpis": 1,
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_join(spark, how):
    left = spark.createDataFrame([("h", k % 40) for k in range(90)] + [("a", 1), ("b", 2), (None, 3)], "key string, v int")
    right = spark.createDataFrame([("h", "x"), ("a", "y"), ("c", "z"), (None, "n")], "key string, w string")
    split = split_join(left, right, "key", how, ["h", "c"])
    plain = left.join(right, "key", how)
    assert split.columns == plain.columns
    assert sorted(map(str, split.collect())) == sorted(map(str, plain.collect()))


def test_links_are_counted_in_part_before_the_shuffle_by_inventor(spark, sf_small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = top_inventors(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    partial = r"HashAggregate\(keys=\[inventor_id#\d+\], functions=\[partial_count\(1\)\]"
    counted = r"HashAggregate\(keys=\[inventor_id#\d+\], functions=\[count\(1\)\]"
    assert re.search(counted + r"[^\n]*\n[^\n]*Exchange hashpartitioning\(inventor_id[^\n]*\n[^\n]*" + partial, plan)
