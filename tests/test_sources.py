"""The zipped TSV data source and organization-name resolution."""

from __future__ import annotations

import zipfile

import pytest

from grantlake.plans.organizations import resolve_assignees
from grantlake.sources.feeds import feed_schema
from grantlake.sources.zip_tsv import read_zip_feed

# Made-up feed text with a quoted tab, a quoted line break, doubled quotes,
# an empty field, a zero-padded id and an extra column.
TSV = (
    "patent_id\tpatent_date\tpatent_title\textra\n"
    '007\t2019-05-07\t"Tab\there"\tx\n'
    '8\t2019-05-14\t"Line\nbreak"\tx\n'
    '9\t\t"Say ""hi"""\tx\n'
)


def test_zip_reads_first_member_by_header(spark, tmp_path):
    archive = tmp_path / "g_patent.tsv.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        zf.writestr("g_patent.tsv", TSV)
        zf.writestr("other.txt", "not a feed\n")
    df = read_zip_feed(spark, [str(archive)], feed_schema("patent_feed"))
    rows = [(r["line_no"], r["patent_id"], r["patent_date"], r["patent_title"], r["wipo_kind"]) for r in df.orderBy("line_no").collect()]
    assert rows == [
        (1, "007", "2019-05-07", "Tab\there", None),
        (2, "8", "2019-05-14", "Line\nbreak", None),
        (3, "9", None, 'Say "hi"', None),
    ]


def test_zip_missing_archive(spark, tmp_path):
    missing = str(tmp_path / "absent.zip")
    with pytest.raises(Exception, match="archive not found"):
        read_zip_feed(spark, [missing], feed_schema("patent_feed")).collect()
    assert read_zip_feed(spark, [missing], feed_schema("patent_feed"), skip_missing=True).count() == 0


def test_assignee_resolution_merges_spellings(spark):
    # Made-up owner rows: one firm under two ids and several spellings.
    rows = [
        (1, "P1", "A1", "Ångström Labs Inc."),
        (2, "P2", "A2", "ANGSTROM LABS"),
        (3, "P3", "A2", "Angstrom Labs, Inc. "),
        (4, "P4", "B1", "Borealis Oy"),
        (5, "P5", "C1", None),
    ]
    feed = spark.createDataFrame(rows, "line_no bigint, patent_id string, assignee_id string, raw_assignee_organization string")
    out = {r["assignee_id"]: r for r in resolve_assignees(feed).collect()}
    assert set(out) == {"A1", "A2", "B1"}
    assert out["A1"]["organization_id"] == out["A2"]["organization_id"] == "A1"
    assert out["A1"]["name_key"] == "angstrom labs" and out["A1"]["organization_size"] == 2
    assert out["B1"]["organization_id"] == "B1" and out["B1"]["organization_name"] == "Borealis Oy"


def test_organization_counts_merge_ids(spark):
    from grantlake.plans.organizations import organization_patent_counts

    # Made-up owner rows: one firm under two ids owning three patents, one shared.
    rows = [
        (1, "P1", "A1", "Ångström Labs Inc."),
        (2, "P2", "A2", "ANGSTROM LABS"),
        (3, "P3", "A2", "Angstrom Labs"),
        (4, "P1", "A2", "Angstrom Labs"),
        (5, "P4", "B1", "Borealis Oy"),
    ]
    feed = spark.createDataFrame(rows, "line_no bigint, patent_id string, assignee_id string, raw_assignee_organization string")
    links = spark.createDataFrame(
        [("P1", "A1"), ("P2", "A2"), ("P3", "A2"), ("P1", "A2"), ("P4", "B1")], "patent_id string, company_id string"
    )
    out = {r["organization_id"]: (r["assignee_ids"], r["patent_count"]) for r in
           organization_patent_counts(resolve_assignees(feed), links).collect()}
    assert out == {"A1": (2, 3), "B1": (1, 1)}
