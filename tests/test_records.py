"""Version history, nested documents, cube, profiles, moves, title words, SQL tables and load options."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from grantlake import queries
from grantlake.plans.cube import PATENT_CUBE_SQL
from grantlake.plans.history import PATENT_VERSIONS_SQL
from grantlake.plans.jobs import etl_full_load
from grantlake.plans.load import LoadOptions, model_from_feeds
from grantlake.plans.moves import INVENTOR_MOVES_SQL
from grantlake.plans.terms import TITLE_TERM_TRENDS_SQL
from grantlake.sinks.catalog import create_model_tables
from grantlake.sinks.snapshots import current_snapshot
from tests.compare import assert_same

# Made-up feeds for the tests: corrections, repeats, several date layouts, missing names, places and sequences.
PATENTS = """patent_id patent_type patent_date patent_title withdrawn
P1|utility|2018-03-01|Rotor, the rotor|0
P1|utility|2018-03-01|Rotor, the rotor|0
P1|design|2018-03-01|Rotor v2|0
P1|utility|2018-03-01|Rotor, the rotor|0
P1|utility|bad|-|1
P2|-|2019/07/15|NA|-
P3|utility|2019-07-15|Été Ete किताब ROTOR|0
P4|design|20200102|Lens|0
P5|utility|05/06/2021|Pump|0
P6|-|2020-02-01|Lens rotor|0
P7|utility|2021-02-01|-|0
-|utility|2021-02-01|Lost|0"""
INVENTORS = """patent_id inventor_sequence inventor_id disambig_inventor_name_first disambig_inventor_name_last location_id
P1|10|I1|Ada|Park|L1
P1|9|I2|Bo|-|L2
P1|2|I2|B.|Li|L1
P1|x|I3|-|-|-
P3|0|I1|Ada|Park|L2
P6|0|I1|Ada|Park|L2
P6|0|I1|Ada|Park|L2
P7|1|I1|Ada|Park|L1
P7|007|I2|Bo|-|L1
P9|0|I4|Eve|Ruiz|L1"""
ASSIGNEES = """patent_id assignee_sequence assignee_id raw_assignee_organization
P1|0|C1|Acme
P3|1|C2|Borealis
P3|0|C1|Acme
P6|0|C2|Borealis
P7|0|C1|-"""
LOCATIONS = """location_id disambig_country
L1|US
L2|-"""


@pytest.fixture(scope="module")
def feeds_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("records"))
    for name, table in {"patent": PATENTS, "inventor": INVENTORS, "assignee": ASSIGNEES, "location": LOCATIONS}.items():
        header, *lines = table.split("\n")
        rows = [(k, *(None if v == "-" else v for v in line.split("|"))) for k, line in enumerate(lines, 1)]
        schema = "line_no bigint, " + ", ".join(f"{c} string" for c in header.split())
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}_feed.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_history_keeps_each_content_once(spark, feeds_dir):
    found = queries.patent_version_history(spark, feeds_dir).filter("patent_id IN ('P1', 'P2')")
    day = date(2018, 3, 1)
    assert rows(found) == [
        ("P1", 1, "Rotor, the rotor", day, "0", 1, False),
        ("P1", 2, "Rotor v2", day, "0", 3, False),
        ("P1", 3, "", None, "1", 5, True),
        ("P2", 1, "", None, None, 6, True),
    ]


def test_cube_counts_a_patent_once_in_every_total(spark, feeds_dir):
    found = {tuple(r)[:3]: r["patent_count"] for r in queries.dashboard_cube(spark, feeds_dir).collect()}
    # P1 has inventors in the US and in unknown places; P3, P6 and P7 are dated as well.
    assert found[2018, "utility", "US"] == 1 == found[2018, "utility", "Unknown"] == found[2018, "utility", None]
    assert found[2018, None, None] == 1 and found[None, None, None] == 4
    assert found[None, None, "US"] == 4 and found[None, None, "Unknown"] == 2
    assert found[2020, "Unknown", "US"] == 1 and (2019, "design", None) not in found
    assert found[None, "utility", None] == 3


def test_profile_of_every_column(spark, feeds_dir, tmp_path):
    found = {(r["feed"], r["column_name"]): tuple(r)[2:] for r in queries.profile_feeds(spark, feeds_dir).collect()}
    assert len(found) == 9 + 7 + 8 + 6
    assert found["patent_feed", "patent_id"] == (12, 1, 7, "P1", "P7", 2, "P1", 5)
    assert found["patent_feed", "patent_title"] == (12, 3, 7, "Lens", "Été Ete किताब ROTOR", 19, "Rotor, the rotor", 3)
    assert found["location_feed", "disambig_country"] == (2, 1, 1, "US", "US", 2, "US", 1)
    assert found["location_feed", "disambig_city"] == (2, 2, 0, None, None, None, None, None)
    empty = spark.read.parquet(f"{feeds_dir}/location_feed.parquet").limit(0)
    assert rows(queries.profile.profile_columns(empty, "places")) == [
        ("places", c, 0, 0, 0, None, None, None, None, None) for c in ("disambig_country", "location_id")
    ]


def test_a_return_counts_as_another_move(spark, feeds_dir):
    # I1 is with C1 in 2018, with C1 in 2019 (a tie), with C2 in 2020 and with C1 in 2021.
    assert rows(queries.inventor_moves(spark, feeds_dir)) == [("C1", "C2", 1, 1), ("C2", "C1", 1, 1)]


def test_title_words_of_any_script(spark, feeds_dir):
    found = {(r["term"], r["year"]): tuple(r)[2:] for r in queries.title_term_trends(spark, feeds_dir).collect()}
    assert found == {
        ("rotor", 2018): (1, 100.0, 2018), ("the", 2018): (1, 100.0, 2018),
        ("été", 2019): (1, 100.0, 2019), ("ete", 2019): (1, 100.0, 2019), ("किताब", 2019): (1, 100.0, 2019),
        ("rotor", 2019): (1, 100.0, 2018), ("lens", 2020): (1, 100.0, 2020), ("rotor", 2020): (1, 100.0, 2018),
    }


def test_sql_tables_and_view(spark, feeds_dir, tmp_path):
    for _ in range(2):
        found = rows(queries.create_model_tables(spark, feeds_dir, "records_test"))
        assert len(found) == 5 + 3 + 2 + 2 + 2 + 5
        assert ("patents", 4, "filing_date", "date", 7) in found and ("patent_summary", 5, "company_count", "bigint", 7) in found
    summary = spark.sql("SELECT * FROM records_test.patent_summary WHERE inventor_count > 1")
    assert rows(summary) == [("P1", "Rotor, the rotor", 2018, 3, 1), ("P7", "", 2021, 2, 1)]
    for name in ("patent", "inventor", "assignee"):
        spark.read.parquet(f"{feeds_dir}/{name}_feed.parquet").limit(0).write.parquet(str(tmp_path / f"{name}_feed.parquet"))
    etl_full_load(spark, str(tmp_path), str(tmp_path / "model"))
    create_model_tables(spark, current_snapshot(spark, str(tmp_path / "model")), "records_test")
    assert spark.table("records_test.patent_summary").count() == 0
    assert spark.table("records_test.patents").columns == ["patent_id", "title", "abstract", "filing_date", "year"]


def test_load_with_other_dates_and_names(spark, feeds_dir):
    found = {(r["patent_id"], r["inventor_id"]): tuple(r)[2:] for r in queries.load_with_options(spark, feeds_dir).collect()}
    assert len(found) == 7 and found["P1", "I3"] == (date(2018, 3, 1), 2018, "nan nan") and found["P7", "I2"][2] == "Bo nan"
    options = LoadOptions(("yyyy-MM-dd", "yyyy/MM/dd", "yyyyMMdd", "dd/MM/yyyy"))
    patents = queries.load_patents(queries.read_feeds(spark, feeds_dir).patents, options)
    years = {r["patent_id"]: r["year"] for r in patents.collect()}
    assert years == {"P1": 2018, "P2": 2019, "P3": 2019, "P4": 2020, "P5": 2021, "P6": 2020, "P7": 2021}
    plain = queries.load_with_options(spark, feeds_dir, ("yyyy-MM-dd",), None)
    model = model_from_feeds(spark, feeds_dir)
    assert plain.count() == 7 and plain.join(model.inventors, ["inventor_id", "name"]).count() == 7


@pytest.mark.parametrize("text", ["2020-1-02", "2020-01-02 ", "2020-01-02\n", "2020/01/02x", "31/02/2020", "20200230", "002/01/2020"])
def test_dates_that_fit_no_layout(spark, text):
    from grantlake.functions.dates import first_fitting_date

    layouts = ("yyyy-MM-dd", "yyyy/MM/dd", "yyyyMMdd", "dd/MM/yyyy")
    assert spark.range(1).select(first_fitting_date(F.lit(text), layouts)).first()[0] is None


@pytest.mark.parametrize("query, sql", [
    ("patent_version_history", PATENT_VERSIONS_SQL), ("dashboard_cube", PATENT_CUBE_SQL),
    ("inventor_moves", INVENTOR_MOVES_SQL), ("title_term_trends", TITLE_TERM_TRENDS_SQL),
])
def test_results_equal_sql(spark, sf_odd, query, sql):
    assert assert_same(getattr(queries, query)(spark, sf_odd), sf_odd, sql) > 10
