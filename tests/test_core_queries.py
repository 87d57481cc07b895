"""The load and the seven standard analyses against SQL statements of the expected results."""

from __future__ import annotations

import pytest

from grantlake import queries
from grantlake.plans import analytics, load
from tests.compare import assert_same

CASES = [
    ("load_patents_table", load.LOAD_PATENTS_SQL, False),
    ("load_inventors_table", load.LOAD_INVENTORS_SQL, False),
    ("load_companies_table", load.LOAD_COMPANIES_SQL, False),
    ("load_patent_inventors_table", load.LOAD_PATENT_INVENTORS_SQL, False),
    ("load_patent_companies_table", load.LOAD_PATENT_COMPANIES_SQL, False),
    ("top_countries", analytics.TOP_COUNTRIES_SQL, True),
    ("yearly_trends", analytics.YEARLY_TRENDS_SQL, True),
    ("joined_data", analytics.JOINED_DATA_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_expected_sql(spark, request, which, name, sql, ordered):
    feeds_dir = request.getfixturevalue(which)
    df = getattr(queries, name)(spark, feeds_dir)
    assert_same(df, feeds_dir, sql, ordered=ordered)
