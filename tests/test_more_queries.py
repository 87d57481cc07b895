"""Trends, audits, entity and country analyses against SQL statements of the expected results."""

from __future__ import annotations

import pytest

from grantlake import queries
from grantlake.plans import audit, entities, geography, trends
from tests.compare import assert_same

CASES = [
    ("monthly_grants", trends.MONTHLY_GRANTS_SQL),
    ("cumulative_patents_by_year", trends.CUMULATIVE_PATENTS_BY_YEAR_SQL),
    ("company_yearly_trends", trends.COMPANY_YEARLY_TRENDS_SQL),
    ("company_rolling_3yr_counts", trends.COMPANY_ROLLING_3YR_COUNTS_SQL),
    ("top_companies_per_year", trends.TOP_COMPANIES_PER_YEAR_SQL),
    ("first_time_inventors_per_year", trends.FIRST_TIME_INVENTORS_PER_YEAR_SQL),
    ("patent_type_mix_by_year", trends.PATENT_TYPE_MIX_BY_YEAR_SQL),
    ("claims_by_year", trends.CLAIMS_BY_YEAR_SQL),
    ("late_arrivals", trends.LATE_ARRIVALS_SQL),
    ("release_file_counts", trends.RELEASE_FILE_COUNTS_SQL),
    ("unlinked_patents", audit.UNLINKED_PATENTS_SQL),
    ("orphan_links", audit.ORPHAN_LINKS_SQL),
    ("conflicting_patent_rows", audit.CONFLICTING_PATENT_ROWS_SQL),
    ("company_name_variants", audit.COMPANY_NAME_VARIANTS_SQL),
    ("inventor_name_variants", audit.INVENTOR_NAME_VARIANTS_SQL),
    ("duplicate_feed_rows", audit.DUPLICATE_FEED_ROWS_SQL),
    ("invalid_dates_report", audit.INVALID_DATES_REPORT_SQL),
    ("team_size_distribution", audit.TEAM_SIZE_DISTRIBUTION_SQL),
    ("assignees_per_patent_distribution", audit.ASSIGNEES_PER_PATENT_DISTRIBUTION_SQL),
    ("ranked_inventors_full", entities.RANKED_INVENTORS_FULL_SQL),
    ("ranked_companies", entities.RANKED_COMPANIES_SQL),
    ("inventor_active_span", entities.INVENTOR_ACTIVE_SPAN_SQL),
    ("company_patent_share", entities.COMPANY_PATENT_SHARE_SQL),
    ("company_inventor_counts", entities.COMPANY_INVENTOR_COUNTS_SQL),
    ("inventor_main_company", entities.INVENTOR_MAIN_COMPANY_SQL),
    ("top_inventors_per_company", entities.TOP_INVENTORS_PER_COMPANY_SQL),
    ("top_countries_by_location", geography.TOP_COUNTRIES_BY_LOCATION_SQL),
    ("country_yearly_trends", geography.COUNTRY_YEARLY_TRENDS_SQL),
    ("inventors_per_country_year", geography.INVENTORS_PER_COUNTRY_YEAR_SQL),
    ("owner_country_shares", geography.OWNER_COUNTRY_SHARES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_expected_sql(spark, request, which, name, sql):
    feeds_dir = request.getfixturevalue(which)
    df = getattr(queries, name)(spark, feeds_dir)
    assert_same(df, feeds_dir, sql, ordered=name in ("top_countries_by_location", "owner_country_shares"))
