"""JSON-heavy jobs against SQL that states their expected results (DuckDB), on sf0.01 and the odd tables."""

import pytest

from tableworks.plans import crew, directory, prices, responses
from tableworks.streaming import jobs
from tests.conftest import assert_matches_sql

CASES = [
    (directory.rest_paged_scan, directory.REST_PAGED_SCAN_SQL),
    (directory.directory_resume_plan, directory.DIRECTORY_RESUME_PLAN_SQL),
    (directory.ingest_paged_directory, directory.INGEST_PAGED_DIRECTORY_SQL),
    (directory.venue_directory_upsert, directory.VENUE_DIRECTORY_UPSERT_SQL),
    (directory.venues_by_type_region, directory.VENUES_BY_TYPE_REGION_SQL),
    (directory.json_array_records, directory.JSON_ARRAY_RECORDS_SQL),
    (prices.monthly_prices_upsert, prices.MONTHLY_PRICES_UPSERT_SQL),
    (prices.price_sector_averages, prices.PRICE_SECTOR_AVERAGES_SQL),
    (prices.price_areas_in_all_periods, prices.PRICE_AREAS_IN_ALL_PERIODS_SQL),
    (prices.price_revisions, prices.PRICE_REVISIONS_SQL),
    (responses.ingest_completeness, responses.INGEST_COMPLETENESS_SQL),
    (crew.crew_membership_changes, crew.CREW_MEMBERSHIP_CHANGES_SQL),
    (crew.crew_stays, crew.CREW_STAYS_SQL),
    (crew.ingest_crew_roster, crew.INGEST_CREW_ROSTER_SQL),
    (jobs.crew_roster_latest, jobs.CREW_ROSTER_LATEST_SQL),
    (jobs.poll_health_hourly, jobs.POLL_HEALTH_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, mid_dir, odd_dir, job, sql):
    for data in (mid_dir, odd_dir):
        assert_matches_sql(job(spark, data), sql, data)
