"""Report jobs against their SQL statement over the same tables."""

import pytest

from strata.plans import refresh, reports
from tests.compare import assert_same_rows

CASES = [
    (refresh.landing_to_bronze, refresh.LANDING_TO_BRONZE_SQL),
    (refresh.bronze_to_silver, refresh.BRONZE_TO_SILVER_SQL),
    (refresh.silver_to_gold, refresh.GOLD_BY_DAY_GROUP_SEX_SQL),
    (reports.bronze_users, refresh.LANDING_TO_BRONZE_SQL),
    (reports.silver_users, refresh.BRONZE_TO_SILVER_SQL),
    (reports.gold_users, refresh.GOLD_BY_DAY_GROUP_SEX_SQL),
    (reports.temporal_parsing, reports.TEMPORAL_PARSING_SQL),
    (reports.age_years_report, reports.AGE_YEARS_SQL),
    (reports.age_groups, reports.AGE_GROUPS_SQL),
    (reports.age_histogram, reports.AGE_HISTOGRAM_SQL),
    (reports.gold_monthly, reports.GOLD_MONTHLY_SQL),
    (reports.gold_weekly, reports.GOLD_WEEKLY_SQL),
    (reports.gold_rollup, reports.GOLD_ROLLUP_SQL),
    (reports.daily_user_counts, reports.DAILY_USER_COUNTS_SQL),
    (reports.gold_between_runs, reports.GOLD_BETWEEN_RUNS_SQL),
    (reports.age_band_transitions, reports.AGE_BAND_TRANSITIONS_SQL),
    (reports.gold_as_of_series, reports.GOLD_AS_OF_SERIES_SQL),
    (reports.hot_key_gold, reports.HOT_KEY_GOLD_SQL),
    (reports.gold_age_at_record_time, reports.GOLD_AGE_AT_RECORD_TIME_SQL),
    (reports.users_per_landing_file, reports.USERS_PER_LANDING_FILE_SQL),
    (reports.top_emails, reports.TOP_EMAILS_SQL),
    (reports.late_arriving_records, reports.LATE_ARRIVING_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)
