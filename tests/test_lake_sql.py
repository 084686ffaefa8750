"""Quality, lake, load and user jobs against their SQL statements."""

import pytest

from strata.plans import loads, users
from tests.compare import assert_same_rows


def test_users_upsert_values_match_sql(spark, tables):
    merged = users.users_upsert(spark, tables)
    values = merged.drop("loaded_at", "merge_id")
    assert_same_rows(values, tables, users.MERGED_USERS_SQL)
