"""Day-level jobs against DuckDB reference SQL over the same tables."""

from __future__ import annotations

import pytest

from ledgerloom.plans import daily

from .conftest import assert_same

CASES = [
    (daily.daily_activity, daily.DAILY_ACTIVITY_SQL),
    (daily.last_transaction_type, daily.LAST_TRANSACTION_TYPE_SQL),
    (daily.last_payment_app, daily.LAST_PAYMENT_APP_SQL),
    (daily.last_payment_app_if_newest, daily.LAST_PAYMENT_APP_IF_NEWEST_SQL),
    (daily.latest_profile_per_day, daily.LATEST_PROFILE_PER_DAY_SQL),
    (daily.day_profiles, daily.DAY_PROFILES_SQL),
    (daily.voucher_valid_date, daily.VOUCHER_VALID_DATE_SQL),
    (daily.day_vouchers, daily.DAY_VOUCHERS_SQL),
    (daily.demographic_merge_day, daily.DEMOGRAPHIC_MERGE_DAY_SQL),
    (daily.demographic_merge_skip_nulls, daily.DEMOGRAPHIC_MERGE_SKIP_NULLS_SQL),
    (daily.activity_merge_day, daily.ACTIVITY_MERGE_DAY_SQL),
    (daily.activity_changes, daily.ACTIVITY_CHANGES_SQL),
    (daily.promotion_merge_day, daily.PROMOTION_MERGE_DAY_SQL),
    (daily.profile_changes, daily.PROFILE_CHANGES_SQL),
    (daily.voucher_changes, daily.VOUCHER_CHANGES_SQL),
    (daily.lookup_by_keys, daily.LOOKUP_BY_KEYS_SQL),
    (daily.lookup_by_key_batches, daily.LOOKUP_BY_KEY_BATCHES_SQL),
    (daily.number_keys, daily.NUMBER_KEYS_SQL),
    (daily.key_batches, daily.KEY_BATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)
