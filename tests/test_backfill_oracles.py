"""Range jobs against DuckDB reference SQL, and against repeated daily merges."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.plans import backfill, daily
from ledgerloom.sources.tables import Tables

from .conftest import assert_same, spark_rows

CASES = [
    (backfill.demographic_backfill, backfill.DEMOGRAPHIC_BACKFILL_SQL),
    (backfill.activity_backfill, backfill.ACTIVITY_BACKFILL_SQL),
    (backfill.promotion_backfill, backfill.PROMOTION_BACKFILL_SQL),
    (backfill.activity_rebuild_from_lake, backfill.ACTIVITY_REBUILD_FROM_LAKE_SQL),
    (backfill.demographic_history, backfill.DEMOGRAPHIC_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("table", ["demographic", "activity", "promotion"])
def test_backfill_equals_daily_runs(spark, small_dir, table):
    """Folding a short range in one pass equals merging its days one by one."""
    start, end = dt.date(2030, 1, 10), dt.date(2030, 1, 14)
    t = Tables(spark, small_dir)
    store = getattr(daily, f"{table}_store")(spark, small_dir)
    day = start
    while day <= end:
        if table == "demographic":
            daily.merge_demographic(store, t.profile_updates, t.gender_codes, day)
        elif table == "activity":
            daily.merge_activity(store, daily.qualified(spark, small_dir), day)
        else:
            daily.merge_promotion(store, t.voucher_events, t.campaign_terms, day)
        day += dt.timedelta(days=1)
    folded = getattr(backfill, f"{table}_state_after")(spark, small_dir, start, end)
    assert spark_rows(store.read().select(*folded.columns)) == spark_rows(folded)


def test_profile_versions_match_reference_sql(spark, sf_dir, duck):
    assert_same(backfill.profile_versions_per_day(spark, sf_dir), duck, backfill.PROFILE_VERSIONS_PER_DAY_SQL)


def test_change_volume_equals_daily_runs(spark, small_dir):
    """Keys written per day, computed in one pass, equal the change sets of day-by-day merges."""
    start, end = dt.date(2030, 1, 10), dt.date(2030, 1, 14)
    t = Tables(spark, small_dir)
    volume = {(r.table_name, r.run_date): r.changed_keys
              for r in backfill.state_change_volume(spark, small_dir, start, end).collect()}
    for table in ["demographic", "activity", "promotion"]:
        store = getattr(daily, f"{table}_store")(spark, small_dir)
        day = start
        while day <= end:
            if table == "demographic":
                path = daily.merge_demographic(store, t.profile_updates, t.gender_codes, day)
            elif table == "activity":
                path = daily.merge_activity(store, daily.qualified(spark, small_dir), day)
            else:
                path = daily.merge_promotion(store, t.voucher_events, t.campaign_terms, day)
            assert spark.read.parquet(path).count() == volume.get((table, day), 0), (table, day)
            day += dt.timedelta(days=1)
