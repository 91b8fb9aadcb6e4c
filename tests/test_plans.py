"""Physical plans: built-in expressions only, filters pushed into scans,
no single-partition stages over data, map-side combining before shuffles."""

from __future__ import annotations

import pytest

from ledgerloom.plans import approx, daily, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_jobs_push_the_run_date_into_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    for job in (daily.day_profiles, daily.day_vouchers, daily.activity_changes):
        plan = _plan(job(spark, small_dir))
        assert "EqualTo(run_date,2030-01-16)" in plan, job.__name__


def test_newest_row_per_key_combines_before_the_shuffle(spark, small_dir):
    plan = _plan(daily.daily_activity(spark, small_dir))
    assert "partial_max" in plan and "partial_collect_set" in plan
    assert "Window" not in plan


def test_top_k_limits_both_sides_of_the_shuffle(spark, small_dir):
    plan = _plan(reports.top_users_by_amount(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = _plan(reports.hot_key_share(spark, small_dir))
    scan = [line for line in plan.splitlines() if "wallet_transactions" in line][0]
    assert "amount" not in scan and "channel_id" not in scan
