"""Sketch-based reports stay within their error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.plans import approx
from ledgerloom.plans.daily import qualified


def test_distinct_users_per_app_within_5_percent(spark, sf_dir):
    exact = qualified(spark, sf_dir).where("app_id IS NOT NULL").groupBy("app_id").agg(
        F.countDistinct("user_id").alias("exact")
    )
    got = approx.approx_distinct_users_per_app(spark, sf_dir).join(exact, "app_id", "full").collect()
    assert got and all(abs(r.approx_users - r.exact) <= 0.05 * r.exact for r in got)


def test_daily_active_users_within_2_percent(spark, sf_dir):
    exact = qualified(spark, sf_dir).groupBy("run_date").agg(F.countDistinct("user_id").alias("exact"))
    got = approx.approx_daily_active_users(spark, sf_dir).join(exact, "run_date", "full").collect()
    assert got and all(abs(r.approx_active_users - r.exact) <= 0.02 * r.exact for r in got)


def test_quantiles_within_rank_error(spark, sf_dir):
    values = {}
    for r in qualified(spark, sf_dir).where("amount IS NOT NULL").select("type_name", "amount").collect():
        values.setdefault(r.type_name, []).append(r.amount)
    got = {r.type_name: r for r in approx.approx_amount_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(values)
    for name, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, est in [(0.5, got[name].p50), (0.9, got[name].p90), (0.99, got[name].p99)]:
            lo, hi = max(0, int((q - 0.01) * n) - 1), min(n - 1, int((q + 0.01) * n) + 1)
            assert vs[lo] <= est <= vs[hi]


def test_heavy_hitters_cover_one_percent(spark, sf_dir):
    counts = qualified(spark, sf_dir).groupBy("user_id").count().collect()
    total = sum(r["count"] for r in counts)
    got = {r.user_id: r.approx_rows for r in approx.approx_heavy_hitter_users(spark, sf_dir).collect()}
    for r in counts:
        if r["count"] >= 0.01 * total:
            assert abs(got[r.user_id] - r["count"]) <= 0.01 * r["count"]
        if r["count"] < 0.005 * total:
            assert r.user_id not in got
