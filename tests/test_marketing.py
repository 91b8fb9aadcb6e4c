"""Customer tables against reference SQL, and recommendations against plain popularity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators.history import payments_around, totals_before
from ledgerloom.plans import marketing
from ledgerloom.plans.daily import qualified
from ledgerloom.sources.tables import read_table

from .conftest import assert_same


def test_customer_profiles(spark, sf_dir, duck):
    assert_same(marketing.customer_profile_table(spark, sf_dir), duck, marketing.CUSTOMER_PROFILE_TABLE_SQL)


def test_voucher_uplift(spark, sf_dir, duck):
    assert_same(marketing.voucher_uplift(spark, sf_dir), duck, marketing.VOUCHER_UPLIFT_SQL)


def test_recipients_at_grant(spark, sf_dir, duck):
    assert_same(marketing.recipients_at_grant(spark, sf_dir), duck, marketing.RECIPIENTS_AT_GRANT_SQL)


def test_payment_delivered_twice_counts_once_per_span(spark):
    day = lambda n: dt.date(2030, 1, n)
    rows = spark.createDataFrame(
        [(1, "a", day(10)), (1, "a", day(12)), (1, "a", day(12)), (1, "b", day(25))], "user_id long, transaction_id string, run_date date")
    got = {(r.day, r.before, r.after) for r in payments_around(rows).collect()}
    want = set()
    for d in (dt.date(2030, 1, 1) + dt.timedelta(days=i) for i in range(45)):
        near = lambda low, high: len({r.transaction_id for r in rows.collect() if low <= (r.run_date - d).days <= high})
        if near(-7, -1) or near(1, 7):
            want.add((d, near(-7, -1), near(1, 7)))
    assert got == want


def test_totals_before_exclude_the_day_itself(spark):
    daily = spark.createDataFrame([(1, dt.date(2030, 1, 1), 2), (1, dt.date(2030, 1, 3), 5), (None, dt.date(2030, 1, 1), 9)], "k long, day date, n long")
    asked = spark.createDataFrame([(1, dt.date(2030, 1, 3)), (1, dt.date(2030, 1, 4)), (2, dt.date(2030, 1, 4)), (None, None)], "k long, day date")
    got = {(r.k, r.day.day, r.prior_n) for r in totals_before(daily, asked, "k", ["n"]).collect()}
    assert got == {(1, 3, 2), (1, 4, 7), (2, 4, 0)}


def test_recommended_apps_are_new_and_find_as_many_next_apps_as_popular_ones(spark, sf_dir):
    k, as_of = 3, F.lit(marketing.RECOMMEND_FROM)
    recs = marketing.next_app_recommendations(spark, sf_dir, k=k).toPandas()
    tx = qualified(spark, sf_dir).where(F.col("app_id").isNotNull()).select("user_id", "app_id", (F.col("run_date") < as_of).alias("past")).distinct().toPandas()
    apps = {r.app_id for r in read_table(spark, sf_dir, "app_names").collect()}
    used = {r.user_id: set(r.app_ids or ()) for r in read_table(spark, sf_dir, "activity_state").collect()}
    for user in tx[tx.past].user_id.unique():
        used.setdefault(user, set())
    for user, app in tx[tx.past][["user_id", "app_id"]].itertuples(index=False):
        used[user].add(app)
    popular = tx[tx.past & tx.app_id.isin(apps)].groupby("app_id").size().sort_values(ascending=False).index.tolist()
    given = recs.sort_values("rank").groupby("user_id").app_id.agg(list).to_dict()
    assert set(given) == {u for u, a in used.items() if apps - a}
    for user, own in given.items():
        assert len(own) == len(set(own)) == min(k, len(apps - used[user])) and not used[user] & set(own)
    later = {(u, a) for u, a in tx[~tx.past][["user_id", "app_id"]].itertuples(index=False) if u in used and a in apps - used[u]}
    found = sum(a in given[u] for u, a in later)
    plain = sum(a in [p for p in popular if p not in used[u]][:k] for u, a in later)
    assert found >= 0.9 * plain, (found, plain, len(later))
