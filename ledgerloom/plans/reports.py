"""Activity reports over the lake: daily actives, reach, mixes and top lists.

Distinct counts are taken in two aggregation levels (per key and user, then
per key), so each level combines map-side and a very busy user is reduced
before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.codes import bounded_broadcast
from ..session import prepare
from ..sources.tables import Tables
from .backfill import (
    ACTIVITY_BACKFILL_SQL, DEMOGRAPHIC_BACKFILL_SQL, activity_state_after, demographic_state_after,
)
from .common import LAKE_END, LAKE_START, as_date
from .daily import QUALIFYING_SQL, qualified

COHORT_START = LAKE_START


def _per_user(q: DataFrame, *keys: str) -> DataFrame:
    """First level: one row per key and user with row count, payment flag and amount."""
    return q.groupBy(*keys, "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("is_payment").cast("int")).alias("paid"),
        F.sum("amount").alias("amt"),
    )


DAILY_ACTIVE_USERS_SQL = f"""
SELECT run_date, count(DISTINCT user_id) AS active_users,
  count(DISTINCT CASE WHEN is_payment THEN user_id END) AS paying_users, count(*) AS transactions
FROM ({QUALIFYING_SQL}) GROUP BY run_date
"""


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: distinct active users, distinct paying users, qualifying transactions."""
    users = _per_user(qualified(spark, root), "run_date")
    return users.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("paid").cast("bigint").alias("paying_users"),
        F.sum("n").cast("bigint").alias("transactions"),
    )


NEW_USERS_PER_DAY_SQL = f"""
WITH q AS ({QUALIFYING_SQL}),
lake AS (SELECT user_id, min(run_date) AS fa, min(CASE WHEN is_payment THEN run_date END) AS fp
         FROM q GROUP BY user_id),
life AS (
  SELECT coalesce(l.user_id, s.user_id) AS user_id,
    CASE WHEN s.first_active_date IS NULL THEN l.fa WHEN l.fa IS NULL THEN s.first_active_date
         ELSE least(s.first_active_date, l.fa) END AS fa,
    CASE WHEN s.first_pay_date IS NULL THEN l.fp WHEN l.fp IS NULL THEN s.first_pay_date
         ELSE least(s.first_pay_date, l.fp) END AS fp
  FROM lake l FULL JOIN activity_state s ON l.user_id = s.user_id),
days AS (SELECT DISTINCT run_date FROM q)
SELECT d.run_date,
  (SELECT count(*) FROM life WHERE fa = d.run_date) AS new_users,
  (SELECT count(*) FROM life WHERE fp = d.run_date) AS new_payers
FROM days d
"""


def new_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, users whose lifetime first activity or first payment falls on it."""
    t = Tables(prepare(spark), root)
    q = qualified(spark, root)
    lake = q.groupBy("user_id").agg(
        F.min("run_date").alias("fa"), F.min(F.when(F.col("is_payment"), F.col("run_date"))).alias("fp")
    )
    stored = t.activity_state.select("user_id", "first_active_date", "first_pay_date")
    firsts = lake.join(stored, "user_id", "full").select(F.explode(F.array(
        F.struct(F.least("fa", "first_active_date").alias("run_date"), F.lit(1).alias("u"), F.lit(0).alias("p")),
        F.struct(F.least("fp", "first_pay_date").alias("run_date"), F.lit(0).alias("u"), F.lit(1).alias("p")),
    )).alias("f")).where(F.col("f.run_date").isNotNull())
    counts = firsts.groupBy("f.run_date").agg(F.sum("f.u").alias("new_users"), F.sum("f.p").alias("new_payers"))
    days = q.select("run_date").distinct()
    return days.join(counts, "run_date", "left").select(
        "run_date",
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
        F.coalesce("new_payers", F.lit(0)).cast("bigint").alias("new_payers"),
    )


ROLLING_7DAY_ACTIVE_SQL = f"""
WITH q AS ({QUALIFYING_SQL}), days AS (SELECT DISTINCT run_date FROM q)
SELECT d.run_date, count(DISTINCT q.user_id) AS users_7d
FROM days d JOIN q ON q.run_date BETWEEN d.run_date - INTERVAL 6 DAY AND d.run_date
GROUP BY d.run_date
"""


def rolling_7day_active(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, distinct users active in the seven run dates ending that day.

    Each distinct user-day is fanned out to the seven windows it belongs to
    (a fixed factor of 7), then counted per window end.
    """
    q = qualified(spark, root)
    user_days = q.select("user_id", "run_date").distinct()
    fanned = user_days.select(
        "user_id", F.explode(F.sequence(F.col("run_date"), F.date_add("run_date", 6))).alias("window_end")
    ).distinct()
    counts = fanned.groupBy("window_end").agg(F.count(F.lit(1)).alias("users_7d"))
    days = q.select("run_date").distinct()
    return days.join(counts.withColumnRenamed("window_end", "run_date"), "run_date").select(
        "run_date", F.col("users_7d").cast("bigint")
    )


def _week(col: str) -> F.Column:
    return F.floor(F.datediff(F.col(col), F.lit(COHORT_START)) / 7).cast("int")


COHORT_RETENTION_SQL = f"""
WITH q AS ({QUALIFYING_SQL}),
uw AS (SELECT DISTINCT user_id, CAST(floor(date_diff('day', DATE '{COHORT_START}', run_date) / 7) AS INT) AS wk
       FROM q WHERE user_id NOT IN (SELECT user_id FROM activity_state)),
c AS (SELECT user_id, min(wk) AS cohort_week FROM uw GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week),
weeks AS (SELECT DISTINCT CAST(floor(date_diff('day', DATE '{COHORT_START}', run_date) / 7) AS INT) AS wk
          FROM wallet_transactions)
SELECT s.cohort_week, w.wk - s.cohort_week AS week_offset, s.cohort_size,
  (SELECT count(*) FROM uw JOIN c USING (user_id) WHERE c.cohort_week = s.cohort_week AND uw.wk = w.wk)
    AS active_users
FROM sizes s JOIN weeks w ON w.wk >= s.cohort_week
"""


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of users first seen in the lake, by week of first activity."""
    t = Tables(prepare(spark), root)
    q = qualified(spark, root)
    weeks_of = q.groupBy("user_id").agg(F.array_sort(F.collect_set(_week("run_date"))).alias("weeks"))
    new = weeks_of.join(t.activity_state.select("user_id"), "user_id", "left_anti")
    # A cohort's size is the number of users active in its first week.
    active = new.select(F.col("weeks")[0].alias("cohort_week"), F.explode("weeks").alias("wk")).groupBy("cohort_week", "wk").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    found = t.wallet_transactions.select(_week("run_date").alias("wk")).distinct().agg(F.array_sort(F.collect_set("wk")).alias("weeks"))
    cohorts = active.groupBy("cohort_week").agg(
        F.max(F.when(F.col("wk") == F.col("cohort_week"), F.col("active_users"))).alias("cohort_size"),
        F.map_from_entries(F.collect_list(F.struct("wk", "active_users"))).alias("active"),
    )
    return cohorts.withColumn("wk", F.explode(found.scalar())).where(F.col("wk") >= F.col("cohort_week")).select(
        "cohort_week",
        (F.col("wk") - F.col("cohort_week")).alias("week_offset"),
        "cohort_size",
        F.coalesce(F.try_element_at("active", "wk"), F.lit(0)).cast("bigint").alias("active_users"),
    )


APP_REACH_SQL = f"""
SELECT q.app_id, a.app_name, count(DISTINCT q.user_id) AS users,
  count(DISTINCT CASE WHEN is_payment THEN q.user_id END) AS payers, count(*) AS transactions,
  sum(q.amount)::BIGINT AS amount
FROM ({QUALIFYING_SQL}) q LEFT JOIN app_names a USING (app_id)
WHERE q.app_id IS NOT NULL GROUP BY q.app_id, a.app_name
"""


def app_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per app: distinct users, distinct payers, transactions and amount over the lake."""
    t = Tables(prepare(spark), root)
    users = _per_user(qualified(spark, root).where(F.col("app_id").isNotNull()), "app_id")
    per_app = users.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("paid").cast("bigint").alias("payers"),
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum("amt").cast("bigint").alias("amount"),
    )
    names = bounded_broadcast(t.app_names.select("app_id", "app_name"))
    return per_app.join(names, "app_id", "left").select(
        "app_id", "app_name", "users", "payers", "transactions", "amount"
    )


PAYMENT_CHANNEL_MIX_SQL = f"""
SELECT run_date, channel_id, count(*) AS payments, count(DISTINCT user_id) AS users,
  sum(amount)::BIGINT AS amount
FROM ({QUALIFYING_SQL}) WHERE is_payment GROUP BY run_date, channel_id
"""


def payment_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per run date and payment channel: payments, paying users and paid amount."""
    pays = qualified(spark, root).where(F.col("is_payment"))
    users = _per_user(pays, "run_date", "channel_id")
    return users.groupBy("run_date", "channel_id").agg(
        F.sum("n").cast("bigint").alias("payments"),
        F.count(F.lit(1)).alias("users"),
        F.sum("amt").cast("bigint").alias("amount"),
    )


AMOUNT_BY_TYPE_DAY_SQL = f"""
SELECT run_date, type_name, count(*) AS transactions, sum(amount)::BIGINT AS amount_sum,
  avg(amount) AS amount_avg
FROM ({QUALIFYING_SQL}) GROUP BY run_date, type_name
"""


def amount_by_type_day(spark: SparkSession, root: str) -> DataFrame:
    """Per run date and type: successful transactions, total and mean amount."""
    return qualified(spark, root).groupBy("run_date", "type_name").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("bigint").alias("amount_sum"),
        F.avg("amount").alias("amount_avg"),
    )


USERS_BY_AGE_GENDER_SQL = f"""
SELECT CAST(floor(age / 10) * 10 AS INT) AS age_band, gender, count(*) AS users
FROM ({DEMOGRAPHIC_BACKFILL_SQL}) GROUP BY ALL
"""


def users_by_age_gender(spark: SparkSession, root: str) -> DataFrame:
    """Users by ten-year age band and gender in the demographic state after the lake days."""
    state = demographic_state_after(spark, root)
    band = (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")
    return state.groupBy(band, "gender").agg(F.count(F.lit(1)).alias("users"))


def _dormant_sql(as_of: dt.date, days: int) -> str:
    return f"""
SELECT user_id, last_active_date, date_diff('day', last_active_date, DATE '{as_of}') AS days_inactive
FROM ({ACTIVITY_BACKFILL_SQL})
WHERE last_active_date IS NOT NULL AND last_active_date <= DATE '{as_of}' - INTERVAL {days} DAY
"""


DORMANT_USERS_SQL = _dormant_sql(LAKE_END, 30)


def dormant_users(spark: SparkSession, root: str, as_of: dt.date | str = LAKE_END, days: int = 30) -> DataFrame:
    """Users whose last activity after the lake days lies at least ``days`` before ``as_of``."""
    as_of = as_date(as_of)
    state = activity_state_after(spark, root)
    return state.where(
        F.col("last_active_date").isNotNull()
        & (F.col("last_active_date") <= F.date_sub(F.lit(as_of), days))
    ).select("user_id", "last_active_date", F.datediff(F.lit(as_of), "last_active_date").alias("days_inactive"))


PAYER_CONVERSION_SQL = f"""
SELECT b.user_id, b.first_active_date, b.first_pay_date,
  date_diff('day', b.first_active_date, b.first_pay_date) AS days_to_first_pay
FROM ({ACTIVITY_BACKFILL_SQL}) b LEFT JOIN activity_state s USING (user_id)
WHERE s.first_pay_date IS NULL AND b.first_pay_date IS NOT NULL
"""


def payer_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Users whose first ever payment fell in the lake days, and days since first activity."""
    t = Tables(prepare(spark), root)
    after = activity_state_after(spark, root)
    stored = t.activity_state.select("user_id", F.col("first_pay_date").alias("_stored_pay"))
    return (
        after.join(stored, "user_id", "left")
        .where(F.col("_stored_pay").isNull() & F.col("first_pay_date").isNotNull())
        .select(
            "user_id", "first_active_date", "first_pay_date",
            F.datediff("first_pay_date", "first_active_date").alias("days_to_first_pay"),
        )
    )


TOP_USERS_BY_AMOUNT_SQL = f"""
SELECT run_date, rank, user_id, total_amount FROM (
  SELECT run_date, user_id, total_amount,
    CAST(row_number() OVER (PARTITION BY run_date ORDER BY total_amount DESC, user_id) AS INT) AS rank
  FROM (SELECT run_date, user_id, sum(amount)::BIGINT AS total_amount FROM ({QUALIFYING_SQL})
        GROUP BY run_date, user_id) WHERE total_amount IS NOT NULL)
WHERE rank <= 10
"""


def top_users_by_amount(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per run date, the ``k`` users with the largest successful amount.

    The rank filter lets Spark keep only the top rows of each day on both
    sides of the shuffle.
    """
    totals = (
        qualified(spark, root)
        .groupBy("run_date", "user_id")
        .agg(F.sum("amount").cast("bigint").alias("total_amount"))
        .where(F.col("total_amount").isNotNull())
    )
    order = Window.partitionBy("run_date").orderBy(F.col("total_amount").desc(), F.col("user_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("run_date", "rank", "user_id", "total_amount")
    )


TOP_APPS_BY_PAYERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY payers DESC, app_id) AS INT) AS rank, app_id, app_name, payers FROM (
  SELECT q.app_id, a.app_name, count(DISTINCT CASE WHEN is_payment THEN q.user_id END) AS payers
  FROM ({QUALIFYING_SQL}) q LEFT JOIN app_names a USING (app_id)
  WHERE q.app_id IS NOT NULL GROUP BY q.app_id, a.app_name)
ORDER BY rank LIMIT 5
"""


def top_apps_by_payers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` apps with the most distinct paying users over the lake."""
    t = Tables(prepare(spark), root)
    users = _per_user(qualified(spark, root).where(F.col("app_id").isNotNull()), "app_id")
    per_app = users.groupBy("app_id").agg(F.sum("paid").cast("bigint").alias("payers"))
    top = per_app.orderBy(F.col("payers").desc(), F.col("app_id").asc()).limit(k)
    names = bounded_broadcast(t.app_names.select("app_id", "app_name"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("payers").desc(), "app_id")).cast("int"))
    return ranked.join(names, "app_id", "left").select("rank", "app_id", "app_name", "payers")


HOT_KEY_SHARE_SQL = f"""
WITH c AS (SELECT run_date, user_id, count(*) AS n FROM ({QUALIFYING_SQL}) GROUP BY run_date, user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY n DESC, user_id) AS rn,
             sum(n) OVER (PARTITION BY run_date) AS total FROM c)
SELECT run_date, user_id, n AS rows, n / total AS share FROM r WHERE rn = 1
"""


def hot_key_share(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, the busiest user and their share of qualifying rows (sizes skew)."""
    per_user = qualified(spark, root).groupBy("run_date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_user.groupBy("run_date").agg(
        F.max(F.struct("n", (-F.col("user_id")).alias("neg_user"))).alias("top"),
        F.sum("n").alias("total"),
    )
    return per_day.select(
        "run_date",
        (-F.col("top.neg_user")).alias("user_id"),
        F.col("top.n").alias("rows"),
        (F.col("top.n") / F.col("total")).alias("share"),
    )


APP_MIGRATION_SQL = f"""
WITH q AS ({QUALIFYING_SQL}),
wk AS (SELECT user_id, CAST(floor(date_diff('day', DATE '{COHORT_START}', run_date) / 7) AS INT) AS week, app_id,
              count(*) AS n
       FROM q WHERE is_payment AND app_id IS NOT NULL GROUP BY ALL),
main AS (SELECT user_id, week, app_id FROM (
           SELECT *, row_number() OVER (PARTITION BY user_id, week ORDER BY n DESC, app_id) AS rn FROM wk)
         WHERE rn = 1),
pairs AS (SELECT user_id, week, app_id AS to_app,
            lag(app_id) OVER (PARTITION BY user_id ORDER BY week) AS from_app,
            lag(week) OVER (PARTITION BY user_id ORDER BY week) AS prev_week
          FROM main)
SELECT week, from_app, to_app, count(*) AS users FROM pairs WHERE prev_week = week - 1 GROUP BY ALL
"""


def app_migration(spark: SparkSession, root: str) -> DataFrame:
    """Per week, paying users by their main payment app last week and this week.

    A user's main app in a week is the app with the most payments (ties to the
    smaller app id); weeks count from the first lake day.  Rows with
    ``from_app == to_app`` are retained payers; the others moved, which is
    what cross-app vouchers target.  Payments are first reduced per user, week
    and app (combined map-side), and the per-user window spans at most one row
    per week.
    """
    pays = qualified(spark, root).where(F.col("is_payment") & F.col("app_id").isNotNull())
    per_app = pays.groupBy("user_id", _week("run_date").alias("week"), "app_id").agg(F.count(F.lit(1)).alias("n"))
    main = per_app.groupBy("user_id", "week").agg(
        F.max(F.struct("n", (-F.col("app_id")).alias("neg_app"))).alias("m")
    ).select("user_id", "week", (-F.col("m.neg_app")).alias("to_app"))
    order = Window.partitionBy("user_id").orderBy("week")
    pairs = main.select(
        "week", "to_app",
        F.lag("to_app").over(order).alias("from_app"),
        F.lag("week").over(order).alias("prev_week"),
    ).where(F.col("prev_week") == F.col("week") - 1)
    return pairs.groupBy("week", "from_app", "to_app").agg(F.count(F.lit(1)).alias("users"))
