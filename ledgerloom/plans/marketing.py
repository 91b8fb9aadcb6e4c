"""Tables for the marketing team: who the customers are, whom vouchers reach,
whether they pay off, and which app to offer next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.history import payments_around, totals_before
from ..schemas import GIVEN, USED
from ..session import prepare, workspace
from ..sources.tables import Tables
from .backfill import ACTIVITY_BACKFILL_SQL, DEMOGRAPHIC_BACKFILL_SQL, DEMOGRAPHIC_HISTORY_SQL, PROMOTION_BACKFILL_SQL
from .backfill import activity_state_after, demographic_history, demographic_state_after, promotion_state_after
from .daily import QUALIFYING_SQL, qualified

PROFILE_AS_OF = dt.datetime(2030, 1, 29)
RECOMMEND_FROM = dt.date(2030, 1, 22)
UPLIFT_DAYS = 7


def payments(spark: SparkSession, root: str) -> DataFrame:
    """(user_id, transaction_id, run_date) of every delivered payment with an id."""
    return qualified(spark, root).where(F.col("is_payment") & F.col("transaction_id").isNotNull()).select(
        "user_id", "transaction_id", "run_date"
    )


CUSTOMER_PROFILE_TABLE_SQL = f"""
WITH d AS ({DEMOGRAPHIC_BACKFILL_SQL}), a AS ({ACTIVITY_BACKFILL_SQL}), p AS ({PROMOTION_BACKFILL_SQL}),
v AS (SELECT user_id,
    count(*) FILTER (WHERE status = '{GIVEN}' AND valid_at >= TIMESTAMPTZ '{PROFILE_AS_OF}+00') AS open_vouchers,
    min(valid_at) FILTER (WHERE status = '{GIVEN}' AND valid_at >= TIMESTAMPTZ '{PROFILE_AS_OF}+00') AS next_expiry,
    count(*) FILTER (WHERE status = '{USED}') AS used_vouchers
  FROM p GROUP BY user_id),
u AS (SELECT user_id FROM d UNION SELECT user_id FROM a UNION SELECT user_id FROM p)
SELECT u.user_id, d.age, d.gender,
  (SELECT profile_level_name FROM profile_levels l WHERE l.profile_level = d.profile_level) AS profile_level_name,
  a.first_active_date, a.last_active_date, a.last_pay_date,
  (SELECT app_name FROM app_names n WHERE n.app_id = a.last_pay_app_id) AS last_pay_app_name,
  coalesce((SELECT list(DISTINCT app_name ORDER BY app_name) FROM app_names n
            WHERE list_contains(a.app_ids, n.app_id)), []) AS apps,
  coalesce(v.open_vouchers, 0) AS open_vouchers, v.next_expiry, coalesce(v.used_vouchers, 0) AS used_vouchers
FROM u LEFT JOIN d USING (user_id) LEFT JOIN a USING (user_id) LEFT JOIN v USING (user_id)
WHERE u.user_id IS NOT NULL
"""


def customer_profile_table(spark: SparkSession, root: str, as_of: dt.datetime = PROFILE_AS_OF) -> DataFrame:
    """One row per customer with demographics, lifetime activity and vouchers, codes as names.

    A voucher is open while it is given and valid at ``as_of``.  Codes without
    a name are NULL, or left out of ``apps``.  The result is written as a table.
    """
    t = Tables(prepare(spark), root)
    people = demographic_state_after(spark, root).select("user_id", "age", "gender", "profile_level")
    behaviour = activity_state_after(spark, root).select(
        "user_id", "first_active_date", "last_active_date", "last_pay_date", "last_pay_app_id", "app_ids"
    )
    names = t.app_names.where(F.col("app_name").isNotNull())
    apps = (
        behaviour.select("user_id", F.explode("app_ids").alias("app_id")).join(names, "app_id")
        .groupBy("user_id").agg(F.array_sort(F.collect_set("app_name")).alias("apps"))
    )
    is_open = (F.col("status") == GIVEN) & (F.col("valid_at") >= F.to_timestamp(F.lit(as_of.isoformat(sep=" "))))
    vouchers = promotion_state_after(spark, root).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if(is_open).alias("open_vouchers"),
        F.min(F.when(is_open, F.col("valid_at"))).alias("next_expiry"),
        F.count_if(F.col("status") == USED).alias("used_vouchers"),
    )
    last_app = names.select(F.col("app_id").alias("last_pay_app_id"), F.col("app_name").alias("last_pay_app_name"))
    out = (
        people.join(behaviour, "user_id", "full").join(vouchers, "user_id", "full").join(apps, "user_id", "left")
        .join(t.profile_levels, "profile_level", "left").join(last_app, "last_pay_app_id", "left")
        .where(F.col("user_id").isNotNull())
        .select(
            "user_id", "age", "gender", "profile_level_name", "first_active_date", "last_active_date",
            "last_pay_date", "last_pay_app_name", F.coalesce("apps", F.array().cast("array<string>")).alias("apps"),
            F.coalesce("open_vouchers", F.lit(0)).alias("open_vouchers"), "next_expiry",
            F.coalesce("used_vouchers", F.lit(0)).alias("used_vouchers"),
        )
    )
    path = workspace(spark, "customer_profiles")
    out.write.parquet(path)
    return spark.read.parquet(path)


VOUCHER_UPLIFT_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, transaction_id, run_date FROM ({QUALIFYING_SQL})
           WHERE is_payment AND transaction_id IS NOT NULL),
used AS (SELECT DISTINCT campaign_id, user_id, CAST(event_at AS DATE) AS day FROM voucher_events
         WHERE status = '{USED}' AND event_at IS NOT NULL AND user_id IS NOT NULL),
days AS (SELECT DISTINCT day FROM used
         WHERE day - {UPLIFT_DAYS} >= (SELECT min(run_date) FROM wallet_transactions)
           AND day + {UPLIFT_DAYS} <= (SELECT max(run_date) FROM wallet_transactions)),
people AS (SELECT user_id, DATE '0001-01-01' AS since FROM activity_state
           UNION ALL SELECT user_id, min(run_date) FROM p GROUP BY user_id
           UNION ALL SELECT user_id, DATE '9999-01-01' FROM used),
known AS (SELECT user_id, min(since) AS since FROM people GROUP BY user_id),
c AS (SELECT k.user_id, d.day, any_value(k.since) AS since,
        count(DISTINCT p.transaction_id) FILTER (WHERE p.run_date < d.day) AS before,
        count(DISTINCT p.transaction_id) FILTER (WHERE p.run_date > d.day) AS after
      FROM known k CROSS JOIN days d LEFT JOIN p
        ON p.user_id = k.user_id AND p.run_date BETWEEN d.day - {UPLIFT_DAYS} AND d.day + {UPLIFT_DAYS}
      GROUP BY k.user_id, d.day),
pool AS (SELECT day, before, avg(after) AS without FROM c
         WHERE since < day AND NOT EXISTS (SELECT 1 FROM used u WHERE u.user_id = c.user_id
           AND u.day BETWEEN c.day AND c.day + {UPLIFT_DAYS})
         GROUP BY day, before)
SELECT u.campaign_id, count(*) AS uses, count(pool.day) AS matched_uses,
  avg(c.after) FILTER (WHERE pool.day IS NOT NULL) AS payments_after, avg(pool.without) AS payments_without,
  avg(c.after) FILTER (WHERE pool.day IS NOT NULL) / nullif(avg(pool.without), 0) AS uplift
FROM used u JOIN c ON c.user_id = u.user_id AND c.day = u.day
  LEFT JOIN pool ON pool.day = c.day AND pool.before = c.before
WHERE u.campaign_id IS NOT NULL GROUP BY u.campaign_id
"""


def voucher_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Payments per user in the week after a voucher use, against similar users without one.

    Similar users made as many payments in the week before and used no voucher
    from that day to the week's end.  Only their number and total per day and
    count are kept, so no user is paired with another; those without a payment
    near the day are counted, not listed.
    """
    t = Tables(prepare(spark), root)
    paid = payments(spark, root)
    first, last = t.wallet_transactions.agg(F.min("run_date"), F.max("run_date")).first()
    observed = F.col("day").between(F.date_add(F.lit(first), UPLIFT_DAYS), F.date_sub(F.lit(last), UPLIFT_DAYS))

    used = t.voucher_events.where((F.col("status") == USED) & F.col("user_id").isNotNull() & F.col("event_at").isNotNull())
    used = used.select("campaign_id", "user_id", F.to_date("event_at").alias("day")).distinct()
    uses = used.where(F.col("campaign_id").isNotNull() & observed)
    busy = used.select("user_id", F.explode(F.sequence(F.date_sub("day", UPLIFT_DAYS), "day")).alias("day"))
    busy = busy.where(observed).distinct().withColumn("busy", F.lit(True))

    stored = t.activity_state.select("user_id", F.lit("0001-01-01").cast("date").alias("since"))
    known = paid.select("user_id", F.col("run_date").alias("since")).unionByName(stored)
    known = known.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("since").alias("since"))

    around = payments_around(paid, UPLIFT_DAYS).where(observed)
    active = around.withColumn("listed", F.lit(1)).join(busy, ["user_id", "day"], "full")
    active = active.join(known, "user_id").where(F.col("since") < F.col("day"))
    free = F.col("busy").isNull()
    pools = active.groupBy("day", F.coalesce("before", F.lit(0)).alias("before")).agg(
        F.count_if(free).alias("users"), F.sum(F.when(free, F.col("after"))).alias("payments"), F.count(F.lit(1)).alias("rows")
    )
    # Users known by a day who have no row there made no payment around it and used no voucher.
    arrivals = known.groupBy("since").agg(F.count(F.lit(1)).alias("n"))
    listed = pools.groupBy("day").agg(F.sum("rows").alias("listed"))
    every = uses.select("day").distinct().join(arrivals, F.col("since") < F.col("day")).groupBy("day").agg(F.sum("n").alias("n"))
    quiet = every.join(listed, "day", "left").select(
        "day", F.lit(0).cast("long").alias("before"), (F.col("n") - F.coalesce("listed", F.lit(0))).alias("users"), F.lit(0).cast("long").alias("payments")
    )
    pools = pools.select("day", "before", "users", "payments").unionByName(quiet).groupBy("day", "before").agg(
        F.sum("users").alias("users"), F.sum("payments").alias("payments")
    ).where(F.col("users") > 0).select("day", "before", (F.coalesce("payments", F.lit(0)) / F.col("users")).alias("without"))

    own = uses.join(around, ["user_id", "day"], "left").fillna(0, ["before", "after"])
    matched = F.col("without").isNotNull()
    out = own.join(pools, ["day", "before"], "left").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("uses"), F.count_if(matched).alias("matched_uses"),
        F.avg(F.when(matched, F.col("after"))).alias("payments_after"), F.avg("without").alias("payments_without"),
    )
    return out.withColumn("uplift", F.try_divide("payments_after", "payments_without"))


RECIPIENTS_AT_GRANT_SQL = f"""
WITH g AS (
  SELECT voucher_code, event_at AS granted_at, campaign_id, user_id, CAST(event_at AS DATE) AS day
  FROM voucher_events WHERE status = '{GIVEN}' AND voucher_code IS NOT NULL AND event_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY voucher_code
    ORDER BY event_at, campaign_id DESC NULLS LAST, user_id DESC NULLS LAST) = 1),
p AS (SELECT DISTINCT user_id, transaction_id, run_date FROM ({QUALIFYING_SQL})
      WHERE is_payment AND transaction_id IS NOT NULL),
v AS (
  SELECT g.voucher_code, h.age, h.gender, h.profile_level FROM g JOIN ({DEMOGRAPHIC_HISTORY_SQL}) h USING (user_id)
  WHERE (h.run_date IS NULL OR h.run_date < g.day) AND (h.updated_at IS NULL OR h.updated_at <= g.granted_at)
  QUALIFY row_number() OVER (PARTITION BY g.voucher_code ORDER BY h.run_date DESC NULLS LAST) = 1)
SELECT voucher_code, granted_at, campaign_id, user_id, v.age, v.gender, v.profile_level,
  (SELECT count(DISTINCT transaction_id) FROM p
   WHERE p.user_id = g.user_id AND p.run_date BETWEEN g.day - 7 AND g.day - 1) AS payments_7d,
  (SELECT count(DISTINCT e.voucher_code) FROM voucher_events e
   WHERE e.user_id = g.user_id AND e.status = '{USED}' AND e.event_at < g.granted_at) AS earlier_uses
FROM g LEFT JOIN v USING (voucher_code)
"""


def recipients_at_grant(spark: SparkSession, root: str) -> DataFrame:
    """Each voucher's first grant with its recipient as known at that moment.

    The profile is the last version landed before the grant's day and not
    dated after the grant; payments are those of the seven days before it.
    """
    t = Tables(prepare(spark), root)
    events = t.voucher_events.where(F.col("voucher_code").isNotNull() & F.col("event_at").isNotNull())
    first = F.max(F.struct((-F.unix_micros("event_at")).alias("age"), "event_at", "campaign_id", "user_id")).alias("g")
    grants = events.where(F.col("status") == GIVEN).groupBy("voucher_code").agg(first).select(
        "voucher_code", F.col("g.event_at").alias("granted_at"), "g.campaign_id", "g.user_id",
        F.to_date("g.event_at").alias("day"),
    )
    versions = demographic_history(spark, root).select("user_id", "run_date", "updated_at", "age", "gender", "profile_level")
    known = (F.col("run_date").isNull() | (F.col("run_date") < F.col("day"))) & (
        F.col("updated_at").isNull() | (F.col("updated_at") <= F.col("granted_at")))
    profiles = grants.select("voucher_code", "user_id", "day", "granted_at").join(versions, "user_id").where(known)
    profiles = profiles.groupBy("voucher_code").agg(F.max(F.struct("run_date", "age", "gender", "profile_level")).alias("v"))

    # Uses of earlier days come from daily totals, those of the grant's own day from its events alone.
    uses = events.where((F.col("status") == USED) & F.col("user_id").isNotNull())
    uses = uses.groupBy("user_id", "voucher_code").agg(F.min("event_at").alias("at")).select("user_id", F.to_date("at").alias("day"), "at", F.lit(1).alias("uses"))
    daily = uses.groupBy("user_id", "day").agg(F.sum("uses").alias("uses"))
    moments = grants.where(F.col("user_id").isNotNull()).select("user_id", "day", F.col("granted_at").alias("at"), F.lit(0).alias("uses"))
    earlier = Window.partitionBy("user_id", "day").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    same_day = uses.unionByName(moments).groupBy("user_id", "day", "at").agg(F.sum("uses").alias("uses"))
    same_day = same_day.select("user_id", "day", F.col("at").alias("granted_at"), F.coalesce(F.sum("uses").over(earlier), F.lit(0)).alias("day_uses"))

    return (
        grants.join(profiles, "voucher_code", "left")
        .join(payments_around(payments(spark, root)).select("user_id", "day", "before"), ["user_id", "day"], "left")
        .join(totals_before(daily, moments, "user_id", ["uses"]), ["user_id", "day"], "left")
        .join(same_day, ["user_id", "day", "granted_at"], "left")
        .select(
            "voucher_code", "granted_at", "campaign_id", "user_id", "v.age", "v.gender", "v.profile_level",
            F.coalesce("before", F.lit(0)).alias("payments_7d"),
            (F.coalesce("prior_uses", F.lit(0)) + F.coalesce("day_uses", F.lit(0))).alias("earlier_uses"),
        )
    )


def next_app_recommendations(spark: SparkSession, root: str, as_of: dt.date = RECOMMEND_FROM, k: int = 3) -> DataFrame:
    """For each user the ``k`` unused apps that users of the same apps use most.

    Learns from stored activity and transactions before ``as_of``.  Users are
    first grouped by the set of apps they have used, which is all that their
    recommendations depend on, so scoring does not grow with the users.
    """
    t = Tables(prepare(spark), root)
    recent = qualified(spark, root).where(F.col("run_date") < F.lit(as_of)).groupBy("user_id").agg(F.collect_set("app_id").alias("recent"))
    stored = t.activity_state.where(F.col("user_id").isNotNull()).select("user_id", "app_ids")
    none = F.array().cast("array<int>")
    users = recent.join(stored, "user_id", "full").select("user_id", F.coalesce("recent", none).alias("recent"), F.coalesce("app_ids", none).alias("app_ids"))
    users = users.select("user_id", "recent", F.array_sort(F.array_compact(F.array_union("recent", "app_ids"))).alias("used"))

    # An app that nobody else's choice says anything about is judged by all users, under the NULL app.
    groups = users.groupBy("used", "recent").agg(F.count(F.lit(1)).alias("n"))
    having = groups.select("recent", "n", F.explode(F.array_append("used", F.lit(None))).alias("owned"))
    sizes = having.groupBy("owned").agg(F.sum("n").alias("users"))
    pairs = having.select("owned", "n", F.explode("recent").alias("app_id")).groupBy("owned", "app_id").agg(F.sum("n").alias("both"))
    rates = pairs.join(sizes, pairs["owned"].eqNullSafe(sizes["owned"])).select(pairs["owned"], "app_id", (F.col("both") / F.col("users")).alias("rate"))

    apps = t.app_names.agg(F.collect_set("app_id").alias("apps")).scalar()
    sets = users.select("used").distinct().withColumn("app_id", F.explode(F.array_except(apps, "used")))
    asked = sets.select("used", "app_id", F.explode(F.array_append("used", F.lit(None))).alias("owned"))
    same = asked["owned"].eqNullSafe(rates["owned"]) & (asked["app_id"] == rates["app_id"])
    scores = asked.join(rates, same, "left").groupBy("used", asked["app_id"]).agg(F.avg(F.coalesce("rate", F.lit(0.0))).alias("score"))
    best = Window.partitionBy("used").orderBy(F.desc("score"), "app_id")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return users.select("user_id", "used").join(ranked, "used").select("user_id", "rank", "app_id")
