"""Voucher analytics: funnels, state breakdowns, expiry and redemption latency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import GIVEN, USED
from ..session import prepare
from ..sources.tables import Tables
from .backfill import PROMOTION_BACKFILL_SQL, promotion_state_after

DEFAULT_AS_OF = dt.datetime(2030, 1, 29, 0, 0, 0)

VOUCHER_FUNNEL_BY_CAMPAIGN_SQL = """
WITH c AS (
  SELECT campaign_id, voucher_code,
    bool_or(status = 'GIVEN') AS g, bool_or(status = 'USED') AS u,
    min(CASE WHEN status = 'GIVEN' THEN event_at END) AS fg, min(CASE WHEN status = 'USED' THEN event_at END) AS fu,
    count(*) FILTER (WHERE status IS NULL OR status NOT IN ('GIVEN', 'USED')) AS other
  FROM voucher_events WHERE voucher_code IS NOT NULL AND campaign_id IS NOT NULL GROUP BY ALL)
SELECT campaign_id, count(*) FILTER (WHERE g) AS granted, count(*) FILTER (WHERE u) AS used,
  count(*) FILTER (WHERE fu >= fg) AS converted, sum(other)::BIGINT AS other_status_rows
FROM c GROUP BY campaign_id
"""


def voucher_funnel_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: vouchers granted, used, used at or after grant, and odd-status events."""
    t = Tables(prepare(spark), root)
    ev = t.voucher_events.where(F.col("voucher_code").isNotNull() & F.col("campaign_id").isNotNull())
    st = F.col("status")
    per_code = ev.groupBy("campaign_id", "voucher_code").agg(
        F.max(st == GIVEN).alias("g"),
        F.max(st == USED).alias("u"),
        F.min(F.when(st == GIVEN, F.col("event_at"))).alias("fg"),
        F.min(F.when(st == USED, F.col("event_at"))).alias("fu"),
        F.sum(F.when(st.isNull() | ~st.isin(GIVEN, USED), 1).otherwise(0)).alias("other"),
    )
    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return per_code.groupBy("campaign_id").agg(
        flag(F.col("g")).alias("granted"),
        flag(F.col("u")).alias("used"),
        flag(F.col("fu") >= F.col("fg")).alias("converted"),
        F.sum("other").cast("bigint").alias("other_status_rows"),
    )


VOUCHER_STATE_BY_CAMPAIGN_SQL = f"""
SELECT campaign_id, status, count(*) AS vouchers, count(*) FILTER (WHERE valid_at IS NULL) AS undated
FROM ({PROMOTION_BACKFILL_SQL}) GROUP BY ALL
"""


def voucher_state_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Voucher counts by campaign and status after all lake days are merged."""
    state = promotion_state_after(spark, root)
    return state.groupBy("campaign_id", "status").agg(
        F.count(F.lit(1)).alias("vouchers"),
        F.sum(F.when(F.col("valid_at").isNull(), 1).otherwise(0)).cast("bigint").alias("undated"),
    )


VOUCHER_EXPIRY_CALENDAR_SQL = f"""
SELECT CAST(valid_at AS DATE) AS expiry_date, campaign_id, count(*) AS vouchers
FROM ({PROMOTION_BACKFILL_SQL}) WHERE status = 'GIVEN' AND valid_at IS NOT NULL GROUP BY ALL
"""


def voucher_expiry_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Still-unused vouchers expiring on each UTC date, per campaign, after the lake days."""
    state = promotion_state_after(spark, root)
    return (
        state.where((F.col("status") == GIVEN) & F.col("valid_at").isNotNull())
        .groupBy(F.to_date("valid_at").alias("expiry_date"), "campaign_id")
        .agg(F.count(F.lit(1)).alias("vouchers"))
    )


EXPIRED_UNUSED_VOUCHERS_SQL = f"""
SELECT voucher_code, user_id, campaign_id, valid_at FROM ({PROMOTION_BACKFILL_SQL})
WHERE status = 'GIVEN' AND valid_at < TIMESTAMPTZ '{DEFAULT_AS_OF.isoformat(sep=" ")}+00'
"""


def expired_unused_vouchers(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Granted, never-used vouchers whose validity ended before ``as_of`` (UTC)."""
    state = promotion_state_after(spark, root)
    cutoff = F.to_timestamp(F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")))
    return state.where((F.col("status") == GIVEN) & (F.col("valid_at") < cutoff)).select(
        "voucher_code", "user_id", "campaign_id", "valid_at"
    )


REDEMPTION_LATENCY_SQL = """
WITH e AS (SELECT * FROM voucher_events WHERE voucher_code IS NOT NULL AND event_at IS NOT NULL),
g AS (SELECT voucher_code, event_at AS fg, campaign_id FROM (
        SELECT *, row_number() OVER (PARTITION BY voucher_code
          ORDER BY event_at, campaign_id DESC NULLS LAST) AS rn FROM e WHERE status = 'GIVEN') WHERE rn = 1),
u AS (SELECT voucher_code, min(event_at) AS fu FROM e WHERE status = 'USED' GROUP BY voucher_code),
l AS (SELECT g.campaign_id,
        CAST(floor((epoch_us(u.fu) - epoch_us(g.fg)) / 1000000) AS BIGINT) AS secs
      FROM g JOIN u USING (voucher_code))
SELECT campaign_id, count(*) AS vouchers, min(secs) AS min_seconds, max(secs) AS max_seconds,
  avg(secs) AS avg_seconds
FROM l WHERE secs >= 0 GROUP BY campaign_id
"""


def redemption_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, whole seconds from a voucher's first grant to its first use."""
    t = Tables(prepare(spark), root)
    ev = t.voucher_events.where(F.col("voucher_code").isNotNull() & F.col("event_at").isNotNull())
    st = F.col("status")
    first_grant = F.struct(
        "event_at", F.col("campaign_id").isNull().alias("_no_campaign"), (-F.col("campaign_id")).alias("_neg")
    )
    per_code = ev.groupBy("voucher_code").agg(
        F.min(F.when(st == GIVEN, first_grant)).alias("g"),
        F.min(F.when(st == USED, F.col("event_at"))).alias("fu"),
    ).where(F.col("g").isNotNull() & F.col("fu").isNotNull())
    micros = F.unix_micros("fu") - F.unix_micros(F.col("g.event_at"))
    latency = per_code.select(
        (-F.col("g._neg")).alias("campaign_id"),
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("secs"),
    ).where(F.col("secs") >= 0)
    return latency.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("vouchers"),
        F.min("secs").alias("min_seconds"),
        F.max("secs").alias("max_seconds"),
        F.avg("secs").alias("avg_seconds"),
    )


REDEMPTION_WINDOWS = (1, 3, 7)


def _redemption_window_sql(horizon_end: dt.datetime) -> str:
    windows = ", ".join(f"({w})" for w in REDEMPTION_WINDOWS)
    return f"""
WITH e AS (SELECT * FROM voucher_events WHERE voucher_code IS NOT NULL AND event_at IS NOT NULL),
g AS (SELECT voucher_code, event_at AS grant_at, campaign_id FROM (
        SELECT *, row_number() OVER (PARTITION BY voucher_code
          ORDER BY event_at, campaign_id NULLS FIRST, user_id NULLS FIRST) AS rn FROM e WHERE status = 'GIVEN')
      WHERE rn = 1),
u AS (SELECT g.voucher_code, min(e.event_at) AS first_use_at FROM g JOIN e USING (voucher_code)
      WHERE e.status = 'USED' AND e.event_at >= g.grant_at GROUP BY g.voucher_code),
w AS (SELECT * FROM (VALUES {windows}) t(window_days))
SELECT g.campaign_id, w.window_days, count(*) AS eligible,
  count(*) FILTER (WHERE u.first_use_at <= g.grant_at + w.window_days * INTERVAL 1 DAY) AS used,
  count(*) FILTER (WHERE u.first_use_at <= g.grant_at + w.window_days * INTERVAL 1 DAY) / count(*) AS share
FROM g LEFT JOIN u USING (voucher_code) JOIN w
  ON g.grant_at + w.window_days * INTERVAL 1 DAY <= TIMESTAMPTZ '{horizon_end.isoformat(sep=" ")}+00'
GROUP BY g.campaign_id, w.window_days
"""


HORIZON_END = dt.datetime(2030, 1, 29, 0, 0, 0)
VOUCHER_REDEMPTION_WINDOW_SQL = _redemption_window_sql(HORIZON_END)


def voucher_redemption_window(spark: SparkSession, root: str, horizon_end: dt.datetime | None = None) -> DataFrame:
    """Per campaign, the share of vouchers used within 1, 3 and 7 days of their grant.

    Only vouchers whose whole window ends by ``horizon_end`` (by default the
    end of the last run date present) count, so late grants do not look unused merely because
    their window is cut off.  The window list is fixed and tiny, so each grant
    fans out to at most three rows.
    """
    from .models import voucher_grants

    t = Tables(prepare(spark), root)
    grants = voucher_grants(t.voucher_events)
    if horizon_end is None:
        last_day = t.voucher_events.agg(F.max("run_date")).first()[0] or dt.date.min
        horizon_end = dt.datetime.combine(last_day, dt.time()) + dt.timedelta(days=1)
    end = F.to_timestamp(F.lit(horizon_end.strftime("%Y-%m-%d %H:%M:%S")))
    fanned = grants.select(
        "campaign_id", "grant_at", "first_use_at",
        F.explode(F.array(*[F.lit(w) for w in REDEMPTION_WINDOWS])).alias("window_days"),
    )
    window_end = F.col("grant_at") + F.make_dt_interval(days=F.col("window_days"))
    eligible = fanned.where(window_end <= end)
    used = F.coalesce(F.col("first_use_at") <= window_end, F.lit(False)).cast("int")
    return eligible.groupBy("campaign_id", "window_days").agg(
        F.count(F.lit(1)).alias("eligible"),
        F.sum(used).cast("bigint").alias("used"),
        (F.sum(used) / F.count(F.lit(1))).alias("share"),
    )
