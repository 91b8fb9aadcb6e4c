"""Range jobs: the state that running every day of a range in order would
leave, computed in one pass over the range instead of one join per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, demographic, promotion
from ..schemas import ACTIVITY_COLUMNS, DEMOGRAPHIC_COLUMNS, PROMOTION_COLUMNS
from ..session import prepare, workspace
from ..sources.tables import Tables
from .common import LAKE_END, LAKE_START, as_date
from .daily import DAILY_ACTIVITY_SQL, LATEST_PROFILE_PER_DAY_SQL, VOUCHER_VALID_DATE_SQL


def _in_range(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows of the run dates from start to end; without a bound, of all days present on that side."""
    if start is not None:
        df = df.where(F.col("run_date") >= F.lit(start))
    return df if end is None else df.where(F.col("run_date") <= F.lit(end))


def _persist_table(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write a resulting state table below the checkpoint root and read it back."""
    path = workspace(spark, purpose)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def demographic_day_rows(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Each day's demographic rows in the range (newest known-gender profile, age of that year)."""
    latest = demographic.latest_profile_per_day(_in_range(t.profile_updates, start, end))
    return demographic.label_profiles(latest, t.gender_codes)


def activity_day_rows(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    qualified = activity.qualifying_transactions(_in_range(t.wallet_transactions, start, end), t.transaction_types)
    return activity.daily_activity(qualified)


def promotion_day_rows(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    dated = promotion.voucher_valid_date(_in_range(t.voucher_events, start, end), t.campaign_terms)
    return promotion.newest_per_voucher_day(dated)


def demographic_state_after(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Demographic state after the range, as a lazy plan (nothing written)."""
    t = Tables(prepare(spark), root)
    return demographic.fold_days(t.demographic_state, demographic_day_rows(t, as_date(start), as_date(end)))


def activity_state_after(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    t = Tables(prepare(spark), root)
    return activity.fold_days(t.activity_state, activity_day_rows(t, as_date(start), as_date(end)))


def promotion_state_after(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    t = Tables(prepare(spark), root)
    return promotion.fold_days(t.promotion_state, promotion_day_rows(t, as_date(start), as_date(end)))


def demographic_backfill(spark: SparkSession, root: str, start=LAKE_START, end=LAKE_END) -> DataFrame:
    """Demographic state after applying every day of the range in order; written as a table."""
    rows = demographic_state_after(spark, root, start, end).select(*DEMOGRAPHIC_COLUMNS)
    return _persist_table(spark, rows, "demographic_backfill")


def activity_backfill(spark: SparkSession, root: str, start=LAKE_START, end=LAKE_END) -> DataFrame:
    """Activity state after applying every day of the range; written as a table."""
    rows = activity_state_after(spark, root, start, end).select(*ACTIVITY_COLUMNS)
    return _persist_table(spark, rows, "activity_backfill")


def promotion_backfill(spark: SparkSession, root: str, start=LAKE_START, end=LAKE_END) -> DataFrame:
    """Voucher state after applying every day of the range in ascending order; written as a table."""
    rows = promotion_state_after(spark, root, start, end).select(*PROMOTION_COLUMNS)
    return _persist_table(spark, rows, "promotion_backfill")


def activity_rebuild_from_lake(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime activity from the whole lake alone, starting empty.

    Replaces the stored table, so re-landed days can retract old values.
    """
    t = Tables(prepare(spark), root)
    qualified = activity.qualifying_transactions(t.wallet_transactions, t.transaction_types)
    rows = activity.fold_days(None, activity.daily_activity(qualified)).select(*ACTIVITY_COLUMNS)
    return _persist_table(spark, rows, "activity_rebuild")


def demographic_history(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Every demographic version a user had while the days were applied in order."""
    t = Tables(prepare(spark), root)
    return demographic.history(t.demographic_state, demographic_day_rows(t, as_date(start), as_date(end)))


def profile_versions_per_day(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Users whose demographic row gets a new version on each run date, applying days in order."""
    versions = demographic_history(spark, root, start, end)
    return versions.where(F.col("run_date").isNotNull()).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("new_versions")
    )


def state_change_volume(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per state table and run date, the keys a daily merge writes when the
    range's days are applied one by one in ascending order.

    Sizes daily writes and tells when change sets should be compacted; each
    table is one pass over the range, not one merge per day.
    """
    t = Tables(prepare(spark), root)
    start, end = as_date(start), as_date(end)
    written = [
        ("demographic", demographic.written_days(t.demographic_state, demographic_day_rows(t, start, end))),
        ("activity", activity.written_days(t.activity_state, activity_day_rows(t, start, end))),
        ("promotion", promotion.written_days(t.promotion_state, promotion_day_rows(t, start, end))),
    ]
    out = None
    for name, rows in written:
        counts = rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("changed_keys")).select(
            F.lit(name).alias("table_name"), "run_date", "changed_keys"
        )
        out = counts if out is None else out.unionByName(counts)
    return out


# --- reference SQL (DuckDB) ---------------------------------------------------


def _range(start: dt.date, end: dt.date) -> str:
    return f"run_date BETWEEN DATE '{start}' AND DATE '{end}'"


def demographic_day_rows_sql(start: dt.date = LAKE_START, end: dt.date = LAKE_END) -> str:
    latest = LATEST_PROFILE_PER_DAY_SQL.replace(
        "WHERE user_id IS NOT NULL", f"WHERE user_id IS NOT NULL AND {_range(start, end)}"
    )
    return f"""
SELECT l.user_id, l.run_date, year(l.run_date) - year(l.birthdate) AS age, l.profile_level, g.gender,
       l.updated_at
FROM ({latest}) l JOIN gender_codes g USING (gender_code)
"""


def demographic_positioned_sql(start: dt.date = LAKE_START, end: dt.date = LAKE_END) -> str:
    return f"""
SELECT user_id, NULL::DATE AS run_date, 0 AS pos, age, profile_level, gender, updated_at FROM demographic_state
UNION ALL
SELECT user_id, run_date, date_diff('day', DATE '0001-01-01', run_date) + 1 AS pos, age, profile_level, gender,
       updated_at
FROM ({demographic_day_rows_sql(start, end)})
"""


DEMOGRAPHIC_BACKFILL_SQL = f"""
SELECT user_id, age, profile_level, gender, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY updated_at IS NULL, updated_at DESC, CASE WHEN updated_at IS NULL THEN -pos ELSE pos END) AS rn
  FROM ({demographic_positioned_sql()}))
WHERE rn = 1
"""

PROFILE_VERSIONS_PER_DAY_SQL_TEMPLATE = """
SELECT run_date, count(*) AS new_versions FROM ({history}) WHERE run_date IS NOT NULL GROUP BY run_date
"""

DEMOGRAPHIC_HISTORY_SQL = f"""
WITH p AS ({demographic_positioned_sql()}),
v AS (
  SELECT *, max(updated_at) OVER (PARTITION BY user_id ORDER BY pos
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM p)
SELECT user_id, run_date, age, profile_level, gender, updated_at,
  lead(updated_at) OVER (PARTITION BY user_id ORDER BY pos) AS valid_to,
  lead(pos) OVER (PARTITION BY user_id ORDER BY pos) IS NULL AS is_current
FROM v WHERE prior IS NULL OR updated_at > prior
"""


def activity_fold_sql(stored: str | None, start: dt.date | None = LAKE_START, end: dt.date | None = LAKE_END) -> str:
    days = f"SELECT * FROM ({DAILY_ACTIVITY_SQL})"
    if start is not None:
        days += f" WHERE {_range(start, end)}"
    values = ", ".join(ACTIVITY_COLUMNS[1:])
    stored_rows = f"SELECT user_id, 0 AS src, {values} FROM {stored} UNION ALL " if stored else ""
    verbatim = (
        f"UNION ALL SELECT * FROM {stored} WHERE user_id NOT IN (SELECT user_id FROM r WHERE src = 1)"
        if stored else ""
    )
    return f"""
WITH r AS ({stored_rows}SELECT user_id, 1 AS src, {values} FROM ({days})),
a AS (
  SELECT user_id, min(first_active_date) AS first_active_date, min(first_pay_date) AS first_pay_date,
    max(last_active_date) AS last_active_date, max(last_pay_date) AS last_pay_date,
    list_sort(list_distinct(flatten(list(coalesce(channel_ids, []::INT[]))))) AS channel_ids,
    list_sort(list_distinct(flatten(list(coalesce(app_ids, []::INT[]))))) AS app_ids
  FROM r WHERE user_id IN (SELECT user_id FROM r WHERE src = 1) GROUP BY user_id),
ty AS (
  SELECT user_id, last_transaction_type FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_active_date DESC NULLS LAST, src DESC) AS rn
    FROM r) WHERE rn = 1),
ap AS (
  SELECT user_id, last_pay_app_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_pay_date DESC, src DESC) AS rn
    FROM r WHERE last_pay_date IS NOT NULL) WHERE rn = 1)
SELECT a.user_id, a.first_active_date, a.first_pay_date, a.last_active_date, a.last_pay_date,
       ty.last_transaction_type, ap.last_pay_app_id, a.channel_ids, a.app_ids
FROM a LEFT JOIN ty USING (user_id) LEFT JOIN ap USING (user_id)
{verbatim}
"""


ACTIVITY_BACKFILL_SQL = activity_fold_sql("activity_state")
ACTIVITY_REBUILD_FROM_LAKE_SQL = activity_fold_sql(None, None, None)


def promotion_fold_sql(start: dt.date = LAKE_START, end: dt.date = LAKE_END) -> str:
    """Ordered voucher fold as a recursive query: one step per day row."""
    win = ("(NOT f.present OR f.valid_at IS NULL OR (f.status = 'GIVEN' AND q.status = 'USED')) IS TRUE")
    pick = ", ".join(f"CASE WHEN {win} THEN q.{c} ELSE f.{c} END" for c in PROMOTION_COLUMNS[1:])
    return f"""
WITH RECURSIVE d AS (
  SELECT voucher_code, run_date, valid_at, campaign_id, user_id, status FROM (
    SELECT *, row_number() OVER (PARTITION BY voucher_code, run_date
      ORDER BY event_at DESC NULLS LAST, status DESC NULLS LAST, campaign_id DESC NULLS LAST,
               user_id DESC NULLS LAST, valid_at DESC NULLS LAST) AS rn
    FROM ({VOUCHER_VALID_DATE_SQL}) v WHERE voucher_code IS NOT NULL AND {_range(start, end)})
  WHERE rn = 1),
q AS (SELECT *, row_number() OVER (PARTITION BY voucher_code ORDER BY run_date) AS pos FROM d),
k AS (SELECT voucher_code FROM q UNION SELECT voucher_code FROM promotion_state),
f AS (
  SELECT k.voucher_code, 0 AS pos, s.voucher_code IS NOT NULL AS present,
         s.valid_at, s.campaign_id, s.user_id, s.status
  FROM k LEFT JOIN promotion_state s USING (voucher_code)
  UNION ALL
  SELECT f.voucher_code, f.pos + 1, f.present OR {win}, {pick}
  FROM f JOIN q ON q.voucher_code = f.voucher_code AND q.pos = f.pos + 1)
SELECT voucher_code, valid_at, campaign_id, user_id, status FROM (
  SELECT *, row_number() OVER (PARTITION BY voucher_code ORDER BY pos DESC) AS rn FROM f)
WHERE rn = 1
"""


PROMOTION_BACKFILL_SQL = promotion_fold_sql()

PROFILE_VERSIONS_PER_DAY_SQL = PROFILE_VERSIONS_PER_DAY_SQL_TEMPLATE.format(history=DEMOGRAPHIC_HISTORY_SQL)
