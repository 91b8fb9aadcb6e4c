"""Day-level jobs: the per-day summaries of the three feeds, the merges of one
run date into the state tables, and the key lookups the merges use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, demographic, keyed, promotion
from ..operators.state import StateTable
from ..schemas import ACTIVITY_COLUMNS, DEMOGRAPHIC_COLUMNS, PROMOTION_COLUMNS
from ..session import prepare, workspace
from ..sources.tables import Tables
from .common import DEFAULT_RUN_DATE, as_date

# Qualifying transactions, as DuckDB SQL over the same tables: status 1, a
# known user and a known type, with the payment flag.
QUALIFYING_SQL = """
SELECT t.*, tt.type_name, tt.type_name = 'Payment' AS is_payment
FROM wallet_transactions t JOIN transaction_types tt USING (transaction_type)
WHERE t.status = 1 AND t.user_id IS NOT NULL
"""


def qualified(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying transactions of the whole lake: status 1, a known user and type, with ``is_payment``."""
    t = Tables(prepare(spark), root)
    return activity.qualifying_transactions(t.wallet_transactions, t.transaction_types)


# --- per-day summaries -------------------------------------------------------

DAILY_ACTIVITY_SQL = f"""
WITH q AS ({QUALIFYING_SQL}),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id, run_date
      ORDER BY transaction_at DESC NULLS LAST, transaction_id DESC NULLS LAST,
               transaction_type DESC NULLS LAST) AS rn,
    row_number() OVER (PARTITION BY user_id, run_date, is_payment
      ORDER BY transaction_at DESC NULLS LAST, transaction_id DESC NULLS LAST,
               app_id DESC NULLS LAST) AS prn
  FROM q)
SELECT user_id, run_date,
  run_date AS first_active_date,
  CASE WHEN bool_or(is_payment) THEN run_date END AS first_pay_date,
  run_date AS last_active_date,
  CASE WHEN bool_or(is_payment) THEN run_date END AS last_pay_date,
  max(CASE WHEN rn = 1 THEN transaction_type END) AS last_transaction_type,
  max(CASE WHEN prn = 1 AND is_payment THEN app_id END) AS last_pay_app_id,
  coalesce(list_sort(list(DISTINCT channel_id) FILTER (WHERE is_payment AND channel_id IS NOT NULL)),
           []::INT[]) AS channel_ids,
  coalesce(list_sort(list(DISTINCT app_id) FILTER (WHERE app_id IS NOT NULL)), []::INT[]) AS app_ids
FROM r GROUP BY user_id, run_date
"""


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user and run date: dates, last type, last pay app, apps and channels."""
    return activity.daily_activity(qualified(spark, root))


LAST_TRANSACTION_TYPE_SQL = f"""
WITH q AS ({QUALIFYING_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, run_date
        ORDER BY transaction_at DESC NULLS LAST, transaction_id DESC NULLS LAST,
                 transaction_type DESC NULLS LAST) AS rn FROM q)
SELECT user_id, run_date, transaction_type AS last_transaction_type FROM r WHERE rn = 1
"""


def last_transaction_type(spark: SparkSession, root: str) -> DataFrame:
    """Type of each user's newest qualifying transaction per run date."""
    return activity.last_transaction_type(qualified(spark, root))


LAST_PAYMENT_APP_SQL = f"""
WITH q AS ({QUALIFYING_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, run_date
        ORDER BY is_payment DESC, transaction_at DESC NULLS LAST, transaction_id DESC NULLS LAST,
                 app_id DESC NULLS LAST) AS rn FROM q)
SELECT user_id, run_date, CASE WHEN is_payment THEN app_id END AS last_pay_app_id FROM r WHERE rn = 1
"""


def last_payment_app(spark: SparkSession, root: str) -> DataFrame:
    """App of each user's newest payment per run date."""
    return activity.last_payment_app(qualified(spark, root))


LAST_PAYMENT_APP_IF_NEWEST_SQL = f"""
WITH q AS ({QUALIFYING_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, run_date
        ORDER BY transaction_at DESC NULLS LAST, transaction_id DESC NULLS LAST,
                 transaction_type DESC NULLS LAST, app_id DESC NULLS LAST) AS rn FROM q)
SELECT user_id, run_date, CASE WHEN is_payment THEN app_id END AS last_pay_app_id FROM r WHERE rn = 1
"""


def last_payment_app_if_newest(spark: SparkSession, root: str) -> DataFrame:
    """The newest transaction's app, only when that transaction is a payment."""
    return activity.last_payment_app_if_newest(qualified(spark, root))


LATEST_PROFILE_PER_DAY_SQL = """
SELECT user_id, run_date, birthdate, profile_level, gender_code, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, run_date
    ORDER BY updated_at DESC NULLS LAST, profile_level DESC NULLS LAST,
             gender_code DESC NULLS LAST, birthdate DESC NULLS LAST) AS rn
  FROM profile_updates WHERE user_id IS NOT NULL)
WHERE rn = 1
"""


def latest_profile_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Each user's newest profile row per run date, raw codes kept."""
    t = Tables(prepare(spark), root)
    return demographic.latest_profile_per_day(t.profile_updates)


def _day_profiles_sql(run_date: dt.date) -> str:
    return f"""
SELECT l.user_id, year(DATE '{run_date}') - year(l.birthdate) AS age, l.profile_level,
       g.gender, l.updated_at
FROM ({LATEST_PROFILE_PER_DAY_SQL.replace("WHERE user_id IS NOT NULL",
       f"WHERE user_id IS NOT NULL AND run_date = DATE '{run_date}'")}) l
JOIN gender_codes g USING (gender_code)
"""


DAY_PROFILES_SQL = _day_profiles_sql(DEFAULT_RUN_DATE)


def day_profiles(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """One demographic row per user for a run date."""
    t = Tables(prepare(spark), root)
    return demographic.day_profiles(t.profile_updates, t.gender_codes, as_date(run_date))


VOUCHER_VALID_DATE_SQL = """
SELECT e.voucher_code, e.user_id, e.status, e.campaign_id, e.event_at, e.run_date,
  CASE WHEN e.status = 'USED' THEN e.event_at
       WHEN c.campaign_type = 1 THEN c.expires_at
       WHEN floor(epoch(c.expires_at)) - floor(epoch(e.event_at)) < c.lifetime_seconds THEN c.expires_at
       ELSE to_timestamp(floor(epoch(e.event_at)) + c.lifetime_seconds) END AS valid_at
FROM voucher_events e JOIN campaign_terms c USING (campaign_id)
"""


def voucher_valid_date(spark: SparkSession, root: str) -> DataFrame:
    """Each voucher event of a known campaign with the date until which it is valid."""
    t = Tables(prepare(spark), root)
    return promotion.voucher_valid_date(t.voucher_events, t.campaign_terms)


def _day_vouchers_sql(run_date: dt.date) -> str:
    return f"""
SELECT voucher_code, valid_at, campaign_id, user_id, status FROM (
  SELECT *, row_number() OVER (PARTITION BY voucher_code
    ORDER BY event_at DESC NULLS LAST, status DESC NULLS LAST, campaign_id DESC NULLS LAST,
             user_id DESC NULLS LAST, valid_at DESC NULLS LAST) AS rn
  FROM ({VOUCHER_VALID_DATE_SQL}) v
  WHERE voucher_code IS NOT NULL AND run_date = DATE '{run_date}')
WHERE rn = 1
"""


DAY_VOUCHERS_SQL = _day_vouchers_sql(DEFAULT_RUN_DATE)


def day_vouchers(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """One row per voucher for a run date: its newest event of the day."""
    t = Tables(prepare(spark), root)
    return promotion.day_vouchers(t.voucher_events, t.campaign_terms, as_date(run_date))


# --- merges of one day into state ---------------------------------------------


def _differs(columns: list[str], prefix: str) -> F.Column:
    """NULL-safe: the row differs from the stored copy in ``prefix``-named columns."""
    return ~F.struct(*columns).eqNullSafe(F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in columns]))


def _only_real_changes(rows: DataFrame, state: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Drop winning rows identical to their stored row; writing them is a no-op."""
    stored = state.select(key, F.lit(True).alias("_s"), *[F.col(c).alias(f"_o_{c}") for c in columns if c != key])
    values = [c for c in columns if c != key]
    return (
        rows.join(stored, key, "left")
        .where(F.col("_s").isNull() | _differs(values, "_o_"))
        .select(*columns)
    )


def demographic_store(spark: SparkSession, root: str, location: str | None = None) -> StateTable:
    t = Tables(spark, root)
    return StateTable(spark, location or workspace(spark, "demographic"), "user_id", DEMOGRAPHIC_COLUMNS,
                      base=t.path("demographic_state"))


def activity_store(spark: SparkSession, root: str, location: str | None = None) -> StateTable:
    t = Tables(spark, root)
    return StateTable(spark, location or workspace(spark, "activity"), "user_id", ACTIVITY_COLUMNS,
                      base=t.path("activity_state"))


def promotion_store(spark: SparkSession, root: str, location: str | None = None) -> StateTable:
    t = Tables(spark, root)
    return StateTable(spark, location or workspace(spark, "promotion"), "voucher_code", PROMOTION_COLUMNS,
                      base=t.path("promotion_state"))


# Each day summary is cached while its merge runs (the key lookup and the
# merge both read it), and so are the stored rows of the day's keys where
# the merge reads them twice; both are released once the change set is
# written.


def stored_rows_of(store: StateTable, day: DataFrame, key: str) -> DataFrame:
    """The stored rows of the day's keys only (a semi-join), so a daily merge
    never shuffles the whole state table; small key sets are broadcast at
    runtime by adaptive execution."""
    return keyed.lookup_by_keys(store.read(), day, key)


def merge_demographic(store: StateTable, profiles: DataFrame, genders: DataFrame, run_date: dt.date,
                      skip_nulls: bool = False) -> str:
    """Write the day's winning profile rows into ``store``; returns the change set path."""
    day = demographic.day_profiles(profiles, genders, run_date).persist()
    state = stored_rows_of(store, day, "user_id").persist()
    try:
        if skip_nulls:
            wins = demographic.profile_changes_skip_nulls(state, day)
        else:
            wins = demographic.profile_changes(state, day)
        return store.write_changes(_only_real_changes(wins, state, "user_id", DEMOGRAPHIC_COLUMNS))
    finally:
        state.unpersist()
        day.unpersist()


def merge_activity(store: StateTable, qualified_rows: DataFrame, run_date: dt.date) -> str:
    """Write the day's new or changed activity rows into ``store``."""
    day = activity.day_summary(qualified_rows, run_date).persist()
    try:
        state = stored_rows_of(store, day, "user_id")
        return store.write_changes(activity.activity_changes(state, day))
    finally:
        day.unpersist()


def merge_promotion(store: StateTable, events: DataFrame, campaigns: DataFrame, run_date: dt.date) -> str:
    """Write the day's winning voucher rows into ``store``."""
    day = promotion.day_vouchers(events, campaigns, run_date).persist()
    state = stored_rows_of(store, day, "voucher_code").persist()
    try:
        wins = promotion.voucher_changes(state, day)
        return store.write_changes(_only_real_changes(wins, state, "voucher_code", PROMOTION_COLUMNS))
    finally:
        state.unpersist()
        day.unpersist()


DEMOGRAPHIC_MERGE_DAY_SQL = f"""
WITH d AS ({_day_profiles_sql(DEFAULT_RUN_DATE)}),
j AS (
  SELECT coalesce(d.user_id, s.user_id) AS user_id,
         d.user_id IS NOT NULL AND (s.user_id IS NULL OR s.updated_at IS NULL
           OR s.updated_at < d.updated_at) AS w,
         d.age AS d_age, d.profile_level AS d_profile_level, d.gender AS d_gender, d.updated_at AS d_updated_at,
         s.age AS s_age, s.profile_level AS s_profile_level, s.gender AS s_gender, s.updated_at AS s_updated_at
  FROM d FULL JOIN demographic_state s ON d.user_id = s.user_id)
SELECT user_id,
  CASE WHEN w THEN d_age ELSE s_age END AS age,
  CASE WHEN w THEN d_profile_level ELSE s_profile_level END AS profile_level,
  CASE WHEN w THEN d_gender ELSE s_gender END AS gender,
  CASE WHEN w THEN d_updated_at ELSE s_updated_at END AS updated_at
FROM j
"""

DEMOGRAPHIC_MERGE_SKIP_NULLS_SQL = (
    DEMOGRAPHIC_MERGE_DAY_SQL.replace("THEN d_age ELSE", "THEN coalesce(d_age, s_age) ELSE")
    .replace("THEN d_profile_level ELSE", "THEN coalesce(d_profile_level, s_profile_level) ELSE")
    .replace("THEN d_gender ELSE", "THEN coalesce(d_gender, s_gender) ELSE")
    .replace("THEN d_updated_at ELSE", "THEN coalesce(d_updated_at, s_updated_at) ELSE")
)


def demographic_merge_day(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                          skip_nulls: bool = False) -> DataFrame:
    """Merge one day's profiles into stored demographics; the whole table after."""
    prepare(spark)
    t = Tables(spark, root)
    store = demographic_store(spark, root)
    merge_demographic(store, t.profile_updates, t.gender_codes, as_date(run_date), skip_nulls=skip_nulls)
    return store.read()


def demographic_merge_skip_nulls(spark: SparkSession, root: str,
                                 run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """The demographic merge where NULL fields of a winning row keep stored values."""
    return demographic_merge_day(spark, root, run_date, skip_nulls=True)


def _activity_merged_sql(run_date: dt.date) -> str:
    return f"""
WITH n AS (SELECT * FROM ({DAILY_ACTIVITY_SQL}) WHERE run_date = DATE '{run_date}'),
o AS (SELECT * FROM activity_state)
SELECT n.user_id,
  CASE WHEN o.first_active_date IS NULL OR n.first_active_date < o.first_active_date
       THEN n.first_active_date ELSE o.first_active_date END AS first_active_date,
  CASE WHEN o.first_pay_date IS NULL THEN n.first_pay_date WHEN n.first_pay_date IS NULL THEN o.first_pay_date
       WHEN n.first_pay_date < o.first_pay_date THEN n.first_pay_date ELSE o.first_pay_date END AS first_pay_date,
  CASE WHEN o.last_active_date IS NULL OR n.last_active_date > o.last_active_date
       THEN n.last_active_date ELSE o.last_active_date END AS last_active_date,
  CASE WHEN o.last_pay_date IS NULL THEN n.last_pay_date WHEN n.last_pay_date IS NULL THEN o.last_pay_date
       WHEN n.last_pay_date > o.last_pay_date THEN n.last_pay_date ELSE o.last_pay_date END AS last_pay_date,
  CASE WHEN o.last_active_date > n.last_active_date THEN o.last_transaction_type
       ELSE n.last_transaction_type END AS last_transaction_type,
  CASE WHEN o.last_pay_date IS NOT NULL AND (n.last_pay_date IS NULL OR n.last_pay_date < o.last_pay_date)
       THEN o.last_pay_app_id ELSE n.last_pay_app_id END AS last_pay_app_id,
  list_sort(list_distinct(list_concat(coalesce(o.channel_ids, []::INT[]), n.channel_ids))) AS channel_ids,
  list_sort(list_distinct(list_concat(coalesce(o.app_ids, []::INT[]), n.app_ids))) AS app_ids,
  o.user_id IS NULL AS is_new,
  o AS old
FROM n LEFT JOIN o ON n.user_id = o.user_id
"""


_ACTIVITY_VALUES = ", ".join(ACTIVITY_COLUMNS)

ACTIVITY_MERGE_DAY_SQL = f"""
WITH m AS ({_activity_merged_sql(DEFAULT_RUN_DATE)})
SELECT {_ACTIVITY_VALUES} FROM m
UNION ALL
SELECT {_ACTIVITY_VALUES} FROM activity_state s WHERE s.user_id NOT IN (SELECT user_id FROM m)
"""

ACTIVITY_CHANGES_SQL = f"""
WITH m AS ({_activity_merged_sql(DEFAULT_RUN_DATE)})
SELECT {_ACTIVITY_VALUES} FROM m
WHERE is_new OR {' OR '.join(f'{c} IS DISTINCT FROM old.{c}' for c in ACTIVITY_COLUMNS[1:])}
"""


def activity_merge_day(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Fold one day's activity into lifetime activity; the whole table after."""
    store = activity_store(prepare(spark), root)
    merge_activity(store, qualified(spark, root), as_date(run_date))
    return store.read()


def activity_changes(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Merged activity rows of the day's users that are new or differ from stored."""
    t = Tables(prepare(spark), root)
    day = activity.day_summary(qualified(spark, root), as_date(run_date))
    return activity.activity_changes(t.activity_state, day)


PROMOTION_MERGE_DAY_SQL = f"""
WITH d AS ({DAY_VOUCHERS_SQL}),
j AS (
  SELECT coalesce(d.voucher_code, s.voucher_code) AS voucher_code,
    d.voucher_code IS NOT NULL AND (s.voucher_code IS NULL OR s.valid_at IS NULL
      OR (s.status = 'GIVEN' AND d.status = 'USED')) IS TRUE AS w,
    d.valid_at AS d_valid_at, d.campaign_id AS d_campaign_id, d.user_id AS d_user_id, d.status AS d_status,
    s.valid_at AS s_valid_at, s.campaign_id AS s_campaign_id, s.user_id AS s_user_id, s.status AS s_status
  FROM d FULL JOIN promotion_state s ON d.voucher_code = s.voucher_code)
SELECT voucher_code,
  CASE WHEN w THEN d_valid_at ELSE s_valid_at END AS valid_at,
  CASE WHEN w THEN d_campaign_id ELSE s_campaign_id END AS campaign_id,
  CASE WHEN w THEN d_user_id ELSE s_user_id END AS user_id,
  CASE WHEN w THEN d_status ELSE s_status END AS status
FROM j
"""


def promotion_merge_day(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Merge one day's vouchers into stored vouchers; the whole table after."""
    prepare(spark)
    t = Tables(spark, root)
    store = promotion_store(spark, root)
    merge_promotion(store, t.voucher_events, t.campaign_terms, as_date(run_date))
    return store.read()


PROFILE_CHANGES_SQL = f"""
SELECT d.* FROM ({DAY_PROFILES_SQL}) d LEFT JOIN demographic_state s USING (user_id)
WHERE s.user_id IS NULL OR s.updated_at IS NULL OR s.updated_at < d.updated_at
"""


def profile_changes(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """The day's demographic rows that are new or newer than stored."""
    t = Tables(prepare(spark), root)
    day = demographic.day_profiles(t.profile_updates, t.gender_codes, as_date(run_date))
    return demographic.profile_changes(t.demographic_state, day)


VOUCHER_CHANGES_SQL = f"""
SELECT d.* FROM ({DAY_VOUCHERS_SQL}) d LEFT JOIN promotion_state s USING (voucher_code)
WHERE s.voucher_code IS NULL OR s.valid_at IS NULL OR (s.status = 'GIVEN' AND d.status = 'USED')
"""


def voucher_changes(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """The day's voucher rows that are new, reopen an undated voucher, or turn GIVEN into USED."""
    t = Tables(prepare(spark), root)
    day = promotion.day_vouchers(t.voucher_events, t.campaign_terms, as_date(run_date))
    return promotion.voucher_changes(t.promotion_state, day)


# --- key lookups ------------------------------------------------------------


def _day_keys(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    return qualified(spark, root).where(F.col("run_date") == F.lit(run_date)).select("user_id")


def _day_keys_sql(run_date: dt.date) -> str:
    return f"SELECT DISTINCT user_id FROM ({QUALIFYING_SQL}) WHERE run_date = DATE '{run_date}'"


LOOKUP_BY_KEYS_SQL = f"""
SELECT * FROM activity_state WHERE user_id IN ({_day_keys_sql(DEFAULT_RUN_DATE)})
"""


def lookup_by_keys(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Stored activity rows of the users active on a day, fetched by key."""
    t = Tables(prepare(spark), root)
    return keyed.lookup_by_keys(t.activity_state, _day_keys(spark, root, as_date(run_date)), "user_id")


LOOKUP_BY_KEY_BATCHES_SQL = f"""
WITH k AS (SELECT user_id, CAST(ceil(row_number() OVER (ORDER BY user_id) / 1000) AS INT) AS batch
           FROM ({_day_keys_sql(DEFAULT_RUN_DATE)}))
SELECT s.*, k.batch FROM activity_state s JOIN k USING (user_id)
"""


def lookup_by_key_batches(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                          batch_size: int = 1000) -> DataFrame:
    """The key lookup in numbered batches of keys, each stored row once with its batch."""
    t = Tables(prepare(spark), root)
    keys = _day_keys(spark, root, as_date(run_date))
    return keyed.lookup_by_key_batches(t.activity_state, keys, "user_id", batch_size)


NUMBER_KEYS_SQL = f"""
SELECT voucher_code, row_number() OVER (ORDER BY voucher_code) AS idx
FROM (SELECT DISTINCT voucher_code FROM voucher_events
      WHERE run_date = DATE '{DEFAULT_RUN_DATE}' AND voucher_code IS NOT NULL)
"""


def number_keys(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """The distinct voucher codes of a day, numbered from 1 in ascending order."""
    t = Tables(prepare(spark), root)
    day = t.voucher_events.where(F.col("run_date") == F.lit(as_date(run_date)))
    return keyed.number_keys(day, "voucher_code")


KEY_BATCHES_SQL = f"""
WITH k AS (SELECT user_id, CAST(ceil(row_number() OVER (ORDER BY user_id) / 1000) AS INT) AS batch
           FROM ({_day_keys_sql(DEFAULT_RUN_DATE)}))
SELECT batch, count(*) AS key_count, min(user_id) AS first_key, max(user_id) AS last_key,
       string_agg(CAST(user_id AS VARCHAR), ',' ORDER BY user_id) AS keys
FROM k GROUP BY batch
"""


def key_batches(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                batch_size: int = 1000) -> DataFrame:
    """A day's active user keys in ascending batches, with each batch's key list."""
    keys = _day_keys(spark, root, as_date(run_date))
    return keyed.key_batches(keys, "user_id", batch_size)
