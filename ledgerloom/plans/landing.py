"""Landing jobs: parse raw feed lines into typed lake days, validate lines,
and the daily entry point that lands a date and merges it into state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity
from ..operators.state import StateTable
from ..schemas import ACTIVITY_COLUMNS, CODES, FEEDS
from ..session import prepare, workspace
from ..sources import lake
from ..sources.landing import (
    LINE_KEY, classify_lines, feed_day_lines, parse_feed_lines, read_code_file, read_feed_files, waiting_dates,
)
from ..sources.tables import Tables
from . import backfill, daily
from .common import as_date

DEFAULT_USERS_DAY = dt.date(2030, 1, 29)
DEFAULT_TRANSACTIONS_DAY = dt.date(2030, 1, 30)
DEFAULT_PROMOTIONS_DAY = dt.date(2030, 1, 31)


def land_feed_day(spark: SparkSession, lines: DataFrame, lake_root: str, feed: str, run_date: dt.date) -> str:
    """Parse one feed-day's landing lines and write them as that day's lake partition."""
    rows = parse_feed_lines(feed_day_lines(lines, feed, run_date), feed)
    return lake.land_day(rows, lake_root, feed, run_date)


def _land_and_read(spark: SparkSession, root: str, feed: str, run_date, lake_root: str | None) -> DataFrame:
    prepare(spark)
    run_date = as_date(run_date)
    lake_root = lake_root or workspace(spark, "lake")
    land_feed_day(spark, Tables(spark, root).landing_lines, lake_root, feed, run_date)
    return lake.read_day(spark, lake_root, feed, run_date)


def _field_sql(i: int, kind: str) -> str:
    """DuckDB expression parsing field ``i`` of list ``f`` strictly, NULL when unparsable."""
    raw = f"nullif(f[{i + 1}], '')"
    ts = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,3})?Z?$"
    if kind in ("int", "bigint"):
        return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS {kind.upper()}) END"
    if kind == "date":
        return f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({raw} AS DATE) END"
    if kind == "timestamp":
        return (
            f"CASE WHEN regexp_matches({raw}, '{ts}') AND CAST(substr({raw}, 18, 2) AS INT) < 60 "
            f"THEN TRY_CAST(replace(replace({raw}, 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ) END"
        )
    return raw


def _parse_sql(feed: str, run_date: dt.date | None) -> str:
    """Reference SQL for parsing one feed-day's lines, or every day's (DuckDB)."""
    schema = FEEDS[feed][1]
    day = f" AND run_date = DATE '{run_date}'" if run_date is not None else ""
    cols = ", ".join(f"{_field_sql(i, f.dataType.simpleString())} AS {f.name}" for i, f in enumerate(schema.fields))
    return f"""
SELECT {cols}, run_date FROM (
  SELECT run_date, string_split(t, chr(9)) AS f FROM (
    SELECT run_date, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t
    FROM landing_lines WHERE feed = '{feed}'{day} AND line_no <> 1)
  WHERE t <> '')
"""


def _validate_sql() -> str:
    expected = " ".join(f"WHEN feed = '{feed}' THEN {len(schema.fields)}" for feed, (_, schema) in FEEDS.items())
    bad = []
    for feed, (_, schema) in FEEDS.items():
        key_at = schema.fieldNames().index({"users": "user_id", "transactions": "transaction_id",
                                            "promotions": "voucher_code"}[feed])
        checks = [f"nullif(f[{key_at + 1}], '') IS NULL"]
        for i, fld in enumerate(schema.fields):
            kind = fld.dataType.simpleString()
            if kind != "string":
                checks.append(f"(nullif(f[{i + 1}], '') IS NOT NULL AND ({_field_sql(i, kind)}) IS NULL)")
        bad.append(f"WHEN feed = '{feed}' THEN ({' OR '.join(checks)})")
    return f"""
SELECT feed, run_date, file_name, line_no,
  CASE WHEN line_no = 1 THEN 'header' WHEN t = '' THEN 'blank'
       WHEN n IS DISTINCT FROM (CASE {expected} END) THEN 'bad_count'
       WHEN (CASE {' '.join(bad)} END) THEN 'bad_value' ELSE 'ok' END AS verdict,
  n AS n_fields
FROM (
  SELECT *, CASE WHEN t = '' THEN 0 ELSE len(f) END AS n FROM (
    SELECT *, string_split(t, chr(9)) AS f FROM (
      SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t FROM landing_lines)))
"""


VALIDATE_LANDING_LINES_SQL = _validate_sql()
LAND_USERS_DAY_SQL = _parse_sql("users", DEFAULT_USERS_DAY)
LAND_TRANSACTIONS_DAY_SQL = _parse_sql("transactions", DEFAULT_TRANSACTIONS_DAY)
LAND_PROMOTIONS_DAY_SQL = _parse_sql("promotions", DEFAULT_PROMOTIONS_DAY)
# Every transactions line of every day, as the landing stream lands them.
LANDED_TRANSACTIONS_SQL = _parse_sql("transactions", None)


def land_users_day(spark: SparkSession, root: str, run_date=DEFAULT_USERS_DAY, lake_root: str | None = None) -> DataFrame:
    """Land one day's users files as typed profile rows; returns the landed day."""
    return _land_and_read(spark, root, "users", run_date, lake_root)


def land_transactions_day(spark: SparkSession, root: str, run_date=DEFAULT_TRANSACTIONS_DAY,
                          lake_root: str | None = None) -> DataFrame:
    """Land one day's transactions files as typed rows; returns the landed day."""
    return _land_and_read(spark, root, "transactions", run_date, lake_root)


def land_promotions_day(spark: SparkSession, root: str, run_date=DEFAULT_PROMOTIONS_DAY,
                        lake_root: str | None = None) -> DataFrame:
    """Land one day's promotions files as typed voucher events; returns the landed day."""
    return _land_and_read(spark, root, "promotions", run_date, lake_root)


def validate_landing_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Classify every landing line and write the bad ones, with their text, to a quarantine table."""
    prepare(spark)
    path = quarantine or workspace(spark, "validated_lines")
    # One pass classifies every line and writes the verdicts, partitioned by
    # verdict, to a new folder; the quarantine is the bad partitions, with
    # their text.
    classify_lines(Tables(spark, root).landing_lines).write.mode("errorifexists").partitionBy("verdict").parquet(path)
    return spark.read.parquet(path).select(*LINE_KEY, "verdict", "n_fields")


def run_day(spark: SparkSession, root: str, run_date=DEFAULT_TRANSACTIONS_DAY, lake_root: str | None = None,
            state_root: str | None = None, compact_after: int = 30) -> DataFrame:
    """Daily entry point: land the three feeds for a date, then merge that day
    into the demographic, activity and promotion tables, in that order.

    Only changed rows are written, so re-running a date on the state it wrote
    changes nothing.  A table holding more than ``compact_after`` change sets
    since its last base is compacted after the run.  Returns, per table, how
    many keys were written and how many keys the table holds after the run.
    """
    prepare(spark)
    run_date = as_date(run_date)
    t = Tables(spark, root)
    lake_root = lake_root or workspace(spark, "lake")
    state_root = state_root or workspace(spark, "state")
    for feed in ("users", "transactions", "promotions"):
        land_feed_day(spark, t.landing_lines, lake_root, feed, run_date)

    codes = {name: getattr(t, name) for name in CODES}
    return merge_landed_day(spark, state_stores(spark, root, state_root), lake_root, run_date, codes, compact_after)


def state_stores(spark: SparkSession, root: str, state_root: str) -> dict[str, StateTable]:
    """The three state tables under ``state_root``, which start as the stored tables of ``root``."""
    return {
        "demographic": daily.demographic_store(spark, root, f"{state_root}/demographic"),
        "activity": daily.activity_store(spark, root, f"{state_root}/activity"),
        "promotion": daily.promotion_store(spark, root, f"{state_root}/promotion"),
    }


def merge_landed_day(spark: SparkSession, stores: dict[str, StateTable], lake_root: str, run_date: dt.date,
                     codes: dict[str, DataFrame], compact_after: int) -> DataFrame:
    """Merge a landed date into the state tables; per table, the keys written and the keys it then holds."""
    users, transactions, events = (lake.read_day(spark, lake_root, feed, run_date) for feed in FEEDS)
    qualifying = activity.qualifying_transactions(transactions, codes["transaction_types"])
    written = {
        "demographic": daily.merge_demographic(stores["demographic"], users, codes["gender_codes"], run_date),
        "activity": daily.merge_activity(stores["activity"], qualifying, run_date),
        "promotion": daily.merge_promotion(stores["promotion"], events, codes["campaign_terms"], run_date),
    }
    counts = [
        (name, spark.read.parquet(path).count(), stores[name].read().count())
        for name, path in written.items()
    ]
    for store in stores.values():
        store.compact_if_needed(compact_after)
    return spark.createDataFrame(counts, "table_name string, changed_keys bigint, total_keys bigint")


def run_feed_folders(spark: SparkSession, root: str, landing_root: str, codes_root: str, lake_root: str | None = None,
                     state_root: str | None = None, compact_after: int = 30) -> DataFrame:
    """Run every date that has a feed folder and is not done yet, in ascending order.

    Feeds are text files in ``<landing_root>/<feed>/<yyyy-MM-dd>/`` and code
    tables are ``<codes_root>/<name>.txt``.  State tables that do not exist yet
    start as the stored tables of ``root`` after all its lake days.  A date is
    done once its counts are written; one that failed half-way is run again,
    which changes only what is still missing.  Returns the counts of all dates
    done so far, per run date and table.
    """
    prepare(spark)
    lake_root = lake_root or workspace(spark, "lake")
    state_root = state_root or workspace(spark, "state")
    stores = state_stores(spark, root, state_root)
    after = {
        "demographic": backfill.demographic_state_after,
        "activity": backfill.activity_state_after,
        "promotion": backfill.promotion_state_after,
    }
    for name, store in stores.items():
        if not lake.folders(spark, f"{store.bases_path}/seq=*"):
            store.write_base(after[name](spark, root))
    codes = {name: read_code_file(spark, f"{codes_root}/{name}.txt", schema) for name, schema in CODES.items()}
    runs = f"{state_root}/runs"
    for run_date in waiting_dates(spark, landing_root):
        done = f"{runs}/run_date={run_date}"
        if lake.folders(spark, done):
            continue
        for feed in FEEDS:
            lake.land_day(read_feed_files(spark, landing_root, feed, run_date), lake_root, feed, run_date)
        merge_landed_day(spark, stores, lake_root, run_date, codes, compact_after).coalesce(1).write.mode("append").parquet(done)
    schema = "table_name string, changed_keys bigint, total_keys bigint, run_date date"
    finished = lake.folders(spark, f"{runs}/run_date=*")
    if not finished:
        return spark.createDataFrame([], schema).select("run_date", "table_name", "changed_keys", "total_keys")
    counts = spark.read.schema(schema).option("basePath", runs).parquet(*finished)
    return counts.select("run_date", "table_name", "changed_keys", "total_keys")


def _run_day_sql(run_date: dt.date) -> str:
    """Reference SQL (DuckDB) for the daily run's per-table counts."""
    users = _parse_sql("users", run_date)
    tx = _parse_sql("transactions", run_date)
    promos = _parse_sql("promotions", run_date)
    day_profiles = daily._day_profiles_sql(run_date).replace("FROM profile_updates", f"FROM ({users})")
    day_activity = daily.DAILY_ACTIVITY_SQL.replace("FROM wallet_transactions t", f"FROM ({tx}) t")
    day_vouchers = daily._day_vouchers_sql(run_date).replace("FROM voucher_events e", f"FROM ({promos}) e")
    demo_values = ["age", "profile_level", "gender", "updated_at"]
    promo_values = ["valid_at", "campaign_id", "user_id", "status"]
    act_values = ACTIVITY_COLUMNS[1:]

    def differs(cols: list[str]) -> str:
        return " OR ".join(f"d.{c} IS DISTINCT FROM s.{c}" for c in cols)

    return f"""
WITH dp AS ({day_profiles}),
dw AS (SELECT d.*, s.user_id IS NULL AS is_new FROM dp d LEFT JOIN demographic_state s USING (user_id)
       WHERE (s.user_id IS NULL OR s.updated_at IS NULL OR s.updated_at < d.updated_at)
         AND (s.user_id IS NULL OR {differs(demo_values)})),
da AS ({daily._activity_merged_sql(run_date).replace(f"FROM ({daily.DAILY_ACTIVITY_SQL})", f"FROM ({day_activity})")}),
aw AS (SELECT * FROM da WHERE is_new OR {' OR '.join(f'{c} IS DISTINCT FROM old.{c}' for c in act_values)}),
dv AS ({day_vouchers}),
vw AS (SELECT d.*, s.voucher_code IS NULL AS is_new FROM dv d LEFT JOIN promotion_state s USING (voucher_code)
       WHERE (s.voucher_code IS NULL OR s.valid_at IS NULL OR (s.status = 'GIVEN' AND d.status = 'USED'))
         AND (s.voucher_code IS NULL OR {differs(promo_values)}))
SELECT 'demographic' AS table_name, (SELECT count(*) FROM dw) AS changed_keys,
       (SELECT count(*) FROM demographic_state) + (SELECT count(*) FROM dw WHERE is_new) AS total_keys
UNION ALL
SELECT 'activity', (SELECT count(*) FROM aw),
       (SELECT count(*) FROM activity_state) + (SELECT count(*) FROM aw WHERE is_new)
UNION ALL
SELECT 'promotion', (SELECT count(*) FROM vw),
       (SELECT count(*) FROM promotion_state) + (SELECT count(*) FROM vw WHERE is_new)
"""


RUN_DAY_SQL = _run_day_sql(DEFAULT_TRANSACTIONS_DAY)
