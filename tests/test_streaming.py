"""Catch-up streams equal one-pass results, also across restarts and split days."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import backfill, landing
from ledgerloom.plans.reports import daily_active_users
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import catch_up

from .conftest import spark_rows

CODE_TABLES = ["transaction_types", "gender_codes", "campaign_terms", "app_names",
               "demographic_state", "activity_state", "promotion_state"]

STATE_STREAMS = [
    ("profile_updates", catch_up.catch_up_demographic_stream, backfill.demographic_state_after),
    ("wallet_transactions", catch_up.catch_up_activity_stream, backfill.activity_state_after),
    ("voucher_events", catch_up.catch_up_promotion_stream, backfill.promotion_state_after),
]


def _date_range(spark, root, table):
    return spark.read.parquet(f"{root}/{table}.parquet").agg(F.min("run_date"), F.max("run_date")).first()


@pytest.mark.parametrize("table,stream_job,fold", STATE_STREAMS, ids=[s[0] for s in STATE_STREAMS])
def test_single_batch_equals_backfill(spark, small_dir, table, stream_job, fold):
    start, end = _date_range(spark, small_dir, table)
    got = stream_job(spark, small_dir)
    want = fold(spark, small_dir, start, end)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def _split_copy(spark, src_root, table, parts):
    """A copy of the warehouse whose ``table`` is a folder of ``parts`` files
    that split every day across files, arriving in a scrambled day order."""
    root = tempfile.mkdtemp(prefix="arrivals-")
    for name in CODE_TABLES:
        read_table(spark, src_root, name).write.parquet(f"{root}/{name}.parquet")
    rows = read_table(spark, src_root, table).withColumn(
        "_part", F.abs(F.hash(F.col("run_date"), F.coalesce(F.col("user_id"), F.lit(0)))) % parts
    )
    return root, rows


@pytest.mark.parametrize("table,stream_job,fold", STATE_STREAMS, ids=[s[0] for s in STATE_STREAMS])
def test_restart_with_split_days_equals_backfill(spark, small_dir, table, stream_job, fold):
    parts = 4
    root, rows = _split_copy(spark, small_dir, table, parts)
    work = tempfile.mkdtemp(prefix="catch-up-")
    for first, last in [(0, 2), (2, parts)]:
        for p in range(first, last):
            rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(
                f"{root}/{table}.parquet"
            )
        got = stream_job(spark, root, max_files=1, work=work)
    start, end = _date_range(spark, root, table)
    want = fold(spark, root, start, end)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_deliveries_and_daily_users_across_restart(spark, small_dir):
    root, rows = _split_copy(spark, small_dir, "wallet_transactions", 3)
    work_d, work_u = tempfile.mkdtemp(), tempfile.mkdtemp()
    for p in range(3):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(
            f"{root}/wallet_transactions.parquet"
        )
        deliveries = catch_up.transaction_deliveries_stream(spark, root, max_files=1, work=work_d)
        users = catch_up.stream_daily_active_users(spark, root, max_files=1, work=work_u)
    tx = read_table(spark, root, "wallet_transactions").where(F.col("transaction_id").isNotNull())
    want = tx.groupBy("transaction_id").agg(F.min("run_date").alias("first_run_date"),
                                           F.count(F.lit(1)).alias("deliveries"))
    assert spark_rows(deliveries.select(*want.columns)) == spark_rows(want)
    want_users = daily_active_users(spark, root).drop("transactions")
    assert spark_rows(users.select(*want_users.columns)) == spark_rows(want_users)


def test_landing_stream_lands_each_line_once(spark, small_dir):
    root = tempfile.mkdtemp(prefix="landing-")
    lines = read_table(spark, small_dir, "landing_lines")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    work = tempfile.mkdtemp()
    for name in files:
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(
            f"{root}/landing_lines.parquet"
        )
        got = catch_up.catch_up_transactions_stream(spark, root, max_files=1, work=work)
    want = None
    for day in sorted(r[0] for r in lines.where("feed = 'transactions'").select("run_date").distinct().collect()):
        landed = landing.land_transactions_day(spark, small_dir, day)
        want = landed if want is None else want.unionByName(landed)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_batch_log_counts_only_finished_attempts(spark, small_dir):
    rows = read_table(spark, small_dir, "voucher_events").limit(50)
    log = catch_up.BatchLog(spark, tempfile.mkdtemp() + "/log", rows.schema)
    log.mark(0, "crashed", "started")
    log.append_rows(rows, 0, "crashed")
    assert log.started(0) and not log.finished(0)
    assert log.rows("retry").count() == 0
    log.append_rows(rows, 0, "retry")
    log.mark(0, "retry", "done", rows.agg(F.max("run_date")).first()[0])
    assert log.finished(0)
    assert log.rows("next").count() == rows.count()
    assert log.last_day() == rows.agg(F.max("run_date")).first()[0]


def test_a_late_row_touches_only_its_own_key(spark, small_dir, monkeypatch):
    """A late row for one user refolds that user alone and writes one row at most."""
    root, rows = _split_copy(spark, small_dir, "profile_updates", 1)
    table, work = f"{root}/profile_updates.parquet", tempfile.mkdtemp(prefix="catch-up-")
    late = rows.where("run_date = date'2030-01-03' and gender_code = 1 and user_id is not null").drop("_part").limit(1)
    late = late.withColumn("updated_at", F.lit("2030-03-01").cast("timestamp")).withColumn("profile_level", F.lit(3)).persist()
    rows.drop("_part").coalesce(1).write.mode("append").parquet(table)
    catch_up.catch_up_demographic_stream(spark, root, work=work)
    late.coalesce(1).write.mode("append").parquet(table)
    folded, written = [], []
    fold, write = catch_up.demographic.fold_days, catch_up.StateTable.write_changes
    monkeypatch.setattr(catch_up.demographic, "fold_days", lambda state, days: folded.append((state.count(), days)) or fold(state, days))
    monkeypatch.setattr(catch_up.StateTable, "write_changes", lambda self, changed: written.append(write(self, changed)))
    got = catch_up.catch_up_demographic_stream(spark, root, work=work)
    assert len(folded) == len(written) == 1 and folded[0][0] <= 1
    assert folded[0][1].select("user_id").distinct().count() == 1
    assert spark.read.parquet(written[0]).count() == 1
    want = backfill.demographic_state_after(spark, root)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_progress_stays_small_over_many_batches(spark, small_dir, monkeypatch):
    """However many batches arrive, a reader needs one mark and a few change sets."""
    monkeypatch.setattr(catch_up, "COMPACT_AFTER", 2)
    root, rows = _split_copy(spark, small_dir, "wallet_transactions", 7)
    for p in range(7):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(f"{root}/wallet_transactions.parquet")
    work = tempfile.mkdtemp()
    got = catch_up.transaction_deliveries_stream(spark, root, max_files=1, work=work)
    assert catch_up.StateTable(spark, f"{work}/table", "transaction_id", got.columns).pending_change_sets() <= 2
    assert got.agg(F.sum("deliveries")).first()[0] == rows.where("transaction_id is not null").count()
    log = catch_up.BatchLog(spark, f"{work}/log", rows.schema)
    for epoch in range(4):
        if epoch == 2:
            log.mark(epoch, "cut short", "started")
        log.mark(epoch, f"a{epoch}", "started")
        log.mark(epoch, f"a{epoch}", "done")
    newest = log._newest()[1]
    assert (newest.epoch, newest.void) == (3, ["cut short"])


def test_landing_stream_matches_reference_sql(spark, sf_dir, duck):
    from ledgerloom.plans import landing as landing_jobs

    from .conftest import assert_same

    assert_same(catch_up.catch_up_transactions_stream(spark, sf_dir), duck, landing_jobs.LANDED_TRANSACTIONS_SQL)
