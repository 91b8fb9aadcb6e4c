"""Restartable catch-up streams over the feeds and the landing zone.

Each job reads its table as a file stream, runs with ``availableNow`` (all
that has arrived, then stop) and keeps a checkpoint, so a later run picks up
only new files and a stopped run resumes without loss or double counting.

A micro-batch is not a day: it may hold part of a day or several days.  The
state jobs therefore append a batch's rows to the lake under a fresh attempt
folder (an attempt that was cut short never counts, so a replayed batch counts
once), and each affected day is then read back *in full* from
the lake and merged.  Activity
merges are order-free and idempotent, so days are merged as they come.
Demographic and voucher merges depend on order: days newer than everything
merged so far are merged in ascending order.  After a late or partial day, or a
replayed batch, only the keys in the batch are folded again, from their starting
rows over all their landed days, which equals merging every day once in
ascending order.  Other keys are neither folded nor written.  No
watermark is used, so no late row is dropped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import activity, demographic, promotion
from ..operators.keyed import lookup_by_keys
from ..operators.state import StateTable
from ..plans import daily
from ..schemas import ACTIVITY_COLUMNS, DEMOGRAPHIC_COLUMNS, PROMOTION_COLUMNS
from ..session import prepare, workspace
from ..sources import lake
from ..sources.landing import feed_day_lines, parse_feed_lines
from ..sources.tables import Tables, table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read warehouse table ``name`` as a file stream.

    A table stored as a folder streams its files; a table stored as one file
    streams from its parent folder with a file-name filter.
    """
    path = table_path(root, name)
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = static.inputFiles()
    if files and all(f.rstrip("/").endswith(f"/{name}.parquet") for f in files):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything that has arrived, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class BatchLog:
    """Progress of a stream, and the rows that its batches brought.

    Each attempt at a batch writes its rows under a fresh ``attempt`` folder,
    between a ``started`` and a ``done`` mark.  A mark holds all that later ones
    need, the few attempts that were cut short among it, so only the newest is
    ever read, however many batches there were.  Nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.rows_root = f"{root}/rows"
        self.marks_root = f"{root}/marks"
        self.schema = schema

    def _newest(self) -> tuple[int, Row | None]:
        """The newest mark and its number."""
        seq = max((int(f.rpartition("=")[2]) for f in lake.folders(self.spark, f"{self.marks_root}/seq=*")), default=0)
        return seq, self.spark.read.schema(_MARK).parquet(f"{self.marks_root}/seq={seq}").first() if seq else None

    def mark(self, epoch: int, attempt: str, stage: str, last_day: dt.date | None = None) -> None:
        seq, newest = self._newest()
        void = self._void(newest, attempt)
        if last_day is None and newest is not None:
            last_day = newest.last_day
        row = self.spark.createDataFrame([(epoch, attempt, stage, last_day, void)], _MARK)
        row.coalesce(1).write.parquet(f"{self.marks_root}/seq={lake.next_sequence([seq])}")

    @staticmethod
    def _void(newest: Row | None, running: str) -> list[str]:
        """Attempts that ended early: those known before, and the last one if it was never done."""
        if newest is None:
            return []
        return newest.void + ([newest.attempt] if newest.stage == "started" and newest.attempt != running else [])

    def finished(self, epoch: int) -> bool:
        """Whether the batch is done; batches run in order, so earlier ones are too."""
        _, newest = self._newest()
        return newest is not None and (newest.epoch > epoch or newest.epoch == epoch and newest.stage == "done")

    def started(self, epoch: int) -> bool:
        _, newest = self._newest()
        return newest is not None and newest.epoch >= epoch

    def last_day(self) -> dt.date | None:
        _, newest = self._newest()
        return None if newest is None else newest.last_day

    def append_rows(self, rows: DataFrame, epoch: int, attempt: str) -> list[dt.date]:
        """Write an attempt's rows; returns their run dates in ascending order."""
        (
            rows.withColumn("epoch", F.lit(epoch).cast("bigint"))
            .withColumn("attempt", F.lit(attempt))
            .write.mode("append")
            .partitionBy("run_date", "epoch", "attempt")
            .parquet(self.rows_root)
        )
        written = lake.folders(self.spark, f"{self.rows_root}/run_date=*/epoch={epoch}/attempt={attempt}", committed=False)
        return sorted(dt.date.fromisoformat(f.rpartition("/run_date=")[2][:10]) for f in written)

    def rows(self, running: str, days: list[dt.date] | None = None, alone: bool = False) -> DataFrame:
        """Rows of the ``running`` attempt and, unless it is read ``alone``, of every finished one; of the given days or all."""
        schema = T.StructType([*[f for f in self.schema.fields if f.name != "run_date"],
                               T.StructField("run_date", T.DateType()), T.StructField("epoch", T.LongType()),
                               T.StructField("attempt", T.StringType())])
        paths = [self.rows_root] if days is None else [f"{self.rows_root}/run_date={day}" for day in days]
        counts = F.col("attempt") == running if alone else ~F.col("attempt").isin(self._void(self._newest()[1], running))
        return (
            self.spark.read.schema(schema).option("basePath", self.rows_root).parquet(*paths)
            .where(counts)
            .drop("epoch", "attempt")
        )


# State tables of the catch-up streams are compacted once this many change
# sets wait since their last base.
COMPACT_AFTER = 30

_MARK = T.StructType([
    T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType()),
    T.StructField("stage", T.StringType()), T.StructField("last_day", T.DateType()),
    T.StructField("void", T.ArrayType(T.StringType())),
])


class FeedCatchUp:
    """Merge a feed's arriving rows into a state table.

    ``fold(state, landed)`` applies every day of ``landed`` to ``state`` in
    ascending order (a closed form, one pass).  New days are folded onto the
    stored rows of their keys.  After a late, partial or replayed day, the keys
    in the batch are folded from their starting rows over all their landed days, unless the merge is
    order-free (``order_free``), in which case re-applying a day is harmless.
    Only rows that differ from the stored ones are written.
    """

    def __init__(self, spark: SparkSession, work: str, feed: str, store: StateTable, key: str,
                 start: DataFrame, fold: Callable[[DataFrame, DataFrame], DataFrame], order_free: bool,
                 schema: T.StructType):
        self.spark = spark
        self.feed = feed
        self.store = store
        self.key = key
        self.start = start
        self.fold = fold
        self.order_free = order_free
        self.log = BatchLog(spark, f"{work}/lake/{feed}", schema)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        if self.log.finished(epoch):
            return
        replay, last = self.log.started(epoch), self.log.last_day()
        attempt = uuid.uuid4().hex
        self.log.mark(epoch, attempt, "started")
        days = self.log.append_rows(batch, epoch, attempt)
        if days:
            self._merge(attempt, days, in_order=not replay and (last is None or days[0] > last))
        self.log.mark(epoch, attempt, "done", max([d for d in (*days, last) if d is not None], default=None))

    def _merge(self, attempt: str, days: list[dt.date], in_order: bool) -> None:
        arrived = self.log.rows(attempt, days, alone=True)
        keys = arrived.select(self.key).where(F.col(self.key).isNotNull()).distinct()
        current = lookup_by_keys(self.store.read(), keys, self.key).persist()
        try:
            if in_order:
                folded = self.fold(current, arrived)
            elif self.order_free:
                folded = self.fold(current, lookup_by_keys(self.log.rows(attempt, days), keys, self.key))
            else:
                folded = self.fold(lookup_by_keys(self.start, keys, self.key), lookup_by_keys(self.log.rows(attempt), keys, self.key))
            self.store.write_changes(_differing(folded, current, self.key))
        finally:
            current.unpersist()
        self.store.compact_if_needed(COMPACT_AFTER)


def _differing(rows: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Rows that are new or differ (NULL-safe) from the current row of their key."""
    values = [c for c in rows.columns if c != key]
    old = current.select(key, F.lit(True).alias("_s"), F.struct(*values).alias("_old"))
    return (
        rows.join(old, key, "left")
        .where(F.col("_s").isNull() | ~F.struct(*values).eqNullSafe(F.col("_old")))
        .select(*rows.columns)
    )


def _catch_up(spark: SparkSession, root: str, feed: str, table: str, job: FeedCatchUp,
              max_files: int | None, work: str) -> DataFrame:
    run_until_caught_up(stream_table(spark, root, table, max_files), job.handle, f"{work}/checkpoint")
    return job.store.read()


def catch_up_demographic_stream(spark: SparkSession, root: str, max_files: int | None = None,
                                work: str | None = None) -> DataFrame:
    """Keep demographic state current from profile rows arriving as a stream."""
    t = Tables(prepare(spark), root)
    work = work or workspace(spark, "catch_up_users")
    store = daily.demographic_store(spark, root, f"{work}/state")

    def fold(state: DataFrame, landed: DataFrame) -> DataFrame:
        rows = demographic.label_profiles(demographic.latest_profile_per_day(landed), t.gender_codes)
        return demographic.fold_days(state, rows).select(*DEMOGRAPHIC_COLUMNS)

    job = FeedCatchUp(spark, work, "users", store, "user_id", t.demographic_state, fold, order_free=False,
                      schema=t.profile_updates.schema)
    return _catch_up(spark, root, "users", "profile_updates", job, max_files, work)


def catch_up_activity_stream(spark: SparkSession, root: str, max_files: int | None = None,
                             work: str | None = None) -> DataFrame:
    """Keep lifetime activity current from transactions arriving as a stream.

    Activity merges are order-free and idempotent for whole days, so every
    batch folds its affected days, read in full, onto the stored rows.
    """
    t = Tables(prepare(spark), root)
    work = work or workspace(spark, "catch_up_transactions")
    store = daily.activity_store(spark, root, f"{work}/state")

    def fold(state: DataFrame, landed: DataFrame) -> DataFrame:
        summaries = activity.daily_activity(activity.qualifying_transactions(landed, t.transaction_types))
        return activity.fold_days(state, summaries).select(*ACTIVITY_COLUMNS)

    job = FeedCatchUp(spark, work, "transactions", store, "user_id", t.activity_state, fold, order_free=True,
                      schema=t.wallet_transactions.schema)
    return _catch_up(spark, root, "transactions", "wallet_transactions", job, max_files, work)


def catch_up_promotion_stream(spark: SparkSession, root: str, max_files: int | None = None,
                              work: str | None = None) -> DataFrame:
    """Keep voucher state current from voucher events arriving as a stream."""
    t = Tables(prepare(spark), root)
    work = work or workspace(spark, "catch_up_promotions")
    store = daily.promotion_store(spark, root, f"{work}/state")

    def fold(state: DataFrame, landed: DataFrame) -> DataFrame:
        rows = promotion.newest_per_voucher_day(promotion.voucher_valid_date(landed, t.campaign_terms))
        return promotion.fold_days(state, rows).select(*PROMOTION_COLUMNS)

    job = FeedCatchUp(spark, work, "promotions", store, "voucher_code", t.promotion_state, fold,
                      order_free=False, schema=t.voucher_events.schema)
    return _catch_up(spark, root, "promotions", "voucher_events", job, max_files, work)


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the
    session chose a provider: these jobs' state grows with distinct ids, and
    the default provider holds all of it in executor memory.  A restarted
    query keeps the provider recorded in its checkpoint."""
    chosen = spark.conf.get(STATE_PROVIDER_KEY, "")
    if not chosen or chosen.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


TRANSACTION_DELIVERIES_STREAM_SQL = """
SELECT transaction_id, min(run_date) AS first_run_date, count(*) AS deliveries
FROM wallet_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id
"""


def transaction_deliveries_stream(spark: SparkSession, root: str, max_files: int | None = None,
                                  work: str | None = None) -> DataFrame:
    """Each transaction id once, with its first landing day and number of deliveries.

    A streaming aggregation keeps the per-id totals in Spark's state store
    (exactly once across restarts); each batch's updated totals are written
    as a change set of a table keyed by id.
    """
    prepare(spark)
    use_disk_backed_state(spark)
    work = work or workspace(spark, "deliveries")
    store = StateTable(spark, f"{work}/table", "transaction_id",
                       ["transaction_id", "first_run_date", "deliveries"])
    totals = (
        stream_table(spark, root, "wallet_transactions", max_files)
        .where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min("run_date").alias("first_run_date"), F.count(F.lit(1)).alias("deliveries"))
    )

    def handle(updated: DataFrame, epoch: int) -> None:
        store.write_changes(updated)
        store.compact_if_needed(COMPACT_AFTER)

    run_until_caught_up(totals, handle, f"{work}/checkpoint", output_mode="update")
    if store.empty():
        return spark.createDataFrame([], "transaction_id string, first_run_date date, deliveries bigint")
    return store.read()


STREAM_DAILY_ACTIVE_USERS_SQL = """
SELECT run_date, count(DISTINCT user_id) AS active_users,
  count(DISTINCT CASE WHEN tt.type_name = 'Payment' THEN user_id END) AS paying_users
FROM wallet_transactions t JOIN transaction_types tt USING (transaction_type)
WHERE t.status = 1 AND t.user_id IS NOT NULL GROUP BY run_date
"""


def stream_daily_active_users(spark: SparkSession, root: str, max_files: int | None = None,
                              work: str | None = None) -> DataFrame:
    """Daily active and paying users from transactions read as a stream.

    The stream keeps one row per run date and user (with a paid flag) in the
    state store; per-day counts are taken from the resulting table.
    """
    t = Tables(prepare(spark), root)
    use_disk_backed_state(spark)
    work = work or workspace(spark, "stream_dau")
    store = StateTable(spark, f"{work}/table", ["run_date", "user_id"], ["run_date", "user_id", "paid"])
    user_days = (
        activity.qualifying_transactions(stream_table(spark, root, "wallet_transactions", max_files),
                                         t.transaction_types)
        .groupBy("run_date", "user_id")
        .agg(F.max("is_payment").alias("paid"))
    )

    def handle(updated: DataFrame, epoch: int) -> None:
        store.write_changes(updated)
        store.compact_if_needed(COMPACT_AFTER)

    run_until_caught_up(user_days, handle, f"{work}/checkpoint", output_mode="update")
    if store.empty():
        return spark.createDataFrame([], "run_date date, active_users bigint, paying_users bigint")
    return store.read().groupBy("run_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum(F.col("paid").cast("int")).cast("bigint").alias("paying_users"),
    )


def catch_up_transactions_stream(spark: SparkSession, root: str, max_files: int | None = None,
                                 work: str | None = None) -> DataFrame:
    """Land transaction landing files as they arrive; returns every landed day.

    Raw lines are kept per day and batch; each affected day is then parsed
    and landed again in full, so a line seen in several batches or a replayed
    batch still lands once.
    """
    prepare(spark)
    work = work or workspace(spark, "landing_stream")
    lake_root = f"{work}/lake"
    log = BatchLog(spark, f"{work}/raw", Tables(spark, root).landing_lines.schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        if log.finished(epoch):
            return
        attempt = uuid.uuid4().hex
        log.mark(epoch, attempt, "started")
        for day in log.append_rows(batch.where(F.col("feed") == "transactions"), epoch, attempt):
            raw = log.rows(attempt, [day])
            rows = parse_feed_lines(feed_day_lines(raw, "transactions", day), "transactions")
            lake.land_day(rows, lake_root, "transactions", day)
        log.mark(epoch, attempt, "done")

    run_until_caught_up(stream_table(spark, root, "landing_lines", max_files), handle, f"{work}/checkpoint")
    return lake.read_feed(spark, lake_root, "transactions")
