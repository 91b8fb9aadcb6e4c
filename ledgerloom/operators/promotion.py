"""Vouchers: validity from campaign terms, each voucher's newest event of a
day, and the merge where only a GIVEN-to-USED step updates a dated voucher."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import GIVEN, PROMOTION_COLUMNS, USED
from .codes import bounded_broadcast

STATE_VALUES = PROMOTION_COLUMNS[1:]


def valid_at(status: Column, event_at: Column, campaign_type: Column, expires_at: Column,
             lifetime_seconds: Column) -> Column:
    """Until when a voucher event is valid; the first matching rule wins.

    A use is dated at its own time (even past the deadline).  Fixed-deadline
    campaigns (type 1) give the deadline.  Otherwise the lifetime runs from
    the event in whole seconds, capped by the deadline.  A NULL test falls
    through to the next rule; the last rule is NULL when an input is NULL.
    """
    left = F.unix_seconds(expires_at) - F.unix_seconds(event_at)
    return (
        F.when(status == USED, event_at)
        .when(campaign_type == 1, expires_at)
        .when(left < lifetime_seconds, expires_at)
        .otherwise(F.timestamp_seconds(F.unix_seconds(event_at) + lifetime_seconds))
    )


def voucher_valid_date(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Voucher events of known campaigns, each with its ``valid_at``."""
    terms = bounded_broadcast(
        campaigns.select("campaign_id", "campaign_type", "expires_at", "lifetime_seconds")
    )
    joined = events.join(terms, "campaign_id")
    return joined.select(
        "voucher_code",
        "user_id",
        "status",
        "campaign_id",
        "event_at",
        "run_date",
        valid_at(
            F.col("status"), F.col("event_at"), F.col("campaign_type"), F.col("expires_at"),
            F.col("lifetime_seconds"),
        ).alias("valid_at"),
    )


def newest_per_voucher_day(dated: DataFrame) -> DataFrame:
    """Each voucher's newest event per run date.

    Greatest ``event_at`` (NULL oldest), then the greater status (so ``USED``
    beats ``GIVEN``), campaign and user.  A grant later in the day therefore
    hides an earlier use.  Grouped ``max``, combined map-side.
    """
    newest = F.max(F.struct("event_at", "status", "campaign_id", "user_id", "valid_at")).alias("e")
    return (
        dated.where(F.col("voucher_code").isNotNull())
        .groupBy("voucher_code", "run_date")
        .agg(newest)
        .select("voucher_code", "run_date", *[F.col(f"e.{c}").alias(c) for c in STATE_VALUES])
    )


def day_vouchers(events: DataFrame, campaigns: DataFrame, run_date: dt.date) -> DataFrame:
    """One voucher row per code for ``run_date``."""
    day = events.where(F.col("run_date") == F.lit(run_date))
    return newest_per_voucher_day(voucher_valid_date(day, campaigns)).drop("run_date")


def _wins(s_valid: Column, s_status: Column, d_status: Column, stored: Column) -> Column:
    """A day row wins when nothing is stored, the stored row is undated, or a
    stored grant meets a use.  Statuses match exactly."""
    return stored.isNull() | s_valid.isNull() | ((s_status == GIVEN) & (d_status == USED))


def voucher_changes(state: DataFrame, day: DataFrame) -> DataFrame:
    """The day rows the merge writes."""
    stored = state.select(
        "voucher_code",
        F.col("valid_at").alias("_s_valid"),
        F.col("status").alias("_s_status"),
        F.lit(True).alias("_stored"),
    )
    return (
        day.join(stored, "voucher_code", "left")
        .where(_wins(F.col("_s_valid"), F.col("_s_status"), F.col("status"), F.col("_stored")))
        .select(*PROMOTION_COLUMNS)
    )


def _fold(state: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Per voucher: the state after its days in ascending order, and the days written.

    Voucher merges depend on order, so each voucher's day rows are folded in
    date order with a JVM-side ``aggregate`` over the sorted rows, starting
    from the stored row.  A voucher has at most one row per day, so the list
    is bounded by the length of the range, not by the data volume.
    """
    row = F.struct("run_date", *STATE_VALUES)
    per_voucher = day_rows.groupBy("voucher_code").agg(F.array_sort(F.collect_list(row)).alias("_days"))
    none = F.lit(None)
    no_days = F.array().cast("array<date>")
    if state is not None:
        stored = state.select(
            "voucher_code",
            F.struct(F.lit(True).alias("present"), *STATE_VALUES, no_days.alias("written")).alias("_init"),
        )
        rows = per_voucher.join(stored, "voucher_code", "full")
    else:
        rows = per_voucher.withColumn("_init", none)
    empty_state = F.struct(
        F.lit(False).alias("present"),
        none.cast("timestamp").alias("valid_at"),
        none.cast("int").alias("campaign_id"),
        none.cast("bigint").alias("user_id"),
        none.cast("string").alias("status"),
        no_days.alias("written"),
    )

    def step(acc: Column, day: Column) -> Column:
        wins = (~acc["present"]) | acc["valid_at"].isNull() | ((acc["status"] == GIVEN) & (day["status"] == USED))
        same = F.struct(*[acc[c].alias(c) for c in STATE_VALUES]).eqNullSafe(
            F.struct(*[day[c].alias(c) for c in STATE_VALUES])
        )
        written = F.when(acc["present"] & same, acc["written"]).otherwise(
            F.concat(acc["written"], F.array(day["run_date"]))
        )
        taken = F.struct(F.lit(True).alias("present"), *[day[c].alias(c) for c in STATE_VALUES], written.alias("written"))
        return F.when(wins, taken).otherwise(acc)

    start = F.coalesce(F.col("_init"), empty_state)
    days = F.coalesce(F.col("_days"), F.array().cast(per_voucher.schema["_days"].dataType))
    return rows.select("voucher_code", F.aggregate(days, start, step).alias("_s"))


def fold_days(state: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Vouchers after applying each day's rows in ascending run-date order."""
    return _fold(state, day_rows).select("voucher_code", *[F.col(f"_s.{c}").alias(c) for c in STATE_VALUES])


def written_days(state: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """``(voucher_code, run_date)`` of every day whose merge writes the voucher's row."""
    return _fold(state, day_rows).select("voucher_code", F.explode("_s.written").alias("run_date"))
