"""Activity: successful transactions rolled up per user and day, and merged
into each user's lifetime activity.

Every roll-up here is a grouped aggregate (``max`` of an ordering struct,
``collect_set``), never a window, so Spark combines rows map-side before the
shuffle and a user holding a large share of all rows costs no more than any
other user after the partial aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import ACTIVITY_COLUMNS, PAYMENT_LABEL
from .codes import bounded_broadcast

MERGED_VALUES = ACTIVITY_COLUMNS[1:]


def qualifying_transactions(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Successful transactions of a known user and a known type.

    Status 1 only; a NULL user or a NULL or unknown type drops the row (inner
    join).  Adds ``type_name`` and ``is_payment`` (label ``Payment``).
    """
    codes = bounded_broadcast(
        types.select(
            "transaction_type",
            "type_name",
            (F.col("type_name") == PAYMENT_LABEL).alias("is_payment"),
        )
    )
    ok = transactions.where((F.col("status") == 1) & F.col("user_id").isNotNull())
    return ok.join(codes, "transaction_type")


def _newest(*fields: str) -> Column:
    """Ordering struct for "newest": greatest time, NULL oldest, then greater id."""
    return F.struct("transaction_at", "transaction_id", *fields)


def daily_activity(qualified: DataFrame) -> DataFrame:
    """One activity summary per user and run date.

    Dates are the run date (the transaction time only orders rows).  The last
    type is that of the newest row; the last pay app is the app of the newest
    payment.  Sets are ascending and never NULL.
    """
    pay = F.col("is_payment")
    summary = qualified.groupBy("user_id", "run_date").agg(
        F.max(_newest("transaction_type")).alias("newest"),
        F.max(F.when(pay, _newest("app_id"))).alias("newest_payment"),
        F.collect_set("app_id").alias("apps"),
        F.collect_set(F.when(pay, F.col("channel_id"))).alias("channels"),
    )
    paid = F.col("newest_payment").isNotNull()
    return summary.select(
        "user_id",
        "run_date",
        F.col("run_date").alias("first_active_date"),
        F.when(paid, F.col("run_date")).alias("first_pay_date"),
        F.col("run_date").alias("last_active_date"),
        F.when(paid, F.col("run_date")).alias("last_pay_date"),
        F.col("newest.transaction_type").alias("last_transaction_type"),
        F.col("newest_payment.app_id").alias("last_pay_app_id"),
        F.array_sort("channels").alias("channel_ids"),
        F.array_sort("apps").alias("app_ids"),
    )


def last_transaction_type(qualified: DataFrame) -> DataFrame:
    """Type of each user's newest qualifying transaction per run date."""
    return qualified.groupBy("user_id", "run_date").agg(
        F.max(_newest("transaction_type")).transaction_type.alias("last_transaction_type")
    )


def last_payment_app(qualified: DataFrame) -> DataFrame:
    """App of each user's newest payment per run date, NULL without payment."""
    newest_payment = F.max(F.when(F.col("is_payment"), _newest("app_id")))
    return qualified.groupBy("user_id", "run_date").agg(
        newest_payment.app_id.alias("last_pay_app_id")
    )


def last_payment_app_if_newest(qualified: DataFrame) -> DataFrame:
    """App of the newest transaction, only when that transaction is a payment.

    A stricter reading of "last pay app": a later non-payment hides an
    earlier payment of the same day.  Kept for reports that use it.
    """
    newest = F.max(_newest("transaction_type", "app_id", "is_payment")).alias("n")
    return qualified.groupBy("user_id", "run_date").agg(newest).select(
        "user_id", "run_date", F.when(F.col("n.is_payment"), F.col("n.app_id")).alias("last_pay_app_id")
    )


def day_summary(qualified: DataFrame, run_date: dt.date) -> DataFrame:
    """The activity summaries of one run date, keyed by user."""
    day = qualified.where(F.col("run_date") == F.lit(run_date))
    return daily_activity(day).drop("run_date")


def _merge_values(old: Callable[[str], Column], new: Callable[[str], Column]) -> list[Column]:
    """Fold the values of a day summary, ``new``, into stored ones, ``old``.

    Computed in one projection, so no rule sees another rule's output.
    """
    empty = F.array().cast("array<int>")
    keep_old_app = old("last_pay_date").isNotNull() & (
        new("last_pay_date").isNull() | (new("last_pay_date") < old("last_pay_date"))
    )
    return [
        F.least(old("first_active_date"), new("first_active_date")).alias("first_active_date"),
        F.least(old("first_pay_date"), new("first_pay_date")).alias("first_pay_date"),
        F.greatest(old("last_active_date"), new("last_active_date")).alias("last_active_date"),
        F.greatest(old("last_pay_date"), new("last_pay_date")).alias("last_pay_date"),
        F.when(old("last_active_date") > new("last_active_date"), old("last_transaction_type"))
        .otherwise(new("last_transaction_type"))
        .alias("last_transaction_type"),
        F.when(keep_old_app, old("last_pay_app_id")).otherwise(new("last_pay_app_id")).alias("last_pay_app_id"),
        F.array_sort(
            F.array_union(F.coalesce(old("channel_ids"), empty), F.coalesce(new("channel_ids"), empty))
        ).alias("channel_ids"),
        F.array_sort(
            F.array_union(F.coalesce(old("app_ids"), empty), F.coalesce(new("app_ids"), empty))
        ).alias("app_ids"),
    ]


def merge_day(state: DataFrame, day: DataFrame) -> DataFrame:
    """Merged rows for the day's users, with ``_changed`` marking rows to write.

    ``day`` holds one summary per user.  A row changes when the user is new or
    any of the eight values differs from stored, NULL-safe and element by
    element for the sets.
    """
    stored = state.select(*ACTIVITY_COLUMNS).withColumn("_stored", F.lit(True))
    joined = day.alias("n").join(stored.alias("o"), "user_id", "left")
    merged = joined.select("user_id", *_merge_values(lambda c: F.col(f"o.{c}"), lambda c: F.col(f"n.{c}")), F.col("o._stored"), *[
        F.col(f"o.{c}").alias(f"_old_{c}") for c in MERGED_VALUES
    ])
    same = F.struct(*MERGED_VALUES).eqNullSafe(F.struct(*[F.col(f"_old_{c}").alias(c) for c in MERGED_VALUES]))
    return merged.select(
        "user_id",
        *MERGED_VALUES,
        (F.col("_stored").isNull() | ~same).alias("_changed"),
    )


def activity_changes(state: DataFrame, day: DataFrame) -> DataFrame:
    """The merged rows that must be written: new users and changed values."""
    return merge_day(state, day).where("_changed").select(*ACTIVITY_COLUMNS)


def fold_days(state: DataFrame | None, summaries: DataFrame) -> DataFrame:
    """Activity after applying many days' summaries, in closed form.

    Equal to merging the days one by one in ascending order (and, activity
    being order-free, in any order): earliest first dates and latest last
    dates, set unions, the last type of the latest active day and the last
    pay app of the latest paying day; a stored value wins only when its own
    date is strictly later.  Users without summaries keep stored rows as they
    are.  One shuffle: stored rows and summaries are unioned and aggregated.
    """
    days = summaries.select(
        "user_id",
        F.lit(1).alias("_src"),
        *[c for c in ACTIVITY_COLUMNS[1:]],
    )
    if state is not None:
        rows = state.select("user_id", F.lit(0).alias("_src"), *ACTIVITY_COLUMNS[1:]).unionByName(days)
    else:
        rows = days
    is_day = F.col("_src") == 1
    agg = rows.groupBy("user_id").agg(
        F.max(is_day).alias("_has_days"),
        F.max(F.when(~is_day, F.struct(*ACTIVITY_COLUMNS[1:]))).alias("_stored"),
        F.min("first_active_date").alias("first_active_date"),
        F.min("first_pay_date").alias("first_pay_date"),
        F.max("last_active_date").alias("last_active_date"),
        F.max("last_pay_date").alias("last_pay_date"),
        F.max(F.struct("last_active_date", "_src", "last_transaction_type")).alias("_type"),
        F.max(
            F.when(F.col("last_pay_date").isNotNull(), F.struct("last_pay_date", "_src", "last_pay_app_id"))
        ).alias("_app"),
        F.collect_set(F.coalesce("channel_ids", F.array().cast("array<int>"))).alias("_channels"),
        F.collect_set(F.coalesce("app_ids", F.array().cast("array<int>"))).alias("_apps"),
    )
    folded = [
        "first_active_date",
        "first_pay_date",
        "last_active_date",
        "last_pay_date",
        F.col("_type.last_transaction_type").alias("last_transaction_type"),
        F.col("_app.last_pay_app_id").alias("last_pay_app_id"),
        F.array_sort(F.array_distinct(F.flatten("_channels"))).alias("channel_ids"),
        F.array_sort(F.array_distinct(F.flatten("_apps"))).alias("app_ids"),
    ]
    out = agg.select("user_id", "_has_days", "_stored", *folded)
    return out.select(
        "user_id",
        *[
            F.when(F.col("_has_days"), F.col(c)).otherwise(F.col(f"_stored.{c}")).alias(c)
            for c in ACTIVITY_COLUMNS[1:]
        ],
    )


def written_days(state: DataFrame | None, summaries: DataFrame) -> DataFrame:
    """``(user_id, run_date)`` of every day whose merge writes the user's row,
    when the days are applied one by one in ascending order.

    A user has at most one row per day, and these are merged in order with the
    user's row carried along, so the work grows in proportion to the days.  The
    day is written when the user is new or any value changes.
    """
    day = F.struct("run_date", *MERGED_VALUES)
    days = summaries.groupBy("user_id").agg(F.array_sort(F.collect_list(day)).alias("_days"))
    values = F.struct(*MERGED_VALUES).alias("_stored")
    if state is None:
        rows = days.withColumn("_stored", F.lit(None).cast(summaries.select(values).schema["_stored"].dataType))
    else:
        rows = days.join(state.select("user_id", values), "user_id", "left")

    def merged(carried: Column, day: Column) -> Column:
        row = F.struct(*_merge_values(lambda c: carried["row"][c], lambda c: day[c]))
        # Named once, as the merged row is compared and carried on.
        return F.transform(F.array(row), lambda after: F.struct(
            after.alias("row"),
            F.when(after.eqNullSafe(carried["row"]), carried["written"])
            .otherwise(F.array_append(carried["written"], day["run_date"])).alias("written"),
        ))[0]

    start = F.struct(F.col("_stored").alias("row"), F.array().cast("array<date>").alias("written"))
    written = F.aggregate("_days", start, merged, lambda carried: carried["written"])
    return rows.select("user_id", F.explode(written).alias("run_date"))
