"""Demographics: each user's newest profile of a day, and the merge into the
stored demographic table where a strictly newer update time wins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..schemas import DEMOGRAPHIC_COLUMNS
from .codes import bounded_broadcast

PROFILE_VALUES = ["birthdate", "profile_level", "gender_code", "updated_at"]
STATE_VALUES = DEMOGRAPHIC_COLUMNS[1:]


def latest_profile_per_day(profiles: DataFrame) -> DataFrame:
    """Each user's newest profile row per run date, raw codes kept.

    Newest is the greatest ``updated_at`` (NULL oldest); ties go to the greater
    profile level, then gender code, then birth date, NULLs lowest.  A grouped
    ``max`` over that ordering struct combines map-side, so a user with very
    many rows is reduced before the shuffle.
    """
    newest = F.max(F.struct("updated_at", "profile_level", "gender_code", "birthdate")).alias("p")
    return (
        profiles.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "run_date")
        .agg(newest)
        .select("user_id", "run_date", *[F.col(f"p.{c}").alias(c) for c in PROFILE_VALUES])
    )


def label_profiles(latest: DataFrame, genders: DataFrame) -> DataFrame:
    """Demographic rows from newest profiles: age from the run year, gender label.

    The gender code is checked *after* choosing the newest row, so a newest
    row with an unknown or NULL gender hides the user's older rows that day.
    Age is the run year minus the birth year, ignoring the birthday.
    """
    labels = bounded_broadcast(genders.select("gender_code", "gender"))
    return latest.join(labels, "gender_code").select(
        "user_id",
        "run_date",
        (F.year("run_date") - F.year("birthdate")).alias("age"),
        "profile_level",
        "gender",
        "updated_at",
    )


def day_profiles(profiles: DataFrame, genders: DataFrame, run_date: dt.date) -> DataFrame:
    """One demographic row per user for ``run_date``."""
    day = profiles.where(F.col("run_date") == F.lit(run_date))
    return label_profiles(latest_profile_per_day(day), genders).drop("run_date")


def _wins(stored_time: str, day_time: str, stored_flag: str):
    """A day row wins when nothing is stored, the stored time is NULL, or it is
    strictly older.  An equal or NULL day time loses to a stored time."""
    return (
        F.col(stored_flag).isNull()
        | F.col(stored_time).isNull()
        | (F.col(stored_time) < F.col(day_time))
    )


def profile_changes(state: DataFrame, day: DataFrame) -> DataFrame:
    """The day rows the merge writes: new users and strictly newer profiles."""
    stored = state.select("user_id", F.col("updated_at").alias("_s_time"), F.lit(True).alias("_stored"))
    return (
        day.join(stored, "user_id", "left")
        .where(_wins("_s_time", "updated_at", "_stored"))
        .select(*DEMOGRAPHIC_COLUMNS)
    )


def profile_changes_skip_nulls(state: DataFrame, day: DataFrame) -> DataFrame:
    """Winning rows where a NULL day field keeps the stored value."""
    stored = state.select(
        "user_id", F.lit(True).alias("_stored"), *[F.col(c).alias(f"_s_{c}") for c in STATE_VALUES]
    )
    return (
        day.join(stored, "user_id", "left")
        .where(_wins("_s_updated_at", "updated_at", "_stored"))
        .select("user_id", *[F.coalesce(F.col(c), F.col(f"_s_{c}")).alias(c) for c in STATE_VALUES])
    )


# Day positions start far above the stored rows' position 0 for any real date.
_DAY_OFFSET = 10_000_000


def _positioned(state: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Stored rows at position 0 and day rows at their run date's position."""
    days = day_rows.select(
        "user_id",
        "run_date",
        (F.datediff("run_date", F.lit(dt.date(1970, 1, 1))) + _DAY_OFFSET).alias("_pos"),
        *STATE_VALUES,
    )
    if state is None:
        return days
    stored = state.select(
        "user_id", F.lit(None).cast("date").alias("run_date"), F.lit(0).alias("_pos"), *STATE_VALUES
    )
    return stored.unionByName(days)


def fold_days(state: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Demographics after applying each day's rows in ascending order.

    Closed form of the daily merge: the row with the greatest non-NULL update
    time wins, the earliest on a tie; when no row has a time, the last one
    wins.  Stored rows come first.  One grouped aggregate, combined map-side.
    """
    rows = _positioned(state, day_rows)
    values = F.struct(*STATE_VALUES)
    agg = rows.groupBy("user_id").agg(
        F.max(
            F.when(F.col("updated_at").isNotNull(), F.struct("updated_at", (-F.col("_pos")).alias("_neg"), values.alias("v")))
        ).alias("_dated"),
        F.max(F.struct("_pos", values.alias("v"))).alias("_last"),
    )
    return agg.select(
        "user_id",
        *[
            F.when(F.col("_dated").isNotNull(), F.col(f"_dated.v.{c}")).otherwise(F.col(f"_last.v.{c}")).alias(c)
            for c in STATE_VALUES
        ],
    )


def history(state: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Every version a user's row went through while days were applied in order.

    A row starts a version when every earlier row lacked an update time, or
    its own time is strictly later than all earlier ones.  The window is per
    user over at most one row per day, so its size is bounded by the range.
    """
    rows = _positioned(state, day_rows)
    earlier = Window.partitionBy("user_id").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    prior_max = F.max("updated_at").over(earlier)
    versions = rows.withColumn("_prior", prior_max).where(
        F.col("_prior").isNull() | (F.col("updated_at") > F.col("_prior"))
    )
    following = Window.partitionBy("user_id").orderBy("_pos")
    return versions.select(
        "user_id",
        "run_date",
        *STATE_VALUES,
        F.lead("updated_at").over(following).alias("valid_to"),
        F.lead("_pos").over(following).isNull().alias("is_current"),
    )


def written_days(state: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """``(user_id, run_date)`` of every day whose merge writes the user's row:
    a new version whose values differ from the version before it."""
    versions = history(state, day_rows)
    stored_first = Window.partitionBy("user_id").orderBy(F.col("run_date").asc_nulls_first())
    previous = F.lag(F.struct(*STATE_VALUES)).over(stored_first)
    return (
        versions.select("user_id", "run_date", F.struct(*STATE_VALUES).alias("_v"), previous.alias("_p"))
        .where(F.col("run_date").isNotNull() & (F.col("_p").isNull() | ~F.col("_v").eqNullSafe(F.col("_p"))))
        .select("user_id", "run_date")
    )
