"""What was known about a key before a given day or moment.

Rows are first reduced to one per key and day, so a very busy key costs at
most one row per calendar day in the running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def totals_before(daily: DataFrame, moments: DataFrame, key: str, values: list[str]) -> DataFrame:
    """(key, day, prior_<value>...) for each distinct (key, day) of ``moments``.

    ``daily`` has ``day`` and the values; each is summed over the key's days
    strictly before the moment's day, 0 when there are none.  NULL keys and
    days take no part.
    """
    asked = moments.select(key, "day", F.lit(True).alias("_asked"), *[F.lit(0).cast("long").alias(v) for v in values])
    given = daily.select(key, "day", F.lit(False).alias("_asked"), *[F.col(v).cast("long").alias(v) for v in values])
    days = given.unionByName(asked).dropna(subset=[key, "day"]).groupBy(key, "day").agg(
        F.max("_asked").alias("_asked"), *[F.sum(v).alias(v) for v in values]
    )
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"prior_{v}") for v in values]
    return days.select(key, "day", "_asked", *sums).where("_asked").drop("_asked")


def payments_around(payments: DataFrame, days: int = 7) -> DataFrame:
    """(user_id, day, before, after): distinct payments in the days before and after each day.

    ``payments`` has (user_id, transaction_id, run_date).  A transaction that
    was delivered on several days counts once per span.  Days with no payment
    on either side have no row.
    """
    delivered = payments.groupBy("user_id", "transaction_id").agg(F.array_sort(F.collect_set("run_date")).alias("dates"))
    # A later delivery only adds the days that the one before it does not reach.
    runs = delivered.select("user_id", F.posexplode("dates").alias("i", "date"), "dates").select(
        "user_id", "date", F.when(F.col("i") > 0, F.try_element_at("dates", F.col("i"))).alias("previous")
    )
    counted = runs.groupBy("user_id", "date", "previous").agg(F.count(F.lit(1)).alias("n"))
    spans = F.array(
        F.struct(
            F.lit(True).alias("past"),
            F.greatest(F.date_add("date", 1), F.date_add("previous", days + 1)).alias("first"),
            F.date_add("date", days).alias("last"),
        ),
        F.struct(
            F.lit(False).alias("past"),
            F.greatest(F.date_sub("date", days), F.col("previous")).alias("first"),
            F.date_sub("date", 1).alias("last"),
        ),
    )
    spread = counted.select("user_id", "n", F.explode(spans).alias("s")).where("s.first <= s.last").select(
        "user_id", "n", "s.past", F.explode(F.sequence("s.first", "s.last")).alias("day")
    )
    return spread.groupBy("user_id", "day").agg(
        F.sum(F.when(F.col("past"), F.col("n")).otherwise(0)).alias("before"),
        F.sum(F.when(F.col("past"), 0).otherwise(F.col("n"))).alias("after"),
    )
