"""Approximate dashboards: sketch-based distinct counts and quantiles.

HyperLogLog and Greenwald-Khanna sketches are mergeable, so Spark builds
them map-side and ships only fixed-size sketches through the shuffle,
whatever the data volume or the skew of any key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .daily import qualified

# A distinct-count sketch has 2 ** SKETCH_BITS buckets, for an error of about 0.3%.
SKETCH_BITS = 16
# Quantile sketch accuracy: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_users_per_app(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per app over the whole lake (repeats do not inflate it)."""
    q = qualified(spark, root).where(F.col("app_id").isNotNull())
    return q.groupBy("app_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).cast("double").alias("approx_users")
    )


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active users per run date."""
    return qualified(spark, root).groupBy("run_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).cast("double").alias("approx_active_users")
    )


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amount per transaction type."""
    q = qualified(spark, root).where(F.col("amount").isNotNull())
    pct = F.percentile_approx("amount", QUANTILES, QUANTILE_ACCURACY).alias("p")
    return q.groupBy("type_name").agg(pct).select(
        "type_name", *[F.col("p")[i].cast("double").alias(f"p{int(x * 100)}") for i, x in enumerate(QUANTILES)]
    )


def approx_heavy_hitter_users(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all qualifying rows, with their row counts.

    Per-user counts are exact and combine map-side, so the heaviest user
    costs one partial row per task; only the grand total (one number) comes
    back to the driver to set the threshold.
    """
    per_user = qualified(spark, root).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_user.agg(F.sum("n")).first()[0] or 0
    return per_user.where(F.col("n") >= F.lit(share * total)).select(
        "user_id", F.col("n").cast("double").alias("approx_rows")
    )
