"""Models and segments over the lake, trained and applied with Spark ML.

What a model knows about a moment comes from daily totals of earlier days, so
a very busy user costs one row per day.  Models are Spark ML pipelines,
trained and scored on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import promotion
from ..operators.history import totals_before
from ..schemas import GIVEN, USED
from ..session import prepare, workspace
from ..sources.tables import Tables, read_table
from .backfill import activity_state_after, demographic_state_after
from .daily import qualified

SCORING_CUTOFF = dt.datetime(2030, 1, 22, 0, 0, 0)
#: A voucher counts as redeemed when it is used within so many days of its grant.
REDEMPTION_DAYS = 3


def _days_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000)


def voucher_grants(events: DataFrame) -> DataFrame:
    """Each voucher's grant (earliest exact GIVEN event with a time; on a tie the
    smaller campaign, then user, NULL first) and its first use at or after it.

    ``label`` is 1 when that use came less than ``REDEMPTION_DAYS`` after the grant.
    """
    ev = events.where(F.col("voucher_code").isNotNull() & F.col("event_at").isNotNull())
    grants = ev.groupBy("voucher_code").agg(
        F.min(F.when(F.col("status") == GIVEN, F.struct("event_at", "campaign_id", "user_id"))).alias("g"),
    ).where(F.col("g").isNotNull()).select(
        "voucher_code",
        F.col("g.event_at").alias("grant_at"),
        F.col("g.campaign_id").alias("campaign_id"),
        F.col("g.user_id").alias("user_id"),
    )
    # Distinct use times per code, combined map-side, so copied events of a
    # busy code are collapsed before the join.
    uses = ev.where(F.col("status") == USED).select("voucher_code", F.col("event_at").alias("use_at")).distinct()
    first_use = (
        uses.join(grants.select("voucher_code", "grant_at"), "voucher_code")
        .where(F.col("use_at") >= F.col("grant_at"))
        .groupBy("voucher_code")
        .agg(F.min("use_at").alias("first_use_at"))
    )
    return grants.join(first_use, "voucher_code", "left").select(
        "*",
        F.to_date("grant_at").alias("day"),
        F.coalesce(F.col("first_use_at") < F.col("grant_at") + F.make_dt_interval(days=F.lit(REDEMPTION_DAYS)), F.lit(False))
        .cast("int").alias("label"),
    )


VOUCHER_FEATURES = [
    "campaign_rate", "is_fixed_deadline", "lifetime_days", "days_to_deadline", "valid_days",
    "prior_tx", "prior_payments", "prior_active_days", "prior_grants", "prior_uses",
    "stored_payer", "tenure_days", "age", "is_male",
]


def voucher_features(spark: SparkSession, root: str, grants: DataFrame) -> DataFrame:
    """The grants with features known when each was made.

    Campaign terms are fixed.  Past behaviour is that of days before the
    grant's day, and stored profiles and activity count only where they are
    not dated after it.  A campaign's redemption rate uses only vouchers whose
    outcome was settled by then, drawn towards the rate of all campaigns.
    """
    t = Tables(prepare(spark), root)
    with_terms = grants.join(t.campaign_terms, "campaign_id", "left").select(
        *grants.columns,
        (F.col("campaign_type") == 1).cast("double").alias("is_fixed_deadline"),
        (F.col("lifetime_seconds") / 86400.0).alias("lifetime_days"),
        _days_between(F.col("expires_at"), F.col("grant_at")).alias("days_to_deadline"),
        _days_between(
            promotion.valid_at(F.lit(GIVEN), F.col("grant_at"), F.col("campaign_type"), F.col("expires_at"),
                               F.col("lifetime_seconds")),
            F.col("grant_at"),
        ).alias("valid_days"),
    )

    settled = F.date_add("day", REDEMPTION_DAYS + 1).alias("day")
    outcomes = grants.groupBy("campaign_id", settled).agg(F.sum("label").alias("redeemed"), F.count(F.lit(1)).alias("settled"))
    everywhere = outcomes.groupBy(F.lit(0).alias("all"), "day").agg(F.sum("redeemed").alias("redeemed"), F.sum("settled").alias("settled"))
    overall = totals_before(everywhere, grants.select(F.lit(0).alias("all"), "day"), "all", ["redeemed", "settled"])
    overall = overall.select("day", F.try_divide("prior_redeemed", "prior_settled").alias("overall_rate"))
    prior_weight = 50
    rates = totals_before(outcomes, grants, "campaign_id", ["redeemed", "settled"]).join(overall, "day").select(
        "campaign_id", "day",
        ((F.col("prior_redeemed") + prior_weight * F.col("overall_rate")) / (F.col("prior_settled") + prior_weight)).alias("campaign_rate"),
    )

    known_on = F.greatest(F.to_date("transaction_at"), F.col("run_date")).alias("day")
    transactions = qualified(spark, root).groupBy("user_id", known_on).agg(
        F.count(F.lit(1)).alias("tx"), F.count_if("is_payment").alias("payments"), F.lit(1).alias("active_days"),
    )
    vouchers = t.voucher_events.groupBy("user_id", F.greatest(F.to_date("event_at"), F.col("run_date")).alias("day")).agg(
        F.count_if(F.col("status") == GIVEN).alias("grants"), F.count_if(F.col("status") == USED).alias("uses"),
    )
    stored = t.activity_state.select("user_id", "first_active_date", "first_pay_date")
    people = t.demographic_state.select("user_id", "updated_at", F.col("age").alias("stored_age"), "gender")
    dated = F.coalesce(F.col("updated_at") <= F.col("grant_at"), F.lit(True))
    joined = (
        with_terms.join(rates, ["campaign_id", "day"], "left")
        .join(totals_before(transactions, grants, "user_id", ["tx", "payments", "active_days"]), ["user_id", "day"], "left")
        .join(totals_before(vouchers, grants, "user_id", ["grants", "uses"]), ["user_id", "day"], "left")
        .join(stored, "user_id", "left")
        .join(people, "user_id", "left")
        .withColumns({
            "stored_payer": (F.col("first_pay_date") < F.col("day")).cast("double"),
            "tenure_days": F.greatest(F.datediff("day", "first_active_date"), F.lit(0)),
            "age": F.when(dated, F.col("stored_age")),
            "is_male": F.when(dated, (F.col("gender") == "Male").cast("double")),
        })
    )
    usual = {"age": 35.0, "is_male": 0.5}
    features = [F.coalesce(F.col(c).cast("double"), F.lit(usual.get(c, 0.0))).alias(c) for c in VOUCHER_FEATURES]
    return joined.select("voucher_code", "grant_at", "label", *features)


def _written(spark: SparkSession, rows: DataFrame, purpose: str, release: list[DataFrame]) -> DataFrame:
    """Write a model's output as a table, release the inputs this job cached, and read it back."""
    path = workspace(spark, purpose)
    rows.write.parquet(path)
    for df in release:
        df.unpersist()
    return spark.read.parquet(path)


def _classifier(features: list[str], label: str = "label") -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol=label, maxIter=20, regParam=0.01),
    ])


def voucher_redemption_propensity(spark: SparkSession, root: str,
                                  cutoff: dt.datetime = SCORING_CUTOFF) -> DataFrame:
    """The chance that each voucher granted from ``cutoff`` on is used within three days.

    Learned from vouchers whose three days had ended by the cutoff.
    """
    grants = voucher_grants(Tables(prepare(spark), root).voucher_events).persist()
    features = voucher_features(spark, root, grants).persist()
    settled = cutoff - dt.timedelta(days=REDEMPTION_DAYS)
    at = lambda time: F.to_timestamp(F.lit(time.strftime("%Y-%m-%d %H:%M:%S")))
    model = _classifier(VOUCHER_FEATURES).fit(features.where(F.col("grant_at") <= at(settled)))
    scored = model.transform(features.where(F.col("grant_at") >= at(cutoff)))
    return _written(spark, scored.select("voucher_code", vector_to_array("probability")[1].alias("score")),
                    "voucher_scores", release=[features, grants])


# --- user segments --------------------------------------------------------------

SEGMENT_FEATURES = [
    "recency_days", "tenure_days", "apps", "channels", "is_payer", "log_transactions", "log_amount",
    "active_days", "age", "profile_updates",
]


def last_run_date(spark: SparkSession, root: str) -> dt.date:
    """The newest run date of the transactions; today where there are none."""
    return read_table(spark, root, "wallet_transactions").agg(F.max("run_date")).first()[0] or dt.date.today()


def user_features(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Lifetime behaviour and demographics per user after the run dates up to ``as_of``, by default all."""
    t = Tables(prepare(spark), root)
    as_of = as_of or last_run_date(spark, root)
    act = activity_state_after(spark, root, end=as_of)
    demo = demographic_state_after(spark, root, end=as_of)
    landed = F.col("run_date") <= F.lit(as_of)
    lake = qualified(spark, root).where(landed).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.greatest(F.col("amount"), F.lit(0))).alias("amount"),
        F.countDistinct("run_date").alias("active_days"),
    )
    updates = t.profile_updates.where(landed & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("profile_updates")
    )
    users = act.join(demo.select("user_id", "age", "gender"), "user_id", "full")
    return (
        users.join(lake, "user_id", "left")
        .join(updates, "user_id", "left")
        .select(
            "user_id",
            "gender",
            F.coalesce(F.datediff(F.lit(as_of), "last_active_date"), F.lit(365)).cast("double").alias("recency_days"),
            F.coalesce(F.datediff(F.lit(as_of), "first_active_date"), F.lit(0)).cast("double").alias("tenure_days"),
            F.coalesce(F.size("app_ids"), F.lit(0)).cast("double").alias("apps"),
            F.coalesce(F.size("channel_ids"), F.lit(0)).cast("double").alias("channels"),
            F.col("first_pay_date").isNotNull().cast("double").alias("is_payer"),
            F.log1p(F.coalesce("transactions", F.lit(0))).alias("log_transactions"),
            F.log1p(F.coalesce("amount", F.lit(0))).alias("log_amount"),
            F.coalesce("active_days", F.lit(0)).cast("double").alias("active_days"),
            F.coalesce(F.col("age").cast("double"), F.lit(35.0)).alias("age"),
            F.coalesce("profile_updates", F.lit(0)).cast("double").alias("profile_updates"),
            "first_active_date",
            "last_active_date",
            "first_pay_date",
            "last_pay_date",
        )
    )


def kmeans_user_segments(spark: SparkSession, root: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Behavioural clusters of users from lifetime activity and demographics (k-means)."""
    features = user_features(spark, root).persist()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(features)
    out = model.transform(features).select("user_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)
    return _written(spark, out, "kmeans_segments", release=[features])


def user_segments(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """A marketing segment per user from demographics and lifetime activity.

    First matching rule: ``inactive`` (never active), ``new`` (first active
    in the last 7 days), ``dormant`` (no activity for 30 days or more),
    ``lapsing`` (14 to 29 days), ``loyal_payer`` (paid in the last 14 days and
    active on 7 or more lake days), ``payer`` (has ever paid), else
    ``non_payer``.  Age band and gender ride along for targeting.
    """
    as_of = as_of or last_run_date(spark, root)
    f = user_features(spark, root, as_of)
    days_since_pay = F.datediff(F.lit(as_of), "last_pay_date")
    segment = (
        F.when(F.col("last_active_date").isNull(), "inactive")
        .when(F.datediff(F.lit(as_of), "first_active_date") < 7, "new")
        .when(F.col("recency_days") >= 30, "dormant")
        .when(F.col("recency_days") >= 14, "lapsing")
        .when((days_since_pay < 14) & (F.col("active_days") >= 7), "loyal_payer")
        .when(F.col("is_payer") == 1, "payer")
        .otherwise("non_payer")
    )
    return f.select(
        "user_id",
        segment.alias("segment"),
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"),
        "gender",
        F.col("recency_days").cast("int").alias("days_since_active"),
        F.col("is_payer").cast("boolean").alias("is_payer"),
    )


# --- churn -------------------------------------------------------------------------

CHURN_FEATURES = ["recency", "active_days_7", "active_days", "tx", "payments", "apps", "grants", "uses"]


def _churn_frame(user_days: DataFrame, vouchers: DataFrame, as_of: dt.date, horizon: int, days: int) -> DataFrame:
    """Features of users active in the ``days`` days before ``as_of`` and whether they
    had no activity in the ``horizon`` days from ``as_of``."""
    start = as_of - dt.timedelta(days=days)
    past = user_days.where((F.col("run_date") >= F.lit(start)) & (F.col("run_date") < F.lit(as_of)))
    future = user_days.where(
        (F.col("run_date") >= F.lit(as_of)) & (F.col("run_date") < F.lit(as_of + dt.timedelta(days=horizon)))
    ).select("user_id").distinct().withColumn("_active_after", F.lit(1))
    feats = past.groupBy("user_id").agg(
        F.datediff(F.lit(as_of), F.max("run_date")).cast("double").alias("recency"),
        F.sum(F.when(F.col("run_date") >= F.lit(as_of - dt.timedelta(days=7)), 1).otherwise(0))
        .cast("double").alias("active_days_7"),
        F.count(F.lit(1)).cast("double").alias("active_days"),
        F.sum("tx").cast("double").alias("tx"),
        F.sum("payments").cast("double").alias("payments"),
        F.max("apps").cast("double").alias("apps"),
    )
    v = vouchers.where((F.col("run_date") >= F.lit(start)) & (F.col("run_date") < F.lit(as_of))).groupBy(
        "user_id"
    ).agg(F.sum("grants").cast("double").alias("grants"), F.sum("uses").cast("double").alias("uses"))
    return (
        feats.join(v, "user_id", "left")
        .join(future, "user_id", "left")
        .fillna(0.0, subset=["grants", "uses"])
        .withColumn("label", F.when(F.col("_active_after").isNull(), 1.0).otherwise(0.0))
        .drop("_active_after")
    )


def churn_propensity(spark: SparkSession, root: str, horizon: int = 7, as_of: dt.date | None = None) -> DataFrame:
    """Churn score for users active shortly before ``as_of``.

    ``as_of`` defaults to the day after the last lake day.  A model learns,
    from users active before ``as_of - horizon``, who had no activity in the
    ``horizon`` days that followed; it then scores users as of ``as_of``.  Both
    look back equally far: four weeks, or as far as the lake goes back from the
    earlier moment.  Higher score: more likely to stop.
    """
    t = Tables(prepare(spark), root)
    q = qualified(spark, root)
    user_days = q.groupBy("user_id", "run_date").agg(
        F.count(F.lit(1)).alias("tx"),
        F.sum(F.col("is_payment").cast("int")).alias("payments"),
        F.size(F.collect_set("app_id")).alias("apps"),
    )
    vouchers = t.voucher_events.where(F.col("user_id").isNotNull()).groupBy("user_id", "run_date").agg(
        F.sum((F.col("status") == GIVEN).cast("int")).alias("grants"),
        F.sum((F.col("status") == USED).cast("int")).alias("uses"),
    )
    as_of = as_of or last_run_date(spark, root) + dt.timedelta(days=1)
    learned_at = as_of - dt.timedelta(days=horizon)
    first = t.wallet_transactions.agg(F.min("run_date")).first()[0] or learned_at
    days = min(28, max(1, (learned_at - first).days))
    train = _churn_frame(user_days, vouchers, learned_at, horizon, days)
    current = _churn_frame(user_days, vouchers, as_of, horizon, days)
    train = train.persist()
    model = _classifier(CHURN_FEATURES).fit(train)
    return _written(spark, model.transform(current).select(
        "user_id",
        vector_to_array("probability")[1].alias("churn_score"),
        F.col("recency").cast("int").alias("days_since_active"),
        F.col("active_days").cast("int").alias("active_days"),
    ), "churn_scores", release=[train])
