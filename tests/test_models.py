"""Models: held-out ranking quality, cluster cohesion and rule segments checked in plain Python."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from ledgerloom.plans import backfill, models
from ledgerloom.plans.daily import qualified
from ledgerloom.sources.tables import read_table


def test_voucher_scores_are_calibrated_on_held_out_vouchers(spark, sf_dir):
    scores = models.voucher_redemption_propensity(spark, sf_dir)
    events = read_table(spark, sf_dir, "voucher_events")
    cutoff = F.to_timestamp(F.lit("2030-01-22 00:00:00"))
    joined = scores.join(models.voucher_grants(events).where(F.col("grant_at") >= cutoff), "voucher_code", "full")
    assert joined.where(F.col("score").isNull() | F.col("label").isNull()).count() == 0
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    end = dt.datetime.combine(events.agg(F.max("run_date")).first()[0], dt.time()) + dt.timedelta(days=1 - models.REDEMPTION_DAYS)
    settled = joined.where(F.col("grant_at") <= F.to_timestamp(F.lit(end.isoformat(sep=" "))))
    error, spread = settled.agg(F.avg((F.col("score") - F.col("label")) ** 2), F.var_pop("label")).first()
    assert error <= 1.05 * spread, (error, spread)


def test_later_events_do_not_change_what_is_known_at_a_grant(spark, small_dir):
    events = read_table(spark, small_dir, "voucher_events")
    early = F.col("grant_at") < F.to_timestamp(F.lit("2030-01-10"))
    features = lambda rows: {tuple(r) for r in models.voucher_features(spark, small_dir, rows).where(early).drop("label").collect()}
    grants = models.voucher_grants(events)
    flipped = grants.withColumn("label", F.when(F.col("day") >= F.lit(dt.date(2030, 1, 7)), 1 - F.col("label")).otherwise(F.col("label")))
    assert features(grants) == features(flipped)


def test_kmeans_assigns_every_user_once_with_cohesive_clusters(spark, small_dir):
    seg = models.kmeans_user_segments(spark, small_dir, k=4)
    users = backfill.activity_state_after(spark, small_dir).select("user_id").unionByName(
        backfill.demographic_state_after(spark, small_dir).select("user_id")).distinct()
    assert seg.count() == users.count() == seg.select("user_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))
    vectors = VectorAssembler(inputCols=models.SEGMENT_FEATURES, outputCol="raw").transform(seg)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vectors)
    silhouette = ClusteringEvaluator(predictionCol="segment", featuresCol="features").evaluate(
        scaled.transform(vectors))
    assert silhouette >= 0.2


def test_rule_segments_match_plain_python(spark, small_dir):
    as_of = dt.date(2030, 1, 28)
    seg = {r.user_id: r.segment for r in models.user_segments(spark, small_dir, as_of).collect()}
    feats = models.user_features(spark, small_dir, as_of).collect()
    assert len(seg) == len(feats)
    for f in feats:
        if f.last_active_date is None:
            want = "inactive"
        elif (as_of - f.first_active_date).days < 7:
            want = "new"
        elif f.recency_days >= 30:
            want = "dormant"
        elif f.recency_days >= 14:
            want = "lapsing"
        elif f.last_pay_date is not None and (as_of - f.last_pay_date).days < 14 and f.active_days >= 7:
            want = "loyal_payer"
        elif f.is_payer == 1:
            want = "payer"
        else:
            want = "non_payer"
        assert seg[f.user_id] == want, f.user_id


def test_churn_scores_rank_held_out_outcomes(spark, sf_dir):
    as_of = dt.date(2030, 1, 22)
    churn = models.churn_propensity(spark, sf_dir, as_of=as_of)
    assert churn.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    assert churn.agg(F.max("days_since_active")).first()[0] <= 28
    returned = qualified(spark, sf_dir).where(F.col("run_date") >= F.lit(as_of)).select("user_id").distinct()
    labelled = churn.join(returned.withColumn("back", F.lit(1)), "user_id", "left").withColumn(
        "label", F.when(F.col("back").isNull(), 1.0).otherwise(0.0))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(labelled)
    assert auc >= 0.6
