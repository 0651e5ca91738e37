"""Held-out quality of the two models on the sf0.01 tables."""

import tempfile

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from claimwise.plans import jobs
from claimwise.plans.warehouse import Warehouse


def test_denial_risk_auc_and_delay_mae(spark, medium):
    wh = Warehouse.from_location(spark, medium)
    scored = jobs.denial_risk_classifier(spark, medium, root=tempfile.mkdtemp(prefix="risk-"))
    assert scored.where("denial_probability < 0 or denial_probability > 1").count() == 0
    labelled = scored.join(wh.denials.select("claim_id").distinct().withColumn("label", F.lit(1.0)), "claim_id", "left") \
        .fillna(0.0, ["label"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="denial_probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.60

    pred = jobs.payment_delay_regression(spark, medium, root=tempfile.mkdtemp(prefix="delay-"))
    assert pred.where("predicted_days < 0").count() == 0
    first = wh.payments.groupBy("claim_id").agg(F.min("payment_date").alias("fp"))
    sub = wh.claim_lines.groupBy("claim_id").agg(F.min("submission_date").alias("sd"),
                                                 F.first("payer_id", True).alias("payer_id"))
    truth = first.join(sub, "claim_id").withColumn("y", F.datediff("fp", "sd")).where("y is not null")
    medians = truth.where(F.col("sd") < "2025-06-01").groupBy("payer_id").agg(F.median("y").alias("med"))
    r = pred.join(truth, "claim_id").join(medians, "payer_id", "left").agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("y"))).alias("mae"),
        F.avg(F.abs(F.coalesce("med", F.lit(0.0)) - F.col("y"))).alias("base")).first()
    assert r.mae <= 0.95 * r.base
