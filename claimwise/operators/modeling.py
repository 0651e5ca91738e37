"""Predictive models, forecasts and anomaly scores built on Spark (MLlib and DataFrame statistics).

Features describe a claim as it was at submission: payer, provider and its
specialty group, procedure codes and categories, diagnosis, amounts, place of
service, filing lag and line count.  High-cardinality ids enter the models as
smoothed target encodings computed on the training claims only (a grouped
aggregation and a join), so no id is one-hot encoded and nothing from the
scored period leaks into training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.operators.joins import broadcast_if_bounded
from claimwise.plans.storage import stored

# Claims submitted before this date train the models; claims on or after it are scored.
DEFAULT_TRAIN_END = dt.date(2025, 6, 1)
# Weight (in claims) of the prior in the smoothed target encodings.
ENCODING_PRIOR = 20.0
ENCODED = ("payer_id", "provider_id", "specialty_category", "first_procedure_category", "place_of_service_code")
NUMERIC = ("line_count", "total_billed", "max_billed", "log_total_billed", "filing_lag_days", "service_month_of_year",
           "distinct_categories", "has_secondary_diagnosis")


def claim_features(lines: DataFrame, dim_providers: DataFrame, dim_procedures: DataFrame) -> DataFrame:
    """One row per claim with attributes known at submission.

    ``lines`` holds each claim line as it first arrived, so later changes to a
    line do not reach the features.  The first line by id gives the codes, and
    the first one that has a payer, provider or place gives those.
    """
    procs = dim_procedures.select("procedure_code", F.col("procedure_category").alias("_category"))
    provs = dim_providers.select("provider_id", "specialty_category")
    l = lines.join(broadcast_if_bounded(procs), "procedure_code", "left")
    line = F.struct("claim_line_id")
    first = F.min_by(F.struct("procedure_code", "_category", "diagnosis_code_primary"), line)
    g = l.groupBy("claim_id").agg(
        F.min_by("payer_id", F.when(F.col("payer_id").isNotNull(), line)).alias("payer_id"),
        F.min_by("provider_id", F.when(F.col("provider_id").isNotNull(), line)).alias("provider_id"),
        F.min_by("place_of_service_code", F.when(F.col("place_of_service_code").isNotNull(), line)).alias("place_of_service_code"),
        first.alias("_first"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("billed_amount").cast("double").alias("total_billed"),
        F.max("billed_amount").cast("double").alias("max_billed"),
        F.min("submission_date").alias("submission_date"),
        F.min("service_date").alias("service_date"),
        F.size(F.collect_set("_category")).alias("distinct_categories"),
        F.max(F.when(F.col("diagnosis_code_secondary") != "", 1).otherwise(0)).alias("has_secondary_diagnosis"),
    )
    return g.join(broadcast_if_bounded(provs), "provider_id", "left").select(
        "claim_id", "payer_id", "provider_id", "place_of_service_code", "specialty_category",
        F.col("_first.procedure_code").alias("first_procedure_code"),
        F.col("_first._category").alias("first_procedure_category"),
        F.col("_first.diagnosis_code_primary").alias("first_diagnosis"),
        "line_count", "total_billed", "max_billed",
        F.log1p(F.greatest(F.coalesce("total_billed", F.lit(0.0)), F.lit(0.0))).alias("log_total_billed"),
        F.datediff("submission_date", "service_date").cast("double").alias("filing_lag_days"),
        F.month("service_date").cast("double").alias("service_month_of_year"),
        F.col("distinct_categories").cast("double").alias("distinct_categories"),
        F.col("has_secondary_diagnosis").cast("double").alias("has_secondary_diagnosis"),
        "submission_date",
    )


def target_encode(train: DataFrame, score: DataFrame, cols, target: str, folds: int = 5,
                  prior: float = ENCODING_PRIOR) -> tuple[DataFrame, DataFrame]:
    """Add ``enc_<col>``: the smoothed mean of ``target`` per value of each categorical column.

    Training rows get out-of-fold encodings (each claim's own fold is left
    out, so the model cannot learn its own label back); scored rows get the
    encoding of the whole training set.  Unknown or NULL values get the
    global mean.  All of it is grouped sums and joins.  The sums per value are
    stored, so the claims are read once for them and stay where they are while
    encodings that can be broadcast are added.
    """
    train = train.withColumn("_fold", F.pmod(F.xxhash64("claim_id"), F.lit(folds)))
    claims = train
    mu = stored(claims.agg(F.avg(target).alias("_mu")), "target_mean")  # one row
    for c in cols:
        per_fold = stored(
            claims.groupBy(c, "_fold").agg(F.sum(target).alias("_fold_sum"), F.count(F.lit(1)).alias("_fold_n")), "target_sums")
        total = per_fold.groupBy(c).agg(F.sum("_fold_sum").alias("_all_sum"), F.sum("_fold_n").alias("_all_n")).crossJoin(F.broadcast(mu))
        oof = per_fold.join(total, c).select(
            c, "_fold", ((F.col("_all_sum") - F.col("_fold_sum") + F.lit(prior) * F.col("_mu"))
                         / (F.col("_all_n") - F.col("_fold_n") + F.lit(prior))).alias(f"enc_{c}"))
        full = total.select(c, ((F.col("_all_sum") + F.lit(prior) * F.col("_mu")) / (F.col("_all_n") + F.lit(prior))).alias(f"enc_{c}"))
        train = train.join(broadcast_if_bounded(oof), [c, "_fold"], "left")
        score = score.join(broadcast_if_bounded(full), c, "left")
    train = train.crossJoin(F.broadcast(mu))
    score = score.crossJoin(F.broadcast(mu))
    for c in cols:
        train = train.withColumn(f"enc_{c}", F.coalesce(F.col(f"enc_{c}"), F.col("_mu")))
        score = score.withColumn(f"enc_{c}", F.coalesce(F.col(f"enc_{c}"), F.col("_mu")))
    return train.drop("_mu", "_fold"), score.drop("_mu")


def _model_inputs(labelled: DataFrame, train_end: dt.date) -> tuple[DataFrame, DataFrame, list[str]]:
    """Training rows, rows to score and the names of the model's inputs, from labelled claims.

    Fitting goes over its rows many times, so the labelled claims and the
    finished training rows are each written once.
    """
    labelled = stored(labelled.select("claim_id", "submission_date", *ENCODED, *NUMERIC, "label"), "labelled_claims")
    cut = F.lit(train_end).cast("date")
    train, score = target_encode(
        labelled.where(F.col("submission_date") < cut), labelled.where(F.col("submission_date") >= cut), ENCODED, "label")
    inputs = [f"enc_{c}" for c in ENCODED] + list(NUMERIC)
    train = train.fillna(0.0, subset=inputs).select(*inputs, "label")
    return stored(train, "training_rows"), score.fillna(0.0, subset=inputs), inputs


def denial_risk_model(features: DataFrame, denied_claims: DataFrame, train_end: dt.date = DEFAULT_TRAIN_END):
    """Train a gradient-boosted classifier of "claim gets denied"; returns (model, scored claims)."""
    labelled = features.join(denied_claims.select("claim_id", F.lit(1.0).alias("_d")).distinct(), "claim_id", "left")
    labelled = labelled.withColumn("label", F.coalesce("_d", F.lit(0.0))).drop("_d")
    train, score, inputs = _model_inputs(labelled, train_end)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxDepth=3, maxIter=30, stepSize=0.1, seed=7),
    ])
    model = pipe.fit(train)
    scored = model.transform(score).select(
        "claim_id", vector_to_array(F.col("probability"))[1].alias("denial_probability")
    )
    return model, scored


def payment_delay_model(features: DataFrame, first_payment: DataFrame, train_end: dt.date = DEFAULT_TRAIN_END):
    """Train a gradient-boosted regressor of days to first payment; returns (model, predictions).

    Delays are right-skewed, so the model fits ``log(1 + days)``; the back
    transform of a mean log is close to the median, which is what an
    absolute-error criterion rewards.
    """
    data = features.where(F.col("submission_date").isNotNull()).join(first_payment, "claim_id", "inner").withColumn(
        "days", F.datediff("first_payment_date", "submission_date").cast("double")
    ).where(F.col("days").isNotNull()).withColumn("label", F.log1p(F.greatest(F.col("days"), F.lit(0.0))))
    train, score, inputs = _model_inputs(data, train_end)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"),
        GBTRegressor(labelCol="label", featuresCol="features", maxDepth=4, maxIter=40, stepSize=0.1, seed=7),
    ])
    model = pipe.fit(train)
    pred = model.transform(score).select(
        "claim_id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_days"))
    return model, pred


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def monthly_collections_forecast(payments: DataFrame, lines: DataFrame, horizon: int = 3) -> DataFrame:
    """Per payer (NULL is one): collections forecast for the ``horizon`` months after the feed's last month.

    A least-squares line is fitted to all of a payer's monthly totals, from
    its first month with payments to the feed's last; months without payments
    add nothing to the sums but count as 0.  Forecasts are clipped at 0.
    """
    claim_ids = lines.select("claim_id").distinct()
    monthly = payments.where(F.col("payment_date").isNotNull() & F.col("paid_amount").isNotNull()).join(
        claim_ids, "claim_id", "left_semi"
    ).groupBy("payer_id", F.trunc("payment_date", "month").alias("month")).agg(
        F.sum("paid_amount").cast("double").alias("y")
    )
    end = monthly.agg(F.max("month").alias("last_month"))
    # x counts months back from the feed's last month: 0, -1, -2, ...
    x = F.months_between("month", "last_month")
    fit = monthly.crossJoin(F.broadcast(end)).groupBy("payer_id", "last_month").agg(
        (F.lit(1) - F.min(x)).alias("n"), F.sum("y").alias("sy"), F.sum(x * F.col("y")).alias("sxy"),
    )
    # Sums over x = 0, -1, ..., 1 - n.
    n = F.col("n")
    sx, sxx = -n * (n - 1) / 2, n * (n - 1) * (2 * n - 1) / 6
    slope = F.when(n > 1, (n * F.col("sxy") - sx * F.col("sy")) / (n * sxx - sx * sx)).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * sx) / n)
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        "payer_id",
        F.add_months("last_month", F.col("step")).alias("forecast_month"),
        F.col("step").cast("int").alias("months_ahead"),
        F.round(F.greatest(F.col("intercept") + F.col("slope") * F.col("step"), F.lit(0.0)), 2)
        .alias("forecast_collections"),
        F.round("slope", 2).alias("monthly_trend"),
    )


def provider_billing_anomaly_scores(lines: DataFrame, dim_providers: DataFrame, dim_procedures: DataFrame) -> DataFrame:
    """Per provider: how far its billing mix and amounts sit from peers of its specialty (z-scores).

    Features are the mean and the spread of billed amounts per line and the
    share of lines in each procedure category that the specialty bills, lines
    without a category being one of their own.  Each is standardised against
    the specialty's providers; the anomaly score is the root mean square of
    all z-scores, and ``z_mix`` that of the shares alone.
    """
    procs = dim_procedures.select("procedure_code", F.col("procedure_category").alias("category"))
    spec = dim_providers.select("provider_id", "specialty")
    billed = F.col("billed_amount").cast("double")
    by_category = lines.where(F.col("provider_id").isNotNull()).join(procs, "procedure_code", "left").groupBy(
        "provider_id", F.coalesce("category", F.lit("none")).alias("category")
    ).agg(F.count(F.lit(1)).alias("n"), F.count(billed).alias("billed_n"), F.sum(billed).alias("s"),
          F.sum(billed * billed).alias("ss"))
    mean = F.sum("s") / F.sum("billed_n")
    per = by_category.groupBy("provider_id").agg(
        F.sum("n").alias("line_count"),
        mean.alias("avg_billed"),
        F.sqrt(F.greatest(F.sum("ss") / F.sum("billed_n") - mean * mean, F.lit(0.0))).alias("billed_spread"),
    ).join(spec, "provider_id", "left").withColumn("specialty", F.coalesce("specialty", F.lit("Unknown")))
    amounts = ("avg_billed", "billed_spread")
    peers = per.groupBy("specialty").agg(
        F.count(F.lit(1)).alias("peer_count"),
        *[F.avg(f).alias(f"_mu_{f}") for f in amounts], *[F.stddev_pop(f).alias(f"_sd_{f}") for f in amounts],
    )

    # A provider without lines in a category has a share of 0 there.  Those zeros are never written out: every
    # provider starts from the squared z-scores of an all-zero mix and corrects the categories it does bill.
    shares = by_category.join(per.select("provider_id", "specialty", "line_count"), "provider_id").select(
        "provider_id", "specialty", "category", (F.col("n") / F.col("line_count")).alias("share")
    )
    usual = shares.groupBy("specialty", "category").agg(
        F.sum("share").alias("_sum"), F.sum(F.col("share") * F.col("share")).alias("_squares")
    ).join(peers.select("specialty", "peer_count"), "specialty").withColumn("mu", F.col("_sum") / F.col("peer_count"))
    variance = F.col("_squares") / F.col("peer_count") - F.col("mu") * F.col("mu")
    # Variances below this are rounding errors of equal shares.
    usual = usual.withColumn("variance", F.when(variance > 1e-12, variance)).select(
        "specialty", "category", "mu", "variance"
    )
    absent = F.coalesce(F.col("mu") * F.col("mu") / F.col("variance"), F.lit(0.0))
    no_mix = usual.groupBy("specialty").agg(F.sum(absent).alias("_absent"), F.count(F.lit(1)).alias("categories"))
    present = F.coalesce((F.col("share") - F.col("mu")) * (F.col("share") - F.col("mu")) / F.col("variance"), F.lit(0.0))
    mix = shares.join(usual, ["specialty", "category"]).groupBy("provider_id").agg(F.sum(present - absent).alias("_billed"))

    out = per.join(peers, "specialty").join(no_mix, "specialty").join(mix, "provider_id")
    for f in amounts:
        mu, sd = F.col(f"_mu_{f}"), F.col(f"_sd_{f}")
        out = out.withColumn(f"z_{f}", F.when(sd > 0, (F.coalesce(F.col(f), mu) - mu) / sd).otherwise(0.0))
    squares = F.greatest(F.col("_absent") + F.col("_billed"), F.lit(0.0))
    total = squares + sum(F.col(f"z_{f}") * F.col(f"z_{f}") for f in amounts)
    out = out.withColumn("z_mix", F.sqrt(squares / F.col("categories"))).withColumn(
        "anomaly_score", F.round(F.sqrt(total / (F.col("categories") + len(amounts))), 4)
    )
    rank = Window.partitionBy("specialty").orderBy(F.col("anomaly_score").desc(), "provider_id")
    return out.withColumn("rank_in_specialty", F.row_number().over(rank)).select(
        "provider_id", "specialty", "peer_count", "line_count", F.round("avg_billed", 2).alias("avg_billed"),
        *[F.round(f"z_{f}", 4).alias(f"z_{f}") for f in (*amounts, "mix")], "anomaly_score", "rank_in_specialty",
    )
