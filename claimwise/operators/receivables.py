"""What is still owed, by whom, and how fast it is paid: cash run-off, patient balances, payer turnaround."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.config import DEFAULT_AGING_EDGES, DEFAULT_AS_OF
from claimwise.functions.aging import aging_bucket_label, aging_bucket_sort
from claimwise.functions.columns import MONEY, calendar_diff, date_lit, days_between, first_of_month, pct


def _total(c: str) -> F.Column:
    """Sum with NULL amounts as 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _submitted(lines: DataFrame) -> DataFrame:
    """Per claim: the earliest submission date among its lines, and their billed total."""
    return lines.groupBy("claim_id").agg(F.min("submission_date").alias("submission_date"), _total("billed_amount").alias("billed"))


def collections_runoff_triangle(lines: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Collections by month of submission and months since, without gaps up to the day before ``as_of``.

    Claims without a submission date before ``as_of`` are left out, and so are
    payments without a date before it.  Payments dated before their claim's
    month count in its first month.
    """
    end = date_lit(as_of)
    claims = _submitted(lines).where(F.col("submission_date") < end).withColumn(
        "submission_month", first_of_month("submission_date")
    )
    cohorts = claims.groupBy("submission_month").agg(F.count(F.lit(1)).alias("claims"), _total("billed").alias("billed"))
    cash = payments.where(F.col("payment_date") < end).select("claim_id", "payment_date", "paid_amount").join(
        claims.select("claim_id", "submission_month"), "claim_id"
    ).groupBy(
        "submission_month", F.greatest(F.lit(0), calendar_diff("submission_month", "payment_date", "month")).alias("months_since")
    ).agg(_total("paid_amount").alias("collected"))
    months = F.sequence(F.lit(0), calendar_diff(F.col("submission_month"), F.date_sub(end, 1), "month"))
    so_far = Window.partitionBy("submission_month").orderBy("months_since")
    return (
        cohorts.withColumn("months_since", F.explode(months))
        .join(cash, ["submission_month", "months_since"], "left")
        .withColumn("collected", F.coalesce("collected", F.lit(0)).cast(MONEY))
        .withColumn("collected_to_date", F.sum("collected").over(so_far).cast(MONEY))
        .select("submission_month", "months_since", "claims", "billed", "collected", "collected_to_date",
                pct("collected_to_date", "billed").alias("collected_pct"))
    )


def patient_responsibility_aging(
    payments: DataFrame, receipts: DataFrame, lines: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF, edges: Sequence[int] = DEFAULT_AGING_EDGES,
) -> DataFrame:
    """Open patient balances by age: what payers left to patients, less what patients paid, claim by claim.

    A claim may be known to one of the two ledgers only.  Credit of one claim
    does not reduce another.  Claims without a known submission date are in
    the last bucket.
    """
    none = F.lit(0).cast(MONEY)
    ledger = payments.select("claim_id", F.col("patient_responsibility").alias("owed"), none.alias("received")).unionByName(
        receipts.select("claim_id", none.alias("owed"), F.col("received_amount").alias("received"))
    )
    claims = ledger.where(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        _total("owed").alias("owed"), _total("received").alias("received")
    ).withColumn("balance", (F.col("owed") - F.col("received")).cast(MONEY)).where("balance > 0")
    days = days_between("submission_date", date_lit(as_of))
    return claims.join(_submitted(lines), "claim_id", "left").groupBy(
        aging_bucket_label(days, edges).alias("aging_bucket"), aging_bucket_sort(days, edges).alias("aging_bucket_sort")
    ).agg(
        F.count(F.lit(1)).alias("claim_count"), *[_total(c).alias(c) for c in ("owed", "received", "balance")]
    )


def claim_lifecycle_sla(lines: DataFrame, payment_rollup: DataFrame, denial_rollup: DataFrame) -> DataFrame:
    """Per payer and service month: days from service to the first payment of paid or first denial of denied lines.

    Percentiles are exact: Spark counts each number of days and interpolates
    between ranks.  Lines without either date are left out.
    """
    status = F.col("claim_status")
    final = F.when(status == "paid", F.col("first_payment_date")).when(status == "denied", F.col("first_denial_date"))
    days = F.percentile("days", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.95)))
    return (
        lines.where(status.isin("paid", "denied"))
        .join(payment_rollup.select("claim_id", "first_payment_date"), "claim_id", "left")
        .join(denial_rollup.select("claim_id", "first_denial_date"), "claim_id", "left")
        .withColumn("days", days_between("service_date", final)).where(F.col("days").isNotNull())
        .groupBy("payer_id", first_of_month("service_date").alias("service_month"))
        .agg(F.count_if(status == "paid").alias("paid_lines"), F.count_if(status == "denied").alias("denied_lines"),
             F.avg("days").alias("avg_days"), days.alias("_days"))
        .select("payer_id", "service_month", "paid_lines", "denied_lines", "avg_days",
                *[F.col("_days")[i].alias(c) for i, c in enumerate(("median_days", "p90_days", "p95_days"))])
    )
