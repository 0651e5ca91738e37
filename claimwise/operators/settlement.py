"""What payers really paid: payments split over claim lines, second insurers still to bill, and restated months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.config import DEFAULT_AS_OF
from claimwise.functions.columns import MONEY, calculate_collection_rate, date_lit, first_of_month, safe_currency
from claimwise.operators.facts import CLAIM_LINE_KEY

# Whole cents; products of two stay exact in Spark's widest decimal.
_CENTS = T.DecimalType(18, 0)


def _cents(amount: Column) -> Column:
    return (amount * F.lit(100)).cast(_CENTS)


def line_collections(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """``lines`` with ``collected``, their share of the claim's payments, and ``is_paid``.

    A claim's payments are split in proportion to what its lines billed
    (missing and negative amounts count as 0), or equally if they billed
    nothing.  Shares are cut to whole cents towards zero.  The cents left over
    go to the lines that lost most, then by ``claim_line_id``, so the shares
    add up to the payments exactly.
    """
    paid = payments.groupBy("claim_id").agg(F.sum(safe_currency("paid_amount")).cast(MONEY).alias("_paid"))
    claim = Window.partitionBy("claim_id")
    billed = _cents(F.greatest(safe_currency("billed_amount"), F.lit(0)))
    total, weight = F.abs(F.col("_cents")), F.col("_weight")
    lost_most = claim.orderBy(F.col("_lost").desc(), F.col("claim_line_id").asc_nulls_last())
    return (
        lines.join(paid, "claim_id", "left")
        .withColumn("is_paid", F.col("_paid").isNotNull())
        .withColumn("_cents", _cents(F.coalesce("_paid", F.lit(0))))
        .withColumn("_weight", billed)
        .withColumn("_weight", F.when(F.sum("_weight").over(claim) > 0, weight).otherwise(F.lit(1)).cast(_CENTS))
        .withColumn("_weights", F.sum("_weight").over(claim))
        .withColumn("_lost", (total * weight) % F.col("_weights"))
        .withColumn("_share", ((total * weight - F.col("_lost")) / F.col("_weights")).cast(_CENTS))
        # What all lines lost together is a whole number of cents.
        .withColumn("_left", total - F.sum("_share").over(claim))
        .withColumn("_share", F.col("_share") + (F.row_number().over(lost_most) <= F.col("_left")).cast("int"))
        .withColumn("collected", (F.signum("_cents").cast("int") * F.col("_share") / F.lit(100)).cast(MONEY))
        .drop("_paid", "_cents", "_weight", "_weights", "_lost", "_share", "_left")
    )


def procedure_reimbursement(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per procedure and payer: lines, lines of claims with a payment, billed, collected and the rate between them."""
    return line_collections(lines, payments).groupBy("procedure_code", "payer_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if("is_paid").alias("paid_lines"),
        F.sum(safe_currency("billed_amount")).cast(MONEY).alias("billed"), F.sum("collected").cast(MONEY).alias("collected"),
    ).withColumn("collection_rate_pct", calculate_collection_rate("collected", "billed"))


def secondary_billing_worklist(lines: DataFrame, payments: DataFrame, patients: DataFrame) -> DataFrame:
    """Claims with an open patient share whose patient has a second insurer that was never billed.

    A claim is left out if any of its lines was billed to that insurer or any
    payment came from it.  A claim that names several patients is judged for
    each of them.
    """
    owed = payments.groupBy("claim_id").agg(
        F.min("payment_date").alias("first_payment_date"),
        F.sum(safe_currency("patient_responsibility")).cast(MONEY).alias("open_amount"),
    ).where("open_amount > 0")
    insured = patients.where(F.col("secondary_payer_id").isNotNull()).select("patient_id", "secondary_payer_id")
    involved = lines.select("claim_id", "payer_id").unionByName(payments.select("claim_id", "payer_id")).select(
        "claim_id", F.col("payer_id").alias("secondary_payer_id")
    )
    return (
        lines.select("claim_id", "patient_id").distinct()
        .join(owed, "claim_id").join(insured, "patient_id")
        .join(involved, ["claim_id", "secondary_payer_id"], "left_anti")
        .select("claim_id", "patient_id", "secondary_payer_id", "first_payment_date", "open_amount")
    )


def month_close_restatement(
    claims: DataFrame, payments: DataFrame, denials: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Charges, collections and denials of each month as known at every month-end close since.

    Takes all versions of the records.  A version counts from the first close
    after its load until the first close after the load of the next one, so
    it enters as an amount added at one close and taken back at another.
    Only these changes are summed; no month is computed anew for each close.
    """
    measures = ("charges", "collections", "denied")
    feeds = (
        (claims, CLAIM_LINE_KEY, "submission_date", "billed_amount"),
        (payments, ("payment_id",), "payment_date", "paid_amount"),
        (denials, ("denial_id",), "denial_date", "denied_amount"),
    )
    changes = None
    for measure, (versions, key, date, amount) in zip(measures, feeds):
        loaded, month = first_of_month("_loaded_at"), F.col("report_month")
        following = F.lead(loaded).over(Window.partitionBy(*key).orderBy("_loaded_at"))

        def change(close: Column, value: Column) -> Column:
            return F.struct(close.alias("close_month"), value.cast(MONEY).alias("amount"))

        entries = F.array(
            # Every month starts at its own close, with or without an amount.
            change(month, F.lit(0)),
            change(F.when(F.col("_from").isNotNull(), F.greatest(month, "_from")), F.col("_amount")),
            change(F.when(F.col("_from").isNotNull() & F.col("_until").isNotNull(), F.greatest(month, "_until")), -F.col("_amount")),
        )
        part = versions.select(
            first_of_month(date).alias("report_month"), safe_currency(amount).alias("_amount"),
            loaded.alias("_from"), following.alias("_until"),
        ).where(month.isNotNull()).select("report_month", F.inline(entries)).select(
            "report_month", "close_month", *[(F.col("amount") if m == measure else F.lit(0).cast(MONEY)).alias(m) for m in measures]
        )
        changes = part if changes is None else changes.unionByName(part)

    last = F.add_months(F.trunc(date_lit(as_of), "month"), -1)
    closes = Window.partitionBy("report_month").orderBy("close_month")
    known = changes.where(F.col("close_month") <= last).groupBy("report_month", "close_month").agg(
        *[F.sum(m).alias(m) for m in measures]
    ).select(
        "report_month", "close_month", *[F.sum(m).over(closes).cast(MONEY).alias(m) for m in measures],
        F.coalesce(F.add_months(F.lead("close_month").over(closes), -1), last).alias("_valid_to"),
    )
    return known.select(
        "report_month", F.explode(F.sequence("close_month", "_valid_to", F.expr("INTERVAL 1 MONTH"))).alias("close_month"),
        *measures, *[(F.col(m) - F.first(m).over(closes)).cast(MONEY).alias(f"{m}_change") for m in measures],
    )
