"""Operational analytics over current claim lines, payments and denials.

History, duplicate detection, coverage and payer checks, contract lookup,
load-lag profiling, subtotal rollups, per-payer top reasons, outliers and a
receivables roll-forward.  Each is a join / group / window plan; lookups that
stay small (contract periods) are broadcast after a size check and searched
with array functions instead of a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.columns import MONEY, first_of_month, pct
from claimwise.operators.joins import broadcast_if_bounded
from claimwise.operators.quantiles import exact_group_quantiles


def claim_status_history(stg_claims: DataFrame) -> DataFrame:
    """Per claim line: distinct versions, first and current status, status changes and load span.

    Exact copies (same line and load time) are collapsed by a grouped
    aggregation first, which combines them map-side before any shuffle; the
    ordering window and the final aggregate then share one partitioning.
    """
    key = ["claim_id", "claim_line_id"]
    versions = stg_claims.groupBy(*key, "_loaded_at").agg(F.min("claim_status").alias("claim_status"))
    ordered = Window.partitionBy(*key).orderBy("_loaded_at")
    v = versions.withColumn("_prev", F.lag("claim_status").over(ordered)).withColumn(
        "_pos", F.row_number().over(ordered)
    ).withColumn(
        "_changed",
        F.when((F.col("_pos") > 1) & ~F.col("claim_status").eqNullSafe(F.col("_prev")), 1).otherwise(0),
    )
    return v.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("claim_status", "_loaded_at").alias("first_status"),
        F.max_by("claim_status", "_loaded_at").alias("current_status"),
        F.sum("_changed").cast("int").alias("status_changes"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )


def duplicate_payment_detection(payments: DataFrame) -> DataFrame:
    """Groups of distinct payment ids sharing claim, payment date and paid amount."""
    key = ["claim_id", "payment_date", "paid_amount"]
    p = payments.where(F.col("claim_id").isNotNull() & F.col("payment_date").isNotNull() & F.col("paid_amount").isNotNull())
    g = p.groupBy(*key).agg(
        F.count_distinct("payment_id").alias("payment_count"),
        F.array_join(F.array_sort(F.collect_set("payment_id")), ", ").alias("payment_ids"),
    )
    return g.where("payment_count >= 2").select(
        *key, "payment_count", "payment_ids",
        (F.col("paid_amount") * F.col("payment_count")).cast(MONEY).alias("total_paid"),
    )


def coverage_gap_claims(lines: DataFrame, dim_patients: DataFrame) -> DataFrame:
    """Lines serviced outside their patient's coverage period, or whose patient is unknown."""
    pats = dim_patients.select("patient_id", "coverage_start_date", "coverage_end_date", F.lit(True).alias("_known"))
    j = lines.where(F.col("service_date").isNotNull()).select(
        "claim_id", "claim_line_id", "patient_id", "service_date"
    ).join(pats, "patient_id", "left")
    svc, start, end = F.col("service_date"), F.col("coverage_start_date"), F.col("coverage_end_date")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_patient"))
        .when(start.isNotNull() & (svc < start), F.lit("before_start"))
        .when(end.isNotNull() & (svc > end), F.lit("after_end"))
    )
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "claim_id", "claim_line_id", "patient_id", "service_date", "coverage_start_date", "coverage_end_date", "reason"
    )


def payer_mismatch_claims(lines: DataFrame, dim_patients: DataFrame) -> DataFrame:
    """Lines billed to a payer that is neither the patient's primary nor secondary payer."""
    pats = dim_patients.select("patient_id", "primary_payer_id", "secondary_payer_id")
    j = lines.where(F.col("payer_id").isNotNull()).select(
        "claim_id", "claim_line_id", "patient_id", "payer_id"
    ).join(pats, "patient_id", "inner")
    payer = F.col("payer_id")
    matches = F.coalesce(payer == F.col("primary_payer_id"), F.lit(False)) | F.coalesce(
        payer == F.col("secondary_payer_id"), F.lit(False)
    )
    return j.where(~matches).select(
        "claim_id", "claim_line_id", "patient_id", "payer_id", "primary_payer_id", "secondary_payer_id"
    )


def contract_rate_at_payment(payments: DataFrame, lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each payment with the contract period in force on its payment date and the variance against its rate.

    Contract periods are few per payer, so they are gathered into one array
    per payer, broadcast, and the covering period with the latest effective
    date is picked per payment with array functions: no range join, no shuffle
    of payments for the lookup.
    """
    periods = contracts.groupBy("payer_id").agg(
        F.collect_list(F.struct("effective_date", "termination_date", "contract_rate_pct")).alias("_periods")
    )
    billed = lines.groupBy("claim_id").agg(F.sum("billed_amount").alias("_claim_billed"))
    j = payments.join(broadcast_if_bounded(periods), "payer_id", "left").join(billed, "claim_id", "left")
    pay_date = F.col("payment_date")
    covering = F.filter(
        F.coalesce(F.col("_periods"), F.array()),
        lambda p: (p["effective_date"] <= pay_date) & (p["termination_date"].isNull() | (p["termination_date"] >= pay_date)),
    )
    chosen = F.when(pay_date.isNotNull() & (F.size(covering) > 0), F.array_max(covering))
    j = j.withColumn("_period", chosen)
    rate = F.col("_period.contract_rate_pct")
    b = F.col("_claim_billed")
    ratio = F.col("paid_amount").cast("decimal(20,2)") * F.lit(100) / b.cast("decimal(20,2)")
    variance = F.when((b > 0) & rate.isNotNull(), F.round(ratio - rate, 2)).cast(MONEY)
    return j.select(
        "payment_id", "payer_id", "payment_date",
        rate.cast("decimal(5,2)").alias("contract_rate_pct"),
        F.col("_period.effective_date").alias("effective_date"),
        variance.alias("rate_variance_pct"),
    )


def late_arrival_profile(raw: dict, late_days: int = 7) -> DataFrame:
    """Per feed and load month: rows, rows loaded more than ``late_days`` after their business date, longest lag."""
    business = {"claims": "submission_date", "payments": "payment_date", "denials": "denial_date"}
    out = None
    for name, col in business.items():
        df = raw[name].where(F.col(col).isNotNull())
        lag = F.datediff(F.to_date("_loaded_at"), F.col(col))
        part = df.select(F.lit(name).alias("source_table"), first_of_month(F.to_date("_loaded_at")).alias("load_month"),
                         lag.alias("_lag"))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("source_table", "load_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("_lag") > late_days, 1)).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def payer_billing_rollup(fct_claims: DataFrame, dim_payers: DataFrame) -> DataFrame:
    """Billed and paid by payer category, plan and service month with every subtotal and a grand total."""
    payers = broadcast_if_bounded(dim_payers.select("payer_key", "payer_category", "plan_type"))
    j = fct_claims.select("payer_key", "service_date", "billed_amount", "paid_amount").join(payers, "payer_key", "left")
    j = j.withColumn("service_month", first_of_month("service_date"))
    g = j.rollup("payer_category", "plan_type", "service_month").agg(
        F.grouping_id().alias("_gid"),
        F.sum("billed_amount").cast(MONEY).alias("billed"),
        F.sum("paid_amount").cast(MONEY).alias("paid"),
        F.count(F.lit(1)).alias("lines"),
    )
    level = F.lit(3) - F.bit_count("_gid")
    return g.select(level.cast("int").alias("grouping_level"), "payer_category", "plan_type", "service_month",
                    "billed", "paid", "lines")


def top_denial_reasons_per_payer(denials: DataFrame, lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Per payer, its ``top_n`` most frequent reason codes (count descending, code ascending) with amounts."""
    claim_payers = lines.select("claim_id", "payer_id").distinct()
    j = denials.select("claim_id", "denial_reason_code", "denied_amount").join(claim_payers, "claim_id", "inner")
    g = j.groupBy("payer_id", "denial_reason_code").agg(
        F.count(F.lit(1)).alias("denial_count"), F.sum("denied_amount").cast(MONEY).alias("denied_amount")
    )
    w = Window.partitionBy("payer_id").orderBy(F.col("denial_count").desc(), F.col("denial_reason_code").asc_nulls_last())
    return g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n).select(
        "payer_id", "denial_reason_code", F.col("rank").cast("int").alias("rank"), "denial_count", "denied_amount"
    )


def billed_amount_outliers(lines: DataFrame, fence: float = 3.0, min_lines: int = 20) -> DataFrame:
    """Lines billed above q3 + ``fence`` x IQR of their procedure code (codes with at least ``min_lines`` lines).

    Quartiles are exact (linear interpolation) but computed by bucketed
    selection, so a procedure code with a huge share of lines is never sorted
    or buffered in one task.
    """
    p = lines.where((F.col("billed_amount") > 0) & F.col("procedure_code").isNotNull())
    stats = exact_group_quantiles(p, "procedure_code", "billed_amount", [0.25, 0.75]).where(
        F.col("_n") >= min_lines
    ).select(
        "procedure_code", F.col("q0").alias("q1"), F.col("q1").alias("q3")
    ).withColumn("upper_fence", F.col("q3") + F.lit(fence) * (F.col("q3") - F.col("q1")))
    return p.join(stats, "procedure_code", "inner").where(
        F.col("billed_amount").cast("double") > F.col("upper_fence")
    ).select("claim_id", "claim_line_id", "procedure_code", "billed_amount", "q3", "upper_fence")


def ar_rollforward_monthly(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly new charges, collections and the running receivables balance, with no month missing.

    Both sides are reduced to one row per month before they meet, so the
    final running-sum window only sees the (small) month series.
    """
    charges = lines.where(F.col("submission_date").isNotNull() & F.col("billed_amount").isNotNull()).groupBy(
        first_of_month("submission_date").alias("month")
    ).agg(F.sum("billed_amount").alias("new_charges"))
    claim_ids = lines.select("claim_id").distinct()
    coll = payments.where(F.col("payment_date").isNotNull() & F.col("paid_amount").isNotNull()).join(
        claim_ids, "claim_id", "left_semi"
    ).groupBy(first_of_month("payment_date").alias("month")).agg(F.sum("paid_amount").alias("collections"))
    months = charges.select("month").unionByName(coll.select("month"))
    span = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    series = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")
    )
    zero = F.lit(0).cast(MONEY)
    m = series.join(charges, "month", "left").join(coll, "month", "left").select(
        "month",
        F.coalesce(F.col("new_charges").cast(MONEY), zero).alias("new_charges"),
        F.coalesce(F.col("collections").cast(MONEY), zero).alias("collections"),
    )
    # One row per month: the window below runs over the month series only.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bal = F.sum(F.col("new_charges") - F.col("collections")).over(w)
    return m.withColumn("closing_balance", bal.cast(MONEY)).orderBy("month")


def appeal_outcome_by_reason(fct_denials: DataFrame) -> DataFrame:
    """Per payer and reason code: denials, appeals filed, their outcomes and the amount recovered.

    Counts each current denial once (the denial fact repeats a denial per
    line of its claim, so it is first reduced to one row per denial and payer).
    """
    one = fct_denials.groupBy("denial_id", "payer_key").agg(
        F.first("denial_reason_code").alias("denial_reason_code"),
        F.first("appeal_status").alias("appeal_status"),
        F.first("is_appealed").alias("is_appealed"),
        F.first("denied_amount").alias("denied_amount"),
    )
    status = F.col("appeal_status")
    g = one.groupBy("payer_key", "denial_reason_code").agg(
        F.count(F.lit(1)).alias("denials"),
        F.count(F.when(F.col("is_appealed"), 1)).alias("appeals_filed"),
        F.count(F.when(status == "overturned", 1)).alias("overturned"),
        F.count(F.when(status == "upheld", 1)).alias("upheld"),
        F.count(F.when(status.isin("submitted", "in_review"), 1)).alias("pending"),
        F.coalesce(F.sum(F.when(status == "overturned", F.col("denied_amount"))), F.lit(0)).cast(MONEY)
        .alias("recovered_amount"),
    )
    decided = F.col("overturned") + F.col("upheld")
    return g.withColumn("overturn_rate_pct", pct("overturned", decided, scale=0))
