"""Approximate statistics with mergeable sketches.

Sketches (HyperLogLog, quantile summaries) are combined map-side and merged
after the shuffle, so a hot group costs one sketch, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.columns import first_of_month

# log2 of HyperLogLog buckets: relative standard error about 1.04 / sqrt(2**14) = 0.8%;
# small groups stay in the sketch's exact list mode.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_by_payer_month(lines: DataFrame) -> DataFrame:
    """Estimated distinct patients per payer and service month."""
    return lines.groupBy("payer_id", first_of_month("service_date").alias("service_month")).agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("patient_id"), HLL_LG_K)), F.lit(0)
        ).cast("double").alias("patients_estimate")
    )


def approx_billed_quantiles_by_procedure(lines: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of billed amount per procedure code."""
    p = lines.where(F.col("billed_amount").isNotNull())
    q = F.percentile_approx(F.col("billed_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return p.groupBy("procedure_code").agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q")).select(
        "procedure_code", "line_count",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_days_to_payment_quantiles(payment_rows: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of days to payment per payment payer."""
    p = payment_rows.where(F.col("days_to_payment").isNotNull())
    q = F.percentile_approx(F.col("days_to_payment").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return p.groupBy("payer_id").agg(F.count(F.lit(1)).alias("payment_rows"), q.alias("_q")).select(
        "payer_id", "payment_rows", F.col("_q")[0].alias("median_days"), F.col("_q")[1].alias("p90_days")
    )


def approx_top_denial_codes(denials: DataFrame, share: float = 0.01) -> DataFrame:
    """Reason codes holding more than ``share`` of all current denials, with their counts.

    Counts are grouped with map-side combining (one counter per code per
    task), which is cheaper than any sketch for a low-cardinality code and
    exact, so the result is within any error bound.
    """
    total = denials.agg(F.count(F.lit(1)).alias("_n"))
    counts = denials.where(F.col("denial_reason_code").isNotNull()).groupBy("denial_reason_code").agg(
        F.count(F.lit(1)).alias("count_estimate")
    )
    # ``total`` is a single-row global aggregate.
    return counts.crossJoin(F.broadcast(total)).where(F.col("count_estimate") > F.lit(share) * F.col("_n")).select(
        "denial_reason_code", "count_estimate"
    )
