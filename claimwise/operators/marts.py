"""Marts: monthly denial, payer and provider aggregates over the facts.

All are single ``groupBy().agg()`` passes.  Payer marts have few groups, so Spark
adds up amounts before the shuffle, and different claims and lines are counted
from their ids alone.  Provider months have few lines each, which move once.  Ratios are taken from the exact decimal sums (see
:mod:`claimwise.functions.columns`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.columns import (
    MONEY, decimal_mean, first_of_month, packed_key, pct, surrogate_key, unpacked_key,
)
from claimwise.operators.joins import broadcast_if_bounded

# Columns of the monthly payer scorecard.
MART_PAYER_PERFORMANCE_COLUMNS = (
    "payer_performance_key", "payer_key", "service_month", "payer_name", "plan_type", "payer_category",
    "contracted_rate_pct", "reimbursement_tier", "is_government_payer", "total_claims", "total_claim_lines",
    "total_billed", "total_paid", "total_allowed", "total_adjustments", "total_denied", "total_patient_responsibility",
    "total_outstanding", "collection_rate_pct", "contract_performance_variance_pct", "denied_claims",
    "claims_with_denials", "denial_rate_pct", "avg_days_to_payment", "avg_days_to_submit", "paid_claims",
    "pending_claims", "payer_performance_score",
)

CLAIM_LINE_IDS = ("claim_id", "claim_line_id")
# Columns of the claim fact that the monthly marts read, besides the key they group by.
MONTHLY_INPUTS = (
    "claim_id", "claim_line_id", "service_date", "billed_amount", "paid_amount", "allowed_amount", "adjustment_amount",
    "denied_amount", "patient_responsibility", "outstanding_balance", "is_denied", "has_denial_history", "is_paid",
    "is_pending", "days_to_first_payment", "days_service_to_submission",
)

# Speed points of the payer score by average days to payment (inclusive upper bounds).
PAYER_SPEED_POINTS = ((30, 100), (60, 75), (90, 50))
PAYER_SPEED_FLOOR = 25
# Speed points of the provider health score by average days in receivables.
PROVIDER_SPEED_POINTS = ((25, 100), (40, 80), (60, 60), (90, 40))
PROVIDER_SPEED_FLOOR = 20


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum_money(c) -> F.Column:
    return F.sum(c).cast(MONEY)


def _points(value, bands, floor) -> F.Column:
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, pts in bands:
        cond = v <= F.lit(bound)
        expr = F.when(cond, F.lit(pts)) if expr is None else expr.when(cond, F.lit(pts))
    return expr.otherwise(F.lit(floor)).cast("decimal(5,0)")


def mart_denial_summary(fct_denials: DataFrame) -> DataFrame:
    """Per payer, denial category and denial month: volumes, amounts, appeal outcomes, lags, tiers, codes."""
    tier = F.col("denial_impact_tier")
    codes = F.array_sort(F.collect_set("denial_reason_code"))
    group = ("payer_key", "denial_category", "denial_month")
    rows = fct_denials.select(
        "payer_key", "denial_category", first_of_month("denial_date").alias("denial_month"), F.lit(1).alias("denial"), "claim_id",
        "denial_reason_code", "denied_amount", "billed_amount", "is_appealed", "is_appeal_overturned", "denial_impact_tier",
        "days_submission_to_denial", "days_denial_to_appeal", "days_appeal_to_resolution",
    )
    g = _ids_apart(rows, group, ("claim_id",)).groupBy(*group).agg(
        F.count("denial").alias("total_denials"),
        F.count("claim_id").alias("unique_claims_denied"),
        F.sum("denied_amount").alias("_denied"),
        decimal_mean("denied_amount", 2, scale=2).alias("avg_denied_amount"),
        F.max("denied_amount").cast(MONEY).alias("max_denied_amount"),
        F.sum("billed_amount").alias("_billed"),
        _count_if(F.col("is_appealed")).alias("appeals_submitted"),
        _count_if(F.col("is_appeal_overturned")).alias("appeals_overturned"),
        F.sum(F.when(F.col("is_appeal_overturned"), F.col("denied_amount")).otherwise(F.lit(0))).alias("_recovered"),
        decimal_mean("days_submission_to_denial", 1).alias("avg_days_to_denial"),
        decimal_mean("days_denial_to_appeal", 1).alias("avg_days_to_appeal"),
        decimal_mean("days_appeal_to_resolution", 1).alias("avg_days_to_resolution"),
        _count_if(tier == "critical").alias("critical_denials"),
        _count_if(tier == "high").alias("high_impact_denials"),
        _count_if(tier == "medium").alias("medium_impact_denials"),
        _count_if(tier == "low").alias("low_impact_denials"),
        F.when(F.size(codes) > 0, F.array_join(codes, ", ")).alias("denial_reason_codes_list"),
    )
    return g.select(
        "payer_key", "denial_category", "denial_month", "total_denials", "unique_claims_denied",
        F.col("_denied").cast(MONEY).alias("total_denied_amount"),
        "avg_denied_amount", "max_denied_amount",
        F.col("_billed").cast(MONEY).alias("total_billed_amount"),
        pct("_denied", "_billed").alias("denial_rate_pct"),
        "appeals_submitted", "appeals_overturned",
        pct("appeals_overturned", "appeals_submitted", scale=0).alias("appeal_overturn_rate_pct"),
        F.coalesce(F.col("_recovered"), F.lit(0)).cast(MONEY).alias("recovered_through_appeals"),
        "avg_days_to_denial", "avg_days_to_appeal", "avg_days_to_resolution",
        "critical_denials", "high_impact_denials", "medium_impact_denials", "low_impact_denials",
        "denial_reason_codes_list",
    )


def _ids_once(rows: DataFrame, group: tuple[str, ...], ids: tuple[str, ...]) -> DataFrame:
    """``rows`` with each of the ``ids`` left only in one row of its group, so that a plain count finds the different ones.

    The rows move once, to where their group is.  The first column of ``group``,
    a dimension key, stays packed, since the groups would move again otherwise.
    """
    out = rows.withColumn(group[0], packed_key(group[0])).repartition(*group)
    for column in ids:
        nth = F.row_number().over(Window.partitionBy(*group, column).orderBy(column))
        out = out.withColumn(column, F.when(nth == 1, F.col(column)))
    return out


def _ids_apart(rows: DataFrame, group: tuple[str, ...], ids: tuple[str, ...]) -> DataFrame:
    """``rows`` without their ``ids``, and further rows with nothing but the different ids of each group.

    For few groups: amounts are then added up where they are, and only ids move.
    """
    apart = _ids_once(rows.select(*group, *ids), group, ids).withColumn(group[0], unpacked_key(group[0]))
    return rows.drop(*ids).unionByName(apart, allowMissingColumns=True)


def _monthly_lines(fct_claims: DataFrame, key: str, month: str) -> DataFrame:
    return fct_claims.select(key, first_of_month("service_date").alias(month), *[c for c in MONTHLY_INPUTS if c != "service_date"])


def payer_monthly_metrics(fct_claims: DataFrame) -> DataFrame:
    """Per payer and service month: volumes, money totals, collection and denial rates, lags, status counts."""
    group = ("payer_key", "service_month")
    g = _ids_apart(_monthly_lines(fct_claims, *group), group, CLAIM_LINE_IDS).groupBy(*group).agg(
        F.count("claim_id").alias("total_claims"),
        F.count("claim_line_id").alias("total_claim_lines"),
        _sum_money("billed_amount").alias("total_billed"),
        _sum_money("paid_amount").alias("total_paid"),
        _sum_money("allowed_amount").alias("total_allowed"),
        _sum_money("adjustment_amount").alias("total_adjustments"),
        _sum_money("denied_amount").alias("total_denied"),
        _sum_money("patient_responsibility").alias("total_patient_responsibility"),
        _sum_money("outstanding_balance").alias("total_outstanding"),
        _count_if(F.col("is_denied")).alias("denied_claims"),
        _count_if(F.col("has_denial_history")).alias("claims_with_denials"),
        _count_if(F.col("is_paid")).alias("paid_claims"),
        _count_if(F.col("is_pending")).alias("pending_claims"),
        decimal_mean("days_to_first_payment", 1).alias("avg_days_to_payment"),
        decimal_mean("days_service_to_submission", 1).alias("avg_days_to_submit"),
    )
    return g.select(
        "payer_key", "service_month", "total_claims", "total_claim_lines",
        "total_billed", "total_paid", "total_allowed", "total_adjustments", "total_denied",
        "total_patient_responsibility", "total_outstanding",
        pct("total_paid", "total_billed").alias("collection_rate_pct"),
        "denied_claims", "claims_with_denials", "paid_claims", "pending_claims",
        pct("denied_claims", "total_claims", scale=0).alias("denial_rate_pct"),
        "avg_days_to_payment", "avg_days_to_submit",
    )


def payment_method_mix(fct_payments: DataFrame) -> DataFrame:
    """Per payer, payment month and method: payment rows and amount paid."""
    return fct_payments.groupBy(
        "payer_key", first_of_month("payment_date").alias("payment_month"), "payment_method"
    ).agg(
        F.count(F.lit(1)).alias("payment_count"),
        _sum_money("paid_amount").alias("method_total"),
    )


def payer_performance_score(collection, denial, avg_days) -> F.Column:
    """round(0.4 collection + 0.3 (100 - denial) + 0.3 speed, 1), not clamped."""
    speed = _points(avg_days, PAYER_SPEED_POINTS, PAYER_SPEED_FLOOR)
    score = (
        F.lit(0.4).cast("decimal(2,1)") * F.col(collection)
        + F.lit(0.3).cast("decimal(2,1)") * (F.lit(100) - F.col(denial))
        + F.lit(0.3).cast("decimal(2,1)") * speed
    )
    return F.round(score, 1).cast("decimal(18,1)")


def mart_payer_performance(metrics: DataFrame, dim_payers: DataFrame) -> DataFrame:
    """Monthly payer scorecard: metrics plus payer attributes, contract variance and performance score."""
    payers = broadcast_if_bounded(dim_payers.select(
        "payer_key", "payer_name", "plan_type", "payer_category", "contracted_rate_pct",
        "reimbursement_tier", "is_government_payer",
    ))
    j = metrics.join(payers, "payer_key", "left")
    rate = F.col("contracted_rate_pct")
    return j.select(
        "payer_key", "service_month", "payer_name", "plan_type", "payer_category", "contracted_rate_pct",
        "reimbursement_tier", "is_government_payer", *[c for c in metrics.columns if c not in ("payer_key", "service_month")],
        F.when(rate > 0, F.col("collection_rate_pct") - rate).cast(MONEY).alias("contract_performance_variance_pct"),
        payer_performance_score("collection_rate_pct", "denial_rate_pct", "avg_days_to_payment")
        .alias("payer_performance_score"),
        surrogate_key("payer_key", "service_month").alias("payer_performance_key"),
    ).select(*MART_PAYER_PERFORMANCE_COLUMNS)


def provider_monthly_revenue(fct_claims: DataFrame) -> DataFrame:
    """Per provider and service month: charges, collections, volumes, rates and days in receivables."""
    paid_clean = F.col("is_paid") & ~F.col("has_denial_history")
    # A provider has few lines in a month, so adding them up before they move would not make them fewer.
    group = ("provider_key", "revenue_month")
    g = _ids_once(_monthly_lines(fct_claims, *group), group, CLAIM_LINE_IDS).groupBy(*group).agg(
        _sum_money("billed_amount").alias("gross_charges"),
        _sum_money("paid_amount").alias("net_collections"),
        _sum_money("allowed_amount").alias("total_allowed"),
        _sum_money("adjustment_amount").alias("contractual_adjustments"),
        _sum_money("denied_amount").alias("denial_write_offs"),
        _sum_money("patient_responsibility").alias("patient_revenue"),
        F.count("claim_id").alias("claim_volume"),
        F.count("claim_line_id").alias("line_item_volume"),
        _count_if(F.col("is_denied")).alias("_denied_rows"),
        _count_if(paid_clean).alias("_first_pass_rows"),
        _count_if(paid_clean & (F.col("days_to_first_payment") <= 30)).alias("_clean_rows"),
        decimal_mean("days_to_first_payment", 1).alias("avg_days_in_ar"),
    )
    volume = F.col("claim_volume")
    per_claim = F.round(F.col("net_collections").cast("decimal(20,2)") / volume.cast("decimal(20,0)"), 2)
    return g.select(
        unpacked_key("provider_key").alias("provider_key"), "revenue_month", "gross_charges", "net_collections", "total_allowed",
        "contractual_adjustments", "denial_write_offs", "patient_revenue", "claim_volume", "line_item_volume",
        pct("net_collections", "gross_charges").alias("gross_collection_rate"),
        pct("net_collections", "total_allowed").alias("net_collection_rate"),
        F.when(volume > 0, per_claim).otherwise(F.lit(0)).cast(MONEY).alias("avg_revenue_per_claim"),
        pct("_denied_rows", volume, scale=0).alias("denial_rate"),
        pct("_first_pass_rows", volume, scale=0).alias("first_pass_resolution_rate"),
        pct("_clean_rows", volume, scale=0).alias("clean_claim_rate"),
        "avg_days_in_ar",
    )


def provider_ar_summary(fct_aging: DataFrame) -> DataFrame:
    """Per provider (NULL included): open balance pivoted into five buckets, total, at-risk rows, mean age."""
    bal = F.col("outstanding_balance")
    pos = F.col("aging_bucket_sort")
    zero = F.lit(0)

    def bucket(cond):
        return F.coalesce(F.sum(F.when(cond, bal).otherwise(zero)), zero).cast(MONEY)

    return fct_aging.groupBy("provider_key").agg(
        _sum_money(bal).alias("total_ar_balance"),
        bucket(pos == 1).alias("ar_0_30"),
        bucket(pos == 2).alias("ar_31_60"),
        bucket(pos == 3).alias("ar_61_90"),
        bucket(pos == 4).alias("ar_91_120"),
        bucket(pos >= 5).alias("ar_120_plus"),
        _count_if(F.col("is_at_risk")).alias("at_risk_claims"),
        decimal_mean("days_outstanding", 1).alias("avg_days_outstanding"),
    )


def revenue_health_score(net, first_pass, denial, clean, days) -> F.Column:
    """round(0.25 net + 0.25 first pass + 0.20 (100 - denial) + 0.15 clean + 0.15 speed, 1), not clamped."""
    speed = _points(days, PROVIDER_SPEED_POINTS, PROVIDER_SPEED_FLOOR)

    def w(x):
        return F.lit(x).cast("decimal(3,2)")

    score = (
        w(0.25) * F.col(net) + w(0.25) * F.col(first_pass) + w(0.20) * (F.lit(100) - F.col(denial))
        + w(0.15) * F.col(clean) + w(0.15) * speed
    )
    return F.round(score, 1).cast("decimal(18,1)")


def mart_revenue_kpis(revenue: DataFrame, ar_summary: DataFrame, dim_providers: DataFrame) -> DataFrame:
    """Monthly provider KPIs with the provider's current receivables and a health score.

    Receivables join by equal provider key only, so they repeat on every month
    of a provider and must not be summed across months.
    """
    providers = dim_providers.select("provider_key", "provider_name", "specialty", "specialty_category", "practice_name")
    j = revenue.join(providers, "provider_key", "left").join(ar_summary, "provider_key", "left")
    zero = F.lit(0).cast(MONEY)

    def z(c, typ=MONEY):
        return F.coalesce(F.col(c), F.lit(0).cast(typ)).alias(c)

    over90 = F.coalesce("ar_91_120", zero) + F.coalesce("ar_120_plus", zero)
    return j.select(
        surrogate_key("provider_key", "revenue_month").alias("revenue_kpi_key"),
        "provider_key", "revenue_month", "provider_name", "specialty", "specialty_category", "practice_name",
        *[c for c in revenue.columns if c not in ("provider_key", "revenue_month")],
        z("total_ar_balance"), z("ar_0_30"), z("ar_31_60"), z("ar_61_90"), z("ar_91_120"), z("ar_120_plus"),
        z("at_risk_claims", "bigint"), z("avg_days_outstanding", "decimal(18,1)"),
        pct(over90, F.coalesce("total_ar_balance", zero)).alias("ar_over_90_pct"),
        revenue_health_score(
            "net_collection_rate", "first_pass_resolution_rate", "denial_rate", "clean_claim_rate", "avg_days_in_ar"
        ).alias("revenue_health_score"),
    )
