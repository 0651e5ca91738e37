"""Facts: claim lines, denials and payments with their claim context, plus the aging snapshot.

Payments and denials are rolled up per claim *before* they meet the claim
lines, which keeps the join one-to-one per line and stops payments x denials
fan-out; both rollups are partitioned by ``claim_id`` and join the lines
before any dimension lookup reshuffles them.  Small lookups (payers, procedure codes, reason codes) are
broadcast after a row-count check; patients and providers grow with the data
and are joined by shuffle unless they are proven small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.config import BROADCAST_ROW_LIMIT, DEFAULT_AGING_EDGES, DEFAULT_AS_OF, validate_aging_edges
from claimwise.functions.aging import aging_bucket_label, aging_bucket_sort
from claimwise.functions.columns import (
    MONEY, date_lit, days_between, flag, packed_key, pct, surrogate_key, tier, unpacked_key,
)
from claimwise.operators.joins import broadcast_if_bounded, lookup_join
from claimwise.operators.versions import latest_versions

DENIAL_IMPACT_TIERS = ((10000, "critical"), (5000, "high"), (1000, "medium"))
CLAIM_LINE_KEY = ("claim_id", "claim_line_id")


def current_claim_lines(stg_claims: DataFrame, together: str | None = None) -> DataFrame:
    """Latest version of each claim line.

    With ``together="claim_id"`` the lines of a claim end up side by side, so
    joins and groupings by claim don't move them again.  Either way, however
    many copies one line has, they collapse before they meet in one task.
    """
    return latest_versions(stg_claims, list(CLAIM_LINE_KEY), together=together)


def current_payments(stg_payments: DataFrame) -> DataFrame:
    return latest_versions(stg_payments, ["payment_id"])


def current_denials(stg_denials: DataFrame) -> DataFrame:
    return latest_versions(stg_denials, ["denial_id"])


def claim_payment_rollup(payments: DataFrame) -> DataFrame:
    """Per claim (NULL claim included): payment totals, first and last payment date, count."""
    return payments.groupBy("claim_id").agg(
        F.sum("paid_amount").cast(MONEY).alias("total_paid_amount"),
        F.sum("allowed_amount").cast(MONEY).alias("total_allowed_amount"),
        F.sum("adjustment_amount").cast(MONEY).alias("total_adjustment_amount"),
        F.sum("patient_responsibility").cast(MONEY).alias("total_patient_responsibility"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def claim_denial_rollup(denials: DataFrame) -> DataFrame:
    """Per claim (NULL claim included): denial count and total, any appeal, any overturn, first denial."""
    return denials.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("denial_count"),
        F.sum("denied_amount").cast(MONEY).alias("total_denied_amount"),
        F.bool_or("is_appealed").alias("has_appeal"),
        F.bool_or("is_appeal_overturned").alias("has_successful_appeal"),
        F.min("denial_date").alias("first_denial_date"),
    )


def _key_lookup(dim: DataFrame, id_col: str, key_col: str, fact_col: str | None = None) -> DataFrame:
    fact_col = fact_col or id_col
    return dim.select(F.col(id_col).alias(fact_col), key_col)


def attach_dimension_keys(
    lines: DataFrame,
    dim_patients: DataFrame,
    dim_providers: DataFrame,
    dim_payers: DataFrame,
    dim_procedures: DataFrame,
    hot_providers=None,
    broadcast_rows: int = BROADCAST_ROW_LIMIT,
    all_lines: DataFrame | None = None,
) -> DataFrame:
    """Add patient, provider, payer and procedure keys by exact id; unmatched ids give NULL keys.

    Each lookup is broadcast when a row count proves it small.  For a larger
    one, the ids of ``all_lines`` (at least those of ``lines``) that it lacks are
    broadcast if they are few, and the keys of the others follow from their ids,
    so the lines stay where they are.  Otherwise it
    is a shuffled join; for the provider lookup, ids in ``hot_providers`` (a
    list, or a function giving one, called only when the lookup is large; a
    few organisations carry a large share of all lines) are salted so their
    lines spread over many tasks.
    """
    out = lines
    for dim, id_col, key_col, hot in (
        (dim_payers, "payer_id", "payer_key", None),
        (dim_procedures, "procedure_code", "procedure_key", None),
        (dim_patients, "patient_id", "patient_key", None),
        (dim_providers, "provider_id", "provider_key", hot_providers),
    ):
        lookup = _key_lookup(dim, id_col, key_col)
        if all_lines is not None and broadcast_rows and broadcast_if_bounded(lookup, broadcast_rows) is lookup:
            unknown = all_lines.select(id_col).distinct().join(lookup, id_col, "left_anti").select(
                id_col, F.lit(True).alias("_unknown"))
            few = broadcast_if_bounded(unknown, broadcast_rows)
            if few is not unknown:
                known = F.col(id_col).isNotNull() & F.col("_unknown").isNull()
                out = out.join(few, id_col, "left").withColumn(key_col, F.when(known, surrogate_key(id_col))).drop("_unknown")
                continue
        out = lookup_join(out, lookup, id_col, hot, ["claim_id", "claim_line_id"], max_rows=broadcast_rows)
    return out


def fct_claims(
    lines: DataFrame,
    payment_rollup: DataFrame,
    denial_rollup: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    add_keys=None,
) -> DataFrame:
    """Claim-line fact: every line carries its whole claim's payment and denial totals.

    The rollups join first, while the lines are still partitioned by
    ``claim_id`` (no shuffle of the lines); ``add_keys`` then attaches the
    dimension keys (pass lines that already carry keys and no ``add_keys`` to
    skip that step).
    """
    j = lines.join(payment_rollup, "claim_id", "left").join(denial_rollup, "claim_id", "left")
    if add_keys is not None:
        j = add_keys(j)
    zero = F.lit(0).cast(MONEY)
    paid = F.coalesce("total_paid_amount", zero)
    allowed = F.coalesce("total_allowed_amount", zero)
    status = F.col("claim_status")
    denial_count = F.coalesce("denial_count", F.lit(0).cast("bigint"))
    return j.select(
        surrogate_key("claim_id", "claim_line_id").alias("claim_key"),
        "claim_id", "claim_line_id", "patient_key", "provider_key", "payer_key", "procedure_key",
        "service_date", "submission_date", "procedure_code", "diagnosis_code_primary",
        "diagnosis_code_secondary", "claim_status", "place_of_service_code", "billed_amount",
        paid.alias("paid_amount"),
        allowed.alias("allowed_amount"),
        F.coalesce("total_adjustment_amount", zero).alias("adjustment_amount"),
        F.coalesce("total_patient_responsibility", zero).alias("patient_responsibility"),
        F.coalesce("payment_count", F.lit(0).cast("bigint")).alias("payment_count"),
        F.coalesce("total_denied_amount", zero).alias("denied_amount"),
        denial_count.alias("denial_count"),
        flag(F.col("has_appeal")).alias("has_appeal"),
        flag(F.col("has_successful_appeal")).alias("has_successful_appeal"),
        (F.col("billed_amount") - paid).cast(MONEY).alias("outstanding_balance"),
        pct(paid, "billed_amount").alias("collection_rate_pct"),
        pct(allowed, "billed_amount").alias("allowed_rate_pct"),
        "first_payment_date", "last_payment_date", "first_denial_date",
        days_between("submission_date", F.coalesce(F.col("first_payment_date"), date_lit(as_of)))
        .alias("days_to_first_payment"),
        days_between("service_date", "submission_date").alias("days_service_to_submission"),
        flag(status == "denied").alias("is_denied"),
        flag(status == "paid").alias("is_paid"),
        flag(status == "submitted").alias("is_pending"),
        (denial_count > 0).alias("has_denial_history"),
        "_loaded_at",
    )


def fct_denials(
    denials: DataFrame, lines: DataFrame, reason_codes: DataFrame, keep_loaded_at: bool = False, add_keys=None
) -> DataFrame:
    """Denial fact: each current denial once per current line of its claim (once with NULLs if none).

    ``lines`` carry their dimension keys, or ``add_keys`` attaches them to the
    lines of denied claims alone.
    ``keep_loaded_at`` also keeps the denial's load time, which an incrementally merged table needs.
    """
    keys = ("patient_key", "provider_key", "payer_key", "procedure_key")
    ids = ("patient_id", "provider_id", "payer_id", "procedure_code")
    claim_ctx = lines.select(
        "claim_id", "claim_line_id", *(ids if add_keys else [packed_key(k).alias(k) for k in keys]),
        "service_date", "submission_date", "billed_amount",
    )
    codes = broadcast_if_bounded(
        reason_codes.select(F.col("denial_code").alias("denial_reason_code"), "denial_description", "denial_category")
    )
    j = denials.join(claim_ctx, "claim_id", "left").join(codes, "denial_reason_code", "left")
    j = add_keys(j) if add_keys else j.withColumns({k: unpacked_key(k) for k in keys})
    return j.select(
        "denial_id", "claim_id", "claim_line_id", "patient_key", "provider_key", "payer_key", "procedure_key",
        "denial_date", "denial_reason_code",
        F.coalesce("denial_description", F.lit("Unknown")).alias("denial_description"),
        F.coalesce("denial_category", F.lit("Uncategorized")).alias("denial_category"),
        "remark_code", "denied_amount", "appeal_status", "appeal_date", "appeal_resolution_date",
        "is_appealed", "is_appeal_overturned", "service_date", "submission_date", "billed_amount",
        days_between("submission_date", "denial_date").alias("days_submission_to_denial"),
        days_between("denial_date", "appeal_date").alias("days_denial_to_appeal"),
        days_between("appeal_date", "appeal_resolution_date").alias("days_appeal_to_resolution"),
        tier("denied_amount", DENIAL_IMPACT_TIERS, "low").alias("denial_impact_tier"),
        *(["_loaded_at"] if keep_loaded_at else []),
    )


def fct_payments(
    payments: DataFrame,
    keyed_lines: DataFrame,
    dim_payers: DataFrame,
    keep_payer_id: bool = False,
    keep_loaded_at: bool = False,
) -> DataFrame:
    """Payment fact: each current payment once per current line of its claim (once with NULLs if none).

    ``keep_payer_id`` also keeps the payment's own payer id, for per-payer analytics;
    ``keep_loaded_at`` keeps its load time for incremental merging.
    """
    claim_ctx = keyed_lines.select(
        "claim_id", "claim_line_id", packed_key("provider_key").alias("provider_key"), "service_date", "submission_date",
        "billed_amount",
    )
    payers = broadcast_if_bounded(dim_payers.select("payer_id", "payer_key", "contracted_rate_pct"))
    j = payments.join(claim_ctx, "claim_id", "left").join(payers, "payer_id", "left").withColumn(
        "provider_key", unpacked_key("provider_key"))
    paid, billed, rate = F.col("paid_amount"), F.col("billed_amount"), F.col("contracted_rate_pct")
    ratio = paid.cast("decimal(20,2)") * F.lit(100) / billed.cast("decimal(20,2)")
    variance = F.when((billed > 0) & (rate > 0), F.round(ratio - rate, 2)).cast(MONEY)
    extra = ["payer_id"] if keep_payer_id else []
    return j.select(
        "payment_id", "claim_id", "claim_line_id", *extra, "payer_key", "provider_key", "payment_date",
        "paid_amount", "allowed_amount", "adjustment_amount", "patient_responsibility",
        "total_expected_collection", "payment_method", "check_eft_number",
        "service_date", "submission_date", "billed_amount",
        pct(paid, billed, null_if_numerator_null=True).alias("reimbursement_rate_pct"),
        pct(paid, "allowed_amount", null_if_numerator_null=True).alias("paid_to_allowed_pct"),
        variance.alias("contract_variance_pct"),
        days_between("submission_date", "payment_date").alias("days_to_payment"),
        F.when(paid >= billed, F.lit("full_payment"))
        .when(paid > 0, F.lit("partial_payment"))
        .otherwise(F.lit("zero_payment"))
        .alias("payment_classification"),
        *(["_loaded_at"] if keep_loaded_at else []),
    )


def fct_aging(
    fct_claims_df: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    edges: Sequence[int] = DEFAULT_AGING_EDGES,
) -> DataFrame:
    """Open receivables (not paid, not denied, balance > 0) with age, bucket and collection risk."""
    edges = validate_aging_edges(edges)
    open_lines = fct_claims_df.where(
        ~F.col("is_paid") & ~F.col("is_denied") & (F.col("outstanding_balance") > 0)
    )
    d = days_between("submission_date", date_lit(as_of))
    aged = open_lines.withColumn("days_outstanding", d)
    days = F.col("days_outstanding")
    risk = (
        F.when((days > edges[-1]) & (F.col("outstanding_balance") > 5000), F.lit("critical"))
        .when(days > edges[-2], F.lit("high"))
        .when(days > edges[0], F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    return aged.select(
        "claim_id", "claim_line_id", "patient_key", "provider_key", "payer_key", "procedure_key",
        "service_date", "submission_date", "billed_amount", "paid_amount", "outstanding_balance",
        "days_outstanding",
        aging_bucket_label(days, edges).alias("aging_bucket"),
        aging_bucket_sort(days, edges).alias("aging_bucket_sort"),
        flag(days > edges[-1]).alias("is_at_risk"),
        risk.alias("collection_risk_level"),
    )
