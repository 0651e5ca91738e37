"""Dimensions: the current version of each master record with a surrogate key and derived tiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.config import DEFAULT_AS_OF
from claimwise.functions.columns import calendar_diff, date_lit, flag, surrogate_key, tier
from claimwise.operators.versions import latest_by_key

# Specialty names (exact, case-sensitive) of each provider specialty group; anything else is 'Other'.
SPECIALTY_GROUPS: dict[str, tuple[str, ...]] = {
    "Primary Care": ("Family Medicine", "Internal Medicine", "Pediatrics", "General Practice"),
    "Specialty": (
        "Cardiology", "Orthopedics", "Neurology", "Oncology", "Gastroenterology",
        "Pulmonology", "Endocrinology", "Rheumatology", "Nephrology", "Dermatology",
    ),
    "Surgical": ("General Surgery", "Orthopedic Surgery", "Cardiovascular Surgery", "Neurosurgery"),
    "Emergency": ("Emergency Medicine", "Urgent Care"),
    "Ancillary": ("Radiology", "Pathology", "Anesthesiology"),
}

# Contracted rate (percent of billed) at which each reimbursement tier starts.
REIMBURSEMENT_TIERS = ((80, "tier_1_high"), (60, "tier_2_medium"), (40, "tier_3_low"))
# Standard charge at which each procedure cost tier starts.
COST_TIERS = ((5000, "high_cost"), (1000, "medium_cost"), (250, "low_cost"))
# Total RVU at which each procedure complexity tier starts.
RVU_TIERS = ((10, "high_complexity"), (5, "medium_complexity"), (1, "low_complexity"))


def specialty_category(specialty) -> F.Column:
    c = F.col(specialty) if isinstance(specialty, str) else specialty
    expr = None
    for group, names in SPECIALTY_GROUPS.items():
        cond = c.isin(list(names))
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit("Other"))


def dim_providers(stg_providers: DataFrame) -> DataFrame:
    cur = latest_by_key(stg_providers, "provider_id")
    return cur.select(
        surrogate_key("provider_id").alias("provider_key"),
        "provider_id", "npi", "provider_name", "provider_type", "specialty",
        specialty_category("specialty").alias("specialty_category"),
        "practice_name", "practice_state", "is_active",
    )


def dim_payers(stg_payers: DataFrame) -> DataFrame:
    cur = latest_by_key(stg_payers, "payer_id")
    return cur.select(
        surrogate_key("payer_id").alias("payer_key"),
        "payer_id", "payer_name", "plan_type", "payer_category",
        "contract_effective_date", "contract_end_date", "contracted_rate_pct", "is_contract_active",
        tier("contracted_rate_pct", REIMBURSEMENT_TIERS, "tier_4_minimal").alias("reimbursement_tier"),
        flag(F.col("payer_category") == F.lit("government")).alias("is_government_payer"),
    )


def dim_patients(stg_patients: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    cur = latest_by_key(stg_patients, "patient_id")
    end = F.coalesce(F.col("coverage_end_date"), date_lit(as_of))
    return cur.select(
        surrogate_key("patient_id").alias("patient_key"),
        "patient_id", "date_of_birth", "gender", "zip_code", "age_group",
        "primary_payer_id", "secondary_payer_id", "coverage_start_date", "coverage_end_date",
        "has_active_coverage",
        F.col("secondary_payer_id").isNotNull().alias("has_secondary_insurance"),
        calendar_diff(F.col("coverage_start_date"), end, "month").cast("int").alias("coverage_duration_months"),
    )


def dim_procedures(stg_procedures: DataFrame) -> DataFrame:
    cur = latest_by_key(stg_procedures, "procedure_code")
    return cur.select(
        surrogate_key("procedure_code").alias("procedure_key"),
        "procedure_code", "procedure_description", "procedure_category", "code_type",
        "standard_charge", "rvu_work", "rvu_practice", "rvu_malpractice", "rvu_total",
        tier("standard_charge", COST_TIERS, "minimal_cost").alias("cost_tier"),
        tier("rvu_total", RVU_TIERS, "minimal_complexity").alias("rvu_complexity_tier"),
    )
