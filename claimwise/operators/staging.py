"""Staging: clean each conformed raw feed into a typed view.

Every function drops rows whose id is NULL, normalises text (case and outer
spaces), rounds money to cents and passes ``_loaded_at`` through.  None
removes duplicates: re-sent versions stay until :mod:`claimwise.operators.versions`
reduces them.  All are narrow projections, so Catalyst fuses them into the
scan and pushes filters to Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.config import DEFAULT_AS_OF
from claimwise.functions.columns import clean_lower, clean_upper, date_lit, flag, money


def stg_claims(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("claim_id").isNotNull()).select(
        "claim_id", "claim_line_id", "patient_id", "provider_id", "payer_id",
        clean_upper("procedure_code").alias("procedure_code"),
        clean_upper("diagnosis_code_primary").alias("diagnosis_code_primary"),
        F.coalesce(clean_upper("diagnosis_code_secondary"), F.lit("")).alias("diagnosis_code_secondary"),
        "service_date", "submission_date",
        money("billed_amount").alias("billed_amount"),
        clean_lower("claim_status").alias("claim_status"),
        "place_of_service_code", "_loaded_at",
    )


def stg_denials(raw: DataFrame) -> DataFrame:
    status = clean_lower("appeal_status")
    return raw.where(F.col("denial_id").isNotNull()).select(
        "denial_id", "claim_id", "denial_date",
        clean_upper("denial_reason_code").alias("denial_reason_code"),
        F.coalesce(clean_upper("remark_code"), F.lit("")).alias("remark_code"),
        money("denied_amount").alias("denied_amount"),
        F.coalesce(status, F.lit("none")).alias("appeal_status"),
        "appeal_date", "appeal_resolution_date",
        flag(F.col("appeal_status").isNotNull() & (status != F.lit("none"))).alias("is_appealed"),
        flag(status == F.lit("overturned")).alias("is_appeal_overturned"),
        "_loaded_at",
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("payment_id").isNotNull()).select(
        "payment_id", "claim_id", "payer_id", "payment_date",
        money("paid_amount").alias("paid_amount"),
        money("allowed_amount").alias("allowed_amount"),
        money("adjustment_amount").alias("adjustment_amount"),
        money("patient_responsibility").alias("patient_responsibility"),
        clean_lower("payment_method").alias("payment_method"),
        "check_eft_number",
        money(F.col("paid_amount") + F.col("patient_responsibility")).alias("total_expected_collection"),
        "_loaded_at",
    )


def stg_providers(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("provider_id").isNotNull()).select(
        "provider_id", "npi",
        F.trim("provider_name").alias("provider_name"),
        clean_lower("provider_type").alias("provider_type"),
        F.trim("specialty").alias("specialty"),
        "tax_id",
        F.trim("practice_name").alias("practice_name"),
        clean_upper("practice_state").alias("practice_state"),
        "is_active", "_loaded_at",
    )


def stg_payers(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    end = F.col("contract_end_date")
    return raw.where(F.col("payer_id").isNotNull()).select(
        "payer_id",
        F.trim("payer_name").alias("payer_name"),
        clean_lower("plan_type").alias("plan_type"),
        clean_lower("payer_category").alias("payer_category"),
        "contract_effective_date", "contract_end_date",
        money("contracted_rate_pct").alias("contracted_rate_pct"),
        flag(end.isNull() | (end >= date_lit(as_of))).alias("is_contract_active"),
        "_loaded_at",
    )


def age_group(birth_date, as_of: dt.date) -> F.Column:
    """Calendar years crossed since birth, banded: pediatric, 18-39, 40-64, 65+ (NULL birth date: 65+)."""
    years = F.year(date_lit(as_of)) - F.year(birth_date)
    return (
        F.when(years < 18, F.lit("pediatric"))
        .when(years < 40, F.lit("18-39"))
        .when(years < 65, F.lit("40-64"))
        .otherwise(F.lit("65+"))
    )


def stg_patients(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    end = F.col("coverage_end_date")
    return raw.where(F.col("patient_id").isNotNull()).select(
        "patient_id", "date_of_birth",
        clean_lower("gender").alias("gender"),
        "zip_code", "primary_payer_id", "secondary_payer_id",
        "coverage_start_date", "coverage_end_date",
        age_group(F.col("date_of_birth"), as_of).alias("age_group"),
        flag(end.isNull() | (end >= date_lit(as_of))).alias("has_active_coverage"),
        "_loaded_at",
    )


def stg_procedures(raw: DataFrame) -> DataFrame:
    zero = F.lit(0)
    w, p, m = (F.coalesce(F.col(c), zero) for c in ("rvu_work", "rvu_practice", "rvu_malpractice"))
    return raw.where(F.col("procedure_code").isNotNull()).select(
        clean_upper("procedure_code").alias("procedure_code"),
        F.trim("procedure_description").alias("procedure_description"),
        clean_lower("procedure_category").alias("procedure_category"),
        clean_lower("code_type").alias("code_type"),
        money("standard_charge").alias("standard_charge"),
        money(w).alias("rvu_work"),
        money(p).alias("rvu_practice"),
        money(m).alias("rvu_malpractice"),
        money(w + p + m).alias("rvu_total"),
        "_loaded_at",
    )


def stg_patient_payments(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("receipt_id").isNotNull()).select(
        "receipt_id", "claim_id", "patient_id", "receipt_date",
        money("received_amount").alias("received_amount"),
        clean_lower("receipt_method").alias("receipt_method"), "_loaded_at",
    )
