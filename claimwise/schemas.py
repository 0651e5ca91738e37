"""Declared column contracts of the raw feeds and the reference lookups.

Types are never inferred: ids, codes, ZIPs and cheque numbers are text so that
leading zeros survive, money keeps six places until staging rounds it, and load
times are timestamps without a time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_RAW = T.DecimalType(28, 6)
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 2)
DAYS_AVG = T.DecimalType(18, 1)
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "claims": _schema(
        ("claim_id", STR), ("claim_line_id", STR), ("patient_id", STR), ("provider_id", STR),
        ("payer_id", STR), ("procedure_code", STR), ("diagnosis_code_primary", STR),
        ("diagnosis_code_secondary", STR), ("service_date", DATE), ("submission_date", DATE),
        ("billed_amount", MONEY_RAW), ("claim_status", STR), ("place_of_service_code", STR),
        ("_loaded_at", TS),
    ),
    "payments": _schema(
        ("payment_id", STR), ("claim_id", STR), ("payer_id", STR), ("payment_date", DATE),
        ("paid_amount", MONEY_RAW), ("allowed_amount", MONEY_RAW), ("adjustment_amount", MONEY_RAW),
        ("patient_responsibility", MONEY_RAW), ("payment_method", STR), ("check_eft_number", STR),
        ("_loaded_at", TS),
    ),
    "denials": _schema(
        ("denial_id", STR), ("claim_id", STR), ("denial_date", DATE), ("denial_reason_code", STR),
        ("remark_code", STR), ("denied_amount", MONEY_RAW), ("appeal_status", STR),
        ("appeal_date", DATE), ("appeal_resolution_date", DATE), ("_loaded_at", TS),
    ),
    "patients": _schema(
        ("patient_id", STR), ("date_of_birth", DATE), ("gender", STR), ("zip_code", STR),
        ("primary_payer_id", STR), ("secondary_payer_id", STR), ("coverage_start_date", DATE),
        ("coverage_end_date", DATE), ("_loaded_at", TS),
    ),
    "providers": _schema(
        ("provider_id", STR), ("npi", STR), ("provider_name", STR), ("provider_type", STR),
        ("specialty", STR), ("tax_id", STR), ("practice_name", STR), ("practice_state", STR),
        ("is_active", BOOL), ("_loaded_at", TS),
    ),
    "payers": _schema(
        ("payer_id", STR), ("payer_name", STR), ("plan_type", STR), ("payer_category", STR),
        ("contract_effective_date", DATE), ("contract_end_date", DATE),
        ("contracted_rate_pct", MONEY_RAW), ("_loaded_at", TS),
    ),
    "procedure_codes": _schema(
        ("procedure_code", STR), ("procedure_description", STR), ("procedure_category", STR),
        ("code_type", STR), ("standard_charge", MONEY_RAW), ("rvu_work", MONEY_RAW),
        ("rvu_practice", MONEY_RAW), ("rvu_malpractice", MONEY_RAW), ("_loaded_at", TS),
    ),
}

# Money from patients: a ledger of its own, apart from the seven feeds that make up the warehouse.
LEDGER_SCHEMAS: dict[str, T.StructType] = {
    "patient_payments": _schema(
        ("receipt_id", STR), ("claim_id", STR), ("patient_id", STR), ("receipt_date", DATE),
        ("received_amount", MONEY_RAW), ("receipt_method", STR), ("_loaded_at", TS),
    ),
}

SEED_SCHEMAS: dict[str, T.StructType] = {
    "denial_reason_codes": _schema(
        ("denial_code", STR), ("denial_description", STR), ("denial_category", STR),
    ),
    "payer_contracts": _schema(
        ("payer_id", STR), ("payer_name", STR), ("plan_type", STR),
        ("contract_rate_pct", T.DecimalType(5, 2)), ("effective_date", DATE), ("termination_date", DATE),
    ),
}

# Optional text columns where an empty string means "no value" when a feed arrives as text.
EMPTY_AS_NULL: dict[str, tuple[str, ...]] = {
    "claims": ("diagnosis_code_secondary",),
    "denials": ("remark_code",),
    "payments": ("check_eft_number",),
    "patients": ("secondary_payer_id", "coverage_end_date"),
    "payers": ("contract_end_date",),
}

# Natural key of every feed: the columns that identify one record across loads.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "claims": ("claim_id", "claim_line_id"),
    "payments": ("payment_id",),
    "denials": ("denial_id",),
    "patients": ("patient_id",),
    "providers": ("provider_id",),
    "payers": ("payer_id",),
    "procedure_codes": ("procedure_code",),
}
