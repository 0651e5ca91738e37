"""The Spark jobs agree row for row with independent DuckDB SQL over the same Parquet tables."""

from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from claimwise.operators import reference_sql as R
from claimwise.plans import jobs

TABLES = ("claims", "payments", "denials", "patients", "providers", "payers", "procedure_codes", "denial_reason_codes", "payer_contracts")


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def duck(medium):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{medium}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job, sql", [
    ("claim_payment_rollup", R.CLAIM_PAYMENT_ROLLUP_SQL),
    ("claim_denial_rollup", R.CLAIM_DENIAL_ROLLUP_SQL),
    ("fct_claims", R.FCT_CLAIMS_SQL),
    ("payer_monthly_metrics", R.PAYER_MONTHLY_METRICS_SQL),
    ("aging_distribution", R.AGING_DISTRIBUTION_SQL),
    ("source_row_counts", R.SOURCE_ROW_COUNTS_SQL),
    ("check_overpayment", R.CHECK_OVERPAYMENT_SQL),
    ("fct_denials", R.FCT_DENIALS_SQL),
    ("dim_payers", R.DIM_PAYERS_SQL),
    ("fct_payments", R.FCT_PAYMENTS_SQL),
    ("mart_denial_summary", R.MART_DENIAL_SUMMARY_SQL),
    ("mart_payer_performance", R.MART_PAYER_PERFORMANCE_SQL),
    ("provider_monthly_revenue", R.PROVIDER_MONTHLY_REVENUE_SQL),
    ("provider_ar_summary", R.PROVIDER_AR_SUMMARY_SQL),
    ("mart_revenue_kpis", R.MART_REVENUE_KPIS_SQL),
    ("stg_claims", R.STG_CLAIMS_SQL),
    ("stg_payments", R.STG_PAYMENTS_SQL),
    ("stg_denials", R.STG_DENIALS_SQL),
    ("stg_patients", R.STG_PATIENTS_SQL),
    ("stg_procedures", R.STG_PROCEDURES_SQL),
    ("dim_patients", R.DIM_PATIENTS_SQL),
    ("revenue_trend", R.REVENUE_TREND_SQL),
    ("check_service_before_submission", R.CHECK_SERVICE_BEFORE_SUBMISSION_SQL),
    ("check_denied_have_denials", R.CHECK_DENIED_HAVE_DENIALS_SQL),
    ("current_versions", R.CURRENT_VERSIONS_SQL),
    ("fct_aging", R.FCT_AGING_SQL),
    ("dim_providers", R.DIM_PROVIDERS_SQL),
    ("dim_procedures", R.DIM_PROCEDURES_SQL),
    ("payment_method_mix", R.PAYMENT_METHOD_MIX_SQL),
    ("payer_scorecard", R.PAYER_SCORECARD_SQL),
    ("provider_leaderboard", R.PROVIDER_LEADERBOARD_SQL),
    ("denials_by_category_month", R.DENIALS_BY_CATEGORY_MONTH_SQL),
    ("claim_status_history", R.CLAIM_STATUS_HISTORY_SQL),
    ("late_arrival_profile", R.LATE_ARRIVAL_PROFILE_SQL),
    ("coverage_gap_claims", R.COVERAGE_GAP_CLAIMS_SQL),
    ("payer_mismatch_claims", R.PAYER_MISMATCH_CLAIMS_SQL),
    ("payer_billing_rollup", R.PAYER_BILLING_ROLLUP_SQL),
    ("ar_rollforward_monthly", R.AR_ROLLFORWARD_MONTHLY_SQL),
    ("contract_rate_at_payment", R.CONTRACT_RATE_AT_PAYMENT_SQL),
    ("appeal_outcome_by_reason", R.APPEAL_OUTCOME_BY_REASON_SQL),
    ("denial_category_by_code", R.DENIAL_CATEGORY_BY_CODE_SQL),
    ("check_denial_after_submission", R.CHECK_DENIAL_AFTER_SUBMISSION_SQL),
    ("check_aging_only_open", R.CHECK_AGING_ONLY_OPEN_SQL),
    ("top_denial_reasons_per_payer", R.TOP_DENIAL_REASONS_PER_PAYER_SQL),
    ("check_not_null", R.CHECK_NOT_NULL_SQL),
    ("check_accepted_values", R.CHECK_ACCEPTED_VALUES_SQL),
    ("check_between", R.CHECK_BETWEEN_SQL),
    ("duplicate_payment_detection", R.DUPLICATE_PAYMENT_DETECTION_SQL),
    ("new_rows_since_mark", R.NEW_ROWS_SINCE_MARK_SQL),
    ("check_unique", R.CHECK_UNIQUE_SQL),
    ("source_freshness", R.SOURCE_FRESHNESS_SQL),
    ("raw_source_load", R.RAW_SOURCE_LOAD_SQL),
    ("lookup_seed_load", R.LOOKUP_SEED_LOAD_SQL),
    ("filter_segments", R.FILTER_SEGMENTS_SQL),
    ("payer_score_bands", R.PAYER_SCORE_BANDS_SQL),
    ("filter_options", R.FILTER_OPTIONS_SQL),
    ("procedure_reimbursement", R.PROCEDURE_REIMBURSEMENT_SQL),
    ("secondary_billing_worklist", R.SECONDARY_BILLING_WORKLIST_SQL),
    ("month_close_restatement", R.MONTH_CLOSE_RESTATEMENT_SQL),
])
def test_job_matches_reference_sql(spark, medium, duck, job, sql):
    got = getattr(jobs, job)(spark, medium)
    want = duck.execute(sql)
    names = [d[0] for d in want.description]
    assert names == got.columns
    g, w = bag(got.collect()), bag(want.fetchall())
    assert sum(g.values()) == sum(w.values())
    assert g == w, list((g - w).items())[:3]
