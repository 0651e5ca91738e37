from decimal import Decimal

from claimwise.operators import quality
from claimwise.plans.warehouse import Warehouse
from tests.helpers import D, TS, empty_tables, raw, seeds

T0 = TS(2024, 1, 1)


def faulty(spark):
    t = empty_tables(spark)
    t["claims"] = raw(spark, "claims", [
        {"claim_id": "C1", "claim_line_id": "C1-1", "billed_amount": 100, "claim_status": "paid",
         "service_date": D(2024, 1, 5), "submission_date": D(2024, 1, 3), "_loaded_at": T0},
        {"claim_id": "C1", "claim_line_id": "C1-2", "billed_amount": 100, "claim_status": "accepted",
         "service_date": D(2024, 1, 1), "submission_date": D(2024, 1, 3), "_loaded_at": T0},
        {"claim_id": "C2", "claim_line_id": None, "billed_amount": -5, "claim_status": "void",
         "service_date": D(2024, 1, 1), "submission_date": D(2024, 1, 3), "_loaded_at": T0},
        {"claim_id": "C3", "claim_line_id": "C3-1", "billed_amount": 100, "claim_status": "denied",
         "service_date": D(2024, 1, 1), "submission_date": D(2024, 1, 3), "_loaded_at": T0},
        {"claim_id": None, "claim_line_id": "X", "billed_amount": 1, "_loaded_at": T0},
        {"claim_id": "C5", "claim_line_id": "C5-1", "billed_amount": 40, "claim_status": "accepted",
         "service_date": D(2024, 1, 1), "submission_date": D(2024, 1, 3), "_loaded_at": T0},
        {"claim_id": "C5", "claim_line_id": "C5-2", "billed_amount": 60, "claim_status": "paid",
         "service_date": D(2024, 1, 1), "submission_date": D(2024, 1, 3), "_loaded_at": T0},
    ])
    t["payments"] = raw(spark, "payments", [
        {"payment_id": "P1", "claim_id": "C1", "paid_amount": Decimal("105.01"), "payment_method": "wire",
         "_loaded_at": T0},
        {"payment_id": "P1", "claim_id": "C1", "paid_amount": Decimal("105.01"), "payment_method": "wire",
         "_loaded_at": T0},
    ])
    t["denials"] = raw(spark, "denials", [
        {"denial_id": "N1", "claim_id": "C1", "denial_date": D(2024, 1, 1), "denied_amount": -1,
         "appeal_status": "maybe", "_loaded_at": T0},
    ])
    return Warehouse(spark, t, seeds=seeds(spark))


def test_each_check_catches_its_planted_fault(spark):
    wh = faulty(spark)
    over = quality.check_overpayment(wh.fct_claims).collect()
    assert {(r.claim_line_id, r.overpayment_pct) for r in over} == {("C1-1", Decimal("5.01")), ("C1-2", Decimal("5.01"))}
    svc = quality.check_service_before_submission(wh.fct_claims).collect()
    assert [(r.claim_line_id, r.days_diff) for r in svc] == [("C1-1", -2)]
    den = quality.check_denial_after_submission(wh.fct_denials).collect()
    assert sorted((r.claim_line_id, r.days_diff) for r in den) == [("C1-1", -2), ("C1-2", -2)]
    assert [r.claim_id for r in quality.check_denied_have_denials(wh.fct_claims, wh.fct_denials).collect()] == ["C3"]
    pairs = quality.check_aging_only_open(wh.fct_aging, wh.fct_claims).collect()
    assert [(r.claim_line_id, r.matched_line_id) for r in pairs] == [("C5-1", "C5-2")]
    nn = quality.not_null_report(wh.raw, wh.staged()).collect()
    assert ("claims", "claim_id", None) in {(r.table_name, r.column_name, r.row_ref) for r in nn}
    assert ("stg_claims", "claim_line_id", "C2") in {(r.table_name, r.column_name, r.row_ref) for r in nn}
    uq = {(r.table_name, r.value, r.occurrences) for r in quality.unique_report(wh.raw, wh.staged()).collect()}
    assert ("claims", "C1", 2) in uq and ("stg_payments", "P1", 2) in uq
    av = {(r.column_name, r.value) for r in quality.accepted_values_report(wh.staged()).collect()}
    assert av == {("claim_status", "void"), ("payment_method", "wire"), ("appeal_status", "maybe")}
    bt = {(r.column_name, r.row_ref) for r in quality.between_report(wh.staged()).collect()}
    assert bt == {("billed_amount", None), ("denied_amount", "N1")}


def test_rule_run_has_one_row_per_rule_and_counts(spark):
    wh = faulty(spark)
    tables = {**wh.raw, "stg_claims": wh.stg_claims, "stg_payments": wh.stg_payments}
    rules = [r for r in quality.default_rules() if r.table in tables]
    res = {(r.table_name, r.rule): (r.failures, r.status) for r in quality.run_rules(tables, rules).collect()}
    assert len(res) == len(rules)
    assert res[("claims", "not_null(claim_id)")] == (1, "fail")
    assert res[("claims", "unique(claim_id)")] == (2, "fail")
    assert res[("stg_claims", "accepted_values(claim_status)")] == (1, "fail")
    assert res[("stg_claims", "between(billed_amount,0,999999)")] == (1, "fail")
    assert res[("patients", "not_null(patient_id)")] == (0, "pass")


def test_full_rule_set_size():
    assert len(quality.default_rules()) + 5 == 86


def test_freshness_statuses(spark):
    import datetime as dt

    t = {"a": spark.createDataFrame([(TS(2024, 1, 1, 0, 0),)], "_loaded_at timestamp_ntz"),
         "b": spark.createDataFrame([(TS(2023, 12, 30, 12, 0),)], "_loaded_at timestamp_ntz"),
         "c": spark.createDataFrame([], "_loaded_at timestamp_ntz"),
         "d": spark.createDataFrame([(TS(2024, 1, 2),)], "_loaded_at timestamp_ntz")}
    got = {r.source_table: (r.age_hours, r.status) for r in quality.source_freshness(t, dt.datetime(2024, 1, 1, 12)).collect()}
    assert got == {"a": (12.0, "pass"), "b": (48.0, "warn"), "c": (None, "error"), "d": (-12.0, "pass")}
