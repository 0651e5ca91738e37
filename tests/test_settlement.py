"""Split payments, second insurers and restated months; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from claimwise.operators import settlement, staging
from tests.helpers import raw

D, T = dt.date, dt.datetime


def staged(spark, name, rows):
    return getattr(staging, f"stg_{name}")(raw(spark, name, rows))


def test_shares_add_up_to_the_payments(spark):
    lines = staged(spark, "claims", [
        {"claim_id": c, "claim_line_id": n, "billed_amount": b} for c, n, b in [
            ("thirds", "1", 5), ("thirds", "2", 5), ("thirds", None, 5),
            ("refund", "1", 1), ("refund", "2", 2),
            ("free", "1", None), ("free", "2", -4),
            ("unpaid", "1", 7), ("empty", "1", 7),
        ]
    ])
    paid = staged(spark, "payments", [
        {"payment_id": str(i), "claim_id": c, "paid_amount": a}
        for i, (c, a) in enumerate([("thirds", 0.02), ("thirds", 0.03), ("refund", -1), ("free", 0.01), ("empty", None), ("other", 9), (None, 9)])
    ])
    got = {(r.claim_id, r.claim_line_id): (r.is_paid, r.collected) for r in settlement.line_collections(lines, paid).collect()}
    assert got == {
        ("thirds", "1"): (True, Decimal("0.02")), ("thirds", "2"): (True, Decimal("0.02")), ("thirds", None): (True, Decimal("0.01")),
        ("refund", "1"): (True, Decimal("-0.33")), ("refund", "2"): (True, Decimal("-0.67")),
        ("free", "1"): (True, Decimal("0.01")), ("free", "2"): (True, 0), ("unpaid", "1"): (False, 0), ("empty", "1"): (True, 0),
    }


def test_reimbursement_of_odd_groups(spark):
    lines = staged(spark, "claims", [
        {"claim_id": "A", "claim_line_id": "1", "procedure_code": " x1", "payer_id": "P", "billed_amount": 300},
        {"claim_id": "B", "claim_line_id": "1", "procedure_code": "X1", "payer_id": "P", "billed_amount": None},
        {"claim_id": "C", "claim_line_id": "1", "billed_amount": -5},
    ])
    paid = staged(spark, "payments", [{"payment_id": "1", "claim_id": "A", "paid_amount": 100}, {"payment_id": "2", "claim_id": "C", "paid_amount": 3}])
    got = {tuple(r) for r in settlement.procedure_reimbursement(lines, paid).collect()}
    assert got == {("X1", "P", 2, 1, 300, 100, Decimal("33.33")), (None, None, 1, 1, -5, 3, 0)}


def test_second_insurer_is_billed_once(spark):
    patients = staging.stg_patients(raw(spark, "patients", [
        {"patient_id": "two", "secondary_payer_id": "S"}, {"patient_id": "one", "secondary_payer_id": None},
    ]), D(2024, 1, 1))
    lines = staged(spark, "claims", [
        {"claim_id": c, "claim_line_id": n, "patient_id": p, "payer_id": y} for c, n, p, y in [
            ("open", "1", "two", "P"), ("open", "2", "two", None), ("one insurer", "1", "one", "P"), ("unknown", "1", "?", "P"),
            ("billed", "1", "two", "P"), ("billed", "2", None, "S"), ("answered", "1", "two", "P"), ("settled", "1", "two", "P"),
        ]
    ])
    paid = staged(spark, "payments", [
        {"payment_id": str(i), "claim_id": c, "payer_id": y, "patient_responsibility": a, "payment_date": d}
        for i, (c, y, a, d) in enumerate([
            ("open", "P", 5, D(2024, 2, 1)), ("open", None, None, D(2024, 1, 9)), ("open", "P", -1, None), ("one insurer", "P", 5, None),
            ("unknown", "P", 5, None), ("billed", "P", 5, None), ("answered", "P", 5, None), ("answered", "S", 0, None),
            ("settled", "P", 5, None), ("settled", "P", -5, None), (None, "P", 5, None),
        ])
    ])
    got = [tuple(r) for r in settlement.secondary_billing_worklist(lines, paid, patients).collect()]
    assert got == [("open", "two", "S", D(2024, 1, 9), 4)]


def test_late_and_corrected_rows_restate_a_month(spark):
    def claim(line, submitted, amount, loaded):
        return {"claim_id": "A", "claim_line_id": line, "submission_date": submitted, "billed_amount": amount, "_loaded_at": loaded}

    jan, feb, mar, apr = (D(2024, m, 1) for m in (1, 2, 3, 4))
    claims = staged(spark, "claims", [
        claim("1", D(2024, 1, 5), 10, T(2024, 1, 31, 23, 59)), claim("1", D(2024, 1, 5), 10, T(2024, 1, 31, 23, 59)),
        # Corrected in March: another amount, moved to February.
        claim("1", D(2024, 2, 5), 12, T(2024, 3, 3)),
        # Loaded at the very moment of the January close, so not known to it.
        claim("2", D(2024, 1, 9), 7, T(2024, 2, 1)),
        claim("3", D(2024, 1, 9), 99, None),
    ])
    paid = staged(spark, "payments", [
        {"payment_id": "1", "payment_date": D(2024, 3, 8), "paid_amount": -4, "_loaded_at": T(2024, 5, 1)},
        {"payment_id": "2", "payment_date": D(2024, 7, 8), "paid_amount": 4, "_loaded_at": T(2024, 3, 1)},
    ])
    denied = staged(spark, "denials", [{"denial_id": "1", "denial_date": D(2024, 2, 8), "denied_amount": 3, "_loaded_at": T(2024, 1, 2)}])
    got = sorted(tuple(r) for r in settlement.month_close_restatement(claims, paid, denied, D(2024, 5, 20)).collect())
    assert got == [
        (jan, jan, 10, 0, 0, 0, 0, 0), (jan, feb, 17, 0, 0, 7, 0, 0), (jan, mar, 7, 0, 0, -3, 0, 0), (jan, apr, 7, 0, 0, -3, 0, 0),
        (feb, feb, 0, 0, 3, 0, 0, 0), (feb, mar, 12, 0, 3, 12, 0, 0), (feb, apr, 12, 0, 3, 12, 0, 0),
        (mar, mar, 0, 0, 0, 0, 0, 0), (mar, apr, 0, 0, 0, 0, 0, 0),
    ]
