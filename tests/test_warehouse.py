"""Hand-computed cases for staging, dimensions, facts, aging and marts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimwise.operators import marts
from claimwise.plans.warehouse import Warehouse
from tests.helpers import D, TS, empty_tables, raw, seeds

AS_OF = dt.date(2024, 1, 1)
T0 = TS(2023, 6, 1, 8, 0, 0)
T1 = TS(2023, 6, 2, 8, 0, 0)


def build(spark, **tables):
    t = empty_tables(spark)
    for name, rows in tables.items():
        t[name] = raw(spark, name, rows)
    codes = [{"denial_code": "22", "denial_description": "other payer", "denial_category": "Coordination of Benefits"},
             {"denial_code": "16", "denial_description": "missing info", "denial_category": "Missing Information"}]
    return Warehouse(spark, t, as_of=AS_OF, seeds=seeds(spark, codes))


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_stg_denials_appeal_flags(spark):
    base = {"claim_id": "C1", "denial_date": D(2023, 5, 1), "denied_amount": 10, "_loaded_at": T0}
    wh = build(spark, denials=[
        {**base, "denial_id": "N1", "appeal_status": None},
        {**base, "denial_id": "N2", "appeal_status": ""},
        {**base, "denial_id": "N3", "appeal_status": " Overturned"},
        {**base, "denial_id": "N4", "appeal_status": "NONE "},
        {**base, "denial_id": None, "appeal_status": "upheld"},
    ])
    got = rows_by(wh.stg_denials, "denial_id")
    assert set(got) == {("N1",), ("N2",), ("N3",), ("N4",)}
    assert (got[("N1",)].appeal_status, got[("N1",)].is_appealed, got[("N1",)].is_appeal_overturned) == ("none", False, False)
    assert (got[("N2",)].appeal_status, got[("N2",)].is_appealed) == ("", True)
    assert (got[("N3",)].appeal_status, got[("N3",)].is_appealed, got[("N3",)].is_appeal_overturned) == ("overturned", True, True)
    assert got[("N4",)].is_appealed is False
    assert got[("N1",)].remark_code == ""


def test_stg_payments_total_rounds_after_summing(spark):
    wh = build(spark, payments=[{"payment_id": "P1", "claim_id": "C1", "paid_amount": Decimal("1.004"),
                                 "patient_responsibility": Decimal("1.004"), "payment_method": " EFT ", "_loaded_at": T0}])
    r = wh.stg_payments.first()
    assert (r.paid_amount, r.patient_responsibility, r.total_expected_collection) == (Decimal("1.00"), Decimal("1.00"), Decimal("2.01"))
    assert r.payment_method == "eft"


def test_stg_patients_age_groups_and_coverage(spark):
    rows = [
        {"patient_id": "A", "date_of_birth": D(2006, 12, 31), "coverage_end_date": None, "_loaded_at": T0},
        {"patient_id": "B", "date_of_birth": None, "coverage_end_date": D(2023, 12, 31), "_loaded_at": T0},
        {"patient_id": "C", "date_of_birth": D(2030, 1, 1), "coverage_end_date": D(2024, 1, 1), "_loaded_at": T0},
        {"patient_id": "D", "date_of_birth": D(1984, 1, 1), "gender": " Female", "_loaded_at": T0},
    ]
    got = rows_by(build(spark, patients=rows).stg_patients, "patient_id")
    assert got[("A",)].age_group == "18-39" and got[("A",)].has_active_coverage is True
    assert got[("B",)].age_group == "65+" and got[("B",)].has_active_coverage is False
    assert got[("C",)].age_group == "pediatric" and got[("C",)].has_active_coverage is True
    assert got[("D",)].age_group == "40-64" and got[("D",)].gender == "female"


def test_dimensions_tiers_and_current_versions(spark):
    wh = build(
        spark,
        providers=[
            {"provider_id": "PR1", "provider_name": " Ann ", "specialty": "Cardiology", "is_active": True, "_loaded_at": T0},
            {"provider_id": "PR1", "provider_name": "Ann", "specialty": "cardiology", "is_active": False, "_loaded_at": T1},
            {"provider_id": "PR2", "specialty": " Urgent Care ", "_loaded_at": T0},
        ],
        payers=[
            {"payer_id": "Y1", "payer_category": " Government", "contracted_rate_pct": Decimal("79.995"), "_loaded_at": T0},
            {"payer_id": "Y2", "payer_category": "commercial", "contracted_rate_pct": None, "_loaded_at": T0},
        ],
        procedure_codes=[
            {"procedure_code": " 99213", "standard_charge": Decimal("999.995"), "rvu_work": Decimal("4.996"),
             "rvu_practice": None, "rvu_malpractice": Decimal("0.004"), "_loaded_at": T0},
            {"procedure_code": "99213", "standard_charge": Decimal("5000"), "rvu_work": 10, "_loaded_at": T1},
            {"procedure_code": "a1234", "standard_charge": None, "_loaded_at": T0},
        ],
        patients=[{"patient_id": "A", "coverage_start_date": D(2023, 1, 31), "coverage_end_date": D(2023, 2, 1),
                   "secondary_payer_id": "Y2", "_loaded_at": T0},
                  {"patient_id": "B", "coverage_start_date": D(2023, 11, 15), "_loaded_at": T0}],
    )
    prov = rows_by(wh.dim_providers, "provider_id")
    assert prov[("PR1",)].specialty_category == "Other" and prov[("PR1",)].is_active is False
    assert prov[("PR2",)].specialty_category == "Emergency"
    pay = rows_by(wh.dim_payers, "payer_id")
    assert pay[("Y1",)].contracted_rate_pct == Decimal("80.00")
    assert pay[("Y1",)].reimbursement_tier == "tier_1_high" and pay[("Y1",)].is_government_payer
    assert pay[("Y2",)].reimbursement_tier == "tier_4_minimal" and not pay[("Y2",)].is_government_payer
    procs = rows_by(wh.dim_procedures, "procedure_code")
    assert set(procs) == {("99213",), ("A1234",)}
    assert procs[("99213",)].cost_tier == "high_cost" and procs[("99213",)].rvu_complexity_tier == "high_complexity"
    assert procs[("A1234",)].cost_tier == "minimal_cost"
    stg = rows_by(wh.stg_procedures.where(F.col("_loaded_at") == T0), "procedure_code")
    assert stg[("99213",)].rvu_total == Decimal("5.00") and stg[("99213",)].rvu_practice == Decimal("0.00")
    pats = rows_by(wh.dim_patients, "patient_id")
    assert pats[("A",)].coverage_duration_months == 1 and pats[("A",)].has_secondary_insurance
    assert pats[("B",)].coverage_duration_months == 2


def _claims_case(spark):
    line = {"claim_id": "C1", "patient_id": "A", "provider_id": "PR1", "payer_id": "Y1", "procedure_code": "99213",
            "service_date": D(2023, 5, 1), "submission_date": D(2023, 5, 3), "billed_amount": 100,
            "claim_status": " Paid", "_loaded_at": T0}
    return build(
        spark,
        claims=[
            {**line, "claim_line_id": "C1-1", "claim_status": "submitted"},
            {**line, "claim_line_id": "C1-1", "_loaded_at": T1},
            {**line, "claim_line_id": "C1-1", "_loaded_at": T1},
            {**line, "claim_line_id": "C1-2", "provider_id": "UNKNOWN"},
            {**line, "claim_id": "C2", "claim_line_id": "C2-1", "billed_amount": 0, "claim_status": "accepted",
             "submission_date": D(2023, 8, 1)},
            {**line, "claim_id": "C3", "claim_line_id": "C3-1", "billed_amount": 6000, "claim_status": "appealed",
             "submission_date": D(2023, 9, 1)},
            {**line, "claim_id": "C4", "claim_line_id": "C4-1", "billed_amount": 50, "claim_status": "DENIED"},
        ],
        payments=[
            {"payment_id": "P1", "claim_id": "C1", "payer_id": "Y1", "payment_date": D(2023, 5, 20),
             "paid_amount": 70, "allowed_amount": 90, "_loaded_at": T0},
            {"payment_id": "P1", "claim_id": "C1", "payer_id": "Y1", "payment_date": D(2023, 5, 20),
             "paid_amount": 80, "allowed_amount": 90, "_loaded_at": T1},
            {"payment_id": "P2", "claim_id": "C2", "payer_id": "Y1", "payment_date": D(2023, 8, 5),
             "paid_amount": 0, "_loaded_at": T0},
            {"payment_id": "P3", "claim_id": "NOPE", "payer_id": "Y1", "payment_date": D(2023, 8, 5),
             "paid_amount": 5, "_loaded_at": T0},
        ],
        denials=[
            {"denial_id": "N1", "claim_id": "C4", "denial_date": D(2023, 5, 10), "denial_reason_code": " 22",
             "denied_amount": 50, "appeal_status": "submitted", "appeal_date": D(2023, 5, 15), "_loaded_at": T0},
            {"denial_id": "N2", "claim_id": "C1", "denial_date": D(2023, 5, 1), "denial_reason_code": "999",
             "denied_amount": 12000, "_loaded_at": T0},
        ],
        patients=[{"patient_id": "A", "_loaded_at": T0}],
        providers=[{"provider_id": "PR1", "specialty": "Cardiology", "_loaded_at": T0}],
        payers=[{"payer_id": "Y1", "contracted_rate_pct": 60, "_loaded_at": T0}],
        procedure_codes=[{"procedure_code": "99213", "_loaded_at": T0}],
    )


def test_fct_claims_lifecycle(spark):
    wh = _claims_case(spark)
    f = rows_by(wh.fct_claims, "claim_id", "claim_line_id")
    assert len(f) == 5
    a, b = f[("C1", "C1-1")], f[("C1", "C1-2")]
    # every line of a claim carries the whole claim's payments and denials
    assert a.paid_amount == b.paid_amount == Decimal("80.00") and a.payment_count == 1
    assert a.claim_status == "paid" and a.is_paid and not a.is_pending
    assert a.collection_rate_pct == Decimal("80.00") and a.allowed_rate_pct == Decimal("90.00")
    assert a.outstanding_balance == Decimal("20.00") and a.days_to_first_payment == 17
    assert a.denial_count == 1 and a.has_denial_history and a.denied_amount == Decimal("12000.00")
    assert a.provider_key is not None and b.provider_key is None
    c2 = f[("C2", "C2-1")]
    assert c2.collection_rate_pct == Decimal("0.00") and c2.outstanding_balance == Decimal("0.00")
    c3 = f[("C3", "C3-1")]
    assert c3.days_to_first_payment == (AS_OF - D(2023, 9, 1)).days and c3.payment_count == 0 and not c3.has_appeal
    assert f[("C4", "C4-1")].is_denied and f[("C4", "C4-1")].has_appeal


def test_fct_payments_fan_out_and_classes(spark):
    wh = _claims_case(spark)
    p = wh.fct_payments.collect()
    assert sorted((r.payment_id, r.claim_line_id) for r in p) == [
        ("P1", "C1-1"), ("P1", "C1-2"), ("P2", "C2-1"), ("P3", None)]
    got = {(r.payment_id, r.claim_line_id): r for r in p}
    p1 = got[("P1", "C1-1")]
    assert p1.payment_classification == "partial_payment" and p1.contract_variance_pct == Decimal("20.00")
    assert p1.paid_to_allowed_pct == Decimal("88.89") and p1.days_to_payment == 17
    p2 = got[("P2", "C2-1")]
    assert (p2.payment_classification, p2.reimbursement_rate_pct, p2.contract_variance_pct) == ("full_payment", Decimal("0.00"), None)
    p3 = got[("P3", None)]
    assert p3.payment_classification == "partial_payment" and p3.billed_amount is None


def test_fct_denials_lookup_and_tiers(spark):
    wh = _claims_case(spark)
    d = {(r.denial_id, r.claim_line_id): r for r in wh.fct_denials.collect()}
    assert set(d) == {("N1", "C4-1"), ("N2", "C1-1"), ("N2", "C1-2")}
    n1 = d[("N1", "C4-1")]
    assert (n1.denial_reason_code, n1.denial_category, n1.denial_impact_tier) == ("22", "Coordination of Benefits", "low")
    assert n1.days_submission_to_denial == 7 and n1.days_denial_to_appeal == 5 and n1.days_appeal_to_resolution is None
    n2 = d[("N2", "C1-1")]
    assert (n2.denial_description, n2.denial_category, n2.denial_impact_tier) == ("Unknown", "Uncategorized", "critical")


def test_fct_aging_open_lines_and_risk(spark):
    wh = _claims_case(spark)
    ag = rows_by(wh.fct_aging, "claim_id", "claim_line_id")
    assert set(ag) == {("C3", "C3-1")}
    r = ag[("C3", "C3-1")]
    assert r.days_outstanding == 122 and r.aging_bucket == "121+ days" and r.aging_bucket_sort == 5
    assert r.is_at_risk and r.collection_risk_level == "critical"


def test_risk_level_balance_boundary(spark):
    from claimwise.operators.facts import fct_aging

    base = {"claim_line_id": "x", "patient_key": None, "provider_key": None, "payer_key": None, "procedure_key": None,
            "service_date": None, "submission_date": D(2023, 9, 1), "billed_amount": Decimal("9000"),
            "paid_amount": Decimal("0"), "is_paid": False, "is_denied": False}
    rows = [dict(base, claim_id="hi", outstanding_balance=Decimal("5000.00")),
            dict(base, claim_id="crit", outstanding_balance=Decimal("5000.01")),
            dict(base, claim_id="nulldate", submission_date=None, outstanding_balance=Decimal("1"))]
    schema = ("claim_id string, claim_line_id string, patient_key string, provider_key string, payer_key string, "
              "procedure_key string, service_date date, submission_date date, billed_amount decimal(18,2), "
              "paid_amount decimal(18,2), is_paid boolean, is_denied boolean, outstanding_balance decimal(18,2)")
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
    got = {r.claim_id: r for r in fct_aging(df, AS_OF).collect()}
    assert got["hi"].collection_risk_level == "high" and got["crit"].collection_risk_level == "critical"
    assert got["nulldate"].aging_bucket == "121+ days" and got["nulldate"].collection_risk_level == "low"


def test_scores_match_worked_examples(spark):
    df = spark.createDataFrame([(Decimal("70.00"), Decimal("10.00"), Decimal("45.0"))], "c decimal(18,2), d decimal(18,2), t decimal(18,1)")
    assert df.select(marts.payer_performance_score("c", "d", "t")).first()[0] == Decimal("77.5")
    df = spark.createDataFrame([(Decimal("80"), Decimal("60"), Decimal("10"), Decimal("40"), Decimal("35.0"))],
                               "n decimal(18,2), f decimal(18,2), d decimal(18,2), c decimal(18,2), t decimal(18,1)")
    assert df.select(marts.revenue_health_score("n", "f", "d", "c", "t")).first()[0] == Decimal("71.0")


def test_marts_reconcile_with_facts(spark, small):
    wh = Warehouse.from_location(spark, small)
    fc = wh.fct_claims.agg(F.sum("billed_amount"), F.sum("paid_amount")).first()
    pm = wh.payer_monthly_metrics.agg(F.sum("total_billed"), F.sum("total_paid")).first()
    rv = wh.provider_monthly_revenue.agg(F.sum("gross_charges"), F.sum("net_collections")).first()
    assert tuple(fc) == tuple(pm) == tuple(rv)
    ar = wh.provider_ar_summary.select(
        "total_ar_balance", (F.col("ar_0_30") + F.col("ar_31_60") + F.col("ar_61_90") + F.col("ar_91_120")
                             + F.col("ar_120_plus")).alias("parts")).collect()
    assert all(r.total_ar_balance == r.parts for r in ar)
    aging_total = wh.fct_aging.agg(F.sum("outstanding_balance")).first()[0]
    assert sum(r.total_ar_balance for r in ar) == aging_total
    ds = wh.mart_denial_summary.agg(F.sum("total_denials"), F.sum("total_denied_amount")).first()
    fd = wh.fct_denials.agg(F.count(F.lit(1)), F.sum("denied_amount")).first()
    assert tuple(ds) == tuple(fd)


def _repeated_ids(spark):
    """Two claims of one month that share a line id, one claim with two lines, and a line without any key or id."""
    line = {"service_date": D(2023, 5, 2), "submission_date": D(2023, 5, 4), "billed_amount": 10, "claim_status": "denied",
            "payer_id": "Y1", "provider_id": "R1", "_loaded_at": T0}
    return build(spark, payers=[{"payer_id": "Y1", "_loaded_at": T0}], providers=[{"provider_id": "R1", "_loaded_at": T0}], claims=[
        {**line, "claim_id": "C1", "claim_line_id": "1"}, {**line, "claim_id": "C2", "claim_line_id": "1"},
        {**line, "claim_id": "C2", "claim_line_id": "2"},
        {**line, "claim_id": "C3", "claim_line_id": None, "payer_id": None, "provider_id": None, "service_date": None},
    ])


def test_provider_revenue_counts_ids_apart_from_sums(spark):
    """Sums must not travel with every id: Spark would expand each line for two distinct counts."""
    revenue = _repeated_ids(spark).provider_monthly_revenue
    assert "Expand" not in revenue._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.claim_volume, r.line_item_volume, r.gross_charges, r.revenue_month) for r in revenue.collect()}
    assert found == {(2, 2, Decimal("30.00"), D(2023, 5, 1)), (1, 0, Decimal("10.00"), None)}


def test_payer_metrics_count_ids_apart_from_sums(spark):
    metrics = _repeated_ids(spark).payer_monthly_metrics
    assert "Expand" not in metrics._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.total_claims, r.total_claim_lines, r.total_billed, r.denied_claims) for r in metrics.collect()}
    assert found == {(2, 2, Decimal("30.00"), 3), (1, 0, Decimal("10.00"), 1)}
