"""Analytics checked against brute-force Python over the same small tables."""

import datetime as dt
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from claimwise.operators import analytics, approx, network
from claimwise.plans.warehouse import Warehouse
from tests.helpers import D, TS, empty_tables, raw, seeds


def test_status_history_counts_changes(spark):
    t = empty_tables(spark)
    rows = [("submitted", TS(2024, 1, 1)), ("submitted", TS(2024, 1, 1)), (None, TS(2024, 1, 2)),
            (None, TS(2024, 1, 3)), ("PAID ", TS(2024, 1, 4)), ("denied", TS(2024, 1, 5))]
    t["claims"] = raw(spark, "claims", [{"claim_id": "C", "claim_line_id": "C-1", "claim_status": s, "_loaded_at": ts}
                                        for s, ts in rows])
    r = analytics.claim_status_history(Warehouse(spark, t, seeds=seeds(spark)).stg_claims).first()
    assert (r.versions, r.first_status, r.current_status, r.status_changes) == (5, "submitted", "denied", 3)
    assert (r.first_loaded_at, r.last_loaded_at) == (TS(2024, 1, 1), TS(2024, 1, 5))


def test_components_match_union_find(spark, medium):
    wh = Warehouse.from_location(spark, medium)
    got = {r.provider_id: (r.component_id, r.component_size)
           for r in network.provider_shared_patient_components(wh.claim_lines).collect()}
    lines = wh.claim_lines.select("provider_id", "patient_id").where("provider_id is not null").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_patient = defaultdict(set)
    for r in lines:
        find(r.provider_id)
        if r.patient_id is not None:
            by_patient[r.patient_id].add(r.provider_id)
    for provs in by_patient.values():
        provs = sorted(provs)
        for p in provs[1:]:
            parent[find(p)] = find(provs[0])
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    want = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    assert got == want


def test_top_reasons_and_duplicates_brute_force(spark, medium):
    wh = Warehouse.from_location(spark, medium)
    got = {(r.payer_id, r.rank): (r.denial_reason_code, r.denial_count)
           for r in analytics.top_denial_reasons_per_payer(wh.denials, wh.claim_lines).collect()}
    payers = defaultdict(set)
    for r in wh.claim_lines.select("claim_id", "payer_id").collect():
        payers[r.claim_id].add(r.payer_id)
    counts = defaultdict(lambda: defaultdict(int))
    for r in wh.denials.select("claim_id", "denial_reason_code").collect():
        for p in payers.get(r.claim_id, ()):
            counts[p][r.denial_reason_code] += 1
    want = {}
    for p, cs in counts.items():
        ranked = sorted(cs.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:5]
        for i, (code, n) in enumerate(ranked, 1):
            want[(p, i)] = (code, n)
    assert got == want

    dup = analytics.duplicate_payment_detection(wh.payments).collect()
    groups = defaultdict(set)
    for r in wh.payments.collect():
        if r.claim_id and r.payment_date and r.paid_amount is not None:
            groups[(r.claim_id, r.payment_date, r.paid_amount)].add(r.payment_id)
    want_dup = {k: ", ".join(sorted(v)) for k, v in groups.items() if len(v) > 1}
    assert {(r.claim_id, r.payment_date, r.paid_amount): r.payment_ids for r in dup} == want_dup


def test_duplicate_payments_found_on_made_up_rows(spark):
    t = empty_tables(spark)
    base = {"claim_id": "C", "payment_date": D(2024, 1, 2), "paid_amount": 10, "_loaded_at": TS(2024, 1, 3)}
    t["payments"] = raw(spark, "payments", [dict(base, payment_id="B"), dict(base, payment_id="A"),
                                            dict(base, payment_id="A"), dict(base, payment_id="C", paid_amount=11)])
    r = analytics.duplicate_payment_detection(Warehouse(spark, t, seeds=seeds(spark)).payments).collect()
    assert [(x.payment_count, x.payment_ids, str(x.total_paid)) for x in r] == [(2, "A, B", "20.00")]


def test_outliers_use_linear_quartiles(spark, medium):
    wh = Warehouse.from_location(spark, medium)
    got = {(r.claim_id, r.claim_line_id) for r in analytics.billed_amount_outliers(wh.claim_lines).collect()}
    by_code = defaultdict(list)
    rows = wh.claim_lines.where("billed_amount > 0 and procedure_code is not null").select(
        "claim_id", "claim_line_id", "procedure_code", "billed_amount").collect()
    for r in rows:
        by_code[r.procedure_code].append(float(r.billed_amount))
    want = set()
    for r in rows:
        vals = by_code[r.procedure_code]
        if len(vals) >= 20:
            q1, q3 = np.percentile(vals, [25, 75])
            if float(r.billed_amount) > q3 + 3 * (q3 - q1):
                want.add((r.claim_id, r.claim_line_id))
    assert got == want


def test_rollforward_has_no_gaps_and_balances(spark, small):
    wh = Warehouse.from_location(spark, small)
    rows = analytics.ar_rollforward_monthly(wh.claim_lines, wh.payments).collect()
    months = [r.month for r in rows]
    assert all((b.year * 12 + b.month) - (a.year * 12 + a.month) == 1 for a, b in zip(months, months[1:]))
    running = 0
    for r in rows:
        running += r.new_charges - r.collections
        assert r.closing_balance == running


def test_contract_period_lookup(spark):
    t = empty_tables(spark)
    t["payments"] = raw(spark, "payments", [
        {"payment_id": "P1", "claim_id": "C", "payer_id": "Y", "payment_date": D(2024, 3, 1), "paid_amount": 50,
         "_loaded_at": TS(2024, 3, 2)},
        {"payment_id": "P2", "claim_id": "C", "payer_id": "Y", "payment_date": D(2020, 1, 1), "paid_amount": 50,
         "_loaded_at": TS(2024, 3, 2)},
    ])
    t["claims"] = raw(spark, "claims", [
        {"claim_id": "C", "claim_line_id": "C-1", "billed_amount": 60, "_loaded_at": TS(2024, 1, 1)},
        {"claim_id": "C", "claim_line_id": "C-2", "billed_amount": 40, "_loaded_at": TS(2024, 1, 1)}])
    contracts = raw(spark, "payer_contracts", [
        {"payer_id": "Y", "contract_rate_pct": 40, "effective_date": D(2023, 1, 1), "termination_date": None},
        {"payer_id": "Y", "contract_rate_pct": 45, "effective_date": D(2024, 1, 1), "termination_date": D(2024, 12, 31)},
    ])
    wh = Warehouse(spark, t, seeds={"payer_contracts": contracts})
    got = {r.payment_id: r for r in analytics.contract_rate_at_payment(wh.payments, wh.claim_lines, contracts).collect()}
    assert str(got["P1"].contract_rate_pct) == "45.00" and got["P1"].effective_date == D(2024, 1, 1)
    assert str(got["P1"].rate_variance_pct) == "5.00"
    assert got["P2"].contract_rate_pct is None and got["P2"].rate_variance_pct is None


def test_rollup_levels_reconcile(spark, small):
    wh = Warehouse.from_location(spark, small)
    r = analytics.payer_billing_rollup(wh.fct_claims, wh.dim_payers)
    levels = {row.grouping_level: row for row in r.groupBy("grouping_level").agg(
        F.sum("billed").alias("b"), F.sum("lines").alias("n")).collect()}
    assert set(levels) == {0, 1, 2, 3}
    assert len({(row.b, row.n) for row in levels.values()}) == 1
    assert levels[0].n == wh.fct_claims.count()


def test_sketch_estimates_within_bounds(spark, medium):
    wh = Warehouse.from_location(spark, medium)
    est = approx.approx_distinct_patients_by_payer_month(wh.claim_lines)
    exact = wh.claim_lines.groupBy("payer_id", F.trunc("service_date", "month").alias("service_month")).agg(
        F.count_distinct("patient_id").alias("n"))
    j = est.join(exact, [est.payer_id.eqNullSafe(exact.payer_id), est.service_month.eqNullSafe(exact.service_month)]).collect()
    assert len(j) == exact.count()
    assert all(r.patients_estimate == r.n for r in j if r.n <= 100)
    assert all(abs(r.patients_estimate - r.n) <= 0.1 * r.n for r in j)
    q = approx.approx_billed_quantiles_by_procedure(wh.claim_lines).collect()
    vals = defaultdict(list)
    for r in wh.claim_lines.where("billed_amount is not null").select("procedure_code", "billed_amount").collect():
        vals[r.procedure_code].append(float(r.billed_amount))
    for r in q:
        v = sorted(vals[r.procedure_code])
        n = len(v)
        assert r.line_count == n
        for qq, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - qq * n) for k in ranks) <= max(1, 0.01 * n) + 1
    top = {r.denial_reason_code: r.count_estimate for r in approx.approx_top_denial_codes(wh.denials).collect()}
    n = wh.denials.count()
    counts = {r.denial_reason_code: r["count"] for r in wh.denials.groupBy("denial_reason_code").count().collect()}
    for code, c in counts.items():
        if code is not None and c > 0.011 * n:
            assert abs(top[code] - c) <= 0.001 * n
        if code is not None and c < 0.009 * n:
            assert code not in top


def test_exact_group_quantiles_match_numpy(spark):
    import random

    from claimwise.operators.quantiles import exact_group_quantiles

    rng = random.Random(7)
    # one hot group with many ties, a few small groups and a NULL value, made up for the test
    rows = [("hot", float(rng.choice(range(50)))) for _ in range(5000)]
    rows += [(f"g{i}", float(rng.random() * 100)) for i in range(30) for _ in range(i + 1)]
    rows += [("g0", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.g: (r._n, [r[f"q{i}"] for i in range(len(probs))])
           for r in exact_group_quantiles(df, "g", "v", probs, buckets=16).collect()}
    by = defaultdict(list)
    for g, v in rows:
        if v is not None:
            by[g].append(v)
    assert set(got) == set(by)
    for g, vals in by.items():
        n, qs = got[g]
        assert n == len(vals)
        assert np.allclose(qs, np.percentile(vals, [p * 100 for p in probs]))
