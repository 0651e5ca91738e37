"""Run-off, patient balances, turnaround, history and the shared extract; all rows are made up for the tests."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimwise.operators import extracts, facts, receivables, staging
from claimwise.operators.keys import OWN_KEYS, key_audit
from claimwise.plans import jobs
from claimwise.plans.storage import TableStore
from claimwise.sources.raw import ContractError, SourceLayout
from claimwise.streaming.receivables import streaming_open_receivables
from tests.helpers import raw

D, T = dt.date, dt.datetime
AS_OF = D(2024, 4, 1)


def claims(spark, rows):
    return staging.stg_claims(raw(spark, "claims", rows))


def payments(spark, rows):
    return staging.stg_payments(raw(spark, "payments", rows))


def test_runoff_triangle_has_every_month(spark):
    lines = claims(spark, [
        {"claim_id": "A", "claim_line_id": "1", "submission_date": D(2024, 1, 31), "billed_amount": 100},
        {"claim_id": "A", "claim_line_id": "2", "submission_date": D(2024, 2, 9), "billed_amount": None},
        {"claim_id": "B", "claim_line_id": "1", "submission_date": D(2024, 1, 2), "billed_amount": 50},
        {"claim_id": "C", "claim_line_id": "1", "submission_date": None, "billed_amount": 9},
        {"claim_id": "D", "claim_line_id": "1", "submission_date": AS_OF, "billed_amount": 9},
    ])
    cash = payments(spark, [
        {"payment_id": str(i), "claim_id": c, "payment_date": d, "paid_amount": a} for i, (c, d, a) in enumerate([
            ("A", D(2023, 12, 5), 10), ("A", D(2024, 3, 1), 40), ("B", D(2024, 3, 31), -5), ("B", None, 99), ("B", AS_OF, 99),
            ("C", D(2024, 3, 1), 99), ("Z", D(2024, 3, 1), 99),
        ])
    ])
    got = sorted(tuple(r) for r in receivables.collections_runoff_triangle(lines, cash, AS_OF).collect())
    month, billed = D(2024, 1, 1), Decimal("150.00")
    assert got == [
        (month, 0, 2, billed, 10, 10, Decimal("6.67")), (month, 1, 2, billed, 0, 10, Decimal("6.67")),
        (month, 2, 2, billed, 35, 45, 30),
    ]


def test_patient_credit_of_one_claim_does_not_reduce_another(spark):
    paid = payments(spark, [
        {"payment_id": str(i), "claim_id": c, "patient_responsibility": a}
        for i, (c, a) in enumerate([("A", 30), ("A", 0.005), ("B", 20), ("C", 5), (None, 50), ("U", 8)])
    ])
    receipts = spark.createDataFrame(
        [("A", Decimal(10)), ("B", Decimal(90)), ("X", Decimal(-4)), ("C", None)], "claim_id string, received_amount decimal(18,2)"
    )
    lines = claims(spark, [
        {"claim_id": c, "claim_line_id": "1", "submission_date": d}
        for c, d in [("A", D(2024, 3, 20)), ("B", D(2024, 3, 20)), ("C", D(2024, 2, 20)), ("X", D(2024, 5, 1))]
    ])
    got = {tuple(r) for r in receivables.patient_responsibility_aging(paid, receipts, lines, AS_OF).collect()}
    cents = Decimal("0.01")
    assert got == {
        ("0-30 days", 1, 2, 30 + cents, 6, 24 + cents), ("31-60 days", 2, 1, 5, 0, 5), ("121+ days", 5, 1, 8, 0, 8),
    }


def test_turnaround_percentiles_interpolate(spark):
    lines = claims(spark, [
        {"claim_id": c, "claim_line_id": "1", "payer_id": "P", "service_date": D(2024, 1, 1), "claim_status": s}
        for c, s in [("A", " Paid"), ("B", "DENIED"), ("C", "submitted"), ("D", "paid")]
    ])
    paid = facts.claim_payment_rollup(payments(spark, [{"payment_id": "1", "claim_id": "A", "payment_date": D(2024, 1, 11)}]))
    denied = facts.claim_denial_rollup(staging.stg_denials(raw(spark, "denials", [
        {"denial_id": "1", "claim_id": "B", "denial_date": D(2024, 1, 21)}])))
    assert [tuple(r) for r in receivables.claim_lifecycle_sla(lines, paid, denied).collect()] == [
        ("P", D(2024, 1, 1), 1, 1, 15.0, 15.0, 19.0, 19.5)
    ]


def test_extract_hides_ids_and_secret(spark):
    lines = claims(spark, [
        {"claim_id": c, "claim_line_id": "1", "patient_id": p, "service_date": D(2024, 5, 6)}
        for c, p in [("CLM1", "PAT1"), ("CLM1", "PAT1"), ("CLM2", "PAT2"), ("PAT1", None)]
    ])
    patients = spark.createDataFrame(
        [("PAT1", "65+", "f", " 03601-1234 "), ("PAT2", "18-39", "m", "1234")], "patient_id string, age_group string, gender string, zip_code string"
    )
    payers = spark.createDataFrame([], "payer_id string, payer_category string")
    found = extracts.deidentified_claims(lines, patients, payers, b"a secret made up for this test")
    plan = found._jdf.queryExecution().toString()
    rows = [r.asDict() for r in found.collect()]
    for hidden in ("secret made up", "CLM1", "PAT1", "03601", "2024-05"):
        assert hidden not in str(rows)
    assert "secret" not in plan and "[36" not in plan
    tokens = sorted(r["claim_token"] for r in rows)
    assert len(set(tokens)) == 3 and len({r["patient_token"] for r in rows}) == 3
    assert not set(tokens) & {r["patient_token"] for r in rows}
    assert sorted((r["zip3"] or "-", r["service_year"]) for r in rows) == [("-", 2024), ("-", 2024), ("000", 2024), ("000", 2024)]
    other = extracts.deidentified_claims(lines, patients, payers, b"another").select("claim_token").collect()
    assert not {r[0] for r in other} & set(tokens)


def test_streamed_receivables_follow_moved_payments_and_lines(spark):
    feed, root = tempfile.mkdtemp(prefix="feeds-"), tempfile.mkdtemp(prefix="open-")

    def send(name, rows):
        raw(spark, name, [r | {"_loaded_at": T(2024, 1, r["_loaded_at"])} for r in rows]).coalesce(1).write.mode("append").parquet(
            f"{feed}/{name}.parquet")

    def totals():
        found = streaming_open_receivables(spark, feed, root, max_files_per_trigger=1).collect()
        return {r.payer_id: (r.open_lines, int(r.open_balance)) for r in found}

    # A payment arrives before its claim, and an older version of a line after the newer one.
    send("payments", [{"payment_id": "P1", "claim_id": "A", "paid_amount": 30, "_loaded_at": 2}])
    send("claims", [{"claim_id": "A", "claim_line_id": "1", "payer_id": "X", "billed_amount": 100, "_loaded_at": 5},
                    {"claim_id": "B", "claim_line_id": "1", "payer_id": None, "billed_amount": 50, "_loaded_at": 1}])
    send("claims", [{"claim_id": "A", "claim_line_id": "1", "payer_id": "OLD", "billed_amount": 900, "_loaded_at": 1}])
    assert totals() == {"X": (1, 70), None: (1, 50)}
    assert totals() == {"X": (1, 70), None: (1, 50)}
    # The payment moves to B, which it settles; the line of A moves to another payer.
    send("payments", [{"payment_id": "P1", "claim_id": "B", "paid_amount": 50, "_loaded_at": 9}] * 2)
    send("claims", [{"claim_id": "A", "claim_line_id": "1", "payer_id": "Y", "billed_amount": 100, "_loaded_at": 9}])
    assert totals() == {"Y": (1, 100)}
    send("claims", [{"claim_id": "A", "claim_line_id": "1", "payer_id": "Y", "billed_amount": 100, "claim_status": " DENIED", "_loaded_at": 10}])
    assert totals() == {}


def test_own_exports_with_quotes_and_line_breaks_and_a_missing_column(spark, small):
    feed, out = tempfile.mkdtemp(prefix="exports-"), tempfile.mkdtemp(prefix="own-")
    name, rename = ' Dr. "A", 漢\nB', {}
    made_up = {
        "claims": [{"claim_id": "007", "claim_line_id": "1", "provider_id": "01", "billed_amount": Decimal("10.004"),
                    "service_date": D(2024, 1, 1), "_loaded_at": T(2024, 1, 1, 0, 0, 0, 1)}],
        "providers": [{"provider_id": "01", "provider_name": name, "_loaded_at": T(2024, 1, 1)}],
    }
    for table in ("claims", "payments", "denials", "patients", "providers", "payers", "procedure_codes"):
        df = raw(spark, table, made_up.get(table, []))
        rename[table] = {f"x {c}": c for c in df.columns}
        df.select(F.lit("?").alias("extra"), *[F.col(c).cast("string").alias(f"x {c}") for c in reversed(df.columns)]).write.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{feed}/own_{table}.csv")
    layout = SourceLayout(feed, "csv", "own_", rename)
    board = jobs.warehouse_from_own_sources(spark, layout, small, root=out).collect()
    assert [(r.provider_name, r.gross_charges) for r in board] == [(name.strip(), 10.0)]
    store = TableStore(spark, out)
    assert store.read("fct_claims").first().claim_id == "007"

    audit = {(r.table_name, r.key_column): r for r in key_audit({t: store.read(t) for t in OWN_KEYS}).collect()}
    assert len(audit) == 28
    assert tuple(audit["fct_claims", "payer_key"])[2:] == (1, 1, 0) and tuple(audit["fct_claims", "claim_key"])[2:] == (1, 0, 1)
    twice = store.read("dim_payers").unionByName(store.read("dim_payers"))
    again = store.read("fct_claims").unionByName(store.read("fct_claims"))
    planted = key_audit({"dim_payers": twice, "fct_claims": again}).where("key_column = 'claim_key'").first()
    assert (planted.row_count, planted.distinct_keys) == (2, 1)

    versions = store.current_versions()
    del rename["payers"]["x plan_type"]
    with pytest.raises(ContractError, match="payers.*plan_type"):
        jobs.warehouse_from_own_sources(spark, layout, small, root=out)
    assert store.current_versions() == versions
