"""The claim fact after late payments, denials and master records; all rows are made up for the tests."""

import datetime as dt
import tempfile

from claimwise.plans.refresh import publish_claim_fact, refresh_claim_fact
from claimwise.plans.storage import TableStore
from claimwise.plans.warehouse import Warehouse
from tests.helpers import empty_tables, raw, seeds

OLD, NEW = dt.datetime(2025, 1, 1), dt.datetime(2025, 8, 1)
DAY = dt.date(2024, 12, 1)


def line(claim, number=1, at=OLD, **values):
    return {"claim_id": claim, "claim_line_id": f"{claim}-{number}", "billed_amount": 100, "claim_status": "submitted",
            "submission_date": DAY, "provider_id": "PRV1", "_loaded_at": at} | values


def payment(key, claim, amount, at=OLD):
    return {"payment_id": key, "claim_id": claim, "paid_amount": amount, "payment_date": DAY, "_loaded_at": at}


def warehouse(spark, **rows):
    return Warehouse(spark, empty_tables(spark) | {n: raw(spark, n, r) for n, r in rows.items()}, seeds=seeds(spark))


def test_late_rows_update_only_the_claims_they_touch(spark):
    claims = [line("A"), line("A", 2), line("B"), line("C"), line("D", provider_id="PRV2"), line("E", claim_line_id=None)]
    payments = [payment("P1", "A", 10), payment("P2", "C", 5)]
    store = TableStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    publish_claim_fact(store, warehouse(spark, claims=claims, payments=payments))

    later = warehouse(
        spark, claims=[*claims, line("F", at=NEW), line("C", at=NEW, claim_status="submitted")],
        payments=[*payments, payment("P1", "B", 10, NEW)],
        denials=[{"denial_id": "D1", "claim_id": "E", "denied_amount": 7, "_loaded_at": NEW}],
        providers=[{"provider_id": "PRV2", "provider_name": "Late", "_loaded_at": NEW}],
    )
    changes = refresh_claim_fact(store, later).collect()
    # The payment moved from A to B; C was sent again unchanged; D only got its provider key.
    assert {(r.claim_id, r.claim_line_id, r.change, int(r.paid_amount), r.denial_count) for r in changes} == {
        ("A", "A-1", "updated", 0, 0), ("A", "A-2", "updated", 0, 0), ("B", "B-1", "updated", 10, 0),
        ("E", None, "updated", 0, 1), ("F", "F-1", "inserted", 0, 0),
    }
    published, full = store.read("fct_claims").drop("built_at"), later.fct_claims
    assert published.count() == 7
    assert published.select(*full.columns).exceptAll(full).count() == 0
    assert published.where("claim_id = 'D' AND provider_key IS NOT NULL").count() == 1

    versions = store.current_versions()
    assert refresh_claim_fact(store, later).count() == 0
    assert store.current_versions() == versions


def test_a_small_merge_leaves_other_parts_where_they_are(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="parts-"), parts=8)
    store.commit("r1", store.replace_parts(spark.range(1000).selectExpr("id", "0 AS v"), "t", "r1", ["id"]))
    batch = spark.createDataFrame([(3, 1), (5000, 1)], "id long, v int")
    names = store.upsert(batch, "t", "r2", ["id"])
    assert len(names) <= 2 and store.read("t").where("v = 1").count() == 0
    store.commit("r2", names)
    assert sorted(r.id for r in store.read("t").where("v = 1").collect()) == [3, 5000]
    assert store.read("t").count() == 1001
    # A table published anew retires all earlier parts, also when it is empty.
    store.commit("r3", store.replace_parts(batch.limit(0), "t", "r3", ["id"]))
    assert store.read("t").count() == 0
