"""Streams must give the batch result whatever the arrival order and batch split, and survive restarts."""

import datetime as dt
import tempfile
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from claimwise.operators.facts import claim_payment_rollup, current_payments
from claimwise.operators.reference_sql import UNANSWERED_CLAIMS_SQL
from claimwise.operators.staging import stg_claims, stg_payments
from claimwise.operators.versions import latest_versions
from claimwise.sources.raw import read_source
from claimwise.streaming import jobs
from tests.helpers import raw

T = dt.datetime


def split_feed(df, name, parts, reverse=True):
    """Write ``df`` as several files, newest loads first, so late rows arrive after newer ones."""
    folder = tempfile.mkdtemp(prefix=f"feed-{name}-")
    ranked = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    order = range(parts - 1, -1, -1) if reverse else range(parts)
    for i, p in enumerate(order):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/batch{i:03d}")
    return folder


def relocate(spark, folder, name, parts):
    """Flatten the batch folders into one feed folder of files named <name>-NNN.parquet."""
    out = tempfile.mkdtemp(prefix=f"flat-{name}-")
    import glob
    import shutil

    for i in range(parts):
        for f in glob.glob(f"{folder}/batch{i:03d}/*.parquet"):
            shutil.copy(f, f"{out}/{name}-{i:03d}.parquet")
    return out


def test_claim_upsert_stream_equals_current_versions(spark, small):
    claims = read_source(spark, "claims", small)
    feed = relocate(spark, split_feed(claims, "claims", 4), "claims", 4)
    root = tempfile.mkdtemp(prefix="s1-")
    got = jobs.streaming_claim_status_upsert(spark, feed, root=root, file_glob="claims-*.parquet", max_files_per_trigger=1)
    want = latest_versions(stg_claims(claims), ["claim_id", "claim_line_id"]).select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # a restart on the same checkpoint finds nothing new and changes nothing
    again = jobs.streaming_claim_status_upsert(spark, feed, root=root, file_glob="claims-*.parquet")
    assert again.exceptAll(got).count() == 0 and again.count() == got.count()


def test_payment_rollup_and_cash_posting_streams(spark, small):
    pays = read_source(spark, "payments", small)
    # a corrected re-send and an exact double load, made up for the test
    extra = raw(spark, "payments", [
        {"payment_id": "PX1", "claim_id": "CX", "payer_id": "Y", "payment_date": dt.date(2024, 1, 2),
         "paid_amount": Decimal("10"), "_loaded_at": T(2024, 1, 3)},
        {"payment_id": "PX1", "claim_id": "CX", "payer_id": "Y", "payment_date": dt.date(2024, 1, 2),
         "paid_amount": Decimal("12.5"), "_loaded_at": T(2024, 1, 9)},
        {"payment_id": "PX1", "claim_id": "CX", "payer_id": "Y", "payment_date": dt.date(2024, 1, 2),
         "paid_amount": Decimal("12.5"), "_loaded_at": T(2024, 1, 9)},
    ])
    allp = pays.unionByName(extra)
    feed = relocate(spark, split_feed(allp, "payments", 3), "payments", 3)
    got = jobs.streaming_payment_rollup(spark, feed, root=tempfile.mkdtemp(prefix="s2-"),
                                        file_glob="payments-*.parquet", max_files_per_trigger=1)
    want = claim_payment_rollup(current_payments(stg_payments(allp))).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where("claim_id = 'CX'").first().total_paid_amount == Decimal("12.50")

    cash = jobs.streaming_daily_cash_posting(spark, feed, root=tempfile.mkdtemp(prefix="s3-"),
                                             file_glob="payments-*.parquet", max_files_per_trigger=1)
    cur = current_payments(stg_payments(allp))
    want = cur.groupBy("payment_date", "payer_id").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("paid_amount").cast("decimal(18,2)").alias("posted_amount"))
    assert cash.exceptAll(want.select(*cash.columns)).count() == 0
    assert want.select(*cash.columns).exceptAll(cash).count() == 0


def test_denial_quarantine_and_hourly_volume(spark, small):
    root = tempfile.mkdtemp(prefix="s4-")
    bad = jobs.streaming_denial_quarantine(spark, small, root=root)
    raw_d = read_source(spark, "denials", small)
    assert bad.count() + spark.read.parquet(f"{root}/stg_denials").count() == raw_d.count()
    assert set(r.reason for r in bad.collect()) <= {
        "missing_denial_id", "missing_claim_id", "missing_denial_date", "missing_amount", "negative_amount",
        "bad_appeal_status"}
    vol = jobs.streaming_load_volume_by_hour(spark, small, root=tempfile.mkdtemp(prefix="s5-"))
    claims = read_source(spark, "claims", small)
    by_hour = claims.groupBy(F.date_trunc("hour", "_loaded_at").cast("timestamp_ntz").alias("load_hour")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("claim_id").alias("distinct_ids"))
    mine = vol.where("source_table = 'claims'").select("load_hour", "row_count", "distinct_ids")
    assert mine.exceptAll(by_hour).count() == 0 and by_hour.exceptAll(mine).count() == 0


def test_streams_read_a_folder_of_part_files_and_move_a_payment_between_claims(spark):
    # payments made up for the test: P1 is re-sent under another claim
    rows = [
        {"payment_id": "P1", "claim_id": "A", "paid_amount": Decimal("10"), "_loaded_at": T(2024, 1, 1)},
        {"payment_id": "P2", "claim_id": "A", "paid_amount": Decimal("5"), "_loaded_at": T(2024, 1, 1)},
        {"payment_id": "P1", "claim_id": "B", "paid_amount": Decimal("11"), "_loaded_at": T(2024, 1, 2)},
    ]
    feed = tempfile.mkdtemp(prefix="feeds-")
    raw(spark, "payments", rows).repartition(3).write.parquet(f"{feed}/payments.parquet")
    got = {r.claim_id: (r.total_paid_amount, r.payment_count)
           for r in jobs.streaming_payment_rollup(spark, feed, max_files_per_trigger=1).collect()}
    assert got == {"A": (Decimal("5.00"), 1), "B": (Decimal("11.00"), 1)}


def add_rows(spark, feed, name, rows):
    """One more file for a feed's folder; the rows are made up for the tests."""
    raw(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{feed}/{name}.parquet")


def test_totals_follow_each_batch_and_a_restart(spark):
    feed, root = tempfile.mkdtemp(prefix="feeds-"), tempfile.mkdtemp(prefix="totals-")
    day = dt.date(2024, 1, 5)

    def pay(key, claim, amount, loaded, date=day):
        return {"payment_id": key, "claim_id": claim, "payer_id": "Y", "payment_date": date, "paid_amount": amount, "_loaded_at": T(2024, 2, loaded)}

    def totals():
        found = jobs.streaming_payment_rollup(spark, feed, root=f"{root}/claims").collect()
        cash = jobs.streaming_daily_cash_posting(spark, feed, root=f"{root}/cash").collect()
        return ({r.claim_id: (int(r.total_paid_amount), r.first_payment_date, r.payment_count) for r in found},
                {r.payment_date: (int(r.posted_amount), r.payment_count) for r in cash})

    early = dt.date(2024, 1, 2)
    add_rows(spark, feed, "payments", [pay("P1", "A", 10, 5, early), pay("P2", "A", 5, 1), pay("P3", None, 1, 1), pay("P4", "C", 2, 1)])
    assert totals() == ({"A": (15, early, 2), None: (1, day, 1), "C": (2, day, 1)}, {early: (10, 1), day: (8, 3)})
    # P1 moves to claim B, so A's first date changes; P2 comes again as an exact copy; an old version of P4 arrives late.
    add_rows(spark, feed, "payments", [pay("P1", "B", 11, 6), pay("P2", "A", 5, 1), pay("P4", "D", 9, 1, early) | {"_loaded_at": T(2024, 1, 1)}])
    want = ({"A": (5, day, 1), "B": (11, day, 1), None: (1, day, 1), "C": (2, day, 1)}, {day: (19, 4)})
    assert totals() == want
    assert totals() == want


def test_late_answers_withdraw_alerts(spark):
    feed, root = tempfile.mkdtemp(prefix="feeds-"), tempfile.mkdtemp(prefix="alerts-")
    sent, loaded = dt.date(2025, 1, 1), T(2025, 1, 2)

    def line(claim, **values):
        return {"claim_id": claim, "claim_line_id": f"{claim}-1", "submission_date": sent, "claim_status": "submitted", "_loaded_at": loaded} | values

    def alerts():
        return {r.claim_id: r.answer_date for r in jobs.streaming_unanswered_claims(spark, feed, root=root).collect()}

    add_rows(spark, feed, "claims", [
        line("A"), line("B"), line("C", claim_status=" Paid"), line("D", submission_date=None), line("E", submission_date=dt.date(2025, 12, 2)),
        line("F"), line("G", submission_date=dt.date(2025, 12, 1)),
    ])
    late, due = dt.date(2025, 2, 1), dt.date(2025, 1, 31)
    add_rows(spark, feed, "payments", [{"payment_id": "P1", "claim_id": "F", "payment_date": late, "_loaded_at": loaded}])
    add_rows(spark, feed, "denials", [])
    assert alerts() == {"A": None, "B": None, "F": late, "G": None}
    add_rows(spark, feed, "denials", [
        {"denial_id": "D1", "claim_id": "A", "denial_date": due, "_loaded_at": T(2025, 3, 1)},
        {"denial_id": "D2", "claim_id": "C", "denial_date": late, "_loaded_at": T(2025, 3, 1)},
    ])
    assert alerts() == {"B": None, "C": late, "F": late, "G": None}
    # The denial belonged to another claim.
    add_rows(spark, feed, "denials", [{"denial_id": "D1", "claim_id": "B", "denial_date": due, "_loaded_at": T(2025, 4, 1)}])
    assert alerts() == {"A": None, "C": late, "F": late, "G": None}


def test_unanswered_claims_match_reference_sql(spark, medium):
    con = duckdb.connect()
    for name in ("claims", "payments", "denials"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{medium}/{name}.parquet')")
    want = con.execute(UNANSWERED_CLAIMS_SQL).fetchall()
    got = [tuple(r) for r in jobs.streaming_unanswered_claims(spark, medium).collect()]
    assert len(got) == len(want) > 100 and set(got) == set(want)
