"""Streaming jobs over the claims, payments and denials feeds.

Each job runs its stream over everything available, then returns the table
it maintains.  Results do not depend on arrival order or batch split: every
stateful step keeps the version with the greatest ``_loaded_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.config import DEFAULT_AS_OF
from claimwise.functions.columns import MONEY
from claimwise.operators import staging
from claimwise.operators.facts import claim_payment_rollup
from claimwise.operators.versions import latest_versions
from claimwise.plans.storage import TableStore, fresh_root
from claimwise.streaming.feeds import UpsertSink, read_feed_stream, run_to_completion
from claimwise.streaming.grouped import GroupTotals


def _store(spark, root, job):
    return TableStore(spark, root or fresh_root(spark, job))


# ------------------------------------------------------- current versions
CLAIM_LINE_COLUMNS = ("claim_status", "billed_amount", "provider_id", "payer_id", "_loaded_at")


def streaming_claim_status_upsert(spark: SparkSession, location: str, root: str | None = None,
                                  file_glob=None, max_files_per_trigger=None) -> DataFrame:
    """Current version of every claim line, kept by a stateful stream and upserted per batch.

    Spark's state store holds the newest version per line; each batch emits
    only the lines whose version changed, and the sink upserts them.  An
    older row arriving late never wins, and exact copies change nothing.
    """
    store = _store(spark, root, "claim_status_stream")
    staged = staging.stg_claims(read_feed_stream(spark, location, "claims", file_glob,
                                                 max_files_per_trigger))
    latest = staged.groupBy("claim_id", "claim_line_id").agg(
        F.max_by(F.struct(*CLAIM_LINE_COLUMNS), "_loaded_at").alias("v")
    ).select("claim_id", "claim_line_id", *[F.col(f"v.{c}").alias(c) for c in CLAIM_LINE_COLUMNS])

    keys = ["claim_id", "claim_line_id"]
    sink = UpsertSink(store, "claim_lines", keys, combine=_newer(keys))
    run_to_completion(latest.writeStream.outputMode("update").foreachBatch(sink), f"{store.root}/_checkpoints/claims")
    return store.read("claim_lines")


# ------------------------------------------------------- payments
def _newer(keys: list[str]):
    """Of the stored rows and the new ones, the latest version of each key."""
    return lambda target, batch: latest_versions(target.unionByName(batch), keys)


def _payment_totals(spark, location, store, file_glob, max_files_per_trigger, group_keys, totals) -> DataFrame:
    """Totals per group over the newest version of every payment, brought up to date by each micro-batch.

    A re-sent payment replaces its earlier version even if it now names
    another claim, payer or date, and a double load changes nothing.
    """
    staged = staging.stg_payments(read_feed_stream(spark, location, "payments", file_glob, max_files_per_trigger)).select(
        "payment_id", "claim_id", "payer_id", "payment_date", "paid_amount", "allowed_amount", "adjustment_amount",
        "patient_responsibility", "_loaded_at",
    )
    sink = GroupTotals(store, ["payment_id"], group_keys, totals)
    run_to_completion(staged.writeStream.foreachBatch(sink), f"{store.root}/_checkpoints/payments")
    return sink.result(staged)


def streaming_payment_rollup(spark: SparkSession, location: str, root: str | None = None,
                             file_glob=None, max_files_per_trigger=None) -> DataFrame:
    """Per-claim payment totals, true after every micro-batch."""
    store = _store(spark, root, "payment_rollup_stream")
    return _payment_totals(spark, location, store, file_glob, max_files_per_trigger, ["claim_id"], claim_payment_rollup)


def daily_cash(payments: DataFrame) -> DataFrame:
    """Payments and posted amount per payment date and payer; refunds subtract."""
    return payments.groupBy("payment_date", "payer_id").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("paid_amount").cast(MONEY).alias("posted_amount"),
    )


def streaming_daily_cash_posting(spark: SparkSession, location: str, root: str | None = None,
                                 file_glob=None, max_files_per_trigger=None) -> DataFrame:
    """Daily posted cash per payer, late arrivals included, true after every micro-batch."""
    store = _store(spark, root, "cash_posting_stream")
    return _payment_totals(
        spark, location, store, file_glob, max_files_per_trigger, ["payment_date", "payer_id"], daily_cash
    )


# ------------------------------------------------------- unanswered claims
def _answers(records: DataFrame) -> DataFrame:
    """Per claim: when it was sent, when its payer first answered, and whether a line says that it did."""
    line = F.col("feed") == "claims"
    return records.groupBy("claim_id").agg(
        F.min(F.when(line, F.col("day"))).alias("submission_date"), F.min(F.when(~line, F.col("day"))).alias("answer_date"),
        F.coalesce(F.bool_or("closed"), F.lit(False)).alias("closed"),
    )


def streaming_unanswered_claims(
    spark: SparkSession, location: str, root: str | None = None, days: int = 30, as_of: dt.date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Claims that their payer left without an answer for ``days`` days, for the billing office to chase.

    A payment or a denial is an answer.  Each micro-batch of the three feeds
    brings the dates of the claims it touches up to date, so an answer that was
    loaded late withdraws an alert and a correction may bring it back.  Claims
    without a submission date are left out, and so are claims with a paid or
    denied line whose answer has no date.
    """
    store = _store(spark, root, "unanswered_claims_stream")
    feeds = {n: read_feed_stream(spark, location, n, max_files_per_trigger=max_files_per_trigger)
             for n in ("claims", "payments", "denials")}

    # A claim line is known by its claim and number, a payment or denial by its own id.
    rows = staging.stg_claims(feeds["claims"]).selectExpr(
        "'claims' AS feed", "claim_id AS line_claim", "claim_line_id AS record_id", "claim_id", "submission_date AS day",
        "coalesce(claim_status IN ('paid', 'denied'), false) AS closed", "_loaded_at",
    )
    for name, staged, record in (
        ("payments", staging.stg_payments(feeds["payments"]), "payment"), ("denials", staging.stg_denials(feeds["denials"]), "denial"),
    ):
        rows = rows.unionByName(staged.selectExpr(
            f"'{name}' AS feed", "CAST(NULL AS string) AS line_claim", f"{record}_id AS record_id", "claim_id",
            f"{record}_date AS day", "false AS closed", "_loaded_at",
        ))
    sink = GroupTotals(store, ["feed", "line_claim", "record_id"], ["claim_id"], _answers)
    run_to_completion(rows.writeStream.foreachBatch(sink), f"{store.root}/_checkpoints/answers")
    due = F.date_add("submission_date", days)
    return sink.result(rows).withColumn("due_date", due).where(
        (F.col("due_date") < F.lit(as_of)) & F.coalesce(F.col("answer_date") > F.col("due_date"), ~F.col("closed"))
    ).select("claim_id", "submission_date", "due_date", "answer_date")


# ------------------------------------------------------- denial quarantine
_APPEAL_STATUSES = ("none", "submitted", "in_review", "overturned", "upheld")


def denial_failure_reason(df: DataFrame) -> F.Column:
    """The first validation rule a raw denial row breaks, or NULL for a valid row."""
    status = F.lower(F.trim("appeal_status"))
    return (
        F.when(F.col("denial_id").isNull(), F.lit("missing_denial_id"))
        .when(F.col("claim_id").isNull(), F.lit("missing_claim_id"))
        .when(F.col("denial_date").isNull(), F.lit("missing_denial_date"))
        .when(F.col("denied_amount").isNull(), F.lit("missing_amount"))
        .when(F.col("denied_amount") < 0, F.lit("negative_amount"))
        .when(status.isNotNull() & ~status.isin(list(_APPEAL_STATUSES)), F.lit("bad_appeal_status"))
    )


def streaming_denial_quarantine(spark: SparkSession, location: str, root: str | None = None,
                                file_glob=None, max_files_per_trigger=None) -> DataFrame:
    """Validate denials as they stream in: good rows to staged denials, bad rows to a quarantine table.

    Both outputs use Spark's file sink, whose commit log makes each batch
    exactly-once: a restarted query neither loses nor repeats rows.
    """
    base = root or fresh_root(spark, "denial_quarantine_stream")
    raw = read_feed_stream(spark, location, "denials", file_glob, max_files_per_trigger)
    checked = raw.withColumn("reason", denial_failure_reason(raw))
    bad = checked.where(F.col("reason").isNotNull()).select("denial_id", "claim_id", "reason", "_loaded_at")
    good = staging.stg_denials(checked.where(F.col("reason").isNull()).drop("reason"))
    run_to_completion(good.writeStream.format("parquet").option("path", f"{base}/stg_denials"),
                      f"{base}/_checkpoints/good")
    run_to_completion(bad.writeStream.format("parquet").option("path", f"{base}/quarantine"),
                      f"{base}/_checkpoints/bad")
    return spark.read.parquet(f"{base}/quarantine")


# ------------------------------------------------------- load volume
_FEED_IDS = {"claims": "claim_id", "payments": "payment_id", "denials": "denial_id"}


def streaming_load_volume_by_hour(spark: SparkSession, location: str, root: str | None = None,
                                  file_glob=None, max_files_per_trigger=None) -> DataFrame:
    """Rows and distinct ids arriving per feed and load hour, from the three transaction feeds.

    Hourly row counts are a stateful streaming aggregate upserted per batch;
    distinct ids come from a streaming de-duplication of (feed, hour, id)
    written to a file sink and counted when the table is read.
    """
    store = _store(spark, root, "load_volume_stream")
    parts = []
    for name, id_col in _FEED_IDS.items():
        s = read_feed_stream(spark, location, name, file_glob, max_files_per_trigger)
        parts.append(s.select(F.lit(name).alias("source_table"),
                              F.date_trunc("hour", "_loaded_at").cast("timestamp_ntz").alias("load_hour"),
                              F.col(id_col).alias("record_id")))
    feed = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = feed.groupBy("source_table", "load_hour").agg(F.count(F.lit(1)).alias("row_count"))
    sink = UpsertSink(store, "hourly_rows", ["source_table", "load_hour"])
    run_to_completion(counts.writeStream.outputMode("update").foreachBatch(sink), f"{store.root}/_checkpoints/rows")
    ids = feed.where(F.col("record_id").isNotNull()).dropDuplicates(["source_table", "load_hour", "record_id"])
    run_to_completion(ids.writeStream.format("parquet").option("path", f"{store.root}/hourly_ids"),
                      f"{store.root}/_checkpoints/ids")
    distinct = spark.read.parquet(f"{store.root}/hourly_ids").groupBy("source_table", "load_hour").agg(
        F.count(F.lit(1)).alias("distinct_ids")
    )
    rows = store.read("hourly_rows")
    return rows.join(distinct, ["source_table", "load_hour"], "left").select(
        "source_table", "load_hour", "row_count",
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
    )
