"""Open receivables per payer, kept current from claims and payments that arrive as streams.

The stream keeps the current version of every claim line and payment, what each
claim was paid in all, and the totals per payer.  A batch finds the claims it
touches, takes what they counted for before out of the totals, and puts in
what they count for now.  So the cost of a batch follows its size, and a line or
payment that moves elsewhere is taken along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.columns import MONEY
from claimwise.operators import staging
from claimwise.operators.versions import latest_versions
from claimwise.plans.storage import TableStore, fresh_root, stored
from claimwise.streaming.feeds import batch_run_id, read_feed_stream, run_to_completion

LINE_KEY = ["claim_id", "claim_line_id"]
_ROWS = "claim_id string, claim_line_id string, payer_id string, claim_status string, amount decimal(18,2), _loaded_at timestamp_ntz"
_TABLES = {
    "lines": _ROWS,
    "payments": "payment_id string, claim_id string, amount decimal(18,2), _loaded_at timestamp_ntz",
    "paid": "claim_id string, paid decimal(28,2)",
    "totals": "payer_id string, open_lines long, open_balance decimal(28,2)",
}


def _newer(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``new`` that take the place of an older version, or have none."""
    latest = latest_versions(old.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1))), keys)
    held = old.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_loaded_at").alias("_held"))
    return latest.where("_new = 1").drop("_new").join(
        held, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left"
    ).where(F.col("_held").isNull() | (F.col("_loaded_at") > F.col("_held"))).select(*new.columns)


def _open_by_payer(lines: DataFrame, paid: DataFrame, sign: int) -> DataFrame:
    """Open lines and balance per payer, times ``sign``."""
    balance = F.col("amount") - F.coalesce("paid", F.lit(0))
    closed = F.coalesce(F.col("claim_status").isin("paid", "denied"), F.lit(False))
    return lines.join(paid, "claim_id", "left").where(~closed & (balance > 0)).select(
        "payer_id", F.lit(sign).alias("open_lines"), (F.lit(sign) * balance).alias("open_balance")
    )


class OpenReceivables:
    """``foreachBatch`` sink over rows of both feeds; a batch replayed after a failure changes nothing."""

    def __init__(self, store: TableStore):
        self.store = store

    def _held(self, table: str, touched: DataFrame, key: str) -> DataFrame:
        """Stored rows whose ``key`` is among ``touched``, from the parts that may hold them."""
        found = self.store.read(table, self.store.parts_of(touched, [key]))
        if found is None:
            return self.store.spark.createDataFrame([], _TABLES[table])
        return found.join(touched, key, "left_semi").select(*found.columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store, run_id, marker = self.store, batch_run_id(batch_id), "receivables/_batch"
        if store.current_versions().get(marker, "") >= run_id:
            return
        batch = stored(batch, "receivables_batch")
        sent = batch.where("payment_id IS NOT NULL").select("payment_id", "claim_id", "amount", "_loaded_at")
        before = stored(self._held("payments", sent.select("payment_id").distinct(), "payment_id"), "receivables_payments")
        payments = stored(_newer(before, latest_versions(sent, ["payment_id"]), ["payment_id"]), "receivables_payments")
        replaced = before.join(payments.select("payment_id"), "payment_id", "left_semi")
        moved = stored(
            payments.select("claim_id", "amount").unionByName(replaced.select("claim_id", (-F.col("amount")).alias("amount")))
            .where("claim_id IS NOT NULL").groupBy("claim_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("more")),
            "receivables_paid",
        )

        lines = batch.where("payment_id IS NULL").select("claim_id", "claim_line_id", "payer_id", "claim_status", "amount", "_loaded_at")
        claims = stored(lines.select("claim_id").unionByName(moved.select("claim_id")).distinct(), "receivables_claims")
        old_lines = stored(self._held("lines", claims, "claim_id"), "receivables_lines")
        changed = stored(_newer(old_lines, latest_versions(lines, LINE_KEY), LINE_KEY), "receivables_lines")
        now = latest_versions(old_lines.unionByName(changed), LINE_KEY)
        old_paid = stored(self._held("paid", claims, "claim_id"), "receivables_paid")
        paid = stored(claims.join(old_paid, "claim_id", "left").join(moved, "claim_id", "left").select(
            "claim_id", (F.coalesce("paid", F.lit(0)) + F.coalesce("more", F.lit(0))).cast("decimal(28,2)").alias("paid")
        ), "receivables_paid")

        change = _open_by_payer(now, paid, 1).unionByName(_open_by_payer(old_lines, old_paid, -1))
        change = stored(_summed(change), "receivables_totals")
        names = []
        for table, rows, keys, part_keys in (
            ("lines", changed, LINE_KEY, ["claim_id"]), ("payments", payments, ["payment_id"], None),
            ("paid", paid, ["claim_id"], None),
        ):
            names += store.upsert(rows, table, run_id, keys, part_keys)
        names += store.upsert(change, "totals", run_id, ["payer_id"], combine=lambda old, new: _summed(old.unionByName(new)))
        store.commit(run_id, [*names, marker])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("payer_id").agg(
        F.sum("open_lines").cast("long").alias("open_lines"), F.sum("open_balance").cast("decimal(28,2)").alias("open_balance")
    )


def streaming_open_receivables(
    spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Open lines and balance per payer after everything that has arrived; a later call goes on from there.

    Rows may come in any order and batch split, payments before their claims
    included.  NULL is a payer of its own; payers without open lines are absent.
    """
    store = TableStore(spark, root or fresh_root(spark, "open_receivables_stream"))
    none = F.lit(None).cast("string")
    claims, payments = (read_feed_stream(spark, location, n, max_files_per_trigger=max_files_per_trigger) for n in ("claims", "payments"))
    rows = staging.stg_claims(claims).select(
        none.alias("payment_id"), *LINE_KEY, "payer_id", "claim_status", F.col("billed_amount").alias("amount"), "_loaded_at"
    ).unionByName(staging.stg_payments(payments).select(
        "payment_id", "claim_id", F.col("paid_amount").alias("amount"), "_loaded_at"
    ), allowMissingColumns=True)
    run_to_completion(rows.writeStream.foreachBatch(OpenReceivables(store)), f"{store.root}/_checkpoints/receivables")
    totals = store.read("totals")
    if totals is None:
        totals = spark.createDataFrame([], _TABLES["totals"])
    return totals.where("open_lines > 0").select("payer_id", "open_lines", F.col("open_balance").cast(MONEY).alias("open_balance"))
