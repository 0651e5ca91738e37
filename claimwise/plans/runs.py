"""Warehouse runs: full builds, scheduled incremental runs and their drift.

A run publishes every table it builds into a :class:`TableStore` and commits
them together at the end, so a failed run leaves the previous tables readable
and a restarted run recomputes the same result from the same marks.
Published tables carry ``built_at``, the run's timestamp.  Downstream layers
read the freshly written versions back, which cuts the lineage and lets
several marts reuse one fact table instead of recomputing it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.config import DEFAULT_AGING_EDGES, DEFAULT_AS_OF
from claimwise.operators import facts, marts
from claimwise.operators.keys import with_own_key
from claimwise.operators.versions import latest_versions
from claimwise.plans.incremental import as_timestamp, high_water_mark, incremental_filter
from claimwise.plans.storage import TableStore, fresh_root, new_run_id, stored, warehouse_root
from claimwise.plans.warehouse import Warehouse

# Load time at which the demonstration runs split the feeds into an earlier and a later load.
DEFAULT_SPLIT = dt.datetime(2025, 7, 1)

STAGING_TABLES = ("stg_claims", "stg_denials", "stg_payments", "stg_providers", "stg_payers", "stg_patients",
                  "stg_procedures")
DIMENSION_TABLES = ("dim_providers", "dim_payers", "dim_patients", "dim_procedures")
FACT_TABLES = ("fct_claims", "fct_denials", "fct_payments")
MART_TABLES = ("mart_denial_summary", "mart_payer_performance", "mart_revenue_kpis")


def _run_ts(run_ts: dt.datetime | None) -> dt.datetime:
    return run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _stamp(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return df.withColumn("built_at", F.lit(run_ts).cast("timestamp_ntz"))


# ------------------------------------------------------------- fact batches
def claims_batch(wh: Warehouse, mark) -> DataFrame:
    """fct_claims rows for lines whose latest version arrived after ``mark``.

    Only claim rows newer than the mark are read (the mark is pushed to the
    scan); payment and denial rollups are recomputed for those claims alone.
    """
    new_lines = facts.current_claim_lines(incremental_filter(wh.stg_claims, mark), together="claim_id")
    if mark is None:  # every claim is new
        return wh.fct_claims
    claim_ids = new_lines.select("claim_id").distinct()
    pays = facts.claim_payment_rollup(wh.payments.join(claim_ids, "claim_id", "left_semi"))
    dens = facts.claim_denial_rollup(wh.denials.join(claim_ids, "claim_id", "left_semi"))
    return facts.fct_claims(new_lines, pays, dens, wh.as_of, add_keys=wh.add_dimension_keys)


def payments_batch(wh: Warehouse, mark) -> DataFrame:
    """fct_payments rows (with load time) for payments whose latest version arrived after ``mark``."""
    new = latest_versions(incremental_filter(wh.stg_payments, mark), ["payment_id"])
    return facts.fct_payments(new, _lines_of(wh, new), wh.dim_payers, keep_loaded_at=True)


def denials_batch(wh: Warehouse, mark) -> DataFrame:
    """fct_denials rows (with load time) for denials whose latest version arrived after ``mark``."""
    new = latest_versions(incremental_filter(wh.stg_denials, mark), ["denial_id"])
    return facts.fct_denials(new, _lines_of(wh, new), wh.denial_reason_codes, keep_loaded_at=True)


def _lines_of(wh: Warehouse, new: DataFrame) -> DataFrame:
    """Keyed current lines of the claims that ``new`` refers to; no others are moved or looked up."""
    lines = wh.stg_claims.join(new.select("claim_id").distinct(), "claim_id", "left_semi")
    return wh.add_dimension_keys(facts.current_claim_lines(lines))


# How each fact's new rows are built, the keys they replace, their staged feed, and the key that its parts go by.
_FACTS = {
    "fct_claims": (claims_batch, ("claim_id", "claim_line_id"), "stg_claims", ("claim_id",)),
    "fct_payments": (payments_batch, ("payment_id",), "stg_payments", ("payment_id",)),
    "fct_denials": (denials_batch, ("denial_id",), "stg_denials", ("denial_id",)),
}


def merge_fact(store: TableStore, wh: Warehouse, table: str, run_id: str, run_ts: dt.datetime) -> tuple[list[str], int]:
    """Merge one fact's new rows into its table; returns the names to commit and the number of rows read.

    Only the parts of the table that hold keys of the new rows are written;
    without new rows nothing is.
    """
    build, keys, staged, part_keys = _FACTS[table]
    target = store.read(table)
    mark = high_water_mark(target)
    rows_read = incremental_filter(getattr(wh, staged), mark).count()
    if target is not None and not rows_read:
        return [], 0
    batch = _stamp(with_own_key(build(wh, mark), table), run_ts)
    if target is None:
        return store.replace_parts(batch, table, run_id, list(part_keys), gather=False), rows_read
    batch = stored(batch, f"{table}_batch")
    return store.upsert(batch, table, run_id, list(keys), list(part_keys)), rows_read


def incremental_fact_merge(
    spark: SparkSession,
    location: str,
    table: str,
    cutoffs: Sequence = (DEFAULT_SPLIT, None),
    as_of: dt.date = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Run the fact's incremental merge once per cutoff (None: all rows) and return the final target.

    Run *i* sees only rows loaded at or before its cutoff, as a scheduled run
    at that time would have.  Each run commits its merged version.
    """
    store = TableStore(spark, root or fresh_root(spark, f"{table}_merge"))
    for cutoff in cutoffs:
        wh = Warehouse.from_location(spark, location, as_of=as_of, loaded_until=as_timestamp(cutoff))
        run_id = new_run_id()
        names, _ = merge_fact(store, wh, table, run_id, _run_ts(None))
        if names:
            store.commit(run_id, names)
    return store.read(table).drop("built_at")


# -------------------------------------------------------------- full build
def full_build(
    spark: SparkSession,
    location: str,
    root: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    aging_edges=DEFAULT_AGING_EDGES,
    run_ts: dt.datetime | None = None,
    loaded_until=None,
    wh: Warehouse | None = None,
) -> tuple[TableStore, DataFrame]:
    """Rebuild and publish every table from all raw rows; returns the store and (table_name, row_count).

    Tables go to ``root``, by default the one warehouse over ``location``, and
    replace their earlier versions together.  ``wh`` may name other feeds than
    those in ``location``.
    """
    run_ts = _run_ts(run_ts)
    store = TableStore(spark, root or warehouse_root(spark, location))
    run_id = new_run_id()
    wh = wh or Warehouse.from_location(spark, location, as_of=as_of, aging_edges=aging_edges,
                                       loaded_until=as_timestamp(loaded_until))
    for name in STAGING_TABLES:
        wh.table(name).createOrReplaceTempView(name)
    written: dict[str, DataFrame] = {}
    committed: list[str] = []

    def put(name: str, df: DataFrame) -> DataFrame:
        rows = _stamp(with_own_key(df, name), run_ts)
        if name in FACT_TABLES:  # the joins by claim have dealt out the rows
            names = store.replace_parts(rows, name, run_id, _FACTS[name][3], gather=False)
        else:
            store.write(rows, name, run_id)
            names = [name]
        committed.extend(names)
        written[name] = store.read(name, pending=(run_id, names))
        return written[name].drop("built_at")

    dims = {name: put(name, wh.table(name)) for name in DIMENSION_TABLES}
    fct_claims = put("fct_claims", facts.fct_claims(
        wh.claim_lines, wh.claim_payment_rollup, wh.claim_denial_rollup, as_of,
        add_keys=lambda lines: wh.add_dimension_keys(lines, dims)))
    # The new claim fact knows which lines have denials or payments; the others need not move to meet them.
    fct_denials = put("fct_denials", facts.fct_denials(
        wh.denials, fct_claims.where("denial_count > 0"), wh.denial_reason_codes, keep_loaded_at=True))
    put("fct_payments", facts.fct_payments(
        wh.payments, fct_claims.where("payment_count > 0"), dims["dim_payers"], keep_loaded_at=True))
    _rebuild_downstream(put, fct_claims, fct_denials, dims, as_of, wh.aging_edges)
    store.commit(run_id, committed)
    counts = _row_counts({**{n: wh.table(n) for n in STAGING_TABLES}, **written})
    return store, counts


def _rebuild_downstream(put, fct_claims, fct_denials, dims, as_of, edges) -> None:
    aging = put("fct_aging", facts.fct_aging(fct_claims, as_of, edges))
    put("mart_denial_summary", marts.mart_denial_summary(fct_denials))
    put("mart_payer_performance",
        marts.mart_payer_performance(marts.payer_monthly_metrics(fct_claims), dims["dim_payers"]))
    put("mart_revenue_kpis", marts.mart_revenue_kpis(
        marts.provider_monthly_revenue(fct_claims), marts.provider_ar_summary(aging), dims["dim_providers"]))


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------- incremental run
def incremental_run(
    spark: SparkSession,
    location: str,
    store: TableStore,
    as_of: dt.date = DEFAULT_AS_OF,
    aging_edges=DEFAULT_AGING_EDGES,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Merge new rows into the three facts by mark, rebuild dimensions, aging and marts, commit all at once.

    Returns (table_name, rows_read, row_count) for the three facts.  A run
    stopped before its commit changes nothing, so starting it again gives the
    same tables as one uninterrupted run.
    """
    run_ts = _run_ts(run_ts)
    run_id = new_run_id()
    wh = Warehouse.from_location(spark, location, as_of=as_of, aging_edges=aging_edges)
    committed: list[str] = []

    def put(name: str, df: DataFrame) -> DataFrame:
        store.write(_stamp(with_own_key(df, name), run_ts), name, run_id)
        committed.append(name)
        return spark.read.parquet(store.version_path(name, run_id)).drop("built_at")

    stats = []
    merged = {}
    for table in FACT_TABLES:
        names, rows_read = merge_fact(store, wh, table, run_id, run_ts)
        committed += names
        merged[table] = store.read(table, pending=(run_id, names)).drop("built_at")
        stats.append((table, rows_read))
    dims = {name: put(name, wh.table(name)) for name in DIMENSION_TABLES}
    _rebuild_downstream(put, merged["fct_claims"], merged["fct_denials"], dims, as_of, wh.aging_edges)
    store.commit(run_id, committed)
    read = spark.createDataFrame(stats, "table_name string, rows_read bigint")
    return read.join(_row_counts(merged), "table_name").select("table_name", "rows_read", "row_count")


def incremental_vs_full_drift(
    spark: SparkSession, location: str, mark=DEFAULT_SPLIT, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Claim lines whose incrementally merged fact differs from a full rebuild (both sides present)."""
    inc = incremental_fact_merge(spark, location, "fct_claims", (mark, None), as_of)
    full = Warehouse.from_location(spark, location, as_of=as_of).fct_claims
    a = inc.select("claim_id", "claim_line_id",
                   F.col("paid_amount").alias("paid_incremental"), F.col("denied_amount").alias("_den_inc"),
                   F.col("payment_count").alias("_pc_inc"), F.col("denial_count").alias("denials_incremental"),
                   F.col("claim_status").alias("status_incremental"))
    b = full.select("claim_id", "claim_line_id",
                    F.col("paid_amount").alias("paid_full"), F.col("denied_amount").alias("_den_full"),
                    F.col("payment_count").alias("_pc_full"), F.col("denial_count").alias("denials_full"),
                    F.col("claim_status").alias("status_full"))
    j = a.join(b, [a["claim_id"].eqNullSafe(b["claim_id"]), a["claim_line_id"].eqNullSafe(b["claim_line_id"])], "inner")
    differs = (
        ~a["paid_incremental"].eqNullSafe(b["paid_full"]) | ~a["_den_inc"].eqNullSafe(b["_den_full"])
        | ~a["_pc_inc"].eqNullSafe(b["_pc_full"]) | ~a["denials_incremental"].eqNullSafe(b["denials_full"])
        | ~a["status_incremental"].eqNullSafe(b["status_full"])
    )
    return j.where(differs).select(
        a["claim_id"], a["claim_line_id"], "paid_incremental", "paid_full", "denials_incremental", "denials_full",
        "status_incremental", "status_full",
    )


def published_warehouse(
    spark: SparkSession,
    location: str,
    root: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    aging_edges=DEFAULT_AGING_EDGES,
) -> tuple[TableStore, dict[str, DataFrame]]:
    """The committed dimension, fact, aging and mart tables under ``root``, building them first if absent.

    Checks and reports then read each table once from storage instead of
    recomputing the lineage for every rule or report.
    """
    store = TableStore(spark, root or warehouse_root(spark, location))
    names = DIMENSION_TABLES + FACT_TABLES + ("fct_aging",) + MART_TABLES
    if any(n not in store.current_versions() for n in names):
        full_build(spark, location, store.root, as_of, aging_edges)
    return store, {n: store.read(n).drop("built_at") for n in names}
