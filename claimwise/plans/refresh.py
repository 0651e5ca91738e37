"""Keeping the published claim fact true to late payments, denials and master records.

An incremental merge only sees claim lines that are new.  A payment that
arrives a month later, or is corrected or moved to another claim, changes
lines that no feed sends again.  A refresh therefore goes from every newly
loaded row to the claims it touches, recomputes those alone, and writes only
the parts of the fact in which a value really changed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.operators import facts
from claimwise.operators.keys import with_own_key
from claimwise.operators.versions import latest_versions
from claimwise.plans.incremental import high_water_mark, incremental_filter, null_safe_match
from claimwise.plans.storage import TableStore, new_run_id, stored
from claimwise.plans.warehouse import Warehouse

FACT, MARK = "fct_claims", "fct_claims_mark"
REPORTED = ("claim_status", "billed_amount", "paid_amount", "denied_amount", "payment_count", "denial_count",
            "outstanding_balance", "first_payment_date")


def newest_load(wh: Warehouse) -> dt.datetime | None:
    """The latest load time over all feeds."""
    loads = [df.agg(F.max("_loaded_at").alias("at")) for df in wh.raw.values()]
    return reduce(DataFrame.unionByName, loads).agg(F.max("at")).first()[0]


def touched_claims(wh: Warehouse, mark: dt.datetime | None) -> DataFrame:
    """Ids of all claims that a row loaded after ``mark`` may change.

    These are claims with new lines; claims that a new payment or denial names,
    or an earlier version of it did; and claims of patients, providers, payers
    and procedures that were unknown before.
    """
    found = [incremental_filter(wh.stg_claims, mark).select("claim_id")]
    for staged, key in ((wh.stg_payments, "payment_id"), (wh.stg_denials, "denial_id")):
        new = incremental_filter(staged, mark).select(key).distinct()
        found.append(staged.join(new, key, "left_semi").select("claim_id"))
    for staged, key in ((wh.stg_patients, "patient_id"), (wh.stg_providers, "provider_id"), (wh.stg_payers, "payer_id"),
                        (wh.stg_procedures, "procedure_code")):
        unknown = incremental_filter(staged.groupBy(key).agg(F.min("_loaded_at").alias("_loaded_at")), mark)
        found.append(wh.stg_claims.join(unknown, key, "left_semi").select("claim_id"))
    return reduce(DataFrame.unionByName, found).where(F.col("claim_id").isNotNull()).distinct()


def _claim_rows(wh: Warehouse, claims: DataFrame) -> DataFrame:
    """Fact rows of some claims, from all their lines, payments and denials."""
    def own(df: DataFrame) -> DataFrame:
        return df.join(claims, "claim_id", "left_semi")

    return facts.fct_claims(
        latest_versions(own(wh.stg_claims), facts.CLAIM_LINE_KEY), facts.claim_payment_rollup(own(wh.payments)),
        facts.claim_denial_rollup(own(wh.denials)), wh.as_of, add_keys=wh.add_dimension_keys,
    )


def _stamped(df: DataFrame) -> DataFrame:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return df.withColumn("built_at", F.lit(now).cast("timestamp_ntz"))


def _write_mark(store: TableStore, run_id: str, at: dt.datetime | None) -> str:
    store.write(store.spark.createDataFrame([(at,)], "loaded_at timestamp_ntz").coalesce(1), MARK, run_id)
    return MARK


def publish_claim_fact(store: TableStore, wh: Warehouse) -> None:
    """Publish the whole claim fact, with the load time up to which it is true."""
    run_id = new_run_id()
    names = store.replace_parts(_stamped(with_own_key(wh.fct_claims, FACT)), FACT, run_id, ["claim_id"], gather=False)
    store.commit(run_id, [*names, _write_mark(store, run_id, newest_load(wh))])


def refresh_claim_fact(store: TableStore, wh: Warehouse) -> DataFrame:
    """Bring the published claim fact up to date; returns the claim lines that are new or look different now.

    ``change`` is 'inserted' or 'updated'.  The new parts and the new mark become
    visible together, so a run that fails is simply started again.  A run
    without newer rows writes nothing and returns no rows.
    """
    published = store.read(FACT)
    known = store.read(MARK)
    mark = known.first()[0] if known is not None else high_water_mark(published)
    newest = newest_load(wh)
    claims = stored(touched_claims(wh, mark), "touched_claims")
    rows = with_own_key(_claim_rows(wh, claims), FACT)

    before = store.read(FACT, store.parts_of(claims, ["claim_id"])).select(*rows.columns)
    before = before.join(claims, "claim_id", "left_semi").select(
        *[F.col(k).alias(f"_{k}") for k in facts.CLAIM_LINE_KEY], F.struct(*rows.columns).alias("_before")
    )
    same_line = [rows[k].eqNullSafe(before[f"_{k}"]) for k in facts.CLAIM_LINE_KEY]
    looks_different = ~F.struct(*REPORTED).eqNullSafe(F.struct(*[F.col(f"_before.{c}").alias(c) for c in REPORTED]))
    changed = stored(
        rows.join(before, same_line, "left").where(~F.struct(*rows.columns).eqNullSafe(F.col("_before"))).select(
            *rows.columns,
            F.when(F.col("_before").isNull(), "inserted").when(looks_different, "updated").alias("change"),
        ),
        "changed_claims",
    )
    if newest is not None and (mark is None or newest > mark):
        run_id, names = new_run_id(), []
        if not changed.isEmpty():
            names = store.upsert(_stamped(changed.drop("change")), FACT, run_id, facts.CLAIM_LINE_KEY, ["claim_id"])
        store.commit(run_id, [*names, _write_mark(store, run_id, newest)])
    return changed.where(F.col("change").isNotNull()).select(*facts.CLAIM_LINE_KEY, "change", *REPORTED)
