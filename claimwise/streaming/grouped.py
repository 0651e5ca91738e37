"""Totals per group over the current version of every record, kept true after each micro-batch.

A record that is sent again may change its amounts, or move to another group: a
payment may name another claim, payer or date.  Totals such as a first date
cannot be taken back by subtraction.  So the stream keeps each group's records
beside the totals, and a batch totals anew only the groups that it touches, the
ones that records leave included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.operators.versions import latest_versions
from claimwise.plans.incremental import null_safe_match
from claimwise.plans.storage import TableStore, stored
from claimwise.streaming.feeds import batch_run_id

RECORDS, MEMBERS, TOTALS = "records", "members", "totals"


class GroupTotals:
    """``foreachBatch`` sink that maintains ``totals(records)``, one row for each value of ``group_keys``.

    The newest ``_loaded_at`` of each of ``record_keys`` counts, whatever the
    order of arrival, and exact copies change nothing.  Three tables are
    committed together: where each record belongs, the records by group, and
    the totals.  A batch replayed after a failure is skipped.
    """

    def __init__(self, store: TableStore, record_keys: Sequence[str], group_keys: Sequence[str],
                 totals: Callable[[DataFrame], DataFrame]):
        self.store, self.totals = store, totals
        self.record_keys, self.group_keys = list(record_keys), list(group_keys)

    def _held(self, table: str, wanted: DataFrame, keys: list[str], pending=None) -> DataFrame | None:
        """Stored rows with the keys of ``wanted``, from the parts that may hold them."""
        found = self.store.read(table, self.store.parts_of(wanted, keys), pending)
        return None if found is None else found.join(wanted, null_safe_match(found, wanted, keys), "left_semi")

    def _changes(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Records of the batch that are new or newer than the stored ones, and the stored ones that they replace."""
        place = [*self.record_keys, *self.group_keys, "_loaded_at"]
        held = self._held(RECORDS, batch.select(*self.record_keys), self.record_keys)
        held = stored(batch.select(*place).limit(0) if held is None else held.select(*place), "held_records")
        old = held.select(*self.record_keys, F.col("_loaded_at").alias("_held"), F.lit(True).alias("_known"))
        changed = stored(
            batch.join(old, null_safe_match(batch, old, self.record_keys), "left")
            .where(F.col("_known").isNull() | (batch["_loaded_at"] > F.col("_held"))).select(*[batch[c] for c in batch.columns]),
            "changed_records",
        )
        return changed, held.join(changed, null_safe_match(held, changed, self.record_keys), "left_semi")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store, run_id, marker = self.store, batch_run_id(batch_id), f"{TOTALS}/_batch"
        if store.current_versions().get(marker, "") >= run_id:
            return
        changed, replaced = self._changes(stored(latest_versions(batch, self.record_keys), "record_batch"))
        # A replaced record leaves an empty mark in its group, unless its new version stays there.
        left = replaced.drop("_loaded_at").withColumn("_present", F.lit(False))
        members = stored(latest_versions(
            changed.withColumn("_present", F.lit(True)).unionByName(left, allowMissingColumns=True),
            [*self.group_keys, *self.record_keys], order_col="_present",
        ), "group_members")
        names = store.upsert(changed.select(*self.record_keys, *self.group_keys, "_loaded_at"), RECORDS, run_id, self.record_keys)
        moved = store.upsert(members, MEMBERS, run_id, [*self.group_keys, *self.record_keys], self.group_keys)

        touched = stored(members.select(*self.group_keys).distinct(), "touched_groups")
        now = self.totals(self._held(MEMBERS, touched, self.group_keys, (run_id, moved)).where("_present").drop("_present"))
        now = now.withColumn("_present", F.lit(True))
        rows = touched.join(now, null_safe_match(touched, now, self.group_keys), "left").select(
            *[touched[k] for k in self.group_keys], *[now[c] for c in now.columns if c not in self.group_keys]
        )
        names += [*moved, *store.upsert(stored(rows, "group_totals"), TOTALS, run_id, self.group_keys)]
        store.commit(run_id, [*names, marker])

    def result(self, feed: DataFrame) -> DataFrame:
        """The totals of all groups that have records; ``feed`` gives the columns if nothing has arrived yet."""
        found = self.store.read(TOTALS)
        if found is None:
            return self.totals(self.store.spark.createDataFrame([], feed.schema))
        return found.where("_present").drop("_present")
