"""Reduce re-sent feeds to the current version of every record.

Feeds are append-only: a record re-sent with a later ``_loaded_at`` supersedes
the earlier one, and rows equal in key and load time are exact copies.  The
latest row per key is chosen with a ``row_number`` window filtered to 1,
which Spark plans as a per-key group limit: a partial top-1 runs before the
shuffle, so repeated versions never cross the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.operators.joins import crowded_values
from claimwise.schemas import NATURAL_KEYS


def _one_per_key(df: DataFrame, keys: Sequence[str], order, together: str | None) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order)

    def kept(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")

    if together is None:
        return kept(df)
    crowded = crowded_values(df, together)
    if crowded:  # their copies collapse before they meet in one task
        many = F.coalesce(F.col(together).isin(crowded), F.lit(False))
        df = df.where(~many).unionByName(kept(df.where(many)))
    return kept(df.repartition(together))


def latest_versions(df: DataFrame, keys: Sequence[str], order_col: str = "_loaded_at", together: str | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col`` (NULL key values form their own key).

    ``together`` names one of the keys by which the rows are joined or grouped
    next: they then move once, to where that step needs them.
    """
    return _one_per_key(df, keys, F.col(order_col).desc_nulls_last(), together)


def first_versions(df: DataFrame, keys: Sequence[str], order_col: str = "_loaded_at", together: str | None = None) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_col``: the record as it first arrived."""
    return _one_per_key(df, keys, F.col(order_col).asc_nulls_last(), together)


def latest_by_key(df: DataFrame, key: str, order_col: str = "_loaded_at") -> DataFrame:
    """The row with the greatest ``order_col`` for each value of ``key``, as a grouped aggregate.

    Spark knows that a grouped table has one row per key, so it drops a left
    join to it from every plan that uses none of its columns.
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), order_col).alias("_latest"))
    return latest.select(*[F.col(c) if c == key else F.col(f"_latest.{c}") for c in df.columns])


def version_summary(df: DataFrame, source_table: str, keys: Sequence[str]) -> DataFrame:
    """Per key: ``record_key`` (key values joined by ``|``, NULL as empty), versions seen and latest load."""
    record_key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"), F.max("_loaded_at").alias("latest_loaded_at")
    ).select(
        F.lit(source_table).alias("source_table"),
        record_key.alias("record_key"),
        "versions", "latest_loaded_at",
    )


def current_versions(staged: Mapping[str, DataFrame]) -> DataFrame:
    """One row per feed and natural key with its version count and latest load time."""
    out = None
    for name in ("claims", "payments", "denials", "patients", "providers", "payers"):
        part = version_summary(staged[name], name, NATURAL_KEYS[name])
        out = part if out is None else out.unionByName(part)
    return out
