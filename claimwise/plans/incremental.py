"""Incremental loading: high-water marks, upserts by key and schema evolution.

A fact table remembers the greatest ``_loaded_at`` it holds (its mark).  A
run selects only source rows loaded strictly after the mark -- the mark is a
literal, so Parquet skips row groups below it -- computes fact rows for them
and upserts them by key: target rows with a key in the batch are replaced,
the rest kept, nothing deleted.  Rows already merged are never re-read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame | None, col: str = "_loaded_at"):
    """Greatest ``col`` of the target, or None for no target or an empty one (load everything)."""
    if target is None:
        return None
    return target.agg(F.max(col)).first()[0]


def incremental_filter(source: DataFrame, mark, col: str = "_loaded_at") -> DataFrame:
    """Rows loaded strictly after ``mark``; every row when ``mark`` is None (first run or full refresh)."""
    if mark is None:
        return source
    return source.where(F.col(col) > F.lit(mark))


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Join condition equating ``keys`` of both sides, with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merge_upsert(target: DataFrame | None, batch: DataFrame, replace_keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose ``replace_keys`` occur in the batch, insert the rest, delete nothing.

    Keys compare NULL-safely, so a record with a NULL key part is still
    replaced by its newer version rather than duplicated.
    """
    if target is None:
        return batch
    target = sync_columns(target, batch)
    keys = batch.select(*replace_keys).distinct()
    kept = target.join(keys, null_safe_match(target, keys, replace_keys), "left_anti")
    return kept.unionByName(batch)


def sync_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Reshape target rows to the batch's columns: new columns NULL, removed ones dropped, types followed."""
    have = set(target.columns)
    cols = []
    for f in batch.schema.fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def as_timestamp(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def evolve_and_merge(target: DataFrame, batch: DataFrame, keys: Sequence[str], order_col: str = "_loaded_at") -> DataFrame:
    """Upsert a batch whose columns changed: the result has exactly the batch's columns and types.

    The batch is first reduced to its latest version per key; target rows
    with a key in the batch are replaced, the others keep their values cast to
    the new types, with NULL in columns they did not have.
    """
    from claimwise.operators.versions import latest_versions

    return merge_upsert(target, latest_versions(batch, keys, order_col), keys)
