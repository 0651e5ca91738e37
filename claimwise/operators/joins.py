"""Join helpers that keep the physical plan safe at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.config import BROADCAST_ROW_LIMIT


_checked: dict[tuple, bool] = {}


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the (small) lookup.  A
    larger side is returned unchanged, so Spark falls back to a shuffled join
    (and adaptive execution may still broadcast it if its runtime size is
    small).  The outcome is remembered per plan and set of input files, so a
    lookup is counted once per process until its files change.
    """
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    small = _checked.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _checked[key] = small
    return F.broadcast(df) if small else df


# Share of rows above which a join key counts as hot.
HOT_KEY_SHARE = 0.001
# Number of ways a hot key's rows are split across tasks.
SALT_BUCKETS = 64
# Rows of one value that any task can hold, whatever their share.
CROWD = 1000
_crowded: dict[tuple, list] = {}


def frequent_values(df: DataFrame, column: str, min_share: float = HOT_KEY_SHARE) -> list:
    """Values of ``column`` holding more than ``min_share`` of the rows (at most ``1 / min_share`` values).

    One narrow grouped count, combined map-side, so only (value, count) pairs
    cross the network; the short list of hot values is returned to the driver.
    """
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    # ``total`` is a single-row global aggregate.
    hot = counts.crossJoin(F.broadcast(total)).where(F.col("_c") > F.lit(min_share) * F.col("_n"))
    return [r[0] for r in hot.select(column).collect()]


def crowded_values(df: DataFrame, column: str, min_share: float = HOT_KEY_SHARE) -> list:
    """Like :func:`frequent_values`, for a column of mostly different values: none of them is moved.

    A first pass names at most ``1 / min_share`` values, among them all frequent
    ones; a second counts these.  The outcome is remembered per plan and set of
    input files.
    """
    key = (df.select(column).semanticHash(), tuple(sorted(df.inputFiles())), column, min_share)
    if key not in _crowded:
        named = [v for v in df.stat.freqItems([column], min_share).first()[0] or [] if v is not None]
        counts = df.groupBy(F.when(F.col(column).isin(named), F.col(column)).alias("value")).count().collect() if named else []
        total = sum(r["count"] for r in counts)
        _crowded[key] = [r["value"] for r in counts if r["value"] is not None and r["count"] > max(min_share * total, CROWD)]
    return _crowded[key]


def salted_left_join(
    fact: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_values: list,
    salt_by: list[str],
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Left join on ``key`` where rows of hot key values are spread over ``buckets`` tasks.

    Fact rows of a hot value get a salt from a hash of ``salt_by``; the lookup
    rows of hot values are repeated once per salt (a few rows each), all other
    rows use salt 0.  The join runs on (key, salt), so one value holding a
    third of the fact no longer lands in a single task.
    """
    if not hot_values:
        return fact.join(lookup, key, "left")
    hot = F.col(key).isin(hot_values)
    salted_fact = fact.withColumn(
        "_salt", F.when(hot, F.pmod(F.xxhash64(*salt_by), F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    )
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_lookup = lookup.withColumn("_salt", F.explode(salts))
    return salted_fact.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def lookup_join(fact: DataFrame, lookup: DataFrame, key: str, hot_values=None,
                salt_by: list[str] | None = None, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left join to a lookup: broadcast if it is proven small, else salted for hot keys, else shuffled.

    ``hot_values`` may be a list or a function returning one; the function is
    only called when the lookup is too large to broadcast.
    """
    small = broadcast_if_bounded(lookup, max_rows)
    if small is not lookup or hot_values is None or not salt_by:
        return fact.join(small, key, "left")
    hot = hot_values() if callable(hot_values) else hot_values
    return salted_left_join(fact, lookup, key, hot, salt_by)
