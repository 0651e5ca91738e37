"""Exact per-group quantiles without gathering a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, so a group holding a large share of the rows becomes one huge task.
Here the selection takes two passes instead:

1. a mergeable quantile sketch per group gives ``buckets - 1`` bucket bounds;
2. every row is counted into its bucket (grouped counts, combined map-side),
   and running counts over the few buckets of a group locate the bucket and
   the rank inside it of each needed order statistic;
3. only the rows of those target buckets are sorted, about ``n / buckets``
   rows per needed rank.

Quantiles use linear interpolation between the order statistics at
``floor(p * (n - 1))`` and ``ceil(p * (n - 1))``, as ``percentile`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.operators.joins import broadcast_if_bounded

DEFAULT_BUCKETS = 256


def exact_group_quantiles(
    df: DataFrame, group: str, value: str, probs: Sequence[float], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Per group: ``_n`` (non-NULL values) and ``q0 .. q{k-1}``, the exact quantiles at ``probs``."""
    rows = df.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_v"))
    grid = [i / buckets for i in range(1, buckets)]
    stats = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", grid, 10 * buckets).alias("_bounds")
    )
    placed = rows.join(broadcast_if_bounded(stats.select(group, "_bounds")), group).select(
        group, "_v", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))).alias("_bucket")
    )
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = placed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_before", F.coalesce(F.sum("_c").over(before), F.lit(0))
    )
    wanted = stats.select(
        group, "_n",
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_pi", "_p"),
    ).withColumn("_h", (F.col("_n") - 1) * F.col("_p"))
    ranks = wanted.select(group, "_pi", "_h", F.explode(F.array(F.floor("_h"), F.ceil("_h"))).alias("_rank"))
    targets = ranks.join(per_bucket, group).where(
        (F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_c"))
    ).select(group, "_pi", "_h", "_rank", "_bucket", (F.col("_rank") - F.col("_before")).alias("_in"))
    needed = targets.select(group, "_bucket").distinct()
    in_bucket = Window.partitionBy(group, "_bucket").orderBy("_v")
    ordered = placed.join(needed, [group, "_bucket"], "left_semi").withColumn(
        "_pos", F.row_number().over(in_bucket) - 1
    )
    picked = targets.join(ordered, [group, "_bucket"]).where(F.col("_pos") == F.col("_in")).select(
        group, "_pi", "_h", "_rank", "_v"
    )
    q = picked.groupBy(group, "_pi", "_h").agg(
        F.min_by("_v", "_rank").alias("_lo"), F.max_by("_v", "_rank").alias("_hi")
    ).withColumn("_q", F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo")))
    wide = q.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("_pi", "_q"))).alias("_m"))
    return stats.select(group, "_n").join(wide, group).select(
        group, "_n", *[F.col("_m")[i].alias(f"q{i}") for i in range(len(probs))]
    )
