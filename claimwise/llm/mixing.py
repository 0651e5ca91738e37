"""Mixing sources to target weights with a cap on repetition.

Each source should supply words in proportion to its weight, but no source
may be repeated more than a number of epochs.  Sources that would exceed it
are clamped, and what they cannot supply goes to the others by weight.  This
is water filling: all sources rise with one level times their weight until
they hit their caps, and the level is found where the total is met.

A source then supplies every document a whole number of times, and once more
the documents whose seeded hash lies under a cut.  The cut is placed by word
counts, not by chance, so even a source with few long documents meets its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.plans.storage import stored

MAX_EPOCHS = 2.0
# Hash cells per source in which words are counted before one cell is cut exactly.
CELLS = 4096
_CELL_BITS = 12


def count_words(text: Column) -> Column:
    """Runs of characters other than blanks and ASCII line or page breaks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``(source, weight)``: the weights dealt in turn to the sources in code point order, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().withColumn("_rank", rank).select(
        "source", F.get(F.array(*map(F.lit, weights)), F.pmod("_rank", F.lit(len(weights)))).alias("weight")
    )


def water_fill(sources: DataFrame, share: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources(source, weight, source_size)``, one row a source.

    Targets add up to ``share`` times all sizes or, if the caps forbid that, to all caps.
    """
    everything = Window.partitionBy(F.lit(0))
    rising = everything.orderBy("_full", F.col("source").asc_nulls_last())
    filled = sources.withColumn("_cap", F.col("source_size") * F.lit(max_epochs)).withColumn(
        "_full", F.col("_cap") / F.col("weight")
    ).withColumn(
        # The level if exactly the sources before this one are clamped.
        "_level",
        (F.lit(share) * F.sum("source_size").over(everything) - F.sum("_cap").over(rising) + F.col("_cap"))
        / F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    )
    level = F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))).over(everything)["_level"]
    return filled.withColumn(
        "target", F.least("_cap", F.coalesce(level * F.col("weight"), F.col("_cap")))
    ).drop("_cap", "_full", "_level")


def _draw(key: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)


def mix_sources(
    documents: DataFrame, weights: DataFrame | None = None, share: float = 1.5, max_epochs: float = MAX_EPOCHS,
    seed: int = 11, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Every row of ``documents`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the row (0 or more, at most
    ``max_epochs`` rounded up); together a source's rows supply its ``target``
    to within about half a document.  The mix holds ``share`` times all words.
    ``weights(source, weight)`` defaults to :func:`cycling_weights`; a source
    it lacks weighs 1.  NULL is a source of its own.  Rows with equal ids are
    taken alike; a text without words has size 0 and counts for nothing.
    """
    sized = documents.select(
        F.col(source_col).alias("source"), _draw(F.col(id_col), seed).alias("_draw"),
        count_words(F.col(text_col)).alias("size"),
    )
    cells = stored(
        sized.groupBy("source", F.shiftright("_draw", 63 - _CELL_BITS).alias("_cell")).agg(F.sum("size").alias("size")),
        "mixing_cells",
    )
    sources = cells.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = cycling_weights(sources) if weights is None else weights
    known = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))
    weighed = sources.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(
        {"weight": 1.0}
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = water_fill(weighed, share, max_epochs).withColumn(
        "_whole", F.floor(rate + F.lit(1e-9)).cast("int")
    ).withColumn("_more", F.greatest(F.lit(0.0), F.col("target") - F.col("_whole") * F.col("source_size")))

    # The cell in which the words of the documents taken once more reach what is missing.
    earlier = Window.partitionBy("source").orderBy("_cell")
    reached = cells.withColumn("_upto", F.sum("size").over(earlier)).withColumn("_before", F.col("_upto") - F.col("size"))
    plan = plan.withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    cut = stored(
        reached.join(plan, same).groupBy("_source", "source_size", "target", "_whole", "_more").agg(
            F.min_by(F.struct("_cell", "_before"), "_cell").alias("_none"),
            F.min(F.when(F.col("_upto") > F.col("_more"), F.struct("_cell", "_before"))).alias("_cut"),
        ).drop("_none"),
        "mixing_plan",
    )
    # Only documents of those cells, one in thousands, are put in order.
    order = Window.partitionBy("source").orderBy("_draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge = (
        sized.withColumn("_cell", F.shiftright("_draw", 63 - _CELL_BITS))
        .join(cut, same & (F.col("_cell") == F.col("_cut._cell")))
        .withColumn("_upto", F.col("_cut._before") + F.sum("size").over(order))
        .where(F.col("_upto") - F.col("size") / 2 <= F.col("_more"))
        .groupBy(F.col("source").alias("_edge_source")).agg(F.max("_draw").alias("_last"))
    )
    bounds = cut.join(edge, F.col("_source").eqNullSafe(F.col("_edge_source")), "left").select(
        "_source", "source_size", "target", "_whole",
        F.coalesce("_last", F.shiftleft(F.col("_cut._cell"), 63 - _CELL_BITS) - 1).alias("_last"),
    )
    bounds = stored(bounds, "mixing_bounds")
    once_more = (_draw(F.col(id_col), seed) <= F.col("_last")).cast("int")
    kept = [c for c in documents.columns if c not in ("size", "source_size", "target", "copies")]
    return documents.select(*kept).join(bounds, F.col(source_col).eqNullSafe(F.col("_source")), "left").select(
        *kept, count_words(F.col(text_col)).alias("size"), "source_size", "target",
        (F.col("_whole") + F.coalesce(once_more, F.lit(0))).alias("copies"),
    )
