"""Stable placement of documents into shards by a hierarchical weighted hash tree.

Shards hang in racks, racks in regions.  A document descends the tree: at each
node every child draws ``-ln(u) / weight`` with a hash ``u`` of the document
id and the child's name, and the smallest draw wins.  A draw depends on the
child's own weight alone, so when weights change, rows move only to or from
the children whose weights changed, and everything below other nodes stays.
A shard that opens a region of its own therefore takes rows from all others
and moves none between them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS_PER_RACK = 2
RACKS_PER_REGION = 2
# Documents per numbering cell; a cell is sorted by one task.
CELL_ROWS = 100_000

# region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def uniform_tree(shards: int) -> Tree:
    """Shards 0, 1, ... of weight 1, filled into racks and regions in order."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        region = rack // RACKS_PER_REGION
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def _draw(key: Column, name: str, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    return -F.ln(uniform) / F.lit(weight)


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard a document id falls into; children of weight 0 take nothing.

    A NULL id is hashed like any other value, so such rows share one shard.
    """
    children = {name: node for name, node in tree.items() if _weight(node) > 0}
    if not children:
        raise ValueError("a shard tree needs a positive weight")
    draws = [_draw(key, f"{path}/{name}", _weight(node)) for name, node in children.items()]
    smallest = F.least(*draws) if len(draws) > 1 else draws[0]
    result = None
    for draw, (name, node) in zip(draws, children.items()):
        place = shard_of(key, node, f"{path}/{name}") if isinstance(node, Mapping) else F.lit(name)
        result = F.when(draw == smallest, place) if result is None else result.when(draw == smallest, place)
    return result.cast("int")


def place_documents(documents: DataFrame, tree: Tree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``documents`` with its text's ``size`` and ``text_crc32``, its ``shard`` and its ``slot``.

    ``size`` is the UTF-8 length plus 1 (a NULL text counts as empty); slots
    run from 0 without gaps within a shard, in an order fixed by id and text,
    so equal rows differ only in their slots.  The result has the columns id,
    size, text_crc32, shard and slot; texts and other columns are not moved.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = documents.select(
        F.col(id_col),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col(id_col), tree).alias("shard"),
    )
    return number_slots(placed, [id_col, "size", "text_crc32"])


def number_slots(placed: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``: gapless numbers from 0 within each shard.

    Rows are dealt into cells by a hash of the first column; cells are counted,
    the counts give each cell its first slot, and only rows of one cell are
    sorted together, so no task orders a whole shard.
    """
    cells = 8 * max(1, -(-placed.count() // CELL_ROWS))
    dealt = placed.withColumn("_cell", F.pmod(F.xxhash64(order[0]), F.lit(cells)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("shard", "_cell").count().select(
        "shard", "_cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first")
    )
    rank = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(*order)) - 1
    return dealt.withColumn("_rank", rank).join(first, ["shard", "_cell"]).select(
        *order, "shard", (F.col("_first") + F.col("_rank")).cast("long").alias("slot")
    )
