"""Near-duplicate documents by SetSketch registers, verified on full shingle sets.

1. Every text becomes its set of word shingles.  A SetSketch keeps, for each
   of its registers, the smallest of one exponential draw per shingle, as its
   position on an exponential scale.  Sketches merge by maximum, and two texts
   share a register about as often as their sets overlap.
2. Registers are cut into bands.  Texts that agree on a whole band meet in a
   bucket.  There each is paired with one hub, the text that meets the most
   others overall: copies of one original all pair with the original, so the
   number of pairs grows with the texts, not with its square.
3. A likelihood over all registers drops pairs that are surely too different;
   the full shingle sets decide the others, and connected pairs form groups.
4. Texts that share a bucket with more than the hub, but not the hub's group,
   are compared with the others there block by block, so links that miss the
   hubs are found too.

Full sets are made only of texts that one of the last two steps compares.

Texts with equal sets are one node throughout, however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.sampling import likely_among
from claimwise.llm.text_arrays import SPACES, find_words, hash_words, mix, separators, text_slices
from claimwise.operators.components import connected_components
from claimwise.plans.storage import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
REGISTERS = 256
# Chance to miss a pair exactly at the similarity threshold in every band.
MISSED = 1e-4
# Base of the exponential scale; closer to 1 separates similar sets better.
BASE = 1.001
TOP = (1 << 16) - 1
# Pairs whose likelihood at the threshold is this many times smaller than at its best are dropped unverified.
UNLIKELY = 1e-9
# Most texts on either side of one comparison block, on average.
BLOCK = 256

_SEPARATORS = separators(SPACES)
_rng = np.random.Generator(np.random.PCG64(77))
_FACTORS = _rng.integers(1, 2**63, REGISTERS, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, REGISTERS, dtype=np.uint64)


def band_rows(percent: int, registers: int = REGISTERS, missed: float = MISSED) -> int:
    """The longest band with which a pair at the threshold is missed with a chance of at most ``missed``."""
    share = percent / 100
    return max(r for r in range(1, registers + 1) if r == 1 or (1 - share**r) ** (registers // r) <= missed)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a text with fewer words is one shingle of them all."""
    factors = np.cumprod(np.full(size, 0x9E3779B97F4A7C15, np.uint64))
    for texts in text_slices(pc.ascii_lower(pc.fill_null(column, ""))):
        words = find_words(texts, _SEPARATORS)
        codes, bounds = hash_words(texts, words), words.bounds(len(texts))
        count = max(0, len(codes) - size + 1)
        shingles = np.zeros(count, np.uint64)
        for i, factor in enumerate(factors):
            shingles += codes[i : i + count] * factor
        shingles = mix(shingles)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= size:
                yield np.unique(shingles[first : last - size + 1])
            elif last > first:
                whole = (codes[first:last] * factors[: last - first]).sum(keepdims=True)
                yield mix(whole + np.uint64(last - first))
            else:
                yield np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set that is not empty."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for a in range(0, len(shingles), 512):
        draws = (shingles[a : a + 512, None] ^ _SHIFTS) * _FACTORS
        smallest = np.minimum(smallest, draws.min(0))
    exponential = -np.log1p(-(smallest.astype(np.float64) + 1) / 2**64 * (1 - 1e-12))
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype("<u2")


def may_be_similar(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of sketches leave a similarity of ``percent`` or more plausible.

    ``left`` and ``right`` have one row of registers a pair, ``sizes`` two set
    sizes.  The joint likelihood of a similarity J follows from how many
    registers are larger on the left, larger on the right, and equal.
    """
    above, below = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    u = (sizes[:, 0] / sizes.sum(1))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :]
    possible = grid <= np.minimum(u / v, v / u) + 1e-9

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9)

    more, less = chance(u - v * grid), chance(v - u * grid)
    logs = above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(
        np.maximum(1 - more - less, 1e-9)
    )
    logs = np.where(possible, logs, -np.inf)
    # One grid step of tolerance below the threshold.
    return logs[:, max(0, percent - 1) :].max(1) >= logs.max(1) + np.log(UNLIKELY)


def _node(shingles: np.ndarray) -> bytes:
    """A 128-bit hash of a set that is not empty."""
    return np.array([shingles.sum(), mix(shingles ^ np.uint64(0xD6E8FEB86659FD93)).sum()]).tobytes()


def _sketches(texts: DataFrame, size: int, rows: int) -> DataFrame:
    """Per text: id, ``n_shingles``, ``node`` (a 128-bit hash of the set), band hashes and registers."""
    factors = np.cumprod(np.full(rows, 0xD6E8FEB86659FD93, np.uint64))
    bands = REGISTERS // rows

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, keys, registers = [], [], [], []
            for found in shingle_sets(batch.column(1), size):
                counts.append(len(found))
                if not len(found):
                    nodes.append(None), keys.append(None), registers.append(None)
                    continue
                own = sketch(found)
                nodes.append(_node(found))
                cut = own[: bands * rows].reshape(bands, rows).astype(np.uint64)
                keys.append(mix((cut * factors).sum(1) + np.arange(bands, dtype=np.uint64)).view(np.int64))
                registers.append(own.tobytes())
            yield pa.record_batch(
                [
                    batch.column(0), pa.array(counts, pa.int64()), pa.array(nodes, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())), pa.array(registers, pa.binary()),
                ],
                ["id", "n_shingles", "node", "bands", "registers"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        read, f"id {kind}, n_shingles long, node binary, bands array<long>, registers binary"
    )


def _full_sets(texts: DataFrame, unique: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``(node, shingles)`` of some nodes, stored, from the text of the one id that ``unique`` names for each."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                found = [s for s in shingle_sets(batch.column(0).slice(at, 512), size) if len(s)]
                yield pa.record_batch(
                    [pa.array(map(_node, found), pa.binary()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                    ["node", "shingles"],
                )

    ids = unique.join(nodes, "node", "left_semi").select("id")
    found = likely_among(texts, ids, "id").select("text").mapInArrow(read, "node binary, shingles array<long>")
    return stored(found.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "shingle_sets")


def _plausible(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (
                    np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, REGISTERS) for i in (2, 3)
                )
                sizes = np.column_stack([batch.column(i).to_numpy() for i in (4, 5)]).astype(np.float64)
                batch = batch.select(["u", "v"]).filter(pa.array(may_be_similar(a, b, sizes, percent)))
                yield batch

    return keep


def _links_in_block(percent: int):
    """Links between texts of one block and texts not yet in their group, as ``(u, v)``."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asking = table["asking"].to_numpy()
        nodes, groups = table["node"].to_pylist(), table["component"].to_pylist()
        lists = table["shingles"].combine_chunks()
        starts = lists.offsets.to_numpy()
        _, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        starts = starts - starts[0]
        sizes = np.diff(starts)
        marked, links = np.zeros(len(codes) + 1, bool), []
        for i in np.flatnonzero(asking):
            own = codes[starts[i] : starts[i + 1]]
            marked[own] = True
            shared = np.add.reduceat(marked[codes], starts[:-1], dtype=np.int64)
            marked[own] = False
            linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
            # One link to each other group is enough to join it.
            found = {groups[j]: nodes[j] for j in np.flatnonzero(linked) if groups[j] != groups[i]}
            links += [(nodes[i], other) for other in found.values()]
        return pa.table([pa.array([link[i] for link in links], pa.binary()) for i in (0, 1)], ["u", "v"])

    return compare


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Per row: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their sets of shingles overlap by ``percent`` of
    their union or more; ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks the rows that carry it.  Words are separated by
    ASCII white space and compared without the case of A to Z.  Texts that are
    NULL or have no words are linked with nothing.  Of rows repeating one id,
    all are kept or none; rows without an id count as repeating one.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = band_rows(percent)
    sketches = stored(_sketches(texts, shingle_words, rows), "sketches")
    nodes = stored(
        sketches.where(F.col("node").isNotNull()).groupBy("node").agg(F.min("id").alias("id")), "sketch_nodes"
    )
    unique = sketches.join(nodes, ["node", "id"], "left_semi").dropDuplicates(["node"])

    # Texts by bucket, for buckets that hold two or more.
    dealt = unique.select("node", F.explode("bands").alias("bucket"))
    full = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(dealt.join(full, "bucket"), "sketch_buckets")
    meets = members.groupBy("node").agg(F.sum("n").alias("meets"))
    hubs = members.join(meets, "node").groupBy("bucket").agg(F.max(F.struct("meets", "node"))["node"].alias("hub"))
    pairs = members.join(hubs, "bucket").where(F.col("node") != F.col("hub")).select(
        F.col("node").alias("u"), F.col("hub").alias("v")
    ).distinct()

    def side(name: str) -> DataFrame:
        return unique.select(
            F.col("node").alias(name), F.col("registers").alias(f"r_{name}"), F.col("n_shingles").alias(f"n_{name}")
        )

    likely = pairs.join(side("u"), "u").join(side("v"), "v").select("u", "v", "r_u", "r_v", "n_u", "n_v").mapInArrow(
        _plausible(percent), "u binary, v binary"
    )
    likely = stored(likely, "likely_pairs")
    ends = likely.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    links = stored(_verified(likely, _full_sets(texts, unique, ends, shingle_words), percent), "near_duplicate_links")
    groups = connected_components(links)

    blocks = stored(_blocks_to_compare(members, hubs, groups), "near_duplicate_blocks")
    sets = _full_sets(texts, unique, blocks.select("node").distinct(), shingle_words)
    more = blocks.join(sets, "node").groupBy("bucket", "a", "q").applyInArrow(
        _links_in_block(percent), "u binary, v binary"
    ).distinct()
    links = links.unionByName(more)
    groups = connected_components(links)

    labelled = nodes.join(groups, "node", "left").select("node", "id", F.coalesce("component", "node").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("id").alias("component_id"))
    by_node = labelled.join(smallest, "root").select("node", "component_id")
    return sketches.select("id", "n_shingles", "node").join(by_node, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def _similar(a: Column, b: Column, percent: int) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    a = sets.select(F.col("node").alias("u"), F.col("shingles").alias("set_u"))
    b = sets.select(F.col("node").alias("v"), F.col("shingles").alias("set_v"))
    return pairs.join(a, "u").join(b, "v").where(_similar(F.col("set_u"), F.col("set_v"), percent)).select("u", "v")


def _blocks_to_compare(members: DataFrame, hubs: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts that share a bucket but are in different groups so far, dealt out for comparison.

    In each bucket, the texts outside the hub's group ask, and all texts
    answer.  Both sides are dealt into blocks of bounded size, and one task
    compares a block of one side with a block of the other.  A bucket of two
    needs no more: its texts were compared as text and hub.
    """
    members = members.where("n > 2")
    group_of = groups.select("node", "component")
    placed = members.join(group_of, "node", "left").withColumn("component", F.coalesce("component", "node"))
    hub_group = placed.join(hubs, "bucket").where(F.col("node") == F.col("hub")).select(
        "bucket", F.col("component").alias("hub_component")
    )
    placed = placed.join(hub_group, "bucket").withColumn("outside", F.col("component") != F.col("hub_component"))
    asking = placed.groupBy("bucket").agg(F.count_if("outside").alias("askers")).where("askers > 0")
    placed = placed.join(asking, "bucket")

    def blocks(n: str) -> Column:
        return F.ceil(F.col(n) / F.lit(BLOCK)).cast("int")

    def own(n: str) -> Column:
        return F.array(F.pmod(F.xxhash64("node"), blocks(n)).cast("int"))

    def every(n: str) -> Column:
        return F.sequence(F.lit(0), blocks(n) - 1)

    answers = placed.select("node", "component", "bucket", F.lit(False).alias("asking"), own("n").alias("a"), every("askers").alias("q"))
    asks = placed.where("outside").select("node", "component", "bucket", F.lit(True).alias("asking"), every("n").alias("a"), own("askers").alias("q"))
    return answers.unionByName(asks).withColumn("a", F.explode("a")).withColumn("q", F.explode("q"))
