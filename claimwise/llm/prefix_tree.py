"""The tree of shared beginnings of conversations, built from double-array tries.

Conversations that begin with the same turns share a node for each of them, so
a node tells how often a beginning occurs, how it goes on, and how many words
a model can skip by reading it once.

1. A turn is known by a digest of its role and text; a conversation becomes the
   string of its turns' digests.  Equal conversations are merged at once.
2. The strings are sorted and cut into ranges of about equal size, however many
   conversations begin alike.  One task packs each range into a double-array
   trie: turns get dense ids, the child of the node in slot s by turn t lies in
   slot BASE[s] + t, and CHECK there names s.  Walking the arrays counts
   conversations, leaves and words.
3. Only nodes on the way to the first or last string of a range can also lie in
   another range.  Their parts are added up globally, less what neighbouring
   ranges both counted.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.mixing import count_words
from claimwise.plans.storage import stored

# Bytes of a turn's digest, and about how many turns one trie holds.
DIGEST = 16
RANGE_TURNS = 2_000_000
# Conversation ids are listed in blocks of 2^16 consecutive numbers.
_BLOCK_BITS = 16
NOTHING = hashlib.sha256(b"").hexdigest()

_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, range int, node binary, parent binary, on_first boolean, on_last boolean, path_words long, "
    "last_words long"
)
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class DoubleArray:
    """BASE and CHECK arrays over dense turn ids; the root is in slot 0."""

    def __init__(self, size: int = 1024):
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0
        self._low = 1

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        width = count + 1024
        while True:
            self._grow(self._low + width)
            found = np.flatnonzero(self.check[self._low : self._low + width] < 0)
            if len(found) >= count:
                return found[:count] + self._low
            width *= 2

    def _base_for(self, turns: np.ndarray, windows: int = 16, width: int = 4096) -> int:
        """A base with a free slot for each of the ascending ``turns``."""
        steps, start = turns - turns[0], self._low
        for _ in range(windows):
            self._grow(start + width + int(steps[-1]) + 1)
            fits = self.check[start : start + width] < 0
            for step in steps[1:].tolist():
                if not fits.any():
                    break
                fits &= self.check[start + step : start + step + width] < 0
            if fits.any():
                return start + int(np.argmax(fits)) - int(turns[0])
            start += width
        # Behind all used slots there is room for any set of turns.
        end = int(np.flatnonzero(self.check >= 0)[-1]) + 1
        self._grow(end + int(steps[-1]) + 1)
        return end - int(turns[0])

    def add_children(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add children of nodes without any; both arrays are sorted by parent and turn, without repeats."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(starts, append=len(parents))
        for at, count in zip(starts[counts > 1].tolist(), counts[counts > 1].tolist()):
            own = turns[at : at + count]
            base = self._base_for(own)
            self.base[parents[at]] = base
            self.check[base + own] = parents[at]
        alone = starts[counts == 1]
        if len(alone):
            slots = self._free(len(alone))
            self.base[parents[alone]] = slots - turns[alone]
            self.check[slots] = parents[alone]
            self._low = int(slots[-1]) + 1

    def child(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The slot of each node's child by a turn, -1 where there is none."""
        slots = self.base[nodes] + turns
        inside = (slots > 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == nodes), slots, -1)


def _dense_ids(codes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ids of the distinct rows of ``codes``, numbered by their first place in ``order``."""
    by_value = np.lexsort((codes[:, 1], codes[:, 0]))
    ranked = codes[by_value]
    group = np.zeros(len(codes), np.int64)
    group[by_value] = np.cumsum(np.any(ranked != np.roll(ranked, 1, 0), 1)) if len(codes) else 0
    _, first, same = np.unique(group[order], return_index=True, return_inverse=True)
    ids = np.empty(len(codes), np.int64)
    ids[order] = np.argsort(np.argsort(first))[same]
    return ids


def _trie_nodes(paths: list[bytes], words: np.ndarray, counts: np.ndarray, firsts: np.ndarray, ends: list[str],
                number: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sorted, distinct conversations, in the columns of ``_NODES``."""
    lengths = np.array([len(p) // DIGEST for p in paths])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    codes = np.frombuffer(b"".join(paths), ">u8").reshape(-1, DIGEST // 8)
    depth_of = np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)
    ids = _dense_ids(codes, np.argsort(depth_of, kind="stable"))

    # Pack the trie level by level.
    trie = DoubleArray()
    at, active = np.zeros(len(paths), np.int64), np.arange(len(paths))
    levels, level_words, visits = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [(active, at.copy())]
    for depth in itertools.count():
        active = active[lengths[active] > depth]
        if not len(active):
            break
        parents, turns = at[active], ids[starts[active] + depth]
        new = np.ones(len(active), bool)
        new[1:] = (parents[1:] != parents[:-1]) | (turns[1:] != turns[:-1])
        order = np.lexsort((turns[new], parents[new]))
        trie.add_children(parents[new][order], turns[new][order])
        at[active] = trie.child(parents, turns)
        visits.append((active, at[active]))
        levels.append(at[active][new])
        level_words.append(words[starts[active][new] + depth])

    # Walk it: members from the top, subtree sums from the bottom.
    size = len(trie.check)
    convs, least = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    for rows, slots in visits:
        np.add.at(convs, slots, counts[rows])
        np.minimum.at(least, slots, firsts[rows])
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for depth in range(len(levels) - 1, -1, -1):
        slots = levels[depth]
        leaves[slots] = np.where(children[slots] == 0, 1, leaves[slots])
        saved[slots] += (convs[slots] - 1) * level_words[depth]
        if depth:
            above = trie.check[slots]
            np.add.at(children, above, 1)
            np.add.at(leaves, above, leaves[slots])
            np.add.at(saved, above, saved[slots])

    # Nodes on the way to the first and last conversation get a digest that other ranges give them, too.
    shared: dict[int, list] = {}
    for side, row in enumerate((0, len(paths) - 1)):
        slot, digest, upto = 0, b"", 0
        for depth in range(lengths[row] + 1):
            above = digest if depth else None
            if depth:
                step = starts[row] + depth - 1
                slot = int(trie.child(np.array([slot]), ids[step : step + 1])[0])
                digest = hashlib.blake2b(digest + paths[row][(depth - 1) * DIGEST : depth * DIGEST], digest_size=DIGEST).digest()
                upto += int(words[step])
            shared.setdefault(slot, [digest, above, False, False, upto])[2 + side] = True

    end_of = dict(zip(at.tolist(), ends))
    for depth, (slots, own_words) in enumerate(zip(levels, level_words)):
        for a in range(0, len(slots), 1 << 16):
            part = slots[a : a + (1 << 16)]
            above = trie.check[part]
            known = [shared.get(s) for s in part.tolist()]
            over = [k[1] if k else shared[p][0] if p in shared else None for k, p in zip(known, above.tolist())]
            yield pa.record_batch([
                pa.array(least[part]), pa.array(np.full(len(part), depth)),
                pa.array(least[above], mask=np.array([x is not None for x in over]) | (depth == 0)),
                pa.array(convs[part]), pa.array(children[part]), pa.array(leaves[part]), pa.array(saved[part]),
                pa.array([end_of.get(s) for s in part.tolist()], pa.string()),
                pa.array(np.full(len(part), number, np.int32)),
                pa.array([k and k[0] for k in known], pa.binary()), pa.array(over, pa.binary()),
                pa.array([bool(k and k[2]) for k in known]), pa.array([bool(k and k[3]) for k in known]),
                pa.array([k and k[4] for k in known], pa.int64()), pa.array(own_words[a : a + (1 << 16)]),
            ], _NODES.replace(",", "").split()[::2])


def _pack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range of rows ``(path, words, block, n, first, ids)``, sorted by path and block."""
    paths, words, counts, firsts, ends, digest = [], [], [], [], [], None
    for batch in batches:
        columns = [batch.column(name) for name in ("path", "n", "first", "ids")]
        for row, (path, n, first, ids) in enumerate(zip(*(c.to_pylist() for c in columns))):
            if not paths or path != paths[-1]:
                if digest:
                    ends.append(digest.hexdigest())
                digest = hashlib.sha256(ids.encode())
                paths.append(path), counts.append(n), firsts.append(first)
                words.append(np.asarray(batch.column("words")[row].values, np.int64))
            else:
                # Further blocks of ids go through the digest one by one, so a list of any length fits.
                digest.update(b"," + ids.encode())
                counts[-1] += n
                firsts[-1] = min(firsts[-1], first)
    if paths:
        ends.append(digest.hexdigest())
        yield from _trie_nodes(paths, np.concatenate(words), np.array(counts), np.array(firsts), ends, TaskContext.get().partitionId())


def _merged(shared: DataFrame) -> DataFrame:
    """One row for each node that lies in several ranges, from its parts."""
    follows = shared.where("depth = 0").select("range", F.lag("range").over(Window.orderBy("range")).alias("before"))
    # A range and the one before it both hold the nodes on the way to the last conversation they have in common.
    last = shared.where("on_last").select(F.col("range").alias("before"), "node", (F.col("n_children") == 0).alias("ended"))
    both = shared.where("on_first").join(follows, "range").join(last, ["before", "node"])
    deepest = both.groupBy("range").agg(F.max(F.struct("depth", "path_words", "ended")).alias("_deepest"))
    twice = both.join(deepest, "range").select(
        "node", "parent", "depth", F.lit(None).cast("long").alias("conv_id"), F.lit(0).alias("n_convs"),
        (-(F.col("depth") < F.col("_deepest.depth")).cast("int")).alias("n_children"),
        (-F.col("_deepest.ended").cast("int")).alias("n_leaves"),
        (F.col("_deepest.path_words") - F.col("path_words") + F.col("last_words")).alias("saved_tokens"),
        F.lit(None).cast("string").alias("ends_sha256"),
    )
    return shared.select(*twice.columns).unionByName(twice).groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )


def turn_digest(role: Column, text: Column) -> Column:
    """Hex digest of a turn; different roles and texts never run into each other."""
    return F.substring(F.sha2(F.concat_ws(":", F.length(role), F.concat(role, text)), 256), 1, 2 * DIGEST)


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", order_col: str = "turn",
    role_col: str = "role", text_col: str = "text", range_turns: int = RANGE_TURNS,
) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, one turn a row.

    A node of ``depth`` d stands for the first d turns, the root for none.
    ``conv_id`` is the smallest conversation that begins so and
    ``parent_conv_id`` that of the node above (NULL for the root); ``n_convs``
    counts the conversations that begin so, ``n_children`` the ways they go on,
    ``n_leaves`` the nodes below, or this one, without children.
    ``saved_tokens`` adds up, over the node and all below, the words of the
    last turn times the conversations but one; ``ends_sha256`` is the SHA-256 of
    the ascending ids, joined by commas, of the conversations that end there.

    Ids are whole numbers; rows without one are left out.  A NULL role or text
    is empty.  Turns are taken by ``order_col``, NULL first, and equal numbers
    in the order of their digests; repeated rows are repeated turns.
    ``conversations`` may name further ids, which have no turns.  No rows give
    no nodes.  All turns of one conversation must fit a task, at 60 bytes each.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(F.col(order_col).alias("at"), turn_digest(role, text).alias("code"), count_words(text).alias("words")).alias("turn"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).cast("long").alias("id")), allowMissingColumns=True)
    sequences = rows.where("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    equal = sequences.select(
        "id", F.unhex(F.array_join("turns.code", "")).alias("path"), F.col("turns.words").alias("words"),
        F.shiftright("id", _BLOCK_BITS).alias("block"),
    ).groupBy("path", "block").agg(
        F.first("words").alias("words"), F.count(F.lit(1)).alias("n"), F.min("id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids"),
    )
    equal = stored(equal, "conversation_paths")
    total = equal.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranges = max(int(equal.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // range_turns))
    nodes = stored(
        equal.repartitionByRange(ranges, "path").sortWithinPartitions("path", "block").mapInArrow(_pack_range, _NODES),
        "conversation_nodes",
    )
    merged = stored(_merged(nodes.where("node IS NOT NULL")), "conversation_shared_nodes")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("node IS NULL")
    below = inner.where("parent IS NOT NULL").drop("parent_conv_id").select(*[c for c in merged.columns if c != "node"])
    joined = below.unionByName(merged.drop("node")).join(above, "parent", "left")
    return inner.where("parent IS NULL").select(*_RESULT).unionByName(joined.select(*_RESULT)).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING))
    )
