"""Packing tokenised documents into training sequences of a fixed length.

Only documents longer than a sequence are cut.  Whole sequences stand alone;
the remaining pieces are packed by the sum-of-squares rule: a piece goes where
the sum, over all gap sizes, of the squared number of open sequences with that
gap becomes smallest.  That keeps gaps of every size in stock, so later pieces
find one that fits.  Pieces are placed largest first, and a new sequence is
started only when no open one has room.

The rule needs only lengths.  They are dealt at random into groups of a fixed
number of pieces, each packed by one task; a group leaves at most a few
sequences unfilled, whatever the size of the corpus.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.plans.storage import stored

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
GROUP_PIECES = 200_000

# How byte-level BPE splits text before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longest run of white space left to that pattern, whose search takes a step back for each sign and fails past a million.
LONGEST_SPACE = 100_000
_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by token bytes from a rank file (a base64 token and its id on each line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


class _Encoder:
    """Token ids of texts, whatever their runs of white space."""

    def __init__(self, ranks: dict[bytes, int]):
        self.text, self.space = (
            tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for pattern in (SPLIT_PATTERN, r"\s+")
        )

    def encode(self, text: str) -> list[int]:
        ids, done = [], 0
        for run in _SPACE.finditer(text) if len(text) > LONGEST_SPACE else ():
            if run.end() - run.start() > LONGEST_SPACE:
                # The last sign of a run belongs to what follows it.
                last = run.end() - (run.end() < len(text))
                ids += self.text.encode_ordinary(text[done : run.start()])
                ids += self.space.encode_ordinary(text[run.start() : last])
                done = last
        return ids + self.text.encode_ordinary(text[done:])


def token_pieces(
    documents: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
    length: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT,
) -> DataFrame:
    """Tokenised pieces of every row: id, ``piece`` from 0, ``start``, ``length`` and ``ids``.

    A document is its text's tokens and the ``end`` id; NULL and empty texts
    are the ``end`` id alone, and names of special tokens are ordinary text.
    A document of more than ``length`` tokens is cut into pieces of ``length``,
    of which the first may be shorter.  ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shared.value)
        for batch in batches:
            # A few hundred texts at a time bound the tokens in memory.
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows, numbers, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    tokens = np.array([*encoder.encode(text or ""), end], "<u4")
                    cuts = [0, *range(len(tokens) % length or length, len(tokens), length), len(tokens)]
                    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        numbers.append(number)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(tokens[a:b].tobytes())
                yield pa.record_batch(
                    [
                        part.column(0).take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()),
                    ],
                    [id_col, "piece", "start", "length", "ids"],
                )

    return documents.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary"
    )


def sum_of_squares_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every length lies between 1 and ``capacity``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # Open sequences by gap, and their number; a new sequence is a gap of the full capacity.
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    usable = np.zeros(capacity + 1, bool)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Twice the change of the sum of squares, less the same constant for each gap; a full sequence leaves the sum.
        change = count[: capacity + 1 - size] - count[size:]
        change[0] = -count[size] - 1
        change[capacity - size] += size != capacity
        usable[capacity] = not usable[size:capacity].any()
        gap = size + int(np.argmin(np.where(usable[size:], change, capacity * len(lengths) + 1)))
        if gap == capacity:
            at, opened = opened, opened + 1
        else:
            at = open_with[gap].pop()
            count[gap] -= 1
            usable[gap] = count[gap] > 0
        sequence[i], offset[i] = at, capacity - gap
        left = gap - size
        if left:
            open_with[left].append(at)
            count[left] += 1
            usable[left] = True
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Every row of ``pieces`` with the ``sequence_id`` it belongs to and its ``offset`` there.

    Needs a column ``length`` between 1 and ``capacity``; other columns are
    carried along.  Offsets fill each sequence from 0 without gaps.  Sequence
    ids are unique but not consecutive.
    """
    # The row numbers are written with the pieces, so a repeated task sees the same ones.
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "token_pieces")
    short = pieces.where(F.col("length") < capacity).select("_row", "length")
    groups = max(1, round(short.count() / group_pieces))

    def place(table: pa.Table) -> pa.Table:
        order = np.argsort(table["_row"].to_numpy())
        rows, lengths = table["_row"].to_numpy()[order], table["length"].to_numpy()[order]
        sequence, offset = sum_of_squares_packing(lengths, capacity)
        # A sequence is named after the first piece in it.
        first = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(first, sequence, rows)
        return pa.table({"_row": rows, "sequence_id": first[sequence], "offset": offset})

    placed = short.groupBy(F.pmod(F.xxhash64("_row"), F.lit(groups))).applyInArrow(
        place, "_row long, sequence_id long, offset long"
    )
    return pieces.join(placed, "_row", "left").withColumns({
        "sequence_id": F.coalesce("sequence_id", "_row"), "offset": F.coalesce("offset", F.lit(0)).cast("long"),
    }).drop("_row")
