"""Encoding texts with a BPE model of pieces, and decoding them, as an Arrow function of a column.

BPE joins the two neighbouring pieces whose union ranks highest until none is
left to join.  Running that on a text takes a queue of all neighbours; here the
result is found in one pass instead:

* The encoding of every prefix of a text has one last token.  A token that ends
  at the same place is that one if it may follow the last token of the shorter
  prefix before it, that is, if BPE would encode the two alone as just the two.
* An automaton over all pieces finds the tokens that end at each place, and a
  table of pairs remembers which may follow each other.
* With the last tokens known, the ids are read off from the end backwards.

No piece of the usual models reaches over the start of a word, so words are
encoded alone and common ones remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# Words and pairs of tokens remembered in one Python process, and the longest word among them.
REMEMBERED = 200_000
LONGEST = 48
REMEMBERED_PAIRS = 500_000
_NEVER = float("-inf")


class _Remembered(dict):
    """Results by word: new ones replace those that were last used long ago."""

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute, self.older = compute, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.compute(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class PieceEncoder:
    """Token ids of texts under a BPE model with its normaliser, as bytes of 32-bit integers.

    Characters that no piece covers become the ids of their bytes, or the
    unknown id if the model has no pieces for bytes.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        special = [
            self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i)
            for i in range(size)
        ]
        pieces = {self.model.id_to_piece(i): i for i in range(size) if not special[i]}
        self.rank = {piece: self.model.get_score(i) for piece, i in pieces.items()}
        by_byte = {self.model.id_to_piece(i): i for i in range(size) if self.model.is_byte(i)}
        self.byte_ids = [by_byte[f"<0x{b:02X}>"] for b in range(256)] if by_byte else None
        # Tokens are pieces and single characters of pieces; each has its text and the bytes of its ids.
        self.texts = sorted(pieces.keys() | {c for piece in pieces for c in piece})
        self.lengths = [len(text) for text in self.texts]
        self.ids = [np.array([pieces[t]], "<i4").tobytes() if t in pieces else self._fallback(t) for t in self.texts]
        self.ends = ahocorasick.Automaton()
        for token, text in enumerate(self.texts):
            self.ends.add_word(text, token)
        self.ends.make_automaton()
        self.follows: dict[int, bool] = {}
        inner = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.words = re.compile("(?s:.+)" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.remembered = _Remembered(self.encode_word)

    def _fallback(self, character: str) -> bytes:
        known = self.byte_ids and [self.byte_ids[b] for b in character.encode()]
        return np.array(known or [self.model.unk_id()], "<i4").tobytes()

    def _joined(self, text: str) -> list[str]:
        """BPE itself, for texts of a few characters."""
        parts, rank = list(text), self.rank.get
        ranks = [rank(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (best := max(ranks)) > _NEVER:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], _NEVER)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], _NEVER)
        return parts

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether BPE leaves the two tokens as they are; ``before`` is -1 where nothing can join."""
        pair = (before + 1) * len(self.texts) + token
        answer = self.follows.get(pair)
        if answer is None:
            both = ([self.texts[before]] if before >= 0 else []) + [self.texts[token]]
            if len(self.follows) >= REMEMBERED_PAIRS:
                self.follows.clear()
            answer = self.follows[pair] = self._joined("".join(both)) == both
        return answer

    def encode_word(self, word: str) -> bytes:
        """Ids of a piece of normalised text, from the table of last tokens."""
        last = [-1] * (len(word) + 1)
        done, lengths = 0, self.lengths
        for end, token in self.ends.iter(word):
            end += 1
            if end > done and self._may_follow(last[end - lengths[token]], token):
                last[end], done = token, end
        out, at = [], len(word)
        while at:
            token = last[at]
            if token < 0:
                out.append(self._fallback(word[at - 1]))
                at -= 1
            else:
                out.append(self.ids[token])
                at -= lengths[token]
        return b"".join(reversed(out))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.remembered.__getitem__, self.words.findall(self.model.normalize(text))))


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def piece_coder(spark: SparkSession, model_path: str) -> Callable[[Column], Column]:
    """A function from a text column to ``struct<ids: array<int>, decoded: string>``.

    ``ids`` are those of the sentencepiece library without begin and end ids or
    sampling, and ``decoded`` is the text that the library makes of them again.
    NULL and empty texts have no ids and decode to an empty text.
    ``model_path`` is read here and sent to the executors.
    """
    shared = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf("ids array<int>, decoded string")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = _encoder(shared.value)
        for texts in batches:
            found = [own.encode(text.as_py() or "") for text in texts]
            decoded = pa.array([own.model.decode(np.frombuffer(ids, "<i4").tolist()) for ids in found], pa.string())
            offsets = pa.array(np.cumsum([0, *map(len, found)]) // 4, pa.int32())
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return code
