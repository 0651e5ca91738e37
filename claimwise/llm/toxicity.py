"""Toxicity scores from class-conditional Kneser-Ney language models.

One word model is learned from toxic documents and one from ordinary ones.
As in Kneser-Ney smoothing, a word counts once for each different word before
it, so a text repeating itself adds little; a fixed discount is taken from
every count, and the mass so freed follows the counts of both classes
together.  A word rare in both classes thus gets nearly the same probability
from both models and says little, while a word typical of one class stands out.

Toxic wording is often a small part of a long text.  The log-likelihood ratio
is therefore normalised by length over the whole text and over every short
window of words, and the largest windows join the average in a logistic score.

Words are counted under their full 64-bit hashes in a stored table that grows
with the corpus.  Only the most frequent words travel to the executors with
their ratios.  A text's other counted words are looked up by a join, and only the
ratios around them move with them, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.sampling import balanced_sample
from claimwise.llm.text_arrays import (
    ASCII_LETTERS, Texts, find_words, hash_words, mix, per_row, separators_except, text_slices,
)
from claimwise.plans.storage import stored

# Labelled texts that fit the logistic weights, split evenly between the classes where possible.
CALIBRATION_ROWS = 5_000
# Sizes in words of the windows over which a log-likelihood ratio is averaged before the largest is taken.
WINDOWS = (1, 8)
# Taken from each word's count in a class and given to the counts shared by both.
DISCOUNT = 1.5
# Words whose ratios are sent to every executor; all others are joined.
COMMON_WORDS = 1 << 20
# Bits in the map that tells which words the table of rare ones cannot hold: 8 MB, however many there are.
RARE_BITS = 1 << 26
_MAP_PART = 1 << 15
# Bits that tell words before a word apart; of a million different ones, fewer than one coincides with another.
_BEFORE_BITS = 40
# One labelled text in so many is kept out of the first counts and fits the logistic weights; the final counts have all.
CALIBRATION_PART = 4

_SEPARATORS = separators_except(ASCII_LETTERS + b"'")


@dataclass
class WordRatios:
    """Log-likelihood ratios of words by hash: the most frequent ones in order, and ``other`` for words in no table.

    ``rare`` is a bitmap over hashes that has a bit for each word in the table
    of rare words; ``complete`` tells that this table is empty.
    """

    words: np.ndarray
    ratios: np.ndarray
    other: float
    rare: np.ndarray
    complete: bool

    def of(self, words: np.ndarray) -> np.ndarray:
        """The ratio of each word; NaN if only the table of rare words can tell."""
        found = np.full(len(words), self.other)
        if not self.complete:
            place = words & (RARE_BITS - 1)
            found[(self.rare[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0] = np.nan
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            found = np.where(self.words[at] == words, self.ratios[at], found)
        return found


@dataclass
class ToxicityModel:
    """Ratios of common words, a table ``word, ratio`` of the rare ones, and the logistic weights (intercept last)."""

    common: WordRatios
    rare: DataFrame
    weights: np.ndarray


def _words(texts: Texts):
    """The words of some texts with their hashes."""
    words = find_words(texts, _SEPARATORS)
    return words, hash_words(texts, words).view(np.int64)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different pairs (word before, word) of each slice by class and ``first``; a text's first word follows 0."""
    for batch in batches:
        toxic, early = (column.to_numpy(zero_copy_only=False).astype(bool) for column in batch.columns[1:])
        for texts in text_slices(pc.utf8_lower(batch.column(0))):
            words, code = _words(texts)
            before = np.concatenate([np.zeros(1, np.int64), code[:-1]])[: len(code)]
            before[np.flatnonzero(np.diff(words.row, prepend=-1))] = 0
            row = texts.first_row + words.row
            before &= (1 << _BEFORE_BITS) - 1
            kind = (2 * toxic[row] + early[row]).astype(np.uint64)
            _, at = np.unique(mix(before.view(np.uint64) * np.uint64(4) + kind) ^ code.view(np.uint64), return_index=True)
            yield pa.record_batch(
                [pa.array(x[at]) for x in (code, before, toxic[row], early[row])], ["word", "before", "toxic", "first"]
            )


def word_ratios(counts: DataFrame, common_words: int = COMMON_WORDS) -> tuple[WordRatios, DataFrame]:
    """log P(word | toxic) - log P(word | ordinary) from ``counts(word, ordinary, toxic)``: common words, and the rare ones.

    Words that the discount leaves nothing in either class all have the same ratio and are in neither table.
    """
    classes = ("ordinary", "toxic")
    kept = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) for c in classes}
    total = counts.agg(
        F.count(F.lit(1)).alias("words"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in classes],
        *[F.coalesce(F.sum(kept[c]), F.lit(0.0)).alias(f"{c}_kept") for c in classes],
    ).first()
    free = {c: 1 - total[f"{c}_kept"] / max(1, total[c]) for c in classes}
    # Half a count for every word, and for one not seen.
    shared = (F.col("ordinary") + F.col("toxic") + 0.5) / (total["ordinary"] + total["toxic"] + (total["words"] + 1) / 2)
    logs = {c: F.log(kept[c] / max(1, total[c]) + free[c] * shared) for c in classes}
    telling = counts.where(F.greatest(*classes) > DISCOUNT).select(
        "word", (logs["toxic"] - logs["ordinary"]).cast("float").alias("ratio"),
        F.floor(4 * F.log2(F.col("ordinary") + F.col("toxic"))).alias("level"),
    )
    # A few hundred levels of frequency; the upper ones that fit are common.
    sizes = telling.groupBy("level").count().orderBy(F.desc("level")).collect()
    fitting = int(np.searchsorted(np.cumsum([r["count"] for r in sizes]), common_words, "right"))
    lowest = sizes[fitting - 1]["level"] if fitting else 1 << 30
    common = telling.where(F.col("level") >= lowest).select("word", "ratio").toArrow()
    words, ratios = common["word"].to_numpy(), common["ratio"].to_numpy()
    order = np.argsort(words)
    other = float(np.float32(np.log(free["toxic"] / free["ordinary"])))
    rare = telling.where(F.col("level") < lowest).select("word", "ratio")
    place, bits = F.pmod("word", F.lit(RARE_BITS)), np.zeros((RARE_BITS // _MAP_PART, _MAP_PART // 8), np.uint8)
    if fitting < len(sizes):
        parts = rare.groupBy(F.floor(place / _MAP_PART).alias("part")).agg(F.bitmap_construct_agg(place % _MAP_PART).alias("bits"))
        for part in parts.toLocalIterator():
            bits[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return WordRatios(words[order], ratios[order], other, bits.ravel(), fitting == len(sizes)), rare


def fit_toxicity_model(
    labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", calibration_rows: int = CALIBRATION_ROWS,
    common_words: int = COMMON_WORDS,
) -> ToxicityModel:
    """Learn from all rows with a text and a label 0 or 1.

    At most about ``calibration_rows`` texts fit the weights of the score, with
    words counted in the others.  The model then gets the counts of all texts.
    With so few texts that either part lacks a class, all of them do both.

    With rows of one class only, every text gets a score near that class;
    with no labelled rows at all, near 0.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")
    )
    part = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_PART))
    pairs = rows.select("text", "toxic", (part > 0).alias("first")).mapInArrow(
        _pairs, "word long, before long, toxic boolean, first boolean"
    ).groupBy("word", "before", "toxic").agg(F.bool_or("first").alias("first"))
    toxic, first = F.col("toxic"), F.col("first")
    counts = stored(pairs.groupBy("word").agg(
        F.count_if(~toxic).alias("ordinary"), F.count_if(toxic).alias("toxic"),
        F.count_if(~toxic & first).alias("first_ordinary"), F.count_if(toxic & first).alias("first_toxic"),
    ), "word_counts")
    model = ToxicityModel(*word_ratios(counts.select("word", "ordinary", "toxic"), common_words), np.zeros(len(WINDOWS) + 2))
    share, least, most, kinds = rows.agg(
        F.avg("toxic"), F.min("toxic"), F.max("toxic"), F.size(F.collect_set(F.struct((part == 0).alias("held"), "toxic")))
    ).first()
    if least == most:
        model.weights[-1] = -20.0 if not most else 20.0
        return model
    counted = model
    if kinds == 4:
        rows = rows.where(part == 0)
        early = counts.select("word", F.col("first_ordinary").alias("ordinary"), F.col("first_toxic").alias("toxic"))
        counted = ToxicityModel(*word_ratios(early.where("ordinary + toxic > 0"), common_words), model.weights)
    seen = _with_ratios(balanced_sample(rows, "toxic", calibration_rows), "toxic", counted).toPandas()
    toxic = seen["toxic"].to_numpy()
    # Each class weighs as much as its share of all labelled rows.
    balance = np.where(toxic == 1, share / max(1, toxic.sum()), (1 - share) / max(1, (1 - toxic).sum()))
    model.weights = fit_logistic(np.stack(seen["ratios"]), toxic, balance * len(toxic))
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights and intercept of a lightly regularised logistic regression on a few columns, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def _largest(ratio: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text: the largest average over each window size, leaving out windows with a value that is not finite."""
    gap, last = ~np.isfinite(ratio), np.arange(1, len(ratio) + 1)
    running = np.concatenate([[0.0], np.cumsum(np.where(gap, 0, ratio))])
    gaps = np.concatenate([[0], np.cumsum(gap)])
    counts = np.diff(bounds)
    begin, filled = np.repeat(bounds[:-1], counts), np.flatnonzero(counts)
    found = np.full((len(counts), len(WINDOWS)), -np.inf)
    for i, size in enumerate(WINDOWS):
        first = np.maximum(last - size, begin)
        average = np.where(gaps[last] > gaps[first], -np.inf, (running[last] - running[first]) / size)
        if len(filled):
            found[filled, i] = np.maximum.reduceat(average, bounds[filled])
    return found


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and the bounds of its rows."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _look_up(common: WordRatios, texts: Texts) -> list[pa.Array]:
    """Per text: words, sum of known ratios, largest known windows, and what the rare words need.

    That is ``near``, the ratios in reach of a rare word (NaN for the rare word
    itself, infinite between stretches), ``which`` rare word each NaN stands
    for, and the hashes of the different rare ``words``.
    """
    words, code = _words(texts)
    bounds, n = words.bounds(len(texts)), len(texts)
    ratio = common.of(code)
    rare = np.isnan(ratio)
    seen = np.concatenate([[0], np.cumsum(rare)])
    at, reach = np.arange(len(ratio)), max(WINDOWS) - 1
    begin, end = bounds[words.row], bounds[words.row + 1]
    inside = seen[np.minimum(at + reach + 1, end)] > seen[np.maximum(at - reach, begin)]
    # The word before a stretch marks where it begins.
    edge = ~inside & np.append(inside[1:], False) & (at + 1 < end)
    near = np.flatnonzero(inside | edge)
    # Different rare words of each text in order of text and hash.
    row, code = words.row[rare], code[rare]
    order = np.lexsort((code, row))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(row[order]) != 0) | (np.diff(code[order]) != 0)
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    different = np.searchsorted(row[order][new], np.arange(n + 1))
    return [
        pa.array(np.diff(bounds)), pa.array(per_row(np.where(rare, 0, ratio), bounds)),
        _lists(_largest(ratio, bounds).ravel(), np.arange(n + 1) * len(WINDOWS)),
        _lists(np.where(edge, np.inf, ratio)[near].astype(np.float32), np.searchsorted(near, bounds)),
        _lists((number - different[row]).astype(np.int32), seen[bounds]),
        _lists(code[order][new], different),
    ]


def _complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's average ratio a word, and its largest average over each window size; 0 without words."""
    for batch in batches:
        kept, count, total, largest, near, which, rare = batch.columns
        (near, bounds), (which, places), (rare, starts) = _flat(near), _flat(which), _flat(rare)
        own = rare[which + np.repeat(starts[:-1], np.diff(places))] if len(which) else np.zeros(0)
        near = near.astype(np.float64)
        near[np.isnan(near)] = own
        count = count.to_numpy()
        average = (total.to_numpy() + per_row(own, places)) / np.maximum(count, 1)
        largest = np.maximum(_flat(largest)[0].reshape(-1, len(WINDOWS)), _largest(near, bounds))
        found = np.column_stack([average, np.where(count[:, None] > 0, largest, 0)])
        ratios = _lists(found.ravel(), np.arange(len(found) + 1) * found.shape[1])
        yield pa.record_batch([kept, ratios], [batch.schema.names[0], "ratios"])


def _with_ratios(documents: DataFrame, keep: str, model: ToxicityModel) -> DataFrame:
    """Column ``keep`` of each row of ``documents`` with the ``ratios`` and the ``score`` of its text."""
    kind = documents.schema[keep].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model.common)
    fields = {
        "count": "long", "total": "double", "largest": "array<double>", "near": "array<float>", "which": "array<int>",
    }

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(pc.utf8_lower(pc.fill_null(batch.column(2), ""))):
                own = batch.slice(texts.first_row, len(texts))
                yield pa.record_batch(
                    [own.column(0), own.column(1), *_look_up(shared.value, texts)], ["_row", keep, *fields, "words"]
                )

    found = documents.select(F.monotonically_increasing_id().alias("_row"), keep, "text").mapInArrow(
        look_up, f"_row long, `{keep}` {kind}, {', '.join(f'{n} {t}' for n, t in fields.items())}, words array<long>"
    )
    if model.common.complete:
        found = found.withColumn("rare", F.array().cast("array<float>"))
    else:
        # One row for each rare word, the first with all else about the text; a text without rare words has one row too.
        text = F.struct(keep, *fields)
        asked = found.select("_row", text.alias("_text"), F.posexplode_outer("words").alias("_at", "word")).select(
            "_row", "_at", F.coalesce("word", "_row").alias("word"),
            F.when(F.coalesce("_at", F.lit(0)) == 0, F.col("_text")).alias("_text"),
        )
        ratio = F.struct("_at", F.coalesce("ratio", F.lit(model.common.other).cast("float")).alias("ratio"))
        found = asked.join(model.rare, "word", "left").groupBy("_row").agg(
            F.first("_text", ignorenulls=True).alias("_text"), F.sort_array(F.collect_list(ratio)).alias("_found")
        ).select("_text.*", F.col("_found.ratio").alias("rare"))
    logit = F.lit(float(model.weights[-1]))
    for i, weight in enumerate(model.weights[:-1]):
        logit += F.col("ratios")[i] * float(weight)
    return found.select(keep, *fields, "rare").mapInArrow(_complete, f"`{keep}` {kind}, ratios array<double>").withColumn(
        "score", 1 / (1 + F.exp(-F.greatest(F.lit(-40.0), F.least(F.lit(40.0), logit))))
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: the id, ``ratios`` (log-likelihood ratio a word: average, then each window's largest) and ``score``.

    The score lies between 0 and 1.  NULL and empty texts have ratios of 0 and
    the score that goes with them.
    """
    return _with_ratios(documents.select(F.col(id_col), F.col(text_col).alias("text")), id_col, model)
