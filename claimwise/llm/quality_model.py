"""Document quality scores from a factorisation machine.

A text becomes one sparse vector: how often hashed words occur, a few
statistics of its structure, and metadata (its length and number of lines).
The machine adds to a linear score the interaction of every pair of features,
``<v_i, v_j> x_i x_j`` with short vectors v.  Summed over all pairs that is
half of ``(sum v_i x_i)^2 - sum (v_i x_i)^2`` in each dimension, so a text is
scored in time linear in its features.

Spark ML fits the machine on a bounded sample; texts are then scored in the
same pass that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.sampling import bounded_sample
from claimwise.llm.text_arrays import SPACES, Texts, find_words, hash_words, per_row, separators, text_slices
from claimwise.plans.storage import stored

# Labelled texts on which the machine is fitted.
TRAINING_ROWS = 10_000
# Buckets for hashed words: a vocabulary of common words rarely shares them.
WORD_FEATURES = 1 << 15
FACTORS = 4
TRAINING_TASKS = 3
ITERATIONS = 60

_SEPARATORS = separators(SPACES)
# Byte classes whose share of a text is a feature.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "sentence": b".!?",
    "exclamation": b"!",
    "comma": b",;:",
    "symbol": b"#*$%&|<>@{}[]=+~^_\\/",
    "bar": b"|",
    "space": SPACES,
}
STRUCTURE = len(BYTE_CLASSES) + 5


@dataclass
class Features:
    """Texts as sparse rows: hashed words by row and bucket, and dense ``structure``."""

    row: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    structure: np.ndarray


@dataclass
class QualityModel:
    """Scaling of the structure features and the parameters of the machine, those of words first."""

    mean: np.ndarray
    scale: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, found: Features) -> np.ndarray:
        """Probability of good quality for each text, in time linear in its features."""
        dense = (found.structure - self.mean) / self.scale
        rows = len(dense)

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(found.row, found.value * values, minlength=rows)

        words, structure = self.factors[:WORD_FEATURES], self.factors[WORD_FEATURES:]
        linear = total(self.linear[found.bucket]) + dense @ self.linear[WORD_FEATURES:]
        squares = total(found.value * (words**2).sum(1)[found.bucket]) + (dense * dense) @ (structure**2).sum(1)
        sums = [total(words[found.bucket, f]) + dense @ structure[:, f] for f in range(words.shape[1])]
        pairs = 0.5 * (sum(s**2 for s in sums) - squares)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs, -40, 40)))


def text_features(texts: Texts) -> Features:
    """Hashed word frequencies, structure statistics and metadata; all 0 for an empty text."""
    words = find_words(texts, _SEPARATORS)
    bounds = words.bounds(len(texts))
    count = np.diff(bounds).astype(np.float64)
    codes = hash_words(texts, words)
    some = np.maximum(count, 1)
    size = np.maximum(np.diff(texts.offsets), 1).astype(np.float64)
    places, times = np.unique(words.row * WORD_FEATURES + (codes % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    row, bucket = places // WORD_FEATURES, places % WORD_FEATURES
    follows = np.zeros(len(codes))
    follows[1:] = (codes[1:] == codes[:-1]) & (words.row[1:] == words.row[:-1])
    lines = per_row(texts.data == 10, texts.offsets) + 1
    shares = []
    for members in BYTE_CLASSES.values():
        inside = np.zeros(256, bool)
        inside[list(members)] = True
        shares.append(per_row(inside[texts.data], texts.offsets) / size)
    different = np.array([len(np.unique(codes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
    stats = [
        per_row(follows, bounds) / some,
        different / some,
        np.log1p(per_row(words.end - words.start, bounds) / some),
        np.log1p(size * (count > 0)),
        np.log1p(count / lines),
    ]
    return Features(row, bucket, np.sqrt(times / some[row]), np.column_stack([*shares, *stats]))


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            found = text_features(texts)
            ends = np.searchsorted(found.row, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.record_batch([
                batch.column(1).slice(texts.first_row, len(texts)), pa.ListArray.from_arrays(ends, found.bucket.astype(np.int32)),
                pa.ListArray.from_arrays(ends, found.value), pa.array(list(found.structure), pa.list_(pa.float64())),
            ], ["label", "buckets", "frequencies", "structure"])


def fit_quality_model(
    labelled: DataFrame, text_col: str = "text", label_col: str = "quality", training_rows: int = TRAINING_ROWS
) -> QualityModel:
    """Learn from rows with a text and a label 0 or 1, at most about ``training_rows`` of them.

    With labels of one class, or none, every text gets a score near that class
    (near 0 for none).
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label")
    )
    sparse = F.udf(lambda buckets, values: Vectors.sparse(WORD_FEATURES, buckets, values), VectorUDT())
    sample = stored(
        bounded_sample(rows, training_rows).mapInArrow(
            _featurise, "label double, buckets array<int>, frequencies array<double>, structure array<double>"
        ), "quality_features",
    ).select("label", sparse("buckets", "frequencies").alias("words"), array_to_vector("structure").alias("raw"))
    least, most = sample.agg(F.min("label"), F.max("label")).first()
    if least == most:
        width = WORD_FEATURES + STRUCTURE
        return QualityModel(
            np.zeros(STRUCTURE), np.ones(STRUCTURE), 20.0 if most else -20.0, np.zeros(width), np.zeros((width, FACTORS))
        )
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="structure").fit(sample)
    together = VectorAssembler(inputCols=["words", "structure"], outputCol="features")
    # The sample is small and read once an iteration, so few tasks suffice.
    training = together.transform(scaler.transform(sample)).select("label", "features").coalesce(TRAINING_TASKS)
    machine = FMClassifier(
        factorSize=FACTORS, maxIter=ITERATIONS, stepSize=0.05, regParam=1e-3, initStd=0.01, seed=5
    ).fit(training)
    spread = scaler.std.toArray()
    return QualityModel(
        scaler.mean.toArray(), np.where(spread > 0, spread, np.inf),
        machine.intercept, machine.linear.toArray(), machine.factors.toArray(),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: the id and ``score``, the probability (0 to 1) of good quality; NULL counts as an empty text."""
    kind = documents.schema[id_col].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(text_features(texts)) for texts in text_slices(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate([np.zeros(0), *found]))], [id_col, "score"])

    return documents.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double")
