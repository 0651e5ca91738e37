"""The factorisation machine's short form equals the sum over all pairs of features."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from claimwise.llm.quality_model import STRUCTURE, WORD_FEATURES, QualityModel, text_features
from claimwise.llm.text_arrays import text_slices


def test_scores_equal_the_sum_over_all_pairs():
    texts = ["the river was wide, and the cold wind came", "", None, "|| $$ ||\nword word word", "ein breiter Fluss", "word"]
    rng = np.random.default_rng(4)
    width = WORD_FEATURES + STRUCTURE
    model = QualityModel(rng.random(STRUCTURE), 1 + rng.random(STRUCTURE), 0.3, rng.normal(0, 0.3, width), rng.normal(0, 0.3, (width, 4)))
    (part,) = text_slices(pa.array(texts))
    found = text_features(part)
    scores = model.score(found)
    for at, text in enumerate(texts):
        x = {int(b): v for r, b, v in zip(found.row, found.bucket, found.value) if r == at}
        assert len(x) == len(set((text or "").split()))
        assert sum(v * v for v in x.values()) == pytest.approx(1 if text else 0)
        x |= {WORD_FEATURES + i: v for i, v in enumerate((found.structure[at] - model.mean) / model.scale)}
        total = model.bias + sum(model.linear[i] * v for i, v in x.items())
        total += sum(model.factors[i] @ model.factors[j] * x[i] * x[j] for i, j in itertools.combinations(x, 2))
        assert scores[at] == pytest.approx(1 / (1 + math.exp(-total)))
