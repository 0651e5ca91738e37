"""Token ids against the sentencepiece library itself; all texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from claimwise.llm import piece_encoding
from claimwise.llm.piece_encoding import PieceEncoder, piece_coder


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def own(path):
    with open(path, "rb") as file:
        return PieceEncoder(file.read())


def ids_of(own, text):
    return np.frombuffer(own.encode(text), "<i4").tolist()


def test_equals_the_library_on_random_texts(own):
    rng = random.Random(5)
    texts = [c * n + end for n in range(1, 40) for c in " a=-\n0" for end in ("", "b", " ")]
    texts += ["".join(rng.choices("ab  \n\t<>0x\0é漢字😀ﬁ▁'", k=30)) for _ in range(2000)]
    texts += ["".join(rng.choices(own.texts, k=5)).replace("▁", rng.choice([" ", "▁", ""])) for _ in range(5000)]
    for text in texts:
        assert ids_of(own, text) == own.model.encode(text), text


def test_forgotten_words_and_pairs_are_found_again(own, monkeypatch):
    monkeypatch.setattr(piece_encoding, "REMEMBERED", 3)
    monkeypatch.setattr(piece_encoding, "REMEMBERED_PAIRS", 3)
    text = "the cat and the dog and the extraordinarily remembered bird and the cat"
    assert ids_of(own, text) == own.model.encode(text)
    assert len(own.remembered) <= 3 and len(own.follows) <= 3


def test_columns_encode_and_decode_odd_rows(spark, path):
    texts = [None, "", " ", "one", "one", "<s> </s> <0x41>", "x" * 50_000, " " * 50_000 + "end", "line\r\n\tnext", "née 漢"]
    rows = spark.createDataFrame([(i, t, [7]) for i, t in enumerate(texts)] + [(None, "no id", None)], "doc_id long, text string, ids array<int>")
    coded = rows.select("doc_id", piece_coder(spark, path)(F.col("text")).alias("coded"))
    found = coded.select("doc_id", "coded.*").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert {r.doc_id: (r.ids, r.decoded) for r in found} == {
        i: (library.encode(t or ""), t or "") for i, t in [*enumerate(texts), (None, "no id")]
    }
    assert coded.limit(0).count() == 0
