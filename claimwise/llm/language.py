"""Language identification of whole texts, with spans for mixed-language text.

Every word is scored in every candidate language by the byte trigrams it
consists of, word ends included.  The script of a word (a range of code
points, read off its UTF-8 lead bytes) first narrows the candidates to the
languages written in it.  The best sequence of languages over the words of a
text, where each switch costs a penalty, then labels its spans; the language
that covers most of the text is the prediction.

Most texts stay in one language.  That is exact to tell without searching: if
no stretch of words gains more than half the penalty in another language,
no path with switches can win.  Only the other texts are searched word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.text_arrays import ASCII_LETTERS, Texts, Words, find_words, per_row, separators_except, text_slices

UNDETERMINED = "und"
# Natural-log cost of changing the language between two words.
SWITCH_PENALTY = 16.0
# A language is a candidate for a script that holds at least this share of its words.
SCRIPT_SHARE = 0.001
# Score of a word in a language that is not a candidate, per byte.
FOREIGN = -12.0
BUCKETS = 1 << 16

_SEPARATORS = separators_except(ASCII_LETTERS + b"'")

# First and last UTF-8 lead byte of the code point ranges of each script.
SCRIPTS = {
    "latin": (0xC3, 0xCC),
    "greek": (0xCD, 0xCF),
    "cyrillic": (0xD0, 0xD4),
    "hebrew": (0xD6, 0xD7),
    "arabic": (0xD8, 0xDD),
    "indic": (0xE0, 0xE0),
    "other": (0xE1, 0xE2),
    "han": (0xE3, 0xE9),
    "hangul": (0xEA, 0xED),
    "supplementary": (0xF0, 0xF4),
}
_SCRIPT_OF = np.zeros(256, np.uint8)
_SCRIPT_OF[list(ASCII_LETTERS)] = 1
for _i, (_first, _last) in enumerate(SCRIPTS.values(), 1):
    _SCRIPT_OF[_first : _last + 1] = _i
# Lead byte and range of second bytes: general and CJK punctuation, symbols, emoji.
_NO_LETTERS = [(0xE2, 0x80, 0xAF), (0xE3, 0x80, 0x80), (0xF0, 0x9F, 0x9F)]


@dataclass
class LanguageModel:
    """Per language: log-probabilities of trigram buckets, and the scripts it is written in."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def _trigrams(texts: Texts) -> np.ndarray:
    """Bucket of the three bytes around each byte; separators count as a space."""
    seen = np.where(_SEPARATORS[texts.data], np.uint32(32), texts.data.astype(np.uint32))
    seen = np.concatenate([np.array([32], np.uint32), seen, np.array([32], np.uint32)])
    code = (seen[:-2] << np.uint32(16)) | (seen[1:-1] << np.uint32(8)) | seen[2:]
    return (code * np.uint32(2654435769)) >> np.uint32(16)


def _letter_scripts(texts: Texts) -> np.ndarray:
    """Script of the character that starts at each byte; 0 within characters, for punctuation, symbols and emoji."""
    ids, following = _SCRIPT_OF[texts.data], np.append(texts.data[1:], np.uint8(0))
    for lead, first, last in _NO_LETTERS:
        ids[(texts.data == lead) & (following >= first) & (following <= last)] = 0
    return ids


def _scripts(texts: Texts, words: Words) -> np.ndarray:
    """The script of each word; 0 for a word without letters."""
    return np.maximum.reduceat(_letter_scripts(texts), words.start) if len(words.start) else np.zeros(0, np.uint8)


def _mostly_known(model: LanguageModel, texts: Texts) -> np.ndarray:
    """Per text: whether at least half of its letters, and at least one, are in scripts of learned languages."""
    ids = _letter_scripts(texts)
    known = per_row(model.scripts.any(0)[ids] & (ids > 0), texts.offsets)
    return (known > 0) & (2 * known >= per_row(ids > 0, texts.offsets))


def _lower(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(column, ""))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of a task's texts by language; scripts follow the trigram buckets."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        for texts in text_slices(_lower(batch.column(0))):
            words, codes = find_words(texts, _SEPARATORS), _trigrams(texts)
            scripts, bounds = _scripts(texts, words), words.bounds(len(texts))
            for i, lang in enumerate(langs[texts.first_row : texts.first_row + len(texts)]):
                own = counts.setdefault(lang, np.zeros(BUCKETS + 256, np.int64))
                inside = codes[texts.offsets[i] : texts.offsets[i + 1]]
                np.add.at(own, inside, 1)
                np.add.at(own, BUCKETS + scripts[bounds[i] : bounds[i + 1]].astype(np.int64), 1)
    for lang, own in counts.items():
        at = np.flatnonzero(own)
        yield pa.record_batch([pa.array([lang] * len(at)), pa.array(at), pa.array(own[at])], ["lang", "bucket", "n"])


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a language, so that rare languages are learned from every text they have."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    counted = (
        rows.mapInArrow(_count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + 256))
    counts[np.searchsorted(languages, counted["lang"]), counted["bucket"]] = counted["n"]
    grams, scripts = counts[:, :BUCKETS], counts[:, BUCKETS:]
    # Half a count for every bucket that any language uses.
    used = max(1, np.count_nonzero(grams.sum(0)))
    logs = np.log((grams + 0.5) / (grams.sum(1, keepdims=True) + 0.5 * used))
    written = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(1, keepdims=True))
    return LanguageModel(languages, logs.astype(np.float32), written)


def best_path(scores: np.ndarray, penalty: float) -> list[int]:
    """Row of ``scores`` (languages x words) for each word, maximising their sum less ``penalty`` per switch."""
    value, came = scores[:, 0].tolist(), []
    for column in scores[:, 1:].T.tolist():
        top = max(range(len(value)), key=value.__getitem__)
        floor = value[top] - penalty
        came.append([i if v >= floor else top for i, v in enumerate(value)])
        value = [max(v, floor) + s for v, s in zip(value, column)]
    at = max(range(len(value)), key=value.__getitem__)
    path = [at]
    for step in reversed(came):
        at = step[at]
        path.append(at)
    return path[::-1]


def _word_scores(model: LanguageModel, texts: Texts, words: Words) -> np.ndarray:
    """Languages x words: log-likelihood of each word's trigrams; a word no language is written in scores 0."""
    codes, scripts = _trigrams(texts), _scripts(texts, words)
    known = model.scripts[:, scripts]
    anywhere = known.any(0)
    scores = np.empty((len(model.languages), len(words.start)))
    for i, table in enumerate(model.trigrams):
        running = np.concatenate([[0.0], np.cumsum(table[codes], dtype=np.float64)])
        scores[i] = running[words.end] - running[words.start]
        scores[i][~known[i] & anywhere] = (FOREIGN * (words.end - words.start))[~known[i] & anywhere]
    scores[:, ~anywhere] = 0
    return scores


def _label(model: LanguageModel, texts: Texts, penalty: float):
    """Per text: language index or -1, score, and spans as (first word, words, language index)."""
    words = find_words(texts, _SEPARATORS)
    bounds, size = words.bounds(len(texts)), words.end - words.start
    scores = _word_scores(model, texts, words)
    totals = np.array([per_row(s, bounds) for s in scores])
    main = totals.argmax(0)
    # Largest gain of any stretch of words over the main language, for each other language.
    own = scores[main[words.row], np.arange(len(size))]
    mixed = np.zeros(len(texts), bool)
    for other in scores:
        gain = other - own
        apart = np.abs(gain).sum() + 1
        running = np.cumsum(gain) - words.row * apart
        rise = running - np.minimum.accumulate(running - gain)
        mixed[words.row[rise > penalty / 2]] = True
    for i in range(len(texts)):
        first, last = bounds[i], bounds[i + 1]
        if first == last or not _has_letter(texts, i):
            yield -1, 0.0, []
            continue
        if mixed[i]:
            path = np.array(best_path(scores[:, first:last], penalty))
            cover = np.bincount(path, size[first:last], len(model.languages))
            cuts = np.flatnonzero(np.diff(path)) + 1
            spans = [(int(a), int(b - a), int(path[a])) for a, b in zip([0, *cuts], [*cuts, last - first])]
        else:
            cover = np.bincount([main[i]], [size[first:last].sum()], len(model.languages))
            spans = [(0, int(last - first), int(main[i]))]
        best = int(cover.argmax())
        odds = (totals[:, i] - totals[best, i]) / np.sqrt(last - first)
        yield best, float(cover[best] / cover.sum() / np.exp(np.minimum(odds, 50)).sum()), spans


def _has_letter(texts: Texts, i: int) -> bool:
    own = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
    return bool((_SCRIPT_OF[own[own < 128]] > 0).any()) or any(c.isalpha() for c in own.tobytes().decode("utf-8", "ignore"))


def identify_languages(
    documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
    penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Per row: the id, ``lang_pred``, ``score`` (0 to 1), ``spans`` (first word, words, language) and ``known_script``.

    The score is the covered share of the text times the model's confidence.
    A text that is NULL or has no letter is ``und`` with score 0 and no spans,
    as is every text if the model has learned no language.  ``known_script``
    tells whether learned languages are written in the scripts of at least
    half of the text's letters; if not, its language is only a guess.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {kind}, lang_pred string, score double, "
        "spans array<struct<first_word:int,words:int,lang:string>>, known_script boolean"
    )
    span_type = pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        names = [*learned.languages, UNDETERMINED]
        for batch in batches:
            rows, known = [], [np.zeros(0, bool)]
            for texts in text_slices(_lower(batch.column(1))):
                rows += _label(learned, texts, penalty) if learned.languages else [(-1, 0.0, [])] * len(texts)
                known.append(_mostly_known(learned, texts))
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([names[i] for i, _, _ in rows], pa.string()),
                    pa.array([min(1.0, s) for _, s, _ in rows], pa.float64()),
                    pa.array([[(a, n, names[k]) for a, n, k in spans] for _, _, spans in rows], span_type),
                    pa.array(np.concatenate(known)),
                ],
                [id_col, "lang_pred", "score", "spans", "known_script"],
            )

    return documents.select(id_col, text_col).mapInArrow(label, schema)
