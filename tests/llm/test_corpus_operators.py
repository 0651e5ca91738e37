"""Corpus operators against brute force, round trips and odd rows; all texts are made up for the tests."""

import base64
import collections
import hashlib
import os
import random
import re
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimwise.llm.language import best_path, fit_language_model, identify_languages
from claimwise.llm.line_rules import apply_line_rules
from claimwise.llm.mixing import mix_sources, water_fill
from claimwise.llm.near_duplicates import near_duplicates
from claimwise.llm.neighbours import nearest_neighbours
from claimwise.llm.packing import pack_pieces, read_ranks, token_pieces
from claimwise.llm.quality_model import fit_quality_model, score_quality
from claimwise.llm.sampling import all_texts_of, balanced_sample, texts_of
from claimwise.llm.sharding import place_documents, shard_of, uniform_tree
from claimwise.llm.toxicity import _pairs, fit_toxicity_model, score_toxicity
from claimwise.llm.web_archive import read_archives, write_archives
from corpus_pipeline import keep_known_languages

WORDS = {
    "en": "the river was wide and they walked along it until evening came with cold wind".split(),
    "de": "der fluss war breit und sie gingen daran entlang bis abend wurde mit kaltem wind".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string, n_words string, score string"


def sentence(rng, lang="en", n=60):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs in every column, empty and very long texts, repeated rows, and extra columns with clashing names."""
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "12 34", "žluťoučký <|endoftext|> kůň", sentence(rng), sentence(rng, n=30_000), "a b c " * 40]
    rows = [(i, t, "en", None if i % 3 else "s", "x", "y", "z", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:7] + [(None, "no id here", None, None, None, None, None, None)], SCHEMA)


def test_odd_rows_and_empty_tables(spark, odd, ranks):
    language = fit_language_model(odd)
    toxic = fit_toxicity_model(odd.withColumn("toxic", F.lit(None).cast("int")))
    quality = fit_quality_model(odd.withColumn("quality", F.lit(1)))
    operators = [
        lambda d: place_documents(d, uniform_tree(8)), lambda d: identify_languages(d, language),
        lambda d: score_toxicity(d, toxic), lambda d: score_quality(d, quality),
        apply_line_rules, mix_sources, near_duplicates,
        lambda d: pack_pieces(token_pieces(d, ranks)).where("piece = 0"),
    ]
    for operator in operators:
        assert operator(odd).count() == odd.count()
        assert operator(odd.limit(0)).count() == 0
    assert fit_language_model(odd.limit(0)).languages == []
    found = {r.doc_id: r.lang_pred for r in identify_languages(odd, language).collect()}
    assert [found[i] for i in range(5)] == ["und", "und", "und", "en", "und"]


def test_shards_keep_their_rows_when_one_is_added(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    placed = place_documents(docs, uniform_tree(8)).withColumn("grown", shard_of(F.col("doc_id"), uniform_tree(9)))
    rows = placed.collect()
    assert {r.grown for r in rows if r.grown != r.shard} == {8}
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(slots) == 8 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_languages_and_spans(spark):
    rng = random.Random(1)
    train = spark.createDataFrame([(sentence(rng, lang), lang) for lang in WORDS for _ in range(40)], "text string, lang string")
    mixed = sentence(rng, "en", 30) + " " + sentence(rng, "de", 50)
    docs = spark.createDataFrame([(1, sentence(rng, "en")), (2, sentence(rng, "de")), (3, mixed)], "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(docs, fit_language_model(train)).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["en", "de", "de"]
    assert [s.lang for s in found[3].spans] == ["en", "de"] and abs(found[3].spans[1].first_word - 30) <= 2


def test_rare_languages_are_learned_from_a_large_table(spark):
    common = spark.range(60_000).select(F.lit("the river was wide").alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([(f"{c * 3}o {c}u{c}a", f"x{c}") for c in "bdfgklmnprst"], "text string, lang string")
    model = fit_language_model(common.unionByName(rare))
    assert model.languages == ["en", *(f"x{c}" for c in "bdfgklmnprst")]
    found = identify_languages(rare.withColumn("doc_id", F.col("lang")), model)
    assert found.where("lang_pred != doc_id").count() == 0


def test_texts_in_unknown_scripts_are_dropped(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, lang) + " “Wind” — and…", lang) for i, lang in enumerate(["en", "de"] * 20)]
    russian = "Река была широкой — и они шли вдоль неё “до вечера”… 🙂 it's "
    others = [(100, russian, None), (101, "แม่น้ำกว้างใหญ่", None), (102, "河很宽，他们一直走。", None), (103, "12 — 34 🙂", None)]
    mixed = [(104, sentence(rng) + russian, None), (105, "the évening — “wind”", None)]
    docs = spark.createDataFrame(rows + others + mixed, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(40), 104, 105}


def test_best_path_equals_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(20):
        scores = rng.normal(size=(3, 6))
        value = lambda p: sum(scores[k, i] for i, k in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))
        every = [tuple(x) for x in np.array(np.meshgrid(*[range(3)] * 6)).T.reshape(-1, 6)]
        assert value(best_path(scores, 1.5)) == pytest.approx(max(map(value, every)))


def test_toxicity_from_few_labels(spark):
    rng = random.Random(9)
    texts = [(sentence(rng, n=12) + " rottenfool" * (i % 2), i % 2) for i in range(6)]
    docs = spark.createDataFrame([(1, "the wide river"), (2, "the rottenfool river")], "doc_id long, text string")
    for count in (0, 1, 2, 3, 6):
        model = fit_toxicity_model(spark.createDataFrame(texts[:count], "text string, toxic int"))
        clean, toxic = (r.score for r in score_toxicity(docs, model).orderBy("doc_id").collect())
        # A word seen once tells nothing yet.
        assert 0 <= clean <= toxic <= 1 and (count < 6 or clean < toxic)


def test_toxicity_and_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = sentence(rng).split()
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["rottenfool", "vilewretch"])
        rows.append((i, "||| ".join(words) if i % 5 == 0 else " ".join(words), int(i % 4 == 0), int(i % 5 != 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    train, test = docs.where("doc_id < 400"), docs.where("doc_id >= 400")
    toxic = score_toxicity(test, fit_toxicity_model(train)).join(test, "doc_id")
    assert toxic.where("(score >= 0.3) != (toxic = 1)").count() <= 4
    good = score_quality(test, fit_quality_model(train)).join(test, "doc_id")
    assert good.where("(score >= 0.5) != (quality = 1)").count() <= 4


def test_toxicity_of_rare_words_is_looked_up(spark, odd):
    rng = random.Random(12)
    rows = []
    for i in range(800):
        words = [f"w{'abcdefghij'[rng.randrange(10)]}{'klmnopqrst'[int(rng.random() ** 3 * 10)]}" for _ in range(rng.randrange(40))]
        rows.append((i, " ".join(words + ["rottenfool"] * (i % 4 == 0)), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    whole, split, joined = (fit_toxicity_model(docs, common_words=n) for n in (1000, 50, 0))
    assert whole.common.complete and 0 < len(split.common.words) <= 50 and joined.common.words.size == 0
    every = docs.select("doc_id", "text").unionByName(odd.select(F.col("doc_id") + 1000, "text").toDF("doc_id", "text"))
    scores = [sorted((r.doc_id or -1, *r.ratios, r.score) for r in score_toxicity(every, m).collect()) for m in (whole, split, joined)]
    assert len(scores[0]) == every.count()
    np.testing.assert_allclose(scores[1], scores[0], atol=1e-6)
    np.testing.assert_allclose(scores[2], scores[0], atol=1e-6)


def test_every_labelled_text_enters_the_word_counts(spark):
    rng = random.Random(13)
    # Each made-up expression stands in two texts of its own, so some are only in texts that fit the weights.
    expressions = ["".join(rng.choice("bcdfghjklm") for _ in range(9)) for _ in range(300)]
    rows = [(sentence(rng), 0) for _ in range(1200)] + [(f"{sentence(rng)} {x}", 1) for x in expressions for _ in range(2)]
    model = fit_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    found = score_toxicity(spark.createDataFrame(list(enumerate(expressions)), "doc_id long, text string"), model)
    # A word after the same word in both texts is seen once, which tells as little as not at all.
    assert found.where(F.col("ratios")[1] <= model.common.other + 1e-9).count() < 60


def test_words_are_counted_apart_however_many_there_are(spark):
    # Made-up words of letters only, three million in all.
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    texts = spark.range(0, 3_000_000, 1, 8).groupBy(F.floor(F.col("id") / 1000)).agg(F.concat_ws(" ", F.collect_list(letters)).alias("text")).select("text")
    counted = texts.mapInArrow(lambda batches: _pairs(b.append_column("toxic", pa.array([0] * len(b))).append_column("first", pa.array([True] * len(b))) for b in batches), "word long, before long, toxic boolean, first boolean")
    assert counted.select("word").distinct().count() == 3_000_000


def test_training_texts_are_bounded_and_unique(spark):
    labels = spark.range(4000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).cast("int").alias("toxic"))
    chosen = balanced_sample(labels, "toxic", 1000)
    found = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    assert found[1] == 400 and 400 < found[0] < 600
    copies = labels.select("doc_id", F.explode(F.array(F.lit("a"), F.lit("b"), F.lit(None))).alias("text")).where("doc_id > 9")
    rows = texts_of(chosen, copies).collect()
    assert {r.text for r in rows} == {"b"} and len(rows) == len({r.doc_id for r in rows}) == chosen.where("doc_id > 9").count()


def test_all_labelled_texts_are_found(spark):
    labels = spark.range(0, 3000, 3).select(F.col("id").alias("doc_id"), F.lit(1).alias("toxic"))
    documents = spark.range(2000).select(F.col("id").cast("int").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"))
    found = all_texts_of(labels, documents.unionByName(documents.where("doc_id = 3"))).collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted([(i, f"t{i}") for i in range(0, 2000, 3)] + [(3, "t3")])


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 12)).astype(np.float32)
    x[50:90] = x[50]
    bad = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] + [1.0] * 11)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + bad, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    x = x.astype(np.float64)
    for q in range(0, 400, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        assert got[q] == np.lexsort((np.arange(400), -scores))[:7].tolist()
    assert len(got) == 20


def test_archives_round_trip(spark):
    pages = [(i, f"http://h/{i}?q=a b", f"<p>{i % 7}</p>" if i % 5 else None) for i in range(60)] + [(None, None, "x")]
    folder = tempfile.mkdtemp(prefix="archives-") + "/new"
    manifest = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, file_bytes=500, shard_pages=20)
    assert manifest.agg(F.sum("records")).first()[0] == 61 and manifest.count() > 3
    last = {h or "": max(i for i, _, g in pages if i is not None and (g or "") == (h or "")) for j, _, h in pages if j is not None}
    for r in read_archives(spark, folder).where("page_id is not null").collect():
        html = pages[r.page_id][2] or ""
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (r.payload_bytes, r.record_type == "response") == (len(html), last[html] == r.page_id)
        assert (r.refers_to or last[html]) == last[html] and r.html in (html, None)


def test_packing_keeps_every_token(spark, odd, ranks):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = pack_pieces(token_pieces(docs, ranks, length=64), capacity=64).collect()
    for d in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == d.doc_id), key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(d.text or "", add_special_tokens=False).ids + [2]
        assert all(p.length == 64 for p in own[1:])
    by_sequence = collections.defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert ends[-1] <= 64 and [o for o, _ in sorted(places)] == [0, *ends[:-1]]


def test_very_long_white_space_is_packed(spark, ranks):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one" + " " * 1_200_000 + "word \n", "tabs" + "\t" * 1_200_000 + "'s end" + " \n" * 600_000]
    pieces = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks).collect()
    for i, text in enumerate(texts):
        own = b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.piece) if p.doc_id == i)
        assert np.frombuffer(own, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2]


def test_line_measures_equal_brute_force(spark):
    rng = random.Random(6)
    texts = ["\n".join(" ".join(rng.choice("abc#|") for _ in range(rng.randrange(9))) for _ in range(rng.randrange(9))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in apply_line_rules(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in texts[r.doc_id].split("\n") if line.strip()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))


def test_line_rules_keep_clean_text_and_drop_navigation(spark):
    clean = "\n".join(" ".join(f"word{i}{k}" for k in "abcdefgh") + "." for i in range(12))
    menu = "\n".join(f"Home{i} | About{i} | News{i} | Shop{i} | Contact{i}" for i in range(12))
    docs = spark.createDataFrame([(1, clean + "\nHome | About | News"), (2, menu)], "doc_id long, text string")
    found = {r.doc_id: r for r in apply_line_rules(docs).collect()}
    assert found[1].kept and found[1].clean_text == clean and not found[2].kept


def test_mixture_meets_capped_targets(spark):
    sources = spark.createDataFrame([("a", 5.0, 100), ("b", 1.0, 1000), ("c", 1.0, 2000)], "source string, weight double, source_size long")
    assert {r.source: r.target for r in water_fill(sources, 0.5).collect()} == {"a": 200.0, "b": 675.0, "c": 675.0}
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50 + 1).cast("int")).alias("text"),
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), (F.col("id") % 10).cast("string"))).alias("source"),
    )
    taken = mix_sources(docs).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.max("target").alias("t"))
    assert all(abs(r.n - r.t) <= 50 for r in taken.collect())


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(8)
    base = [[f"w{rng.randrange(5000)}" for _ in range(120)] for _ in range(12)]
    texts = [None, "", "Two words", "two WORDS"]
    for i in range(240):
        words = list(base[i % 12 if i % 3 else 0])
        for _ in range(rng.randrange(7)):
            words[rng.randrange(120)] = f"x{rng.randrange(9999)}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, shingle_words=3, percent=85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
