"""The stages from documents to packed sequences, on rows without ids and with repeated ones; all texts are made up."""

import random

from corpus_pipeline import STAGES, keep_good_lines, keep_known_languages, keep_one_of_each_group, mix_by_source, pack_sequences, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the river was wide and they walked along it until evening came with cold wind over old stone bridges near town".split()


def prose(rng, sentences=12):
    return "\n".join(
        " ".join(f"{rng.choice(WORDS)}{rng.choice(['', 's', 'ly', 'ing'])}" for _ in range(9)).capitalize() + "." for _ in range(sentences)
    )


def documents(spark):
    rng = random.Random(6)
    texts = [prose(rng) for _ in range(40)]
    # No ids at all, one id for different texts, and a near copy under another id.
    rows = [(None if i < 15 else 7 if i < 25 else i, t, "en", "a" if i % 2 else None, None) for i, t in enumerate(texts)]
    near = texts[30].replace(texts[30].split()[5], "changed", 1)
    return spark.createDataFrame([*rows, (100, near, "en", "a", 1), (None, texts[0], "en", "b", 1), (101, None, None, None, None), (7, "", "en", "a", 0)], SCHEMA)


def test_rows_are_told_apart_without_ids(spark):
    docs = documents(spark)
    known = keep_known_languages(spark, docs, "")
    assert known.count() == 42 and known.columns == docs.columns
    alone = keep_one_of_each_group(spark, known, "")
    # One of the near copies and one of the exact ones are left out, all others stay.
    assert alone.count() == 40 and alone.where("doc_id IS NULL").count() in (14, 15)
    assert alone.select("text").distinct().count() == 40


def test_stages_keep_clean_documents_and_their_columns(spark):
    docs = documents(spark).where("length(text) > 0")
    kept = keep_good_lines(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == docs.count()
    mixed = mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() > docs.count()
    packed = pack_sequences(spark, mixed, "")
    assert packed.where("piece = 0").count() == mixed.count()
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_run_chains_the_stages(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    packed = run(spark, str(tmp_path))
    assert packed.where("piece = 0").count() >= 40
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 1024").count() == 0
