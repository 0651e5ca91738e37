"""Corpus jobs over a folder of tables: each reads ``<folder>/<table>.parquet`` and returns one row per input row.

Where a job learns from labels, a hash of the document id holds some rows out
of the training set, so its accuracy can be measured on texts it has not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import quality_model
from claimwise.llm.language import fit_language_model, identify_languages
from claimwise.llm.line_rules import apply_line_rules
from claimwise.llm.mixing import mix_sources
from claimwise.llm.near_duplicates import near_duplicates
from claimwise.llm.neighbours import nearest_neighbours
from claimwise.llm.packing import pack_pieces, read_ranks, token_pieces
from claimwise.llm.piece_encoding import piece_coder
from claimwise.llm.quality_model import fit_quality_model, score_quality
from claimwise.llm.sampling import all_texts_of, bounded_sample, texts_of
from claimwise.llm.sharding import place_documents, shard_of, uniform_tree
from claimwise.llm.source_divergence import source_divergence
from claimwise.llm.toxicity import fit_toxicity_model, score_toxicity
from claimwise.llm.web_archive import read_archives, write_archives
from claimwise.plans.storage import fresh_root

SHARDS = 8
RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a hash of the document id puts it into the part that is not trained on."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def _labels(spark: SparkSession, folder: str, label: str, parts: int, part: int) -> DataFrame:
    """Ids outside the held-out part with one label each."""
    labels = _table(spark, folder, "labels").where(F.col("doc_id").isNotNull() & ~_held_out(parts, part))
    return labels.groupBy("doc_id").agg(F.max(label).alias(label)).where(F.col(label).isNotNull())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in eight shards, and its shard if there were nine."""
    placed = place_documents(_table(spark, folder, "documents"), uniform_tree(SHARDS))
    return placed.withColumns({
        "law": F.lit("key"), "grown_shard": shard_of(F.col("doc_id"), uniform_tree(SHARDS + 1)),
    }).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    documents = _table(spark, folder, "documents")
    model = fit_language_model(documents.where(~_held_out(5, 0)))
    return identify_languages(documents, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score", "spans"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from three quarters of the labelled ones."""
    documents, labels = _table(spark, folder, "documents"), _labels(spark, folder, "toxic", 4, 2)
    model = fit_toxicity_model(all_texts_of(labels, documents))
    return score_toxicity(documents, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into new WARC archives under the shared work folder and list the records read back."""
    archives = fresh_root(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from two thirds of the labelled ones."""
    documents, labels = _table(spark, folder, "documents"), _labels(spark, folder, "quality", 3, 1)
    model = fit_quality_model(texts_of(bounded_sample(labels, quality_model.TRAINING_ROWS), documents))
    return score_quality(documents, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 1,024 tokens."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    pieces = token_pieces(_table(spark, folder, "documents"), ranks)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether the line rules keep it."""
    return apply_line_rules(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85% or more."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids under a model of pieces, and of the text they decode to."""
    code = piece_coder(spark, os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    coded = _table(spark, folder, "documents").select("doc_id", code(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def source_wording(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's wording departs from its language's other sources, and by which terms."""
    return source_divergence(_table(spark, folder, "documents")).select("lang", "source", "part", "item", "value", "rank")
