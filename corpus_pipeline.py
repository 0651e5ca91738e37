"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and
the folder of the input tables.  All but the last return documents with the
columns they were given.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.language import UNDETERMINED, fit_language_model, identify_languages
from claimwise.llm.line_rules import apply_line_rules
from claimwise.llm.mixing import mix_sources
from claimwise.llm.near_duplicates import near_duplicates
from claimwise.llm.packing import pack_pieces, read_ranks, token_pieces
from claimwise.llm.queries import RANKS_FILE
from claimwise.plans.storage import stored


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, since ids may be missing or repeat.

    The key names a row's file and place in it.  Rows that do not come straight
    from files are written first.
    """
    place = F.concat_ws("-", F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index")
    try:
        return docs.withColumn("_row", place)
    except AnalysisException:
        return _numbered(stored(docs, "numbered_documents"))


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is among the keys of ``verdicts``, without the key."""
    return docs.join(verdicts.select("_row"), "_row", "left_semi").drop("_row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text, or mostly in scripts that no language of the labelled documents is written in."""
    model, docs = fit_language_model(docs), _numbered(docs)
    found = identify_languages(docs, model, id_col="_row")
    return _keep(docs, found.where((F.col("lang_pred") != UNDETERMINED) & F.col("known_script")))


def keep_good_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line rules reject, and the bad lines of the others."""
    checked = apply_line_rules(docs).where("kept")
    return checked.select(*[F.col("clean_text").alias("text") if c == "text" else F.col(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all that are like no other."""
    docs = _numbered(docs)
    return _keep(docs, near_duplicates(docs, id_col="_row").where("kept"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks, repeating documents where needed."""
    return mix_sources(docs).withColumn("_copy", F.explode(F.expr("array_repeat(0, copies)"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their pieces into training sequences."""
    return pack_pieces(token_pieces(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_good_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_by_source),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
