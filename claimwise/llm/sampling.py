"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.plans.storage import stored

# Bits in the map of ids that thins out documents before a join: 8 MB in all, however many ids there are.
ID_BITS = 1 << 26


def bounded_sample(rows: DataFrame, expected: int, seed: int = 17) -> DataFrame:
    """All rows if there are at most ``expected``, else about that many, chosen by a hash of their values.

    The choice depends on the rows alone, so a repeated run or a retried task
    takes the same ones.
    """
    total = rows.count()
    if total <= expected:
        return rows
    share = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(1 << 30))
    return rows.where(share < F.lit(int((1 << 30) * expected / total)))


def balanced_sample(rows: DataFrame, label_col: str, expected: int) -> DataFrame:
    """Rows labelled 0 or 1, at most about ``expected`` of them and half of that from either class."""
    return bounded_sample(rows.where(F.col(label_col) == 0), expected // 2).unionByName(
        bounded_sample(rows.where(F.col(label_col) == 1), expected // 2)
    )


def texts_of(chosen: DataFrame, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``chosen`` with the text of each id, stored; ids without a document are left out.

    ``chosen`` must be a bounded sample with one row for each id: it is sent to
    the documents, so that only the texts it names are moved.  Of several texts
    under one id the largest counts, so the result is bounded too.
    """
    found = documents.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    return stored(found.groupBy(*chosen.columns).agg(F.max(text_col).alias(text_col)), "training_texts")


def _id_place(id_col: str):
    return F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(ID_BITS))


def likely_among(documents: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``documents`` whose id is among ``ids``, and a few others.

    A bitmap of hashed ids, of fixed size, goes to the documents, so that most
    rows that a later join would drop are never moved.
    """
    bitmaps = ids.select(_id_place(id_col).alias("_place")).groupBy(
        F.bitmap_bucket_number("_place").alias("_part")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    bit = F.bitmap_bit_position(_id_place(id_col))
    byte = F.expr("conv(hex(substring(_bits, int(_bit div 8) + 1, 1)), 16, 10)").cast("long")
    return (
        documents.withColumns({"_part": F.bitmap_bucket_number(_id_place(id_col)), "_bit": bit})
        .join(F.broadcast(bitmaps), "_part")
        .where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
        .select(*documents.columns)
    )


def all_texts_of(labels: DataFrame, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``labels`` with the text of its id, stored; for labels that grow with the documents.

    Nearly all documents without a label are dropped before their texts are
    moved.  The rest is joined by sorting both sides, whatever their size.
    """
    likely = likely_among(documents.select(id_col, text_col), labels, id_col)
    return stored(likely.join(labels.hint("merge"), id_col), "labelled_texts")
