"""A claims extract for sharing that holds nothing to identify a patient by."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First three ZIP digits of areas with 20,000 people or fewer, which are not given.
SMALL_AREAS = (
    "036", "059", "063", "102", "203", "556", "692", "790", "821", "823", "830", "831", "878", "879", "884", "890", "893",
)


def _pads(secret: bytes, purpose: str) -> tuple[bytearray, bytearray]:
    """The two blocks that HMAC-SHA256 puts before what it hashes, for a key of its own for each purpose."""
    key = hmac.new(secret, purpose.encode(), hashlib.sha256).digest().ljust(64, b"\0")
    return bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key)


def _token(value: str, purpose: str) -> Column:
    """HMAC-SHA256 of a text column; NULL for NULL."""
    inner = F.unhex(F.sha2(F.concat(F.col(f"_{purpose}_inner"), F.col(value).cast("binary")), 256))
    return F.sha2(F.concat(F.col(f"_{purpose}_outer"), inner), 256)


def zip3(zip_code: Column) -> Column:
    """First three digits of a ZIP or ZIP+4, '000' for areas with few people, NULL for anything else."""
    area = F.substring(F.trim(zip_code), 1, 3)
    return F.when(F.trim(zip_code).rlike("^[0-9]{5}(-[0-9]{4})?$"), F.when(area.isin(*SMALL_AREAS), "000").otherwise(area))


def deidentified_claims(lines: DataFrame, dim_patients: DataFrame, dim_payers: DataFrame, secret: bytes) -> DataFrame:
    """One row per claim line: keyed tokens in place of ids, and only coarse facts about patient, place and time.

    Equal ids have equal tokens under one secret.  What is derived from the
    secret joins the lines as a one-row table, so neither appears in a plan,
    which Spark writes to its logs.
    """
    spark = lines.sparkSession
    pads = {f"_{p}_{side}": pad for p in ("claim", "patient") for side, pad in zip(("inner", "outer"), _pads(secret, p))}
    keys = spark.createDataFrame(spark.sparkContext.parallelize([tuple(pads.values())], 1), ", ".join(f"{c} binary" for c in pads))
    patients = dim_patients.select("patient_id", "age_group", "gender", zip3(F.col("zip_code")).alias("zip3"))
    return (
        lines.join(patients, "patient_id", "left").join(dim_payers.select("payer_id", "payer_category"), "payer_id", "left")
        .crossJoin(F.broadcast(keys))
        .select(
            _token("claim_id", "claim").alias("claim_token"), _token("patient_id", "patient").alias("patient_token"),
            "age_group", "gender", "zip3", F.year("service_date").alias("service_year"), "payer_category", "procedure_code",
            "diagnosis_code_primary", "claim_status", "billed_amount",
        )
    )
