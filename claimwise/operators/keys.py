"""The key that each published table carries for its own rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.columns import packed_key, surrogate_key

# Table: its own key, and the columns whose values the key stands for.
OWN_KEYS: dict[str, tuple[str, tuple[str, ...]]] = {
    "dim_providers": ("provider_key", ("provider_id",)),
    "dim_payers": ("payer_key", ("payer_id",)),
    "dim_patients": ("patient_key", ("patient_id",)),
    "dim_procedures": ("procedure_key", ("procedure_code",)),
    "fct_claims": ("claim_key", ("claim_id", "claim_line_id")),
    "fct_denials": ("denial_key", ("denial_id",)),
    "fct_payments": ("payment_key", ("payment_id",)),
    "fct_aging": ("aging_key", ("claim_id", "claim_line_id")),
    "mart_denial_summary": ("denial_summary_key", ("payer_key", "denial_category", "denial_month")),
    "mart_payer_performance": ("payer_performance_key", ("payer_key", "service_month")),
    "mart_revenue_kpis": ("revenue_kpi_key", ("provider_key", "revenue_month")),
}
# Keys of dimensions that facts and marts refer to.
DIMENSION_KEYS = ("patient_key", "provider_key", "payer_key", "procedure_key")


def with_own_key(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the key of ``table`` in front, if that table has one and ``df`` does not carry it yet."""
    key, columns = OWN_KEYS.get(table, (None, ()))
    if key is None or key in df.columns:
        return df
    return df.select(surrogate_key(*columns).alias(key), "*")


def key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and key column, own and dimension keys alike: rows, rows without a key, and different keys.

    Each key column is read and counted on its own, so that a column of few keys
    is not held up by one with a key for each row.  Equal keys are counted before
    they are gathered, so a key that many rows share costs no more than others.
    """
    parts = []
    for table, df in tables.items():
        keys = list(dict.fromkeys([OWN_KEYS[table][0], *[k for k in DIMENSION_KEYS if k in df.columns]]))
        for column in keys:
            counts = df.groupBy(packed_key(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
            parts.append(counts.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
                F.count("key").alias("distinct_keys"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), "*"))
    return reduce(DataFrame.unionByName, parts)
