"""Provider networks: connected components of providers who billed for the same patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.operators.components import connected_components


def provider_shared_patient_components(lines: DataFrame) -> DataFrame:
    """Per provider: ``component_id`` (smallest provider id in its component) and ``component_size``.

    Providers and patients are the nodes of one graph; the prefix keeps their
    ids apart and puts providers first, so the smallest node is a provider.
    """
    billed = lines.where(F.col("provider_id").isNotNull())
    edges = billed.where(F.col("patient_id").isNotNull()).select(
        F.concat(F.lit("1"), "patient_id").alias("u"), F.concat(F.lit("0"), "provider_id").alias("v")
    )
    groups = connected_components(edges).where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("provider_id"), F.expr("substring(component, 2)").alias("component_id")
    )
    labels = billed.select("provider_id").distinct().join(groups, "provider_id", "left").select(
        "provider_id", F.coalesce("component_id", "provider_id").alias("component_id")
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("provider_id", "component_id", "component_size")
