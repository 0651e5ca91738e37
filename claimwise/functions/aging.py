"""Receivables aging buckets built from any list of ascending inclusive upper edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwise.config import validate_aging_edges


def bucket_labels(edges: Sequence[int]) -> list[str]:
    """Labels of the buckets: ``0-30 days``, ``31-60 days``, ..., ``121+ days`` for the default edges."""
    edges = list(edges)
    labels, low = [], 0
    for e in edges:
        labels.append(f"{low}-{e} days")
        low = e + 1
    labels.append(f"{edges[-1] + 1}+ days")
    return labels


def aging_bucket_label(days, edges: Sequence[int]) -> Column:
    """Bucket label: the first edge with ``days <= edge``; negative days fall in the first, NULL in the last."""
    edges = validate_aging_edges(edges)
    d = F.col(days) if isinstance(days, str) else days
    labels = bucket_labels(edges)
    expr = F.when(d <= F.lit(edges[0]), F.lit(labels[0]))
    for e, label in zip(edges[1:], labels[1:]):
        expr = expr.when(d <= F.lit(e), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def aging_bucket_sort(days, edges: Sequence[int]) -> Column:
    """1-based position of the bucket chosen by :func:`aging_bucket_label`."""
    edges = validate_aging_edges(edges)
    d = F.col(days) if isinstance(days, str) else days
    expr = F.when(d <= F.lit(edges[0]), F.lit(1))
    for i, e in enumerate(edges[1:], start=2):
        expr = expr.when(d <= F.lit(e), F.lit(i))
    return expr.otherwise(F.lit(len(edges) + 1))


def assign_aging_bucket(days, edges: Sequence[int] = (30, 60, 90, 120)) -> Column:
    """Public helper: the bucket label for a number of days outstanding."""
    return aging_bucket_label(days, edges)
