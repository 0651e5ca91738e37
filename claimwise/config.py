"""Settings shared by every layer of the warehouse."""

from __future__ import annotations

import datetime as dt

# Date against which ages, coverage and receivables are measured unless a caller says otherwise.
DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Upper edges (inclusive, in days) of the receivables aging buckets.
DEFAULT_AGING_EDGES = (30, 60, 90, 120)

# The seven raw transaction and master-data feeds, in the order they are reported.
RAW_TABLES = ("claims", "payments", "denials", "patients", "providers", "payers", "procedure_codes")

# The two reference lookups.
SEED_TABLES = ("denial_reason_codes", "payer_contracts")

# Largest row count of a lookup that may be broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def validate_aging_edges(edges) -> tuple[int, ...]:
    """Reject edge lists that are not strictly ascending or have fewer than two edges."""
    edges = tuple(int(e) for e in edges)
    if len(edges) < 2:
        raise ValueError(f"aging edges need at least two values, got {edges}")
    if any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError(f"aging edges must be strictly ascending, got {edges}")
    return edges
