"""Built-in mapping from claim adjustment reason codes to denial categories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reason codes (as text) of each denial category; any other code is 'Uncategorized'.
DENIAL_CATEGORY_CODES: dict[str, tuple[str, ...]] = {
    "Patient Responsibility": ("1", "2", "3"),
    "Coding Error": ("4", "5", "181", "182", "236"),
    "Missing Information": ("16", "151", "226", "227"),
    "Duplicate": ("18",),
    "Eligibility": ("26", "27", "31", "32", "33", "109"),
    "Timely Filing": ("29",),
    "Authorization": ("39", "55", "136", "197"),
    "Medical Necessity": ("49", "170"),
    "Non-Covered Service": ("50", "96", "167", "204"),
    "Contractual": ("23", "45", "97"),
    "Benefit Limit": ("35", "119", "222"),
    "Bundling": ("234",),
    "Out of Network": ("242",),
}

UNCATEGORIZED = "Uncategorized"


def map_denial_category(code, overrides: Mapping[str, str] | None = None) -> Column:
    """Category of a reason code compared as exact text; an override for the code wins."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for k, v in (overrides or {}).items():
        cond = c == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    for category, codes in DENIAL_CATEGORY_CODES.items():
        cond = c.isin(list(codes))
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(UNCATEGORIZED))
