"""Money, ratio, date and key expressions shared by all layers.

Spark narrows the scale of wide decimal divisions, so every ratio here casts
its operands to ``decimal(20, s)`` and multiplies before dividing; the quotient
then keeps at least fourteen places and rounding to two (half away from zero)
is exact for any realistic amount.  Means are decimal ``sum / count`` for the
same reason: ``avg`` of an integer is a double and ``avg`` of a decimal keeps
only four extra places.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
_WIDE_MONEY = T.DecimalType(20, 2)
_WIDE_COUNT = T.DecimalType(20, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c, places: int = 2) -> Column:
    """Round a raw amount to cents (half away from zero) as ``decimal(18,2)``; NULL stays NULL."""
    return F.round(_col(c), places).cast(T.DecimalType(18, places))


def safe_currency(c, from_cents: bool = False, precision: int = 2) -> Column:
    """Amount with NULL as 0, optionally converted from cents, rounded to ``precision`` places."""
    value = F.coalesce(_col(c).cast(T.DecimalType(28, 6)), F.lit(0).cast(T.DecimalType(28, 6)))
    if from_cents:
        value = value / F.lit(100)
    return F.round(value, precision).cast(T.DecimalType(18, precision))


def _as_decimal(c: Column, scale: int) -> Column:
    return c.cast(T.DecimalType(20, scale))


def pct(numerator, denominator, places: int = 2, scale: int = 2, null_if_numerator_null: bool = False) -> Column:
    """``round(100 * a / b, places)`` when ``b > 0``, else 0.

    ``scale`` is the number of decimal places of the operands (0 for counts).
    With ``null_if_numerator_null`` a NULL numerator gives NULL even when the
    denominator is not positive.
    """
    a, b = _col(numerator), _col(denominator)
    ratio = F.round(_as_decimal(a, scale) * F.lit(100) / _as_decimal(b, scale), places)
    out = F.when(b > 0, ratio).otherwise(F.lit(0))
    if null_if_numerator_null:
        out = F.when(a.isNull(), F.lit(None)).otherwise(out)
    return out.cast(T.DecimalType(18, places))


def calculate_collection_rate(paid, billed, precision: int = 2) -> Column:
    """Paid as a percentage of billed, 0 when nothing was billed."""
    return pct(paid, billed, places=precision)


def decimal_mean(values, places: int, scale: int = 0) -> Column:
    """Mean of the non-NULL values rounded half away from zero, as an aggregate expression.

    NULL when the group has no values.  ``scale`` is the scale of the input
    (0 for day counts, 2 for money).
    """
    v = _col(values)
    total = F.sum(v.cast(T.DecimalType(18, scale))).cast(T.DecimalType(20, scale))
    n = F.count(v).cast(_WIDE_COUNT)
    return F.when(n > 0, F.round(total / n, places)).cast(T.DecimalType(18, places))


def mean_of_rounded(values, places: int = 1) -> Column:
    """Aggregate: mean of decimal rates or scores rounded to ``places``, returned as double."""
    v = _col(values)
    total = F.sum(v.cast(T.DecimalType(18, 2))).cast(T.DecimalType(22, 2))
    n = F.count(v).cast(_WIDE_COUNT)
    return F.when(n > 0, F.round(total / n, places)).cast("double")


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` (``end - start``); NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def calendar_diff(start, end, unit: str = "day") -> Column:
    """Number of calendar boundaries crossed from ``start`` to ``end``.

    ``day`` counts days, ``month`` is ``12 * Δyear + Δmonth`` ignoring the day
    of month, ``year`` is ``Δyear``: 2006-12-31 to 2024-01-01 is 18 years and
    2024-01-31 to 2024-02-01 is one month.
    """
    s, e = _col(start), _col(end)
    if unit == "day":
        return F.datediff(e, s)
    if unit == "month":
        return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    if unit == "year":
        return F.year(e) - F.year(s)
    raise ValueError(f"unknown unit {unit!r}")


def first_of_month(c) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def date_lit(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d)).cast("date")


def surrogate_key(*cols) -> Column:
    """Text key that is never NULL and equal exactly when the values are; NULL is a value of its own.

    Each value is hashed before the parts are joined and hashed again, so no
    two lists of values look alike however their texts are cut.  The key can
    be recomputed anywhere without a lookup table.
    """
    parts = [F.coalesce(F.md5(_col(c).cast("string")), F.lit("null")) for c in cols]
    return parts[0] if len(parts) == 1 else F.md5(F.concat_ws("-", *parts))


_HASHED, _TEXT = b"\x01", b"\x00"


def packed_key(c) -> Column:
    """A key as bytes, half as long where it is a hash, for steps that move many rows; :func:`unpacked_key` undoes it."""
    key = _col(c)
    return F.when(key.rlike("^[0-9a-f]{32}$"), F.concat(F.lit(_HASHED), F.unhex(key))).otherwise(
        F.concat(F.lit(_TEXT), key.cast("binary")))


def unpacked_key(c) -> Column:
    """The text of a key that :func:`packed_key` packed."""
    packed = _col(c)
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.lit(_HASHED), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def tier(value, thresholds: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label by the first threshold the value reaches (``value >= t``); NULL takes ``otherwise``."""
    v = _col(value)
    expr = None
    for bound, label in thresholds:
        cond = v >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def upper_band(value, thresholds: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label by the first threshold the value stays within (``value <= t``); NULL takes ``otherwise``."""
    v = _col(value)
    expr = None
    for bound, label in thresholds:
        cond = v <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def clean_upper(c) -> Column:
    """Upper-cased text with leading and trailing spaces removed."""
    return F.upper(F.trim(_col(c)))


def clean_lower(c) -> Column:
    """Lower-cased text with leading and trailing spaces removed."""
    return F.lower(F.trim(_col(c)))


def flag(cond: Column) -> Column:
    """A boolean that is never NULL: NULL conditions count as false."""
    return F.coalesce(cond, F.lit(False))


def isin_text(c, values: Iterable[str]) -> Column:
    return _col(c).isin(list(values))
