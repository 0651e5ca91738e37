import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimwise.config import validate_aging_edges
from claimwise.functions import (
    aging_bucket_label, aging_bucket_sort, bucket_labels, calculate_collection_rate, calendar_diff, map_denial_category,
    money, pct, safe_currency, surrogate_key,
)
from claimwise.functions.columns import decimal_mean


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_pct_rounds_exactly_where_wide_decimals_would_not(spark):
    got = one(spark, pct("a", "b"), [(Decimal("1234499.60"), Decimal("10000000.00"))], "a decimal(38,2), b decimal(38,2)")
    assert got == [Decimal("12.34")]


def test_pct_zero_and_null_denominators(spark):
    rows = [(Decimal("5"), Decimal("0")), (Decimal("5"), None), (None, Decimal("10")), (Decimal("1"), Decimal("8"))]
    got = one(spark, pct("a", "b"), rows, "a decimal(18,2), b decimal(18,2)")
    assert got == [Decimal("0.00"), Decimal("0.00"), None, Decimal("12.50")]
    strict = one(spark, pct("a", "b", null_if_numerator_null=True), rows, "a decimal(18,2), b decimal(18,2)")
    assert strict[2] is None and strict[0] == Decimal("0.00")


def test_collection_rate_of_odd_amounts(spark):
    rows = [(Decimal(a), Decimal(b)) for a, b in [("1", "3"), ("-1", "8"), ("5", "0"), ("5", "-1"), ("9", "3")]]
    got = one(spark, calculate_collection_rate("a", "b"), rows, "a decimal(18,2), b decimal(18,2)")
    assert got == [Decimal("33.33"), Decimal("-12.50"), 0, 0, 300]
    assert one(spark, calculate_collection_rate("a", "b", 1), rows[:1], "a decimal(18,2), b decimal(18,2)") == [Decimal("33.3")]


def test_money_rounds_half_away_from_zero(spark):
    rows = [(Decimal("1.005"),), (Decimal("-1.005"),), (Decimal("1.004"),), (None,)]
    assert one(spark, money("a"), rows, "a decimal(28,6)") == [Decimal("1.01"), Decimal("-1.01"), Decimal("1.00"), None]


def test_safe_currency_cents_and_null(spark):
    rows = [(Decimal("12345"),), (None,)]
    assert one(spark, safe_currency("a", from_cents=True), rows, "a decimal(28,6)") == [Decimal("123.45"), Decimal("0.00")]


def test_calendar_diff_counts_boundaries(spark):
    rows = [(dt.date(2006, 12, 31), dt.date(2024, 1, 1)), (dt.date(2024, 1, 31), dt.date(2024, 2, 1))]
    schema = "s date, e date"
    assert one(spark, calendar_diff("s", "e", "year"), rows, schema) == [18, 0]
    assert one(spark, calendar_diff("s", "e", "month"), rows, schema) == [205, 1]
    assert one(spark, calendar_diff("s", "e", "day"), rows, schema)[1] == 1


def test_aging_buckets_edges_and_nulls(spark):
    rows = [(30,), (31,), (120,), (121,), (-1,), (None,)]
    edges = (30, 60, 90, 120)
    assert one(spark, aging_bucket_label("d", edges), rows, "d int") == [
        "0-30 days", "31-60 days", "91-120 days", "121+ days", "0-30 days", "121+ days"]
    assert one(spark, aging_bucket_sort("d", edges), rows, "d int") == [1, 2, 4, 5, 1, 5]


def test_custom_edges_and_validation():
    assert bucket_labels((10, 20)) == ["0-10 days", "11-20 days", "21+ days"]
    with pytest.raises(ValueError):
        validate_aging_edges((30,))
    with pytest.raises(ValueError):
        validate_aging_edges((60, 30, 90))


def test_denial_category_macro_and_overrides(spark):
    rows = [("22",), ("999",), ("16",), ("097",), ("",), (None,)]
    assert one(spark, map_denial_category("c"), rows, "c string") == [
        "Uncategorized", "Uncategorized", "Missing Information", "Uncategorized", "Uncategorized", "Uncategorized"]
    assert one(spark, map_denial_category("c", {"22": "Coordination of Benefits"}), rows, "c string")[0] == \
        "Coordination of Benefits"


def test_surrogate_key_is_null_safe_and_deterministic(spark):
    rows = [("a", None), ("a", None), (None, "a")]
    keys = one(spark, surrogate_key("x", "y"), rows, "x string, y string")
    assert keys[0] == keys[1] != keys[2]
    assert len(keys[0]) == 32
    cut_elsewhere = one(spark, surrogate_key("x", "y"), [("A-B", "C"), ("A", "B-C"), ("", None), (None, "")], "x string, y string")
    assert len(set(cut_elsewhere)) == 4
    assert len(set(one(spark, surrogate_key("x"), [("",), (None,), ("null",)], "x string"))) == 3


def test_decimal_mean_rounds_half_away(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "d int")
    assert df.agg(decimal_mean("d", 1)).first()[0] == Decimal("1.5")
    df = spark.createDataFrame([(1,), (2,), (2,), (2,)], "d int")
    assert df.agg(decimal_mean("d", 1)).first()[0] == Decimal("1.8")
    assert spark.createDataFrame([(None,)], "d int").agg(decimal_mean("d", 1)).first()[0] is None
    df = spark.createDataFrame([(Decimal("0.05"),), (Decimal("0.10"),)], "d decimal(18,2)")
    assert df.agg(decimal_mean("d", 1, scale=2)).first()[0] == Decimal("0.1")
    assert df.select(F.lit(1)).count() == 2
