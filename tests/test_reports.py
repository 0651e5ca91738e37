"""Dashboard reports on small made-up report tables with hand-computed results."""

import datetime as dt

import pytest

from claimwise.operators import reports

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_headline_means_are_not_weighted_or_rounded(spark):
    trend = spark.createDataFrame(
        [(100.0, 50.0, 50.0, 10.0, 60.0), (300.0, 100.0, 33.33, 0.0, None), (None, 0.0, 0.0, 5.0, 71.0)],
        "gross_charges double, net_collections double, collection_rate double, denial_rate double, health_score double",
    )
    aging = spark.createDataFrame([(7.5,), (None,), (-0.5,)], "balance double")
    row = reports.headline_kpis(trend, aging).first()
    assert tuple(row) == pytest.approx((400.0, 150.0, 83.33 / 3, 5.0, 7.0, 65.5))
    assert tuple(reports.headline_kpis(trend.limit(0), aging.limit(0)).first()) == (None,) * 6


@pytest.fixture
def by_month(spark):
    return spark.createDataFrame(
        [(JAN, "Coding", 2, 30.0, 50.0), (FEB, "Coding", 1, 10.0, 0.0), (JAN, "Timely Filing", 4, 5.0, None), (JAN, None, 8, 1.0, 9.0),
         (None, "Coding", 16, 2.0, 25.0)],
        "month date, denial_category string, total_denials int, denied_amount double, overturn_rate double",
    )


def test_denials_by_category_adds_up_all_months(by_month):
    got = [tuple(r) for r in reports.denials_by_category(by_month).collect()]
    assert got == [("Timely Filing", 4, 5.0, None), ("Coding", 19, 42.0, 25.0)]


def test_denial_trend_adds_up_all_categories(by_month):
    assert [tuple(r) for r in reports.denial_trend(by_month).collect()] == [(JAN, 14, 36.0), (FEB, 1, 10.0)]


def test_quadrants_split_at_exact_medians(spark):
    payers = spark.createDataFrame(
        [("government", 1.0, 90.0), ("government", 4.0, 70.0), ("commercial", 9.0, None), ("commercial", 30.0, 10.0), (None, 5.0, 20.0)],
        "payer_category string, denial_rate double, collection_rate double",
    )
    assert tuple(reports.payer_quadrants(payers).first()) == (5, 5.0, 45.0)
    assert tuple(reports.payer_quadrants(payers, ["government"]).first()) == (2, 2.5, 80.0)
    assert tuple(reports.payer_quadrants(payers, ["none"]).first()) == (0, None, None)


def test_provider_bands_include_their_lower_edges(spark):
    scores = {"a": 70.0, "b": 69.99, "c": 50.0, "d": 49.99, "e": None}
    board = spark.createDataFrame(
        [(n, "x", "Surgical" if n < "e" else None, 1, 1.0, 1.0, 1.0, 1.0, s) for n, s in scores.items()],
        "provider_name string, specialty string, specialty_category string, claim_volume int, gross_charges double,"
        "net_collections double, collection_rate double, denial_rate double, health_score double",
    )
    got = {r.provider_name: r.band for r in reports.provider_health_bands(board).collect()}
    assert got == {"a": "green", "b": "amber", "c": "amber", "d": "red", "e": "red"}
    assert reports.provider_health_bands(board, ["Surgical"]).count() == 4
