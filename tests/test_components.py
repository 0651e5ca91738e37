"""Groups of linked nodes, provider networks and forecasts on small made-up tables."""

import datetime as dt

from claimwise.operators.components import connected_components
from claimwise.operators.modeling import monthly_collections_forecast
from claimwise.operators.network import provider_shared_patient_components
from claimwise.plans.warehouse import Warehouse


def test_long_chain_loops_and_missing_ends(spark):
    edges = [(i, i + 1) for i in range(300)] + [(900, 901), (901, 900), (950, 950), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_hub_with_most_edges_joins_both_sides(spark):
    hub = 700
    edges = [(hub, i) for i in range(1, 2500) if i != hub] + [(2499, 0), (5000, 5001), (5001, 5002)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(2500)}, **{i: 5000 for i in range(5000, 5003)}}


def test_provider_without_patient_is_its_own_network(spark):
    lines = [("B", "x"), ("A", "x"), ("A", "y"), ("C", None), (None, "y"), ("x", "z")]
    got = provider_shared_patient_components(spark.createDataFrame(lines, "provider_id string, patient_id string"))
    assert {tuple(r) for r in got.collect()} == {("A", "A", 2), ("B", "A", 2), ("C", "C", 1), ("x", "x", 1)}


def test_forecast_uses_all_months_and_payments_without_a_payer(spark):
    paid = [(None, "k", dt.date(2022 + m // 12, m % 12 + 1, 5), 100.0 + 10 * m) for m in range(24)]
    payments = spark.createDataFrame(paid, "payer_id string, claim_id string, payment_date date, paid_amount double")
    got = monthly_collections_forecast(payments, payments.select("claim_id"), horizon=2).orderBy("months_ahead").collect()
    assert [(r.forecast_month, r.forecast_collections, r.monthly_trend) for r in got] == [
        (dt.date(2024, 1, 1), 340.0, 10.0), (dt.date(2024, 2, 1), 350.0, 10.0)]


def test_unused_dimensions_are_not_joined(spark, small):
    wh = Warehouse.from_location(spark, small)
    for table, most in (("payer_monthly_metrics", 3), ("provider_monthly_revenue", 3)):
        plan = getattr(wh, table)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join ") <= most, plan
