"""Model features, peer scores and quality runs on small rows built by hand."""

import math

import pytest
from pyspark.sql import functions as F

from claimwise.operators import modeling
from claimwise.operators.modeling import claim_features, provider_billing_anomaly_scores
from claimwise.operators.quality import run_status
from claimwise.plans import jobs
from claimwise.plans.storage import TableStore
from claimwise.plans.warehouse import Warehouse
from tests.helpers import TS, D, empty_tables, raw


def _line(line, loaded, billed, payer="PYR1", **more):
    return {
        "claim_id": "CLM1", "claim_line_id": line, "payer_id": payer, "provider_id": "PRV1", "procedure_code": "99213",
        "service_date": D(2025, 1, 1), "submission_date": D(2025, 1, 5), "billed_amount": billed,
        "claim_status": "submitted", "_loaded_at": TS(2025, 1, loaded), **more,
    }


def test_features_keep_the_values_of_the_first_version(spark):
    rows = [_line("CLM1-2", 6, 50, "PYR2"), _line("CLM1-1", 6, 100, None), _line("CLM1-1", 20, 900, "PYR3", claim_status="paid")]
    found = []
    for order in (rows, rows[::-1], rows[:2]):
        wh = Warehouse(spark, {**empty_tables(spark), "claims": raw(spark, "claims", order)})
        found += claim_features(wh.first_claim_lines, wh.dim_providers, wh.dim_procedures).collect()
    assert found[0] == found[1] == found[2]
    assert (found[0].total_billed, found[0].line_count, found[0].payer_id) == (150.0, 2, "PYR2")


def test_peer_scores_take_their_categories_from_the_data(spark):
    """Shares of a category outside any fixed list count, and providers without it count as 0."""
    lines = spark.createDataFrame(
        [("A", "1", 10), ("A", "2", 10), ("B", "1", 10), ("C", "1", 10), ("C", "9", 10), (None, "1", 5)],
        "provider_id string, procedure_code string, billed_amount int",
    )
    providers = spark.createDataFrame([("A", "Cardiology"), ("B", "Cardiology"), ("C", "Cardiology")], "provider_id string, specialty string")
    procedures = spark.createDataFrame([("1", "surgical"), ("2", "genomic")], "procedure_code string, procedure_category string")
    found = {r.provider_id: r for r in provider_billing_anomaly_scores(lines, providers, procedures).collect()}
    shares = {"A": (0.5, 0.5, 0), "B": (1, 0, 0), "C": (0.5, 0, 0.5)}
    assert set(found) == set(shares)
    for provider, own in shares.items():
        squares = 0
        for i, share in enumerate(own):
            column = [s[i] for s in shares.values()]
            mu = sum(column) / 3
            squares += (share - mu) ** 2 / (sum((x - mu) ** 2 for x in column) / 3)
        assert found[provider].z_mix == pytest.approx(math.sqrt(squares / 3), abs=1e-4)
        assert found[provider].anomaly_score == pytest.approx(math.sqrt(squares / 5), abs=1e-4)


def test_a_quality_run_with_failing_rules_is_stored_as_failed(spark, small, tmp_path):
    results = jobs.quality_test_run(spark, small, root=str(tmp_path))
    failed = results.where("status = 'fail'").count()
    status = TableStore(spark, str(tmp_path)).read("quality_run_status").collect()
    assert [(r.rules, r.failed_rules, r.status) for r in status] == [(results.count(), failed, "fail")]
    assert failed > 0
    assert run_status(results.where("status = 'pass'")).select(F.col("status")).first()[0] == "pass"


class _Fitted(Exception):
    """Raised in place of fitting a model, with the rows it would be fitted on."""


def _claim_features(spark):
    """Two claims to train on and one to score."""
    text = modeling.ENCODED
    days = [D(2025, 1, 5), D(2025, 2, 5), D(2025, 7, 5)]
    rows = [(f"CLM{i}", day, *["A"] * len(text), *[1.0] * len(modeling.NUMERIC)) for i, day in enumerate(days)]
    columns = [f"{c} string" for c in text] + [f"{c} double" for c in modeling.NUMERIC]
    return spark.createDataFrame(rows, ", ".join(["claim_id string", "submission_date date", *columns]))


def _training_plan(monkeypatch, train):
    def fit(self, rows):
        raise _Fitted(rows)

    monkeypatch.setattr(modeling.Pipeline, "fit", fit)
    with pytest.raises(_Fitted) as found:
        train()
    rows = found.value.args[0]
    assert rows.count() == 2
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_the_delay_model_is_fitted_on_stored_rows(spark, monkeypatch):
    """Fitting reads its rows many times, so they must not be joined anew each time."""
    paid = spark.createDataFrame([(f"CLM{i}", D(2025, 8, 1)) for i in range(3)], "claim_id string, first_payment_date date")
    plan = _training_plan(monkeypatch, lambda: modeling.payment_delay_model(_claim_features(spark), paid))
    assert "Join" not in plan and "Aggregate" not in plan


def test_the_denial_model_is_fitted_on_stored_rows(spark, monkeypatch):
    denied = spark.createDataFrame([("CLM0",)], "claim_id string")
    plan = _training_plan(monkeypatch, lambda: modeling.denial_risk_model(_claim_features(spark), denied))
    assert "Join" not in plan and "Aggregate" not in plan
