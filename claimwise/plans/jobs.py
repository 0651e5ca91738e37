"""Runnable jobs: each takes a Spark session and the folder holding the raw feeds.

These are the entry points a scheduler or a notebook calls.  Each returns a
lazy DataFrame (nothing is collected); jobs that publish tables write them
under the shared work folder (see :mod:`claimwise.plans.storage`).
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.config import DEFAULT_AGING_EDGES, DEFAULT_AS_OF
from claimwise.functions.columns import MONEY
from claimwise.functions.denial_codes import map_denial_category
from claimwise.operators import extracts, facts, history, quality, receivables, reports, settlement, versions
from claimwise.operators.keys import OWN_KEYS, key_audit, with_own_key
from claimwise.operators.staging import stg_patient_payments
from claimwise.plans.storage import TableStore, fresh_root, new_run_id, stored, warehouse_root
from claimwise.plans.warehouse import Warehouse
from claimwise.sources import raw as raw_sources
from claimwise.sources.remittance import read_remittances

# Payer categories the payer filter is demonstrated with.
DEMO_PAYER_CATEGORIES = ("government",)


def _wh(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF, edges=DEFAULT_AGING_EDGES) -> Warehouse:
    return Warehouse.from_location(spark, location, as_of=as_of, aging_edges=edges)


def _published(spark: SparkSession, location: str, name: str, df: DataFrame) -> DataFrame:
    """Publish a table of the warehouse over ``location``, replacing its earlier version, and read it back."""
    store = TableStore(spark, warehouse_root(spark, location))
    return store.publish(with_own_key(df, name), name).select(*df.columns)


# ---------------------------------------------------------------- staging
def _staged_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def stg_claims(spark, location):
    return _staged_view(_wh(spark, location).stg_claims, "stg_claims")


def stg_denials(spark, location):
    return _staged_view(_wh(spark, location).stg_denials, "stg_denials")


def stg_payments(spark, location):
    return _staged_view(_wh(spark, location).stg_payments, "stg_payments")


def stg_providers(spark, location):
    return _staged_view(_wh(spark, location).stg_providers, "stg_providers")


def stg_payers(spark, location, as_of: dt.date = DEFAULT_AS_OF):
    return _staged_view(_wh(spark, location, as_of).stg_payers, "stg_payers")


def stg_patients(spark, location, as_of: dt.date = DEFAULT_AS_OF):
    return _staged_view(_wh(spark, location, as_of).stg_patients, "stg_patients")


def stg_procedures(spark, location):
    return _staged_view(_wh(spark, location).stg_procedures, "stg_procedures")


def current_versions(spark, location):
    return versions.current_versions(_wh(spark, location).staged())


# ------------------------------------------------------------- dimensions
def dim_providers(spark, location):
    return _published(spark, location, "dim_providers", _wh(spark, location).dim_providers)


def dim_payers(spark, location, as_of: dt.date = DEFAULT_AS_OF):
    return _published(spark, location, "dim_payers", _wh(spark, location, as_of).dim_payers)


def dim_patients(spark, location, as_of: dt.date = DEFAULT_AS_OF):
    return _published(spark, location, "dim_patients", _wh(spark, location, as_of).dim_patients)


def dim_procedures(spark, location):
    return _published(spark, location, "dim_procedures", _wh(spark, location).dim_procedures)


# ------------------------------------------------------------------ facts
def claim_payment_rollup(spark, location):
    return _wh(spark, location).claim_payment_rollup


def claim_denial_rollup(spark, location):
    return _wh(spark, location).claim_denial_rollup


def denial_category_by_code(spark, location, overrides: Mapping[str, str] | None = None):
    d = _wh(spark, location).stg_denials
    return d.select("denial_id", "denial_reason_code",
                    map_denial_category("denial_reason_code", overrides).alias("mapped_category"))


def fct_claims(spark, location, as_of: dt.date = DEFAULT_AS_OF):
    return _published(spark, location, "fct_claims", _wh(spark, location, as_of).fct_claims)


def fct_denials(spark, location):
    return _published(spark, location, "fct_denials", _wh(spark, location).denied_lines(keep_loaded_at=True)).drop("_loaded_at")


def fct_payments(spark, location):
    wh = _wh(spark, location)
    rows = facts.fct_payments(wh.payments, wh.keyed_lines, wh.dim_payers, keep_loaded_at=True)
    return _published(spark, location, "fct_payments", rows).drop("_loaded_at")


def fct_aging(spark, location, as_of: dt.date = DEFAULT_AS_OF, edges: Sequence[int] = DEFAULT_AGING_EDGES):
    return _published(spark, location, "fct_aging", _wh(spark, location, as_of, edges).fct_aging)


# ------------------------------------------------------------------ marts
def mart_denial_summary(spark, location):
    return _published(spark, location, "mart_denial_summary", _wh(spark, location).mart_denial_summary)


def payer_monthly_metrics(spark, location, as_of: dt.date = DEFAULT_AS_OF):
    return _wh(spark, location, as_of).payer_monthly_metrics


def payment_method_mix(spark, location):
    return _wh(spark, location).payment_method_mix


def mart_payer_performance(spark, location, as_of: dt.date = DEFAULT_AS_OF):
    return _published(spark, location, "mart_payer_performance", _wh(spark, location, as_of).mart_payer_performance)


def provider_monthly_revenue(spark, location, as_of: dt.date = DEFAULT_AS_OF):
    return _wh(spark, location, as_of).provider_monthly_revenue


def provider_ar_summary(spark, location, as_of: dt.date = DEFAULT_AS_OF):
    return _wh(spark, location, as_of).provider_ar_summary


def mart_revenue_kpis(spark, location, as_of: dt.date = DEFAULT_AS_OF):
    return _published(spark, location, "mart_revenue_kpis", _wh(spark, location, as_of).mart_revenue_kpis)


# ---------------------------------------------------------------- reports
def revenue_trend(spark, location):
    return reports.revenue_trend(_wh(spark, location).mart_revenue_kpis)


def payer_scorecard(spark, location):
    return reports.payer_scorecard(_wh(spark, location).mart_payer_performance)


def denials_by_category_month(spark, location):
    return reports.denials_by_category_month(_wh(spark, location).mart_denial_summary)


def aging_distribution(spark, location):
    return reports.aging_distribution(_wh(spark, location).fct_aging)


def provider_leaderboard(spark, location):
    return reports.provider_leaderboard(_wh(spark, location).mart_revenue_kpis)


def headline_kpis(spark, location):
    wh = _wh(spark, location)
    return reports.headline_kpis(reports.revenue_trend(wh.mart_revenue_kpis), reports.aging_distribution(wh.fct_aging))


def filter_options(spark, location):
    wh = _wh(spark, location)
    return reports.filter_options(
        reports.provider_leaderboard(wh.mart_revenue_kpis), reports.payer_scorecard(wh.mart_payer_performance)
    )


def filter_segments(spark, location, categories: Sequence[str] = DEMO_PAYER_CATEGORIES):
    card = reports.payer_scorecard(_wh(spark, location).mart_payer_performance)
    return reports.filter_segments(card, "payer_category", categories).select(
        "payer_name", "plan_type", "payer_category", "performance_score", "denial_rate", "collection_rate"
    )


def denials_by_category(spark, location):
    return reports.denials_by_category(reports.denials_by_category_month(_wh(spark, location).mart_denial_summary))


def denial_trend(spark, location):
    return reports.denial_trend(reports.denials_by_category_month(_wh(spark, location).mart_denial_summary))


def payer_quadrants(spark, location, categories: Sequence[str] = ()):
    return reports.payer_quadrants(reports.payer_scorecard(_wh(spark, location).mart_payer_performance), categories)


def payer_score_bands(spark, location, categories: Sequence[str] = ()):
    return reports.payer_score_bands(reports.payer_scorecard(_wh(spark, location).mart_payer_performance), categories)


def provider_health_bands(spark, location, categories: Sequence[str] = ()):
    return reports.provider_health_bands(reports.provider_leaderboard(_wh(spark, location).mart_revenue_kpis), categories)


# ---------------------------------------------------------------- quality
def check_not_null(spark, location):
    wh = _wh(spark, location)
    return quality.not_null_report(wh.raw, wh.staged())


def check_unique(spark, location):
    wh = _wh(spark, location)
    return quality.unique_report(wh.raw, wh.staged())


def check_accepted_values(spark, location):
    return quality.accepted_values_report(_wh(spark, location).staged())


def check_between(spark, location):
    return quality.between_report(_wh(spark, location).staged())


def check_overpayment(spark, location, tolerance: float = 1.05):
    return quality.check_overpayment(_wh(spark, location).fct_claims, tolerance)


def check_service_before_submission(spark, location):
    return quality.check_service_before_submission(_wh(spark, location).fct_claims)


def check_denial_after_submission(spark, location):
    return quality.check_denial_after_submission(_wh(spark, location).fct_denials)


def check_denied_have_denials(spark, location):
    wh = _wh(spark, location)
    return quality.check_denied_have_denials(wh.fct_claims, wh.fct_denials)


def check_aging_only_open(spark, location):
    wh = _wh(spark, location)
    return quality.check_aging_only_open(wh.fct_aging, wh.fct_claims)


def source_freshness(spark, location, now: dt.datetime = dt.datetime.combine(DEFAULT_AS_OF, dt.time())):
    return quality.source_freshness(_wh(spark, location).raw, now)


# ----------------------------------------------------------------- loading
def source_row_counts(spark, location):
    return raw_sources.source_row_counts(_wh(spark, location).raw)


def raw_source_load(spark, location, prefix: str = "", rename: Mapping[str, Mapping[str, str]] | None = None):
    """Read the seven feeds by contract, register them as ``raw_<name>`` views and summarise them."""
    tables = raw_sources.load_raw_tables(spark, location, prefix, rename)
    raw_sources.register_views(tables)
    return raw_sources.raw_load_summary(tables)


def new_rows_since_mark(spark, location, mark=None, table: str = "claims"):
    """Rows of a raw feed loaded strictly after ``mark`` (all rows when ``mark`` is None)."""
    from claimwise.plans.incremental import as_timestamp, incremental_filter

    df = raw_sources.read_source(spark, table, location)
    out = incremental_filter(df, as_timestamp(mark))
    if table == "claims":
        out = out.select("claim_id", "claim_line_id", "claim_status", "billed_amount", "_loaded_at")
    return out


# -------------------------------------------------------------- analytics
def claim_status_history(spark, location):
    from claimwise.operators.analytics import claim_status_history as run

    return run(_wh(spark, location).stg_claims)


def duplicate_payment_detection(spark, location):
    from claimwise.operators.analytics import duplicate_payment_detection as run

    return run(_wh(spark, location).payments)


def coverage_gap_claims(spark, location):
    from claimwise.operators.analytics import coverage_gap_claims as run

    wh = _wh(spark, location)
    return run(wh.claim_lines, wh.dim_patients)


def payer_mismatch_claims(spark, location):
    from claimwise.operators.analytics import payer_mismatch_claims as run

    wh = _wh(spark, location)
    return run(wh.claim_lines, wh.dim_patients)


def contract_rate_at_payment(spark, location):
    from claimwise.operators.analytics import contract_rate_at_payment as run

    wh = _wh(spark, location)
    return run(wh.payments, wh.claim_lines, wh.payer_contracts)


def late_arrival_profile(spark, location, late_days: int = 7):
    from claimwise.operators.analytics import late_arrival_profile as run

    return run(_wh(spark, location).raw, late_days)


def payer_billing_rollup(spark, location):
    from claimwise.operators.analytics import payer_billing_rollup as run

    wh = _wh(spark, location)
    return run(wh.fct_claims, wh.dim_payers)


def top_denial_reasons_per_payer(spark, location, top_n: int = 5):
    from claimwise.operators.analytics import top_denial_reasons_per_payer as run

    wh = _wh(spark, location)
    return run(wh.denials, wh.claim_lines, top_n)


def billed_amount_outliers(spark, location):
    from claimwise.operators.analytics import billed_amount_outliers as run

    return run(_wh(spark, location).claim_lines)


def ar_rollforward_monthly(spark, location):
    from claimwise.operators.analytics import ar_rollforward_monthly as run

    wh = _wh(spark, location)
    return run(wh.claim_lines, wh.payments)


# ----------------------------------------------------------- approximate
def approx_distinct_patients_by_payer_month(spark, location):
    from claimwise.operators.approx import approx_distinct_patients_by_payer_month as run

    return run(_wh(spark, location).claim_lines)


def approx_billed_quantiles_by_procedure(spark, location):
    from claimwise.operators.approx import approx_billed_quantiles_by_procedure as run

    return run(_wh(spark, location).claim_lines)


def approx_days_to_payment_quantiles(spark, location):
    from claimwise.operators.approx import approx_days_to_payment_quantiles as run
    from claimwise.operators.facts import fct_payments as build

    wh = _wh(spark, location)
    return run(build(wh.payments, wh.keyed_lines, wh.dim_payers, keep_payer_id=True))


def approx_top_denial_codes(spark, location):
    from claimwise.operators.approx import approx_top_denial_codes as run

    return run(_wh(spark, location).denials)


# ------------------------------------------------------------ incremental
def fct_claims_incremental_merge(spark, location, cutoffs=None, as_of: dt.date = DEFAULT_AS_OF):
    """Claim-line fact after one merge run per cutoff (default: up to the split time, then all rows)."""
    from claimwise.plans import runs

    out = runs.incremental_fact_merge(spark, location, "fct_claims", cutoffs or (runs.DEFAULT_SPLIT, None), as_of)
    return out.select("claim_id", "claim_line_id", "claim_status", "billed_amount", "paid_amount", "denied_amount",
                      "payment_count", "denial_count", "outstanding_balance", "days_to_first_payment", "_loaded_at")


def fct_payments_incremental_merge(spark, location, cutoffs=None):
    """Payment fact after one merge run per cutoff (default: up to the split time, then all rows)."""
    from claimwise.plans import runs

    out = runs.incremental_fact_merge(spark, location, "fct_payments", cutoffs or (runs.DEFAULT_SPLIT, None))
    return out.select("payment_id", "claim_id", "claim_line_id", "paid_amount", "billed_amount",
                      "reimbursement_rate_pct", "payment_classification", "_loaded_at")


def fct_denials_incremental_merge(spark, location, cutoffs=None):
    """Denial fact after one merge run per cutoff (default: up to the split time, then all rows)."""
    from claimwise.plans import runs

    out = runs.incremental_fact_merge(spark, location, "fct_denials", cutoffs or (runs.DEFAULT_SPLIT, None))
    return out.select("denial_id", "claim_id", "claim_line_id", "appeal_status", "is_appealed",
                      "is_appeal_overturned", "denied_amount", "denial_category", "_loaded_at")


def incremental_vs_full_drift(spark, location, mark=None, as_of: dt.date = DEFAULT_AS_OF):
    from claimwise.plans import runs

    return runs.incremental_vs_full_drift(spark, location, mark or runs.DEFAULT_SPLIT, as_of)


def warehouse_full_build(spark, location, as_of: dt.date = DEFAULT_AS_OF, aging_edges=DEFAULT_AGING_EDGES,
                         run_ts: dt.datetime | None = None, root: str | None = None):
    """Rebuild and publish staging views, dimensions, facts, aging and marts; one row per table."""
    from claimwise.plans import runs

    _, counts = runs.full_build(spark, location, root, as_of, aging_edges, run_ts)
    return counts


def warehouse_incremental_run(spark, location, as_of: dt.date = DEFAULT_AS_OF, aging_edges=DEFAULT_AGING_EDGES,
                              run_ts: dt.datetime | None = None, root: str | None = None, prior_load=None):
    """Scheduled run over the store at ``root``.

    Without a ``root`` a new store is first built from the rows loaded up to
    ``prior_load`` (default: the split time), so the run has earlier tables
    to merge into.
    """
    from claimwise.plans import runs

    if root is None:
        store, _ = runs.full_build(spark, location, fresh_root(spark, "warehouse"), as_of, aging_edges, run_ts,
                                   loaded_until=prior_load or runs.DEFAULT_SPLIT)
    else:
        store = TableStore(spark, root)
    return runs.incremental_run(spark, location, store, as_of, aging_edges, run_ts)


# --------------------------------------------------------- publish + check
def quality_test_run(spark, location, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None):
    """Evaluate the full rule set over every layer; the results table is written and returned.

    The one-row table ``quality_run_status``, published with the results, says
    ``fail`` when any rule fails.

    Dimensions, facts, aging and marts are the published tables under
    ``root`` (built first when absent), so each is read once rather than
    recomputed per rule.  Use :func:`claimwise.operators.quality.assert_passed`
    to fail a pipeline when any rule fails.
    """
    from claimwise.plans.runs import published_warehouse

    wh = _wh(spark, location, as_of)
    store, built = published_warehouse(spark, location, root, as_of)
    staged = {f"stg_{n}" if n != "procedure_codes" else "stg_procedures": df for n, df in wh.staged().items()}
    tables = {**wh.raw, **staged, **built}
    fc, fd, ag = built["fct_claims"], built["fct_denials"], built["fct_aging"]
    extra = {
        "check_overpayment": ("fct_claims", quality.check_overpayment(fc)),
        "check_service_before_submission": ("fct_claims", quality.check_service_before_submission(fc)),
        "check_denial_after_submission": ("fct_denials", quality.check_denial_after_submission(fd)),
        "check_denied_have_denials": ("fct_claims", quality.check_denied_have_denials(fc, fd)),
        "check_aging_only_open": ("fct_aging", quality.check_aging_only_open(ag, fc)),
    }
    results = quality.run_rules(tables, quality.default_rules(), extra)
    run_id = new_run_id()
    store.write(results, "quality_results", run_id)
    results = spark.read.parquet(store.version_path("quality_results", run_id))
    store.write(quality.run_status(results), "quality_run_status", run_id)
    store.commit(run_id, ["quality_results", "quality_run_status"])
    return results


def lookup_seed_load(spark, location, root: str | None = None, fmt: str = "parquet"):
    """Typed load of the two reference lookups into the warehouse, replacing earlier ones; one summary row each."""

    store = TableStore(spark, root or warehouse_root(spark, location))
    run_id = new_run_id()
    seeds = {}
    for name in ("denial_reason_codes", "payer_contracts"):
        df = raw_sources.load_seed(spark, name, location, fmt=fmt)
        try:
            store.write(df, name, run_id)
        except Exception as e:
            raise raw_sources.ContractError(f"table {name}: load failed: {e}") from e
        seeds[name] = spark.read.parquet(store.version_path(name, run_id))
    store.commit(run_id, list(seeds))
    return raw_sources.seed_summary(seeds)


def dashboard_refresh(spark, location, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None):
    """Rebuild the dashboard's report tables and headline figures from the published marts; publish them together.

    Returns one row per published report with its row count.
    """
    from claimwise.plans.runs import published_warehouse

    store, built = published_warehouse(spark, location, root, as_of)
    run_id = new_run_id()
    out = {}

    def put(name, df):
        store.write(df, name, run_id)
        out[name] = spark.read.parquet(store.version_path(name, run_id))
        return out[name]

    trend = put("revenue_trend", reports.revenue_trend(built["mart_revenue_kpis"]))
    card = put("payer_scorecard", reports.payer_scorecard(built["mart_payer_performance"]))
    put("denials_by_category_month", reports.denials_by_category_month(built["mart_denial_summary"]))
    aging = put("aging_distribution", reports.aging_distribution(built["fct_aging"]))
    board = put("provider_leaderboard", reports.provider_leaderboard(built["mart_revenue_kpis"]))
    put("headline_kpis", reports.headline_kpis(trend, aging))
    put("filter_options", reports.filter_options(board, card))
    store.commit(run_id, list(out))
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("report_name"), "row_count")
             for n, df in out.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ------------------------------------------------------ network and models
def provider_shared_patient_components(spark, location):
    from claimwise.operators.network import provider_shared_patient_components as run

    return run(_wh(spark, location).claim_lines)


def denial_risk_classifier(spark, location, train_end: dt.date | None = None, root: str | None = None):
    """Train the denial-risk model on earlier claims, save it and its feature table, score later claims."""
    from claimwise.operators import modeling

    wh = _wh(spark, location)
    store = TableStore(spark, root or fresh_root(spark, "denial_risk"))
    feats = store.publish(modeling.claim_features(wh.first_claim_lines, wh.dim_providers, wh.dim_procedures), "claim_features")
    model, scored = modeling.denial_risk_model(feats, wh.denials.select("claim_id"), train_end or modeling.DEFAULT_TRAIN_END)
    modeling.save_model(model, f"{store.root}/model")
    return scored


def payment_delay_regression(spark, location, train_end: dt.date | None = None, root: str | None = None):
    """Train the payment-delay model on earlier paid claims, save it, predict days for later ones."""
    from claimwise.operators import modeling

    wh = _wh(spark, location)
    store = TableStore(spark, root or fresh_root(spark, "payment_delay"))
    feats = store.publish(modeling.claim_features(wh.first_claim_lines, wh.dim_providers, wh.dim_procedures), "claim_features")
    first = wh.payments.where(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        F.min("payment_date").alias("first_payment_date"))
    model, pred = modeling.payment_delay_model(feats, first, train_end or modeling.DEFAULT_TRAIN_END)
    modeling.save_model(model, f"{store.root}/model")
    return pred


def monthly_collections_forecast(spark, location, horizon: int = 3):
    from claimwise.operators.modeling import monthly_collections_forecast as run

    wh = _wh(spark, location)
    return run(wh.payments, wh.claim_lines, horizon)


def provider_billing_anomaly_scores(spark, location):
    from claimwise.operators.modeling import provider_billing_anomaly_scores as run

    wh = _wh(spark, location)
    return run(wh.claim_lines, wh.dim_providers, wh.dim_procedures)


def appeal_outcome_by_reason(spark, location):
    """Appeal outcomes per payer and reason code: filed, overturned, upheld, pending and recovered."""
    from claimwise.operators.analytics import appeal_outcome_by_reason as run

    return run(_wh(spark, location).fct_denials)


# ---------------------------------------------------- receivables and sharing
def collections_runoff_triangle(spark, location, as_of: dt.date = DEFAULT_AS_OF):
    """Collections by month of submission and months since, to value open receivables."""
    wh = _wh(spark, location)
    return receivables.collections_runoff_triangle(wh.claim_lines, wh.payments, as_of)


def patient_responsibility_aging(spark, location, as_of: dt.date = DEFAULT_AS_OF, edges: Sequence[int] = DEFAULT_AGING_EDGES):
    """Open patient balances by age bucket, from the payers' and the patients' payments."""
    wh = _wh(spark, location)
    receipts = stg_patient_payments(raw_sources.read_source(spark, "patient_payments", location))
    return receivables.patient_responsibility_aging(
        wh.payments, versions.latest_versions(receipts, ["receipt_id"]), wh.claim_lines, as_of, edges
    )


def claim_lifecycle_sla(spark, location):
    """Days from service to payment or denial, per payer and service month."""
    wh = _wh(spark, location)
    return receivables.claim_lifecycle_sla(wh.claim_lines, wh.claim_payment_rollup, wh.claim_denial_rollup)


def procedure_reimbursement(spark, location):
    """What each payer really pays per procedure, with every claim's payments split over its lines."""
    wh = _wh(spark, location)
    return settlement.procedure_reimbursement(wh.claim_lines, wh.payments)


def secondary_billing_worklist(spark, location):
    """Claims whose open patient share can still be billed to the patient's second insurer."""
    wh = _wh(spark, location)
    return settlement.secondary_billing_worklist(wh.claim_lines, wh.payments, wh.dim_patients)


def month_close_restatement(spark, location, as_of: dt.date = DEFAULT_AS_OF):
    """How each month's charges, collections and denials moved after its close."""
    wh = _wh(spark, location, as_of)
    return settlement.month_close_restatement(wh.stg_claims, wh.stg_payments, wh.stg_denials, as_of)


def master_record_history(spark, location, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None):
    """Publish every version of patients, providers and payers with its values; one row per version."""
    wh, store, run_id = _wh(spark, location, as_of), TableStore(spark, root or warehouse_root(spark, location)), new_run_id()
    written = {}
    for name, id_col in (("patients", "patient_id"), ("providers", "provider_id"), ("payers", "payer_id")):
        store.write(history.record_versions(wh.staged()[name], id_col), f"{name}_history", run_id)
        written[name] = (spark.read.parquet(store.version_path(f"{name}_history", run_id)), id_col)
    store.commit(run_id, [f"{name}_history" for name in written])
    return history.history_summary(written)


def deidentified_claims_extract(spark, location, secret: bytes | None = None, root: str | None = None):
    """Write the claims extract for sharing and return it.

    Without a ``secret`` a new one is drawn and forgotten, so tokens agree
    within this extract only.
    """
    wh = _wh(spark, location)
    rows = extracts.deidentified_claims(wh.claim_lines, wh.dim_patients, wh.dim_payers, secret or secrets.token_bytes(32))
    return TableStore(spark, root or fresh_root(spark, "claims_extract")).publish(rows, "claims_extract")


def star_schema_key_audit(spark, location, root: str | None = None):
    """Rows, missing keys and different keys for every key column of the published warehouse."""
    from claimwise.plans.runs import published_warehouse

    _, tables = published_warehouse(spark, location, root)
    return key_audit({name: df for name, df in tables.items() if name in OWN_KEYS})


def claim_fact_late_refresh(spark, location, split: dt.datetime | None = None, as_of: dt.date = DEFAULT_AS_OF,
                            root: str | None = None):
    """Bring the claim fact published under ``root`` up to date and list the claim lines that changed.

    Without a fact there, one is first published from the rows loaded up to
    ``split`` (default: the split time of the merge jobs).
    """
    from claimwise.plans import refresh, runs

    store = TableStore(spark, root or fresh_root(spark, "claim_refresh"))
    if store.read(refresh.FACT) is None:
        earlier = Warehouse.from_location(spark, location, as_of=as_of, loaded_until=split or runs.DEFAULT_SPLIT)
        refresh.publish_claim_fact(store, earlier)
    return refresh.refresh_claim_fact(store, _wh(spark, location, as_of))


def warehouse_from_own_sources(spark, layout: raw_sources.SourceLayout, lookups: str, as_of: dt.date = DEFAULT_AS_OF,
                               root: str | None = None):
    """Build and publish the whole warehouse from an organisation's own exports; returns the provider leaderboard.

    ``lookups`` is the folder of the reference tables.  All columns are checked
    before anything is published, so a faulty export leaves earlier tables as
    they were.
    """
    from claimwise.plans import runs

    seeds = {n: raw_sources.load_seed(spark, n, lookups) for n in ("denial_reason_codes",)}
    wh = Warehouse(spark, raw_sources.load_layout(spark, layout), as_of, seeds=seeds)
    store, _ = runs.full_build(spark, layout.location, root, as_of, wh=wh)
    return reports.provider_leaderboard(store.read("mart_revenue_kpis"))


def remittance_file_load(spark, location: str, root: str | None = None):
    """Add the payments in the electronic remittance files of ``location`` to a payments feed; returns that feed's new rows.

    Two tables are published together under ``root``: ``payments``, with the
    columns of the raw feed, and ``rejected_remittances``, the sets kept out and
    why.  A file delivered again changes nothing, since payments go by their id
    and rejected sets by payer, date, trace number and reason.
    """
    sets = stored(read_remittances(spark, location), "remittances")
    paid = sets.where("reason IS NULL").select("payer_id", "payment_date", "payment_method", "trace_number", "loaded_at", F.inline("claims"))
    feed = stored(versions.latest_versions(raw_sources.conform_source(paid.withColumns({
        "allowed_amount": F.col("paid_amount") + F.col("patient_responsibility"), "check_eft_number": F.col("trace_number"),
        "_loaded_at": F.col("loaded_at"),
    }), "payments"), ["payment_id"]), "remitted_payments")
    place = ["payer_id", "payment_date", "trace_number", "reason"]
    rejected = versions.latest_versions(sets.where("reason IS NOT NULL"), place, order_col="loaded_at")

    store, run_id = TableStore(spark, root or fresh_root(spark, "remittances")), new_run_id()
    names = store.upsert(feed, "payments", run_id, ["payment_id"])
    names += store.upsert(stored(rejected.drop("claims"), "rejected_remittances"), "rejected_remittances", run_id, place)
    store.commit(run_id, names)
    return feed.select("payment_id", "claim_id", "payer_id", "payment_date", *[
        F.col(c).cast(MONEY).alias(c) for c in ("paid_amount", "adjustment_amount", "patient_responsibility")
    ])
