"""Data-quality rules.

Each ``check_*`` returns the offending rows (an empty result is a pass).
:func:`run_rules` evaluates a whole rule set with one aggregate pass per
table for the row-level rules (not NULL, range, accepted values) and one
grouped pass per uniqueness rule, then stacks one result row per rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.columns import MONEY, packed_key

# Accepted values of the normalised status and method columns.
CLAIM_STATUSES = ("submitted", "accepted", "denied", "paid", "appealed")
APPEAL_STATUSES = ("none", "submitted", "in_review", "overturned", "upheld")
PAYMENT_METHODS = ("eft", "check", "virtual_card")
SPECIALTY_CATEGORIES = ("Primary Care", "Specialty", "Surgical", "Emergency", "Ancillary", "Other")
REIMBURSEMENT_TIERS = ("tier_1_high", "tier_2_medium", "tier_3_low", "tier_4_minimal")
DENIAL_IMPACT_TIERS = ("critical", "high", "medium", "low")
PAYMENT_CLASSES = ("full_payment", "partial_payment", "zero_payment")
RISK_LEVELS = ("critical", "high", "medium", "low")

# First column of every raw feed: its record id.
RAW_ID_COLUMNS = {
    "claims": "claim_id", "payments": "payment_id", "denials": "denial_id", "patients": "patient_id",
    "providers": "provider_id", "payers": "payer_id", "procedure_codes": "procedure_code",
}


def check_not_null(df: DataFrame, table: str, column: str, ref_column: str) -> DataFrame:
    """Rows whose ``column`` is NULL: table, column, the row's reference id and its load time."""
    return df.where(F.col(column).isNull()).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(ref_column).cast("string").alias("row_ref"), F.col("_loaded_at").alias("loaded_at"),
    )


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their number of occurrences."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where("occurrences > 1")
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def check_accepted_values(df: DataFrame, table: str, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def _outside(c: F.Column, low, high) -> F.Column:
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(Decimal(str(low))))
    if high is not None:
        cond = cond | (c > F.lit(Decimal(str(high))))
    return c.isNotNull() & cond


def check_between(df: DataFrame, table: str, column: str, ref_column: str, low=None, high=None) -> DataFrame:
    """Rows whose ``column`` lies outside the inclusive bounds (NULL passes)."""
    c = F.col(column)
    return df.where(_outside(c, low, high)).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(ref_column).cast("string").alias("row_ref"), c.cast(MONEY).alias("value"),
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_report(raw: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]) -> DataFrame:
    """Every configured not-null rule of the raw and staged tables, one row per offending row."""
    parts = [check_not_null(raw[t], t, c, c) for t, c in RAW_ID_COLUMNS.items()]
    for t, cols in (
        ("claims", ("claim_line_id", "billed_amount", "service_date")),
        ("denials", ("claim_id", "denied_amount")),
        ("payments", ("paid_amount",)),
    ):
        parts += [check_not_null(staged[t], f"stg_{t}", c, RAW_ID_COLUMNS[t]) for c in cols]
    return _union(parts)


def unique_report(raw: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]) -> DataFrame:
    """Every configured uniqueness rule of the raw and staged tables, one row per repeated value."""
    parts = [check_unique(raw[t], t, c) for t, c in RAW_ID_COLUMNS.items()]
    stg_names = {"procedure_codes": "stg_procedures"}
    for t in ("denials", "payments", "patients", "providers", "payers", "procedure_codes"):
        parts.append(check_unique(staged[t], stg_names.get(t, f"stg_{t}"), RAW_ID_COLUMNS[t]))
    return _union(parts)


def accepted_values_report(staged: Mapping[str, DataFrame]) -> DataFrame:
    return _union([
        check_accepted_values(staged["claims"], "stg_claims", "claim_status", CLAIM_STATUSES),
        check_accepted_values(staged["denials"], "stg_denials", "appeal_status", APPEAL_STATUSES),
        check_accepted_values(staged["payments"], "stg_payments", "payment_method", PAYMENT_METHODS),
    ])


def between_report(staged: Mapping[str, DataFrame]) -> DataFrame:
    return _union([
        check_between(staged["claims"], "stg_claims", "billed_amount", "claim_line_id", 0, 999999),
        check_between(staged["denials"], "stg_denials", "denied_amount", "denial_id", 0, None),
        check_between(staged["payments"], "stg_payments", "paid_amount", "payment_id", 0, None),
    ])


def check_overpayment(fct_claims: DataFrame, tolerance: float = 1.05) -> DataFrame:
    """Lines paid more than ``tolerance`` x billed (billed > 0), with the overpayment percentage."""
    paid, billed = F.col("paid_amount"), F.col("billed_amount")
    factor = F.lit(Decimal(str(tolerance)))
    over = (paid - billed).cast("decimal(20,2)") * F.lit(100) / billed.cast("decimal(20,2)")
    return fct_claims.where((billed > 0) & (paid > billed * factor)).select(
        "claim_id", "claim_line_id", "billed_amount", "paid_amount",
        F.round(over, 2).cast(MONEY).alias("overpayment_pct"),
    )


def check_service_before_submission(fct_claims: DataFrame) -> DataFrame:
    """Lines serviced after they were submitted; ``days_diff`` is negative."""
    return fct_claims.where(F.col("service_date") > F.col("submission_date")).select(
        "claim_id", "claim_line_id", "service_date", "submission_date",
        F.datediff("submission_date", "service_date").alias("days_diff"),
    )


def check_denial_after_submission(fct_denials: DataFrame) -> DataFrame:
    """Denial rows dated before their claim's submission; ``days_diff`` is negative."""
    return fct_denials.where(F.col("denial_date") < F.col("submission_date")).select(
        "denial_id", "claim_id", "claim_line_id", "submission_date", "denial_date",
        F.datediff("denial_date", "submission_date").alias("days_diff"),
    )


def check_denied_have_denials(fct_claims: DataFrame, fct_denials: DataFrame) -> DataFrame:
    """Denied lines whose claim has no denial row."""
    denied_claims = fct_denials.select("claim_id").where(F.col("claim_id").isNotNull())
    return (
        fct_claims.where(F.col("is_denied"))
        .join(denied_claims, "claim_id", "left_anti")
        .select("claim_id", "claim_line_id", "claim_status")
    )


def check_aging_only_open(fct_aging: DataFrame, fct_claims: DataFrame) -> DataFrame:
    """Aging rows paired with every paid or denied line of the same claim."""
    closed = fct_claims.where(F.col("is_paid") | F.col("is_denied")).select(
        "claim_id", F.col("claim_line_id").alias("matched_line_id"), "claim_status", "is_paid", "is_denied"
    )
    return fct_aging.select("claim_id", "claim_line_id").join(closed, "claim_id", "inner").select(
        "claim_id", "claim_line_id", "matched_line_id", "claim_status", "is_paid", "is_denied"
    )


def source_freshness(
    tables: Mapping[str, DataFrame], now: dt.datetime, warn_hours: float = 24, error_hours: float = 48
) -> DataFrame:
    """Per feed: newest load, its age in hours at ``now`` and pass / warn / error."""
    now_lit = F.lit(now).cast("timestamp_ntz")
    parts = []
    for name, df in sorted(tables.items()):
        parts.append(df.agg(F.max("_loaded_at").alias("max_loaded_at")).select(
            F.lit(name).alias("source_table"), "max_loaded_at"
        ))
    latest = _union(parts)
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), now_lit).cast("double") / F.lit(3.6e9)
    return latest.select(
        "source_table", "max_loaded_at", age.alias("age_hours"),
    ).withColumn(
        "status",
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_hours), F.lit("error"))
        .when(F.col("age_hours") > warn_hours, F.lit("warn"))
        .otherwise(F.lit("pass")),
    )


@dataclass(frozen=True)
class Rule:
    """One data test: ``check`` is not_null, unique, accepted_values or between."""

    table: str
    check: str
    column: str
    values: tuple = ()
    low: object = None
    high: object = None

    @property
    def name(self) -> str:
        if self.check == "between":
            lo = "" if self.low is None else self.low
            hi = "" if self.high is None else self.high
            return f"between({self.column},{lo},{hi})"
        return f"{self.check}({self.column})"


def _key(table: str, column: str) -> list[Rule]:
    return [Rule(table, "not_null", column), Rule(table, "unique", column)]


def default_rules() -> list[Rule]:
    """The project's rule set over raw, staging, dimension, fact and mart tables."""
    rules: list[Rule] = []
    for t, c in RAW_ID_COLUMNS.items():
        rules += _key(t, c)
    rules += [Rule("stg_claims", "not_null", c) for c in ("claim_id", "claim_line_id", "billed_amount", "service_date")]
    rules += [
        Rule("stg_claims", "between", "billed_amount", low=0, high=999999),
        Rule("stg_claims", "accepted_values", "claim_status", CLAIM_STATUSES),
    ]
    rules += _key("stg_denials", "denial_id") + [
        Rule("stg_denials", "not_null", "claim_id"),
        Rule("stg_denials", "not_null", "denied_amount"),
        Rule("stg_denials", "between", "denied_amount", low=0),
        Rule("stg_denials", "accepted_values", "appeal_status", APPEAL_STATUSES),
    ]
    rules += _key("stg_payments", "payment_id") + [
        Rule("stg_payments", "not_null", "paid_amount"),
        Rule("stg_payments", "between", "paid_amount", low=0),
        Rule("stg_payments", "accepted_values", "payment_method", PAYMENT_METHODS),
    ]
    rules += _key("stg_patients", "patient_id") + _key("stg_providers", "provider_id")
    rules += _key("stg_payers", "payer_id") + _key("stg_procedures", "procedure_code")
    rules += _key("dim_providers", "provider_key") + _key("dim_providers", "provider_id")
    rules += [Rule("dim_providers", "accepted_values", "specialty_category", SPECIALTY_CATEGORIES)]
    rules += _key("dim_payers", "payer_key") + _key("dim_payers", "payer_id")
    rules += [Rule("dim_payers", "accepted_values", "reimbursement_tier", REIMBURSEMENT_TIERS)]
    rules += _key("dim_patients", "patient_key") + _key("dim_patients", "patient_id")
    rules += _key("dim_procedures", "procedure_key") + _key("dim_procedures", "procedure_code")
    rules += [Rule("dim_procedures", "between", "standard_charge", low=0)]
    rules += _key("fct_claims", "claim_key") + [
        Rule("fct_claims", "not_null", "billed_amount"),
        Rule("fct_claims", "between", "billed_amount", low=0),
        Rule("fct_claims", "between", "collection_rate_pct", low=0, high=200),
    ]
    rules += _key("fct_denials", "denial_key") + [
        Rule("fct_denials", "accepted_values", "denial_impact_tier", DENIAL_IMPACT_TIERS),
    ]
    rules += _key("fct_payments", "payment_key") + [
        Rule("fct_payments", "accepted_values", "payment_classification", PAYMENT_CLASSES),
    ]
    rules += _key("fct_aging", "aging_key") + [
        Rule("fct_aging", "between", "outstanding_balance", low=0),
        Rule("fct_aging", "accepted_values", "collection_risk_level", RISK_LEVELS),
    ]
    rules += _key("mart_denial_summary", "denial_summary_key")
    rules += _key("mart_payer_performance", "payer_performance_key") + [
        Rule("mart_payer_performance", "between", "payer_performance_score", low=0, high=100),
    ]
    rules += _key("mart_revenue_kpis", "revenue_kpi_key") + [
        Rule("mart_revenue_kpis", "between", "revenue_health_score", low=0, high=100),
    ]
    return rules


def run_rules(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    extra: Mapping[str, tuple[str, DataFrame]] | None = None,
) -> DataFrame:
    """One row per rule: table_name, rule, failures, status.

    Row rules count offending rows; unique and accepted-values rules count
    offending distinct values.  ``extra`` maps a rule name to the table it
    inspects and its violations DataFrame (cross-table checks); the failure
    count is the number of violation rows.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    for table, trs in by_table.items():
        df = tables[table]
        row_aggs = []
        for i, r in enumerate(trs):
            c = F.col(r.column)
            if r.check == "not_null":
                row_aggs.append((r, F.count(F.when(c.isNull(), F.lit(1)))))
            elif r.check == "between":
                row_aggs.append((r, F.count(F.when(_outside(c, r.low, r.high), F.lit(1)))))
            elif r.check == "accepted_values":
                parts.append(
                    df.where(c.isNotNull() & ~c.isin(list(r.values))).select(c).distinct()
                    .agg(F.count(F.lit(1)).alias("failures"))
                    .select(F.lit(table).alias("table_name"), F.lit(r.name).alias("rule"), "failures")
                )
            elif r.check == "unique":
                parts.append(
                    df.where(c.isNotNull()).groupBy(packed_key(c) if r.column.endswith("_key") else c).count().where("count > 1")
                    .agg(F.count(F.lit(1)).alias("failures"))
                    .select(F.lit(table).alias("table_name"), F.lit(r.name).alias("rule"), "failures")
                )
            else:
                raise ValueError(f"unknown check {r.check!r}")
        if row_aggs:
            agg = df.agg(*[e.cast("bigint").alias(f"r{i}") for i, (_, e) in enumerate(row_aggs)])
            stack = ", ".join(f"'{r.name}', r{i}" for i, (r, _) in enumerate(row_aggs))
            parts.append(agg.selectExpr(f"stack({len(row_aggs)}, {stack}) as (rule, failures)").select(
                F.lit(table).alias("table_name"), "rule", "failures"
            ))
    for name, (table, violations) in (extra or {}).items():
        parts.append(violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(name).alias("rule"), "failures"
        ))
    out = _union(parts)
    return out.select(
        "table_name", "rule", F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def run_status(results: DataFrame) -> DataFrame:
    """One row for a whole :func:`run_rules` result: ``rules``, ``failed_rules`` and ``status``."""
    return results.agg(F.count(F.lit(1)).alias("rules"), F.count_if(F.col("status") == "fail").alias("failed_rules")).withColumn(
        "status", F.when(F.col("failed_rules") == 0, "pass").otherwise("fail")
    )


class QualityFailure(AssertionError):
    """Raised when a quality run has failing rules."""


def assert_passed(results: DataFrame) -> None:
    """Raise :class:`QualityFailure` naming the failing rules of a :func:`run_rules` result."""
    failing = results.where(F.col("status") == "fail").select("table_name", "rule", "failures").collect()
    if failing:
        listed = "; ".join(f"{r.table_name}.{r.rule}={r.failures}" for r in failing)
        raise QualityFailure(f"{len(failing)} quality rule(s) failed: {listed}")
