"""Dashboard reports re-aggregated from the marts and the aging snapshot.

Means here are unweighted means of monthly rates (the dashboard's choice),
grouped by payer or provider *names* rather than keys.  Every report stays a
lazy, distributed DataFrame; the caller decides what to collect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.columns import mean_of_rounded


def _month_text(c) -> F.Column:
    return F.date_format(c, "yyyy-MM")


def _double_sum(c, places: int = 2) -> F.Column:
    return F.round(F.sum(c), places).cast("double")


def revenue_trend(mart_revenue_kpis: DataFrame) -> DataFrame:
    """Per revenue month ('YYYY-MM'): charges, collections and mean rates, days in AR and health score."""
    return (
        mart_revenue_kpis.groupBy(_month_text("revenue_month").alias("month"))
        .agg(
            _double_sum("gross_charges").alias("gross_charges"),
            _double_sum("net_collections").alias("net_collections"),
            mean_of_rounded("gross_collection_rate").alias("collection_rate"),
            mean_of_rounded("denial_rate").alias("denial_rate"),
            mean_of_rounded("avg_days_in_ar").alias("avg_days_in_ar"),
            mean_of_rounded("revenue_health_score").alias("health_score"),
        )
        .orderBy(F.col("month").asc_nulls_last())
    )


def payer_scorecard(mart_payer_performance: DataFrame) -> DataFrame:
    """Per payer name, plan and category over all months: mean score and rates, money totals; best first."""
    return (
        mart_payer_performance.groupBy("payer_name", "plan_type", "payer_category")
        .agg(
            mean_of_rounded("payer_performance_score").alias("performance_score"),
            mean_of_rounded("denial_rate_pct").alias("denial_rate"),
            mean_of_rounded("collection_rate_pct").alias("collection_rate"),
            mean_of_rounded("avg_days_to_payment").alias("avg_days_to_payment"),
            _double_sum("total_billed").alias("total_billed"),
            _double_sum("total_paid").alias("total_paid"),
            _double_sum("total_denied").alias("total_denied"),
        )
        .orderBy(F.col("performance_score").desc_nulls_first())
    )


def denials_by_category_month(mart_denial_summary: DataFrame) -> DataFrame:
    """Per denial category and month ('YYYY-MM'): count, amount, mean overturn rate, appeals."""
    return (
        mart_denial_summary.groupBy("denial_category", _month_text("denial_month").alias("month"))
        .agg(
            F.sum("total_denials").cast("bigint").alias("total_denials"),
            _double_sum("total_denied_amount").alias("denied_amount"),
            mean_of_rounded("appeal_overturn_rate_pct").alias("overturn_rate"),
            F.sum("appeals_submitted").cast("bigint").alias("appeals_submitted"),
            F.sum("appeals_overturned").cast("bigint").alias("appeals_overturned"),
        )
        .orderBy(F.col("denial_category").asc_nulls_last(), F.col("month").asc_nulls_last())
    )


def aging_distribution(fct_aging: DataFrame) -> DataFrame:
    """Per aging bucket with rows: open line count and balance, in bucket order."""
    return (
        fct_aging.groupBy("aging_bucket", "aging_bucket_sort")
        .agg(
            F.count(F.lit(1)).cast("int").alias("claim_count"),
            _double_sum("outstanding_balance").alias("balance"),
        )
        .orderBy("aging_bucket_sort")
    )


def provider_leaderboard(mart_revenue_kpis: DataFrame) -> DataFrame:
    """Per provider name, specialty and group: mean rates and score, volume and money; largest charges first."""
    return (
        mart_revenue_kpis.groupBy("provider_name", "specialty", "specialty_category")
        .agg(
            mean_of_rounded("gross_collection_rate").alias("collection_rate"),
            mean_of_rounded("denial_rate").alias("denial_rate"),
            F.sum("claim_volume").cast("int").alias("claim_volume"),
            _double_sum("gross_charges").alias("gross_charges"),
            _double_sum("net_collections").alias("net_collections"),
            mean_of_rounded("revenue_health_score").alias("health_score"),
        )
        .orderBy(F.col("gross_charges").desc_nulls_first())
    )


def headline_kpis(trend: DataFrame, aging: DataFrame) -> DataFrame:
    """Exactly one row of headline figures; the monthly means are not re-rounded."""
    money = trend.agg(
        F.sum("gross_charges").cast("double").alias("total_charges"),
        F.sum("net_collections").cast("double").alias("total_collected"),
        F.avg("collection_rate").alias("avg_collection"),
        F.avg("denial_rate").alias("avg_denial"),
        F.avg("health_score").alias("avg_health"),
    )
    ar = aging.agg(F.sum("balance").cast("double").alias("total_ar"))
    # Both sides are single-row global aggregates, so this cross join is one row by one row.
    return money.crossJoin(ar).select(
        "total_charges", "total_collected", "avg_collection", "avg_denial", "total_ar", "avg_health"
    )


def filter_options(leaderboard: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Distinct non-NULL specialty groups and payer categories offered as dashboard filters."""
    spec = leaderboard.where(F.col("specialty_category").isNotNull()).select(
        F.lit("specialty").alias("filter_name"), F.col("specialty_category").alias("option")
    )
    pay = scorecard.where(F.col("payer_category").isNotNull()).select(
        F.lit("payer_category").alias("filter_name"), F.col("payer_category").alias("option")
    )
    return spec.unionByName(pay).distinct().orderBy("filter_name", "option")


def filter_segments(report: DataFrame, column: str, values: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly; an empty choice keeps every row."""
    values = list(values)
    if not values:
        return report
    return report.where(F.col(column).isin(values))


def denials_by_category(by_month: DataFrame) -> DataFrame:
    """Per non-NULL category over all months: count, amount, unrounded mean overturn rate; smallest first."""
    return (
        by_month.where(F.col("denial_category").isNotNull())
        .groupBy("denial_category")
        .agg(
            F.sum("total_denials").cast("bigint").alias("total_denials"),
            F.sum("denied_amount").cast("double").alias("denied_amount"),
            F.avg("overturn_rate").alias("overturn_rate"),
        )
        .orderBy("denied_amount")
    )


def denial_trend(by_month: DataFrame) -> DataFrame:
    """Per month with a month: denial count and amount over all categories."""
    return (
        by_month.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.sum("total_denials").cast("bigint").alias("total_denials"),
            F.sum("denied_amount").cast("double").alias("denied_amount"),
        )
        .orderBy("month")
    )


def payer_quadrants(scorecard: DataFrame, categories: Sequence[str] = ()) -> DataFrame:
    """One row: kept payer count and the exact medians of their denial and collection rates."""
    kept = filter_segments(scorecard, "payer_category", categories)
    return kept.agg(
        F.count(F.lit(1)).alias("payer_count"),
        F.median("denial_rate").cast("double").alias("median_denial_rate"),
        F.median("collection_rate").cast("double").alias("median_collection_rate"),
    )


def payer_score_bands(scorecard: DataFrame, categories: Sequence[str] = ()) -> DataFrame:
    """Payers by ascending score with a traffic-light band: red below 40, amber below 65, else green."""
    s = F.col("performance_score")
    band = F.when(s < 40, F.lit("red")).when(s < 65, F.lit("amber")).otherwise(F.lit("green"))
    return (
        filter_segments(scorecard, "payer_category", categories)
        .select("payer_name", "plan_type", "payer_category", "performance_score", band.alias("band"))
        .orderBy(s.asc_nulls_last())
    )


def provider_health_bands(leaderboard: DataFrame, categories: Sequence[str] = ()) -> DataFrame:
    """Leaderboard rows for display with a band: green from 70, amber from 50, else red."""
    h = F.col("health_score")
    band = F.when(h >= 70, F.lit("green")).when(h >= 50, F.lit("amber")).otherwise(F.lit("red"))
    return filter_segments(leaderboard, "specialty_category", categories).select(
        "provider_name", "specialty", "claim_volume", "gross_charges", "net_collections",
        "collection_rate", "denial_rate", "health_score", band.alias("band"),
    )
