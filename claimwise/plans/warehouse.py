"""The warehouse lineage as one lazily built object.

``Warehouse`` wires raw feeds -> staging -> current versions -> dimensions ->
facts -> marts -> reports.  Each layer is a property that builds its
``DataFrame`` once per object (a plan, not data), so a job that asks for a mart
gets one Catalyst plan covering the whole lineage, with filters pushed to the
Parquet scans and unused columns pruned.  Only the monthly payer figures, which
go over the claim lines twice, first write the columns they need.  Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.config import (
    BROADCAST_ROW_LIMIT, DEFAULT_AGING_EDGES, DEFAULT_AS_OF, RAW_TABLES, SEED_TABLES, validate_aging_edges,
)
from claimwise.operators import dimensions, facts, marts, staging
from claimwise.operators.joins import frequent_values
from claimwise.operators.versions import first_versions
from claimwise.plans.storage import stored
from claimwise.sources.raw import load_seed, read_source


class LazyTables(Mapping):
    """Tables read on first use, so a job only lists and opens the feeds it needs."""

    def __init__(self, loaders):
        self._loaders = dict(loaders)
        self._loaded: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = self._loaders[name]()
        return self._loaded[name]

    def __iter__(self):
        return iter(self._loaders)

    def __len__(self) -> int:
        return len(self._loaders)


class Warehouse:
    """All warehouse layers over one set of raw feeds.

    Build it from a folder (``Warehouse.from_location``) or from already
    loaded conformed tables (``Warehouse(spark, tables, ...)``), for example
    feeds cut at a load time for an incremental run.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        as_of: dt.date = DEFAULT_AS_OF,
        aging_edges=DEFAULT_AGING_EDGES,
        seeds: Mapping[str, DataFrame] | None = None,
        broadcast_rows: int = BROADCAST_ROW_LIMIT,
    ):
        self.spark = spark
        self.broadcast_rows = broadcast_rows
        self.raw = tables if isinstance(tables, LazyTables) else dict(tables)
        self.seeds = seeds if isinstance(seeds, LazyTables) else dict(seeds or {})
        self.as_of = as_of
        self.aging_edges = validate_aging_edges(aging_edges)

    @classmethod
    def from_location(
        cls,
        spark: SparkSession,
        location: str,
        as_of: dt.date = DEFAULT_AS_OF,
        aging_edges=DEFAULT_AGING_EDGES,
        prefix: str = "",
        loaded_until=None,
        broadcast_rows: int = BROADCAST_ROW_LIMIT,
    ) -> "Warehouse":
        """Read the seven feeds and two lookups from ``location``.

        ``loaded_until`` keeps only rows with ``_loaded_at <= loaded_until``,
        i.e. the feeds as a run at that time would have seen them.
        """
        def feed(name):
            df = read_source(spark, name, location, prefix)
            return df if loaded_until is None else df.where(F.col("_loaded_at") <= F.lit(loaded_until))

        tables = LazyTables({n: (lambda n=n: feed(n)) for n in RAW_TABLES})
        seeds = LazyTables({n: (lambda n=n: load_seed(spark, n, location, prefix)) for n in SEED_TABLES})
        return cls(spark, tables, as_of, aging_edges, seeds, broadcast_rows)

    # staging
    @cached_property
    def stg_claims(self) -> DataFrame:
        return staging.stg_claims(self.raw["claims"])

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw["payments"])

    @cached_property
    def stg_denials(self) -> DataFrame:
        return staging.stg_denials(self.raw["denials"])

    @cached_property
    def stg_patients(self) -> DataFrame:
        return staging.stg_patients(self.raw["patients"], self.as_of)

    @cached_property
    def stg_providers(self) -> DataFrame:
        return staging.stg_providers(self.raw["providers"])

    @cached_property
    def stg_payers(self) -> DataFrame:
        return staging.stg_payers(self.raw["payers"], self.as_of)

    @cached_property
    def stg_procedures(self) -> DataFrame:
        return staging.stg_procedures(self.raw["procedure_codes"])

    def staged(self) -> dict[str, DataFrame]:
        return {
            "claims": self.stg_claims, "payments": self.stg_payments, "denials": self.stg_denials,
            "patients": self.stg_patients, "providers": self.stg_providers, "payers": self.stg_payers,
            "procedure_codes": self.stg_procedures,
        }

    # current versions
    @cached_property
    def claim_lines(self) -> DataFrame:
        return facts.current_claim_lines(self.stg_claims, together="claim_id")

    @cached_property
    def first_claim_lines(self) -> DataFrame:
        """Each claim line as it first arrived."""
        return first_versions(self.stg_claims, list(facts.CLAIM_LINE_KEY), together="claim_id")

    @cached_property
    def payments(self) -> DataFrame:
        return facts.current_payments(self.stg_payments)

    @cached_property
    def denials(self) -> DataFrame:
        return facts.current_denials(self.stg_denials)

    # dimensions
    @cached_property
    def dim_providers(self) -> DataFrame:
        return dimensions.dim_providers(self.stg_providers)

    @cached_property
    def dim_payers(self) -> DataFrame:
        return dimensions.dim_payers(self.stg_payers)

    @cached_property
    def dim_patients(self) -> DataFrame:
        return dimensions.dim_patients(self.stg_patients, self.as_of)

    @cached_property
    def dim_procedures(self) -> DataFrame:
        return dimensions.dim_procedures(self.stg_procedures)

    @property
    def denial_reason_codes(self) -> DataFrame:
        return self.seeds["denial_reason_codes"]

    @property
    def payer_contracts(self) -> DataFrame:
        return self.seeds["payer_contracts"]

    # facts
    @cached_property
    def claim_payment_rollup(self) -> DataFrame:
        return facts.claim_payment_rollup(self.payments)

    @cached_property
    def claim_denial_rollup(self) -> DataFrame:
        return facts.claim_denial_rollup(self.denials)

    @cached_property
    def hot_providers(self) -> list:
        """Provider ids carrying an outsized share of claim lines (counted on the narrow raw column)."""
        return frequent_values(self.raw["claims"].select("provider_id"), "provider_id")

    def add_dimension_keys(self, lines: DataFrame, dims: Mapping[str, DataFrame] | None = None, few: bool = False) -> DataFrame:
        """Dimension keys of ``lines``; ``few`` lines move to a large lookup rather than have all ids compared with it."""
        d = dims or {n: self.table(n) for n in ("dim_patients", "dim_providers", "dim_payers", "dim_procedures")}
        return facts.attach_dimension_keys(
            lines, d["dim_patients"], d["dim_providers"], d["dim_payers"], d["dim_procedures"],
            hot_providers=lambda: self.hot_providers, broadcast_rows=self.broadcast_rows,
            all_lines=None if few else self.stg_claims,
        )

    @cached_property
    def keyed_lines(self) -> DataFrame:
        return self.add_dimension_keys(self.claim_lines)

    @cached_property
    def fct_claims(self) -> DataFrame:
        return facts.fct_claims(self.claim_lines, self.claim_payment_rollup, self.claim_denial_rollup, self.as_of,
                                add_keys=self.add_dimension_keys)

    def denied_lines(self, keep_loaded_at: bool = False) -> DataFrame:
        """The denial fact, with dimension keys looked up for the lines of denied claims alone."""
        return facts.fct_denials(self.denials, self.claim_lines, self.denial_reason_codes, keep_loaded_at,
                                 add_keys=lambda lines: self.add_dimension_keys(lines, few=True))

    @cached_property
    def fct_denials(self) -> DataFrame:
        return self.denied_lines()

    @cached_property
    def fct_payments(self) -> DataFrame:
        return facts.fct_payments(self.payments, self.keyed_lines, self.dim_payers)

    @cached_property
    def fct_aging(self) -> DataFrame:
        return facts.fct_aging(self.fct_claims, self.as_of, self.aging_edges)

    # marts
    @cached_property
    def mart_denial_summary(self) -> DataFrame:
        return marts.mart_denial_summary(self.fct_denials)

    @cached_property
    def payer_monthly_metrics(self) -> DataFrame:
        return marts.payer_monthly_metrics(stored(self.fct_claims.select("payer_key", *marts.MONTHLY_INPUTS), "monthly_inputs"))

    @cached_property
    def payment_method_mix(self) -> DataFrame:
        return marts.payment_method_mix(self.fct_payments)

    @cached_property
    def mart_payer_performance(self) -> DataFrame:
        return marts.mart_payer_performance(self.payer_monthly_metrics, self.dim_payers)

    @cached_property
    def provider_monthly_revenue(self) -> DataFrame:
        return marts.provider_monthly_revenue(self.fct_claims)

    @cached_property
    def provider_ar_summary(self) -> DataFrame:
        return marts.provider_ar_summary(self.fct_aging)

    @cached_property
    def mart_revenue_kpis(self) -> DataFrame:
        return marts.mart_revenue_kpis(self.provider_monthly_revenue, self.provider_ar_summary, self.dim_providers)

    def table(self, name: str) -> DataFrame:
        """A layer by its table name, e.g. ``wh.table('fct_claims')``."""
        return getattr(self, name)
