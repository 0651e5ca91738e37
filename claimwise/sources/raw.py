"""Read raw feeds and lookups by their declared contracts.

A feed may arrive as Parquet (typed) or as text (CSV); either way it is read
by name, foreign column names are mapped, the declared columns are checked
and cast, and extra columns are dropped.  Nothing is cleaned here: that is
the staging layer's job.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.config import RAW_TABLES, SEED_TABLES
from claimwise.schemas import EMPTY_AS_NULL, LEDGER_SCHEMAS, RAW_SCHEMAS, SEED_SCHEMAS


@dataclass(frozen=True)
class SourceLayout:
    """Where an organisation's own exports lie and how they name things.

    Tables are ``<location>/<prefix><name>.<fmt>``; ``rename`` maps, for each
    table, foreign column names to the declared ones; ``options`` go to
    Spark's reader.  Other columns are ignored.
    """

    location: str
    fmt: str = "parquet"
    prefix: str = ""
    rename: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)


class ContractError(ValueError):
    """A feed does not carry a declared column, or a typed value is malformed."""


def table_path(location: str, name: str, prefix: str = "", fmt: str = "parquet") -> str:
    """Where a table lives: ``<location>/<prefix><name>.<fmt>``."""
    return f"{location.rstrip('/')}/{prefix}{name}.{fmt}"


def _declared(name: str) -> T.StructType:
    for schemas in (RAW_SCHEMAS, SEED_SCHEMAS, LEDGER_SCHEMAS):
        if name in schemas:
            return schemas[name]
    raise KeyError(f"no declared contract for table {name!r}")


def conform_source(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in order and cast them to their declared types.

    A declared column the input lacks raises :class:`ContractError` naming
    the table and column.  When a column arrives as text, ``''`` in one of the
    optional columns becomes NULL before the cast.
    """
    schema = _declared(name)
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ContractError(f"table {name}: missing declared column(s) {', '.join(missing)}")
    optional = set(EMPTY_AS_NULL.get(name, ()))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(present[f.name], T.StringType) and f.name in optional:
            c = F.nullif(c, F.lit(""))
        if present[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_source(
    spark: SparkSession,
    name: str,
    location: str,
    prefix: str = "",
    rename: Mapping[str, str] | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one raw feed or lookup, map foreign column names and conform it to its contract.

    ``rename`` maps a column name used by the source system to the declared
    name.  CSV input is read as text with a header, never with type inference;
    quoted fields may hold line breaks and doubled quotes, and an empty field
    is NULL unless it is quoted.
    """
    path = table_path(location, name, prefix, fmt)
    if fmt == "csv":
        # Every column is read as text (no inference) and matched by header name, not position.
        df = spark.read.options(
            header=True, mode="FAILFAST", inferSchema=False, multiLine=True, escape='"', **(options or {})
        ).csv(path)
    else:
        df = spark.read.options(**(options or {})).format(fmt).load(path)
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    return conform_source(df, name)


def load_raw_tables(
    spark: SparkSession,
    location: str,
    prefix: str = "",
    rename: Mapping[str, Mapping[str, str]] | None = None,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """All seven conformed raw feeds keyed by their raw names (lazy)."""
    rename = rename or {}
    return {n: read_source(spark, n, location, prefix, rename.get(n), fmt) for n in RAW_TABLES}


def load_layout(spark: SparkSession, layout: SourceLayout) -> dict[str, DataFrame]:
    """All seven feeds of an organisation's exports; a declared column that any of them lacks is an error here."""
    return {
        n: read_source(spark, n, layout.location, layout.prefix, layout.rename.get(n), layout.fmt, layout.options)
        for n in RAW_TABLES
    }


def load_seed(spark: SparkSession, name: str, location: str, prefix: str = "", fmt: str = "parquet") -> DataFrame:
    """One typed reference lookup (reason codes or payer contract periods)."""
    return read_source(spark, name, location, prefix, None, fmt)


def source_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(source_table, row_count)`` for every table, every row counted, ordered by name."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("source_table"), "row_count")
        for name, df in sorted(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("source_table")


def raw_load_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(source_table, row_count, column_count)`` of conformed raw feeds, ordered by name."""
    counts = source_row_counts(tables)
    width = {name: len(df.columns) for name, df in tables.items()}
    expr = F.create_map(*[x for n, w in sorted(width.items()) for x in (F.lit(n), F.lit(w))])
    return counts.select("source_table", "row_count", expr[F.col("source_table")].cast("int").alias("column_count"))


def register_views(tables: Mapping[str, DataFrame], prefix: str = "raw_") -> None:
    """Register conformed tables as temporary views so SQL users can query them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(f"{prefix}{name}")


def seed_summary(seeds: Mapping[str, DataFrame]) -> DataFrame:
    """``(seed_name, row_count, distinct_keys)`` for the two lookups."""
    keys = {"denial_reason_codes": "denial_code", "payer_contracts": "payer_id"}
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(keys[name]).alias("distinct_keys"))
        .select(F.lit(name).alias("seed_name"), "row_count", "distinct_keys")
        for name, df in sorted(seeds.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "ContractError", "conform_source", "load_raw_tables", "load_seed", "raw_load_summary", "read_source",
    "register_views", "seed_summary", "source_row_counts", "table_path", "RAW_TABLES", "SEED_TABLES",
]
