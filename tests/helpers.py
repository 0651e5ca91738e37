"""Builders of small raw tables for hand-computed tests."""

import datetime as dt
from decimal import Decimal

from claimwise.schemas import RAW_SCHEMAS, SEED_SCHEMAS

D = dt.date
TS = dt.datetime


def raw(spark, name, rows):
    """A raw table with its declared schema; each row is a dict, missing columns are NULL."""
    schema = RAW_SCHEMAS.get(name) or SEED_SCHEMAS[name]
    fields = [f.name for f in schema.fields]
    data = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if isinstance(v, (int, float)) and f.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            vals.append(v)
        data.append(tuple(vals))
    assert all(set(r) <= set(fields) for r in rows), "unknown column in test row"
    return spark.createDataFrame(data, schema)


def empty_tables(spark):
    return {n: raw(spark, n, []) for n in RAW_SCHEMAS}


def seeds(spark, codes=()):
    return {
        "denial_reason_codes": raw(spark, "denial_reason_codes", list(codes)),
        "payer_contracts": raw(spark, "payer_contracts", []),
    }
