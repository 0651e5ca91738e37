"""Electronic remittance advice (X12 835): what payers say they paid, claim by claim.

A file is one interchange.  Its header has a fixed width and declares the
separators; after it come transaction sets, each one payment by one payer with
the claims that it settles.  Files are read whole, since a set may stand on one
line or on many, and cut up with Spark's own string and array functions, so
that every set is checked where it was read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Places in the header, counted from 1, of the characters that separate elements and end segments.
ELEMENT_AT, SEGMENT_AT = 4, 106
# Payment methods of the set's financial segment, as the payments feed names them.
METHODS = {"ACH": "eft", "FWT": "eft", "CHK": "check"}
_MONEY = "decimal(18,2)"
# More segments than a file can have, for slices that go on to the end.
_ALL = 1 << 30


def _segments(text: str) -> str:
    """SQL for the segments of ``text`` as arrays of elements; line breaks before a segment are ignored."""
    return f"transform(split({text}, _end), s -> split(regexp_replace(s, '^[\\\\r\\\\n]+', ''), _sep))"


def _pieces(text: str, name: str) -> str:
    """SQL that cuts ``text`` before each segment called ``name``; the first piece is what comes before any."""
    return f"split({text}, concat('(?:^|', _end, ')[\\\\r\\\\n]*', '{name}', _sep))"


def _element(segment: str, at: int) -> str:
    return f"nullif(get({segment}, {at}), '')"


def read_remittances(spark: SparkSession, location: str) -> DataFrame:
    """One row for each transaction set of the files in ``location``.

    ``file``, ``loaded_at`` (the file's own time), ``payer_id``,
    ``payment_date``, ``payment_method``, ``trace_number``, ``stated_total``,
    ``claims`` and ``reason``.  The reason says why a set cannot be trusted and
    is NULL for a sound one: 'incomplete' (its end is missing), 'unreadable
    amount', 'no total', or 'total differs' from the sum of its claims.  Ids
    keep their blanks; an adjustment or patient share that is not stated is 0.
    """
    files = spark.read.text(location, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        *[F.concat(F.lit("\\Q"), F.substring("value", at, 1), F.lit("\\E")).alias(name)
          for name, at in (("_sep", ELEMENT_AT), ("_end", SEGMENT_AT))],
    ).where("value LIKE 'ISA%'")
    sets = files.select("file", "loaded_at", "_sep", "_end", F.explode(F.expr(f"slice({_pieces('value', 'ST')}, 2, {_ALL})")).alias("_set"))
    sets = sets.withColumn("_parts", F.expr(_pieces("_set", "CLP"))).withColumns({
        "_head": F.expr(_segments("_parts[0]")), "_whole": F.expr(f"size({_pieces('_set', 'SE')}) > 1"),
    })
    # Adjustments come in threes of reason, amount and quantity; those of group PR are the patient's share, stated apart.
    amounts = "filter(transform(sequence(3, 18, 3), i -> nullif(get(a, i), '')), x -> x IS NOT NULL)"
    claims = sets.withColumn("_claims", F.expr(f"""
        transform(transform(slice(_parts, 2, {_ALL}), c -> {_segments('c')}), c -> struct(
            get(c[0], 6) AS payment_id, get(c[0], 0) AS claim_id, {_element('c[0]', 3)} AS paid, {_element('c[0]', 4)} AS patient,
            flatten(transform(filter(c, a -> a[0] = 'CAS' AND get(a, 1) <> 'PR'), a -> {amounts})) AS adjusted))"""))
    total = "CAST(aggregate({}, CAST(0 AS decimal(38,2)), (t, x) -> CAST(t + x AS decimal(38,2))) AS {})"
    adjusted = total.format(f"transform(c.adjusted, x -> try_cast(x AS {_MONEY}))", _MONEY)
    parsed = claims.selectExpr(
        "file", "loaded_at", "_whole",
        "filter(_head, s -> s[0] = 'BPR')[0] AS _money", "filter(_head, s -> s[0] = 'TRN')[0] AS _trace",
        "filter(_head, s -> s[0] = 'N1' AND get(s, 1) = 'PR')[0] AS _payer",
        f"""transform(_claims, c -> struct(c.payment_id, c.claim_id, try_cast(c.paid AS {_MONEY}) AS paid_amount,
            {adjusted} AS adjustment_amount, try_cast(coalesce(c.patient, '0') AS {_MONEY}) AS patient_responsibility)) AS claims""",
    ).selectExpr(
        "file", "loaded_at", "get(_payer, 4) AS payer_id", "CAST(try_to_timestamp(get(_money, 16), 'yyyyMMdd') AS date) AS payment_date",
        "get(_money, 4) AS _method", "get(_trace, 2) AS trace_number", f"try_cast(get(_money, 2) AS {_MONEY}) AS stated_total", "claims", "_whole",
    )
    unreadable = "exists(claims, c -> c.paid_amount IS NULL OR c.adjustment_amount IS NULL OR c.patient_responsibility IS NULL)"
    paid = total.format("transform(claims, c -> c.paid_amount)", "decimal(38,2)")
    method = F.coalesce(*[F.when(F.col("_method") == code, name) for code, name in METHODS.items()], F.lower("_method"))
    return parsed.withColumns({"payment_method": method, "reason": F.expr(f"""
        CASE WHEN NOT _whole THEN 'incomplete' WHEN {unreadable} THEN 'unreadable amount'
             WHEN stated_total IS NULL THEN 'no total' WHEN stated_total <> {paid} THEN 'total differs' END""")}).select(
        "file", "loaded_at", "payer_id", "payment_date", "payment_method", "trace_number", "stated_total", "claims", "reason",
    )
