import os
import tempfile

import pytest

from claimwise.sources.raw import ContractError, load_seed, raw_load_summary, read_source, source_row_counts


def write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_csv_seed_keeps_text_codes(spark):
    d = tempfile.mkdtemp(prefix="seed-")
    write(d, "denial_reason_codes.csv", "denial_code,denial_description,denial_category\n097,x,Contractual\n97,y,Contractual\n")
    df = load_seed(spark, "denial_reason_codes", d, fmt="csv")
    assert sorted(r.denial_code for r in df.collect()) == ["097", "97"]


def test_csv_feed_rename_and_empty_optional(spark):
    d = tempfile.mkdtemp(prefix="feed-")
    header = ("pay_id,claim_id,payer_id,payment_date,paid_amount,allowed_amount,adjustment_amount,"
              "patient_responsibility,payment_method,check_eft_number,_loaded_at\n")
    write(d, "x_payments.csv", header + "P1,C1,Y1,2024-01-02,10.005,12,2,0,eft,,2024-01-03 04:05:06.123456\n"
                                        "P2,C1,Y1,2024-01-02,1,1,0,0,check,000123,2024-01-03 04:05:06\n")
    df = read_source(spark, "payments", d, prefix="x_", rename={"pay_id": "payment_id"}, fmt="csv")
    rows = {r.payment_id: r for r in df.collect()}
    assert rows["P1"].check_eft_number is None and rows["P2"].check_eft_number == "000123"
    assert str(rows["P1"].paid_amount) == "10.005000"
    assert dict(df.dtypes)["_loaded_at"] == "timestamp_ntz"


def test_missing_declared_column_names_table_and_column(spark):
    d = tempfile.mkdtemp(prefix="bad-")
    write(d, "payers.csv", "payer_id,payer_name\nY1,A\n")
    with pytest.raises(ContractError, match="payers.*plan_type"):
        read_source(spark, "payers", d, fmt="csv", rename={"x": "y"})


def test_summaries_cover_every_table(spark, small):
    tables = {n: read_source(spark, n, small) for n in ("claims", "payers")}
    counts = {r.source_table: r.row_count for r in source_row_counts(tables).collect()}
    assert counts["payers"] == spark.read.parquet(f"{small}/payers.parquet").count()
    summary = {r.source_table: r.column_count for r in raw_load_summary(tables).collect()}
    assert summary == {"claims": 14, "payers": 8}
