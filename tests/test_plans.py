"""Physical plans of the core queries stay JVM-side, prune columns and push filters to the scan."""

import pytest

from claimwise.plans.warehouse import Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", [
    "fct_claims", "fct_denials", "fct_payments", "fct_aging", "mart_denial_summary", "mart_payer_performance",
    "mart_revenue_kpis", "payment_method_mix",
])
def test_core_plans_have_no_python_and_no_cartesian(spark, small, table):
    plan = plan_text(Warehouse.from_location(spark, small).table(table))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{table}: {bad}"


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    wh = Warehouse.from_location(spark, small)
    plan = plan_text(wh.fct_aging.select("claim_id", "outstanding_balance"))
    claims_scan = [line for line in plan.splitlines() if "claims.parquet" in line][0]
    assert "IsNotNull(claim_id)" in claims_scan
    assert "diagnosis_code_primary" not in claims_scan and "place_of_service_code" not in claims_scan


def test_salted_join_equals_plain_join_for_large_lookups(spark):
    from pyspark.sql import functions as F

    from claimwise.operators.joins import frequent_values, lookup_join

    # one provider holds most lines; made up for the test
    fact = spark.range(2000).select(
        F.lit("C").alias("claim_id"), F.col("id").cast("string").alias("claim_line_id"),
        F.when(F.col("id") % 10 < 7, F.lit("HOT")).when(F.col("id") % 10 < 9, F.lit("P2"))
        .otherwise(F.lit(None)).alias("provider_id"))
    lookup = spark.createDataFrame([("HOT", "k1"), ("P2", "k2"), ("P3", "k3")], "provider_id string, provider_key string")
    hot = frequent_values(fact, "provider_id", 0.5)
    assert hot == ["HOT"]
    salted = lookup_join(fact, lookup, "provider_id", hot, ["claim_id", "claim_line_id"], max_rows=1)
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    plain = fact.join(lookup, "provider_id", "left")
    assert salted.count() == 2000
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0


def test_fact_without_broadcast_matches_broadcast_plan(spark, small):
    from claimwise.operators.joins import frequent_values

    plain = Warehouse.from_location(spark, small).fct_claims
    wh = Warehouse.from_location(spark, small, broadcast_rows=0)
    # PRV0000001 is the shared organisation provider that carries a large share of lines
    assert "PRV0000001" in frequent_values(wh.raw["claims"].select("provider_id"), "provider_id")
    shuffled = wh.fct_claims
    plan = shuffled._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan
    assert shuffled.count() == plain.count()
    assert shuffled.exceptAll(plain).count() == 0


def test_packed_keys_are_shorter_and_come_back_whole(spark):
    from pyspark.sql import functions as F

    from claimwise.functions.columns import packed_key, unpacked_key

    keys = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "null", "", "sixteen letters.", None]
    got = spark.createDataFrame([(k,) for k in keys], "k string").select("k", packed_key("k").alias("p"))
    rows = got.select("k", unpacked_key("p").alias("back"), F.length("p").alias("size")).collect()
    assert [r.back for r in rows] == keys
    assert rows[0].size == 17


def test_lines_stay_in_place_when_a_large_lookup_lacks_few_ids(spark):
    from claimwise.functions.columns import surrogate_key
    from claimwise.operators.facts import attach_dimension_keys

    def dim(column, key, ids):
        return spark.createDataFrame([(i,) for i in ids], f"{column} string").select(column, surrogate_key(column).alias(key))

    ids = ["a", "b", "c", "d"]
    dims = (dim("patient_id", "patient_key", ids), dim("provider_id", "provider_key", ids), dim("payer_id", "payer_key", ids),
            dim("procedure_code", "procedure_key", ids))
    lines = spark.createDataFrame(
        [("1", "1", "a", "b", "c", "d"), ("2", "1", "x", "a", None, "y"), ("3", "1", None, "x", "b", None)],
        "claim_id string, claim_line_id string, patient_id string, provider_id string, payer_id string, procedure_code string")
    quick = attach_dimension_keys(lines, *dims, broadcast_rows=2, all_lines=lines)
    plain = attach_dimension_keys(lines, *dims, broadcast_rows=2)
    assert quick.count() == 3 and quick.exceptAll(plain.select(*quick.columns)).count() == 0
    # Only the lookups' ids are compared by shuffle; each of the four joins with the lines sends the few unknown ids to them.
    assert quick._jdf.queryExecution().optimizedPlan().toString().count("LeftOuter") == 4
    assert quick._jdf.queryExecution().optimizedPlan().toString().count("rightHint=(strategy=broadcast)") == 4


def test_dimension_keys_are_looked_up_for_denied_lines_alone(spark, small):
    from claimwise.operators import facts

    wh = Warehouse.from_location(spark, small)
    seen = []

    def add_keys(lines):
        seen.append(lines)
        return wh.add_dimension_keys(lines)

    got = facts.fct_denials(wh.denials, wh.claim_lines, wh.denial_reason_codes, add_keys=add_keys)
    assert seen[0].count() == got.count() < wh.claim_lines.count()
    before = facts.fct_denials(wh.denials, wh.keyed_lines, wh.denial_reason_codes)
    assert got.exceptAll(before).count() == before.exceptAll(got).count() == 0


def test_facts_written_in_parts_move_packed_keys(spark, tmp_path):
    from claimwise.functions.columns import surrogate_key
    from claimwise.plans.storage import TableStore

    rows = spark.range(50).selectExpr("cast(id as string) AS claim_id").withColumn("claim_key", surrogate_key("claim_id"))
    store = TableStore(spark, str(tmp_path))
    plan = store.gathered(rows, ["claim_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex" in plan[plan.index("RebalancePartitions"):]
    store.commit("1", store.replace_parts(rows, "fct_claims", "1", ["claim_id"]))
    assert store.read("fct_claims").exceptAll(rows).count() == 0


def test_a_merge_moves_a_table_once(spark, tmp_path):
    from claimwise.plans.storage import TableStore

    target = spark.createDataFrame([("a", None, 1), ("a", "x", 1), ("b", "x", 1)], "k string, line string, v int")
    batch = spark.createDataFrame([("a", None, 2), ("c", "x", 2), ("c", "x", 3)], "k string, line string, v int")
    merged = TableStore(spark, str(tmp_path)).merged(target, batch, ["k", "line"], ["k"])
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(tuple(r) for r in merged.fillna("").collect()) == [
        ("a", "", 2), ("a", "x", 1), ("b", "x", 1), ("c", "x", 2), ("c", "x", 3)]


def test_a_first_merge_writes_its_rows_once(spark, small, tmp_path, monkeypatch):
    from claimwise.plans import runs

    copies = []
    monkeypatch.setattr(runs, "stored", lambda df, job: copies.append(job) or df)
    got = runs.incremental_fact_merge(spark, small, "fct_claims", (None,), root=str(tmp_path))
    assert copies == []
    assert got.exceptAll(Warehouse.from_location(spark, small).fct_claims).count() == 0
    # Tables are packed tighter than by Parquet's default.
    assert all(p.name.endswith(".zstd.parquet") for p in (tmp_path / "fct_claims").rglob("part-*"))


def test_new_payments_look_up_versions_of_their_own_claims_alone(spark, small):
    from claimwise.plans import runs

    wh = Warehouse.from_location(spark, small)
    plan = runs._lines_of(wh, wh.payments.limit(5))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("row_number") < plan.index("LeftSemi")


def test_full_build_brings_only_denied_lines_to_denials(spark, small, tmp_path, monkeypatch):
    from claimwise.operators import facts
    from claimwise.plans import runs

    class Seen(Exception):
        pass

    def fct_denials(denials, lines, *_, **__):
        raise Seen(lines.where("denial_count = 0").count(), lines.count())

    monkeypatch.setattr(facts, "fct_denials", fct_denials)
    with pytest.raises(Seen) as seen:
        runs.full_build(spark, small, str(tmp_path))
    others, lines = seen.value.args
    assert others == 0 < lines


def test_key_audit_counts_each_column_on_its_own(spark):
    from claimwise.operators.keys import key_audit

    rows = spark.createDataFrame([("a", "p"), ("b", "p"), ("c", None)], "claim_key string, payer_key string")
    audit = key_audit({"fct_claims": rows})
    assert "Generate" not in audit._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in audit.collect()} == {("fct_claims", "claim_key", 3, 0, 3), ("fct_claims", "payer_key", 3, 1, 1)}


def _moves(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_current_lines_meet_by_claim_in_one_move(spark, small):
    wh = Warehouse.from_location(spark, small)
    for lines in (wh.claim_lines, wh.first_claim_lines):
        assert _moves(lines.groupBy("claim_id").count()) == 1


def test_copies_of_one_line_collapse_before_they_meet(spark):
    from claimwise.operators.joins import crowded_values
    from claimwise.operators.versions import first_versions, latest_versions

    rows = spark.range(6000).selectExpr("if(id < 3000, 'many', cast(id % 2000 as string)) AS claim", "id % 2 AS line", "id AS at")
    assert crowded_values(rows, "claim") == ["many"]
    for versions in (latest_versions, first_versions):
        want = versions(rows, ["claim", "line"], "at")
        got = versions(rows, ["claim", "line"], "at", together="claim")
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_a_merge_leaves_rows_that_it_keeps_where_they_are(spark, tmp_path):
    from claimwise.plans.storage import TableStore

    target = spark.createDataFrame([("a", 1), (None, 1), ("b", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 2), (None, 2), ("c", 2)], "k string, v int")
    merged = TableStore(spark, str(tmp_path)).merged(target, batch, ["k"], ["k"])
    assert _moves(merged) == 0
    assert sorted((r.k or "", r.v) for r in merged.collect()) == [("", 2), ("a", 2), ("b", 1), ("c", 2)]


def test_monthly_figures_move_lines_or_ids_once(spark):
    from claimwise.operators import marts

    amounts = ("billed_amount", "paid_amount", "allowed_amount", "adjustment_amount", "denied_amount", "patient_responsibility",
               "outstanding_balance")
    lines = spark.range(12).selectExpr(
        "if(id < 8, 'p', null) AS provider_key", "if(id < 8, 'p', null) AS payer_key", "if(id = 0, null, cast(id div 4 as string)) AS claim_id",
        "cast(id % 3 as string) AS claim_line_id", "date_add(date'2025-01-05', cast(id % 9 as int)) AS service_date", *[f"cast(1 as decimal(18,2)) AS {a}" for a in amounts],
        "true AS is_denied", "false AS has_denial_history", "false AS is_paid", "false AS is_pending", "3 AS days_to_first_payment",
        "2 AS days_service_to_submission")
    revenue = marts.provider_monthly_revenue(lines)
    assert _moves(revenue) == 1
    assert {tuple(r) for r in revenue.select("provider_key", "claim_volume", "line_item_volume", "gross_charges").collect()} == {
        ("p", 2, 3, 8), (None, 1, 3, 4)}
    metrics = marts.payer_monthly_metrics(lines)
    assert _moves(metrics) == 2
    assert {tuple(r) for r in metrics.select("payer_key", "total_claims", "total_claim_lines", "total_billed").collect()} == {
        ("p", 2, 3, 8), (None, 1, 3, 4)}


def test_versions_without_a_common_key_are_left_as_they_are(spark, small):
    from claimwise.operators import facts

    wh = Warehouse.from_location(spark, small)
    plain = facts.current_claim_lines(wh.stg_claims)
    assert _moves(plain.groupBy("claim_id").count()) == 2
    assert plain.exceptAll(wh.claim_lines).count() == wh.claim_lines.exceptAll(plain).count() == 0


def test_unique_keys_are_compared_packed(spark):
    from pyspark.sql import functions as F

    from claimwise.functions.columns import surrogate_key
    from claimwise.operators.quality import Rule, run_rules

    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string").select(
        F.when(F.col("id").isNotNull(), surrogate_key("id")).alias("claim_key"))
    found = run_rules({"fct_claims": rows}, [Rule("fct_claims", "unique", "claim_key")])
    assert "unhex" in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("fct_claims", "unique(claim_key)", 1, "fail")]


def test_claim_features_move_lines_once(spark, small):
    from claimwise.operators.modeling import claim_features

    wh = Warehouse.from_location(spark, small)
    features = claim_features(wh.first_claim_lines, wh.dim_providers, wh.dim_procedures)
    assert _moves(features) == 1 + _moves(wh.dim_providers) + _moves(wh.dim_procedures)
