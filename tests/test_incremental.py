import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from claimwise.plans.incremental import evolve_and_merge, high_water_mark, incremental_filter, merge_upsert, sync_columns
from claimwise.plans.runs import incremental_fact_merge, incremental_run, full_build
from claimwise.plans.storage import TableStore

T = dt.datetime


def test_filter_excludes_rows_at_the_mark(spark):
    df = spark.createDataFrame([(1, T(2024, 1, 1)), (2, T(2024, 1, 2)), (3, T(2024, 1, 3))], "id int, _loaded_at timestamp_ntz")
    assert [r.id for r in incremental_filter(df, T(2024, 1, 2)).collect()] == [3]
    assert incremental_filter(df, None).count() == 3
    assert high_water_mark(None) is None
    assert high_water_mark(df.where("id > 5")) is None
    assert high_water_mark(df) == T(2024, 1, 3)


def test_merge_replaces_inserts_and_deletes_nothing(spark):
    target = spark.createDataFrame([("a", None, 1), ("b", "x", 2), ("c", "y", 3)], "k string, k2 string, v int")
    batch = spark.createDataFrame([("a", None, 10), ("d", "z", 4)], "k string, k2 string, v int")
    out = sorted(tuple(r) for r in merge_upsert(target, batch, ["k", "k2"]).collect())
    assert out == [("a", None, 10), ("b", "x", 2), ("c", "y", 3), ("d", "z", 4)]
    again = sorted(tuple(r) for r in merge_upsert(merge_upsert(target, batch, ["k", "k2"]), batch, ["k", "k2"]).collect())
    assert again == out


def test_schema_evolution_follows_the_batch(spark):
    target = spark.createDataFrame([("a", "old", Decimal("1.5")), ("b", "old", Decimal("2.0"))], "k string, gone string, amt decimal(10,2)")
    batch = spark.createDataFrame([("a", Decimal("9.25"), "n", T(2024, 1, 1)), ("a", Decimal("1.0"), "m", T(2023, 1, 1))],
                                  "k string, amt decimal(20,4), note string, _loaded_at timestamp_ntz")
    out = evolve_and_merge(target, batch, ["k"])
    assert out.columns == batch.columns
    assert dict(out.dtypes)["amt"] == "decimal(20,4)"
    got = {r.k: r for r in out.collect()}
    assert str(got["a"].amt) == "9.2500" and got["a"].note == "n"
    assert got["b"].note is None and str(got["b"].amt) == "2.0000"
    assert sync_columns(target, batch).columns == batch.columns


def test_store_commits_atomically(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.read("t") is None
    df = spark.createDataFrame([(1,)], "x int")
    store.write(df, "t", "r1")
    assert store.read("t") is None  # written, not committed
    store.commit("r1", ["t"])
    store.write(spark.createDataFrame([(2,)], "x int"), "t", "r2")
    assert [r.x for r in store.read("t").collect()] == [1]
    store.commit("r2", ["t"])
    assert [r.x for r in store.read("t").collect()] == [2]


def test_incremental_claims_merge_matches_contract(spark, small):
    split = T(2025, 7, 1)
    root = tempfile.mkdtemp(prefix="merge-")
    merged = incremental_fact_merge(spark, small, "fct_claims", (split, None), root=root)
    keys = merged.groupBy("claim_id", "claim_line_id").count()
    assert keys.where("count > 1").count() == 0
    from claimwise.plans.warehouse import Warehouse

    full = Warehouse.from_location(spark, small).fct_claims
    assert merged.count() == full.count()
    # rerunning the last run changes nothing
    again = incremental_fact_merge(spark, small, "fct_claims", (None,), root=root)
    assert sorted(map(tuple, again.select("claim_id", "claim_line_id", "paid_amount").collect())) == \
        sorted(map(tuple, merged.select("claim_id", "claim_line_id", "paid_amount").collect()))
    # lines whose latest version is older than the split keep the first run's values
    early = merged.where(F.col("_loaded_at") <= split).select("claim_id", "claim_line_id", "payment_count")
    first = Warehouse.from_location(spark, small, loaded_until=split).fct_claims.select(
        "claim_id", "claim_line_id", F.col("payment_count").alias("pc"))
    assert early.join(first, ["claim_id", "claim_line_id"]).where("payment_count != pc").count() == 0


def test_incremental_run_is_restart_safe(spark, small):
    root = tempfile.mkdtemp(prefix="wh-")
    store, counts = full_build(spark, small, root, loaded_until=T(2025, 7, 1))
    assert counts.count() == 18
    first = {r.table_name: (r.rows_read, r.row_count) for r in incremental_run(spark, small, store).collect()}
    assert first["fct_claims"][0] > 0
    second = {r.table_name: (r.rows_read, r.row_count) for r in incremental_run(spark, small, store).collect()}
    assert all(second[t][0] == 0 and second[t][1] == first[t][1] for t in first)
    assert store.read("fct_claims").where(F.col("built_at").isNull()).count() == 0
