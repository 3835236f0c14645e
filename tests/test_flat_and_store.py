import pytest
from pyspark.sql import functions as F

from ledgergraph.operators.flat import decode_flat_transactions, encode_flat_transactions, restore_addresses
from ledgergraph.operators.ledger import transactions_from_blocks
from ledgergraph.schema import FLAT_COLUMNS
from ledgergraph.sources.store import (
    FlatStore,
    StoredTxidConflict,
    read_cluster,
    read_size_histogram_csv,
    write_clusters_table,
    write_size_histogram_csv,
)
from tests.chain import chain_blocks, chain_duplicates


def _tx(spark):
    return transactions_from_blocks(chain_blocks(spark), chain_duplicates(spark))


def test_encode_decode_round_trip_and_shift(spark):
    tx = _tx(spark)
    flat = encode_flat_transactions(tx)
    row = flat.where("txid = 'cb2'").first()
    assert (row["vin_coinbase"], row["vin_txid"], row["vout_n"], row["vout_addresses"]) == (
        "04ff", "", "0,1,2", "[b1, b2]"
    )
    assert row["vout_value"] == "1.00000000,1.00000000,1.00000000"
    decoded = {r["txid"]: r for r in decode_flat_transactions(flat).collect()}
    assert decoded["cb2"]["aligned"] is False
    assert [o["address"] for o in decoded["cb2"]["vout"]] == ["b1", "b2", None]
    assert decoded["coffee"]["aligned"] is True
    assert [(v["txid"], v["vout"]) for v in decoded["coffee"]["vin"]] == [("cb0", i) for i in range(4)]
    assert [(v["coinbase"], v["txid"]) for v in decoded["cb0"]["vin"]] == [("04ff", None)]
    assert [o["address"] for o in decoded["cb4"]["vout"]] == ["c1", "c2", "m1 | m2", "m1", "d1"]


def test_flat_store_refuses_repeated_txids(spark, scratch_dir):
    store = FlatStore(path=f"{scratch_dir}/flat")
    rows = encode_flat_transactions(_tx(spark))
    assert store.append(rows) == 17
    with pytest.raises(StoredTxidConflict):
        store.append(rows.where("height >= 5"))
    assert store.read(spark).count() == 17
    assert store.read(spark, ["txid"], min_height=5, max_height=9).count() == 8
    plan = store.read(spark, ["txid"], max_height=9)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "PushedFilters" in plan


def test_addresses_return_to_their_outputs(spark):
    def row(txid, labels, values, spends=("", "")):
        numbers = ",".join(map(str, range(len(values.split(",")))))
        return (txid, 1, 1, 1, "", *spends, values, numbers, f"[{labels}]")

    # Made-up flat rows: outputs without address are left out of the labels.
    rows = [
        row("all", "a, b | c", "1.0,2.0"), row("data", "a, b", "1.0,0.0,2.0"), row("none", "", "1.0,2.0"),
        row("more", "a, b", "1.0,0.0,3.0,4.0", ("more,more", "0,3")), row("either", "a, b", "0.0,5.0,0.0"),
    ]
    flat = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c in ('height', 'time', 'n_tx') else 'string'}" for c in FLAT_COLUMNS))
    got = {}
    for r in restore_addresses(flat).orderBy("n").collect():
        got.setdefault(r["txid"], []).append((r["address"], r["settled"]))
    assert got.pop("either")[1][1] is False
    assert got == {
        "all": [("a", True), ("b | c", True)], "data": [("a", True), (None, True), ("b", True)],
        "none": [(None, True), (None, True)], "more": [("a", False), (None, True), (None, False), ("b", False)],
    }


def test_one_cluster_is_read_from_few_row_groups(spark, scratch_dir):
    ids = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"), (F.col("id") % 5_000).cast("string").alias("c"))
    clusters = ids.select("id", F.sha2("c", 256).alias("component"))
    write_clusters_table(clusters, f"{scratch_dir}/c", row_group_bytes=1 << 20)
    address, component = clusters.where("id LIKE '77%'").first()

    def rows_read(df):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan()
        return plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    found = read_cluster(spark, f"{scratch_dir}/c", address)
    assert {r["component"] for r in found.collect()} == {component} and found.count() == 80
    assert rows_read(found) < 40_000
    assert rows_read(spark.read.parquet(f"{scratch_dir}/c").where(F.col("id") == address)) < 80_000
    assert read_cluster(spark, f"{scratch_dir}/c", "unknown").collect() == []


def test_clusters_overwrite_and_histogram_csv(spark, scratch_dir):
    clusters = spark.createDataFrame([("a", "a"), ("b", "a")], "id string, component string")
    write_clusters_table(clusters, f"{scratch_dir}/c")
    write_clusters_table(clusters, f"{scratch_dir}/c")
    assert spark.read.parquet(f"{scratch_dir}/c").count() == 2
    hist = spark.createDataFrame([(1, 3), (2, 5)], "clst_size bigint, clst_num bigint")
    write_size_histogram_csv(hist, f"{scratch_dir}/h")
    write_size_histogram_csv(hist, f"{scratch_dir}/h")
    files = [p for p in spark.sparkContext.wholeTextFiles(f"{scratch_dir}/h").collect() if p[0].endswith(".csv")]
    assert len(files) == 1 and files[0][1].splitlines()[0] == "clst_size,clst_num"
    assert sorted(map(tuple, read_size_histogram_csv(spark, f"{scratch_dir}/h").collect())) == [(1, 3), (2, 5)]
