from pyspark.sql import functions as F

from ledgergraph.operators import clusters as C
from ledgergraph.operators.ledger import (
    duplicate_values,
    explode_inputs,
    explode_outputs,
    resolve_inputs,
    transactions_from_blocks,
)
from ledgergraph.plans.clustering import cluster_transactions
from tests.chain import EXPECTED_CLUSTERS, chain_blocks, chain_duplicates, groups


def _tx(spark):
    return transactions_from_blocks(chain_blocks(spark), chain_duplicates(spark))


def test_resolution_status_counts(spark):
    tx = _tx(spark)
    assert tx.count() == 17
    resolved = resolve_inputs(explode_inputs(tx), explode_outputs(tx))
    counts = {r["status"]: r["count"] for r in resolved.groupBy("status").count().collect()}
    assert counts == {"coinbase": 8, "missing": 2, "no_address": 2, "resolved": 15}


def test_clusters_follow_the_stated_method(spark):
    clusters = cluster_transactions(_tx(spark))
    assert groups(clusters) == sorted(EXPECTED_CLUSTERS, key=lambda s: sorted(s))
    sizes = C.cluster_size_histogram(C.cluster_sizes(clusters))
    assert sorted(map(tuple, sizes.collect())) == [(1, 3), (2, 3), (5, 1)]


def test_strict_rule_separates_partially_resolved_transaction(spark):
    strict = groups(cluster_transactions(_tx(spark), require_all_resolved=True))
    expected = [s for s in EXPECTED_CLUSTERS if s != {"c1", "c2"}] + [{"c1"}, {"c2"}]
    assert strict == sorted(expected, key=lambda s: sorted(s))


def test_lookup_returns_whole_cluster_and_ignores_injection(spark):
    clusters = cluster_transactions(_tx(spark))
    # Made-up queries, including a SQL-injection string that must match nothing.
    queries = spark.createDataFrame(
        [("a5",), ("idle",), ("z",), ("f1",), ("x' OR '1'='1",), (None,)], "query_address string"
    )
    got = C.lookup_cluster(clusters, queries)
    assert sorted(r["id"] for r in got.collect()) == ["a1", "a2", "a3", "a4", "a5"]
    numbered = C.number_members(got).orderBy("number").collect()
    assert [r["number"] for r in numbered] == [1, 2, 3, 4, 5]


def test_duplicate_check_on_raw_and_disambiguated_ids(spark):
    tx = _tx(spark)
    assert duplicate_values(tx, "txid").count() == 0
    raw = duplicate_values(tx, "raw_txid").collect()
    assert [(r["value"], r["n"]) for r in raw] == [("dup0", 2)]
    assert tx.where(F.col("raw_txid") == "dup0").select("txid").orderBy("txid").collect()[0][0] == "dup0-10"
