"""Clusters that fit into a task are settled there, however many there are."""

import pytest
from pyspark.sql import functions as F

from ledgergraph.operators import merging
from ledgergraph.operators.joins import attach_per_key


def not_halved(*_):
    raise AssertionError("clusters that fit into a task were halved")


@pytest.fixture
def small_clusters(spark, monkeypatch):
    """Links of 40 made-up clusters of three payments each, which must not be halved."""
    monkeypatch.setattr(merging, "_with_others_in_effect", not_halved)
    rows = [(f"t{c}-{k}", 40 * k + c, 0, f"a{c}-{k + 1}", f"a{c}-{k}") for c in range(40) for k in range(3)]
    return spark.createDataFrame(rows, "event string, at bigint, position bigint, src string, dst string")


def test_fragile_links_of_small_clusters(small_clusters):
    got = merging.fragile_events(small_clusters, most=20).collect()
    assert len(got) == 120
    assert {(r["event"][-1], r["n_parts"], r["largest_part"], r["n_addresses"]) for r in got} == {
        ("0", 2, 3, 4), ("1", 2, 2, 4), ("2", 2, 3, 4)
    }


def test_merges_of_small_clusters(small_clusters):
    got = merging.merges(small_clusters, most=20).collect()
    assert len(got) == 120
    assert {(r["event"][-1], r["n_merged"], r["n_addresses"]) for r in got} == {("0", 2, 2), ("1", 2, 3), ("2", 2, 4)}


def test_a_cluster_of_60000_links_fits_into_a_task(spark, monkeypatch):
    monkeypatch.setattr(merging, "_with_others_in_effect", not_halved)
    k = F.col("id")
    chain = spark.range(60_000).select(
        F.concat(F.lit("t"), k).alias("event"), k.alias("at"), F.lit(0).cast("bigint").alias("position"),
        F.concat(F.lit("a"), k + 1).alias("src"), F.concat(F.lit("a"), k).alias("dst"),
    )
    got = merging.merges(chain)
    assert got.where("n_merged = 2 AND second_size = 1 AND n_addresses = at + 2").count() == got.count() == 60_000


def test_values_per_key_do_not_pass_through_the_driver(spark):
    rows = spark.range(100).select((F.col("id") % 7).alias("key"))
    values = spark.range(7).select(F.col("id").alias("of"), F.col("id").alias("value"))
    got = attach_per_key(rows, "key", values, "of")
    assert got.where("key = value").count() == 100
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
