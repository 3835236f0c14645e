"""Lookups that many users make in one large cluster."""

import pytest
from pyspark.sql import functions as F

from ledgergraph.operators import clusters as C

N_MEMBERS, N_QUERIES = 60, 40


@pytest.fixture
def large_cluster(spark):
    """Made-up addresses: one large cluster, one of two, and one address alone."""
    rows = [(f"a{i:03}", "a000") for i in range(N_MEMBERS)] + [("b1", "b1"), ("b2", "b1"), ("c", "c")]
    return spark.createDataFrame(rows, "id string, component string").repartition(5)


@pytest.fixture
def requests(spark):
    typed = [f"a{i:03}" for i in range(N_QUERIES)] + ["b2", "b2", "nobody", None]
    return spark.createDataFrame([(t,) for t in typed], "input_addr string")


def n_stretches(answers, member):
    """How often the member changes from one row to the next."""
    rows = [r[member] for r in answers.where(F.col("query_address").startswith("a")).collect()]
    return 1 + sum(a != b for a, b in zip(rows, rows[1:]))


def test_answers_about_one_member_are_stored_together(large_cluster, requests):
    got = C.lookup_cluster(large_cluster, requests, "input_addr")
    assert got.count() == got.distinct().count() == N_MEMBERS * N_QUERIES + 2
    assert n_stretches(got, "id") == N_MEMBERS


def test_large_cluster_is_dealt_out(large_cluster, requests):
    found = C.queried_components(large_cluster, requests, "input_addr")
    got = C.members_per_query(found, large_cluster, most=100)
    plain = found.join(large_cluster, "component")
    assert sorted(got.select(plain.columns).collect()) == sorted(plain.collect())
    assert got.where("component = 'a000'").select(F.spark_partition_id()).distinct().count() > 2
