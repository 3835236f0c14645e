"""Jobs for investigators: why addresses are in one cluster, how clusters came
about, what holds them together, their accounts, and whether the ledger can
be relied on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.operators import clusters as C
from ledgergraph.operators.audit import ledger_problems
from ledgergraph.operators.explanations import payment_addresses, shortest_links
from ledgergraph.operators.flows import entity_statements as statements
from ledgergraph.operators.joins import attach_per_key
from ledgergraph.operators.ledger import explode_outputs
from ledgergraph.operators.merging import fragile_events, merges
from ledgergraph.plans.clustering import clusters_and_inputs
from ledgergraph.plans.incremental import merge_transactions
from ledgergraph.plans.ingest import block_transactions
from ledgergraph.sources.tables import read_known_duplicates, read_table


def explain_cluster_links(spark: SparkSession, folder: str, pairs: DataFrame | None = None) -> DataFrame:
    """The shortest chain of payments between the addresses of each of ``pairs``
    (``address_a``, ``address_b``), step by step.  Without pairs, every address
    that users looked up is linked to the one that names its cluster."""
    clusters, resolved = clusters_and_inputs(block_transactions(spark, folder))
    if pairs is None:
        asked = read_table(spark, folder, "lookup_requests").select(F.col("input_addr").alias("id")).distinct()
        pairs = clusters.join(asked, "id").select(F.col("id").alias("address_a"), F.col("component").alias("address_b"))
    return shortest_links(payment_addresses(resolved), pairs)


def _links_in_order(transactions: DataFrame, resolved: DataFrame) -> DataFrame:
    """Each payment's links between the addresses it spends from, with its place in the chain."""
    anchors = C.transaction_anchors(resolved).join(transactions.select("txid", "height", "tx_index"), "txid")
    spent = resolved.where(F.col("status") == "resolved").select("txid", F.col("address").alias("src"))
    return spent.join(anchors, "txid").where("src <> anchor").select(
        F.col("txid").alias("event"), F.col("height").alias("at"), F.col("tx_index").alias("position"), "src",
        F.col("anchor").alias("dst"),
    ).distinct()


def cluster_merge_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction that joined clusters until then apart, with the sizes joined."""
    tx = block_transactions(spark, folder)
    clusters, resolved = clusters_and_inputs(tx)
    joined = merges(_links_in_order(tx, resolved))
    return attach_per_key(joined, "address", clusters.select("id", "component"), "id").select(
        F.col("event").alias("txid"), F.col("at").alias("height"), F.col("position").alias("tx_index"), "component",
        "n_merged", "second_size", "n_addresses",
    )


def fragile_cluster_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction without whose links its cluster falls apart, with the sizes of the parts."""
    tx = block_transactions(spark, folder)
    clusters, resolved = clusters_and_inputs(tx)
    fragile = fragile_events(_links_in_order(tx, resolved))
    return attach_per_key(fragile, "address", clusters.select("id", "component"), "id").select(
        F.col("event").alias("txid"), "component", "n_addresses", "n_parts", "largest_part", "second_part"
    )


def entity_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every cluster's payments in order, with the balance after each."""
    tx = block_transactions(spark, folder)
    clusters, resolved = clusters_and_inputs(tx)
    return statements(tx, resolved, explode_outputs(tx), clusters)


def audit_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the stored transactions, landed block files included."""
    return ledger_problems(merge_transactions(spark, folder), read_known_duplicates(spark, folder))
