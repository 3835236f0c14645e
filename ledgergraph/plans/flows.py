"""Money flow jobs: balances and payments of clusters, coins traced from
CoinJoins, peel chains, and the growth of clusters over the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.operators import flows
from ledgergraph.operators.coinjoin import reviewed_coinjoins
from ledgergraph.operators.growth import cluster_growth, dated_links
from ledgergraph.operators.ledger import explode_inputs, explode_outputs
from ledgergraph.plans.clustering import cluster_transactions, materialize, resolved_inputs_of
from ledgergraph.plans.ingest import block_transactions
from ledgergraph.session import new_work_dir
from ledgergraph.sources.tables import read_table


def cluster_entity_balances(spark: SparkSession, folder: str) -> DataFrame:
    """What every cluster received, spent and still holds."""
    tx = block_transactions(spark, folder)
    return flows.cluster_balances(explode_outputs(tx), explode_inputs(tx), cluster_transactions(tx))


def entity_payment_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Who paid whom, how much, and between which heights."""
    tx = block_transactions(spark, folder)
    work = new_work_dir(spark, "payment-flows")
    clusters = cluster_transactions(tx)
    resolved = materialize(resolved_inputs_of(tx), f"{work}/resolved_inputs")
    return flows.payment_flows(explode_outputs(tx), resolved, clusters)


def trace_coinjoin_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Every output that holds coins from a reviewed CoinJoin, with its distance."""
    tx = block_transactions(spark, folder)
    mixers = reviewed_coinjoins(tx, read_table(spark, folder, "tx_reviews"))
    return flows.trace_outputs(tx, explode_inputs(tx), explode_outputs(tx), mixers)


def peel_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of payments that carry a large sum on and split small ones off."""
    return flows.peel_chains(block_transactions(spark, folder))


def cluster_growth_by_height(spark: SparkSession, folder: str, n_buckets: int = 10) -> DataFrame:
    """Clusters up to each of ``n_buckets`` evenly spaced heights."""
    tx = block_transactions(spark, folder)
    lo, hi = tx.agg(F.min("height"), F.max("height")).first()
    if lo is None:
        return spark.createDataFrame(
            [], "height_to bigint, n_addresses bigint, n_clusters bigint, largest_cluster bigint"
        )
    ends = sorted({lo + k * (hi - lo) // n_buckets for k in range(1, n_buckets + 1)})
    return cluster_growth(dated_links(explode_inputs(tx), explode_outputs(tx)), ends)
