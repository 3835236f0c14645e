"""Address clustering: resolve inputs, build the co-spend graph and label
every spent-from address with the smallest address of its component."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.operators import clusters as C
from ledgergraph.operators.graph import connected_components
from ledgergraph.operators.ledger import (
    assert_unique_txids,
    explode_inputs,
    explode_outputs,
    resolve_inputs,
)
from ledgergraph.plans.ingest import block_transactions
from ledgergraph.session import new_work_dir


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back, so later steps share one
    computed copy with a short lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def resolved_inputs_of(
    transactions: DataFrame, outputs_from: DataFrame | None = None, dated: bool = False
) -> DataFrame:
    """Inputs of ``transactions`` resolved against the outputs of
    ``outputs_from`` (default: the same transactions)."""
    outputs_from = transactions if outputs_from is None else outputs_from
    return resolve_inputs(explode_inputs(transactions), explode_outputs(outputs_from), dated)


def clusters_from_resolved(
    resolved: DataFrame,
    *,
    work_dir: str,
    require_all_resolved: bool = False,
    excluded_txids: DataFrame | None = None,
    max_rounds: int | None = None,
    hot_degree: int | None = None,
) -> DataFrame:
    vertices = C.address_vertices(resolved)
    edges = C.cospend_edges(resolved, require_all_resolved, excluded_txids)
    kw = {} if max_rounds is None else {"max_rounds": max_rounds}
    return connected_components(
        vertices, edges, work_dir=f"{work_dir}/components", hot_degree=hot_degree, **kw
    )


def cluster_transactions(
    transactions: DataFrame,
    *,
    work_dir: str | None = None,
    clusters_path: str | None = None,
    require_all_resolved: bool = False,
    excluded_txids: DataFrame | None = None,
    outputs_from: DataFrame | None = None,
    hot_degree: int | None = None,
) -> DataFrame:
    """Cluster the addresses spent by ``transactions``.

    Refuses to start when a txid repeats.  Resolved inputs are written once,
    as ``resolved_inputs`` in ``work_dir``, and shared by the vertex and edge
    steps and by callers that need them, too; the clusters table is
    overwritten, so a rerun leaves one row per address."""
    spark = transactions.sparkSession
    work_dir = work_dir or new_work_dir(spark, "clustering")
    assert_unique_txids(transactions)
    resolved = materialize(
        resolved_inputs_of(transactions, outputs_from, dated=True), f"{work_dir}/resolved_inputs"
    )
    clusters = clusters_from_resolved(
        resolved,
        work_dir=work_dir,
        require_all_resolved=require_all_resolved,
        excluded_txids=excluded_txids,
        hot_degree=hot_degree,
    )
    clusters_path = clusters_path or f"{work_dir}/clusters"
    clusters.write.mode("overwrite").parquet(clusters_path)
    return spark.read.parquet(clusters_path)


def clusters_and_inputs(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clusters of ``transactions`` with the resolved inputs they rest on."""
    spark = transactions.sparkSession
    work_dir = new_work_dir(spark, "clustering")
    clusters = cluster_transactions(transactions, work_dir=work_dir)
    return clusters, spark.read.parquet(f"{work_dir}/resolved_inputs")


def cluster_addresses(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Clusters of addresses spent together (``id``, ``component``)."""
    return cluster_transactions(block_transactions(spark, folder), **options)


def cluster_addresses_strict(spark: SparkSession, folder: str, **options) -> DataFrame:
    """As :func:`cluster_addresses`, but a transaction with any input that
    does not resolve to an address links none of its inputs."""
    return cluster_transactions(block_transactions(spark, folder), require_all_resolved=True, **options)


def cluster_block_range(
    spark: SparkSession, folder: str, lo: int | None = None, hi: int | None = None, **options
) -> DataFrame:
    """Cluster only the transactions with ``lo <= height <= hi``, resolving
    their inputs against all outputs up to ``hi``, earlier ones included.

    Without bounds, ``lo`` is the median height of the distinct blocks and
    ``hi`` the largest height."""
    tx = block_transactions(spark, folder)
    if lo is None or hi is None:
        heights = tx.select("height").distinct()
        stats = heights.agg(
            F.percentile_approx("height", 0.5, 1_000_000).alias("median"),
            F.max("height").alias("top"),
        ).first()
        lo = stats["median"] if lo is None else lo
        hi = stats["top"] if hi is None else hi
    upto = tx.where(F.col("height") <= hi)
    in_range = upto.where(F.col("height") >= lo)
    return cluster_transactions(in_range, outputs_from=upto, **options)
