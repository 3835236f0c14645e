"""Jobs that expose each step of the ledger and graph pipeline as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.functions import address_label, outpoint_key
from ledgergraph.operators import clusters as C
from ledgergraph.operators.graph import connected_components as components
from ledgergraph.operators.ledger import (
    explode_inputs as inputs_of,
    explode_outputs as outputs_of,
    explode_transactions,
    distinct_blocks,
    select_block_range,
)
from ledgergraph.plans.clustering import materialize, resolved_inputs_of
from ledgergraph.plans.ingest import block_transactions
from ledgergraph.session import new_work_dir
from ledgergraph.sources.tables import read_blocks


def explode_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction input with its pointer to the spent output."""
    return inputs_of(block_transactions(spark, folder))


def explode_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction output with exact value and address label."""
    return outputs_of(block_transactions(spark, folder))


def address_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The label of every output of the distinct non-empty blocks, with its
    script type."""
    tx = explode_transactions(distinct_blocks(read_blocks(spark, folder)))
    return tx.select(
        F.col("tx.txid").alias("raw_txid"), "height", F.explode("tx.vout").alias("o")
    ).select(
        "raw_txid",
        "height",
        F.col("o.n").alias("n"),
        F.col("o.scriptPubKey.type").alias("type"),
        address_label(F.col("o.scriptPubKey.addresses")).alias("label"),
    )


def outpoint_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The display key ``txid-n`` of every output and of every input's pointer."""
    tx = block_transactions(spark, folder)
    outs = outputs_of(tx).select(
        F.lit("output").alias("side"), "txid", F.col("n").alias("position"),
        outpoint_key(F.col("txid"), F.col("n")).alias("outpoint"),
    )
    ins = inputs_of(tx).select(
        F.lit("input").alias("side"), "txid", F.col("input_index").alias("position"),
        outpoint_key(F.col("prev_txid"), F.col("prev_n")).alias("outpoint"),
    )
    return outs.unionByName(ins)


def resolve_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Every input with the value and address it spends and its status."""
    return resolved_inputs_of(block_transactions(spark, folder))


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'resolved')}/resolved_inputs"
    return materialize(resolved_inputs_of(block_transactions(spark, folder)), path)


def transaction_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's smallest resolved input address."""
    return C.transaction_anchors(resolve_inputs(spark, folder))


def attach_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Every input with its transaction's anchor."""
    resolved = _resolved(spark, folder)
    return C.attach_anchor(resolved, C.transaction_anchors(resolved))


def address_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct spent-from addresses."""
    return C.address_vertices(resolve_inputs(spark, folder))


def cospend_edges(spark: SparkSession, folder: str, require_all_resolved: bool = False) -> DataFrame:
    """Star edges from every spent-from address to its transaction's anchor."""
    return C.cospend_edges(_resolved(spark, folder), require_all_resolved)


def settled_blocks(spark: SparkSession, folder: str, start: int = 0, delay: int = 6) -> DataFrame:
    """Stored blocks from ``start`` on that lie at least ``delay`` below the chain tip."""
    return select_block_range(read_blocks(spark, folder), start, delay=delay).select(
        "height", "hash", F.coalesce(F.size("tx"), F.lit(0)).cast("bigint").alias("n_tx")
    )


def connected_components(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Connected components of the co-spend graph, isolated vertices included."""
    resolved = _resolved(spark, folder)
    return components(C.address_vertices(resolved), C.cospend_edges(resolved), **options)


def input_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs and transactions per resolution status."""
    return C.input_status_report(resolve_inputs(spark, folder))


def multisig_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Multisig labels with member count, outputs paying them and inputs spending them."""
    tx = block_transactions(spark, folder)
    return C.multisig_outputs(outputs_of(tx), resolved_inputs_of(tx))


def approx_vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based estimate of the number of spent-from addresses."""
    return C.approx_vertex_count(resolve_inputs(spark, folder))


def register_views(spark: SparkSession, folder: str, clusters: DataFrame | None = None) -> DataFrame:
    """Register ``resolved_inputs`` and ``clusters`` as SQL views and run the
    vertex query through SQL."""
    from ledgergraph.plans.clustering import clusters_from_resolved

    work = new_work_dir(spark, "views")
    resolved = materialize(
        resolved_inputs_of(block_transactions(spark, folder)), f"{work}/resolved_inputs"
    )
    resolved.createOrReplaceTempView("resolved_inputs")
    if clusters is None:
        clusters = clusters_from_resolved(resolved, work_dir=work)
    clusters.createOrReplaceTempView("clusters")
    return spark.sql(
        "SELECT DISTINCT address AS id FROM resolved_inputs WHERE address IS NOT NULL"
    )
