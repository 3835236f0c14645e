"""Clusters as they come out of the flat text layout, defects included.

Older clusterings were made from flat rows, whose lists pair outputs with
addresses by position.  This job gives the same clusters, to compare with:

* an output without an address passes the next output's address to the one
  before it, and the last outputs get none;
* a transaction whose outputs have no address at all gives its first output
  the empty string, one address that all such transactions share;
* a transaction with any input that finds no address links none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.operators.clusters import address_vertices, cospend_edges
from ledgergraph.operators.flat import decode_flat_transactions, encode_flat_transactions
from ledgergraph.operators.graph import connected_components
from ledgergraph.operators.ledger import explode_inputs, resolve_inputs
from ledgergraph.plans.ingest import block_transactions


def flat_outputs(decoded: DataFrame) -> DataFrame:
    """Outputs of decoded flat rows with the address that the layout gives them."""
    unaddressed = ~F.exists("vout", lambda o: o["address"].isNotNull())
    outputs = decoded.select("txid", unaddressed.alias("unaddressed"), F.posexplode("vout").alias("place", "o"))
    label = F.when(F.col("unaddressed") & (F.col("place") == 0), "").otherwise(F.col("o.address"))
    return outputs.select("txid", F.col("o.n").alias("n"), F.col("o.value_sat").alias("value_sat"), label.alias("address"))


def legacy_clusters(flat: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Clusters (id, component) of flat transaction rows."""
    decoded = decode_flat_transactions(flat)
    resolved = resolve_inputs(explode_inputs(decoded), flat_outputs(decoded))
    edges = cospend_edges(resolved, require_all_resolved=True)
    return connected_components(address_vertices(resolved), edges, work_dir=work_dir)


def legacy_reference_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the stored blocks by way of the flat layout."""
    return legacy_clusters(encode_flat_transactions(block_transactions(spark, folder)))
