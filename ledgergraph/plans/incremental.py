"""Keeping clusters and transactions current as new blocks land and old ones are replaced.

``update_clusters`` brings a clustering up to date without recomputing it:
only components touched by new links are relabelled.  New links are mapped
onto the current component labels, components are computed over that small
label graph, and the (usually small) relabelling is joined onto the stored
clusters.

``undo_blocks`` takes the newest blocks back out.  Only clusters that rest on
a payment in them, or on one of their outputs, are built again.

Everything that a change stores (transactions, links, missing inputs, applied
landings and clusters) goes to folders of its own version, which count only
once a small pointer file names that version.  A change that stops midway
leaves the state as it was, and the next one starts afresh.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.operators import clusters as C
from ledgergraph.operators.graph import connected_components
from ledgergraph.operators.joins import broadcast_if_small
from ledgergraph.operators.ledger import (
    assert_unique_txids,
    explode_inputs,
    explode_outputs,
    non_empty_blocks,
    resolve_inputs,
)
from ledgergraph.plans.clustering import cluster_transactions, materialize
from ledgergraph.plans.ingest import (
    block_transactions,
    landed_transactions,
    narrow_transactions,
    read_transactions_table,
    write_transactions_table,
)
from ledgergraph.schema import INPUT_COLUMNS, TRANSACTION_COLUMNS
from ledgergraph.session import new_work_dir, path_exists, read_marker, write_marker
from ledgergraph.sources.landing import parse_landings
from ledgergraph.sources.tables import read_known_duplicates, read_table

_LANDING_KEY = ["path", "landed_at"]


class ClusterState:
    """Folder layout of a maintained clustering: ``<table>/version=<n>``.

    Undoing blocks doesn't rewrite the growing tables.  It stores the height
    from which on all rows of earlier versions no longer count."""

    #: The height at which a row of a growing table came about.
    HEIGHTS = {"transactions": "height", "links": "since", "applied": "height"}

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.pointer = f"{self.root}/CURRENT"

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/version={version}"

    def current_version(self, spark: SparkSession) -> int:
        return int(read_marker(spark, self.pointer))

    def all_versions(self, spark: SparkSession, table: str) -> DataFrame:
        """A table that grows: the rows of every version up to the current one,
        without those that a later version undid."""
        upto = F.col("version") <= self.current_version(spark)
        rows = spark.read.parquet(f"{self.root}/{table}").where(upto)
        for undone in spark.read.parquet(f"{self.root}/undone").where(upto).collect():
            old = (F.col("version") < undone["version"]) & (F.col(self.HEIGHTS[table]) >= undone["first_height"])
            rows = rows.where(~F.coalesce(old, F.lit(False)))
        return rows.drop("version")

    def transactions(self, spark: SparkSession) -> DataFrame:
        return self.all_versions(spark, "transactions").select(*TRANSACTION_COLUMNS)

    def current(self, spark: SparkSession, table: str) -> DataFrame:
        """A table that each version replaces."""
        return spark.read.parquet(self.path(table, self.current_version(spark)))

    def clusters(self, spark: SparkSession) -> DataFrame:
        return self.current(spark, "clusters")

    def write(self, spark: SparkSession, table: str, version: int, rows: DataFrame | list, schema: str | None = None) -> None:
        """Store one version's part of a table, over what a stopped change left there."""
        rows = spark.createDataFrame(rows, schema) if schema else rows
        rows.write.mode("overwrite").parquet(self.path(table, version))


_APPLIED = "path string, landed_at timestamp, height bigint"
_UNDONE = "first_height bigint"


def _links(resolved: DataFrame) -> DataFrame:
    """Inputs with the address they spend from, which is what clusters rest on."""
    return resolved.where(F.col("status") == "resolved").drop("status", "value_sat")


def _missing(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("status") == "missing").select(*INPUT_COLUMNS)


def init_cluster_state(transactions: DataFrame, root: str) -> DataFrame:
    """Cluster ``transactions`` from scratch and keep what later changes need:
    the transactions, links, unresolved inputs and version 0 of the clusters."""
    spark = transactions.sparkSession
    state = ClusterState(root)
    write_transactions_table(transactions, state.path("transactions", 0))
    tx = read_transactions_table(spark, state.path("transactions", 0))
    work = f"{state.root}/runs/{uuid.uuid4().hex}"
    clusters = cluster_transactions(tx, work_dir=work, clusters_path=state.path("clusters", 0))
    resolved = spark.read.parquet(f"{work}/resolved_inputs")
    state.write(spark, "missing", 0, _missing(resolved))
    state.write(spark, "links", 0, _links(resolved))
    state.write(spark, "applied", 0, [], _APPLIED)
    state.write(spark, "undone", 0, [], _UNDONE)
    write_marker(spark, state.pointer, "0")
    return clusters


def _relabel(old: DataFrame, mapping: DataFrame) -> DataFrame:
    m = broadcast_if_small(mapping.select(F.col("id").alias("__old"), F.col("component").alias("__new")))
    joined = old.join(m, old["component"] == m["__old"], "left")
    return joined.select("id", F.coalesce("__new", "component").alias("component"))


def update_clusters(spark: SparkSession, root: str, block_files: DataFrame, known_duplicates: DataFrame) -> DataFrame:
    """Apply the not yet applied valid landings to the clustering at ``root``.

    The result equals clustering the old and the new blocks together from
    scratch; clusters untouched by the new blocks keep their rows."""
    state = ClusterState(root)
    version = state.current_version(spark) + 1
    old_clusters = state.clusters(spark)
    landings = block_files.join(state.all_versions(spark, "applied"), _LANDING_KEY, "left_anti")
    old_tx = state.transactions(spark)

    new_tx = narrow_transactions(parse_landings(landings), known_duplicates)
    seen = old_tx.select("block_hash", "height").distinct()
    new_tx = new_tx.join(seen, ["block_hash", "height"], "left_anti")
    work = f"{state.root}/runs/{uuid.uuid4().hex}"
    new_tx = materialize(new_tx, f"{work}/new_transactions")
    # New txids and pointers go to the stored rows, which are read but not shuffled.
    txids = new_tx.select("txid")
    stored = old_tx.select("txid").join(broadcast_if_small(txids), "txid", "left_semi")
    assert_unique_txids(txids.unionByName(stored))

    new_inputs, new_outputs = explode_inputs(new_tx), explode_outputs(new_tx)
    spent = new_inputs.select(F.col("prev_txid").alias("txid")).distinct()
    old_outputs = explode_outputs(old_tx.join(broadcast_if_small(spent), "txid", "left_semi"))
    resolved_new = resolve_inputs(new_inputs, old_outputs.unionByName(new_outputs), dated=True)
    # Inputs that pointed nowhere may now find their output among the new blocks.
    old_missing = state.current(spark, "missing")
    retried = materialize(resolve_inputs(old_missing, new_outputs, dated=True), f"{work}/retried")
    resolved_new = materialize(resolved_new.unionByName(retried), f"{work}/resolved_inputs")

    # Old transactions whose missing inputs were found join them to their other inputs.
    found = retried.where(F.col("status") != "missing").select("txid").distinct()
    old_links = state.all_versions(spark, "links").join(broadcast_if_small(found), "txid", "left_semi")
    link_rows = _links(resolved_new).unionByName(old_links).withColumn("status", F.lit("resolved"))
    edges = C.cospend_edges(link_rows)
    new_vertices = C.address_vertices(resolved_new)

    # Components over current labels: an address already clustered stands for its component.
    labels = old_clusters.select(F.col("id").alias("__a"), F.col("component").alias("__l"))
    def lab(col):
        return F.coalesce(F.col(f"{col}_l"), F.col(col))
    e = (
        edges.join(labels.withColumnRenamed("__a", "src").withColumnRenamed("__l", "src_l"), "src", "left")
        .join(labels.withColumnRenamed("__a", "dst").withColumnRenamed("__l", "dst_l"), "dst", "left")
        .select(lab("src").alias("src"), lab("dst").alias("dst"))
    )
    v = new_vertices.join(labels, new_vertices["id"] == labels["__a"], "left").select(
        F.coalesce("__l", "id").alias("id")
    )
    v = v.unionByName(e.select(F.col("src").alias("id"))).unionByName(e.select(F.col("dst").alias("id"))).distinct()
    label_components = connected_components(v, e)
    moved = label_components.where(F.col("id") != F.col("component"))

    relabelled = _relabel(old_clusters, moved)
    fresh = new_vertices.join(old_clusters.select("id"), "id", "left_anti").join(
        label_components, "id", "left"
    ).select("id", F.coalesce("component", "id").alias("component"))
    materialize(relabelled.unionByName(fresh), state.path("clusters", version))

    # Keep what the next change needs, then switch to this version in one step.
    write_transactions_table(new_tx, state.path("transactions", version))
    state.write(spark, "links", version, _links(resolved_new))
    state.write(spark, "missing", version, _missing(resolved_new))
    applied = landings.select(*_LANDING_KEY, F.get_json_object("body", "$.height").try_cast("bigint").alias("height"))
    state.write(spark, "applied", version, applied)
    state.write(spark, "undone", version, [], _UNDONE)
    write_marker(spark, state.pointer, str(version))
    return state.clusters(spark)


def undo_blocks(spark: SparkSession, root: str, first_height: int) -> DataFrame:
    """Take all blocks from ``first_height`` on out of the state at ``root``.

    The clusters then equal those of the remaining transactions alone: they
    may split, take another label or disappear.  Clusters that no replaced
    block touches keep their rows.  Blocks taken back may be applied again,
    and taking them back twice changes nothing more."""
    state = ClusterState(root)
    version = state.current_version(spark) + 1
    clusters, links = state.clusters(spark), state.all_versions(spark, "links")
    if state.transactions(spark).where(F.col("height") >= first_height).isEmpty():
        return clusters
    work = f"{state.root}/runs/{uuid.uuid4().hex}"
    stays = F.col("since") < first_height
    gone = links.where(~stays).select(F.col("address").alias("id")).distinct()
    touched = materialize(clusters.join(gone, "id", "left_semi").select("component").distinct(), f"{work}/touched")
    touched = broadcast_if_small(touched)
    members = clusters.join(touched, "component", "left_semi").select(F.col("id").alias("address"))
    left = links.where(stays).join(members, "address", "left_semi").withColumn("status", F.lit("resolved"))
    left = materialize(left, f"{work}/links")
    rebuilt = connected_components(C.address_vertices(left), C.cospend_edges(left))
    untouched = clusters.join(touched, "component", "left_anti").select("id", "component")
    state.write(spark, "clusters", version, untouched.unionByName(rebuilt))

    # Inputs that stay but spent an output of a replaced block now point nowhere.
    earlier = F.col("height") < first_height
    lost = links.where(~stays & earlier).select(*INPUT_COLUMNS)
    state.write(spark, "missing", version, state.current(spark, "missing").where(earlier).unionByName(lost))
    write_transactions_table(state.transactions(spark).limit(0), state.path("transactions", version))
    state.write(spark, "links", version, links.limit(0))
    state.write(spark, "applied", version, [], _APPLIED)
    state.write(spark, "undone", version, [(first_height,)], _UNDONE)
    write_marker(spark, state.pointer, str(version))
    return state.clusters(spark)


def undo_replaced_blocks(
    spark: SparkSession, folder: str, first_height: int | None = None, state_root: str | None = None
) -> DataFrame:
    """Cluster the stored blocks and the landed block files, then take back all
    blocks from ``first_height`` on: by default the later half of the heights
    that landed as files.  Returns the clusters afterwards."""
    root = state_root or new_work_dir(spark, "cluster-state")
    clusters = update_clusters_incremental(spark, folder, root)
    if first_height is None:
        landed = non_empty_blocks(parse_landings(read_table(spark, folder, "block_files")))
        lo, hi = landed.agg(F.min("height"), F.max("height")).first()
        if lo is None:
            return clusters
        first_height = (lo + hi + 1) // 2
    return undo_blocks(spark, root, first_height)


def update_clusters_incremental(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Cluster the stored blocks, then bring the clusters up to date with the
    landed block files."""
    root = state_root or new_work_dir(spark, "cluster-state")
    if not path_exists(spark, f"{root}/CURRENT"):
        init_cluster_state(block_transactions(spark, folder), root)
    return update_clusters(
        spark, root, read_table(spark, folder, "block_files"), read_known_duplicates(spark, folder)
    )


# --- merging re-ingested transactions --------------------------------------------

MERGE_KEY = ["height", "tx_index"]


def merge_into(target_path: str, batch: DataFrame, height_bucket: int = 10_000) -> DataFrame:
    """Upsert ``batch`` into the transactions table at ``target_path`` on
    ``(height, tx_index)``: a batch row replaces the stored row with its key,
    new keys are inserted, other stored rows stay.  Only the height-range
    partitions the batch touches are rewritten (dynamic partition overwrite),
    after staging the merged partitions; repeating a merge is a no-op."""
    spark = batch.sparkSession
    bucket = F.floor(F.col("height") / height_bucket).cast("bigint")
    batch = materialize(
        batch.dropDuplicates(MERGE_KEY).withColumn("height_bucket", bucket), new_work_dir(spark, "merge-batch")
    )
    target = spark.read.parquet(target_path)
    touched = broadcast_if_small(batch.select("height_bucket").distinct())
    affected = target.join(touched, "height_bucket", "left_semi")
    kept = affected.join(batch.select(*MERGE_KEY), MERGE_KEY, "left_anti")
    merged = kept.unionByName(batch.select(*target.columns))
    staging = new_work_dir(spark, "merge-staging")
    merged.write.mode("overwrite").partitionBy("height_bucket").parquet(staging)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.read.parquet(staging).write.mode("overwrite").partitionBy("height_bucket").parquet(target_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    stored = read_transactions_table(spark, target_path)
    return stored


def merge_transactions(spark: SparkSession, folder: str, target_path: str | None = None) -> DataFrame:
    """Store the block transactions, then merge the landed block files plus a
    re-ingest of the newest stored height into them."""
    target_path = target_path or f"{new_work_dir(spark, 'merge')}/transactions"
    stored = block_transactions(spark, folder)
    write_transactions_table(stored, target_path)
    top = read_transactions_table(spark, target_path).agg(F.max("height")).first()[0]
    reingest = stored.where(F.col("height") == top)
    result = merge_into(target_path, landed_transactions(spark, folder).unionByName(reingest))
    assert_unique_txids(result)
    return result
