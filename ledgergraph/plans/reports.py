"""Cluster reports: sizes, histogram, largest clusters, quick looks, and
comparison of two clusterings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.operators import clusters as C
from ledgergraph.plans.clustering import cluster_addresses, clusters_and_inputs, clusters_from_resolved
from ledgergraph.plans.ingest import block_transactions
from ledgergraph.sources.store import read_size_histogram_csv, write_clusters_table, write_size_histogram_csv
from ledgergraph.session import new_work_dir


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return C.cluster_sizes(cluster_addresses(spark, folder))


def cluster_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return C.cluster_size_histogram(cluster_sizes(spark, folder))


def histogram_extent(spark: SparkSession, folder: str) -> DataFrame:
    return C.histogram_extent(cluster_size_histogram(spark, folder))


def top_clusters(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` largest clusters, for investigators looking for big entities."""
    return C.top_clusters(cluster_sizes(spark, folder), k)


def first_cluster_rows(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Any ``n`` cluster rows, for a quick look at a finished run."""
    return cluster_addresses(spark, folder).limit(n)


def clusters_sorted_first(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The first ``n`` cluster rows by component, then address: whole clusters
    side by side.  A top-n sort, so no task sorts the whole table."""
    return cluster_addresses(spark, folder).orderBy("component", "id").limit(n)


def approx_cluster_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return C.approx_cluster_size_quantiles(cluster_sizes(spark, folder))


def compare_clusterings(spark: SparkSession, folder: str) -> DataFrame:
    """How the default clusters split across the strict ones, by membership."""
    clusters, resolved = clusters_and_inputs(block_transactions(spark, folder))
    strict = clusters_from_resolved(resolved, work_dir=new_work_dir(spark, "strict"), require_all_resolved=True)
    return C.compare_clusterings(clusters, strict)


def write_clusters(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Store the clusters twice in a row; overwriting leaves one row per address."""
    path = path or f"{new_work_dir(spark, 'clusters-table')}/clusters"
    clusters = cluster_addresses(spark, folder)
    write_clusters_table(clusters, path)
    write_clusters_table(clusters, path)
    return spark.read.parquet(path)


def publish_size_histogram(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the histogram as one CSV file with a header and read it back."""
    path = path or f"{new_work_dir(spark, 'histogram')}/clst_size_histogram"
    write_size_histogram_csv(cluster_size_histogram(spark, folder), path)
    return read_size_histogram_csv(spark, path)


def read_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the published histogram CSV as two numeric columns."""
    path = f"{new_work_dir(spark, 'histogram')}/clst_size_histogram"
    write_size_histogram_csv(cluster_size_histogram(spark, folder), path)
    return read_size_histogram_csv(spark, path)
