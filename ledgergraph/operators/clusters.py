"""Co-spend graph, address clusters and what is read off them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgergraph.functions import LABEL_SEPARATOR
from ledgergraph.operators.joins import attach_per_key

#: Answers about members of a queried cluster that one share of it gives.
ANSWERS_PER_TASK = 5_000_000


def _resolved():
    return F.col("status") == "resolved"


def _unresolved_pointer():
    return F.col("status").isin("missing", "no_address")


def transaction_anchors(resolved_inputs: DataFrame, require_all_resolved: bool = False) -> DataFrame:
    """Per transaction with a resolved input: ``anchor``, the smallest address
    among its resolved inputs (null addresses never win).

    With ``require_all_resolved`` a transaction having any input that points
    nowhere or to an output without address gets no anchor, so it links
    nothing.  Partial aggregation per ``txid`` keeps large transactions cheap."""
    agg = resolved_inputs.groupBy("txid").agg(
        F.min(F.when(_resolved(), F.col("address"))).alias("anchor"),
        F.max(_unresolved_pointer().cast("int")).alias("__broken"),
    )
    agg = agg.where(F.col("anchor").isNotNull())
    if require_all_resolved:
        agg = agg.where(F.col("__broken") == 0)
    return agg.select("txid", "anchor")


def attach_anchor(resolved_inputs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every input with its transaction's anchor (null when it has none)."""
    return resolved_inputs.select("txid", "input_index", "address", "status").join(
        anchors, "txid", "left"
    )


def address_vertices(resolved_inputs: DataFrame) -> DataFrame:
    """Distinct addresses that were spent from: the vertices of the graph."""
    return (
        resolved_inputs.where(_resolved() & F.col("address").isNotNull())
        .select(F.col("address").alias("id"))
        .distinct()
    )


def cospend_edges(
    resolved_inputs: DataFrame,
    require_all_resolved: bool = False,
    excluded_txids: DataFrame | None = None,
) -> DataFrame:
    """Link every spent-from address to its transaction's anchor: a star of
    k edges for k inputs instead of k squared pairs.  Self-links and repeats
    are dropped, so ``src > dst`` on every row.

    ``excluded_txids`` (column ``txid``) lists transactions whose links are
    ignored, such as reviewed CoinJoins; their addresses remain vertices."""
    anchors = transaction_anchors(resolved_inputs, require_all_resolved)
    if excluded_txids is not None:
        anchors = anchors.join(excluded_txids.select("txid").distinct(), "txid", "left_anti")
    spent = resolved_inputs.where(_resolved()).select("txid", F.col("address").alias("src"))
    return (
        spent.join(anchors, "txid")
        .select("src", F.col("anchor").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def lookup_cluster(clusters: DataFrame, queries: DataFrame, query_col: str = "query_address") -> DataFrame:
    """Every member of the cluster of each queried address, itself included.

    Queries are data compared byte for byte, never SQL text, so injection
    strings simply match nothing.  A query matching no id gives no rows."""
    found = queried_components(clusters, queries, query_col)
    return members_per_query(found, clusters).select("query_address", "id", "component")


def members_per_query(found: DataFrame, members: DataFrame, most: int = ANSWERS_PER_TASK) -> DataFrame:
    """Each of ``members`` once for every query in ``found`` of its ``component``.

    Many queries for a huge cluster give far more rows than are read.  The
    members of such a cluster are dealt out in shares of about ``most``
    answers, each joined with all its queries.  All answers about one member
    are made one after the other: stored, they take up hardly more than the
    member and the list of queries."""
    per_component = found.groupBy("component").agg(F.count(F.lit(1)).alias("__queries")).join(
        members.groupBy("component").agg(F.count(F.lit(1)).alias("__members")), "component"
    )
    shares = F.ceil(F.col("__queries") * F.col("__members") / most).cast("int").alias("__shares")
    per_component = per_component.select("component", shares)
    n_tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("id"), F.col("__shares")).cast("int")
    dealt = attach_per_key(members, "component", per_component, "component").where("__shares IS NOT NULL")
    dealt = dealt.withColumn("__share", share).drop("__shares").repartition(n_tasks, "component", "__share")
    asked = found.join(per_component, "component").select(
        *found.columns, F.explode(F.sequence(F.lit(0), F.col("__shares") - 1)).alias("__share")
    )
    # A merge join goes through the members and gives each all its queries.
    return dealt.join(asked.hint("merge"), ["component", "__share"]).drop("__share")


def queried_components(clusters: DataFrame, queries: DataFrame, query_col: str = "query_address") -> DataFrame:
    """The component of each queried address that has one (``query_address``, ``component``)."""
    q = queries.select(F.col(query_col).alias("query_address")).where(
        F.col("query_address").isNotNull()
    ).distinct()
    return (
        q.join(clusters, q["query_address"] == clusters["id"])
        .groupBy("query_address")
        .agg(F.min("component").alias("component"))
    )


def number_members(lookup: DataFrame) -> DataFrame:
    """Number each looked-up cluster's members from 1 in address order."""
    w = Window.partitionBy("query_address").orderBy("id")
    return lookup.select(
        "query_address",
        F.row_number().over(w).cast("bigint").alias("number"),
        F.col("id").alias("address"),
    )


def cluster_sizes(clusters: DataFrame) -> DataFrame:
    """Number of addresses in every cluster."""
    return clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n_addresses"))


def sized_clusters(clusters: DataFrame) -> DataFrame:
    """Every address with its component and ``n_members``, the cluster's size.
    One cluster may hold a large share of all addresses."""
    sizes = cluster_sizes(clusters).select(F.col("component").alias("__of"), F.col("n_addresses").alias("n_members"))
    return attach_per_key(clusters.select("id", "component"), "component", sizes, "__of")


def cluster_size_histogram(sizes: DataFrame) -> DataFrame:
    """How many clusters have each size that occurs (``clst_size``, ``clst_num``)."""
    return sizes.groupBy(F.col("n_addresses").alias("clst_size")).agg(
        F.count(F.lit(1)).alias("clst_num")
    )


def histogram_extent(histogram: DataFrame) -> DataFrame:
    """Largest size and largest count, to scale a chart; nulls when empty."""
    return histogram.agg(
        F.max("clst_size").cast("bigint").alias("max_size"),
        F.max("clst_num").cast("bigint").alias("max_count"),
    )


def top_clusters(sizes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest clusters, ties by component; ``rank`` from 1."""
    w = Window.orderBy(F.desc("n_addresses"), F.asc("component"))
    top = sizes.orderBy(F.desc("n_addresses"), F.asc("component")).limit(k)
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"), "component", "n_addresses"
    )


def compare_clusterings(a: DataFrame, b: DataFrame) -> DataFrame:
    """How each cluster of ``a`` splits across ``b``, by membership: one row per
    pair of components sharing ids, with the shared count and both sizes."""
    size_a = cluster_sizes(a).select(F.col("component").alias("component_a"), F.col("n_addresses").alias("n_a"))
    size_b = cluster_sizes(b).select(F.col("component").alias("component_b"), F.col("n_addresses").alias("n_b"))
    pairs = (
        a.select("id", F.col("component").alias("component_a"))
        .join(b.select("id", F.col("component").alias("component_b")), "id")
        .groupBy("component_a", "component_b")
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    return pairs.join(size_a, "component_a").join(size_b, "component_b").select(
        "component_a", "component_b", "n_shared", "n_a", "n_b"
    )


def input_status_report(resolved_inputs: DataFrame) -> DataFrame:
    """Inputs and transactions per resolution status."""
    return resolved_inputs.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_inputs"), F.countDistinct("txid").alias("n_transactions")
    )


def multisig_outputs(outputs: DataFrame, resolved_inputs: DataFrame) -> DataFrame:
    """Each multisig label with its member count, how many outputs carry it
    and how many resolved inputs spend it."""
    is_multi = F.col("address").contains(LABEL_SEPARATOR)
    paid = outputs.where(is_multi).groupBy(F.col("address").alias("label")).agg(
        F.count(F.lit(1)).alias("n_outputs")
    )
    spent = (
        resolved_inputs.where(_resolved() & is_multi)
        .groupBy(F.col("address").alias("label"))
        .agg(F.count(F.lit(1)).alias("n_spent"))
    )
    n_members = (F.size(F.split(F.col("label"), r" \| ", -1))).cast("bigint")
    return paid.join(spent, "label", "left").select(
        "label", n_members.alias("n_members"), "n_outputs",
        F.coalesce("n_spent", F.lit(0)).cast("bigint").alias("n_spent"),
    )


def approx_vertex_count(resolved_inputs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of spent-from addresses."""
    return resolved_inputs.where(_resolved() & F.col("address").isNotNull()).agg(
        F.approx_count_distinct("address", rsd).cast("double").alias("approx_vertices")
    )


#: Quantiles reported for the cluster-size distribution.
SIZE_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_cluster_size_quantiles(sizes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate cluster-size quantiles (Greenwald-Khanna sketch, rank error
    about 1/accuracy), one row per quantile."""
    qs = list(SIZE_QUANTILES)
    est = sizes.agg(F.percentile_approx("n_addresses", qs, accuracy).alias("s"))
    return est.select(
        F.posexplode("s").alias("i", "size")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("size").cast("bigint").alias("size"),
    )
