"""How clusters merge as the chain grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgergraph.operators.merging import merges
from ledgergraph.session import new_work_dir


def dated_links(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Each spent-from address of a transaction, linked to the first one known.

    An address is known to be spent at ``since``: the height at which both
    the spending transaction and the spent output exist.  Linking to the
    transaction's earliest address keeps the links up to any height complete
    without the later ones (``src``, ``dst``, ``since``)."""
    outs = outputs.where(F.col("address").isNotNull()).select(
        F.col("txid").alias("prev_txid"), F.col("n").alias("prev_n"), F.col("height").alias("made"), "address"
    )
    spent = (
        inputs.where(F.col("coinbase").isNull())
        .join(outs, ["prev_txid", "prev_n"])
        .select("txid", F.col("address").alias("src"), F.greatest("height", "made").alias("since"))
    )
    first = spent.groupBy("txid").agg(F.min(F.struct("since", "src")).alias("first"))
    return (
        spent.join(first, "txid")
        .groupBy("src", F.col("first.src").alias("dst"))
        .agg(F.min("since").alias("since"))
    )


def cluster_growth(links: DataFrame, ends: list[int], work_dir: str | None = None) -> DataFrame:
    """Addresses, clusters and the largest cluster up to each height in ``ends``.

    The links are gone through once, for any number of heights: each joins two
    clusters or none, so the clusters up to a height are its addresses less
    the joins up to it."""
    spark = links.sparkSession
    work_dir = work_dir or new_work_dir(spark, "growth")
    links.write.parquet(f"{work_dir}/links")
    links = spark.read.parquet(f"{work_dir}/links")
    born = links.groupBy(F.col("src").alias("id")).agg(F.min("since").alias("at"))
    none, one = (F.lit(n).cast("bigint") for n in (0, 1))
    # Each link is an event of its own; within a height their order doesn't matter.
    single = F.monotonically_increasing_id().cast("string").alias("event")
    in_order = links.select(single, F.col("since").alias("at"), none.alias("position"), "src", "dst")
    joined = merges(in_order, work_dir=f"{work_dir}/merges")
    changes = born.select("at", one.alias("new"), none.alias("fewer"), one.alias("largest")).unionByName(
        joined.select("at", none.alias("new"), (F.col("n_merged") - 1).alias("fewer"), F.col("n_addresses").alias("largest"))
    )
    steps = spark.createDataFrame([(h,) for h in ends], "height_to bigint")
    # Changes are summed up by step first; only the few steps are then added up in order.
    first = F.element_at(F.filter(F.array_sort(F.lit(sorted(ends)).cast("array<bigint>")), lambda h: h >= F.col("at")), 1)
    per_step = changes.where(F.col("at") <= max(ends)).groupBy(first.alias("step")).agg(
        F.sum("new").alias("new"), F.sum("fewer").alias("fewer"), F.max("largest").alias("largest")
    )
    upto = Window.orderBy("height_to")
    return steps.join(per_step, F.col("height_to") == F.col("step"), "left").select(
        "height_to",
        F.coalesce(F.sum("new").over(upto), none).alias("n_addresses"),
        F.coalesce(F.sum(F.col("new") - F.col("fewer")).over(upto), none).alias("n_clusters"),
        F.coalesce(F.max("largest").over(upto), none).alias("largest_cluster"),
    )
