"""Chains and trees of records that each point to one earlier record.

Walking such pointers one at a time takes as many steps as the longest
chain.  Doubling takes only its logarithm: in every round each record skips
to where its current target already points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgergraph.operators.joins import attach_per_key
from ledgergraph.session import new_work_dir


def paths_to_root(nodes: DataFrame, work_dir: str | None = None) -> DataFrame:
    """For every record the start of its path, and what lies on the path.

    ``nodes`` holds a unique ``id``, the ``id`` it points to as ``up`` (null
    at a start) and an ``amount``.  Returns ``id``, ``root``, ``n_nodes`` (1
    for a start) and the ``total`` amount, both ends included.  Records whose
    pointers run in a circle have no start and are left out.

    Many records may share one target, so the targets' values are attached
    with hot targets split off."""
    spark = nodes.sparkSession
    work_dir = work_dir or new_work_dir(spark, "paths")
    state = nodes.select(
        "id", "up", F.col("id").alias("root"), F.lit(1).cast("bigint").alias("n_nodes"),
        F.col("amount").alias("total"),
    )
    state.write.parquet(f"{work_dir}/round-0")
    state = spark.read.parquet(f"{work_dir}/round-0")
    # A path of n records is resolved after log2(n) rounds; what is left then is circular.
    for round_ in range(1, state.count().bit_length() + 1):
        walking = state.where(F.col("up").isNotNull())
        if walking.isEmpty():
            break
        targets = state.select(
            F.col("id").alias("__id"), F.col("up").alias("next_up"), F.col("root").alias("next_root"),
            F.col("n_nodes").alias("next_n"), F.col("total").alias("next_total"),
        )
        moved = attach_per_key(walking, "up", targets, "__id").select(
            "id",
            F.col("next_up").alias("up"),
            F.col("next_root").alias("root"),
            (F.col("n_nodes") + F.col("next_n")).alias("n_nodes"),
            (F.col("total") + F.col("next_total")).alias("total"),
        )
        path = f"{work_dir}/round-{round_}"
        state.where(F.col("up").isNull()).unionByName(moved).write.parquet(path)
        state = spark.read.parquet(path)
    return state.where(F.col("up").isNull()).drop("up")
