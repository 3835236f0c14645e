"""Checks of stored transactions against the ledger's own rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgergraph.operators.joins import broadcast_if_small
from ledgergraph.session import new_work_dir


def ledger_problems(transactions: DataFrame, known_duplicates: DataFrame, work_dir: str | None = None) -> DataFrame:
    """One row per transaction and problem (``txid``, ``problem``, ``height``,
    ``n_pointers``, ``excess_sat``):

    * ``missing_output``: it spends outputs that don't exist,
    * ``too_early``: it spends its own outputs or those of a later transaction,
    * ``repeated_input``: it lists an output several times,
    * ``double_spend``: an earlier transaction spends the same output,
    * ``overspent``: it pays out more than the outputs it spends are worth.

    Transactions come in order of height and place in the block.  Pointers to
    the txids in ``known_duplicates`` are ambiguous and not judged; with one
    of them, or a missing output, what a transaction may pay out is unknown.
    Each output is looked up once for all checks, by its transaction and number."""
    spark = transactions.sparkSession
    work_dir = work_dir or new_work_dir(spark, "audit")
    place = F.struct("height", "tx_index")
    pointers = transactions.select("txid", "height", place.alias("place"), F.explode("vin").alias("i")).select(
        "txid", "height", "place", F.col("i.txid").alias("prev_txid"), F.col("i.vout").alias("prev_n"),
        (F.col("i.coinbase").isNotNull() | F.col("i.txid").isNull()).alias("coinbase"),
    )
    listed = broadcast_if_small(known_duplicates.select(F.col("txid").alias("prev_txid"), F.lit(True).alias("listed")).distinct())
    pointers = pointers.join(listed, "prev_txid", "left").withColumn(
        "judged", ~F.col("coinbase") & F.col("listed").isNull()
    )
    unjudged = pointers.where("NOT judged").select("txid").distinct()
    made = transactions.select(
        F.col("txid").alias("made_by"), place.alias("made_at"), F.explode("vout").alias("o")
    ).select("made_by", "made_at", F.col("o.n").alias("made_n"), F.col("o.value_sat").alias("value_sat"))
    earliest = F.min("place").over(Window.partitionBy("prev_txid", "prev_n"))
    spends = (
        pointers.where("judged")
        .groupBy("txid", "height", "place", "prev_txid", "prev_n")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("earliest", earliest)
        .join(made, (F.col("prev_txid") == F.col("made_by")) & F.col("prev_n").eqNullSafe(F.col("made_n")), "left")
    )
    exists = F.col("made_by").isNotNull()
    problems = {
        "missing_output": ~exists,
        "too_early": exists & (F.col("made_at") >= F.col("place")),
        "repeated_input": F.col("n") > 1,
        "double_spend": F.col("earliest") < F.col("place"),
    }
    checked = spends.groupBy("txid", "height").agg(
        *[F.count_if(rule).alias(name) for name, rule in problems.items()],
        F.count(F.lit(1)).alias("overspent"),
        F.coalesce(F.sum("value_sat"), F.lit(0)).alias("spent_sat"),
    )
    checked.write.parquet(f"{work_dir}/checked")
    checked = spark.read.parquet(f"{work_dir}/checked")
    found = [
        checked.where(F.col(name) > 0).select(
            "txid", F.lit(name).alias("problem"), "height", F.col(name).alias("n_pointers"),
            F.lit(None).cast("bigint").alias("excess_sat"),
        )
        for name in problems
    ]
    paid = F.aggregate("vout", F.lit(0).cast("bigint"), lambda s, o: s + F.coalesce(o["value_sat"], F.lit(0)))
    excess = F.col("paid_sat") - F.col("spent_sat")
    found.append(
        checked.where("missing_output = 0")
        .join(unjudged, "txid", "left_anti")
        .join(transactions.select("txid", paid.alias("paid_sat")), "txid")
        .where(excess > 0)
        .select(
            "txid", F.lit("overspent").alias("problem"), "height", F.col("overspent").alias("n_pointers"),
            excess.alias("excess_sat"),
        )
    )
    return reduce(DataFrame.unionByName, found)
