"""Alerts on watched addresses, as blocks land.

Each micro-batch is ingested first.  A spend is found in the batch that
brings the later of its two sides, the input or the output it points to, so
blocks may land in any order.  Like the ingested rows, a batch's findings are
in a folder named after it, which a replay after a restart replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgergraph.operators.clusters import lookup_cluster, queried_components
from ledgergraph.operators.joins import broadcast_if_small
from ledgergraph.operators.ledger import explode_inputs, explode_outputs
from ledgergraph.plans.clustering import cluster_transactions, materialize
from ledgergraph.plans.ingest import block_transactions
from ledgergraph.session import new_work_dir, path_exists
from ledgergraph.sources.tables import read_known_duplicates, read_table
from ledgergraph.streaming.ingest import ingest_batch, transactions_schema
from ledgergraph.streaming.sources import BLOCK_FILES_SCHEMA, parquet_stream, run_available, stream_source

OUTPUT_SCHEMA = "prev_txid string, prev_n bigint, address string, value_sat bigint"
SPEND_SCHEMA = f"txid string, height bigint, {OUTPUT_SCHEMA}"


def watched_addresses(requests: DataFrame, clusters: DataFrame) -> DataFrame:
    """The texts users looked up and all members of their clusters (``address``).

    However many addresses of a cluster were looked up, one of them is enough
    to find all its members."""
    typed = requests.select(F.col("input_addr").alias("address")).where(F.col("address").isNotNull())
    one_each = queried_components(clusters, typed, "address").groupBy("component").agg(F.min("query_address").alias("address"))
    members = lookup_cluster(clusters, one_each, "address").select(F.col("id").alias("address"))
    return typed.unionByName(members).distinct()


def watched_outputs(transactions: DataFrame, watched: DataFrame) -> DataFrame:
    """Outputs that pay a watched address, keyed as inputs point to them."""
    return explode_outputs(transactions).join(watched, "address", "left_semi").select(
        F.col("txid").alias("prev_txid"), F.col("n").alias("prev_n"), "address", "value_sat"
    )


def _spends(transactions: DataFrame, outputs: DataFrame) -> DataFrame:
    inputs = explode_inputs(transactions).where(F.col("coinbase").isNull())
    return inputs.select("txid", "height", "prev_txid", "prev_n").join(outputs, ["prev_txid", "prev_n"])


def alert_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    known_duplicates: DataFrame,
    watched: DataFrame,
    stored_outputs: DataFrame,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process what has landed in ``source`` since the last run, then return
    all alerts so far: per transaction and watched address, the satoshis of
    that address it spends.  ``stored_outputs`` are the watched outputs of the
    blocks stored before."""
    duplicates = known_duplicates.select("txid").distinct().cache()
    batch_column = T.StructField("batch_id", T.LongType())
    transactions = T.StructType([*transactions_schema(spark).fields, batch_column])

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        ingest_batch(batch, batch_id, output, duplicates)
        landed = session.read.schema(transactions).parquet(f"{output}/transactions")
        now, earlier = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        watched_outputs(landed.where(now), watched).write.mode("overwrite").parquet(
            f"{output}/outputs/batch_id={batch_id}"
        )
        outputs = session.read.schema(f"{OUTPUT_SCHEMA}, batch_id bigint").parquet(f"{output}/outputs")
        known = stored_outputs.unionByName(outputs.where(now | earlier).drop("batch_id"))
        late = broadcast_if_small(outputs.where(now).drop("batch_id"))
        _spends(landed.where(now), known).unionByName(_spends(landed.where(earlier), late)).write.mode(
            "overwrite"
        ).parquet(f"{output}/spends/batch_id={batch_id}")

    stream = parquet_stream(spark, source, BLOCK_FILES_SCHEMA, glob, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(process), checkpoint)
    if not path_exists(spark, f"{output}/spends"):
        return spark.createDataFrame([], "txid string, address string, height bigint, spent_sat bigint")
    return alerts(spark.read.schema(SPEND_SCHEMA).parquet(f"{output}/spends"))


def alerts(spends: DataFrame) -> DataFrame:
    """One row per transaction and watched address; an output listed twice, or
    known from two places, counts once."""
    return (
        spends.dropDuplicates(["txid", "prev_txid", "prev_n"])
        .groupBy("txid", "address")
        .agg(F.min("height").alias("height"), F.coalesce(F.sum("value_sat"), F.lit(0)).alias("spent_sat"))
    )


def alert_watched_entities(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed block files of ``folder`` and alert on every address
    that users looked up, and on the others in its cluster."""
    work = work_dir or new_work_dir(spark, "alerts")
    stored = block_transactions(spark, folder)
    watched = watched_addresses(read_table(spark, folder, "lookup_requests"), cluster_transactions(stored))
    watched = materialize(watched, f"{work}/watched")
    stored_outputs = materialize(watched_outputs(stored, watched), f"{work}/stored-outputs")
    source, glob = stream_source(spark, folder, "block_files")
    return alert_stream(
        spark, source, f"{work}/out", f"{work}/checkpoint", read_known_duplicates(spark, folder),
        watched, stored_outputs, glob,
    )
