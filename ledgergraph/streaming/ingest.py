"""Continuous ingestion of landed block files.

Each micro-batch sets rejected landings aside, parses the valid ones, drops
documents already ingested by earlier batches, and writes its transactions
into a folder named after the batch id.  A batch replayed after a restart
overwrites its own folder, so every block's rows are written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.operators.ledger import distinct_blocks, transactions_from_blocks
from ledgergraph.schema import TRANSACTION_COLUMNS
from ledgergraph.session import new_work_dir, path_exists
from ledgergraph.sources.landing import parse_landings, quarantine
from ledgergraph.sources.tables import read_known_duplicates
from ledgergraph.streaming.sources import BLOCK_FILES_SCHEMA, parquet_stream, run_available, stream_source


def ingest_batch(batch: DataFrame, batch_id: int, output: str, known_duplicates: DataFrame) -> None:
    """Ingest one micro-batch of landings: documents of earlier batches are
    left out, and a repeated batch replaces what it wrote before."""
    session, keys_dir = batch.sparkSession, f"{output}/blocks"
    quarantine(batch).write.mode("overwrite").parquet(f"{output}/quarantine/batch_id={batch_id}")
    docs = distinct_blocks(parse_landings(batch))
    if path_exists(session, keys_dir):
        # A stop during the first write leaves a folder without data, so the schema is declared.
        earlier = session.read.schema("hash string, height bigint, batch_id bigint").parquet(keys_dir)
        earlier = earlier.where(F.col("batch_id") < batch_id)
        docs = docs.join(earlier.select("hash", "height"), ["hash", "height"], "left_anti")
    docs = docs.cache()
    transactions_from_blocks(docs, known_duplicates).write.mode("overwrite").parquet(
        f"{output}/transactions/batch_id={batch_id}"
    )
    docs.select("hash", "height").write.mode("overwrite").parquet(f"{keys_dir}/batch_id={batch_id}")
    docs.unpersist()


def stream_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    known_duplicates: DataFrame,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest what has landed in ``source`` since the last run into
    ``output/transactions``; rejected landings go to ``output/quarantine``."""
    dups = known_duplicates.select("txid").distinct().cache()

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, output, dups)

    stream = parquet_stream(spark, source, BLOCK_FILES_SCHEMA, glob, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(process), checkpoint)
    tx_dir = f"{output}/transactions"
    if not path_exists(spark, tx_dir):
        return spark.createDataFrame([], transactions_schema(spark))
    return spark.read.parquet(tx_dir).select(*TRANSACTION_COLUMNS)


def transactions_schema(spark: SparkSession):
    from ledgergraph.schema import BLOCK

    empty = spark.createDataFrame([], BLOCK)
    return transactions_from_blocks(empty, spark.createDataFrame([], "txid string")).schema


def stream_ingest_block_files(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed block files of ``folder`` into a transactions table."""
    work = work_dir or new_work_dir(spark, "stream-ingest")
    source, glob = stream_source(spark, folder, "block_files")
    return stream_ingest(
        spark, source, f"{work}/out", f"{work}/checkpoint", read_known_duplicates(spark, folder), glob
    )
