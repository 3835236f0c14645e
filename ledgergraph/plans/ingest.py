"""Ingestion: block documents and landed block files into the typed
transactions table, and the uniqueness checks that guard it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.operators.ledger import (
    assert_unique_txids,
    disambiguate_txids,
    distinct_transactions,
    duplicate_values,
    explode_transactions,
    non_empty_blocks,
    project_transactions,
)
from ledgergraph.schema import TRANSACTION_COLUMNS
from ledgergraph.session import new_work_dir, path_exists
from ledgergraph.sources.landing import parse_landings, quarantine, read_block_files
from ledgergraph.sources.tables import read_blocks, read_known_duplicates, read_table

#: Heights per partition folder of the stored transactions table.
HEIGHT_BUCKET = 10_000


def narrow_transactions(blocks: DataFrame, known_duplicates: DataFrame) -> DataFrame:
    """Transactions of ``blocks``, whose wide documents are read (or parsed) once:
    the few fields needed go to a work folder, and all later steps read that."""
    path = f"{new_work_dir(blocks.sparkSession, 'projected')}/transactions"
    project_transactions(explode_transactions(non_empty_blocks(blocks))).write.parquet(path)
    projected = distinct_transactions(blocks.sparkSession.read.parquet(path))
    return disambiguate_txids(projected, known_duplicates).select(*TRANSACTION_COLUMNS)


def block_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of the stored block documents."""
    return narrow_transactions(read_blocks(spark, folder), read_known_duplicates(spark, folder))


def landed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of the valid landed block files."""
    blocks = parse_landings(read_table(spark, folder, "block_files"))
    return narrow_transactions(blocks, read_known_duplicates(spark, folder))


def write_transactions_table(
    transactions: DataFrame, path: str, mode: str = "overwrite", height_bucket: int = HEIGHT_BUCKET
) -> None:
    """Store transactions as Parquet partitioned by height range.

    A range repartition on ``(height, tx_index)`` gives balanced tasks that
    each cover a contiguous run of heights, so every partition folder gets
    a few large, sorted files instead of one small file per task."""
    (
        transactions.repartitionByRange("height", "tx_index")
        .withColumn("height_bucket", F.floor(F.col("height") / height_bucket).cast("bigint"))
        .write.mode(mode)
        .partitionBy("height_bucket")
        .parquet(path)
    )


def read_transactions_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*TRANSACTION_COLUMNS)


def ingest_blocks(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load block documents into the typed transactions table: one row per
    transaction of each distinct non-empty block, listed duplicate txids
    suffixed with their height, money in exact satoshis.  Writes the table
    partitioned by height range.  A repeated txid stops the job before it
    touches the table."""
    output = output or new_work_dir(spark, "transactions")
    tx = block_transactions(spark, folder)
    assert_unique_txids(tx)
    write_transactions_table(tx, output)
    return read_transactions_table(spark, output)


def append_landings(files: DataFrame, known_duplicates: DataFrame, output: str) -> DataFrame:
    """Add the valid documents among ``files`` to the transactions table in
    ``output`` and set the others aside with their reason.

    Blocks and rejects that are already stored are left out, so a rerun adds
    nothing.  A txid that would repeat stops the job before it writes."""
    spark, table, aside = files.sparkSession, f"{output}/transactions", f"{output}/_quarantine"
    tx = checked = narrow_transactions(parse_landings(files), known_duplicates)
    rejected = quarantine(files)
    if path_exists(spark, f"{table}/_SUCCESS"):
        stored = read_transactions_table(spark, table)
        tx = tx.join(stored.select("block_hash", "height").distinct(), ["block_hash", "height"], "left_anti")
        checked = stored.select("txid").unionByName(tx.select("txid"))
    assert_unique_txids(checked)
    if path_exists(spark, f"{aside}/_SUCCESS"):
        known = spark.read.parquet(aside).select("path", "landed_at")
        rejected = rejected.join(known, ["path", "landed_at"], "left_anti")
    rejected.write.mode("append").parquet(aside)
    write_transactions_table(tx.select(*TRANSACTION_COLUMNS), table, mode="append")
    return read_transactions_table(spark, table)


def ingest_block_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse the landed block files into transactions rows.  Rejected
    landings are set aside with their reason next to the ingested data;
    repeated landings of one document count once, however late."""
    output = output or new_work_dir(spark, "landed-transactions")
    return append_landings(
        read_table(spark, folder, "block_files"), read_known_duplicates(spark, folder), output
    )


def ingest_block_archive(
    spark: SparkSession, archive: str, known_duplicates: DataFrame, output: str | None = None
) -> DataFrame:
    """Load a folder of raw block files, one JSON document each as the node
    delivers them, into the transactions table.  Files that are anything else
    are set aside with their path and reason."""
    output = output or new_work_dir(spark, "archive-transactions")
    return append_landings(read_block_files(spark, archive), known_duplicates, output)


def project_block_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The narrow transaction rows of every block row, repeats included."""
    return project_transactions(explode_transactions(read_blocks(spark, folder)))


def disambiguated_block_txids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and disambiguated txid of every transaction of the distinct blocks."""
    return block_transactions(spark, folder).select("raw_txid", "height", "tx_index", "txid")


def duplicate_txids(spark: SparkSession, folder: str, key: str = "raw_txid") -> DataFrame:
    """Values of ``key`` held by more than one ingested transaction."""
    return duplicate_values(block_transactions(spark, folder), key)


def check_txid_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of both the disambiguated and the raw txid."""
    tx = block_transactions(spark, folder)
    parts = [
        duplicate_values(tx, key).select(F.lit(key).alias("key_column"), "value", "n")
        for key in ("txid", "raw_txid")
    ]
    return parts[0].unionByName(parts[1])
