"""Jobs around the flat relational transaction store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgergraph.operators.flat import decode_flat_transactions as decode
from ledgergraph.operators.flat import encode_flat_transactions as encode
from ledgergraph.operators.flat import restore_addresses
from ledgergraph.plans.ingest import block_transactions, landed_transactions
from ledgergraph.session import new_work_dir
from ledgergraph.sources.store import FlatStore, StoredTxidConflict

log = logging.getLogger(__name__)


def _parquet_store(spark: SparkSession) -> FlatStore:
    return FlatStore(kind="parquet", path=f"{new_work_dir(spark, 'flat-store')}/transactions")


def encode_flat_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows of the ingested transactions."""
    return encode(block_transactions(spark, folder))


def decode_flat_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows decoded back into typed inputs and outputs."""
    return decode(encode(block_transactions(spark, folder)))


def restore_flat_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Outputs of the flat rows with each address back at its own output."""
    return restore_addresses(encode(block_transactions(spark, folder)))


def export_flat_transactions(spark: SparkSession, folder: str, store: FlatStore | None = None) -> DataFrame:
    """Append the flat rows of the stored blocks, then of the landed block
    files, to the store; a txid is never stored twice."""
    store = store or _parquet_store(spark)
    store.append(encode(block_transactions(spark, folder)))
    store.append(encode(landed_transactions(spark, folder)))
    return store.read(spark)


def write_transactions(spark: SparkSession, folder: str, store: FlatStore | None = None) -> DataFrame:
    """Append the flat rows twice in a row: the second append repeats every
    txid and is refused as a whole, leaving each row stored once."""
    store = store or _parquet_store(spark)
    rows = encode(block_transactions(spark, folder))
    store.append(rows)
    try:
        store.append(rows)
    except StoredTxidConflict as refused:
        log.warning("append refused: %s", refused)
    return store.read(spark)


def read_transactions(
    spark: SparkSession,
    folder: str,
    columns: list[str] | None = None,
    min_height: int | None = None,
    max_height: int | None = None,
) -> DataFrame:
    """Stored flat rows read back in parallel height ranges."""
    store = _parquet_store(spark)
    store.append(encode(block_transactions(spark, folder)))
    return store.read(spark, columns, min_height, max_height)


def load_flat_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The exported flat rows read back in parallel and decoded."""
    store = _parquet_store(spark)
    export_flat_transactions(spark, folder, store)
    return decode(store.read(spark))


def first_rows_by_height(transactions: DataFrame, max_rows: int) -> DataFrame:
    """The first ``max_rows`` transactions by height, then block position.

    Counting transactions per height (one row per block) finds the cut-off
    height, so the big table is only filtered, never sorted or funnelled
    through one task."""
    per_height = transactions.groupBy("height").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("height").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_height.withColumn("upto", F.sum("n").over(w))
    cut = running.where(F.col("upto") >= max_rows).orderBy("height").limit(1).collect()
    if not cut:
        return transactions
    h, upto, n = cut[0]["height"], cut[0]["upto"], cut[0]["n"]
    keep_at_h = max_rows - (upto - n)
    return transactions.where(
        (F.col("height") < h) | ((F.col("height") == h) & (F.col("tx_index") < keep_at_h))
    )


def bounded_transactions(
    spark: SparkSession, folder: str, max_height: int = 400_000, max_rows: int = 5_000_000
) -> DataFrame:
    """A bounded slice for a trial clustering run: heights up to
    ``max_height``, at most ``max_rows`` rows in height and block order."""
    tx = block_transactions(spark, folder).where(F.col("height") <= max_height)
    return encode(first_rows_by_height(tx, max_rows))
