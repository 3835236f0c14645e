"""Streams consumed in several runs with restarts, and incremental updates,
equal the same work done in one batch."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgergraph.operators.ledger import transactions_from_blocks
from ledgergraph.operators.requests import explorer_answers
from ledgergraph.plans import clustering, incremental
from ledgergraph.plans.ingest import landed_transactions
from ledgergraph.sources.landing import parse_landings
from ledgergraph.sources.tables import read_blocks, read_known_duplicates, read_table
from ledgergraph.streaming.ingest import stream_ingest
from ledgergraph.streaming.requests import lookup_stream, volume_stream
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")


def _land_in_parts(df, order_col, parts, target):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder per part."""
    df = df.withColumn("__tie", F.monotonically_increasing_id())
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col, "__tie")))
    for p in range(1, parts + 1):
        ranked.where(F.col("__part") == p).drop("__part", "__tie").coalesce(1).write.parquet(f"{target}/part{p}")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_lookup_stream_with_restart_equals_batch(spark, scratch_dir):
    requests = read_table(spark, FOLDER, "lookup_requests")
    clusters = clustering.cluster_addresses(spark, FOLDER)
    staged = f"{scratch_dir}/staged"
    _land_in_parts(requests, "logged_at", 4, staged)
    landing = f"{scratch_dir}/landing"
    cols = ["request_id", "requested_at", "input_addr", "component", "n_members"]
    for upto in (2, 4):
        for p in range(1, upto + 1):
            src = spark.read.parquet(f"{staged}/part{p}")
            if upto == 4 and p <= 2:
                continue
            src.coalesce(1).write.mode("overwrite").parquet(f"{landing}/p{p}")
        got = lookup_stream(
            spark, f"{landing}/*", clusters, f"{scratch_dir}/answers", f"{scratch_dir}/ckpt",
            max_files_per_trigger=1,
        )
    assert _rows(got, cols) == _rows(explorer_answers(requests, clusters), cols)


def test_volume_stream_equals_batch_counts(spark, scratch_dir):
    requests = read_table(spark, FOLDER, "lookup_requests")
    staged = f"{scratch_dir}/landing"
    _land_in_parts(requests, "logged_at", 3, staged)
    got = volume_stream(spark, f"{staged}/*", f"{scratch_dir}/out", f"{scratch_dir}/ckpt", max_files_per_trigger=1)
    expected = requests.groupBy(F.window("requested_at", "1 hour").alias("w")).agg(
        F.countDistinct("request_id").alias("n_requests"), F.countDistinct("session_id").alias("n_sessions")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_requests", "n_sessions")
    cols = ["window_start", "window_end", "n_requests", "n_sessions"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_stream_ingest_in_batches_equals_batch_ingest(spark, scratch_dir):
    files = read_table(spark, FOLDER, "block_files")
    staged = f"{scratch_dir}/landing"
    _land_in_parts(files, "landed_at", 3, staged)
    got = stream_ingest(
        spark, f"{staged}/*", f"{scratch_dir}/out", f"{scratch_dir}/ckpt",
        read_known_duplicates(spark, FOLDER), max_files_per_trigger=1,
    )
    again = stream_ingest(
        spark, f"{staged}/*", f"{scratch_dir}/out", f"{scratch_dir}/ckpt", read_known_duplicates(spark, FOLDER)
    )
    cols = ["txid", "height", "tx_index", "raw_txid"]
    expected = _rows(landed_transactions(spark, FOLDER), cols)
    assert _rows(got, cols) == expected == _rows(again, cols)


def test_incremental_update_equals_scratch_and_rerun_is_noop(spark, scratch_dir):
    root = f"{scratch_dir}/state"
    got = incremental.update_clusters_incremental(spark, FOLDER, root)
    both = read_blocks(spark, FOLDER).unionByName(parse_landings(read_table(spark, FOLDER, "block_files")))
    scratch = clustering.cluster_transactions(transactions_from_blocks(both, read_known_duplicates(spark, FOLDER)))
    assert _rows(got, ["id", "component"]) == _rows(scratch, ["id", "component"])
    again = incremental.update_clusters(
        spark, root, read_table(spark, FOLDER, "block_files"), read_known_duplicates(spark, FOLDER)
    )
    assert _rows(again, ["id", "component"]) == _rows(scratch, ["id", "component"])


def test_merge_is_idempotent(spark, scratch_dir):
    target = f"{scratch_dir}/tx"
    first = incremental.merge_transactions(spark, FOLDER, target)
    rows = _rows(first, ["txid", "height", "tx_index"])
    batch = landed_transactions(spark, FOLDER)
    second = incremental.merge_into(target, batch)
    assert _rows(second, ["txid", "height", "tx_index"]) == rows
