"""Jobs that stop and run again, and landings of every kind."""

import pytest
from pyspark.sql import functions as F

from ledgergraph.operators.flat import encode_flat_transactions
from ledgergraph.operators.ledger import select_block_range, transactions_from_blocks
from ledgergraph.plans import clustering, incremental, ingest, landing, legacy
from ledgergraph.sources.landing import landing_reason, parse_landings
from ledgergraph.sources.store import write_block_archive
from ledgergraph.sources.tables import read_blocks, read_known_duplicates, read_table
from ledgergraph.streaming.ingest import stream_ingest_block_files
from ledgergraph.streaming.requests import request_volume_windows
from tests.chain import chain_blocks, chain_duplicates, groups
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")

# Bodies made up for the test, many of them broken on purpose.
BODIES = {
    '{"height":1}': None,
    ' {"a":[1,true],\n"b":"x } 5 \\"q\\" z"}\n': None,
    "": "empty",
    " \n": "empty",
    '{"height":1': "malformed",
    '{"height":1}] junk': "malformed",
    "{'height':1}": "malformed",
    "[1]": "malformed",
    '{"height":1} 5': "multiple_documents",
    '{"height":1}\n{"height":2}': "multiple_documents",
    "null null": "multiple_documents",
}


def rows(df, *cols):
    return sorted(map(tuple, df.select(*cols).collect()))


def test_only_one_whole_json_object_is_valid(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "body string")
    assert {r["body"]: r["reason"] for r in df.withColumn("reason", landing_reason(F.col("body"))).collect()} == BODIES


def test_whole_numbers_in_exponent_form_read_as_their_value(spark):
    df = spark.createDataFrame([('{"height":1e5,"time":13E8}',)], "body string")
    assert rows(parse_landings(df), "height", "time") == [(100_000, 1_300_000_000)]


def test_coverage_names_gaps_and_conflicts(spark):
    keys = spark.createDataFrame([(1, "a"), (1, "a"), (3, "b"), (3, "c"), (5, "d")], "height bigint, hash string")
    found = rows(landing.height_coverage(keys), "height", "problem", "n_blocks")
    assert found == [(2, "missing", 0), (3, "conflict", 2), (4, "missing", 0)]


def test_block_range_stays_behind_the_tip(spark):
    blocks = spark.range(20).select(F.col("id").alias("height"))
    assert rows(select_block_range(blocks, 5, delay=12), "height") == [(5,), (6,), (7,)]
    assert rows(select_block_range(blocks, 3, 4), "height") == [(3,), (4,)]


def test_streams_read_tables_stored_as_folders(spark, scratch_dir):
    for name in ("block_files", "lookup_requests", "known_duplicates"):
        read_table(spark, FOLDER, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job, cols in (
        (stream_ingest_block_files, ["height", "tx_index", "txid"]),
        (request_volume_windows, ["window_start", "n_requests", "n_sessions"]),
    ):
        from_file = rows(job(spark, FOLDER), *cols)
        assert from_file and rows(job(spark, scratch_dir), *cols) == from_file


def test_landings_ingested_twice_are_stored_once(spark, scratch_dir):
    first = rows(ingest.ingest_block_files(spark, FOLDER, scratch_dir), "txid", "height")
    rejected = spark.read.parquet(f"{scratch_dir}/_quarantine").count()
    assert rows(ingest.ingest_block_files(spark, FOLDER, scratch_dir), "txid", "height") == first
    assert spark.read.parquet(f"{scratch_dir}/_quarantine").count() == rejected > 0


def test_archive_gives_the_rows_of_its_blocks(spark, scratch_dir):
    blocks, known = chain_blocks(spark), chain_duplicates(spark)
    write_block_archive(blocks, f"{scratch_dir}/archive")
    with open(f"{scratch_dir}/archive/cut.json", "w") as f:
        f.write('{"height":')
    open(f"{scratch_dir}/archive/nothing.json", "w").close()
    got = ingest.ingest_block_archive(spark, f"{scratch_dir}/archive", known, f"{scratch_dir}/out")
    cols = ["height", "tx_index", "txid", "vin", "vout"]
    assert rows(got, *cols) == rows(transactions_from_blocks(blocks, known), *cols)
    aside = spark.read.parquet(f"{scratch_dir}/out/_quarantine")
    found = {(r["path"].rsplit("/")[-1], r["reason"]) for r in aside.collect()}
    assert found == {("cut.json", "malformed"), ("nothing.json", "empty")}


def test_update_stopped_before_its_last_step_loses_nothing(spark, scratch_dir, monkeypatch):
    files, known = read_table(spark, FOLDER, "block_files"), read_known_duplicates(spark, FOLDER)
    early = files.where(F.crc32("path") % 2 == 0)
    incremental.init_cluster_state(ingest.block_transactions(spark, FOLDER), scratch_dir)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(incremental, "write_marker", stop)
        incremental.update_clusters(spark, scratch_dir, early, known)
    got = incremental.update_clusters(spark, scratch_dir, files, known)
    both = read_blocks(spark, FOLDER).unionByName(parse_landings(files))
    scratch = clustering.cluster_transactions(transactions_from_blocks(both, known))
    assert rows(got, "id", "component") == rows(scratch, "id", "component")


def test_flat_layout_shifts_merges_and_drops(spark):
    tx = transactions_from_blocks(chain_blocks(spark), chain_duplicates(spark))
    expected = [{"", "e1", "e2"}, {"a1", "a2", "a3", "a4", "a5"}, {"b2"}, {"c1"}, {"c2"}, {"d1", "m1 | m2"}, {"m1"}]
    assert groups(legacy.legacy_clusters(encode_flat_transactions(tx))) == sorted(expected, key=sorted)
