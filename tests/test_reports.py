"""Reports and slices over the hand-made chain, whose results are known."""

import datetime

import pytest

from ledgergraph.plans import  flat, ledger, reports
from tests.chain import CHAIN, EXPECTED_CLUSTERS, chain_blocks, chain_duplicates

# Three owners pool their coins and get equal amounts back; then one owner does the same alone.
MIXES = [
    (13, "cb13", ["cb"], ["g1", "g2", "g3", "h", "h", "h"]),
    (14, "mix", [("cb13", 0), ("cb13", 1), ("cb13", 2)], ["x1", "x2", "x3"]),
    (15, "alone", [("cb13", 3), ("cb13", 4), ("cb13", 5)], ["y1", "y2", "y3"]),
]
LANDED = [(20, "cb20", ["cb"], ["z", None])]
REQUESTS = [(1, "a1"), (2, "a1 "), (3, "a2"), (4, ""), (5, None), (5, None)]
FILES = "path string, landed_at timestamp, size_bytes bigint, body string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("chain"))
    day = datetime.datetime(2019, 7, 1, 12)
    body = chain_blocks(spark, LANDED).toJSON().first()
    tables = {
        "blocks": chain_blocks(spark, CHAIN + MIXES),
        "known_duplicates": chain_duplicates(spark),
        "block_files": spark.createDataFrame([("blocks/block20.json", day, len(body), body)], FILES),
        "lookup_requests": spark.createDataFrame(
            [(i, day, day, a, "s") for i, a in REQUESTS],
            "request_id bigint, requested_at timestamp, logged_at timestamp, input_addr string, session_id string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


ADDRESSES = {a for c in EXPECTED_CLUSTERS for a in c} | {"g1", "g2", "g3", "h"}


def test_views_answer_sql(spark, folder):
    assert {r["id"] for r in ledger.register_views(spark, folder).collect()} == ADDRESSES
    assert spark.sql("SELECT count(*) FROM clusters WHERE component = 'a1'").first()[0] == 5


def test_histogram_extent_and_first_rows(spark, folder):
    # Sizes: 5, 3, 2, 2, 2 and four times 1.
    assert tuple(reports.histogram_extent(spark, folder).first()) == (5, 4)
    few, all_ = (reports.first_cluster_rows(spark, folder, n).collect() for n in (4, 100))
    assert len(few) == 4 and {r["id"] for r in few} < {r["id"] for r in all_} == ADDRESSES
    got = {r["quantile"]: r["size"] for r in reports.approx_cluster_size_quantiles(spark, folder).collect()}
    assert got == {0.5: 2, 0.9: 5, 0.99: 5, 0.999: 5}


def test_bounded_slice_and_reloaded_rows(spark, folder):
    def txids(df):
        return sorted(r["txid"] for r in df.collect())

    assert txids(flat.bounded_transactions(spark, folder, max_rows=4)) == ["cb0", "cb2", "coffee", "dinner"]
    assert txids(flat.bounded_transactions(spark, folder, max_height=1)) == ["cb0", "coffee", "dinner"]
    loaded = {r["txid"]: r for r in flat.load_flat_transactions(spark, folder).collect()}
    assert len(loaded) == len(CHAIN + MIXES + LANDED)
    assert [(o["n"], o["value_sat"], o["address"]) for o in loaded["cb20"]["vout"]] == [(0, 10**8, "z"), (1, 10**8, None)]
    assert [(i["txid"], i["vout"]) for i in loaded["mix"]["vin"]] == [("cb13", 0), ("cb13", 1), ("cb13", 2)]
