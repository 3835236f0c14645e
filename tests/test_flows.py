"""Money flows on hand-made payments, and alerts against a plain recount."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgergraph.operators import flows
from ledgergraph.operators.growth import cluster_growth, dated_links
from ledgergraph.operators.ledger import explode_inputs, explode_outputs, transactions_from_blocks
from ledgergraph.operators.paths import paths_to_root
from ledgergraph.plans.clustering import cluster_transactions
from ledgergraph.plans.ingest import block_transactions, landed_transactions
from ledgergraph.sources.tables import read_known_duplicates, read_table
from ledgergraph.streaming.alerts import alert_stream, watched_outputs
from tests.chain import chain_blocks, chain_duplicates
from tests.conftest import data_dir

TX = (
    "txid string, height bigint, time bigint, n_tx bigint, vin array<struct<coinbase:string,txid:string,vout:bigint>>, "
    "vout array<struct<n:bigint,value_sat:bigint,addresses:array<string>>>"
)


def payments(spark, *rows):
    """Made-up transactions: (txid, [(txid, n) spent], [values paid])."""
    return spark.createDataFrame(
        [
            (t, h, 0, 1, [(None, *i) for i in ins] or [("04ff", None, None)], [(n, v, [f"{t}{n}"]) for n, v in enumerate(outs)])
            for h, (t, ins, outs) in enumerate(rows)
        ],
        TX,
    )


def test_paths_of_any_length_and_circles(spark):
    chain = [(i, i - 1 if i else None, 1) for i in range(100)]
    circle = [(200, 201, 1), (201, 200, 1), (202, 200, 1)]
    got = paths_to_root(spark.createDataFrame(chain + circle, "id bigint, up bigint, amount bigint")).collect()
    assert sorted((r["id"], r["root"], r["n_nodes"], r["total"]) for r in got) == [
        (i, 0, i + 1, i + 1) for i in range(100)
    ]


def test_trace_carries_numbers_instead_of_txids(spark, scratch_dir):
    tx = payments(spark, ("mix", [], [9, 8]), ("a", [("mix", 0)], [9]), ("b", [("a", 0), ("mix", 1)], [17]))
    sources = tx.where("txid = 'mix'").select("txid")
    got = flows.trace_outputs(tx, explode_inputs(tx), explode_outputs(tx), sources, f"{scratch_dir}/trace").collect()
    assert {(r["txid"], r["n"], r["hops"]) for r in got} == {("mix", 0, 0), ("mix", 1, 0), ("a", 0, 1), ("b", 0, 1)}
    for table in ("parents", "joins", "reached-1"):
        assert {kind for _, kind in spark.read.parquet(f"{scratch_dir}/trace/{table}").dtypes} == {"bigint"}


def test_hops_take_the_shortest_way_and_start_again_at_a_mixer(spark):
    tx = payments(
        spark, ("cb", [], [9]), ("mix", [("cb", 0)], [3, 3, 3]), ("a", [("mix", 0)], [3]), ("b", [("a", 0)], [3]),
        ("join", [("b", 0), ("mix", 1)], [6]), ("end", [("join", 0), ("join", 0)], [6]),
        ("mix2", [("end", 0)], [6]), ("out", [("mix2", 0), ("gone", 0)], [6]),
    )
    sources = spark.createDataFrame([("mix",), ("mix2",)], "txid string")
    got = flows.trace_outputs(tx, explode_inputs(tx), explode_outputs(tx), sources).collect()
    assert {(r["txid"], r["n"]): (r["hops"], r["is_spent"]) for r in got} == {
        ("mix", 0): (0, True), ("mix", 1): (0, True), ("mix", 2): (0, False), ("a", 0): (1, True), ("b", 0): (2, True),
        ("join", 0): (1, True), ("end", 0): (2, True), ("mix2", 0): (0, True), ("out", 0): (1, False),
    }


def test_peel_chain_follows_the_larger_output(spark):
    tx = payments(
        spark, ("cb", [], [100]), ("p1", [("cb", 0)], [10, 90]), ("p2", [("p1", 1)], [45, 45]), ("p3", [("p2", 0)], [40, 5]),
        ("side", [("p1", 0)], [4, 6]), ("rival", [("p1", 1)], [80, 10]), ("stop", [("p3", 0)], [40]),
    )
    assert [tuple(r) for r in flows.peel_chains(tx).collect()] == [("p1", "p3", 3, 1, 3, 60, 40)]


def test_balances_count_an_output_once(spark):
    tx = payments(spark, ("cb", [], [7, 5]), ("x", [("cb", 0), ("cb", 0), ("cb", 1)], [12]))
    clusters = spark.createDataFrame([("cb0", "cb0"), ("cb1", "cb0")], "id string, component string")
    got = flows.cluster_balances(explode_outputs(tx), explode_inputs(tx), clusters).collect()
    assert [tuple(r) for r in got] == [("cb0", 2, 12, 12, 0)]


def test_growth_equals_clustering_each_prefix(spark):
    tx = transactions_from_blocks(chain_blocks(spark), chain_duplicates(spark))
    ends = [0, 1, 3, 5, 12]
    got = cluster_growth(dated_links(explode_inputs(tx), explode_outputs(tx)), ends).collect()
    expected = []
    for end in ends:
        sizes = [r["count"] for r in cluster_transactions(tx.where(F.col("height") <= end)).groupBy("component").count().collect()]
        expected.append((end, sum(sizes), len(sizes), max(sizes, default=0)))
    assert sorted(map(tuple, got)) == expected


def test_alerts_do_not_depend_on_landing_order_or_restarts(spark, scratch_dir):
    folder = data_dir("odd")
    files, known = read_table(spark, folder, "block_files"), read_known_duplicates(spark, folder)
    landed, stored = landed_transactions(spark, folder).collect(), block_transactions(spark, folder)
    outputs = {
        (r["txid"], r["n"]): (r["address"], r["value_sat"])
        for df in (stored, landed_transactions(spark, folder))
        for r in explode_outputs(df).collect()
    }
    # Every second address is watched.
    names = sorted({a for a, _ in outputs.values() if a})[::2]
    expected = {}
    for t in landed:
        for point in {(i["txid"], i["vout"]) for i in t["vin"] if i["coinbase"] is None}:
            address, value = outputs.get(point, (None, 0))
            if address in set(names):
                key = (t["txid"], address, t["height"])
                expected[key] = expected.get(key, 0) + value
    assert expected
    watched = spark.createDataFrame([(a,) for a in names], "address string")
    newest_first = files.withColumn("part", F.ntile(3).over(Window.orderBy(F.desc("landed_at"))))
    for part in (1, 2, 3, 1):  # the last landings come again
        newest_first.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        got = alert_stream(
            spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", known, watched,
            watched_outputs(stored, watched),
        )
    assert {(r["txid"], r["address"], r["height"]): r["spent_sat"] for r in got.collect()} == expected
