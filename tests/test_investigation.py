"""Explanations, merges, fragile links, undone blocks and the ledger's audit, against plain recounts."""

import random
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from ledgergraph.operators.audit import ledger_problems
from ledgergraph.operators.explanations import shortest_links
from ledgergraph.operators.merging import fragile_events, merges
from ledgergraph.plans import clustering, incremental, ingest, investigation
from ledgergraph.sources.tables import read_known_duplicates, read_table
from tests.conftest import data_dir
from tests.test_flows import payments

FOLDER = data_dir("odd")


def groups_of(addresses, payments_):
    """Sets of addresses that the payments hold together, found by flooding."""
    linked = defaultdict(set)
    for members in payments_:
        for a in members:
            linked[a] |= set(members)
    left, found = set(addresses), []
    while left:
        group, queue = set(), [left.pop()]
        while queue:
            a = queue.pop()
            if a not in group:
                group.add(a)
                queue += linked[a]
        left -= group
        found.append(group)
    return found


def random_payments(seed, n_payments=60, n_addresses=70):
    """Made-up payments in chain order: (height, place, txid, addresses spent from)."""
    rng = random.Random(seed)
    return [
        (i // 4, i % 4, f"t{i}", sorted(rng.sample([f"a{n:02}" for n in range(n_addresses)], rng.choice([1, 2, 2, 2, 3, 5]))))
        for i in range(n_payments)
    ]


def links(spark, made):
    rows = [(t, h, p, a, m[0]) for h, p, t, m in made for a in m[1:]]
    return spark.createDataFrame(rows, "event string, at bigint, position bigint, src string, dst string").repartition(3)


@pytest.mark.parametrize("most", [4, 50_000])
def test_merges_equal_joining_one_by_one(spark, most):
    made, expected, seen = random_payments(1), set(), []
    addresses = {a for *_, m in made for a in m}
    for h, p, t, members in made:
        joined = sorted((len(g) for g in groups_of(addresses, seen) if g & set(members)), reverse=True)
        if len(joined) > 1:
            expected.add((t, h, p, len(joined), joined[1], sum(joined)))
        seen.append(members)
    got = merges(links(spark, made), most).collect()
    assert {(r["event"], r["at"], r["position"], r["n_merged"], r["second_size"], r["n_addresses"]) for r in got} == expected


@pytest.mark.parametrize("most", [4, 50_000])
def test_fragile_payments_equal_leaving_each_out(spark, most):
    made, expected = random_payments(2, 50), set()
    addresses = {a for *_, m in made for a in m}
    for h, p, t, members in made:
        parts = groups_of(addresses, [m for *_, other, m in made if other != t])
        sizes = sorted((len(g) for g in parts if g & set(members)), reverse=True)
        if len(sizes) > 1:
            expected.add((t, len(sizes), sizes[0], sizes[1], sum(sizes)))
    got = fragile_events(links(spark, made), most).collect()
    assert {(r["event"], r["n_parts"], r["largest_part"], r["second_part"], r["n_addresses"]) for r in got} == expected
    assert merges(links(spark, []), most).collect() == fragile_events(links(spark, []), most).collect() == []


def test_explanations_are_shortest_chains(spark):
    made = random_payments(3, 45)
    members = {t: set(m) for *_, t, m in made if len(m) > 1}
    rng, names = random.Random(4), [f"a{n:02}" for n in range(70)]
    # Many pairs share a00; of the others some share no address with any pair.
    pairs = {("a00", n) for n in names[::3]} | {(n, "a00") for n in names[1::9]} | {tuple(rng.sample(names[:20], 2)) for _ in range(9)}
    pairs |= {(names[i], names[i + 1]) for i in range(21, 69, 2)} | {("a05", "a05"), ("a05", None), ("unknown", "a07")}

    def distance(a, b):
        far, queue = {a: 0}, deque([a])
        while queue:
            at = queue.popleft()
            for nxt in {n for m in members.values() if at in m for n in m} - set(far):
                far[nxt] = far[at] + 1
                queue.append(nxt)
        return far.get(b)

    spent = spark.createDataFrame([(t, a) for t, m in members.items() for a in m], "txid string, address string")
    asked = spark.createDataFrame(sorted(pairs, key=str) * 2, "address_a string, address_b string")
    chains = defaultdict(list)
    for r in shortest_links(spent, asked).collect():
        chains[r["address_a"], r["address_b"]].append(r)
    assert {k: len(v) for k, v in chains.items()} == {(a, b): d for a, b in pairs if b and (d := distance(a, b))}
    for (a, b), steps in chains.items():
        steps.sort(key=lambda r: r["step"])
        assert [r["step"] for r in steps] == list(range(1, len(steps) + 1))
        assert [a, *(r["to_address"] for r in steps)] == [*(r["from_address"] for r in steps), b]
        assert all({r["from_address"], r["to_address"]} <= members[r["txid"]] for r in steps)


def test_undone_blocks_leave_the_other_blocks_clusters(spark, scratch_dir):
    got = incremental.undo_replaced_blocks(spark, FOLDER, state_root=scratch_dir)
    state, cols = incremental.ClusterState(scratch_dir), ["id", "component"]

    def rows(df):
        return sorted(map(tuple, df.select(*cols).collect()))

    after, left = rows(got), state.transactions(spark)
    landed = ingest.landed_transactions(spark, FOLDER).agg(F.min("height"), F.max("height")).first()
    first = (sum(landed) + 1) // 2
    stored = ingest.block_transactions(spark, FOLDER).unionByName(ingest.landed_transactions(spark, FOLDER))
    expected = stored.where(F.col("height") < first).dropDuplicates(["block_hash", "height", "tx_index"])
    assert left.count() == expected.count() < stored.count()
    assert after == rows(clustering.cluster_transactions(expected))
    assert rows(incremental.undo_blocks(spark, scratch_dir, first)) == after
    # Landing the same blocks again gives back the clusters of the start.
    files, known = read_table(spark, FOLDER, "block_files"), read_known_duplicates(spark, FOLDER)
    again = rows(incremental.update_clusters(spark, scratch_dir, files, known))
    assert again == rows(clustering.cluster_transactions(state.transactions(spark))) != after
    assert state.transactions(spark).count() == stored.dropDuplicates(["block_hash", "height", "tx_index"]).count()
    # Half-way down, clusters split and inputs lose the outputs that they spent.
    middle = rows(incremental.undo_blocks(spark, scratch_dir, first // 2))
    assert middle == rows(clustering.cluster_transactions(stored.where(F.col("height") < first // 2)))


def test_audit_names_each_problem(spark):
    tx = payments(
        spark, ("cb", [], [10, 20, 30]), ("fine", [("cb", 0)], [9]), ("again", [("cb", 0), ("cb", 1)], [1]),
        ("twice", [("cb", 2), ("cb", 2)], [60]), ("gone", [("never", 0), ("fine", 7)], [99]), ("early", [("early", 0), ("late", 0)], [5]),
        ("late", [("fine", 0)], [5]), ("listed", [("dup", 0), ("late", 0)], [500]), ("rich", [("listed", 0)], [501]),
    ).withColumn("tx_index", F.lit(0))
    known = spark.createDataFrame([("dup", "made up")], "txid string, reason string")
    got = {(r["txid"], r["problem"]): (r["n_pointers"], r["excess_sat"]) for r in ledger_problems(tx, known).collect()}
    assert got == {
        ("again", "double_spend"): (1, None), ("twice", "repeated_input"): (1, None), ("twice", "overspent"): (1, 30),
        ("gone", "missing_output"): (2, None), ("early", "too_early"): (2, None), ("listed", "double_spend"): (1, None),
        ("rich", "overspent"): (1, 1),
    }


def test_jobs_keep_their_laws(spark):
    sizes = Counter(r["component"] for r in clustering.cluster_addresses(spark, FOLDER).collect())
    history = investigation.cluster_merge_history(spark, FOLDER).collect()
    merged, largest = Counter(), Counter()
    for r in history:
        merged[r["component"]] += r["n_merged"] - 1
        largest[r["component"]] = max(largest[r["component"]], r["n_addresses"])
    assert merged == {c: n - 1 for c, n in sizes.items() if n > 1} and largest == {c: n for c, n in sizes.items() if n > 1}
    for r in investigation.fragile_cluster_links(spark, FOLDER).collect():
        assert r["n_addresses"] == sizes[r["component"]] and 1 <= r["second_part"] <= r["largest_part"]
        assert (r["largest_part"] + r["second_part"] == r["n_addresses"]) == (r["n_parts"] == 2)
