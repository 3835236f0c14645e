"""A hand-made chain that exercises every edge case of input resolution.

All txids and addresses are made up for the tests.  ``t:n`` spends output
``n`` of ``t``; every output is worth 1 BTC."""

from pyspark.sql import SparkSession

from ledgergraph.schema import BLOCK

DUP = "dup0"

# height, txid, inputs ('cb' or (txid, n)), outputs (None, address or [members])
CHAIN = [
    (0, "cb0", ["cb"], ["a1", "a2", "a3", "a4", "a2", "a5", "idle"]),
    (1, "coffee", [("cb0", 0), ("cb0", 1), ("cb0", 2), ("cb0", 3)], ["z"]),
    (1, "dinner", [("cb0", 4), ("cb0", 5)], ["z"]),
    (2, "cb2", ["cb"], [None, "b1", "b2"]),
    (3, "shift", [("cb2", 1), ("cb2", 2)], ["z"]),
    (4, "cb4", ["cb"], ["c1", "c2", ["m1", "m2"], "m1", "d1"]),
    (5, "partial", [("cb4", 0), ("cb4", 1), ("gone", 0)], ["z"]),
    (5, "multi", [("cb4", 2), ("cb4", 4)], ["z"]),
    (5, "solo", [("cb4", 3)], ["z"]),
    (6, "cb6", ["cb"], [None]),
    (7, "cb7", ["cb"], [None]),
    (8, "cb8", ["cb"], ["e1", "e2"]),
    (9, "bare1", [("cb6", 0), ("cb8", 0)], ["z"]),
    (9, "bare2", [("cb7", 0), ("cb8", 1)], ["z"]),
    (10, DUP, ["cb"], ["f1"]),
    (11, DUP, ["cb"], ["f1"]),
    (12, "late", [(DUP, 0)], ["z"]),
]

EXPECTED_CLUSTERS = [
    {"a1", "a2", "a3", "a4", "a5"},
    {"b1", "b2"},
    {"c1", "c2"},
    {"d1", "m1 | m2"},
    {"m1"},
    {"e1"},
    {"e2"},
]


def _vin(spec):
    if spec == "cb":
        return {"coinbase": "04ff", "txid": None, "vout": None}
    return {"coinbase": None, "txid": spec[0], "vout": spec[1]}


def _vout(n, spec):
    addresses = None if spec is None else ([spec] if isinstance(spec, str) else list(spec))
    kind = "multisig" if isinstance(spec, list) else "pubkeyhash"
    return {"n": n, "value": 1.0, "scriptPubKey": {"addresses": addresses, "type": kind}}


def chain_blocks(spark: SparkSession, chain=CHAIN):
    by_height = {}
    for height, txid, ins, outs in chain:
        tx = {"txid": txid, "vin": [_vin(i) for i in ins], "vout": [_vout(n, o) for n, o in enumerate(outs)]}
        by_height.setdefault(height, []).append(tx)
    rows = [
        {"hash": f"h{h}", "height": h, "time": 1_300_000_000 + h, "nTx": len(txs), "tx": txs}
        for h, txs in sorted(by_height.items())
    ]
    return spark.createDataFrame(rows, BLOCK)


def chain_duplicates(spark: SparkSession):
    return spark.createDataFrame([(DUP, "made-up duplicate")], "txid string, reason string")


def groups(clusters):
    by = {}
    for r in clusters.collect():
        by.setdefault(r["component"], set()).add(r["id"])
    for comp, members in by.items():
        assert comp == min(members)
    return sorted(by.values(), key=lambda s: sorted(s))
