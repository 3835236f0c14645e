"""Declared schemas.

The block schema is declared, never inferred: inference over a sample
loses rare fields, and a declared schema lets Spark skip the inference
pass over every file.  Field names keep the node's JSON spelling.
"""

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCRIPT_SIG = _struct(("asm", S), ("hex", S))

VIN = _struct(
    ("coinbase", S),
    ("scriptSig", SCRIPT_SIG),
    ("sequence", L),
    ("txid", S),
    ("vout", L),
    ("txinwitness", T.ArrayType(S)),
)

SCRIPT_PUBKEY = _struct(
    ("addresses", T.ArrayType(S)),
    ("asm", S),
    ("hex", S),
    ("reqSigs", L),
    ("type", S),
)

VOUT = _struct(("n", L), ("scriptPubKey", SCRIPT_PUBKEY), ("value", D))

TX = _struct(
    ("hash", S),
    ("hex", S),
    ("locktime", L),
    ("size", L),
    ("txid", S),
    ("version", L),
    ("vin", T.ArrayType(VIN)),
    ("vout", T.ArrayType(VOUT)),
    ("vsize", L),
    ("weight", L),
)

#: The declared block document, one per landed file.
BLOCK = _struct(
    ("bits", S),
    ("chainwork", S),
    ("confirmations", L),
    ("difficulty", D),
    ("hash", S),
    ("height", L),
    ("mediantime", L),
    ("merkleroot", S),
    ("nTx", L),
    ("nextblockhash", S),
    ("nonce", L),
    ("previousblockhash", S),
    ("size", L),
    ("strippedsize", L),
    ("time", L),
    ("tx", T.ArrayType(TX)),
    ("version", L),
    ("versionHex", S),
    ("weight", L),
)

#: Narrow input pointer kept on a transaction row.
TX_INPUT = T.StructType(
    [T.StructField("coinbase", S), T.StructField("txid", S), T.StructField("vout", L)]
)

#: Narrow output kept on a transaction row; money is exact satoshis.
TX_OUTPUT = T.StructType(
    [
        T.StructField("n", L),
        T.StructField("value_sat", L),
        T.StructField("addresses", T.ArrayType(S)),
    ]
)

#: Output decoded from the flat text layout: one label instead of a list.
FLAT_OUTPUT = T.StructType(
    [T.StructField("n", L), T.StructField("value_sat", L), T.StructField("address", S)]
)

#: Columns of the typed transactions table, in order.
TRANSACTION_COLUMNS = [
    "txid", "raw_txid", "height", "tx_index", "block_hash", "time", "n_tx", "vin", "vout",
]

#: Columns of the inputs table, in order.
INPUT_COLUMNS = ["txid", "input_index", "height", "time", "n_tx", "coinbase", "prev_txid", "prev_n"]

#: Columns of the flat relational transaction row, in order.
FLAT_COLUMNS = [
    "txid", "height", "time", "n_tx", "vin_coinbase", "vin_txid", "vin_vout",
    "vout_value", "vout_n", "vout_addresses",
]

CLUSTERS = T.StructType([T.StructField("id", S), T.StructField("component", S)])
