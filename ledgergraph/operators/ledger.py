"""From block documents to transactions, inputs, outputs and resolved inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgergraph.functions import address_label, disambiguated_txid, satoshis
from ledgergraph.operators.joins import broadcast_if_small
from ledgergraph.schema import TRANSACTION_COLUMNS

#: Most duplicated (hash, height) keys that are broadcast when removing copies.
DUPLICATE_KEYS_BROADCAST_ROWS = 2_000_000


def non_empty_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks that carry transactions; header-only rows (null or empty ``tx``) go."""
    return blocks.where(F.size("tx") > 0)


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """Non-empty blocks with rows equal in ``hash`` and ``height`` kept once.

    Copies are rare (the same file landed twice), so only the rows whose key
    repeats are shuffled to drop copies; the rest stream through.  The
    repeated keys are counted before they are broadcast."""
    blocks = non_empty_blocks(blocks)
    dup_keys = (
        blocks.groupBy("hash", "height").count().where(F.col("count") > 1).drop("count")
    )
    dup_keys = broadcast_if_small(dup_keys, DUPLICATE_KEYS_BROADCAST_ROWS)
    single = blocks.join(dup_keys, ["hash", "height"], "left_anti")
    repeated = blocks.join(dup_keys, ["hash", "height"], "left_semi").dropDuplicates(
        ["hash", "height"]
    )
    return single.unionByName(repeated)


def distinct_transactions(projected: DataFrame) -> DataFrame:
    """Projected transactions with blocks equal in hash and height kept once.

    Every copy of a block has one first transaction, so these alone show
    which blocks repeat; only the repeated ones are shuffled."""
    key = ["block_hash", "height"]
    copies = projected.where("tx_index = 0").groupBy(*key).count().where("count > 1").drop("count")
    copies = broadcast_if_small(copies, DUPLICATE_KEYS_BROADCAST_ROWS)
    repeated = projected.join(copies, key, "left_semi").dropDuplicates([*key, "tx_index"])
    return projected.join(copies, key, "left_anti").unionByName(repeated)


def select_block_range(
    blocks: DataFrame, start: int = 0, end: int | None = None, delay: int = 0
) -> DataFrame:
    """Blocks from height ``start`` to ``end`` (the chain tip by default) less
    ``delay``: the newest blocks may still be replaced by others."""
    if end is None:
        end = blocks.agg(F.max("height")).first()[0] or 0
    return blocks.where(F.col("height").between(start, end - delay))


def explode_transactions(blocks: DataFrame) -> DataFrame:
    """One row per transaction with the block fields repeated and ``tx_index``,
    its zero-based position in the block; null or empty ``tx`` gives no rows."""
    block_cols = [c for c in blocks.columns if c != "tx"]
    return blocks.select(*block_cols, F.posexplode("tx").alias("tx_index", "tx")).withColumn(
        "tx_index", F.col("tx_index").cast("bigint")
    )


def project_transactions(exploded: DataFrame) -> DataFrame:
    """The narrow typed transaction row: pointers of the inputs, exact
    satoshis and addresses of the outputs, scripts and hex dropped."""
    vin = F.transform(
        F.coalesce(F.col("tx.vin"), F.array()),
        lambda x: F.struct(
            x["coinbase"].alias("coinbase"), x["txid"].alias("txid"), x["vout"].alias("vout")
        ),
    )
    vout = F.transform(
        F.coalesce(F.col("tx.vout"), F.array()),
        lambda x: F.struct(
            x["n"].alias("n"),
            satoshis(x["value"]).alias("value_sat"),
            x["scriptPubKey"]["addresses"].alias("addresses"),
        ),
    )
    return exploded.select(
        F.col("tx.txid").alias("raw_txid"),
        "height",
        "tx_index",
        F.col("hash").alias("block_hash"),
        "time",
        F.col("nTx").alias("n_tx"),
        vin.cast("array<struct<coinbase:string,txid:string,vout:bigint>>").alias("vin"),
        vout.cast("array<struct<n:bigint,value_sat:bigint,addresses:array<string>>>").alias(
            "vout"
        ),
    )


def disambiguate_txids(projected: DataFrame, known_duplicates: DataFrame) -> DataFrame:
    """Add ``txid``: the raw id with ``-<height>`` appended for every occurrence
    of a listed duplicate txid.  Input pointers are left untouched, so outputs
    of a renamed transaction can never be resolved: that keeps the
    input-to-output join free of fan-out."""
    listed = known_duplicates.select(F.col("txid").alias("__listed")).distinct()
    listed = broadcast_if_small(listed)
    joined = projected.join(listed, projected["raw_txid"] == listed["__listed"], "left")
    return joined.withColumn(
        "txid",
        disambiguated_txid(F.col("raw_txid"), F.col("height"), F.col("__listed").isNotNull()),
    ).drop("__listed")


def transactions_from_blocks(blocks: DataFrame, known_duplicates: DataFrame) -> DataFrame:
    """The typed transactions table: one row per transaction of each distinct,
    non-empty block, with listed duplicate txids disambiguated."""
    projected = project_transactions(explode_transactions(distinct_blocks(blocks)))
    return disambiguate_txids(projected, known_duplicates).select(*TRANSACTION_COLUMNS)


def explode_inputs(transactions: DataFrame) -> DataFrame:
    """One row per input: its position, block height, time and transaction
    count, and the pointer ``(prev_txid, prev_n)`` to the output it spends."""
    return transactions.select(
        "txid", "height", "time", "n_tx", F.posexplode("vin").alias("input_index", "vin")
    ).select(
        "txid",
        F.col("input_index").cast("bigint").alias("input_index"),
        "height",
        "time",
        "n_tx",
        F.col("vin.coinbase").alias("coinbase"),
        F.col("vin.txid").alias("prev_txid"),
        F.col("vin.vout").alias("prev_n"),
    )


def explode_outputs(transactions: DataFrame) -> DataFrame:
    """One row per output: index, height, exact value and address label."""
    return transactions.select("txid", "height", F.explode("vout").alias("o")).select(
        "txid",
        F.col("o.n").alias("n"),
        "height",
        F.col("o.value_sat").alias("value_sat"),
        address_label(F.col("o.addresses")).alias("address"),
    )


RESOLVED_COLUMNS = [
    "txid", "input_index", "height", "time", "n_tx", "coinbase", "prev_txid", "prev_n",
    "value_sat", "address", "status",
]


def resolve_inputs(inputs: DataFrame, outputs: DataFrame, dated: bool = False) -> DataFrame:
    """Attach to every input the value and address of the output it spends,
    with ``status`` 'coinbase', 'missing', 'no_address' or 'resolved'.
    If ``dated``, ``since`` is the height from which on both the input and the
    output it spends exist.

    Coinbase inputs carry no pointer and are routed around the join: all of
    them would otherwise share one null key and land in a single task.  The
    outpoint is near-unique on both sides, so the join itself is balanced."""
    is_coinbase = F.col("coinbase").isNotNull() | F.col("prev_txid").isNull()
    coinbase = inputs.where(is_coinbase).select(
        *inputs.columns,
        F.lit(None).cast("bigint").alias("value_sat"),
        F.lit(None).cast("string").alias("address"),
        F.lit("coinbase").alias("status"),
        *([F.col("height").alias("since")] if dated else []),
    )
    spending = inputs.where(~is_coinbase)
    outs = outputs.select(
        F.col("txid").alias("__out_txid"),
        F.col("n").alias("__out_n"),
        "value_sat",
        "address",
        *([F.col("height").alias("__out_height")] if dated else []),
    )
    joined = spending.join(
        outs,
        (spending["prev_txid"] == outs["__out_txid"]) & (spending["prev_n"] == outs["__out_n"]),
        "left",
    )
    status = (
        F.when(F.col("__out_txid").isNull(), F.lit("missing"))
        .when(F.col("address").isNull(), F.lit("no_address"))
        .otherwise(F.lit("resolved"))
    )
    since = [F.greatest("height", "__out_height").alias("since")] if dated else []
    resolved = joined.select(*inputs.columns, "value_sat", "address", status.alias("status"), *since)
    return coinbase.unionByName(resolved).select(*RESOLVED_COLUMNS, *(["since"] if dated else []))


def duplicate_values(transactions: DataFrame, key: str = "txid") -> DataFrame:
    """Values of ``key`` occurring in more than one row, with their row count
    ``n``; an empty result means the key is unique."""
    return (
        transactions.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


class DuplicateTxidError(RuntimeError):
    """A transaction id occurs more than once where it must be unique."""


def assert_unique_txids(transactions: DataFrame, key: str = "txid") -> None:
    """Raise :class:`DuplicateTxidError` when ``key`` repeats."""
    sample = duplicate_values(transactions, key).limit(5).collect()
    if sample:
        shown = ", ".join(f"{r['value']} x{r['n']}" for r in sample)
        raise DuplicateTxidError(f"{key} is not unique: {shown}")
