"""The flat relational transaction row and its decoding.

Relational stores and their readers keep a transaction as one row whose
inputs and outputs are comma-joined text lists.  The layout is lossy:
outputs without an address are left out of the address list, so pairing
the lists by position can shift addresses; decoding flags such rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgergraph.functions import address_label, btc_text, join_list, satoshis_from_text
from ledgergraph.schema import FLAT_COLUMNS


def encode_flat_transactions(transactions: DataFrame) -> DataFrame:
    """Typed transactions to flat rows with comma-joined text lists."""
    vin, vout = F.col("vin"), F.col("vout")
    labels = F.filter(F.transform(vout, lambda o: address_label(o["addresses"])), lambda a: a.isNotNull())
    return transactions.select(
        "txid",
        "height",
        "time",
        "n_tx",
        join_list(F.transform(vin, lambda x: x["coinbase"])).alias("vin_coinbase"),
        join_list(F.transform(vin, lambda x: x["txid"])).alias("vin_txid"),
        join_list(F.transform(vin, lambda x: x["vout"])).alias("vin_vout"),
        join_list(F.transform(vout, lambda o: btc_text(o["value_sat"]))).alias("vout_value"),
        join_list(F.transform(vout, lambda o: o["n"])).alias("vout_n"),
        F.concat(F.lit("["), F.coalesce(F.array_join(labels, ", "), F.lit("")), F.lit("]")).alias(
            "vout_addresses"
        ),
    ).select(*FLAT_COLUMNS)


def _split_list(text, pattern: str = r",\s*"):
    """Split a text list; '' (or null) is the empty list."""
    return F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(text, pattern)
    )


def decode_flat_transactions(flat: DataFrame) -> DataFrame:
    """Flat rows back to typed inputs and outputs, pairing the lists by
    position (shorter lists padded with null) and flagging with ``aligned``
    whether the three output lists had the same length."""
    addresses = F.regexp_replace(F.col("vout_addresses"), r"^\[|\]$", "")
    lists = flat.select(
        "txid", "height", "time", "n_tx", "vin_coinbase",
        _split_list(F.col("vin_txid")).alias("l_txid"),
        _split_list(F.col("vin_vout")).alias("l_vout"),
        _split_list(F.col("vout_n")).alias("l_n"),
        _split_list(F.col("vout_value")).alias("l_value"),
        _split_list(addresses, ", ").alias("l_address"),
    )
    coinbase_only = (F.size("l_txid") == 0) & (F.coalesce(F.col("vin_coinbase"), F.lit("")) != "")
    vin = F.when(
        coinbase_only,
        F.array(
            F.struct(
                F.col("vin_coinbase").alias("coinbase"),
                F.lit(None).cast("string").alias("txid"),
                F.lit(None).cast("bigint").alias("vout"),
            )
        ),
    ).otherwise(
        F.transform(
            F.arrays_zip("l_txid", "l_vout"),
            lambda p: F.struct(
                F.lit(None).cast("string").alias("coinbase"),
                F.when(p["l_txid"] != "", p["l_txid"]).alias("txid"),
                p["l_vout"].try_cast("bigint").alias("vout"),
            ),
        )
    )
    vout = F.transform(
        F.arrays_zip("l_n", "l_value", "l_address"),
        lambda o: F.struct(
            o["l_n"].try_cast("bigint").alias("n"),
            satoshis_from_text(o["l_value"]).alias("value_sat"),
            F.when(o["l_address"] != "", o["l_address"]).alias("address"),
        ),
    )
    aligned = (F.size("l_n") == F.size("l_value")) & (F.size("l_value") == F.size("l_address"))
    return lists.select(
        "txid", "height", "time", "n_tx",
        vin.cast("array<struct<coinbase:string,txid:string,vout:bigint>>").alias("vin"),
        vout.cast("array<struct<n:bigint,value_sat:bigint,address:string>>").alias("vout"),
        aligned.alias("aligned"),
    )


def restore_addresses(flat: DataFrame) -> DataFrame:
    """One row per output of flat rows, with the addresses back at their own outputs.

    The address list leaves out outputs without an address, but not which ones
    these were.  Outputs of value 0 were, as they only carry data.  If more are
    missing, the likeliest are those that no later transaction spends.
    ``settled`` says whether an output's address (or null) can be relied on,
    since nothing but the rule for value 0 decided it: always if no address is
    missing, or as many as there are outputs of value 0."""
    numbers, values = _split_list(F.col("vout_n")), _split_list(F.col("vout_value"))
    lists = flat.select(
        "txid",
        _split_list(F.regexp_replace(F.col("vout_addresses"), r"^\[|\]$", ""), ", ").alias("labels"),
        F.posexplode(F.arrays_zip(numbers.alias("n"), values.alias("value"))).alias("i", "o"),
        F.size(numbers).alias("n_outputs"),
    ).select(
        "txid", "labels", "i",
        F.col("o.n").try_cast("bigint").alias("n"),
        satoshis_from_text(F.col("o.value")).alias("value_sat"),
        F.greatest(F.col("n_outputs") - F.size("labels"), F.lit(0)).alias("missing"),
    )
    pointers = F.arrays_zip(_split_list(F.col("vin_txid")).alias("txid"), _split_list(F.col("vin_vout")).alias("n"))
    spent = flat.select(F.explode(pointers).alias("p")).select(
        F.col("p.txid").alias("txid"), F.col("p.n").try_cast("bigint").alias("n"), F.lit(True).alias("spent")
    ).distinct()
    of_tx = Window.partitionBy("txid")
    before = of_tx.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)

    def n(rule: Column, rows: WindowSpec) -> Column:
        return F.coalesce(F.sum(rule.cast("int")).over(rows), F.lit(0))

    zero, unspent = F.coalesce(F.col("value_sat") == 0, F.lit(False)), F.col("spent").isNull()
    rows = lists.join(spent, ["txid", "n"], "left").withColumn("n_zero", n(zero, of_tx))
    # Outputs surely without address, and those among which the other missing ones are.
    rows = rows.withColumn("sure", zero & (F.col("n_zero") <= F.col("missing"))).withColumn(
        "maybe", F.when(F.col("n_zero") < F.col("missing"), ~zero).otherwise(zero & (F.col("n_zero") > F.col("missing")))
    )
    rows = rows.withColumn("open", F.col("missing") - n(F.col("sure"), of_tx)).withColumn("n_maybe", n(F.col("maybe"), of_tx))
    likely = F.row_number().over(of_tx.orderBy(F.desc("sure"), F.desc("maybe"), unspent.desc(), F.desc("i")))
    rows = rows.withColumn("nameless", likely <= F.col("missing")).withColumn("maybe_before", n(F.col("maybe"), before))
    most = F.least("open", "maybe_before")
    least = F.greatest(F.lit(0), F.col("open") - (F.col("n_maybe") - F.col("maybe_before")))
    forced = F.col("n_maybe") == F.col("open")
    settled = F.col("sure") | forced | (~F.col("maybe") & (most == least))
    place = F.col("i") - n(F.col("nameless"), before)
    return rows.select(
        "txid", "n", "value_sat",
        F.when(~F.col("nameless"), F.get("labels", place.cast("int"))).alias("address"),
        ((F.col("missing") == 0) | settled).alias("settled"),
    )
