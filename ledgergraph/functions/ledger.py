"""Ledger column functions: labels, money and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator between the members of a multisig output's label.
LABEL_SEPARATOR = " | "

SATS_PER_BTC = 100_000_000


def address_label(addresses: Column) -> Column:
    """One label per output: the sole address, or the non-null members joined
    by `` | `` in their given order; null when no address remains."""
    present = F.filter(addresses, lambda a: a.isNotNull())
    return F.when(F.size(present) > 0, F.array_join(present, LABEL_SEPARATOR))


def satoshis(btc: Column) -> Column:
    """Exact satoshis from a BTC amount (double or decimal).

    The double goes through a decimal first, so 0.29 BTC is 29000000 and not
    the 28999999 that truncating ``0.29 * 1e8`` gives."""
    return F.round(btc.cast("decimal(38,12)") * F.lit(SATS_PER_BTC), 0).cast("bigint")


def satoshis_from_text(text: Column) -> Column:
    """Exact satoshis from decimal text such as ``0.5`` or ``1.0E-8``;
    null for empty or unparsable text."""
    amount = F.when(F.trim(text) != "", text.try_cast("decimal(38,18)"))
    return F.round(amount * F.lit(SATS_PER_BTC), 0).cast("bigint")


def btc_text(value_sat: Column) -> Column:
    """BTC amount with exactly eight decimals and no exponent (1 -> 0.00000001)."""
    whole = F.abs(value_sat) / F.lit(SATS_PER_BTC)
    frac = F.abs(value_sat) % F.lit(SATS_PER_BTC)
    text = F.concat(
        F.floor(whole).cast("string"), F.lit("."), F.lpad(frac.cast("string"), 8, "0")
    )
    return F.when(value_sat < 0, F.concat(F.lit("-"), text)).otherwise(text)


def outpoint_key(txid: Column, n: Column) -> Column:
    """Display key ``<txid>-<n>``; null when either part is null."""
    return F.concat(txid, F.lit("-"), n.cast("string"))


def disambiguated_txid(raw_txid: Column, height: Column, listed: Column) -> Column:
    """``raw_txid-height`` for a listed duplicate txid, else ``raw_txid``."""
    return F.when(listed, F.concat(raw_txid, F.lit("-"), height.cast("string"))).otherwise(
        raw_txid
    )


def join_list(values: Column, sep: str = ",") -> Column:
    """Join an array as text, skipping null elements; an empty array gives ''."""
    return F.coalesce(F.array_join(values.cast("array<string>"), sep), F.lit(""))
