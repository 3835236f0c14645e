"""Text cleaning and classification of what users type into the explorer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the zero-width characters U+200B to U+200D and U+FEFF.
_SPACE_CLASS = r"[\p{IsWhite_Space}\x{200B}-\x{200D}\x{FEFF}]"
_EDGE_SPACE = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"

# 64 hexadecimal digits: a transaction id.
TXID_PATTERN = r"^[0-9a-fA-F]{64}\z"
# Base58 legacy and script addresses: '1' or '3' then 25 to 34 base58 characters
# (digits and letters except 0, O, I and l).
BASE58_ADDRESS_PATTERN = r"^[13][1-9A-HJ-NP-Za-km-z]{25,34}\z"
# Bech32 segwit addresses: 'bc1' then 11 to 71 characters from 0, 2-9 and the
# lower-case letters except b, i and o.
BECH32_ADDRESS_PATTERN = r"^bc1[02-9ac-hj-np-z]{11,71}\z"


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space and zero-width characters."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def clean_lookup_text(text: Column) -> Column:
    """Explorer input with surrounding white space removed; case is kept, null stays null."""
    return strip_unicode_space(text)


def classify_lookup_text(cleaned: Column) -> Column:
    """'empty', 'txid', 'address' or 'invalid' for cleaned explorer input."""
    return (
        F.when(cleaned.isNull() | (cleaned == ""), F.lit("empty"))
        .when(cleaned.rlike(TXID_PATTERN), F.lit("txid"))
        .when(
            cleaned.rlike(BASE58_ADDRESS_PATTERN) | cleaned.rlike(BECH32_ADDRESS_PATTERN),
            F.lit("address"),
        )
        .otherwise(F.lit("invalid"))
    )


def normalize_txid(txid: Column) -> Column:
    """Txid as analysts' reviews are matched: trimmed and lower-cased."""
    return F.lower(strip_unicode_space(txid))
