"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation and never leave the JVM."""

from ledgergraph.functions.ledger import (
    LABEL_SEPARATOR,
    address_label,
    btc_text,
    disambiguated_txid,
    join_list,
    outpoint_key,
    satoshis,
    satoshis_from_text,
)
from ledgergraph.functions.text import (
    classify_lookup_text,
    clean_lookup_text,
    normalize_txid,
    strip_unicode_space,
)

__all__ = [
    "LABEL_SEPARATOR",
    "address_label",
    "btc_text",
    "classify_lookup_text",
    "clean_lookup_text",
    "disambiguated_txid",
    "join_list",
    "normalize_txid",
    "outpoint_key",
    "satoshis",
    "satoshis_from_text",
    "strip_unicode_space",
]
