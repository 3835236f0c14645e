from pyspark.sql import functions as F

from ledgergraph.functions import (
    address_label,
    btc_text,
    classify_lookup_text,
    clean_lookup_text,
    satoshis,
    satoshis_from_text,
)
from ledgergraph.sources.landing import landing_reason


def test_exact_satoshis_and_text(spark):
    df = spark.createDataFrame([(0.00000001,), (0.29,), (20999999.97690001,), (None,)], "v double")
    out = df.select(satoshis(F.col("v")).alias("s")).select("s", btc_text(F.col("s")).alias("t")).collect()
    assert [r["s"] for r in out] == [1, 29000000, 2099999997690001, None]
    assert [r["t"] for r in out] == ["0.00000001", "0.29000000", "20999999.97690001", None]
    texts = spark.createDataFrame([("0.5",), ("1.0E-8",), ("",), ("x",)], "t string")
    assert [r[0] for r in texts.select(satoshis_from_text(F.col("t"))).collect()] == [50000000, 1, None, None]


def test_address_label(spark):
    df = spark.createDataFrame(
        [(["a"],), (["m2", None, "m1"],), ([],), (None,), ([None],)], "a array<string>"
    )
    got = [r[0] for r in df.select(address_label(F.col("a"))).collect()]
    assert got == ["a", "m2 | m1", None, None, None]


def test_landing_reasons(spark):
    # Made-up landing bodies: valid, batch of two, truncated, blank, array, trailing junk.
    bodies = [
        ('{\n "height": 1,\n "tx": [{"txid": "a}{b"}]\n}', None),
        ('{"height": 1}\n{"height": 2}\n', "multiple_documents"),
        ('{"height": 1, "tx": [', "malformed"),
        ("", "empty"),
        (" \n\t ", "empty"),
        ("[1, 2]", "malformed"),
        ('{"height": 1} x', "malformed"),
    ]
    df = spark.createDataFrame([(b,) for b, _ in bodies], "body string")
    got = [r[0] for r in df.select(landing_reason(F.col("body"))).collect()]
    assert got == [r for _, r in bodies]


def test_cleaning_and_kinds(spark):
    addr = "1BoatSLRHtKNngkdXEeobR76b53LETtpyT"
    # Made-up explorer inputs with white space, zero-width characters and junk.
    rows = [
        (f"  {addr} \t",), (f"{addr}​",), (None,), ("",), ("a" * 64,),
        ("bc1qw508d6qejxtdg4y5r3zarvary0c5xw7kv8f3t4",), ("x' OR '1'='1",), (addr.lower(),),
    ]
    df = spark.createDataFrame(rows, "t string").select(clean_lookup_text(F.col("t")).alias("c"))
    out = df.select("c", classify_lookup_text(F.col("c")).alias("k")).collect()
    assert [r["c"] for r in out[:2]] == [addr, addr]
    assert [r["k"] for r in out] == ["address", "address", "empty", "empty", "txid", "address", "invalid", "invalid"]
