"""Personal data, token counts, packing and license notices against plain re-statements."""

import os
import random
import re
import time
import zlib
from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgergraph.llm import licenses, packing, pii, tokens
from tests.llm.corpus import DOCS, documents, prose

ODD_TEXTS = {
    1: None,
    2: "",
    3: " ",
    4: "a  b\n\n\nc \n d\t e ",
    5: "it's é\x1c x<|endoftext|>y <|startoftext|> z",
    6: "Ünï ́cöde 東京 都 1234567 \r\n",
    7: "x" * 70_000,
    8: "9" * 70_000,
    9: prose(9, 6000),
    10: prose(9, 6000),
}


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def library_ids(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN_PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
                or kind == "phone" and 10 <= len(digits) <= 15
            ):
                yield kind, m.start(), m.end()


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    # Made-up pieces of addresses and numbers, thrown together at random.
    pieces = ["a.b", "@", "x-1.org", ".", "+", "1", "44", "255", "256", "4111 1111 1111 1111", "-", " ", "(", ")", "é"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(25)))
        found = {(s["kind"], s["start"], s["end"]) for s in pii.find_spans(text) if s["kind"] != "iban"}
        assert found == set(plain_spans(text)), text


def test_checksums_context_and_redaction():
    # Published example numbers, not real accounts.
    text = "bank account GB82 WEST 1234 5698 7654 32, card 4111-1111-1111-1111"
    iban, card = pii.find_spans(text)
    assert (iban["kind"], card["kind"]) == ("iban", "card") and iban["score"] > pii.CHECKED_SCORE["iban"]
    assert pii.redact_text(text) == "bank account <IBAN>, card <CARD>"
    assert pii.find_spans(text.replace("32,", "33,").replace("1111", "1112")) == []


@pytest.mark.parametrize(
    "text, expected",
    [
        # Published example numbers, not real accounts; XX stands for a country without a known length.
        ("DE89 3704 0044 0532 0130 00 BIC COBADEFF", "<IBAN> BIC COBADEFF"),
        ("DE89370400440532013000 EUR 250", "<IBAN> EUR 250"),
        ("REF AB12 DE89 3704 0044 0532 0130 00 12", "REF AB12 <IBAN> 12"),
        ("DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32 OK", "<IBAN> <IBAN> OK"),
        ("XX46 3704 0044 0532 0130 00 EUR", "<IBAN> EUR"),
        ("DE88 3704 0044 0532 0130 00 EUR", "DE88 3704 0044 0532 0130 00 EUR"),
    ],
)
def test_account_numbers_before_capitals_and_numbers(text, expected):
    assert pii.redact_text(text) == expected


def test_long_runs_of_zeros_in_an_address_part():
    text = f"1.2.3.{'0' * 5000}4 and 1.2.3.{'0' * 5000}256"
    assert [(s["kind"], s["end"]) for s in pii.find_spans(text)] == [("ip", 5007)]


def test_personal_data_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "me@example.com"), (4, "me@example.com"), (4, "me@example.com"), (5, "1" * 90_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, spans string")
    found = sorted((r["doc_id"] or 0, len(r["spans"])) for r in pii.personal_data(docs).collect())
    assert found == [(0, 1), (1, 0), (2, 0), (4, 1), (4, 1), (5, 0)]
    kept = pii.redact_personal_data(docs)
    assert kept.columns == docs.columns and {r["text"] for r in kept.where("doc_id = 4").collect()} == {"<EMAIL>"}
    assert pii.personal_data(docs.limit(0)).count() == 0


def test_token_counts_equal_the_library(spark):
    counts = tokens.token_counts(documents(spark, ODD_TEXTS), tokens.tokenizer_path("word_bpe_49k.json"), share=0.001)
    for r in counts.collect():
        text = ODD_TEXTS[r["doc_id"]] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(library_ids("word_bpe_49k.json", text)))


def test_frequent_words_are_those_above_the_share(spark):
    docs = documents(spark, {i: "often " * 5 + f"rare{i}" for i in range(40)})
    assert tokens.frequent_words(docs, share=0.1) == {"often": 200}


@pytest.mark.parametrize("buffer_bytes", [packing.BUFFER_BYTES, 1])
def test_packing_round_trip(spark, buffer_bytes):
    texts = ODD_TEXTS | {i: prose(i, i % 700) for i in range(20, 400)}
    pieces = packing.pack_documents(
        documents(spark, texts), tokens.tokenizer_path("byte_bpe_50k.json"), buffer_bytes=buffer_bytes
    ).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p["ids"]) == p["ids_crc32"] and len(p["ids"]) == 4 * p["length"]
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for doc_id, text in texts.items():
        own = sorted(by_doc[doc_id], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*library_ids("byte_bpe_50k.json", text), packing.END_ID]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        ends = np.cumsum([0, *(p["length"] for p in own)]).tolist()
        assert [p["offset"] for p in own] == ends[:-1] and ends[-1] <= packing.SEQUENCE_LENGTH
    assert sum(p["length"] for p in pieces) > 0.9 * packing.SEQUENCE_LENGTH * len(by_sequence)


@pytest.mark.parametrize("seed", range(5))
def test_pack_plan_places_every_length_once(seed):
    rng = random.Random(seed)
    histogram = {rng.randint(1, 64): rng.randint(1, 500) for _ in range(rng.randint(1, 40))}
    placed = defaultdict(int)
    for packs, pattern in packing.plan_packs(histogram, 64):
        assert packs > 0 and sum(length * copies for length, copies in pattern) <= 64
        for length, copies in pattern:
            placed[length] += packs * copies
    assert placed == histogram


def test_packing_keeps_repeated_and_unnamed_rows(spark):
    rows = [(1, "one two", 5), (1, "one two", 6), (1, "three", 7), (None, "four", 8), (None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, sequence_id int")
    pieces = packing.pack_documents(docs, tokens.tokenizer_path("byte_bpe_50k.json")).collect()
    got = sorted((p["doc_id"] or 0, np.frombuffer(p["ids"], "<u4").tolist()) for p in pieces)
    assert got == sorted((i or 0, [*library_ids("byte_bpe_50k.json", t), packing.END_ID]) for i, t, _ in rows)
    assert len({(p["sequence_id"], p["offset"]) for p in pieces}) == len(rows)


def test_no_documents_pack_to_nothing(spark):
    empty = spark.createDataFrame([], DOCS)
    assert packing.pack_documents(empty, tokens.tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert tokens.token_counts(empty, tokens.tokenizer_path("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("One.\nReleased under the MIT License.\nTwo.", ["MIT"]),
        ("Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0.", ["CC-BY-NC-4.0", "CC-BY-4.0"]),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
        ("this work  is licensed\nunder GNU General Public License, version 2.", ["GPL-2.0"]),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("A driving license costs money, with permission.", []),
        ("", []),
    ],
)
def test_license_notices(text, expected):
    found = list(licenses.find_notices(text))
    assert [f[0] for f in found] == expected
    assert all(re.match(r"\w", text[start:]) for _, start, _, _, _ in found)


ALL_NOTICES = [(name, notice) for name, notices in licenses.NOTICES.items() for notice in notices]


@pytest.mark.parametrize("name, notice", ALL_NOTICES)
def test_every_notice_is_found_alone(name, notice):
    assert [f[0] for f in licenses.find_notices(notice)] == [name]


def test_both_notices_of_every_pair_are_found():
    for (a, first), (b, second) in product(ALL_NOTICES, ALL_NOTICES):
        # Two conditions without numbers and the third one after them are the 3-clause license.
        expected = [b] if "met: *" in first and second.startswith("Neither") else [a, b]
        if a != b:
            assert [f[0] for f in licenses.find_notices(f"{first}\n{second}")] == expected, (first, second)


@pytest.mark.parametrize("name, spdx", [("Affero General", "AGPL-3.0"), ("Lesser General", "LGPL-3.0"), ("General", "GPL-3.0")])
def test_file_headers_name_their_license(name, spdx):
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public{}"
        "License as published by the Free Software Foundation, either version 3 of the\nLicense, or (at your option) "
        "any later version.\n\nThis program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."
    )
    for gap in " ", "\n", "\n# ":
        assert [f[0] for f in licenses.find_notices(header.format(name, gap))] == [spdx]


def test_many_cues_without_a_notice_take_no_time():
    text = "copyright the license permission " * 30_000
    start = time.monotonic()
    assert [f[0] for f in licenses.find_notices(f"{text} SPDX-License-Identifier: MIT {text}")] == ["MIT"]
    assert time.monotonic() - start < 60


def test_licenses_of_odd_rows(spark):
    notice = "x " * 60_000 + "ISC License"
    rows = [(None, "MIT License", "en", "web", 0), (5, notice, "en", "web", 0), (5, notice, "en", "web", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("license", F.lit("own"))
    got = sorted((r["doc_id"] or 0, r["license"], r["start"]) for r in licenses.license_notices(docs).collect())
    assert got == [(0, "MIT", 0), (5, "ISC", 120_000), (5, "ISC", 120_000)]
    assert licenses.license_notices(docs.limit(0)).collect() == []


def test_license_rows_keep_ids_and_places(spark):
    docs = documents(spark, {1: None, 2: "x " * 500 + "Released under the MIT License. " + "y " * 500, 3: ""})
    (row,) = licenses.license_notices(docs).collect()
    assert (row["doc_id"], row["license"], row["start"], row["end"]) == (2, "MIT", 1000, 1030)
