"""Personal data in text: proposed by patterns, confirmed by checksums, scored by context.

Patterns propose spans.  Validators confirm them: Luhn for payment cards,
length and mod-97 for IBANs, value ranges for IP addresses and digit counts for phone
numbers; a span that fails is dropped.  Words near a confirmed span that
name its kind raise its score.

Every scan is linear in the text: e-mail addresses are found from their
``@`` and digit patterns use possessive repeats, so a very long run of
letters or digits costs no backtracking.

Defined results: null text counts as empty and gives no spans; rows with a
null id are scanned like any other; repeated rows give repeated results;
other columns are ignored, whatever their names.  Positions are code
points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.llm.tables import read_table, texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")

_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: The longest run that may hold an IBAN, from each place where one may start.
_IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b))")
_DIGIT = re.compile(r"[0-9]")

#: Characters of an IBAN by country, without spaces.
IBAN_CHARS = {
    country: chars
    for chars, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
        32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

#: Words that name a kind when they stand near a span.
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write to", "@"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "credit", "payment", "expires"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
}
#: Score of a confirmed span without context, by how much its check proves.
CHECKED_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
CONTEXT_BONUS = 0.1
CONTEXT_CHARS = 40

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def luhn_valid(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def iban_valid(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def iban_end(run: str) -> int:
    """Where the IBAN at the start of ``run`` ends, or 0.  Capitals and numbers may
    follow it, so every word end is tried that suits the country, the last first."""
    for end in range(len(run), 14, -1):
        if run[end : end + 1] in ("", " ") and run[end - 1] != " ":
            chars = end - run.count(" ", 0, end)
            if chars == IBAN_CHARS.get(run[:2], chars) and iban_valid(run[:end]):
                return end
    return 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for m in _EMAIL_DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _EMAIL_LOCAL:
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, free


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn_valid(digits):
                yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                yield "phone", *m.span()
    free = 0
    for m in _IBAN.finditer(text):
        if m.start() >= free and (end := iban_end(m[1])):
            free = m.start() + end
            yield "iban", m.start(), free


def find_spans(text: str) -> list[dict]:
    """Confirmed spans of one text, by start, then kind as in ``KINDS``."""
    found = []
    for kind, start, end in _proposed(text):
        near = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}".lower()
        bonus = CONTEXT_BONUS * any(w in near for w in CONTEXT_WORDS[kind])
        found.append({"kind": kind, "start": start, "end": end, "score": CHECKED_SCORE[kind] + bonus})
    found.sort(key=lambda s: (s["start"], KINDS.index(s["kind"])))
    return found


def redact_text(text: str, min_score: float = 0.0) -> str:
    """``text`` with each span replaced by its kind in angle brackets; of
    overlapping spans the first names the whole stretch."""
    out, at, open_end = [], 0, -1
    for s in find_spans(text):
        if s["score"] < min_score:
            continue
        if s["start"] < open_end:
            at = open_end = max(open_end, s["end"])
            continue
        out += text[at : s["start"]], f"<{s['kind'].upper()}>"
        at = open_end = s["end"]
    return "".join([*out, text[at:]]) if out else text


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every document; see the module's notes for odd input."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
        ))
        for b in batches:
            found = pa.array([find_spans(t) for t in b.column(1).to_pylist()], spans)
            yield pa.RecordBatch.from_arrays([b.column(0), found], ["doc_id", "spans"])

    return texts(docs, id_col, text_col).mapInArrow(scan, f"doc_id bigint, spans {SPANS_TYPE}")


def redact_personal_data(docs: DataFrame, text_col: str = "text", min_score: float = 0.0) -> DataFrame:
    """``docs`` with personal data in the text replaced; null text stays null.
    A column ``n_chars``, where there is one, follows the new text."""

    @F.pandas_udf("string")
    def redacted(column: pd.Series) -> pd.Series:
        return column.map(lambda t: redact_text(t, min_score), na_action="ignore")

    out = docs.withColumn(text_col, redacted(F.col(text_col)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length(text_col).cast(docs.schema["n_chars"].dataType))
    return out


def _digest(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts by kind, a digest of the base kinds' spans, all
    spans as text, and the scored spans themselves."""
    spans = F.col("spans")

    def of(*kinds: str):
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    return personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_digest(of(*BASE_KINDS)), 256).alias("base_sha256"),
        _digest(spans).alias("spans"),
        spans.alias("scored_spans"),
    )
