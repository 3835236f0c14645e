"""Near-duplicate documents by SimHash fingerprints, searched by a generalised pigeonhole.

A document's fingerprint has a bit set where over half of its word shingles
have it set in their hash.  Documents link when their fingerprints differ
in at most ``max_distance`` bits; a component is everything reachable.

Finding the links without comparing all fingerprints:

* Copies share a fingerprint, so only distinct fingerprints take part.
* The bits are grouped into parts, correlated bits together.  Part i gets a
  threshold t_i such that the t_i + 1 add up to ``max_distance + 1``.  Two
  fingerprints within the distance then differ in at most t_i bits on some
  part i, so probing every part with up to t_i flipped bits finds every link.
* Dynamic programming picks the thresholds, and with them the number of
  parts, with the fewest probes and expected candidates.
* Fingerprints that meet in a crowded bucket are not compared pairwise.
  Each goes to all values within half the distance of it; two that are
  within the distance meet at one of these, and any that meet at one are
  within the distance.  Linking each to the smallest there keeps all
  components, at a fixed cost for each fingerprint.

Defined results: null and empty texts have fingerprint zero and link like
any other; a text with fewer words than a shingle is one shingle; repeated
rows are copies; rows with a null id take no part in naming a component and
get that of their fingerprint.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgergraph.llm.tables import materialized, read_table, texts
from ledgergraph.operators.graph import star_forest

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints in a bucket beyond which pairs cost more than the values around each.
CROWDED = 2048
#: Cost of shuffling one probe, in comparisons of two fingerprints.
PROBE_COST = 20
_SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    shingles = list(zip([0, *ends], ends[shingle_words - 1 :])) or [(0, len(joined) + 1)]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(shingles), _SHINGLES_AT_ONCE):
        part = shingles[at : at + _SHINGLES_AT_ONCE]
        hashes = np.array([xxh64_intdigest(joined[s : e - 1], HASH_SEED) for s, e in part], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) for every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [fingerprint(t, shingle_words) for t in b.column(1).cast(pa.binary()).to_pylist()]
            signed = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([b.column(0), signed], ["doc_id", "fingerprint"])

    return texts(docs).mapInArrow(scan, "doc_id bigint, fingerprint bigint")


@dataclass(frozen=True)
class Part:
    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        """The changes to probe: up to ``threshold`` of the part's bits."""
        return _flips(self.bits, self.threshold)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: tuple[int, ...], most: int) -> list[int]:
    return [_signed(sum(1 << b for b in c)) for n in range(most + 1) for c in combinations(bits, n)]


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How often each two bits are set together, over all fingerprints (64 x 64)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((BITS, BITS))
        for b in batches:
            prints = b.column(0).to_numpy(zero_copy_only=False)
            bits = (prints[:, None] >> np.arange(BITS) & 1).astype(np.float64)
            together += bits.T @ bits
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS)), pa.array(together.ravel())], ["cell", "n"]
        )

    cells = prints.select("fingerprint").mapInArrow(count, "cell bigint, n double")
    out = np.zeros(BITS * BITS)
    for r in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[r["cell"]] = r["n"]
    return out.reshape(BITS, BITS)


def group_bits(correlation: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """``parts`` groups of near-equal size, each a bit with those most correlated to it."""
    free, groups = set(range(BITS)), []
    for i in range(parts, 0, -1):
        left = sorted(free)
        strongest = max(left, key=lambda b: correlation[b, left].sum())
        group = sorted(left, key=lambda b: (b != strongest, -correlation[strongest, b]))[: len(left) // i]
        free -= set(group)
        groups.append(tuple(sorted(group)))
    return groups


def allocate(together: np.ndarray, n: int, max_distance: int) -> list[Part]:
    """The cheapest parts and thresholds for ``n`` fingerprints with these bit statistics."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    differs = 2 * share * (1 - share)
    best = (math.inf, [])
    for parts in range(2, max_distance + 2):
        # plans[s]: the cheapest thresholds so far whose t + 1 add up to s
        plans = {0: (0.0, [])}
        for bits in group_bits(correlation, parts):
            near = np.array([1.0])  # near[d]: chance that two fingerprints differ in d of these bits
            for b in bits:
                near = np.append(near * (1 - differs[b]), 0) + np.append(0, near * differs[b])
            extended = {}
            for spent, (cost, chosen) in plans.items():
                for t in range(-1, max_distance - spent + 1):
                    probes = sum(math.comb(len(bits), k) for k in range(t + 1))
                    more = n * probes * PROBE_COST + n * n / 2 * near[: t + 1].sum()
                    plan = (cost + more, [*chosen, Part(bits, t)])
                    if plan[0] < extended.get(spent + t + 1, (math.inf,))[0]:
                        extended[spent + t + 1] = plan
            plans = extended
        best = min(best, plans[max_distance + 1], key=lambda plan: plan[0])
    return [p for p in best[1] if p.threshold >= 0]


def _exploded(value, changes: list[int]):
    """One row for each change applied to ``value``."""
    return F.explode(F.transform(F.array(*map(F.lit, changes)), lambda c: value.bitwiseXOR(c)))


def fingerprint_links(prints: DataFrame, max_distance: int, crowded: int = CROWDED) -> DataFrame:
    """(src, dst) ids of distinct fingerprints that connect all those within the distance.

    ``prints`` holds (fingerprint, id), each fingerprint once."""
    parts = allocate(bit_statistics(prints), prints.count(), max_distance)
    value = F.col("fingerprint")
    stored, probes = [], []
    for i, part in enumerate(parts):
        at = prints.select(F.lit(i).alias("part"), "fingerprint", "id")
        stored.append(at.withColumn("key", value.bitwiseAND(F.lit(part.mask))))
        probes.append(at.withColumn("key", _exploded(value.bitwiseAND(F.lit(part.mask)), part.flips())))
    stored, probes = (_union(x) for x in (stored, probes))
    sizes = stored.groupBy("part", "key").agg(F.count("*").alias("n"))
    full = materialized(sizes.where(F.col("n") > crowded).select("part", "key"), "crowded-buckets")

    close = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_distance
    pairs = (
        probes.join(full, ["part", "key"], "left_anti").alias("a")
        .join(stored.alias("b"), ["part", "key"])
        .where(close & (F.col("a.fingerprint") < F.col("b.fingerprint")))
        .select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))
    )

    met = probes.join(full, ["part", "key"], "left_semi").select("fingerprint", "id").distinct()
    around = met.select("id", _exploded(value, _flips(tuple(range(BITS)), max_distance // 2)).alias("value"))
    smallest = around.groupBy("value").agg(F.min("id").alias("dst"))
    stars = around.join(smallest, "value").where("id != dst").select(F.col("id").alias("src"), "dst")
    return pairs.unionByName(stars)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    crowded: int = CROWDED,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document; the component is
    named by its smallest document id."""
    if max_distance % 2:
        raise ValueError("max_distance must be even: it is halved around crowded fingerprints")
    prints = materialized(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialized(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    forest = star_forest(fingerprint_links(distinct, max_distance, crowded))
    component = distinct.join(forest, F.col("id") == F.col("u"), "left").select(
        "fingerprint", F.coalesce("v", "id").alias("component_id")
    )
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with only the document that names each near-duplicate group.

    Rows without an id stay; of rows that repeat an id one stays."""
    kept = near_duplicates(docs, **options).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    named = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return named.join(kept, named["doc_id"] == kept["kept_id"], "left_semi").unionByName(
        docs.where("doc_id IS NULL")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (as hexadecimal text) and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
