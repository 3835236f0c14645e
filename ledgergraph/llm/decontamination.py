"""Benchmark items inside documents, found by containment sketches and verified exactly.

An item is found in a document when the document has at least ``threshold``
of the item's distinct word shingles, however long the document is.  A
plain MinHash comparison drowns a short item in a long document, so only
the items are sketched: each keeps its smallest shingle hashes, and every
shingle of a document is looked up among them.

Items are partitioned by their number of shingles, by powers of two.  An
item with n shingles may miss (1 - threshold) n of them, so a sketch of
more than that many, for the largest n of the partition, must meet each
document that contains the item.  Candidates are then counted exactly.

Items are taken in blocks of bounded size, each sent to all workers, and
documents are never shuffled.

Defined results: items and documents without words match nothing; an item
shorter than a shingle is one shingle of its own length; repeated items and
documents give a row each; null ids are kept; other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.llm.tables import materialized, read_table, texts
from ledgergraph.llm.words import Words, by_size, hash_words

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Characters of items that are sent to the workers at once.
BLOCK_CHARS = 20_000_000
_FILTER_BITS = 22

SCHEMA = "doc_id bigint, item_id bigint, shared bigint, item_shingles bigint, containment double"


@dataclass(frozen=True)
class Item:
    item_id: int | None
    words: int  # per shingle
    shingles: np.ndarray


class Sketches:
    """The items of a block whose shingles have ``words`` words, by sketched hash."""

    def __init__(self, items: list[Item], threshold: float):
        self.items = items
        hashes, owners = [], []
        for i, item in enumerate(items):
            largest = (1 << len(item.shingles).bit_length()) - 1  # of the item's size partition
            kept = item.shingles[: int((1 - threshold) * largest + 1e-9) + 1]
            hashes.append(kept)
            owners.append(np.full(len(kept), i))
        self.hashes, self.owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.owners = self.hashes[order], self.owners[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Places in ``shingles`` that hit a sketch, with the items hit there."""
        places = np.flatnonzero(self.maybe[shingles >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.hashes, shingles[places], "left")
        high = np.searchsorted(self.hashes, shingles[places], "right")
        for i in np.flatnonzero(high > low):
            yield places[i], self.owners[low[i] : high[i]]


def sketched(rows: list[tuple[int | None, str]], shingle_words: int, threshold: float) -> dict[int, Sketches]:
    words, items = hash_words([text for _, text in rows]), defaultdict(list)
    for i, (item_id, _) in enumerate(rows):
        if n := min(shingle_words, int(words.first[i + 1] - words.first[i])):
            own = Words(words.hashes[words.first[i] : words.first[i + 1]], np.zeros(0))
            items[n].append(Item(item_id, n, np.unique(own.shingles(n))))
    return {n: Sketches(of_n, threshold) for n, of_n in items.items()}


def contained_items(words: Words, sketches: dict[int, Sketches], threshold: float) -> Iterator[tuple]:
    """(text, item, shared shingles) for every item contained in one of the texts."""
    for n, known in sketches.items():
        shingles, hits = words.shingles(n), defaultdict(set)
        for place, items in known.candidates(shingles):
            hits[int(np.searchsorted(words.first, place, "right")) - 1].update(items.tolist())
        for text, items in hits.items():
            own = np.unique(shingles[words.inner(text, n)])
            for i in sorted(items):
                shared = int(np.isin(known.items[i].shingles, own, assume_unique=True).sum())
                if shared and shared >= threshold * len(known.items[i].shingles) - 1e-9:
                    yield text, known.items[i], shared


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_overlap(
    docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """One row for each document and benchmark item (item_id, text) contained in it."""
    docs, spark = texts(docs), docs.sparkSession
    found = spark.createDataFrame([], SCHEMA)
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    for block in _blocks(items):
        sketches = spark.sparkContext.broadcast(sketched(block, shingle_words, threshold))

        def search(batches: Iterator[pa.RecordBatch], sketches=sketches) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for ids, batch in by_size(b):
                    rows = [
                        (ids[t], item.item_id, n, len(item.shingles), n / len(item.shingles))
                        for t, item, n in contained_items(hash_words(batch), sketches.value, threshold)
                    ]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(c, pa.float64() if i == 4 else pa.int64(), from_pandas=True)
                                for i, c in enumerate(zip(*rows))
                            ],
                            ["doc_id", "item_id", "shared", "item_shingles", "containment"],
                        )

        found = found.unionByName(docs.mapInArrow(search, SCHEMA))
    return found


def without_benchmark_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without an id stay."""
    leaked = materialized(
        benchmark_overlap(docs, items, **options).select(F.col("doc_id").alias("leaked_id")).distinct(), "leaked"
    )
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a benchmark item in it, with the share of the item found."""
    return benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
