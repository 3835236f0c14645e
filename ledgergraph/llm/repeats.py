"""Passages that repeat anywhere in a corpus, by counting every window of words.

A passage repeats where each window in it, as long as the shortest passage
sought, stands at two places or more.  A window is filed under its anchor,
the ``ANCHOR_WORDS`` words in it with the smallest hash.  Copies of a window
have the same anchor and windows in a row mostly share one, so they travel
as one row, and most rows are dropped because their anchor is unique.

The rows are sorted over the whole cluster by anchor and then by document,
so a line found in a third of all documents spreads over many tasks.  Each
task counts windows a chunk at a time.  An anchor that may go on outside its
chunk leaves one row for each of its different windows, and those rows are
counted over the whole cluster.  The result does not depend on the cuts.

Repeated windows are joined into spans for each document.  A span counts
words between ASCII white space, from 0, its end exclusive.

Defined results: null and short texts have no repeats; a passage repeated
within one document counts; rows with a null id take no part; rows that
repeat an id are read as one document's copies; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgergraph.llm.tables import materialized, read_table, texts
from ledgergraph.llm.words import Words, by_size, hash_words

MIN_WORDS = 50
ANCHOR_WORDS = 16
#: Windows counted at once.
_CHUNK = 500_000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` values in a row stands, the first of equal ones."""
    place, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        a, b = place[:-step], place[step:]
        place = np.where(values[b] < values[a], b, a)
        done += step
    return place


def anchored_windows(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """(text, word, anchor, windows) of each run of windows with one anchor: where
    the first window starts, the anchor's hash and the hash of each window."""
    windows, hashes = words.shingles(min_words), words.shingles(ANCHOR_WORDS)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[: len(windows)]
    at = np.flatnonzero(np.arange(len(windows)) + min_words <= words.first[text + 1])
    if not len(at):
        return at, at, at, pa.array([], pa.binary())
    place = _smallest(hashes, min_words - ANCHOR_WORDS + 1)[at]
    run = np.flatnonzero(np.diff(place, prepend=-1))
    offsets = (8 * np.append(run, len(at))).astype(np.int32)
    held = pa.Array.from_buffers(pa.binary(), len(run), [None, pa.py_buffer(offsets), pa.py_buffer(windows[at])])
    text, first = text[at[run]], at[run]
    return text, first - words.first[text], hashes[place[run]].view(np.int64), held


def counted(rows: pa.Table, min_words: int) -> Iterator[pa.RecordBatch]:
    """Spans of the windows that stand twice in ``rows``, which are sorted by
    anchor; then one of each different window whose anchor may go on outside."""
    ids, at, anchor = (rows.column(c).to_numpy() for c in ("doc_id", "at", "anchor"))
    sizes = pc.binary_length(rows.column("windows")).to_numpy() // 8
    open_ended = (anchor == anchor[0]) | (anchor == anchor[-1])
    same = anchor[1:] == anchor[:-1]
    chosen = np.flatnonzero(open_ended | np.append(same, False) | np.append(False, same))
    sizes = sizes[chosen]
    window = np.frombuffer(b"".join(rows.column("windows").take(pa.array(chosen)).to_pylist()), np.int64)
    row = np.repeat(chosen, sizes)
    word = at[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    twice = np.zeros(len(window), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    joined = twice[1:] & twice[:-1] & (row[1:] == row[:-1])
    starts, ends = np.flatnonzero(twice & ~np.append(False, joined)), np.flatnonzero(twice & ~np.append(joined, False))
    yield _spans(ids[row[starts]], word[starts], word[ends] + min_words)
    one = order[np.append(True, ~same)]
    one = one[open_ended[row[one]]]
    yield _spans(ids[row[one]], word[one], word[one] + min_words, window[one])


def _spans(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, windows: np.ndarray | None = None) -> pa.RecordBatch:
    """Repeated spans, or with their hashes windows that are still to be counted."""
    last = pa.nulls(len(ids), pa.int64()) if windows is None else pa.array(windows)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(starts), pa.array(ends), last], ["doc_id", "start", "end", "window"]
    )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, chunk: int = _CHUNK) -> DataFrame:
    """(doc_id, n_spans, n_words, spans) for each document with a passage of at
    least ``min_words`` words that also stands elsewhere."""
    if min_words < 2 * ANCHOR_WORDS:
        raise ValueError(f"min_words must be at least {2 * ANCHOR_WORDS}")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, batch in by_size(b):
                text, word, anchor, windows = anchored_windows(hash_words(batch, verbatim=True), min_words)
                if len(text):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[text]), pa.array(word), pa.array(anchor), windows],
                        ["doc_id", "at", "anchor", "windows"],
                    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for b in batches:
            if b.num_rows:
                pending.append(b)
                size += pc.sum(pc.binary_length(b.column(3))).as_py() // 8
            if size >= chunk:
                yield from counted(pa.Table.from_batches(pending), min_words)
                pending, size = [], 0
        if pending:
            yield from counted(pa.Table.from_batches(pending), min_words)

    kept = texts(docs).where("doc_id IS NOT NULL").mapInArrow(
        keep, "doc_id bigint, at bigint, anchor bigint, windows binary"
    )
    found = materialized(
        kept.repartitionByRange("anchor", "doc_id", "at").sortWithinPartitions("anchor", "doc_id", "at")
        .mapInArrow(count, "doc_id bigint, start bigint, end bigint, window bigint"),
        "repeats",
    )
    # A window is left at most once by each chunk, so none is frequent here.
    across = found.where("window IS NOT NULL").withColumn("n", F.count("*").over(Window.partitionBy("window")))
    spans = found.where("window IS NULL").unionByName(across.where("n > 1").drop("n")).select("doc_id", "start", "end")
    # A passage begins where no earlier span of its document reaches.
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reached.isNull() | (F.col("start") > reached)).cast("bigint")
    passages = (
        spans.withColumn("begins", begins)
        .withColumn("passage", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return passages.groupBy("doc_id").agg(
        F.count("*").alias("n_spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_words"),
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with passages of 50 words or more that repeat in the corpus."""
    return repeated_passages(read_table(spark, folder, "documents"))
