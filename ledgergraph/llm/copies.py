"""Exact copies of documents, found by sorting their contents.

Texts are equal when they are identical after every run of ASCII white
space is replaced by one space.  Sampled splitters deal the normalised texts
out by range, each task sorts its range on disk if need be, and equal texts
then follow each other: comparing each text in full with the one before it
finds the groups.

Splitters hold the first letters of a text, its digest and its id.  Long
texts thus never reach the driver, and texts with a common beginning, or a
million copies of one text, spread over as many tasks as their size asks
for.  A group that runs on over the end of a task is put together from its
parts, of which each task has two at most.

Defined results: null text is empty, and empty texts are copies of each
other; of equal texts the row with the smallest id stays, and a null id is
larger than any other; of rows that repeat an id and text, one stays; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.llm.tables import materialized, read_table

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Letters of a text that splitters hold.
SPLITTER_LETTERS = 16

#: What :func:`document_copies` returns, in DuckDB SQL.
DOCUMENT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text_sha256, text) in order of text and id, each with the first
    id and the size of its run of equal texts.  Only the ids of the last run are
    held back, until it ends."""
    task, before, first_run = TaskContext.get().partitionId(), None, True
    held: list[pa.RecordBatch] = []

    def complete(rows: pa.Table, starts: np.ndarray, first: bool, last: bool) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(starts, append=rows.num_rows)
        run = np.repeat(np.arange(len(starts)), sizes)
        at_edge = (first & (run == 0)) | (last & (run == len(starts) - 1))
        out = {
            "doc_id": rows["doc_id"],
            "text_sha256": rows["text_sha256"],
            "keep_id": rows["doc_id"].take(pa.array(starts[run])),
            "group_size": sizes[run],
            "kept": np.isin(np.arange(rows.num_rows), starts),
            "at_edge": at_edge,
            "task": np.full(rows.num_rows, task, np.int64),
        }
        yield from pa.table(out).to_batches()

    for b in batches:
        if not b.num_rows:
            continue
        text = b.column("text")
        changes = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(text[0] != before, changes))
        before = text[-1]
        rows = b.select(["doc_id", "text_sha256"])
        if held and len(starts):
            ended = pa.Table.from_batches([*held, rows.slice(0, starts[0])])
            yield from complete(ended, np.zeros(1, np.int64), first_run, False)
            held, first_run = [], False
        if len(starts) > 1:
            ended = pa.Table.from_batches([rows.slice(starts[0], starts[-1] - starts[0])])
            yield from complete(ended, starts[:-1] - starts[0], first_run, False)
            first_run = False
        held.append(rows.slice(starts[-1]) if len(starts) else rows)
    if held:
        yield from complete(pa.Table.from_batches(held), np.zeros(1, np.int64), first_run, True)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``keep_id`` is the id of the row that stays of its
    group, ``group_size`` the group's rows, ``kept`` whether this row stays."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    order = [F.substring("text", 1, SPLITTER_LETTERS), F.col("text_sha256"), F.col("doc_id").asc_nulls_last()]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = materialized(
        rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(
            _runs,
            "doc_id bigint, text_sha256 string, keep_id bigint, group_size bigint, kept boolean, "
            "at_edge boolean, task bigint",
        ),
        "content-runs",
    )
    # At most two runs of a task touch its edges, so this table has two rows per task at most.
    parts = runs.where("at_edge AND kept").groupBy("text_sha256").agg(
        F.count(F.lit(1)).alias("parts"),
        F.min(F.struct("task", "keep_id")).alias("first"),
        F.sum("group_size").alias("total"),
    )
    parts = parts.where("parts > 1").select("text_sha256", "first", "total")
    return runs.join(F.broadcast(parts), "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("keep_id")).otherwise(F.col("first.keep_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("kept") & (F.col("first").isNull() | (F.col("first.task") == F.col("task")))).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, but only one row of each group of equal texts."""
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("id"),
        F.sha2(normalised(F.col(text_col)), 256).alias("digest"),
    )
    stay = exact_copies(docs, id_col, text_col).where("kept").select("doc_id", "text_sha256")
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    return rows.join(stay, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return exact_copies(read_table(spark, folder, "documents"))
