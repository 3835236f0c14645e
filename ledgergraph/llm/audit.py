"""How five quality filters interact, in every order they could run in.

What a filter removes depends on the filters before it.  Running all 120
orders over the corpus isn't needed: a document's fate in any order follows
from which filters it fails.  So the documents of each part of the corpus are
counted once by that, into a 2x2x2x2x2 table with one axis for each filter
(0: passes, 1: fails).  A step of an order then is a contraction of the
table: along each axis it selects the documents that pass, that fail, or all.

The filters fail documents that

* A: have under 200 words,
* B: have fewer distinct words than half their words,
* C: have more than 2 capitals A to Z in 100 characters,
* D: hold one of the characters ``#$%&*|``,
* E: repeat the text of a document with a smaller id, wherever that is.

Words end at ASCII white space and keep their case.  Copies are counted, not
compared: each task first keeps one document for each text, so a text with a
million copies is a few rows by the time it is shuffled.

Defined results: null text is empty; a null part is the empty string; a null
id is larger than any other; of rows that repeat an id and text, one counts
as the first; documents without a label count as neither good nor toxic, and
of several labels the largest counts; other columns are ignored.  A table
without documents gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.llm.copies import WHITE_SPACE
from ledgergraph.llm.tables import materialized, read_table

FILTERS = "ABCDE"
#: What is counted in each cell of the table.
COUNTS = ("documents", "good", "toxic")

REPORT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)

#: What :func:`filter_interactions` returns, in DuckDB SQL.
FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE docs AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
  FROM documents
), failed AS (
  SELECT part, coalesce(quality, 0) = 1 AS good, coalesce(toxic, 0) = 1 AS toxic, [
      len(words) < 200,
      100 * len(list_distinct(words)) < 50 * len(words),
      100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
      regexp_matches(text, '[#$%&*|]'),
      doc_id > min(doc_id) OVER (PARTITION BY text)] AS fails
  FROM docs LEFT JOIN labels USING (doc_id)
), orders(filter_order) AS (
  SELECT '' UNION ALL
  SELECT filter_order || f FROM orders, (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f) WHERE NOT contains(filter_order, f)
), steps AS (
  SELECT filter_order, CAST(step AS INTEGER) AS step, ascii(filter_order[step]) - 64 AS own,
         list_transform(string_split(left(filter_order, step - 1), ''), lambda f: ascii(f) - 64) AS earlier
  FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step) WHERE length(filter_order) = 5
), cells AS (
  SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
  FROM failed GROUP BY part, fails
), judged AS (
  SELECT *, fails[own] AS fail,
         step > 1 AND len(list_filter(earlier, lambda i: i > 0 AND fails[i])) > 0 AS gone,
         len(list_filter(fails, lambda x: x)) AS n_fails
  FROM cells, steps
), report AS (
  SELECT part, filter_order, step, own,
         coalesce(sum(n) FILTER (NOT gone AND NOT fail), 0) AS kept,
         coalesce(sum(n) FILTER (NOT gone AND fail), 0) AS removed,
         coalesce(sum(n) FILTER (gone AND fail), 0) AS redundant,
         coalesce(sum(n) FILTER (fail AND n_fails = 1), 0) AS unique_fails,
         coalesce(sum(good) FILTER (NOT gone AND fail), 0) AS good_lost,
         coalesce(sum(toxic) FILTER (NOT gone AND fail), 0) AS toxic_lost
  FROM judged GROUP BY ALL
)
SELECT part, filter_order, step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
       CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails,
       CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, own) AS BIGINT) AS shapley
FROM report
"""


def failures(text: Column) -> list[Column]:
    """Whether a text fails filters A to D."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def _cell(fails: list[Column]) -> Column:
    """The place in the flattened table, the first filter's axis being the slowest."""
    return sum(f.cast("int") * (1 << (len(FILTERS) - 1 - i)) for i, f in enumerate(fails))


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """(part, cell, documents, good, toxic): documents counted by what they fail."""
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        _cell([*failures(text), F.lit(False)]).alias("cell"),
        F.sha2(text, 256).alias("digest"),
    )
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = materialized(judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged-documents")
    counted = [F.sum(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    everything = judged.groupBy("part", "cell").agg(*counted)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "cell", "good", "toxic")
    first = judged.groupBy("digest").agg(F.min(order).alias("first")).select("first.*")
    first = first.groupBy("part", "cell").agg(*counted)
    # All documents but the first of each text fail the last filter, which is the table's lowest bit.
    copies = everything.withColumn("cell", F.col("cell") + 1).unionByName(
        first.select("part", F.col("cell") + 1, *[(-F.col(c)).alias(c) for c in COUNTS]).toDF(*everything.columns)
    )
    return first.unionByName(copies).groupBy("part", "cell").agg(*[F.sum(c).alias(c) for c in COUNTS])


def _steps() -> tuple[list[tuple[str, int]], np.ndarray, np.ndarray]:
    """All steps of all orders; each one's filter; and, for each axis, whether the
    documents it removes pass or fail it.  Axes of later filters select both."""
    names, own, removed = [], [], []
    for order in permutations(range(len(FILTERS))):
        for step, f in enumerate(order):
            select = np.ones((len(FILTERS), 2), np.int64)
            select[list(order[:step])] = [1, 0]
            select[f] = [0, 1]
            names.append(("".join(FILTERS[i] for i in order), step + 1))
            own.append(f)
            removed.append(select)
    return names, np.array(own), np.array(removed)


def _contract(tables: np.ndarray, select: np.ndarray) -> np.ndarray:
    """Sums over the selected cells, for each of the ``tables`` and rows of ``select``."""
    return np.einsum("tabcde,ra,rb,rc,rd,re->tr", tables, *select.transpose(1, 0, 2), optimize=True)


def interactions(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every step of every order, for parts with their flattened table of counts."""
    names, own, removed = _steps()
    rows = np.arange(len(own))
    kept, fails, alone = removed.copy(), np.ones_like(removed), np.zeros_like(removed)
    kept[rows, own] = [1, 0]
    fails[rows, own] = [0, 1]
    alone[:, :, 0] = 1
    alone[rows, own] = [0, 1]
    for batch in parts:
        for part in batch.itertuples(index=False):
            tables = np.array([getattr(part, c) for c in COUNTS], np.int64).reshape(-1, *[2] * len(FILTERS))
            n_removed, good_lost, toxic_lost = _contract(tables, removed)
            n_kept, n_fails, n_alone = (_contract(tables[:1], s)[0] for s in (kept, fails, alone))
            yield pd.DataFrame({
                "part": part.part,
                "filter_order": [order for order, _ in names],
                "step": np.array([step for _, step in names], np.int32),
                "kept": n_kept,
                "removed": n_removed,
                "redundant": n_fails - n_removed,
                "unique_fails": n_alone,
                "good_lost": good_lost,
                "toxic_lost": toxic_lost,
                "shapley": np.array([n_removed[own == f].sum() for f in range(len(FILTERS))])[own],
            })


def filter_report(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """What each filter does at each step of each order, for every part of the corpus."""
    cells = range(2 ** len(FILTERS))
    tables = failure_counts(docs, labels, part_col).groupBy("part").agg(*[
        F.array(*[F.coalesce(F.sum(F.when(F.col("cell") == i, F.col(c))), F.lit(0)) for i in cells]).alias(c)
        for c in COUNTS
    ])
    return tables.mapInPandas(interactions, REPORT)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The report over all documents, with their sources as parts."""
    return filter_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
