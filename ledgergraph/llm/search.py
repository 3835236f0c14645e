"""Ranked search of documents by the words of many queries at once.

A document scores high for a query whose words it repeats, rare words
counting most and long documents needing more repeats.  Each task reads its
documents once and keeps, for every document, the words that any query asks
for: its part of the index.  Documents never leave their task; only sums over
all of them (how many hold a word, how long they are) and each task's best
documents do.

A task answers a query term at a time, rarest first.  Each document that
holds a term gets an accumulator for its partial score.  Once the terms that
are left can't lift a new document to the k-th best partial score, no more
accumulators are created, and the remaining terms only complete the scores
of those that exist.  The k-th best score of earlier documents counts as
well, so later ones rarely need any.

Scores are whole numbers and equal for every partitioning.

Defined results: null texts have no words; documents and queries without
words match nothing; repeated queries and repeated documents are ranked
each; null ids rank last among equal scores; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgergraph.llm.tables import materialized, read_table, texts

TOP = 10
#: Queries answered together, whose words go to all workers.
BLOCK_QUERIES = 10_000
#: Documents whose postings are turned into an index at once.
INDEXED_DOCUMENTS = 20_000

#: Words: ASCII letters and digits and all other characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = "query bigint, doc_id bigint, score bigint"

#: What :func:`benchmark_search` returns, in DuckDB SQL.
BENCHMARK_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), held AS (
  SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL
), lengths AS (
  SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM held GROUP BY doc_id
), totals AS (
  SELECT count(*) AS N_docs, CAST(sum(n) AS BIGINT) AS L FROM lengths
), weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * N_docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM held, totals GROUP BY term, N_docs
), asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), scores AS (
  SELECT item_id, doc_id,
         CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * N_docs) // L)))) AS BIGINT) AS score
  FROM asked JOIN held USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER best AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 10
"""


def words_of(text: str) -> list[str]:
    """The text's words; only A to Z are lower-cased."""
    return WORD.findall(text.encode().lower().decode())


def postings(docs: DataFrame, terms: dict[str, int]) -> DataFrame:
    """Per document: its number of words, and which of ``terms`` it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n_words, found, often = [], [], []
            for text in b.column(1).to_pylist():
                words = words_of(text)
                held = Counter(filter(known.value.__contains__, words))
                n_words.append(len(words))
                found.append([known.value[w] for w in held])
                often.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0), pa.array(n_words, pa.int64()),
                    pa.array(found, pa.list_(pa.int32())), pa.array(often, pa.list_(pa.int32())),
                ],
                ["doc_id", "n_words", "terms", "counts"],
            )

    return docs.mapInArrow(index, "doc_id bigint, n_words bigint, terms array<int>, counts array<int>")


def term_weight(n_docs: int, n_holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


class Index:
    """The postings of some documents by term: places of the documents that hold it,
    and what one unit of the term's weight adds to their scores."""

    def __init__(self, n_words: np.ndarray, terms: np.ndarray, counts: np.ndarray, held: np.ndarray, totals: tuple[int, int]):
        n_docs, all_words = totals
        self.size = len(n_words)
        length = 10 + (90 * n_words * n_docs) // max(all_words, 1)
        doc = np.repeat(np.arange(self.size), held)
        gains = (1_000_000_000 * counts) // (1000 * counts + 8 * length[doc])
        order = np.argsort(terms, kind="stable")
        self.docs, self.gains = doc[order], gains[order]
        self.terms, self.first = np.unique(terms[order], return_index=True)
        self.end = np.append(self.first[1:], len(order))
        self.largest = np.maximum.reduceat(self.gains, self.first) if len(order) else self.gains

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that may be among the ``k`` best,
        given that ``k`` others score ``least`` or more.  ``terms`` come rarest first."""
        at = np.searchsorted(self.terms, terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == terms[here]
        at, weights = at[here], weights[here]
        # The most that each term and those after it can add to a score.
        bounds = np.cumsum((weights * self.largest[at])[::-1])[::-1]
        scores = np.zeros(self.size, np.int64)
        growing = True
        for i, (term, weight) in enumerate(zip(at, weights)):
            places = slice(self.first[term], self.end[term])
            docs, gains = self.docs[places], self.gains[places]
            growing = growing and bounds[i] >= least
            if growing and i and self.size > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
                growing = bounds[i] >= least
            if not growing:
                kept = scores[docs] > 0
                docs, gains = docs[kept], gains[kept]
            scores[docs] += weight * gains
        found = np.flatnonzero((scores > 0) & (scores >= least))
        return found, scores[found]


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64)


def ranked_search(
    docs: DataFrame, queries: list[str], k: int = TOP, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(query, rank, doc_id, score): the ``k`` best documents for each text in
    ``queries``, which ``query`` numbers from 0; equal scores go by id."""
    asked = [set(words_of(q)) for q in queries]
    terms = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
    index = materialized(postings(texts(docs, id_col, text_col), terms), "postings")
    spark = docs.sparkSession
    n_docs, all_words = index.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    weights = {r["term"]: term_weight(n_docs, r["n"]) for r in holding.collect()}
    plans = []
    for words in asked:
        # Rare terms weigh most, so this is rarest first.
        order = sorted((-weights[terms[w]], terms[w]) for w in words if terms[w] in weights)
        plans.append((np.array([t for _, t in order], np.int64), np.array([-w for w, _ in order], np.int64)))
    sent = spark.sparkContext.broadcast(plans)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(sent.value), np.int64)
        tops = [np.zeros(0, np.int64)] * len(sent.value)
        for b in batches:
            for at in range(0, b.num_rows, INDEXED_DOCUMENTS):
                part = b.slice(at, INDEXED_DOCUMENTS)
                held = _numbers(part["terms"].value_lengths())
                here = Index(
                    _numbers(part["n_words"]), _numbers(part["terms"].flatten()), _numbers(part["counts"].flatten()),
                    held, (n_docs, all_words),
                )
                places, scores, owners = [], [], []
                for q, (query_terms, query_weights) in enumerate(sent.value):
                    found, score = here.best(query_terms, query_weights, k, int(least[q]))
                    if len(found) > k:
                        # Equal scores are told apart by id, over all tasks.
                        enough = score >= np.partition(score, -k)[-k]
                        found, score = found[enough], score[enough]
                    top = np.sort(np.append(tops[q], score))[-k:]
                    tops[q], least[q] = top, max(least[q], top[0] if len(top) == k else 1)
                    places.append(found)
                    scores.append(score)
                    owners.append(np.full(len(found), q))
                if places:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.concatenate(owners)), part["doc_id"].take(pa.array(np.concatenate(places))),
                            pa.array(np.concatenate(scores)),
                        ],
                        ["query", "doc_id", "score"],
                    )

    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    hits = index.mapInArrow(search, HITS).withColumn("rank", F.row_number().over(best))
    return hits.where(F.col("rank") <= k).select("query", "rank", "doc_id", "score")


def search_items(docs: DataFrame, items: DataFrame, k: int = TOP, block: int = BLOCK_QUERIES) -> DataFrame:
    """(item_id, rank, doc_id, score): the best documents for each row of
    ``items`` (item_id, text), which are taken in blocks."""
    found = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for rows in _blocks(items.select("item_id", F.coalesce("text", F.lit("")).alias("text")), block):
        ids = docs.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(rows)], "query bigint, item_id bigint"
        )
        hits = ranked_search(docs, [r["text"] for r in rows], k)
        found = found.unionByName(hits.join(F.broadcast(ids), "query").drop("query"))
    return found


def _blocks(items: DataFrame, size: int) -> Iterator[list]:
    block = []
    for row in items.toLocalIterator():
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
