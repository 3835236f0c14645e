"""Exact nearest vectors by inner product, pruned by segment statistics.

Vectors are cut into segments.  With the mean and deviation of each segment
(per component m and s) the inner product of two segments of length l is at
most l (m m' + s s'), so a few numbers per vector bound the score of a pair
from above, which bounds their distance from below.  Few long segments rule
out most pairs, more and shorter ones most of the rest, and only the
survivors are scored exactly.

Vectors and queries are each laid out in blocks of bounded size, one row a
block, and every block of queries meets every block of vectors.  Spark
sends the queries to all tasks while they are small enough for that, and
otherwise reads both sides part by part; neither passes through the driver
program.  Queries are themselves vectors of the table: the scores within a
block give each query a k-th best score that its answer can only exceed, so
pruning works from the first pair on, and a pair of blocks leaves at most
``k`` rows for each query.

Defined results: vectors that are null or have null or non-finite
components take no part, nor do rows with a null id; vectors of different
lengths have no score; repeated rows are candidates each; of rows that
repeat a query's id, the one with the smallest vector is the query; other
columns are ignored.  A query with fewer candidates than ``k`` gets all of
them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgergraph.llm.tables import materialized, read_table

TOP = 20
SCALE = 64
QUERY_EVERY = 20
#: Components in a block of vectors, 2 MB.
BLOCK_NUMBERS = 1 << 18
#: Numbers of segments, coarse to fine.
RESOLUTIONS = (2, 8)
#: Bounds held at once (rows times queries), and pairs whose numbers are gathered at once.
_SCORES = 1_000_000
_PAIRS = 50_000

SCHEMA = "query_id bigint, vec_id bigint, score bigint"
BLOCKS = "size bigint, ids binary, vectors binary"


def quantized(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v): whole-number vectors of the rows that take part."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("v")
    )


def segment_bounds(v: np.ndarray, segments: int) -> np.ndarray:
    """Per row: means and deviations of its segments, each times the root of its
    length, so that the inner product of two rows is their upper bound."""
    parts = np.array_split(v, min(segments, v.shape[1]), axis=1)
    return np.stack([f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)], axis=1)


def _products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of rows ``a[i]`` and ``b[j]``, pair by pair."""
    out = np.empty(len(i))
    for at in range(0, len(i), _PAIRS):
        pairs = slice(at, at + _PAIRS)
        out[pairs] = np.einsum("ij,ij->i", a[i[pairs]], b[j[pairs]])
    return out


def blocks(vectors: DataFrame, numbers: int) -> DataFrame:
    """(size, ids, vectors): vectors of one size side by side, up to ``numbers`` components a row."""

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, list]]] = defaultdict(list)
        for b in batches:
            for name, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if v:
                    held[len(v)].append((name, v))
                    if (len(held[len(v)]) + 1) * len(v) > numbers:
                        yield _block(held.pop(len(v)))
        yield from map(_block, held.values())

    return vectors.mapInArrow(lay_out, BLOCKS)


def _block(rows: list[tuple[int, list]]) -> pa.RecordBatch:
    ids, vectors = zip(*rows)
    columns = [len(vectors[0])], [np.array(ids, np.int64).tobytes()], [np.array(vectors, np.float64).tobytes()]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["size", "ids", "vectors"])


def _read(size: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64).reshape(-1, size)


def least_scores(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Each query's ``k``-th best score among the others, which its answer can't fall below."""
    least = np.full(len(ids), -np.inf)
    if len(ids) > k:
        for at in range(0, len(ids), step := max(1, _SCORES // len(ids))):
            scores = vectors[at : at + step] @ vectors.T
            scores[ids[at : at + step, None] == ids[None, :]] = -np.inf
            least[at : at + step] = np.partition(scores, -k, axis=1)[:, -k]
    return least


def search(
    queries: tuple[np.ndarray, np.ndarray], least: np.ndarray, rows: tuple[np.ndarray, np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query ids, vector ids, scores): the best ``k`` of ``rows`` for each query, without any below ``least``."""
    (query_ids, wanted), (ids, vectors), found = queries, rows, []
    known = [segment_bounds(wanted, s) for s in RESOLUTIONS]
    slack = 1e-6 * (1 + np.abs(vectors).max() * np.abs(wanted).max() * vectors.shape[1])
    for at in range(0, len(ids), step := max(1, _SCORES // len(query_ids))):
        part = vectors[at : at + step]
        q, x = np.nonzero(known[0] @ segment_bounds(part, RESOLUTIONS[0]).T + slack >= least[:, None])
        for bounds, segments in zip(known[1:], RESOLUTIONS[1:]):
            alive = _products(bounds, segment_bounds(part, segments), q, x) + slack >= least[q]
            q, x = q[alive], x[alive]
        scores = _products(wanted, part, q, x)
        good = (scores >= least[q]) & (query_ids[q] != ids[at + x])
        found.append(_best(q[good], ids[at + x[good]], scores[good].astype(np.int64), k))
    q, names, scores = _best(*map(np.concatenate, zip(*found)), k)
    return query_ids[q], names, scores


def _best(q: np.ndarray, names: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((names, -scores, q))
    first = np.searchsorted(q[order], q[order])
    order = order[np.arange(len(q)) - first < k]
    return q[order], names[order], scores[order]


def top_vectors(
    vectors: DataFrame, query_filter: str, k: int = TOP, scale: int = SCALE, numbers: int = BLOCK_NUMBERS
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows for each row that
    matches ``query_filter``, ties to the smaller id."""
    rows = quantized(vectors, scale)
    queries = materialized(rows.where(query_filter).groupBy("vec_id").agg(F.min("v").alias("v")), "queries")
    size = queries.agg(F.sum(F.size("v"))).first()[0] or 0

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            least = [least_scores(*_read(*r.values()), k).tobytes() for r in b.to_pylist()]
            columns = [*b.columns, pa.array(least, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["query_size", "query_ids", "queries", "least"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                query_size, query_ids, wanted, least, *others = (c[i].as_py() for c in b.columns)
                if query_size == others[0]:
                    asked = _read(query_size, query_ids, wanted)
                    hits = search(asked, np.frombuffer(least, np.float64), _read(*others), k)
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, hits)), ["query_id", "vec_id", "score"])

    asked = blocks(queries.repartition(size // numbers + 1), numbers).mapInArrow(
        bounded, "query_size bigint, query_ids binary, queries binary, least binary"
    )
    # Few rows meet here: a row is a whole block.
    pairs = materialized(asked, "query-blocks").crossJoin(materialized(blocks(rows, numbers), "vector-blocks"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(compare, SCHEMA)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    return top_vectors(read_table(spark, folder, "embeddings"), f"vec_id % {QUERY_EVERY} = 0")
