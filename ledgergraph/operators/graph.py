"""Connected components of an undirected graph, on DataFrames only.

The algorithm alternates the large-star and small-star steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  The edge
set is kept as pairs ``(u, v)`` with ``u > v``.  With ``m(x)`` the smallest
of ``x`` and its smaller neighbours:

* large-star replaces every edge ``(u, v)`` by ``(u, m(v))``;
* small-star replaces every edge ``(u, v)`` by ``(v, m(u))`` and adds
  ``(u, m(u))``, dropping self-links.

Both steps are one partially aggregated ``groupBy`` that finds ``m`` and
the degrees, and one join that puts ``m`` back on the edges.  Hot vertices
(hubs with a huge number of neighbours) join through a broadcast whose
size is bounded by construction, the rest by an ordinary shuffle, so no
task ever holds a hub's whole neighbourhood.  When neither step changes
the edge set, every component is a star around its smallest vertex, which
labels it.  Plain label propagation would need as many rounds as the
graph's diameter; this converges in O(log^2 n) rounds.

Every step is written as a Parquet table in a work folder under the
session's shared checkpoint folder.  That cuts the lineage, survives lost
executors, and lets a stopped run resume from its last complete step.
"""

from __future__ import annotations

import hashlib
import math
import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgergraph.operators.joins import split_hot_join
from ledgergraph.session import list_dir, new_work_dir, path_exists, remove_own

#: A vertex with more edge rows than this on the join side is joined by broadcast.
MIN_HOT_DEGREE = 100_000
#: Upper bound on the number of broadcast hot vertices per step.
MAX_HOT_VERTICES = 100_000
#: Steps (half-rounds) allowed before giving up.
DEFAULT_MAX_ROUNDS = 60

_STEP_RE = re.compile(r"^step-(\d{5})-(large|small)$")


class ConvergenceError(RuntimeError):
    """Raised when components do not settle within the iteration cap."""


def canonical_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges as ``(u, v)`` with ``u > v``; self-links and
    edges with a null end are dropped."""
    a, b = F.col(src), F.col(dst)
    return (
        edges.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )


def _vertex_stats(e: DataFrame) -> DataFrame:
    """Per vertex: smallest smaller neighbour, and the number of smaller and
    larger neighbours.  Partial aggregation keeps hubs cheap here."""
    as_upper = e.select(
        F.col("u").alias("x"), F.col("v").alias("small_nbr"), F.lit(1).alias("n_small"),
        F.lit(0).alias("n_large"),
    )
    as_lower = e.select(
        F.col("v").alias("x"), F.lit(None).cast(e.schema["v"].dataType).alias("small_nbr"),
        F.lit(0).alias("n_small"), F.lit(1).alias("n_large"),
    )
    return (
        as_upper.unionByName(as_lower)
        .groupBy("x")
        .agg(
            F.min("small_nbr").alias("m_small"),
            F.sum("n_small").cast("bigint").alias("n_small"),
            F.sum("n_large").cast("bigint").alias("n_large"),
        )
    )


def _large_star(e: DataFrame, hot: int | None) -> DataFrame:
    stats = _vertex_stats(e).select("x", "m_small", F.col("n_large").alias("w"))
    joined = split_hot_join(e, "v", stats, "x", "w", hot)
    # m(v) = v when v has no smaller neighbour; otherwise the edge moves.
    return (
        joined.select(
            "u",
            F.coalesce("m_small", "v").alias("v"),
            F.col("m_small").isNotNull().alias("changed"),
        )
        .groupBy("u", "v")
        .agg(F.max("changed").alias("changed"))
    )


def _small_star(e: DataFrame, hot: int | None) -> DataFrame:
    stats = _vertex_stats(e).where(F.col("n_small") > 0).select(
        "x", "m_small", F.col("n_small").alias("w")
    )
    joined = split_hot_join(e, "u", stats, "x", "w", hot)
    # A vertex with several smaller neighbours links them all to the smallest.
    moved = joined.where(F.col("v") != F.col("m_small")).select(
        F.col("v").alias("u"), F.col("m_small").alias("v"), F.lit(True).alias("changed")
    )
    centre = stats.select(
        F.col("x").alias("u"), F.col("m_small").alias("v"), (F.col("w") > 1).alias("changed")
    )
    return (
        moved.unionByName(centre).groupBy("u", "v").agg(F.max("changed").alias("changed"))
    )


def _hot_threshold(n_edges: int, hot_degree: int | None) -> int | None:
    """Edges that make a vertex hot; None if there are too few for any to be."""
    if hot_degree is None:
        hot_degree = max(MIN_HOT_DEGREE, math.ceil(2 * n_edges / MAX_HOT_VERTICES))
    return hot_degree if n_edges > hot_degree else None


def _size_and_fingerprint(e: DataFrame) -> tuple[int, str]:
    """The number of edges, and a name made of it and two order-free sums over the rows."""
    row = e.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")).alias("a"),
        F.sum(F.xxhash64("v", "u").cast("decimal(20,0)")).alias("b"),
    ).first()
    return row["n"], hashlib.sha256(f"{row['n']}:{row['a']}:{row['b']}".encode()).hexdigest()[:32]


def _complete_steps(spark, work_dir: str) -> list[tuple[int, str, str]]:
    steps = []
    for name in list_dir(spark, work_dir):
        m = _STEP_RE.match(name)
        if m and path_exists(spark, f"{work_dir}/{name}/_SUCCESS"):
            steps.append((int(m.group(1)), m.group(2), f"{work_dir}/{name}"))
    return sorted(steps)


def star_forest(
    edges: DataFrame,
    *,
    work_dir: str | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    hot_degree: int | None = None,
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Edges ``(u, v)`` linking every non-minimal vertex ``u`` to the smallest
    vertex ``v`` of its component.

    ``work_dir`` holds one Parquet table per step, below a folder named by a
    fingerprint of the edge set.  A stopped run over the same edges resumes
    after its last complete step; other edges start afresh in their own
    folder.  Raises :class:`ConvergenceError` after ``max_rounds`` rounds
    rather than return partial components."""
    spark = edges.sparkSession
    resumable = work_dir is not None
    work_dir = work_dir or new_work_dir(spark, "components")
    start = f"{work_dir}/edges-{uuid.uuid4().hex}"
    first = canonical_edges(edges, src, dst)
    first.write.parquet(start)

    def stored(path: str) -> DataFrame:
        return spark.read.schema(first.schema).parquet(path)

    written_here = [start]
    # Neither step ever emits more edges than it reads, so the first count
    # bounds every later step and fixes the hot-vertex threshold.
    n_edges, fingerprint = _size_and_fingerprint(stored(start))
    hot = _hot_threshold(n_edges, hot_degree)
    # Edges that neither kind of step moves are stars: two quiet steps end the loop.
    step, kind, current, quiet = 0, "small", start, 0
    if resumable:
        work_dir = f"{work_dir}/steps-{fingerprint}"
        if done := _complete_steps(spark, work_dir):
            step, kind, current = done[-1]
            quiet = _quiet_steps(spark, [path for _, _, path in done[-2:]])
    while n_edges > 0 and quiet < 2:
        if kind == "small":
            step += 1
            if step > max_rounds:
                raise ConvergenceError(
                    f"connected components did not converge within {max_rounds} rounds"
                )
        kind, star = ("large", _large_star) if kind == "small" else ("small", _small_star)
        out = f"{work_dir}/step-{step:05d}-{kind}"
        star(stored(current), hot).write.mode("overwrite").parquet(out)
        quiet = 0 if _moved_any(spark, out) else quiet + 1
        written_here.append(out)
        # Keep the current and the previous step; drop older ones this run wrote.
        while len(written_here) > 2:
            remove_own(spark, written_here.pop(0))
        current = out

    return stored(current)


def _moved_any(spark, path: str) -> bool:
    """Whether a stored step moved an edge.  Files without a moved edge are
    passed over by their column statistics."""
    return not spark.read.parquet(path).where("changed").isEmpty()


def _quiet_steps(spark, paths: list[str]) -> int:
    """How many of the stored steps, from the last one back, moved no edge."""
    quiet = 0
    for path in reversed(paths):
        if _moved_any(spark, path):
            break
        quiet += 1
    return quiet


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    work_dir: str | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    hot_degree: int | None = None,
    id_col: str = "id",
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Label every vertex with the smallest vertex id of its undirected
    component (``id``, ``component``).

    Edge direction, repeats and self-links do not matter; edge ends missing
    from ``vertices`` still connect through the edge but get no row.  A
    vertex without edges is its own component.  Ids keep their type: text
    compares in code-point order, numbers by value."""
    forest = star_forest(
        edges, work_dir=work_dir, max_rounds=max_rounds, hot_degree=hot_degree, src=src, dst=dst
    )
    ids = vertices.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    return ids.join(forest, ids["id"] == forest["u"], "left").select(
        "id", F.coalesce("v", "id").alias("component")
    )
