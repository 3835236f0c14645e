"""Explorer requests: deduplication, cleaning, answers and usage figures.

The request log is skewed: one address is about a tenth of all requests.
Answers are therefore computed once per distinct text (a small, balanced
join against the clusters) and put back on the requests with a join that
sends hot texts through a bounded broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgergraph.functions import classify_lookup_text, clean_lookup_text
from ledgergraph.operators.clusters import sized_clusters
from ledgergraph.operators.joins import attach_per_key


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: log retries write identical copies."""
    return requests.dropDuplicates(["request_id"])


def cleaned_requests(requests: DataFrame) -> DataFrame:
    """One row per request with its ``cleaned`` text and ``kind``."""
    cleaned = distinct_requests(requests).withColumn("cleaned", clean_lookup_text(F.col("input_addr")))
    return cleaned.withColumn("kind", classify_lookup_text(F.col("cleaned")))


def clean_requests(requests: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per request with ``cleaned`` text, its ``kind`` and whether it
    names a clustered address (``known``)."""
    ids = clusters.select(F.col("id").alias("__id"), F.lit(True).alias("known"))
    out = attach_per_key(cleaned_requests(requests), "cleaned", ids, "__id")
    return out.withColumn("known", F.coalesce("known", F.lit(False)))


def explorer_answers(requests: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each request answered with the component of the typed text (matched
    byte for byte, never as query text) and the component's size; no match,
    null or empty input gives a null component and 0 members."""
    reqs = distinct_requests(requests).select("request_id", "requested_at", "input_addr")
    answers = sized_clusters(clusters).withColumnRenamed("id", "__id")
    out = attach_per_key(reqs, "input_addr", answers, "__id")
    return out.select(
        "request_id", F.col("requested_at").cast("timestamp"), "input_addr", "component",
        F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
    )


def top_requested(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested addresses with distinct requests and sessions."""
    per = (
        cleaned.where(F.col("kind") == "address")
        .groupBy("cleaned")
        .agg(
            F.countDistinct("request_id").alias("n_requests"),
            F.countDistinct("session_id").alias("n_sessions"),
        )
    )
    top = per.orderBy(F.desc("n_requests"), F.asc("cleaned")).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("n_requests"), F.asc("cleaned"))
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        F.col("cleaned").alias("address"),
        "n_requests",
        "n_sessions",
    )


def hit_rate_daily(cleaned: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per UTC day: requests, and those whose raw or cleaned text is an address."""
    ids = clusters.select(F.col("id").alias("__id"), F.lit(True).alias("raw_hit"))
    with_raw = attach_per_key(cleaned, "input_addr", ids, "__id")
    return (
        with_raw.groupBy(F.to_date("requested_at").alias("day"))
        .agg(
            F.countDistinct("request_id").alias("n_requests"),
            F.count(F.when(F.col("raw_hit"), F.lit(1))).alias("n_hits_raw"),
            F.count(F.when(F.col("known"), F.lit(1))).alias("n_hits_cleaned"),
        )
    )


def approx_distinct_texts_daily(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct non-empty texts."""
    return (
        cleaned.where(F.col("kind") != "empty")
        .groupBy(F.to_date("requested_at").alias("day"))
        .agg(F.approx_count_distinct("cleaned", rsd).cast("double").alias("n_distinct_approx"))
    )
