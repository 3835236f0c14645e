"""Streaming over the explorer's request log, read in logged order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.operators.clusters import sized_clusters
from ledgergraph.session import new_work_dir, path_exists
from ledgergraph.streaming.sources import LOOKUP_REQUESTS_SCHEMA, parquet_stream, run_available, stream_source

#: Requests are logged up to two days late.  One logged exactly then must still count.
LATE_LOG = "49 hours"


def lookup_stream(
    spark: SparkSession,
    source: str,
    clusters: DataFrame,
    output: str,
    checkpoint: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer each request as it is logged: its cluster and member count.
    Retried log lines (same ``request_id``) are dropped within the two-day
    watermark, the file sink with its checkpoint writes each answer once."""
    # Written once, not computed again in every micro-batch.
    table = f"{new_work_dir(spark, 'answers')}/answers"
    sized_clusters(clusters).withColumnRenamed("id", "__id").write.parquet(table)
    answers = spark.read.parquet(table)
    requests = (
        parquet_stream(spark, source, LOOKUP_REQUESTS_SCHEMA, glob, max_files_per_trigger)
        .withWatermark("logged_at", LATE_LOG)
        .dropDuplicatesWithinWatermark(["request_id"])
    )
    out = requests.join(answers, requests["input_addr"] == answers["__id"], "left").select(
        "request_id", "requested_at", "input_addr", "component",
        F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
    )
    run_available(out.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.schema(
        "request_id bigint, requested_at timestamp, input_addr string, component string, n_members bigint"
    ).parquet(output)


def explorer_lookup_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the request log of ``folder`` against the current clusters."""
    from ledgergraph.plans.clustering import cluster_addresses

    work = work_dir or new_work_dir(spark, "lookup-stream")
    source, glob = stream_source(spark, folder, "lookup_requests")
    clusters = cluster_addresses(spark, folder)
    return lookup_stream(spark, source, clusters, f"{work}/answers", f"{work}/checkpoint", glob)


def volume_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Requests and sessions per UTC hour of request time.

    Event-time windows with a two-day watermark keep late log lines in
    their hour.  The stream keeps per-(hour, session) counts in state and
    emits updated rows each micro-batch into a folder per batch id; the
    latest (largest) count per key is the final one."""
    updates = f"{output}/updates"
    requests = (
        parquet_stream(spark, source, LOOKUP_REQUESTS_SCHEMA, glob, max_files_per_trigger)
        .withWatermark("requested_at", LATE_LOG)
        .dropDuplicatesWithinWatermark(["request_id"])
    )
    per_session = requests.groupBy(F.window("requested_at", "1 hour"), "session_id").agg(
        F.count(F.lit(1)).alias("n")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "session_id",
            "n",
        ).write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    run_available(per_session.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return hourly_volume(spark, updates)


def hourly_volume(spark: SparkSession, updates: str) -> DataFrame:
    if not path_exists(spark, updates):
        return spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, n_requests bigint, n_sessions bigint"
        )
    latest = (
        spark.read.parquet(updates)
        .groupBy("window_start", "window_end", "session_id")
        .agg(F.max("n").alias("n"))
    )
    return latest.groupBy("window_start", "window_end").agg(
        F.sum("n").cast("bigint").alias("n_requests"), F.count(F.lit(1)).alias("n_sessions")
    )


def request_volume_windows(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Hourly request volumes of the request log of ``folder``, as a stream."""
    work = work_dir or new_work_dir(spark, "volume-stream")
    source, glob = stream_source(spark, folder, "lookup_requests")
    return volume_stream(spark, source, f"{work}/out", f"{work}/checkpoint", glob)
