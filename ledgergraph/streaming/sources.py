"""File-stream sources over a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgergraph.session import is_folder
from ledgergraph.sources.tables import table_path

BLOCK_FILES_SCHEMA = "path string, landed_at timestamp, size_bytes bigint, body string"
LOOKUP_REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp, logged_at timestamp, input_addr string, "
    "session_id string, client_ip string, user_agent string"
)


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Where new files of a stored table appear, and the pattern of their names:
    in the table's own folder, or beside it when the table is a single file."""
    path = table_path(folder, name)
    if is_folder(spark, path):
        return path, "*.parquet"
    return folder, path.rsplit("/", 1)[1]


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files of ``folder`` matching ``glob`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(writer, checkpoint: str) -> None:
    """Process everything that has landed, then stop; progress is kept in
    ``checkpoint`` so the next run resumes without loss or repeats."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
