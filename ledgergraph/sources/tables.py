"""Readers for the ledger's stored tables and block documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """A stored table: one Parquet dataset named ``<name>.parquet`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Block documents already converted to Parquet, in the declared schema."""
    return read_table(spark, folder, "blocks")


def read_known_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The list of coinbase txids that occur in more than one block."""
    return read_table(spark, folder, "known_duplicates")
