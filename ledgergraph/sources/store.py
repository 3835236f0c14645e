"""Sinks and their readers: clusters table, size-histogram CSV, the flat
relational transaction store (Parquet or JDBC) and the block archive."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.operators.joins import broadcast_if_small
from ledgergraph.schema import BLOCK, FLAT_COLUMNS
from ledgergraph.session import new_work_dir, path_exists

HISTOGRAM_SCHEMA = "clst_size bigint, clst_num bigint"


# --- clusters -----------------------------------------------------------------

def write_clusters_table(
    clusters: DataFrame, path: str, fmt: str = "parquet", jdbc: dict | None = None, row_group_bytes: int = 32 << 20
) -> None:
    """Store clusters, replacing earlier contents (never appending), so a rerun
    leaves one row per address.  ``fmt='jdbc'`` writes over JDBC with the
    options in ``jdbc`` (url, dbtable, user, password, ...).

    Parquet files hold each cluster's rows side by side, and a Bloom filter of
    the addresses for each row group, for :func:`read_cluster`."""
    out = clusters.select("id", "component")
    if fmt == "jdbc":
        out.write.mode("overwrite").format("jdbc").options(**(jdbc or {})).save()
        return
    bloom = {"parquet.bloom.filter.enabled#id": "true", "parquet.block.size": str(row_group_bytes)}
    out.repartitionByRange("component", "id").sortWithinPartitions("component", "id").write.mode("overwrite").options(
        **bloom
    ).parquet(path)


def read_cluster(spark: SparkSession, path: str, address: str) -> DataFrame:
    """Every row of one address's cluster in a stored clusters table; none if it is unknown.

    Bloom filters rule out nearly all row groups for the address, and the
    sorted components nearly all for its cluster, so little of a huge table is read."""
    clusters = spark.read.parquet(path)
    found = clusters.where(F.col("id") == F.lit(address)).agg(F.min("component")).first()[0]
    return clusters.where(F.col("component") == F.lit(found).cast("string"))


# --- size histogram CSV ---------------------------------------------------------

def write_size_histogram_csv(histogram: DataFrame, path: str) -> None:
    """One CSV file with the header ``clst_size,clst_num``, replacing the
    previous one.  The histogram has one row per distinct cluster size, so a
    single writer task is bounded by the number of sizes, not by the data."""
    (
        histogram.select("clst_size", "clst_num")
        .orderBy("clst_size")
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def read_size_histogram_csv(spark: SparkSession, path: str) -> DataFrame:
    """The histogram CSV with a header line, both columns as 64-bit integers."""
    return spark.read.option("header", True).schema(HISTOGRAM_SCHEMA).csv(path)


# --- flat relational transaction store ------------------------------------------

class StoredTxidConflict(RuntimeError):
    """An append would store a txid that the table already holds."""


@dataclass
class FlatStore:
    """Where the flat transaction rows live.

    ``kind='parquet'``: a Parquet dataset at ``path`` partitioned by height
    range, read with partition pruning and pushed-down height filters.
    ``kind='jdbc'``: a relational table; ``options`` carries ``url``,
    ``dbtable`` and credentials, and reads are split into parallel ranges
    of ``height``."""

    kind: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)
    height_bucket: int = 10_000

    def exists(self, spark: SparkSession) -> bool:
        if self.kind == "jdbc":
            try:
                spark.read.format("jdbc").options(**self.options).load().schema
                return True
            except Exception:
                return False
        return path_exists(spark, f"{self.path}/_SUCCESS")

    def _write(self, rows: DataFrame, mode: str) -> None:
        if self.kind == "jdbc":
            rows.select(*FLAT_COLUMNS).write.mode(mode).format("jdbc").options(**self.options).save()
        else:
            (
                rows.select(*FLAT_COLUMNS)
                .withColumn("height_bucket", F.floor(F.col("height") / self.height_bucket).cast("bigint"))
                .write.mode(mode)
                .partitionBy("height_bucket")
                .parquet(self.path)
            )

    def read(
        self,
        spark: SparkSession,
        columns: list[str] | None = None,
        min_height: int | None = None,
        max_height: int | None = None,
        num_partitions: int = 8,
    ) -> DataFrame:
        """Stored rows with ``min_height <= height <= max_height`` (each bound
        optional) and the chosen columns; each row exactly once."""
        cols = columns or FLAT_COLUMNS
        if self.kind == "jdbc":
            df = self._read_jdbc(spark, min_height, max_height, num_partitions)
        else:
            df = spark.read.parquet(self.path)
            if min_height is not None:
                df = df.where(
                    (F.col("height_bucket") >= min_height // self.height_bucket)
                    & (F.col("height") >= min_height)
                )
            if max_height is not None:
                df = df.where(
                    (F.col("height_bucket") <= max_height // self.height_bucket)
                    & (F.col("height") <= max_height)
                )
            return df.select(*cols)
        if min_height is not None:
            df = df.where(F.col("height") >= min_height)
        if max_height is not None:
            df = df.where(F.col("height") <= max_height)
        return df.select(*cols)

    def _read_jdbc(self, spark, min_height, max_height, num_partitions) -> DataFrame:
        bounds = spark.read.format("jdbc").options(**self.options).load().agg(
            F.min("height").alias("lo"), F.max("height").alias("hi")
        ).first()
        lo = bounds["lo"] if min_height is None else max(min_height, bounds["lo"] or 0)
        hi = bounds["hi"] if max_height is None else min(max_height, bounds["hi"] or 0)
        if lo is None or hi is None:
            return spark.read.format("jdbc").options(**self.options).load()
        return (
            spark.read.format("jdbc")
            .options(**self.options)
            .option("partitionColumn", "height")
            .option("lowerBound", int(lo))
            .option("upperBound", int(hi) + 1)
            .option("numPartitions", num_partitions)
            .load()
        )

    def append(self, rows: DataFrame) -> int:
        """Append rows, refusing the whole batch when it repeats a txid, either
        within itself or against the stored table.  Returns the rows added."""
        spark = rows.sparkSession
        staged = f"{new_work_dir(spark, 'flat-batch')}/rows"
        rows.select(*FLAT_COLUMNS).write.parquet(staged)
        batch = spark.read.parquet(staged)
        if not batch.groupBy("txid").count().where("count > 1").isEmpty():
            raise StoredTxidConflict("the batch repeats a txid")
        if self.exists(spark):
            clash = self.read(spark, columns=["txid"]).join(broadcast_if_small(batch.select("txid")), "txid", "left_semi")
            if clash := clash.limit(5).collect():
                raise StoredTxidConflict("txids already stored: " + ", ".join(r["txid"] for r in clash))
        self._write(batch, "append")
        return batch.count()


# --- block archive ----------------------------------------------------------------

def write_block_archive(blocks: DataFrame, path: str) -> None:
    """Land each distinct block document as its own JSON file, replacing the
    folder.  Only rows whose ``(hash, height)`` repeats are shuffled to drop
    identical copies; the rest stream straight to the writer."""
    keys = blocks.groupBy("hash", "height").count()
    repeated = keys.where("count > 1").drop("count")
    single = blocks.join(repeated, ["hash", "height"], "left_anti")
    copies = blocks.join(repeated, ["hash", "height"], "left_semi").dropDuplicates()
    (
        single.unionByName(copies)
        .select(*[f.name for f in BLOCK.fields])
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 1)
        .json(path)
    )
