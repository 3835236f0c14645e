"""Landing-zone jobs: quarantine, current state, height coverage, schema
inference and the one-document-per-file block archive."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgergraph.operators.ledger import non_empty_blocks
from ledgergraph.schema import BLOCK
from ledgergraph.session import new_work_dir
from ledgergraph.sources.landing import (
    classify_landings,
    latest_landings,
    parse_landings,
    quarantine,
)
from ledgergraph.sources.store import write_block_archive as archive_blocks
from ledgergraph.sources.tables import read_blocks, read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "block_files")


def corrupt_block_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every rejected landing with its reason, written next to the ingested data."""
    output = output or f"{new_work_dir(spark, 'landing')}/quarantine"
    quarantine(_files(spark, folder)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def latest_block_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per path: newest landing, number of landings and whether it is readable."""
    return latest_landings(_files(spark, folder))


def height_coverage(block_keys: DataFrame) -> DataFrame:
    """Heights between the lowest and highest that have no block ('missing')
    or several distinct blocks ('conflict'), from ``(height, hash)`` pairs.

    The height range is generated by a distributed ``range``, so a long
    chain is never expanded inside one task."""
    spark = block_keys.sparkSession
    per_height = block_keys.distinct().groupBy("height").agg(F.count(F.lit(1)).alias("n_blocks"))
    bounds = per_height.agg(F.min("height").alias("lo"), F.max("height").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "height bigint, problem string, n_blocks bigint")
    heights = spark.range(bounds["lo"], bounds["hi"] + 1).withColumnRenamed("id", "height")
    joined = heights.join(per_height, "height", "left")
    return joined.where(F.col("n_blocks").isNull() | (F.col("n_blocks") > 1)).select(
        "height",
        F.when(F.col("n_blocks").isNull(), F.lit("missing")).otherwise(F.lit("conflict")).alias("problem"),
        F.coalesce("n_blocks", F.lit(0)).cast("bigint").alias("n_blocks"),
    )


def height_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of stored blocks and valid landed documents together."""
    stored = non_empty_blocks(read_blocks(spark, folder)).select("height", "hash")
    landed = non_empty_blocks(parse_landings(_files(spark, folder))).select("height", "hash")
    return height_coverage(stored.unionByName(landed))


_TYPE_NAMES = {
    T.StringType: "string",
    T.LongType: "bigint",
    T.IntegerType: "bigint",
    T.DecimalType: "double",
    T.DoubleType: "double",
    T.BooleanType: "boolean",
    T.VariantType: "string",
    T.ArrayType: "array",
    T.StructType: "struct",
}


def _field_paths(schema: T.StructType, prefix: str = "") -> dict[str, str | None]:
    """Every field path of a schema, passing through arrays unmarked."""
    out: dict[str, str | None] = {}
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        dtype = f.dataType
        out[path] = _TYPE_NAMES.get(type(dtype))
        inner = dtype
        while isinstance(inner, T.ArrayType):
            inner = inner.elementType
        if isinstance(inner, T.StructType):
            out.update(_field_paths(inner, f"{path}."))
    return out


def inferred_schema(documents: DataFrame) -> T.StructType:
    """The schema of all JSON objects in the column ``body``, in one pass over them."""
    found = documents.agg(F.schema_of_variant_agg(F.parse_json("body"))).first()[0]
    # The names of fields stand in backquotes where they could be taken for types.
    ddl = re.sub(r"(`(?:[^`]|``)*`)|OBJECT<", lambda m: m[1] or "STRUCT<", found or "VOID")
    schema = T.StructType.fromDDL(f"body {ddl}")["body"].dataType
    return schema if isinstance(schema, T.StructType) else T.StructType()


def infer_block_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the schema of every valid landed block document, not of a sample,
    and list each field path against the declared schema.  A path whose values
    are all null has no type; one with values of several kinds is a string."""
    valid = classify_landings(_files(spark, folder)).where("valid")
    got, declared = _field_paths(inferred_schema(valid)), _field_paths(BLOCK)
    rows = [(p, got.get(p), p in declared) for p in sorted(set(got) | set(declared))]
    return spark.createDataFrame(rows, "field_path string, inferred_type string, declared boolean")


def write_block_archive(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Land each distinct block as its own JSON file and describe the folder
    as read back with the declared schema."""
    output = output or f"{new_work_dir(spark, 'archive')}/blocks"
    archive_blocks(read_blocks(spark, folder), output)
    back = spark.read.option("multiLine", True).option("mode", "FAILFAST").schema(BLOCK).json(output)
    return back.select(
        "height", "hash", F.when(F.col("tx").isNotNull(), F.size("tx")).cast("bigint").alias("n_tx")
    )
