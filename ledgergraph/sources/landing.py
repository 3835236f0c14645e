"""The landing zone of raw block files.

Each landing of a block file is a row ``(path, landed_at, size_bytes,
body)``.  A landing is valid when its body is exactly one JSON object; it
is rejected as 'empty', 'multiple_documents' (several values, such as a
JSON Lines batch) or 'malformed' (for example cut off).  The checks and the
parsing run inside the JVM with Spark's own JSON functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgergraph.functions import strip_unicode_space
from ledgergraph.schema import BLOCK
from ledgergraph.session import empty_files

# In valid JSON no value follows another without a comma in between, so these only
# match between top-level values in a row (or inside string literals, where an
# added comma keeps the string valid).
_AFTER_BRACKET = r"([}\]])(\s*)([{\[\"\-0-9tfn])"
_AFTER_SCALAR = r"([\"0-9el])(\s+)([{\[\"\-0-9tfn])"


def landing_reason(body: Column) -> Column:
    """Null for a valid landing, else 'empty', 'multiple_documents' or 'malformed'."""
    one_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    strict = F.try_parse_json(F.concat(F.lit('{"d":'), body, F.lit("}"))).isNotNull()
    is_object = body.rlike(r"^[ \t\r\n]*\{")
    parted = F.regexp_replace(F.regexp_replace(body, _AFTER_BRACKET, "$1,$2$3"), _AFTER_SCALAR, "$1,$2$3")
    as_array = F.concat(F.lit("["), parted, F.lit("]"))
    several = (F.json_array_length(as_array) >= 2) & F.try_parse_json(as_array).isNotNull()
    return (
        F.when(body.isNull() | (strip_unicode_space(body) == ""), F.lit("empty"))
        .when(is_object & one_value & strict, F.lit(None).cast("string"))
        .when(several, F.lit("multiple_documents"))
        .otherwise(F.lit("malformed"))
    )


def _exact(kind: T.DataType) -> T.DataType:
    """``kind`` with whole numbers as decimals, which also read the form 1e5."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _exact(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_exact(kind.elementType))
    return T.DecimalType(20, 0) if isinstance(kind, T.LongType) else kind


def classify_landings(block_files: DataFrame) -> DataFrame:
    """Every landing with ``reason`` (null when valid) and ``valid``."""
    return block_files.withColumn("reason", landing_reason(F.col("body"))).withColumn(
        "valid", F.col("reason").isNull()
    )


def quarantine(block_files: DataFrame) -> DataFrame:
    """Rejected landings with the reason, for repair and re-download."""
    return (
        classify_landings(block_files)
        .where(~F.col("valid"))
        .select("path", "landed_at", "size_bytes", "reason")
    )


def parse_landings(block_files: DataFrame) -> DataFrame:
    """Valid landings parsed with the declared block schema, one block row
    each.  Fields the schema lacks (such as a per-transaction fee) are
    ignored, missing ones are null, and exponent numbers read as their value."""
    valid = classify_landings(block_files).where(F.col("valid"))
    doc = F.from_json(F.col("body"), _exact(BLOCK), {"mode": "PERMISSIVE"})
    return valid.select(F.inline(F.array(doc.cast(BLOCK))))


def read_block_files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw files of a folder as landings, one row per file, empty files included."""
    files = spark.read.format("binaryFile").load(folder)
    landings = files.select(
        "path",
        F.col("modificationTime").alias("landed_at"),
        F.col("length").alias("size_bytes"),
        F.col("content").cast("string").alias("body"),
    )
    # Spark's readers pass over files without content, so these come from the listing.
    empty = spark.createDataFrame(empty_files(spark, folder), "path string, landed_at timestamp")
    return landings.unionByName(empty.withColumns({"size_bytes": F.lit(0).cast("bigint"), "body": F.lit("")}))


def latest_landings(block_files: DataFrame) -> DataFrame:
    """Per path: its newest landing (ties go to the larger file), how often it
    landed, and whether that newest landing is a valid document."""
    c = classify_landings(block_files)
    latest = F.max(F.struct("landed_at", "size_bytes", "valid"))
    return c.groupBy("path").agg(
        latest.alias("l"), F.count(F.lit(1)).alias("n_landings")
    ).select(
        "path",
        F.col("l.landed_at").alias("landed_at"),
        "n_landings",
        F.col("l.size_bytes").alias("size_bytes"),
        F.col("l.valid").alias("valid"),
    )
