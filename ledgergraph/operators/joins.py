"""Join helpers that keep broadcasts bounded and hot keys off a single task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows above which a side is never broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000
#: Rows of one key above which its value is broadcast to them.
MIN_HOT_ROWS = 100_000
#: Most keys ever broadcast as hot.
MAX_HOT_KEYS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows;
    larger inputs are returned as they are and join by shuffle."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def split_hot_join(
    rows: DataFrame,
    key: str,
    per_key: DataFrame,
    per_key_key: str,
    weight: str,
    hot_threshold: int | None,
) -> DataFrame:
    """Left-join one value row per key onto many ``rows``, keeping hot keys
    off a single task.

    ``per_key`` holds one row per key and a ``weight`` column counting the
    rows of ``rows`` carrying that key.  Keys heavier than ``hot_threshold``
    join through a broadcast: since the weights add up to at most
    ``rows.count()``, there are at most ``rows.count() / hot_threshold`` of
    them, which the caller bounds by choosing the threshold.  All other keys
    join by a shuffle whose partitions hold at most ``hot_threshold`` rows
    per key.  Without a threshold no key is hot, and one shuffle join does.
    Columns of ``per_key`` other than its key and weight are added.

    Apart from hot keys, values go straight to the tasks that need them: small
    enough for Spark to broadcast, they would all pass through the driver, again
    in every step of a loop.
    """
    value_cols = [c for c in per_key.columns if c not in (per_key_key, weight)]
    if hot_threshold is None:
        values = per_key.select(F.col(per_key_key).alias("__cold_key"), *value_cols)
        return rows.join(values.hint("merge"), F.col(key) == F.col("__cold_key"), "left").select(*rows.columns, *value_cols)
    hot = per_key.where(F.col(weight) > hot_threshold).select(
        F.col(per_key_key).alias("__hot_key"), *[F.col(c).alias(f"__hot_{c}") for c in value_cols]
    )
    cold = per_key.where(F.col(weight) <= hot_threshold).select(
        F.col(per_key_key).alias("__cold_key"), *value_cols
    )
    tagged = rows.join(F.broadcast(hot), rows[key] == F.col("__hot_key"), "left")
    # Rows without a key match nothing and would all shuffle to one task.
    shuffled = F.col("__hot_key").isNull() & F.col(key).isNotNull()
    hot_rows = tagged.where(~shuffled).select(
        *rows.columns, *[F.col(f"__hot_{c}").alias(c) for c in value_cols]
    )
    cold_rows = (
        tagged.where(shuffled)
        .select(*rows.columns)
        .join(cold.hint("merge"), F.col(key) == F.col("__cold_key"), "left")
        .select(*rows.columns, *value_cols)
    )
    return hot_rows.unionByName(cold_rows)


def attach_per_key(rows: DataFrame, key: str, values: DataFrame, values_key: str) -> DataFrame:
    """Left-join ``values``, with at most one row per ``values_key``, onto
    ``rows``, of which any number may share one key.

    Keys are counted with a partial aggregation, matched to their values once
    each, and joined back with hot keys broadcast; at most ``MAX_HOT_KEYS``
    are hot by construction of the threshold."""
    counts = rows.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__w"))
    values = values.withColumnRenamed(values_key, "__value_key")
    per_key = counts.join(values.hint("merge"), F.col("__key") == F.col("__value_key"), "left").drop("__value_key")
    n_rows = rows.count()
    hot = max(MIN_HOT_ROWS, math.ceil(n_rows / MAX_HOT_KEYS))
    return split_hot_join(rows, key, per_key, "__key", "__w", hot if n_rows > hot else None)
