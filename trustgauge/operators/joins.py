"""Skew-resistant joins that spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from trustgauge.functions.columns import generate_temp_column_names
from trustgauge.runtime import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly from
    a shuffle, which is not the case when `lookup_df` was just grouped by the join keys. The null-safe condition
    forces a separate shuffle on that side, so a hot key can be split across tasks. Spark still broadcasts
    `lookup_df` when it is small enough.
    """
    key_aliases = dict(
        zip(keys, generate_temp_column_names(df, *[f"lookup_{key}" for key in keys]))
    )
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of `df` and add a broadcast hint if it is within `MAX_BROADCAST_BYTES`.

    AQE would also switch to a broadcast join, but only after shuffling the other side.
    """
    [size_bytes] = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def cross_join_defaults(df: DataFrame, defaults: DataFrame) -> DataFrame:
    """Cross join `df` with `defaults`, for example to apply global settings to every environment.

    Use this when the result needs the full Cartesian product. `df` is salted and the defaults are
    replicated once per salt bucket, so the work is spread evenly and neither side has to fit in memory.
    The planner's size estimate ignores the replication, so a merge hint prevents a broadcast.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_lane", pmod(F.hash(*df.columns), lit(num_buckets)))
    replicated = defaults.withColumn(
        "_lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return salted.join(replicated.hint("merge"), "_lane").drop("_lane")
