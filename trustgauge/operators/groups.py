"""Helpers to union DataFrames and to select and rank rows within groups of any size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from trustgauge.functions.columns import ColumnOrName
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing `columns` in order with nulls lowest.

    This is an aggregation, so hot keys are partially aggregated before the shuffle, and it also works on
    streaming DataFrames.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with a 1-based row number in `output_col`.

    Spark keeps only `n` rows per key in each task before the shuffle, as long as `n` is within
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    numbered = df.withColumn(
        output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered.where(col(output_col) <= n)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key by `order_by`, without sorting a hot key in a single task.

    Range partitioning splits a large key across consecutive partitions. Rows are numbered within their
    partition, then offset by the key's row count in the preceding partitions. The partitions are
    materialized first so that task retries can't change the numbering.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_piece": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*keys, "_piece").agg(
        F.min("_position").alias("_first"), count("*").alias("_size")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_piece")
    ) - col("_size")
    offsets = partition_stats.select(
        *keys, "_piece", (preceding_count - col("_first") + 1).alias("_shift")
    )
    joined = lookup_join(partitioned, offsets, [*keys, "_piece"])
    return joined.select(
        (col("_position") + col("_shift")).alias(output_col), *df.columns
    )


def rank_by_score(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add each row's rank: one plus the number of rows with a higher `score_col`.

    Intended for low-cardinality scores, since it sorts the score histogram instead of the rows.
    """
    preceding_count = F.sum("count").over(Window.orderBy(desc(score_col))) - col(
        "count"
    )
    ranks = (
        df.groupBy(score_col)
        .count()
        .select(score_col, (preceding_count + 1).alias(output_col))
    )
    return lookup_join(df, ranks, [score_col])
