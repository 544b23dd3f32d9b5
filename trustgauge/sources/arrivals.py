"""Streaming reads of input tables, and replay of stored tables as micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from trustgauge.runtime import scratch_location
from trustgauge.sources.schemas import INPUT_TABLES
from trustgauge.sources.tables import (
    create_empty_df,
    read_location,
    read_table,
    table_location,
)

REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in `location` using the declared schema of `table`."""
    reader = spark.readStream.schema(INPUT_TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def _prepare_replay_files(
    spark: SparkSession, folder: str, table: str, batches: int
) -> tuple[str, list[str]]:
    """Return the directory and files to replay, writing a repartitioned copy only if the table has too few files."""
    df = read_table(spark, folder, table)
    location = table_location(folder, table)
    if len(df.inputFiles()) < max(batches, 2):
        location = scratch_location(spark, table)
        df.repartition(batches * max(df.rdd.getNumPartitions(), 1)).write.parquet(
            location
        )
        df = read_location(spark, location, table)
    return location, sorted(df.inputFiles())


def replay(
    spark: SparkSession, folder: str, table: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an entire stored table as a stream of micro-batches."""
    location, files = _prepare_replay_files(spark, folder, table, batches)
    return read_stream(spark, location, table, max(math.ceil(len(files) / batches), 1))


def split_into_batches(
    spark: SparkSession, folder: str, table: str, batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a stored table into `batches` DataFrames that read disjoint sets of files."""
    _, files = _prepare_replay_files(spark, folder, table, batches)
    schema = INPUT_TABLES[table]
    file_groups = [files[start::batches] for start in range(batches)]
    return [
        (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )
        for paths in file_groups
    ]
