"""Readers for input tables stored as `<name>.parquet` under a common directory."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trustgauge.filesystem import Folder
from trustgauge.operators.groups import union_all
from trustgauge.sources.schemas import INPUT_TABLES

# Default as-of time for the named queries. A fixed value keeps their results reproducible.
REPORT_TIME = datetime(2024, 1, 31, tzinfo=timezone.utc)

FEED_TABLES = {
    "monitors": "monitor_payloads",
    "alerts": "alert_payloads",
    "assets": "asset_payloads",
}

_ROW_GROUP_BYTES = 128 << 20


class Feeds(NamedTuple):
    """The three raw feed logs, each with the columns `ingested_at` and `payload`."""

    monitors: DataFrame
    alerts: DataFrame
    assets: DataFrame

    @classmethod
    def split(cls, df: DataFrame) -> Feeds:
        """Split a DataFrame into the three feeds by its `feed` column."""
        return cls(
            *(
                df.where(col("feed") == feed).select("ingested_at", "payload")
                for feed in cls._fields
            )
        )

    def stacked(self) -> DataFrame:
        """Union all three feeds into one DataFrame with a `feed` column."""
        return union_all(
            df.select("ingested_at", "payload", lit(feed).alias("feed"))
            for feed, df in self.items()
        )

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        return zip(self._fields, self)

    def where(self, condition: Column | str) -> Feeds:
        return Feeds(*(df.where(condition) for df in self))


def table_location(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_location(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a Parquet file or directory using the declared schema of the input table `name`."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(location)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_location(spark, table_location(folder, name), name)


def repartition_if_unsplittable(df: DataFrame, location: str, key: str) -> DataFrame:
    """Repartition by `key` across all cores, but only if the table is a single file too small for Spark to split."""
    spark = df.sparkSession
    size = Folder(spark, location).size_as_file()
    return (
        df.repartition(spark.sparkContext.defaultParallelism, key)
        if size and size <= _ROW_GROUP_BYTES
        else df
    )


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(*(read_table(spark, folder, name) for name in FEED_TABLES.values()))


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).drop("id")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema. The optimizer knows it is empty and eliminates joins with it."""
    null_struct = lit(None).cast(f"STRUCT<{schema}>").alias("nothing")
    return create_single_row_df(spark).select(null_struct).select("nothing.*").limit(0)
