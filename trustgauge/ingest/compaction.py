"""Compaction of the append-only raw logs into fewer files per feed and ingest date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
)

from trustgauge.filesystem import Folder
from trustgauge.functions.columns import null_to_zero
from trustgauge.functions.times import utc_date
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import materialize_measured
from trustgauge.sources.schemas import PAYLOADS
from trustgauge.sources.tables import Feeds

# Uncompressed payload bytes per file, which yields Parquet files of roughly 128 MB.
TARGET_FILE_BYTES = 1024**3

_PARTITION_COLUMNS = ["feed", "ingest_date"]


def _plan_files(df: DataFrame, target_file_bytes: int) -> DataFrame:
    """Return the `row_count`, required number of `files` and global `first_file` index per feed and ingest date."""
    file_count_by_size = ceil(F.sum(octet_length("payload")) / target_file_bytes)
    file_count = least(greatest(file_count_by_size, lit(1)), count("*"))
    partition_stats = df.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"), file_count.alias("files")
    )
    return partition_stats.withColumn(
        "first_file",
        F.sum("files").over(Window.orderBy(*_PARTITION_COLUMNS)) - col("files"),
    )


def _repartition_by_file_plan(
    df: DataFrame, file_plan: DataFrame, file_count: int
) -> DataFrame:
    """Create one partition per planned file. Rows are assigned by scan position, so duplicates are spread out too."""
    indexed_df = df.withColumn(
        "position", monotonically_increasing_id() + spark_partition_id()
    )
    file_index = (col("first_file") + pmod("position", "files")).cast("int")
    return (
        lookup_join(indexed_df, file_plan, _PARTITION_COLUMNS)
        .repartitionById(file_count, file_index)
        .select(*df.columns)
    )


@dataclass(frozen=True)
class CompactedLogs:
    """A compacted copy of the three logs, partitioned by feed and ingest date to allow partition pruning.

    Each rewrite creates a new numbered generation, visible to readers only after its row counts are validated.
    The source and earlier generations are never modified.
    """

    spark: SparkSession
    location: str

    def _read_generation(self, generation: str) -> DataFrame:
        schema = f"{PAYLOADS}, feed STRING, ingest_date DATE"
        return self.spark.read.schema(schema).parquet(
            f"{self.location}/generations/{generation}"
        )

    def rewrite(self, feeds: Feeds, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Write a new generation. Each date partition's size determines its number of tasks and output files."""
        if target_file_bytes < 1:
            raise ValueError("the target file size must be positive")
        root = Folder(self.spark, self.location)
        generation = f"{int((root / 'generations').last_name() or 0) + 1:06d}"

        source_df = feeds.stacked().withColumn("ingest_date", utc_date("ingested_at"))
        file_plan, metrics = materialize_measured(
            _plan_files(source_df, target_file_bytes), files=F.sum("files")
        )
        repartitioned_df = _repartition_by_file_plan(
            source_df, file_plan, metrics["files"] or 1
        )
        repartitioned_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(
            f"{self.location}/generations/{generation}"
        )

        written_counts = (
            self._read_generation(generation)
            .groupBy(*_PARTITION_COLUMNS)
            .agg(count("*").alias("written"))
        )
        if (
            not lookup_join(file_plan, written_counts, _PARTITION_COLUMNS, "full")
            .where(~equal_null("row_count", "written"))
            .isEmpty()
        ):
            raise RuntimeError(
                f"generation {generation} doesn't have the row counts of its source"
            )
        (root / "checked").mark(generation)

    def read(self) -> DataFrame:
        """Read the latest validated generation: (ingested_at, payload, feed, ingest_date)."""
        latest_generation = Folder(self.spark, f"{self.location}/checked").last_name()
        if not latest_generation:
            raise FileNotFoundError(f"no compacted logs at {self.location}")
        return self._read_generation(latest_generation)

    def feeds(self) -> Feeds:
        """Return the latest validated generation as `Feeds`, the scorecard's input format."""
        return Feeds.split(self.read())

    def layout(self) -> DataFrame:
        """Return row, byte and file counts for each stored feed and ingest date."""
        df = self.read().withColumn("file_path", col("_metadata.file_path"))
        return df.groupBy(*_PARTITION_COLUMNS).agg(
            count("*").alias("row_count"),
            count_if(col("payload").isNull()).alias("null_payloads"),
            null_to_zero(F.sum(octet_length("payload"))).alias("payload_bytes"),
            count_distinct("file_path").alias("file_count"),
        )
