"""Validate raw rows and quarantine those that the scorecard silently ignores or misinterprets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from trustgauge.functions.json_text import json_type
from trustgauge.operators.groups import union_all
from trustgauge.sources.payloads import FEED_LAYOUTS
from trustgauge.sources.schemas import PAYLOADS
from trustgauge.sources.tables import Feeds

_VALIDATED_FLAGS = {"assets": ("endorsed", "lineage_present")}


def _validate_feed(feed: str, log_df: DataFrame) -> DataFrame:
    reason = (
        when(col("payload").isNull(), "null_payload")
        .when(
            col("record").isNull(),
            when(json_type("payload").isNull(), "not_json").otherwise("not_object"),
        )
        .when(col("dataset_name").isNull(), "no_name")
        .when(col("dataset_name") == "", "empty_name")
        .when(col("ingested_at").isNull(), "undated")
    )
    flags = _VALIDATED_FLAGS.get(feed, ())
    for flag in flags:
        reason = reason.when(col(flag).isNull(), "bad_flag")
    extracted_df = FEED_LAYOUTS[feed].extract(log_df, "dataset_name", *flags)
    return extracted_df.select(
        lit(feed).alias("feed"), "ingested_at", "payload", reason.alias("reason")
    )


def validate_payloads(feeds: Feeds) -> DataFrame:
    """Return every raw row with its `feed` and first validation failure `reason`, which is null for valid rows."""
    return union_all(_validate_feed(feed, log_df) for feed, log_df in feeds.items())


@dataclass(frozen=True)
class ValidatedLogs:
    """A quarantine table and one clean table per feed. Each input row is stored in exactly one of them."""

    spark: SparkSession
    location: str

    @property
    def _tables(self) -> str:
        return f"{self.location}/screened_payloads"

    def rebuild(self, feeds: Feeds) -> None:
        """Validate the logs and overwrite all four tables in one partitioned write, with one scan and no shuffle."""
        validation_status = when(col("reason").isNull(), "clean").otherwise(
            "quarantine"
        )
        validated_df = validate_payloads(feeds).withColumn("verdict", validation_status)
        writer = validated_df.write.partitionBy("verdict", "feed").option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self._tables)

    def _read(self, validation_status: str) -> DataFrame:
        schema = f"{PAYLOADS}, reason STRING, verdict STRING, feed STRING"
        return (
            self.spark.read.schema(schema)
            .parquet(self._tables)
            .where(col("verdict") == validation_status)
        )

    def quarantine(self) -> DataFrame:
        return self._read("quarantine").select(
            "feed", "ingested_at", "payload", "reason"
        )

    def clean(self) -> Feeds:
        return Feeds.split(self._read("clean"))

    def counts(self) -> DataFrame:
        """Count the quarantined rows per feed and reason."""
        return (
            self.quarantine()
            .groupBy("feed", "reason")
            .agg(count("*").alias("row_count"))
        )
