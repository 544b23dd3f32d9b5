"""Named queries for ingestion and log maintenance. Queries that write use a scratch location by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trustgauge.ingest import drift, endpoints, responses, seed
from trustgauge.ingest.compaction import TARGET_FILE_BYTES, CompactedLogs
from trustgauge.ingest.job import RawStore, ingest
from trustgauge.ingest.screening import ValidatedLogs
from trustgauge.runtime import scratch_location
from trustgauge.sinks.reports import write_report
from trustgauge.sources.tables import (
    read_feeds,
    read_table,
    repartition_if_unsplittable,
    table_location,
)


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    responses_df = read_table(spark, folder, "api_responses")
    return repartition_if_unsplittable(
        responses_df, table_location(folder, "api_responses"), "response_id"
    )


def unwrap_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Extract individual records from the landed responses, regardless of envelope format."""
    return responses.unwrap_responses(_landed(spark, folder))


def failed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the responses that block their ingest and must be refetched, with their failure reasons."""
    return responses.failed_responses(responses.parse_responses(_landed(spark, folder)))


def profile_responses(
    spark: SparkSession, folder: str, report_location: str | None = None
) -> DataFrame:
    """Profile each landed response's status, payload type, length and keys, and write a JSON report."""
    profile_df = endpoints.profile_responses(read_table(spark, folder, "api_responses"))
    report_path = write_report(
        profile_df,
        report_location or scratch_location(spark, "reports"),
        "response_profile",
    )
    return spark.read.schema(profile_df.schema).json(report_path)


def endpoint_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service endpoint's usable response count and current health."""
    return endpoints.compute_endpoint_health(read_table(spark, folder, "api_responses"))


def quality_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize monitors, alerts and catalog attributes per successful ingest and dataset."""
    parsed_df = responses.parse_responses(
        responses.filter_ingest_responses(_landed(spark, folder))
    )
    return seed.quality_seed(parsed_df).select(*seed.SEED_COLUMNS)


def ingest_feeds(
    spark: SparkSession, folder: str, store_location: str | None = None
) -> DataFrame:
    """Ingest the landed responses and return the number of rows each ingest added."""
    store = RawStore.at(spark, store_location or scratch_location(spark, "raw"))
    return ingest(_landed(spark, folder), store).counts


def seed_view_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw records that the seed and the scorecard resolve to different dataset names."""
    return seed.count_name_mismatches(read_feeds(spark, folder))


def quarantine_payloads(
    spark: SparkSession, folder: str, store_location: str | None = None
) -> DataFrame:
    """Split the logs into clean and quarantine tables, and return the quarantined rows with their reasons."""
    validated_logs = ValidatedLogs(
        spark, store_location or scratch_location(spark, "screened")
    )
    validated_logs.rebuild(read_feeds(spark, folder))
    write_report(
        validated_logs.counts(),
        f"{validated_logs.location}/reports",
        "quarantine_counts",
    )
    return validated_logs.quarantine()


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON keys and value types in each feed, including when they were first seen."""
    return drift.profile_payload_keys(read_feeds(spark, folder))


def approx_feed_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct datasets in each feed per day and per trailing week."""
    return drift.estimate_feed_cardinality(read_feeds(spark, folder))


def compact_payload_logs(
    spark: SparkSession,
    folder: str,
    store_location: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the logs by feed and day, and return the row, byte and file counts for each day."""
    compacted_logs = CompactedLogs(
        spark, store_location or scratch_location(spark, "compacted")
    )
    compacted_logs.rewrite(read_feeds(spark, folder), target_file_bytes)
    return compacted_logs.layout()
