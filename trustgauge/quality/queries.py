"""Named queries for quality scorecard deployment, history and reporting.

Queries read their input tables from `folder`. Any writes go to scratch schemas and directories by default.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from trustgauge.operators.groups import union_all
from trustgauge.plans.queries import quality_360
from trustgauge.quality import (
    configured,
    deploy,
    evidence,
    freshness,
    history,
    inventory,
    reports,
)
from trustgauge.runtime import checkpoint, run_concurrently, scratch_location
from trustgauge.sinks.reports import write_report
from trustgauge.sources import files
from trustgauge.sources.arrivals import split_into_batches
from trustgauge.sources.payloads import Field, PayloadLayout
from trustgauge.sources.tables import (
    FEED_TABLES,
    REPORT_TIME,
    Feeds,
    read_feeds,
    read_table,
    table_location,
)

LAST_DAY = REPORT_TIME.date()
FIRST_DAY = LAST_DAY - timedelta(days=29)

_ITEM_LAYOUTS = {
    "metrics": PayloadLayout(
        item_id=Field("metric_id"), item_name=Field("metric_name")
    ),
    "datasets": PayloadLayout(
        item_id=Field("dataset_id"), item_name=Field("dataset_name")
    ),
}

_log = logging.getLogger(__name__)


def _read_feeds_and_inventory(
    spark: SparkSession, folder: str
) -> tuple[Feeds, DataFrame]:
    return read_feeds(spark, folder), read_table(spark, folder, "dataset_inventory")


def _files(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    return read_table(spark, folder, "source_files").where(
        col("file_format") == file_format
    )


def load_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records or rejection reason for each JSON and YAML definition file, without deploying it."""
    parsed_df = files.parse_definition_files(read_table(spark, folder, "source_files"))
    return parsed_df.select(
        "file_id",
        "kind",
        posexplode_outer("payloads").alias("ordinal", "payload"),
        "problem",
    )


def _compute_configured_scores(
    profiles_df: DataFrame, folder: str, report_location: str | None
) -> DataFrame:
    """Score profiles using the stored metric definitions, and write a report of those with unusable formulas."""
    spark = profiles_df.sparkSession
    scores = configured.score_metrics(
        profiles_df, read_table(spark, folder, "metric_definitions")
    )
    write_report(
        scores.problems,
        report_location or scratch_location(spark, "reports"),
        "unusable_metrics",
    )
    return scores.rows


def metrics_from_definitions(
    spark: SparkSession,
    folder: str,
    as_of: datetime = REPORT_TIME,
    report_location: str | None = None,
) -> DataFrame:
    """Return each critical dataset's score for every stored metric definition."""
    return _compute_configured_scores(
        quality_360(spark, folder, as_of), folder, report_location
    ).drop("metric_status")


def metric_status(
    spark: SparkSession,
    folder: str,
    as_of: datetime = REPORT_TIME,
    report_location: str | None = None,
) -> DataFrame:
    """Return each configured metric score with a status based on its definition's thresholds."""
    scores_df = _compute_configured_scores(
        quality_360(spark, folder, as_of), folder, report_location
    )
    return scores_df.drop("report_date", "metric_name", "weight")


def configured_dataset_scores(
    spark: SparkSession,
    folder: str,
    as_of: datetime = REPORT_TIME,
    report_location: str | None = None,
) -> DataFrame:
    """Compare each dataset's score and band under the configured and built-in metrics."""
    profiles_df = checkpoint(quality_360(spark, folder, as_of))
    return configured.compare_with_built_in(
        profiles_df, _compute_configured_scores(profiles_df, folder, report_location)
    )


def dataset_score_history(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    store_location: str | None = None,
) -> DataFrame:
    """Backfill daily dataset scores into the date-partitioned history table and return the backfilled rows."""
    location = store_location or scratch_location(spark, "history")
    return history.backfill(
        *_read_feeds_and_inventory(spark, folder), first_day, last_day, location
    )


def domain_score_trend(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return each domain's daily score and Red dataset count, along with its score seven days earlier."""
    return history.domain_trend(
        history.score_history(
            *_read_feeds_and_inventory(spark, folder), first_day, last_day
        )
    )


def dataset_band_changes(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return each dataset's band transitions by date, with the metrics that caused them."""
    return history.band_changes(
        *_read_feeds_and_inventory(spark, folder), first_day, last_day
    )


def refresh_evidence_incrementally(spark: SparkSession, folder: str) -> DataFrame:
    """Build the per-dataset evidence table by replaying the logs in batches, and return its contents."""
    table = evidence.evidence_table(spark, scratch_location(spark, "evidence"))
    feed_batches = run_concurrently(
        spark,
        [
            partial(split_into_batches, spark, folder, name)
            for name in FEED_TABLES.values()
        ],
    )
    for batch_index, batch in enumerate(zip(*feed_batches)):
        evidence.refresh_evidence(table, Feeds(*batch), f"replay {batch_index}")
    return table.read()


def scorecard_rollup(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Roll up dataset scores by domain and criticality, with subtotals and a grand total."""
    return reports.rollup(quality_360(spark, folder, as_of))


def owner_scorecard(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Summarize critical dataset health for each business and technical owner."""
    return reports.owner_scorecard(quality_360(spark, folder, as_of))


def remediation_queue(
    spark: SparkSession,
    folder: str,
    as_of: datetime = REPORT_TIME,
    length: int = reports.QUEUE_LENGTH,
) -> DataFrame:
    """Return each domain's lowest-scoring datasets, with the metric that offers the largest potential gain."""
    return reports.remediation_queue(quality_360(spark, folder, as_of), length)


def audit_sample(
    spark: SparkSession,
    folder: str,
    as_of: datetime = REPORT_TIME,
    seed: int = 0,
    per_stratum: int = reports.SAMPLE_PER_STRATUM,
) -> DataFrame:
    """Return a reproducible random sample of datasets for manual audit, stratified by domain and band."""
    return reports.audit_sample(quality_360(spark, folder, as_of), seed, per_stratum)


def validate_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory entries that distort the scorecard: missing fields, repeated ids and shared names."""
    return inventory.find_inventory_problems(
        read_table(spark, folder, "dataset_inventory")
    )


def inventory_changes(
    spark: SparkSession, folder: str, report_location: str | None = None
) -> DataFrame:
    """Preview the inventory diff from deploying the JSON files. Datasets in rejected files appear as removed."""
    parsed_df = checkpoint(
        files.parse_definition_files(
            _files(spark, folder, "json").where(col("kind") == "datasets")
        )
    )
    write_report(
        files.rejected_files(parsed_df),
        report_location or scratch_location(spark, "reports"),
        "rejected_files",
    )
    proposed_df = deploy.build_definition_rows(parsed_df, "datasets")
    return inventory.diff_inventories(
        read_table(spark, folder, "dataset_inventory"), proposed_df
    )


def unlisted_datasets(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return datasets that have monitors, alerts or catalog entries but are missing from the inventory."""
    return inventory.find_unlisted_datasets(
        *_read_feeds_and_inventory(spark, folder), as_of
    )


def match_misspelled_names(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest matching feed name for each inventory name without evidence."""
    return inventory.match_misspelled_names(*_read_feeds_and_inventory(spark, folder))


def freshness_monitor_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return critical datasets with no active monitor that runs often enough to check their freshness SLA."""
    monitors_df, inventory_df = (
        read_table(spark, folder, name)
        for name in ("monitor_payloads", "dataset_inventory")
    )
    return freshness.find_monitor_gaps(monitors_df, inventory_df)
