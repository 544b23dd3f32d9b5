"""The scorecard's staging and mart plans as named queries over a folder of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trustgauge.plans import marts, staging
from trustgauge.sources.tables import REPORT_TIME, read_feeds, read_table


def stage_monitors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each monitor payload with its normalised dataset name."""
    return staging.stage_monitors(read_table(spark, folder, "monitor_payloads"))


def stage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each alert payload with its date, normalised dataset name and severity."""
    return staging.stage_alerts(read_table(spark, folder, "alert_payloads"))


def stage_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each catalog payload with its dataset name, endorsement, owner, steward and lineage flag."""
    return staging.stage_assets(read_table(spark, folder, "asset_payloads"))


def stage_metric_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the stored metric definitions into typed columns."""
    return staging.stage_metric_definitions(
        read_table(spark, folder, "metric_definitions")
    )


def stage_critical_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the stored inventory of critical datasets into typed columns."""
    return staging.stage_critical_datasets(
        read_table(spark, folder, "dataset_inventory")
    )


def active_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active inventory rows that the scorecard covers."""
    return marts.active_datasets(read_table(spark, folder, "dataset_inventory"))


def evidence_counts(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count monitor rows and recent alert rows per dataset name, including non-critical datasets."""
    monitors, alerts = (
        read_table(spark, folder, name)
        for name in ("monitor_payloads", "alert_payloads")
    )
    return marts.evidence_counts(monitors, alerts, as_of)


def latest_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest catalog attributes per dataset name, including non-critical datasets."""
    return marts.latest_assets(read_table(spark, folder, "asset_payloads"))


def quality_360(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each active critical dataset with its monitor count, recent alert count and latest catalog attributes."""
    return marts.quality_360(
        read_feeds(spark, folder), read_table(spark, folder, "dataset_inventory"), as_of
    )


def metric_scores(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Score every active critical dataset on each of the five built-in metrics."""
    return marts.metric_scores(quality_360(spark, folder, as_of))


def dataset_scores(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute one weighted quality score and status band per critical dataset."""
    return marts.dataset_scores(metric_scores(spark, folder, as_of))


def domain_scores(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute each business domain's score and status band (Green, Yellow or Red)."""
    return marts.domain_scores(dataset_scores(spark, folder, as_of))
