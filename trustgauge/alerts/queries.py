"""Named queries for alert triage and volume analysis over a folder of input tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from trustgauge.alerts import triage, volume
from trustgauge.sources.tables import REPORT_TIME, read_table

LAST_DAY = REPORT_TIME.date()
FIRST_DAY = LAST_DAY - timedelta(days=46)


def alerts_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Return each alert with the catalog owner and steward as of its ingestion time."""
    return triage.with_owner(
        read_table(spark, folder, "alert_payloads"),
        read_table(spark, folder, "asset_payloads"),
    )


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each dataset's alerts and return one row per incident."""
    return triage.sessionize_alerts(read_table(spark, folder, "alert_payloads"))


def distinct_evidence_counts(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return distinct monitor and alert counts per dataset, alongside the scorecard's raw row counts."""
    monitors, alerts = (
        read_table(spark, folder, name)
        for name in ("monitor_payloads", "alert_payloads")
    )
    return triage.count_distinct_evidence(monitors, alerts, as_of)


def alert_volume_spikes(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return daily alert volume per domain, flagging spikes above the domain's recent baseline."""
    alerts, inventory = (
        read_table(spark, folder, name)
        for name in ("alert_payloads", "dataset_inventory")
    )
    return volume.detect_volume_spikes(alerts, inventory, first_day, last_day)


def approx_noisy_datasets(
    spark: SparkSession, folder: str, share: float = volume.NOISY_SHARE_THRESHOLD
) -> DataFrame:
    """Return the datasets that dominate each week's alert volume (heavy hitters)."""
    return volume.find_noisy_datasets(
        read_table(spark, folder, "alert_payloads"), share
    )


def approx_alert_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of alert ingestion delay by severity."""
    return volume.estimate_delay_quantiles(read_table(spark, folder, "alert_payloads"))
