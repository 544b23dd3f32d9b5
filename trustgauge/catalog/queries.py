"""Named queries for catalog history, aliases and lineage over a folder of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trustgauge.catalog import aliases, lineage, versions
from trustgauge.sources.tables import REPORT_TIME, read_feeds, read_table


def asset_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ownership and endorsement history of each dataset."""
    return versions.asset_history(read_table(spark, folder, "asset_payloads"))


def dataset_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group each dataset's current and former names so that its evidence can be merged."""
    return aliases.resolve_alias_groups(read_table(spark, folder, "asset_payloads"))


def alias_adjusted_scores(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Rescore each critical dataset that has aliases, including the evidence recorded under them."""
    inventory = read_table(spark, folder, "dataset_inventory")
    return aliases.compute_alias_adjusted_scores(
        read_feeds(spark, folder), inventory, as_of
    )


def lineage_alert_impact(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the datasets potentially affected by a recent critical alert."""
    assets, alerts = (
        read_table(spark, folder, name) for name in ("asset_payloads", "alert_payloads")
    )
    return lineage.compute_alert_impact(assets, alerts, as_of)


def lineage_personal_data_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return critical datasets that are derived from PII but aren't flagged as containing it."""
    assets, inventory = (
        read_table(spark, folder, name)
        for name in ("asset_payloads", "dataset_inventory")
    )
    return lineage.find_personal_data_gaps(assets, inventory)


def lineage_blast_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total and critical downstream dependents of each dataset."""
    tables = ("asset_payloads", "dataset_inventory", "monitor_payloads")
    return lineage.compute_blast_radius(
        *(read_table(spark, folder, name) for name in tables)
    )
