"""Incrementally maintain a per-dataset evidence table from new log rows.

Every aggregate is a sum or a maximum, so the result is independent of batch order and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when

from trustgauge.functions.columns import null_to_zero
from trustgauge.operators.groups import union_all
from trustgauge.plans.marts import with_score
from trustgauge.plans.staging import stage_alerts, stage_assets, stage_monitors
from trustgauge.runtime import cached
from trustgauge.sinks.keyed_table import KeyedTable
from trustgauge.sources.payloads import CATALOG_ATTRIBUTES
from trustgauge.sources.tables import Feeds

_EVIDENCE_SCHEMA = """
    dataset_name STRING NOT NULL, monitor_count BIGINT NOT NULL, alert_count BIGINT NOT NULL,
    last_alert_at TIMESTAMP, asset_seen_at TIMESTAMP, endorsed BOOLEAN, owner STRING, steward STRING,
    lineage_present BOOLEAN"""

_LISTING_COLUMNS = ("asset_seen_at", *CATALOG_ATTRIBUTES)


def summarize_evidence(feeds: Feeds) -> DataFrame:
    """Aggregate batch or streaming logs to one row per dataset name, with its latest asset record in `listing`."""
    asset_record = when(col("asset_seen_at").isNotNull(), struct(*_LISTING_COLUMNS))
    monitors_df = stage_monitors(feeds.monitors).select(
        "dataset_name", lit(True).alias("is_monitor")
    )
    alerts_df = stage_alerts(feeds.alerts).select(
        "dataset_name", lit(True).alias("is_alert"), "ingested_at"
    )
    assets_df = stage_assets(feeds.assets).withColumnRenamed(
        "ingested_at", "asset_seen_at"
    )
    return (
        union_all(
            [
                monitors_df,
                alerts_df,
                assets_df.select("dataset_name", asset_record.alias("listing")),
            ]
        )
        .where(col("dataset_name").isNotNull())
        .groupBy("dataset_name")
        .agg(
            count("is_monitor").alias("monitor_count"),
            count("is_alert").alias("alert_count"),
            F.max("ingested_at").alias("last_alert_at"),
            F.max("listing").alias("listing"),
        )
    )


def score_evidence(evidence_df: DataFrame) -> DataFrame:
    """Add `dataset_score` and `dataset_status` to evidence rows. `alert_count` must cover only recent alerts."""
    return with_score(evidence_df.withColumnRenamed("alert_count", "alert_count_7d"))


def evidence_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{location}/dataset_evidence", _EVIDENCE_SCHEMA, ["dataset_name"]
    )


def merge_evidence(table: KeyedTable, updates_df: DataFrame) -> DataFrame:
    """Combine a batch's `summarize_evidence` output with the existing rows in `table` for the same dataset names."""
    existing_values = struct(
        "monitor_count",
        "alert_count",
        "last_alert_at",
        struct(*_LISTING_COLUMNS).alias("listing"),
    )
    existing_df = table.read(matching=updates_df.select("dataset_name"))
    joined_df = updates_df.join(
        existing_df.select("dataset_name", existing_values.alias("old")),
        "dataset_name",
        "left",
    )
    merged_df = joined_df.withColumns(
        {
            "monitor_count": col("monitor_count") + null_to_zero("old.monitor_count"),
            "alert_count": col("alert_count") + null_to_zero("old.alert_count"),
            "last_alert_at": greatest("last_alert_at", "old.last_alert_at"),
            "listing": greatest("listing", "old.listing"),
        }
    )
    return merged_df.select("*", "listing.*")


def refresh_evidence(table: KeyedTable, batch: Feeds, batch_name: str) -> bool:
    """Upsert the evidence from a batch of new log rows. Skip it and return False if it was already applied."""
    with cached(summarize_evidence(batch)) as updates_df:
        return table.upsert(merge_evidence(table, updates_df), batch_name)
