"""Alert triage: owner lookup, sessionization into incidents, and deduplicated counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from trustgauge.functions.times import add_duration, time_bucket
from trustgauge.operators.groups import union_all
from trustgauge.operators.timeline import as_of_join
from trustgauge.plans.marts import is_recent_alert
from trustgauge.runtime import materialize
from trustgauge.sources.payloads import (
    ALERT_LAYOUT,
    ASSET_LAYOUT,
    MONITOR_LAYOUT,
    filter_with_name_and_timestamp,
)

EPISODE_GAP = timedelta(minutes=60)

_MIN_LONG = -(2**63)


def with_owner(alerts: DataFrame, assets: DataFrame) -> DataFrame:
    """Enrich each alert with the catalog owner and steward as of its ingestion time."""
    alert_cols = ("dataset_name", "alert_id", "severity")
    asset_cols = ("endorsed", "owner", "steward")
    parsed_alerts = materialize(
        filter_with_name_and_timestamp(
            ALERT_LAYOUT.extract(alerts, *alert_cols)
        ).select("ingested_at", *alert_cols)
    )
    asset_history = filter_with_name_and_timestamp(
        ASSET_LAYOUT.extract(assets, "dataset_name", *asset_cols)
    ).select(
        "dataset_name",
        "ingested_at",
        struct(col("ingested_at").alias("asset_seen_at"), *asset_cols).alias("listing"),
    )
    return as_of_join(
        parsed_alerts, asset_history, "dataset_name", "ingested_at"
    ).select(
        *parsed_alerts.columns,
        "listing.asset_seen_at",
        "listing.owner",
        "listing.steward",
    )


def sessionize_alerts(alerts: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Group each dataset's distinct alerts into incidents that are more than `gap` apart.

    Alerts in the same time bucket of width `gap` always belong to the same incident, so each bucket is
    pre-aggregated. A dataset's window partition then holds at most one row per bucket, regardless of alert volume.
    """
    dedup_keys = ("dataset_name", "alert_id", "raised_at")
    distinct_alerts = (
        ALERT_LAYOUT.extract(alerts, *dedup_keys)
        .select(*dedup_keys)
        .dropna()
        .distinct()
    )
    buckets = distinct_alerts.groupBy(
        "dataset_name", time_bucket("raised_at", gap).alias("slot")
    ).agg(
        F.min("raised_at").alias("first_at"),
        F.max("raised_at").alias("last_at"),
        count("*").alias("alerts"),
    )
    dataset_window = Window.partitionBy("dataset_name").orderBy("slot")
    return (
        buckets.withColumn(
            "starts",
            col("first_at") > add_duration(lag("last_at").over(dataset_window), gap),
        )
        .withColumn("episode", count_if("starts").over(dataset_window))
        .groupBy("dataset_name", "episode")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("alerts").alias("alert_count"),
        )
        .drop("episode")
    )


def count_distinct_evidence(
    monitors: DataFrame, alerts: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Count distinct monitors and recent alerts per dataset, alongside the raw row counts that re-ingestion inflates.

    A monitor is active unless any record with its latest ingestion time marks it inactive.
    """
    monitor_rows = MONITOR_LAYOUT.extract(
        monitors, "dataset_name", "monitor_id", "active"
    ).select(
        "dataset_name",
        "monitor_id",
        "active",
        coalesce(unix_micros("ingested_at"), lit(_MIN_LONG)).alias("listed_at"),
    )
    alert_rows = ALERT_LAYOUT.extract(
        alerts.where(is_recent_alert(as_of)), "dataset_name", "alert_id"
    ).select("dataset_name", "alert_id", lit(True).alias("is_alert"))
    last_inactive_at = F.max(when(~col("active"), col("listed_at")))
    counts_by_id = (
        union_all([monitor_rows, alert_rows])
        .where(col("dataset_name").isNotNull())
        .groupBy("dataset_name", "monitor_id", "alert_id")
        .agg(
            count("listed_at").alias("monitor_rows"),
            count("is_alert").alias("alert_rows"),
            (~F.max("listed_at").eqNullSafe(last_inactive_at)).alias("active"),
        )
    )
    return counts_by_id.groupBy("dataset_name").agg(
        F.sum("monitor_rows").alias("monitor_rows"),
        count("monitor_id").alias("distinct_monitors"),
        count_if(col("active") & col("monitor_id").isNotNull()).alias(
            "active_monitors"
        ),
        F.sum("alert_rows").alias("alert_rows_7d"),
        count("alert_id").alias("distinct_alerts_7d"),
    )
