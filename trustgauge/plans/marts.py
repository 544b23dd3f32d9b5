"""Mart plans that compute a score for every critical dataset and business domain from the raw logs.

`as_of` is the report time and defaults to the current time. It sets the report date and the start of the alert
window, but doesn't filter out later rows. Use `quality.history` for point-in-time scores.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    when,
)

from trustgauge.functions.columns import is_true, null_to_zero
from trustgauge.functions.scores import score_band, weighted_mean
from trustgauge.functions.times import timestamp_or_now, add_duration, utc_date
from trustgauge.operators.groups import max_row_per_key, union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.plans.metrics import ALERT_WINDOW, BUILT_IN_METRICS, built_in_score
from trustgauge.plans.staging import stage_assets, stage_critical_datasets
from trustgauge.sources.payloads import (
    ALERT_LAYOUT,
    CATALOG_ATTRIBUTES,
    INVENTORY_LAYOUT,
    MONITOR_LAYOUT,
    filter_with_name_and_timestamp,
)
from trustgauge.sources.tables import Feeds

DATASET_KEY = ("dataset_id", "dataset_name", "domain_name")
INVENTORY_COLUMNS = tuple(name for name in INVENTORY_LAYOUT.fields if name != "notes")


def is_recent_alert(as_of: datetime | None) -> Column:
    """Return a predicate for alerts ingested at or after the start of the alert window."""
    return col("ingested_at") >= add_duration(timestamp_or_now(as_of), -ALERT_WINDOW)


def is_active() -> Column:
    """Return a predicate for active inventory entries, treating a null `is_active` as true."""
    return coalesce("is_active", lit(True))


def active_datasets(inventory: DataFrame) -> DataFrame:
    """Return the staged inventory rows that are active and therefore scored."""
    return stage_critical_datasets(inventory).where(is_active())


def select_active_fields(inventory: DataFrame, *fields: str) -> DataFrame:
    """Select the given `fields` of `active_datasets` without parsing the others."""
    return (
        INVENTORY_LAYOUT.extract(inventory, *fields, "is_active")
        .where(is_active())
        .select(*fields)
    )


def evidence_counts(
    monitors: DataFrame, alerts: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Count all-time monitor rows and recent alert rows per dataset name in a single aggregation.

    Every ingestion run appends its records again, and these counts include the duplicates. See `alerts.triage`
    for distinct counts.
    """
    combined = union_all(
        layout.extract(raw, "dataset_name").select(
            "dataset_name", lit(layout is ALERT_LAYOUT).alias("is_alert")
        )
        for layout, raw in (
            (MONITOR_LAYOUT, monitors),
            (ALERT_LAYOUT, alerts.where(is_recent_alert(as_of))),
        )
    )
    return (
        combined.where(col("dataset_name").isNotNull())
        .groupBy("dataset_name")
        .agg(
            count_if(~col("is_alert")).alias("monitor_count"),
            count_if("is_alert").alias("alert_count_7d"),
        )
    )


def latest_assets(assets: DataFrame) -> DataFrame:
    """Return each dataset name's catalog attributes, all taken from its latest record in the raw asset log."""
    return max_row_per_key(
        filter_with_name_and_timestamp(stage_assets(assets)),
        ["dataset_name"],
        ["ingested_at", *CATALOG_ATTRIBUTES],
    )


def quality_360(
    feeds: Feeds, inventory: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Enrich each active inventory row with its monitor count, recent alert count and latest catalog attributes.

    These rows are the "profiles" that all scores are computed from. Each log is partially aggregated by dataset
    name before its shuffle, and joining the counts to the attributes needs no further shuffle.
    """
    counts = evidence_counts(feeds.monitors, feeds.alerts, as_of)
    evidence = counts.join(latest_assets(feeds.assets), "dataset_name", "full")
    return lookup_join(
        select_active_fields(inventory, *INVENTORY_COLUMNS), evidence, ["dataset_name"]
    ).select(
        utc_date(timestamp_or_now(as_of)).alias("report_date"),
        *INVENTORY_COLUMNS,
        null_to_zero("monitor_count").alias("monitor_count"),
        null_to_zero("alert_count_7d").alias("alert_count_7d"),
        is_true("endorsed").alias("endorsed"),
        "owner",
        "steward",
        is_true("lineage_present").alias("lineage_present"),
        when(col("monitor_count") > 0, 1).otherwise(0).alias("monitored_dataset_flag"),
    )


def metric_scores(profiles: DataFrame) -> DataFrame:
    """Explode each profile into five rows, one per built-in metric."""
    return profiles.select(
        "report_date",
        *DATASET_KEY,
        inline(array(*[m.as_row() for m in BUILT_IN_METRICS])),
    )


def dataset_scores(scored_metrics: DataFrame) -> DataFrame:
    """Compute one weighted score and band per dataset, merging duplicate inventory rows."""
    return (
        scored_metrics.groupBy("report_date", *DATASET_KEY)
        .agg(weighted_mean("metric_score", "weight").alias("dataset_score"))
        .withColumn("dataset_status", score_band("dataset_score"))
    )


def domain_scores(scored_datasets: DataFrame) -> DataFrame:
    """Compute the mean score, band and dataset count for each domain."""
    score = avg("dataset_score")
    return scored_datasets.groupBy("report_date", "domain_name").agg(
        score.alias("domain_score"),
        score_band(score).alias("domain_status"),
        count("*").alias("dataset_count"),
    )


def with_score(profiles: DataFrame) -> DataFrame:
    """Add the built-in `dataset_score` and `dataset_status` to each profile, without a shuffle."""
    scored = profiles.withColumn("dataset_score", built_in_score())
    return scored.withColumn("dataset_status", score_band("dataset_score"))
