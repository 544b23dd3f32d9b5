"""Alert volume metrics: daily spikes, noisy datasets and ingestion delay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    lower,
    percentile_approx,
    sequence,
    trunc,
)

from trustgauge.functions.columns import null_to_zero
from trustgauge.functions.times import (
    DAY,
    SECOND,
    utc_start_of_day,
    validate_date_range,
    intervals_between,
    utc_date,
)
from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.plans.marts import select_active_fields
from trustgauge.sources.payloads import ALERT_LAYOUT, filter_with_name_and_timestamp

BASELINE_DAYS = 14
SPIKE_FACTOR = 2
MIN_SPIKE_ALERTS = 10
NOISY_SHARE_THRESHOLD = 0.002
DELAY_PERCENTILES = (50, 90, 99)

# Accuracy for percentile_approx; the maximum relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _count_daily_alerts(
    alerts: DataFrame, inventory: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count alert rows per domain for every day in the inclusive range: (domain_name, alert_date, alert_count)."""
    in_range = (col("ingested_at") >= utc_start_of_day(start_date)) & (
        col("ingested_at") < utc_start_of_day(end_date + DAY)
    )
    dataset_counts = (
        ALERT_LAYOUT.extract(alerts.where(in_range), "dataset_name")
        .groupBy("dataset_name", utc_date("ingested_at").alias("alert_date"))
        .count()
    )
    domain_datasets = (
        select_active_fields(inventory, "domain_name", "dataset_name")
        .dropna(subset="dataset_name")
        .distinct()
    )
    dates = explode(sequence(lit(start_date), lit(end_date)))
    date_spine = (
        domain_datasets.select("domain_name").distinct().withColumn("alert_date", dates)
    )
    return (
        union_all(
            [
                lookup_join(domain_datasets, dataset_counts, ["dataset_name"], "inner"),
                date_spine,
            ]
        )
        .groupBy("domain_name", "alert_date")
        .agg(null_to_zero(F.sum("count")).alias("alert_count"))
    )


def detect_volume_spikes(
    alerts: DataFrame, inventory: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Flag spikes in each domain's daily alert count against its trailing average, including days with no alerts."""
    validate_date_range(start_date, end_date)
    baseline_window = (
        Window.partitionBy("domain_name")
        .orderBy("alert_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    alert_count = col("alert_count")
    return (
        _count_daily_alerts(
            alerts, inventory, start_date - BASELINE_DAYS * DAY, end_date
        )
        .withColumn("baseline", avg(alert_count).over(baseline_window))
        .where(col("alert_date") >= start_date)
        .withColumn(
            "is_spike",
            (alert_count >= MIN_SPIKE_ALERTS)
            & (alert_count > SPIKE_FACTOR * col("baseline")),
        )
    )


def find_noisy_datasets(
    alerts: DataFrame, min_share: float = NOISY_SHARE_THRESHOLD
) -> DataFrame:
    """Return the datasets that account for at least `min_share` of a week's alert rows.

    The counts are exact. Only the heavy hitters matter, and partial aggregation reduces each to one row per
    task, so a sketch would save little.
    """
    counts = (
        filter_with_name_and_timestamp(ALERT_LAYOUT.extract(alerts, "dataset_name"))
        .groupBy(
            trunc(utc_date("ingested_at"), "week").alias("week_start"), "dataset_name"
        )
        .agg(count("*").alias("estimated_rows"))
    )
    weekly_totals = counts.groupBy("week_start").agg(
        F.sum("estimated_rows").alias("week_rows")
    )
    return lookup_join(counts, weekly_totals, ["week_start"]).where(
        col("estimated_rows") / col("week_rows") >= min_share
    )


def estimate_delay_quantiles(alerts: DataFrame) -> DataFrame:
    """Estimate delay percentiles by severity, in seconds from an alert being raised to its first ingestion."""
    delays = (
        ALERT_LAYOUT.extract(alerts, "alert_id", "raised_at", "severity")
        .dropna(subset=["ingested_at", "alert_id", "raised_at"])
        .groupBy("alert_id", "raised_at", lower("severity").alias("severity"))
        .agg(
            intervals_between("raised_at", F.min("ingested_at"), SECOND).alias(
                "seconds"
            )
        )
    )
    quantiles = percentile_approx(
        "seconds",
        [percentile / 100 for percentile in DELAY_PERCENTILES],
        _QUANTILE_ACCURACY,
    )
    return delays.groupBy("severity").agg(
        count("*").alias("alert_count"),
        *[
            quantiles[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(DELAY_PERCENTILES)
        ],
    )
