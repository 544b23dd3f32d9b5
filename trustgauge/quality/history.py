"""Rebuild historical daily dataset scores from the raw logs in a single pass.

Each day is scored as of 00:00 UTC, using the rows ingested by then and the current inventory. Logs are aggregated
to the days on which a dataset's evidence changes, and are expanded to one row per day only in the final step.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
)

from trustgauge.functions.columns import matching_labels, null_to_zero
from trustgauge.functions.scores import score_band
from trustgauge.functions.times import (
    DAY,
    utc_start_of_day,
    validate_date_range,
    intervals_between,
)
from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.plans.marts import DATASET_KEY, select_active_fields, with_score
from trustgauge.plans.metrics import ALERT_WINDOW, BUILT_IN_METRICS
from trustgauge.plans.staging import stage_alerts, stage_assets, stage_monitors
from trustgauge.sinks.table import Table
from trustgauge.sources.payloads import CATALOG_ATTRIBUTES
from trustgauge.sources.tables import Feeds, table_location

_HISTORY_SCHEMA = """
    report_date DATE NOT NULL, dataset_id STRING, dataset_name STRING, domain_name STRING,
    dataset_score DOUBLE NOT NULL, dataset_status STRING NOT NULL"""


def _daily_changes(
    feeds: Feeds, datasets_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return monitor and alert count deltas and the latest asset record per dataset name and zero-based `day`.

    Every dataset in `datasets_df` gets a row for day 0, even if it has no evidence.
    """
    start_time = utc_start_of_day(first_day)
    ingested_at = col("ingested_at")
    filtered_feeds = feeds.where(ingested_at <= utc_start_of_day(last_day))
    effective_day = greatest(-intervals_between(ingested_at, start_time, DAY), lit(0))
    expiry_day = intervals_between(start_time, ingested_at, DAY) + ALERT_WINDOW.days + 1

    def build_alert_delta(day: Column, delta: int) -> Column:
        return struct(day.alias("day"), lit(delta).alias("alerts"))

    monitors_df = stage_monitors(filtered_feeds.monitors).select(
        "dataset_name", effective_day.alias("day"), lit(1).alias("monitors")
    )
    alerts_df = stage_alerts(
        filtered_feeds.alerts.where(
            ingested_at >= utc_start_of_day(first_day - ALERT_WINDOW)
        )
    ).select(
        "dataset_name",
        inline(
            array(
                build_alert_delta(effective_day, 1), build_alert_delta(expiry_day, -1)
            )
        ),
    )
    in_range = col("dataset_name").isNotNull() & (
        col("day") <= (last_day - first_day).days
    )
    baseline_df = datasets_df.select("dataset_name", lit(0).alias("day"))
    deltas_df = (
        union_all([monitors_df.where(in_range), alerts_df.where(in_range), baseline_df])
        .groupBy("dataset_name", "day")
        .agg(F.sum("monitors").alias("monitors"), F.sum("alerts").alias("alerts"))
    )
    latest_assets_df = (
        stage_assets(filtered_feeds.assets)
        .where(col("dataset_name").isNotNull())
        .groupBy("dataset_name", effective_day.alias("day"))
        .agg(F.max(struct(ingested_at, *CATALOG_ATTRIBUTES)).alias("listing"))
    )
    return deltas_df.join(latest_assets_df, ["dataset_name", "day"], "full")


def _score_periods(
    feeds: Feeds, inventory_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each dataset's periods of unchanged evidence, with `scores` and the previous period's in `before`."""
    validate_date_range(first_day, last_day)
    datasets_df = select_active_fields(inventory_df, *DATASET_KEY)
    # After aggregation each dataset name has at most one row per day in the range, so window partitions are small.
    dataset_window = Window.partitionBy("dataset_name").orderBy("day")
    evidence_df = _daily_changes(feeds, datasets_df, first_day, last_day).withColumns(
        {
            "monitor_count": null_to_zero(F.sum("monitors").over(dataset_window)),
            "alert_count_7d": null_to_zero(F.sum("alerts").over(dataset_window)),
            "listing": last("listing", ignorenulls=True).over(dataset_window),
        }
    )
    metric_scores = [
        metric.score().alias(metric.metric_id) for metric in BUILT_IN_METRICS
    ]
    scored_df = with_score(evidence_df.select("*", "listing.*")).select(
        "dataset_name",
        "day",
        date_add(lit(first_day), col("day").cast("int")).alias("from_date"),
        struct("dataset_score", "dataset_status", *metric_scores).alias("scores"),
    )
    periods_df = scored_df.withColumns(
        {
            "to_date": coalesce(
                date_sub(lead("from_date").over(dataset_window), 1), lit(last_day)
            ),
            "before": lag("scores").over(dataset_window),
        }
    )
    return lookup_join(datasets_df.distinct(), periods_df, ["dataset_name"], "inner")


def score_history(
    feeds: Feeds, inventory_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each dataset's daily score and band from `first_day` to `last_day`, inclusive."""
    return _score_periods(feeds, inventory_df, first_day, last_day).select(
        explode(sequence("from_date", "to_date")).alias("report_date"),
        *DATASET_KEY,
        "scores.dataset_score",
        "scores.dataset_status",
    )


def history_table(spark: SparkSession, location: str) -> Table:
    """Return the score history table under `location`, partitioned by report date."""
    return Table(
        spark,
        table_location(location, "dataset_score_history"),
        _HISTORY_SCHEMA,
        ("report_date",),
    )


def backfill(
    feeds: Feeds,
    inventory_df: DataFrame,
    first_day: date,
    last_day: date,
    location: str,
) -> DataFrame:
    """Overwrite the history partitions for a date range and read them back. Dates with no scores are cleared."""
    table = history_table(inventory_df.sparkSession, location)
    partition_dates = [
        first_day + offset * DAY for offset in range((last_day - first_day).days + 1)
    ]
    table.replace_partitions(
        score_history(feeds, inventory_df, first_day, last_day), partition_dates
    )
    return table.read().where(col("report_date").between(first_day, last_day))


def band_changes(
    feeds: Feeds, inventory_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each dataset's band transitions by date, with the metrics whose scores changed."""
    new_scores = col("scores")
    old_scores = col("before")
    metric_ids = sorted(metric.metric_id for metric in BUILT_IN_METRICS)
    periods_df = _score_periods(feeds, inventory_df, first_day, last_day)
    return periods_df.where(
        new_scores["dataset_status"] != old_scores["dataset_status"]
    ).select(
        col("from_date").alias("report_date"),
        *DATASET_KEY,
        old_scores["dataset_score"].alias("old_score"),
        old_scores["dataset_status"].alias("old_status"),
        new_scores["dataset_score"].alias("new_score"),
        new_scores["dataset_status"].alias("new_status"),
        matching_labels(
            {
                metric_id: new_scores[metric_id] != old_scores[metric_id]
                for metric_id in metric_ids
            }
        ).alias("changed_metrics"),
    )


def domain_trend(history_df: DataFrame) -> DataFrame:
    """Return each domain's daily score and Red dataset count, along with its score seven days earlier."""
    daily_df = history_df.groupBy("report_date", "domain_name").agg(
        count("*").alias("dataset_count"),
        count_if(col("dataset_status") == "Red").alias("red_count"),
        avg("dataset_score").alias("domain_score"),
    )
    prior_week_window = (
        Window.partitionBy("domain_name")
        .orderBy(unix_date("report_date"))
        .rangeBetween(-7, -7)
    )
    return daily_df.withColumns(
        {
            "domain_status": score_band("domain_score"),
            "score_week_before": F.max("domain_score").over(prior_week_window),
        }
    )
