"""Named queries that run the streaming jobs.

Each query replays full input tables as streams of several micro-batches, writes to a scratch location, and
returns the job's final output.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trustgauge.runtime import run_concurrently, scratch_location
from trustgauge.sources.arrivals import replay
from trustgauge.sources.tables import FEED_TABLES, REPORT_TIME, Feeds, read_table
from trustgauge.streaming.alerts import (
    AlertLifecycle,
    AlertMonitorMatches,
    AlertWindows,
)
from trustgauge.streaming.landing import ResponseLanding
from trustgauge.streaming.maturity import EnvironmentScores, GateDecisions
from trustgauge.streaming.scorecard import DatasetScores, LatestAssets


def _replay_all(spark: SparkSession, input_dir: str, *tables: str) -> list[DataFrame]:
    return run_concurrently(
        spark, [partial(replay, spark, input_dir, table) for table in tables]
    )


def stream_land_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest responses into the raw logs exactly once and return daily response, failure and record counts."""
    job = ResponseLanding(spark, scratch_location(spark, "landing"))
    job.start(replay(spark, input_dir, "api_responses")).awaitTermination()
    return job.daily_counts()


def stream_alert_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute rolling seven-day alert counts and the alert-health score per dataset."""
    job = AlertWindows(spark, scratch_location(spark, "alert-windows"))
    job.start(replay(spark, input_dir, "alert_payloads")).awaitTermination()
    return job.table.read()


def stream_alert_lifecycle(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge repeated alert records into one current record per alert."""
    job = AlertLifecycle(spark, scratch_location(spark, "alert-lifecycle"))
    job.start(replay(spark, input_dir, "alert_payloads")).awaitTermination()
    return job.table.read().drop("is_new")


def stream_alert_monitor_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join alerts to recent records of their monitor to detect disabled monitors."""
    job = AlertMonitorMatches(spark, scratch_location(spark, "alert-monitors"))
    job.start(
        *_replay_all(spark, input_dir, "alert_payloads", "monitor_payloads")
    ).awaitTermination()
    return job.matches.read()


def stream_latest_assets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest catalog metadata per dataset name from the asset stream."""
    job = LatestAssets(spark, scratch_location(spark, "latest-assets"))
    job.start(replay(spark, input_dir, "asset_payloads")).awaitTermination()
    return job.table.read()


def stream_dataset_scores(
    spark: SparkSession, input_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute the dataset scorecard incrementally from the monitor, alert and asset streams."""
    job = DatasetScores(spark, scratch_location(spark, "dataset-scores"))
    feeds = Feeds(*_replay_all(spark, input_dir, *FEED_TABLES.values()))
    job.start(
        feeds, read_table(spark, input_dir, "dataset_inventory"), as_of
    ).awaitTermination()
    return job.table.read()


def stream_environment_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each environment's maturity score and overall status incrementally from the check status stream."""
    job = EnvironmentScores(spark, scratch_location(spark, "environment-scores"))
    definitions = read_table(spark, input_dir, "check_definitions")
    job.start(
        replay(spark, input_dir, "check_statuses"), definitions
    ).awaitTermination()
    return job.table.read()


def stream_gate_decisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate gate requests as they arrive and return the audit log of decisions."""
    job = GateDecisions(spark, scratch_location(spark, "gate-decisions"))
    config, snapshots = (
        read_table(spark, input_dir, name)
        for name in ("maturity_config", "readiness_snapshots")
    )
    job.start(
        replay(spark, input_dir, "job_requests"), config, snapshots
    ).awaitTermination()
    return job.decisions.read()
