"""Streaming jobs that maintain incremental views of the alert stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from trustgauge.functions.columns import null_to_zero
from trustgauge.functions.times import add_duration, time_bucket
from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import broadcast_if_small, lookup_join
from trustgauge.plans.metrics import ALERT_HEALTH, ALERT_WINDOW
from trustgauge.runtime import cached
from trustgauge.sinks.keyed_table import KeyedTable
from trustgauge.sinks.table import Table
from trustgauge.sources.payloads import (
    ALERT_LAYOUT,
    MONITOR_LAYOUT,
    filter_with_name_and_timestamp,
)
from trustgauge.streaming.job import BatchLog, StreamingJob

MATCH_WINDOW = timedelta(days=7)

_OBSERVATION_COLUMNS = ("monitor_id", "ingested_at", "alert_id", "active")


class AlertWindows(StreamingJob):
    """Computes alert counts and alert-health scores per dataset in 7-day sliding windows from each UTC midnight."""

    @property
    def table(self) -> KeyedTable:
        schema = """
            dataset_name STRING, window_start TIMESTAMP, window_end TIMESTAMP, alert_count BIGINT,
            metric_score DOUBLE"""
        return self._keyed_table(
            "alert_windows", schema, "dataset_name", "window_start"
        )

    def start(self, alerts_df: DataFrame) -> StreamingQuery:
        scores_df = (
            filter_with_name_and_timestamp(
                ALERT_LAYOUT.extract(alerts_df, "dataset_name")
            )
            .groupBy(
                "dataset_name",
                window("ingested_at", f"{ALERT_WINDOW.days} days", "1 day"),
            )
            .agg(count("*").alias("alert_count_7d"))
            .select(
                "dataset_name",
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                col("alert_count_7d").alias("alert_count"),
                ALERT_HEALTH.score().alias("metric_score"),
            )
        )
        return self._start_upserts(scores_df, self.table)


class AlertLifecycle(StreamingJob):
    """Merges repeated observations into one current record per alert, and emits each alert to `new_alerts` once.

    Streaming state holds one small row per alert and timestamp, so neither a frequently observed alert nor heavy
    duplication causes task skew. The state rows updated by each batch are then merged into the stored records.
    """

    @property
    def table(self) -> KeyedTable:
        schema = """
            alert_id STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, listing_count BIGINT, last_state STRING,
            closed_at TIMESTAMP, is_new BOOLEAN"""
        return self._keyed_table("alert_lifecycle", schema, "alert_id")

    @property
    def new_alerts(self) -> BatchLog:
        return self._batch_log("new_alerts", "alert_id STRING, first_seen TIMESTAMP")

    def start(self, alerts_df: DataFrame) -> StreamingQuery:
        observations_df = (
            ALERT_LAYOUT.extract(alerts_df, "alert_id", "state")
            .dropna(subset=["alert_id", "ingested_at"])
            .withColumn("batch_time", current_timestamp())
            .groupBy("alert_id", "ingested_at")
            .agg(
                F.max("state").alias("state"),
                bool_or(col("state") == "closed").alias("closed"),
                # The batch timestamp is stable across retries, so this is true only in a key's first batch.
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )
        return self._start_upserts(
            observations_df, self.table, prepare=self._fold, then=self._announce
        )

    def _fold(self, observations_df: DataFrame) -> DataFrame:
        """Merge changed observations with the stored records and return the updated record for each affected alert."""
        updates_df = observations_df.groupBy("alert_id").agg(
            F.min("ingested_at").alias("first_seen"),
            F.max(struct("ingested_at", "state")).alias("last"),
            count_if("is_new").alias("listing_count"),
            F.min(when(col("closed"), col("ingested_at"))).alias("closed_at"),
        )
        existing_df = self.table.read(matching=observations_df.select("alert_id"))
        existing_df = existing_df.withColumnsRenamed(
            {"last_seen": "ingested_at", "last_state": "state"}
        )
        latest = greatest("last", struct("old.ingested_at", "old.state"))
        return updates_df.join(
            existing_df.select("alert_id", struct("*").alias("old")), "alert_id", "left"
        ).select(
            "alert_id",
            least("first_seen", "old.first_seen").alias("first_seen"),
            latest["ingested_at"].alias("last_seen"),
            (col("listing_count") + null_to_zero("old.listing_count")).alias(
                "listing_count"
            ),
            latest["state"].alias("last_state"),
            least("closed_at", "old.closed_at").alias("closed_at"),
            col("old").isNull().alias("is_new"),
        )

    def _announce(self, changes_df: DataFrame, batch_id: int) -> None:
        self.new_alerts.append(changes_df.where("is_new"), batch_id)


class AlertMonitorMatches(StreamingJob):
    """Joins each alert to its monitor's observations from the preceding seven days, regardless of arrival order.

    A stream-stream join without a watermark would keep both streams in executor state indefinitely and send each
    hot monitor key to one task. Instead, history is stored in a table partitioned by week. Each batch reads only
    its own monitors in the weeks it can match, using batch joins whose skewed partitions Spark can split.
    """

    @property
    def matches(self) -> BatchLog:
        schema = "alert_id STRING, alert_at TIMESTAMP, monitor_id STRING, monitor_at TIMESTAMP, monitor_active BOOLEAN"
        return self._batch_log("alert_monitor_matches", schema)

    @property
    def _seen(self) -> Table:
        """The deduplicated history of both streams. Rows with a null `alert_id` are monitor observations."""
        schema = """
            monitor_id STRING, ingested_at TIMESTAMP, alert_id STRING, active BOOLEAN, week BIGINT, batch_id BIGINT"""
        return Table(
            self.spark, f"{self.location}/seen_rows", schema, ("week", "batch_id")
        )

    def start(self, alerts_df: DataFrame, monitors_df: DataFrame) -> StreamingQuery:
        parsed_alerts_df = (
            ALERT_LAYOUT.extract(alerts_df, "monitor_id", "alert_id")
            .dropna(subset="alert_id")
            .drop("record")
        )
        parsed_monitors_df = MONITOR_LAYOUT.extract(
            monitors_df, "monitor_id", "active"
        ).drop("record")
        observations_df = union_all([parsed_alerts_df, parsed_monitors_df]).dropna(
            subset=["ingested_at", "monitor_id"]
        )
        return self._start(
            observations_df.select(*_OBSERVATION_COLUMNS), self._match_batch
        )

    def _match_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        week = time_bucket("ingested_at", MATCH_WINDOW)
        with cached(batch_df.distinct()) as deduped_df:
            # Safe to collect: the number of distinct weeks is bounded by the date range, regardless of row count.
            weeks = {
                batch_week + offset
                for (batch_week,) in deduped_df.select(week).distinct().collect()
                for offset in (-1, 0, 1)
            }
            if not weeks:
                return
            candidates_df = (
                self._seen.read_partitions(weeks)
                .where(col("batch_id") < batch_id)
                .select(*_OBSERVATION_COLUMNS)
            )
            monitor_ids_df = broadcast_if_small(
                deduped_df.select("monitor_id").distinct()
            )
            history_df = lookup_join(
                candidates_df, monitor_ids_df, ["monitor_id"], "left_semi"
            )
            with cached(
                lookup_join(deduped_df, history_df, _OBSERVATION_COLUMNS, "left_anti")
            ) as new_df:
                matches_df = _join_alerts_to_monitors(
                    new_df, history_df.unionByName(new_df)
                ).unionByName(_join_alerts_to_monitors(history_df, new_df))
                self.matches.append(matches_df, batch_id)
                self._seen.replace_partitions(
                    new_df.withColumns({"week": week, "batch_id": lit(batch_id)})
                )


def _join_alerts_to_monitors(
    alert_source_df: DataFrame, monitor_source_df: DataFrame
) -> DataFrame:
    """Join the alerts in `alert_source_df` to the monitor observations in `monitor_source_df`.

    The week is part of the join key, so an alert is never compared with its monitor's older history.
    """
    week = time_bucket("ingested_at", MATCH_WINDOW)
    is_alert = col("alert_id").isNotNull()
    alerts_df = alert_source_df.where(is_alert).select(
        "alert_id",
        col("ingested_at").alias("alert_at"),
        "monitor_id",
        week.alias("week"),
    )
    monitors_df = monitor_source_df.where(~is_alert).select(
        "monitor_id",
        col("ingested_at").alias("monitor_at"),
        col("active").alias("monitor_active"),
        explode(array(week, week + 1)).alias("week"),
    )
    is_in_window = col("monitor_at").between(
        add_duration("alert_at", -MATCH_WINDOW), col("alert_at")
    )
    return alerts_df.join(monitors_df, ["monitor_id", "week"]).where(is_in_window)
