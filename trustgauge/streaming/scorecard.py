"""Streaming jobs for catalog metadata and dataset scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trustgauge.filesystem import Folder
from trustgauge.functions.times import to_utc
from trustgauge.operators.joins import lookup_join
from trustgauge.plans import marts
from trustgauge.quality.evidence import (
    evidence_table,
    score_evidence,
    summarize_evidence,
)
from trustgauge.runtime import materialize
from trustgauge.sinks.keyed_table import KeyedTable
from trustgauge.sources.tables import Feeds
from trustgauge.streaming.job import StreamingJob


class LatestAssets(StreamingJob):
    """Maintain the latest catalog metadata per dataset name. Late-arriving records never overwrite newer ones."""

    @property
    def table(self) -> KeyedTable:
        schema = """
            dataset_name STRING, ingested_at TIMESTAMP, endorsed BOOLEAN, owner STRING, steward STRING,
            lineage_present BOOLEAN"""
        return self._keyed_table("latest_assets", schema, "dataset_name")

    def start(self, assets: DataFrame) -> StreamingQuery:
        return self._start_upserts(marts.latest_assets(assets), self.table)


class DatasetScores(StreamingJob):
    """Maintain the dataset scorecard from the monitor, alert and asset feeds for a fixed inventory and report time.

    The streaming state holds aggregated evidence per dataset name. Each micro-batch rescores only affected datasets.
    """

    @property
    def table(self) -> KeyedTable:
        schema = """
            dataset_id STRING, dataset_name STRING, domain_name STRING, dataset_score DOUBLE, dataset_status STRING"""
        return self._keyed_table("dataset_scores", schema, *marts.DATASET_KEY)

    def _hold_to(self, as_of: datetime) -> None:
        """Reject a restart with a different report time, since existing alert counts depend on the original one."""
        marker_dir = Folder(self.spark, f"{self.location}/report_time")
        marker_name = f"{as_of:%Y%m%dT%H%M%S%fZ}"
        if marker_dir.names() not in ([], [marker_name]):
            raise ValueError(
                f"{self.location} keeps the scores as of {marker_dir.names()[0]}; use another location"
            )
        marker_dir.mark(marker_name)

    def start(
        self, feeds: Feeds, inventory: DataFrame, as_of: datetime
    ) -> StreamingQuery:
        self._hold_to(to_utc(as_of))
        datasets = materialize(
            marts.select_active_fields(inventory, *marts.DATASET_KEY).distinct()
        )
        filtered_feeds = feeds._replace(
            alerts=feeds.alerts.where(marts.is_recent_alert(as_of))
        )
        evidence = evidence_table(self.spark, self.location)

        def update_scores(updates_df: DataFrame, batch_id: int) -> None:
            self.table.upsert(
                score_evidence(
                    lookup_join(datasets, updates_df, ["dataset_name"], "inner")
                ),
                batch_id,
            )

        self.table.upsert(
            score_evidence(lookup_join(datasets, evidence.read(), ["dataset_name"])),
            "start",
        )
        return self._start_upserts(
            summarize_evidence(filtered_feeds).select("*", "listing.*"),
            evidence,
            then=update_scores,
        )
