"""Streaming jobs for environment scores and gate decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.streaming import StreamingQuery

from trustgauge.maturity.standing import (
    checks_with_status,
    environment_scores,
    is_global,
)
from trustgauge.operators.groups import max_row_per_key
from trustgauge.operators.joins import lookup_join
from trustgauge.release.gate import evaluate_gate_requests
from trustgauge.runtime import materialize
from trustgauge.sinks.keyed_table import KeyedTable
from trustgauge.sources.requests import (
    get_distinct_environments,
    filter_requests_by_job,
)
from trustgauge.streaming.job import BatchLog, StreamingJob


class EnvironmentScores(StreamingJob):
    """Maintain each environment's maturity score and overall status from a stream of check statuses.

    The streaming state holds the latest status per environment and check. Each micro-batch recomputes scores
    for the environments it contains, or for all environments if it includes a global status.
    """

    @property
    def table(self) -> KeyedTable:
        schema = "env STRING, total_score DOUBLE, overall_status STRING, unknown_count BIGINT"
        return self._keyed_table("environment_scores", schema, "env")

    @property
    def newest_statuses(self) -> KeyedTable:
        schema = "env STRING, check_id STRING, updated_at TIMESTAMP, status STRING"
        return self._keyed_table("newest_statuses", schema, "env", "check_id")

    def start(self, statuses: DataFrame, definitions: DataFrame) -> StreamingQuery:
        checks = materialize(definitions)

        def update_scores(updates_df: DataFrame, batch_id: int) -> None:
            env_keys = updates_df.select(explode(array("env", lit(None))).alias("env"))
            latest_stored = self.newest_statuses.read(
                env_keys if updates_df.where(is_global()).isEmpty() else None
            )
            effective_checks = checks_with_status(
                latest_stored, latest_stored.select("env").dropna().distinct(), checks
            )
            self.table.upsert(environment_scores(effective_checks), batch_id)

        latest_statuses = max_row_per_key(
            statuses, ["env", "check_id"], ["updated_at", "status"]
        )
        return self._start_upserts(
            latest_statuses, self.newest_statuses, then=update_scores
        )


class GateDecisions(StreamingJob):
    """Evaluate each gate request as of its own timestamp and append the decision to an audit log."""

    @property
    def decisions(self) -> BatchLog:
        schema = """
            request_id BIGINT, env STRING, gate_mode STRING, outcome STRING, run_id STRING,
            blocked_reasons ARRAY<STRING>, warned_reasons ARRAY<STRING>"""
        return self._batch_log("gate_decisions", schema)

    def start(
        self, requests: DataFrame, config: DataFrame, snapshots: DataFrame
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            env_snapshots = lookup_join(
                snapshots, get_distinct_environments(batch_df), ["env"], "left_semi"
            )
            self.decisions.append(
                evaluate_gate_requests(batch_df, config, env_snapshots), batch_id
            )

        return self._start(filter_requests_by_job(requests, "gate"), write_batch)
