"""Release gate that passes or blocks a request based on its enforcement mode and the latest readiness snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, struct, when

from trustgauge.functions.text import keyword
from trustgauge.maturity.store import MaturityStore
from trustgauge.operators.groups import union_all
from trustgauge.operators.timeline import as_of_join_with_fallback
from trustgauge.release.config import DEFAULT_MODE, MODE_KEY, is_fallback, seed_defaults
from trustgauge.release.readiness import REASONS, with_evaluation, with_reason_lists
from trustgauge.runtime import checkpoint
from trustgauge.sources.requests import filter_requests_by_job

MODES = ("off", "warn", "block")
FAILING_OUTCOMES = ("BLOCKED", "NO_DATA")

_SNAPSHOT_COLUMNS = ("run_id", *REASONS)


def _mode_or_default(mode: Column) -> Column:
    return when(mode.isin(*MODES), mode).otherwise(DEFAULT_MODE)


def _join_config_and_snapshot(
    requests: DataFrame,
    config: DataFrame,
    snapshots: DataFrame,
    snapshot_columns: Sequence[str],
) -> DataFrame:
    """As-of join each gate request to its `configured_mode` and `snapshot`, and derive its `gate_mode`."""
    gate_requests = filter_requests_by_job(requests, "gate").select(
        "request_id",
        "env",
        "requested_at",
        keyword("enforcement_mode").alias("asked_mode"),
        keyword("maturity_override").alias("override"),
    )
    # Wrap the value in a struct so the as-of join doesn't skip a null and pick up an older setting.
    modes = config.where(col("config_key") == MODE_KEY).select(
        when(~is_fallback(), col("env")).alias("env"),
        col("updated_at").alias("requested_at"),
        struct("value_string").alias("setting"),
    )
    readiness = with_reason_lists(snapshots.where(col("env").isNotNull())).select(
        "env",
        col("collected_at").alias("requested_at"),
        struct(*snapshot_columns).alias("snapshot"),
    )
    gate_mode = (
        when(col("override") == "skip", None)
        .when(col("override") == "warn_only", "warn")
        .when(col("asked_mode") != "", _mode_or_default(col("asked_mode")))
        .otherwise(col("configured_mode"))
    )
    return (
        as_of_join_with_fallback(
            gate_requests, union_all([modes, readiness]), "env", "requested_at"
        )
        .withColumn(
            "configured_mode", _mode_or_default(keyword("setting.value_string"))
        )
        .withColumn("gate_mode", gate_mode)
    )


def _gate_outcome(mode_column: str) -> Column:
    mode = col(mode_column)
    return (
        when(mode.isNull(), "SKIPPED")
        .when(col("snapshot").isNull(), "NO_DATA")
        .when((mode == "block") & (size("snapshot.blocked_reasons") > 0), "BLOCKED")
        .otherwise("PASS")
    )


def is_failing_outcome(outcome_column: str = "outcome") -> Column:
    """Return whether an outcome blocks the release."""
    return col(outcome_column).isin(*FAILING_OUTCOMES)


def evaluate_gate_requests(
    requests: DataFrame,
    config: DataFrame,
    snapshots: DataFrame,
    snapshot_columns: Sequence[str] = _SNAPSHOT_COLUMNS,
) -> DataFrame:
    """Evaluate gate requests as of request time, returning (request_id, env, gate_mode, outcome, *snapshot_columns).

    The requested mode takes precedence over the configured one; an unknown mode or the 'warn_only' override
    resolves to 'warn'. The outcome is SKIPPED for the 'skip' override, NO_DATA without a snapshot (even when
    the gate is off), BLOCKED in 'block' mode with a blocking reason, and otherwise PASS. `snapshot_columns`
    also break ties between snapshots with the same timestamp.
    """
    evaluated_snapshot = when(col("gate_mode").isNotNull(), col("snapshot"))
    return _join_config_and_snapshot(
        requests, config, snapshots, snapshot_columns
    ).select(
        "request_id",
        "env",
        "gate_mode",
        _gate_outcome("gate_mode").alias("outcome"),
        *[evaluated_snapshot[column].alias(column) for column in snapshot_columns],
    )


def find_gate_bypasses(
    requests: DataFrame, config: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return requests that would have failed under the configured mode but bypassed it via request parameters."""
    override = col("override")
    outcomes = _join_config_and_snapshot(
        requests, config, snapshots, _SNAPSHOT_COLUMNS
    ).select(
        "request_id",
        "env",
        "requested_at",
        when(override.isin("skip", "warn_only"), override)
        .otherwise("own_mode")
        .alias("bypass"),
        _gate_outcome("gate_mode").alias("outcome"),
        _gate_outcome("configured_mode").alias("outcome_as_configured"),
        "snapshot.blocked_reasons",
    )
    return outcomes.where(
        is_failing_outcome("outcome_as_configured") & ~is_failing_outcome("outcome")
    )


def evaluate_gate_from_evaluations(
    requests: DataFrame, config: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Run `evaluate_gate_requests` on snapshots derived from evaluations, including each decision's evaluation ID."""
    return evaluate_gate_requests(
        requests,
        config,
        with_evaluation(snapshots),
        ("evaluation_id", "total_score", "blocked_reasons"),
    )


def run_gate(
    requests: DataFrame,
    snapshots: DataFrame,
    store: MaturityStore,
    as_of: datetime | None = None,
) -> DataFrame:
    """Seed the config defaults, evaluate the requests, and write a report of the decisions and their reasons."""
    config = store.table("maturity_config")
    seed_defaults(config, as_of)
    decisions = checkpoint(evaluate_gate_requests(requests, config.read(), snapshots))
    store.report(decisions, "gate_decisions")
    return decisions
