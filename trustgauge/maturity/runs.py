"""Evaluation run history and regression detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    col,
    desc,
    sort_array,
    struct,
    when,
    zip_with,
)

from trustgauge.maturity.scoring import with_verdict
from trustgauge.operators.groups import with_row_number, top_n_per_key
from trustgauge.operators.timeline import with_timeline_measures, previous_value

RECENT_RUNS = 20


def get_latest_runs(runs: DataFrame, count: int = RECENT_RUNS) -> DataFrame:
    """Return the latest `count` runs per environment, scored or not, with a 1-based `recency` rank."""
    return top_n_per_key(
        runs, ["env"], [desc("collected_at"), desc("request_id")], count, "recency"
    )


def check_history(check_results: DataFrame, env: str | None = None) -> DataFrame:
    """Return the per-check history, numbered newest first within each environment and optionally filtered to `env`."""
    filtered = check_results if env is None else check_results.where(col("env") == env)
    newest_first = [desc("collected_at"), "check_id", "request_id"]
    run_columns = ["request_id", "collected_at", "env", "run_id"]
    history = filtered.select(
        *run_columns,
        "check_id",
        "dimension",
        "weight",
        "status_norm",
        "score",
        "weighted_score",
        "notes",
    )
    return with_row_number(history, ["env"], newest_first, "ordinal")


def find_regressions(scored_runs: DataFrame) -> DataFrame:
    """Find runs where an environment lost points or readiness, with the checks that regressed.

    Runs with the same environment and timestamp see the same statuses, so they are aggregated into one row.
    Only the first of them can be a regression, relative to the last run at the previous timestamp.
    """
    outcome = struct(
        "request_id",
        "total_score",
        (col("overall_status") == "Ready").alias("ready"),
        arrays_zip("checks.check_id", "checks.score").alias("scores"),
    )
    runs_by_timestamp = (
        with_verdict(scored_runs)
        .groupBy("env", "collected_at")
        .agg(
            F.min(struct("request_id", "commit_sha")).alias("first_run"),
            F.max(outcome).alias("now"),
        )
    )
    regressed_check_ids = zip_with(
        "now.scores",
        "before.scores",
        lambda new, old: when(new["score"] < old["score"], new["check_id"]),
    )
    compared = with_timeline_measures(
        runs_by_timestamp, ["env"], "collected_at", {"before": previous_value("now")}
    ).select(
        "first_run.request_id",
        "env",
        "collected_at",
        "first_run.commit_sha",
        "now.total_score",
        col("before.request_id").alias("previous_request_id"),
        col("before.total_score").alias("previous_score"),
        (col("before.ready") & ~col("now.ready")).alias("lost_readiness"),
        sort_array(array_compact(regressed_check_ids)).alias("worsened_checks"),
    )
    return compared.where(
        (col("total_score") < col("previous_score")) | col("lost_readiness")
    )
