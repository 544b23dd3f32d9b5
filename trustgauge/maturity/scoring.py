"""Point-in-time scoring of evaluation runs against the statuses in effect when each run started.

The checklist is a table, so the query plan does not grow with the number of checks. Each scored run is a single row
with an array of checks, so totals and verdicts need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    format_string,
    inline,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from trustgauge.functions.columns import ColumnOrName, as_column
from trustgauge.maturity.statuses import build_override_statuses
from trustgauge.operators.joins import cross_join_defaults, lookup_join
from trustgauge.operators.timeline import SLOT, default_slot_width, get_values_as_of
from trustgauge.sources.requests import get_accepted_requests

RUN_COLUMNS = ("request_id", "collected_at", "env", "run_id", "commit_sha")
STATUSES = ("Pass", "Partial", "Fail", "Unknown")
BLOCKING_DIMENSION = "Security"

_DEFINITION_COLUMNS = ("check_id", "dimension", "check_name", "weight")


def status_score(status: ColumnOrName) -> Column:
    """Map a status to the fraction of the check's weight it earns. Expects statuses normalised at ingestion."""
    status = as_column(status)
    return when(status == "Pass", 1.0).when(status == "Partial", 0.5).otherwise(0.0)


def blocks_readiness(
    dimension: Column, status: Column, blocking_dimension: str = BLOCKING_DIMENSION
) -> Column:
    """Return whether a check failed in the blocking dimension. A low total score never blocks readiness."""
    return (dimension == blocking_dimension) & (status == "Fail")


def overall_status(is_blocked: Column) -> Column:
    return when(is_blocked, "Not Ready").otherwise("Ready")


def get_accepted_runs(parsed_requests: DataFrame) -> DataFrame:
    """Select `RUN_COLUMNS` for the accepted requests from `parse_evaluation_requests`."""
    return get_accepted_requests(parsed_requests).select(*RUN_COLUMNS)


def with_overrides(statuses: DataFrame, parsed_requests: DataFrame) -> DataFrame:
    """Union the status log with the overrides from `parse_evaluation_requests`."""
    return statuses.unionByName(
        build_override_statuses(parsed_requests).rows.select(*statuses.columns)
    )


def _build_scored_check(definition: Column, in_force: Column) -> Column:
    score = status_score(in_force["status"])
    return struct(
        *[definition[name].alias(name) for name in _DEFINITION_COLUMNS],
        coalesce(in_force["status"], lit("Unknown")).alias("status_norm"),
        in_force["notes"].alias("notes"),
        score.alias("score"),
        (score * definition["weight"]).alias("weighted_score"),
    )


def score_runs(runs: DataFrame, statuses: DataFrame, checks: DataFrame) -> DataFrame:
    """Add a `checks` array to each run, holding every check in ID order with its effective status and score.

    Statuses are resolved as of the run's start, separately for each scope and check. An environment-specific row
    takes precedence over a global one regardless of age. Within a scope the latest row wins, with ties broken by
    the greatest status and notes.
    """
    history = statuses.select(
        "env",
        "check_id",
        col("updated_at").alias("collected_at"),
        struct("status", "notes").alias("logged"),
    )
    # The checklist is small regardless of log size, since every scored run holds all of it in one row.
    checklist = checks.agg(
        sort_array(collect_list(struct(*_DEFINITION_COLUMNS)))
    ).scalar()
    check_ids = checks.select("check_id")
    # All checks in a scope share the same time slots, so narrow the slots to compensate.
    slot_width = default_slot_width(runs.sparkSession) / max(checks.count(), 1)

    def collect_statuses_as_of(
        output_column: str,
        scoped_runs: DataFrame,
        status_log: DataFrame,
        *scope_keys: str,
    ) -> DataFrame:
        """Build a status array per scope and run timestamp, aligned with the checklist even if it has duplicate IDs."""
        lookup_keys = cross_join_defaults(
            scoped_runs.select(*scope_keys, "collected_at").distinct(),
            check_ids.distinct(),
        )
        as_of_statuses = get_values_as_of(
            lookup_keys,
            status_log,
            [*scope_keys, "check_id"],
            "collected_at",
            slot_width,
            together=scope_keys,
        )
        checklist_statuses = lookup_join(
            as_of_statuses, broadcast(check_ids), ["check_id"]
        )
        sorted_statuses = sort_array(collect_list(struct("check_id", "logged")))[
            "logged"
        ]
        return (
            checklist_statuses.groupBy(*scope_keys, SLOT, "collected_at")
            .agg(sorted_statuses.alias(output_column))
            .drop(SLOT)
        )

    has_env = col("env").isNotNull()
    env_statuses = collect_statuses_as_of(
        "own", runs.where(has_env), history.where(has_env), "env"
    )
    global_statuses = collect_statuses_as_of(
        "shared", runs, history.where(~has_env).drop("env")
    )
    # The definitions are the same for all runs, so they are added only after the shuffles.
    joined = lookup_join(
        lookup_join(runs, global_statuses, ["collected_at"]),
        env_statuses,
        ["env", "collected_at"],
    )
    effective_statuses = zip_with(
        "own",
        "shared",
        lambda env_status, global_status: coalesce(env_status, global_status),
    )
    scored_checks = zip_with("checklist", effective_statuses, _build_scored_check)
    return joined.withColumn("checklist", checklist).select(
        *runs.columns, coalesce(scored_checks, array()).alias("checks")
    )


def score_requests(
    parsed_requests: DataFrame, statuses: DataFrame, checks: DataFrame
) -> DataFrame:
    """Score all accepted evaluation requests. Each run also sees its own overrides and those of earlier runs."""
    return score_runs(
        get_accepted_runs(parsed_requests),
        with_overrides(statuses, parsed_requests),
        checks,
    )


def status_counts(status: ColumnOrName) -> list[Column]:
    """Return a count aggregate for each of the four standard statuses. Other values are not counted."""
    return [
        count_if(as_column(status) == status_name).alias(f"{status_name.lower()}_count")
        for status_name in STATUSES
    ]


def _reason_array_if(condition: Column, reason: Column) -> Column:
    return when(condition, array(reason)).otherwise(array())


def with_verdict(
    scored_runs: DataFrame, blocking_dimension: str = BLOCKING_DIMENSION
) -> DataFrame:
    """Add total_score, overall_status, blocked_reasons and warned_reasons."""
    is_blocked = exists(
        "checks",
        lambda c: blocks_readiness(
            c["dimension"], c["status_norm"], blocking_dimension
        ),
    )
    unknown_count = size(
        F.filter("checks", lambda check: check["status_norm"] == "Unknown")
    )
    return scored_runs.withColumns(
        {
            "total_score": aggregate(
                "checks.weighted_score", lit(0.0), lambda acc, score: acc + score
            ),
            "overall_status": overall_status(is_blocked),
            "blocked_reasons": _reason_array_if(
                is_blocked, lit(f"{blocking_dimension} check failed")
            ),
            "warned_reasons": _reason_array_if(
                unknown_count > 0,
                format_string("%d checks missing status", unknown_count),
            ),
        }
    )


def run_results(scored_runs: DataFrame) -> DataFrame:
    """Return one summary row per run, with its checks serialised as JSON."""
    details = struct(
        transform("checks", lambda check: check.dropFields("score")).alias("checks"),
        lit("embedded").alias("scorecard_source"),
        lit("").alias("scorecard_path"),
    )
    return (
        with_verdict(scored_runs)
        .withColumn("details_json", to_json(details))
        .drop("checks")
    )


def check_results(scored_runs: DataFrame) -> DataFrame:
    """Explode scored runs into one row per run and check."""
    return scored_runs.select(*RUN_COLUMNS, inline("checks"))


def dimension_summary(scored_runs: DataFrame) -> DataFrame:
    """Aggregate score, weight and status counts per run and dimension."""
    return (
        check_results(scored_runs)
        .groupBy("request_id", "env", "dimension")
        .agg(
            F.sum("weighted_score").alias("dimension_score"),
            F.sum("weight").alias("dimension_weight"),
            *status_counts("status_norm"),
        )
    )
