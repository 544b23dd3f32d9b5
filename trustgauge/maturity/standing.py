"""Current environment statuses and scores, computed from the full status log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from trustgauge.functions.times import hours_between
from trustgauge.maturity.scoring import (
    STATUSES,
    blocks_readiness,
    overall_status,
    status_counts,
    status_score,
)
from trustgauge.operators.groups import max_row_per_key, rank_by_score
from trustgauge.operators.joins import cross_join_defaults, lookup_join
from trustgauge.operators.scopes import resolve_scoped
from trustgauge.operators.timeline import with_timeline_measures, next_value


def is_global() -> Column:
    """Return whether a status applies to every environment."""
    return col("env").isNull()


def latest_status(statuses: DataFrame, environments: DataFrame) -> DataFrame:
    """Return the effective status per environment and check.

    An environment-specific row takes precedence over global rows regardless of age.
    """
    resolved = resolve_scoped(
        statuses,
        environments,
        "check_id",
        ["updated_at", "status", "notes"],
        is_global(),
    )
    return resolved.select(
        "env",
        "check_id",
        "status",
        "notes",
        "updated_at",
        (~col("is_own")).alias("is_global"),
    )


def latest_status_by_recency(statuses: DataFrame, environments: DataFrame) -> DataFrame:
    """Return the latest status per environment and check, regardless of scope. Scoring uses `latest_status` instead."""
    order_by = ["updated_at", "status", "notes", "updated_by"]
    resolved = resolve_scoped(
        statuses, environments, "check_id", order_by, is_global(), own_first=False
    )
    return resolved.select(
        "env", "check_id", "status", "notes", "updated_at", "updated_by"
    )


def _get_latest_env_and_global_statuses(
    statuses: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the latest status per environment and check, and the latest global status per check."""
    latest = max_row_per_key(statuses, ["env", "check_id"], ["updated_at", "status"])
    env_statuses = latest.where(~is_global()).toDF(
        "env", "check_id", "own_updated_at", "own_status"
    )
    return env_statuses, latest.where(is_global()).drop("env").toDF(
        "check_id", "global_updated_at", "global_status"
    )


def checks_with_status(
    statuses: DataFrame, environments: DataFrame, checks: DataFrame
) -> DataFrame:
    """Return every check for every environment with its effective status, flagged `inherited` if it is global."""
    env_statuses, global_statuses = _get_latest_env_and_global_statuses(statuses)
    env_checks = cross_join_defaults(
        environments.select("env"), checks.select("check_id", "dimension", "weight")
    )
    return lookup_join(
        lookup_join(env_checks, env_statuses, ["env", "check_id"]),
        global_statuses,
        ["check_id"],
    ).select(
        "env",
        "check_id",
        "dimension",
        "weight",
        coalesce("own_status", "global_status", lit("Unknown")).alias("status"),
        (col("own_status").isNull() & col("global_status").isNotNull()).alias(
            "inherited"
        ),
    )


def environment_scores(checks: DataFrame) -> DataFrame:
    """Aggregate the output of `checks_with_status` into a total score, verdict and Unknown count per environment."""
    status = col("status")
    return checks.groupBy("env").agg(
        F.sum(status_score(status) * col("weight")).alias("total_score"),
        overall_status(bool_or(blocks_readiness(col("dimension"), status))).alias(
            "overall_status"
        ),
        count_if(status == "Unknown").alias("unknown_count"),
    )


def environment_scorecard(checks: DataFrame) -> DataFrame:
    """Rank `environment_scores`, highest first. Totals are multiples of 0.5, so their cardinality is low."""
    return rank_by_score(environment_scores(checks), "total_score", "score_rank")


def fleet_summary(checks: DataFrame) -> DataFrame:
    """For each check, count environments by status and sum the points lost across them."""
    status = col("status")
    return checks.groupBy("check_id", "dimension", "weight").agg(
        *status_counts(status),
        count_if(~status.isin(*STATUSES)).alias("other_count"),
        count_if("inherited").alias("inherited_count"),
        F.sum((1 - status_score(status)) * col("weight")).alias("points_lost"),
    )


def find_scope_conflicts(statuses: DataFrame) -> DataFrame:
    """Find stale environment-specific statuses that override a newer, different global status during scoring."""
    return (
        lookup_join(
            *_get_latest_env_and_global_statuses(statuses), ["check_id"], "inner"
        )
        .where(
            (col("global_updated_at") > col("own_updated_at"))
            & (col("global_status") != col("own_status"))
        )
        .select(
            "env",
            "check_id",
            "own_status",
            "own_updated_at",
            "global_status",
            "global_updated_at",
        )
    )


def failure_spells(statuses: DataFrame) -> DataFrame:
    """Return each check's failure intervals, from a Fail to the next Pass, or open-ended if there is none yet.

    All Fail rows that share the same next Pass form a single interval.
    """
    keys = ["env", "check_id"]
    status = col("status")
    deduplicated = statuses.groupBy(*keys, "updated_at").agg(
        F.max(status).alias("status")
    )
    passed_at = when(status == "Pass", col("updated_at"))
    pass_fail_events = deduplicated.where(status.isin("Pass", "Fail")).withColumn(
        "passed_at", passed_at
    )
    next_pass = {"closed_at": next_value("passed_at")}
    failures = with_timeline_measures(
        pass_fail_events, keys, "updated_at", next_pass, keep=status == "Fail"
    )
    return (
        failures.groupBy(*keys, "closed_at")
        .agg(F.min("updated_at").alias("opened_at"), count("*").alias("fail_count"))
        .select(*keys, "opened_at", "closed_at", "fail_count")
        .withColumn("repair_hours", hours_between("opened_at", "closed_at"))
    )
