"""Maturity jobs and reports exposed as named queries over a folder of input tables.

Queries that write use a scratch store seeded from the tables in `folder`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer

from trustgauge.maturity import (
    checklist,
    derive,
    jobs,
    proposals,
    runs,
    scoring,
    standing,
    statuses,
)
from trustgauge.maturity.store import MaturityStore
from trustgauge.runtime import checkpoint
from trustgauge.sources.requests import get_distinct_environments
from trustgauge.sources.tables import REPORT_TIME, read_table


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_requests")


def _read_status_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "check_statuses")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_files")


def _read_check_definitions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "check_definitions")


def _read_evaluation_requests(spark: SparkSession, folder: str) -> DataFrame:
    return checkpoint(statuses.parse_evaluation_requests(_read_requests(spark, folder)))


def score_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per accepted evaluation run, with its scored checks in a nested array."""
    return scoring.score_requests(
        _read_evaluation_requests(spark, folder),
        _read_status_log(spark, folder),
        _read_check_definitions(spark, folder),
    )


def validate_checklists(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each proposed checklist has the required fields, unique IDs and weights that sum to 100."""
    return proposals.assess_checklists(_files(spark, folder))


def checklist_violations(spark: SparkSession, folder: str) -> DataFrame:
    """What has to be repaired in each refused checklist: missing fields, repeated ids or the total."""
    return proposals.checklist_violations(_files(spark, folder))


def list_checks(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Validate and store the check definitions, then list them in ID order."""
    store = MaturityStore.scratch(spark, folder)
    checklist.store_checks(_read_check_definitions(spark, folder), store, as_of)
    return checklist.list_checks(store.table("check_definitions").read())


def read_status_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the parsed records of each status sheet, with any validation error that would block the load."""
    sheets = statuses.read_status_sheets(
        _files(spark, folder).where(col("kind") == "statuses")
    )
    return sheets.select("file_id", inline_outer("records"), "problem")


def load_baseline_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Append baseline statuses for each requested environment and return the new rows."""
    return jobs.load_baseline(
        _read_requests(spark, folder),
        MaturityStore.scratch(spark, folder, "check_statuses"),
    )


def load_evidence_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Load assessors' status sheets or placeholders and return their rows with a `written` flag."""
    store = MaturityStore.scratch(spark, folder, "check_statuses")
    return jobs.load_evidence(
        _read_requests(spark, folder),
        _files(spark, folder),
        store,
        _read_check_definitions(spark, folder),
    ).rows


def parse_status_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Return evaluation runs' status overrides as log rows, and write rejected requests to a report."""
    overrides = statuses.build_override_statuses(
        statuses.parse_evaluation_requests(_read_requests(spark, folder))
    )
    MaturityStore.scratch(spark, folder).report(
        overrides.rejected, "rejected_evaluations"
    )
    return overrides.rows


def derive_statuses_from_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Derive Pass, Partial or Fail per environment and check from assessors' findings and the pass criteria."""
    evidence_requests = statuses.parse_evidence_requests(
        _read_requests(spark, folder), _files(spark, folder)
    )
    return derive.derive_statuses(
        derive.prepare_request_sheets(evidence_requests),
        _read_check_definitions(spark, folder),
    )


def derive_statuses_from_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Derive Pass, Partial or Fail per environment and check from the sheets submitted at reviews."""
    sheets = derive.prepare_review_sheets(read_table(spark, folder, "evidence_sheets"))
    return derive.derive_statuses(sheets, _read_check_definitions(spark, folder))


def evaluate_maturity(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Run and store every requested evaluation, and return each run's score, verdict and reasons."""
    checks = _read_check_definitions(spark, folder)
    store = MaturityStore.scratch(spark, folder, "check_statuses")
    return jobs.evaluate(_read_requests(spark, folder), store, checks, as_of).results


def post_deploy_scorecard(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Run the baseline loads, evidence loads and evaluations against one status log, and return the verdicts."""
    checks = _read_check_definitions(spark, folder)
    store = MaturityStore.scratch(spark, folder, "check_statuses")
    evaluation = jobs.post_deploy(
        _read_requests(spark, folder), _files(spark, folder), store, checks, as_of
    )
    return evaluation.results.drop("commit_sha", "details_json")


def check_results(spark: SparkSession, folder: str) -> DataFrame:
    """Append each run's per-check scores to a history table partitioned by environment, and return its rows."""
    history_table = MaturityStore.scratch(spark, folder).table("check_results")
    history_table.append(scoring.check_results(checkpoint(score_checks(spark, folder))))
    return history_table.read()


def check_history(
    spark: SparkSession, folder: str, env: str | None = None
) -> DataFrame:
    """Return the stored per-check history, numbered newest first and optionally filtered to `env`."""
    return runs.check_history(check_results(spark, folder), env)


def scorecard_results(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the result of each requested evaluation without storing it."""
    return scoring.run_results(score_checks(spark, folder))


def dimension_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's score and status counts by dimension."""
    return scoring.dimension_summary(score_checks(spark, folder))


def recent_results(
    spark: SparkSession, folder: str, count: int = runs.RECENT_RUNS
) -> DataFrame:
    """Return the latest evaluation results per environment. Runs are selected first, so only those are scored."""
    parsed_requests = _read_evaluation_requests(spark, folder)
    latest_runs = runs.get_latest_runs(
        scoring.get_accepted_runs(parsed_requests), count
    )
    scored_runs = scoring.score_runs(
        latest_runs,
        scoring.with_overrides(_read_status_log(spark, folder), parsed_requests),
        _read_check_definitions(spark, folder),
    )
    results = scored_runs.select(
        "env", "recency", "request_id", "collected_at", "run_id", "commit_sha", "checks"
    )
    return scoring.with_verdict(results).drop("checks")


def maturity_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs where an environment lost points or readiness, with the commit and the regressed checks."""
    return runs.find_regressions(checkpoint(score_checks(spark, folder)))


def latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective status per environment and check. Environment-specific rows override global ones."""
    return standing.latest_status(
        _read_status_log(spark, folder),
        get_distinct_environments(_read_requests(spark, folder)),
    )


def latest_status_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status per environment and check, whether environment-specific or global."""
    return standing.latest_status_by_recency(
        _read_status_log(spark, folder),
        get_distinct_environments(_read_requests(spark, folder)),
    )


def checks_with_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return every defined check for every environment, with its weight and current effective status."""
    environments = get_distinct_environments(_read_requests(spark, folder))
    return standing.checks_with_status(
        _read_status_log(spark, folder),
        environments,
        _read_check_definitions(spark, folder),
    )


def environment_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank all environments using their current statuses."""
    return standing.environment_scorecard(checks_with_status(spark, folder))


def check_fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise status counts and points lost per check across all environments."""
    return standing.fleet_summary(checks_with_status(spark, folder))


def status_scope_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale environment-specific statuses that override a newer, different global status."""
    return standing.find_scope_conflicts(_read_status_log(spark, folder))


def failure_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each check's failure intervals and time to repair, including intervals that are still open."""
    return standing.failure_spells(_read_status_log(spark, folder))
