"""Maturity jobs. Each job processes its pending requests and can be safely interrupted at any point."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, lit, pmod

from trustgauge.maturity import scoring, statuses
from trustgauge.maturity.checklist import store_checks
from trustgauge.maturity.statuses import StatusRows
from trustgauge.maturity.store import MaturityStore
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import checkpoint
from trustgauge.sources.requests import get_accepted_requests, filter_requests_by_job

_ENV_BUCKETS = 1 << 14


class EvaluationResult(NamedTuple):
    """Summaries of all accepted requests, including those stored by earlier runs, and the rejected requests."""

    results: DataFrame
    rejected: DataFrame


def load_baseline(requests: DataFrame, store: MaturityStore) -> DataFrame:
    """Append the baseline statuses for each pending baseline request, and return them."""
    journal = store.journal("baseline", "check_statuses")
    pending_requests = journal.pending(filter_requests_by_job(requests, "baseline"))
    baseline_statuses = statuses.build_baseline_statuses(pending_requests)
    journal.append(pending_requests, check_statuses=baseline_statuses)
    return baseline_statuses


def load_evidence(
    requests: DataFrame,
    files: DataFrame,
    store: MaturityStore,
    checks: DataFrame | None = None,
) -> StatusRows:
    """Read the status sheet of each pending evidence request, and append its statuses unless it is a dry run.

    A rejected request stays pending, so it is processed once its file has been supplied or fixed.
    Placeholders are generated from `checks`, which defaults to the stored check definitions.
    """
    journal = store.journal("evidence", "check_statuses")
    parsed_requests = checkpoint(
        statuses.parse_evidence_requests(journal.pending(requests), files)
    )
    if checks is None:
        checks = store.table("check_definitions").read()
        if (
            checks.isEmpty()
            and not statuses.get_requests_without_sheet(parsed_requests).isEmpty()
        ):
            raise ValueError(
                f"{store.location} has no checks to make placeholders for; run an evaluation first"
            )
    evidence = statuses.build_evidence_statuses(parsed_requests, checks)
    store.report(evidence.rejected, "rejected_evidence")
    journal.append(
        get_accepted_requests(parsed_requests).where("written"),
        check_statuses=evidence.rows.where("written"),
    )
    return evidence


def filter_relevant_statuses(runs: DataFrame, status_log: DataFrame) -> DataFrame:
    """Filter the status log to global rows and rows for the runs' environments, without shuffling the log.

    The join key is a hash bucket, so the broadcast stays small regardless of the number of environments. Bucket
    collisions let rows from other environments through, but no run uses them.
    """
    bucket = pmod(F.hash("env"), lit(_ENV_BUCKETS)).alias("bucket")
    run_buckets = (
        runs.select(explode(array("env", lit(None))).alias("env"))
        .select(bucket)
        .distinct()
    )
    return lookup_join(
        status_log.select("*", bucket), broadcast(run_buckets), ["bucket"], "left_semi"
    ).drop("bucket")


def _evaluate(
    requests: DataFrame, store: MaturityStore, checks: DataFrame
) -> EvaluationResult:
    journal = store.journal(
        "evaluate", "check_statuses", "run_results", "check_results"
    )
    parsed_requests = checkpoint(
        statuses.parse_evaluation_requests(journal.pending(requests))
    )
    request_keys = filter_requests_by_job(requests, "evaluate").select(
        "env", "request_id"
    )
    existing_results = (
        store.table("run_results")
        .read()
        .join(request_keys, request_keys.columns, "left_semi")
    )

    overrides = statuses.build_override_statuses(parsed_requests)
    relevant_statuses = filter_relevant_statuses(
        parsed_requests, store.table("check_statuses").read()
    )
    scored_runs = checkpoint(
        scoring.score_requests(parsed_requests, relevant_statuses, checks)
    )
    # Both history tables are partitioned by env, so repartition once, before converting the checks to JSON and rows.
    # Repartitioning samples the data first, which would score every run twice without the checkpoint above.
    scored_runs = checkpoint(
        store.table("run_results").spread(scored_runs, scoring.RUN_COLUMNS)
    )
    new_results = scoring.run_results(scored_runs)
    store.report(overrides.rejected, "rejected_evaluations")
    journal.already_spread().append(
        scored_runs,
        check_statuses=overrides.rows,
        run_results=new_results,
        check_results=scoring.check_results(scored_runs),
    )
    return EvaluationResult(
        new_results.unionByName(existing_results), overrides.rejected
    )


def evaluate(
    requests: DataFrame,
    store: MaturityStore,
    checks: DataFrame | None = None,
    as_of: datetime | None = None,
) -> EvaluationResult:
    """Validate and store the checks (the built-in ones by default), then score each pending evaluate request.

    The runs' overrides, summaries and per-check results are appended atomically.
    """
    checks = store_checks(checks, store, as_of)
    return _evaluate(requests, store, checks)


def post_deploy(
    requests: DataFrame,
    files: DataFrame,
    store: MaturityStore,
    checks: DataFrame | None = None,
    as_of: datetime | None = None,
) -> EvaluationResult:
    """Run the post-deployment pipeline on a shared status log: load baselines, load evidence, then evaluate."""
    checks = store_checks(checks, store, as_of)
    load_baseline(requests, store)
    load_evidence(requests, files, store, checks)
    return _evaluate(requests, store, checks)
