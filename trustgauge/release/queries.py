"""Release jobs and reports exposed as named queries over a folder of input tables.

Queries that write data use a scratch store initialized from the tables in `folder`.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trustgauge.maturity import scoring, statuses
from trustgauge.maturity.queries import score_checks
from trustgauge.maturity.store import MaturityStore
from trustgauge.operators.groups import union_all
from trustgauge.release import config, gate, handoff, publish, readiness, table_checks
from trustgauge.runtime import checkpoint, run_concurrently, scratch_location
from trustgauge.sinks.reports import write_report
from trustgauge.sinks.warehouse import SCORECARD_TABLES
from trustgauge.sources.requests import get_distinct_environments
from trustgauge.sources.tables import REPORT_TIME, read_table, table_location

_MATURITY_INPUTS = (
    "check_definitions",
    "check_statuses",
    "readiness_snapshots",
    "maturity_config",
)
DEPLOYED_TABLES = (*SCORECARD_TABLES, *_MATURITY_INPUTS)


def _read_job_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_requests")


def collect_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Record a readiness snapshot and an audit row for every deployment, and return the recorded data."""
    return readiness.collect(
        _read_job_requests(spark, folder),
        MaturityStore.scratch(spark, folder, "readiness_snapshots"),
    )


def record_deployment(spark: SparkSession, folder: str) -> DataFrame:
    """Record every deployment and return the stored audit table."""
    store = MaturityStore.scratch(spark, folder)
    readiness.collect(_read_job_requests(spark, folder), store)
    return store.table("deployments").read()


def latest_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest readiness snapshot for each environment."""
    return readiness.latest_readiness(read_table(spark, folder, "readiness_snapshots"))


def promotion_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commit's lead times from dev through test to prod, flagging commits that reached prod untested."""
    audit = readiness.deployment_audit(
        readiness.collected_readiness(_read_job_requests(spark, folder))
    )
    return readiness.promotion_lead_times(audit)


def seed_config_defaults(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Seed defaults into the `existing` config table and a `fresh` one, and return the rows of both.

    Each table is seeded twice to simulate successive gate runs; the second call is a no-op.
    """

    def seed_and_read(store_label: str, *input_tables: str) -> DataFrame:
        table = MaturityStore.scratch(spark, folder, *input_tables).table(
            "maturity_config"
        )
        config.seed_defaults(table, as_of)
        config.seed_defaults(table, as_of)
        return table.read().select(lit(store_label).alias("store"), "*")

    return union_all(
        run_concurrently(
            spark,
            [
                partial(seed_and_read, "existing", "maturity_config"),
                partial(seed_and_read, "fresh"),
            ],
        )
    )


def resolve_config(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each environment's string settings from its own rows, the '*' fallback and the built-in default."""
    return config.resolve_config(
        read_table(spark, folder, "maturity_config"),
        get_distinct_environments(_read_job_requests(spark, folder)),
    )


def gate_decision(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the gate outcome and reasons for each release request."""
    store = MaturityStore.scratch(spark, folder, "maturity_config")
    return gate.run_gate(
        _read_job_requests(spark, folder),
        read_table(spark, folder, "readiness_snapshots"),
        store,
        as_of,
    )


def gate_override_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return releases that bypassed the gate by requesting an override or a less strict mode."""
    settings, snapshots = (
        read_table(spark, folder, name)
        for name in ("maturity_config", "readiness_snapshots")
    )
    return gate.find_gate_bypasses(
        _read_job_requests(spark, folder), settings, snapshots
    )


def gate_from_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate gate decisions using maturity evaluations as the readiness snapshots."""
    store = MaturityStore.scratch(spark, folder)
    snapshots = checkpoint(
        readiness.snapshots_from_runs(scoring.with_verdict(score_checks(spark, folder)))
    )
    readiness.record_snapshots(snapshots, store)
    return gate.evaluate_gate_from_evaluations(
        _read_job_requests(spark, folder),
        read_table(spark, folder, "maturity_config"),
        snapshots,
    )


def _run_table_validation(
    spark: SparkSession, folder: str, report_location: str
) -> table_checks.Validation:
    table_readers = {
        name: partial(spark.read.parquet, table_location(folder, name))
        for name in DEPLOYED_TABLES
    }
    return table_checks.validate_tables(
        _read_job_requests(spark, folder), table_readers, report_location
    )


def validate_tables(
    spark: SparkSession, folder: str, report_location: str | None = None
) -> DataFrame:
    """Check that each table in each manifest is deployed in `folder` and is readable."""
    return _run_table_validation(
        spark, folder, report_location or scratch_location(spark, "reports")
    ).entries


def deployment_handoff(
    spark: SparkSession, folder: str, report_location: str | None = None
) -> DataFrame:
    """Report each deployment with its commit's table validation and evaluation, flagging missing or failed steps."""
    location = report_location or scratch_location(spark, "reports")
    requests = _read_job_requests(spark, folder)
    parsed_requests = checkpoint(statuses.parse_evaluation_requests(requests))
    status_history = scoring.with_overrides(
        read_table(spark, folder, "check_statuses"), parsed_requests
    )
    runs = handoff.deciding_runs(scoring.get_accepted_runs(parsed_requests))
    verdicts = scoring.with_verdict(
        scoring.score_runs(
            runs, status_history, read_table(spark, folder, "check_definitions")
        )
    )
    handoffs = checkpoint(
        handoff.assemble_handoffs(
            requests, _run_table_validation(spark, folder, location), verdicts
        )
    )
    write_report(handoffs, location, "deployment_handoff")
    return handoffs


def publish_maturity_tables(
    spark: SparkSession,
    folder: str,
    schema: str | None = None,
    table_format: str = "orc",
    store_location: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Publish the seven maturity tables to a named schema, run the maturity jobs, and return table statistics."""
    location = store_location or scratch_location(spark, "maturity")
    store = MaturityStore.published(
        spark, location, schema or f"scratch_{uuid4().hex[:12]}_maturity", table_format
    )
    input_tables = {name: read_table(spark, folder, name) for name in _MATURITY_INPUTS}
    publish.run_initial_load(store, input_tables)
    files = read_table(spark, folder, "source_files")
    publish.run_maturity_jobs(
        _read_job_requests(spark, folder),
        files,
        input_tables["check_definitions"],
        store,
        as_of,
    )
    return publish.compute_table_stats(store)
