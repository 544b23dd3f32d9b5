"""Explicit DDL schemas for all input and persisted tables. Schema inference is never used."""

PAYLOADS = "ingested_at TIMESTAMP, payload STRING"

API_RESPONSES = """
    response_id BIGINT NOT NULL, ingest_id BIGINT, fetched_at TIMESTAMP NOT NULL, client STRING NOT NULL,
    feed STRING NOT NULL, endpoint STRING NOT NULL, status_code INT, content_type STRING, body STRING"""

SOURCE_FILES = """
    file_id BIGINT NOT NULL, kind STRING NOT NULL, file_format STRING NOT NULL, file_path STRING NOT NULL,
    file_text STRING NOT NULL"""

JOB_REQUESTS = """
    request_id BIGINT NOT NULL, job STRING NOT NULL, requested_at TIMESTAMP NOT NULL, env STRING,
    run_id STRING, commit_sha STRING, repo STRING, git_ref STRING, workflow_run_id STRING, bundle_name STRING,
    status_json STRING, file_id BIGINT, write_mode STRING, updated_by STRING, enforcement_mode STRING,
    maturity_override STRING, manifest_json STRING"""

CHECK_DEFINITIONS = """
    check_id STRING NOT NULL, dimension STRING NOT NULL, check_name STRING NOT NULL, weight INT NOT NULL,
    pass_criteria STRING, evidence_source STRING, updated_at TIMESTAMP NOT NULL"""

CHECK_STATUSES = """
    check_id STRING NOT NULL, status STRING NOT NULL, notes STRING, env STRING,
    updated_at TIMESTAMP NOT NULL, updated_by STRING"""

EVIDENCE_SHEETS = """
    sheet_id BIGINT NOT NULL, env STRING NOT NULL, reviewed_at TIMESTAMP NOT NULL, assessor STRING,
    sheet_text STRING NOT NULL"""

RUN_RESULTS = """
    request_id BIGINT NOT NULL, collected_at TIMESTAMP NOT NULL, env STRING NOT NULL, run_id STRING NOT NULL,
    commit_sha STRING, total_score DOUBLE NOT NULL, overall_status STRING NOT NULL,
    blocked_reasons ARRAY<STRING>, warned_reasons ARRAY<STRING>, details_json STRING"""

CHECK_RESULTS = """
    request_id BIGINT NOT NULL, collected_at TIMESTAMP NOT NULL, env STRING NOT NULL, run_id STRING NOT NULL,
    commit_sha STRING, check_id STRING NOT NULL, dimension STRING NOT NULL, check_name STRING NOT NULL,
    weight INT NOT NULL, status_norm STRING NOT NULL, notes STRING, score DOUBLE NOT NULL,
    weighted_score DOUBLE NOT NULL"""

READINESS_SNAPSHOTS = """
    collected_at TIMESTAMP NOT NULL, env STRING NOT NULL, run_id STRING NOT NULL, commit_sha STRING,
    readiness_passed BOOLEAN NOT NULL, blocked_reasons ARRAY<STRING>, warned_reasons ARRAY<STRING>,
    gate_summary_json STRING"""

DEPLOYMENTS = """
    deployed_at TIMESTAMP NOT NULL, env STRING NOT NULL, repo STRING, bundle_name STRING, git_sha STRING,
    git_ref STRING, workflow_run_id STRING, run_id STRING"""

MATURITY_CONFIG = """
    env STRING NOT NULL, config_key STRING NOT NULL, value_type STRING NOT NULL, value_string STRING,
    value_double DOUBLE, value_long BIGINT, value_int INT, value_boolean BOOLEAN, value_json STRING,
    description STRING, updated_at TIMESTAMP NOT NULL, updated_by STRING"""

INPUT_TABLES = {
    "monitor_payloads": PAYLOADS,
    "alert_payloads": PAYLOADS,
    "asset_payloads": PAYLOADS,
    "dataset_inventory": PAYLOADS,
    "metric_definitions": PAYLOADS,
    "api_responses": API_RESPONSES,
    "source_files": SOURCE_FILES,
    "job_requests": JOB_REQUESTS,
    "check_definitions": CHECK_DEFINITIONS,
    "check_statuses": CHECK_STATUSES,
    "evidence_sheets": EVIDENCE_SHEETS,
    "readiness_snapshots": READINESS_SNAPSHOTS,
    "maturity_config": MATURITY_CONFIG,
}
