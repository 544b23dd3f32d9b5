"""Build status log rows from three sources: baselines, assessors' sheets and run overrides."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    exists,
    explode,
    format_string,
    inline,
    isnull,
    lit,
    posexplode,
    transform,
    trim,
    when,
)

from trustgauge.functions.columns import (
    built_once,
    pushdown_barrier,
    typed_lit,
    is_true,
)
from trustgauge.functions.json_text import (
    extract_json_elements,
    json_type,
    parse_object_fields,
)
from trustgauge.functions.text import (
    is_blank,
    keyword,
    normalize_status,
    null_if_empty,
    default_if_empty,
    strip,
)
from trustgauge.operators.joins import cross_join_defaults, lookup_join
from trustgauge.sources.csv_text import with_csv_records
from trustgauge.sources.requests import (
    get_accepted_requests,
    get_rejected_requests,
    filter_requests_by_job,
)

STATUS_FIELDS = ("check_id", "status", "notes")
PLACEHOLDER_NOTES = "TODO: derive from evidence"
BASELINE_NOTES = "Baseline; not yet assessed for this environment"

# Default statuses for an environment that has not been assessed yet.
BASELINE = {
    "CHK-01": "Pass",
    "CHK-02": "Partial",
    "CHK-03": "Partial",
    "CHK-04": "Partial",
    "CHK-05": "Partial",
    "CHK-06": "Partial",
    "CHK-07": "Fail",
    "CHK-08": "Partial",
    "CHK-09": "Partial",
    "CHK-10": "Partial",
}


class StatusRows(NamedTuple):
    """Status log rows with their request_id, and rejected requests as (request_id, env, reason)."""

    rows: DataFrame
    rejected: DataFrame


def build_baseline_statuses(requests: DataFrame) -> DataFrame:
    """Build the baseline status row of every check for each baseline request."""
    return filter_requests_by_job(requests, "baseline").select(
        "request_id",
        explode(typed_lit(BASELINE, "MAP<STRING, STRING>")).alias("check_id", "status"),
        lit(BASELINE_NOTES).alias("notes"),
        "env",
        col("requested_at").alias("updated_at"),
        default_if_empty("updated_by", "notebook").alias("updated_by"),
    )


def _lacks_check_id(record: Column) -> Column:
    return record["check_id"].isNull()


def with_status_records(sheets: DataFrame) -> DataFrame:
    """Replace the CSV in `file_text` with its parsed `records` and normalise their statuses."""
    records = transform(
        "records",
        lambda row: row.withField("status", normalize_status(trim(row["status"]))),
    )
    return with_csv_records(sheets, STATUS_FIELDS).withColumn("records", records)


def read_status_sheets(files: DataFrame) -> DataFrame:
    """Parse and validate each CSV file, returning (file_id, problem, records)."""
    missing_columns = array_join("missing_columns", ", ")
    error = when(
        missing_columns != "", format_string("the file lacks %s", missing_columns)
    )
    error = error.when(exists("records", _lacks_check_id), "a record has no check_id")
    sheets = with_status_records(files.select("file_id", "file_text"))
    return sheets.select("file_id", error.alias("problem"), "records")


def parse_evidence_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return each evidence request with its file's `records`, or a rejection reason in `problem`.

    Only referenced files are parsed, and each is parsed once regardless of how many requests reference it.
    """
    evidence_requests = filter_requests_by_job(requests, "evidence").select(
        "request_id",
        "file_id",
        "env",
        col("requested_at").alias("updated_at"),
        default_if_empty("updated_by", "evidence_stub").alias("updated_by"),
        is_true(keyword("write_mode") == "append").alias("written"),
    )
    sheets = read_status_sheets(
        files.join(
            evidence_requests.select("file_id").distinct(), "file_id", "left_semi"
        )
    )
    is_file_missing = col("file_id").isNotNull() & col("records").isNull()
    error = when(is_file_missing, "the file does not exist").otherwise(col("problem"))
    return lookup_join(evidence_requests, sheets, ["file_id"]).withColumn(
        "problem", error
    )


def build_placeholder_statuses(checks: DataFrame) -> DataFrame:
    """Build a placeholder record with status Unknown for every check."""
    return checks.select(
        "check_id",
        lit("Unknown").alias("status"),
        lit(PLACEHOLDER_NOTES).alias("notes"),
    )


def get_requests_without_sheet(parsed_requests: DataFrame) -> DataFrame:
    """Return accepted evidence requests that reference no file and therefore need placeholders."""
    return get_accepted_requests(parsed_requests).where(isnull("records"))


def build_evidence_statuses(
    parsed_requests: DataFrame, checks: DataFrame
) -> StatusRows:
    """Build status rows from parsed evidence requests. A request without a file yields one placeholder per check."""
    metadata_columns = ("env", "updated_at", "updated_by", "written")
    sheet_rows = get_accepted_requests(parsed_requests).select(
        "request_id", inline("records"), *metadata_columns
    )
    placeholder_rows = cross_join_defaults(
        get_requests_without_sheet(parsed_requests).select(
            "request_id", *metadata_columns
        ),
        build_placeholder_statuses(checks),
    )
    return StatusRows(
        sheet_rows.unionByName(placeholder_rows), get_rejected_requests(parsed_requests)
    )


@built_once
def _parse_overrides() -> Column:
    """Parse `status_json` into an array of records, with null for each non-object element.

    Blank input yields an empty array. Any other input that is not a JSON array yields null.
    """
    overrides = transform(
        extract_json_elements("status_json"),
        lambda item: parse_object_fields(item, STATUS_FIELDS),
    )
    return when(is_blank("status_json"), array()).when(
        json_type("status_json") == "array", overrides
    )


def parse_evaluation_requests(requests: DataFrame) -> DataFrame:
    """Return each evaluation request with its run parameters, `overrides` and any validation error in `problem`."""
    error = (
        when(col("overrides").isNull(), "status_json is not a valid JSON array")
        .when(exists("overrides", isnull), "an override is not an object")
        .when(exists("overrides", _lacks_check_id), "an override has no check_id")
    )
    parsed_requests = filter_requests_by_job(requests, "evaluate").select(
        "request_id",
        col("requested_at").alias("collected_at"),
        "env",
        default_if_empty("run_id", "manual").alias("run_id"),
        null_if_empty("commit_sha").alias("commit_sha"),
        pushdown_barrier(_parse_overrides()).alias("overrides"),
    )
    return parsed_requests.withColumn("problem", error)


def build_override_statuses(parsed_requests: DataFrame) -> StatusRows:
    """Build status rows from evaluation requests' manual overrides. One invalid override rejects the whole request."""
    overrides = get_accepted_requests(parsed_requests).select(
        "*", posexplode("overrides").alias("ordinal", "item")
    )
    status_rows = overrides.select(
        "request_id",
        "ordinal",
        "item.check_id",
        normalize_status(strip("item.status")).alias("status"),
        "item.notes",
        "env",
        col("collected_at").alias("updated_at"),
        lit("status_json").alias("updated_by"),
    )
    return StatusRows(status_rows, get_rejected_requests(parsed_requests))
