"""Derive check statuses from assessor findings to replace the Unknown placeholders.

An assessor's explicit status always takes precedence. Otherwise, a rate parsed from the notes is compared with the rate
required by the check's pass criteria, but only if the wording identifies it as a pass rate or a failure rate.
Each assessor's latest finding per check is used. When assessors disagree, the worst finding is kept, so that failures
are never hidden by averaging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    inline,
    isnull,
    least,
    lit,
    lower,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from trustgauge.functions.columns import (
    ColumnOrName,
    pushdown_barrier,
    typed_lit,
    bind_once,
    null_to_zero,
)
from trustgauge.functions.text import parse_decimal
from trustgauge.functions.times import MICROSECOND, add_duration
from trustgauge.maturity.scoring import status_score
from trustgauge.maturity.statuses import with_status_records
from trustgauge.operators.groups import max_row_per_key
from trustgauge.operators.joins import cross_join_defaults, lookup_join

# Minimum fraction of the required pass rate needed for a Partial status.
PARTIAL_THRESHOLD = 0.5

# Keywords that identify a pass or failure rate, and keywords that hedge or negate a measurement.
_PASS_PATTERN = (
    "pass|passes|passed|comply|complies|complied|compliant|succeed|succeeded"
)
_FAIL_PATTERN = "fail|fails|failed|failing"
_AMBIGUOUS_PATTERN = r"(?i)\b(?:never|no|not|cannot|perhaps|maybe|probably|might|may|must|should|would|if|than)\b|n['’]t\b|\?"

_NUMBER_WORDS = (
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
)
_NUMBER_PATTERN = rf"(\d+|{'|'.join(_NUMBER_WORDS)})"
_RATIO_PATTERN = (
    rf"(?i)(?<![\w.,-]){_NUMBER_PATTERN}\s+(?:in|of|out of)\s+{_NUMBER_PATTERN}\b"
)
_PERCENT_PATTERN = r"(?i)(?<![\w.,-])(\d+(?:\.\d+)?) ?(?:%|percent\b)"
# The verb must end its clause, to avoid false matches such as "all jobs pass passwords around".
_CLAUSE_END_PATTERN = (
    r"(?=\s*(?:\z|[.,;(])|\s+(?:after|at|in|on|since|with|now|today|the check)\b)"
)
_PASS_RATE_DECIMALS = 6


def stated_share(text: ColumnOrName) -> Column:
    """Parse a rate from 0 to 1 out of text such as 'nine in ten', '7 of 10' or '85%'; null if there is none."""
    word_to_number = typed_lit(
        {word: value for value, word in enumerate(_NUMBER_WORDS, 1)},
        "MAP<STRING, DOUBLE>",
    )

    def extract_number(group: int) -> Column:
        word = lower(regexp_extract(text, _RATIO_PATTERN, group))
        return coalesce(parse_decimal(word), word_to_number[word])

    percent = parse_decimal(regexp_extract(text, _PERCENT_PATTERN, 1)) / 100
    return bind_once(
        coalesce(try_divide(extract_number(1), extract_number(2)), percent),
        lambda rate: when(rate <= 1, rate),
    )


def parse_pass_rate(notes_col: str) -> Column:
    """The share that passes by notes such as '7 of 10 jobs pass' or '30% of tables failed'; null if they don't say."""

    def extract_rate(verbs: str) -> Column:
        clause_pattern = rf"(?:{_RATIO_PATTERN}|{_PERCENT_PATTERN})(?:\s+\p{{L}}+){{0,4}}?\s+(?i:(?:{verbs}){_CLAUSE_END_PATTERN})"
        return bind_once(regexp_extract(notes_col, clause_pattern, 0), stated_share)

    pass_rate = least(extract_rate(_PASS_PATTERN), 1 - extract_rate(_FAIL_PATTERN))
    return when(
        ~col(notes_col).rlike(_AMBIGUOUS_PATTERN),
        F.round(pass_rate, _PASS_RATE_DECIMALS),
    )


def prepare_request_sheets(evidence_requests: DataFrame) -> DataFrame:
    """Convert the output of `parse_evidence_requests` to sheets for `derive_statuses`.

    Dry runs are included, and rejected requests have null records.
    """
    records = when(isnull("problem"), col("records")).alias("records")
    return evidence_requests.select(
        "env", "updated_at", col("updated_by").alias("assessor"), records
    )


def prepare_review_sheets(evidence_sheets: DataFrame) -> DataFrame:
    """Parse assessors' review sheets for `derive_statuses`. Columns missing from a sheet are treated as empty."""
    renamed = evidence_sheets.withColumnsRenamed(
        {"reviewed_at": "updated_at", "sheet_text": "file_text"}
    )
    return with_status_records(renamed).select(
        "env", "updated_at", "assessor", "records"
    )


def _get_worst_findings(sheets: DataFrame, criteria: DataFrame) -> DataFrame:
    """Return the number of assessors and the worst of their latest findings for each environment and check."""
    status = col("status")
    pass_rate = col("found_share")
    required_rate = col("required_share")
    derived_status = (
        when(pass_rate >= required_rate, "Pass")
        .when(pass_rate >= required_rate * PARTIAL_THRESHOLD, "Partial")
        .otherwise("Fail")
    )
    records = sheets.select("env", "updated_at", "assessor", inline("records"))
    findings = (
        lookup_join(records, criteria, ["check_id"], "inner")
        .withColumn(
            "found_share",
            pushdown_barrier(when(status == "Unknown", parse_pass_rate("notes"))),
        )
        .where((status != "Unknown") | pass_rate.isNotNull())
        .withColumn(
            "status", when(pass_rate.isNull(), status).otherwise(derived_status)
        )
        .withColumn("severity", array(-status_score(status), -pass_rate))
    )
    finding_cols = ["severity", "status", "found_share"]
    return (
        max_row_per_key(
            findings, ["env", "check_id", "assessor"], ["updated_at", *finding_cols]
        )
        .groupBy("env", "check_id")
        .agg(count("*").alias("assessors"), F.max(struct(*finding_cols)).alias("worst"))
    )


def derive_statuses(sheets: DataFrame, checks: DataFrame) -> DataFrame:
    """Derive Pass, Partial or Fail for each check of every environment in `sheets` (env, updated_at, assessor, records).

    The output has the status log's columns, followed by supporting metrics. Rows are timestamped just after the
    environment's latest sheet, so they supersede its placeholders in the log. Pass criteria with no stated rate require
    100%, and a check without any evidence fails.
    """
    criteria_rate = F.round(
        coalesce(stated_share("pass_criteria"), lit(1.0)), _PASS_RATE_DECIMALS
    )
    criteria = checks.select("check_id", criteria_rate.alias("required_share"))
    assessed_envs = sheets.groupBy("env").agg(
        add_duration(F.max("updated_at"), MICROSECOND).alias("updated_at")
    )

    pass_rate = col("worst.found_share")
    required_rate = col("required_share")
    notes = (
        when(isnull("worst"), "No evidence was supplied")
        .when(pass_rate.isNull(), "As stated by an assessor")
        .otherwise(
            format_string(
                "%.0f%% met, %.0f%% required", pass_rate * 100, required_rate * 100
            )
        )
    )
    return lookup_join(
        cross_join_defaults(assessed_envs, criteria),
        _get_worst_findings(sheets, criteria),
        ["env", "check_id"],
    ).select(
        "check_id",
        coalesce("worst.status", lit("Fail")).alias("status"),
        notes.alias("notes"),
        "env",
        "updated_at",
        lit("derived_from_evidence").alias("updated_by"),
        null_to_zero("assessors").alias("assessor_count"),
        pass_rate,
        required_rate,
    )
