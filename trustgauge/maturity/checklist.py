"""Weighted checklists: built-in check definitions and validation rules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    exists,
    inline,
    isnull,
    struct,
    when,
)

from trustgauge.functions.columns import typed_lit, null_to_zero
from trustgauge.functions.text import is_blank
from trustgauge.functions.times import timestamp_or_now
from trustgauge.maturity.store import MaturityStore
from trustgauge.operators.groups import with_row_number
from trustgauge.runtime import materialize
from trustgauge.sources.tables import create_single_row_df

TOTAL_WEIGHT = 100
REQUIRED_TEXT_FIELDS = ("check_id", "dimension", "check_name")

_CHECK_ARRAY_SCHEMA = """
    ARRAY<STRUCT<check_id: STRING, dimension: STRING, check_name: STRING, weight: INT, pass_criteria: STRING,
                 evidence_source: STRING>>"""


class Check(NamedTuple):
    check_id: str
    dimension: str
    check_name: str
    weight: int
    pass_criteria: str | None = None
    evidence_source: str | None = None


# Default checks, used when none are provided.
BUILT_IN_CHECKS = (
    Check(
        "CHK-01",
        "Standards",
        "Notebooks take environment and source as parameters",
        6,
        "Nine in ten notebooks",
    ),
    Check(
        "CHK-02",
        "Standards",
        "Curated layers share one table format",
        7,
        "Nine in ten curated tables",
    ),
    Check(
        "CHK-03",
        "Standards",
        "Incremental loads give the same result when repeated",
        8,
        "All incremental loads",
    ),
    Check(
        "CHK-04",
        "Standards",
        "Cleansing rules are written down and tested",
        7,
        "All domains",
    ),
    Check(
        "CHK-05",
        "Performance",
        "Table maintenance runs on a schedule",
        12,
        "All large or critical tables",
    ),
    Check(
        "CHK-06",
        "Performance",
        "Large tables have a stated layout",
        10,
        "All large or critical tables",
    ),
    Check(
        "CHK-07",
        "Performance",
        "File sizes have limits and small files are merged",
        18,
        "All tables",
    ),
    Check(
        "CHK-08",
        "Reliability",
        "Jobs retry and are safe to run twice",
        7,
        "All production jobs",
    ),
    Check(
        "CHK-09", "Security", "Secrets come from a secret store", 20, "All credentials"
    ),
    Check(
        "CHK-10",
        "Observability",
        "Jobs write standard logs and metrics",
        5,
        "All production jobs",
    ),
)


class InvalidChecklistError(ValueError):
    """Raised when check definitions fail validation and can't be used for scoring."""


def create_checks_df(
    spark: SparkSession, checks: Sequence[Check] = BUILT_IN_CHECKS
) -> DataFrame:
    """Create a DataFrame of check definitions from `Check` tuples."""
    return create_single_row_df(spark).select(
        inline(typed_lit([check._asdict() for check in checks], _CHECK_ARRAY_SCHEMA))
    )


def validate_checks(checks: DataFrame) -> None:
    """Raise `InvalidChecklistError` for missing required fields, duplicate ids or weights that don't sum to 100."""
    is_incomplete = isnull("weight") | exists(array(*REQUIRED_TEXT_FIELDS), is_blank)
    stats_by_id = checks.groupBy("check_id").agg(
        bool_or(is_incomplete).alias("incomplete"),
        (F.count("*") > 1).alias("repeated"),
        F.sum("weight").alias("weight"),
    )
    messages = {"incomplete": "lacks a required field", "repeated": "is repeated"}
    violation_aggs = [
        struct(count_if(name), F.min(when(col(name), col("check_id"))))
        for name in messages
    ]
    total_weight, *violations = stats_by_id.agg(
        null_to_zero(F.sum("weight")), *violation_aggs
    ).first()

    errors = [
        f"{example_id!r} {message}"
        + (f", as with {count - 1} more" if count > 1 else "")
        for message, (count, example_id) in zip(messages.values(), violations)
        if count
    ]
    if total_weight != TOTAL_WEIGHT:
        errors.append(f"the weights total {total_weight}, not {TOTAL_WEIGHT}")
    if errors:
        raise InvalidChecklistError("; ".join(errors))


def store_checks(
    checks: DataFrame | None, store: MaturityStore, as_of: datetime | None = None
) -> DataFrame:
    """Overwrite the stored definitions with `checks` or the built-in checks. Invalid checks leave the table unchanged.

    A single materialized copy is validated, stored and returned, so `checks` may be read from the target table.
    """
    checks = materialize(
        (create_checks_df(store.spark) if checks is None else checks).select(
            *Check._fields
        )
    )
    validate_checks(checks)
    store.table("check_definitions").replace(
        checks.withColumn("updated_at", timestamp_or_now(as_of))
    )
    return checks


def list_checks(definitions: DataFrame) -> DataFrame:
    """Return the check definitions, numbered in `check_id` order."""
    numbered = with_row_number(
        definitions.drop("evidence_source"), [], ["check_id"], "ordinal"
    )
    return numbered.withColumn("ordinal", col("ordinal").cast("int"))
