"""Validate proposed checklist files for required fields, unique ids and weights that sum to 100.

Each file is a single row with its records in an array, so validation needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    flatten,
    format_string,
    get,
    inline,
    lit,
    nanvl,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from trustgauge.functions.columns import pushdown_barrier, matching_labels, bind_once
from trustgauge.functions.text import is_blank, parse_decimal
from trustgauge.maturity.checklist import REQUIRED_TEXT_FIELDS, TOTAL_WEIGHT
from trustgauge.sources.csv_text import with_csv_records

_WEIGHT_DECIMALS = 12


def missing_fields(record: Column) -> Column:
    """Return the names of a record's blank required fields, including `weight` if it is not numeric."""
    blank_conditions = {name: is_blank(record[name]) for name in REQUIRED_TEXT_FIELDS}
    return matching_labels(
        blank_conditions | {"weight": parse_decimal(record["weight"]).isNull()}
    )


def repeated_ids(records: Column) -> Column:
    """Return the duplicate check ids in sorted order."""

    def find_duplicates(sorted_ids: Column) -> Column:
        return array_distinct(
            F.filter(
                sorted_ids,
                lambda check_id, index: check_id == get(sorted_ids, index - 1),
            )
        )

    return bind_once(sort_array(records["check_id"]), find_duplicates)


def weight_sum(records: Column) -> Column:
    """Sum the parseable weights and round to twelve decimals, so that 33.3 + 33.3 + 33.4 equals 100.

    Uses compensated summation so that floating-point error doesn't grow with the number of records.
    """

    def compensated_add(acc: Column, weight: Column) -> Column:
        total = acc[0] + weight
        increment = total - acc[0]
        return array(
            total, acc[1] + ((acc[0] - (total - increment)) + (weight - increment))
        )

    weights = array_compact(transform(records["weight"], parse_decimal))
    total_weight = aggregate(
        weights,
        lit([0.0, 0.0]),
        compensated_add,
        lambda acc: acc[0] + nanvl(acc[1], lit(0.0)),
    )
    return F.round(total_weight, _WEIGHT_DECIMALS)


def _with_checklist_stats(files: DataFrame) -> DataFrame:
    """Filter to checklist files and add `records`, `repeated_ids`, `weight_sum` and `adds_up` (the total is valid)."""
    records = col("records")
    total_weight = col("weight_sum")
    return (
        with_csv_records(
            files.where(col("kind") == "checklist"), [*REQUIRED_TEXT_FIELDS, "weight"]
        )
        .withColumn("repeated_ids", repeated_ids(records))
        .withColumn("weight_sum", pushdown_barrier(weight_sum(records)))
        .withColumn(
            "adds_up",
            (total_weight >= TOTAL_WEIGHT) & (total_weight < TOTAL_WEIGHT + 1),
        )
    )


def assess_checklists(files: DataFrame, key_col: str = "file_id") -> DataFrame:
    """Return one validation result per checklist file. Weight totals in [100, 101) are accepted."""
    incomplete_records = F.filter(
        "records", lambda record: size(missing_fields(record)) > 0
    )
    stats = _with_checklist_stats(files).withColumns(
        {
            "check_count": size("records").cast("long"),
            "incomplete_count": size(incomplete_records).cast("long"),
        }
    )
    is_valid = (
        (col("incomplete_count") == 0) & (size("repeated_ids") == 0) & col("adds_up")
    )
    return stats.select(
        key_col,
        "check_count",
        "incomplete_count",
        "repeated_ids",
        "weight_sum",
        is_valid.alias("ok"),
    )


def checklist_violations(files: DataFrame, key_col: str = "file_id") -> DataFrame:
    """Return one row per violation in each invalid file, with the failed `rule` and a `detail` message locating it."""

    def make_violation(rule: str, template: str, *values: Column) -> Column:
        return struct(
            lit(rule).alias("rule"), format_string(template, *values).alias("detail")
        )

    def get_record_violations(record: Column, index: Column) -> Column:
        return transform(
            missing_fields(record),
            lambda name: make_violation(
                "required", "record %d lacks %s", index + 1, name
            ),
        )

    weight_violation = make_violation(
        "weight_total", "the weights total %.2f", col("weight_sum")
    )
    violations = concat(
        flatten(transform("records", get_record_violations)),
        transform(
            "repeated_ids",
            lambda check_id: make_violation("unique", "%s is repeated", check_id),
        ),
        array_compact(array(when(~col("adds_up"), weight_violation))),
    )
    return _with_checklist_stats(files).select(key_col, inline(violations))
