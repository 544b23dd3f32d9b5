"""Evaluate an arbitrarily large table of SQL formulas against a DataFrame.

Formulas must be compiled into a query plan, so they are collected and evaluated in fixed-size batches. A batch that
fails during analysis or execution is bisected to isolate the failing formula.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, inline
from pyspark.sql.types import NumericType

from trustgauge.functions.columns import typed_lit
from trustgauge.functions.sql_text import quote_name
from trustgauge.operators.groups import with_row_number
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import materialize_measured, scratch_location
from trustgauge.sinks.table import Table
from trustgauge.sources.tables import create_empty_df, create_single_row_df

FORMULAS_PER_BATCH = 200

_PROBLEM_SCHEMA = "formula_number BIGINT, problem STRING"
# SQLSTATE classes for data errors, invalid statements and user-raised errors. Other failures aren't formula errors.
_FORMULA_ERROR_PATTERN = re.compile(
    r"\[([A-Z_.]+)\](?:(?!SQLSTATE).)*SQLSTATE: (?:21|22|23|42|P0)", re.DOTALL
)


class FormulaResults(NamedTuple):
    """The evaluated `formulas` (formula_number, formula, problem) and their `values` per row and formula_number."""

    formulas: DataFrame
    values: DataFrame


def evaluate_formulas(
    formulas_df: DataFrame, input_df: DataFrame, passthrough_cols: Sequence[str]
) -> FormulaResults:
    """Evaluate each distinct `formula` on every row of `input_df`, including `passthrough_cols` in the output.

    A formula that is null, invalid or non-numeric, or that fails on any row, is reported in `problem` and yields null
    for all rows. Division by zero or an invalid cast yields null for the affected row only.
    """
    spark = input_df.sparkSession
    formula_number = col("formula_number")
    numbered_df, stats = materialize_measured(
        with_row_number(
            formulas_df.select("formula").distinct(), [], ["formula"], "formula_number"
        ),
        count=count("*"),
    )
    session = _create_non_ansi_session(input_df)
    error_table = Table(
        spark, scratch_location(spark, "formula-problems"), _PROBLEM_SCHEMA
    )
    output_paths = []
    for batch_start in range(1, stats["count"] + 1, FORMULAS_PER_BATCH):
        batch = sorted(
            numbered_df.where(
                formula_number.between(
                    batch_start, batch_start + FORMULAS_PER_BATCH - 1
                )
            ).collect()
        )
        errors = dict(_find_invalid_formulas(session, batch))
        output_paths += _write_values(session, batch, passthrough_cols, errors)
        if errors:
            error_rows = [
                {"formula_number": number, "problem": reason}
                for number, reason in errors.items()
            ]
            error_table.append(
                create_single_row_df(spark).select(
                    inline(typed_lit(error_rows, f"ARRAY<STRUCT<{_PROBLEM_SCHEMA}>>"))
                )
            )

    schema = f"{input_df.select(*passthrough_cols).schema.toNullable().toDDL()}, formula_number BIGINT, value DOUBLE"
    values_df = (
        spark.read.schema(schema).parquet(*output_paths)
        if output_paths
        else create_empty_df(spark, schema)
    )
    return FormulaResults(
        lookup_join(numbered_df, error_table.read(), ["formula_number"]), values_df
    )


def _create_non_ansi_session(input_df: DataFrame) -> SparkSession:
    """Create a session with the caller's config, ANSI mode disabled and `input_df` as the temp view `subjects`."""
    spark = input_df.sparkSession
    location = scratch_location(spark, "formula-input")
    session = spark.newSession()
    input_df.write.parquet(location)
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.read.schema(input_df.schema).parquet(location).createTempView("subjects")
    return session


def _cast_to_double_sql(formula: str | None) -> str:
    # The newline terminates any trailing SQL comment in the formula.
    return f"CAST(({formula or 'NULL'}\n) AS DOUBLE)"


def _split_in_half(batch: list[Row]) -> tuple[list[Row], list[Row]]:
    return batch[: len(batch) // 2], batch[len(batch) // 2 :]


def _get_analysis_error(
    session: SparkSession, formulas: list[str | None]
) -> str | None:
    if None in formulas:
        return "it has no formula"
    select_list = "\n, ".join(formulas)
    cast_exprs = ", ".join(map(_cast_to_double_sql, formulas))
    try:
        # The WHERE clause rejects aggregates, window functions and generators, which aren't row-level scalars.
        result_schema = session.sql(
            f"SELECT {select_list}\n FROM subjects WHERE array({cast_exprs}) IS NULL"
        ).schema
    except AnalysisException as error:
        return f"its formula is invalid ({error.getCondition()})"
    is_numeric = len(result_schema) == len(formulas) and all(
        isinstance(field.dataType, NumericType) for field in result_schema
    )
    return None if is_numeric else "its formula isn't numeric"


def _find_invalid_formulas(
    session: SparkSession, batch: list[Row]
) -> Iterator[tuple[int, str]]:
    """Yield (formula_number, reason) for each formula that fails validation, without executing any of them."""
    if reason := _get_analysis_error(session, [formula for _, formula in batch]):
        if len(batch) == 1:
            yield batch[0].formula_number, reason
        else:
            for half in _split_in_half(batch):
                yield from _find_invalid_formulas(session, half)


def _write_values(
    session: SparkSession,
    batch: list[Row],
    passthrough_cols: Sequence[str],
    errors: dict[int, str],
) -> list[str]:
    """Write the batch's values to Parquet and return the output paths. Failing formulas are added to `errors`."""
    stack_args = ", ".join(
        f"{number}L, {_cast_to_double_sql(None if number in errors else formula)}"
        for number, formula in batch
    )
    select_list = ", ".join(map(quote_name, passthrough_cols))
    location = scratch_location(session, "formula-values")
    try:
        query = f"SELECT {select_list}, stack({len(batch)}, {stack_args}) AS (formula_number, value) FROM subjects"
        session.sql(query).write.parquet(location)
        return [location]
    except (PySparkException, Py4JJavaError) as error:
        error_match = _FORMULA_ERROR_PATTERN.search(str(error))
        if not error_match or all(number in errors for number, _ in batch):
            raise
    if len(batch) > 1:
        return [
            path
            for half in _split_in_half(batch)
            for path in _write_values(session, half, passthrough_cols, errors)
        ]
    errors[batch[0].formula_number] = f"its formula fails ({error_match[1]})"
    return _write_values(session, batch, passthrough_cols, errors)
