"""CSV parsing with per-file headers.

Spark's CSV reader applies one file's header to every file in a read. Column order and naming vary between
hand-edited files, so this module parses each file using its own header row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from trustgauge.functions.columns import pushdown_barrier, matching_labels, bind_once
from trustgauge.functions.text import strip_bom

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'


def _unquote_cell(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.rlike(rf"^{_QUOTED_CELL}\z"), unquoted)
        .otherwise(cell)
    )


def _parse_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of unquoted cells. Empty cells become null."""
    cell_pattern = lit(rf",({_QUOTED_CELL}(?=,|\z)|[^,]*+)")
    return transform(
        regexp_extract_all(concat(lit(","), line), cell_pattern), _unquote_cell
    )


def with_csv_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `file_text` with `records` (an array of structs with `columns` as strings) and `missing_columns`.

    Each data line yields one record. Header names are matched case-insensitively and in any order. A byte-order
    mark and empty lines are ignored, and missing cells or columns are read as null.
    """
    lines, positions = col("lines"), col("places")

    def get_column_positions(header: Column) -> Column:
        return struct(
            *[array_position(header, name).cast("int").alias(name) for name in columns]
        )

    def build_record(cells: Column) -> Column:
        return struct(
            *[get(cells, positions[name] - 1).alias(name) for name in columns]
        )

    non_empty_lines = array_remove(split(strip_bom("file_text"), r"\r?\n"), "")
    header = coalesce(transform(get(lines, 0), lower), array())
    return (
        files_df.withColumn(
            "lines", pushdown_barrier(transform(non_empty_lines, _parse_csv_line))
        )
        .withColumn("places", pushdown_barrier(bind_once(header, get_column_positions)))
        .withColumn(
            "records",
            pushdown_barrier(transform(F.slice(lines, 2, size(lines)), build_record)),
        )
        .withColumn(
            "missing_columns",
            matching_labels({name: positions[name] == 0 for name in columns}),
        )
        .drop("file_text", "lines", "places")
    )
