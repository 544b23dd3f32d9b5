"""Exactly-once appends to multiple tables, for jobs that may be interrupted at any point."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from trustgauge.filesystem import WorkFolder
from trustgauge.operators.joins import broadcast_if_small, lookup_join
from trustgauge.runtime import run_concurrently
from trustgauge.sinks.table import Table

_STAGING_DIR = "_staged"
_SEALED = "_SEALED"
_COMPLETED = "_COMPLETED"


def _stage_rows(table: Table, rows: DataFrame, run: str) -> WorkFolder:
    """Write `rows` to a staging directory that is hidden from the table's readers."""
    table_existed = table.folder.exists()
    staging_dir = WorkFolder(table.spark, f"{table.location}/{_STAGING_DIR}/{run}")
    table.writer(rows).mode("append").save(staging_dir.location)
    # Spark writes a schema-only file for an empty DataFrame, which only a new table needs.
    if (
        table_existed
        and not table.partition_by
        and replace(table, location=staging_dir.location).read().isEmpty()
    ):
        staging_dir.remove()
    return staging_dir


class Journal:
    """Tracks which units of work, such as ingests or requests, have had their rows appended.

    A run first writes all its rows to a hidden staging directory under each table, commits them with a single
    `_SEALED` marker file, and only then moves the files into place. A run interrupted before the commit leaves
    the tables unchanged. A run interrupted after it is completed by the next run. The tables remain plain
    files, with no bookkeeping columns.
    """

    def __init__(self, done: Table, key: str, tables: Mapping[str, Table]):
        self.done = done
        self.key = key
        self.tables = tables

    def already_spread(self) -> Journal:
        """Return a copy of this journal for appending rows already repartitioned by `Table.spread`."""
        tables = {
            name: replace(table, already_spread=True)
            for name, table in self.tables.items()
        }
        return Journal(self.done, self.key, tables)

    def pending(self, input_df: DataFrame) -> DataFrame:
        """Recover committed but unfinished runs, then return the rows of `input_df` whose key is not yet processed."""
        staging_root = self.done.folder / _STAGING_DIR
        for run in staging_root.names():
            run_dir = staging_root / run
            if run_dir.has_mark(_SEALED) and not run_dir.has_mark(_COMPLETED):
                self._publish(run)
                run_dir.mark(_COMPLETED)
        if not self.done.folder.exists():
            return input_df
        # Join only the keys to the journal, so `input_df` is shuffled only if many of them were already processed.
        processed_keys = (
            self.done.read()
            .select(self.key)
            .join(input_df.select(self.key).distinct(), self.key, "left_semi")
        )
        return lookup_join(
            input_df, broadcast_if_small(processed_keys), [self.key], "left_anti"
        )

    def append(self, work_units: DataFrame, **rows: DataFrame) -> None:
        """Append rows to each named table, creating it if needed, and record `work_units` as processed."""
        run = uuid4().hex
        writes = [(self.done, work_units)] + [
            (self.tables[name], df) for name, df in rows.items()
        ]
        staging_dirs = run_concurrently(
            self.done.spark,
            [partial(_stage_rows, table, df, run) for table, df in writes],
        )
        staging_dirs[0].mark(_SEALED)
        self._publish(run)
        for staging_dir in staging_dirs:
            staging_dir.remove()

    def _publish(self, run: str) -> None:
        for table in [*self.tables.values(), self.done]:
            (table.folder / f"{_STAGING_DIR}/{run}").move_data_into(table.folder)
            table.refresh()
