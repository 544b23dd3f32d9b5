"""A file-based table with an explicit schema, stored in one of Spark's file formats."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from trustgauge.filesystem import Folder
from trustgauge.functions.sql_text import quote_text
from trustgauge.runtime import batched_listing, materialize, get_shuffle_partitions
from trustgauge.sources.tables import create_empty_df

# Supported formats and their write options. Journals require formats where a table is just the files in its directory.
FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "avro": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}
# ORC allocates several buffers of this size per column and file. The 256 kB default is excessive for small partitions.
_PARTITION_OPTIONS = {"orc": {"orc.compress.size": str(32 << 10)}}


def get_catalog_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its Provider and Location."""
    return {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }


def build_format_clause(table_format: str) -> str:
    """Build the USING and OPTIONS clauses of CREATE TABLE for one of the `FILE_FORMATS`."""
    options = ", ".join(
        f"{option} {quote_text(value)}"
        for option, value in _get_format_options(table_format).items()
    )
    return f"USING {table_format}" + (f" OPTIONS ({options})" if options else "")


def _get_format_options(table_format: str) -> dict[str, str]:
    if table_format not in FILE_FORMATS:
        raise ValueError(
            f"the table format must be one of {', '.join(FILE_FORMATS)}, not {table_format!r}"
        )
    return FILE_FORMATS[table_format]


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`. A null in a non-nullable column fails the write.

    File formats accept NOT NULL but don't enforce it, so it is enforced here.
    """

    def align_column(field: StructField) -> Column:
        source_field = rows.schema[field.name]
        column = col(field.name)
        if source_field.dataType != field.dataType:
            column = column.cast(field.dataType.simpleString())
        if source_field.nullable and not field.nullable:
            column = coalesce(
                column, raise_error(f"the required column {field.name} is null")
            ).alias(field.name)
        return column

    return rows.select(*map(align_column, schema))


@dataclass(frozen=True)
class Table:
    """A directory of data files. `schema` is a DDL string, and `catalog_name` is set for tables in the catalog.

    Set `already_spread` to skip the shuffle on write when the input has already been repartitioned by `spread`.
    """

    spark: SparkSession
    location: str
    schema: str
    partition_by: tuple[str, ...] = ()
    catalog_name: str | None = None
    table_format: str = "parquet"
    already_spread: bool = False

    def __post_init__(self) -> None:
        _get_format_options(self.table_format)

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.location)

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def create_if_absent(self) -> None:
        """Create the directory and, if `catalog_name` is set, register the table. Existing data is preserved."""
        if not self.folder.exists():
            writer = create_empty_df(self.spark, self.schema).write.partitionBy(
                *self.partition_by
            )
            writer.mode("ignore").save(self.location, self.table_format)
        if self.catalog_name:
            partition_clause = (
                f"PARTITIONED BY ({', '.join(self.partition_by)})"
                if self.partition_by
                else ""
            )
            # Catalog reads return empty partition values as null, so the columns must be registered as nullable.
            columns_ddl = self.fields.toNullable().toDDL()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.catalog_name} ({columns_ddl}) {build_format_clause(self.table_format)} "
                f"{partition_clause} LOCATION {quote_text(self.folder.absolute())}"
            )
            registered_folder = Folder(
                self.spark,
                get_catalog_details(self.spark, self.catalog_name)["Location"],
            )
            if registered_folder.absolute() != self.folder.absolute():
                raise ValueError(
                    f"{self.catalog_name} is already the table at {registered_folder.location}"
                )
            self.refresh()

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist. Supports partition pruning."""
        return self._read([self.location] if self.folder.exists() else [])

    def read_partitions(self, values: Iterable[int | date]) -> DataFrame:
        """Read the partitions whose first partition column is in `values`, without listing other partitions' files."""
        return self._read(list(self._stored_partitions(values).values()))

    def _stored_partitions(self, values: Iterable[int | date]) -> dict[int | date, str]:
        existing_names = set(self.folder.names())
        dir_names = {value: f"{self.partition_by[0]}={value}" for value in values}
        return {
            value: f"{self.location}/{name}"
            for value, name in dir_names.items()
            if name in existing_names
        }

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        with batched_listing(self.spark) if self.partition_by else nullcontext():
            df = self.spark.read.load(
                paths, self.table_format, self.schema, basePath=self.location
            )
        for field in (self.fields[name] for name in self.partition_by):
            # Spark writes empty strings to the null partition, so a null in a non-nullable column was an empty string.
            if not field.nullable and field.dataType == StringType():
                df = df.withColumn(field.name, coalesce(field.name, lit("")))
        return df.select(*self.fields.names)

    def spread(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Repartition `rows` for writing to this table's partitions.

        Range partitioning writes a small partition as one file and splits a large one across as many tasks as
        needed. Rows with equal values in `columns` are salted with their source partition ID, which, unlike
        a random salt, is stable across task retries.
        """
        salt = xxhash64(*columns, spark_partition_id())
        return rows.repartitionByRange(
            get_shuffle_partitions(self.spark), *self.partition_by, salt
        )

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer for `rows` with this table's schema, format and partitioning."""
        aligned_df = align_to_schema(rows, self.fields)
        options = FILE_FORMATS[self.table_format]
        if self.partition_by:
            options = options | _PARTITION_OPTIONS.get(self.table_format, {})
            aligned_df = (
                aligned_df
                if self.already_spread
                else self.spread(aligned_df, self.fields.names)
            )
        writer = aligned_df.write.format(self.table_format).options(**options)
        return writer.partitionBy(*self.partition_by)

    def append(self, rows: DataFrame) -> None:
        self.writer(rows).mode("append").save(self.location)
        self.refresh()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        if self.catalog_name:
            reordered_df = align_to_schema(rows, self.fields).select(
                *self.spark.table(self.catalog_name).columns
            )
            reordered_df.write.insertInto(self.catalog_name, overwrite=True)
        else:
            writer = self.writer(rows).option("partitionOverwriteMode", "static")
            writer.mode("overwrite").save(self.location)

    def replace_partitions(
        self, rows: DataFrame, values: Iterable[int | date] = ()
    ) -> None:
        """Overwrite the partitions present in `rows`, and truncate those in `values` that receive no rows."""
        if stale_partitions := self._stored_partitions(values):
            rows = materialize(rows)
            incoming_values = {
                value
                for (value,) in rows.select(self.partition_by[0]).distinct().collect()
            }
            empty_df = create_empty_df(self.spark, self.schema).drop(
                self.partition_by[0]
            )
            for value in stale_partitions.keys() - incoming_values:
                empty_df.write.partitionBy(*self.partition_by[1:]).save(
                    stale_partitions[value], self.table_format, "overwrite"
                )
        self.writer(rows).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).save(self.location)
        self.refresh()

    def refresh(self) -> None:
        """Refresh the catalog metadata so that SQL queries see newly added files and partitions."""
        if self.catalog_name:
            if self.partition_by:
                self.spark.catalog.recoverPartitions(self.catalog_name)
            self.spark.catalog.refreshTable(self.catalog_name)
