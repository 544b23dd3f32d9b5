"""Tables shared by the maturity and release jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trustgauge.filesystem import Folder
from trustgauge.functions.sql_text import quote_name, quote_text
from trustgauge.runtime import run_concurrently, scratch_location
from trustgauge.sinks.journal import Journal
from trustgauge.sinks.reports import write_report
from trustgauge.sinks.table import Table
from trustgauge.sources import schemas
from trustgauge.sources.tables import read_table

_ENV_PARTITION_COLUMNS = ("env",)
_TABLES = {
    "check_definitions": (schemas.CHECK_DEFINITIONS, ()),
    "check_statuses": (schemas.CHECK_STATUSES, ()),
    "maturity_config": (schemas.MATURITY_CONFIG, ()),
    "run_results": (schemas.RUN_RESULTS, _ENV_PARTITION_COLUMNS),
    "check_results": (schemas.CHECK_RESULTS, _ENV_PARTITION_COLUMNS),
    "readiness_snapshots": (schemas.READINESS_SNAPSHOTS, _ENV_PARTITION_COLUMNS),
    "deployments": (schemas.DEPLOYMENTS, _ENV_PARTITION_COLUMNS),
}
# Maps each table to its name in the SQL catalog.
CATALOG_NAMES = {name: name for name in _TABLES} | {
    "run_results": "scorecard_results",
    "check_results": "scorecard_check_results",
    "deployments": "bundle_deployments",
}


@dataclass(frozen=True)
class MaturityStore:
    """A storage location for the tables, per-job journals of completed requests, and job reports.

    A store opened with `published` also registers its tables in the catalog under their `CATALOG_NAMES`.
    """

    spark: SparkSession
    location: str
    table_format: str = "parquet"
    schema: str | None = None

    @classmethod
    def published(
        cls,
        spark: SparkSession,
        location: str,
        schema: str,
        table_format: str = "parquet",
    ) -> MaturityStore:
        """Create `schema` (optionally catalog-qualified) and its tables if missing. Existing rows are preserved."""
        store = cls(spark, location, table_format.lower(), schema)
        tables = [store.table(name) for name in _TABLES]
        schema_location = quote_text(Folder(spark, f"{location}/managed").absolute())
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_name(*schema.split('.'))} LOCATION {schema_location}"
        )
        run_concurrently(spark, [table.create_if_absent for table in tables])
        return store

    @classmethod
    def scratch(
        cls, spark: SparkSession, folder: str, *table_names: str
    ) -> MaturityStore:
        """Create a scratch store for trial runs, seeded with copies of the named input tables in `folder`."""
        store = cls(spark, scratch_location(spark, "maturity"))
        run_concurrently(
            spark,
            [
                partial(store.table(name).append, read_table(spark, folder, name))
                for name in table_names
            ],
        )
        return store

    def table(self, name: str) -> Table:
        location = f"{self.location.rstrip('/')}/{name}.{self.table_format}"
        catalog_name = (
            quote_name(*self.schema.split("."), CATALOG_NAMES[name])
            if self.schema
            else None
        )
        return Table(
            self.spark, location, *_TABLES[name], catalog_name, self.table_format
        )

    def journal(self, job: str, *table_names: str) -> Journal:
        """Return the journal that `job` uses to append each request's rows to the named tables exactly once."""
        completed_requests = Table(
            self.spark, f"{self.location}/journals/{job}", "request_id BIGINT NOT NULL"
        )
        return Journal(
            completed_requests,
            "request_id",
            {name: self.table(name) for name in table_names},
        )

    def report(self, df: DataFrame, name: str) -> str:
        return write_report(df, f"{self.location}/reports", name)
