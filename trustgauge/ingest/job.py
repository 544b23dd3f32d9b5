"""Ingest job that appends records from landed responses to the raw logs, exactly once per response."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, size, when

from trustgauge.ingest.responses import (
    failed_responses,
    build_log_rows,
    filter_ingest_responses,
    parse_responses,
    filter_successful_ingests,
)
from trustgauge.ingest.seed import quality_seed, build_seed_payloads
from trustgauge.operators.groups import union_all
from trustgauge.runtime import checkpoint
from trustgauge.sinks.journal import Journal
from trustgauge.sinks.reports import write_report
from trustgauge.sinks.table import Table
from trustgauge.sinks.warehouse import Warehouse
from trustgauge.sources.schemas import PAYLOADS
from trustgauge.sources.tables import FEED_TABLES, table_location

_TABLE_NAMES = {**FEED_TABLES, "seed": "quality_seed"}
_COUNTS_SCHEMA = """
    ingest_id BIGINT NOT NULL, ok BOOLEAN, monitor_count BIGINT, alert_count BIGINT, asset_count BIGINT,
    seed_count BIGINT"""


@dataclass(frozen=True)
class RawStore:
    """The three raw logs and the seed table, with a `location` for job journals and reports."""

    spark: SparkSession
    location: str
    tables: Mapping[str, Table]

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> RawStore:
        """Create a store of path-based tables under `location`, in the layout the named queries expect."""
        tables = {
            key: Table(spark, table_location(location, name), PAYLOADS)
            for key, name in _TABLE_NAMES.items()
        }
        return cls(spark, location, tables)

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse, location: str) -> RawStore:
        """Create a store backed by the tables of a bootstrapped warehouse."""
        warehouse.create_table(_TABLE_NAMES["seed"])
        return cls(
            warehouse.spark,
            location,
            {key: warehouse.table(name) for key, name in _TABLE_NAMES.items()},
        )


class IngestReport(NamedTuple):
    """Job results: `counts` has one row per ingest across all runs, and `failures` one row per failed response."""

    counts: DataFrame
    failures: DataFrame


def count_ingested_rows(parsed_df: DataFrame, seed_df: DataFrame) -> DataFrame:
    """Return each ingest's success flag and the number of rows it adds to each log and to the seed table."""
    log_counts = parsed_df.select(
        "ingest_id",
        "failure",
        col("feed").alias("table"),
        size("records").alias("rows"),
    )
    seed_counts = seed_df.select(
        "ingest_id", lit("seed").alias("table"), lit(1).alias("rows")
    )
    is_successful = count("failure") == 0

    def count_added_rows(table: str) -> Column:
        return when(
            is_successful, F.sum(when(col("table") == table, col("rows")).otherwise(0))
        ).otherwise(0)

    return (
        union_all([log_counts, seed_counts])
        .groupBy("ingest_id")
        .agg(
            is_successful.alias("ok"),
            count_added_rows("monitors").alias("monitor_count"),
            count_added_rows("alerts").alias("alert_count"),
            count_added_rows("assets").alias("asset_count"),
            count_added_rows("seed").alias("seed_count"),
        )
    )


def ingest(responses: DataFrame, store: RawStore) -> IngestReport:
    """Append the records of all responses that are not yet in the store.

    If any new response in an ingest failed, none of that ingest's new responses are written. The failure is reported
    and the next run retries. Late-arriving responses for an already stored ingest are appended with their own seed
    rows, and the ingest's counts are summed across all runs.
    """
    processed_table = Table(
        store.spark,
        f"{store.location}/journals/ingested_responses",
        "response_id BIGINT NOT NULL",
    )
    counts_table = Table(
        store.spark, f"{store.location}/journals/ingests", _COUNTS_SCHEMA
    )
    if not processed_table.folder.exists() and counts_table.read().inputFiles():
        raise ValueError(
            f"{store.location} records whole ingests only, so it can't tell which responses it holds"
        )
    journal = Journal(
        processed_table, "response_id", {**store.tables, "counts": counts_table}
    )

    parsed_df = checkpoint(
        parse_responses(journal.pending(filter_ingest_responses(responses)))
    )
    valid_df = filter_successful_ingests(parsed_df)
    seed_df = quality_seed(parsed_df)
    counts = count_ingested_rows(parsed_df, seed_df)
    failures = failed_responses(parsed_df)

    write_report(failures, f"{store.location}/reports", "failed_ingests")
    journal.append(
        valid_df,
        **build_log_rows(valid_df)._asdict(),
        seed=build_seed_payloads(seed_df),
        counts=counts.where("ok"),
    )

    stored_counts = counts_table.read().join(
        responses.select("ingest_id").distinct(), "ingest_id", "left_semi"
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in counts.columns if name.endswith("_count")
    ]
    counts_by_ingest = stored_counts.unionByName(counts.where(~col("ok"))).groupBy(
        "ingest_id"
    )
    return IngestReport(
        counts_by_ingest.agg(bool_and("ok").alias("ok"), *sum_exprs), failures
    )
