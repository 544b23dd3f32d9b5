"""Publishing of the maturity tables to a named schema: initial load, write jobs and table statistics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from trustgauge.functions.text import null_if_empty
from trustgauge.maturity.jobs import post_deploy
from trustgauge.maturity.store import CATALOG_NAMES, MaturityStore
from trustgauge.operators.groups import union_all
from trustgauge.release.config import seed_defaults
from trustgauge.release.readiness import collect
from trustgauge.runtime import (
    batched_listing,
    checkpoint,
    run_concurrently,
    session_settings,
)
from trustgauge.sinks.table import get_catalog_details
from trustgauge.sources.tables import create_single_row_df

_TIME_COLUMNS = ("updated_at", "collected_at", "deployed_at")
# Spark's default open cost is 4 MB per file, which would pack only a few of these small files into each task.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def run_initial_load(store: MaturityStore, tables: Mapping[str, DataFrame]) -> None:
    """Load the initial rows into a store's tables. This is a no-op if the initial load has already run."""
    journal = store.journal("first_load", *tables)
    pending_load = journal.pending(
        create_single_row_df(store.spark).select(lit(0).alias("request_id"))
    )
    if not pending_load.isEmpty():
        journal.append(pending_load, **tables)


def run_maturity_jobs(
    requests: DataFrame,
    files: DataFrame,
    checks: DataFrame,
    store: MaturityStore,
    as_of: datetime | None = None,
) -> None:
    """Run status loads and evaluations, readiness collection and config seeding concurrently. They share no tables."""
    jobs = [
        lambda: post_deploy(requests, files, store, checks, as_of),
        lambda: collect(requests, store),
        lambda: seed_defaults(store.table("maturity_config"), as_of),
    ]
    run_concurrently(store.spark, jobs)


def compute_table_stats(store: MaturityStore) -> DataFrame:
    """Return the row count and latest timestamp per published table and environment, reading via the catalog.

    History tables have files for every environment, so each table is listed and scanned only once.
    """
    spark = store.spark

    def get_table_metadata(table: str) -> Column:
        details = get_catalog_details(spark, store.table(table).catalog_name)
        return struct(
            lit(CATALOG_NAMES[table]).alias("table_name"),
            lit(details["Provider"].lower()).alias("table_format"),
            lit("# Partition Information" in details).alias("partitioned"),
        )

    def read_timestamps(table: str) -> DataFrame:
        df = spark.table(store.table(table).catalog_name)
        has_env = table != "check_definitions"
        [timestamp] = [col(column) for column in _TIME_COLUMNS if column in df.columns]
        env = null_if_empty("env") if has_env else lit(None).cast("string")
        name = lit(CATALOG_NAMES[table])
        return df.select(
            name.alias("table_name"),
            env.alias("env"),
            when(lit(has_env), timestamp).alias("time"),
        )

    metadata = create_single_row_df(spark).select(
        inline(array(*map(get_table_metadata, CATALOG_NAMES)))
    )
    aggregates = count("*").alias("row_count"), F.max("time").alias("newest_at")
    with batched_listing(spark), session_settings(spark, _SMALL_FILE_SETTINGS):
        counts = checkpoint(
            union_all(map(read_timestamps, CATALOG_NAMES))
            .groupBy("table_name", "env")
            .agg(*aggregates)
        )
    empty_tables = metadata.select("table_name").join(
        counts.select("table_name").distinct(), "table_name", "left_anti"
    )
    return union_all([counts, empty_tables.withColumn("row_count", lit(0))]).join(
        broadcast(metadata), "table_name"
    )
