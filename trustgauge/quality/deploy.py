"""Deploy definitions and views, and run the end-to-end pipeline from landed responses to a published scorecard."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, size, when

from trustgauge.functions.columns import null_to_zero
from trustgauge.functions.times import timestamp_or_now
from trustgauge.ingest.job import IngestReport, RawStore, ingest
from trustgauge.plans.views import publish_views
from trustgauge.runtime import materialize_measured, run_concurrently
from trustgauge.sinks.reports import write_report
from trustgauge.sinks.warehouse import Warehouse
from trustgauge.sources.files import parse_definition_files, rejected_files

DEFINITION_TABLES = {"metrics": "metric_definitions", "datasets": "dataset_inventory"}


@dataclass(frozen=True)
class DeploymentResult:
    """Deployment summary: rows written per definition table, rejected files and fully qualified view names."""

    rows_written: dict[str, int]
    rejected_files: DataFrame
    views: dict[str, str] = field(default_factory=dict)


def build_definition_rows(
    parsed_df: DataFrame, kind: str, deployed_at: datetime | None = None
) -> DataFrame:
    """Explode parsed files of the given kind into payload rows for their definition table."""
    return (
        parsed_df.where(col("kind") == kind)
        .select(
            timestamp_or_now(deployed_at).alias("ingested_at"),
            explode_outer("payloads").alias("payload"),
        )
        .dropna(subset="payload")
    )


def deploy_definitions(
    files_df: DataFrame,
    warehouse: Warehouse,
    report_location: str,
    deployed_at: datetime | None = None,
) -> DeploymentResult:
    """Overwrite both definition tables with the records in `files_df`, creating the tables if needed.

    All files are parsed before any table is modified. An interrupted deployment can be completed by rerunning it.
    """
    row_count_exprs = {
        table: null_to_zero(F.sum(when(col("kind") == kind, size("payloads"))))
        for kind, table in DEFINITION_TABLES.items()
    }
    parsed_df, rows_written = materialize_measured(
        parse_definition_files(files_df), **row_count_exprs
    )
    rejected_df = rejected_files(parsed_df)
    write_tasks = [
        partial(write_report, rejected_df, report_location, "rejected_files")
    ]

    warehouse.create_schema("staging")
    for kind, table in DEFINITION_TABLES.items():
        warehouse.create_table(table)
        write_tasks.append(
            partial(
                warehouse.table(table).replace,
                build_definition_rows(parsed_df, kind, deployed_at),
            )
        )
    run_concurrently(warehouse.spark, write_tasks)
    return DeploymentResult(rows_written, rejected_df)


def deploy_scorecard(
    files_df: DataFrame,
    warehouse: Warehouse,
    report_location: str,
    as_of: datetime | None = None,
    view_prefix: str = "",
) -> DeploymentResult:
    """Create any missing warehouse objects, overwrite the definitions and publish the views."""
    warehouse.bootstrap()
    deployment = deploy_definitions(files_df, warehouse, report_location, as_of)
    return replace(deployment, views=publish_views(warehouse, as_of, view_prefix))


def refresh_scorecard(
    responses_df: DataFrame,
    files_df: DataFrame,
    warehouse: Warehouse,
    location: str,
    as_of: datetime | None = None,
) -> tuple[IngestReport, DeploymentResult]:
    """Bootstrap the warehouse, ingest new responses and deploy, storing the journal and reports under `location`.

    Every stage is idempotent, so the whole pipeline can be rerun after an interruption.
    """
    warehouse.bootstrap()
    ingest_report = ingest(responses_df, RawStore.in_warehouse(warehouse, location))
    return ingest_report, deploy_scorecard(
        files_df, warehouse, f"{location}/reports", as_of
    )
