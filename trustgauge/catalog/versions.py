"""SCD Type 2 history built from repeated catalog snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit, struct

from trustgauge.operators.timeline import (
    with_timeline_measures,
    next_value,
    previous_value,
    running_total,
)
from trustgauge.plans.staging import stage_assets
from trustgauge.sources.payloads import (
    CATALOG_ATTRIBUTES,
    filter_with_name_and_timestamp,
)


def asset_history(assets: DataFrame) -> DataFrame:
    """Return one row per dataset and period of unchanged catalog attributes. The latest period is open-ended."""
    snapshots = (
        filter_with_name_and_timestamp(stage_assets(assets))
        .groupBy("dataset_name", col("ingested_at").alias("valid_from"))
        .agg(F.max(struct(*CATALOG_ATTRIBUTES)).alias("facts"))
    )
    with_previous = with_timeline_measures(
        snapshots, ["dataset_name"], "valid_from", {"before": previous_value("facts")}
    )
    changes = (
        with_previous.where(~equal_null("facts", "before"))
        .drop("before")
        .withColumn("versions", lit(1))
    )
    version_measures = {
        "version_no": running_total("versions"),
        "valid_to": next_value("valid_from"),
    }
    return with_timeline_measures(
        changes, ["dataset_name"], "valid_from", version_measures
    ).select(
        "dataset_name",
        col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        "facts.*",
    )
