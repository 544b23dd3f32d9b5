"""Check monitor coverage against the freshness SLAs in the inventory.

Any monitor counts toward a dataset's coverage score, even one that is disabled or runs too infrequently to detect
a late load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from trustgauge.functions.columns import typed_lit, is_true, null_to_zero
from trustgauge.functions.text import normalize_name
from trustgauge.operators.groups import max_row_per_key
from trustgauge.operators.joins import lookup_join
from trustgauge.plans.marts import DATASET_KEY, select_active_fields
from trustgauge.sources.payloads import MONITOR_LAYOUT

# Maximum allowed interval between loads for each sla_freshness value.
SLA_MINUTES = {
    "hourly": 60,
    "daily": 24 * 60,
    "weekly": 7 * 24 * 60,
    "monthly": 31 * 24 * 60,
}


def _summarize_freshness_monitors(monitors_df: DataFrame) -> DataFrame:
    """Return each dataset's active freshness monitor count and minimum interval, using each monitor's latest record."""
    records_df = (
        MONITOR_LAYOUT.extract(
            monitors_df, "dataset_name", "monitor_id", "active", "kind", "every_minutes"
        )
        .dropna(subset=["dataset_name", "monitor_id"])
        .withColumn("switched_off", is_true(~col("active")))
    )
    order_cols = ["ingested_at", "switched_off", "kind", "every_minutes"]
    return (
        max_row_per_key(records_df, ["dataset_name", "monitor_id"], order_cols)
        .where((col("kind") == "freshness") & ~col("switched_off"))
        .groupBy("dataset_name")
        .agg(
            count("*").alias("freshness_monitors"),
            F.min("every_minutes").alias("checked_every_minutes"),
        )
    )


def find_monitor_gaps(monitors_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Return active datasets with a known SLA and a freshness monitoring gap ('unmonitored' or 'too_seldom')."""
    sla_minutes = typed_lit(SLA_MINUTES, "MAP<STRING, INT>")[
        normalize_name("sla_freshness")
    ]
    slas_df = (
        select_active_fields(inventory_df, *DATASET_KEY, "sla_freshness")
        .select(*DATASET_KEY, sla_minutes.alias("sla_minutes"))
        .dropna(subset="sla_minutes")
        .distinct()
    )
    return (
        lookup_join(
            slas_df, _summarize_freshness_monitors(monitors_df), ["dataset_name"]
        )
        .where(~is_true(col("checked_every_minutes") <= col("sla_minutes")))
        .withColumn("freshness_monitors", null_to_zero("freshness_monitors"))
        .withColumn(
            "gap",
            when(col("freshness_monitors") == 0, "unmonitored").otherwise("too_seldom"),
        )
    )
