"""Downstream impact analysis on the catalog's lineage graph."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, lower, when

from trustgauge.functions.columns import is_true
from trustgauge.functions.json_text import is_array_field, parse_string_elements
from trustgauge.functions.text import normalize_name
from trustgauge.operators.graph import find_nearest_sources
from trustgauge.operators.joins import lookup_join
from trustgauge.operators.reach import reach_by_distance
from trustgauge.plans.marts import DATASET_KEY, select_active_fields, is_recent_alert
from trustgauge.plans.staging import stage_alerts, stage_monitors
from trustgauge.runtime import materialize_concurrently
from trustgauge.sources.payloads import ASSET_LAYOUT, INVENTORY_LAYOUT


def extract_lineage_edges(assets: DataFrame) -> DataFrame:
    """Return every distinct lineage edge ever ingested, where `src` is upstream of `dst`.

    Non-string elements of `upstream` are ignored. Every ingest repeats each asset, so the arrays are
    deduplicated before they are exploded.
    """
    upstream_lists = (
        ASSET_LAYOUT.extract(assets, "dataset_name", "upstream")
        .where(
            (col("dataset_name") != "")
            & is_array_field("payload", col("record"), "upstream")
        )
        .select("dataset_name", "upstream")
        .distinct()
    )
    return (
        upstream_lists.withColumn("source", explode(parse_string_elements("upstream")))
        .select(normalize_name("source").alias("src"), col("dataset_name").alias("dst"))
        .where((col("src") != "") & (col("src") != col("dst")))
        .distinct()
    )


def _find_downstream_datasets(sources: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the datasets in `sources` and everything downstream of them: (dataset_name, hops, nearest_source)."""
    source_nodes = (
        sources.where(col("dataset_name") != "")
        .select(col("dataset_name").alias("node"))
        .distinct()
    )
    reachable_nodes = find_nearest_sources(
        *materialize_concurrently(extract_lineage_edges(assets), source_nodes)
    )
    return reachable_nodes.withColumnsRenamed(
        {"node": "dataset_name", "source": "nearest_source"}
    )


def compute_alert_impact(
    assets: DataFrame, alerts: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return datasets at or downstream of a recent critical alert, each with the nearest alerting dataset."""
    return _find_downstream_datasets(
        stage_alerts(alerts).where(
            is_recent_alert(as_of) & (lower("severity") == "critical")
        ),
        assets,
    )


def find_personal_data_gaps(assets: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return active datasets that aren't flagged as containing PII but are downstream of one that is."""
    pii_datasets = INVENTORY_LAYOUT.extract(
        inventory, "dataset_name", "contains_pii"
    ).where("contains_pii")
    downstream = _find_downstream_datasets(pii_datasets, assets).where(col("hops") > 0)
    return lookup_join(
        select_active_fields(inventory, *DATASET_KEY, "contains_pii").distinct(),
        downstream,
        ["dataset_name"],
        "inner",
    )


def compute_blast_radius(
    assets: DataFrame, inventory: DataFrame, monitors: DataFrame
) -> DataFrame:
    """Return downstream counts, maximum hop distance and monitoring status for each dataset with dependents."""
    edges, critical_datasets, monitored_datasets = materialize_concurrently(
        extract_lineage_edges(assets),
        select_active_fields(inventory, "dataset_name").distinct().toDF("dst"),
        stage_monitors(monitors)
        .select("dataset_name")
        .distinct()
        .withColumn("monitored", lit(True)),
    )
    counts_by_hop = reach_by_distance(edges, critical_datasets)
    blast_radius = counts_by_hop.groupBy(col("src").alias("dataset_name")).agg(
        F.sum(when(col("hops") == 1, col("nodes"))).alias("direct_count"),
        F.sum("nodes").alias("downstream_count"),
        F.sum("marked").alias("critical_count"),
        F.max("hops").alias("max_hops"),
    )
    return lookup_join(blast_radius, monitored_datasets, ["dataset_name"]).withColumn(
        "monitored", is_true("monitored")
    )
