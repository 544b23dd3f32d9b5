"""Dataset alias resolution and alias-adjusted scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, explode

from trustgauge.functions.columns import pushdown_barrier
from trustgauge.functions.text import normalize_name
from trustgauge.operators.graph import connected_components
from trustgauge.operators.joins import lookup_join
from trustgauge.plans.marts import DATASET_KEY, select_active_fields, is_recent_alert
from trustgauge.quality.evidence import score_evidence, summarize_evidence
from trustgauge.runtime import materialize
from trustgauge.sources.payloads import ASSET_LAYOUT
from trustgauge.sources.tables import Feeds


def resolve_alias_groups(assets: DataFrame) -> DataFrame:
    """Map each dataset name to its alias group's minimum name and size, following renames transitively.

    A renamed asset keeps its former name in another name field, so all names in one catalog record are
    aliases. An edge from the record's minimum name to each of them is enough to connect them.
    """
    names = array(
        *[
            normalize_name(col("record")[key])
            for key in ASSET_LAYOUT.keys_of("dataset_name")
        ]
    )
    edges = (
        ASSET_LAYOUT.extract(assets, "dataset_name")
        .withColumn("names", pushdown_barrier(F.filter(names, lambda name: name != "")))
        .select(array_min("names").alias("src"), explode("names").alias("dst"))
        .distinct()
    )
    components = materialize(
        connected_components(materialize(edges)).withColumnRenamed(
            "node", "dataset_name"
        )
    )
    groups = components.groupBy("component").agg(
        F.min("dataset_name").alias("group_name"), count("*").alias("group_size")
    )
    return lookup_join(components, groups, ["component"]).drop("component")


def compute_alias_adjusted_scores(
    feeds: Feeds, inventory: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Score each active dataset that has aliases, both on its own evidence and on that of its whole alias group."""
    evidence = summarize_evidence(
        feeds._replace(alerts=feeds.alerts.where(is_recent_alert(as_of)))
    )
    aliased_datasets = resolve_alias_groups(feeds.assets).where(col("group_size") > 1)
    dataset_evidence = materialize(
        lookup_join(aliased_datasets, evidence, ["dataset_name"])
    )
    group_evidence = dataset_evidence.groupBy("group_name").agg(
        F.sum("monitor_count").alias("monitor_count"),
        F.sum("alert_count").alias("alert_count"),
        F.max("listing").alias("listing"),
    )

    def compute_scores(df: DataFrame, *keys: str) -> DataFrame:
        return score_evidence(df.select("*", "listing.*")).select(
            *keys, "dataset_score", "dataset_status"
        )

    group_scores = compute_scores(group_evidence, "group_name").toDF(
        "group_name", "merged_score", "merged_status"
    )
    joined_scores = lookup_join(
        compute_scores(dataset_evidence, "dataset_name", "group_name"),
        group_scores,
        ["group_name"],
    )
    return lookup_join(
        select_active_fields(inventory, *DATASET_KEY).distinct(),
        joined_scores,
        ["dataset_name"],
        "inner",
    )
