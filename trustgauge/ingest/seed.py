"""Build the seed table, a summary per ingest and dataset computed directly from the fetched records.

The seed parses records more leniently than the scorecard. It takes the first *truthy* key rather than the first
non-null one, checks fewer keys, and strips all whitespace from names. Downstream consumers rely on this, so the
two rule sets are kept separate, and `count_name_mismatches` reports where they disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from trustgauge.functions.columns import (
    built_once,
    pushdown_barrier,
    is_true,
    bind_once,
)
from trustgauge.functions.json_text import is_truthy, to_json_record
from trustgauge.functions.text import keyword, null_if_empty
from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import checkpoint
from trustgauge.sources.payloads import (
    CATALOG_ATTRIBUTES,
    FEED_LAYOUTS,
    with_parsed_record,
)
from trustgauge.sources.tables import Feeds

# Payload keys that the seed uses to resolve a record's dataset name, in order of precedence.
NAME_KEYS = {
    "monitors": ("dataset_name", "dataset"),
    "alerts": ("dataset_name", "dataset"),
    "assets": ("dataset_name", "name", "title"),
}

SEED_COLUMNS = (
    "ingest_id",
    "dataset_name",
    "monitor_count",
    "alert_count",
    *CATALOG_ATTRIBUTES,
)


@built_once
def _is_truthy_field(key: str) -> Column:
    return is_truthy("payload", col("record"), key)


@built_once
def _extract_seed_name(feed: str) -> Column:
    """Extract the dataset name using the seed's rules. Return null if it is missing or empty after normalization."""
    first_truthy = coalesce(
        *[when(_is_truthy_field(key), col("record")[key]) for key in NAME_KEYS[feed]]
    )
    return bind_once(keyword(first_truthy), null_if_empty)


def quality_seed(parsed_df: DataFrame) -> DataFrame:
    """Return one row per successful ingest and dataset, with `SEED_COLUMNS` and the latest `fetched_at`.

    A single aggregation computes the counts and the latest catalog record without joining the feeds. Failed responses
    are kept as rows with a null dataset name, so failed ingests can be identified without rereading the bodies.
    """
    feed = col("feed")
    keys = [
        *(key for keys in NAME_KEYS.values() for key in keys),
        "endorsed_flag",
        *CATALOG_ATTRIBUTES,
    ]
    dataset_name = when(feed == "assets", _extract_seed_name("assets")).otherwise(
        _extract_seed_name("alerts")
    )
    catalog_record = struct(
        "response_id",
        "ordinal",
        (_is_truthy_field("endorsed_flag") | _is_truthy_field("endorsed")).alias(
            "endorsed"
        ),
        "record.owner",
        "record.steward",
        _is_truthy_field("lineage_present").alias("lineage_present"),
    )
    latest_catalog_record = F.max("listing")
    summaries = checkpoint(
        with_parsed_record(
            parsed_df.select(
                "*", posexplode_outer("records").alias("ordinal", "payload")
            ),
            keys,
        )
        .withColumn("dataset_name", pushdown_barrier(dataset_name))
        .where(isnotnull("dataset_name") | isnotnull("failure"))
        .withColumn("listing", when(feed == "assets", catalog_record))
        .groupBy("ingest_id", "dataset_name")
        .agg(
            count_if(feed == "monitors").alias("monitor_count"),
            count_if(feed == "alerts").alias("alert_count"),
            is_true(latest_catalog_record["endorsed"]).alias("endorsed"),
            latest_catalog_record["owner"].alias("owner"),
            latest_catalog_record["steward"].alias("steward"),
            is_true(latest_catalog_record["lineage_present"]).alias("lineage_present"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )
    failed_ingest_ids = summaries.where(isnull("dataset_name")).select("ingest_id")
    return lookup_join(summaries, failed_ingest_ids, ["ingest_id"], "left_anti")


def build_seed_payloads(seed: DataFrame) -> DataFrame:
    """Convert seed rows to the payload table schema."""
    return seed.select(
        col("fetched_at").alias("ingested_at"),
        to_json_record(*SEED_COLUMNS).alias("payload"),
    )


def count_name_mismatches(feeds: Feeds) -> DataFrame:
    """Count the raw rows that the scorecard and the seed resolve to different dataset names."""

    def extract_names(feed: str, log_df: DataFrame) -> DataFrame:
        view_name_field = FEED_LAYOUTS[feed].fields["dataset_name"]
        return with_parsed_record(
            log_df, [*view_name_field.keys, *NAME_KEYS[feed]]
        ).select(
            lit(feed).alias("feed"),
            view_name_field.value().alias("view_name"),
            pushdown_barrier(_extract_seed_name(feed)).alias("seed_name"),
        )

    return (
        union_all(extract_names(feed, log_df) for feed, log_df in feeds.items())
        .where(~equal_null("view_name", "seed_name"))
        .groupBy("feed", "view_name", "seed_name")
        .agg(count("*").alias("row_count"))
    )
