"""Monitoring of the schemaless feeds for schema drift (new keys, changed types) and incomplete ingests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_keys,
    unix_date,
    xxhash64,
)

from trustgauge.functions.columns import pushdown_barrier
from trustgauge.functions.json_text import parse_object_as_map, outlined_type, skeleton
from trustgauge.functions.times import utc_date
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import checkpoint
from trustgauge.sources.payloads import union_named_feed_rows
from trustgauge.sources.tables import Feeds

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _occurrence_aggregates(
    row_count: Column, first_seen_col: str, last_seen_col: str
) -> list[Column]:
    return [
        F.sum(row_count).alias("row_count"),
        F.min(first_seen_col).alias("first_seen"),
        F.max(last_seen_col).alias("last_seen"),
    ]


def profile_payload_keys(feeds: Feeds) -> DataFrame:
    """Return the frequency and first/last seen timestamps per feed, top-level key and JSON type.

    Rows are pre-aggregated by JSON `skeleton`, which has low cardinality per feed, and only the skeletons are parsed.
    Duplicate keys within a payload count once.
    """
    skeleton_stats = checkpoint(
        feeds.stacked()
        .groupBy("feed", skeleton("payload").alias("skeleton"))
        .agg(*_occurrence_aggregates(lit(1), "ingested_at", "ingested_at"))
        .withColumn("members", pushdown_barrier(parse_object_as_map("skeleton")))
        .where(col("members").isNotNull())
        .drop("skeleton")
    )
    key_stats = (
        skeleton_stats.withColumn(
            "json_key", explode(array_distinct(map_keys("members")))
        )
        .groupBy(
            "feed",
            "json_key",
            outlined_type(col("members")[col("json_key")]).alias("json_type"),
        )
        .agg(*_occurrence_aggregates(col("row_count"), "first_seen", "last_seen"))
    )
    feed_totals = skeleton_stats.groupBy("feed").agg(
        F.sum("row_count").alias("object_rows")
    )
    share = col("row_count") / col("object_rows")
    return lookup_join(key_stats, feed_totals, ["feed"]).select(
        "feed",
        "json_key",
        "json_type",
        "row_count",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def estimate_feed_cardinality(feeds: Feeds) -> DataFrame:
    """Estimate each feed's distinct dataset count per day and over a trailing 7-day window.

    The logs are scanned once to build a HyperLogLog sketch per feed and day; weekly estimates union those sketches.
    """
    # Hash names first because the sketch ignores empty strings, which count as names here.
    sketch = hll_sketch_agg(xxhash64("dataset_name"), _SKETCH_BITS)
    daily_sketches = (
        union_named_feed_rows(feeds.where(col("ingested_at").isNotNull()))
        .groupBy("feed", utc_date("ingested_at").alias("ingest_date"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("feed").orderBy(unix_date("ingest_date")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "feed",
        "ingest_date",
        "row_count",
        hll_sketch_estimate("sketch").alias("names_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "names_7d"
        ),
    )
