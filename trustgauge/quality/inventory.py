"""Validate the critical dataset inventory, reconcile it with the feeds and diff it against a proposed deployment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from trustgauge.functions.columns import is_true, matching_labels
from trustgauge.operators.edit_distance import find_similar_texts
from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.plans.marts import DATASET_KEY, is_recent_alert
from trustgauge.plans.staging import stage_critical_datasets
from trustgauge.runtime import checkpoint, materialize
from trustgauge.sources.payloads import INVENTORY_LAYOUT, union_named_feed_rows
from trustgauge.sources.tables import Feeds


def _is_not_blank(column: str) -> Column:
    return is_true(trim(column) != "")


def find_inventory_problems(inventory_df: DataFrame) -> DataFrame:
    """Entries with a missing field, an id that is used twice, or a name that several ids claim."""
    key_cols = ["dataset_id", "dataset_name"]
    entries_df = checkpoint(
        INVENTORY_LAYOUT.extract(inventory_df, *DATASET_KEY)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("copies"),
            count_if(~_is_not_blank("domain_name")).alias("missing_domain"),
        )
    )
    with_id_df = entries_df.where(_is_not_blank("dataset_id"))
    ids_df = with_id_df.groupBy("dataset_id").agg(
        (F.sum("copies") > 1).alias("repeated")
    )
    names_df = (
        with_id_df.where(_is_not_blank("dataset_name"))
        .groupBy("dataset_name")
        .agg((count("*") > 1).alias("shared"))
    )
    flagged_df = lookup_join(
        lookup_join(entries_df, ids_df.where("repeated"), ["dataset_id"]),
        names_df.where("shared"),
        ["dataset_name"],
    )

    key_checks = {
        "missing_id": ~_is_not_blank("dataset_id"),
        "missing_name": ~_is_not_blank("dataset_name"),
        "repeated_id": col("repeated"),
        "shared_name": col("shared"),
    }
    return (
        flagged_df.withColumns(
            {
                problem: when(condition, col("copies"))
                for problem, condition in key_checks.items()
            }
        )
        .unpivot(key_cols, [*key_checks, "missing_domain"], "problem", "row_count")
        .where(col("row_count") > 0)
    )


def diff_inventories(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the dataset IDs that were added, removed or changed between two raw inventories.

    An ID may have multiple entries, so a field counts as changed if its set of values differs.
    """
    fields = sorted(INVENTORY_LAYOUT.fields.keys() - {"dataset_id"})
    entries_df = union_all(
        stage_critical_datasets(raw_df).withColumns(
            {"in_old": lit(is_old), "in_new": lit(not is_old)}
        )
        for raw_df, is_old in ((old_df, True), (new_df, False))
    )
    in_old, in_new = col("in_old"), col("in_new")
    presence_flags = [bool_or(in_old).alias("in_old"), bool_or(in_new).alias("in_new")]
    field_values_df = (
        entries_df.where(col("dataset_id").isNotNull())
        .withColumns({name: col(name).cast("string") for name in fields})
        .unpivot(["dataset_id", "in_old", "in_new"], fields, "field", "value")
        .groupBy("dataset_id", "field", "value")
        .agg(*presence_flags)
    )
    diff_flags = [
        bool_or((col("field") == name) & (in_old != in_new)).alias(name)
        for name in fields
    ]
    changed_fields = matching_labels(
        {name: in_old & in_new & col(name) for name in fields}
    )
    change_kind = when(~in_old, "added").when(~in_new, "removed").otherwise("changed")
    return (
        field_values_df.groupBy("dataset_id")
        .agg(*presence_flags, *diff_flags)
        .where(greatest(*fields))
        .select(
            "dataset_id",
            change_kind.alias("change_kind"),
            changed_fields.alias("changed_fields"),
        )
    )


def _get_dataset_references(feeds: Feeds, inventory_df: DataFrame) -> DataFrame:
    """Union the feed and inventory rows that have a non-empty dataset name. `feed` is null for inventory rows."""
    inventory_names_df = INVENTORY_LAYOUT.extract(inventory_df, "dataset_name").select(
        "dataset_name"
    )
    return union_all([union_named_feed_rows(feeds), inventory_names_df]).where(
        col("dataset_name") != ""
    )


def find_unlisted_datasets(
    feeds: Feeds, inventory_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return datasets that appear in the feeds but not in the inventory, and are therefore not scored."""
    feed = col("feed")
    return (
        _get_dataset_references(feeds, inventory_df)
        .groupBy("dataset_name")
        .agg(
            count_if(feed == "monitors").alias("monitor_count"),
            count_if((feed == "alerts") & is_recent_alert(as_of)).alias(
                "alert_count_7d"
            ),
            count_if(feed == "assets").alias("asset_count"),
            F.max("ingested_at").alias("last_seen"),
            bool_and(feed.isNotNull()).alias("unlisted"),
        )
        .where("unlisted")
        .drop("unlisted")
    )


def match_misspelled_names(feeds: Feeds, inventory_df: DataFrame) -> DataFrame:
    """Fuzzy-match each inventory name without evidence to the closest unlisted feed name within edit distance 2."""
    unmatched_df = materialize(
        _get_dataset_references(feeds, inventory_df)
        .groupBy(col("dataset_name").alias("text"))
        .agg(
            bool_or(isnull("feed")).alias("listed"),
            bool_or(isnotnull("feed")).alias("seen"),
        )
        .where(col("listed") != col("seen"))
    )
    inventory_only_df = unmatched_df.where("listed").select("text")
    feed_only_df = unmatched_df.where("seen").select("text")
    matches_df = find_similar_texts(inventory_only_df, feed_only_df).select(
        "wanted", struct("distance", "offered").alias("candidate")
    )
    best_match = F.min("candidate")
    return (
        union_all([matches_df, inventory_only_df.toDF("wanted")])
        .groupBy(col("wanted").alias("dataset_name"))
        .agg(
            best_match["offered"].alias("suggested_name"),
            best_match["distance"].alias("distance"),
            count("candidate").alias("candidate_count"),
        )
    )
