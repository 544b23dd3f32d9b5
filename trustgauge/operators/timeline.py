"""Running aggregates and as-of joins over per-key timelines of any length.

A plain window sends all of a key's rows to one task. Here each timeline is bucketed into short time slots.
Slots are processed in parallel, and only one summary row per slot passes through the window over the
whole key, so that window's size depends on the time range rather than the row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    desc_nulls_first,
    explode,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from trustgauge.functions.columns import built_once
from trustgauge.functions.times import time_bucket
from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import get_shuffle_partitions

# This span of a key's timeline is split into one slot per shuffle partition, so larger clusters get shorter slots.
SPREAD_SPAN = timedelta(days=7)
# A key with at most this fraction of an average shuffle partition's rows can't cause a straggler task.
HOT_KEY_FRACTION = 1 / 4
SLOT = "_slot"


@dataclass(frozen=True)
class Measure:
    """A running aggregate of a column over a timeline. Create one with the four factory functions below."""

    column: str
    adds_up: bool = False
    backwards: bool = False
    includes_own_row: bool = True


def latest_value(column: str) -> Measure:
    """Return a measure for the last non-null value up to and including the current row."""
    return Measure(column)


def previous_value(column: str) -> Measure:
    """Return a measure for the last non-null value before the current row."""
    return Measure(column, includes_own_row=False)


def next_value(column: str) -> Measure:
    """Return a measure for the first non-null value after the current row."""
    return Measure(column, backwards=True, includes_own_row=False)


def running_total(column: str) -> Measure:
    """Return a measure for the cumulative sum up to and including the current row."""
    return Measure(column, adds_up=True)


@built_once
def _slot_aggregate(name: str, measure: Measure, time: str) -> Column:
    """Aggregate the column `name` into the value that a slot carries over to subsequent slots."""
    if measure.adds_up:
        return F.sum(name).alias(name)
    agg_func = min_by if measure.backwards else max_by
    return agg_func(name, when(col(name).isNotNull(), col(time))).alias(name)


@built_once
def _accumulate_over_window(
    name: str, measure: Measure, order: str, tied: bool, *keys: str
) -> Column:
    """Accumulate the column `name`, partitioned by `keys` and sorted by `order`. If `tied`, break ties by its value."""
    direction = desc_nulls_first if measure.backwards else asc_nulls_first
    window = Window.partitionBy(*keys).orderBy(
        direction(order), *([asc_nulls_last(name)] if tied else [])
    )
    running_window = window.rowsBetween(
        Window.unboundedPreceding, 0 if measure.includes_own_row else -1
    )
    return (F.sum(name) if measure.adds_up else last(name, ignorenulls=True)).over(
        running_window
    )


def default_slot_width(spark: SparkSession) -> timedelta:
    return SPREAD_SPAN / get_shuffle_partitions(spark)


def with_timeline_measures(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Mapping[str, Measure],
    keep: Column | bool = True,
    slot_width: timedelta | None = None,
    single_slot_df: DataFrame | None = None,
    together: Sequence[str] | None = None,
) -> DataFrame:
    """Add or replace one column per measure, and return the rows matching `keep`.

    `df` must have at most one row per key and timestamp, and no null `time`.

    `single_slot_df` holds rows for additional keys whose timelines are short enough to use one slot each. These
    rows may share a timestamp, in which case they are ordered by value, nulls last.

    If `together` is set, rows are repartitioned by those keys and the slot. The result then retains the `SLOT`
    column, and any grouping that includes those keys and the slot needs no shuffle.
    """

    def with_slot(input_df: DataFrame, slot: Column) -> DataFrame:
        # Selecting the measures last gives both uses of the slotted rows the same plan, so Spark computes it only once.
        return input_df.select(
            *[column for column in input_df.columns if column not in measures],
            slot.alias(SLOT),
            lit(keep).alias("_keep"),
            *[col(measure.column).alias(name) for name, measure in measures.items()],
        )

    slotted = with_slot(
        df, time_bucket(time, slot_width or default_slot_width(df.sparkSession))
    )
    slot_summaries = slotted.groupBy(*keys, SLOT).agg(
        bool_or("_keep").alias("_wanted"),
        *[_slot_aggregate(name, measure, time) for name, measure in measures.items()],
    )
    carryover_exprs = {
        name: _accumulate_over_window(
            name, replace(measure, includes_own_row=False), SLOT, False, *keys
        )
        for name, measure in measures.items()
    }
    # Carryover rows have a null timestamp, so each sorts first within its slot in either direction.
    carryover = slot_summaries.withColumns(carryover_exprs).where("_wanted")
    combined = union_all([slotted, carryover])
    tied = single_slot_df is not None
    if tied:
        combined = union_all(
            [combined, with_slot(single_slot_df, when(isnotnull(time), 0))]
        )
    if together is not None:
        combined = combined.repartition(*together, SLOT)
    slot_exprs = {
        name: _accumulate_over_window(name, measure, time, tied, *keys, SLOT)
        for name, measure in measures.items()
    }
    result = combined.withColumns(slot_exprs).where("_keep").drop("_keep", "_wanted")
    return result.drop(SLOT) if together is None else result


def _split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key exceeds `HOT_KEY_FRACTION` of an average shuffle partition, and the rest."""
    key_counts = df.groupBy(*keys).count()
    threshold = (
        key_counts.select(F.sum("count")).scalar()
        * HOT_KEY_FRACTION
        / get_shuffle_partitions(df.sparkSession)
    )
    # Safe to broadcast: at any data volume, only a few keys per partition can exceed the threshold.
    hot_keys = broadcast(key_counts.where(col("count") > threshold).select(*keys))
    return lookup_join(df, hot_keys, keys, "left_semi"), lookup_join(
        df, hot_keys, keys, "left_anti"
    )


def get_values_as_of(
    lookup_times: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    slot_width: timedelta | None = None,
    together: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per distinct key and timestamp in `lookup_times`, with the `history` values as of that time.

    See `with_timeline_measures` for `together`. When it is set, rows are first counted by those keys and only hot
    keys are split into slots, so the rest are shuffled just once. `lookup_times` must then be distinct, and
    `history` cheap to rescan.
    """
    value_cols = [column for column in history.columns if column not in (*keys, time)]
    combined = union_all([history, lookup_times.withColumn("_asked", lit(True))])
    multi_slot_df, single_slot_df = (
        _split_hot_keys(combined, together) if together else (combined, None)
    )
    deduped = multi_slot_df.groupBy(*keys, time).agg(
        *[F.max(column).alias(column) for column in (*value_cols, "_asked")]
    )
    measures = {column: latest_value(column) for column in value_cols}
    return with_timeline_measures(
        deduped,
        keys,
        time,
        measures,
        col("_asked"),
        slot_width,
        single_slot_df,
        together,
    ).drop("_asked")


def as_of_join(df: DataFrame, history: DataFrame, key: str, time: str) -> DataFrame:
    """Join each row to the `history` values in effect for its key at its timestamp.

    Every `history` column other than `key` and `time` is forward-filled independently, using the latest
    non-null value at or before the row's timestamp (the maximum on ties). Use a struct for values that
    must come from the same row.
    """
    return lookup_join(
        df, get_values_as_of(df.select(key, time), history, [key], time), [key, time]
    )


def as_of_join_with_fallback(
    df: DataFrame, history: DataFrame, key: str, time: str
) -> DataFrame:
    """Like `as_of_join`, but fall back to history rows with a null key when a key has no value yet."""
    value_cols = [column for column in history.columns if column not in (key, time)]
    lookup_times = df.select(explode(array(key, lit(None))).alias(key), time)
    as_of_values = get_values_as_of(lookup_times, history, [key], time)
    keyed_values = as_of_values.where(col(key).isNotNull())
    fallback_values = as_of_values.where(col(key).isNull()).select(
        time, struct(*value_cols).alias("_shared")
    )
    joined = lookup_join(
        lookup_join(df, keyed_values, [key, time]), fallback_values, [time]
    )
    return joined.withColumns(
        {column: coalesce(column, f"_shared.{column}") for column in value_cols}
    ).drop("_shared")
