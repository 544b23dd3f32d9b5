"""An exact similarity join for strings within edit distance two that avoids an all-pairs comparison.

When a string is split into three segments, two edits leave at least one intact, at one of a few possible offsets
(Li, Deng, Wang and Feng, VLDB 2011). The segments therefore serve as blocking keys: only strings that share a key are
compared. Removing the shared segment leaves two remainders that are also within two edits, so hot keys are split
recursively on the segments of the remainders. Strings with a long common substring then become candidates only if
their remainders are also similar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    count_if,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    split,
    substring,
    when,
    xxhash64,
    zip_with,
)

from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import materialize_measured

MAX_EDITS = 2

_NUM_SEGMENTS = MAX_EDITS + 1
# Split a blocking key when it needs more than this many comparisons per string in its block.
_COMPARISONS_PER_TEXT = 16


def find_similar_texts(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Find all pairs within two edits across two DataFrames of distinct `text` values.

    Returns (wanted, offered, distance), where `wanted` is the query string and `offered` is the reference string.
    """
    candidates = generate_candidate_pairs(query_df, reference_df).withColumn(
        "distance", levenshtein("wanted", "offered", MAX_EDITS)
    )
    return candidates.where(col("distance") >= 0).distinct()


def generate_candidate_pairs(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Generate the candidate pairs (wanted, offered) to compare. The result may contain duplicates."""
    length = F.length("text")
    is_query = col("is_wanted")
    # `size` is the length of the reference remainder, so each query string gets one row per length it could match.
    sides = [
        query_df.select(
            "text",
            lit(True).alias("is_wanted"),
            _explode_range(length - MAX_EDITS, length + MAX_EDITS, "size"),
        ),
        reference_df.select(
            "text", lit(False).alias("is_wanted"), length.alias("size")
        ),
    ]
    df = union_all(sides).withColumns({"rest": col("text"), "key": lit(0)})
    resolved_dfs = []
    while True:
        keyed_df, metrics = materialize_measured(
            _flag_hot_keys(_expand_blocking_keys(df)), crowded=count_if("crowded")
        )
        resolved_dfs.append(keyed_df.where(~col("crowded")))
        if not metrics["crowded"]:
            break
        df = _strip_common_affixes(keyed_df.where("crowded"))
    df = union_all(resolved_dfs)
    keyed_queries = df.where(is_query).select("key", col("text").alias("wanted"))
    return keyed_queries.join(
        df.where(~is_query).select("key", col("text").alias("offered")), "key"
    ).drop("key")


def _explode_range(first: Column | int, last: Column | int, name: str) -> Column:
    return explode(sequence(lit(first), lit(last))).alias(name)


def _expand_blocking_keys(df: DataFrame) -> DataFrame:
    """Emit a row per segment of `rest`, hashing the segment into `key` and removing it from `rest`.

    Earlier edits may have shifted a segment in a query string, so each possible offset gets its own row.
    """
    remainder = col("rest")
    size = col("size")
    segment_index = col("part")
    length_diff = F.length(remainder) - size
    edits_after = MAX_EDITS - segment_index
    edits_before = when(col("is_wanted"), segment_index).otherwise(0)
    shift_bounds = greatest(-edits_before, length_diff - edits_after), least(
        edits_before, length_diff + edits_after
    )

    segment_start, segment_end = (
        (boundary * size / _NUM_SEGMENTS).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    offset = segment_start + col("shift")
    width = segment_end - segment_start
    return (
        df.select("*", _explode_range(0, MAX_EDITS, "part"))
        .select("*", _explode_range(*shift_bounds, "shift"))
        .where((size >= 0) & (offset >= 0) & (offset + width <= F.length(remainder)))
        .select(
            "text",
            "is_wanted",
            xxhash64(
                "key", size, segment_index, substring(remainder, offset + 1, width)
            ).alias("key"),
            overlay(remainder, lit(""), offset + 1, width).alias("rest"),
            (size - width).alias("size"),
        )
    )


def _flag_hot_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose key appears on both sides of the join, and flag hot keys as `crowded`.

    Keys whose remainders are too short to split are not flagged, since nearly all of their pairs match.
    """
    query_count = count_if("is_wanted").cast("double")
    reference_count = count_if(~col("is_wanted"))
    is_hot = (
        query_count * reference_count
        > _COMPARISONS_PER_TEXT * (query_count + reference_count)
    ) & (F.max("size") >= _NUM_SEGMENTS)
    key_flags = (
        df.groupBy("key")
        .agg(when(query_count * reference_count > 0, is_hot).alias("crowded"))
        .dropna()
    )
    # Force a sort-merge join: the planner can't tell that keys outnumber strings, so it would underestimate their
    # size and broadcast them.
    return lookup_join(df, key_flags.hint("merge"), ["key"], "inner")


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate for the length of a group's longest common prefix, computed from its min and max strings."""
    char_matches = zip_with(
        split(F.min(text), ""),
        split(F.max(text), ""),
        lambda left, right: left.eqNullSafe(right),
    )
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _strip_common_affixes(df: DataFrame) -> DataFrame:
    """Strip the prefix and suffix shared by all remainders of a key. This preserves their edit distances."""
    remainder = col("rest")
    min_length = F.min(F.length(remainder))
    prefix_length = least(_common_prefix_length(remainder), min_length)
    suffix_length = least(
        _common_prefix_length(reverse(remainder)), min_length - prefix_length
    )
    affix_lengths = df.groupBy("key").agg(
        prefix_length.alias("head"), (prefix_length + suffix_length).alias("common")
    )
    stripped = substring(
        remainder, col("head") + 1, F.length(remainder) - col("common")
    )
    return lookup_join(df, affix_lengths, ["key"]).withColumns(
        {"rest": stripped, "size": col("size") - col("common")}
    )
