"""Score datasets using the formulas, weights and thresholds in the stored metric definitions.

Formulas are interpolated into SQL, so anyone with write access to the definition table needs developer-level trust.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, regexp_extract, struct, when

from trustgauge.functions.scores import score_band, weighted_mean
from trustgauge.functions.text import DECIMAL_PATTERN, parse_decimal
from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.plans.marts import DATASET_KEY, with_score
from trustgauge.plans.staging import stage_metric_definitions
from trustgauge.quality.formulas import evaluate_formulas

_THRESHOLD_PATTERN = rf"^ *([<>]=?|=) *({DECIMAL_PATTERN}) *\z"


class MetricScores(NamedTuple):
    """Metric scores (`rows`) and the (metric_id, reason) of unusable definitions (`problems`), which score null."""

    rows: DataFrame
    problems: DataFrame


def _parse_threshold(column: str) -> Column:
    """Parse a threshold such as '>= 92' into a (comparison, bound) struct. The bound is null for malformed input."""
    comparison, bound = (
        regexp_extract(column, _THRESHOLD_PATTERN, group) for group in (1, 2)
    )
    return struct(comparison.alias("comparison"), parse_decimal(bound).alias("bound"))


def _meets_threshold(score: Column, threshold: Column) -> Column:
    bound = threshold["bound"]
    actual_comparison = (
        when(score > bound, ">").when(score < bound, "<").when(score == bound, "=")
    )
    return threshold["comparison"].contains(actual_comparison)


def score_metrics(profiles_df: DataFrame, definitions_df: DataFrame) -> MetricScores:
    """Score each profile against each raw metric definition, using that definition's thresholds for the status."""
    staged_df = stage_metric_definitions(definitions_df).where(isnotnull("metric_id"))
    results = evaluate_formulas(staged_df, profiles_df, ["report_date", *DATASET_KEY])
    metrics_df = lookup_join(staged_df, results.formulas, ["formula"]).withColumns(
        {
            "green": _parse_threshold("threshold_green"),
            "yellow": _parse_threshold("threshold_yellow"),
        }
    )
    score = col("value")
    status = when(_meets_threshold(score, col("green")), "Green").when(
        _meets_threshold(score, col("yellow")), "Yellow"
    )
    scores_df = lookup_join(
        results.values, metrics_df, ["formula_number"], "inner"
    ).select(
        "report_date",
        *DATASET_KEY,
        "metric_id",
        "metric_name",
        "weight",
        score.alias("metric_score"),
        status.otherwise("Red").alias("metric_status"),
    )
    return MetricScores(
        scores_df,
        metrics_df.select("metric_id", col("problem").alias("reason")).dropna(),
    )


def compare_with_built_in(
    profiles_df: DataFrame, metric_scores_df: DataFrame
) -> DataFrame:
    """Compare each dataset's built-in score and band with those aggregated from the `score_metrics` rows."""
    built_in_score = F.max("dataset_score")
    configured_score = weighted_mean("metric_score", "weight")
    return (
        union_all(
            [
                with_score(profiles_df).select(*DATASET_KEY, "dataset_score"),
                metric_scores_df,
            ]
        )
        .groupBy(*DATASET_KEY)
        .agg(
            built_in_score.alias("builtin_score"),
            score_band(built_in_score).alias("builtin_status"),
            configured_score.alias("configured_score"),
            score_band(configured_score).alias("configured_status"),
        )
        .withColumn("band_changed", col("builtin_status") != col("configured_status"))
    )
