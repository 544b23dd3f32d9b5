"""Resample sources to target weights using entropy balancing (Hainmueller, Political Analysis, 2012).

Among all sampling rates that meet each source's target word count, those with minimum KL divergence from sampling every
document once are `min(max_repeats, exp(tilt * size))`, with one tilt parameter per source. The tilts minimise the
convex dual. Its Hessian is diagonal, so one aggregation computes a Newton step for all sources.

Rates are rounded to integer copy counts by Pareto sampling (Rosén, 1997). Each document gets floor(rate) copies and a
random priority based on the fractional part. Documents then get one extra copy in priority order until the source
reaches its target.

Sources stay in a DataFrame throughout, so any number of sources is supported, as is heavy skew towards one source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trustgauge.functions.columns import (
    pushdown_barrier,
    is_true,
    generate_temp_column_names,
)
from trustgauge.llm.corpus import words
from trustgauge.operators.groups import with_row_number
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import materialize, materialize_measured

_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 100
# At this tilt even a one-word document has a rate below 1e-17. With the sign flipped, its rate exceeds any cap.
_MIN_TILT = -40.0


@dataclass(frozen=True)
class MixPlan:
    """A solved sampling plan. `sources` holds source, source_size, target, tilt and the cutoffs for extra copies."""

    sources: DataFrame
    max_repeats: int
    seed: int

    def with_copies(self, docs: DataFrame, output: str = "mix") -> DataFrame:
        """Set `output` to a struct of size, source_size, target, rate and copies. Other columns are preserved.

        `docs` must contain the same rows the plan was built from. The only join is to the sources table.
        """
        size_col, plan_col = generate_temp_column_names(docs, "size", "plan")
        plans = self.sources.select("source", struct("*").alias(plan_col))
        joined = lookup_join(
            docs.withColumn(size_col, pushdown_barrier(_size())), plans, ["source"]
        )
        plan = col(plan_col)
        rate = _sampling_rate(col(size_col), plan["tilt"], self.max_repeats)
        priority = _sampling_priority(rate, col(size_col), self.seed)
        has_extra_copy = (priority < coalesce(plan["cut"], lit(1.0))) | is_true(
            priority == plan["filler"]
        )
        copies = floor(rate) + has_extra_copy.cast("long")
        fields = [plan[name].alias(name) for name in ("source_size", "target")]
        mix_struct = struct(
            col(size_col).alias("size"),
            *fields,
            rate.alias("rate"),
            copies.alias("copies"),
        )
        return joined.withColumn(output, mix_struct).drop(size_col, plan_col)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` unchanged, repeated according to its planned copy count."""
        mix_col, copy_col = generate_temp_column_names(docs, "mix", "copy")
        copies = array_repeat(lit(0), col(mix_col)["copies"].cast("int"))
        return (
            self.with_copies(docs, mix_col)
            .withColumn(copy_col, explode(copies))
            .drop(mix_col, copy_col)
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `weights` round-robin to sources in code point order, nulls last."""
    numbered = with_row_number(
        docs.select("source").distinct(), [], [asc_nulls_last("source")], "place"
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the word count of `docs`, allocated to sources by `weights` (source, weight).

    No document is sampled more than `max_repeats` times, and any source's shortfall is redistributed to the others.
    Each source's word count is within half a document or 0.01% of its target. Copy counts are deterministic.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and multiple weights for a
    source are summed. A text that is null or has no words has size 0 and is not sampled. Rows with the same source,
    doc_id and size are rounded as one document, and a null doc_id is treated like any other ID. Other columns are
    ignored, and empty input produces an empty mix.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError("budget can't be negative, and max_repeats must be at least 1")
    doc_sizes = materialize(docs.select("doc_id", "source", _size().alias("size")))
    histogram = materialize(
        doc_sizes.groupBy("source", "size").agg(count("*").alias("documents"))
    )
    sources = histogram.groupBy("source").agg(
        F.sum(col("size") * col("documents")).alias("source_size"),
        ceil(sqrt(F.sum("documents"))).alias("bands"),
    )
    positive_weights = (
        weights.where(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        lookup_join(sources, positive_weights, ["source"]).fillna(0.0, "weight")
    )
    source_tilts = _solve_tilts(
        histogram, _with_targets(sources, budget, max_repeats), max_repeats
    )
    return MixPlan(
        materialize(_with_priority_cutoffs(doc_sizes, source_tilts, max_repeats, seed)),
        max_repeats,
        seed,
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus, with round-robin source weights 3, 1, 2 and at most two copies per document."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_repeats=2
    )


def _size() -> Column:
    return F.size(words("text")).cast("long")


def _sampling_rate(size: Column, tilt: Column, max_repeats: int) -> Column:
    return when(size > 0, least(exp(tilt * size), lit(float(max_repeats)))).otherwise(
        0.0
    )


def _sampling_priority(rate: Column, size: Column, seed: int) -> Column:
    """Return a priority from 0 to 1, where P(priority < 0.5) is the rate's fractional part. Integer rates give 1."""
    uniform = (
        shiftrightunsigned(xxhash64("doc_id", size, lit(seed)), 12) + 0.5
    ) / float(1 << 52)
    fraction = rate - floor(rate)
    numerator = uniform * (1 - fraction)
    return numerator / (numerator + fraction * (1 - uniform))


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add each source's `target` word count by water-filling, redistributing the shortfall of exhausted sources."""
    capacity = (col("source_size") * max_repeats).cast("double")
    weight = col("weight")
    words_per_weight, prev_num_exhausted = 0.0, -1
    while True:
        is_exhausted = capacity <= weight * words_per_weight
        remaining_words, active_weight, num_exhausted = sources.agg(
            F.sum("source_size") * budget
            - F.sum(when(is_exhausted, capacity).otherwise(0)),
            F.sum(when(~is_exhausted, weight)),
            count_if(is_exhausted),
        ).first()
        if num_exhausted <= prev_num_exhausted or not active_weight:
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = remaining_words / active_weight
        prev_num_exhausted = num_exhausted


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_repeats: int
) -> DataFrame:
    """Add each source's `tilt` using Newton's method, falling back to bisection when a step leaves the root bracket."""
    size = col("size")
    tilt = col("tilt")
    target = col("target")
    excess = col("excess")
    is_exhausted = target >= col("source_size") * max_repeats
    initial_tilt = (
        when(is_exhausted, -_MIN_TILT).when(target == 0, _MIN_TILT).otherwise(0.0)
    )
    state = sources.withColumns(
        {
            "tilt": initial_tilt,
            "low": lit(_MIN_TILT),
            "high": lit(math.log(max_repeats)),
        }
    )

    expected_words = col("documents") * size * _sampling_rate(size, tilt, max_repeats)
    gradient = F.sum(expected_words) - target
    curvature = F.sum(when(tilt * size <= math.log(max_repeats), expected_words * size))
    low = when(excess < 0, tilt).otherwise(col("low"))
    high = when(excess > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide(excess, col("curvature"))
    has_converged = F.abs(excess) <= greatest(_TOLERANCE * target, lit(0.25))
    next_tilt = (
        when(has_converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )

    for _ in range(_MAX_NEWTON_STEPS):
        next_state = (
            lookup_join(histogram, state, ["source"], "inner")
            .groupBy(*state.columns)
            .agg(gradient.alias("excess"), curvature.alias("curvature"))
            .withColumns({"tilt": next_tilt, "low": low, "high": high})
        )
        next_state, metrics = materialize_measured(
            next_state, unsolved=count_if(~has_converged)
        )
        state = next_state.select(*state.columns)
        if not metrics["unsolved"]:
            return state.drop("low", "high")
    raise ArithmeticError(f"the tilts didn't converge in {_MAX_NEWTON_STEPS} steps")


def _with_priority_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, max_repeats: int, seed: int
) -> DataFrame:
    """Add `cut`, the priority cutoff for extra copies, and `filler`, the priority of the best fit for the remaining gap.

    The cutoff is located first across priority bands and then within one band, so a source with n documents never sorts
    more than about sqrt(n) rows together.
    """
    size = col("size")
    priority = col("priority")
    gap = col("gap")
    rate = _sampling_rate(size, col("tilt"), max_repeats)
    doc_rates = lookup_join(doc_sizes, sources, ["source"]).withColumn(
        "priority", _sampling_priority(rate, size, seed)
    )
    band = floor(priority * col("bands"))
    doc_rates = materialize(
        doc_rates.select(
            "source",
            "target",
            "size",
            "priority",
            band.alias("band"),
            rate.alias("rate"),
        )
    )
    candidates = doc_rates.where(priority < 1).select(
        "source", "size", "priority", "band"
    )

    base_word_count = F.sum(size * floor("rate"))
    gaps = doc_rates.groupBy("source").agg(
        (F.max("target") - base_word_count).alias("gap")
    )
    cutoff_bands = _find_first_overflow(candidates, gaps, "band")
    band_candidates = lookup_join(
        candidates, cutoff_bands.drop("gap"), ["source", "band"], "inner"
    )
    cutoffs = _find_first_overflow(
        band_candidates, cutoff_bands.drop("band"), "priority"
    ).withColumnRenamed("priority", "cut")

    unselected = lookup_join(candidates, cutoffs, ["source"], "inner").where(
        (priority >= col("cut")) & (size < 2 * gap)
    )
    by_priority = (
        unselected.groupBy("source", "gap", "priority")
        .agg(F.sum(size).alias("size"))
        .where(size < 2 * gap)
    )
    fillers = by_priority.groupBy("source").agg(
        F.min(struct(F.abs(size - gap), priority))["priority"].alias("filler")
    )
    return lookup_join(
        lookup_join(sources.drop("bands"), cutoffs.drop("gap"), ["source"]),
        fillers,
        ["source"],
    )


def _find_first_overflow(
    candidates: DataFrame, gaps: DataFrame, order_col: str
) -> DataFrame:
    """Return each source's first `order_col` value where cumulative size exceeds `gap`, and the gap left before it."""
    totals = lookup_join(
        candidates.groupBy("source", order_col).agg(F.sum("size").alias("size")),
        gaps,
        ["source"],
        "inner",
    )
    gap_before = (
        col("gap")
        - F.sum("size").over(Window.partitionBy("source").orderBy(order_col))
        + col("size")
    )
    overflowing = totals.withColumn("gap", gap_before).where(col("size") > col("gap"))
    return materialize(
        overflowing.groupBy("source").agg(
            F.min(order_col).alias(order_col), F.max("gap").alias("gap")
        )
    )
