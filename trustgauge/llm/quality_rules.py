"""Filter documents with interpretable rules: two fixed rules, then a decision list learned from labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from trustgauge.llm.corpus import sample_labelled_documents
from trustgauge.llm.decision_list import DecisionList, learn_decision_list
from trustgauge.llm.text_statistics import with_statistics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Features available to the learned rules, as (numerator, denominator) counts from `with_statistics`.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_runs_per_word": ("n_capital_runs", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DecisionList:
    """Learn a decision list for keeping or dropping documents from at most `max_examples` labelled documents.

    Statistics are computed in Spark, and only the ratios of documents that pass the fixed rules are collected. See
    `sample_labelled_documents` for how unusable labels are handled. With no usable labels, the list keeps everything.
    """
    statistics = col("statistics")
    examples = with_statistics(
        sample_labelled_documents(docs, labels, max_examples), "statistics"
    )
    ratios = [ratio.alias(name) for name, ratio in _compute_ratios(statistics).items()]
    rows = sorted(
        examples.where(~_fails_fixed_rules(statistics))
        .select(F.hash("doc_id"), "good", *ratios)
        .collect()
    )
    features = {name: np.array([row[name] for row in rows], float) for name in RATIOS}
    return learn_decision_list(features, np.array([row["good"] for row in rows], bool))


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the columns `statistics`, `base_failed`, `kept` and `rule` (the matching learned rule, if any).

    A document with fewer than `MIN_WORDS` words (including null or empty text), or with more than
    `MAX_REPEATED_PERCENT` of its words in repeated n-grams, is flagged `base_failed` and isn't kept. Rows are evaluated
    independently, without a shuffle. Existing columns with these four names are overwritten; others are preserved.
    """
    statistics = col("statistics")
    failed = _fails_fixed_rules(statistics)
    ratios = _compute_ratios(statistics)
    return with_statistics(docs, "statistics").withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & rules.verdict(ratios),
            "rule": when(~failed, rules.reason(ratios)),
        }
    )


def _fails_fixed_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _compute_ratios(statistics: Column) -> dict[str, Column]:
    return {
        name: statistics[num] / greatest(statistics[denom], lit(1))
        for name, (num, denom) in RATIOS.items()
    }
