"""Tests for the compression classifier and learned quality rules."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    generate_labelled_texts,
    labels,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import column, collect_as_dict, records
from trustgauge.llm.compression_quality import (
    ACCEPTANCE_THRESHOLD,
    fit_compression_classifier,
)
from trustgauge.llm.corpus import sample_labelled_documents
from trustgauge.llm.decision_list import DecisionList, learn_decision_list
from trustgauge.llm.quality_rules import apply_quality_rules, fit_quality_rules

TEXTS, QUALITIES = zip(*generate_labelled_texts(600))
HOLDOUT_IDS = range(400, 600)


@pytest.fixture(scope="module")
def training_labels(spark):
    return labels(spark, enumerate(QUALITIES[: HOLDOUT_IDS.start]))


@pytest.fixture(scope="module")
def classifier(spark, training_labels):
    return fit_compression_classifier(
        with_conflicting_columns(documents(spark, TEXTS)), training_labels
    )


def score_texts(spark, classifier, texts):
    scores_by_id = collect_as_dict(
        documents(spark, texts).withColumn("score", classifier.score()),
        "doc_id",
        "score",
    )
    return np.array([scores_by_id[doc_id] for doc_id in range(len(texts))])


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (3, None), (4, 0), (4, 1), (9, 1), (None, 1)]
    )
    assert sorted(sample_labelled_documents(docs, labels_df, 10).collect()) == [
        (1, True, "a"),
        (2, False, ""),
    ]
    assert sample_labelled_documents(docs, labels_df, 1).count() == 1


def test_compression_scores_are_accurate_and_calibrated_on_held_out_texts(
    spark, classifier
):
    scores = score_texts(spark, classifier, TEXTS)[HOLDOUT_IDS]
    true_labels = np.array(QUALITIES)[HOLDOUT_IDS]
    assert ((scores >= ACCEPTANCE_THRESHOLD) == true_labels).mean() >= 0.97
    assert ((scores - true_labels) ** 2).mean() < 0.03


def test_compression_scores_use_full_text(spark, classifier):
    rng = random.Random(4)
    good_prefix_text = prose(rng, 500) + junk(rng, 30_000)
    bad_prefix_text = junk(rng, 500) + prose(rng, 30_000)
    scores = score_texts(
        spark, classifier, [good_prefix_text, bad_prefix_text, *EDGE_CASE_TEXTS]
    )
    assert scores[0] < ACCEPTANCE_THRESHOLD < scores[1]
    assert scores[2] == scores[3] and ((0 <= scores) & (scores <= 1)).all()


def test_accepted_rows_preserve_columns_and_duplicates(spark, classifier):
    good_text = TEXTS[QUALITIES.index(1)]
    bad_text = TEXTS[QUALITIES.index(0)]
    docs = with_conflicting_columns(
        documents(
            spark, [(1, good_text), (1, good_text), (None, good_text), (2, bad_text)]
        )
    )
    assert classifier.accepted(docs).columns == docs.columns
    assert column(classifier.accepted(docs), "doc_id") == [None, 1, 1]


def test_compression_scores_without_labels_or_with_one_class(spark):
    unlabelled_model = fit_compression_classifier(
        documents(spark, []), labels(spark, [])
    )
    assert set(score_texts(spark, unlabelled_model, EDGE_CASE_TEXTS)) == {0.5}
    positive_only_model = fit_compression_classifier(
        documents(spark, EDGE_CASE_TEXTS), labels(spark, [(n, 1) for n in range(9)])
    )
    assert (score_texts(spark, positive_only_model, EDGE_CASE_TEXTS) > 0.5).all()


def reference_text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for n in range(3)
            }
        ),
    }


def test_statistics_and_fixed_rules_match_brute_force(spark):
    rng = random.Random(5)
    parts = ["a ", "b ", "ab ", "é# ", "\n", "\n", " ", "\r\n", "🙂\t"]
    texts = (
        ["".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(300)]
        + EDGE_CASE_TEXTS
        + [prose(rng, 40_000)]
    )
    boundary_texts = [
        " ".join(["x"] * repeats + list(map(str, range(50 - repeats))))
        for repeats in (25, 26)
    ]
    docs = with_conflicting_columns(documents(spark, texts + boundary_texts))
    result_df = apply_quality_rules(docs, DecisionList((), True))
    assert result_df.columns == [
        *docs.columns,
        "statistics",
        "base_failed",
        "kept",
        "rule",
    ]
    for row in records(result_df):
        expected = reference_text_statistics(row["text"])
        assert expected.items() <= row["statistics"].items()
        assert row["base_failed"] == (
            expected["n_words"] < 50
            or 2 * expected["n_repeat_words"] > expected["n_words"]
        )
        assert row["kept"] != row["base_failed"]


def test_learned_rules_are_accurate_on_held_out_texts(spark, training_labels):
    docs = documents(spark, TEXTS)
    model = fit_quality_rules(docs, training_labels)
    predictions = collect_as_dict(
        apply_quality_rules(docs, model), "doc_id", "kept", "rule"
    )
    assert (
        np.mean([predictions[doc_id][0] == QUALITIES[doc_id] for doc_id in HOLDOUT_IDS])
        >= 0.98
    )
    assert {rule for _, rule in predictions.values()} == {
        None,
        *map(str, model.rules),
    } and len(model.rules) <= 4


def test_sequential_covering_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(6)
    features = {name: rng.random(6000) for name in "abcd"}
    should_reject = (features["a"] > 0.7) & (features["b"] <= 0.4) | (
        features["c"] > 0.9
    )
    model = learn_decision_list(features, ~should_reject ^ (rng.random(6000) < 0.03))
    rejected = np.logical_or.reduce([rule.holds(features) for rule in model.rules])
    assert (
        model.default
        and len(model.rules) <= 4
        and (rejected == should_reject).mean() > 0.99
    )


def test_learns_no_rules_from_empty_input_or_constant_features(spark):
    assert fit_quality_rules(documents(spark, []), labels(spark, [])) == DecisionList(
        (), True
    )
    assert learn_decision_list({"tied": np.ones(9)}, np.arange(9) > 5) == DecisionList(
        (), False
    )
