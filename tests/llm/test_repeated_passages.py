"""Test passage deduplication against a brute-force reference that tracks all previously seen windows."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import records
from trustgauge.llm import batches, repeated_passages
from trustgauge.llm.minimizers import split_into_segments
from trustgauge.llm.repeated_passages import remove_repeated_passages, route_segments
from trustgauge.llm.suffix_array import longest_previous_factors


def reference_passage_dedup(texts, window_size):
    """Yield the removed spans and remaining bytes for each text, in input order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        yield [{"start": run[0], "stop": run[-1] + 1} for run in runs], bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def generate_repetitive_texts():
    rng = random.Random(10)
    passage = prose(rng, 60)
    long_text = prose(rng, 12_000)
    texts = [
        prose(rng, rng.randint(0, 30)) + passage[rng.randint(0, 20) :] + prose(rng, 10)
        for _ in range(150)
    ]
    texts += [
        long_text,
        long_text[:30_000] + "edit" + long_text[30_000:],
        passage * 3,
        "ab" * 900,
        "ab" * 70,
    ]
    texts += (
        ["".join(rng.choices("ab", k=400)) for _ in range(5)]
        + [prose(rng, 40)] * 20
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        marker + "0123456789"[n:] + "é" * 45 + marker for n in (0, 1) for marker in "<>"
    ] + ["y" * 60, "y" * 61]
    rng.shuffle(texts)
    return texts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=6, max_size=80).map(bytes))
def test_longest_previous_factors_match_brute_force(text):
    suffixes = [text[start : start + 6] for start in range(len(text) - 5)]
    expected = [
        max((len(commonprefix([suffix, prev])) for prev in suffixes[:n]), default=0)
        for n, suffix in enumerate(suffixes)
    ]
    assert (
        longest_previous_factors(
            sliding_window_view(np.frombuffer(text, np.uint8), 6).copy()
        ).tolist()
        == expected
    )


def test_segments_cover_each_window_once_and_equal_windows_share_a_hash():
    texts = [(text or "").encode() for text in generate_repetitive_texts()]
    segments = split_into_segments(texts, 100)
    hash_by_window = {}
    for segment_start, n_windows, segment_hash in zip(
        segments.starts, segments.windows, segments.hashes
    ):
        for start in range(segment_start, segment_start + n_windows):
            assert (
                hash_by_window.setdefault(
                    segments.data[start : start + 100], segment_hash
                )
                == segment_hash
            )
    assert hash_by_window.keys() == {
        text[start : start + 100] for text in texts for start in range(len(text) - 99)
    }
    assert (
        segments.windows.sum()
        == sum(max(0, len(text) - 99) for text in texts)
        > 20 * len(segments.windows)
    )


def simulate_batch_routing(texts):
    """Route one batch of `texts` as if 10,000 batches shared its repeated minimizers."""
    segments = split_into_segments([text.encode() for text in texts], 100)
    _, inverse_indices, counts = np.unique(
        segments.hashes, return_inverse=True, return_counts=True
    )
    batch = pa.table({"doc_id": range(len(texts)), "batch": [0] * len(texts)})
    return route_segments(
        batch,
        segments,
        np.where(counts > 1, 10_000 * counts, 1)[inverse_indices],
        100,
        10**6,
        1024,
    )


def generate_texts_with_shared_passage(count):
    rng = random.Random(19)
    passage = prose(rng, 60)
    return [prose(rng, 30) + passage + prose(rng, 30) for _ in range(count)]


def test_common_passage_does_not_cause_shard_skew():
    routed = simulate_batch_routing(generate_texts_with_shared_passage(1000))
    assert max(Counter(routed["shard"].to_pylist()).values()) < 50
    assert (
        np.mean([len(content) for content in routed["content"].drop_null().to_pylist()])
        < 102
    )


def test_hash_collisions_are_not_treated_as_duplicates(monkeypatch):
    monkeypatch.setattr(
        repeated_passages,
        "_window_hashes",
        lambda _, starts, window: (starts % 7).astype(np.uint64),
    )
    texts = generate_texts_with_shared_passage(50)
    expected_spans = [spans for spans, _ in reference_passage_dedup(texts, 100)]
    known_duplicates = [
        row
        for row in simulate_batch_routing(texts).to_pylist()
        if row["content"] is None
    ]
    assert known_duplicates
    for row in known_duplicates:
        assert any(
            span["start"] <= row["start"] and row["stop"] <= span["stop"]
            for span in expected_spans[row["number"]]
        )


@pytest.mark.parametrize(
    ("window", "pieces_per_lane"), [(100, 1024), (100, 3), (11, 50)]
)
def test_passage_dedup_matches_brute_force(spark, monkeypatch, window, pieces_per_lane):
    monkeypatch.setattr(batches, "_FEATURES_PER_BUCKET", 2000)
    texts = generate_repetitive_texts()
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, texts)),
        window,
        pieces_per_lane,
        16_384,
    )
    rows = sorted(records(result_df), key=lambda row: row["doc_id"])
    assert [(row["removed"], row["kept"]) for row in rows] == list(
        reference_passage_dedup(texts, window)
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = prose(random.Random(11), 40)
    result_df = remove_repeated_passages(
        documents(spark, [(None, text + "!"), (None, text), (7, text), (7, text)])
    )
    assert Counter((row["doc_id"], row["kept"]) for row in records(result_df)) == {
        (None, b"!"): 1,
        (None, b""): 1,
        (7, text.encode()): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
