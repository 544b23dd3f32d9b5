"""Tests comparing near-duplicate groups with a brute-force pairwise reference."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import column, collect_as_dict
from trustgauge.llm import jaccard_join
from trustgauge.llm.jaccard_join import (
    TileSize,
    drop_near_duplicates,
    near_duplicate_groups,
)
from trustgauge.llm.shingles import build_shingle_sets
from trustgauge.llm.tile_product import IncidenceMatrix, count_overlaps


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def reference_duplicate_groups(texts_by_id, width=5, threshold_pct=75):
    """Map each document ID to its shingle count and the minimum ID in its near-duplicate group."""
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in texts_by_id.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts_by_id}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
            and right_id not in groups[left_id]
        ):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    return {
        doc_id: (len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in texts_by_id
    }


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def generate_near_duplicate_texts():
    """Generate a loose near-duplicate cluster, a transitive chain, texts sharing a passage, and exact duplicates."""
    rng = random.Random(7)
    base_words, passage, chain = (generate_words(rng, size) for size in (80, 60, 300))
    texts = [apply_random_edits(rng, base_words, rng.randint(1, 3)) for _ in range(120)]
    texts += [chain[start : start + 60] for start in range(0, 240, 6)]
    texts += [passage + generate_words(rng, rng.randint(5, 25)) for _ in range(60)]
    texts += [rng.choices("ab", k=rng.randint(1, 14)) for _ in range(60)] + [
        base_words[:40]
    ] * 30
    corpus = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["two\nWORDS", "É", "é", "y" * 70, "y" * 69 + "z"]
    )
    rng.shuffle(corpus)
    return corpus


def test_shingle_hashes_map_one_to_one_to_shingles():
    texts = generate_near_duplicate_texts()
    shingle_sets = build_shingle_sets([(text or "").encode() for text in texts], 5)
    assert np.bincount(shingle_sets.owners, minlength=len(texts)).tolist() == [
        len(shingles(text)) for text in texts
    ]
    assert len(set(shingle_sets.hashes)) == len(set().union(*map(shingles, texts)))


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(8)
    dense = rng.random((90, 5000)) < np.where(rng.random(5000) < 0.5, 0.5, 0.01)
    sparse = IncidenceMatrix(*np.nonzero(dense.T)[::-1], len(dense))
    row_mask = rng.random(90) < 0.6
    assert (
        count_overlaps(sparse.only_rows(row_mask), sparse, 5000)
        == dense[row_mask].astype(int) @ dense.T
    ).all()


@pytest.mark.parametrize(
    ("width", "percent", "tile"),
    [(5, 75, TileSize()), (5, 75, TileSize(rows=6)), (3, 80, TileSize(cells=500))],
)
def test_groups_match_brute_force_for_any_tile_size(spark, width, percent, tile):
    texts = generate_near_duplicate_texts()
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts)),
        width,
        percent / 100,
        tile,
        4096,
    )
    expected = reference_duplicate_groups(dict(enumerate(texts)), width, percent)
    assert (
        collect_as_dict(groups_df, "doc_id", "n_shingles", "component_id") == expected
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    rows += [
        (None, "a b c d e f g"),
        (None, "alone"),
        (5, "twice"),
        (5, "twice"),
        (6, ""),
        (7, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert column(deduplicated_df, "doc_id") == [None, None, 1, 3, 4, 5, 6, 7]


@pytest.mark.parametrize(
    "edits", [1, 4], ids=["linked with each other", "linked only with their original"]
)
def test_large_near_duplicate_group_scales_linearly(spark, edits):
    rng = random.Random(9)
    base_words = generate_words(rng, 150)
    near_duplicates = [apply_random_edits(rng, base_words, edits) for _ in range(2000)]
    docs = documents(
        spark,
        map(
            " ".join, near_duplicates if edits == 1 else [*near_duplicates, base_words]
        ),
    )
    with patch.object(
        jaccard_join, "_multiply", wraps=jaccard_join._multiply
    ) as multiply_spy:
        assert set(
            column(near_duplicate_groups(docs, tile=TileSize(rows=20)), "component_id")
        ) == {0}
    rows_in_tiles = sum(call.args[0].count() for call in multiply_spy.call_args_list)
    assert rows_in_tiles < 8 * 2000


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
