"""Tests comparing MinHash fingerprint estimates with exact Jaccard similarity."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import make_df, collect_as_dict
from trustgauge.llm.fingerprints import MinHash, to_hex


def estimate_similarities(spark, minhash, pairs):
    rows = [
        {"pair": pair_id, "one": left, "other": right}
        for pair_id, (left, right) in enumerate(pairs)
    ]
    pairs_df = make_df(spark, rows, "pair INT, one STRING, other STRING").repartition(3)
    pairs_df = minhash.with_fingerprint(
        minhash.with_fingerprint(pairs_df, "one", "left"), "other", "right"
    )
    similarities = collect_as_dict(
        pairs_df.withColumn("likeness", minhash.likeness("left", "right")),
        "pair",
        "likeness",
    )
    return np.array([similarities[pair_id] for pair_id in range(len(pairs))])


@pytest.mark.parametrize("minhash", [MinHash(), MinHash(bins=256, bits=1)])
@pytest.mark.parametrize(
    "shingles",
    [3, 30, 600],
    ids=["nearly all bins empty", "most bins empty", "bins filled"],
)
def test_similarity_estimate_is_unbiased(spark, minhash, shingles):
    rng, shift = random.Random(17), shingles // 3
    word_lists = [
        [str(rng.random()) for _ in range(shingles + shift + 4)] for _ in range(60)
    ]
    estimates = estimate_similarities(
        spark,
        minhash,
        [(" ".join(words[:-shift]), " ".join(words[shift:])) for words in word_lists],
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.025) and estimates.std() < 0.08


def test_similarity_of_long_disjoint_and_overlapping_texts(spark):
    texts = [
        " ".join(map(str, range(start, start + 10_000)))
        for start in (0, 10_000, 20_000)
    ]
    estimates = estimate_similarities(
        spark,
        MinHash(),
        [texts[:2], (f"{texts[0]} {texts[1]}", f"{texts[0]} {texts[2]}")],
    )
    assert estimates == pytest.approx([0, 1 / 3], abs=0.12) and estimates.min() >= 0


def test_handles_identical_and_edge_case_texts(spark):
    assert set(
        estimate_similarities(
            spark,
            MinHash(),
            [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), (None, " "), ("a  b", "a\nb")],
        )
    ) == {1}
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    fingerprints_df = MinHash().with_fingerprint(docs)
    assert fingerprints_df.columns == [*docs.columns, "fingerprint"]
    assert fingerprints_df.select(
        length(to_hex("fingerprint"))
    ).distinct().collect() == [(128,)]
    assert (
        fingerprints_df.select("fingerprint").distinct().count()
        == len(EDGE_CASE_TEXTS) - 2
    )
    assert MinHash().with_fingerprint(documents(spark, [])).count() == 0


def test_rejects_sizes_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        MinHash(bins=100)
