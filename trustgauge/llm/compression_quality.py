"""Text quality scoring based on which of two dictionaries compresses a text better.

One zstandard dictionary is trained on good texts and one on bad texts. A text's margin is the number of bytes the good
dictionary saves over the bad one, per byte of text. A logistic regression, fitted on labelled texts held out from both
dictionaries, calibrates the margin to a probability. The compression ratio is a second feature, because a margin near
zero has a different meaning for a very short text than for a highly repetitive one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from trustgauge.llm.arrays import iter_utf8_bytes
from trustgauge.llm.corpus import sample_labelled_documents
from trustgauge.runtime import materialize, run_concurrently

ACCEPTANCE_THRESHOLD = 0.3

# Compress in chunks. Otherwise a long text would mostly match against itself instead of the dictionary.
_CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_DICTIONARY_BYTES = 64 << 10
_RIDGE_PENALTY = 0.5
_NEWTON_ITERATIONS = 30


@dataclass(frozen=True)
class CompressionDictionaries:
    good: bytes
    bad: bytes

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return (margin, compressed size / original size) for each full text, or (0, 1) for an empty one."""
        good = _make_compressor(self.good)
        bad = _make_compressor(self.bad)
        features = np.tile([0.0, 1.0], (len(texts), 1))
        for row, text in zip(features, iter_utf8_bytes(texts)):
            if text:
                chunks = [
                    text[start : start + _CHUNK_BYTES]
                    for start in range(0, len(text), _CHUNK_BYTES)
                ]
                good_size, bad_size = (
                    sum(map(len, map(compressor.compress, chunks)))
                    for compressor in (good, bad)
                )
                row[:] = (bad_size - good_size) / len(text), min(
                    good_size, bad_size, len(text)
                ) / len(text)
        return features


@dataclass(frozen=True)
class CompressionClassifier:
    """A quality classifier with two dictionaries and their calibration coefficients (intercept and two slopes)."""

    dictionaries: CompressionDictionaries
    curve: tuple[float, float, float]

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text is good, treating null as empty. Requires no shuffle."""

        @arrow_udf("DOUBLE")
        def compression_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                _logistic(
                    self.curve[0] + self.dictionaries.measure(texts) @ self.curve[1:]
                )
            )

        return compression_score(text_col)

    def accepted(
        self, docs: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least `threshold`. Rows are scored independently and keep all columns."""
        return docs.where(self.score() >= threshold)


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_chunks: int = 4_000,
) -> CompressionClassifier:
    """Fit on at most `max_examples` labelled documents; see `sample_labelled_documents` for invalid label handling.

    Examples are split in half by text hash, so duplicates land in the same split. One half trains the dictionaries,
    each on at most `max_chunks` 1 KiB chunks sampled from anywhere in the texts. The other is the calibration set.
    With too few examples, scores tend toward the fraction of good labels; with none, all scores are 0.5.
    """
    examples = materialize(sample_labelled_documents(docs, labels, max_examples))
    is_calibration = xxhash64("text") % 2 == 0
    good, bad = (
        examples.where(~is_calibration & (col("good") == label))
        for label in (True, False)
    )
    dictionaries = CompressionDictionaries(
        *run_concurrently(
            docs.sparkSession,
            [
                lambda: _train_dictionary(good, max_chunks),
                lambda: _train_dictionary(bad, max_chunks),
            ],
        )
    )

    @arrow_udf("ARRAY<DOUBLE>")
    def compression_features(texts: pa.Array) -> pa.Array:
        return pa.array(dictionaries.measure(texts).tolist(), pa.list_(pa.float64()))

    calibration_rows = sorted(
        examples.where(is_calibration)
        .select(compression_features("text"), "good")
        .collect()
    )
    features, is_good = (
        np.array([row[column] for row in calibration_rows], float)
        for column in range(2)
    )
    return CompressionClassifier(
        dictionaries,
        _fit_platt_scaling(features, is_good) if calibration_rows else (0.0, 0.0, 0.0),
    )


def _train_dictionary(examples: DataFrame, max_chunks: int) -> bytes:
    starts = sequence(lit(1), length("data"), lit(_CHUNK_BYTES))
    chunk = explode(
        transform(starts, lambda start: substring("data", start, _CHUNK_BYTES))
    )
    binary_texts = examples.where(col("text") != "").select(
        col("text").cast("binary").alias("data")
    )
    sampled = (
        binary_texts.select(chunk.alias("chunk"))
        .distinct()
        .orderBy(xxhash64("chunk"))
        .limit(max_chunks)
    )
    # Aggregate before collecting, or every partition would send its own top `max_chunks` rows to the driver.
    [[collected]] = sampled.agg(
        sort_array(collect_list(struct(xxhash64("chunk"), "chunk")))["chunk"]
    ).collect()
    chunks = list(map(bytes, collected))
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough text to train on, so use all of it as a raw-content dictionary.
        return b"".join(chunks)


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_platt_scaling(
    features: np.ndarray, is_good: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression on smoothed labels (Platt scaling), so weights stay finite for separable classes."""
    num_good = is_good.sum()
    targets = np.where(
        is_good == 1, (num_good + 1) / (num_good + 2), 1 / (len(is_good) - num_good + 2)
    )
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([np.ones(len(features)), (features - mean) / std])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_ITERATIONS):
        scores = _logistic(design @ weights)
        hessian = design.T * (scores * (1 - scores)) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (scores - targets) + _RIDGE_PENALTY * weights
        )
    slopes = weights[1:] / std
    return float(weights[0] - slopes @ mean), *slopes.tolist()
