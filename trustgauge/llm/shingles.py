"""Build shingle sets (hashed word n-grams) for a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import xxhash

from trustgauge.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    is_run_start,
)

_MAX_VECTORISED_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class ShingleSets(NamedTuple):
    """Each text's distinct shingle hashes in ascending order. `owners` holds the text index for each hash."""

    hashes: np.ndarray
    owners: np.ndarray


def build_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> ShingleSets:
    """Hash every n-gram of `shingle_size` words, lower-casing ASCII letters only.

    A shorter text produces a single shingle, or none if it has no words.
    """
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    starts, word_hashes = _hash_words(data)
    word_counts = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )

    # Zero-pad each text so its last shingle doesn't extend into the next text.
    padded_offsets = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    ngram_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(shingle_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += padded[offset : offset + len(ngram_hashes)]

    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    hashes = mix64(ngram_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)])
    for start, stop in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        hashes[start:stop].sort()
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), shingle_counts)
    is_first = is_run_start(hashes, text_indices)
    return ShingleSets(hashes[is_first], text_indices[is_first])


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each word. `data` must begin with a space and end with eight spaces."""
    octets = np.frombuffer(data, np.uint8)
    is_space = (octets == 0x20) | ((octets >= 0x09) & (octets <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    blocks = sliding_uint64_view(data)
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA
        ^ (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return starts, hashes
