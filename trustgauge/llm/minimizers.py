"""Split texts into segments so that identical windows always fall in segments with the same hash.

A window's minimizer is its k-mer with the lowest hash (Roberts et al., Bioinformatics, 2004). It depends only on the
window's own bytes, and adjacent windows usually share the same minimizer.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from trustgauge.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    lengths_to_offsets,
    mix64,
    is_run_start,
)

MIN_WINDOW_SIZE = 8

_WINDOWS_PER_BATCH = 1 << 15
_PERIODIC_SEGMENT_SIZE = 64


class Segments(NamedTuple):
    """Runs of consecutive windows that share a minimizer. Each window of each text belongs to exactly one segment."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    hashes: np.ndarray
    # Whether the minimizer repeats within the segment. If not, the segment can't contain duplicate windows.
    periodic: np.ndarray


def minimizer_length(window_size: int) -> int:
    """Return the minimizer length in bytes: about a third of the window, aligned to whole 64-bit words."""
    return 8 * max(1, window_size // 24)


def split_into_segments(texts: Sequence[bytes], window_size: int) -> Segments:
    """Split all texts into segments. `starts` and `text_offsets` index into `data`, the concatenated texts."""
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    window_stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.column_stack([offsets[:-1], window_stops]).ravel()

    batches = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, np.uint64),
            np.empty(0, bool),
        )
    ]
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        stop = min(start + _WINDOWS_PER_BATCH, len(data) - window_size + 1)
        changes, hashes = _find_minimizer_changes(
            data[start : stop + window_size - 1], window_size
        )
        batches.append(
            _split_runs_at_boundaries(changes + start, hashes, boundaries, stop)
        )
    return Segments(data, offsets, *map(np.concatenate, zip(*batches)))


def _find_minimizer_changes(
    data: bytes, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer position changes, and the minimizer hash at each."""
    kmer_length = minimizer_length(window_size)
    blocks = sliding_uint64_view(data) * GOLDEN_GAMMA
    blocks ^= blocks >> np.uint64(32)
    hashes = np.zeros(len(data) - kmer_length + 1, np.uint64)
    for offset in range(0, kmer_length, 8):
        hashes += blocks[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA

    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    kmers_per_window = window_size - kmer_length + 1
    while step := min(span, kmers_per_window - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    changes = np.flatnonzero(is_run_start(minima))
    return changes, mix64(hashes[minima[changes] & position_mask])


def _split_runs_at_boundaries(
    changes: np.ndarray, hashes: np.ndarray, boundaries: np.ndarray, stop: int
) -> tuple[np.ndarray, ...]:
    """Split runs at `boundaries`, the alternating start and stop offsets of each text's windows.

    In periodic text each window has its own minimizer position, so adjacent runs with the same hash are merged up to a
    bounded length.
    """
    batch_boundaries = boundaries[
        slice(*np.searchsorted(boundaries, [changes[0], stop]))
    ]
    splits = np.sort(np.concatenate([changes, batch_boundaries]))
    splits = splits[is_run_start(splits)]
    hashes = hashes[np.searchsorted(changes, splits, "right") - 1]
    interval_ids = np.searchsorted(boundaries, splits, "right")

    run_starts = np.flatnonzero(
        is_run_start(hashes, interval_ids, splits // _PERIODIC_SEGMENT_SIZE)
    )
    window_counts = np.diff(splits[run_starts], append=stop)
    is_periodic = np.diff(run_starts, append=len(splits)) > 1
    within_text = interval_ids[run_starts] % 2 == 1
    return tuple(
        column[within_text]
        for column in (
            splits[run_starts],
            window_counts,
            hashes[run_starts],
            is_periodic,
        )
    )
