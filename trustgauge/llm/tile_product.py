"""Compute one tile of a sparse binary matrix times its transpose, and extract its similarity edges."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trustgauge.llm.arrays import lengths_to_offsets, concat_ranges

# Dense multiplication is cheaper for columns that contribute to more than 1 / _DENSE_THRESHOLD of the output cells.
_DENSE_THRESHOLD = 256
_DENSE_COLUMNS_PER_BATCH = 2048
_SPARSE_TERMS_PER_BATCH = 1 << 20


class IncidenceMatrix(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format, with entries sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def only_rows(self, row_mask: np.ndarray) -> IncidenceMatrix:
        mask = row_mask[self.rows]
        return IncidenceMatrix(
            (np.cumsum(row_mask) - 1)[self.rows[mask]],
            self.columns[mask],
            int(row_mask.sum()),
        )

    def only_columns(self, column_mask: np.ndarray) -> IncidenceMatrix:
        mask = column_mask[self.columns]
        return IncidenceMatrix(
            self.rows[mask],
            (np.cumsum(column_mask) - 1)[self.columns[mask]],
            self.height,
        )

    def dense(self, start: int, stop: int) -> np.ndarray:
        entries = slice(*np.searchsorted(self.columns, [start, stop]))
        matrix = np.zeros((self.height, stop - start), np.float32)
        matrix[self.rows[entries], self.columns[entries] - start] = 1
        return matrix


def count_overlaps(
    left: IncidenceMatrix, right: IncidenceMatrix, width: int
) -> np.ndarray:
    """Compute `left @ right.T`, which counts how many of the `width` columns each pair of rows shares."""
    overlaps = np.zeros((left.height, right.height), np.int64)
    right_counts = np.bincount(right.columns, minlength=width)
    is_dense = (
        np.bincount(left.columns, minlength=width) * right_counts * _DENSE_THRESHOLD
        > overlaps.size
    )

    dense_left = left.only_columns(is_dense)
    dense_right = right.only_columns(is_dense)
    dense_width = is_dense.sum()
    for start, stop in pairwise(
        [*range(0, dense_width, _DENSE_COLUMNS_PER_BATCH), dense_width]
    ):
        overlaps += (
            dense_left.dense(start, stop) @ dense_right.dense(start, stop).T
        ).astype(np.int64)

    sparse_entries = np.flatnonzero(~is_dense[left.columns])
    right_offsets = lengths_to_offsets(right_counts)
    term_offsets = lengths_to_offsets(right_counts[left.columns[sparse_entries]])
    for batch in np.split(
        sparse_entries,
        np.searchsorted(
            term_offsets,
            range(_SPARSE_TERMS_PER_BATCH, term_offsets[-1], _SPARSE_TERMS_PER_BATCH),
        ),
    ):
        columns = left.columns[batch]
        right_rows = right.rows[
            concat_ranges(right_offsets[columns], right_counts[columns])
        ]
        flat_indices = (
            np.repeat(left.rows[batch], right_counts[columns]) * right.height
            + right_rows
        )
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps


def find_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges (src, dst), at most one per row, with the same connected components as the tile's similar pairs.

    `tile` has doc_id, n_shingles, the `columns` that may be shared, and the flags `left` and `right`, which mark the
    operands that include the row.
    """
    hashes = pc.list_flatten(tile["columns"]).to_numpy()
    rows = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["columns"]).to_numpy()
    )
    order = np.argsort(hashes)
    _, counts = np.unique(hashes[order], return_counts=True)
    matrix = IncidenceMatrix(
        rows[order], np.repeat(np.arange(len(counts)), counts), len(tile)
    ).only_columns(counts > 1)

    in_left, in_right, sizes = (
        tile[name].to_numpy() for name in ("left", "right", "n_shingles")
    )
    overlaps = count_overlaps(
        matrix.only_rows(in_left), matrix.only_rows(in_right), int((counts > 1).sum())
    )
    # Jaccard >= t is equivalent to overlap >= t / (1 + t) * (sum of the two sizes).
    scaled_min_overlap = threshold.numerator * np.add.outer(
        sizes[in_left], sizes[in_right]
    )
    left_rows, right_rows = np.nonzero(
        overlaps * (threshold.numerator + threshold.denominator) >= scaled_min_overlap
    )

    roots = _label_components(
        len(tile),
        np.flatnonzero(in_left)[left_rows],
        np.flatnonzero(in_right)[right_rows],
    )
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        {
            "src": tile["doc_id"].take(non_roots),
            "dst": tile["doc_id"].take(roots[non_roots]),
        }
    )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
