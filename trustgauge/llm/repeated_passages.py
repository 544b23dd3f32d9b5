"""Deduplicate long passages, keeping the first copy, using longest previous factors over a partitioned suffix array.

A substring of `min_bytes` has an earlier occurrence exactly where the longest previous factor is at least that long.
Suffixes therefore only need to be sorted by their first `min_bytes` (their window), and only against suffixes that
could have the same window:

1. Split each text into segments by minimizer. A segment whose minimizer occurs once in the corpus has no repeat.
2. Shard the remaining segments by minimizer. To limit skew, a frequent minimizer is spread over several salt buckets
   (lanes) by a hash of the full window. Each batch deduplicates its segments, and the windows of frequent minimizers,
   before the shuffle, so a passage reaches a shard once per batch however many documents contain it.
3. Sort the suffixes in each shard, and map those with a long enough previous factor back to their texts.

Hashes are used only for routing. Windows are compared byte by byte, and whole texts by SHA-256.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from trustgauge.llm.arrays import (
    sliding_uint64_view,
    concat_ranges,
    mix64,
    is_run_start,
    unpack_binary,
    iter_utf8_bytes,
)
from trustgauge.llm.batches import BATCH_BYTES, TextBatches
from trustgauge.llm.minimizers import (
    MIN_WINDOW_SIZE,
    Segments,
    split_into_segments,
    minimizer_length,
)
from trustgauge.llm.suffix_array import longest_previous_factors

_CORPUS_BYTES_PER_SHARD = 128 << 10
_SEGMENTS_PER_CHUNK = 2048
_MAX_ID = np.iinfo(np.int64).max

# A text is keyed by `batch` and `number`, its index among the batch's original texts. Prefixed with doc_id, this key
# also defines corpus order. A row with null content is a range already identified as a repeat within its batch.
_POSITION_FIELDS = {
    "doc_id": pa.int64(),
    "batch": pa.int64(),
    "number": pa.int64(),
    "start": pa.int64(),
}
_SEGMENT_SCHEMA = pa.schema(
    {
        **_POSITION_FIELDS,
        "stop": pa.int64(),
        "shard": pa.int64(),
        "lane": pa.int64(),
        "lanes": pa.int64(),
        "content": pa.binary(),
    }
)
_REPEAT_SCHEMA = pa.schema(
    {"batch": pa.int64(), "number": pa.int64(), "start": pa.int64(), "stop": pa.int64()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "kept": pa.binary(),
        "rows": pa.int64(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    pieces_per_lane: int = 1024,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also occurs earlier in the corpus.

    Earlier means a smaller doc_id, or a smaller offset in the same text. Matches may overlap, never cross documents and
    are computed on the unmodified input. Each input row yields (doc_id, n_bytes, removed, kept): the maximal removed
    byte ranges (stop exclusive) and the remaining UTF-8 bytes, in which a removal may have split a character.

    Null text is treated as empty. Null doc_ids sort last, and different texts with the same doc_id are ordered by hash.
    Rows with the same doc_id and text count as one document, and each gets its result. Other columns are ignored, and
    empty input gives empty output. `pieces_per_lane` and `batch_bytes` only control the size of the units of work.
    """
    if min_bytes < MIN_WINDOW_SIZE:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_SIZE}")
    batches = TextBatches(docs, batch_bytes)
    num_shards = max(1, math.ceil(batches.total_bytes / _CORPUS_BYTES_PER_SHARD))

    def segment_texts(originals: pa.Table) -> Segments:
        return split_into_segments(list(iter_utf8_bytes(originals["text"])), min_bytes)

    def route_batch(
        originals: pa.Table, segments: Segments, counts: np.ndarray
    ) -> pa.Table:
        return route_segments(
            originals,
            segments,
            counts.astype(np.int64),
            min_bytes,
            num_shards,
            pieces_per_lane,
        )

    def find_repeats(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_repeats_in_shard(shard, min_bytes)

    def remove_repeats(batch: pa.Table, repeats: pa.Table) -> pa.Table:
        return _remove_repeated_ranges(batch, repeats, min_bytes)

    bytes_per_segment = (min_bytes - minimizer_length(min_bytes) + 2) / 2
    segments_df = batches.map_with_counts(
        segment_texts, route_batch, _SEGMENT_SCHEMA, bytes_per_segment
    )
    repeats_df = batches.grouped(segments_df, "shard").applyInArrow(
        find_repeats, from_arrow_schema(_REPEAT_SCHEMA)
    )
    return batches.for_each_row(
        batches.map_with(repeats_df, remove_repeats, _RESULT_SCHEMA)
    )


def route_segments(
    originals: pa.Table,
    segments: Segments,
    counts: np.ndarray,
    window_size: int,
    num_shards: int,
    pieces_per_lane: int,
) -> pa.Table:
    """Assign a batch's segments to shards, given the corpus-wide count of each segment's minimizer.

    A candidate segment is sent to every lane in which it has a window not seen earlier in the batch, trimmed to the
    range covering those windows. Ranges that repeat earlier content in the batch need no search and are passed through.
    """
    candidates = np.flatnonzero((counts > 1) | segments.periodic)
    starts = segments.starts[candidates]
    window_counts = segments.windows[candidates]
    stops = starts + window_counts + window_size - 1
    lanes = -(counts[candidates] // -pieces_per_lane)
    is_first = np.zeros(len(candidates), bool)
    is_first[
        np.unique(
            _slice_bytes(segments.data, starts, stops).dictionary_encode().indices,
            return_index=True,
        )[1]
    ] = True

    # A single-lane segment isn't split, so its first window is enough to route it.
    probe_counts = np.where(lanes > 1, window_counts, 1) * is_first
    segment_ids = np.repeat(np.arange(len(candidates)), probe_counts)
    positions = concat_ranges(starts, probe_counts)
    is_split = lanes[segment_ids] > 1
    is_duplicate = np.zeros(len(positions), bool)
    is_duplicate[is_split] = _is_duplicate_window(
        segments.data, positions[is_split], window_size
    )
    dup_starts = positions[is_duplicate]
    segment_ids = segment_ids[~is_duplicate]
    positions = positions[~is_duplicate]

    lane = _assign_lanes(segments.data, positions, lanes[segment_ids], window_size)
    order = np.argsort(segment_ids << 32 | lane, kind="stable")
    is_group_start = is_run_start(segment_ids[order], lane[order])
    first = order[is_group_start]
    last = order[np.roll(is_group_start, -1)]
    segment_id = segment_ids[first]
    lane = lane[first]
    start = positions[first]
    stop = np.where(
        lanes[segment_id] > 1, positions[last] + window_size, stops[segment_id]
    )
    shard = mix64(
        segments.hashes[candidates][segment_id] + lane.astype(np.uint64)
    ) % np.uint64(num_shards)
    search_columns = {
        "lane": lane,
        "lanes": lanes[segment_id],
        "content": _slice_bytes(segments.data, start, stop),
    }
    search_table = _build_segment_table(
        originals, *_to_text_ranges(segments, start, stop), shard, **search_columns
    )

    repeats = np.append(starts[~is_first], dup_starts), np.append(
        stops[~is_first], dup_starts + window_size
    )
    text_index, start, stop = _merge_ranges(*_to_text_ranges(segments, *repeats))
    range_ids = originals["batch"].to_numpy()[text_index] << 32 | np.arange(
        len(text_index)
    )
    repeat_shard = mix64(range_ids.astype(np.uint64)) % np.uint64(num_shards)
    return pa.concat_tables(
        [
            search_table,
            _build_segment_table(originals, text_index, start, stop, repeat_shard),
        ]
    )


def _slice_bytes(data: bytes, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )


def _to_text_ranges(
    segments: Segments, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert byte ranges in a batch's buffer to (text index, start, stop), with offsets relative to each text."""
    text_index = np.searchsorted(segments.text_offsets, start, "right") - 1
    return (
        text_index,
        start - segments.text_offsets[text_index],
        stop - segments.text_offsets[text_index],
    )


def _build_segment_table(
    originals: pa.Table,
    number: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    shard: np.ndarray,
    **search_columns,
) -> pa.Table:
    """Build a `_SEGMENT_SCHEMA` table from text ranges. Columns omitted from `search_columns` are null."""
    columns = {
        field.name: pa.nulls(len(number), field.type) for field in _SEGMENT_SCHEMA
    }
    columns.update(
        doc_id=originals["doc_id"].fill_null(_MAX_ID).take(number),
        batch=originals["batch"].take(number),
    )
    columns.update(
        number=number,
        start=start,
        stop=stop,
        shard=shard.astype(np.int64),
        **search_columns,
    )
    return pa.table(columns, schema=_SEGMENT_SCHEMA)


def _iter_window_words(
    data: bytes | np.ndarray, starts: np.ndarray, window_size: int
) -> Iterator[np.ndarray]:
    """Yield the contents of the windows at `starts`, one 64-bit word at a time."""
    if len(starts):
        blocks = sliding_uint64_view(data)
        yield from (
            blocks[starts + offset]
            for offset in [*range(0, window_size - 8, 8), window_size - 8]
        )


def _window_hashes(
    data: bytes | np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for words in _iter_window_words(data, starts, window_size):
        hashes = mix64(hashes ^ words)
    return hashes


def _is_duplicate_window(
    data: bytes, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Flag each window that is a later copy of the first window with the same hash. `starts` must be ascending."""
    _, first_indices, inverse = np.unique(
        _window_hashes(data, starts, window_size),
        return_index=True,
        return_inverse=True,
    )
    first_starts = starts[first_indices[inverse]]
    is_duplicate = first_starts < starts
    candidates = np.flatnonzero(is_duplicate)
    for words, first_words in zip(
        _iter_window_words(data, starts[candidates], window_size),
        _iter_window_words(data, first_starts[candidates], window_size),
    ):
        is_duplicate[candidates[words != first_words]] = False
    return is_duplicate


def _assign_lanes(
    data: bytes | np.ndarray, starts: np.ndarray, lanes: np.ndarray, window_size: int
) -> np.ndarray:
    """Assign each window at `starts` to a lane: its hash modulo its lane count in `lanes`."""
    lane_ids = np.zeros(len(starts), np.int64)
    split_indices = np.flatnonzero(lanes > 1)
    lane_ids[split_indices] = _window_hashes(
        data, starts[split_indices], window_size
    ) % lanes[split_indices].astype(np.uint64)
    return lane_ids


def _extract_suffixes(
    segments: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus position and first `window_size` bytes of each suffix that belongs to its segment's lane."""
    data, offsets = unpack_binary(segments["content"], np.uint8)
    window_counts = np.diff(offsets) - window_size + 1
    starts, segment_ids = concat_ranges(offsets[:-1], window_counts), np.repeat(
        np.arange(len(segments)), window_counts
    )
    in_lane = (
        _assign_lanes(
            data, starts, segments["lanes"].to_numpy()[segment_ids], window_size
        )
        == segments["lane"].to_numpy()[segment_ids]
    )
    starts, segment_ids = starts[in_lane], segment_ids[in_lane]
    positions = np.stack(
        [segments[name].to_numpy()[segment_ids] for name in _POSITION_FIELDS]
    )
    positions[-1] += starts - offsets[segment_ids]
    return positions, sliding_window_view(data, window_size)[starts]


def _find_repeats_in_shard(
    shard: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated byte ranges in a shard's segments.

    More input can only add earlier matches, so segments are processed in chunks, in any order, and only suffixes
    that are the earliest occurrence seen so far are carried over to the next chunk.
    """
    positions = np.empty((len(_POSITION_FIELDS), 0), np.int64)
    suffixes = np.empty((0, window_size), np.uint8)
    for record_batch in shard:
        yield record_batch.filter(record_batch["content"].is_null()).select(
            _REPEAT_SCHEMA.names
        )
        segments = record_batch.drop_null().sort_by(
            [(name, "ascending") for name in _POSITION_FIELDS]
        )
        for chunk_start in range(0, len(segments), _SEGMENTS_PER_CHUNK):
            new_positions, new_suffixes = _extract_suffixes(
                segments.slice(chunk_start, _SEGMENTS_PER_CHUNK), window_size
            )
            positions = np.hstack([positions, new_positions])
            order = np.lexsort(positions[::-1])
            positions = positions[:, order]
            suffixes = np.vstack([suffixes, new_suffixes])[order]

            is_repeat = longest_previous_factors(suffixes) == window_size
            _, batch, text_index, start = positions[:, is_repeat]
            run_starts = np.flatnonzero(
                is_run_start(batch, text_index, start - np.arange(len(start)))
            )
            stop = (
                start[run_starts]
                + np.diff(run_starts, append=len(start))
                + window_size
                - 1
            )
            yield pa.record_batch(
                [batch[run_starts], text_index[run_starts], start[run_starts], stop],
                schema=_REPEAT_SCHEMA,
            )
            positions = positions[:, ~is_repeat]
            suffixes = suffixes[~is_repeat]


def _merge_ranges(
    number: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort the ranges and merge adjacent or overlapping ranges within each text."""
    order = np.lexsort([start, number])
    number, start = number[order], start[order]
    running_max_stop = np.maximum.accumulate(number << 32 | stop[order]) & 0xFFFFFFFF
    is_group_start = is_run_start(number)
    is_group_start[1:] |= start[1:] > running_max_stop[:-1]
    return (
        number[is_group_start],
        start[is_group_start],
        running_max_stop[np.roll(is_group_start, -1)],
    )


def _group_ranges_by_text(repeats: pa.Table) -> dict[int, list[tuple[int, int]]]:
    merged = _merge_ranges(
        *(repeats[name].to_numpy() for name in ("number", "start", "stop"))
    )
    ranges_by_text: dict[int, list[tuple[int, int]]] = {}
    for text_index, start, stop in zip(*(column.tolist() for column in merged)):
        ranges_by_text.setdefault(text_index, []).append((start, stop))
    return ranges_by_text


def _remove_repeated_ranges(
    batch: pa.Table, repeats: pa.Table, window_size: int
) -> pa.Table:
    ranges_by_text = _group_ranges_by_text(repeats)
    original_mask = batch["original"].to_numpy()
    sizes, removed_ranges, kept_bytes = [], [], []
    for text, is_original, text_index in zip(
        iter_utf8_bytes(batch["text"]), original_mask, np.cumsum(original_mask) - 1
    ):
        if is_original:
            spans = ranges_by_text.get(text_index, [])
        else:
            spans = [(0, len(text))] if len(text) >= window_size else []
        boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
        sizes.append(len(text))
        removed_ranges.append(spans)
        kept_bytes.append(
            b"".join(
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return pa.table(
        [batch["doc_id"], sizes, removed_ranges, kept_bytes, batch["rows"]],
        schema=_RESULT_SCHEMA,
    )
