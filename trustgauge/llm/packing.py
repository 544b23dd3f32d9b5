"""Pack tokenized documents into training sequences using bounded-space best fit (Csirik and Johnson, 1991).

Each partition is packed in a streaming pass with a fixed number of open context windows. A document goes into the open
window with the tightest fit. If none fits, the fullest window is emitted to free a slot. Only windows still open at the
end of a partition are shuffled. They are merged in a tree reduction, which bounds the number of windows per task.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trustgauge.llm.arrays import iter_utf8_bytes
from trustgauge.llm.tokenizer_files import make_worker_loader
from trustgauge.llm.word_memo import make_text_mapper
from trustgauge.operators.groups import union_all
from trustgauge.runtime import materialize_measured, session_settings

_ID_BYTES = 4
_WINDOWS_PER_BATCH = 512
# Each text batch is copied off-heap several times when transferred to Python. Spark's default limit is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "packer": pa.int64(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing options. Before eviction, a window with over `max_padding` free tokens is filled with a document prefix."""

    sequence_length: int = 2048
    open_windows: int = 32
    max_padding: int = 16
    merged_at_once: int = 16

    def __post_init__(self):
        if (
            min(self.sequence_length, self.open_windows) < 1
            or self.max_padding < 0
            or self.merged_at_once < 2
        ):
            raise ValueError(f"can't pack with {self}")


class DocumentChunk(NamedTuple):
    """A contiguous slice of a document's token IDs, beginning at offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview | bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        head = self.ids[: length * _ID_BYTES]
        tail = self.ids[length * _ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


@dataclass
class ContextWindow:
    room: int
    pieces: list[DocumentChunk] = field(default_factory=list)

    def fill_from(self, chunk: DocumentChunk) -> DocumentChunk:
        """Append as much of `chunk` as fits and return the remainder."""
        head, remainder = chunk.cut(self.room)
        self.pieces.append(head._replace(ids=bytes(head.ids)))
        self.room -= head.length
        return remainder


def pack_best_fit(
    chunks: Iterable[DocumentChunk], packing: PackingConfig
) -> Iterator[ContextWindow]:
    """Pack chunks by best fit, yielding each window as it closes and then any that remain open."""
    by_free_space = attrgetter("room")
    open_windows: list[ContextWindow] = []
    for chunk in chunks:
        while chunk.length:
            best_fit_index = bisect_left(open_windows, chunk.length, key=by_free_space)
            if best_fit_index < len(open_windows):
                window = open_windows.pop(best_fit_index)
            elif (
                chunk.length >= packing.sequence_length
                or len(open_windows) < packing.open_windows
            ):
                window = ContextWindow(packing.sequence_length)
            else:
                window = open_windows.pop(0)
                if window.room <= packing.max_padding:
                    yield window
                    continue
            chunk = window.fill_from(chunk)
            if window.room:
                insort(open_windows, window, key=by_free_space)
            else:
                yield window
    yield from open_windows


class Encoder:
    """Encode texts as little-endian 32-bit token IDs, without adding special tokens."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._of_texts = make_text_mapper(
            self._tokenizer, self._encode_passage, self._encode_pre_token
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        return self._of_texts(texts)

    def _encode_passage(self, passage: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            passage.decode(errors="replace"), add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    def _encode_pre_token(self, pre_token: str) -> bytes:
        return array(
            "I", [token.id for token in self._model.tokenize(pre_token)]
        ).tobytes()


class SentencePieceEncoder:
    """Equivalent of `Encoder` for SentencePiece models."""

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        return (
            array("I", self._model.encode(text.decode(errors="replace"))).tobytes()
            for text in iter_utf8_bytes(texts)
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    separator_id: int = 1,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack `docs`, returning one row per chunk: (doc_id, start, doc_tokens, ids, length, sequence_id, offset).

    Each document is encoded with a `tokenizers` .json or SentencePiece .model file, and `separator_id` is appended.
    Every token belongs to exactly one chunk. `start` and `offset` are the chunk's token offsets in its document and its
    sequence, and `ids` holds its token IDs as little-endian uint32 values. Sequences have no gaps, and all but one need
    at most `max_padding` padding tokens. Sequence IDs are unique but not consecutive.

    A null or empty text produces only the separator. Every row is treated as a document, including duplicates and rows
    with a null doc_id. Other columns are ignored, and empty input produces empty output. Sequence assignment depends on
    how `docs` is partitioned, so each merge level is materialized before the next reads it.
    """
    spark = docs.sparkSession
    arrow_batch_conf = {
        _BATCH_SETTING: spark.conf.get(_BATCH_SETTING, str(_BATCH_BYTES))
    }
    load_encoder = make_worker_loader(
        spark, tokenizer_path, {".json": Encoder, ".model": SentencePieceEncoder}
    )
    separator = separator_id.to_bytes(_ID_BYTES, "little")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentChunk]:
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), load_encoder().encode(batch["text"])
            ):
                yield DocumentChunk(
                    doc_id, 0, len(ids) // _ID_BYTES + 1, memoryview(ids + separator)
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            pack_best_fit(tokenize(batches), packing),
            packing,
            0,
            TaskContext.get().partitionId(),
        )

    chunks = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )
    is_unassigned = isnull("sequence_id")
    level_outputs = []
    for level in count(1):
        with session_settings(spark, arrow_batch_conf):
            chunks, metrics = materialize_measured(
                chunks, last_packer=F.max(when(is_unassigned, col("packer")))
            )
        level_outputs.append(chunks.where(~is_unassigned))
        if metrics["last_packer"] is None:
            return union_all(level_outputs).drop("packer")
        is_root = metrics["last_packer"] < packing.merged_at_once
        chunks = _repack_underfilled_windows(
            chunks.where(is_unassigned), packing, level, is_root
        )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate `pack_documents` chunks into (sequence_id, ids, boundaries), with chunk offsets in `boundaries`."""
    ordered = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return ordered.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("boundaries")
    )


def _repack_underfilled_windows(
    unassigned: DataFrame, packing: PackingConfig, level: int, is_root: bool
) -> DataFrame:
    """Repack unassigned chunks from adjacent packers, longest first. Each group leaves at most one underfilled window."""

    def repack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in DocumentChunk._fields),
            ]
        )
        windows = list(
            pack_best_fit(
                (
                    DocumentChunk(**row)
                    for row in table.select(DocumentChunk._fields).to_pylist()
                ),
                packing,
            )
        )
        full_windows = [
            window for window in windows if window.room <= packing.max_padding
        ]
        remaining_chunks = (
            chunk
            for window in windows
            if window.room > packing.max_padding
            for chunk in window.pieces
        )
        windows = [
            *full_windows,
            *pack_best_fit(remaining_chunks, replace(packing, open_windows=1)),
        ]
        return pa.Table.from_batches(
            _to_record_batches(
                windows, packing, level, table["packer"][0].as_py(), is_root
            ),
            _CHUNK_SCHEMA,
        )

    groups = unassigned.withColumn(
        "packer", floor(col("packer") / packing.merged_at_once)
    ).groupBy("packer")
    return groups.applyInArrow(repack_group, from_arrow_schema(_CHUNK_SCHEMA))


def _to_record_batches(
    windows: Iterable[ContextWindow],
    packing: PackingConfig,
    level: int,
    packer_id: int,
    is_root: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with one row per chunk. Below the root level, underfilled windows get a null sequence_id."""
    for window_batch in batched(
        enumerate(windows, level << 58 | packer_id << 32), _WINDOWS_PER_BATCH
    ):
        rows = []
        for sequence_id, window in window_batch:
            is_final = is_root or window.room <= packing.max_padding
            offset = 0
            for chunk in window.pieces:
                rows.append(
                    (
                        *chunk,
                        chunk.length,
                        sequence_id if is_final else None,
                        offset,
                        packer_id,
                    )
                )
                offset += chunk.length
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_CHUNK_SCHEMA
        )
