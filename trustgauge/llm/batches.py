"""Corpus-wide counts of hashed features, computed without a Spark row per occurrence.

Texts are partitioned into batches by a single shuffle, which every later pass of the same plan reuses. Each batch
sends its distinct hashes as packed requests to the buckets that own them. Each bucket sums the counts and responds
to each sender in request order, so neither message needs document ids and a feature costs about five bytes.

A sender's fan-out is limited to 8,192 buckets. Larger corpora use intermediate relays, each of which merges and
forwards the requests of a subset of batches. This avoids tiny messages at any scale and limits skew: no task receives
requests from every batch, even for a feature that occurs in a third of all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    sqrt,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trustgauge.llm.arrays import pack_binary, is_run_start, unpack_binary
from trustgauge.llm.corpus import null_to_empty
from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import materialize_measured, get_shuffle_partitions

BATCH_BYTES = 4 << 20

_BYTES_PER_ROW = 64
_BATCHES_PER_TASK = 8
_MAX_OWN_TASKS = 100_000
_FEATURES_PER_BUCKET = 2_000_000
_BUCKET_BITS_PER_HOP = 13

_ROW_KEY = ("doc_id", "digest")
_COUNT_REQUEST_SCHEMA = "bucket BIGINT, sender BIGINT, keys BINARY, counts BINARY"
_COUNT_RESPONSE_SCHEMA = "bucket BIGINT, sender BIGINT, counts BINARY"


class HashedFeatures(Protocol):
    """Features of a batch of texts, each with a 64-bit hash."""

    hashes: np.ndarray


Features = TypeVar("Features", bound=HashedFeatures)


class TextBatches:
    """Corpus texts partitioned into batches of about `batch_bytes`.

    Each batch is a table sorted by (doc_id, digest), with null ids last. Its other columns are `text` (never null),
    `rows` (the number of input rows with this id and text) and `original` (true for the lowest id with this text).
    Duplicate texts are partitioned like any other document, so a duplicate group is never collected in one task.
    Rows that are repeated often enough to fill a task are pre-aggregated map-side.
    """

    def __init__(self, docs: DataFrame, batch_bytes: int = BATCH_BYTES):
        spark = docs.sparkSession
        text = null_to_empty("text")
        digest = unhex(substring(sha2(text, 256), 1, 32))
        texts = docs.select(
            col("doc_id").cast("long"), digest.alias("digest"), text.alias("text")
        )
        row_sizes, metrics = materialize_measured(
            texts.select(
                *_ROW_KEY,
                (octet_length("text").cast("long") + _BYTES_PER_ROW).alias("size"),
            ),
            size=F.sum("size"),
        )
        self.digests = row_sizes.drop("size")
        self.total_bytes = metrics["size"] or 0

        num_batches = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(self.total_bytes / batch_bytes),
        )
        self._tasks = max(
            get_shuffle_partitions(spark),
            min(num_batches // _BATCHES_PER_TASK, _MAX_OWN_TASKS),
        )
        skewed_keys, metrics = materialize_measured(
            _find_skewed_keys(
                row_sizes, max(batch_bytes, self.total_bytes / self._tasks)
            ),
            count=count("*"),
        )
        self._has_heavy_rows = metrics["count"] > 0
        texts = texts.withColumn("rows", lit(1))
        if self._has_heavy_rows:
            texts = _merge_skewed_rows(texts, skewed_keys)

        # Flag originals with marker rows that have no text. A join would shuffle the texts a second time.
        markers = self.digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        batched = union_all([texts, markers]).withColumn(
            "batch", pmod(xxhash64(*_ROW_KEY), lit(num_batches))
        )
        merged = self.grouped(batched, "batch", *_ROW_KEY).agg(
            F.max("text").alias("text"),
            F.sum("rows").alias("rows"),
            bool_or(isnull("text")).alias("original"),
        )
        self._texts = merged.groupBy("task", "batch")

    def grouped(self, rows: DataFrame, number: str, *keys: str) -> GroupedData:
        """Group `rows` by the integer column `number` and any `keys`, partitioning by `number` modulo the task count.

        Each task has only a few large groups, so hash partitioning would give some tasks three times the mean load.
        """
        with_task = rows.withColumn("task", (col(number) % self._tasks).cast("int"))
        return with_task.repartitionById(self._tasks, "task").groupBy(
            "task", number, *keys
        )

    def for_each_row(self, results: DataFrame) -> DataFrame:
        """Replicate each document's result by the count in its `rows` column, spreading skewed rows across tasks."""
        if self._has_heavy_rows:
            salted = results.withColumn("parts", ceil(sqrt("rows")))
            salted = salted.withColumn(
                "part", explode(sequence(lit(0), col("parts") - 1))
            )
            repartitioned = salted.repartition(self._tasks, xxhash64(*salted.columns))
            results = repartitioned.withColumn(
                "rows", expr("(rows + part) DIV parts")
            ).drop("parts", "part")
        copies = explode(array_repeat(lit(0), col("rows").cast("int")))
        return results.withColumn("copy", copies).drop("rows", "copy")

    def map_with(
        self,
        messages: DataFrame,
        map_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup the batches with `messages` on the `batch` column and call `map_fn` on each pair."""

        def process_batch(batch: pa.Table, batch_messages: pa.Table) -> pa.Table:
            return map_fn(_sort_batch(batch), batch_messages)

        cogrouped = self._texts.cogroup(self.grouped(messages, "batch"))
        return cogrouped.applyInArrow(process_batch, from_arrow_schema(schema))

    def map_with_counts(
        self,
        extract_fn: Callable[[pa.Table], Features],
        map_fn: Callable[[pa.Table, Features, np.ndarray], pa.Table],
        schema: pa.Schema,
        bytes_per_feature: float,
    ) -> DataFrame:
        """Call `map_fn(originals, features, counts)` on each batch, where `features` is `extract_fn(originals)`.

        `counts` holds each feature's frequency across all original texts. Equal hashes get equal counts. Hashes are
        truncated for the shuffle, so collisions inflate about one count in two thousand; no count is too low.
        """
        num_buckets = max(
            1, math.ceil(self.total_bytes / bytes_per_feature / _FEATURES_PER_BUCKET)
        )
        bucket_bits = (num_buckets - 1).bit_length()
        truncated_bits = np.uint64(32 - bucket_bits)
        relayed_bits = max(0, bucket_bits - _BUCKET_BITS_PER_HOP)

        def build_requests(batch: pa.Table) -> pa.Table:
            keys = (
                extract_fn(_filter_originals(_sort_batch(batch))).hashes
                >> truncated_bits
            )
            return _build_count_requests(
                batch["batch"][0], *np.unique(keys, return_counts=True), relayed_bits
            )

        def process_responses(batch: pa.Table, responses: pa.Table) -> pa.Table:
            originals = _filter_originals(batch)
            features = extract_fn(originals)
            _, key_indices = np.unique(
                features.hashes >> truncated_bits, return_inverse=True
            )
            return map_fn(originals, features, _extract_totals(responses)[key_indices])

        responses = self._answered(
            self._texts.applyInArrow(build_requests, _COUNT_REQUEST_SCHEMA),
            relayed_bits,
        )
        return self.map_with(
            responses.withColumnRenamed("sender", "batch"), process_responses, schema
        )

    def _answered(self, questions: DataFrame, relayed_bits: int) -> DataFrame:
        """Return the responses to count requests routed by all but the lowest `relayed_bits` of their bucket ids."""
        if not relayed_bits:
            return self.grouped(questions, "bucket").applyInArrow(
                _aggregate_count_requests, _COUNT_RESPONSE_SCHEMA
            )
        num_relays = 1 << relayed_bits
        remaining_bits = max(0, relayed_bits - _BUCKET_BITS_PER_HOP)

        def relay_requests(requests: pa.Table) -> pa.Table:
            merged = _MergedCounts(requests, np.uint64)
            return _build_count_requests(
                requests["relay"][0], merged.keys, merged.counts, remaining_bits
            )

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return _MergedCounts(requests, np.uint64).answers(
                _extract_totals(responses)
            )

        relay_id = col("bucket") * num_relays + pmod(
            xxhash64("sender"), lit(num_relays)
        )
        by_relay = self.grouped(questions.withColumn("relay", relay_id), "relay")
        responses = self._answered(
            by_relay.applyInArrow(relay_requests, _COUNT_REQUEST_SCHEMA), remaining_bits
        )
        return by_relay.cogroup(self.grouped(responses, "sender")).applyInArrow(
            relay_responses, _COUNT_RESPONSE_SCHEMA
        )


class _MergedCounts:
    """The distinct `keys` of several count requests and their summed `counts`."""

    def __init__(self, questions: pa.Table, key_dtype):
        keys, self._offsets = unpack_binary(questions["keys"], key_dtype)
        self.keys, self._slots = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(
            self._slots, unpack_binary(questions["counts"], np.uint32)[0]
        )
        self._addresses = questions.select(["bucket", "sender"])

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Build the response to each request from the total count of each distinct key."""
        return self._addresses.append_column(
            "counts", pack_binary(_clip_to_uint32(totals)[self._slots], self._offsets)
        )


def _find_skewed_keys(row_sizes: DataFrame, task_bytes: float) -> DataFrame:
    """Return the row keys whose duplicates alone exceed `task_bytes`. There are fewer such keys than tasks."""
    duplicate_sizes = row_sizes.groupBy(*_ROW_KEY).agg(
        (F.sum("size") - F.max("size")).alias("size")
    )
    return duplicate_sizes.where(col("size") > task_bytes).drop("size")


def _merge_skewed_rows(texts: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Aggregate the rows of each skewed key into one. Each task shuffles at most one row per skewed key."""
    skewed, unskewed = (
        lookup_join(texts, broadcast(skewed_keys), _ROW_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    return unskewed.unionByName(
        skewed.groupBy(*_ROW_KEY, "text").agg(F.sum("rows").alias("rows"))
    )


def _sort_batch(batch: pa.Table) -> pa.Table:
    return batch.sort_by([("doc_id", "ascending"), ("digest", "ascending")])


def _filter_originals(batch: pa.Table) -> pa.Table:
    return batch.filter(batch["original"])


def _clip_to_uint32(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)


def _build_count_requests(
    sender: pa.Scalar, keys: np.ndarray, counts: np.ndarray, relayed_bits: int
) -> pa.Table:
    """Split the ascending `keys` into one request per bucket. A key's bits above the lowest 32 are its bucket id."""
    buckets = (keys >> np.uint64(32 + relayed_bits)).astype(np.int64)
    starts = np.flatnonzero(is_run_start(buckets))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "bucket": buckets[starts],
            "sender": pa.repeat(sender, len(starts)),
            "keys": pack_binary(
                keys if relayed_bits else keys.astype(np.uint32), offsets
            ),
            "counts": pack_binary(_clip_to_uint32(counts), offsets),
        }
    )


def _aggregate_count_requests(questions: pa.Table) -> pa.Table:
    merged = _MergedCounts(questions, np.uint32)
    return merged.answers(merged.counts)


def _extract_totals(responses: pa.Table) -> np.ndarray:
    """Return the total count of each key that a sender requested, in ascending key order."""
    return unpack_binary(responses.sort_by("bucket")["counts"], np.uint32)[0]
