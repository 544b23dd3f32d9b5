"""Removal of lines shared by many documents, using a sharded perfect-hash index of document frequencies.

A line's key is its 128-bit hash after trimming ASCII whitespace and lowercasing A to Z. Spark computes the document
frequency of each distinct key, and each shard of keys becomes a `CountTable`. Most keys occur in a single document
and are omitted, since their absence implies their count.

An index within `max_broadcast_bytes` is broadcast, which avoids shuffling the documents. For a larger index, the keys
are shuffled to their shards instead. The text of a line is never a join key.
"""

from __future__ import annotations

import math
from collections.abc import Container, Iterable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    conv,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from trustgauge.functions.columns import generate_temp_column_names
from trustgauge.llm.arrays import (
    release_freed_memory,
    is_run_start,
    unpack_binary,
    iter_utf8_bytes,
)
from trustgauge.llm.perfect_hash import CountTable
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import materialize_measured

MAX_BROADCAST_BYTES = 64 << 20

_TEXTS_PER_BATCH = 1024
_SHARD_SCHEMA = "shard BIGINT, lanes BIGINT, " + ", ".join(
    f"{name} BINARY" for name in CountTable.ARRAYS
)
_CLEANED_TYPE = pa.struct(
    {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)


@dataclass(frozen=True)
class LineIndex:
    """A materialized index with one row per non-empty shard. Only counts of at least `least_count` are stored."""

    shards: DataFrame
    shard_count: int
    size_bytes: int
    least_count: int


def build_line_index(
    docs: DataFrame, min_count: int = 2, keys_per_shard: int = 500_000
) -> LineIndex:
    """Index the line keys that occur in at least `min_count` rows of `docs`. Blank lines have no key."""
    observation = Observation()
    counts = (
        docs.select(explode(_get_distinct_line_keys("text")).alias("key"))
        .groupBy("key")
        .count()
    )
    counts = counts.observe(observation, F.sum("count").alias("probes")).where(
        col("count") >= min_count
    )
    counts, metrics = materialize_measured(counts, keys=count("*"))
    shard_count = max(1, math.ceil(metrics["keys"] / keys_per_shard))
    avg_probes_per_shard = (
        observation.get["probes"] / shard_count if metrics["keys"] else 0
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        doc_counts = rows["count"].to_numpy()
        arrays = CountTable.build(
            unpack_binary(rows["key"], np.uint64)[0].reshape(-1, 2), doc_counts
        ).to_bytes()
        num_replicas = math.ceil(
            max(avg_probes_per_shard, doc_counts.sum()) / keys_per_shard
        )
        return pa.Table.from_pylist(
            [{"shard": rows["shard"][0].as_py(), "lanes": num_replicas, **arrays}]
        )

    by_shard = counts.withColumn("shard", _get_shard_id("key", shard_count)).groupBy(
        "shard"
    )
    size = sum(F.sum(length(name)) for name in CountTable.ARRAYS)
    shards, metrics = materialize_measured(
        by_shard.applyInArrow(build_shard, _SHARD_SCHEMA), size=size
    )
    return LineIndex(shards, shard_count, metrics["size"] or 0, min_count)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    counts_as: tuple[str, str] | None = None,
) -> DataFrame:
    """Remove the lines of `text` whose key occurs in at least `min_documents` documents.

    Counts come from `index`, which is built from `docs` by default. Lines are split on line feeds. `counts_as` names
    two output columns for the original and dropped line counts; all other columns are unchanged.

    Blank lines are always kept. A null text counts as one empty line and stays null, and a text with all lines removed
    becomes empty. Every row counts as a document, including duplicates. Empty input produces empty output.
    """
    index = index or build_line_index(docs, min(2, min_documents))
    if min_documents < max(1, index.least_count):
        raise ValueError(f"min_documents must be at least {max(1, index.least_count)}")
    cleaned_col, doc_key_col, common_keys_col = generate_temp_column_names(
        docs, "cleaned", "owner", "common"
    )
    if index.size_bytes <= max_broadcast_bytes:
        df = docs.withColumn(
            cleaned_col, _clean_with_broadcast_index("text", index, min_documents)
        )
    else:
        common_keys = _find_common_keys_by_shard(docs, index, min_documents).toDF(
            doc_key_col, common_keys_col
        )
        df = lookup_join(
            docs.withColumn(doc_key_col, _owner()), common_keys, [doc_key_col]
        )
        df = df.withColumn(
            cleaned_col, _clean_with_common_keys("text", common_keys_col)
        )
    outputs = {
        name: col(cleaned_col)[field.name]
        for name, field in zip(["text", *(counts_as or ())], _CLEANED_TYPE)
    }
    outputs["text"] = coalesce(outputs["text"], "text")
    return df.withColumns(outputs).drop(cleaned_col, doc_key_col, common_keys_col)


def _hash_lines(text: bytes) -> list[bytes | None]:
    return [
        xxhash.xxh3_128_digest(key) if (key := line.strip()) else None
        for line in text.lower().split(b"\n")
    ]


def _get_distinct_line_keys(text_col: str) -> Column:
    @arrow_udf("ARRAY<BINARY>")
    def distinct_line_keys(texts: pa.Array) -> pa.Array:
        release_freed_memory()
        return pa.array(
            [list(set(_hash_lines(text)) - {None}) for text in iter_utf8_bytes(texts)],
            pa.list_(pa.binary()),
        )

    return distinct_line_keys(text_col)


def _get_shard_id(key_col: str, shard_count: int) -> Column:
    """Compute the shard id from the first four bytes of the key."""
    return conv(F.hex(substring(key_col, 1, 4)), 16, 10).cast("long") % shard_count


def _remove_lines(
    text: bytes, keys: list[bytes | None], common_keys: Container[bytes]
) -> tuple[bytes | None, int, int]:
    """Remove common lines and return the `_CLEANED_TYPE` fields. Unchanged text is None to avoid serializing it."""
    retained = [
        line for line, key in zip(text.split(b"\n"), keys) if key not in common_keys
    ]
    return (
        b"\n".join(retained) if len(retained) < len(keys) else None,
        len(keys),
        len(keys) - len(retained),
    )


def _clean_with_broadcast_index(
    text_col: str, index: LineIndex, min_documents: int
) -> Column:
    sc = index.shards.sparkSession.sparkContext
    shard_count = index.shard_count
    broadcast_shards = sc.broadcast(
        {row["shard"]: row.asDict() for row in index.shards.collect()}
    )

    def find_common_keys(
        candidates: Iterable[bytes], tables: dict[int, CountTable]
    ) -> set[bytes]:
        keys = np.frombuffer(b"".join(candidates), np.uint64).reshape(-1, 2)
        shard_ids = keys.view(">u4")[:, 0] % shard_count
        order = np.argsort(shard_ids)
        common_keys = set()
        for indices in np.split(order, np.flatnonzero(is_run_start(shard_ids[order])))[
            1:
        ]:
            if table := tables.get(shard_ids[indices[0]]):
                common_keys.update(
                    key.tobytes()
                    for key in keys[
                        indices[table.probe(keys[indices]) >= min_documents]
                    ]
                )
        return common_keys

    @arrow_udf(from_arrow_type(_CLEANED_TYPE))
    def probe_lines(texts: pa.Array) -> pa.Array:
        release_freed_memory()
        tables = {
            shard_id: CountTable.from_bytes(arrays)
            for shard_id, arrays in broadcast_shards.value.items()
        }
        cleaned = []
        for batch in batched(iter_utf8_bytes(texts), _TEXTS_PER_BATCH):
            batch_keys = [_hash_lines(text) for text in batch]
            common_keys = find_common_keys(set().union(*batch_keys) - {None}, tables)
            cleaned.append(
                pa.array(
                    [
                        _remove_lines(text, keys, common_keys)
                        for text, keys in zip(batch, batch_keys)
                    ],
                    _CLEANED_TYPE,
                )
            )
        return pa.chunked_array(cleaned, _CLEANED_TYPE).combine_chunks()

    return probe_lines(text_col)


def _owner() -> Column:
    """Return the document join key for lookup results. Collisions only add common keys that a row doesn't contain."""
    return xxhash64("doc_id", "text")


def _find_common_keys_by_shard(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return the common line keys per document join key. Hot shards are salted and replicated to mitigate skew."""

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        keys = unpack_binary(probes["key"], np.uint64)[0].reshape(-1, 2)
        is_common = (
            CountTable.from_bytes(shard.to_pylist()[0]).probe(keys) >= min_documents
        )
        return probes.select(["owner", "key"]).filter(is_common)

    probes = docs.select(
        _owner().alias("owner"), explode(_get_distinct_line_keys("text")).alias("key")
    )
    probes = probes.withColumn("shard", _get_shard_id("key", index.shard_count))
    probes = lookup_join(
        probes,
        index.shards.select("shard", col("lanes").alias("width")),
        ["shard"],
        "inner",
    )
    salted = probes.select(
        "owner", "key", "shard", pmod("owner", "width").alias("lane")
    ).groupBy("shard", "lane")
    salt = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    # Both sides derive from the index, so re-alias one side to avoid ambiguous column references.
    replicas = index.shards.select(
        salt, *[col(name).alias(name) for name in ("shard", *CountTable.ARRAYS)]
    )
    matches = salted.cogroup(replicas.groupBy("shard", "lane")).applyInArrow(
        probe_shard, "owner BIGINT, key BINARY"
    )
    return matches.groupBy("owner").agg(collect_set("key"))


def _clean_with_common_keys(text_col: str, common_keys_col: str) -> Column:
    @arrow_udf(from_arrow_type(_CLEANED_TYPE))
    def drop_lines(texts: pa.Array, common_keys: pa.Array) -> pa.Array:
        release_freed_memory()
        pairs = zip(iter_utf8_bytes(texts), common_keys)
        return pa.array(
            [
                _remove_lines(text, _hash_lines(text), set(keys.as_py() or ()))
                for text, keys in pairs
            ],
            _CLEANED_TYPE,
        )

    return drop_lines(text_col, common_keys_col)
