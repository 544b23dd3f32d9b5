"""Tests for line deduplication and its underlying perfect hash table."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import column, collect_as_dict, get_physical_plan
from trustgauge.llm.common_lines import (
    MAX_BROADCAST_BYTES,
    build_line_index,
    drop_common_lines,
)
from trustgauge.llm.perfect_hash import CountTable


def reference_line_dedup(texts, min_documents=10):
    """Yield (cleaned text, total line count, dropped line count) for each text."""

    def normalize_line(line):
        return line.encode().strip().lower()

    doc_frequencies = Counter(
        key
        for text in texts
        for key in set(map(normalize_line, (text or "").split("\n")))
        if key
    )
    for text in texts:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_frequencies[normalize_line(line)] < min_documents
        ]
        yield text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys, absent_keys = np.random.default_rng(12).integers(
        0, 2**64, (2, size, 2), np.uint64
    )
    table = CountTable.from_bytes(
        CountTable.build(keys, np.arange(size) + 1).to_bytes()
    )
    assert sorted(table.slots(keys)) == list(range(size))
    assert (table.probe(keys) == np.arange(size) + 1).all() and not table.probe(
        absent_keys
    ).any()
    assert 8 * table.bits.nbytes <= 4 * size + 64


@pytest.mark.parametrize(
    "max_broadcast_bytes",
    [MAX_BROADCAST_BYTES, 0],
    ids=["local probes", "routed probes"],
)
def test_line_dedup_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(13)
    line_pool = [f"line {i}" for i in range(120)] + [
        "",
        " ",
        "É",
        "é",
        "footer",
        " FOOTER\r",
        "footer\u00a0",
    ] * 4
    texts = [
        "\n".join([*rng.choices(line_pool, k=rng.randint(0, 9)), f"own {i}"])
        for i in range(300)
    ]
    texts += (
        ["ten"] * 10
        + ["nine\nnine"] * 9
        + EDGE_CASE_TEXTS
        + ["\n".join(line_pool * 300)]
    )
    docs = with_conflicting_columns(documents(spark, texts))
    index = build_line_index(docs, keys_per_shard=30)
    cleaned_df = drop_common_lines(
        docs, 10, index, max_broadcast_bytes, counts_as=("lines", "dropped")
    )
    assert index.shard_count > 3 and cleaned_df.columns == [
        *docs.columns,
        "lines",
        "dropped",
    ]
    assert collect_as_dict(cleaned_df, "doc_id", "text", "lines", "dropped") == dict(
        enumerate(reference_line_dedup(texts))
    )
    assert ("Join" in get_physical_plan(cleaned_df)) == (max_broadcast_bytes == 0)


def test_duplicate_rows_and_null_ids_count_as_documents(spark):
    docs = documents(spark, [(1, "same\na"), (1, "same\na"), (None, "same\nb")])
    assert column(drop_common_lines(docs, min_documents=3), "text") == ["a", "a", "b"]


def test_handles_no_common_lines_and_empty_input(spark):
    assert column(drop_common_lines(documents(spark, ["a", None])), "text") == [
        None,
        "a",
    ]
    assert drop_common_lines(documents(spark, [])).count() == 0
