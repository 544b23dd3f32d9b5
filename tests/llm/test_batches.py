"""Tests for corpus-wide feature counts, with direct and relayed lookups."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import documents, generate_words, prose
from tests.support import column, get_final_plan, records, count_shuffled_rows
from trustgauge.llm import batches
from trustgauge.llm.arrays import iter_utf8_bytes
from trustgauge.llm.jaccard_join import near_duplicate_groups
from trustgauge.llm.repeated_passages import remove_repeated_passages
from trustgauge.llm.shingles import build_shingle_sets
from trustgauge.runtime import materialize

COUNTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "count": pa.int64()})


@pytest.mark.parametrize(
    "bits_per_hop", [13, 2], ids=["direct", "two levels of relays"]
)
def test_counts_features_across_distinct_texts(spark, monkeypatch, bits_per_hop):
    monkeypatch.setattr(batches, "_FEATURES_PER_BUCKET", 200)
    monkeypatch.setattr(batches, "_BUCKET_BITS_PER_HOP", bits_per_hop)
    rng = random.Random(19)
    texts = [" ".join(["everywhere", *generate_words(rng, 20)]) for _ in range(200)]
    doc_frequencies = Counter(word for text in texts for word in set(text.split()))

    docs = materialize(documents(spark, [*texts, *texts[:50], None]))
    counts_df = batches.TextBatches(docs, batch_bytes=2000).map_with_counts(
        lambda batch: build_shingle_sets(list(iter_utf8_bytes(batch["text"])), 1),
        lambda batch, words, counts: pa.table(
            [batch["doc_id"].take(words.owners), counts], schema=COUNTS_SCHEMA
        ),
        COUNTS_SCHEMA,
        bytes_per_feature=6,
    )
    actual = Counter((row["doc_id"], row["count"]) for row in records(counts_df))
    assert actual == Counter(
        (doc_id, doc_frequencies[word])
        for doc_id, text in enumerate(texts)
        for word in set(text.split())
    )
    assert get_final_plan(counts_df).count("pass_back") == (
        0 if bits_per_hop == 13 else 2
    )
    assert (
        count_shuffled_rows(counts_df, "text") == 251 + 201
    ), "each text and the mark of each original, once"


def make_skewed_docs(spark, num_copies):
    """Create 40 documents, repeating the rows with ID 7 and a null ID `num_copies` times each."""
    rng = random.Random(21)
    passage = prose(rng, 60)
    rows = [
        (doc_id, prose(rng, rng.choice([2, 40])) + passage)
        for doc_id in [*range(39), None]
    ]
    return materialize(
        documents(
            spark,
            [
                row
                for row in rows
                for _ in range(num_copies if row[0] in (7, None) else 1)
            ],
        )
    )


def test_skewed_rows_are_aggregated_before_shuffle_and_redistributed(spark):
    text_batches = batches.TextBatches(make_skewed_docs(spark, 1003), batch_bytes=2000)
    schema = pa.schema({"doc_id": pa.int64(), "rows": pa.int64()})
    row_counts_df = text_batches.map_with(
        spark.range(0).toDF("batch"),
        lambda batch, _: batch.select(schema.names),
        schema,
    )
    assert (
        sorted(row["rows"] for row in records(row_counts_df)) == [1] * 38 + [1003] * 2
    )
    assert (
        count_shuffled_rows(row_counts_df, "text") <= 40 + 40 + 2 * 3
    ), "texts, marks, and two heavy rows from each of three tasks"

    rows_per_task = Counter(
        column(
            text_batches.for_each_row(row_counts_df).select(
                spark_partition_id().alias("task")
            ),
            "task",
        )
    )
    assert rows_per_task.total() == 38 + 2 * 1003 and max(rows_per_task.values()) < 600


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeated_passages])
def test_skewed_duplicates_match_single_row_result(spark, operator):
    baseline_rows, skewed_rows = (
        operator(make_skewed_docs(spark, copies), batch_bytes=2000).collect()
        for copies in (1, 1003)
    )
    assert Counter(map(repr, skewed_rows)) == {
        repr(row): 1003 if row["doc_id"] in (7, None) else 1 for row in baseline_rows
    }
