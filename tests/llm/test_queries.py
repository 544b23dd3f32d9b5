"""Test the named queries on the sample corpus and the pipeline on a synthetic corpus with known cases."""

import random
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_labelled_texts,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_common_lines import reference_line_dedup
from tests.llm.test_jaccard_join import reference_duplicate_groups
from tests.llm.test_personal_data import reference_pii_spans
from tests.llm.test_quality import reference_text_statistics
from tests.llm.test_repeated_passages import reference_passage_dedup
from tests.llm.test_tokens import reference_token_ids
from tests.support import (
    make_arrow_table,
    column,
    collect_as_dict,
    records,
    read_stored_rows,
)
from trustgauge.llm import queries
from trustgauge.llm.__main__ import main
from trustgauge.llm.corpus import read_documents
from trustgauge.runtime import materialize


@pytest.fixture(scope="module")
def texts(small_tables):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_stored_rows(small_tables, "documents")
        )
    )


def digest(text):
    return sha256(
        text if isinstance(text, bytes) else (text or "").encode()
    ).hexdigest()


def compute_holdout_accuracy(tables_dir, predictions):
    holdout_rows = [
        row
        for row in read_stored_rows(tables_dir, "labels")
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    ]
    return np.mean(
        [
            predictions[row["doc_id"]] == row["quality"]
            for row in holdout_rows
            if row["doc_id"] in predictions
        ]
    )


def test_personal_data(spark, small_tables, texts):
    actual = collect_as_dict(
        queries.personal_data(spark, small_tables),
        "doc_id",
        "n_email",
        "base_sha256",
        "spans",
    )
    for doc_id, text in texts.items():
        base_spans = [":".join(map(str, span)) for span in reference_pii_spans(text)]
        assert actual[doc_id][:2] == (
            sum(span.startswith("email") for span in base_spans),
            digest(",".join(base_spans)),
        )
        assert set(base_spans) <= set(actual[doc_id][2].split(","))


def test_compression_quality(spark, sample_tables):
    holdout_df = queries.compression_quality(spark, sample_tables).where("held_out")
    assert (
        compute_holdout_accuracy(
            sample_tables, collect_as_dict(holdout_df, "doc_id", "predicted")
        )
        >= 0.95
    )


def test_quality_rules(spark, sample_tables):
    actual = {
        row["doc_id"]: row
        for row in records(queries.quality_rules(spark, sample_tables))
    }
    for row in read_stored_rows(sample_tables, "documents"):
        expected = reference_text_statistics(row["text"])
        assert all(
            actual[row["doc_id"]][name] == expected[name]
            for name in expected.keys() - {"n_distinct_words"}
        )
    predictions = {
        doc_id: row["kept"] for doc_id, row in actual.items() if not row["base_failed"]
    }
    assert compute_holdout_accuracy(sample_tables, predictions) >= 0.95


def test_near_duplicates(spark, small_tables, texts):
    result_df = queries.near_duplicates(spark, small_tables)
    assert collect_as_dict(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == reference_duplicate_groups(texts)


def test_token_counts_and_packed_sequences(spark, small_tables, texts):
    ids = dict(zip(texts, reference_token_ids(texts.values())))
    assert collect_as_dict(
        queries.token_counts(spark, small_tables),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    ) == {
        doc_id: (len(text.encode()), len(ids[doc_id]), len(ids[doc_id]) > 2048)
        for doc_id, text in texts.items()
    }
    for chunk in records(queries.packed_sequences(spark, small_tables)):
        expected_ids = [*ids[chunk["doc_id"]], 1][chunk["start"] :][: chunk["length"]]
        assert chunk["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4"))


def test_source_mix(spark, small_tables, texts):
    actual = collect_as_dict(
        queries.source_mix(spark, small_tables), "doc_id", "size", "taken"
    )
    assert all(
        size == len(split_words(texts[doc_id])) and sampled <= 2 * size
        for doc_id, (size, sampled) in actual.items()
    )
    total_words, sampled_words = map(sum, zip(*actual.values()))
    assert sampled_words == pytest.approx(1.5 * total_words, rel=0.02)


def test_repeated_passages(spark, small_tables, texts):
    actual = collect_as_dict(
        queries.repeated_passages(spark, small_tables),
        "doc_id",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    for (doc_id, text), (spans, deduped_bytes) in zip(
        texts.items(), reference_passage_dedup(texts.values(), 100)
    ):
        assert actual[doc_id] == (
            len(text.encode()) - len(deduped_bytes),
            len(spans),
            digest(deduped_bytes),
        )


def test_common_lines_cli(spark, small_tables, texts, tmp_path):
    main(["common_lines", "--tables", small_tables, "--output", f"{tmp_path}/lines"])
    actual = collect_as_dict(
        spark.read.parquet(f"{tmp_path}/lines"),
        "doc_id",
        "kept_sha256",
        "n_lines",
        "n_dropped",
    )
    expected = [
        (digest(deduped), n_lines, n_dropped)
        for deduped, n_lines, n_dropped in reference_line_dedup(texts.values())
    ]
    assert actual == dict(zip(texts, expected))


def write_corpus(tables_dir, texts, labels):
    rows = [
        {"doc_id": n, "text": text, "source": [None, "a", "b"][n % 3]}
        for n, text in enumerate(texts)
    ]
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), tables_dir / "documents.parquet"
    )
    rows = [
        {"doc_id": doc_id, "quality": quality} for doc_id, quality in enumerate(labels)
    ]
    pq.write_table(make_arrow_table(rows, LABELS_SCHEMA), tables_dir / "labels.parquet")
    return str(tables_dir)


def test_pipeline_applies_each_stage(spark, tmp_path):
    texts, labels = map(list, zip(*generate_labelled_texts(300)))
    high_quality_ids = [doc_id for doc_id, quality in enumerate(labels) if quality]
    for doc_id in random.Random(18).sample(high_quality_ids, 30):
        texts[doc_id] += "\nthe same footer"
    duplicates = {
        300: texts[high_quality_ids[0]],
        301: "ra " + texts[high_quality_ids[1]],
    }
    tables_dir = write_corpus(
        tmp_path, [*texts, *duplicates.values(), *EDGE_CASE_TEXTS], labels
    )

    results = [with_conflicting_columns(read_documents(spark, tables_dir))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], tables_dir)))
    docs_df, filtered_df, cleaned_df, deduped_df, mixed_df, packed_df = results
    assert (
        filtered_df.columns
        == cleaned_df.columns
        == deduped_df.columns
        == mixed_df.columns
        == docs_df.columns
    )

    assert column(filtered_df.where("doc_id < 302"), "doc_id") == [
        *high_quality_ids,
        *duplicates,
    ]
    assert column(cleaned_df, "doc_id") == column(filtered_df, "doc_id")
    assert cleaned_df.where("text LIKE '%footer%' OR n_chars != length(text)").isEmpty()
    assert column(deduped_df.where("doc_id < 302"), "doc_id") == high_quality_ids
    words_before, words_after = (
        sum(len(split_words(text)) for text in column(df, "text"))
        for df in (deduped_df, mixed_df)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    assert Counter(column(packed_df.where("start = 0"), "doc_id")) == Counter(
        column(mixed_df, "doc_id")
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).count() == 0
