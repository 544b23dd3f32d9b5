"""Named queries. Each applies one operator to a folder's full `documents` table and returns per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from trustgauge.llm.common_lines import drop_common_lines
from trustgauge.llm.compression_quality import (
    ACCEPTANCE_THRESHOLD,
    fit_compression_classifier,
)
from trustgauge.llm.corpus import (
    is_held_out,
    null_to_empty,
    read_documents,
    read_training_labels,
)
from trustgauge.llm.jaccard_join import near_duplicate_groups
from trustgauge.llm.mixing import plan_standard_mix
from trustgauge.llm.packing import PackingConfig, pack_documents
from trustgauge.llm.personal_data import find_personal_data
from trustgauge.llm.quality_rules import apply_quality_rules, fit_quality_rules
from trustgauge.llm.repeated_passages import remove_repeated_passages
from trustgauge.llm.span_labelers import SPAN_KINDS
from trustgauge.llm.token_counts import with_token_counts


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *[count_spans(base_spans, kind.name) for kind in SPAN_KINDS if kind.base],
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = read_documents(spark, folder)
    classifier = fit_compression_classifier(docs, read_training_labels(spark, folder))
    scores = docs.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        classifier.score().alias("score"),
    )
    return scores.withColumn(
        "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, whether it passes the fixed and learned rules, and which rule matched."""
    docs = read_documents(spark, folder)
    evaluated_df = apply_quality_rules(
        docs, fit_quality_rules(docs, read_training_labels(spark, folder))
    )
    counts = [
        f"statistics.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    return evaluated_df.select("doc_id", *counts, "base_failed", "kept", "rule")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the group's minimum doc_id."""
    return near_duplicate_groups(read_documents(spark, folder))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    return with_token_counts(read_documents(spark, folder), tokenizer_path).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > PackingConfig.sequence_length).alias("over_limit"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to the standard mix, with its source's size and target."""
    docs = read_documents(spark, folder)
    mix_df = plan_standard_mix(docs).with_copies(docs).select("doc_id", "mix.*")
    sampled_words = col("size") * col("copies")
    return mix_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = pack_documents(read_documents(spark, folder), tokenizer_path)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document duplicates an earlier passage, with a digest of the remaining bytes."""
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many of each document's lines occur in at least ten documents, with a digest of the other lines."""
    cleaned = drop_common_lines(
        read_documents(spark, folder), counts_as=("n_lines", "n_dropped")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )
