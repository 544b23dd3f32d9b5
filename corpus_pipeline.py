"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns. Handling of null, empty and duplicate rows
is defined by the operator that each stage calls. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from trustgauge.llm.common_lines import drop_common_lines
from trustgauge.llm.compression_quality import fit_compression_classifier
from trustgauge.llm.corpus import read_documents, read_training_labels
from trustgauge.llm.jaccard_join import drop_near_duplicates
from trustgauge.llm.mixing import plan_standard_mix
from trustgauge.llm.packing import pack_documents
from trustgauge.runtime import build_session, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`."""
    return fit_compression_classifier(
        docs, read_training_labels(spark, sf_dir)
    ).accepted(docs)


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents and recompute `n_chars`. No documents are dropped."""
    cleaned_df = drop_common_lines(docs)
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest doc_id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep the same doc_id."""
    return plan_standard_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per chunk with its token IDs."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_common_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    # The packing stage materializes its own output.
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)
