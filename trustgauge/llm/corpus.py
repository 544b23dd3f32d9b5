"""Readers for a corpus and its labels, and column expressions shared by the operators.

Documents have a `doc_id` and a `text`; labels have a `doc_id` and a `quality` of 1 (good) or 0 (bad).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    xxhash64,
)

from trustgauge.functions.columns import ColumnOrName
from trustgauge.sources.tables import repartition_if_unsplittable, table_location

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NUM_FOLDS = 5


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the `documents` table. A single file too small for Spark to split is repartitioned across the cores."""
    location = table_location(tables_dir, "documents")
    return repartition_if_unsplittable(spark.read.parquet(location), location, "doc_id")


def read_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the training split of the `labels` table."""
    return spark.read.parquet(table_location(tables_dir, "labels")).where(
        ~is_held_out("doc_id")
    )


def is_held_out(doc_id_col: str) -> Column:
    """Return whether a document is in the 20% holdout set reserved for measuring accuracy."""
    return crc32(col(doc_id_col).cast("string")) % _NUM_FOLDS == 0


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents by id hash, returning `doc_id`, `good` and `text`.

    Labels that are null, match no document or conflict with each other are ignored.
    """
    is_good = col("quality") == 1
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(bool_and(is_good).alias("good"), bool_or(is_good).alias("ever_good"))
        .where(col("good") == col("ever_good"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "good").agg(
        F.max(null_to_empty("text")).alias("text")
    )


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def words(text: ColumnOrName) -> Column:
    """Tokenize a text into words, preserving order. A null text produces an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)
