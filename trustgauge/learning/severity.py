"""Severity classification for alerts without a valid severity, based on their message and measured deviation.

Naive Bayes trains without iterating, and the model size is fixed by the hashed feature space.
Monitors repeat the same few messages, so each distinct input is tokenized and scored only once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    lit,
    log2,
    lower,
    regexp_extract_all,
    when,
)

from trustgauge.functions.columns import is_true
from trustgauge.functions.times import timestamp_or_now
from trustgauge.learning.accuracy import accuracy
from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.sources.payloads import ALERT_LAYOUT

SEVERITIES = ("low", "medium", "high", "critical")

_INPUT_COLUMNS = ("message", "deviation_class")
_FEATURE_COUNT = 2**15
_BUCKETS_PER_DOUBLING = 3


def build_alert_examples(alerts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each parseable alert row with its model inputs, `known_severity` and `held_out` flag."""
    severity = lower("severity")
    is_labelled = severity.isin(*SEVERITIES)
    return (
        ALERT_LAYOUT.extract(alerts, "alert_id", "severity", "message", "deviation")
        .where(col("record").isNotNull())
        .select(
            "ingested_at",
            "alert_id",
            when(is_labelled, severity).alias("known_severity"),
            is_true(
                is_labelled & (col("ingested_at") >= timestamp_or_now(cutoff))
            ).alias("held_out"),
            "message",
            floor(log2(F.abs("deviation")) * _BUCKETS_PER_DOUBLING).alias(
                "deviation_class"
            ),
        )
    )


def _with_features(inputs: DataFrame) -> DataFrame:
    words = coalesce(
        array_distinct(regexp_extract_all(lower("message"), lit(r"\p{L}+"), 0)), array()
    )
    deviation_term = concat(
        lit("deviation "), coalesce(col("deviation_class").cast("string"), lit("none"))
    )
    tokenized = inputs.withColumn("terms", array_append(words, deviation_term))
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_FEATURE_COUNT
    ).transform(tokenized)


def train(examples: DataFrame) -> NaiveBayesModel:
    """Fit the model on labelled examples that have an ingestion timestamp and aren't held out."""
    label = array_position(lit(list(SEVERITIES)), col("known_severity")) - 1
    training = examples.dropna(subset=["known_severity", "ingested_at"]).where(
        ~col("held_out")
    )
    weighted = training.groupBy(*_INPUT_COLUMNS, label.alias("label")).agg(
        count("*").alias("copies")
    )
    # One empty example per class smooths the prior and keeps label indices aligned if a class never occurs.
    prior = (
        examples.sparkSession.range(len(SEVERITIES), numPartitions=1)
        .toDF("label")
        .withColumn("copies", lit(1))
    )
    return NaiveBayes(smoothing=0.01, weightCol="copies").fit(
        _with_features(union_all([weighted, prior]))
    )


def predict(model: NaiveBayesModel, examples: DataFrame) -> DataFrame:
    """Return every example with its `predicted_severity`."""
    scored = model.transform(
        _with_features(examples.select(*_INPUT_COLUMNS).distinct())
    )
    predicted = get(lit(list(SEVERITIES)), col("prediction").cast("int"))
    return lookup_join(
        examples,
        scored.select(*_INPUT_COLUMNS, predicted.alias("predicted_severity")),
        _INPUT_COLUMNS,
    ).select(
        "ingested_at", "alert_id", "known_severity", "predicted_severity", "held_out"
    )


def held_out_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out accuracy and the majority-class baseline."""
    return accuracy(
        predictions.where("held_out"), "known_severity", "predicted_severity"
    )
