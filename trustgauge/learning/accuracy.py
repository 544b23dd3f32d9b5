"""Evaluate classifier accuracy against a majority-class baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from trustgauge.functions.columns import null_to_zero


def accuracy(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return one row with the example count, accuracy and majority-class share."""
    class_counts = df.groupBy(label_col).agg(
        count("*").alias("size"),
        count_if(col(prediction_col) == col(label_col)).alias("hits"),
    )
    return class_counts.agg(
        null_to_zero(F.sum("size")).alias("examples"),
        (F.sum("hits") / F.sum("size")).alias("accuracy"),
        (F.max("size") / F.sum("size")).alias("commonest_share"),
    )
