"""Weighted means and Green/Yellow/Red score bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from trustgauge.functions.columns import ColumnOrName, as_column

GREEN_THRESHOLD = 90
YELLOW_THRESHOLD = 75


def score_band(
    score: ColumnOrName,
    green_threshold: float = GREEN_THRESHOLD,
    yellow_threshold: float = YELLOW_THRESHOLD,
) -> Column:
    """Classify an unrounded score as Green, Yellow or Red. A null score is Red."""
    score = as_column(score)
    return (
        when(score >= green_threshold, "Green")
        .when(score >= yellow_threshold, "Yellow")
        .otherwise("Red")
    )


def weighted_mean(score: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return a weighted mean aggregate, or null if the weights sum to zero. Weights of null scores still count."""
    return try_divide(F.sum(as_column(score) * as_column(weight)), F.sum(weight))
