"""Predict which critical datasets will drop to the lowest alert-health score in the coming week.

The model is a logistic regression on a dataset's recent weekly activity. Training examples come from sliding the
lookback window back one week at a time, with the week after each window providing the label.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    floor,
    get,
    inline,
    lit,
    log1p,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    when,
)

from trustgauge.functions.columns import is_true
from trustgauge.functions.times import (
    DAY,
    MICROSECOND,
    to_utc,
    timestamp_or_now,
    intervals_between,
)
from trustgauge.operators.groups import union_all
from trustgauge.plans.marts import select_active_fields
from trustgauge.plans.metrics import ALERT_WINDOW, TOLERATED_ALERTS
from trustgauge.plans.staging import stage_alerts
from trustgauge.sources.payloads import union_named_feed_rows
from trustgauge.sources.tables import Feeds

_CLOSING_DAYS = 2
_COUNT_COLUMNS = ("alerts", "closing_alerts", "monitors", "listings")


@dataclass(frozen=True)
class Horizon:
    """The feature lookback in weeks, and the number of weeks before the cutoff that provide training labels."""

    lookback_weeks: int = 4
    training_weeks: int = 4

    def __post_init__(self) -> None:
        if self.lookback_weeks < 2 or self.training_weeks < 1:
            raise ValueError(
                "the model needs at least two weeks to look back on and one to train on"
            )


def compute_weekly_activity(
    feeds: Feeds, inventory: DataFrame, cutoff: datetime, horizon: Horizon = Horizon()
) -> DataFrame:
    """Return each active dataset with `weeks`, an array of its weekly row counts before `cutoff`, latest first."""
    week_count = horizon.lookback_weeks + horizon.training_weeks
    cutoff = to_utc(cutoff)
    window_end = timestamp_or_now(cutoff - MICROSECOND)
    history = feeds.where(
        col("ingested_at").between(
            timestamp_or_now(cutoff - week_count * ALERT_WINDOW), window_end
        )
    )
    feed = col("feed")
    days_back = intervals_between("ingested_at", window_end, DAY)
    weekly_counts = (
        union_all(
            [
                union_named_feed_rows(history),
                select_active_fields(inventory, "dataset_name"),
            ]
        )
        .where(col("dataset_name") != "")
        .groupBy("dataset_name", floor(days_back / 7).alias("week"))
        .agg(
            count_if(feed == "alerts").alias("alerts"),
            count_if((feed == "alerts") & (days_back % 7 < _CLOSING_DAYS)).alias(
                "closing_alerts"
            ),
            count_if(feed == "monitors").alias("monitors"),
            count_if(feed == "assets").alias("listings"),
        )
    )
    # Only inventory rows have a null week.
    week = col("week")
    by_week = map_from_entries(
        collect_list(when(week.isNotNull(), struct(week, struct(*_COUNT_COLUMNS))))
    )
    zero_counts = struct(*[lit(0).alias(col_name) for col_name in _COUNT_COLUMNS])
    weeks = transform(
        lit(list(range(week_count))),
        lambda lag: coalesce(col("by_week")[lag], zero_counts),
    )
    datasets = weekly_counts.groupBy("dataset_name").agg(
        bool_or(week.isNull()).alias("listed"), by_week.alias("by_week")
    )
    return datasets.where("listed").select("dataset_name", weeks.alias("weeks"))


def _is_noisy(alert_count: Column) -> Column:
    return alert_count > TOLERATED_ALERTS


def _build_features(weeks_back: Column | int, horizon: Horizon) -> list[Column]:
    """Build point-in-time features as of `weeks_back` weeks before the cutoff."""
    lookback_window = F.slice("weeks", weeks_back + 1, horizon.lookback_weeks)
    alerts = lookback_window["alerts"]
    totals = [
        aggregate(lookback_window[name], lit(0.0), lambda total, count: total + count)
        for name in ("alerts", "monitors", "listings")
    ]
    counts = [
        alerts[0],
        alerts[1],
        lookback_window["closing_alerts"][0],
        *totals,
        size(F.filter(alerts, _is_noisy)),
    ]
    return [log1p(count) for count in counts]


def _build_example(weeks_back: Column, horizon: Horizon) -> Column:
    label = _is_noisy(get("weeks.alerts", weeks_back - 1)).cast("double")
    return struct(
        array(*_build_features(weeks_back, horizon)).alias("features"),
        label.alias("label"),
    )


def train(activity: DataFrame, horizon: Horizon = Horizon()) -> LogisticRegressionModel:
    """Fit the model on the output of `compute_weekly_activity`, which only contains data before the cutoff."""
    week_offsets = sequence(lit(1), lit(horizon.training_weeks))
    examples = activity.select(
        inline(transform(week_offsets, lambda lag: _build_example(lag, horizon)))
    )
    training_df = examples.withColumn("features", array_to_vector("features"))
    return LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    ).fit(training_df)


def predict(
    model: LogisticRegressionModel, activity: DataFrame, horizon: Horizon = Horizon()
) -> DataFrame:
    """Predict each dataset's `risk` of exceeding the alert threshold in the week starting at the cutoff."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _build_features(0, horizon))
    )
    log_odds = model.intercept + sum(terms)
    return activity.select(
        "dataset_name", F.round(1 / (1 + exp(-log_odds)), 6).alias("risk")
    )


def with_outcome(
    predictions: DataFrame, alerts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add `went_noisy`, which is true if the dataset's alert count since the cutoff exceeds the threshold."""
    alert_counts = (
        stage_alerts(alerts.where(col("ingested_at") >= timestamp_or_now(cutoff)))
        .groupBy("dataset_name")
        .count()
    )
    went_noisy = is_true(_is_noisy(col("count")))
    return predictions.join(alert_counts, "dataset_name", "left").select(
        *predictions.columns, went_noisy.alias("went_noisy")
    )


def held_out_quality(outcomes: DataFrame) -> DataFrame:
    """Return one row of holdout evaluation metrics. ROC AUC is null unless both classes are present."""
    labelled_df = outcomes.withColumn("label", col("went_noisy").cast("double"))
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
        labelled_df
    )
    return labelled_df.agg(
        F.count("*").alias("datasets"),
        count_if("went_noisy").alias("went_noisy"),
        when(F.min("label") < F.max("label"), roc_auc).alias("area_under_roc"),
        avg((col("risk") - col("label")) ** 2).alias("brier_score"),
    )
