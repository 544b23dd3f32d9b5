"""Named queries that run the models on a folder of input tables.

Each query writes a report, and its trained model where applicable, under `store_location`, which should be a new
folder and defaults to a scratch location. If `saved_model` is given, the query scores with it and skips training.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession

from trustgauge.learning import alert_risk, clusters, domains, severity
from trustgauge.plans.metrics import ALERT_WINDOW
from trustgauge.plans.queries import quality_360
from trustgauge.runtime import materialize, scratch_location
from trustgauge.sinks.reports import write_report
from trustgauge.sources.tables import (
    REPORT_TIME,
    create_empty_df,
    read_feeds,
    read_table,
)

CUTOFF = REPORT_TIME - ALERT_WINDOW


def predict_alert_risk(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = CUTOFF,
    store_location: str | None = None,
    saved_model: str | None = None,
    lookback_weeks: int = alert_risk.Horizon.lookback_weeks,
    training_weeks: int = alert_risk.Horizon.training_weeks,
) -> DataFrame:
    """Return each critical dataset's predicted alert risk for the week starting at `cutoff`, and the actual outcome.

    The model is trained on one example per dataset for each of the last `training_weeks`, with features from the
    preceding `lookback_weeks`. Together they bound how much log history is read. When using a saved model, pass the
    `lookback_weeks` it was trained with.
    """
    store_location = store_location or scratch_location(spark, "alert-risk")
    feeds = read_feeds(spark, folder)
    inventory = read_table(spark, folder, "dataset_inventory")
    horizon = alert_risk.Horizon(lookback_weeks, training_weeks)
    activity = materialize(
        alert_risk.compute_weekly_activity(feeds, inventory, cutoff, horizon)
    )
    if activity.isEmpty():
        return create_empty_df(
            spark, "dataset_name STRING, risk DOUBLE, went_noisy BOOLEAN"
        )
    if saved_model:
        model = LogisticRegressionModel.load(saved_model)
    else:
        model = alert_risk.train(activity, horizon)
        model.save(f"{store_location}/model")
    outcomes = materialize(
        alert_risk.with_outcome(
            alert_risk.predict(model, activity, horizon), feeds.alerts, cutoff
        )
    )
    write_report(
        alert_risk.held_out_quality(outcomes), store_location, "held_out_quality"
    )
    return outcomes


def infer_alert_severity(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = CUTOFF,
    store_location: str | None = None,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict every alert's severity using a model trained on the labelled alerts before `cutoff`."""
    store_location = store_location or scratch_location(spark, "severity")
    examples = materialize(
        severity.build_alert_examples(
            read_table(spark, folder, "alert_payloads"), cutoff
        )
    )
    if saved_model:
        model = NaiveBayesModel.load(saved_model)
    else:
        model = severity.train(examples)
        model.save(f"{store_location}/model")
    predictions = materialize(severity.predict(model, examples))
    write_report(
        severity.held_out_quality(predictions), store_location, "held_out_quality"
    )
    return predictions


def suggest_dataset_domain(
    spark: SparkSession, folder: str, store_location: str | None = None
) -> DataFrame:
    """Suggest each catalog dataset's business domain, to classify unlabelled datasets and review existing labels."""
    assets, inventory = (
        read_table(spark, folder, name)
        for name in ("asset_payloads", "dataset_inventory")
    )
    suggestions = materialize(domains.suggest_domains(assets, inventory))
    store_location = store_location or scratch_location(spark, "domains")
    write_report(
        domains.held_out_quality(suggestions), store_location, "held_out_quality"
    )
    return suggestions


def cluster_governance_profiles(
    spark: SparkSession,
    folder: str,
    as_of: datetime = REPORT_TIME,
    seed: int = 0,
    store_location: str | None = None,
) -> DataFrame:
    """Group critical datasets into six clusters with similar governance gaps, numbered by ascending mean score."""
    clustered_df = clusters.cluster_profiles(
        quality_360(spark, folder, as_of), seed=seed
    )
    store_location = store_location or scratch_location(spark, "clusters")
    write_report(clusters.describe_clusters(clustered_df), store_location, "clusters")
    return clustered_df.drop("profile")
