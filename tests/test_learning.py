"""Tests for the ML models: performance on held-out data and absence of data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.support import (
    ago,
    assert_same_rows,
    column,
    expected,
    make_df,
    collect_as_dict,
    payload,
    report,
    write_tables,
)
from trustgauge.learning import alert_risk, domains, queries, severity
from trustgauge.learning.queries import CUTOFF
from trustgauge.sources.tables import read_feeds, read_table


def compute_gain_over_baseline(pairs):
    """Return the accuracy of (label, prediction) pairs minus the majority-class baseline accuracy."""
    majority_count = Counter(label for label, _ in pairs).most_common(1)[0][1]
    return (
        sum(label == prediction for label, prediction in pairs) - majority_count
    ) / len(pairs)


def test_alert_risk_ranks_noisy_datasets_first(
    spark, sample_tables, tmp_path, monkeypatch
):
    predictions_df = queries.predict_alert_risk(
        spark, sample_tables, store_location=str(tmp_path)
    )
    positive_scores, negative_scores = (
        np.array(column(predictions_df.where(condition), "risk"))
        for condition in ("went_noisy", "NOT went_noisy")
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2
    assert auc >= 0.7
    assert report(tmp_path, "held_out_quality")[0]["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )

    training_feeds = read_feeds(spark, sample_tables).where(f"ingested_at < '{CUTOFF}'")
    activity_df = alert_risk.compute_weekly_activity(
        training_feeds, read_table(spark, sample_tables, "dataset_inventory"), CUTOFF
    )
    for model in (
        LogisticRegressionModel.load(str(tmp_path / "model")),
        alert_risk.train(activity_df),
    ):
        recomputed_risks = collect_as_dict(
            alert_risk.predict(model, activity_df), "dataset_name", "risk"
        )
        assert recomputed_risks == pytest.approx(
            collect_as_dict(predictions_df, "dataset_name", "risk"), abs=1e-9
        )

    monkeypatch.delattr(alert_risk, "train")
    assert_same_rows(
        queries.predict_alert_risk(
            spark, sample_tables, saved_model=str(tmp_path / "model")
        ),
        predictions_df,
    )


def test_alert_risk_is_valid_probability_without_positive_training_labels(
    spark, awkward_tables
):
    predictions = collect_as_dict(
        queries.predict_alert_risk(spark, awkward_tables),
        "dataset_name",
        "risk",
        "went_noisy",
    )
    assert {name for name, (_, went_noisy) in predictions.items() if went_noisy} == {
        "a"
    }
    assert predictions.keys() == {"a", "été", "undated", "long gome", "a_older"}
    assert all(0 <= risk <= 1 for risk, _ in predictions.values())


def test_severity_model_beats_baseline_on_held_out_week(
    spark, sample_tables, tmp_path, monkeypatch
):
    predictions_df = queries.infer_alert_severity(
        spark, sample_tables, store_location=str(tmp_path)
    )
    gain = compute_gain_over_baseline(
        predictions_df.where("held_out")
        .select("known_severity", "predicted_severity")
        .collect()
    )
    [metrics] = report(tmp_path, "held_out_quality")
    assert gain >= 0.2 and gain == pytest.approx(
        metrics["accuracy"] - metrics["commonest_share"]
    )
    monkeypatch.delattr(severity, "train")
    assert_same_rows(
        queries.infer_alert_severity(
            spark, sample_tables, saved_model=str(tmp_path / "model")
        ),
        predictions_df,
    )


def test_severity_model_trains_only_on_rows_timestamped_before_cutoff(spark, tmp_path):
    alerts = [payload(ago(days=8), severity="HIGH", message="disk full")] * 3 + [
        payload(id=1, priority="P1")
    ]
    alerts += [
        payload(ingested_at, severity="low", message="disk full")
        for ingested_at in (CUTOFF, None)
    ] * 9
    predictions_df = queries.infer_alert_severity(
        spark, write_tables(tmp_path, alert_payloads=alerts)
    )
    assert (
        column(predictions_df.where("alert_id IS NULL"), "predicted_severity")
        == ["high"] * 21
    )
    assert (
        predictions_df.where("alert_id = '1'").first().predicted_severity
        in severity.SEVERITIES
    )
    assert predictions_df.where("held_out").count() == 9


def test_domain_suggestions_beat_baseline(spark, sample_tables, tmp_path):
    suggestions_df = queries.suggest_dataset_domain(spark, sample_tables, str(tmp_path))
    gain = compute_gain_over_baseline(
        suggestions_df.select("known_domain", "suggested_domain").dropna().collect()
    )
    [metrics] = report(tmp_path, "held_out_quality")
    assert gain >= 0.25 and gain == pytest.approx(
        metrics["accuracy"] - metrics["commonest_share"]
    )
    names = {row["dataset_name"] for row in expected(sample_tables, "stage_assets")} - {
        None,
        "",
    }
    assert column(suggestions_df, "dataset_name") == sorted(names)
    assert set(column(suggestions_df, "suggested_domain")) <= set(
        column(suggestions_df, "known_domain")
    ) - {None}
    assert all(
        0 <= confidence <= 1 for confidence in column(suggestions_df, "confidence")
    )


def test_dataset_label_does_not_leak_into_its_own_suggestion(spark):
    known_domains = {
        "invoice_a": "finance",
        "invoice_b": " Finance",
        "truck_a": "fleet",
        "truck_b": "fleet",
    }
    assets_df = make_df(
        spark, [payload(name=name) for name in [*known_domains, "invoice_c"]]
    )

    def get_suggestion(label):
        entries = [
            payload(dataset_name=n, domain_name=d)
            for n, d in (known_domains | {"invoice_c": label}).items()
        ]
        return (
            domains.suggest_domains(assets_df, make_df(spark, entries))
            .where("dataset_name = 'invoice_c'")
            .first()[2:]
        )

    assert (
        get_suggestion("fleet")
        == get_suggestion("one of a kind")
        == get_suggestion(None)
    )
    assert get_suggestion(None)[0] == "finance"


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_clusters_are_compact_ordered_and_deterministic(
    spark, request, tables, tmp_path
):
    tables_dir = request.getfixturevalue(tables)
    scores = defaultdict(dict)
    for row in expected(tables_dir, "metric_scores"):
        scores[row["dataset_id"], row["dataset_name"], row["domain_name"]][
            row["metric_id"]
        ] = row["metric_score"]
    rows = queries.cluster_governance_profiles(
        spark, tables_dir, store_location=str(tmp_path)
    ).collect()
    assert Counter(row[:3] for row in rows) == Counter(scores.keys())
    points = np.array(
        [[score for _, score in sorted(scores[row[:3]].items())] for row in rows]
    )
    labels = np.array([row.cluster_id for row in rows])

    assert set(labels) == set(range(min(6, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in sorted(set(labels))]
    )
    distances = np.linalg.norm(points - centroids[labels], axis=1)
    assert [row.centre_distance for row in rows] == pytest.approx(distances)
    assert (distances**2).sum() <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    assert (np.diff(centroids.mean(axis=1)) >= 0).all()
    assert {
        row["cluster_id"]: row["dataset_count"] for row in report(tmp_path, "clusters")
    } == Counter(labels)
    assert_same_rows(
        queries.cluster_governance_profiles(spark, tables_dir).collect(), rows
    )
