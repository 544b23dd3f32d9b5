"""Tests for dataset and domain scores against hand-computed values, and for their query plans."""

from dataclasses import asdict
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pytest

from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    column,
    expected,
    feeds,
    get_final_plan,
    make_df,
    collect_as_dict,
    payload,
    report,
    count_shuffled_rows,
    write_tables,
)
from trustgauge.plans import marts, staging
from trustgauge.plans import queries as plans
from trustgauge.plans.metrics import BUILT_IN_METRICS
from trustgauge.quality import configured, deploy, evidence, history
from trustgauge.quality import queries as quality
from trustgauge.runtime import session_settings
from trustgauge.sources.files import parse_definition_files, read_files
from trustgauge.sources.tables import read_feeds

EXAMPLES = Path(__file__).parents[1] / "examples"

# Dataset name -> (monitor count, alert count, catalog metadata, (expected score, expected band))
CASES = {
    "best": (
        1,
        0,
        dict(endorsed=True, owner="o", steward="s", lineage_present=True),
        (100, "Green"),
    ),
    "just green": (1, 0, dict(endorsed=True, owner="o", steward="s"), (90, "Green")),
    "one contact": (2, 1, dict(endorsed=True, owner=""), (81, "Yellow")),
    "just yellow": (1, 3, dict(owner="o", steward="s"), (75, "Yellow")),
    "just red": (1, 0, dict(has_lineage="yes"), (74, "Red")),
    "no evidence": (0, 0, None, (44, "Red")),
    "worst": (0, 4, None, (36, "Red")),
}


@pytest.fixture(scope="module")
def logs(spark):
    return feeds(
        spark,
        [payload(table=name) for name, case in CASES.items() for _ in range(case[0])],
        [payload(dataset=name) for name, case in CASES.items() for _ in range(case[1])],
        [payload(name=name, **case[2]) for name, case in CASES.items() if case[2]],
    )


@pytest.fixture(scope="module")
def inventory(spark):
    return make_df(
        spark, [payload(dataset_name=name, domain_name="all") for name in CASES]
    )


@pytest.fixture(scope="module")
def profiles(logs, inventory):
    return marts.quality_360(logs, inventory, NOW)


def test_scores_and_bands(profiles):
    dataset_scores_df = marts.dataset_scores(marts.metric_scores(profiles))
    for scored_df in (dataset_scores_df, marts.with_score(profiles)):
        actual = collect_as_dict(
            scored_df, "dataset_name", "dataset_score", "dataset_status"
        )
        assert actual == {name: case[3] for name, case in CASES.items()}
    assert tuple(marts.domain_scores(dataset_scores_df).first()) == (
        date(2024, 1, 31),
        "all",
        500 / 7,
        "Red",
        7,
    )


def test_report_time_defaults_to_current_time(logs, inventory):
    profiles_df = marts.quality_360(logs, inventory)
    assert set(column(profiles_df, "alert_count_7d")) == {0}
    assert abs(
        profiles_df.first().report_date - datetime.now(timezone.utc).date()
    ) <= timedelta(days=1)


@pytest.mark.parametrize(
    "stage, key",
    [
        (staging.stage_assets, "has_lineage"),
        (staging.stage_critical_datasets, "is_active"),
    ],
)
def test_strict_staging_rejects_invalid_flag_but_allows_missing_flag(spark, stage, key):
    valid_df = make_df(
        spark, [payload(**{key: " Yes"}), payload(**{key: None}), payload()]
    )
    assert_same_rows(stage(valid_df, strict=True), stage(valid_df))
    with pytest.raises(Exception, match="is not a flag"):
        stage(make_df(spark, [payload(**{key: "perhaps"})]), strict=True).collect()


def test_each_table_is_scanned_and_parsed_once(spark, sample_tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(plans.domain_scores(spark, sample_tables))
    assert plan.count("FileScan") == plan.count("from_json") == 4
    assert "GreaterThanOrEqual(ingested_at,2024-01-24" in plan
    assert not any(
        slow_op in plan
        for slow_op in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_example_definitions_match_built_in_metrics(spark, profiles):
    files = parse_definition_files(
        read_files(spark, "metrics", [str(EXAMPLES / "metrics.yaml")])
    )
    scored_df = configured.score_metrics(
        profiles, deploy.build_definition_rows(files, "metrics")
    ).rows
    built_in_df = make_df(
        spark, [payload(**asdict(metric)) for metric in BUILT_IN_METRICS]
    )
    assert_same_rows(scored_df.drop("metric_status"), marts.metric_scores(profiles))
    assert_same_rows(scored_df, configured.score_metrics(profiles, built_in_df).rows)
    assert not any(
        column(configured.compare_with_built_in(profiles, scored_df), "band_changed")
    )


def test_invalid_formulas_are_reported_and_score_null(spark, profiles):
    invalid_formulas = [
        None,
        "",
        "1 +",
        "no_such_column",
        "owner",
        "'7'",
        "endorsed",
        "100 points",
        "1) + (2",
        "*",
    ]
    invalid_formulas += [
        "sum(monitor_count)",
        "rank() OVER (ORDER BY owner)",
        "explode(array(1, 2))",
    ]
    invalid_formulas += [
        "length(regexp_extract(dataset_name, '(', 1))",
        "to_number(dataset_name, '99')",
    ]
    valid_formula_scores = {
        "100 / alert_count_7d": None,
        "monitor_count * 7.5 -- per monitor": 7.5,
        "int(owner)": None,
    }
    definitions = make_df(
        spark,
        [
            payload(metric_id=str(formula), formula=formula)
            for formula in [*invalid_formulas, *valid_formula_scores]
        ],
    )
    result = configured.score_metrics(profiles, definitions)
    assert column(result.problems, "metric_id") == sorted(map(str, invalid_formulas))
    scored_df = result.rows.where("dataset_name = 'best'")
    assert (
        collect_as_dict(scored_df, "metric_id", "metric_score")
        == dict.fromkeys(map(str, invalid_formulas)) | valid_formula_scores
    )


def test_thresholds_and_weights(spark, profiles):
    definitions = [
        payload(metric_id="green", formula="50", weight=1, threshold_green=" <= 5e1 "),
        payload(
            metric_id="yellow",
            formula="80",
            weight="2",
            threshold_green=">80",
            threshold_yellow="=80",
        ),
        payload(
            metric_id="unreadable",
            formula="99",
            threshold_green="about 70",
            threshold_yellow=">=1 OR true",
        ),
        payload(metric_id="null", weight=1, threshold_green="<1"),
        payload(formula="1", weight=50),
    ]
    profile_df = profiles.where("dataset_name = 'best'")
    metrics_df = configured.score_metrics(profile_df, make_df(spark, definitions)).rows
    bands = collect_as_dict(metrics_df, "metric_id", "metric_status")
    assert bands == {
        "green": "Green",
        "yellow": "Yellow",
        "unreadable": "Red",
        "null": "Red",
    }
    assert configured.compare_with_built_in(profile_df, metrics_df).first()[3:] == (
        100,
        "Green",
        (50 + 160) / 4,
        "Red",
        True,
    )
    assert (
        configured.compare_with_built_in(profile_df, metrics_df.limit(0))
        .first()
        .configured_score
        is None
    )


def test_scores_many_metrics_without_changing_session_config(
    spark, tmp_path, monkeypatch
):
    definitions = [
        payload(metric_id=str(i), formula=f"monitor_count + {i}") for i in range(1500)
    ]
    definitions.append(payload(metric_id="blank"))
    folder = write_tables(
        tmp_path,
        metric_definitions=definitions,
        dataset_inventory=[payload(dataset_name="a")],
    )
    monkeypatch.setattr(spark.conf, "set", None)
    scored_df = quality.metrics_from_definitions(spark, folder, report_location=folder)
    assert collect_as_dict(scored_df, "metric_id", "metric_score") == {
        str(n): n for n in range(1500)
    } | {"blank": None}
    assert report(folder, "unusable_metrics") == [
        {"metric_id": "blank", "reason": "it has no formula"}
    ]


def test_stored_formula_results_match_duckdb(spark, sample_tables):
    profiles = duckdb.from_arrow(plans.quality_360(spark, sample_tables).toArrow())
    expected_rows = [
        (*row[:4], metric["metric_id"], metric["metric_name"], metric["weight"], row[4])
        for metric in expected(sample_tables, "stage_metric_definitions")
        for row in profiles.project(
            f"#1, #2, #3, #4, ({metric['formula'] or 'NULL'})::DOUBLE"
        ).fetchall()
    ]
    assert_same_rows(
        quality.metrics_from_definitions(spark, sample_tables).collect(), expected_rows
    )


def test_backfill_overwrites_only_requested_dates(spark, logs, inventory, tmp_path):
    days = [date(2024, 1, day) for day in (29, 30, 31)]
    history.backfill(logs, inventory, days[0], days[2], str(tmp_path))
    history.backfill(feeds(spark), inventory, days[1], days[1], str(tmp_path))
    history_df = (
        history.history_table(spark, str(tmp_path))
        .read()
        .where("dataset_name = 'best'")
    )
    assert_same_rows(
        history_df.select("report_date", "dataset_score").collect(),
        list(zip(days, (44.0, 44.0, 100.0))),
    )

    assert history.backfill(
        logs, make_df(spark, []), days[2], days[2], str(tmp_path)
    ).isEmpty()
    assert set(
        column(history.history_table(spark, str(tmp_path)).read(), "report_date")
    ) == set(days[:2])


def test_small_batch_does_not_shuffle_large_evidence_table(spark, tmp_path):
    table = evidence.evidence_table(spark, str(tmp_path))
    monitors = make_df(spark, [payload(dataset=i) for i in range(5000)])
    for batch_id in ("first", "second"):
        evidence.refresh_evidence(
            table, feeds(spark)._replace(monitors=monitors), batch_id
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = evidence.merge_evidence(
            table, evidence.summarize_evidence(feeds(spark, [payload(dataset="7")]))
        )
        assert 0 < count_shuffled_rows(merged_df, "dataset_name") < 10
    assert collect_as_dict(merged_df, "dataset_name", "monitor_count") == {"7": 3}


def test_evidence_refresh_is_idempotent_and_independent_of_batching(
    spark, awkward_tables, tmp_path
):
    logs = read_feeds(spark, awkward_tables)
    table = evidence.evidence_table(spark, str(tmp_path))
    is_recent = f"ingested_at > '{ago(days=6)}'"
    batch_predicates = [is_recent, "ingested_at IS NULL", is_recent, f"NOT {is_recent}"]
    assert [
        evidence.refresh_evidence(table, logs.where(predicate), predicate)
        for predicate in batch_predicates
    ] == [True, True, False, True]
    assert_same_rows(
        table.read(), expected(awkward_tables, "refresh_evidence_incrementally")
    )
