"""Tests that compare approximate aggregations, sampling and fuzzy matching with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import (
    NOW,
    assert_same_rows,
    column,
    edit_distance,
    expected,
    feeds,
    make_df,
    payload,
    records,
)
from trustgauge.alerts.queries import approx_alert_delay_quantiles
from trustgauge.ingest.queries import approx_feed_cardinality
from trustgauge.operators.groups import union_all
from trustgauge.plans import marts
from trustgauge.plans.queries import quality_360
from trustgauge.quality import queries, reports
from trustgauge.runtime import materialize


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_feed_cardinality_is_within_five_percent(spark, tables):
    exact_counts = {
        (row["feed"], row["ingest_date"]): row
        for row in expected(tables, "exact_feed_cardinality")
    }
    for row in records(approx_feed_cardinality(spark, tables)):
        exact = exact_counts.pop((row["feed"], row["ingest_date"]))
        assert row["row_count"] == exact["row_count"]
        assert (row["names_day"], row["names_7d"]) == pytest.approx(
            (exact["names_day"], exact["names_7d"]), rel=0.05
        )
    assert not exact_counts


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    delays = defaultdict(list)
    for alert in expected(tables, "alert_delays"):
        delays[alert["severity"]].append(alert["seconds"])
    for severity, count, *quantiles in approx_alert_delay_quantiles(
        spark, tables
    ).collect():
        sorted_delays = sorted(delays.pop(severity))
        assert count == len(sorted_delays)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(sorted_delays, value) + 1,
                bisect_right(sorted_delays, value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )
    assert not delays


def test_fuzzy_name_matching_agrees_with_brute_force(spark, tables):
    feed_names, critical_names = (
        {row["dataset_name"] for row in expected(tables, source)} - {None, ""}
        for source in ("feed_rows", "stage_critical_datasets")
    )
    expected_rows = []
    for unmatched_name in critical_names - feed_names:
        candidates = [
            (distance, name)
            for name in feed_names - critical_names
            if (distance := edit_distance(unmatched_name, name)) <= 2
        ]
        expected_rows.append(
            (
                unmatched_name,
                *min(candidates, default=(None, None))[::-1],
                len(candidates),
            )
        )
    assert any(row[-1] for row in expected_rows)
    assert_same_rows(
        queries.match_misspelled_names(spark, tables).collect(), expected_rows
    )


def test_audit_sample_has_exact_stratum_sizes_and_weights(spark, tables):
    population = {tuple(row.values())[1:] for row in expected(tables, "dataset_scores")}
    sizes = Counter((row[2], row[4]) for row in population)
    sample = queries.audit_sample(spark, tables, seed=5).collect()
    assert len({row[:5] for row in sample} & population) == len(sample)
    assert Counter((row[2], row[4]) for row in sample) == {
        stratum: min(size, 10) for stratum, size in sizes.items()
    }
    assert all(row.stratum_size == sizes[row[2], row[4]] for row in sample)
    assert sum(row.sample_weight for row in sample) == pytest.approx(len(population))
    assert_same_rows(
        reports.audit_sample(
            quality_360(spark, tables).repartition(5), seed=5
        ).collect(),
        sample,
    )


def test_audit_sample_selects_datasets_uniformly(spark):
    inventory_df = make_df(spark, [payload(dataset_id=str(i)) for i in range(4)])
    profiles_df = materialize(marts.quality_360(feeds(spark), inventory_df, NOW))
    selection_counts = Counter(
        column(
            union_all(reports.audit_sample(profiles_df, seed, 2) for seed in range(40)),
            "dataset_id",
        )
    )
    assert len(selection_counts) == 4 and all(
        10 <= count <= 30 for count in selection_counts.values()
    )
