"""Tests for the ingest job and raw log maintenance."""

import json
from collections import Counter

import pytest

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    column,
    expected,
    feeds,
    make_df,
    collect_as_dict,
    payload,
    get_physical_plan,
    raw,
    report,
    response,
    count_shuffled_rows,
    inject_crash,
)
from trustgauge.filesystem import Folder
from trustgauge.ingest import queries, seed
from trustgauge.ingest.compaction import CompactedLogs
from trustgauge.ingest.drift import profile_payload_keys
from trustgauge.ingest.job import RawStore, ingest
from trustgauge.ingest.responses import parse_responses, unwrap_responses
from trustgauge.ingest.screening import ValidatedLogs
from trustgauge.runtime import session_settings
from trustgauge.sources.tables import read_feeds, read_table


def test_failed_ingest_is_reported_and_succeeds_on_retry(spark, tmp_path):
    store = RawStore.at(spark, str(tmp_path))
    for status_code, expected_count in ((503, 0), (200, 2)):
        responses = [
            response(1, '[{"id": 1}]'),
            response(2, '[{"id": 2}]', status_code=status_code),
        ]
        ingest(make_df(spark, responses, "api_responses"), store)
        assert (
            spark.read.parquet(store.tables["alerts"].location).count()
            == expected_count
        )
    failure = {
        "ingest_id": 1,
        "response_id": 2,
        "feed": "alerts",
        "reason": "HTTP status 503",
    }
    assert report(tmp_path, "failed_ingests") == [failure]


def test_ingest_spanning_multiple_runs_is_written_exactly_once(spark, tmp_path):
    store = RawStore.at(spark, str(tmp_path))
    first = response(1, '[{"dataset": "a"}]', feed="monitors")
    second = response(2, '[{"dataset": "b"}, {}]')
    batches = [
        [first],
        [first, second | {"status_code": 500}],
        [first, second, second],
        [second],
    ]
    counts = [
        tuple(ingest(make_df(spark, batch, "api_responses"), store).counts.first())
        for batch in batches
    ]
    assert counts == [
        (1, True, 1, 0, 0, 1),
        (1, False, 1, 0, 0, 1),
        (1, True, 1, 2, 0, 2),
        (1, True, 1, 2, 0, 2),
    ]
    assert [
        store.tables[name].read().count() for name in ("monitors", "alerts", "seed")
    ] == [1, 2, 2]


def test_only_duplicate_response_bodies_are_shuffled(spark):
    responses_df = make_df(
        spark,
        [response(i, '[{"id": 1}]') for i in [*range(500), 0, 1]],
        "api_responses",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 2 <= count_shuffled_rows(unwrap_responses(responses_df), "body") <= 4
    assert column(unwrap_responses(responses_df), "response_id") == list(range(500))


def test_quality_seed_validates_each_body_once(spark, monkeypatch):
    monkeypatch.setattr(
        seed,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or df.checkpoint(),
    )
    plans = []
    parsed_df = parse_responses(make_df(spark, [response(1, "{}")], "api_responses"))
    plans.append(get_physical_plan(seed.quality_seed(parsed_df)))
    assert (
        "".join(plans).count("[body_type#")
        == get_physical_plan(parsed_df).count("[body_type#")
        > 0
    )


def test_strict_unwrap_raises_on_failed_response(spark):
    responses_df = make_df(
        spark, [response(1, '[{"id": 1}]'), response(2, "<html>")], "api_responses"
    )
    assert_same_rows(
        unwrap_responses(responses_df.where("response_id = 1"), strict=True),
        unwrap_responses(responses_df),
    )
    with pytest.raises(
        Exception, match="response 2 failed: the body is not valid JSON"
    ):
        unwrap_responses(responses_df, strict=True).collect()


def test_response_profile_is_written_as_json(spark, awkward_tables, tmp_path):
    queries.profile_responses(spark, awkward_tables, str(tmp_path))
    assert_same_rows(
        report(tmp_path, "response_profile"),
        expected(awkward_tables, "profile_responses"),
    )


def test_union_of_clean_and_quarantined_rows_equals_input(
    spark, awkward_tables, tmp_path
):
    validated_logs = ValidatedLogs(spark, str(tmp_path))
    validated_logs.rebuild(
        feeds(spark, alerts=[payload(dataset="from an earlier run")])
    )
    quarantined_df = queries.quarantine_payloads(spark, awkward_tables, str(tmp_path))
    for (feed, log_df), clean_df in zip(
        read_feeds(spark, awkward_tables).items(), validated_logs.clean()
    ):
        assert_same_rows(
            clean_df.union(
                quarantined_df.where(f"feed = '{feed}'").select(*log_df.columns)
            ),
            log_df,
        )
    counts = {
        (row["feed"], row["reason"]): row["row_count"]
        for row in report(tmp_path, "quarantine_counts")
    }
    assert counts == Counter((row.feed, row.reason) for row in quarantined_df.collect())


def test_profile_counts_duplicate_json_key_once(spark):
    profile_df = profile_payload_keys(
        feeds(spark, alerts=[raw('{"a": 1, "b": "1", "a": 2}'), raw("{}")])
    )
    assert collect_as_dict(profile_df, "json_key", "json_type", "share") == {
        "a": ("number", 0.5),
        "b": ("string", 0.5),
    }


def test_compaction_preserves_rows_and_recovers_from_crash(
    spark, awkward_tables, tmp_path, monkeypatch
):
    compacted_logs = CompactedLogs(spark, str(tmp_path))
    compacted_logs.rewrite(feeds(spark, alerts=[payload()]))
    inject_crash(monkeypatch, Folder, "mark")
    with pytest.raises(SimulatedCrash):
        queries.compact_payload_logs(spark, awkward_tables, str(tmp_path))
    assert compacted_logs.read().count() == 1

    layout_df = queries.compact_payload_logs(spark, awkward_tables, str(tmp_path))
    assert_same_rows(
        layout_df,
        [{**row, "file_count": 1} for row in expected(awkward_tables, "log_day_sizes")],
    )
    assert_same_rows(
        compacted_logs.feeds().stacked(), read_feeds(spark, awkward_tables).stacked()
    )


def test_compaction_splits_partition_of_identical_rows_by_target_file_size(
    spark, tmp_path
):
    compacted_logs = CompactedLogs(spark, str(tmp_path))
    compacted_logs.rewrite(
        feeds(spark, alerts=[raw("x" * 10)] * 800, assets=[raw("x")]),
        target_file_bytes=1000,
    )
    assert collect_as_dict(compacted_logs.layout(), "feed", "file_count") == {
        "alerts": 8,
        "assets": 1,
    }
