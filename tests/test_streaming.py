"""Tests for the streaming jobs under worst-case delivery: newest rows first, per-batch restarts and batch replays."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    NOW,
    TICK,
    ago,
    make_arrow_table,
    assert_same_rows,
    column,
    expected,
    payload,
    inject_crash,
    write_tables,
)
from trustgauge.sources.arrivals import read_stream, replay
from trustgauge.sources.tables import FEED_TABLES, Feeds, read_table
from trustgauge.streaming.alerts import (
    AlertLifecycle,
    AlertMonitorMatches,
    AlertWindows,
)
from trustgauge.streaming.job import BatchLog
from trustgauge.streaming.landing import ResponseLanding
from trustgauge.streaming.maturity import EnvironmentScores, GateDecisions
from trustgauge.streaming.scorecard import DatasetScores, LatestAssets


def current_rows(job):
    return job.table.read().drop("is_new")


# Query name -> (job class, streaming tables, static tables, result reader)
JOBS = {
    "stream_land_responses": (
        ResponseLanding,
        ["api_responses"],
        [],
        ResponseLanding.daily_counts,
    ),
    "stream_alert_windows": (AlertWindows, ["alert_payloads"], [], current_rows),
    "stream_alert_lifecycle": (AlertLifecycle, ["alert_payloads"], [], current_rows),
    "stream_alert_monitor_matches": (
        AlertMonitorMatches,
        ["alert_payloads", "monitor_payloads"],
        [],
        lambda job: job.matches.read(),
    ),
    "stream_latest_assets": (LatestAssets, ["asset_payloads"], [], current_rows),
    "stream_dataset_scores": (
        DatasetScores,
        list(FEED_TABLES.values()),
        ["dataset_inventory"],
        current_rows,
    ),
    "stream_environment_scores": (
        EnvironmentScores,
        ["check_statuses"],
        ["check_definitions"],
        current_rows,
    ),
    "stream_gate_decisions": (
        GateDecisions,
        ["job_requests"],
        ["maturity_config", "readiness_snapshots"],
        lambda job: job.decisions.read(),
    ),
}


def write_input_batch(folder, table, rows):
    (folder / table).mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, table),
        folder / table / f"{len(list((folder / table).iterdir()))}.parquet",
    )


def delete_last_commit(location):
    """Delete the last checkpoint commit to simulate a crash just after a batch was written."""
    last_batch_id = max(
        int(commit.name)
        for commit in location.glob("checkpoint/commits/[0-9]*")
        if commit.name.isdigit()
    )
    for file in location.glob(f"checkpoint/commits/*{last_batch_id}*"):
        file.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_result_is_correct_after_each_batch_across_restarts(
    spark, awkward_tables, tmp_path, name
):
    job_class, streaming_tables, static_tables, read_result = JOBS[name]
    job = job_class(spark, str(tmp_path / "store"))

    def process_available(as_of=NOW):
        streams = [
            read_stream(spark, str(tmp_path / table), table)
            for table in streaming_tables
        ]
        static_dfs = [
            read_table(spark, awkward_tables, table) for table in static_tables
        ]
        inputs = (
            [Feeds(*streams), *static_dfs, as_of]
            if job_class is DatasetScores
            else streams + static_dfs
        )
        job.start(*inputs).awaitTermination()

    delivered_rows = {table: [] for table in streaming_tables}
    for batch_index in range(3):
        for table in streaming_tables:
            rows = EDGE_CASE_TABLES[table][::-1][batch_index::3]
            write_input_batch(tmp_path, table, rows)
            delivered_rows[table] += rows
        if batch_index:
            delete_last_commit(tmp_path / "store")
        process_available()
        assert_same_rows(
            read_result(job),
            expected(
                write_tables(tmp_path / "so_far", **EDGE_CASE_TABLES | delivered_rows),
                name,
            ),
        )

    if job_class is AlertLifecycle:
        assert column(job.new_alerts.read(), "alert_id") == column(
            job.table.read(), "alert_id"
        )
    if job_class is DatasetScores:
        with pytest.raises(ValueError, match="another location"):
            process_available(NOW + TICK)
    if job_class is ResponseLanding:
        quarantined_df = job.quarantine.read().select(
            "ingest_id", "response_id", "feed", "reason"
        )
        assert_same_rows(quarantined_df, expected(awkward_tables, "failed_responses"))


def test_new_alert_is_emitted_once_after_crash_between_writes(
    spark, tmp_path, monkeypatch
):
    job = AlertLifecycle(spark, str(tmp_path / "store"))
    write_input_batch(tmp_path, "alert_payloads", [payload(id=1)])
    alerts = read_stream(spark, str(tmp_path / "alert_payloads"), "alert_payloads")
    inject_crash(monkeypatch, BatchLog, "append")
    with pytest.raises(StreamingQueryException):
        job.start(alerts).awaitTermination()
    write_input_batch(tmp_path, "alert_payloads", [payload(NOW, id=1), payload(id=2)])
    job.start(alerts).awaitTermination()
    assert column(job.new_alerts.read(), "alert_id") == ["1", "2"]


@pytest.mark.parametrize(
    "job_class, key", [(AlertWindows, "dataset_name"), (AlertLifecycle, "alert_id")]
)
def test_late_rows_are_never_dropped(spark, tmp_path, job_class, key):
    job = job_class(spark, str(tmp_path / "store"))
    for days_ago in (
        {"old but in time": 60, "new": 0},
        {"late": 29, "years late": 900},
    ):
        write_input_batch(
            tmp_path,
            "alert_payloads",
            [payload(ago(days=days), id=n, dataset=n) for n, days in days_ago.items()],
        )
        alerts = read_stream(spark, str(tmp_path / "alert_payloads"), "alert_payloads")
        job.start(alerts).awaitTermination()
    assert set(column(job.table.read(), key)) == {
        "old but in time",
        "new",
        "late",
        "years late",
    }


def test_batch_with_late_row_prunes_intermediate_week_partitions(spark, tmp_path):
    job = AlertMonitorMatches(spark, str(tmp_path / "store"))
    tables = ["alert_payloads", "monitor_payloads"]

    def write_and_process(*batches):
        for table, rows in zip(tables, batches):
            write_input_batch(tmp_path, table, rows)
        job.start(
            *[read_stream(spark, str(tmp_path / table), table) for table in tables]
        ).awaitTermination()

    write_and_process([], [payload(ago(days=days), id=1) for days in (1, 50, 101)])
    # Corrupt the middle week's partition so that the next batch fails if it reads it.
    for file in sorted(tmp_path.glob("store/seen_rows/week=*"))[1].glob("*/*.parquet"):
        file.write_text("not Parquet")
    write_and_process(
        [payload(ago(days=days), id=days, monitor_id=1) for days in (0, 100)], []
    )
    assert column(job.matches.read(), "monitor_at") == [ago(days=101), ago(days=1)]


def test_replay_delivers_all_rows_in_multiple_batches(spark, small_tables, tmp_path):
    batch_sizes = Counter()
    writer = replay(spark, small_tables, "alert_payloads").writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: batch_sizes.update({batch_id: batch_df.count()})
    )
    writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert (
        len(batch_sizes) == 3
        and batch_sizes.total()
        == read_table(spark, small_tables, "alert_payloads").count()
    )
