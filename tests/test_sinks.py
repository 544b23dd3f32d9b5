"""Tests for table sinks, including recovery from mid-job failures."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    column,
    make_df,
    collect_as_dict,
    inject_crash,
    get_max_stage_tasks,
)
from trustgauge import runtime
from trustgauge.filesystem import Folder, WorkFolder
from trustgauge.sinks.journal import Journal
from trustgauge.sinks.keyed_table import KeyedTable
from trustgauge.sinks.table import Table

SCHEMA = "env STRING NOT NULL, id INT"


def test_partition_values_round_trip(spark, tmp_path):
    env_names = [
        "EU/dev",
        " padded ",
        "équipe",
        "007",
        "*",
        "",
        "a=b%20",
        "Dev",
        "dev",
        "2024-01-01",
        "null",
    ]
    rows = [{"env": name, "id": i} for i, name in enumerate(env_names)]
    table = Table(spark, str(tmp_path / "t"), SCHEMA, ("env",))
    table.append(make_df(spark, rows, "id BIGINT, env STRING"))
    assert_same_rows(table.read(), rows)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), SCHEMA, ("env",))
    table.append(
        spark.range(3000).selectExpr(
            "id", "IF(id < 1000, 'hot', string(id DIV 100)) AS env"
        )
    )
    assert len(list(tmp_path.glob("t/env=hot/*.parquet"))) >= 3
    assert len(list(tmp_path.glob("t/*/*.parquet"))) < 21 + 8


def test_many_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), SCHEMA, ("env",))
    table.append(spark.range(0, 3000, 1, 24).selectExpr("7 AS id", "'hot' AS env"))
    assert table.read().count() == 3000 and len(table.read().inputFiles()) >= 6


def test_partition_discovery_uses_bounded_task_count(spark, tmp_path):
    num_partitions = 40 + 2 * spark.sparkContext.defaultParallelism
    table = Table(spark, str(tmp_path / "t"), SCHEMA, ("env",))
    original_conf = spark.conf.getAll
    table.append(spark.range(num_partitions).selectExpr("id", "string(id) AS env"))
    assert (
        get_max_stage_tasks(spark, table.read)
        <= 2 * spark.sparkContext.defaultParallelism
    )
    for df in runtime.run_concurrently(spark, [table.read] * 3):
        assert column(df, "id") == list(range(num_partitions))
    assert spark.conf.getAll == original_conf


def write_files(folder, names):
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(name)


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_move_merges_data_files_and_checksums_into_target(spark, tmp_path, scheme):
    existing_files = ["env=a/old", "env=a/.old.crc"]
    hidden_files = ["_SUCCESS", "_temporary/part"]
    new_files = [
        "top",
        ".top.crc",
        "env=a/new",
        "env=a/.new.crc",
        "env=a/bare",
        "env=b%2F c/new",
        "env=b%2F c/.new.crc",
    ]
    target_dir = tmp_path / "my table%20"
    write_files(target_dir, existing_files)
    write_files(tmp_path / "staged", new_files + hidden_files)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.moves.link./data", tmp_path.as_uri()
    )
    root = Folder(
        spark, "viewfs://moves/data" if scheme == "viewfs" else tmp_path.as_uri()
    )
    for _ in range(2):
        (root / "staged").move_data_into(root / target_dir.name)
        actual = {
            str(file.relative_to(target_dir)): file.read_text()
            for file in target_dir.rglob("*")
            if file.is_file()
        }
        assert actual == {name: name for name in existing_files + new_files}


def test_local_move_avoids_per_partition_jvm_calls(spark, tmp_path):
    write_files(tmp_path / "_staged", [f"env={i}/part" for i in range(50)])
    staging_dir = Folder(spark, str(tmp_path / "_staged"))
    staging_dir._files = Mock(wraps=staging_dir._files)
    staging_dir.move_data_into(Folder(spark, str(tmp_path)))
    assert len(list(tmp_path.glob("env=*/part"))) == 50
    assert len(staging_dir._files.method_calls) < 10


def test_append_rejects_null_in_required_column(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), SCHEMA)
    with pytest.raises(Exception, match="required column env"):
        table.append(spark.range(2).selectExpr("id", "IF(id = 0, 'dev', NULL) AS env"))
    assert table.read().isEmpty()


@pytest.mark.parametrize(
    "owner, method, call",
    [
        (Table, "writer", 3),
        (Folder, "mark", 1),
        (Folder, "move_data_into", 1),
        (Folder, "_move", 4),
        (Folder, "move_data_into", 3),
        (WorkFolder, "remove", 1),
    ],
)
def test_journal_appends_exactly_once_for_any_crash_point(
    spark, tmp_path, monkeypatch, owner, method, call
):
    tables = {
        "flat": Table(spark, str(tmp_path / "flat"), SCHEMA),
        "split": Table(spark, str(tmp_path / "split"), SCHEMA, ("env",)),
    }

    def run_job(num_rows):
        journal = Journal(Table(spark, str(tmp_path / "done"), "id INT"), "id", tables)
        pending_df = journal.pending(
            spark.range(num_rows).selectExpr("id", "string(pmod(id, 3)) AS env")
        )
        journal.append(pending_df, flat=pending_df, split=pending_df)

    run_job(4)
    inject_crash(monkeypatch, owner, method, call)
    with pytest.raises(SimulatedCrash):
        run_job(8)
    run_job(10)
    run_job(10)
    assert [column(table.read(), "id") for table in tables.values()] == [
        list(range(10))
    ] * 2


def test_task_retries_do_not_write_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")

    df = spark.range(0, 60, 1, 3).selectExpr(
        "string(pmod(id, 3)) AS env", "int(id) AS id"
    )
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    log_table = Table(spark, str(tmp_path / "log"), SCHEMA)
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["id"])
    Journal(
        Table(spark, str(tmp_path / "done"), "id INT"), "id", {"log": log_table}
    ).append(df, log=flaky_df)
    keyed_table.upsert(flaky_df, "only")
    for stored_df in (
        log_table.read(),
        keyed_table.read(),
        runtime.materialize(flaky_df),
        runtime.checkpoint(flaky_df),
    ):
        assert column(stored_df, "id") == list(range(60))


def test_keyed_table_upsert_keeps_latest_row_per_key(spark, tmp_path, monkeypatch):
    table = KeyedTable(
        spark, str(tmp_path), "key STRING, value INT", ["key"], snapshot_every=3
    )
    batches = [
        {"a": 9, None: 1},
        {"a": 2},
        {"b": None},
        {None: 0},
        {},
        {"a": 1, "c": 1},
        {"b": 7},
    ]
    inject_crash(monkeypatch, Folder, "mark", call=3)
    expected = {}
    for batch_index, batch in enumerate(batches):
        batch_df = make_df(
            spark,
            [{"key": key, "value": value} for key, value in batch.items()],
            table.schema,
        )
        try:
            table.upsert(batch_df, f"day/{batch_index}")
        except SimulatedCrash:
            assert collect_as_dict(table.read(), "key", "value") == expected
            assert table.upsert(batch_df, f"day/{batch_index}")
        expected |= batch
        assert not table.upsert(batch_df.selectExpr("key", "-1 AS value"), "day/0")
        assert_same_rows(
            table.read(),
            [{"key": key, "value": value} for key, value in expected.items()],
        )
    assert list(table.applied_batches()) == [
        f"day/{batch_index}" for batch_index in range(7)
    ]


def test_work_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        WorkFolder(spark, str(tmp_path))


def test_materialize_and_checkpoint_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in runtime.materialize(spark.range(3)).inputFiles()
    )
    assert runtime.checkpoint(spark.range(3)).count() == 3
    assert any(Path(checkpoint_dir).glob("**/rdd-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2"):
        runtime.collect_bounded(spark.range(3), 2, "rows")
