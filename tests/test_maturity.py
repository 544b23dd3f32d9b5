"""Tests for the maturity jobs: hand-computed scores, validation and crash recovery."""

import json
import random

import pytest

from tests.support import (
    NOW,
    SimulatedCrash,
    ago,
    assert_same_rows,
    column,
    expected,
    make_df,
    collect_as_dict,
    get_physical_plan,
    report,
    make_request,
    count_shuffled_bytes,
    count_shuffled_rows,
    make_source_file,
    status,
    inject_crash,
    read_stored_rows,
    write_tables,
)
from trustgauge.filesystem import Folder
from trustgauge.maturity import derive, jobs, proposals, queries, runs, scoring
from trustgauge.maturity.checklist import (
    BUILT_IN_CHECKS,
    Check,
    InvalidChecklistError,
    create_checks_df,
)
from trustgauge.maturity.store import MaturityStore
from trustgauge.runtime import session_settings
from trustgauge.sinks.table import Table
from trustgauge.sources.tables import read_table

RUNS_SCHEMA = "request_id BIGINT, collected_at TIMESTAMP, env STRING"
STATUS_LOG_SCHEMA = (
    "check_id STRING, status STRING, notes STRING, env STRING, updated_at TIMESTAMP"
)


def overrides(statuses):
    return json.dumps(
        [
            {"check_id": check_id, "status": check_status}
            for check_id, check_status in statuses.items()
        ]
    )


def test_built_in_checklist_scores(spark, tmp_path):
    all_pass = {check.check_id: "passed" for check in BUILT_IN_CHECKS}
    requests = [
        make_request(1, "baseline", ago(days=1), env="baseline"),
        make_request(2, "baseline", ago(days=1), env="leaky"),
        make_request(3, "evaluate", env="baseline"),
        make_request(
            4, "evaluate", env="leaky", status_json=overrides({"CHK-09": "fail"})
        ),
        make_request(
            5,
            "evaluate",
            env="good but leaky",
            status_json=overrides(all_pass | {"CHK-09": "fail"}),
        ),
        make_request(6, "evaluate", env="unassessed"),
    ]
    store = MaturityStore(spark, str(tmp_path))
    jobs.post_deploy(
        make_df(spark, requests, "job_requests"),
        make_df(spark, [], "source_files"),
        store,
    )
    result_columns = (
        "total_score",
        "overall_status",
        "blocked_reasons",
        "warned_reasons",
    )
    assert collect_as_dict(
        store.table("run_results").read(), "env", *result_columns
    ) == {
        "baseline": (44, "Ready", [], []),
        "leaky": (34, "Not Ready", ["Security check failed"], []),
        "good but leaky": (80, "Not Ready", ["Security check failed"], []),
        "unassessed": (0, "Ready", [], ["10 checks missing status"]),
    }
    assert_same_rows(
        store.table("check_definitions").read().drop("updated_at").collect(),
        list(BUILT_IN_CHECKS),
    )


@pytest.mark.parametrize(
    "checks",
    [
        [],
        [Check("a", "d", "n", 99)],
        [Check("a", "d", "n", 50)] * 2,
        [Check("a", None, "n", 100)],
    ],
    ids=["none", "short of 100", "repeated id", "missing field"],
)
def test_invalid_checklist_fails_jobs_before_any_write(
    spark, awkward_tables, tmp_path, checks
):
    requests_df, files_df = (
        read_table(spark, awkward_tables, name)
        for name in ("job_requests", "source_files")
    )
    store = MaturityStore(spark, str(tmp_path))
    checks = create_checks_df(spark, checks)
    with pytest.raises(InvalidChecklistError):
        jobs.post_deploy(requests_df, files_df, store, checks)
    with pytest.raises(InvalidChecklistError):
        jobs.evaluate(requests_df, store, checks)
    assert not any(tmp_path.iterdir())


def test_post_deploy_appends_each_request_exactly_once_across_crashes(
    spark, awkward_tables, monkeypatch
):
    requests_df, files_df = (
        read_table(spark, awkward_tables, name)
        for name in ("job_requests", "source_files")
    )
    store = MaturityStore.scratch(spark, awkward_tables, "check_statuses")
    for method, call_number in (("move_data_into", 2), ("mark", 2), ("mark", 3)):
        inject_crash(monkeypatch, Folder, method, call_number)
        with pytest.raises(SimulatedCrash):
            jobs.post_deploy(requests_df, files_df, store)
    results_df = jobs.post_deploy(requests_df, files_df, store).results
    assert_same_rows(
        results_df.drop("commit_sha", "details_json"),
        expected(awkward_tables, "post_deploy_scorecard"),
    )
    assert_same_rows(jobs.post_deploy(requests_df, files_df, store).results, results_df)

    assert_same_rows(store.table("run_results").read(), results_df)
    assert column(store.table("check_results").read(), "request_id") == sorted(
        column(results_df, "request_id") * 10
    )
    log_df = store.table("check_statuses").read()
    load_queries = (
        "load_baseline_statuses",
        "load_evidence_statuses",
        "parse_status_overrides",
    )
    appended_rows = [
        row
        for query in load_queries
        for row in expected(awkward_tables, query)
        if row.get("written", True)
    ]
    expected_rows = read_stored_rows(awkward_tables, "check_statuses") + appended_rows
    assert_same_rows(
        log_df, [{name: row[name] for name in log_df.columns} for row in expected_rows]
    )


def test_dry_run_adds_no_files_to_status_log(spark, awkward_tables):
    store = MaturityStore.scratch(
        spark, awkward_tables, "check_statuses", "check_definitions"
    )
    files_before = store.table("check_statuses").read().inputFiles()
    dry_run_df = make_df(
        spark, [make_request(1, "evidence", write_mode="dry_run")], "job_requests"
    )
    for _ in range(2):
        assert (
            jobs.load_evidence(
                dry_run_df, make_df(spark, [], "source_files"), store
            ).rows.count()
            == 10
        )
    assert store.table("check_statuses").read().inputFiles() == files_before


def test_rejected_requests_are_reported_with_reasons(spark, awkward_tables, tmp_path):
    requests_df, files_df = (
        read_table(spark, awkward_tables, name)
        for name in ("job_requests", "source_files")
    )
    jobs.post_deploy(requests_df, files_df, MaturityStore(spark, str(tmp_path)))
    assert {
        row["request_id"]: row["reason"] for row in report(tmp_path, "rejected_*")
    } == {
        4: "an override has no check_id",
        5: "an override is not an object",
        6: "status_json is not a valid JSON array",
        13: "the file lacks notes",
        14: "a record has no check_id",
        110: "the file does not exist",
    }


def test_history_writes_share_one_shuffle_that_splits_skewed_environment(
    spark, tmp_path, monkeypatch
):
    plans, original_writer = {}, Table.writer

    def capture_write_plan(table, df):
        writer = original_writer(table, df)
        plans[table.location] = get_physical_plan(writer._df)
        return writer

    monkeypatch.setattr(Table, "writer", capture_write_plan)
    requests = [
        make_request(
            i, "evaluate", env="hot" if i < 200 else [None, "", "a", "b", "c"][i % 5]
        )
        for i in range(400)
    ]
    store = MaturityStore(spark, str(tmp_path))
    jobs.evaluate(make_df(spark, requests + requests[-3:], "job_requests"), store)
    for name, rows_per_run in (
        ("run_results", 1),
        ("check_results", len(BUILT_IN_CHECKS)),
    ):
        history = store.table(name)
        assert "Exchange" not in plans[history.location]
        assert column(history.read(), "request_id") == sorted(
            [*range(400), 397, 398, 399] * rows_per_run
        )
        assert history.read().where("env = 'unknown'").count() == 80 * rows_per_run
        assert len(list(tmp_path.glob(f"{name}.parquet/env=hot/*.parquet"))) >= 3
        assert len(history.read().inputFiles()) < 5 + 8


def test_each_status_csv_is_parsed_with_its_own_header(spark, awkward_tables):
    rows = (
        queries.read_status_csv(spark, awkward_tables)
        .where("file_id IN (1, 4)")
        .collect()
    )
    assert rows == [
        (1, "CHK-01", "Pass", 'a, "b"', None),
        (1, "X", "Unknown", None, None),
        (4, *[None] * 4),
    ]


def test_scoring_plan_size_is_independent_of_checklist_length(spark, tmp_path):
    checks = [Check(f"c{i:04}", "Security", "n", int(i % 15 == 0)) for i in range(1500)]
    tables = {
        "check_statuses": [
            status(check.check_id, "Pass", None) for check in checks[:900]
        ]
        + [status("c0000", "Partial", "dev"), status("c1499", "Fail", "dev")],
        "job_requests": [
            make_request(1, "evaluate", env="dev"),
            make_request(2, "evaluate", env="prod"),
        ],
    }
    rows = [check._asdict() | {"updated_at": NOW} for check in checks]
    long_dir, short_dir, empty_dir = (
        write_tables(tmp_path / str(n), check_definitions=rows[:n], **tables)
        for n in (1500, 2, 0)
    )
    results_df = queries.evaluate_maturity(spark, long_dir)
    assert collect_as_dict(
        results_df, "env", "total_score", "overall_status", "warned_reasons"
    ) == {
        "dev": (59.5, "Not Ready", ["599 checks missing status"]),
        "prod": (60, "Ready", ["600 checks missing status"]),
    }
    check_ids_by_ordinal = collect_as_dict(
        queries.list_checks(spark, long_dir), "ordinal", "check_id"
    )
    assert check_ids_by_ordinal == {
        ordinal: check.check_id for ordinal, check in enumerate(checks, 1)
    }
    long_plan, short_plan = (
        get_physical_plan(queries.score_checks(spark, tables_dir))
        for tables_dir in (long_dir, short_dir)
    )
    assert len(long_plan) == pytest.approx(len(short_plan), rel=0.1)
    assert queries.check_results(spark, empty_dir).isEmpty()


def fleet(spark):
    """Return runs and a status log for 100 environments, each with 20 runs and 100 statuses over the same period."""
    runs_df = spark.range(2000).selectExpr(
        "id AS request_id",
        "timestamp_seconds(id DIV 100 * 86400) AS collected_at",
        "string(id % 100) AS env",
    )
    log_df = spark.range(10_000).selectExpr(
        "format_string('CHK-%02d', id DIV 100 % 10 + 1) AS check_id",
        "'Pass' AS status",
        "string(id) AS notes",
        "string(id % 100) AS env",
        "timestamp_seconds(id * 170) AS updated_at",
    )
    return runs_df, log_df


def test_statuses_of_non_skewed_environments_are_shuffled_once(spark):
    runs_df, log_df = fleet(spark)
    scored_df = scoring.score_runs(runs_df, log_df, create_checks_df(spark))
    rows_per_shuffle = log_df.count() + runs_df.count() * len(BUILT_IN_CHECKS)
    assert (
        rows_per_shuffle
        <= count_shuffled_rows(scored_df, "logged")
        < 1.1 * rows_per_shuffle
    )


def test_check_definitions_are_not_shuffled_with_runs(spark):
    runs_df, log_df = fleet(spark)
    long_name = "n" * 2000
    large_checks_df = create_checks_df(
        spark, [check._replace(check_name=long_name) for check in BUILT_IN_CHECKS]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored_df = scoring.score_runs(runs_df, log_df, large_checks_df)
        assert (
            count_shuffled_bytes(scored_df)
            < runs_df.count() * len(BUILT_IN_CHECKS) * len(long_name) / 4
        )


def test_status_log_is_filtered_to_requested_environments_without_shuffle(spark):
    runs_df, log_df = fleet(spark)
    log_df = log_df.replace("99", None, "env")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = jobs.filter_relevant_statuses(runs_df.where("env = '7'"), log_df)
        assert count_shuffled_rows(filtered_df, "notes") == 0
    assert_same_rows(filtered_df, log_df.where("env = '7' OR env IS NULL"))


def test_scoring_matches_brute_force_with_nulls_ties_and_duplicates(spark):
    rng = random.Random(5)
    envs = [None] * 4 + ["hot"] * 20 + ["", *map(str, range(60))]
    timestamps = [ago(hours=7 * i) for i in range(9)]
    checks = [
        Check("a", "d", "first", 10),
        Check("a", "d", "second", 20),
        Check("b", "d", "n", 70),
    ]
    run_rows = [
        dict(request_id=i, collected_at=rng.choice(timestamps), env=rng.choice(envs))
        for i in range(200)
    ]
    run_rows += run_rows[:20]
    choices = [["a", "b", "c", None], ["Pass", "Fail"], envs, [None, *timestamps]]
    log_rows = [
        status(*map(rng.choice, choices), notes=rng.choice([None, "x", "y"]))
        for _ in range(900)
    ]
    log_rows += log_rows[:90]

    def get_effective_status(run, check):
        matching_rows = [
            row
            for row in log_rows
            if row["check_id"] == check.check_id and row["env"] in (run["env"], None)
        ]
        as_of_rows = [
            row
            for row in matching_rows
            if row["updated_at"] and row["updated_at"] <= run["collected_at"]
        ]
        sort_keys = [
            (
                row["env"] is not None,
                row["updated_at"],
                row["status"],
                row["notes"] or "",
            )
            for row in as_of_rows
        ]
        *_, check_status, notes = max(sort_keys, default=("Unknown", ""))
        return run["request_id"], check.check_name, check_status, notes or None

    scored_df = scoring.score_runs(
        make_df(spark, run_rows, RUNS_SCHEMA),
        make_df(spark, log_rows, STATUS_LOG_SCHEMA),
        create_checks_df(spark, checks),
    )
    actual_df = scored_df.selectExpr("request_id", "inline(checks)").select(
        "request_id", "check_name", "status_norm", "notes"
    )
    expected_rows = [
        get_effective_status(run, check)
        for run in run_rows
        if run["env"] is not None
        for check in checks
    ]
    assert_same_rows(actual_df.collect(), expected_rows)
    assert column(scored_df, "request_id") == sorted(
        run["request_id"] for run in run_rows
    )


def test_placeholders_are_generated_from_stored_checks(spark, tmp_path):
    store = MaturityStore(spark, str(tmp_path))
    files_df = make_df(spark, [], "source_files")
    requests_df = make_df(spark, [make_request(1, "evidence")], "job_requests")
    with pytest.raises(ValueError, match="no checks"):
        jobs.load_evidence(requests_df, files_df, store)
    jobs.store_checks(create_checks_df(spark, [Check("MINE", "d", "n", 100)]), store)
    assert column(
        jobs.load_evidence(requests_df, files_df, store).rows, "check_id"
    ) == ["MINE"]


def test_weight_sum_is_consistent_across_magnitudes_and_counts(spark):
    weight_lists = [
        ["33.3", "33.3", "33.4"],
        ["0.01"] * 10_000,
        ["1e18", "99.9", "-1e18", "0.1"],
        ["1e999", "1"],
    ]
    files = [
        make_source_file(i, "checklist", "csv", "\n".join(["weight", *weights]))
        for i, weights in enumerate(weight_lists)
    ]
    sums = collect_as_dict(
        proposals.assess_checklists(make_df(spark, files, "source_files")),
        "file_id",
        "weight_sum",
    )
    assert sums == {0: 100, 1: 100, 2: 100, 3: float("inf")}


def test_parse_pass_rate_requires_unambiguous_pass_or_fail_wording(spark):
    expected_rates = {
        "7 of 10 jobs pass": 0.7,
        "30% Of Tables Failed after the rerun": 0.7,
        "0 of 10 jobs failed on retry": 1,
        "nine in ten nightly loads comply, see task 4": 0.9,
        "9 of 10 jobs pass; 5 of 10 tables fail.": 0.5,
        **dict.fromkeys(
            [
                "7 of 10 jobs",
                "100% of jobs hold literal passwords",
                "100% of jobs pass passwords around",
            ]
        ),
        **dict.fromkeys(
            [
                "3 of 10 jobs never pass",
                "perhaps 9 of 10 jobs pass",
                "8 of 10 jobs failover nightly",
            ]
        ),
        **dict.fromkeys(
            ["12 of 10 jobs pass", "0 of 0 jobs fail", "-5% of jobs fail", None]
        ),
    }
    notes_df = make_df(
        spark, [{"notes": text} for text in expected_rates], "notes STRING"
    )
    assert (
        collect_as_dict(
            notes_df.withColumn("share", derive.parse_pass_rate("notes")),
            "notes",
            "share",
        )
        == expected_rates
    )


def test_statuses_derived_from_evidence(spark, tmp_path):
    criteria = {
        "all": "Shown for all jobs",
        "most": "Nine in ten jobs",
        "half": "At least 50%",
    }
    criteria |= dict.fromkeys(["open", "secrets", "retries", "measured"])
    header = "check_id,status,notes\n"
    sheets = [
        ("ann", ago(days=3), "all,Fail,\nmost,Fail,\nhalf,Fail,"),
        (
            "ann",
            ago(days=2),
            "all,Pass,\nmost,n/a,18 of 20 jobs pass\nhalf,n/a,\nopen,,10 of 10 jobs",
        ),
        (
            "bob",
            ago(days=1),
            "all,Partial,\nmost,Pass,holds for 90%\nhalf,Pass,\nmeasured,,40% of jobs failed",
        ),
        (
            "eve",
            ago(days=1),
            "secrets,Fail,100% of jobs hold literal passwords\nretries,Pass,0 of 10 jobs pass",
        ),
    ]
    tables_dir = write_tables(
        tmp_path,
        check_definitions=[
            Check(check_id, "d", "n", 25, text)._asdict() | {"updated_at": NOW}
            for check_id, text in criteria.items()
        ],
        source_files=[
            make_source_file(i, "statuses", "csv", header + lines)
            for i, (_, _, lines) in enumerate(sheets)
        ],
        job_requests=[make_request(9, "evidence", env="unassessed")]
        + [
            make_request(
                i, "evidence", reviewed_at, env="dev", file_id=i, updated_by=assessor
            )
            for i, (assessor, reviewed_at, _) in enumerate(sheets)
        ],
        evidence_sheets=[
            dict(
                sheet_id=i,
                env="dev",
                reviewed_at=reviewed_at,
                assessor=assessor,
                sheet_text=header + lines,
            )
            for i, (assessor, reviewed_at, lines) in enumerate(sheets * 2)
        ],
    )
    derived_df = queries.derive_statuses_from_evidence(spark, tables_dir)
    assert collect_as_dict(
        derived_df.where("env = 'dev'"),
        "check_id",
        "status",
        "found_share",
        "required_share",
    ) == {
        "all": ("Partial", None, 1),
        "most": ("Pass", 0.9, 0.9),
        "half": ("Fail", None, 0.5),
        "open": ("Fail", None, 1),
        "secrets": ("Fail", None, 1),
        "retries": ("Pass", None, 1),
        "measured": ("Partial", 0.6, 1),
    }
    assert column(derived_df.where("env = 'unassessed'"), "status") == ["Fail"] * len(
        criteria
    )
    assert_same_rows(
        queries.derive_statuses_from_reviews(spark, tables_dir),
        derived_df.where("env = 'dev'"),
    )
