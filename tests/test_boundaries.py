"""Boundary tests for history and configuration queries, with hand-computed expected results."""

import json
from datetime import date, timedelta

import pytest

from tests.support import (
    NOW,
    TICK,
    ago,
    payload,
    records,
    make_request,
    setting,
    status,
    write_tables,
)
from trustgauge.maturity.checklist import Check
from trustgauge.registry import discover_queries


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a named query on the given tables and returns its rows as sorted tuples."""

    def run_query(name, **tables):
        result_df = discover_queries()[name](spark, write_tables(tmp_path, **tables))
        return [
            tuple(row.values()) for row in records(result_df.sort(*result_df.columns))
        ]

    return run_query


def at(hours):
    return ago(days=1) + timedelta(hours=hours)


def make_check_definitions(*checks):
    return [Check(*check)._asdict() | {"updated_at": NOW} for check in checks]


def test_gap_of_exactly_one_hour_continues_episode(run):
    times = ["10:00:00", "10:00:00", "11:00:00", "12:00:01"]
    alerts = [
        payload(id=alert_id, dataset="a", raised_at=f"2024-01-30T{time}Z")
        for alert_id, time in enumerate(times)
    ]
    after_gap = at(12) + timedelta(seconds=1)
    assert run("alert_episodes", alert_payloads=alerts + alerts[:1]) == [
        ("a", at(10), at(11), 3),
        ("a", after_gap, after_gap, 1),
    ]


def test_spike_requires_ten_alerts_and_more_than_twice_the_14_day_average(run):
    # Alert counts per domain: (15 days before the report date, 14 days before, on the report date).
    volumes = {"few": (0, 0, 9), "just twice": (0, 70, 10), "spike": (500, 69, 10)}
    alerts = [
        payload(ago(days=days), dataset=name)
        for name, counts in volumes.items()
        for days, count in zip((15, 14, 0), counts)
        for _ in range(count)
    ]
    inventory = [payload(dataset_name=name, domain_name=name) for name in volumes]
    rows = run(
        "alert_volume_spikes", alert_payloads=alerts, dataset_inventory=inventory
    )
    assert len(rows) == 3 * 47
    assert [(row[0], *row[2:]) for row in rows if row[1] == NOW.date()] == [
        ("few", 9, 0, False),
        ("just twice", 10, 5, False),
        ("spike", 10, 69 / 14, True),
    ]


def test_pass_wins_ties_and_only_pass_closes_failure_interval(run):
    events = [
        (0, "Fail"),
        (1, "Partial"),
        (2, "Fail"),
        (2, "Fail"),
        (3.5, "Fail"),
        (3.5, "Pass"),
    ]
    events += [(5, "Fail"), (6, "pass")]
    statuses = [
        status("c", status_value, "dev", at(hours)) for hours, status_value in events
    ] + [status("c", "Pass", None, at(7))]
    assert run("failure_spells", check_statuses=statuses) == [
        ("dev", "c", at(0), at(3.5), 2, 3.5),
        ("dev", "c", at(5), None, 1, None),
    ]


def test_asset_history_deduplicates_timestamp_ties_and_adds_version_on_revert(run):
    owners = [(0, "ann"), (1, "ann"), (2, "ann"), (2, "bob"), (2, None), (3, "ann")]
    assert run(
        "asset_history",
        asset_payloads=[
            payload(at(hours), name="a", owner=owner) for hours, owner in owners
        ],
    ) == [
        ("a", 1, at(0), at(2), False, "ann", None, False),
        ("a", 2, at(2), at(3), False, "bob", None, False),
        ("a", 3, at(3), None, False, "ann", None, False),
    ]


def test_midnight_alert_counts_on_both_boundaries_of_seven_day_window(run):
    changes = run(
        "dataset_band_changes",
        dataset_inventory=[payload(dataset_id="1", dataset_name="a", domain_name="d")],
        monitor_payloads=[payload(ago(days=20) + TICK, dataset="a")],
        alert_payloads=[payload(ago(days=10), dataset="a")],
        asset_payloads=[
            payload(ago(days=50), name="a", endorsed=True, owner="o", steward="s")
        ],
    )
    assert changes == [
        (
            date(2024, 1, 12),
            "1",
            "a",
            "d",
            70,
            "Red",
            90,
            "Green",
            ["OBS_MONITOR_COVERAGE"],
        ),
        (
            date(2024, 1, 21),
            "1",
            "a",
            "d",
            90,
            "Green",
            87,
            "Yellow",
            ["OBS_ALERT_HEALTH"],
        ),
        (
            date(2024, 1, 29),
            "1",
            "a",
            "d",
            87,
            "Yellow",
            90,
            "Green",
            ["OBS_ALERT_HEALTH"],
        ),
    ]


def test_readiness_can_regress_while_score_rises_and_tied_runs_are_ordered_by_id(run):
    events = [
        (0, "secrets", "Pass"),
        (1, "secrets", "Fail"),
        (1, "speed", "Pass"),
        (2, "speed", "Partial"),
    ]
    runs = [(1, 0), (2, 0), (4, 1), (3, 1), (5, 2), (6, 3)]
    regressions = run(
        "maturity_regressions",
        check_definitions=make_check_definitions(
            ("secrets", "Security", "n", 20), ("speed", "Performance", "n", 80)
        ),
        check_statuses=[
            status(check_id, status_value, "dev", at(hours))
            for hours, check_id, status_value in events
        ],
        job_requests=[
            make_request(request_id, "evaluate", at(hours), env="dev")
            for request_id, hours in runs
        ],
    )
    assert regressions == [
        (3, "dev", at(1), None, 80, 2, 20, True, ["secrets"]),
        (5, "dev", at(2), None, 40, 4, 80, False, ["speed"]),
    ]


def test_env_status_overrides_newer_global_status_and_ties_break_by_value(run):
    statuses = [
        status("c", "Pass", "dev", at(0), notes=notes) for notes in (None, "b", "a")
    ]
    statuses += [
        status("c", "Fail", "dev", at(0), notes="z"),
        status("c", "Fail", None, at(9)),
    ]
    requests = [make_request(1, "gate", env="dev"), make_request(2, "gate", env="")]
    assert run(
        "latest_status",
        check_statuses=[*statuses, status("x", "Pass", "Dev")],
        job_requests=requests,
    ) == [
        ("dev", "c", "Pass", "b", at(0), False),
        ("unknown", "c", "Fail", None, at(9), True),
    ]


def test_empty_env_setting_resolves_to_default_instead_of_fallback(run):
    settings = [
        setting("*", "block", at(9)),
        setting("emptied", "off", at(0)),
        setting("emptied", "", at(1)),
    ]
    settings += [setting("tied", value, at(0)) for value in ("off", " warn", None)]
    settings += [setting("*", None, key="retries", value_type="int")]
    requests = [
        make_request(request_id, "gate", env=env)
        for request_id, env in enumerate(["emptied", "plain", "tied"])
    ]
    assert run("resolve_config", maturity_config=settings, job_requests=requests) == [
        ("emptied", "enforcement_mode", "warn", "default"),
        ("plain", "enforcement_mode", "block", "fallback"),
        ("tied", "enforcement_mode", "off", "env"),
    ]


def test_simultaneous_test_and_prod_deployments_do_not_count_as_skipping_test(run):
    deployments = [
        ("tied", "dev", 0),
        ("tied", "dev", 1),
        ("tied", "test", 2.5),
        ("tied", "prod", 2.5),
        ("tied", "main", 0),
    ]
    deployments += [
        ("hotfix", "prod", 0),
        ("hotfix", "test", 1),
        ("hotfix", "dev", 2),
        ("new", "dev", 3),
        ("", "prod", 0),
    ]
    requests = [
        make_request(
            request_id,
            "collect",
            at(hours),
            commit_sha=commit,
            git_ref=f"refs/heads/{branch}",
        )
        for request_id, (commit, branch, hours) in enumerate(deployments)
    ]
    assert run("promotion_lead_times", job_requests=requests) == [
        ("hotfix", 3, at(2), at(1), at(0), -2, True),
        ("new", 1, at(3), None, None, None, False),
        ("tied", 4, at(0), at(2.5), at(2.5), 2.5, False),
    ]


def test_handoff_uses_latest_evidence_for_same_commit(run):
    def make_manifest(table):
        return json.dumps({"objects": [{"name": table}]})

    failing_status_json = json.dumps([{"check_id": "secrets", "status": "fail"}])
    deployments = [("dev", "a"), ("prod", "a"), ("dev", "b"), ("dev", ""), (None, "a")]
    requests = [
        make_request(n, "collect", at(1), env=env, commit_sha=commit)
        for n, (env, commit) in enumerate(deployments)
    ]
    requests += [
        make_request(
            10,
            "validate",
            at(0),
            env="dev",
            commit_sha="a",
            manifest_json=make_manifest("gone"),
        ),
        make_request(11, "validate", at(2), env="", commit_sha="a"),
        make_request(
            12,
            "validate",
            at(0),
            env="prod",
            commit_sha="a",
            manifest_json=make_manifest("check_statuses"),
        ),
        make_request(
            13,
            "validate",
            at(0),
            env="prod",
            commit_sha="a",
            manifest_json=make_manifest("gone"),
        ),
        make_request(
            14, "validate", at(0), env="dev", commit_sha="b", manifest_json="[]"
        ),
        make_request(15, "validate", at(0), env="dev", commit_sha=""),
        make_request(20, "evaluate", at(0), env="dev", commit_sha="a"),
        make_request(
            21, "evaluate", at(3), env="dev", commit_sha="a", status_json="{}"
        ),
        make_request(
            22,
            "evaluate",
            at(2),
            env="prod",
            commit_sha="a",
            status_json=failing_status_json,
        ),
        make_request(23, "evaluate", at(0), env="dev"),
    ]
    checks = make_check_definitions(("secrets", "Security", "n", 100))
    assert [
        row[6:]
        for row in run(
            "deployment_handoff", job_requests=requests, check_definitions=checks
        )
    ] == [
        (11, True, 20, 0, "Ready", []),
        (13, False, 22, 0, "Not Ready", ["validation_failed", "not_ready"]),
        (14, False, None, None, None, ["validation_failed", "not_evaluated"]),
        *[(None, None, None, None, None, ["not_validated", "not_evaluated"])] * 2,
    ]
