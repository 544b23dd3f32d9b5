"""Tests for the release gate, deployment audit and table validation. The invalid manifests here are synthetic."""

import json

import pytest

from tests.support import (
    assert_same_rows,
    column,
    make_df,
    report,
    make_request,
    setting,
    snapshot,
    read_stored_rows,
)
from trustgauge.maturity.store import MaturityStore
from trustgauge.release import config, gate, queries
from trustgauge.sources.tables import read_table

# (requested mode, configured mode, override, snapshot's blocking reasons, expected outcome)
GATE_CASES = [
    ("", None, "none", ["reason"], "PASS"),
    ("", "block", "none", ["reason"], "BLOCKED"),
    (" BLOCK", "warn", "force", ["reason"], "BLOCKED"),
    ("block", "warn", None, [], "PASS"),
    ("block", "warn", "warn_only", ["reason"], "PASS"),
    ("junk", "block", None, ["reason"], "PASS"),
    ("off", "warn", None, None, "NO_DATA"),
    ("block", "block", "skip", None, "SKIPPED"),
]


def test_gate_outcomes(spark, tmp_path):
    requests, settings, snapshots = [], [], []
    for case_id, (
        requested_mode,
        configured_mode,
        override,
        blocking_reasons,
        _,
    ) in enumerate(GATE_CASES):
        requests.append(
            make_request(
                case_id,
                "gate",
                env=str(case_id),
                enforcement_mode=requested_mode,
                maturity_override=override,
            )
        )
        settings += [setting(str(case_id), configured_mode)] if configured_mode else []
        snapshots += (
            [snapshot(str(case_id), blocking_reasons)]
            if blocking_reasons is not None
            else []
        )
    store = MaturityStore(spark, str(tmp_path))
    store.table("maturity_config").append(make_df(spark, settings, "maturity_config"))

    gate.run_gate(
        make_df(spark, requests, "job_requests"),
        make_df(spark, snapshots, "readiness_snapshots"),
        store,
    )
    outcomes = {
        row["request_id"]: row["outcome"] for row in report(tmp_path, "gate_decisions")
    }
    assert outcomes == {case_id: case[-1] for case_id, case in enumerate(GATE_CASES)}
    assert column(
        store.table("maturity_config").read().where("env = '*'"), "value_string"
    ) == ["warn"]


def test_seed_defaults_preserves_existing_null_setting(spark, tmp_path):
    table = MaturityStore(spark, str(tmp_path)).table("maturity_config")
    table.append(make_df(spark, [setting("*", None)], "maturity_config"))
    config.seed_defaults(table)
    assert column(table.read(), "value_string") == [None]


def test_validate_tables_matches_reference_on_sample_manifests(spark, sample_tables):
    expected_rows = []
    for job in read_stored_rows(sample_tables, "job_requests"):
        try:
            entries = [
                (e["name"], e.get("checks", ["describe"]))
                for e in json.loads(job["manifest_json"])["objects"]
            ]
        except (TypeError, ValueError, KeyError):
            continue
        for position, (name, checks) in enumerate(entries):
            passes = name.lower() in queries.DEPLOYED_TABLES or not {
                "describe",
                "query_limit_1",
            } & set(checks)
            expected_rows.append((job["request_id"], position, name, passes))
    assert_same_rows(
        [row[:4] for row in queries.validate_tables(spark, sample_tables).collect()],
        expected_rows,
    )
